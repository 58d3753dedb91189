"""Line and token expressions for word counts.

The word-count rules: a trailing carriage return ends a line and is removed;
a line splits at every single space, so n spaces give n + 1 tokens and empty
tokens count; tabs, punctuation, case and Unicode form stay as they are.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmart.functions.columns import col_of


def strip_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(col_of(line), "\r\\z", "")


def line_tokens(line: str | Column) -> Column:
    """Tokens of one line: split at every single space, empty tokens kept."""
    return F.split(strip_cr(line), " ", -1)


def text_tokens(text: str | Column) -> Column:
    """Tokens of a multi-line text: line ends (\\r\\n, \\r, \\n) and single spaces both split."""
    return F.split(col_of(text), "\r\n|[\r\n ]", -1)


@F.pandas_udf(T.StringType())
def nfc_lower(s: pd.Series) -> pd.Series:
    """Unicode NFC form, then full Unicode lower case (Arrow-batched)."""
    return s.str.normalize("NFC").str.lower()


WORD_RUN = r"[\p{L}\p{N}\p{M}]+"


def normalized_tokens(line: str | Column) -> Column:
    """Maximal runs of letters, digits and marks of the NFC, lower-cased line."""
    return F.regexp_extract_all(nfc_lower(col_of(line)), F.lit(WORD_RUN), 0)


BLANK = r"(?U)^\s*$"
