"""Word counts over text files stored as lines (path, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmart.functions.text import line_tokens, normalized_tokens, text_tokens
from segmart.operators import words
from segmart.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token of the text files with its count: single-space splits, empty tokens counted."""
    return words.word_count(_lines(spark, base_dir))


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token of each line, with its 0-based position."""
    toks = words.tokens(_lines(spark, base_dir), line_tokens("value"), keep=["path", "line_no"],
                        with_pos=True)
    return toks.select("path", "line_no", "pos", "token")


def word_count_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts per text file."""
    toks = words.tokens(_lines(spark, base_dir), line_tokens("value"), keep=["path"])
    return words.count_tokens(toks, by=["path"])


def top_words(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The 100 most frequent tokens, ranked."""
    return words.top_words(word_count(spark, base_dir), n)


def text_file_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, blank lines, tokens, distinct tokens and the longest line of each file."""
    return words.file_stats(_lines(spark, base_dir))


def word_count_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-, punctuation- and Unicode-form-insensitive word counts."""
    return words.count_tokens(words.tokens(_lines(spark, base_dir), normalized_tokens("value")))


def ingredient_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the dump's ingredient texts under the same splitting rules."""
    dump = read_table(spark, base_dir, "product_dump").where(F.col("ingredients_text").isNotNull())
    return words.count_tokens(words.tokens(dump, text_tokens("ingredients_text")))


def approx_distinct_tokens(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact token total and a HyperLogLog++ estimate of distinct tokens."""
    toks = words.tokens(_lines(spark, base_dir), line_tokens("value"))
    return toks.agg(F.count(F.lit(1)).alias("n_tokens"),
                    F.approx_count_distinct("token", rsd).alias("n_distinct"))


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequent tokens (above 1/1000 of all) with bounded over-count, in vocabulary-independent memory."""
    return words.frequent_tokens(words.tokens(_lines(spark, base_dir), line_tokens("value")))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(regexp_replace(value, '\r$', ''), ' ')) AS word FROM text_lines)
GROUP BY word
"""

WORD_COUNT_PER_FILE_SQL = r"""
SELECT path, word, count(*) AS count
FROM (SELECT path, unnest(string_split(regexp_replace(value, '\r$', ''), ' ')) AS word FROM text_lines)
GROUP BY path, word
"""

TOKENIZE_SQL = r"""
SELECT path, line_no, CAST(pos - 1 AS INTEGER) AS pos, token
FROM (SELECT path, line_no,
             unnest(string_split(regexp_replace(value, '\r$', ''), ' ')) AS token,
             unnest(range(1, len(string_split(regexp_replace(value, '\r$', ''), ' ')) + 1)) AS pos
      FROM text_lines)
"""

TOP_WORDS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count
      FROM (SELECT unnest(string_split(regexp_replace(value, '\r$', ''), ' ')) AS word FROM text_lines)
      GROUP BY word)
ORDER BY count DESC, word LIMIT 100
"""

INGREDIENT_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(ingredients_text, '\r\n|[\r\n ]')) AS word
      FROM product_dump WHERE ingredients_text IS NOT NULL)
GROUP BY word
"""

TEXT_FILE_STATS_SQL = r"""
WITH l AS (SELECT path, regexp_replace(value, '\r$', '') AS v FROM text_lines),
t AS (SELECT path, unnest(string_split(v, ' ')) AS tok FROM l)
SELECT a.path, a.n_lines, a.n_blank, a.n_tokens, b.n_distinct, a.max_chars
FROM (SELECT path, count(*) AS n_lines, count(*) FILTER (WHERE regexp_full_match(v, '\s*')) AS n_blank,
             CAST(sum(len(string_split(v, ' '))) AS BIGINT) AS n_tokens,
             CAST(max(length(v)) AS INTEGER) AS max_chars
      FROM l GROUP BY path) a
JOIN (SELECT path, count(DISTINCT tok) AS n_distinct FROM t GROUP BY path) b USING (path)
"""

WORD_COUNT_NORMALIZED_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(lower(nfc_normalize(value)), '[\p{L}\p{N}\p{M}]+')) AS word
      FROM text_lines)
GROUP BY word
"""
