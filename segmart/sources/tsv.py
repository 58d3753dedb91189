"""Raw tab-separated dump files, parsed from their lines.

A file's first line is its header.  Fields split at tabs outside double
quotes; a quoted field loses its quotes and ``""`` inside it stands for one
quote.  A line whose field count differs from its header's is quarantined.
Fields bind to the declared schema by header name, so a file with its
columns in another order still loads.  Parsing is regular-expression work
inside the JVM; no line is handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmart.config import DUMP_HEADER_MEASURES, MEASURES
from segmart.functions.text import strip_cr
from segmart.operators.joins import attach_small

# Parts the fields of a line while it is taken apart; not a character that text may hold.
SEPARATOR = "\uffff"

# A plain decimal number. Casts would also take spellings like 5d, 0x1p3 and NaN.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Field spellings that mean "no value" in a measure column.
MISSING_TOKENS = ["", "NA", "nan", "null", "unknown", "-"]


def split_fields(text: Column) -> Column:
    """The fields of one line, quotes removed.

    Cut at its quotes, every second piece of a line lies inside quotes.  Tabs in
    the other pieces part fields, and an empty one between two quotes stands
    for a quote.  Work grows with the length of the line, however many quotes
    it holds.
    """
    pieces = F.split(F.concat(text, F.lit("\t")), '"', -1)
    joined = F.array_join(F.transform(pieces, lambda piece, i: F.when(i % 2 == 1, piece)
                                      .when((piece == "") & (i > 0), F.lit('"'))
                                      .otherwise(F.translate(piece, "\t", SEPARATOR))), "")
    return F.when(F.instr(text, '"') == 0, F.split(text, "\t", -1)).otherwise(
        F.split(F.substring(joined, F.lit(1), F.length(joined) - 1), SEPARATOR, -1))


def number(field: Column) -> Column:
    """The field as a double if it is a plain decimal number, else NULL."""
    return F.when(field.rlike(NUMBER), field.try_cast("double"))


def parse_measure(field: Column) -> Column:
    """Missing tokens -> NULL, inf / -inf -> infinities, else the number or NULL."""
    return (
        F.when(field.isNull() | field.isin(*MISSING_TOKENS), F.lit(None).cast("double"))
        .when(field == "inf", F.lit(float("inf")))
        .when(field == "-inf", F.lit(float("-inf")))
        .otherwise(number(field))
    )


def measure_outcome(field: Column) -> Column:
    """'missing', 'parsed' or 'failed' for one measure field."""
    return (
        F.when(field.isNull() | field.isin(*MISSING_TOKENS), F.lit("missing"))
        .when(field.isin("inf", "-inf") | number(field).isNotNull(), F.lit("parsed"))
        .otherwise(F.lit("failed"))
    )


BOUND_FIELDS = ["code", "creator", "created_t", "last_modified_t", "product_name"] + DUMP_HEADER_MEASURES


def _pos_col(name: str) -> str:
    return "_pos_" + name.replace("-", "_")


def split_lines(lines: DataFrame, file: str = "file", line_no: str = "line_no",
                line: str = "line") -> DataFrame:
    """(file, line_no, line, fields, n_header, _pos_*) for every data line that is not empty.

    The header of each file is parsed once; the position of every declared
    column in it is resolved on that small table, not per line.
    """
    text = strip_cr(F.col(line))
    parsed = lines.select(
        F.col(file).alias("file"), F.col(line_no).alias("line_no"), F.col(line).alias("line"),
        text.alias("_text"),
    )
    header = split_fields(F.col("_text"))
    headers = parsed.where(F.col("line_no") == 1).select(
        "file", F.size(header).alias("n_header"), header.alias("names"),
        *[F.array_position(header, F.lit(n)).cast("int").alias(_pos_col(n)) for n in BOUND_FIELDS])
    data = parsed.where((F.col("line_no") > 1) & (F.col("_text") != "")).withColumn(
        "fields", split_fields(F.col("_text"))).drop("_text")
    return attach_small(data, headers, ["file"], salt_by=["line_no"])


# Kinds of fields from the narrowest to the widest; a column needs the type of its widest field.
KINDS = ["bigint", "double", "string"]


def field_kind(field: Column) -> Column:
    """The narrowest kind that holds a field, NULL for a missing one."""
    whole = field.rlike(r"^ *[+-]?[0-9]+ *$") & F.trim(field).try_cast("bigint").isNotNull()
    decimal = field.rlike(r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$") | field.isin("inf", "-inf")
    return (F.when(field.isin(*MISSING_TOKENS), None).when(whole, F.lit("bigint"))
            .when(decimal, F.lit("double")).otherwise(F.lit("string")))


def named_lines(lines: DataFrame) -> DataFrame:
    """``file``, ``line_no``, ``fields`` and their ``names`` for every line that has as many fields as its header."""
    return split_lines(lines).where(F.size("fields") == F.col("n_header")).select("file", "line_no", "names", "fields")


def column_types(named: DataFrame) -> DataFrame:
    """Per header name: the narrowest ``type`` for all its fields, NULL if all are missing, and its fields of each kind.

    Counts of kinds merge in any order, so neither the order of the lines nor
    their split over files or tasks matters.  Where a header repeats a name, its first column counts.
    """
    cells = named.select("names", F.posexplode(F.transform("fields", field_kind)).alias("i", "kind"))
    cells = cells.where(F.array_position("names", F.col("names")[F.col("i")]) == F.col("i") + 1)
    counts = cells.groupBy(F.col("names")[F.col("i")].alias("column_name")).agg(
        F.count_if(F.col("kind").isNull()).alias("n_missing"),
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS])
    widest = F.coalesce(*[F.when(F.col(f"n_{kind}") > 0, F.lit(kind)) for kind in reversed(KINDS)])
    return counts.select("column_name", widest.alias("type"), "n_missing", *[f"n_{kind}" for kind in KINDS])


def typed_columns(named: DataFrame, types: dict[str, str | None]) -> DataFrame:
    """``file``, ``line_no`` and one column for each name in its type; missing fields and absent columns are NULL."""
    def typed(name: str, kind: str | None) -> Column:
        at = F.array_position("names", F.lit(name)).cast("int")
        field = F.when(at > 0, F.get("fields", at - 1))
        present = F.when(~field.isin(*MISSING_TOKENS), field)
        value = {"bigint": F.trim(present).cast("bigint"),
                 "double": F.regexp_replace(F.trim(present), "^([+-]?)inf$", "$1Infinity").cast("double")}
        return value.get(kind, present).alias(name)

    clash = [n for n in types if n in ("file", "line_no")]
    if clash:
        raise ValueError(f"the header names {clash}, which stand for the place of a line")
    return named.select("file", "line_no", *[typed(name, kind) for name, kind in types.items()])


def good_and_quarantined(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines with their header's field count, bound to named raw fields; quarantined lines)."""
    ok = F.size("fields") == F.col("n_header")
    quarantined = split.where(~ok).select(
        "file", "line_no", "line",
        F.size("fields").alias("n_fields"), F.col("n_header").alias("n_expected"))
    good = split.where(ok).select(
        "file", "line_no",
        *[F.when(F.col(_pos_col(n)) > 0, F.element_at("fields", F.col(_pos_col(n)))).alias(n)
          for n in BOUND_FIELDS])
    return good, quarantined


def typed_rows(good: DataFrame, keep: list | None = None) -> DataFrame:
    """Data lines in the declared types: text (empty as NULL), times, measures as double.

    Columns named in ``keep`` are passed through unchanged.
    """
    def text(name):
        return F.when(F.col(name) != "", F.col(name)).alias(name)

    def seconds(name):
        return F.timestamp_seconds(F.col(name).try_cast("bigint")).alias(name)

    cols = [
        F.col("file"), F.col("line_no"), text("code"), text("creator"),
        seconds("created_t"), seconds("last_modified_t"), text("product_name"),
    ]
    cols += [parse_measure(F.col(f"`{h}`")).alias(m) for h, m in zip(DUMP_HEADER_MEASURES, MEASURES)]
    return good.select(*cols, *[F.col(c) for c in (keep or [])])


def failure_flags(good: DataFrame) -> list:
    """Per measure, a column that is true when its field is neither missing nor a number."""
    return [(measure_outcome(F.col(f"`{h}`")) == "failed").alias(f"_failed_{m}")
            for h, m in zip(DUMP_HEADER_MEASURES, MEASURES)]


def cast_failures(good: DataFrame) -> DataFrame:
    """Per measure column (header spelling): missing, parsed and failed field counts."""
    aggs = []
    for j, h in enumerate(DUMP_HEADER_MEASURES):
        o = measure_outcome(F.col(f"`{h}`"))
        aggs += [F.count(F.when(o == k, 1)).alias(f"{k}_{j}") for k in ("missing", "parsed", "failed")]
    one = good.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(h).alias("column_name"), F.col(f"missing_{j}").alias("n_missing"),
                 F.col(f"parsed_{j}").alias("n_parsed"), F.col(f"failed_{j}").alias("n_failed"))
        for j, h in enumerate(DUMP_HEADER_MEASURES)
    ])))
