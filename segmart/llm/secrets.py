"""Secret scans over every stored version of a text, with an incremental ledger.

Texts are addressed by the SHA-256 of their content.  The ledger remembers
which rule versions have scanned which blob and what they found, so a run scans
each distinct text once, and only with rules that are new or changed since.
Findings are then joined back to every path that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmart.config import new_run_dir
from segmart.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost non-overlapping matches whose ``group`` has ``least`` characters.

    Raise ``version`` with every change, so that blobs seen before are scanned again.
    """

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    # The whole key up to its end line; the begin line alone where the end line is missing.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?s:(?!-----).)*+-----END [A-Z ]*PRIVATE KEY-----)?", 0, 1, version=2),
)

FINDING = "struct<start:int,kind:string,`end`:int>"
LEDGER = f"blob string, rules array<string>, findings array<{FINDING}>"


def find_secrets(text: str, rules: list[Rule]) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of all matches, in code points, ``end`` exclusive."""
    return [(m.start(), rule.kind, m.end()) for rule in rules
            for m in re.finditer(rule.pattern, text) if m.end(rule.group) - m.start(rule.group) >= rule.least]


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; a ledger that does not exist yet has no rows."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_new_blobs(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the texts in column ``text`` with every rule that has not seen them, and append to the ledger.

    ``texts`` also has their address in ``blob``.  One copy of each text is kept
    before the shuffle.  A run that stops before its append leaves the ledger
    as it was; the next run scans those blobs again.
    """
    seen = (read_ledger(texts.sparkSession, ledger).select("blob", F.explode("rules").alias("rule"))
            .groupBy("blob").agg(F.collect_set("rule").alias("seen")))
    wanted = F.array(*[F.lit(rule.name) for rule in rules])
    due = (texts.select("blob", "text").dropDuplicates(["blob"]).join(seen, "blob", "left")
           .withColumn("due", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
           .where(F.size("due") > 0).select("blob", "text", "due"))
    by_name = {rule.name: rule for rule in rules}

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [[{"start": s, "kind": k, "end": e} for s, k, e in find_secrets(text, [by_name[n] for n in due])]
                     for text, due in zip(frame["text"], frame["due"])]
            yield pd.DataFrame({"blob": frame["blob"], "rules": frame["due"], "findings": found})

    due.mapInPandas(scan, LEDGER).write.mode("append").parquet(ledger)


def scan_secrets(docs: DataFrame, ledger: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a last column ``secrets``: its findings by start, then in the order of ``rules``.

    NULL and empty texts are one blob without findings.  All rows and columns
    stay, repeated rows and NULL ids included; a column already named
    ``secrets`` is replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    blob = F.sha2(text, 256)
    scan_new_blobs(docs.select(blob.alias("blob"), text.alias("text")), ledger, rules)
    # A scan may have used several rules; only what those of today's versions found counts.
    current = F.array_intersect("rules", F.array(*[F.lit(rule.name) for rule in rules]))
    kinds = F.transform(current, lambda name: F.substring_index(name, "@", 1))
    known = (read_ledger(docs.sparkSession, ledger).where(F.size("findings") > 0)
             .select("blob", F.inline(F.filter("findings", lambda x: F.array_contains(kinds, x["kind"])))).distinct()
             .select("blob", F.struct("start", rank(F.col("kind"), rules).alias("rank"), "kind", "end").alias("finding"))
             .groupBy("blob").agg(F.sort_array(F.collect_list("finding")).alias("found")))
    spans = F.transform("found", lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    mine = "_findings_8d1f6c2e"  # a column name that no table of texts has
    known = known.select(F.struct("blob", spans.alias("spans")).alias(mine))
    joined = docs.drop("secrets").withColumn("secrets", blob).join(known, F.col("secrets") == F.col(f"{mine}.blob"), "left")
    none = F.array().cast(f"array<struct<start:int,kind:string,`end`:int>>")
    return joined.withColumn("secrets", F.coalesce(f"{mine}.spans", none)).drop(mine)


def rank(kind: Column, rules: tuple[Rule, ...]) -> Column:
    return F.array_position(F.array(*[F.lit(rule.kind) for rule in rules]), kind)


def mask_secrets(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with every finding of ``scan_secrets`` replaced by ``mask``; overlapping findings merge."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def cut(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        new = F.when(span["start"] >= done["at"], F.concat(done["text"], kept, F.lit(mask))).otherwise(done["text"])
        return F.struct(new.alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    done = F.aggregate(secrets, start, cut)
    return F.when(F.size(secrets) == 0, text).otherwise(
        F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def joined_spans(spans: Column) -> Column:
    """Findings as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of those of the three basic kinds."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, new_run_dir(spark, "secret_ledger")).drop("text")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint")
    basic = F.filter("secrets", lambda x: x["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(joined_spans(basic), 256).alias("base_sha256"),
                        joined_spans(F.col("secrets")).alias("spans"))
