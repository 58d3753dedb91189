"""Word counts and text-file summaries, with exact and sketched variants.

Exact counts are a grouping with partial aggregation: every executor combines
its own tokens first, so a very frequent token (or the empty token) costs one
row per task in the shuffle, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmart.functions.text import BLANK, line_tokens, strip_cr


def tokens(lines: DataFrame, tokenizer: Column, keep: list[str] | None = None,
           with_pos: bool = False) -> DataFrame:
    """One row per token (optionally with its 0-based position) of each row."""
    keep = keep or []
    if with_pos:
        return lines.select(*keep, F.posexplode(tokenizer).alias("pos", "token")).withColumn(
            "pos", F.col("pos").cast("int"))
    return lines.select(*keep, F.explode(tokenizer).alias("token"))


def count_tokens(toks: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(by..., word, count) over a token column."""
    by = by or []
    return toks.groupBy(*by, F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    return count_tokens(tokens(lines, line_tokens(value)))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words (ties: ascending code points), rank 1 first."""
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "word", "count")


def file_stats(lines: DataFrame, path: str = "path", value: str = "value") -> DataFrame:
    """Per file: lines, blank lines, tokens, distinct tokens, longest line in code points."""
    text = strip_cr(value)
    per_file = lines.groupBy(path).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(text.rlike(BLANK), 1)).alias("n_blank"),
        F.sum(F.size(line_tokens(value))).cast("bigint").alias("n_tokens"),
        F.max(F.length(text)).cast("int").alias("max_chars"),
    )
    distinct = (
        tokens(lines, line_tokens(value), keep=[path]).select(path, "token").distinct()
        .groupBy(path).agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    return per_file.join(distinct, path).select(
        path, "n_lines", "n_blank", "n_tokens", "n_distinct", "max_chars")


def _misra_gries(counters: int):
    """Per task: a Misra-Gries summary of at most ``counters`` tokens.

    Token counts of each Arrow batch are added to the running summary; when
    it exceeds ``counters`` entries, the (counters+1)-th largest count is
    subtracted from all and non-positive entries are dropped.  Every stored
    count then undercounts by at most the summed subtractions ``delta``, and
    memory stays O(counters + batch), independent of the vocabulary.  The last
    row of each task carries its token total and delta instead of a token.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        delta = 0
        n = 0
        for b in batches:
            n += len(b)
            summary = summary.add(b["token"].value_counts(dropna=False), fill_value=0)
            if len(summary) > counters:
                cut = int(summary.nlargest(counters + 1).iloc[-1])
                summary = summary - cut
                summary = summary[summary > 0]
                delta += cut
        yield pd.DataFrame({
            "total": False,
            "word": pd.Series(summary.index, dtype="object"),
            "c": summary.to_numpy().astype("int64"),
            "delta": 0,
        })
        yield pd.DataFrame({"total": [True], "word": [None], "c": [n], "delta": [delta]})
    return run


def frequent_tokens(toks: DataFrame, share: float = 1 / 1000, counters: int | None = None) -> DataFrame:
    """Tokens more frequent than ``share`` of all tokens, with bounded over-counts.

    Returns (word, count) where, for N tokens in total, every token with true
    count t > share*N is reported, t <= count <= t + N/(counters+1), and every
    token with t >= share*N/2 is reported too (counters defaults to 4/share,
    so the summed delta stays below share*N/4).  Summaries are merged by adding
    their counts and their deltas (mergeable Misra-Gries summaries).
    """
    counters = counters or int(round(4 / share))
    summaries = toks.select("token").mapInPandas(
        _misra_gries(counters), "total boolean, word string, c long, delta long").persist()
    totals = summaries.where("total").agg(F.sum("c").alias("n"), F.sum("delta").alias("delta")).first()
    n_total = int(totals["n"] or 0)
    delta = int(totals["delta"] or 0)
    merged = summaries.where(~F.col("total")).groupBy("word").agg(F.sum("c").alias("c"))
    est = merged.select("word", (F.col("c") + F.lit(delta)).cast("bigint").alias("count"))
    return est.where(F.col("count") >= F.lit(share * n_total / 2))
