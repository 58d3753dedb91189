"""Mix sources to target weights with exact word budgets.

Documents are counted by exact length.  A budget is first spread evenly over
all lengths, and a bounded-knapsack dynamic programme then spends what is left
of it, to the word where the lengths allow.  Which documents of a length are
taken follows from a seeded hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmart.llm.common import ROW, WORD, numbered, stored
from segmart.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)


def share_budget(sizes: list[float], weights: list[float], budget: float, most: float) -> list[float]:
    """Split ``budget`` by weight; no share exceeds ``most`` times its size, and the excess is reshared."""
    caps = [most * s for s in sizes]
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), budget
    while open_ and left > 0:
        unit = left / sum(weights[i] for i in sorted(open_))
        full = {i for i in open_ if weights[i] * unit > caps[i]}
        for i in full or open_:
            targets[i] = caps[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(caps[i] for i in full)
        open_ -= full
    return targets


def fill_budget(counts: dict[int, int], budget: int, slack: int = 8192) -> dict[int, int]:
    """How many documents of each length to take so that their lengths sum to ``budget``, or next to it.

    ``counts`` gives the documents of each length.  An even share of every
    length is taken first, and long documents then fill the remainder down to
    about ``slack`` words.  The dynamic programme spends those, so its table
    stays small whatever the budget.
    """
    counts = {size: n for size, n in counts.items() if size > 0 and n > 0}
    total = sum(size * n for size, n in counts.items())
    if not counts or budget <= 0:
        return {}
    if budget >= total:
        return counts
    taken = {size: n * budget // total for size, n in counts.items()}
    left = budget - sum(size * n for size, n in taken.items())
    for size in sorted(counts, reverse=True):
        more = min(counts[size] - taken[size], max(0, left - slack) // size)
        taken[size] += more
        left -= more * size
    shortest = min(size for size, n in counts.items() if n > taken[size])
    # Sums that can be reached, one bit each, after each batch of equal documents.
    steps, reached, full = [], 1, (1 << (left + shortest + 1)) - 1
    for size in sorted(counts):
        spare, batch = min(counts[size] - taken[size], left // size + 1), 1
        while spare > 0 and not reached >> left & 1:
            n = min(batch, spare)
            steps.append((size, n, reached))
            reached |= (reached << size * n) & full
            spare, batch = spare - n, batch * 2
    below = (reached & ((1 << (left + 1)) - 1)).bit_length() - 1
    above = reached >> (left + 1)
    over = left + 1 + ((above & -above).bit_length() - 1) if above else None
    at = over if over is not None and over - left < left - below else below
    for size, n, before in reversed(steps):
        if not before >> at & 1:
            taken[size] += n
            at -= size * n
    return taken


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, most: float = 3.0, seed: int = 42,
        buckets: int = 1024, keep: tuple[str, ...] = ()) -> DataFrame:
    """How often each document is taken so that the sources get their weighted share of all words.

    Columns: ``doc_id``, ``source``, ``size`` (words of the text, NULL: 0),
    ``source_size``, ``target`` (words wanted from its source) and ``copies``,
    then the columns of ``docs`` named in ``keep``.
    ``weights`` repeat over the sources in code-point order, NULL last.  A source
    whose target exceeds its size is repeated whole first, and no document is
    taken more than ``ceil(most)`` times.  Documents without words are taken as
    often as their source is taken whole.  The same rows give the same mix;
    repeated rows count as documents of their own.  An empty table gives none.

    Only one row per source reaches the Spark driver.  Documents of one length
    are ranked in ``buckets`` hash ranges, so that a length shared by a third of
    all documents is spread over many tasks.
    """
    text_hash = F.xxhash64(F.col(text_col), F.lit(seed))
    order = F.when(F.col("doc_id").isNull(), F.col("text_hash")).otherwise(F.xxhash64(F.col("doc_id"), F.lit(seed)))
    sized = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        text_hash.alias("text_hash"), *keep)
        .withColumn("bucket", F.pmod(order, F.lit(buckets))), "mixing_sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["source_size"] for r in totals]
    targets = share_budget(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], size, float(target), int(target // size) if size else 1)
         for r, size, target in zip(totals, sizes, targets)],
        "source string, source_size bigint, target double, whole bigint")

    ranges = sized.groupBy("source", "size", "bucket").agg(F.count("*").alias("n"))
    lengths = ranges.groupBy("source", "size").agg(F.sum("n").alias("n"))
    same_source = lengths["source"].eqNullSafe(plan["source"])

    def choose(frame: pd.DataFrame) -> pd.DataFrame:
        first = frame.iloc[0]
        left = round(first["target"]) - int(first["whole"]) * int(first["source_size"])
        taken = fill_budget(dict(zip(frame["size"].tolist(), frame["n"].tolist())), left)
        return frame.assign(extra=[taken.get(size, 0) for size in frame["size"].tolist()])[
            ["source", "size", "source_size", "target", "whole", "extra"]]

    chosen = lengths.join(plan, same_source).drop(plan["source"]).groupBy("source").applyInPandas(
        choose, "source string, size bigint, source_size bigint, target double, whole bigint, extra bigint")
    before = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    offsets = offsets.join(chosen.withColumnsRenamed({"source": "s", "size": "l"}),
                           F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("l"))).drop("s", "l")
    offsets = offsets.withColumnsRenamed({"source": "s", "size": "l", "bucket": "b"})
    place = F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy(order, "doc_id", "text_hash"))
    return (sized.withColumn("place", place)
            .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("l"))
                  & (F.col("bucket") == F.col("b")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") + (F.col("place") + F.col("before") <= F.col("extra")).cast("bigint")).alias("copies"),
                    *keep))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, all their columns, with a last column ``copies``: how often each is taken.

    ``options`` are those of ``mix``.  Documents that the mix leaves out are
    dropped.  Each row has its own number of copies, also where ids repeat or are
    NULL; a column already named ``copies`` is replaced.
    """
    rows = numbered(docs.drop("copies"), "mixing_documents")
    taken = mix(rows, keep=(ROW,), **options).where("copies > 0").select(ROW, "copies")
    return rows.join(taken, ROW).select(*[rows[c] for c in rows.columns if c != ROW], "copies")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weighted mix of all documents: the words taken from each, repeats counted."""
    mixed = mix(read_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
