"""Near-duplicate texts by SimHash fingerprints, searched by the general pigeonhole principle.

The 64 bits are split into parts.  A part with threshold ``t`` is probed with
every value up to ``t`` flips away, and the thresholds are dealt so that two
fingerprints within the wanted distance must meet in at least one part.  Bits
that agree more often than chance are put into the same part, so that the other
parts stay selective, and the thresholds come from a dynamic programme over the
estimated number of probes and candidates.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmart.llm.common import sample_rows, stored
from segmart.operators.components import components, smallest_ids
from segmart.sources.tables import read_table

BITS = 64


def fingerprint_of(text: bytes | None, words: int) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text``; no words give 0."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, 42) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[i:i + 65536], axis=1).sum(0, dtype=np.int64)
               for i in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, words: int) -> Column:
    """SimHash column (bigint): a bit is set if over half of the shingles' XXH64 have it set."""
    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words) for t in texts], dtype="int64")

    return simhash(text.cast("binary"))


def group_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Split the columns of a 0/1 sample into ``parts`` groups of correlated bits."""
    centred = bits - bits.mean(0)
    scale = np.sqrt((centred ** 2).sum(0))
    tie = np.abs(centred.T @ centred) / np.maximum(np.outer(scale, scale), 1e-9)
    np.fill_diagonal(tie, 0)
    left, groups = list(range(bits.shape[1])), []
    for part in range(parts, 0, -1):
        size = len(left) // part
        group = [max(left, key=lambda b: (tie[b][left].sum(), -b))]
        while len(group) < size:
            rest = [b for b in left if b not in group]
            group.append(max(rest, key=lambda b: (tie[b][group].sum(), -b)))
        groups.append(sorted(group))
        left = [b for b in left if b not in group]
    return groups


def deal_thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds with ``sum(t + 1) == distance + 1``; ``costs[p][t + 1]``, -1 skips a part."""
    @lru_cache(None)
    def best(part: int, left: int) -> tuple[float, tuple[int, ...]]:
        if part == len(costs):
            return (0.0 if left == 0 else float("inf")), ()
        options = []
        for spend in range(left + 1):
            cost, rest = best(part + 1, left - spend)
            options.append((costs[part][spend] + cost, (spend - 1, *rest)))
        return min(options)

    cost, thresholds = best(0, distance + 1)
    return cost, list(thresholds)


def plan_parts(sample: np.ndarray, rows: int, distance: int) -> list[tuple[int, list[int]]]:
    """Parts to probe as ``(mask, flips)``, from a sample of distinct fingerprints.

    For every number of parts, the cost of a threshold is the number of probes
    plus the expected number of candidate pairs among ``rows`` fingerprints,
    taken from the distances in the sample and never below that of random bits.
    """
    bits = ((sample.astype(np.uint64)[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(float)
    pairs, rows = max(len(bits) * (len(bits) - 1), 1), max(rows, 1000)  # few rows don't make probes free
    best = None
    for parts in range(1, distance + 2):
        groups, costs = group_bits(bits, parts), []
        for group in groups:
            b = bits[:, group].astype(np.float32)  # exact for these counts
            apart = np.rint(b @ (1 - b).T + (1 - b) @ b.T)
            cost = [0.0]
            for t in range(distance + 1):
                probes = sum(comb(len(group), k) for k in range(t + 1))
                near = max(((apart <= t).sum() - len(b)) / pairs, probes / 2.0 ** len(group))
                cost.append(rows * (probes + 1) + near * rows * rows / 2)
            costs.append(cost)
        cost, thresholds = deal_thresholds(costs, distance)
        if best is None or cost < best[0]:
            best = cost, groups, thresholds
    signed = lambda chosen: int(np.array([sum(1 << b for b in chosen)], np.uint64).view(np.int64)[0])
    return [(signed(group), [signed(flip) for k in range(t + 1) for flip in combinations(group, k)])
            for group, t in zip(best[1], best[2]) if t >= 0]


def near_fingerprints(prints: DataFrame, distance: int, sample: int = 2000) -> DataFrame:
    """Links ``(u, v)`` between the ``node`` ids of distinct ``fingerprint`` rows within ``distance`` bits.

    Complete for any data: the sample of ``sample`` fingerprints only decides
    how the bits are split.  A pair may be listed once for each part it meets in.
    """
    seen = np.array([r[0] for r in sample_rows(prints, "fingerprint", sample).select("fingerprint").collect()], np.int64)
    parts = plan_parts(seen, prints.count(), distance)
    rows = prints.select("node", "fingerprint")
    kept = F.array(*[F.struct(F.lit(p).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
                     for p, (mask, _) in enumerate(parts)])
    index = rows.select(F.col("node").alias("u"), F.col("fingerprint").alias("f"), F.inline(kept))
    flips = F.array(*[F.struct(F.lit(p).alias("part"), F.lit(mask).cast("bigint").alias("mask"),
                               F.lit(flip).cast("bigint").alias("flip"))
                      for p, (mask, masks) in enumerate(parts) for flip in masks])
    probes = rows.select(F.col("node").alias("v"), F.col("fingerprint").alias("g"), F.inline(flips)).select(
        "v", "g", "part", F.col("g").bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip")).alias("key"))
    close = F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= distance
    # Spark's size estimate leaves out how many probes a row makes; without the hint it may broadcast them all.
    return index.join(probes.hint("merge"), ["part", "key"]).where((F.col("f") < F.col("g")) & close).select("u", "v")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (bigint) and ``component_id`` (bigint).

    Fingerprints link at ``distance`` or fewer differing bits, and
    ``component_id`` is the smallest id that links lead to.  Equal fingerprints
    are folded into one before the search, so any number of exact copies costs
    one probe.  NULL and empty texts have fingerprint 0 and link like any
    other.  Repeated rows stay repeated; a NULL id links like any other and gets the
    component of its fingerprint, NULL if no linked document has an id.  Other columns are ignored.
    """
    prints = stored(docs.select(F.col(id_col).cast("bigint").alias("node"),
                                fingerprint(F.col(text_col), words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("node").alias("least")), "distinct_fingerprints")
    linked = components(near_fingerprints(distinct.withColumn("node", F.col("fingerprint")), distance))
    classes = distinct.join(smallest_ids(linked, distinct.select(F.col("fingerprint").alias("node"), "least")),
                            F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component_id", "least").alias("component_id"))
    return prints.join(classes, "fingerprint").select(F.col("node").alias(id_col), "fingerprint", "component_id")


def duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class of every document: four-word shingles, at most four differing bits."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
