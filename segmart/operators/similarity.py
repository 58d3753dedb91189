"""Groups of keys with similar sets of words."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from math import ceil, floor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmart.operators.components import components
from segmart.sources.tables import store

# Longest set whose shared subsets are listed in full.
SHORT = 10
# Keys on more rows than this are few, so what is joined to them is sent to all tasks.
BUSY = 100_000


def needed_overlap(n: int, m: int, least: Fraction) -> int:
    """Words that sets of ``n`` and ``m`` words must share for a Jaccard similarity of ``least``."""
    return ceil(least * (n + m) / (1 + least))


def shared_subsets(words: list[str], least: Fraction) -> Iterator[tuple[int, int, str]]:
    """``(smaller size, larger size, subset)`` for every subset that a similar set of at most ``SHORT`` words may share.

    Two sets of these sizes are similar exactly if they have such a subset in common.
    """
    n = len(words)
    for m in range(ceil(least * n), min(floor(n / least), SHORT) + 1):
        overlap = needed_overlap(n, m, least)
        if overlap < max(n, m):
            for subset in combinations(words, overlap):
                yield min(n, m), max(n, m), " ".join(subset)


def _attach_counts(rows: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Join ``counts``, which has the number ``n`` of ``rows`` per ``key``; the rows of a busy key stay where they are."""
    busy = F.col("n") > BUSY
    few = F.broadcast(counts.where(busy))
    return rows.join(few, key).unionByName(rows.join(few, key, "left_anti").join(counts.where(~busy), key))


def _short_links(sets: DataFrame, least: Fraction) -> DataFrame:
    """Links between similar short sets: all sets that share a subset hang on the least of them.

    This is one grouping with partial aggregation, so a subset that very many sets share costs no pairs.
    """
    def subsets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                yield pd.DataFrame([(*found, len(words), node) for node, words in zip(part["node"], part["words"])
                                    for found in shared_subsets(sorted(words), least)],
                                   columns=["small", "large", "subset", "size", "node"])

    members = store(sets.where(F.size("words") <= SHORT).select("node", "words").mapInPandas(
        subsets, "small int, large int, subset string, size int, node bigint"), "word_subsets")
    key = ["small", "large", "subset"]
    heads = members.groupBy(*key).agg(F.min("node").alias("head"), F.max("node").alias("last"),
                                      F.min("size").alias("least_size"), F.max("size").alias("greatest_size"))
    # Sets of one size are similar to those of the other size, not to each other.
    heads = heads.where("head < last AND least_size = small AND greatest_size = large").select(*key, "head")
    return members.join(heads, key).select(F.col("node").alias("u"), F.col("head").alias("v"))


def _long_links(sets: DataFrame, least: Fraction) -> DataFrame:
    """Links between similar sets of which at least one is long.

    Similar sets share two of their rarest words; sets that do are compared in full.
    """
    size = F.size("words")
    sets = sets.where(size >= ceil(least * (SHORT + 1)))
    each = sets.select("node", F.explode("words").alias("word"))
    counts = each.groupBy("word").agg(F.count("*").alias("n"))
    by_rarity = _attach_counts(each, counts, "word").groupBy("node").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("n", "word"))), lambda w: w["word"]).alias("words"))
    rare = F.slice("words", 1, (size - F.ceil(size * float(least) - 1e-9) + 2).cast("int"))
    pairs = F.flatten(F.transform(rare, lambda a, i: F.transform(F.slice(rare, i + 2, F.size(rare)), lambda b: F.struct(
        a.alias("a"), b.alias("b")))))
    keyed = by_rarity.select("node", "words", F.explode(pairs).alias("pair"))
    one, other = (keyed.select("pair", F.col("node").alias(node), F.col("words").alias(f"{node}_words")) for node in "uv")
    common = F.size(F.array_intersect("u_words", "v_words"))
    either = F.size("u_words") + F.size("v_words") - common
    return one.join(other, "pair").where((F.col("u") > F.col("v")) & (
        common * least.denominator >= either * least.numerator)).select("u", "v").distinct()


def similar_groups(titles: DataFrame, least: Fraction = Fraction(3, 4)) -> DataFrame:
    """Groups of keys that are linked, directly or through others, by similar titles: ``(code, group_code, n_products)``.

    ``titles`` has ``code`` and ``words``, an array of words that are not NULL and hold no
    space; a code may have several titles.  Two codes are linked if titles of both have
    a Jaccard similarity of ``least`` or more.  The order and repetition of words and rows change
    nothing.  Codes that are NULL and titles without words link nothing, and codes without a
    link are left out.  ``least`` must be over a half.
    """
    if not Fraction(1, 2) < least <= 1:
        raise ValueError(f"the least similarity must be over 1/2 and at most 1, got {least}")
    rows = store(titles.where("code IS NOT NULL AND size(words) > 0").select(
        "code", F.concat_ws(" ", F.array_sort(F.array_distinct("words"))).alias("title")), "titles")
    # The ids are stored with the titles, so all later steps see the same ones.
    sets = store(rows.select("title").distinct().withColumn("node", F.monotonically_increasing_id()), "title_sets")
    known = store(rows.join(sets, "title").select("code", "node"), "titles_of_codes")
    codes = store(known.groupBy("code").agg(F.min("node").alias("node"), F.max("node").alias("last")), "codes")
    # Only titles are searched for components: a code adds a link if it has several, and else just follows its title.
    links = known.withColumnRenamed("node", "u").join(codes.where("node < last"), "code").select("u", F.col("node").alias("v"))
    sets = sets.select("node", F.split("title", " ").alias("words"))
    linked = components(links.union(_short_links(sets, least)).union(_long_links(sets, least)))
    grouped = store(codes.join(linked, "node", "left").select(
        "code", F.coalesce("component_id", "node").alias("component_id")), "similar_groups")
    sizes = grouped.groupBy("component_id").agg(F.min("code").alias("group_code"), F.count("*").alias("n")).where("n > 1")
    return _attach_counts(grouped, sizes, "component_id").select("code", "group_code", F.col("n").alias("n_products"))
