"""Find benchmark passages in documents, slightly changed ones included.

A passage within ``k`` edits of an item of ``n`` characters shares at least
``n + 1 - q * (k + 1)`` of its q-grams, and they lie on neighbouring diagonals
of the text-against-item grid.  Shared q-grams are counted in overlapping bands
of diagonals; bands that reach the bound are verified by a banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmart.config import new_run_dir
from segmart.llm.common import ROW, numbered
from segmart.sources.tables import read_table

MATCH = "item_id:bigint,start:int,`end`:int,edits:int"
SLOTS = 1 << 20
PRIME = 0x01000193


def letters(text: str | None) -> np.ndarray:
    """Code points in lower case, tabs and line ends as spaces; positions stay those of ``text``."""
    text = text or ""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes - np.uint32(9) < 5, np.uint32(32), codes)


def qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """A 32-bit hash for each run of ``q`` characters."""
    hashes, size = codes, 1
    for bit in bin(q)[3:]:  # double the length, and add one character where q has a bit
        n = max(len(hashes) - size, 0)
        hashes, size = hashes[:n] * np.uint32(pow(PRIME, size, 1 << 32)) + hashes[size:], 2 * size
        if bit == "1":
            n = max(len(hashes) - 1, 0)
            hashes, size = hashes[:n] * np.uint32(PRIME) + codes[size:], size + 1
    return hashes * np.uint32(0x9E3779B1) >> np.uint32(1)


def align(item: np.ndarray, text: np.ndarray, shift: int, width: int, anchored: bool = False,
          most: int = 1 << 30) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a piece of ``text``, and where the piece ends.

    Only alignments on the diagonals ``shift`` to ``shift + width`` count.  The
    piece starts anywhere, or at the first character of ``text`` if ``anchored``.
    Beyond ``most`` edits the search may stop early, with a count above ``most``.
    """
    diagonal = np.arange(width + 1)
    padded = np.full(len(item) + width + 1, 0xFFFFFFFF, np.uint32)  # a code that no text has
    first = min(max(shift, 0), len(text))
    last = max(min(shift + len(padded), len(text)), first)
    padded[first - shift:last - shift] = text[first:last]
    differ = (sliding_window_view(padded[:-1], len(item)) != item).sum(1)
    if not anchored and not differ.min():  # a piece equals the item
        return 0, shift + len(item) + int(differ.argmin())
    cost = np.maximum(diagonal + shift, 0) if anchored else np.zeros(width + 1, np.int64)
    for i, letter in enumerate(item):
        step = cost + (padded[i:i + width + 1] != letter)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - diagonal) + diagonal
        if i % 8 == 7 and cost.min() > most:
            break
    best = int(cost.argmin())
    return int(cost[best]), min(shift + len(item) + best, len(text))


class Items:
    """Benchmark items with an index of their q-grams."""

    def __init__(self, ids: list[int], texts: list[str], q: int, rate: float):
        self.ids, self.q = ids, q
        self.codes = [letters(text) for text in texts]
        sizes = np.array([len(c) for c in self.codes])
        # Short items get a smaller budget, so that at least one shared q-gram is sure.
        self.budget = np.minimum((sizes * rate).astype(int), np.maximum(sizes // q - 1, 0))
        self.least = sizes + 1 - q * (self.budget + 1)
        self.step = int(self.budget.max()) + 1
        grams = [qgrams(c, q) for c in self.codes]
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.at = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.keys, self.first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.known = np.zeros(SLOTS, bool)
        self.known[self.keys & (SLOTS - 1)] = True

    def bands(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """``(item, first diagonal)`` of all bands, ``2 * step`` diagonals wide, with enough shared q-grams."""
        hashes = qgrams(codes, self.q)
        place = np.flatnonzero(self.known[hashes & np.uint32(SLOTS - 1)])
        key = np.minimum(np.searchsorted(self.keys, hashes[place]), len(self.keys) - 1)
        same = self.keys[key] == hashes[place]
        place, key = place[same], key[same]
        if not len(place):
            return []
        # Each hit meets all occurrences of its q-gram in the items.
        count = self.count[key]
        entry = np.repeat(self.first[key] - np.cumsum(count) + count, count) + np.arange(count.sum())
        diagonals = np.repeat(place, count) - self.at[entry]
        low = -int(self.at.max()) // self.step - 2
        span = len(codes) // self.step - low + 2
        cell = self.item[entry] * span + diagonals // self.step - low
        band, hits = np.unique(np.concatenate([cell, cell - 1]), return_counts=True)
        enough = band[hits >= self.least[band // span]]
        return [(int(b // span), (int(b % span) + low) * self.step) for b in enough]

    def find(self, texts: list[str | None], chunk: int = 200_000) -> list[list[dict]]:
        """For each text, its passages within the edit budget of an item: the best one of each band.

        Texts are searched ``chunk`` characters at a time, joined by gaps that no passage can bridge.
        """
        found, first = [], 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and size < chunk:
                size += len(texts[last] or "")
                last += 1
            found += self.find_joined([t or "" for t in texts[first:last]])
            first = last
        return found

    def find_joined(self, texts: list[str]) -> list[list[dict]]:
        gap = self.q + 3 * self.step
        codes, found = letters(("\0" * gap).join(texts)), [{} for _ in texts]
        starts = np.cumsum([0] + [len(t) + gap for t in texts])
        for item, shift in self.bands(codes):
            wanted, budget = self.codes[item], int(self.budget[item])
            edits, end = align(wanted, codes, shift, 2 * self.step, most=budget)
            if edits <= budget:
                _, length = align(wanted[::-1], codes[:end][::-1], -edits, 2 * edits, anchored=True)
                text = int(np.searchsorted(starts, end - length // 2, side="right")) - 1
                start = int(starts[text])
                found[text][end - length - start, end - start, self.ids[item]] = edits
        return [[{"item_id": i, "start": s, "end": e, "edits": n} for (s, e, i), n in sorted(f.items())] for f in found]


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, q: int, size: int) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of the benchmark, in blocks of about ``size`` characters."""
    text = F.trim(F.translate(F.col(text_col).cast("string"), "\t\n\x0b\x0c\r", "     "))
    ids, texts, total = [], [], 0
    for item, content in benchmark.select(F.col(id_col).cast("bigint"), text).where(
            F.col(id_col).isNotNull() & (F.length(text) >= q)).distinct().toLocalIterator():
        ids.append(item)
        texts.append(content)
        total += len(content)
        if total >= size:
            yield ids, texts
            ids, texts, total = [], [], 0
    if ids:
        yield ids, texts


def passages(text: Column, ids: list[int], texts: list[str], q: int, rate: float) -> Column:
    @F.pandas_udf(f"array<struct<{MATCH}>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        items = Items(ids, texts, q, rate)
        for batch in batches:
            yield pd.Series(items.find(batch.tolist()), dtype=object)

    return find(text.cast("string"))


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "item_id",
                  item_col: str = "text", q: int = 10, rate: float = 0.08, block: int = 4_000_000) -> DataFrame:
    """``docs`` with a last column ``passages``: the benchmark items that each text holds.

    An item of ``n`` characters may differ by ``rate * n`` edits; case and the
    kind of ASCII white space don't count.  ``start`` and ``end`` (exclusive) are
    code points of the text.  Items are compared in blocks of ``block``
    characters, each with every document.  A benchmark of one block is compared
    when the result is read.  Of a larger one, each block is compared in a job of
    its own that stores its matches, so memory doesn't grow with the benchmark.  Items
    of under ``q`` characters or without an id are too short to tell and match
    nothing, as do NULL and empty texts.  All rows stay, repeated ones included;
    a column already named ``passages`` is replaced.
    """
    docs = docs.drop("passages")
    none = F.array().cast(f"array<struct<{MATCH}>>")
    blocks = item_blocks(benchmark, id_col, item_col, q, block)
    first, second = next(blocks, None), next(blocks, None)
    if second is None:
        return docs.withColumn("passages", passages(F.col(text_col), *first, q, rate) if first else none)
    rows, path = numbered(docs, "passage_documents"), new_run_dir(docs.sparkSession, "passages")
    for n, (ids, texts) in enumerate(chain([first, second], blocks)):
        found = rows.select(ROW, F.lit(n).alias("n"), passages(F.col(text_col), ids, texts, q, rate).alias("found"))
        found.where(F.size("found") > 0).write.mode("append").parquet(path)
    matches = docs.sparkSession.read.schema(found.schema).parquet(path).groupBy(ROW).agg(
        F.flatten(F.array_sort(F.collect_list(F.struct("n", "found"))).getField("found")).alias("passages"))
    return rows.join(matches, ROW, "left").select(
        *[rows[c] for c in docs.columns], F.coalesce("passages", none).alias("passages"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark passage in the documents: one row per document, item and place."""
    found = find_passages(read_table(spark, base_dir, "documents").select("doc_id", "text"),
                          read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", F.inline("passages"))
