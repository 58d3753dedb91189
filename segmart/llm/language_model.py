"""Bigram language model with deleted interpolation, counted and applied to all texts.

The probability of a word mixes its relative frequency after the word before
it, its relative frequency anywhere and a uniform share for unseen words.  How
much each counts depends on how often the context occurs; the mixture weights
come from expectation-maximisation over counts from which the word being
predicted is held out.

Texts are encoded once, in blocks.  Each block asks for the corpus counts of its
own words and pairs, dealt over buckets of hashes, so that neither a task nor
the Spark driver ever holds the whole model.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmart.llm.common import in_fold, stored
from segmart.sources.tables import read_table

BLOCK = "block string, ids array<bigint>, train array<boolean>, sizes array<int>, codes binary, words binary, learnt bigint"
CLASSES = 64  # context-frequency classes: 0, 1, 2-3, 4-7, ...
GRID = 4  # steps per power of two in which probabilities are tallied


def pack(values: np.ndarray) -> bytes:
    """Compress numbers byte plane by byte plane; most high bytes are zero."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def encode(ids: list[int | None], train: list[bool], texts: list[bytes]) -> dict:
    """One block: its tokens as places in its list of distinct words, every text closed by an end token."""
    tokens, sizes = [], []
    for text in texts:
        words = text.lower().split()
        tokens += words
        tokens.append(b"")
        sizes.append(len(words) + 1)
    codes, words = pd.factorize(np.array(tokens, object))
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64) | np.uint64(1)
    return {"block": uuid.uuid4().hex, "ids": ids, "train": train, "sizes": sizes, "codes": pack(codes.astype(np.int32)),
            "words": pack(hashes), "learnt": sum(s for s, t in zip(sizes, train) if t)}


def encoded(texts: DataFrame, size: int) -> DataFrame:
    """Blocks of about ``size`` bytes from the rows ``(id, train, text)``; text is binary."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = [None if pd.isna(i) else int(i) for i in frame["id"]]
            train, content = frame["train"].tolist(), frame["text"].tolist()
            cuts = np.flatnonzero(np.diff(np.cumsum([len(t) for t in content]) // size, prepend=0)).tolist()
            for a, b in zip([0, *cuts], [*cuts, len(content)]):
                if a < b:
                    yield pd.DataFrame([encode(ids[a:b], train[a:b], content[a:b])])

    return texts.mapInPandas(read, BLOCK)


class Block:
    """Words and pairs of one block; ``keys`` are ordered by the bucket that counts them."""

    def __init__(self, row, buckets: int):
        self.codes, self.words = unpack(row.codes, np.int32), unpack(row.words, np.uint64)
        self.text = np.repeat(np.arange(len(row.sizes)), row.sizes)
        self.train = np.asarray(row.train, bool)[self.text]
        # Before the first word of a text stands the end of another, which every text has.
        self.before = np.roll(self.codes, 1)
        mixed = self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.codes]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        pairs, self.pair = np.unique(mixed & ~np.uint64(1), return_inverse=True)  # words have odd keys, pairs even ones
        keys = np.concatenate([self.words, pairs])
        bucket = (keys >> np.uint64(20)) % np.uint64(buckets)
        self.order = np.argsort(bucket, kind="stable")
        self.keys, self.bucket = keys[self.order], bucket[self.order].astype(np.int64)

    def counts(self) -> np.ndarray:
        """How often each key occurs in the training texts of the block."""
        seen = np.concatenate([np.bincount(self.codes[self.train], minlength=len(self.words)),
                               np.bincount(self.pair[self.train], minlength=len(self.keys) - len(self.words))])
        return seen[self.order]


def count_buckets(blocks: DataFrame, buckets: int) -> DataFrame:
    """``(block, bucket, totals, distinct)``: corpus counts for the keys of each block, in its own order."""
    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                block = Block(row, buckets)
                counts, found = block.counts(), np.unique(block.bucket, return_index=True)
                ends = [*found[1][1:], len(block.keys)]
                yield pd.DataFrame([{"block": row.block, "bucket": int(b), "keys": pack(block.keys[i:j]), "counts": pack(counts[i:j])}
                                    for b, i, j in zip(*found, ends)])

    def total(frame: pd.DataFrame) -> pd.DataFrame:
        keys = [unpack(k, np.uint64) for k in frame["keys"]]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, np.concatenate([unpack(c, np.int64) for c in frame["counts"]])).astype(np.int64)
        words = int(((distinct & np.uint64(1)).astype(bool) & (totals > 0)).sum())
        parts = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
        return pd.DataFrame({"block": frame["block"], "bucket": frame["bucket"], "totals": [pack(p) for p in parts],
                             "distinct": [words] + [0] * (len(parts) - 1)})

    return (blocks.select("block", "train", "sizes", "codes", "words")
            .mapInPandas(deal, "block string, bucket bigint, keys binary, counts binary")
            .groupBy("bucket").applyInPandas(total, "block string, bucket bigint, totals binary, distinct bigint"))


def context_class(count: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(count, 0).astype(float))[1]


def held_out_tally(pair: np.ndarray, context: np.ndarray, word: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Training tokens by context class and by both relative frequencies, the token itself left out of every count."""
    level = lambda part, whole: np.where(part > 0, np.rint(-GRID * np.log2(np.maximum(part, 1) / np.maximum(whole, 1))), 1023)
    cells = (context_class(context - 1) * 1024 + level(pair - 1, context - 1)) * 1024 + level(word - 1, total - 1)
    return np.unique(cells.astype(np.int64), return_counts=True)


def mixture_weights(cells: np.ndarray, counts: np.ndarray, uniform: float, steps: int = 50) -> np.ndarray:
    """For each context class the weights of pair, word and uniform share, by expectation-maximisation."""
    chance = lambda level: np.where(level == 1023, 0.0, 2.0 ** (-level / GRID))
    kind = cells // 1024 // 1024
    p = np.stack([chance(cells // 1024 % 1024), chance(cells % 1024), np.full(len(cells), uniform)], 1)
    weights = np.full((CLASSES, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5  # a context never seen says nothing
    for _ in range(steps):
        part = weights[kind] * p
        part *= (counts / part.sum(1))[:, None]
        # One imagined token of each class keeps every weight above zero.
        weights = np.stack([np.bincount(kind, part[:, i], CLASSES) for i in range(3)], 1) + np.array([0.1, 0.5, 0.4])
        weights[0, 0] = 0
        weights /= weights.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
                block: int = 1 << 23, bucket: int = 1 << 22) -> DataFrame:
    """Log10 probability of every text under a model of the texts for which ``train`` holds.

    Columns: ``id_col`` (bigint), ``n_tokens``, ``n_known`` (tokens that occur in
    training texts), ``train_tokens``, ``base_score`` (add-one unigram model) and
    ``score`` (the interpolated model).  Letters A to Z are lower-cased, words end
    at ASCII white space and every text has one end token; NULL is an empty
    text.  Repeated rows count, and are scored, as often as they stand.  Without
    training texts all words are unseen.

    ``block`` is the number of text bytes encoded together, and ``bucket`` about
    the number of tokens whose counts meet in one task.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    blocks = stored(encoded(docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(train, F.lit(False)).alias("train"),
                                        text.alias("text")), block), "model_blocks")
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)), F.sum("learnt")).first()
    buckets, total = (size[0] or 0) // bucket + 1, size[1] or 0
    totals = stored(count_buckets(blocks, buckets), "model_counts")
    distinct = totals.agg(F.sum("distinct")).first()[0] or 0

    def resolve(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = next(rows.itertuples())
        own = Block(row, buckets)
        known = np.empty(len(own.keys), np.int64)
        known[own.order] = np.concatenate([unpack(t, np.int64) for t in found.sort_values("bucket")["totals"]])
        word, pair = known[:len(own.words)], known[len(own.words):][own.pair]
        here = own.train
        cells, counts = held_out_tally(pair[here], word[own.before[here]], word[own.codes[here]], total)
        return pd.DataFrame([{"ids": row.ids, "sizes": row.sizes, "codes": row.codes, "word": pack(word), "pair": pack(pair),
                              "cells": cells.tolist(), "counts": counts.tolist()}])

    resolved = stored(blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(
        resolve, "ids array<bigint>, sizes array<int>, codes binary, word binary, pair binary, "
                 "cells array<bigint>, counts array<bigint>"), "model_tokens")
    tally = (resolved.select(F.inline(F.arrays_zip("cells", "counts"))).groupBy("cells")
             .agg(F.sum("counts").alias("n")).orderBy("cells").collect())
    uniform = 1 / (distinct + 1)
    weights = mixture_weights(np.array([r["cells"] for r in tally], np.int64), np.array([r["n"] for r in tally], float), uniform)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                codes, word, pair = unpack(row.codes, np.int32), unpack(row.word, np.int64), unpack(row.pair, np.int64)
                text, context = np.repeat(np.arange(len(row.sizes)), row.sizes), word[np.roll(codes, 1)]
                mix, own = weights[context_class(context)], word[codes]
                chance = mix[:, 0] * pair / np.maximum(context, 1) + mix[:, 1] * own / max(total, 1) + mix[:, 2] * uniform
                sums = lambda values: np.bincount(text, values, len(row.sizes))
                yield pd.DataFrame({id_col: pd.array(row.ids, "Int64"), "n_tokens": row.sizes, "n_known": sums(own > 0).astype(np.int64),
                                    "train_tokens": total, "base_score": sums(np.log10((own + 1) / (total + distinct + 1))),
                                    "score": sums(np.log10(chance))})

    return resolved.select("ids", "sizes", "codes", "word", "pair").mapInPandas(
        score, f"`{id_col}` bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a model of six folds in seven."""
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scored = score_texts(read_table(spark, base_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
