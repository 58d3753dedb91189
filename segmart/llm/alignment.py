"""Aligning the tokens of two tokenizers that cut the same texts differently.

Both tokenizers encode a whole text.  Where a token of each ends before tokens that
start with a space, and both have covered the same bytes, the text is split into
windows of a few token ids.  The same windows come up again and again, so that
the alignment of each is worked out once and looked up by its ids after that.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmart.llm.common import ROW, bounded_slices, numbered
from segmart.llm.pieces import SPACE, Encoder, default_model, lists, read_file
from segmart.sources.tables import read_table

ALIGNED = "struct<n_a:int,n_b:int,groups:string,links:array<bigint>>"
REMEMBERED = 500_000  # windows kept in a task before it starts afresh


def default_bytes_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# How a byte-level tokenizer cuts a text before it joins bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_tokens(entries: list[str]) -> list[bytes]:
    """The bytes of entries of a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return [bytes([byte[c] for c in entry]) for entry in entries]


class ByteTokenizer:
    """A byte-level BPE tokenizer read from its JSON definition.

    A merge is known by its result here.  That is the same as by its pair,
    because a token's own bytes are always joined in the same order, whatever stands around them.
    """

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        merged = dict.fromkeys("".join(pair) for pair in pairs)
        entries = [entry for entry in model["vocab"] if len(entry) == 1] + list(merged)
        tokens = byte_level_tokens(entries)
        self.ids = np.array([model["vocab"][entry] for entry in entries], np.int32)
        self.tokens = [b""] * (max(model["vocab"].values()) + 1)
        for i, token in zip(self.ids, tokens):
            self.tokens[i] = token
        self.ranks = tiktoken.Encoding("bytes", pat_str=PATTERN, special_tokens={},
                                       mergeable_ranks={token: rank for rank, token in enumerate(tokens)})

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``; names of special tokens are plain text."""
        return self.ids[self.ranks.encode_to_numpy(text, disallowed_special=())]


class Aligner:
    """Groups the tokens of two tokenizers, A (byte-level) and B (SentencePiece), between their shared ends."""

    def __init__(self, definition: str, encoder: Encoder):
        self.a, self.b = ByteTokenizer(definition), encoder
        size = encoder.plain.piece_size()
        self.tokens = self.a.tokens, [bytes([int(p[3:5], 16)]) if encoder.plain.is_byte(i) else p.encode().replace(SPACE, b" ")
                                      for i, p in enumerate(map(encoder.plain.id_to_piece, range(size)))]
        self.lengths = [np.array([len(t) for t in tokens]) for tokens in self.tokens]
        self.spaced = [np.array([t.startswith(b" ") for t in tokens]) for tokens in self.tokens]
        self.known: dict[bytes, tuple[str, bytes]] = {}

    def window(self, key: bytes) -> tuple[str, bytes] | None:
        """The groups of a window as text, and the pairs of tokens that end together; None if A and B differ in a byte."""
        ids = memoryview(key).cast("i").tolist()
        a, b = ids[:ids.index(-1)], ids[ids.index(-1) + 1:]
        tokens_a, tokens_b = [self.tokens[0][i] for i in a], [self.tokens[1][i] for i in b]
        if b"".join(tokens_a) != b"".join(tokens_b):
            return None
        groups, links, ids_a, ids_b, ahead = "", array("q"), "", "", 0  # bytes that A is ahead of B
        rest = zip(b, tokens_b)
        for i, token in zip(a, tokens_a):
            ids_a += f",{i}"
            ahead += len(token)
            while ahead > 0:
                j, token = next(rest)
                ids_b += f",{j}"
                ahead -= len(token)
            if not ahead:
                groups += f";{ids_a[1:]}|{ids_b[1:]}"
                links.append(i << 32 | j)
                ids_a = ids_b = ""
        return groups[1:], links.tobytes()

    def align(self, text: str) -> tuple[int, int, str, np.ndarray]:
        """Numbers of tokens of A and B, their groups and their links; nothing where the tokens don't spell the text."""
        nothing = 0, 0, "", np.array([], np.int64)
        ids = [self.a.encode(" " + text), self.b.encode(text)[0]]
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self.lengths, ids)]
        size = len(text.encode()) + 1
        if not text or any(not len(end) or end[-1] != size for end in ends):
            return nothing
        before_space = [end[:-1][spaced[i[1:]]] for end, spaced, i in zip(ends, self.spaced, ids)]
        shared = np.append(np.intersect1d(*before_space, assume_unique=True), size)
        # Write the ids of each window in one piece, those of A, -1, then those of B, whose bytes are its key.
        (a, b), order = [np.searchsorted(end, shared) + 1 for end in ends], np.arange(len(shared))
        first = [np.append(0, end[:-1]) for end in (a, b)]
        keys = np.full(a[-1] + b[-1] + len(shared), -1, np.int32)
        keys[np.arange(a[-1]) + np.repeat(first[1] + order, a - first[0])] = ids[0]
        keys[np.arange(b[-1]) + np.repeat(a + order + 1, b - first[1])] = ids[1]
        cuts, keys = (4 * (a + b + order + 1)).tolist(), keys.tobytes()
        windows = list(map(keys.__getitem__, map(slice, [0, *cuts], cuts)))
        if len(self.known) > REMEMBERED:
            self.known = {}
        found = list(map(self.known.get, windows))
        for i in [i for i, known in enumerate(found) if known is None]:
            found[i] = self.known[windows[i]] = self.known.get(windows[i]) or self.window(windows[i])
            if found[i] is None:
                return nothing
        groups, links = zip(*found)
        return len(ids[0]), len(ids[1]), ";".join(groups), np.frombuffer(b"".join(links), np.int64)


def align(text: Column, bytes_file: str | None = None, model: str | None = None) -> Column:
    """Tokens of every text under two tokenizers, grouped between the places where both end one.

    A is the byte-level tokenizer of ``bytes_file`` and encodes the text after a
    space; B is the SentencePiece ``model``, which adds that space itself.
    ``groups`` lists the ids of each group as ``a1,a2|b1``, separated by ``;``.
    ``links`` holds, for each group, the ids of the tokens that end it, as
    ``a * 2**32 + b``.  NULL and empty texts have no tokens, nor have texts that either tokenizer changes.
    """
    with open(bytes_file or default_bytes_file(), encoding="utf-8") as file:
        definition = file.read()
    encoder = Encoder(read_file(model or default_model()))

    @F.arrow_udf(ALIGNED)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(definition, encoder)
        for batch in batches:
            for texts in bounded_slices(batch, 1 << 20):
                *counts, groups, links = zip(*[aligner.align(t or "") for t in texts.to_pylist()])
                columns = [pa.array(c, pa.int32()) for c in counts] + [pa.array(groups, pa.string()), lists(links, pa.int64())]
                yield pa.StructArray.from_arrays(columns, names=["n_a", "n_b", "groups", "links"])

    return aligned(text.cast("string"))


def link_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in column ``links``: ``link``, ``n``, and whether ``n`` is its B id's ``best``.

    Of two tokens that end together, one ends with all the bytes of the other.
    The vocabularies hold a few such pairs for each token, so the table stays that small for any corpus.
    """
    counts = links.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    most = counts.groupBy((F.col("link") % (1 << 32)).alias("b")).agg(F.max("n").alias("most"))
    return (counts.withColumn("b", F.col("link") % (1 << 32)).join(most, "b")
            .select("link", "n", (F.col("n") == F.col("most")).alias("best")))


def link_scores(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``n_best`` and ``count_sum`` of the ``links`` of every ``_row`` that has any, by the table of ``link_counts``."""
    each = rows.select(ROW, F.explode("links").alias("link")).join(F.broadcast(counts), "link")
    return each.groupBy(ROW).agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))


def document_alignment(spark: SparkSession, base_dir: str, bytes_file: str | None = None, model: str | None = None) -> DataFrame:
    """Every document's aligned tokens: their numbers, a digest of the groups, and how usual its links are in all documents."""
    docs = read_table(spark, base_dir, "documents")
    found = docs.select("doc_id", align(F.col("text"), bytes_file, model).alias("aligned"))
    long = lambda name: F.col(f"aligned.{name}").cast("bigint").alias(name)
    found = numbered(found.select(
        "doc_id", long("n_a"), long("n_b"), F.size("aligned.links").cast("bigint").alias("n_links"),
        F.when(F.col("aligned.n_a") > 0, F.sha2("aligned.groups", 256)).otherwise("").alias("groups_sha256"),
        F.col("aligned.links").alias("links")), "token_links")
    scores = link_scores(found, link_counts(found))
    return found.drop("links").join(scores, ROW, "left").fillna(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
