"""SentencePiece encoding that keeps the place of every piece in the original text.

A text is first normalised by the rules of the model's compiled character map, the
longest matching rule at every place, and each byte of the result remembers the
source byte that it came from.  The library then cuts the normalised text into
pieces, whose ends are traced back to spans of bytes in the original text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmart.llm.common import bounded_slices
from segmart.sources.tables import read_table

SPACE = "▁".encode()  # stands for a space in pieces
BLOCK = 1 << 20  # longer texts are encoded in blocks of about this many bytes
PIECES = "struct<ids:array<int>,bounds:array<int>>"


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def message_fields(message: bytes) -> dict[int, list]:
    """Values of a serialised protocol-buffer message by field number."""
    fields, at = {}, 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            value = number()
        else:
            size = number() if tag & 7 == 2 else {1: 8, 5: 4}[tag & 7]
            value, at = message[at:at + size], at + size
        fields.setdefault(tag >> 3, []).append(value)
    return fields


def compiled_rules(charmap: bytes) -> dict[str, bytes]:
    """All rules of a compiled character map: a double-array trie, then the replacements, each ended by a zero byte.

    A trie unit holds its label in the low byte, whether a value follows in bit
    8, and the distance to its children in the bits from 10 (shifted by 8 more if bit 9 is set).
    """
    if not charmap:
        return {}
    size = 4 + int.from_bytes(charmap[:4], "little")
    units, replacements = np.frombuffer(charmap[4:size], "<u4").astype(np.int64), charmap[size:]
    children = lambda at: at ^ (units[at] >> 10 << ((units[at] >> 9 & 1) * 8))
    labels, rules = np.arange(1, 256), {}
    keys, at = [b""], children(np.array([0]))
    while keys:
        to = at[:, None] ^ labels
        valid = to < len(units)
        node, label = np.nonzero(valid & ((units[np.where(valid, to, 0)] & 0x800000FF) == labels))
        found = to[node, label]
        keys, at = [keys[n] + bytes([l + 1]) for n, l in zip(node, label)], children(found)
        for i in np.nonzero(units[found] >> 8 & 1)[0]:
            start = int(units[at[i]] & 0x7FFFFFFF)
            rules[keys[i].decode()] = replacements[start:replacements.index(b"\0", start)]
    return rules


class Encoder:
    """A SentencePiece model that normalises texts itself and knows where its pieces came from."""

    def __init__(self, model: bytes):
        fields = message_fields(model)
        merged = lambda number: message_fields(b"".join(fields.get(number, [])))
        flag = lambda spec, number, default: bool(spec.get(number, [default])[-1])
        norm, trainer = merged(3), merged(2)
        self.prefix, self.squeeze, self.escape = flag(norm, 3, True), flag(norm, 4, True), flag(norm, 5, True)
        self.prefix_last = flag(trainer, 24, False)
        self.rules = compiled_rules(norm.get(2, [b""])[-1])
        pieces = [message_fields(piece) for piece in fields[1]]
        self.symbols = {p[1][0].decode(): p[1][0] for p in pieces if p.get(3, [1])[0] == 4}  # defined by the user: never changed
        self.starts = self.rule_starts()
        # The same model for texts that are normalised already: a later field replaces an earlier one.
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=model + b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00")
        self.lengths = np.array([1 if p.get(3, [1])[0] == 6 else len(p[1][0]) for p in pieces])
        self.unknown = self.plain.unk_id()
        # No piece leads over the end of a word, so long texts may be cut there.
        self.divisible = (self.plain.piece_to_id(SPACE.decode()) != self.unknown
                          and not any(re.search("[^▁]▁", p[1][0].decode()) for p in pieces))

    def rule_starts(self) -> re.Pattern | None:
        """Matches wherever a rule or symbol may apply: single characters, and the first two of longer ones."""
        keys = [*self.rules, *self.symbols]
        any_of = lambda chars: "[" + "".join(map(re.escape, sorted(chars))) + "]"
        single, longer = {k for k in keys if len(k) == 1}, [k for k in keys if len(k) > 1]
        parts = [any_of(single)] if single else []
        if longer:
            parts.append(any_of({k[0] for k in longer}) + "(?=" + any_of({k[1] for k in longer}) + ")")
        self.longest = max(map(len, keys), default=0)
        return re.compile("|".join(parts)) if self.rules else None

    def mapped(self, text: str) -> tuple[bytes, np.ndarray]:
        """``text`` after the character map, and the source byte of each of its bytes and of its end."""
        parts, origins, done, byte, at = [], [], 0, 0, 0

        def copy(upto: int) -> None:
            nonlocal byte
            parts.append(text[done:upto].encode())
            origins.append(np.arange(byte, byte + len(parts[-1])))
            byte += len(parts[-1])

        while self.starts and (hit := self.starts.search(text, at)):
            at = hit.start()
            prefixes = [text[at:at + n] for n in range(self.longest, 0, -1)]
            source = next((p for table in (self.symbols, self.rules) for p in prefixes if p in table), None)
            if source is None:
                at += 1
                continue
            copy(at)
            parts.append(self.symbols.get(source, self.rules.get(source)))
            origins.append(np.full(len(parts[-1]), byte))
            byte += len(source.encode())
            done = at = at + len(source)
        copy(len(text))
        return b"".join(parts), np.concatenate([*origins, [byte]])

    def normalised(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text that is cut into pieces, and the source byte of each of its bytes and of its end."""
        result, origin = self.mapped(text)
        if self.squeeze:  # drop leading spaces and all but the first of several
            space = np.frombuffer(result, np.uint8) == 32
            keep = ~(space & np.concatenate([[True], space[:-1]]))
            result, origin = np.frombuffer(result, np.uint8)[keep].tobytes(), origin[np.append(keep, True)]
        if not result:
            return b"", origin
        if self.prefix and not self.prefix_last:
            result, origin = b" " + result, np.append(origin[0], origin)
        mark = b" "
        if self.escape:
            width = np.ones(len(origin), np.int64)
            width[:-1][np.frombuffer(result, np.uint8) == 32] = len(SPACE)
            result, origin, mark = result.replace(b" ", SPACE), np.repeat(origin, width), SPACE
        if self.squeeze:
            while result.endswith(mark):
                result = result[:-len(mark)]
            origin = origin[:len(result) + 1]
        if self.prefix and self.prefix_last:
            result, origin = result + mark, np.append(origin, np.full(len(mark), origin[-1]))
        return result, origin

    def ids(self, normalised: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of a normalised text, and the number of its bytes in each piece."""
        found, start = [], 0
        while start < len(normalised) or not found:
            end = len(normalised)
            if self.divisible and end - start > BLOCK:
                cut = re.compile(b"(?<!" + SPACE + b")" + SPACE).search(normalised, start + BLOCK)
                end = cut.start() if cut else end
            found.append(self.plain.encode_as_numpy(normalised[start:end]))
            start = end
        ids = np.concatenate(found)
        lengths = self.lengths[ids]
        if (ids == self.unknown).any():  # an unknown piece is as long as its text
            lengths = np.array([1 if self.plain.is_byte(int(i)) else len(p.encode())
                                for i, p in zip(ids, self.plain.encode(normalised.decode(), out_type=str))])
        return ids, lengths

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids, and the places in the UTF-8 form of ``text`` where they begin and end: piece i covers bytes ``bounds[i]`` to ``bounds[i + 1]``.

        The space that the model puts before a text has no bytes.  Pieces made from
        one replaced character share it: the last one holds its bytes, the others are empty.
        """
        normalised, origin = self.normalised(text)
        ids, lengths = self.ids(normalised)
        return ids, origin[np.append(0, np.cumsum(lengths))]


def lists(rows: list[np.ndarray], kind: pa.DataType = pa.int32()) -> pa.ListArray:
    """Integer arrays as an Arrow list column."""
    offsets = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(rows), kind))


def encode(text: Column, model: str | None = None) -> Column:
    """``ids`` and ``bounds`` of the pieces of every text, exactly as the library encodes it.

    ``model`` is the path of the model file on the Spark driver.  Piece i covers
    the bytes from ``bounds[i]`` to ``bounds[i + 1]`` of the UTF-8 text.  NULL and
    empty texts have no pieces; texts of any length are encoded whole.
    """
    encoder = Encoder(read_file(model or default_model()))  # built once and sent to the tasks

    @F.arrow_udf(PIECES)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in bounded_slices(batch, 1 << 20):
                found = [encoder.encode(t or "") for t in texts.to_pylist()]
                yield pa.StructArray.from_arrays([lists(column) for column in zip(*found)], names=["ids", "bounds"])

    return pieces(text.cast("string"))


def decode(ids: Column, model: str | None = None) -> Column:
    """The text that each list of piece ids stands for; NULL and empty lists give an empty text."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=read_file(model or default_model()))

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in bounded_slices(batch, 1 << 18):
                yield pa.array(processor.decode([row or [] for row in rows.to_pylist()], num_threads=1), pa.string())

    return texts(ids)


def document_pieces(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: digests of its piece ids and of the text they give.

    ``n_bytes`` is the part of the original text that the pieces cover.
    """
    docs = read_table(spark, base_dir, "documents")
    encoded = docs.select("doc_id", encode(F.col("text"), model).alias("pieces"))
    return encoded.select(
        "doc_id", F.size("pieces.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("pieces.ids"), model), 256).alias("decoded_sha256"),
        F.element_at("pieces.bounds", -1).cast("bigint").alias("n_bytes"))
