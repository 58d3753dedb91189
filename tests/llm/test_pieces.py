import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from segmart.llm import pieces
from segmart.llm.pieces import Encoder, compiled_rules, decode, default_model, encode, message_fields, read_file

# Made-up parts of texts: ligatures, compatibility forms, marks, control characters and names of special pieces.
PARTS = ["a", "b", " ", "  ", "\n", "\t", "é", "é", "ﬁ", "Ⅳ", "▁", "日本", "\0", "<s>", "<0x41>", "the", "ｱﾊﾟ", "　", "🙂", "​"]


def number(value):
    out = b""
    while value > 127:
        out, value = out + bytes([value & 127 | 128]), value >> 7
    return out + bytes([value])


def model_with(rule, squeeze):
    """The given model with another normaliser."""
    made = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    charmap = message_fields(message_fields(made)[3][0]).get(2, [b""])[0]
    spec = b"\x12" + number(len(charmap)) + charmap + b"\x20" + bytes([squeeze])
    return read_file(default_model()) + b"\x1a" + number(len(spec)) + spec


@pytest.mark.parametrize("rule, squeeze", [("identity", 0), ("identity", 1), ("nmt_nfkc", 0), ("nmt_nfkc", 1), ("nfkc_cf", 1)])
def test_ids_are_those_of_the_library(rule, squeeze):
    model = model_with(rule, squeeze)
    own, library = Encoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    pick = random.Random(7)
    for _ in range(1500):
        text = "".join(pick.choices(PARTS, k=pick.randint(0, 12)))
        ids, bounds = own.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert len(bounds) == len(ids) + 1 and (np.diff(bounds) >= 0).all() and bounds[-1] <= len(text.encode())


def test_spans_give_the_source_of_each_piece():
    own = Encoder(model_with("nmt_nfkc", 0))
    text = "ﬁne Ⅳ  日本 ét"
    ids, bounds = own.encode(text)
    source = text.encode()
    spans = [source[start:end].decode() for start, end in zip(bounds, bounds[1:])]
    assert "".join(spans) == text
    assert dict(zip(map(own.plain.id_to_piece, ids.tolist()), spans))["▁IV"] == " Ⅳ"


def test_long_texts_are_cut_between_words_only(monkeypatch):
    own, text = Encoder(read_file(default_model())), "several  words, and x" * 400 + " " + "y" * 3000
    whole = own.encode(text)
    monkeypatch.setattr(pieces, "BLOCK", 100)
    for a, b in zip(whole, own.encode(text)):
        assert a.tolist() == b.tolist()


def test_no_character_map_has_no_rules():
    assert compiled_rules(b"") == {}


def test_columns_encode_and_decode(spark):
    rows = [(1, "Some text here", 5), (1, "Some text here", 5), (None, None, None), (3, "", 0), (4, "日本 \0<s>", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = docs.select("*", encode(F.col("text")).alias("pieces")).select("*", decode(F.col("pieces.ids")).alias("back")).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    assert [r["pieces"]["ids"] for r in got] == [library.encode(t or "") for _, t, _ in rows]
    assert [r["back"] for r in got] == [library.decode(library.encode(t or "")) for _, t, _ in rows]
    assert encode_nothing(docs) == 0


def encode_nothing(docs):
    return docs.limit(0).select(encode(F.col("text"))).count()
