import random
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segmart.llm import alignment
from segmart.llm.alignment import Aligner, ByteTokenizer, align, byte_level_tokens, default_bytes_file, link_counts, link_scores
from segmart.llm.common import ROW
from segmart.llm.pieces import Encoder, default_model, read_file

# Made-up parts of texts, with white space of all kinds and names of special tokens.
PARTS = ["word", "Word's", " ", "  ", "\n", "\t", " \n ", "é", "日本", "🙂", "▁", "<|endoftext|>", "</s>", "<0x41>", "12", "3.5", "　", "\x1c", "\0", "..."]


def plain(text):
    """Groups and links from the whole lists of token ends."""
    a_file = Tokenizer.from_file(default_bytes_file())
    a_file.encode_special_tokens = True
    b_file = sentencepiece.SentencePieceProcessor(model_file=default_model())
    entries = a_file.get_vocab()
    a_bytes = dict(zip(entries.values(), byte_level_tokens(list(entries))))
    b_bytes = lambda i: bytes([int(b_file.id_to_piece(i)[3:5], 16)]) if b_file.is_byte(i) else b_file.id_to_piece(i).replace("▁", " ").encode()

    def of(text):
        a, b = a_file.encode(" " + text, add_special_tokens=False).ids, b_file.encode(text)
        if not text or any(b"".join(x) != (" " + text).encode() for x in (map(a_bytes.__getitem__, a), map(b_bytes, b))):
            return 0, 0, "", []
        ends, at = {}, 0
        for i, token in enumerate(a, 1):
            at += len(a_bytes[token])
            ends[at] = i
        groups, links, at, i, j = [], [], 0, 0, 0
        for m, token in enumerate(b, 1):
            at += len(b_bytes(token))
            if at in ends:
                groups.append(",".join(map(str, a[i:ends[at]])) + "|" + ",".join(map(str, b[j:m])))
                i, j = ends[at], m
                links.append((a[i - 1], token))
        return len(a), len(b), ";".join(groups), links

    return of(text) if isinstance(text, str) else [of(t or "") for t in text]


def test_windows_give_the_groups_of_whole_texts(monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 300)  # the memory starts afresh many times
    aligner = Aligner(read_file(default_bytes_file()).decode(), Encoder(read_file(default_model())))
    pick = random.Random(3)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 15))) for _ in range(800)]
    for text, want in zip(texts, plain(texts)):
        a, b, groups, links = aligner.align(text)
        assert (a, b, groups, [(link >> 32, link & 0xFFFFFFFF) for link in links.tolist()]) == want, text


def test_link_counts_cover_all_texts(spark):
    texts = ["one two three", "one two three", "two one", None, "", "a ▁ b", "x" * 5000 + " end"]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], f"text string, {ROW} long").repartition(3)
    found = docs.select(ROW, align(F.col("text")).alias("aligned")).select(ROW, "aligned.links")
    counts = link_counts(found)
    want = plain(texts)
    n = Counter(link for *_, links in want for link in links)
    most = {b: max(n[p] for p in n if p[1] == b) for _, b in n}
    assert {(r.link >> 32, r.link & 0xFFFFFFFF): (r.n, r.best) for r in counts.collect()} == {p: (n[p], n[p] == most[p[1]]) for p in n}
    assert {r[ROW]: (r.n_best, r.count_sum) for r in link_scores(found, counts).collect()} == {
        i: (sum(n[p] == most[p[1]] for p in links), sum(n[p] for p in links)) for i, (*_, links) in enumerate(want) if links}
    assert docs.limit(0).select(align(F.col("text"))).count() == 0


def test_every_token_is_encoded_as_by_its_definition():
    own, given = ByteTokenizer(read_file(default_bytes_file()).decode()), Tokenizer.from_file(default_bytes_file())
    given.encode_special_tokens = True
    texts = [token.decode(errors="ignore") for token in own.tokens]
    assert [own.encode(t).tolist() for t in texts] == [e.ids for e in given.encode_batch(texts, add_special_tokens=False)]


def test_no_links_at_all(spark):
    docs = spark.createDataFrame([(None, 1), ("", 2)], f"text string, {ROW} long")
    links = docs.select(ROW, align(F.col("text")).alias("aligned")).select(ROW, "aligned.links")
    assert link_scores(links, link_counts(links)).count() == 0
