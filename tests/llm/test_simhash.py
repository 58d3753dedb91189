import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from segmart.llm import simhash
from segmart.llm.simhash import fingerprint_of, near_duplicates, near_fingerprints
from segmart.operators.components import components


def brute_components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for u, v in links:
        a, b = root(u), root(v)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (5, 6), (6, 5), (5, 6)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "u bigint, v bigint")).collect()))
    links = [pair for pair in links if pair[0] != pair[1]]
    want = brute_components({n for pair in links for n in pair}, links)
    assert got == want
    assert components(spark.createDataFrame([], "u bigint, v bigint")).count() == 0


def test_fingerprint_follows_its_definition():
    text = "One two\tTHREE four  five one two three four é"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint_of(text.encode(), 4) % 2**64 == want
    assert fingerprint_of(b"A b", 4) % 2**64 == xxhash.xxh64_intdigest(b"a b", 42)
    assert fingerprint_of(None, 4) == fingerprint_of(b" \n", 4) == 0


def test_every_near_pair_is_found(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-2**63, 2**63 - 1, 300)
    prints = {int(x) for x in base}
    for x in base[:150]:
        flips = rng.choice(64, rng.integers(1, 7), replace=False)
        prints.add(int(np.int64(x) ^ np.array([sum(1 << int(b) for b in flips)], np.uint64).view(np.int64)[0]))
    rows = list(enumerate(sorted(prints)))
    for distance in (0, 2, 4):
        got = {tuple(sorted(r)) for r in near_fingerprints(
            spark.createDataFrame(rows, "node bigint, fingerprint bigint"), distance).collect()}
        assert got == {(i, j) for i, x in rows for j, y in rows[i + 1:] if ((x ^ y) % 2**64).bit_count() <= distance}


def test_probes_are_never_broadcast(spark):
    prints = spark.range(9).select(F.col("id").alias("node"), F.col("id").alias("fingerprint"))
    plan = near_fingerprints(prints, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_group_copies_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in rng.integers(0, 5000, 3000)]
    texts = [" ".join(words[:600]), " ".join(words[:600]).upper(), " ".join(words[:599] + ["other"]),
             " ".join(words[700:1300]), None, "", "x", "X ", " ".join(words * 20)]
    rows = [(10 + i, t, "lang") for i, t in enumerate(texts)] + [(10, texts[0], None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    got = near_duplicates(docs).collect()
    links = [(a.doc_id, b.doc_id) for a in got for b in got if ((a.fingerprint ^ b.fingerprint) % 2**64).bit_count() <= 4]
    want = brute_components({r.doc_id for r in got}, links)
    assert len(got) == len(rows) and all(r.component_id == want[r.doc_id] for r in got)
    by = {r.doc_id: r.component_id for r in got}
    assert by[10] == by[11] == by[12] == 10 and by[14] == by[15] == 14 and by[16] == by[17] == 16
    assert near_duplicates(docs.where(F.lit(False))).count() == 0


def test_texts_without_an_id_connect_others(spark):
    """A chain of fingerprints whose middle one has no id: its ends share a class all the same."""
    docs = spark.createDataFrame([(7, 0b0), (None, 0b1111), (3, 0b11111111), (None, -1), (7, 1 << 40)], "doc_id long, value long")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "fingerprint", lambda text, words: text.cast("bigint"))
        got = {r.fingerprint: r.component_id for r in near_duplicates(docs, text_col="value").collect()}
    assert got == {0b0: 3, 0b1111: 3, 0b11111111: 3, -1: None, 1 << 40: 3}


def test_busy_nodes(spark):
    links = [(0, i) for i in range(1, 2500)] + [(i, i + 5000) for i in range(1, 50)] + [(9000, 9001)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "u bigint, v bigint")).collect()))
    assert set(got.values()) == {0, 9000} and got[5049] == 0 and len(got) == 2551
