import random

from pyspark.sql import functions as F

from segmart.llm.decontamination import Items, align, find_passages, letters


def fewest_edits(item, text):
    """Plain dynamic programme: edits between ``item`` and the nearest piece of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def noisy(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        i = rng.randrange(len(text))
        rng.choice([lambda: text.pop(i), lambda: text.insert(i, "z"), lambda: text.__setitem__(i, "z")])()
    return "".join(text)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(1, 8))) for _ in range(n))


def test_alignment_equals_plain_edit_distance():
    rng = random.Random(1)
    for _ in range(40):
        item = words(rng, 8)
        text = words(rng, 4) + noisy(rng, item, rng.randint(0, 6)) + words(rng, 4)
        got, _ = align(letters(item), letters(text), -len(item), len(text) + len(item))
        assert got == fewest_edits(item, text)


def test_finds_every_passage_within_the_budget():
    rng = random.Random(2)
    texts = [words(rng, rng.randint(4, 50)) for _ in range(20)]
    items = Items(list(range(20)), texts, 10, 0.08)
    for _ in range(60):
        i, before = rng.randrange(20), words(rng, rng.randint(0, 30))
        text = before + noisy(rng, texts[i], rng.randint(0, int(items.budget[i]) + 3)) + words(rng, rng.randint(0, 30))
        want = {j for j, t in enumerate(texts) if fewest_edits(t, text) <= items.budget[j]}
        got = items.find([None, text, ""])[1]
        assert {m["item_id"] for m in got} == want
        for m in got:
            assert fewest_edits(texts[m["item_id"]], text[m["start"]:m["end"]]) == m["edits"]


def test_documents_keep_rows_and_columns(spark):
    item = "What is the capital of the country that lies north of the great lake?"
    rows = [(1, "x y. WHAT is\nthe capital of the  country that lies north of the great lake? z", "a"), (1, item, "a"),
            (2, "nothing of the kind is said in this text", None), (3, None, "b"), (None, item + item, "b"), (4, "", "c"),
            (5, "word " * 30000 + item, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, item_id string")
    bench = spark.createDataFrame([(7, item), (7, item), (8, None), (None, item), (9, "short"), (10, "")], "item_id bigint, text string")
    got = sorted(find_passages(docs, bench).collect(), key=lambda r: (r.doc_id or 0, r.text or ""))
    assert len(got) == len(rows)
    assert [(r.doc_id, [(p.item_id, p.edits) for p in r.passages]) for r in got] == [
        (None, [(7, 0), (7, 0)]), (1, [(7, 0)]), (1, [(7, 1)]), (2, []), (3, []), (4, []), (5, [(7, 0)])]
    assert all((r.text[p.start:p.end].lower().split() == item.lower().split()) for r in got for p in r.passages)
    assert find_passages(docs, bench, block=50).where(F.size("passages") > 0).count() == 4
    assert find_passages(docs, bench.where(F.lit(False))).where(F.size("passages") > 0).count() == 0
    assert find_passages(docs.where(F.lit(False)), bench).count() == 0


def test_blocks_of_a_large_benchmark_are_compared_one_at_a_time(spark, capsys):
    items = [f"item {i} asks how many {w} there are in box number {i * 7919}" for i, w in enumerate(["pears", "nuts", "figs"] * 2)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    rows = [(1, " and ".join(items[:4])), (1, items[5]), (None, items[5]), (None, None), (2, "nothing of the kind")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    whole, parts = find_passages(docs, bench), find_passages(docs, bench, block=50)
    parts.explain()
    assert "EvalPython" not in capsys.readouterr().out  # no block is left in the plan
    assert parts.schema.names == whole.schema.names
    found = lambda df: sorted((str(r.doc_id), str(r.text), sorted(map(tuple, r.passages))) for r in df.collect())
    assert found(parts) == found(whole)
