from pyspark.sql import functions as F

from segmart.llm.quality import STATISTICS, Model, document_quality, fit, paths_of, with_statistics


def test_statistics_of_odd_texts(spark):
    rows = [(1, "A b b 12!"), (2, None), (3, ""), (4, "x\nx\n\ny"), (5, " \n\t"), (6, "w " * 100000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: r.stats.asDict() for r in with_statistics(docs).collect()}
    assert got[1] == {"words": 4, "letters_per_word": 9 / 4, "capitals": 1 / 9, "digits": 2 / 9, "marks": 1 / 9, "symbols": 0,
                      "new_words": 3 / 4, "repeats": 1 / 4, "new_lines": 1}
    assert set(got[2].values()) == {0} and got[2] == got[3]
    assert got[4]["new_lines"] == 2 / 3 and got[5]["words"] == 0 and got[6]["repeats"] == 99999 / 100000


def test_tree_paths_become_rules():
    tree = """DecisionTreeClassificationModel: depth=2
  If (feature 0 <= 2.5)
   Predict: 0.0
  Else (feature 0 > 2.5)
   If (feature 3 <= 0.1)
    Predict: 1.0
   Else (feature 3 > 0.1)
    Predict: 0.0
"""
    first, fourth = STATISTICS[0], STATISTICS[3]
    assert paths_of(tree) == {((first, "<=", 2.5),), ((first, ">", 2.5),), ((fourth, "<=", 0.1), (first, ">", 2.5)),
                              ((fourth, ">", 0.1), (first, ">", 2.5))}


def test_rules_separate_and_few_remain(spark):
    rows = [("A plain sentence about nothing at all, number %d." % i, 1.0) for i in range(60)]
    rows += [("## $$ %% && ** " * (i % 7 + 1), 0.0) for i in range(60)]
    sample = spark.createDataFrame(rows, "text string, label double")
    model = fit(sample)
    scored = with_statistics(sample).select("label", model.score().alias("s")).collect()
    assert all((r.s > 0.7) == (r.label == 1) for r in scored) and 0 < len(model.weights) < 20
    assert fit(sample.where("label = 1")).weights == {} and isinstance(fit(sample.where(F.lit(False))), Model)


def test_held_out_accuracy(spark, sf001):
    scored = document_quality(spark, sf001)
    labels = spark.read.parquet(sf001 + "/labels.parquet").where("quality IS NOT NULL")
    right = scored.join(labels, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
