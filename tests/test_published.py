"""Audits of runs that gave an id several labels, compared with their SQL on small tables."""

import datetime as dt

import duckdb
import pytest

from segmart.functions.vectors import VECTOR_STRUCT_DDL
from segmart.plans import published

AUDITS = {
    published.silhouette_by_run: published.SILHOUETTE_BY_RUN_SQL,
    published.silhouette_euclidean: published.SILHOUETTE_EUCLIDEAN_SQL,
    published.run_cost: published.RUN_COST_SQL,
    published.centre_distance: published.CENTRE_DISTANCE_SQL,
    published.cluster_outliers: published.CLUSTER_OUTLIERS_SQL,
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("runs"))
    at = lambda minute: None if minute is None else dt.datetime(2024, 1, 1, 0, minute)
    labels = [(i, i % 3, run, at(1)) for run in ("a", "b") for i in range(12)]
    # Ids with several labels: a later one, one at the same time, one without a time, and a repeated row.
    labels += [(1, 2, "b", at(5)), (2, 0, "b", at(1)), (3, 2, "b", None), (4, 1, "b", at(1)), (5, 0, None, None)]
    spark.createDataFrame(labels, "id long, prediction int, run_id string, sent_at timestamp").write.parquet(folder + "/cluster_assignments.parquet")
    vectors = [(i, (1, None, None, [float(i % 4 * j) for j in range(11)])) for i in range(10)] + [(1, (1, None, None, [float(j) for j in range(11)])), (10, None)]
    spark.createDataFrame(vectors, "id long, stdized_features " + VECTOR_STRUCT_DDL).write.parquet(folder + "/mart_vectors.parquet")
    return folder


def test_the_map_uses_the_last_label(spark, tables):
    assert {r.id: r.prediction for r in published.cluster_map(spark, tables).collect()} == {
        i: {1: 2, 2: 2}.get(i, i % 3) for i in range(10)}
