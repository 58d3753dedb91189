"""Matching the labels of consecutive clustering runs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmart.operators.joins import attach_small
from segmart.operators.runs import run_labels, run_times
from segmart.sources.tables import store


def best_matching(gain: np.ndarray) -> list[tuple[int, int]]:
    """Pairs ``(row, column)`` with the greatest total gain, each row and column in one pair at most; pairs without gain are left out.

    Rows are added one by one, each along the cheapest path of exchanges (the
    Hungarian method with prices for rows and columns).
    """
    if gain.shape[0] > gain.shape[1]:
        return [(i, j) for j, i in best_matching(gain.T)]
    rows, columns = gain.shape
    row_price, column_price = np.zeros(rows), np.zeros(columns + 1)
    owner = np.full(columns + 1, -1)  # the last column is where a new row waits
    for row in range(rows):
        owner[columns], at = row, columns
        cheapest, back, seen = np.full(columns, np.inf), np.full(columns, columns), np.zeros(columns + 1, bool)
        while owner[at] >= 0:
            seen[at] = True
            cost = -gain[owner[at]] - row_price[owner[at]] - column_price[:-1]
            better = ~seen[:-1] & (cost < cheapest)
            cheapest[better], back[better] = cost[better], at
            open_costs = np.where(seen[:-1], np.inf, cheapest)
            next_at = int(open_costs.argmin())
            step = open_costs[next_at]
            row_price[owner[seen]] += step
            column_price[seen] -= step
            cheapest[~seen[:-1]] -= step
            at = next_at
        while at != columns:
            owner[at], at = owner[back[at]], back[at]
    return [(int(owner[j]), j) for j in range(columns) if owner[j] >= 0 and gain[owner[j], j] > 0]


def stable_labels(assignments: DataFrame) -> DataFrame:
    """Per run and label: the label of the run before that it continues, and a number that stays the same from run to run.

    Consecutive runs are matched so that as many ids as possible keep their
    number; labels without a common id are never matched.  The first run keeps
    its labels, and a label that continues none gets a number not used before.
    Only counts per pair of labels reach a task as a whole.
    """
    times = run_times(assignments)
    order = times.select("run_id", (F.count("*").over(Window.partitionBy(F.lit(0))) - F.col("run_rank")).alias("n"))
    labels = store(attach_small(run_labels(assignments).select("run_id", "id", "prediction"), order, ["run_id"], salt_by=["id"]), "run_labels")
    before = labels.select("id", (F.col("n") + 1).alias("n"), F.col("prediction").alias("previous"))
    shared = labels.join(before, ["id", "n"]).groupBy("n", "previous", "prediction").agg(F.count("*").alias("n_common"))

    def match(cells: pd.DataFrame) -> pd.DataFrame:
        table = cells.pivot(index="previous", columns="prediction", values="n_common").fillna(0)
        pairs = best_matching(table.to_numpy(float))
        return pd.DataFrame({"n": cells["n"].iloc[0], "previous": [table.index[i] for i, _ in pairs],
                             "prediction": [table.columns[j] for _, j in pairs],
                             "n_common": [int(table.iat[i, j]) for i, j in pairs]})

    pairs = shared.groupBy("n").applyInPandas(match, "n bigint, previous int, prediction int, n_common bigint")
    nodes = store(labels.select("run_id", "n", "prediction").distinct().join(pairs, ["n", "prediction"], "left"), "label_pairs")
    # Follow each label back to the first of its chain, twice as far every time.
    links = nodes.select("n", "prediction", F.when(F.col("previous").isNotNull(), F.col("n") - 1).otherwise(F.col("n")).alias("first_n"),
                         F.coalesce("previous", "prediction").alias("first"))
    while True:
        links = store(links, "label_chains")
        ahead = links.select(F.col("n").alias("first_n"), F.col("prediction").alias("first"), F.col("first_n").alias("far_n"), F.col("first").alias("far"))
        further = links.join(ahead, ["first_n", "first"])
        if not further.where("far_n < first_n").limit(1).count():
            break
        links = further.select("n", "prediction", F.col("far_n").alias("first_n"), F.col("far").alias("first"))
    starts = links.where("n = first_n AND prediction = first").select("first_n", "first")
    used = starts.where("first_n = 0").agg(F.max("first")).first()[0] or 0
    new = F.row_number().over(Window.partitionBy(F.col("first_n") == 0).orderBy("first_n", "first")) + F.lit(used)
    numbers = starts.withColumn("stable_label", F.when(F.col("first_n") == 0, F.col("first")).otherwise(new).cast("int"))
    return (nodes.join(links, ["n", "prediction"]).join(numbers, ["first_n", "first"])
            .select("run_id", "prediction", F.col("previous").alias("previous_prediction"),
                    F.coalesce("n_common", F.lit(0).cast("bigint")).alias("n_common"), "stable_label"))
