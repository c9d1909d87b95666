"""Boosted trees that ask for rooms without a column for each."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sensorflow.ml import boosting
from sensorflow.ml import model as occupancy
from sensorflow.operators.ranking import exact_auc
from sensorflow.schemas import MEASUREMENTS


def measured(spark, n: int, rooms: int):
    """Rows with up to 23 values a measurement; motion depends on them, on the room and on chance."""
    pick = lambda k, m: F.pmod(F.xxhash64("id", F.lit(k)), F.lit(m))
    rows = spark.range(n).select("id", F.concat(F.lit("R"), pick(9, rooms)).alias("room"), *[pick(i, 17 + 2 * i).cast("double").alias(c) for i, c in enumerate(MEASUREMENTS)])
    likely = F.col(MEASUREMENTS[0]) + F.when(F.col("room").isin("R1", "R3"), 9).otherwise(0) + F.when(F.col(MEASUREMENTS[2]) > 11, 5).otherwise(0)
    return rows.withColumn("label", (likely + pick(7, 12) > 22).cast("int"))


@pytest.mark.parametrize("depth", [2, 5])
def test_scores_equal_those_of_one_hot_trees(spark, depth):
    rows = measured(spark, 6000, 7).withColumn(MEASUREMENTS[1], F.pmod(F.xxhash64("id"), F.lit(997)) * F.col(MEASUREMENTS[3]) / 7).cache()
    ours = occupancy.score(occupancy.train(rows, depth=depth), rows).select("id", "raw_score", "probability")
    stages = [*occupancy.feature_stages(occupancy.fit_room_indexer(rows)), GBTClassifier(featuresCol=occupancy.FEATURES, labelCol="label", maxDepth=depth)]
    theirs = Pipeline(stages=stages).fit(rows).transform(rows)
    theirs = theirs.select("id", *[vector_to_array(c)[1].alias(n) for c, n in (("rawPrediction", "raw"), ("probability", "chance"))])
    apart = ours.join(theirs, "id").agg(F.count("*"), F.max(F.abs(F.col("raw_score") - F.col("raw"))), F.max(F.abs(F.col("probability") - F.col("chance")))).first()
    assert apart[0] == 6000 and apart[1] < 1e-9 and apart[2] < 1e-9


def test_a_row_takes_no_more_space_with_many_rooms(spark):
    rows = measured(spark, 120_000, 30_000).cache()
    scored = occupancy.score(occupancy.train(rows, depth=2), rows)
    assert exact_auc(scored, "raw_score").first()["auc"] > 0.9


def test_a_pass_has_no_more_tasks_than_cores(spark, monkeypatch):
    tasks, grow = [], boosting._grow
    monkeypatch.setattr(boosting, "TASK_ROWS", 10)
    monkeypatch.setattr(boosting, "_grow", lambda blocks, *more: tasks.append(blocks.getNumPartitions()) or grow(blocks, *more))
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", 4 * cores)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        occupancy.train(measured(spark, 5000, 7), depth=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert set(tasks) == {cores}
    assert boosting._tasks(10 * boosting.MOST_ROWS, 2) == 11


def _sure_score():
    """The score that 20 trees give rows which all have label 1."""
    score = 1.0
    for _ in range(19):
        score += 0.1 * 4 / (1 + math.exp(2 * score))
    return score


def test_odd_rows(spark):
    one = measured(spark, 50, 1)
    same = one.withColumns({c: F.lit(1.0) for c in MEASUREMENTS}).withColumn("label", F.lit(1))
    assert all(r["raw_score"] == pytest.approx(_sure_score()) for r in occupancy.score(occupancy.train(same), same).collect())
    far = one.withColumn(MEASUREMENTS[0], F.when(F.col("label") == 1, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    assert all(r["prediction"] == r["label"] for r in occupancy.score(occupancy.train(far), far).collect())
    gaps = one.withColumn("room", F.lit(None).cast("string"))
    assert occupancy.score(occupancy.train(gaps), gaps).count() == 50
