"""The occupancy model on a series with a planted signal, built with spark.range."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sensorflow.ml import features
from sensorflow.ml import model as occupancy
from sensorflow.operators import splits
from sensorflow.operators.align import align_sensors
from sensorflow.operators.labels import with_label
from sensorflow.operators.ranking import exact_auc
from sensorflow.session import job_path


def planted_long(spark, rooms: int = 6, ticks: int = 1920):
    """Six rooms, five-second ticks; a room is occupied in one two-minute block of 16."""
    grid = spark.range(rooms * ticks).select((F.col("id") / ticks).cast("long").alias("r"), (F.col("id") % ticks).alias("i"))
    occ = (((F.col("i") / 120).cast("long") + F.col("r")) % 16 == 0).cast("int")
    i, r = F.col("i"), F.col("r")
    values = {
        "pir": F.when(i % 2 == 0, F.lit(30.0) * occ),
        "co2": F.lit(350.0) + 2 * ((37 * i + 101 * r) % 100) + 150 * occ,
        "temperature": F.lit(22.0) + ((53 * i + 7 * r) % 97) / 50 + occ,
        "light": ((71 * i + 13 * r) % 89 + 60 * occ).cast("double"),
        "humidity": F.lit(55.0) + ((29 * i + 17 * r) % 83) / 25,
    }
    parts = []
    for sensor, value in values.items():
        parts.append(
            grid.select(
                F.timestamp_seconds(F.lit(1_740_000_000) + 5 * i).alias("time"),
                value.cast("double").alias("value"),
                F.concat(F.lit("R"), r.cast("string")).alias("room"),
                F.lit(sensor).alias("sensor"),
            ).where(F.col("value").isNotNull())
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@pytest.fixture(scope="module")
def labelled(spark):
    return with_label(align_sensors(planted_long(spark))).cache()


def test_planted_table_shape(labelled):
    assert labelled.count() == 5760
    assert labelled.where("label = 1").count() == 360


@pytest.fixture(scope="module")
def fitted(labelled):
    split = splits.random_split(labelled, (0.8, 0.2), 142).cache()
    model = occupancy.train(splits.side(split, "train"))
    return model, split


def test_model_auc_floor(fitted):
    model, split = fitted
    scored = occupancy.score(model, splits.side(split, "test"))
    auc = exact_auc(scored, "raw_score").first()["auc"]
    assert auc >= 0.95


def test_feature_width_and_unseen_rooms(spark, fitted, labelled):
    model, split = fitted
    train = splits.side(split, "train")
    k = train.select("room").distinct().count()
    assembled = features.assemble_features(labelled, train).where("status = 'ok'")
    assert len(assembled.first()["features"]) == k + 3
    unseen = labelled.limit(3).withColumn("room", F.lit("never-seen"))
    vec = features.room_one_hot(unseen, train).first()["room_vec"]
    assert vec == [0.0] * (k - 1)
    scored = occupancy.score(model, unseen).collect()
    assert len(scored) == 3 and all(0.0 <= r["probability"] <= 1.0 for r in scored)


def test_room_index_order_matches_indexer(labelled):
    train = labelled.where("room != 'R5' or time < timestamp'2025-02-19 21:30:00'")
    ours = [r["room"] for r in features.room_index(train).orderBy("room_index").collect()]
    assert ours == occupancy.fit_room_indexer(train).labels


def test_one_hot_last_room_is_zeros(labelled):
    train = labelled
    index = {r["room"]: int(r["room_index"]) for r in features.room_index(train).collect()}
    k = len(index)
    for r in features.room_one_hot(labelled.dropDuplicates(["room"]), train).collect():
        i = index[r["room"]]
        assert r["room_vec"] == [1.0 if j == i else 0.0 for j in range(k - 1)]


def test_rejected_rows_are_kept(spark, labelled):
    odd = labelled.limit(4).withColumn("co2_value", F.lit(float("nan")))
    rows = labelled.limit(10).unionByName(odd)
    out = features.assemble_features(rows, labelled).collect()
    assert len(out) == 14
    rejected = [r for r in out if r["status"] == "rejected"]
    assert len(rejected) == 4 and all(r["features"] is None for r in rejected)


def test_save_and_load_give_equal_predictions(spark, fitted):
    model, split = fitted
    path = job_path(spark, "tests", "model_roundtrip")
    occupancy.save(model, path)
    loaded = occupancy.load(path)
    test = splits.side(split, "test")
    a = occupancy.score(model, test).select("room", "time", "probability", "prediction").collect()
    b = occupancy.score(loaded, test).select("room", "time", "probability", "prediction").collect()
    assert sorted(a) == sorted(b)


def test_prediction_follows_probability(fitted):
    model, split = fitted
    for r in occupancy.score(model, splits.side(split, "test")).collect():
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)
        assert not math.isnan(r["probability"])


def test_label_index_ties_by_text(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "label int")
    got = {r["label"]: r["label_index"] for r in features.label_index(df).collect()}
    assert got == {0: 0.0, 1: 1.0}
