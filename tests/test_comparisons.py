"""Trends, left-out sensors, room models and model versions, against plain Python on the same rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.ml import model as occupancy
from sensorflow.ml import room_models
from sensorflow.operators.nearby import recent_averages
from sensorflow.plans import comparisons, splits
from tests.conftest import assert_same_rows, tables
from tests.test_decisions import SF, usable_rows


def at(second: int) -> dt.datetime:
    return dt.datetime(2025, 3, 1, 9, 50, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


@pytest.mark.parametrize("block_s", [3600, 7])
def test_recent_averages(spark, block_s):
    pick = random.Random(1)
    readings = [(at(pick.randrange(900)), pick.random() * 50, room, s) for room in "AB" for s in "cl" for _ in range(120)]
    readings += readings[:5] * 3 + [(at(70), float("inf"), "A", "c"), (at(70), float("nan"), "A", "l"), (at(70), 1.0, "A", "other")]
    readings += [(at(100), 1.0, "C", "c"), (at(110), 2.0, "C", "c"), (at(130), 4.0, "C", "c")]
    asked = [("A", t) for t in range(0, 900, 13)] * 2 + [("C", 130), ("C", 131), ("C", 100), ("D", 5)]
    expected = []
    for room, t in set(asked):
        row = [room, at(t)]
        for s in "cl":
            for back in (30, 5):
                near = [v for u, v, r, o in readings if (r, o) == (room, s) and at(t - back) <= u < at(t) and math.isfinite(v)]
                row.append(sum(near) / len(near) if near else None)
        expected.append(tuple(row))
    rows = spark.createDataFrame([(r, at(t)) for r, t in asked], "room string, time timestamp")
    long = spark.createDataFrame(readings, "time timestamp, value double, room string, sensor string")
    found = recent_averages(rows, long, {"long": 30, "short": 5}, [("c", "co2"), ("l", "light")], block_s)
    assert found.columns == ["room", "time", "co2_avg_long", "co2_avg_short", "light_avg_long", "light_avg_short"]
    assert_same_rows([(r["room"], r["time"].astimezone(dt.timezone.utc), *r[2:]) for r in found.collect()], expected)
    assert ("C", at(130), 1.5, None, None, None) in expected


def test_room_models_reach_the_least_loss(spark):
    """Rooms of noise, of clear separation, with a constant column, with one label only."""
    draw = np.random.default_rng(2)
    rooms = {}
    for room, lift in (("noise", 0.0), ("some", 1.0), ("clear", 50.0)):
        x = draw.normal(size=(150, 2)) * [3.0, 0.01] + [400.0, -2.0]
        rooms[room] = x, (lift * (x[:, 0] - 400) + draw.normal(size=150) > 1).astype(int)
    rooms["flat"] = np.column_stack([rooms["some"][0][:, 0], np.full(150, 0.1)]), rooms["some"][1]
    rows = [(room, *map(float, v), int(label)) for room, (x, y) in rooms.items() for v, label in zip(x, y)] + [("one", 1.0, 2.0, 1)] * 3
    table = spark.createDataFrame(rows, "room string, a double, b double, label int")
    models = {r["room"]: r for r in room_models.fit(table, ["a", "b"]).collect()}
    assert set(models) == set(rooms)
    for room, (x, y) in rooms.items():
        spread = x.std(axis=0, ddof=1)
        scaled = np.where(np.ptp(x, axis=0) > 0, (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1), 0)
        w = np.array(models[room]["weights"])
        slope = np.append(scaled, np.ones((150, 1)), 1).T @ (1 / (1 + np.exp(-(scaled @ w[:2] + w[2]))) - y) / 150
        # The loss is convex, so where it is level it is least.
        assert np.abs(slope + 0.01 * np.array([w[0], w[1], 0])).max() < 1e-7
    alone = room_models.fit(table.where("room = 'some'"), ["a", "b"]).first()
    assert alone["weights"] == pytest.approx(models["some"]["weights"])
    scores = room_models.score(spark.createDataFrame([models["some"]], "room string, weights array<double>, means array<double>, deviations array<double>"), table, ["a", "b"])
    assert scores.count() == 150


def test_room_report(spark):
    split = splits.split_table(spark, tables(SF), "keyed").where("label is not null")
    split = split.where(occupancy.usable(split))
    counts = {(r["room"], r["split"]): r["count"] for r in split.groupBy("room", "split").count().collect()}
    rows = comparisons.train_room_models(spark, tables(SF)).collect()
    assert {r["room"] for r in rows} == {room for room, _ in counts} and len({r["room"] for r in rows}) == len(rows)
    assert all((r["n_train"], r["n_test"]) == (counts.get((r["room"], "train"), 0), counts.get((r["room"], "test"), 0)) for r in rows)
    known = [r["room_auc"] for r in rows if r["room_auc"] is not None]
    assert known and all(0 <= x <= 1 for x in known)


def test_ablation_keeps_the_same_rows(spark):
    fold = lambda r: int(hashlib.md5(f"142|{r['room']}|{r['time']:%Y-%m-%d %H}".encode()).hexdigest()[:8], 16) % 3
    folds = [fold(r) for r in usable_rows(spark)]
    rows = comparisons.sensor_ablation_report(spark, tables(SF)).collect()
    assert [r["left_out"] for r in rows] == ["none", "co2_value", "temp_value", "light_value", "humidity_value", "room"]
    assert {(r["n_train"], r["n_test"]) for r in rows} == {(len(folds) - folds.count(0), folds.count(0))}
    assert rows[0]["auc_loss"] == 0 and all(r["auc_loss"] == rows[0]["auc"] - r["auc"] for r in rows)


def test_trends_help_where_the_label_follows_them(spark):
    """Made-up rows whose label only the course of CO2 tells."""
    pick = random.Random(3)
    made = [(pick.uniform(400, 900), pick.choice([-1, 1]) * pick.uniform(10, 50), "AB"[i % 2], "train" if i % 4 else "test") for i in range(400)]
    table = spark.createDataFrame([(*m, int(m[1] > 0)) for m in made], "co2_value double, rise double, room string, split string, label int")
    found = comparisons.compare_features(table, {"present": comparisons.Features(["co2_value"]), "trend": comparisons.Features(["co2_value", "rise"])})
    assert (found.n_train, found.n_test) == (300, 100)
    assert found.auc["trend"] > 0.99 > 0.7 > found.auc["present"]
    alone = comparisons.compare_features(table.where("label = 1"), {"present": comparisons.Features(["co2_value"])})
    assert alone.auc == {} and set(alone.models) == {"present"}
    assert comparisons.compare_features(table.where("false"), {"present": comparisons.Features(["co2_value"])})[2:] == ({}, {})


def test_trend_report(spark):
    ranked = splits.time_percent_rank(spark, tables(SF)).where("label is not null")
    ranked = ranked.where(occupancy.usable(ranked))
    n_train, n = ranked.agg(F.count_if(F.col("rank") <= 0.8), F.count(F.lit(1))).first()
    rows = comparisons.train_trend_model(spark, tables(SF)).collect()
    assert [tuple(r)[:3] for r in rows] == [("present", n_train, n - n_train), ("trend", n_train, n - n_train)]
    assert all(0 <= r["auc"] <= 1 for r in rows)
