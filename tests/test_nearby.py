"""Readings compared with others of their room that are close in time, against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from sensorflow.operators import nearby
from sensorflow.operators.columns import repeat_rows
from sensorflow.operators.ranking import exact_auc, exact_auc_by, greatest_distance
from tests.conftest import assert_same_rows

LONG = "time timestamp, value double, room string, sensor string"
SENSORS = (("pir", "p"), ("co2", "c"), ("light", "l"))


def at(second: int) -> dt.datetime:
    return dt.datetime(2025, 3, 1, 9, 50, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


@pytest.mark.parametrize("block_s", [3600, 7])
def test_latest_readings_within_tolerance(spark, block_s):
    pick = random.Random(1)
    rows = {(room, s, t): pick.random() for room in "AB" for s, _ in SENSORS for t in range(-60, 1300) if pick.random() < 0.15}
    rows |= {("C", "pir", 100): 1.0, ("C", "co2", 95): 2.0, ("C", "light", 97): 3.0}  # exactly as old as is allowed
    rows |= {("D", "pir", 100): 1.0, ("D", "co2", 94): 2.0, ("D", "light", 97): 3.0}  # a second too old
    rows |= {("E", "pir", 100): 1.0, ("E", "co2", 101): 2.0, ("E", "light", 100): 3.0}  # later than the motion reading
    table = [(at(t), v, room, s) for (room, s, t), v in rows.items()]
    table += [(at(100), 0.5, "C", "co2"), (at(95), -2.0, "C", "co2"), (None, 1.0, "A", "pir"), (at(3), None, "A", "pir"), (at(3), 1.0, None, "pir")]
    rows["C", "co2", 100] = 0.5
    tolerance, expected = {"co2": 5, "light": 3}, []
    for (room, s, t), v in rows.items():
        latest = {o: max((u for u in range(t - n, t + 1) if (room, o, u) in rows), default=None) for o, n in tolerance.items()}
        if s == "pir" and None not in latest.values():
            expected.append((v, rows[room, "co2", latest["co2"]], rows[room, "light", latest["light"]], at(t), room))
    found = nearby.align_latest(spark.createDataFrame(table, LONG), tolerance, SENSORS, block_s)
    assert found.columns == ["p", "c", "l", "time", "room"]
    got = [(*r[:3], r["time"].astimezone(dt.timezone.utc), r["room"]) for r in found.collect()]
    assert_same_rows(got, expected)
    assert {r[4] for r in got} == {"A", "B", "C"}


@pytest.mark.parametrize("block_s", [3600, 250])
def test_spikes_by_neighbours(spark, block_s):
    pick = random.Random(2)
    rows = [(at(5 * i), pick.choice([20.0, 20.5, 21.0, 21.5, 579.0 if i % 40 == 0 else 20.0]), "A", "t") for i in range(300)]
    rows += [(at(5000 + 10 * i), 3.0 if i != 7 else 3.1, "A", "flat") for i in range(20)]
    rows += [(at(9000), 7.0, "A", "alone"), (at(0), 1.0, "B", "pair"), (at(300), 9.0, "B", "pair"), (at(601), 5.0, "B", "pair")]
    rows += rows[:3] * 4 + [(at(100), 579.0, "B", "often")] * 50 + [(at(90 + i), 20.0 + i, "B", "often") for i in range(9)]
    expected = []
    for time, value, room, sensor in rows:
        near = [v for t, v, r, s in rows if (r, s) == (room, sensor) and abs((t - time).total_seconds()) <= 300]
        median = statistics.median(near)
        spread = statistics.median(abs(v - median) for v in near)
        expected.append((time, value, room, sensor, median, abs(value - median) > 14.826 * spread))
    found = nearby.with_spikes(spark.createDataFrame(rows, LONG), block_s=block_s).collect()
    assert_same_rows([(r["time"].astimezone(dt.timezone.utc), *r[1:]) for r in found], expected)
    spikes = {(r["value"], r["sensor"]) for r in found if r["is_spike"]}
    assert (579.0, "t") in spikes and (3.1, "flat") in spikes and "alone" not in {s for _, s in spikes}


@pytest.mark.parametrize("block_s", [3600, 11])
def test_next_motion(spark, block_s):
    pick = random.Random(3)
    rows = [(room, pick.randrange(900)) for room in "AB" for _ in range(80)] + [("C", 0), ("C", 1)]
    motion = [(room, pick.randrange(900)) for room in "AB" for _ in range(12)] + [("C", 0), ("C", 31)]
    frame = lambda pairs: spark.createDataFrame([(r, at(t)) for r, t in pairs], "room string, time timestamp")
    expected = {(r, at(t)): int(any(m == r and t < u <= t + 30 for m, u in motion)) for r, t in rows}
    got = nearby.next_motion(frame(rows), frame(motion), 30, block_s).collect()
    assert {(r["room"], r["time"].astimezone(dt.timezone.utc)): r["moves"] for r in got} == expected and len(got) == len(expected)
    assert expected["C", at(0)] == 0 and expected["C", at(1)] == 1


def test_rows_are_repeated_in_pieces(spark):
    table = spark.createDataFrame([("a", 7), ("b", 3), ("c", 1), ("d", 0)], "x string, n long")
    for piece in (1, 3, 100):
        assert sorted(r["x"] for r in repeat_rows(table, "n", piece).collect()) == list("aaaaaaabbbc")


def test_auc_of_groups_equals_that_of_each(spark):
    pick = random.Random(4)
    rows = [(g, pick.randrange(9) / 4, int(pick.random() < 0.3)) for g in "xyz" for _ in range(60)] + [("one", 1.0, 1), ("x", float("nan"), 1), ("x", None, 0)]
    table = spark.createDataFrame(rows, "g string, s double, label int")
    got = {r["g"]: tuple(r)[1:] for r in exact_auc_by(table, ["g"], "s", buckets=3).collect()}
    for g in ("x", "y", "z", "one"):
        assert got[g] == pytest.approx(tuple(exact_auc(table.where(f"g = '{g}'"), "s").first()))


def test_distance_of_distributions(spark):
    pick = random.Random(5)
    left = [("a", pick.gauss(0, 1) // 0.1) for _ in range(200)] + [("b", 1.0), ("b", 2.0), ("c", 1.0), ("d", 5.0), ("d", float("nan"))]
    right = [("a", pick.gauss(0.5, 2) // 0.1) for _ in range(90)] + [("b", 2.0), ("b", 1.0), ("c", 3.0), ("d", None)]
    frame = lambda rows: spark.createDataFrame(rows, "g string, value double")
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    a, b = ([v for g, v in side if g == "a"] for side in (left, right))
    truth = max(abs(share(a, x) - share(b, x)) for x in a + b)
    for first, second in ((left, right), (right, left)):
        got = {r["g"]: r["distance"] for r in greatest_distance(frame(first), frame(second), "g", buckets=4).collect()}
        assert got == {"a": pytest.approx(truth), "b": 0.0, "c": 1.0, "d": None}
