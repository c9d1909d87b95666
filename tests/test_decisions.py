"""Forecasting, tuning, routing thresholds and clusters: each report against what it is made from."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorflow.ml.clusters import with_cluster
from sensorflow.plans import messages, model, profiling, splits, stages
from sensorflow.streaming.plans import replay_holdout_stream
from tests.conftest import tables

SF = "sf0.01"


def usable_rows(spark):
    rows = stages.labelled_table(spark, tables(SF)).withColumn("s", F.unix_seconds("time")).collect()
    good = lambda v: v is not None and v == v
    return [r for r in rows if r["label"] is not None and all(map(good, r[:4]))]


def auc(pairs) -> float | None:
    high, low = [s for s, y in pairs if y], [s for s, y in pairs if not y]
    wins = sum((a > b) + (a == b) / 2 for a in high for b in low)
    return wins / (len(high) * len(low)) if high and low else None


def test_forecast_counts_and_baseline(spark):
    motion = stages.accepted_readings(spark, tables(SF), "pir").select("room", F.unix_seconds("time"), "value").collect()
    last, seen = {}, {}
    for room, second, value in motion:
        last[room] = max(last.get(room, 0), second)
        if value > 0:
            seen.setdefault(room, set()).add(second)
    rows = [r for r in usable_rows(spark) if last.get(r["room"], 0) - r["s"] >= 600]
    target = lambda r: int(any(r["s"] + i in seen.get(r["room"], ()) for i in range(1, 601)))
    times = sorted(r["s"] for r in rows)
    before = {s: i for i, s in reversed(list(enumerate(times)))}
    test = [r for r in rows if before[r["s"]] / (len(rows) - 1) > 0.8]
    start = min(r["s"] for r in test)
    n_train = sum(r["s"] < start - 600 for r in rows)
    got = model.forecast_room_occupancy(spark, tables(SF)).collect()
    assert len(got) == 1 and 0 <= got[0]["auc"] <= 1
    assert tuple(got[0])[:3] == (n_train, len(test), sum(map(target, test)))
    assert got[0]["baseline_auc"] == pytest.approx(auc([(r["label"], target(r)) for r in test]))


def test_tuning_keeps_hours_together_and_takes_the_best_depth(spark):
    size = [0, 0, 0]
    for r in usable_rows(spark):
        size[int(hashlib.md5(f"142|{r['room']}|{r['time']:%Y-%m-%d %H}".encode()).hexdigest()[:8], 16) % 3] += 1
    rows = model.tune_occupancy_model(spark, tables(SF)).collect()
    assert [(r["max_depth"], r["fold"]) for r in rows] == [(d, f) for d in (3, 5, 7) for f in range(3)]
    assert all((r["n_train"], r["n_test"]) == (sum(size) - size[r["fold"]], size[r["fold"]]) for r in rows)
    mean = {d: sum(r["auc"] for r in rows if r["max_depth"] == d) for d in (3, 5, 7)}
    assert {r["max_depth"] for r in rows if r["chosen"]} == {max(mean, key=lambda d: (mean[d], -d))}


def test_thresholds_count_what_scoring_says(spark):
    flags = {}
    for r in stages.messages(spark, tables(SF)).select("partition", "offset", "value").collect():
        parts = (r["value"] or b"").decode("utf-8", "replace").split(",")
        if len(parts) > 6 and parts[6].strip(" ") in ("0", "1"):
            flags[r["partition"], r["offset"]] = parts[6].strip(" ") == "1"
    scored = [(r["probability"], flags[r["partition"], r["offset"]]) for r in messages.score_messages_batch(spark, tables(SF)).collect() if (r["partition"], r["offset"]) in flags]
    report = messages.routing_threshold_report(spark, tables(SF)).collect()
    assert [r["threshold_pct"] for r in report] == list(range(5, 100, 5)) and scored
    for r in report:
        count = [sum((p > r["threshold_pct"] / 100) == up and m == moves for p, m in scored) for up, moves in ((True, True), (True, False), (False, True), (False, False))]
        assert list(r[1:5]) == count
        assert r["precision"] == (count[0] / sum(count[:2]) if sum(count[:2]) else None) and r["recall"] == count[0] / (count[0] + count[2])


def test_replayed_routes_agree_with_batch_scores(spark):
    rows = replay_holdout_stream(spark, tables(SF)).collect()
    got = {(r["label"], r["topic"]): r["n_messages"] for r in rows}
    assert len(got) == len(rows)
    expected = Counter((r["label"], "office-activity" if r["prediction"] else "office-no-activity") for r in model.score_holdout_batch(spark, tables(SF)).collect())
    broken = [r for r in splits.export_holdout_csv(spark, tables(SF)).collect() if any(v is None or v != v for v in r[:4])]
    expected += Counter((r["label"], None) for r in broken)
    assert got == expected and broken


def check_clusters(rows, columns, k):
    """Every row is nearest to its own cluster's mean, in standard scores."""
    n, scores = len(rows), {}
    for c in columns:
        mean = sum(r[c] for r in rows) / n
        spread = (sum((r[c] - mean) ** 2 for r in rows) / max(1, n - 1)) ** 0.5
        scores[c] = [(r[c] - mean) / spread if spread else 0.0 for r in rows]
    points, groups = list(zip(*scores.values())), {}
    for p, r in zip(points, rows):
        groups.setdefault(r["cluster"], []).append(p)
    means = {g: [sum(x) / len(ps) for x in zip(*ps)] for g, ps in groups.items()}
    far = lambda p, q: sum((a - b) ** 2 for a, b in zip(p, q)) ** 0.5
    assert len(groups) == min(k, len(set(points))) and set(groups) <= set(range(k))
    assert all(far(p, means[g]) >= 0.99 * far(p, means[r["cluster"]]) - 1e-9 for p, r in zip(points, rows) for g in means)


def test_room_hours_are_with_their_nearest_mean(spark):
    found = profiling.cluster_room_conditions(spark, tables(SF))
    assert found.columns == ["room", "hour_start", "avg_co2", "avg_temp", "avg_light", "avg_humidity", "cluster"]
    rows = found.collect()
    assert len({(r["room"], r["hour_start"]) for r in rows}) == len(rows) > 0
    check_clusters(rows, found.columns[2:6], 4)


@pytest.mark.parametrize("values", [[], [1], [1, 1, 1], [1, 2], [1, 1, 2, 3], [1, 2, 3, 4, 4, 4], [1] * 50 + [2] * 50 + [1000, 1001]])
def test_clusters_of_few_or_equal_rows(spark, values):
    table = spark.createDataFrame([(float(v), 7.0) for v in values], "a double, b double")
    rows = with_cluster(table, ["a", "b"]).collect()
    assert sorted(r["a"] for r in rows) == sorted(map(float, values))
    assert len({(r["a"], r["cluster"]) for r in rows}) == len(set(values))
    if values:
        check_clusters(rows, ["a", "b"], 4)


def test_no_empty_cluster_among_random_rows(spark):
    pick = random.Random(9)
    table = spark.createDataFrame([(pick.gauss(0, 1), pick.gauss(0, 9), pick.random() ** 9) for _ in range(400)], "a double, b double, c double")
    check_clusters(with_cluster(table, ["a", "b", "c"]).collect(), ["a", "b", "c"], 4)
