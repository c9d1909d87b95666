"""Jobs over all readings move each of them once, and count copies before that."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sensorflow.operators.align import align_sensors
from sensorflow.operators.columns import count_copies
from sensorflow.plans.alignment import repeated_keys
from sensorflow.plans.quality import file_quality
from sensorflow.schemas import ALIGNED_SENSORS

START = datetime(2025, 1, 6, tzinfo=timezone.utc)
LONG = "time timestamp, value double, room string, sensor string"
RAW = "file_path string, epoch long, reading double"


def shuffles(df) -> int:
    """Exchanges of the plan before any of it has run."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_alignment_shuffles_readings_once(spark):
    rows = [(START + timedelta(seconds=t), float(i), "A", s) for t in range(3) for i, (s, _) in enumerate(ALIGNED_SENSORS) if t != 1 or i]
    out = align_sensors(spark.createDataFrame([*rows, rows[0]], LONG))
    assert shuffles(out) == 1
    assert sorted(r["time"].second for r in out.collect()) == [0, 0, 2]


def test_repeated_keys_shuffle_readings_once(spark):
    nan = math.nan
    values = {0: [1.0], 1: [1.0, 1.0], 2: [1.0, 2.0, None], 3: [nan, nan, 3.0], 4: [None, None], 5: [0.0, -0.0]}
    rows = [(START + timedelta(seconds=t), v, "A", "co2") for t, vs in values.items() for v in vs]
    rows += [(None, 1.0, "A", "co2")] * 2 + [(START, 1.0, None, "co2")] * 2
    out = repeated_keys(spark.createDataFrame(rows, LONG).repartition(3))
    assert {r["time"].second: (r["n_rows"], r["n_values"]) for r in out.collect()} == {1: (2, 1), 2: (3, 2), 3: (3, 2), 4: (2, 0), 5: (2, 1)}
    assert shuffles(repeated_keys(spark.createDataFrame(rows, LONG))) == 1


def test_file_quality_shuffles_lines_once(spark):
    nan = math.nan
    lines = [(1, 5.0), (1, 5.0), (2, 5.0), (2, 6.0), (2, 7.0), (3, None), (3, 1.0), (4, nan), (4, nan), (5, nan), (5, 1.0), (6, None), (6, None)]
    lines += [(None, 1.0), (None, 1.0), (None, 2.0), (None, None), (None, None), (7, 0.0), (7, -0.0)]
    df = spark.createDataFrame([("/x/A/co2.csv", e, r) for e, r in lines], RAW)
    found = file_quality(df.repartition(3)).first().asDict()
    assert found == {
        "file_path": "/x/A/co2.csv", "n_lines": 20, "n_null_epoch": 5, "n_null_reading": 5, "n_nan_reading": 3,
        "n_repeated": 6, "n_conflicting": 2, "first_epoch": 1, "last_epoch": 7,
    }
    # The second one moves a row for each file and task.
    assert shuffles(file_quality(df)) == 2


def test_copies_are_counted_before_they_move(spark):
    rows = spark.range(0, 50_000, 1, 1).select((F.col("id") % 2).alias("x"), F.lit(None).cast("double").alias("y"))
    counted = count_copies(rows).collect()
    assert sum(r["n"] for r in counted) == 50_000
    assert len(counted) <= 20
