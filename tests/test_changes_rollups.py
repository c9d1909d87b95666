"""Occupancy changes and hourly summaries that arrive in pieces equal those of everything at once."""

from __future__ import annotations

import datetime as dt
import random

from sensorflow.session import use_utc
from sensorflow.streaming import changes, rollups
from tests.conftest import assert_same_rows

LONG = "time timestamp, value double, room string, sensor string"


def at(second: int) -> dt.datetime:
    return dt.datetime(2025, 3, 1, 22, 0, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


def utc(row) -> tuple:
    return tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in row)


def expected_changes(rows) -> list:
    states, out = {}, []
    for room, time, prediction in rows:
        states[room, time] = max(prediction, states.get((room, time), 0.0))
    last = {}
    for (room, time), state in sorted(states.items()):
        if last.get(room) != state:
            out.append((room, time, "office-activity" if state else "office-no-activity"))
        last[room] = state
    return out


def test_changes_with_late_and_repeated_messages(spark, tmp_path):
    """Each batch is a run of its own, so the stream stops and goes on from its checkpoint."""
    use_utc(spark)
    pick = random.Random(1)
    rows = [(room, at(60 * pick.randrange(400)), float(pick.random() < 0.3)) for room in ("A", "a", "B") for _ in range(150)]
    # An hour that begins as the one before ended, one time with both predictions, and a room with one message.
    rows += [("C", at(3500), 1.0), ("C", at(3700), 1.0), ("C", at(3700), 0.0), ("C", at(9000), 0.0), ("D", at(0), 0.0)]
    rows += rows[:40]
    pick.shuffle(rows)
    schema = "room string, time timestamp, prediction double"
    landing, sink = str(tmp_path / "in"), str(tmp_path / "out")
    for n in range(3):
        spark.createDataFrame(rows[n::3], schema).coalesce(1).write.mode("append").parquet(landing)
        changes.report_changes(spark.readStream.schema(schema).parquet(landing), sink, str(tmp_path / "check"), state_partitions=2)
        so_far = [r for i in range(n + 1) for r in rows[i::3]]
        assert_same_rows(map(utc, changes.read_changes(spark, sink).collect()), expected_changes(so_far))


def expected_rollups(rows) -> list:
    hours = {}
    for time, value, room, sensor in set(rows):
        if time is not None and value is not None and value == value:
            hours.setdefault((room, sensor, time.replace(minute=0, second=0)), []).append((time, value))
    mean = lambda v: sum(v) / len(v)
    return [(*k, len(v), mean([x for _, x in v]), min(x for _, x in v), max(x for _, x in v), max(t for t, _ in v)) for k, v in hours.items()]


def test_rollups_do_not_depend_on_deliveries(spark, tmp_path):
    use_utc(spark)
    pick = random.Random(2)
    rows = [(at(pick.randrange(20000)), float(pick.randrange(5)), room, s) for room in ("A", "a", None) for s in ("co2", "battery") for _ in range(60)]
    rows += [(None, 1.0, "A", "co2"), (at(3), None, "A", "co2"), (at(3), float("nan"), "E", "co2"), (at(9), 1.0, "A", "co2"), (at(9), 2.0, "A", "co2")]
    rows += rows[:50]
    frame = lambda part: spark.createDataFrame(part, LONG)
    for division in range(2):
        pick.shuffle(rows)
        path = str(tmp_path / str(division))
        parts = [rows[:100], rows[100:110], [], rows[90:]]
        for n, part in enumerate(parts):
            rollups.add_delivery(frame(part), n, path)
        assert_same_rows(map(utc, rollups.read_rollups(spark, path).collect()), expected_rollups(rows))
        rollups.add_delivery(frame(parts[1]), 1, path)  # a delivery that is repeated after a failure
        rollups.add_delivery(frame(rows), 4, path)  # and the same lines under a new number
        assert_same_rows(map(utc, rollups.read_rollups(spark, path).collect()), expected_rollups(rows))


def test_rollups_of_a_stream(spark, tmp_path):
    use_utc(spark)
    rows = [(at(600 * i), float(i), "A", "co2") for i in range(20)]
    landing, path = str(tmp_path / "in"), str(tmp_path / "out")
    for part in (rows[::2], rows[::3], rows):
        spark.createDataFrame(part, LONG).coalesce(1).write.mode("append").parquet(landing)
        rollups.maintain_rollups(spark.readStream.schema(LONG).parquet(landing), path, str(tmp_path / "check"))
    assert_same_rows(map(utc, rollups.read_rollups(spark, path).collect()), expected_rollups(rows))
