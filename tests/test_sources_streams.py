"""File sources and sinks, and stream jobs across a stop and a restart."""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid

from pyspark.sql import functions as F

from sensorflow.operators import messages as msg
from sensorflow.operators.readings import to_long_readings
from sensorflow.schemas import LABELLED_SCHEMA, LONG_SCHEMA
from sensorflow.session import job_path
from sensorflow.sources.csv_export import export_csv, read_exported_csv
from sensorflow.sources.sensor_files import read_sensor_files, read_sensor_tree, write_sensor_tree
from sensorflow.sources.topics import TOPIC_RECORD_SCHEMA
from sensorflow.streaming import jobs
from tests.conftest import assert_same_rows


def fresh(spark, name):
    return job_path(spark, "tests", name, uuid.uuid4().hex[:8])


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def write_raw(root, room, name, lines):
    # Sensor lines passed in by the tests are made up for the test.
    folder = os.path.join(_local(root), room)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_read_sensor_files_names_room_and_sensor(spark):
    root = fresh(spark, "raw")
    write_raw(root, "007", "co2.csv", ["1700000000,400", "1700000005,NaN", "bad,1", "1700000010,"])
    write_raw(root, "AA 1.14+x", "Light.csv", ["1700000000,3.5", "1700000000,3.5"])
    write_raw(root, "Süd-Raum", "pir.csv", ["1700000000,-1"])
    long = to_long_readings(read_sensor_files(spark, root)).collect()
    rooms = sorted({(r["room"], r["sensor"]) for r in long})
    assert rooms == [("007", "co2"), ("AA 1.14+x", "Light"), ("Süd-Raum", "pir")]
    co2 = sorted((r["time"] or dt.datetime.min, r["value"]) for r in long if r["sensor"] == "co2")
    assert co2[0][0] == dt.datetime.min and co2[0][1] == 1.0
    assert any(v is not None and math.isnan(v) for _, v in co2)
    assert any(v is None for _, v in co2)
    assert sum(1 for r in long if r["sensor"] == "Light") == 2


def test_csv_tree_round_trip(spark):
    rows = [
        (dt.datetime(2025, 1, 1, 0, 0, 5), 1.5, "007", "co2"),
        (dt.datetime(2025, 1, 1, 0, 0, 5), 1.5, "007", "co2"),
        (dt.datetime(2025, 1, 1, 0, 0, 6), None, "r 1", "Light"),
        (dt.datetime(2025, 1, 1, 0, 0, 7), float("nan"), "Süd=Raum/2", "pir"),
        (dt.datetime(2025, 1, 1, 0, 0, 8), 1e-9, "x%y", "battery"),
    ]
    df = spark.createDataFrame(rows, LONG_SCHEMA)
    path = fresh(spark, "tree")
    write_sensor_tree(df, path)
    assert_same_rows(read_sensor_tree(spark, path).collect(), rows, "tree")


def test_export_round_trip_keeps_spaces_and_nulls(spark):
    rows = [(400.0, 21.5, None, float("nan"), dt.datetime(2025, 2, 3, 4, 5, 6), " padded room ", 1),
            (None, 20.0, 1.0, 2.0, dt.datetime(2025, 2, 3, 4, 5, 7), "Süd, \"quoted\"", None),
            (1.0, 2.0, 3.0, 4.0, None, "", 0)]
    df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    path = fresh(spark, "export")
    export_csv(df, path)
    assert_same_rows(read_exported_csv(spark, path).collect(), rows, "export")
    first = [f for f in os.listdir(_local(path)) if f.endswith(".csv")][0]
    with open(os.path.join(_local(path), first), encoding="utf-8") as fh:
        assert fh.readline().strip() == "co2_value,temp_value,light_value,humidity_value,time,room,label"


def _records(spark, lines, start_offset=0):
    # Message lines made up for the test.
    rows = [(None, line.encode("utf-8"), "office-input", 0, start_offset + i,
             dt.datetime(2025, 1, 1, 0, 0, 0) + dt.timedelta(minutes=start_offset + i), 0)
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_routing_stream_restart_routes_only_new_messages(spark):
    base = fresh(spark, "route")
    landing, sink, checkpoint = f"{base}/landing", f"{base}/sink", f"{base}/checkpoint"
    first = ["800,21,10,50,2025-01-01 00:00:00,A", "500,21,10,50,2025-01-01 00:00:05,A", "junk"]
    second = ["700,21,10,50,2025-01-01 00:01:00,B", "800,21,10,50,2025-01-01 00:00:00,A"]
    _records(spark, first).write.mode("append").parquet(landing)
    jobs.write_routes(jobs.threshold_routes(jobs.record_stream(spark, path=landing)), checkpoint, sink=sink)
    assert jobs.read_topic_sink(spark, sink).count() == 2
    _records(spark, second, 10).write.mode("append").parquet(landing)
    jobs.write_routes(jobs.threshold_routes(jobs.record_stream(spark, path=landing)), checkpoint, sink=sink)
    got = jobs.read_topic_sink(spark, sink).collect()
    assert sorted(tuple(r) for r in got) == [
        ("office-activity", "1.0"), ("office-activity", "1.0"), ("office-activity", "1.0"),
        ("office-no-activity", "0.0"),
    ]


def test_parse_stream_equals_batch_parse(spark):
    base = fresh(spark, "parse")
    landing = f"{base}/landing"
    lines = ["1,2,3,4,2025-01-01 00:00:00,A", "n/a,2,3,4,2025-01-01T00:00:00,B,1", "", "1,2"]
    records = _records(spark, lines)
    records.write.mode("append").parquet(landing)
    jobs.parse_to_table(jobs.record_stream(spark, path=landing), f"{base}/sink", f"{base}/ckpt")
    streamed = spark.read.parquet(f"{base}/sink").collect()
    batch = msg.parse_messages(records).drop("text").collect()
    assert_same_rows(streamed, batch, "parse")


def test_hourly_counts_accept_late_rows(spark):
    base = fresh(spark, "hourly")
    landing, sink, ckpt = f"{base}/landing", f"{base}/sink", f"{base}/ckpt"
    first = ["1,2,3,4,2025-01-05 10:00:00,A", "1,2,3,4,2025-01-05 10:30:00,A", "1,2,3,4,2025-01-05 11:00:00,B",
             "1,2,3,4,2099-01-01 00:00:00,B"]
    late = ["1,2,3,4,2025-01-01 09:00:00,B", "1,2,3,4,2025-01-02 11:10:00,A", "1,2,3,4,2025-01-05 10:59:59,A"]
    _records(spark, first).write.mode("append").parquet(landing)
    jobs.write_changelog(jobs.hourly_counts(jobs.record_stream(spark, path=landing)), sink, ckpt)
    _records(spark, late, 10).write.mode("append").parquet(landing)
    jobs.write_changelog(jobs.hourly_counts(jobs.record_stream(spark, path=landing)), sink, ckpt)
    got = {(r["room"], r["hour_start"]): r["n_messages"] for r in jobs.read_changelog(spark, sink, ["room", "hour_start"]).collect()}
    assert got == {
        ("A", dt.datetime(2025, 1, 5, 10)): 3,
        ("B", dt.datetime(2025, 1, 5, 11)): 1,
        ("A", dt.datetime(2025, 1, 2, 11)): 1,
        ("B", dt.datetime(2025, 1, 1, 9)): 1,
        ("B", dt.datetime(2099, 1, 1, 0)): 1,
    }


def test_file_ingest_stream_appends_only_new_files(spark):
    base = fresh(spark, "ingest")
    landing, sink, ckpt = f"{base}/landing", f"{base}/sink", f"{base}/ckpt"
    write_raw(landing, "A", "co2.csv", ["1700000000,1", "1700000000,1"])
    jobs.ingest_file_stream(spark, landing, sink, ckpt)
    assert spark.read.parquet(sink).count() == 2
    write_raw(landing, "B b", "pir.csv", ["1700000000,0"])
    jobs.ingest_file_stream(spark, landing, sink, ckpt)
    rows = spark.read.parquet(sink).collect()
    assert sorted((r["room"], r["sensor"]) for r in rows) == [("A", "co2"), ("A", "co2"), ("B b", "pir")]
    assert spark.read.parquet(sink).where(F.col("time").isNull()).count() == 0


def test_routes_to_unlike_sinks_per_batch(spark):
    base = fresh(spark, "each")
    landing, ckpt = f"{base}/landing", f"{base}/ckpt"
    lines = ["800,21,10,50,2025-01-01 00:00:00,A", "500,21,10,50,2025-01-01 00:00:05,A",
             "900,21,10,50,2025-01-01 00:00:10,B"]
    _records(spark, lines).write.mode("append").parquet(landing)
    writers = {
        "office-activity": lambda df: df.write.mode("append").parquet(f"{base}/activity"),
        "office-no-activity": lambda df: df.write.mode("append").json(f"{base}/no_activity"),
    }
    persisted = spark.sparkContext._jsc.getPersistentRDDs().size()
    jobs.write_routes_each(jobs.threshold_routes(jobs.record_stream(spark, path=landing)), ckpt, writers)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == persisted
    assert sorted(r["value"] for r in spark.read.parquet(f"{base}/activity").collect()) == ["1.0", "1.0"]
    assert [r["value"] for r in spark.read.json(f"{base}/no_activity").collect()] == ["0.0"]
