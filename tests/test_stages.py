"""Written stages: results stay readable, and a changed source renews what is made from it."""

from __future__ import annotations

import uuid

import pytest

from sensorflow.operators.messages import parse_messages, scorable
from sensorflow.plans import alignment, ingest, messages, quality, splits, stages
from sensorflow.session import job_path
from sensorflow.sources.tables import table_path
from sensorflow.streaming.plans import route_stream_by_threshold
from tests.conftest import assert_same_rows, tables

SENSORS = ("pir", "co2", "temperature", "light", "humidity")


def add_instants(spark, folder: str, epochs) -> None:
    lines = [(f"/data/R1/{s}.csv", e, 1.0) for e in epochs for s in SENSORS]
    spark.createDataFrame(lines, "file_path string, epoch long, reading double").write.mode("append").parquet(table_path(folder, "sensor_readings"))


@pytest.fixture
def folder(spark):
    path = job_path(spark, "tests", "tables", uuid.uuid4().hex)
    add_instants(spark, path, range(100))
    return path


def test_results_outlive_later_runs(spark, folder):
    jobs = [ingest.ingest_sensor_readings, ingest.validate_sensor_readings, alignment.align_sensor_readings,
            alignment.label_aligned_readings, splits.export_holdout_csv]
    first = [job(spark, folder) for job in jobs]
    before = [df.count() for df in first]
    for job in jobs:
        job(spark, tables("sf0.001"))
        job(spark, folder)
    assert [df.count() for df in first] == before


def test_splits_follow_the_source(spark, folder):
    assert splits.split_table(spark, folder, "keyed").count() == 100
    path = splits.split_path(spark, folder, "keyed")
    assert splits.split_path(spark, folder, "keyed") == path
    add_instants(spark, folder, range(100, 150))
    assert splits.split_table(spark, folder, "keyed").count() == 150
    alignment.align_sensor_readings(spark, folder)
    assert splits.split_path(spark, folder, "keyed") != path


def test_reports_list_the_raw_files_only_after_a_change(spark, folder, monkeypatch):
    listed = []
    real = stages.table_version
    monkeypatch.setattr(stages, "table_version", lambda *a: listed.append(a) or real(*a))
    for _ in range(3):
        assert stages.labelled_table(spark, folder).count() == 100
    assert len(listed) == 1
    add_instants(spark, folder, range(100, 120))
    assert [stages.labelled_table(spark, folder).count() for _ in range(2)] == [120, 120] and len(listed) == 2


def test_stage_counts_show_a_loss(spark, folder, monkeypatch):
    counts = lambda: {r["stage"]: r["n_rows"] for r in alignment.row_counts_by_stage(spark, folder).collect()}
    assert counts() == {"raw": 500, "long": 500, **{f"slice_{s}": 100 for s in SENSORS}, "aligned": 100, "labelled": 100}
    whole = stages.aligned_table(spark, folder)
    monkeypatch.setattr(stages, "aligned_table", lambda *_: whole.where("time > timestamp '1970-01-01 00:00:00'"))
    assert (counts()["raw"], counts()["aligned"], counts()["labelled"]) == (500, 99, 99)


def test_gaps_with_a_long_list_of_sensor_kinds(spark, folder):
    kinds = [("co2", "co2_value", 5, "ppm")] + [(f"kind{i}", f"kind{i}_value", 5, "-") for i in range(1000)]
    spark.createDataFrame(kinds, "sensor string, wide_column string, period_s int, unit string").write.parquet(table_path(folder, "sensor_kinds"))
    add_instants(spark, folder, [115, 130])
    found = quality.sensor_gap_report(spark, folder).collect()
    assert [(r["room"], r["sensor"], r["gap_s"]) for r in found] == [("R1", "co2", 16)]


def test_rejected_messages_are_written(spark):
    rejected = messages.message_rejects(spark, tables("sf0.001"))
    assert rejected.inputFiles() and "rejected_messages" in rejected.inputFiles()[0]
    records = stages.messages(spark, tables("sf0.001"))
    assert rejected.count() + scorable(parse_messages(records)).count() == records.count()


def test_routes_a_table_of_several_files(spark):
    folder = job_path(spark, "tests", "parts", uuid.uuid4().hex)
    stages.messages(spark, tables("sf0.001")).repartition(3).write.parquet(table_path(folder, "input_messages"))
    one, several = (route_stream_by_threshold(spark, d) for d in (tables("sf0.001"), folder))
    assert one.count() > 0
    assert_same_rows(several.collect(), one.select(*several.columns).collect())
