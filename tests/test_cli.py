"""Command-line entries for batch jobs and streams."""

from __future__ import annotations

import os
import uuid

from sensorflow.__main__ import jobs, main
from sensorflow.session import job_path
from sensorflow.sources.sensor_files import read_sensor_files
from sensorflow.streaming.__main__ import main as stream_main
from tests.conftest import tables


def test_job_list_holds_only_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "occupancy_class_means" in names and "route_stream_by_threshold" in names
    assert "saved_model" not in names and "split_table" not in names
    assert set(names) == set(jobs())


def test_run_job_to_parquet(spark):
    out = job_path(spark, "tests", "cli", uuid.uuid4().hex[:8])
    assert main(["class_balance", tables("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() >= 1


def test_stream_runner_once(spark):
    base = job_path(spark, "tests", "cli-stream", uuid.uuid4().hex[:8])
    spark.read.parquet(os.path.join(tables("sf0.001"), "input_messages.parquet")).write.parquet(f"{base}/landing")
    args = ["route", "--source", f"{base}/landing", "--sink", f"{base}/sink", "--checkpoint", f"{base}/ckpt", "--once"]
    assert stream_main(args) == 0
    assert spark.read.parquet(f"{base}/sink").count() > 0


def test_reader_can_infer_types(spark):
    root = job_path(spark, "tests", "infer", uuid.uuid4().hex[:8])
    folder = os.path.join(root[len("file:"):] if root.startswith("file:") else root, "R1")
    os.makedirs(folder)
    # Sensor lines made up for the test.
    with open(os.path.join(folder, "co2.csv"), "w", encoding="utf-8") as fh:
        fh.write("1700000000,400.5\n1700000005,401\n")
    rows = read_sensor_files(spark, root, schema=None).collect()
    assert sorted((r["epoch"], r["reading"]) for r in rows) == [(1700000000, 400.5), (1700000005, 401.0)]
