"""Physical plans: no Python evaluation anywhere, and scans read only needed columns."""

from __future__ import annotations

import pytest

from sensorflow.plans import alignment, ingest, messages, profiling, quality, registry, splits, stages
from tests.conftest import tables


def rejected_records(spark, tables_dir):
    return messages.rejected_records(stages.messages(spark, tables_dir))


JOBS = [
    ingest.sensor_file_identity, ingest.sensor_slice, alignment.duplicate_reading_keys,
    alignment.alignment_yield_by_room, alignment.row_counts_by_stage, alignment.preview_aligned_rows,
    profiling.occupancy_class_means, profiling.class_balance, profiling.profile_aligned_readings,
    profiling.null_audit_readings, profiling.sensor_value_summary, profiling.approx_reading_quantiles,
    profiling.approx_distinct_rooms_per_day, profiling.reading_time_range, profiling.distinct_rooms_and_sensors,
    profiling.room_occupancy_sessions, quality.file_quality_report, quality.sensor_gap_report,
    quality.sensor_coverage_by_room, quality.sensor_phase_offsets, registry.floor_occupancy,
    registry.occupancy_by_room_type, registry.room_registry_mismatch, splits.time_percent_rank,
    splits.chronological_split, splits.keyed_split, messages.parse_input_messages, messages.message_rejects, rejected_records,
    messages.dedupe_input_messages, messages.late_message_report, messages.partition_offset_ranges,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, job):
    plan = plan_text(job(spark, tables("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize(
    "job, wanted, unwanted",
    [
        (profiling.readings_per_sensor, ["file_path"], ["reading", "epoch"]),
        (ingest.sensor_file_identity, ["file_path"], ["reading", "epoch"]),
        (messages.dedupe_input_messages, ["value", "timestamp"], ["key", "topic", "timestampType"]),
        (rejected_records, ["value", "offset"], ["key", "timestamp", "timestampType"]),
    ],
    ids=lambda x: getattr(x, "__name__", None),
)
def test_scans_read_only_needed_columns(spark, job, wanted, unwanted):
    plan = plan_text(job(spark, tables("sf0.001")))
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        read = line.split("ReadSchema:")[1]
        assert all(f"{c}:" in read for c in wanted), read
        assert not any(f"{c}:" in read for c in unwanted), read
