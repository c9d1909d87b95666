"""Long readings: one row per sensor reading, keyed by room, sensor and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.paths import path_end, room_from_end, sensor_from_end
from sensorflow.schemas import LONG_COLUMNS


def to_long_readings(raw_lines: DataFrame) -> DataFrame:
    """Raw lines ``(file_path, epoch, reading)`` as ``(time, value, room, sensor)``.

    One row per line, repeats kept.  The epoch is read as seconds since 1970 UTC,
    NULL stays NULL and NaN readings are kept.  Room and sensor come from the path.
    """
    return raw_lines.select("epoch", "reading", path_end("file_path").alias("end")).select(
        F.timestamp_seconds("epoch").alias("time"),
        F.col("reading").alias("value"),
        room_from_end("end").alias("room"),
        sensor_from_end("end").alias("sensor"),
    )


def sensor_slice(long_readings: DataFrame, sensor: str, value_name: str) -> DataFrame:
    """One sensor's rows (exact, case-sensitive name) as ``(room, time, <value_name>)``."""
    return long_readings.where(F.col("sensor") == F.lit(sensor)).select(
        "room", "time", F.col("value").alias(value_name)
    )


def validation_reason() -> F.Column:
    """The first failing check of a long reading, or NULL when it is usable."""
    return (
        F.when(F.col("time").isNull(), F.lit("null_time"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.isnan("value"), F.lit("nan_value"))
    )


def validate_readings(long_readings: DataFrame) -> DataFrame:
    """Every reading with a ``reason`` column: NULL when accepted, else why it is quarantined.

    There are no range or name checks: spikes, negative motion readings and extra
    series such as ``battery`` are accepted.
    """
    return long_readings.select(*LONG_COLUMNS, validation_reason().alias("reason"))


def split_validated(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted long readings, quarantined readings with their reason)."""
    accepted = validated.where(F.col("reason").isNull()).select(*LONG_COLUMNS)
    quarantined = validated.where(F.col("reason").isNotNull())
    return accepted, quarantined
