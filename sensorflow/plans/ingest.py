"""Ingest: raw sensor lines to long readings, file identity, validation and CSV trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.paths import room_from_path, sensor_from_path
from sensorflow.operators.readings import sensor_slice as slice_of, validate_readings
from sensorflow.plans import stages
from sensorflow.schemas import LONG_COLUMNS
from sensorflow.session import new_path, written
from sensorflow.sources.sensor_files import read_sensor_tree, write_sensor_tree


def ingest_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines to long readings ``(time, value, room, sensor)``, written as a table.

    One row per line, repeats kept; room and sensor come from the file's path and the
    epoch is read as UTC seconds.  The lines are those of the declared two-column file
    schema (see :func:`sensorflow.sources.read_sensor_files` for reading the files).
    """
    return written(stages.long_readings(spark, tables_dir).select(*LONG_COLUMNS), "long_readings")


def sensor_file_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sensor file with the room and sensor its path names, and its line count.

    Lines are counted per path first, so the path is parsed once per file rather than
    once per line.
    """
    per_file = stages.raw_lines(spark, tables_dir).groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))
    return per_file.select(
        "file_path",
        room_from_path("file_path").alias("room"),
        sensor_from_path("file_path").alias("sensor"),
        "n_lines",
    )


def validate_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every long reading with the reason it is quarantined, NULL when accepted.

    One pass writes both tables: the output is partitioned by status, so
    ``<path>/status=accepted`` is the clean long table and ``status=quarantined``
    holds the rejected rows with their reason.
    """
    validated = validate_readings(stages.long_readings(spark, tables_dir))
    path = new_path(spark, "validated_readings")
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    validated.withColumn("status", status).write.partitionBy("status").parquet(path)
    return spark.read.parquet(path).select(*LONG_COLUMNS, "reason")


def csv_tree_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write long readings as a headerless CSV tree by room and sensor, then read it back."""
    long = stages.long_readings(spark, tables_dir).where(F.col("time").isNotNull())
    path = new_path(spark, "csv_tree")
    write_sensor_tree(long, path)
    return read_sensor_tree(spark, path)


def wide_column_of(spark: SparkSession, tables_dir: str, sensor: str) -> str:
    """The aligned-table column of a sensor, from the small ``sensor_kinds`` table."""
    row = stages.sensor_kinds(spark, tables_dir).where(F.col("sensor") == sensor).select("wide_column").first()
    if row is None:
        raise KeyError(f"sensor {sensor!r} is not in sensor_kinds")
    return row["wide_column"]


def sensor_slice(spark: SparkSession, tables_dir: str, sensor: str = "co2") -> DataFrame:
    """One sensor's readings as ``(room, time, <wide column>)``, exact name, repeats kept."""
    return slice_of(stages.long_readings(spark, tables_dir), sensor, wide_column_of(spark, tables_dir, sensor))
