"""Alignment and labelling jobs, and the diagnostics of alignment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.operators.columns import count_copies
from sensorflow.operators.labels import with_label
from sensorflow.operators.nearby import align_latest
from sensorflow.operators.profile import preview, row_count
from sensorflow.plans import stages
from sensorflow.schemas import ALIGNED_COLUMNS, ALIGNED_SENSORS, LABELLED_COLUMNS
from sensorflow.session import written


def align_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the aligned table: one wide row per room and instant with all five sensors.

    The table is written anew from the raw lines, and the later jobs of this application
    read it instead of aligning again.
    """
    return stages.aligned_table(spark, tables_dir, refresh=True).select(*ALIGNED_COLUMNS)


def align_drifting_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write an aligned table that tolerates clocks which disagree by seconds.

    One row for each motion reading, with the latest reading of every other sensor that is
    no older than the sensor's sampling period; exact matching loses most such instants.
    """
    names = [s for s, _ in ALIGNED_SENSORS]
    kinds = stages.sensor_kinds(spark, tables_dir).where(F.col("sensor").isin(names)).select("sensor", "period_s")
    periods = {r["sensor"]: r["period_s"] for r in kinds.collect()}  # the five sensors
    rows = align_latest(stages.accepted_readings(spark, tables_dir, *names), periods)
    return written(rows, "aligned_drifting").select(*ALIGNED_COLUMNS)


def label_aligned_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the labelled table: motion becomes the 0/1 occupancy label and is dropped."""
    return written(stages.labelled_table(spark, tables_dir), "labelled").select(*LABELLED_COLUMNS)


def duplicate_reading_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(room, sensor, time) keys with more than one reading, and their distinct values.

    Such keys multiply aligned rows.  Distinct values ignore NULL and treat every NaN
    as one value.
    """
    return repeated_keys(stages.long_readings(spark, tables_dir))


def repeated_keys(long: DataFrame) -> DataFrame:
    """``room, sensor, time, n_rows, n_values`` of the keys that several of the long readings share.

    Readings are shuffled once, without a table of all keys in memory: those of one key are
    sorted next to each other, and only repeated keys are grouped.
    """
    keys = ["room", "sensor", "time"]
    known = F.col("room").isNotNull() & F.col("sensor").isNotNull() & F.col("time").isNotNull()
    copies = count_copies(long.select(*keys, "value")).where(known)
    same_key = Window.partitionBy("time", "room", "sensor")
    repeated = copies.withColumn("n_rows", F.sum("n").over(same_key)).where(F.col("n_rows") > 1)
    return repeated.groupBy(*keys, "n_rows").agg(F.count_distinct("value").alias("n_values"))


def _key_sensor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per (room, time) in total and per aligned sensor, NULL keys included.

    The aligned rows of a key are the product of its five per-sensor counts, so this
    one grouping answers the alignment diagnostics without running the alignment.
    """
    long = stages.long_readings(spark, tables_dir)
    counts = [F.count_if(F.col("sensor") == F.lit(s)).alias(f"n_{s}") for s, _ in ALIGNED_SENSORS]
    return long.groupBy("room", "time").agg(F.count(F.lit(1)).alias("n_all"), *counts)


def _aligned_rows(keyed: DataFrame) -> F.Column:
    product = reduce(lambda a, b: a * b, [F.col(f"n_{s}") for s, _ in ALIGNED_SENSORS])
    has_key = F.col("room").isNotNull() & F.col("time").isNotNull()
    return F.when(has_key, product).otherwise(F.lit(0))


def alignment_yield_by_room(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room: motion instants, instants with all five sensors, aligned rows and yield.

    A low yield exposes clocks that disagree or a missing series.
    """
    keyed = _key_sensor_counts(spark, tables_dir).where(F.col("time").isNotNull())
    all_five = reduce(lambda a, b: a & b, [F.col(f"n_{s}") > 0 for s, _ in ALIGNED_SENSORS])
    per_room = keyed.groupBy("room").agg(
        F.count_if(F.col("n_pir") > 0).alias("pir_times"),
        F.count_if(all_five).alias("aligned_times"),
        F.coalesce(F.sum(_aligned_rows(keyed)), F.lit(0)).cast("long").alias("aligned_rows"),
    )
    return per_room.withColumn(
        "yield", F.when(F.col("pir_times") > 0, F.col("aligned_times") / F.col("pir_times")).cast("double")
    )


def row_counts_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each stage, from raw lines to labelled rows, to show where rows are lost.

    Each stage is counted from its own table, never inferred from an earlier one.
    """
    long = stages.long_readings(spark, tables_dir)
    slices = [F.count_if(F.col("sensor") == F.lit(s)).alias(f"slice_{s}") for s, _ in ALIGNED_SENSORS]
    aligned = stages.aligned_table(spark, tables_dir)
    counts = [
        row_count(stages.raw_lines(spark, tables_dir), "raw"),
        long.agg(F.count(F.lit(1)).alias("long"), *slices),
        row_count(aligned, "aligned"),
        row_count(with_label(aligned), "labelled"),
    ]
    rows = [c.select(F.inline(F.array(*[F.struct(F.lit(n).alias("stage"), F.col(n).alias("n_rows")) for n in c.columns]))) for c in counts]
    return reduce(DataFrame.unionByName, rows)


def preview_aligned_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` aligned rows by time then room: a repeatable look at the data.

    The remaining columns break ties, so the same rows come back every time.
    Ordering plus limit plans as a per-partition top-k merged at the end, never a
    full sort of the table.
    """
    order = ["time", "room"] + [c for _, c in ALIGNED_SENSORS]
    return preview(stages.aligned_table(spark, tables_dir), n, order).select(*ALIGNED_COLUMNS)
