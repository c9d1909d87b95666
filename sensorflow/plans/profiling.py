"""Profiles of the long readings and of the aligned and labelled tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.ml.clusters import with_cluster
from sensorflow.operators import profile
from sensorflow.operators.sessions import occupancy_sessions
from sensorflow.plans import stages
from sensorflow.schemas import ALIGNED_SENSORS, MEASUREMENTS

_MEAN_NAMES = ("avg_co2", "avg_temp", "avg_light", "avg_humidity")


def occupancy_class_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average CO2, temperature, light and humidity in occupied and in empty rooms.

    The headline check that the label carries signal: occupied rows should show
    higher CO2 and light.  One row per non-NULL label.
    """
    return profile.class_means(stages.labelled_table(spark, tables_dir), MEASUREMENTS, _MEAN_NAMES)


def class_means_by_room(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same means per room and label: how each room responds to presence."""
    return profile.class_means(stages.labelled_table(spark, tables_dir), MEASUREMENTS, _MEAN_NAMES, by=("room",))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label (NULL is a label value here) and each label's share."""
    return profile.class_balance(stages.labelled_table(spark, tables_dir))


def daily_room_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room and UTC day: labelled rows, rows with motion, and their share."""
    rows = stages.labelled_table(spark, tables_dir).withColumn("day", F.to_date("time"))
    return profile.occupied_share(rows, ["room", "day"])


def hourly_occupancy_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of occupied rows per UTC hour of day over all rooms."""
    rows = stages.labelled_table(spark, tables_dir).withColumn("hour", F.hour("time").cast("int"))
    return profile.occupied_share(rows, ["hour"])


def pir_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each raw motion value in the aligned table, before labelling."""
    return profile.value_counts(stages.aligned_table(spark, tables_dir), "pir_value")


def profile_aligned_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min, max and NULLs of each aligned measurement.

    NaN is a value here, so a NaN makes mean, stddev and max NaN; spikes are kept.
    """
    return profile.summarize(stages.aligned_table(spark, tables_dir), [c for _, c in ALIGNED_SENSORS])


def null_audit_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the labelled table with gaps: type, missing count and fraction."""
    return profile.null_audit(stages.labelled_table(spark, tables_dir))


def null_audit_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and NaN counts of every long-readings column, to size the quarantine."""
    audit = profile.null_audit(stages.long_readings(spark, tables_dir), only_missing=False, with_nan=True)
    return audit.select("column_name", "n_missing", "n_nan", "missing_fraction")


def sensor_value_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor name: count, mean, sample stddev, min and max of raw values, NaN left out."""
    long = stages.long_readings(spark, tables_dir)
    v = F.when(~F.isnan("value"), F.col("value"))
    return long.groupBy("sensor").agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_if(F.isnan("value")).alias("n_nan"),
    )


def approx_reading_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of each sensor's values.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a sensor holding most of the rows costs no more than the others.
    The accuracy of 1000 bounds the rank error by 1/1000 of the rows.
    """
    long = stages.long_readings(spark, tables_dir)
    good = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    q = F.percentile_approx("value", [0.01, 0.5, 0.99], 1000)
    return good.groupBy("sensor").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "sensor", "n", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99")
    )


def approx_distinct_rooms_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and an approximate count of distinct rooms per UTC day (HyperLogLog++)."""
    long = stages.long_readings(spark, tables_dir).where(F.col("time").isNotNull() & F.col("room").isNotNull())
    return long.groupBy(F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.approx_count_distinct("room", 0.01).alias("approx_rooms"),
    )


def readings_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a room per sensor name (case-sensitive, extra series included)."""
    return profile.count_by(stages.long_readings(spark, tables_dir), "sensor", "room", "n_readings")


def reading_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest reading time per sensor name, plus a row (sensor NULL) for all."""
    return profile.time_range(stages.long_readings(spark, tables_dir), "time", by="sensor")


def distinct_rooms_and_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rooms and sensors overall ('all') and within each sensor's readings.

    Readings shrink to their distinct (sensor, room) pairs first, with map-side
    de-duplication, so both levels count over a table the size of the room list.
    """
    pairs = stages.long_readings(spark, tables_dir).select("sensor", "room").distinct()
    per_sensor = pairs.groupBy("sensor").agg(
        profile.distinct_count("room").alias("n_rooms"), F.lit(1).cast("long").alias("n_sensors")
    )
    overall = pairs.agg(profile.distinct_count("room").alias("n_rooms"), profile.distinct_count("sensor").alias("n_sensors"))
    return overall.select(F.lit("all").alias("scope"), "n_rooms", "n_sensors").unionByName(
        per_sensor.select(F.col("sensor").alias("scope"), "n_rooms", "n_sensors")
    )


def room_occupancy_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room, spans of occupied aligned rows no more than five minutes apart: when
    each session started and ended, how many rows it holds and its mean CO2."""
    return occupancy_sessions(stages.labelled_table(spark, tables_dir), gap_s=300)


def cluster_room_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hours of all rooms in four groups of alike CO2, temperature, light and humidity.

    An hour counts if all four sensors have a reading in it; motion is not used.
    """
    sensors = [s for s, _ in ALIGNED_SENSORS[1:]]
    readings = stages.accepted_readings(spark, tables_dir, *sensors).where(F.col("room").isNotNull())
    means = [F.avg(F.when(F.col("sensor") == F.lit(s), F.col("value"))).alias(n) for s, n in zip(sensors, _MEAN_NAMES)]
    hours = readings.groupBy("room", F.date_trunc("hour", "time").alias("hour_start")).agg(*means)
    return with_cluster(hours.dropna(subset=list(_MEAN_NAMES)), _MEAN_NAMES)
