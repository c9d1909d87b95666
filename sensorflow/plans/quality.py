"""Data-quality reports on raw sensor files and long readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.operators.columns import count_copies
from sensorflow.operators.nearby import with_spikes
from sensorflow.plans import stages
from sensorflow.schemas import ALIGNED_SENSORS, LONG_COLUMNS
from sensorflow.session import new_path


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor file: lines, unreadable times, blank and NaN readings, repeats, conflicts.

    NULL equals NULL and NaN equals NaN when lines are compared, as Spark groups them.
    """
    return file_quality(stages.raw_lines(spark, tables_dir))


def file_quality(raw: DataFrame) -> DataFrame:
    """:func:`file_quality_report` of raw lines.

    Copies are counted in short runs before the shuffle, so a file full of copies of one
    line costs no more than a clean one.  The lines of one file and epoch are then sorted by
    reading, where each new value follows another, so that no task keeps a table of all lines.
    """
    # Lines without an epoch cannot conflict: they are spread by reading, as a file may have many.
    lines = count_copies(raw).withColumn("apart", F.when(F.col("epoch").isNull(), F.col("reading")))
    by_reading = Window.partitionBy("epoch", "file_path", "apart").orderBy("reading")
    before = F.lag("reading").over(by_reading)
    is_new = (F.row_number().over(by_reading) == 1) | ~F.col("reading").eqNullSafe(before)
    least = F.min("reading").over(by_reading.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = lines.select(
        "file_path", "epoch", "reading", "n",
        is_new.alias("is_new"),
        # The second value of an epoch, of which there is one however many follow.
        (F.col("epoch").isNotNull() & is_new & (before == least)).alias("is_second"),
    )
    lines_where = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long")
    return marked.groupBy("file_path").agg(
        F.sum("n").cast("long").alias("n_lines"),
        lines_where(F.col("epoch").isNull()).alias("n_null_epoch"),
        lines_where(F.col("reading").isNull()).alias("n_null_reading"),
        lines_where(F.isnan("reading")).alias("n_nan_reading"),
        (F.sum("n") - F.count_if("is_new")).cast("long").alias("n_repeated"),
        F.count_if("is_second").alias("n_conflicting"),
        F.min("epoch").alias("first_epoch"),
        F.max("epoch").alias("last_epoch"),
    )


def sensor_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``sensor, period_s``: the sampling period of each registered sensor kind, the longest if it has several."""
    return stages.sensor_kinds(spark, tables_dir).groupBy("sensor").agg(F.max("period_s").cast("long").alias("period_s"))


def gaps(series: DataFrame, periods: DataFrame, factor: int = 3) -> DataFrame:
    """Gaps longer than ``factor`` sampling periods in each (room, sensor) series.

    Consecutive distinct times are paired inside each (room, sensor, UTC day), and the
    last time of one day is paired with the first of the next non-empty day.  Every
    window partition is therefore at most one day of one series (86,400 distinct
    seconds), however long a series is or however many rows one room holds.  The
    day's first and last times come from the same windowed pass, so the readings
    are scanned once; the second window runs over one row per day.  Sensors that
    ``periods`` (``sensor, period_s``) lacks have no gaps.
    """
    times = (
        series.where(F.col("time").isNotNull())
        .select("room", "sensor", "time")
        .distinct()
        .withColumn("day", F.to_date("time"))
    )
    one_day = Window.partitionBy("room", "sensor", "day")
    paired = times.select(
        "room",
        "sensor",
        "day",
        F.lag("time").over(one_day.orderBy("time")).alias("prev"),
        F.col("time"),
        F.max("time").over(one_day).alias("day_last"),
    )
    within = paired.where(F.col("prev").isNotNull()).select(
        "room", "sensor", F.col("prev").alias("gap_start"), F.col("time").alias("gap_end")
    )
    by_day = Window.partitionBy("room", "sensor").orderBy("day")
    across = paired.where(F.col("prev").isNull()).select(
        "room", "sensor", F.lag("day_last").over(by_day).alias("gap_start"), F.col("time").alias("gap_end")
    )
    pairs = within.unionByName(across).where(F.col("gap_start").isNotNull())
    pairs = pairs.withColumn("gap_s", F.unix_seconds("gap_end") - F.unix_seconds("gap_start"))
    long_ones = pairs.join(periods, "sensor").where(F.col("gap_s") > F.lit(factor) * F.col("period_s"))
    return long_ones.select("room", "sensor", "gap_start", "gap_end", "gap_s")


def sensor_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in each sensor series: consecutive times more than three periods apart."""
    return gaps(stages.long_readings(spark, tables_dir), sensor_periods(spark, tables_dir))


def sensor_coverage_by_room(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the five aligned sensors each room has; rooms missing any never align.

    Readings shrink to distinct (room, sensor) pairs first, so each room's set of
    sensor names is a handful of strings.
    """
    five = F.array(*[F.lit(s) for s, _ in ALIGNED_SENSORS])
    pairs = stages.long_readings(spark, tables_dir).where(F.col("time").isNotNull()).select("room", "sensor").distinct()
    names = pairs.groupBy("room").agg(F.collect_set("sensor").alias("names"))
    return names.select(
        "room",
        F.size(F.array_intersect(five, "names")).cast("int").alias("n_sensors"),
        F.array_join(F.array_sort(F.array_except(five, "names")), ",").alias("missing"),
        F.array_join(F.array_sort(F.array_except("names", five)), ",").alias("extra"),
    )


def phase_offsets(long: DataFrame, periods: DataFrame, reference: str = "pir", window_s: int = 600) -> DataFrame:
    """Per room, sensor and window: each sensor's dominant sampling phase and its shift
    from the reference sensor's phase.

    A reading's phase is its epoch second modulo the sensor's period.  Two series can
    share an instant only when their phases agree modulo the shorter period, so a
    non-zero ``shift_s`` (0 to period - 1) names a clock that is off by that many
    seconds in that window.  All levels are aggregations over grouped counts.  Sensors
    that ``periods`` (``sensor, period_s``) lacks are left out.
    """
    epoch = F.unix_seconds("time")
    rows = long.where(F.col("time").isNotNull() & F.col("room").isNotNull()).join(periods, "sensor")
    rows = rows.select(
        "room",
        "sensor",
        F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(window_s))).alias("window_start"),
        F.pmod(epoch, "period_s").alias("phase"),
        "period_s",
    )
    per_phase = rows.groupBy("room", "sensor", "window_start", "period_s", "phase").agg(F.count(F.lit(1)).alias("n"))
    dominant = per_phase.groupBy("room", "sensor", "window_start", "period_s").agg(
        F.sum("n").alias("n_readings"),
        # Most readings first; among equals the smallest phase, so the choice is repeatable.
        F.max_by("phase", F.struct(F.col("n"), -F.col("phase"))).alias("phase_s"),
    )
    ref = dominant.where(F.col("sensor") == F.lit(reference)).select(
        "room", "window_start", F.col("phase_s").alias("ref_phase_s"), F.col("period_s").alias("ref_period_s")
    )
    out = dominant.join(ref, on=["room", "window_start"], how="left")
    step = F.least(F.col("period_s"), F.col("ref_period_s"))
    return out.select(
        "room",
        "window_start",
        "sensor",
        F.col("n_readings").cast("long").alias("n_readings"),
        F.col("phase_s").cast("int").alias("phase_s"),
        F.col("ref_phase_s").cast("int").alias("pir_phase_s"),
        F.pmod(F.col("phase_s") - F.col("ref_phase_s"), step).cast("int").alias("shift_s"),
    )


def sensor_phase_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room, sensor and ten-minute window, how many seconds the sensor's sampling
    phase is shifted from the motion sensor's: the clocks that keep instants from
    aligning."""
    periods = sensor_periods(spark, tables_dir).where(F.col("sensor").isin([s for s, _ in ALIGNED_SENSORS]))
    return phase_offsets(stages.long_readings(spark, tables_dir), periods)


def quarantine_reading_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CO2, temperature and humidity readings, with those that jump far away from their neighbours apart.

    One pass writes both tables: ``<path>/status=spike`` is the quarantine and
    ``status=good`` holds all other readings.  Light and motion jump by nature.
    """
    judged = with_spikes(stages.accepted_readings(spark, tables_dir, "co2", "temperature", "humidity"))
    path = new_path(spark, "reading_spikes")
    status = F.when(F.col("is_spike"), F.lit("spike")).otherwise(F.lit("good"))
    judged.withColumn("status", status).write.partitionBy("status").parquet(path)
    # The declared schema also reads a result without any row, which has no files.
    return spark.read.schema(judged.schema).parquet(path).select(*LONG_COLUMNS, "median", "is_spike")
