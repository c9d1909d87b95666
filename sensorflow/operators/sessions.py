"""Occupancy sessions: runs of occupied instants per room.

A session is a maximal run of a room's occupied instants in which consecutive
instants are at most ``gap_s`` seconds apart.

A window over a whole room would put a room that holds a large share of the rows in
one task.  Instead, instants are first grouped per (room, time); runs are cut inside
each (room, UTC day), a window partition of at most 86,400 distinct seconds; and each
day's first run is joined to the previous day's last run when the gap between them is
short enough.  That stitching runs over one row per run, a table far smaller than the
readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def occupancy_sessions(labelled: DataFrame, gap_s: int = 300) -> DataFrame:
    """Per room: session_start, session_end, n_rows (occupied rows, repeats included),
    duration_s and avg_co2 (mean of the non-NULL CO2 values; NaN makes it NaN)."""
    occupied = labelled.where((F.col("label") == 1) & F.col("room").isNotNull() & F.col("time").isNotNull())
    instants = occupied.groupBy("room", "time").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("co2_value").alias("co2_sum"),
        F.count("co2_value").alias("co2_n"),
    ).withColumn("day", F.to_date("time"))
    in_day = Window.partitionBy("room", "day").orderBy("time")
    starts = instants.withColumn(
        "__new",
        F.coalesce(
            (F.unix_seconds("time") - F.unix_seconds(F.lag("time").over(in_day)) > F.lit(gap_s)).cast("int"),
            F.lit(1),
        ),
    )
    runs_in_day = starts.withColumn(
        "run", F.sum("__new").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = runs_in_day.groupBy("room", "day", "run").agg(
        F.min("time").alias("start"),
        F.max("time").alias("end"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("co2_sum").alias("co2_sum"),
        F.sum("co2_n").alias("co2_n"),
    )
    by_start = Window.partitionBy("room").orderBy("start")
    previous_end = F.lag("end").over(by_start)
    joins_previous = (F.col("run") == 1) & (F.unix_seconds("start") - F.unix_seconds(previous_end) <= F.lit(gap_s))
    stitched = runs.withColumn("__new", F.when(F.coalesce(joins_previous, F.lit(False)), 0).otherwise(1))
    stitched = stitched.withColumn(
        "session", F.sum("__new").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    sessions = stitched.groupBy("room", "session").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("co2_sum").alias("co2_sum"),
        F.sum("co2_n").alias("co2_n"),
    )
    return sessions.select(
        "room",
        "session_start",
        "session_end",
        "n_rows",
        (F.unix_seconds("session_end") - F.unix_seconds("session_start")).alias("duration_s"),
        F.try_divide(F.col("co2_sum"), F.col("co2_n")).cast("double").alias("avg_co2"),
    )
