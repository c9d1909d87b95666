"""Occupancy changes of rooms, from a stream of predictions that arrive in any order.

The state is what was predicted in each hour of a room.  Every micro-batch reports the
changes within the hours that it touched, and a later report of an hour replaces the
earlier one, so that a late message can add or withdraw changes.  Whether an hour begins
with a change depends on the hour before it, which the reader looks up: there one short row
stands for each hour, however many messages it had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.schemas import ACTIVITY_TOPIC, NO_ACTIVITY_TOPIC
from sensorflow.streaming.jobs import read_changelog, write_changelog


def hourly_changes(predictions: DataFrame) -> DataFrame:
    """``room, hour, changes, last``: each hour's first state and its changes, and the state it ends in.

    A room is active at a time if any of its messages with that time is predicted 1.0.
    ``predictions`` is a stream or a table with ``room``, ``time`` and ``prediction``.  There is no
    watermark, so nothing is too late; repeated messages take no space in the state.
    """
    seen = F.array_sort(F.collect_set(F.struct("time", "prediction")))
    hours = predictions.groupBy("room", F.date_trunc("hour", "time").alias("hour")).agg(seen.alias("seen"))
    # The predictions of one time follow each other, 1.0 last.
    final = lambda x, i: ~x["time"].eqNullSafe(F.get("seen", i + 1)["time"])
    states = hours.select("room", "hour", F.filter("seen", final).alias("states"))
    turned = lambda x, i: ~x["prediction"].eqNullSafe(F.get("states", i - 1)["prediction"])
    return states.select("room", "hour", F.filter("states", turned).alias("changes"), F.element_at("states", -1)["prediction"].alias("last"))


def report_changes(predictions: DataFrame, sink: str, checkpoint: str, available_now: bool = True, interval: str | None = None,
                   state_partitions: int | None = None) -> StreamingQuery:
    """Write the changes of every hour that a micro-batch touches; see :func:`read_changes`."""
    return write_changelog(hourly_changes(predictions), sink, checkpoint, available_now, interval, state_partitions)


def read_changes(spark: SparkSession, sink: str) -> DataFrame:
    """``room, time, topic``: each room's first state and every change since, as far as is known by now."""
    return changes_of(read_changelog(spark, sink, ["room", "hour"]))


def changes_of(hours: DataFrame) -> DataFrame:
    """Changes over whole rooms from those of their hours."""
    before = F.lag("last").over(Window.partitionBy("room").orderBy("hour"))
    each = hours.select("room", before.alias("before"), F.posexplode("changes").alias("n", "change"))
    turned = each.where((F.col("n") > 0) | ~F.col("change.prediction").eqNullSafe(F.col("before")))
    topic = F.when(F.col("change.prediction") == 1.0, F.lit(ACTIVITY_TOPIC)).otherwise(F.lit(NO_ACTIVITY_TOPIC))
    return turned.select("room", "change.time", topic.alias("topic"))
