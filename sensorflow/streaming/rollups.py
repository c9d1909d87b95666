"""An hourly summary of every sensor series that deliveries of readings keep up to date.

Deliveries are numbered.  Each one writes two folders of its own, so that repeating a failed
one replaces what it had written and nothing else:

* ``readings/delivery=<n>/day=<day>``: its distinct readings, by which later deliveries tell
  which of theirs are new.  Only the days that a delivery touches are read;
* ``hours/delivery=<n>``: what its new readings add to the hours they lie in.

A reading counts in the first delivery that holds it, and sums, counts, extremes and latest
times can be added up in any order, so how readings were divided does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.operators.readings import split_validated, validate_readings

_READING = ("room", "sensor", "time", "value")
_HOUR = ("room", "sensor", "hour_start")


def add_delivery(readings: DataFrame, number: int, path: str) -> None:
    """Bring the summary under ``path`` up to date with long readings; rejected ones do not count.

    ``number`` must be greater than that of all earlier deliveries, unless it repeats one.
    Days are listed on the driver: one short text for each day that the delivery touches.
    """
    spark = readings.sparkSession
    accepted, _ = split_validated(validate_readings(readings))
    distinct = accepted.select(*_READING).distinct().withColumn("day", F.date_format("time", "yyyy-MM-dd"))
    store, mine = f"{path}/readings", f"{path}/readings/delivery={number}"
    # Few files a day, and a busy day in several tasks.
    distinct.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(mine)
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in accepted.select(*_READING).schema)}, delivery int, day string"
    stored = spark.read.schema(schema).parquet(store)
    new = stored.where(F.col("delivery") == number)
    days = [r["day"] for r in new.select("day").distinct().collect()]
    earlier = stored.where((F.col("delivery") < number) & F.col("day").isin(days)).select(*_READING)
    same = [new[c].eqNullSafe(earlier[c]) for c in _READING]
    added = new.join(earlier, same, "left_anti")
    hours = added.groupBy("room", "sensor", F.date_trunc("hour", "time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum("value").alias("total"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.max("time").alias("last_time"),
    )
    hours.write.mode("overwrite").parquet(f"{path}/hours/delivery={number}")


def read_rollups(spark: SparkSession, path: str) -> DataFrame:
    """One row for each room, sensor and hour with readings, over all deliveries so far."""
    sums = spark.read.parquet(f"{path}/hours").groupBy(*_HOUR).agg(
        F.sum("n_readings").alias("n_readings"), F.sum("total").alias("total"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"), F.max("last_time").alias("last_time"),
    )
    return sums.select(*_HOUR, "n_readings", (F.col("total") / F.col("n_readings")).alias("avg_value"), "min_value", "max_value", "last_time")


def maintain_rollups(readings: DataFrame, path: str, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep the summary up to date from a stream of long readings; each micro-batch is a delivery."""
    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, n: add_delivery(batch, n, path))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return (writer.trigger(processingTime=interval) if interval else writer).start()
