"""Room observations from readings that arrive in any order, delivery by delivery.

Deliveries are numbered, and each one keeps its readings in a folder of its own, so that
repeating a failed delivery replaces what it had kept.  A later delivery joins its readings
with those kept before, and gives only the combinations that hold a reading which no earlier
delivery had.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.schemas import ALIGNED_SENSORS, KEYS, MESSAGE_FIELDS

#: Sensors of an observation, each with its column.
MEASURED = ALIGNED_SENSORS[1:]


def new_observations(readings: DataFrame, number: int, path: str) -> DataFrame:
    """The observations that delivery ``number`` completes, with the columns ``MESSAGE_FIELDS``.

    ``readings`` are accepted long readings; those of earlier deliveries lie under ``path``.
    ``number`` must be greater than that of all earlier deliveries, unless it repeats one.
    """
    spark = readings.sparkSession
    readings.select(*KEYS, "sensor", "value").write.mode("overwrite").parquet(f"{path}/delivery={number}")
    kept = spark.read.schema("room string, time timestamp, sensor string, value double, delivery int").parquet(path)
    first, last = kept.where(F.col("delivery") == number).agg(F.min("time"), F.max("time")).first()
    # The files' own time ranges spare a delivery those that hold only other times.
    kept = kept.where((F.col("delivery") <= number) & F.col("time").between(F.lit(first), F.lit(last)))

    def values(sensor: str, column: str) -> DataFrame:
        # Readings are moved once, by room and time, for both the grouping and the joins.
        rows = kept.where(F.col("sensor") == F.lit(sensor)).repartition(*KEYS)
        return rows.groupBy(*KEYS, F.col("value").alias(column)).agg(F.min("delivery").alias(f"__{column}"))

    every = reduce(lambda a, b: a.join(b, list(KEYS)), [values(s, c) for s, c in MEASURED])
    return every.where(F.greatest(*[f"__{c}" for _, c in MEASURED]) == number).select(*MESSAGE_FIELDS)
