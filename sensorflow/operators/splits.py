"""Train/test splits of labelled rows, each as a ``split`` column ('train' or 'test').

A column rather than two DataFrames: every row is labelled once in one pass, the two
sides are disjoint and complete by construction, and a job writes the result once
and filters it, instead of recomputing the input for each side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.operators.ranking import time_ranks
from sensorflow.schemas import TIME_FORMAT

TRAIN, TEST = "train", "test"


def _orderable(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, (T.MapType,))]


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 142) -> DataFrame:
    """Seeded pseudo-random split, approximately ``weights``, not stratified.

    Each partition is sorted by all columns before drawing, as ``randomSplit`` does,
    so rerunning on the same input with the same layout draws the same split; the
    draw for partition i uses the generator seeded with ``seed + i``, so this
    labels exactly the rows ``DataFrame.randomSplit(weights, seed)`` would return.
    """
    if len(weights) != 2:
        raise ValueError("random_split takes two weights (train, test)")
    cut = float(weights[0]) / float(sum(weights))
    ordered = df.sortWithinPartitions(*_orderable(df))
    draw = F.rand(seed)
    return ordered.withColumn("split", F.when(draw < F.lit(cut), F.lit(TRAIN)).otherwise(F.lit(TEST)))


def key_bucket(seed: int, columns: Sequence[Column], buckets: int = 100) -> Column:
    """``md5('<seed>|<c1>|<c2>...')``: the first 8 hex digits as an unsigned integer, mod ``buckets``.

    Depends only on the values, never on partitioning, and is reproducible in any
    engine that has MD5.
    """
    parts = [F.lit(str(seed))]
    for c in columns:
        parts += [F.lit("|"), c]
    head = F.substring(F.md5(F.concat(*parts)), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("long"), F.lit(buckets))


def keyed_split(df: DataFrame, seed: int = 142, train_percent: int = 80, room: str = "room",
                time: str = "time") -> DataFrame:
    """Repeatable split by a hash of seed, room and time (``yyyy-MM-dd HH:mm:ss``, UTC).

    Repeated rows share a key and so land in the same split.  Rows whose key has a
    NULL hash input go to test.
    """
    bucket = key_bucket(seed, [F.col(room), F.date_format(time, TIME_FORMAT)])
    return df.withColumn("split", F.when(bucket < F.lit(train_percent), F.lit(TRAIN)).otherwise(F.lit(TEST)))


def chronological_cutoff(df: DataFrame, fraction: float = 0.8, time: str = "time") -> int | None:
    """The latest time, in epoch microseconds, whose relative rank is at most ``fraction``.

    Ranks are monotone in time, so "rank <= fraction" is "time <= cutoff" (NULL times,
    ranked first, train).  Only this one number comes back to the driver.
    """
    ranks = time_ranks(df.select(time), time)
    keep = F.col(time).isNotNull() & (F.col("rank") <= F.lit(fraction))
    row = ranks.where(keep).agg(F.max(F.unix_micros(time))).first()
    return None if row is None else row[0]


def chronological_split(df: DataFrame, fraction: float = 0.8, time: str = "time") -> DataFrame:
    """Earliest rows (relative rank <= ``fraction``) train; every later row tests.

    The test side is the complement of the train side, and rows sharing a time share
    a split.  The rank is global over the table, not per room.
    """
    cutoff = chronological_cutoff(df, fraction, time)
    is_train = F.col(time).isNull()
    if cutoff is not None:
        is_train = is_train | (F.unix_micros(time) <= F.lit(cutoff))
    return df.withColumn("split", F.when(is_train, F.lit(TRAIN)).otherwise(F.lit(TEST)))


def side(split_df: DataFrame, which: str) -> DataFrame:
    """One side of a split, without the ``split`` column."""
    return split_df.where(F.col("split") == F.lit(which)).drop("split")
