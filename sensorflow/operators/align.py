"""Align per-sensor series into one wide row per (room, time).

Times match exactly: there is no tolerance, interpolation or filling, so a room and
instant that lacks any of the sensors gives no row.  NULL keys never match, while a
present reading with a NULL or NaN value does.  Repeated keys multiply: two motion and
two CO2 readings at one key give four rows, exactly as chained inner joins would.

Strategies
----------
``group`` (default)
    Copies of a reading are counted, not listed, in short runs before the shuffle (see
    :func:`~sensorflow.operators.columns.count_copies`).  Readings of one (room, time) then meet,
    and most are dropped there, as their instant lacks a sensor.  Only of the others are
    the distinct values listed per sensor with their counts (a list bounded by the distinct
    values of one room in one second).  The lists are expanded into their distinct
    combinations, and each combination is repeated by the product
    of its counts, in pieces of at most ``PIECE`` rows so that no repeat is ever held
    in memory whole.  The raw table is scanned and shuffled once; hashing on time as well as
    room spreads a room that holds a large share of the rows over every partition.
``join``
    Four chained inner equi-joins of per-sensor slices.  Catalyst pushes each slice's
    sensor filter into its own scan, so this reads and shuffles the table once per
    sensor; it is kept as the literal form of the alignment and as a cross-check.
``aggregate``
    One exchange with one value per sensor; valid only when (room, time, sensor) is
    unique, and raises when a key repeats a sensor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.columns import count_copies
from sensorflow.operators.readings import sensor_slice
from sensorflow.schemas import ALIGNED_SENSORS, KEYS

# Largest number of identical aligned rows produced from one array at a time.
PIECE = 100_000


def align_sensors(
    long_readings: DataFrame,
    sensors: Sequence[tuple[str, str]] = ALIGNED_SENSORS,
    keys: Sequence[str] = KEYS,
    strategy: str = "group",
) -> DataFrame:
    """Wide rows ``(<value columns...>, time, room)`` for instants where all sensors reported."""
    keys = list(keys)
    names = [s for s, _ in sensors]
    known = F.col("sensor").isin(names) & F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()
    readings = long_readings.select(*keys, "sensor", "value")
    usable = readings.where(known)
    if strategy == "group":
        # Tested after the count: before it, each look at a name would cut it out of its file's path anew.
        out = _align_by_group(count_copies(readings).where(known), sensors, keys)
    elif strategy == "join":
        out = _align_by_join(usable, sensors, keys)
    elif strategy == "aggregate":
        out = _align_by_aggregate(usable, sensors, keys)
    else:
        raise ValueError(f"unknown alignment strategy {strategy!r}")
    return out.select(*[c for _, c in sensors], keys[1], keys[0])


def _align_by_group(copies: DataFrame, sensors, keys) -> DataFrame:
    bits = {s: 1 << i for i, s in enumerate(dict.fromkeys(s for s, _ in sensors))}
    bit = F.coalesce(*[F.when(F.col("sensor") == F.lit(s), F.lit(b)) for s, b in bits.items()])
    # Time comes first, as numbers are sorted faster than names.
    instant = Window.partitionBy(*reversed(keys))
    marked = copies.select(*keys, "value", "n", bit.alias("bit")).withColumn("seen", F.bit_or("bit").over(instant))
    complete = marked.where(F.col("seen") == F.lit(sum(bits.values())))
    counted = complete.groupBy(*keys, "bit", "value").agg(F.sum("n").alias("n"))
    # A struct keeps a NULL value in the list; n is how many readings carried it.
    lists = [
        F.collect_list(F.when(F.col("bit") == F.lit(bits[s]), F.struct(F.col("value").alias("v"), F.col("n").alias("n")))).alias(c)
        for s, c in sensors
    ]
    combos = counted.groupBy(*keys).agg(*lists)
    copies = F.lit(1).cast("long")
    for _, c in sensors:
        combos = combos.withColumn(c, F.explode(c))
        copies = copies * F.col(c).getField("n")
    combos = combos.select(*keys, *[F.col(c).getField("v").alias(c) for _, c in sensors], copies.alias("__copies"))
    pieces = combos.withColumn(
        "__piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("__copies") - 1) / F.lit(PIECE))))
    ).withColumn("__n", F.least(F.lit(PIECE).cast("long"), F.col("__copies") - F.col("__piece") * F.lit(PIECE)))
    out = pieces.withColumn("__one", F.explode(F.array_repeat(F.lit(True), F.col("__n").cast("int"))))
    return out.select(*keys, *[c for _, c in sensors])


def _align_by_join(usable: DataFrame, sensors, keys) -> DataFrame:
    slices = [sensor_slice(usable, s, c) for s, c in sensors]
    out = slices[0]
    for nxt in slices[1:]:
        out = out.join(nxt, on=keys, how="inner")
    return out


def _align_by_aggregate(usable: DataFrame, sensors, keys) -> DataFrame:
    aggs = []
    for s, c in sensors:
        hit = F.col("sensor") == F.lit(s)
        aggs.append(F.count_if(hit).alias(f"__n_{s}"))
        aggs.append(F.max_by(F.col("value"), F.when(hit, F.lit(1))).alias(c))
    grouped = usable.groupBy(*keys).agg(*aggs)
    counts = [F.col(f"__n_{s}") for s, _ in sensors]
    present = F.lit(True)
    unique = F.lit(True)
    for n in counts:
        present = present & (n >= 1)
        unique = unique & (n <= 1)
    # The check sits in the filter so that the optimizer cannot prune it away.
    keep = (
        F.when(~present, F.lit(False))
        .when(unique, F.lit(True))
        .otherwise(F.raise_error(F.lit("alignment key repeats a sensor reading; use strategy='group'")).cast("boolean"))
    )
    return grouped.where(keep)
