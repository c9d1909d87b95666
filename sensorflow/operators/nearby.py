"""Operators that look from a reading to others of its room that are close in time.

A window over a whole room, or a whole series, would run in one task however long the
room has been recorded.  Here time is cut into blocks, and each reading is also copied to
the other blocks from which it can be seen, so that every (room, block) is worked on by
itself.  Only readings near a block's ends are copied.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.columns import repeat_rows
from sensorflow.schemas import ALIGNED_SENSORS, LONG_COLUMNS

#: Seconds of a block.
BLOCK_S = 3600
#: Ten standard deviations of normal noise, in median absolute deviations.
SPIKE = 14.826
# Numbers in the matrix of neighbours that are worked on at once.
_AT_ONCE = 1 << 20


def in_blocks(rows: DataFrame, back: int = 0, ahead: int = 0, block_s: int = BLOCK_S) -> DataFrame:
    """``rows`` with ``block`` and ``own``, once for each block from which they can be seen.

    Readings look at others up to ``back`` seconds earlier and ``ahead`` seconds later.
    ``own`` marks the row in the block that its time lies in; the rest are copies to look at.
    """
    at = F.unix_seconds("time")
    number = lambda s: F.floor(s / F.lit(block_s))
    seen_from = F.explode(F.sequence(number(at - F.lit(ahead)), number(at + F.lit(back))))
    return rows.withColumn("block", seen_from).withColumn("own", F.col("block") == number(at))


def align_latest(readings: DataFrame, tolerance: Mapping[str, int], sensors: Sequence[tuple[str, str]] = ALIGNED_SENSORS,
                 block_s: int = BLOCK_S) -> DataFrame:
    """Wide rows at every reading of the first sensor, with the latest reading of each other one.

    That reading may be ``tolerance[sensor]`` seconds old (0 if not named), and never lies
    later than the row's time.  Where any sensor has none, there is no row.  Several readings
    of one room, sensor and time count as one, with the greatest value.
    """
    names = [s for s, _ in sensors]
    known = readings.where(F.col("sensor").isin(names) & F.col("room").isNotNull() & F.col("time").isNotNull() & F.col("value").isNotNull())
    wide = known.groupBy("room", "time").agg(*[F.max(F.when(F.col("sensor") == F.lit(s), F.col("value"))).alias(c) for s, c in sensors])
    rows = in_blocks(wide, back=max([tolerance.get(s, 0) for s in names[1:]], default=0), block_s=block_s)
    so_far = Window.partitionBy("room", "block").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = sensors[0][1]
    complete = F.col("own") & F.col(first).isNotNull()
    latest = {}
    for s, c in sensors[1:]:
        latest[f"__{c}"] = F.last(F.when(F.col(c).isNotNull(), F.struct("time", F.col(c).alias("value"))), ignorenulls=True).over(so_far)
        age = F.unix_seconds("time") - F.unix_seconds(F.col(f"__{c}.time"))
        complete = complete & F.coalesce(age <= F.lit(tolerance.get(s, 0)), F.lit(False))
    found = rows.select("room", "time", "own", first, *[e.alias(n) for n, e in latest.items()]).where(complete)
    return found.select(first, *[F.col(f"__{c}.value").alias(c) for _, c in sensors[1:]], "time", "room")


def weighted_medians(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The median of each row of ``values``, each taken ``counts`` times: of an even number, the mean of the middle two."""
    order = np.argsort(values, axis=1, kind="stable")
    values, upto = np.take_along_axis(values, order, 1), np.cumsum(np.take_along_axis(counts, order, 1), axis=1)
    middle = lambda place: np.take_along_axis(values, (upto > place[:, None]).argmax(1)[:, None], 1)[:, 0]
    low, high = middle((upto[:, -1] - 1) // 2), middle(upto[:, -1] // 2)
    return np.where(low == high, low, (low + high) / 2)


def compare_to_neighbours(times: np.ndarray, values: np.ndarray, counts: np.ndarray, own: np.ndarray, seconds: int) -> tuple[np.ndarray, np.ndarray]:
    """``(median, spread)`` around each ``own`` row of a series in order of time."""
    first, last = np.searchsorted(times, times[own] - seconds, "left"), np.searchsorted(times, times[own] + seconds, "right")
    median, spread = np.zeros(len(own)), np.zeros(len(own))
    width = int((last - first).max(initial=1))
    step = max(1, _AT_ONCE // width)
    for at in range(0, len(own), step):
        part = slice(at, at + step)
        place = first[part, None] + np.arange(width)
        inside = place < last[part, None]
        place = np.minimum(place, len(times) - 1)
        near, weight = np.where(inside, values[place], np.inf), np.where(inside, counts[place], 0)
        median[part] = weighted_medians(near, weight)
        with np.errstate(invalid="ignore"):
            away = np.where(inside, np.abs(near - median[part, None]), np.inf)
        spread[part] = weighted_medians(away, weight)
    return median, spread


def with_spikes(readings: DataFrame, seconds: int = 300, factor: float = SPIKE, block_s: int = BLOCK_S) -> DataFrame:
    """Long readings with ``median`` and ``is_spike``, repeats kept.

    The median is that of the series from ``seconds`` before to ``seconds`` after the
    reading, itself and repeats included.  A spike is farther from it than ``factor`` times
    the median distance of these readings from it.  ``readings`` has no NULL and no NaN.

    Equal readings are counted before the shuffle and repeated at the end, so that a line
    stored very often is one row in between.  The spread depends on each reading's own
    median, which no window function can express, so a numpy function takes both of a block
    of one series at a time.
    """
    counted = readings.groupBy("room", "sensor", F.unix_seconds("time").alias("at"), "value").agg(F.count(F.lit(1)).alias("n"))
    rows = in_blocks(counted.withColumn("time", F.timestamp_seconds("at")), seconds, seconds, block_s).drop("time")

    def judge(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        own = np.flatnonzero(block["own"].to_numpy())
        values = block["value"].to_numpy()
        median, spread = compare_to_neighbours(block["at"].to_numpy(), values, block["n"].to_numpy(), own, seconds)
        with np.errstate(invalid="ignore"):
            spike = np.abs(values[own] - median) > factor * spread
        kept = block.take(pa.array(own)).select(["room", "sensor", "at", "value", "n"])
        return kept.append_column("median", pa.array(median)).append_column("is_spike", pa.array(spike))

    fields = "room string, sensor string, at long, value double, n long, median double, is_spike boolean"
    judged = rows.groupBy("room", "sensor", "block").applyInArrow(judge, fields)
    every = repeat_rows(judged, "n").withColumn("time", F.timestamp_seconds("at"))
    return every.select(*LONG_COLUMNS, "median", "is_spike")


def next_motion(rows: DataFrame, motion: DataFrame, seconds: int, block_s: int = BLOCK_S) -> DataFrame:
    """Distinct ``room, time`` of ``rows`` with ``moves``: 1 if ``motion`` follows within ``seconds``, else 0.

    ``motion`` holds the ``room, time`` of readings that saw someone move; one at the very
    time of a row does not follow it.
    """
    asked = in_blocks(rows.select("room", "time").distinct(), block_s=block_s).withColumn("seen", F.lit(0))
    seen = in_blocks(motion.select("room", "time").distinct(), ahead=seconds, block_s=block_s)
    # From late to early, so that the last motion met is the next one in time.
    both = asked.unionByName(seen.withColumn("seen", F.lit(1)))
    later = Window.partitionBy("room", "block").orderBy(F.desc("time"), "seen").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.last(F.when(F.col("seen") == 1, F.unix_seconds("time")), ignorenulls=True).over(later)
    found = both.withColumn("following", following).where("seen = 0")
    soon = F.coalesce(F.col("following") - F.unix_seconds("time") <= F.lit(seconds), F.lit(False))
    return found.select("room", "time", soon.cast("int").alias("moves"))


def recent_averages(rows: DataFrame, readings: DataFrame, seconds: Mapping[str, int], sensors: Sequence[tuple[str, str]],
                    block_s: int = BLOCK_S) -> DataFrame:
    """Distinct ``room, time`` of ``rows`` with each sensor's average over the seconds before that time.

    ``seconds`` maps the end of a column's name to how far back it looks, and ``sensors`` names
    each sensor and the start of its columns: ``("co2", "co2")`` and ``{"5m": 300}`` give
    ``co2_avg_5m``.  A reading exactly that old still counts and one at the very time does not;
    repeats count, infinite and NaN values do not.  Without any reading the average is NULL.
    Times are whole seconds.

    Readings of one second are added up before the shuffle, so a block has at most one row a
    second.  A window function would add up the seconds before every reading, asked for or not;
    a numpy function does so for the asked times only.
    """
    finite = readings.where(F.col("sensor").isin([s for s, _ in sensors]) & (F.abs("value") < F.lit(float("inf"))))
    asked = rows.select("room", "time", F.lit(None).cast("string").alias("sensor"), F.lit(None).cast("double").alias("value"), F.lit(True).alias("asked"))
    both = finite.select("room", "time", "sensor", "value", F.lit(False).alias("asked")).unionByName(asked)
    of = lambda s: F.when(F.col("sensor") == F.lit(s), F.col("value"))
    total = lambda s: F.coalesce(F.sum(of(s)), F.lit(0.0))
    sums = [e.alias(f"{n}_{c}") for s, c in sensors for e, n in ((total(s), "sum"), (F.count(of(s)).cast("double"), "n"))]
    each = both.groupBy("room", "time").agg(F.max("asked").alias("asked"), *sums)
    blocks = in_blocks(each, back=max(seconds.values()), block_s=block_s).withColumn("at", F.unix_seconds("time")).drop("time")

    def average(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        times = block["at"].to_numpy()
        own = np.flatnonzero(block["own"].to_numpy() & block["asked"].to_numpy())
        found = block.take(pa.array(own)).select(["room", "at"])
        for _, c in sensors:
            for name, back in seconds.items():
                first = np.searchsorted(times, times[own] - back, "left")
                value, n = (sums_between(block[f"{x}_{c}"].to_numpy(), first, own) for x in ("sum", "n"))
                found = found.append_column(f"{c}_avg_{name}", pa.array(value / np.maximum(n, 1), mask=n == 0))
        return found

    columns = [f"{c}_avg_{name}" for _, c in sensors for name in seconds]
    found = blocks.groupBy("room", "block").applyInArrow(average, ", ".join(["room string", "at long", *[f"{c} double" for c in columns]]))
    return found.select("room", F.timestamp_seconds("at").alias("time"), *columns)


def sums_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The sum of ``values[first:last]`` for each pair, added up anew so that nothing cancels out."""
    if not len(first):
        return np.zeros(0)
    pairs = np.column_stack([first, last]).ravel()
    return np.where(first < last, np.add.reduceat(np.append(values, 0.0), pairs)[::2], 0.0)
