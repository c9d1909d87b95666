"""Profiling aggregates: counts, ranges, summaries, null audits and class statistics.

Each profile is one aggregation over its input, however many columns it covers; the
per-column results are turned into rows afterwards (``inline`` over an array of
structs), so the input is read once rather than once per column.  Grouped profiles
use Spark's partial (map-side) aggregation, so a key holding a large share of the
rows is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.predicates import is_missing


def _rows(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn one wide aggregate row into one row per struct."""
    return agg_row.select(F.inline(F.array(*structs)))


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """Non-null values of ``column`` per ``key``: readings, not distinct values."""
    return df.groupBy(key).agg(F.count(column).alias(name))


def time_range(df: DataFrame, time: str = "time", by: str | None = None) -> DataFrame:
    """Earliest and latest non-NULL time, per ``by`` and over all rows (``by`` NULL).

    Both levels come from one grouping-sets aggregation, so the input is read once.
    """
    if by is None:
        return df.agg(F.min(time).alias("first_time"), F.max(time).alias("last_time"))
    grouped = df.rollup(by).agg(
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        F.grouping(by).alias("__total"),
    )
    # A group whose own key is NULL and the grand total both show by = NULL; keep
    # only the total so that the key stays unique.
    return grouped.where((F.col("__total") == 1) | F.col(by).isNotNull()).select(by, "first_time", "last_time")


def distinct_count(column: str) -> Column:
    """Exact number of distinct values, NULL counting as one value; 0 without rows."""
    return (F.count_distinct(F.col(column)) + F.coalesce(F.max(F.col(column).isNull().cast("int")), F.lit(0))).cast("long")


def summarize(df: DataFrame, columns: Sequence[str], skip_nan: bool = False) -> DataFrame:
    """Per column: n, mean, sample stddev, min, max and NULL count, kept numeric.

    With ``skip_nan`` NaN is left out like NULL; otherwise NaN is a value, so it makes
    mean and stddev NaN and ranks above every number for min and max.
    """
    aggs, structs = [], []
    for i, c in enumerate(columns):
        v = F.when(~F.isnan(c), F.col(c)) if skip_nan else F.col(c)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
            F.count_if(F.col(c).isNull()).alias(f"miss{i}"),
        ]
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("n"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"min{i}").cast("double").alias("min"),
                F.col(f"max{i}").cast("double").alias("max"),
                F.col(f"miss{i}").alias("n_missing"),
            )
        )
    return _rows(df.agg(*aggs), structs)


def null_audit(df: DataFrame, only_missing: bool = True, with_nan: bool = False) -> DataFrame:
    """Name, type, missing count and missing fraction of each column.

    Missing means NULL, or the empty string in a string column.  With
    ``only_missing`` the columns without gaps are left out.  With ``with_nan`` an
    ``n_nan`` column counts NaN in floating-point columns (0 elsewhere).  An empty
    input gives a NULL fraction instead of a division error.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)]
    if with_nan:
        aggs += [
            (F.count_if(F.isnan(f.name)) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.lit(0).cast("long")).alias(f"nan{i}")
            for i, f in enumerate(fields)
        ]
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"m{i}").alias("n_missing"),
            *([F.col(f"nan{i}").alias("n_nan")] if with_nan else []),
            F.try_divide(F.col(f"m{i}"), F.col("__n")).cast("double").alias("missing_fraction"),
        )
        for i, f in enumerate(fields)
    ]
    out = _rows(df.agg(*aggs), structs)
    return out.where(F.col("n_missing") > 0) if only_missing else out


def value_counts(df: DataFrame, column: str, name: str = "n_rows") -> DataFrame:
    """Rows per distinct value; NULL is one value and all NaN are one value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def class_balance(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per class and each class's share of all rows (shares sum to 1).

    The per-class counts are a handful of rows, so the total is taken over them with
    an unpartitioned window instead of a second pass over the input.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(_whole())
    return counts.select(label, "n_rows", (F.col("n_rows") / total).cast("double").alias("share"))


def class_means(df: DataFrame, columns: Sequence[str], names: Sequence[str], label: str = "label",
                by: Sequence[str] = ()) -> DataFrame:
    """Rows and mean of each measurement per class (and per ``by`` keys), NULL labels left out.

    Means are over non-NULL values; a NaN makes its mean NaN; no values give NULL.
    """
    keys = list(by) + [label]
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"), *[F.avg(c).alias(n) for c, n in zip(columns, names)])
    )


def occupied_share(df: DataFrame, keys: Sequence[str], label: str = "label", room: str | None = None) -> DataFrame:
    """Rows, occupied rows and their share per key, over rows with a non-NULL label.

    With ``room`` the distinct rooms of each group are counted as ``n_rooms``.
    """
    aggs = []
    if room is not None:
        aggs.append(F.count_distinct(room).alias("n_rooms"))
    aggs += [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label) == 1).alias("n_occupied"),
    ]
    out = df.where(F.col(label).isNotNull()).groupBy(*keys).agg(*aggs)
    return out.withColumn("occupied_share", (F.col("n_occupied") / F.col("n_rows")).cast("double"))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the same rows every time (a top-k, not a sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy()
