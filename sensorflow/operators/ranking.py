"""Global ranks and running sums without a single-partition window.

A window ordered over the whole table with no partition key runs in one task.  Here
the table is first reduced to its distinct keys (with their weights), the keys are
range-partitioned into buckets, running sums are taken inside each bucket with a
partitioned window, and each bucket adds the total of all earlier buckets, which is a
table of at most ``buckets`` rows.  Grouping first means a key shared by a large
share of the rows is one row here, so no bucket is skewed by repeated values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.session import written


def _order(key: str) -> Column:
    return F.col(key).asc_nulls_first()


def prefix_sums(keyed: DataFrame, key: str, weights: list[str], buckets: int | None = None) -> DataFrame:
    """For each row of ``keyed`` (distinct values of ``key``, NULL sorting first), the
    sum of each weight over all rows with a smaller key, as ``<weight>_before``, and
    the sum over all rows, as ``<weight>_total``.

    ``keyed`` must hold each key value once (aggregate it first).  Without
    ``buckets`` the range partitions follow the session's shuffle settings and
    adaptive execution may merge small ones; merged partitions are adjacent ranges,
    so bucket order stays key order and a short key list costs few tasks.
    """
    if buckets is None:
        ranged = keyed.repartitionByRange(_order(key))
    else:
        ranged = keyed.repartitionByRange(buckets, _order(key))
    # Range partition i holds the i-th range of keys, so bucket order is key order.  The
    # buckets are written once: planned twice, the ranges would be drawn anew and differ.
    ranged = written(ranged.withColumn("__bucket", F.spark_partition_id()), "ranges")
    totals = ranged.groupBy("__bucket").agg(*[F.sum(w).alias(f"__t_{w}") for w in weights])
    earlier = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "__bucket",
        *[F.coalesce(F.sum(f"__t_{w}").over(earlier), F.lit(0)).alias(f"__o_{w}") for w in weights],
        *[F.sum(f"__t_{w}").over(everything).alias(f"{w}_total") for w in weights],
    )
    inside = Window.partitionBy("__bucket").orderBy(_order(key)).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*", *[F.coalesce(F.sum(w).over(inside), F.lit(0)).alias(f"__l_{w}") for w in weights]
    )
    # offsets has one row per bucket: a broadcast of bounded size.
    joined = local.join(F.broadcast(offsets), on="__bucket", how="inner")
    return joined.select(
        *keyed.columns,
        *[(F.col(f"__l_{w}") + F.col(f"__o_{w}")).alias(f"{w}_before") for w in weights],
        *[f"{w}_total" for w in weights],
    )


def time_ranks(rows: DataFrame, time: str = "time", buckets: int | None = None) -> DataFrame:
    """Per distinct time (NULL included): rows strictly earlier, and the relative rank.

    rank = rows strictly earlier / (n - 1), 0 when n = 1; NULL times rank first and
    rows sharing a time share a rank.
    """
    counts = rows.groupBy(time).agg(F.count(F.lit(1)).alias("__rows"))
    ranked = prefix_sums(counts, time, ["__rows"], buckets)
    return ranked.select(
        time,
        F.col("__rows_before").alias("n_before"),
        F.when(F.col("__rows_total") <= 1, F.lit(0.0))
        .otherwise(F.col("__rows_before") / (F.col("__rows_total") - F.lit(1)))
        .cast("double")
        .alias("rank"),
    )


def with_time_rank(rows: DataFrame, time: str = "time", buckets: int | None = None) -> DataFrame:
    """Every row with its global relative time rank (see :func:`time_ranks`)."""
    ranks = time_ranks(rows, time, buckets).select(F.col(time).alias("__t"), "rank")
    joined = rows.join(ranks, rows[time].eqNullSafe(ranks["__t"]), how="inner")
    return joined.drop("__t")


def exact_auc(df: DataFrame, score: str, label: str = "label", buckets: int | None = None) -> DataFrame:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``, exact and tie-aware.

    The probability that a random positive row scores above a random negative one,
    ties counting one half.  Rows with a NULL label or a NULL or NaN score are left
    out.  One row: ``n_pos``, ``n_neg`` and ``auc`` (NULL when a class is absent).
    """
    usable = df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull() & ~F.isnan(score))
    per_score = usable.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    before = prefix_sums(per_score, score, ["neg"], buckets)
    wins = F.col("pos") * (F.col("neg_before") + F.lit(0.5) * F.col("neg"))
    agg = before.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("n_neg"),
        F.sum(wins.cast("double")).alias("__wins"),
    )
    return agg.select(
        "n_pos",
        "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("__wins") / (F.col("n_pos").cast("double") * F.col("n_neg")))
        .cast("double")
        .alias("auc"),
    )


def exact_auc_by(df: DataFrame, by: list[str], score: str, label: str = "label", buckets: int | None = None) -> DataFrame:
    """:func:`exact_auc` of each group of rows: ``by``, ``n_pos``, ``n_neg`` and ``auc``.

    All groups are ranked in one pass, one after another: what stands before a group is
    taken off the sums of its rows.  A group without any usable row gives no row.
    """
    usable = df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull() & ~F.isnan(score))
    per_score = usable.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    keyed = per_score.select(*by, "pos", "neg", F.struct(*by, score).alias("__key"))
    before = prefix_sums(keyed, "__key", ["neg"], buckets)
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    twice = exact("pos") * (2 * exact("neg_before") + exact("neg"))
    sums = before.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.min("neg_before").alias("__base"), F.sum(twice).alias("__twice")
    )
    wins = (F.col("__twice") - 2 * exact("n_pos") * exact("__base")).cast("double") / 2
    pairs = F.col("n_pos").cast("double") * F.col("n_neg")
    return sums.select(*by, "n_pos", "n_neg", F.when(pairs > 0, wins / pairs).alias("auc"))


def greatest_distance(left: DataFrame, right: DataFrame, by: str, value: str = "value", buckets: int | None = None) -> DataFrame:
    """How far two distributions lie apart, for each value of ``by``: ``by``, ``n_left``, ``n_right``, ``distance``.

    The distance is the greatest difference, over all numbers x, between the shares of the
    two sides that are at most x (the Kolmogorov-Smirnov statistic); NULL if a side has no
    rows.  NULL and NaN values do not count.  Equal values are counted first, and their
    running sums are taken in ranges, so that no task sorts a whole column.
    """
    sides = [df.select(by, value, F.lit(n).alias("left")) for df, n in ((left, 1), (right, 0))]
    rows = sides[0].unionByName(sides[1]).where(F.col(value).isNotNull() & ~F.isnan(value))
    counts = rows.groupBy(by, value).agg(F.sum("left").alias("l"), F.sum(1 - F.col("left")).alias("r"))
    sums = prefix_sums(counts.select(by, "l", "r", F.struct(by, value).alias("__key")), "__key", ["l", "r"], buckets)
    groups = sums.groupBy(by).agg(*[f(c).alias(n) for f, c, n in (
        (F.sum, "l", "n_left"), (F.sum, "r", "n_right"), (F.min, "l_before", "__l"), (F.min, "r_before", "__r"))])
    share = lambda c, n: (F.col(f"{c}_before") - F.col(f"__{c}") + F.col(c)) / F.nullif(F.col(n), F.lit(0))
    apart = F.abs(share("l", "n_left") - share("r", "n_right"))
    return sums.join(groups, by).groupBy(by, "n_left", "n_right").agg(F.max(apart).alias("distance"))
