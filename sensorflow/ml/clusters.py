"""Groups of alike rows by k-means, followed until every row is with the mean nearest to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.session import written

_SCALED = "__scaled"


def standard_scores(rows: DataFrame, columns: Sequence[str]) -> Column:
    """An array of ``columns``, each less its mean and divided by its sample standard deviation.

    A column that is the same in all rows is 0 throughout.
    """
    moments = rows.agg(*[f(c).alias(f"{n}{i}") for i, c in enumerate(columns) for f, n in ((F.avg, "m"), (F.stddev_samp, "s"))]).first()
    score = lambda i, c: (F.col(c) - F.lit(moments[f"m{i}"])) / F.lit(moments[f"s{i}"]) if moments[f"s{i}"] else F.lit(0.0)
    return F.array(*[score(i, c) for i, c in enumerate(columns)])


def _distance(center: Column | Sequence[float]) -> Column:
    """Squared distance of the scaled row to a point."""
    point = F.array(*[F.lit(float(x)) for x in center])
    return F.aggregate(F.zip_with(_SCALED, point, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)


def with_cluster(rows: DataFrame, columns: Sequence[str], k: int = 4, seed: int = 142, slack: float = 0.99) -> DataFrame:
    """``rows`` with ``cluster``, a number below ``k``, by Euclidean distance of standard scores.

    Rows are moved to their nearest mean, and the means taken anew, until no row is closer to
    another cluster's mean than ``slack`` times its distance to its own.  Equal rows share a
    cluster, and none is empty if there are at least ``k`` different rows.  Only the means
    come to the driver.
    """
    rows = written(rows, "cluster_rows")
    scaled = written(rows.withColumn(_SCALED, standard_scores(rows, columns)), "scaled_rows")
    k = min(k, scaled.select(_SCALED).distinct().limit(k).count())
    if k < 2:
        return rows.withColumn("cluster", F.lit(0))
    start = KMeans(k=k, seed=seed, featuresCol="__features", tol=1e-6, maxIter=100).fit(scaled.select(array_to_vector(_SCALED).alias("__features")))
    centers = [list(c) for c in start.clusterCenters()]
    while True:
        nearest = F.array_min(F.array(*[F.struct(_distance(c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centers)]))
        grouped = scaled.withColumn("cluster", nearest["i"])
        means = [F.avg(F.col(_SCALED)[j]) for j in range(len(columns))]
        found = {r[0]: list(r[1:]) for r in grouped.groupBy("cluster").agg(*means).collect()}
        own = F.lit(None).cast("double")
        for i, mean in found.items():
            own = F.when(F.col("cluster") == i, _distance(mean)).otherwise(own)
        if len(found) < k:  # an empty cluster begins anew with the row farthest from its mean
            far = grouped.select(F.max_by(_SCALED, own)).first()[0]
            centers = [*found.values(), far]
            continue
        other = F.least(*[F.when(F.col("cluster") != i, _distance(mean)) for i, mean in found.items()])
        if grouped.where(other < slack**2 * own).isEmpty():
            return grouped.drop(_SCALED)
        centers = [found[i] for i in sorted(found)]
