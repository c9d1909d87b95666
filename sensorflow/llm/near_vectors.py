"""Near-duplicate embeddings by a pivot-permutation index.

A vector is described by its nearest pivots, in order.  Each of these pivots has a list
of the vectors that name it; vectors that share enough pivots are compared by cosine.  A
pair is compared in the list of the pivot with the least number that both name, so that its
link counts once.  Of two vectors that share s of n pivots, each has this one among its
n + 1 - s least numbers, so a vector is sent to these lists only.  Long lists are cut into
blocks that meet in tasks of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.components import components
from sensorflow.llm.vectors import matrix, usable_vectors
from sensorflow.session import written
from sensorflow.sources.tables import read_table

#: Pivots are this many times the square root of the number of vectors.  With more, a dense
#: group has so many of its own that alike vectors name different ones.
PIVOTS = 1
#: Pivots that describe a vector, and how many of them two vectors share to be compared.
NAMED, SHARED = 10, 5
COSINE = 0.95
BLOCK = 2048


def unit_rows(rows: np.ndarray) -> np.ndarray:
    largest = np.abs(rows).max(axis=1, keepdims=True, initial=0)
    rows = rows / np.where(largest > 0, largest, 1)  # so that squares neither overflow nor vanish
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def link_block(ids: np.ndarray, rows: np.ndarray, named: np.ndarray, second: np.ndarray, alone: bool, pivot: int, cosine: float, shared: int) -> tuple:
    """``(id, links, least id)`` of rows with links that belong to this list.

    ``second`` marks rows of the second block; with ``alone`` there is one block, whose
    rows all meet.  ``least id`` is the least that can be reached by links found here.
    """
    a = np.arange(len(ids)) if alone else np.flatnonzero(~second)
    b = a if alone else np.flatnonzero(second)
    links, pairs = np.zeros(len(ids), np.int64), []
    for at in range(0, len(a), 512):
        part = a[at : at + 512]
        common = np.zeros((len(part), len(b)), np.int16)
        earlier = np.zeros((len(part), len(b)), bool)
        for column in range(named.shape[1]):
            for other in range(named.shape[1]):
                same = named[part, column][:, None] == named[b, other]
                common += same
                earlier |= same & (named[part, column] < pivot)[:, None]
        near = (common >= min(shared, named.shape[1])) & ~earlier & (ids[part][:, None] != ids[b])
        near &= rows[part] @ rows[b].T >= cosine
        x, y = np.nonzero(near)
        x, y = part[x], b[y]
        np.add.at(links, x, 1)
        if not alone:
            np.add.at(links, y, 1)
        pairs.append((x, y))
    x, y = (np.concatenate(p) for p in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
    least = ids.copy()
    while True:
        new = least.copy()
        np.minimum.at(new, x, least[y])
        np.minimum.at(new, y, least[x])
        if (new == least).all():
            break
        least = new
    found = links > 0
    return ids[found], links[found], least[found]


def near_vectors(table: DataFrame, cosine: float = COSINE, pivots: int = PIVOTS, named: int = NAMED, shared: int = SHARED) -> tuple[DataFrame, DataFrame]:
    """Links between ``vec_id, vector`` rows with a cosine of ``cosine`` or more.

    Returns ``vec_id, n_links`` and ``node, component`` of linked vectors (see
    :func:`components`).  Zero vectors link with nothing, and only vectors of one length
    are compared.
    """
    usable = table.where(F.exists("vector", lambda x: x != 0)).withColumn("d", F.size("vector"))
    usable = written(usable, "vectors")
    counts = {r["d"]: r["n"] for r in usable.groupBy("d").agg(F.count(F.lit(1)).alias("n")).collect()}
    marks = {}
    for d, n in counts.items():
        chosen = usable.where(F.col("d") == d).orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(32, int(pivots * math.sqrt(n))))
        marks[d] = unit_rows(np.array([r["vector"] for r in chosen.collect()], np.float64))
    shared_marks = table.sparkSession.sparkContext.broadcast(marks)  # as many as the square root of the vectors

    def describe(batches):
        for batch in batches:
            sizes = batch.column("d").to_numpy()
            for d in np.unique(sizes).tolist():
                part = batch.take(pa.array(np.flatnonzero(sizes == d)))
                near = unit_rows(matrix(part.column("vector"))) @ shared_marks.value[d].T
                take = min(named, near.shape[1])
                first = np.argpartition(-near, take - 1, axis=1)[:, :take]
                order = np.take_along_axis(first, np.argsort(-np.take_along_axis(near, first, 1), axis=1, kind="stable"), 1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(near) + 1) * take, pa.int32()), pa.array(order.ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("vector"), part.column("d"), lists], names=["vec_id", "vector", "d", "named"])

    described = usable.select("vec_id", "vector", "d").mapInArrow(describe, "vec_id long, vector array<double>, d int, named array<int>")
    described = written(described, "described")
    lists = F.slice(F.array_sort("named"), 1, F.greatest(F.lit(1), F.size("named") + 1 - shared))
    sizes = described.select("d", F.explode(lists).alias("pivot")).groupBy("d", "pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    listed = described.withColumn("pivot", F.explode(lists)).join(F.broadcast(sizes), ["d", "pivot"])  # a row for each pivot
    listed = listed.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    listed = listed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    listed = listed.select("vec_id", "vector", "named", "d", "pivot", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(group: pa.Table) -> pa.Table:
        first, last = group["i"][0].as_py(), group["j"][0].as_py()
        found = link_block(
            group["vec_id"].to_numpy(), unit_rows(matrix(group["vector"])), matrix(group["named"]), group["own"].to_numpy() != first,
            first == last, group["pivot"][0].as_py(), cosine, shared,
        )
        return pa.table(dict(zip(("vec_id", "n", "least"), found)))

    found = written(listed.groupBy("d", "pivot", "i", "j").applyInArrow(compare, "vec_id long, n long, least long"), "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    return links, components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and the group that they link it with.

    ``kept`` is true for one vector of each group.  Rows with one id are one vector; rows
    without an id are left out.
    """
    table = read_table(spark, tables_dir, "embeddings")
    links, groups = near_vectors(usable_vectors(table))
    every = table.select(F.col("vec_id").cast("long").alias("vec_id")).where("vec_id is not null").distinct()
    rows = every.join(links, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
