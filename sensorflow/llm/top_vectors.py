"""Exact top-k search by inner product with multi-resolution bounds.

Vectors are cut into segments.  For two vectors, the segments' means and deviations give
a distance that is never above the true one, and so a score that is never below it:
with d² >= |f(q) - f(x)|² and |f(x)| = |x|, q·x = (|q|² + |x|² - d²) / 2 <= f(q)·f(x).
Candidates whose bound is below the k-th best score found so far are left out, first by
few segments, then by more, and the rest are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.vectors import matrix, usable_vectors
from sensorflow.sources.tables import read_table

#: Rows of a block of candidates and of one of queries; a task compares one block of each.
#: Candidates are sent once for each block of queries, so that these are the larger ones.
BLOCK, QUERIES = 4096, 65_536
#: Numbers of segments, coarse to fine.
LEVELS = (4, 16)
_TOGETHER = 256


def summary(rows: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations of each row's segments; a row keeps its length."""
    parts = np.array_split(rows.astype(np.float64), min(segments, rows.shape[1]), axis=1)
    return np.column_stack([f(p, axis=1) * np.sqrt(p.shape[1]) for p in parts for f in (np.mean, np.std)])


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """``(query ids, ids, scores)`` of the k best rows for each query, ties to smaller ids, itself left out."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    # Products of doubles are exact below 2**53; larger numbers are multiplied as integers.
    size = np.abs(queries).max(initial=0).astype(float) * np.abs(rows).max(initial=0) * queries.shape[1]
    kind = np.float64 if size < 2**53 else np.int64
    rows, levels, found = rows.astype(kind), [summary(rows, n) for n in LEVELS], []
    for at in range(0, len(queries), _TOGETHER):
        own, part = query_ids[at : at + _TOGETHER], queries[at : at + _TOGETHER].astype(kind)
        least, left = None, np.arange(len(ids))
        for n, level in zip(LEVELS, levels):
            most = summary(part, n) @ level[left].T
            most[own[:, None] == ids[left]] = -np.inf
            if least is None:
                # The exact scores of the k most promising rows: the k-th best is no lower than their least.
                first = np.argpartition(-most, min(k, len(left) - 1), axis=1)[:, :k]
                sure = np.einsum("qd,qkd->qk", part, rows[first])
                alone = own[:, None] == ids[first]
                least = np.where(alone.any(1) | (first.shape[1] < k), -np.inf, sure.min(1))
            slack = 1e-9 * (1 + np.abs(most, where=np.isfinite(most), out=np.zeros_like(most)).max(initial=0))
            left = left[(most >= least[:, None] - slack).any(0)]
        scores = part @ rows[left].T
        valid = own[:, None] != ids[left]
        if len(left) > k:
            low = np.where(valid, scores, scores.min() - 1)
            valid &= low >= np.partition(low, -k, axis=1)[:, -k][:, None]
        row, column = np.nonzero(valid)
        value = scores[row, column].astype(np.int64)
        ranked = np.lexsort((column, -value, row))
        row, column, value = row[ranked], column[ranked], value[ranked]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((own[row[keep]], ids[left][column[keep]], value[keep]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def top_vectors(queries: DataFrame, candidates: DataFrame, k: int, block: int = BLOCK, together: int = QUERIES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k candidates with the highest inner product for each query.

    Both tables hold ``vec_id`` and ``vector``, a list of integers.  Ties go to smaller
    ids, and a query is no candidate for itself.  Only vectors of one length are compared.
    Blocks of queries meet blocks of candidates in tasks of their own, which pass on k
    rows for each query.
    """
    rows, columns = max(1, -(-queries.count() // together)), max(1, -(-candidates.count() // block))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "vector", F.size("vector").alias("d"), own(rows).alias("q"), every(columns).alias("c"))
    right = candidates.select("vec_id", "vector", F.size("vector").alias("d"), own(columns).alias("c"), every(rows).alias("q"))

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64),) * 3
        if a.num_rows and b.num_rows:
            found = best_in_block(a["vec_id"].to_numpy(), matrix(a["vector"]), b["vec_id"].to_numpy(), matrix(b["vector"]), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    pairs = left.groupBy("d", "q", "c").cogroup(right.groupBy("d", "q", "c")).applyInArrow(compare, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, on vectors in steps of 1/256."""
    rows = usable_vectors(read_table(spark, tables_dir, "embeddings"))
    steps = rows.select("vec_id", F.transform("vector", lambda x: F.floor(x * 256)).alias("vector"))
    return top_vectors(steps.where("vec_id % 50 = 0"), steps, 5)
