"""Hard negatives from embeddings by a multiway hyperplane tree.

Scores are inner products.  Each vector gets one more component that gives all the same
length M; then |q - x|² = |q|² + M² - 2 q·x, so that scores between two values lie in a
ring around the query and the triangle inequality holds.

A node of the tree has split points; each vector goes on to the nearest.  For every split
point the node keeps the least and greatest distance to the vectors below each of its
siblings.  A query knows its own distances to the split points, and leaves out a sibling
if these ranges put all of its vectors outside the query's rings.  What is left is
compared exactly, leaf by leaf, in tasks of bounded size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.vectors import matrix
from sensorflow.session import written

#: Vectors that the split points are drawn from, at most; every vector is indexed.
SAMPLE = 16_384
#: Split points of a node, levels of nodes at most, and vectors that a leaf should hold.
SPLITS, LEVELS, LEAF = 16, 3, 1024
#: Vectors of a leaf and queries that meet in one task at most, and queries compared at once.
BLOCK, TOGETHER = 16_384, 256
POSITIVES, NEGATIVES = 5, 10


@dataclass
class Node:
    points: np.ndarray  # split points, a row each, with the component that evens lengths
    children: list  # a Node or the number of a leaf, for each split point
    number: int
    ranges: np.ndarray = field(default=None)  # [split point, sibling] -> least and greatest distance


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def lifted(rows: np.ndarray, length: float) -> np.ndarray:
    """``rows`` with a last component that gives each the same length."""
    return np.column_stack([rows, np.sqrt(np.maximum(length**2 - (rows * rows).sum(1), 0))])


def fit_tree(sample: np.ndarray, levels: int, splits: int = SPLITS) -> tuple[list[Node], int]:
    """All nodes, the root first, and the number of leaves.

    Split points are chosen far apart: each is the sample row farthest from those before it.
    """
    nodes, leaves = [], 0

    def grow(rows: np.ndarray, level: int) -> Node | int:
        nonlocal leaves
        chosen, near = [0], distances(rows, rows[:1])[:, 0] if len(rows) else np.zeros(0)
        while len(rows) and len(chosen) < splits and near.max() > 0:
            chosen.append(int(near.argmax()))
            near = np.minimum(near, distances(rows, rows[chosen[-1:]])[:, 0])
        if level == 0 or len(rows) == 0 or len(chosen) < 2:
            leaves += 1
            return leaves - 1
        node = Node(rows[chosen], [], len(nodes))
        nodes.append(node)
        own = distances(rows, node.points).argmin(1)
        node.children = [grow(rows[own == i], level - 1) for i in range(len(chosen))]
        return node

    grow(sample, levels)
    return nodes, leaves


def descend(nodes: list[Node], rows: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Each row's leaf, and ``node -> [split point, sibling] -> range`` of the distances on the way."""
    leaf, seen = np.zeros(len(rows), np.int64), {}
    waiting = [(nodes[0], np.arange(len(rows)))] if nodes else []
    while waiting:
        node, own = waiting.pop()
        far = distances(rows[own], node.points)
        nearest, ranges = far.argmin(1), np.tile([np.inf, -np.inf], (len(node.points), len(node.points), 1))
        for i, child in enumerate(node.children):
            below = own[nearest == i]
            if len(below):
                ranges[:, i, 0], ranges[:, i, 1] = far[nearest == i].min(0), far[nearest == i].max(0)
                if isinstance(child, Node):
                    waiting.append((child, below))
                else:
                    leaf[below] = child
        seen[node.number] = ranges
    return leaf, seen


def reachable(nodes: list[Node], leaves: int, queries: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
    """``[query, leaf]``: whether a leaf can hold vectors in a ring of the query.

    ``inner`` and ``outer`` are the radii of each query's rings, a column for each ring; a
    ring whose inner radius is the greater one is none.
    """
    held = np.zeros((len(queries), leaves), bool)
    if not nodes:
        held[:] = (inner <= outer).any(1)[:, None]
        return held
    waiting = [(nodes[0], np.arange(len(queries)))]
    while waiting:
        node, own = waiting.pop()
        far = distances(queries[own], node.points)
        low, high = node.ranges[:, :, 0], node.ranges[:, :, 1]
        # Every split point bounds the distance between the query and what lies below a sibling.
        least = np.maximum(far[:, :, None] - high, low - far[:, :, None]).max(1)
        most = (far[:, :, None] + high).min(1)
        slack = 1e-6 * (1 + far.max(initial=0))
        meets = (inner[own, None] <= most[:, :, None] + slack) & (outer[own, None] >= least[:, :, None] - slack) & (inner[own, None] <= outer[own, None])
        meets = meets.any(2) & (high >= low).any(0)
        for i, child in enumerate(node.children):
            passed = own[meets[:, i]]
            if len(passed) and isinstance(child, Node):
                waiting.append((child, passed))
            elif len(passed):
                held[passed, child] = True
    return held


def best_in_windows(ids, rows, labels, own_ids, own_rows, own_labels, low, high, same: bool, k: int) -> tuple[np.ndarray, ...]:
    """``(query, window, row, score)``, as positions: the k rows with the highest scores in each window.

    With ``same`` only rows of the query's label count, else only others; ties go to
    smaller ids, and no row counts for itself.
    """
    order = np.argsort(ids, kind="stable")
    ids, rows, labels, found = ids[order], rows[order], labels[order], []
    for at in range(0, len(own_ids), TOGETHER):
        part = slice(at, at + TOGETHER)
        scores = own_rows[part] @ rows.T
        fits = ((own_labels[part, None] == labels) == same) & (own_ids[part, None] != ids)
        for w in range(low.shape[1]):
            inside = np.where(fits & (scores >= low[part, w, None]) & (scores <= high[part, w, None]), scores, -np.inf)
            if k < len(ids):
                inside[inside < np.partition(inside, -k, axis=1)[:, -k, None]] = -np.inf
            row, column = np.nonzero(inside > -np.inf)
            value = inside[row, column]
            ranked = np.lexsort((column, -value, row))
            row, column, value = row[ranked], column[ranked], value[ranked]
            keep = np.arange(len(row)) - np.searchsorted(row, row) < k
            found.append((row[keep] + at, np.full(keep.sum(), w), order[column[keep]], value[keep]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


class VectorTree:
    """``vec_id, label, vector`` rows of one vector length, dealt to the leaves of a tree.

    ``vector`` holds integers, as doubles, and ids occur once.  The split points come from
    at most ``SAMPLE`` rows, those with the least hashes of their ids.
    """

    def __init__(self, rows: DataFrame, leaf: int = LEAF, block: int = BLOCK):
        self.block = block
        count, length = rows.agg(F.count(F.lit(1)), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
        self.length = math.sqrt(length or 0)
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
        self.ids = np.array([r["vec_id"] for r in sample], np.int64)
        self.labels = np.array([r["label"] for r in sample], np.int64)
        self.sample = np.array([r["vector"] for r in sample], np.float64).reshape(len(sample), -1)
        levels = min(LEVELS, math.ceil(math.log(max(1.0, count / leaf), SPLITS)))
        self.nodes, self.leaves = fit_tree(lifted(self.sample, self.length), levels)
        self.rows = written(self._deal(rows), "tree")
        self._measure()

    def _deal(self, rows: DataFrame) -> DataFrame:
        nodes, length = self.nodes, self.length

        def deal(batches):
            for batch in batches:
                leaf, _ = descend(nodes, lifted(matrix(batch.column("vector")), length))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

        return rows.select("vec_id", "label", "vector").mapInArrow(deal, "vec_id long, label long, vector array<double>, leaf long")

    def _measure(self) -> None:
        """Fill the nodes' distance ranges from all rows; each task sends one range for each pair of siblings."""
        nodes, length = self.nodes, self.length

        def measure(batches):
            total = {}
            for batch in batches:
                for n, ranges in descend(nodes, lifted(matrix(batch.column("vector")), length))[1].items():
                    old = total.setdefault(n, ranges)
                    total[n] = np.stack([np.minimum(old[..., 0], ranges[..., 0]), np.maximum(old[..., 1], ranges[..., 1])], -1)
            for n, ranges in total.items():
                i, j = np.nonzero(ranges[..., 0] <= ranges[..., 1])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), n)), pa.array(i), pa.array(j), *map(pa.array, ranges[i, j].T)], names=["n", "i", "j", "low", "high"])

        for node in nodes:
            node.ranges = np.tile([np.inf, -np.inf], (len(node.points), len(node.points), 1))
        parts = self.rows.select("vector").mapInArrow(measure, "n long, i long, j long, low double, high double")
        for r in parts.groupBy("n", "i", "j").agg(F.min("low"), F.max("high")).collect():  # bounded by the size of the tree
            nodes[r[0]].ranges[r[1], r[2]] = r[3:]

    def search(self, queries: DataFrame, same: bool, k: int) -> DataFrame:
        """``query_id, window, rank, vec_id, score``: the k best rows in each window of scores.

        ``queries`` has ``vec_id, label, vector, low, high``; the last two are lists with
        the ends of each window, both included.  Only rows of the query's label count with
        ``same``, and only others without.
        """
        nodes, leaves, length = self.nodes, self.leaves, self.length
        sample = (self.ids, self.sample, self.labels)

        def ask(batches):
            for batch in batches:
                for at in range(0, batch.num_rows, TOGETHER):
                    part = batch.slice(at, TOGETHER)
                    rows, low, high = (matrix(part.column(c)) for c in ("vector", "low", "high"))
                    ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                    # The k-th best of the sample's rows is no better than that of all rows.
                    q, w, _, score = best_in_windows(*sample, ids, rows, labels, low, high, same, k)
                    full = np.zeros(low.shape, np.int64)
                    np.add.at(full, (q, w), 1)
                    worst = np.full(low.shape, np.inf)
                    np.minimum.at(worst, (q, w), score)
                    low = np.where(full == k, np.maximum(low, worst), low)
                    base = (rows * rows).sum(1)[:, None] + length**2
                    radius = lambda s: np.sqrt(np.maximum(base - 2 * np.clip(s, -base, base), 0))
                    inner, outer = np.where(low <= high, radius(high), np.inf), radius(low)
                    held = reachable(nodes, leaves, np.column_stack([rows, np.zeros(len(rows))]), inner, outer)
                    row, leaf = np.nonzero(held)
                    lows = pa.ListArray.from_arrays(pa.array(np.arange(len(low) + 1) * low.shape[1], pa.int32()), pa.array(low.ravel()))
                    kept = [lows if n == "low" else part.column(n) for n in ("vec_id", "label", "vector", "low", "high")]
                    for some in range(0, len(row), TOGETHER):
                        yield pa.RecordBatch.from_arrays([*[c.take(pa.array(row[some : some + TOGETHER])) for c in kept], pa.array(leaf[some : some + TOGETHER])], names=["vec_id", "label", "vector", "low", "high", "leaf"])

        fields = "vec_id long, label long, vector array<double>, low array<double>, high array<double>, leaf long"
        asked = written(queries.select("vec_id", "label", "vector", "low", "high").mapInArrow(ask, fields), "tree-queries")
        # Large leaves are cut into parts, and many queries into groups; each meets each once.
        parts = self.rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / self.block).alias("parts"))
        groups = asked.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / self.block).alias("groups"))
        cut = written(parts.join(groups, "leaf"), "leaves")
        number = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        left = asked.join(F.broadcast(cut), "leaf").withColumn("g", number("groups")).withColumn("p", every("parts"))
        right = self.rows.join(F.broadcast(cut), "leaf").withColumn("p", number("parts")).withColumn("g", every("groups"))

        def compare(a: pa.Table, b: pa.Table) -> pa.Table:
            found = (np.zeros(0, np.int64),) * 4
            if a.num_rows and b.num_rows:
                q, w, r, score = best_in_windows(
                    b["vec_id"].to_numpy(), matrix(b["vector"]), b["label"].to_numpy(),
                    a["vec_id"].to_numpy(), matrix(a["vector"]), a["label"].to_numpy(), matrix(a["low"]), matrix(a["high"]), same, k,
                )
                found = (a["vec_id"].to_numpy()[q], w, b["vec_id"].to_numpy()[r], score.astype(np.int64))
            return pa.table(dict(zip(("query_id", "window", "vec_id", "score"), found)))

        keys = ("leaf", "p", "g")
        pairs = left.drop("parts", "groups").groupBy(*keys).cogroup(right.drop("parts", "groups").groupBy(*keys))
        best = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "vec_id")
        ranked = pairs.applyInArrow(compare, "query_id long, window long, vec_id long, score long").withColumn("rank", F.row_number().over(best))
        return ranked.where(F.col("rank") <= k).select("query_id", "window", "rank", "vec_id", "score")


def labelled_vectors(table: DataFrame, vec_id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """``vec_id, label, vector`` in whole steps of 1/256, of rows that have all three and finite components.

    Of several rows with one id, that with the least label and then the least vector counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return rows.select("vec_id", "row.label", F.transform("row.vector", lambda x: F.floor(x * 256).cast("double")).alias("vector"))


def hard_negatives(table: DataFrame, every: int = 100, least: int = 30, most: int = 90, positives: int = POSITIVES, negatives: int = NEGATIVES, leaf: int = LEAF, block: int = BLOCK) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``table`` is what :func:`labelled_vectors` returns.  Anchors are rows whose id is
    divisible by ``every``; their positives are the best other rows of their label.  The
    negatives of a positive are the best rows of other labels that score ``least`` to
    ``most`` percent of the positive, both included.  A positive without any gives no row.
    Vectors are compared with those of their own length.
    """
    table = written(table, "labelled-vectors")
    found = None
    for (size,) in table.select(F.size("vector")).distinct().collect():
        rows = table.where(F.size("vector") == size)
        tree = VectorTree(rows, leaf, block)
        anchors = rows.where(F.col("vec_id") % every == 0)
        open_ends = [F.array(F.lit(x)).alias(n) for n, x in (("low", float("-inf")), ("high", float("inf")))]
        near = written(tree.search(anchors.select("*", *open_ends), True, positives), "positives")
        # One window for each positive, in order of rank; an anchor that has fewer gets empty ones.
        listed = near.groupBy("query_id").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores"))
        score = lambda i: F.try_element_at("scores", i)
        ranks = F.array(*[F.lit(i + 1) for i in range(positives)])
        low = F.transform(ranks, lambda i: F.coalesce(F.ceil(score(i) * least / 100), F.lit(1)).cast("double"))
        high = F.transform(ranks, lambda i: F.coalesce(F.floor(score(i) * most / 100), F.lit(0)).cast("double"))
        asked = anchors.join(listed.withColumnRenamed("query_id", "vec_id"), "vec_id").withColumns({"low": low, "high": high})
        hard = tree.search(asked, False, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        pairs = near.select("query_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        joined = hard.join(pairs, ["query_id", "window"]).select(F.col("query_id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        found = joined if found is None else found.unionByName(joined)
    if found is None:
        return table.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return found
