"""Gradient-boosted trees over numbers and one category with any number of values.

The trees are those of a one-hot encoded category: a split asks whether a number is at most
a cut point, or whether the category has one certain value.  The one-hot columns are never
laid out, though, so that a row takes the same space for ten categories and for ten thousand.
Numbers are first replaced by their bin, and rows that are then equal are kept once, with
their count.

Each level of a tree takes one pass over the rows: tasks add up the rows of every bin and
category, node by node, and the sums of a node meet in one task, which finds its best split.
Only the splits come to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.columns import cached

#: Rows that a task holds at a time, the fewest that are worth a task of their own, and the most of one task.
BLOCK_ROWS, TASK_ROWS, MOST_ROWS = 200_000, 40_000, 1_000_000
#: Rows that place the cut points between bins.
CUT_ROWS = 10_000
#: Sums that are added up by one task.
TASK_SUMS = 1_000_000
#: A smaller fall of the variance comes from rounding.
LEAST_GAIN = 1e-12
_LEVEL = StorageLevel.MEMORY_AND_DISK


class Tree(NamedTuple):
    """Node i has the children 2i + 1, where its split holds, and 2i + 2.

    ``feature`` is -1 in a leaf, and the number of numeric columns where the category is asked for.
    """

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray


class Block(NamedTuple):
    """Distinct rows: their bins and, last, their category; label -1 or 1, count, score so far and what it lacks."""

    codes: np.ndarray
    sign: np.ndarray
    count: np.ndarray
    margin: np.ndarray
    target: np.ndarray


class Split(NamedTuple):
    value: float
    feature: int = -1
    cut: int = 0
    left: float = 0.0
    right: float = 0.0


def _cuts(numbers: np.ndarray, bins: int) -> np.ndarray:
    """Up to ``bins - 1`` points between the values of ``numbers``, after about equal shares of them.

    After a value that fills several bins the next points follow closely, until all are used.
    """
    values, counts = np.unique(numbers, return_counts=True)
    with np.errstate(invalid="ignore"):
        between = (values[:-1] + values[1:]) / 2
    between = np.where(np.isfinite(between), between, values[:-1])
    if len(between) < bins:
        return between
    share, reached, found = len(numbers) / bins, np.cumsum(counts), []
    for i, point in enumerate(between):
        wanted = share * (len(found) + 1)
        if abs(reached[i] - wanted) < abs(reached[i + 1] - wanted):
            found.append(point)
    return np.array(found)


def cut_points(rows: DataFrame, columns: Sequence[str], bins: int, seed: int = 142) -> list[np.ndarray]:
    """The points that part each column into bins, by all rows or, as in Spark's own tree learner, about ``CUT_ROWS`` of them.

    All rows are then put into these bins.
    """
    numbers, n = rows.select(*[F.col(c).cast("double") for c in columns]), rows.count()
    some = numbers.sample(CUT_ROWS / n, seed) if n > CUT_ROWS else numbers
    found = np.array(some.collect(), float).reshape(-1, len(columns))
    return [_cuts(x, bins) for x in found.T]


def _binned(batches: Iterator[pd.DataFrame], cuts: Sequence[np.ndarray]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield rows.assign(**{f"x{i}": np.searchsorted(c, rows[f"x{i}"].to_numpy(float)).astype("int32") for i, c in enumerate(cuts)})


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches joined to greater ones, each as the bytes of one array with a line for each column."""
    held, size = [], 0
    for rows in batches:
        held.append(rows.to_numpy("int64").T)
        size += len(rows)
        if size >= BLOCK_ROWS:
            yield pd.DataFrame({"block": [np.hstack(held).tobytes()]})
            held, size = [], 0
    if size:
        yield pd.DataFrame({"block": [np.hstack(held).tobytes()]})


def _tasks(rows: int, cores: int) -> int:
    """Tasks of one pass.  It is so short that to start a task costs more than its rows, so no core gets a second one early."""
    return 1 + max(min(rows // TASK_ROWS, cores - 1), rows // MOST_ROWS)


def _first(block: bytes, lines: int) -> Block:
    values = np.frombuffer(block, "int64").reshape(lines, -1)
    sign = 2.0 * values[-2] - 1
    return Block(values[:-2].astype("int32"), sign, values[-1].astype(float), np.zeros(len(sign)), sign)


def _nodes(tree: Tree, codes: np.ndarray, levels: int) -> np.ndarray:
    """The node of each row after ``levels`` splits, or the leaf where it ended before."""
    at, row, category = np.zeros(codes.shape[1], "int64"), np.arange(codes.shape[1]), len(codes) - 1
    for _ in range(levels):
        feature, cut = tree.feature[at], tree.cut[at]
        code = codes[feature, row]
        left = np.where(feature == category, code == cut, code <= cut)
        at = np.where(feature < 0, at, 2 * at + 2 - left)
    return at


def _moved(block: Block, tree: Tree, levels: int, step: float) -> Block:
    """The block with the tree's values added to its scores; the new target is the slope of the log loss."""
    margin = block.margin + step * tree.value[_nodes(tree, block.codes, levels)]
    return block._replace(margin=margin, target=4 * block.sign / (1 + np.exp(2 * block.sign * margin)))


def _sums(blocks: Iterator[Block], tree: Tree, level: int, widths: Sequence[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each node of a level, the rows and the sum of their targets by bin, column after column."""
    first, nodes = 2**level - 1, 2**level
    total = np.zeros((2, nodes, sum(widths)))
    for block in blocks:
        node = _nodes(tree, block.codes, level) - first
        here = node >= 0
        node, codes, count = node[here], block.codes[:, here], block.count[here]
        start = 0
        for code, width in zip(codes, widths):
            for sums, weights in zip(total, (count, count * block.target[here])):
                sums[:, start : start + width] += np.bincount(node * width + code, weights, nodes * width).reshape(nodes, width)
            start += width
    for i in np.flatnonzero(total[0].any(axis=1)):
        yield int(i) + first, total[:, i]


def _best_split(sums: np.ndarray, widths: Sequence[int], asked: int) -> Split:
    """The split after which targets vary least; of the categories, the first ``asked`` can be asked for."""
    ends = np.cumsum(widths)
    parts = np.split(sums, ends[:-1], axis=1)
    n, s = parts[0].sum(axis=1)
    left = np.hstack([*[p.cumsum(axis=1) for p in parts[:-1]], parts[-1][:, :asked]])
    right = np.array([[n], [s]]) - left
    both = (left[0] > 0) & (right[0] > 0)
    size = np.where(both, left[0], 1.0), np.where(both, right[0], 1.0)
    gain = np.where(both, left[1] ** 2 / size[0] + right[1] ** 2 / size[1] - s**2 / n, 0.0)
    if not len(gain) or gain.max() <= LEAST_GAIN * n:
        return Split(s / n)
    i = int(gain.argmax())
    feature = int(np.searchsorted(ends, i, side="right"))
    return Split(s / n, feature, i - int(ends[feature] - widths[feature]), left[1, i] / left[0, i], right[1, i] / right[0, i])


def _grow(blocks: RDD, depth: int, widths: Sequence[int], asked: int) -> Tree:
    size = 2 ** (depth + 1) - 1
    tree = Tree(np.full(size, -1), np.zeros(size, "int64"), np.zeros(size))
    for level in range(depth):
        sums = blocks.mapPartitions(lambda b: _sums(b, tree, level, widths))
        if (parts := blocks.getNumPartitions()) > 1:
            sums = sums.reduceByKey(np.add, min(2**level, 1 + 2**level * sum(widths) * parts // TASK_SUMS))
        splits = sums.mapValues(lambda s: _best_split(s, widths, asked)).collect()
        for node, split in splits:
            tree.feature[node], tree.cut[node], tree.value[node] = split.feature, split.cut, split.value
            if split.feature >= 0:
                tree.value[2 * node + 1], tree.value[2 * node + 2] = split.left, split.right
        if all(split.feature < 0 for _, split in splits):
            break
    return tree


def _number(x: float) -> str:
    return f"{float(x)!r}D" if math.isfinite(x) else f"double('{x}')"


def _as_sql(tree: Tree, columns: Sequence[str], cuts: Sequence[np.ndarray], category: str, step: float, node: int = 0) -> str:
    feature, cut = tree.feature[node], tree.cut[node]
    if feature < 0:
        return _number(step * tree.value[node])
    asked = f"{category} = {cut}" if feature == len(columns) else f"`{columns[feature]}` <= {_number(cuts[feature][cut])}"
    sides = [_as_sql(tree, columns, cuts, category, step, 2 * node + i) for i in (1, 2)]
    return f"if({asked}, {sides[0]}, {sides[1]})"


def fit(rows: DataFrame, columns: Sequence[str], category: str | None, categories: int, label: str, depth: int = 5,
        trees: int = 20, bins: int = 32, step: float = 0.1) -> str:
    """A SQL expression for the score of a row: half the log odds of label 1.

    ``rows`` have a 0/1 ``label``, ``columns`` without NULL or NaN, and a ``category`` from 0.  Splits
    ask for the first ``categories`` of its values; those above count as one.  The first tree
    fits the labels as -1 and 1, and each later one the slope of the log loss, taken times ``step``.
    """
    cuts = cut_points(rows, columns, bins)
    named = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)]
    value: Column = F.least(F.col(category), F.lit(categories)) if category else F.lit(0)
    coded = rows.select(*named, value.cast("int").alias("category"), F.col(label).cast("int").alias("label"))
    schema = ", ".join(f"{c} int" for c in coded.columns)
    distinct = coded.mapInPandas(lambda b: _binned(b, cuts), schema).groupBy(*coded.columns).agg(F.count(F.lit(1)).alias("n"))
    lines, widths = len(distinct.columns), [*[len(c) + 1 for c in cuts], categories + 1]
    with cached(distinct):
        few = distinct.coalesce(_tasks(distinct.count(), rows.sparkSession.sparkContext.defaultParallelism))
        blocks = few.mapInPandas(_blocks, "block binary").rdd.map(lambda r: _first(bytes(r[0]), lines)).persist(_LEVEL)
        grown, before = [], blocks
        try:
            for i in range(trees):
                tree, weight = _grow(blocks, depth, widths, categories), step if i else 1.0
                grown.append(_as_sql(tree, columns, cuts, category, weight))
                if before is not blocks:
                    before.unpersist()
                before, blocks = blocks, blocks.map(lambda b, t=tree, w=weight: _moved(b, t, depth, w)).persist(_LEVEL)
        finally:
            before.unpersist()
            blocks.unpersist()
    return f"aggregate(array({', '.join(grown)}), 0D, (score, x) -> score + x)"
