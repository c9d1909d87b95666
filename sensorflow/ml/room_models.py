"""A logistic regression for every room, all fitted at once.

Each pass adds up what Newton's method needs, one short row a room, so that a room with a
large share of the rows is spread over all tasks and thousands of rooms cost as many passes
as one.  Only the steps themselves, a system of a few equations a room, are taken in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.columns import cached
from sensorflow.session import written

#: Weight of the squared coefficients beside the average log loss.
PENALTY = 0.005
#: A room is done when no slope of its loss is steeper; and passes at most.
STEEP, PASSES = 1e-9, 60

_MODEL = "room string, weights array<double>, base array<double>, step array<double>, loss double, done boolean"


def _standard(columns: Sequence[str]) -> list[Column]:
    """Each column less its room's mean, in the room's standard deviations; 0 where it is constant."""
    scaled = lambda i, c: F.try_divide(F.col(c) - F.col("means")[i], F.col("deviations")[i])
    return [F.coalesce(scaled(i, c), F.lit(0.0)) for i, c in enumerate(columns)]


def _margin(columns: Sequence[Column]) -> Column:
    """The log odds of label 1: ``weights`` holds a coefficient for each column, then the intercept."""
    return sum((F.col("weights")[i] * c for i, c in enumerate(columns)), F.col("weights")[len(columns)])


def _steps(batches: Iterator[pd.DataFrame], size: int, penalty: float) -> Iterator[pd.DataFrame]:
    """The next weights of each room from the sums at its present ones.

    A step that made the loss greater is taken back by half, which Newton's method needs to
    be sure to arrive.
    """
    upper = np.triu_indices(size)
    fine = np.append(np.full(size - 1, 2 * penalty), 0.0)
    for rooms in batches:
        out = []
        for r in rooms.itertuples(index=False):
            weights, base, step = (np.array(x, float) for x in (r.weights, r.base, r.step))
            loss = r.losses / r.n + penalty * float(weights[:-1] @ weights[:-1])
            slope = np.array(r.slopes, float) / r.n + fine * weights
            if loss > r.loss + 1e-12 * abs(r.loss) and np.abs(step).max() > 1e-12:
                out.append((r.room, base + step / 2, base, step / 2, r.loss, False))
                continue
            bend = np.zeros((size, size))
            bend[upper] = np.array(r.bends, float) / r.n
            bend = bend + np.triu(bend, 1).T + np.diag(fine)
            step = -np.linalg.lstsq(bend, slope, rcond=None)[0]
            done = bool(np.abs(slope).max() < STEEP)
            out.append((r.room, weights if done else weights + step, weights, step, loss, done))
        yield pd.DataFrame(out, columns=["room", "weights", "base", "step", "loss", "done"])


def fit(rows: DataFrame, columns: Sequence[str], penalty: float = PENALTY) -> DataFrame:
    """``room, weights, means, deviations`` for each room whose rows hold both labels.

    ``rows`` have a room, a 0/1 ``label`` and finite ``columns``.  The weights minimise the average
    log loss plus ``penalty`` times the sum of the squared coefficients; the last is the
    intercept, which has no penalty.  Columns are taken less their mean in standard deviations.
    """
    size = len(columns) + 1
    known = rows.where(F.col("room").isNotNull() & F.col("label").isin(0, 1))
    scale = known.groupBy("room").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("label").alias("share"),
        F.array(*[F.avg(c) for c in columns]).alias("means"),
        # A constant column can have a tiny deviation by rounding alone.
        F.array(*[F.when(F.min(c) < F.max(c), F.stddev_samp(c)).otherwise(F.lit(0.0)) for c in columns]).alias("deviations"),
    )
    scale = written(scale.where("share > 0 and share < 1"), "room_scales")
    named = [f"x{i}" for i in range(size - 1)]
    scaled = known.join(scale.drop("n", "share"), "room").select("room", "label", *[c.alias(n) for n, c in zip(named, _standard(columns))])
    zeros = F.array_repeat(F.lit(0.0), size)
    start = F.concat(F.array_repeat(F.lit(0.0), size - 1), F.array(F.ln(F.col("share") / (1 - F.col("share")))))
    models = scale.select("room", start.alias("weights"), start.alias("base"), zeros.alias("step"), F.lit(float("inf")).alias("loss"), F.lit(False).alias("done"))
    inputs = [*map(F.col, named), F.lit(1.0)]
    chance, margin = F.col("chance"), F.col("margin")
    # ln(1 + e^m) - label * m, written so that no large m overflows.
    loss = F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - F.col("label") * margin
    sums = [F.count(F.lit(1)).alias("n"), F.sum(loss).alias("losses"), F.array(*[F.sum((chance - F.col("label")) * x) for x in inputs]).alias("slopes")]
    sums.append(F.array(*[F.sum(chance * (1 - chance) * inputs[i] * inputs[j]) for i in range(size) for j in range(i, size)]).alias("bends"))
    finished = None
    with cached(scaled):
        for _ in range(PASSES):
            at = scaled.join(models.select("room", "weights"), "room").withColumn("margin", _margin(inputs[:-1]))
            at = at.withColumn("chance", 1 / (1 + F.exp(-margin)))
            moved = models.join(at.groupBy("room").agg(*sums), "room").mapInPandas(lambda b: _steps(b, size, penalty), _MODEL)
            moved = written(moved, "room_steps")
            done = moved.where("done")
            finished = done if finished is None else finished.unionByName(done)
            models = moved.where("not done")
            if models.isEmpty():
                break
    # A room that is still moving after the last pass keeps its latest weights.
    found = finished.unionByName(models).select("room", "weights")
    return found.join(scale.select("room", "means", "deviations"), "room")


def score(models: DataFrame, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``room, label, score`` of the rows whose room has a model; the score is the log odds of label 1."""
    return rows.join(models, "room").select("room", "label", _margin(_standard(columns)).alias("score"))
