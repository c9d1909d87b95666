"""Room and label indexes and flattened feature columns, as tables.

These expose what the model's stages compute, as plain DataFrames that can be
checked and joined: the room numbering, the one-hot room vector and the assembled
feature vector (with the rows the model cannot use set apart).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.ml import model as occupancy
from sensorflow.operators.ranking import prefix_sums
from sensorflow.schemas import LABEL, MEASUREMENTS


def frequency_index(df: DataFrame, column: str, index_name: str, tie_key=None) -> DataFrame:
    """Distinct non-NULL values numbered from 0.0 by falling row count, ties by ``tie_key``.

    Counting is a distributed aggregation.  The number of a value is how many values
    come before it in (falling count, tie key) order, taken with the range-bucketed
    running sums of :func:`sensorflow.operators.ranking.prefix_sums`, so even a very
    long list of rooms is never ordered in one task.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    tie = F.col(column) if tie_key is None else tie_key
    keyed = counts.select(
        column, "n_rows", F.struct((-F.col("n_rows")).alias("neg_rows"), tie.alias("tie")).alias("__order"),
        F.lit(1).alias("__one"),
    )
    ranked = prefix_sums(keyed, "__order", ["__one"])
    return ranked.select(column, "n_rows", F.col("__one_before").cast("double").alias(index_name))


def room_index(train_rows: DataFrame, room: str = "room") -> DataFrame:
    """Training rooms numbered by falling row count, ties to the name first by code point."""
    return frequency_index(train_rows, room, occupancy.ROOM_INDEX)


def label_index(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Labels numbered by falling frequency, ties to the label whose text sorts first."""
    return frequency_index(rows, label, "label_index", F.col(label).cast("string"))


def room_one_hot(rows: DataFrame, train_rows: DataFrame, room: str = "room") -> DataFrame:
    """``room_vec`` as an array of k - 1 doubles by the training index; unseen rooms all zeros."""
    indexer = occupancy.fit_room_indexer(train_rows, room)
    encoded = Pipeline(stages=[indexer, *occupancy.room_encoder(indexer)]).fit(train_rows).transform(rows)
    k = len(indexer.labels)
    vec = vector_to_array(occupancy.ROOM_VEC) if k > 1 else F.array().cast("array<double>")
    return encoded.withColumn(occupancy.ROOM_VEC, vec)


def assemble_features(rows: DataFrame, train_rows: DataFrame, numeric: Sequence[str] = MEASUREMENTS,
                      room: str = "room") -> DataFrame:
    """Each row's feature array (measurements, then ``room_vec``) and its status.

    Rows with a NULL or NaN measurement get NULL features and status 'rejected' and
    stay in the result, so input rows = ok rows + rejected rows.
    """
    indexer = occupancy.fit_room_indexer(train_rows, room)
    stages = occupancy.feature_stages(indexer, numeric, on_invalid="keep")
    encoded = Pipeline(stages=stages).fit(train_rows).transform(rows)
    ok = occupancy.usable(encoded, numeric)
    return encoded.select(
        "*",
        F.when(ok, vector_to_array(occupancy.FEATURES)).alias("__features"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
    ).drop(occupancy.FEATURES).withColumnRenamed("__features", occupancy.FEATURES)
