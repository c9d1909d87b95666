"""Occupancy labels from the motion reading."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorflow.functions.predicates import occupancy_label
from sensorflow.schemas import LABEL, LABELLED_COLUMNS, MOTION_COLUMN


def with_label(aligned: DataFrame, source: str = MOTION_COLUMN, threshold: float = 0.0,
               label: str = LABEL) -> DataFrame:
    """Replace the motion reading by the occupancy label: 1 above the threshold, else 0.

    Negative readings give 0; NULL and NaN give a NULL label.  The source column is
    dropped and the other columns are copied unchanged, one output row per input row.
    """
    labelled = aligned.withColumn(label, occupancy_label(source, threshold)).drop(source)
    if set(LABELLED_COLUMNS) <= set(labelled.columns) and label == LABEL:
        return labelled.select(*LABELLED_COLUMNS)
    return labelled
