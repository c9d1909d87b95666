"""Predicates and derived values on single columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(column: str, dtype: T.DataType) -> Column:
    """NULL, or the empty string in a string column.  NaN and blanks are values.

    The type decides the test, so a double or timestamp is never compared with a
    string (which raises under ANSI mode).
    """
    col = F.col(column)
    if isinstance(dtype, T.StringType):
        return col.isNull() | (col == F.lit(""))
    return col.isNull()


def occupancy_label(motion: Column | str, threshold: float = 0.0) -> Column:
    """1 when the motion reading is above the threshold, 0 at or below it.

    NULL and NaN readings give NULL, so they never become labels.  NaN is tested
    first because Spark orders NaN above every number.
    """
    col = F.col(motion) if isinstance(motion, str) else motion
    return (
        F.when(col.isNull() | F.isnan(col), F.lit(None).cast("int"))
        .when(col > F.lit(threshold), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )
