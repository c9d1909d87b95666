"""Apply a numpy function to every text of a table, in bounded slices."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorflow.llm.text import text_slices

#: Rows that Spark sends to Python at once unless the session sets a number; texts can be long.
ROWS_AT_ONCE = 1_000
_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def column(name: str) -> Column:
    """A column by its exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def map_texts(docs: DataFrame, text: str, keep: list[str], fields: str, make: Callable[[], Callable], beside: str | None = None) -> DataFrame:
    """The columns ``keep`` and those that a function makes of the texts.

    ``make()`` is called once in each task and returns ``function(data, bounds)`` (see
    :func:`sensorflow.llm.text.text_slices`), which returns one array for each column in
    the DDL string ``fields``, with one value for each text; or a pair of row numbers and
    such arrays, if it makes any number of rows of a text.  The texts' values of the column
    ``beside``, if named, are the function's third argument.
    """
    settings = docs.sparkSession.conf
    if settings.get(_ROWS_SETTING, None) is None:
        settings.set(_ROWS_SETTING, str(ROWS_AT_ONCE))
    made = StructType.fromDDL(fields)
    schema = StructType([docs.schema[k] for k in keep] + made.fields)
    source = docs.select(*[column(k).alias(f"k{i}") for i, k in enumerate(keep)], column(text).cast("string").alias("text"), *[column(b).alias("beside") for b in [beside] if b])

    def run(batches):
        function = make()
        target = to_arrow_schema(schema)
        for batch in batches:
            for first, last, data, bounds in text_slices(batch.column(len(keep))):
                others = [batch.column(len(keep) + 1).slice(first, last - first)] if beside else []
                result = function(data, bounds, *others)
                kept = [batch.column(i).slice(first, last - first) for i in range(len(keep))]
                if isinstance(result, tuple):
                    rows, result = result
                    kept = [k.take(pa.array(rows)) for k in kept]
                arrays = [a if isinstance(a, (pa.Array, pa.ChunkedArray)) else pa.array(a) for a in result]
                arrays = [a.cast(t.type) if a.type != t.type else a for a, t in zip([*kept, *arrays], target)]
                yield pa.RecordBatch.from_arrays(arrays, schema=target)

    return source.mapInArrow(run, schema)
