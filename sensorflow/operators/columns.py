"""Small column and caching helpers shared by jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def mask_columns(df: DataFrame, columns: Sequence[str], fill=None) -> DataFrame:
    """Overwrite ``columns`` with a constant (NULL by default), keeping their types,
    for example to confirm that scoring never reads the label."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}")
    types = dict(df.dtypes)
    return df.withColumns({c: F.lit(fill).cast(types[c]) for c in columns})


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for several consumers inside the block and always release it."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def repeat_rows(df: DataFrame, count: str, piece: int = 100_000) -> DataFrame:
    """Every row as many times as its column ``count`` says, without that column.

    Rows are repeated in pieces, so that a very large count is never one array in memory.
    """
    pieces = F.sequence(F.lit(0).cast("long"), F.floor((F.col(count) - 1) / F.lit(piece)))
    cut = df.where(F.col(count) > 0).withColumn("__piece", F.explode(pieces))
    here = F.least(F.lit(piece).cast("long"), F.col(count) - F.col("__piece") * F.lit(piece)).cast("int")
    return cut.withColumn("__copy", F.explode(F.array_repeat(F.lit(True), here))).drop(count, "__piece", "__copy")


def count_copies(rows: DataFrame, name: str = "n") -> DataFrame:
    """``rows`` with each run of copies shortened to one row and their number in the column ``name``.

    Equal rows are counted within one Arrow batch at a time.  A row that is stored very often
    is so cut down before a shuffle, in memory that does not grow with the rows of a task, as a
    map-side aggregation's does.  What is left must still be added up by its values.
    """
    columns = rows.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = pa.Table.from_batches([batch]).group_by(columns, use_threads=False).aggregate([([], "count_all")])
            yield from counted.select([*columns, "count_all"]).rename_columns([*columns, name]).to_batches()

    fields = [T.StructField(f.name, f.dataType) for f in rows.schema.fields]
    return rows.mapInArrow(count, T.StructType([*fields, T.StructField(name, T.LongType())]))
