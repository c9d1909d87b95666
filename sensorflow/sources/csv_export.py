"""Headed CSV export of labelled rows, the file source that message publishing reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sensorflow.schemas import LABELLED_SCHEMA, TIME_FORMAT


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with comma-separated files that start with a header line.

    Spaces around values are kept (the writer trims them by default), times are
    written to the second, and writing stays parallel unless ``single_file`` asks for
    one part file, which funnels every row through one task.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("sep", ",")
        .option("timestampFormat", TIME_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nanValue", "NaN")
        .csv(path)
    )


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType = LABELLED_SCHEMA) -> DataFrame:
    """Read an export back using its header and the declared schema.

    The writer puts NULL as an empty field and an empty string as ``""``.  Reading
    with a NULL marker that never occurs keeps the two apart: an empty field is still
    NULL, while ``""`` reads back as the empty string.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "\u0000")
        .option("sep", ",")
        .option("timestampFormat", TIME_FORMAT)
        .option("nanValue", "NaN")
        .option("enforceSchema", False)
        .csv(path)
    )
