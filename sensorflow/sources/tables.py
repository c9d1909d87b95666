"""Named Parquet tables in one folder: ``<tables_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_version(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A text that changes when any of the table's files is added, removed or rewritten.

    Only the files' names, lengths and times are read, not what they hold.
    """
    files = spark.read.format("binaryFile").load(table_path(tables_dir, name))
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, marks = files.agg(F.count(F.lit(1)), F.sum(mark)).first()
    return f"{count}:{marks}"


def table_mark(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Time and length of the table's file or topmost folder, from one call to its file system.

    Writing to a table with Spark changes it.  Some object stores give a folder no lasting
    time, so a changed mark says that files may have changed, and :func:`table_version`
    whether they have.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return f"{status.getModificationTime()}:{status.getLen()}"
