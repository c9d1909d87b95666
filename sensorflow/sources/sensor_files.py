"""Raw sensor files and the CSV tree of long readings.

Raw exports are headerless ``epoch,reading`` files laid out as
``<root>/<room>/<sensor>.csv``.  They are read with a declared schema (no inference
pass over the files) and each line keeps the path of its file, taken from the scan's
``_metadata`` column, which, unlike ``input_file_name()``, does not block filter
pushdown.

Long readings are written back as a partitioned tree, ``<root>/room=<room>/sensor=<sensor>/``
with several part files per series, and read back by the same scan: room and sensor come
from the path in both layouts, so names such as ``007`` keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.paths import decode_file_uri
from sensorflow.operators.readings import to_long_readings
from sensorflow.schemas import FILE_SCHEMA


def _csv_reader(spark: SparkSession, schema: T.StructType | None, sep: str = ","):
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("inferSchema", True)
    return (
        reader.option("header", False)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("nanValue", "NaN")
    )


def read_sensor_files(spark: SparkSession, root: str, files: str = "*/*.csv", sep: str = ",",
                      schema: T.StructType | None = FILE_SCHEMA) -> DataFrame:
    """Raw lines of every file matching ``<root>/<files>`` as (file_path, epoch, reading).

    A field that does not parse gives NULL rather than failing the scan.  Narrow
    ``files`` (for example ``"*/co2.csv"``) to prune whole files from the scan.
    ``schema=None`` infers the two column types, at the cost of an extra pass over
    the files; the declared schema is the default.
    """
    raw = _csv_reader(spark, schema, sep).csv(f"{root.rstrip('/')}/{files}")
    first, second = raw.columns[:2]
    return raw.select(
        decode_file_uri(F.col("_metadata.file_path")).alias("file_path"),
        F.col(first).try_cast("long").alias("epoch"),
        F.col(second).try_cast("double").alias("reading"),
    )


def read_sensor_files_stream(spark: SparkSession, root: str, files: str = "*/*.csv", **options) -> DataFrame:
    """The same scan as a file stream: each newly arrived file is read once."""
    reader = spark.readStream.schema(FILE_SCHEMA).option("header", False).option("nanValue", "NaN")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(f"{root.rstrip('/')}/{files}").select(
        decode_file_uri(F.col("_metadata.file_path")).alias("file_path"),
        F.col("epoch"),
        F.col("reading"),
    )


def write_sensor_tree(long_readings: DataFrame, path: str, regroup: bool = False) -> None:
    """Write long readings as headerless ``epoch,value`` CSV files, one folder per series.

    By default each task writes the rows it holds, with no shuffle: readings that
    come from file scans are already clustered by series, so each task writes a few
    files and the tasks stay as balanced as the scan.  With ``regroup`` (for input
    scattered across tasks, such as the output of a hash aggregation) the rows are
    first range-partitioned on (room, sensor, time), so each task writes a contiguous
    run of series and a large series spreads over several tasks.
    """
    rows = long_readings.select(
        F.unix_seconds("time").alias("epoch"),
        F.col("value").alias("reading"),
        F.col("room"),
        F.col("sensor"),
    )
    if regroup:
        rows = rows.repartitionByRange("room", "sensor", "epoch")
    (
        rows.write.mode("overwrite")
        .partitionBy("room", "sensor")
        .option("header", False)
        .option("nanValue", "NaN")
        .csv(path)
    )


def read_sensor_tree(spark: SparkSession, path: str) -> DataFrame:
    """Read a tree written by :func:`write_sensor_tree` back as long readings."""
    return to_long_readings(read_sensor_files(spark, path, files="*/*/*.csv"))
