"""The batch job's stages as lazy DataFrames over a folder of tables.

raw lines -> long readings -> aligned table -> labelled table.  Nothing runs until a
job acts on the result, so Catalyst sees each job's whole plan and prunes columns and
pushes filters through every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.align import align_sensors
from sensorflow.operators.labels import with_label
from sensorflow.operators.readings import split_validated, to_long_readings, validate_readings
from sensorflow.session import new_path, use_utc
from sensorflow.sources.tables import read_table, table_mark, table_version

RAW_TABLE = "sensor_readings"
MESSAGES_TABLE = "input_messages"
REGISTRY_TABLE = "room_info"
KINDS_TABLE = "sensor_kinds"


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the raw sensor files as the file reader yields them."""
    use_utc(spark)
    return read_table(spark, tables_dir, RAW_TABLE).select("file_path", "epoch", "reading")


def long_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_long_readings(raw_lines(spark, tables_dir))


def accepted_readings(spark: SparkSession, tables_dir: str, *sensors: str) -> DataFrame:
    """Long readings with a time and a number, of the named sensors or of all."""
    accepted, _ = split_validated(validate_readings(long_readings(spark, tables_dir)))
    return accepted.where(F.col("sensor").isin(*sensors)) if sensors else accepted


def aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align_sensors(long_readings(spark, tables_dir))


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_label(aligned(spark, tables_dir))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, MESSAGES_TABLE)


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REGISTRY_TABLE)


def sensor_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, KINDS_TABLE)


# Stage tables written by this process: (application, tables folder, stage) -> what the
# stage was made from, and its path.
_WRITTEN: dict[tuple[str, str, str], tuple[str, str]] = {}


# Tables that stages were made from: (application, tables folder, table) -> mark and version when last seen.
_SEEN: dict[tuple[str, str, str], tuple[str, str]] = {}


def source_version(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The version of a table; its files are listed only when its mark is another than last time."""
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), name)
    mark = table_mark(spark, tables_dir, name)
    if key not in _SEEN or _SEEN[key][0] != mark:
        _SEEN[key] = (mark, table_version(spark, tables_dir, name))
    return _SEEN[key][1]


def stage_path(spark: SparkSession, tables_dir: str, name: str, build: Callable[[], DataFrame], source: str, refresh: bool = False) -> str:
    """Path of a stage that is written once for each ``source`` and read by every later job.

    Writing cuts the lineage (the alignment is not recomputed for each consumer) and
    the written table survives the loss of any executor.  ``source`` names what the stage
    is made from: the version of a table, or the path of an earlier stage.  When it is
    another than last time, or with ``refresh``, ``build`` makes the stage anew, in a new
    folder, so that results which read the old one stay whole.
    """
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), name)
    made_from, path = _WRITTEN.get(key, (None, ""))
    if made_from != source or refresh:
        path = new_path(spark, "stages", name)
        build().write.parquet(path)
        _WRITTEN[key] = (source, path)
    return path


def aligned_path(spark: SparkSession, tables_dir: str, refresh: bool = False) -> str:
    """Path of the aligned table, written anew when the raw lines' files have changed."""
    source = source_version(spark, tables_dir, RAW_TABLE)
    return stage_path(spark, tables_dir, "aligned", lambda: aligned(spark, tables_dir), source, refresh)


def aligned_table(spark: SparkSession, tables_dir: str, refresh: bool = False) -> DataFrame:
    """The written aligned table (see :func:`aligned_path`)."""
    return spark.read.parquet(aligned_path(spark, tables_dir, refresh))


def labelled_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table: the label rule applied to the written aligned table."""
    return with_label(aligned_table(spark, tables_dir))
