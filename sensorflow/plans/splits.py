"""Ranks and train/test splits of the labelled table, and the holdout export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import splits
from sensorflow.operators.ranking import with_time_rank
from sensorflow.plans import stages
from sensorflow.schemas import LABELLED_COLUMNS, LABELLED_SCHEMA
from sensorflow.session import new_path
from sensorflow.sources.csv_export import export_csv, read_exported_csv

SEED = 142
TRAIN_FRACTION = 0.8


def time_percent_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled row with the global relative rank of its time (NULL times first)."""
    return with_time_rank(stages.labelled_table(spark, tables_dir)).select(*LABELLED_COLUMNS, "rank")


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows ranked at most 0.8 in time train; every later row tests."""
    return splits.chronological_split(stages.labelled_table(spark, tables_dir), TRAIN_FRACTION)


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded (142) pseudo-random 80/20 split, as the occupancy model is trained."""
    return splits.random_split(stages.labelled_table(spark, tables_dir), (TRAIN_FRACTION, 1 - TRAIN_FRACTION), SEED)


def keyed_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 split by an MD5 hash of seed, room and time: the same under any layout."""
    return splits.keyed_split(stages.labelled_table(spark, tables_dir), SEED, int(TRAIN_FRACTION * 100))


def split_path(spark: SparkSession, tables_dir: str, kind: str) -> str:
    """Path of the labelled table with its ``split`` column, written once for each aligned table."""
    split = {"random": random_split, "chronological": chronological_split, "keyed": keyed_split}[kind]
    source = stages.aligned_path(spark, tables_dir)
    return stages.stage_path(spark, tables_dir, f"{kind}_split", lambda: split(spark, tables_dir), source)


def split_table(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """The written split (see :func:`split_path`), for the jobs that use both sides."""
    return spark.read.parquet(split_path(spark, tables_dir, kind))


def export_holdout_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the keyed split's test rows as headed CSV and read the export back."""
    path = new_path(spark, "holdout_csv")
    export_csv(splits.side(split_table(spark, tables_dir, "keyed"), splits.TEST).select(*LABELLED_COLUMNS), path)
    return read_exported_csv(spark, path, LABELLED_SCHEMA)
