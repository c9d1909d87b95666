"""Occupancy by floor and room type, and reconciliation with the room registry.

Labelled rows are first reduced to one row per room (rows, occupied rows), and only
that small table is joined to the registry: the join never sees the labelled rows.
Rooms match only on exactly equal names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.plans import stages

_EDGE_SPACE = r"^\s+|\s+$"


def tidy(name: Column | str) -> Column:
    """Surrounding white space removed and lower-cased, for loose comparisons."""
    col = F.col(name) if isinstance(name, str) else name
    return F.lower(F.regexp_replace(col, _EDGE_SPACE, ""))


def _room_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = stages.labelled_table(spark, tables_dir).where(F.col("label").isNotNull())
    return labelled.groupBy("room").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label") == 1).alias("n_occupied")
    )


def _share_by(rooms: DataFrame, key: str) -> DataFrame:
    out = rooms.groupBy(key).agg(
        F.count("room").alias("n_rooms"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_occupied").cast("long").alias("n_occupied"),
    )
    return out.withColumn("occupied_share", (F.col("n_occupied") / F.col("n_rows")).cast("double"))


def floor_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied share per floor; rooms missing from the registry fall under floor NULL."""
    reg = stages.registry(spark, tables_dir).select("room", "floor")
    rooms = _room_totals(spark, tables_dir).join(reg, on="room", how="left")
    return _share_by(rooms, "floor").select("floor", "n_rooms", "n_rows", "n_occupied", "occupied_share")


def occupancy_by_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied share per tidied room type; unregistered or untyped rooms give NULL."""
    reg = stages.registry(spark, tables_dir).select(
        "room", F.nullif(tidy("room_type"), F.lit("")).alias("room_type")
    )
    rooms = _room_totals(spark, tables_dir).join(reg, on="room", how="left")
    return _share_by(rooms, "room_type").select("room_type", "n_rooms", "n_rows", "n_occupied", "occupied_share")


def room_registry_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms with sensor files but no registry entry, and registered rooms without files.

    ``near_match`` names a room on the other side that differs only in surrounding
    white space or case (the first by code point when several do).
    """
    from sensorflow.plans.ingest import sensor_file_identity

    files = sensor_file_identity(spark, tables_dir).select("room").where(F.col("room").isNotNull()).distinct()
    reg = stages.registry(spark, tables_dir).select("room").where(F.col("room").isNotNull()).distinct()

    def one_side(mine: DataFrame, other: DataFrame, side: str) -> DataFrame:
        only = mine.join(other, on="room", how="left_anti")
        near = other.select(tidy("room").alias("key"), F.col("room").alias("near"))
        matched = only.withColumn("key", tidy("room")).join(near, on="key", how="left")
        return matched.groupBy("room").agg(F.min("near").alias("near_match")).select(
            "room", F.lit(side).alias("side"), "near_match"
        )

    return one_side(files, reg, "files_only").unionByName(one_side(reg, files, "registry_only"))
