"""Session settings and the shared folder that jobs write their tables to.

Jobs write tables (long readings, aligned and labelled tables, models, stream sinks
and checkpoints) under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach.  Only when the session names none, as in local runs and
tests, is a fresh local folder made and registered as the checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Frees a query's shuffle files when it ends, not when the garbage collector finds them.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAFE = re.compile(r"[^A-Za-z0-9_.-]+")


def use_utc(spark: SparkSession) -> None:
    """All times in this library are UTC; pin the session zone so formatting agrees."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder.

    Only a local-mode session without one gets a fresh local folder; on a cluster
    a machine-local folder would not be shared, so the setting is required there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        base = tempfile.mkdtemp(prefix="sensorflow-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's output, private to this application.

    The same job in the same application gets the same folder, so rerunning it
    overwrites its previous output; other applications never collide with it.
    """
    app = _SAFE.sub("_", spark.sparkContext.applicationId)
    clean = [_SAFE.sub("_", p) for p in parts]
    return "/".join([shared_dir(spark), "sensorflow", app] + clean)


def new_path(spark: SparkSession, *parts: str) -> str:
    """A folder for one run of a job: no later run writes to it, so its tables stay readable."""
    return job_path(spark, *parts, uuid.uuid4().hex)


def written(df: DataFrame, *name: str) -> DataFrame:
    """``df`` written once to a new folder under the shared one and read back.

    All that is built on the result reads the same rows, and none of it runs ``df`` again.
    So the shuffle files of the write are freed at once, and a job of many steps needs disk
    for one step at a time.
    """
    spark = df.sparkSession
    path, before = new_path(spark, *name), spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.parquet(path)
