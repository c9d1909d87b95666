"""Jobs that compare occupancy models: with trends, without a sensor, by room, and by version."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.ml import model as occupancy
from sensorflow.ml import room_models
from sensorflow.operators import splits
from sensorflow.operators.columns import cached
from sensorflow.operators.nearby import recent_averages
from sensorflow.operators.ranking import exact_auc_by
from sensorflow.plans import model as model_jobs
from sensorflow.plans import stages
from sensorflow.plans.splits import SEED, TRAIN_FRACTION, split_table, time_percent_rank
from sensorflow.schemas import ALIGNED_SENSORS, LABELLED_COLUMNS, MEASUREMENTS
from sensorflow.session import new_path, written

#: How far back trends look, in seconds, by the end of their columns' names.
TREND_SECONDS = {"5m": 300, "30m": 1800}
_TREND_SENSORS = [(s, c.removesuffix("_value")) for s, c in ALIGNED_SENSORS if c in MEASUREMENTS]
_AVERAGES = [f"{c}_avg_{name}" for _, c in _TREND_SENSORS for name in TREND_SECONDS]


def trend_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows with what each sensor of their room read on average in the minutes before."""
    rows = stages.labelled_table(spark, tables_dir)
    readings = stages.accepted_readings(spark, tables_dir, *[s for s, _ in _TREND_SENSORS])
    averages = recent_averages(rows, readings, TREND_SECONDS, _TREND_SENSORS)
    return rows.join(averages, ["room", "time"], "left").select(*LABELLED_COLUMNS, *_AVERAGES)


def trend_table(spark: SparkSession, tables_dir: str, refresh: bool = False) -> DataFrame:
    """The written trend features, made once for each aligned table."""
    source = stages.aligned_path(spark, tables_dir)
    return spark.read.parquet(stages.stage_path(spark, tables_dir, "trend_features", lambda: trend_features(spark, tables_dir), source, refresh))


def build_trend_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the labelled table with each sensor's average over the 5 and 30 minutes before every row.

    CO2 and temperature follow people slowly, so that their course tells more than one reading.
    """
    return trend_table(spark, tables_dir, refresh=True)


class Features(NamedTuple):
    """What a model sees: numeric columns, and the room or not."""

    numeric: Sequence[str] = MEASUREMENTS
    room: str | None = "room"


class Compared(NamedTuple):
    n_train: int
    n_test: int
    auc: dict[str, float]
    models: dict[str, PipelineModel]


def compare_features(rows: DataFrame, variants: Mapping[str, Features]) -> Compared:
    """Fit the occupancy model once for each variant on the 'train' rows and rank the 'test' rows by it.

    ``rows`` are usable labelled rows with a ``split`` column.  A variant has an AUC only if
    both sides hold both labels, and a model only if there is any training row.
    """
    spark = rows.sparkSession
    counts = {(r["split"], r["label"]): r["n"] for r in rows.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    size = {side: sum(n for (s, _), n in counts.items() if s == side) for side in (splits.TRAIN, splits.TEST)}
    auc, models = {}, {}
    with cached(rows):
        if size[splits.TRAIN]:
            fit = lambda v: occupancy.train(splits.side(rows, splits.TRAIN), v.numeric, v.room)
            with ThreadPool(model_jobs.AT_ONCE) as pool:
                models = dict(zip(variants, pool.map(inheritable_thread_target(spark)(fit), variants.values(), chunksize=1)))
        if len(counts) == 4:
            test = splits.side(rows, splits.TEST)
            scored = [occupancy.score(m, test).select(F.lit(name).alias("variant"), "label", "raw_score") for name, m in models.items()]
            found = exact_auc_by(reduce(DataFrame.unionByName, scored), ["variant"], "raw_score")
            auc = {r["variant"]: r["auc"] for r in found.collect()}
    return Compared(size[splits.TRAIN], size[splits.TEST], auc, models)


def train_trend_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC on the latest fifth of the rows of a model that sees trends and of one that sees only the present.

    Trends are the differences of each measurement from its averages; the trend model is saved.
    """
    split = splits.chronological_split(trend_table(spark, tables_dir), TRAIN_FRACTION)
    differences = {
        f"{c}_since_{name}": F.coalesce(F.col(f"{c}_value") - F.col(f"{c}_avg_{name}"), F.lit(0.0)) for _, c in _TREND_SENSORS for name in TREND_SECONDS
    }
    rows = split.where(F.col("label").isNotNull() & occupancy.usable(split)).withColumns(differences)
    variants = {"present": Features(), "trend": Features((*MEASUREMENTS, *differences))}
    found = compare_features(rows.select("split", "label", "room", *MEASUREMENTS, *differences), variants)
    if "trend" in found.models:
        occupancy.save(found.models["trend"], new_path(spark, "models", "occupancy_trend"))
    report = [(name, found.n_train, found.n_test, found.auc.get(name)) for name in variants]
    return spark.createDataFrame(report, "feature_set string, n_train long, n_test long, auc double")


def sensor_ablation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the occupancy model loses without each sensor, and without knowing the room.

    One fold of room hours tests, so that neighbouring readings are never on both sides.
    """
    rows = stages.labelled_table(spark, tables_dir)
    rows = rows.where(F.col("label").isNotNull() & occupancy.usable(rows))
    side = F.when(model_jobs.room_hour_fold() == 0, F.lit(splits.TEST)).otherwise(F.lit(splits.TRAIN))
    variants = {"none": Features()}
    variants |= {c: Features([m for m in MEASUREMENTS if m != c]) for c in MEASUREMENTS}
    variants["room"] = Features(room=None)
    found = compare_features(rows.select("label", "room", *MEASUREMENTS, side.alias("split")), variants)
    loss = lambda name: found.auc["none"] - found.auc[name] if name in found.auc else None
    report = [(name, found.n_train, found.n_test, found.auc.get(name), loss(name)) for name in variants]
    return spark.createDataFrame(report, "left_out string, n_train long, n_test long, auc double, auc_loss double")


def train_room_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A small model for every room beside the shared one, by AUC on the room's test rows (keyed split).

    All rooms' models are written to one table.
    """
    rows = split_table(spark, tables_dir, "keyed")
    rows = rows.where(F.col("label").isNotNull() & occupancy.usable(rows)).select("room", "label", *MEASUREMENTS, "split")
    models = written(room_models.fit(splits.side(rows, splits.TRAIN), MEASUREMENTS), "models", "rooms")
    own = exact_auc_by(room_models.score(models, splits.side(rows, splits.TEST), MEASUREMENTS), ["room"], "score")
    shared = exact_auc_by(model_jobs.score_holdout_batch(spark, tables_dir), ["room"], "probability")
    counts = rows.groupBy("room").agg(*[F.count_if(F.col("split") == s).alias(f"n_{s}") for s in (splits.TRAIN, splits.TEST)])
    both = counts.join(own.select("room", F.col("auc").alias("room_auc")), "room", "left")
    return both.join(shared.select("room", F.col("auc").alias("shared_auc")), "room", "left")


class Rollout(NamedTuple):
    """Saved versions of the occupancy model by number, and the number of the adopted one."""

    paths: dict[int, str]
    adopted: int


def retrain_occupancy_model(spark: SparkSession, tables_dir: str, shares: tuple[float, float] = (0.6, 0.8)) -> Rollout:
    """Fit the model on the earlier rows and again with newer ones; the new one is adopted if it is no worse.

    Version 1 learns from the first ``shares[0]`` of the rows in time and version 2 from the
    first ``shares[1]``; all later rows test both.  Without an AUC version 1 stays.  Both are
    saved, and a table ``model_versions`` records their AUC and which one is adopted.
    """
    rows = time_percent_rank(spark, tables_dir)
    rows = written(rows.where(F.col("label").isNotNull() & occupancy.usable(rows)), "ranked_rows")
    test = rows.where(F.col("rank") > shares[1])
    paths, scored = {}, []
    with cached(rows):
        for version, share in enumerate(shares, 1):
            fitted = occupancy.train(rows.where(F.col("rank") <= share))
            paths[version] = new_path(spark, "models", f"occupancy_version_{version}")
            occupancy.save(fitted, paths[version])
            scored.append(occupancy.score(fitted, test).select(F.lit(version).alias("version"), "label", "raw_score"))
        auc = {r["version"]: r["auc"] for r in exact_auc_by(scored[0].unionByName(scored[1]), ["version"], "raw_score").collect()}
    better = None not in (auc.get(1), auc.get(2)) and auc[2] >= auc[1]
    adopted = 2 if better else 1
    report = [(v, path, auc.get(v), v == adopted) for v, path in paths.items()]
    written(spark.createDataFrame(report, "version int, path string, auc double, adopted boolean"), "model_versions")
    return Rollout(paths, adopted)
