"""Model jobs: encoders, training under each split, evaluation, scoring and persistence.

Trained models are saved under the session's shared folder.  Within one application
a model trained for a table folder and split is reused by the scoring jobs that need
it; a job that trains always fits and saves afresh.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.ml import features
from sensorflow.ml import model as occupancy
from sensorflow.operators import splits
from sensorflow.operators.columns import cached, mask_columns
from sensorflow.operators.nearby import next_motion
from sensorflow.operators.ranking import exact_auc, exact_auc_by
from sensorflow.plans import splits as split_jobs
from sensorflow.plans import stages
from sensorflow.plans.splits import split_path, split_table
from sensorflow.schemas import LABELLED_COLUMNS, MEASUREMENTS, MOTION_SENSOR
from sensorflow.session import new_path, written
from sensorflow.sources.csv_export import export_csv

SEED = split_jobs.SEED

# Models fitted in this process: (application, tables folder, split kind) -> path of the
# split it was fitted on, path of the saved model, and the fitted model.
_MODELS: dict[tuple[str, str, str], tuple[str, str, PipelineModel]] = {}


def _fit_and_save(spark: SparkSession, tables_dir: str, kind: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    source = split_path(spark, tables_dir, kind)
    split = spark.read.parquet(source)
    train = splits.side(split, splits.TRAIN).where(F.col("label").isNotNull())
    test = splits.side(split, splits.TEST).where(F.col("label").isNotNull())
    # The fit reads the training rows several times: keep them in memory meanwhile.
    with cached(train):
        fitted = occupancy.train(train)
    path = new_path(spark, "models", f"occupancy_{kind}")
    occupancy.save(fitted, path)
    _MODELS[spark.sparkContext.applicationId, tables_dir.rstrip("/"), kind] = (source, path, fitted)
    return fitted, train, test


def _fitted(spark: SparkSession, tables_dir: str, kind: str) -> tuple[str, PipelineModel]:
    """Path and model of the ``kind`` split of these tables, fitted anew when the split is another."""
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), kind)
    if key not in _MODELS or _MODELS[key][0] != split_path(spark, tables_dir, kind):
        _fit_and_save(spark, tables_dir, kind)
    return _MODELS[key][1:]


def saved_model(spark: SparkSession, tables_dir: str, kind: str = "random") -> str:
    """Path of the model trained on ``kind`` split of these tables, training it if needed."""
    return _fitted(spark, tables_dir, kind)[0]


def _evaluate(fitted: PipelineModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: metric, AUC of the raw score on usable test rows, usable row counts."""
    n_train = train.where(occupancy.usable(train)).count()
    scored = occupancy.score(fitted, test.where(occupancy.usable(test)))
    auc = exact_auc(scored, "raw_score")
    return auc.select(
        F.lit("areaUnderROC").alias("metric"),
        "auc",
        F.lit(n_train).cast("long").alias("n_train"),
        (F.col("n_pos") + F.col("n_neg")).cast("long").alias("n_test"),
    )


def train_occupancy_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on a seeded 80/20 random split, save the model, export the holdout, report AUC."""
    fitted, train, test = _fit_and_save(spark, tables_dir, "random")
    export_csv(test.select(*LABELLED_COLUMNS), new_path(spark, "holdout_csv_random"))
    return _evaluate(fitted, train, test)


def train_occupancy_model_chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the earliest 80% of rows and report AUC on the later rows.

    Rooms seen only in the later rows score with all-zero room vectors.
    """
    fitted, train, test = _fit_and_save(spark, tables_dir, "chronological")
    return _evaluate(fitted, train, test)


def model_auc_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout AUC under the random and the chronological split, side by side.

    Neighbouring readings fall on both sides of a random split, so its AUC is the
    optimistic one.
    """
    out = []
    for kind in ("random", "chronological"):
        split = split_table(spark, tables_dir, kind)
        train = splits.side(split, splits.TRAIN).where(F.col("label").isNotNull())
        test = splits.side(split, splits.TEST).where(F.col("label").isNotNull())
        fitted = occupancy.load(saved_model(spark, tables_dir, kind))
        out.append(_evaluate(fitted, train, test).select(F.lit(kind).alias("split_kind"), "n_train", "n_test", "auc"))
    return out[0].unionByName(out[1])


def _keyed_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.side(split_table(spark, tables_dir, "keyed"), splits.TEST)


def score_holdout_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the keyed split's test rows with the model fitted on its train rows."""
    fitted = occupancy.load(saved_model(spark, tables_dir, "keyed"))
    test = _keyed_test(spark, tables_dir)
    scored = occupancy.score(fitted, test.where(occupancy.usable(test)))
    return scored.select("room", "time", "label", "probability", "prediction")


def score_unlabelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same scoring with the label blanked out: the model never reads the label."""
    fitted = occupancy.load(saved_model(spark, tables_dir, "keyed"))
    test = mask_columns(_keyed_test(spark, tables_dir), ["label"])
    scored = occupancy.score(fitted, test.where(occupancy.usable(test)))
    return scored.select("room", "time", "label", "probability", "prediction")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the keyed model to a fresh folder, load it back, and score with both.

    Both models score the same rows in one pass (the second scores the output of the
    first), so every row pairs its saved and loaded predictions without a join.
    """
    _, original = _fitted(spark, tables_dir, "keyed")
    path = new_path(spark, "models", "roundtrip")
    occupancy.save(original, path)
    reloaded = occupancy.load(path)
    test = _keyed_test(spark, tables_dir)
    rows = test.where(occupancy.usable(test)).select(*LABELLED_COLUMNS)
    first = occupancy.score(original, rows).select(
        *LABELLED_COLUMNS,
        F.col("probability").alias("probability_saved"),
        F.col("prediction").alias("prediction_saved"),
    )
    both = occupancy.score(reloaded, first)
    return both.select(
        "room",
        "time",
        "probability_saved",
        F.col("probability").alias("probability_loaded"),
        "prediction_saved",
        F.col("prediction").alias("prediction_loaded"),
    )


def roc_auc_of_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact, tie-aware AUC of CO2 alone as an occupancy score."""
    return exact_auc(stages.labelled_table(spark, tables_dir), "co2_value")


def room_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rooms (keyed split) numbered by falling row count."""
    train = splits.side(split_table(spark, tables_dir, "keyed"), splits.TRAIN)
    return features.room_index(train)


def room_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled row's k - 1 wide one-hot room vector by the training index."""
    train = splits.side(split_table(spark, tables_dir, "keyed"), splits.TRAIN)
    rows = stages.labelled_table(spark, tables_dir)
    return features.room_one_hot(rows, train).select("room", "time", occupancy.ROOM_VEC)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled row's feature array, with unusable rows kept and marked 'rejected'."""
    train = splits.side(split_table(spark, tables_dir, "keyed"), splits.TRAIN)
    rows = stages.labelled_table(spark, tables_dir)
    return features.assemble_features(rows, train).select("room", "time", "label", occupancy.FEATURES, "status")


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels numbered by falling frequency, NULL labels skipped."""
    return features.label_index(stages.labelled_table(spark, tables_dir))


#: Seconds ahead that a forecast looks.
AHEAD_S = 600


def forecast_rows(spark: SparkSession, tables_dir: str, ahead_s: int = AHEAD_S) -> DataFrame:
    """Usable labelled rows with ``target``, 1 if the room sees motion within ``ahead_s`` seconds, and ``hour``.

    Rows whose room has no motion reading so long after them are left out, as nobody knows
    their future.
    """
    rows = stages.labelled_table(spark, tables_dir)
    rows = rows.where(F.col("label").isNotNull() & occupancy.usable(rows))
    motion = stages.accepted_readings(spark, tables_dir, MOTION_SENSOR)
    ends = motion.groupBy("room").agg(F.max("time").alias("__end"))
    known = rows.join(ends, "room").where(F.unix_seconds("__end") - F.unix_seconds("time") >= ahead_s).drop("__end")
    future = next_motion(known, motion.where("value > 0"), ahead_s).withColumnRenamed("moves", "target")
    return known.join(future, ["room", "time"]).withColumn("hour", F.hour("time").cast("double"))


def forecast_room_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast motion within ten minutes, on later rows than the model has seen, against "nothing changes".

    The latest fifth of the rows tests.  Training stops ten minutes before the first of
    them, as the targets of later rows come from the time of the test.
    """
    rows = written(forecast_rows(spark, tables_dir), "forecast_rows")
    split = splits.chronological_split(rows, split_jobs.TRAIN_FRACTION)
    test = splits.side(split, splits.TEST)
    start = test.agg(F.min(F.unix_seconds("time"))).first()[0]
    train = splits.side(split, splits.TRAIN)
    if start is not None:
        train = train.where(F.unix_seconds("time") < start - AHEAD_S)
    n_train = train.count()
    by_label = exact_auc(test, "label", "target").withColumnRenamed("auc", "baseline_auc")
    scored = F.lit(None).cast("double").alias("auc")
    if n_train:
        with cached(train):
            fitted = occupancy.train(train, (*MEASUREMENTS, "hour"), label="target")
        occupancy.save(fitted, new_path(spark, "models", "occupancy_forecast"))
        scored = F.lit(exact_auc(occupancy.score(fitted, test), "raw_score", "target").first()["auc"]).cast("double").alias("auc")
    n_test = (F.col("n_pos") + F.col("n_neg")).alias("n_test")
    return by_label.select(F.lit(n_train).cast("long").alias("n_train"), n_test, F.col("n_pos").alias("n_occupied"), scored, "baseline_auc")


#: Tree depths that are compared, the one taken without any result, and folds.
DEPTHS, DEFAULT_DEPTH, FOLDS = (3, 5, 7), 5, 3
#: Models fitted at the same time: a fit has many short stages, which leave executors idle.
AT_ONCE = 3


def room_hour_fold(folds: int = FOLDS, seed: int = SEED) -> F.Column:
    """A fold for each room and UTC hour, so that neighbouring readings are never on both sides."""
    return splits.key_bucket(seed, [F.col("room"), F.date_format("time", "yyyy-MM-dd HH")], folds).cast("int")


def tune_occupancy_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the occupancy model by tree depth and fold; the best depth is fitted on all rows and saved.

    A room's hour is in one fold as a whole.  A fold with one label on either side has no AUC.
    """
    rows = stages.labelled_table(spark, tables_dir)
    rows = rows.where(F.col("label").isNotNull() & occupancy.usable(rows)).withColumn("fold", room_hour_fold())
    rows = written(rows, "tuning_rows")
    counts = {(r["fold"], r["label"]): r["n"] for r in rows.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    size = lambda fold, inside: [sum(n for (f, x), n in counts.items() if x == label and (f == fold) == inside) for label in (0, 1)]
    usable = [f for f in range(FOLDS) if all(size(f, True)) and all(size(f, False))]

    def scored(task: tuple[int, int]) -> DataFrame:
        depth, fold = task
        fitted = occupancy.train(rows.where(F.col("fold") != fold), depth=depth)
        test = occupancy.score(fitted, rows.where(F.col("fold") == fold))
        return test.select(F.lit(depth).alias("max_depth"), "fold", "label", "raw_score")

    auc = {}
    with cached(rows):
        if usable:
            with ThreadPool(AT_ONCE) as pool:
                tests = pool.map(inheritable_thread_target(spark)(scored), [(d, f) for d in DEPTHS for f in usable], chunksize=1)
            found = exact_auc_by(reduce(DataFrame.unionByName, tests), ["max_depth", "fold"], "raw_score").collect()
            auc = {(r["max_depth"], r["fold"]): r["auc"] for r in found}
        mean = {d: sum(auc[d, f] for f in usable) / len(usable) for d in DEPTHS} if usable else {}
        chosen = max(DEPTHS, key=lambda d: (mean[d], -d)) if usable else DEFAULT_DEPTH
        if counts:
            occupancy.save(occupancy.train(rows, depth=chosen), new_path(spark, "models", "occupancy_tuned"))
    report = [(d, f, sum(size(f, False)), sum(size(f, True)), auc.get((d, f)), d == chosen) for d in DEPTHS for f in range(FOLDS)]
    return spark.createDataFrame(report, "max_depth int, fold int, n_train long, n_test long, auc double, chosen boolean")
