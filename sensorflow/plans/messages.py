"""Batch jobs over the input topic's records, and publishing the holdout to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.messages import field, split_fields
from sensorflow.ml import model as occupancy
from sensorflow.operators import messages as msg
from sensorflow.operators import splits
from sensorflow.operators.ranking import greatest_distance
from sensorflow.plans import stages
from sensorflow.plans.splits import split_table
from sensorflow.schemas import INPUT_TOPIC, LABELLED_COLUMNS, LABELLED_SCHEMA, MEASUREMENTS, MESSAGE_FIELDS
from sensorflow.session import job_path, new_path, written
from sensorflow.sources.csv_export import export_csv, read_exported_csv
from sensorflow.sources.topics import write_topic

_KEEP = ("partition", "offset")


def decode_input_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's value as text, nothing trimmed, repeats kept."""
    return msg.decode_messages(stages.messages(spark, tables_dir))


def parse_input_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's six scoring fields with its partition and offset; never fails."""
    return msg.parse_messages(stages.messages(spark, tables_dir), _KEEP).select(*_KEEP, *MESSAGE_FIELDS)


def rejected_records(records: DataFrame) -> DataFrame:
    """Partition and offset of the records that cannot be scored, with the first reason that applies."""
    return msg.rejects(msg.parse_messages(records, _KEEP), _KEEP)


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the messages that cannot be scored to a table of their own, with the first reason that applies."""
    return written(rejected_records(stages.messages(spark, tables_dir)), "rejected_messages")


def dedupe_input_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first arrival of each distinct message value, with its number of copies."""
    return msg.dedupe(stages.messages(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages by delay between their event time and broker arrival."""
    parsed = msg.parse_messages(stages.messages(spark, tables_dir), ("timestamp",))
    return msg.lateness(parsed)


def partition_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, messages, missing offsets and arrival span.

    What a restarted stream must resume from.  The distinct offsets are counted with
    Spark's two-phase distinct aggregation, which spreads each partition's offsets
    over all tasks.
    """
    records = stages.messages(spark, tables_dir)
    agg = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("offset").alias("__distinct"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )
    missing = F.col("last_offset") - F.col("first_offset") + F.lit(1) - F.col("__distinct")
    return agg.select(
        "topic", "partition", "first_offset", "last_offset", "n_messages",
        missing.cast("long").alias("n_missing_offsets"), "first_arrival", "last_arrival",
    )


def publish_holdout_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the keyed split's test rows, turn each into one message without the label,
    and append the messages to the input topic (Parquet records offline)."""
    export_path = new_path(spark, "publish", "holdout_csv")
    test = splits.side(split_table(spark, tables_dir, "keyed"), splits.TEST).select(*LABELLED_COLUMNS)
    export_csv(test, export_path)
    exported = read_exported_csv(spark, export_path, LABELLED_SCHEMA)
    published = msg.publish_rows(exported, exclude=("label",))
    write_topic(published, path=job_path(spark, "publish", "topic"), topic=INPUT_TOPIC)
    # The topic only grows; the job's result is what this run published.
    return published


def unseen_stream_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed message rooms that no training row (keyed split) has, with their message counts.

    Messages are counted per room before the comparison, so the anti-join sees one
    row per room on each side.
    """
    parsed = msg.parse_messages(stages.messages(spark, tables_dir), ())
    per_room = parsed.where(F.col("room").isNotNull()).groupBy("room").agg(F.count(F.lit(1)).alias("n_messages"))
    trained = splits.side(split_table(spark, tables_dir, "keyed"), splits.TRAIN).select("room").distinct()
    return per_room.join(trained, on="room", how="left_anti")


def score_messages_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score stored messages in batch with the saved occupancy model (random split).

    Backfills and checks against the stream: the same parse, filter and model.
    """
    from sensorflow.plans.model import saved_model

    fitted = occupancy.load(saved_model(spark, tables_dir, "random"))
    parsed = msg.scorable(msg.parse_messages(stages.messages(spark, tables_dir), _KEEP))
    scored = occupancy.score(fitted, parsed.select(*_KEEP, *MESSAGE_FIELDS))
    return scored.select(*_KEEP, "room", "time", "probability", "prediction")


#: Probabilities, in percent, at which routing to activity is reported.
THRESHOLDS = range(5, 100, 5)


def routing_threshold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of routing at every threshold, from messages that still carry the motion flag.

    The flag is a seventh field, 1 or 0.  The messages are scored once and all thresholds
    are counted in the same pass, so only one short row leaves each task.
    """
    from sensorflow.plans.model import saved_model

    fitted = occupancy.load(saved_model(spark, tables_dir, "random"))
    parsed = msg.scorable(msg.parse_messages(stages.messages(spark, tables_dir), ()))
    flagged = msg.rows_where(parsed.withColumn("flag", field(split_fields(msg.TEXT), 6)), F.col("flag").isin("0", "1"))
    scored = occupancy.score(fitted, flagged.select(*MESSAGE_FIELDS, "flag"))
    above = lambda t: F.col("probability") > F.lit(t) / F.lit(100)
    moves = F.col("flag") == "1"
    counts = [F.count_if(moves).alias("moves"), F.count_if(~moves).alias("still")]
    counts += [F.count_if(above(t) & m).alias(f"{n}_{t}") for t in THRESHOLDS for m, n in ((moves, "true"), (~moves, "false"))]
    rows = [F.struct(F.lit(t).alias("threshold_pct"), F.col(f"true_{t}").alias("true_activity"), F.col(f"false_{t}").alias("false_activity"), "moves", "still") for t in THRESHOLDS]
    report = scored.agg(*counts).select(F.inline(F.array(*rows)))
    return report.select(
        "threshold_pct", "true_activity", "false_activity",
        (F.col("moves") - F.col("true_activity")).alias("missed_activity"),
        (F.col("still") - F.col("false_activity")).alias("true_empty"),
        F.try_divide(F.col("true_activity"), F.col("true_activity") + F.col("false_activity")).alias("precision"),
        F.try_divide(F.col("true_activity"), F.col("moves")).alias("recall"),
    )


def training_stream_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the measurements in messages have moved from those of the training rows (keyed split).

    0 means equal distributions and 1 ranges that do not overlap.
    """
    train = splits.side(split_table(spark, tables_dir, "keyed"), splits.TRAIN)
    live = msg.scorable(msg.parse_messages(stages.messages(spark, tables_dir), ()))
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in MEASUREMENTS]))
    found = greatest_distance(train.select(each), live.select(each), "column_name")
    names = spark.createDataFrame([(c,) for c in MEASUREMENTS], "column_name string")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return names.join(found, "column_name", "left").select("column_name", count("n_left").alias("n_train"), count("n_right").alias("n_stream"), F.col("distance").alias("drift"))
