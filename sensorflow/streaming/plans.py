"""Stream jobs over a folder of tables, run to completion with ``availableNow``.

Each job keeps its checkpoint and sink under the session's shared folder, at a path
fixed by the job and the table folder, so running the job again in the same
application resumes from its checkpoint and reads the same sink.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.messages import field, split_fields
from sensorflow.ml import model as occupancy
from sensorflow.operators import messages as msg
from sensorflow.plans.model import saved_model
from sensorflow.plans.splits import export_holdout_csv
from sensorflow.schemas import INPUT_TOPIC, LABELLED_COLUMNS, MESSAGE_FIELDS
from sensorflow.session import job_path, new_path, use_utc
from sensorflow.sources.tables import table_path
from sensorflow.sources.topics import write_topic
from sensorflow.streaming import jobs


def stream_dirs(spark: SparkSession, name: str, tables_dir: str) -> tuple[str, str]:
    """(sink, checkpoint) folders of one stream job over one table folder."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    base = job_path(spark, "streams", name, digest)
    return f"{base}/sink", f"{base}/checkpoint"


def route_stream_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route every scorable message of the input topic by a fixed CO2 rule (>= 700 ppm is
    activity), one write per micro-batch with a topic per row, and return what the
    sink committed."""
    use_utc(spark)
    sink, checkpoint = stream_dirs(spark, "route_by_threshold", tables_dir)
    # A file stream takes a plain path for a folder, but a pattern may match a table's one file as well.
    records = jobs.record_stream(spark, path=table_path(tables_dir, "{input_messages}"))
    jobs.write_routes(jobs.threshold_routes(records), checkpoint, sink=sink)
    return jobs.read_topic_sink(spark, sink)


def replay_holdout_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole project in one run: how the test rows' true labels compare with the topics they were routed to.

    The test rows (keyed split) are exported, published with their label as a seventh field,
    and scored and routed as a stream by the model fitted on the other rows.  Messages that
    cannot be scored count under topic NULL.
    """
    use_utc(spark)
    fitted = occupancy.load(saved_model(spark, tables_dir, "keyed"))
    base = new_path(spark, "streams", "replay_holdout")
    topic, sink = f"{base}/topic", f"{base}/sink"
    write_topic(msg.publish_rows(export_holdout_csv(spark, tables_dir).select(*LABELLED_COLUMNS)), path=topic, topic=INPUT_TOPIC)

    def labelled(records: DataFrame) -> DataFrame:
        return msg.parse_messages(records, ()).withColumn("label", field(split_fields(msg.TEXT), len(MESSAGE_FIELDS)))

    live = msg.scorable(labelled(jobs.record_stream(spark, path=topic))).select(*MESSAGE_FIELDS, "label")
    routes = msg.route(occupancy.score(fitted, live), payload=("prediction", "label"))
    jobs.write_routes(routes, f"{base}/checkpoint", sink=sink)
    routed = jobs.read_topic_sink(spark, sink).select(field(split_fields("value"), 1).alias("label"), "topic")
    rejected = msg.with_reason(labelled(spark.read.parquet(topic))).where("reason is not null")
    both = routed.unionByName(rejected.select("label", F.lit(None).cast("string").alias("topic")))
    return both.groupBy(F.col("label").cast("int").alias("label"), "topic").agg(F.count(F.lit(1)).alias("n_messages"))
