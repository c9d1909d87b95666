"""Structured Streaming jobs over the input topic and the sensor file landing zone.

Each job is a stateless projection of the batch operators (parse, filter, score,
route) or a stateful aggregation, written with a checkpoint so that a stopped query
restarts where it left off.  Sinks:

* routed predictions: ``(topic, value)`` rows in one write per micro-batch, to Kafka
  (which routes each row by its ``topic``) or, without a broker, to a Parquet file
  sink partitioned by topic; the file sink commits each micro-batch exactly once;
* messages made by a batch job from each micro-batch: ``(topic, value)`` rows under
  ``<sink>/batch_id=<id>``, or Kafka;
* running counts: every micro-batch's updated rows are written under
  ``<path>/batch_id=<id>`` (a retried batch overwrites its own folder) and
  :func:`read_changelog` keeps the latest row of each key.

``available_now=True`` processes what has arrived and stops, which is how bounded
runs and restarts are driven; without it the query runs until stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.ml import model as occupancy
from sensorflow.operators import messages as msg
from sensorflow.operators.readings import split_validated, to_long_readings, validate_readings
from sensorflow.schemas import ALIGNED_SENSORS, INPUT_TOPIC, LONG_COLUMNS, MESSAGE_FIELDS
from sensorflow.sources.sensor_files import read_sensor_files_stream
from sensorflow.sources.topics import read_topic_stream
from sensorflow.streaming import observations

_KEEP = ("partition", "offset")


def _writer(df: DataFrame, checkpoint: str, available_now: bool, output_mode: str = "append",
            interval: str | None = None):
    """A stream writer: run what is available and stop, or run until stopped, every
    ``interval`` (such as '10 seconds') or as soon as data arrives."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval) if interval else writer


def _start(writer, spark: SparkSession, state_partitions: int | None, path: str | None = None) -> StreamingQuery:
    """Start a query; with ``state_partitions`` its state is split into that many
    partitions.  A stateful query takes the count from the session when it first
    starts and keeps it in its checkpoint afterwards, so the setting is changed only
    while the query starts (the query copies the session settings) and restored."""
    key = "spark.sql.shuffle.partitions"
    if state_partitions is None:
        return writer.start(path) if path else writer.start()
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start(path) if path else writer.start()
    finally:
        spark.conf.set(key, previous)


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def record_stream(spark: SparkSession, *, path: str | None = None, servers: str | None = None,
                  topic: str | None = None, **options) -> DataFrame:
    """The input topic as a stream of records (Kafka, or Parquet record files)."""
    return read_topic_stream(spark, topic, servers=servers, path=path, **options)


def parsed_stream(records: DataFrame) -> DataFrame:
    """Records parsed into ``partition, offset``, the six fields and the arrival ``timestamp``."""
    return msg.parse_messages(records, (*_KEEP, "timestamp"))


def parse_to_table(records: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                   interval: str | None = None) -> StreamingQuery:
    """Append every parsed message once to a Parquet table, resuming from the checkpoint."""
    parsed = parsed_stream(records).select(*_KEEP, *MESSAGE_FIELDS)
    query = _writer(parsed, checkpoint, available_now, interval=interval).format("parquet").start(sink)
    return _finish(query, available_now)


class Batchwise(NamedTuple):
    """Rows made from each micro-batch of a stream by a batch job.

    ``rows_of`` gets the batch, its number and a folder beside the query's checkpoint, in which
    it may keep what later batches need.  A batch that failed comes again with its number.
    """

    stream: DataFrame
    rows_of: Callable[[DataFrame, int, str], DataFrame]


def write_routes(routes: DataFrame | Batchwise, checkpoint: str, *, sink: str | None = None, servers: str | None = None,
                 available_now: bool = True, interval: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Write ``(topic, value)`` rows once per micro-batch to Kafka or a topic-partitioned sink.

    ``state_partitions`` sizes the state of a stateful query, as in :func:`write_changelog`;
    :class:`Batchwise` rows have none.
    """
    if isinstance(routes, Batchwise):
        return _write_batchwise(routes, checkpoint, sink, servers, available_now, interval)
    rows = routes.select("topic", "value")
    writer = _writer(rows, checkpoint, available_now, interval=interval)
    if servers is not None:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", servers)
        return _finish(_start(writer, routes.sparkSession, state_partitions), available_now)
    writer = writer.format("parquet").partitionBy("topic")
    return _finish(_start(writer, routes.sparkSession, state_partitions, sink), available_now)


def _write_batchwise(routes: Batchwise, checkpoint: str, sink: str | None, servers: str | None, available_now: bool,
                     interval: str | None) -> StreamingQuery:
    """A batch that comes again replaces its folder of the sink; Kafka may get its messages twice."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = routes.rows_of(batch, batch_id, f"{checkpoint}/memory").select("topic", "value")
        if servers is not None:
            rows.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
        else:
            rows.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return _finish(_writer(routes.stream, checkpoint, available_now, interval=interval).foreachBatch(write).start(), available_now)


def write_routes_each(routes: DataFrame, checkpoint: str, writers: dict, available_now: bool = True,
                      interval: str | None = None) -> StreamingQuery:
    """Route each micro-batch to unlike sinks: ``writers`` maps a topic to a function
    that writes that topic's ``value`` rows (a DataFrame).

    The batch is persisted while its topics are written and always released; topics
    with no rows in a batch, and empty batches, write nothing.  A failed batch is
    retried whole on restart, so each writer should tolerate a repeated batch.
    """
    from sensorflow.operators.columns import cached

    def write(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.select("topic", "value")) as rows:
            present = {r["topic"] for r in rows.select("topic").distinct().collect()}
            for topic, writer in writers.items():
                if topic in present:
                    writer(rows.where(F.col("topic") == F.lit(topic)).select("value"))

    writer = _writer(routes, checkpoint, available_now, interval=interval).foreachBatch(write)
    return _finish(writer.start(), available_now)


def threshold_routes(records: DataFrame, threshold: float = 700.0) -> DataFrame:
    """Route scorable messages by a fixed CO2 rule standing in for the model."""
    return msg.route(msg.threshold_predictions(msg.scorable(parsed_stream(records)), "co2_value", threshold))


def model_predictions(records: DataFrame, model: PipelineModel) -> DataFrame:
    """Scorable messages with the model's probability and prediction; unseen rooms score
    with an all-zero room vector."""
    rows = msg.scorable(parsed_stream(records)).select(*_KEEP, *MESSAGE_FIELDS)
    return occupancy.score(model, rows)


def model_routes(records: DataFrame, model: PipelineModel, keep: Sequence[str] = ()) -> DataFrame:
    """Route each scorable message by the model's prediction."""
    return msg.route(model_predictions(records, model), keep=keep)


#: What a versioned prediction's message holds, in order.
VERSIONED = "partition int, offset bigint, model_version int, probability double, prediction double"


def versioned_routes(records: DataFrame, model: PipelineModel, version: int) -> DataFrame:
    """Route each scorable message by the model's prediction, in a message that names it and the model's version.

    No state depends on the model, so a query that was stopped can go on with another one on
    the same checkpoint, and every message is scored by one of them.
    """
    scored = model_predictions(records, model).withColumn("model_version", F.lit(version))
    return msg.route(scored, payload=("partition", "offset", "model_version", "probability", "prediction"))


def read_versioned(spark: SparkSession, sink: str) -> DataFrame:
    """The predictions that :func:`versioned_routes` sent to both topics."""
    return read_topic_sink(spark, sink).select(F.from_csv("value", VERSIONED).alias("row")).select("row.*")


def read_topic_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Rows a topic-partitioned file sink committed, as ``(topic, value)``."""
    return spark.read.parquet(sink).select("topic", "value")


def _changelog(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def write_changelog(counts: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                    interval: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Write each micro-batch's updated aggregate rows; see :func:`read_changelog`.

    ``state_partitions`` sizes the aggregation state on the query's first start
    (adaptive execution does not resize stream state); size it to the number of keys
    the state will hold, not to the batch jobs' shuffle width.
    """
    writer = _writer(counts, checkpoint, available_now, "update", interval).foreachBatch(_changelog(sink))
    return _finish(_start(writer, counts.sparkSession, state_partitions), available_now)


def read_changelog(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of each key over all committed micro-batches."""
    log = spark.read.parquet(sink)
    values = [c for c in log.columns if c not in set(keys) | {"batch_id"}]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
    return latest.select(*keys, *[F.col("__v")[c].alias(c) for c in values])


def room_activity_counts(predictions: DataFrame) -> DataFrame:
    """Running counts per room of messages routed to activity and to no-activity."""
    return predictions.groupBy("room").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("prediction") == F.lit(1.0)).alias("n_activity"),
        F.count_if(F.col("prediction") == F.lit(0.0)).alias("n_no_activity"),
    )


def hourly_counts(records: DataFrame, window: str = "1 hour") -> DataFrame:
    """Scorable messages per room and event-time hour, kept in checkpointed state.

    Every message counts, however late it arrives and whatever times other messages
    state: there is no watermark, which one message from the future would advance for
    all.  The state holds one entry for each row of the result; for long-running streams
    keep it in the RocksDB state store.
    """
    rows = msg.scorable(parsed_stream(records)).select("room", "time")
    return rows.groupBy("room", F.window("time", window).alias("w")).agg(
        F.count(F.lit(1)).alias("n_messages")
    ).select("room", F.col("w.start").alias("hour_start"), "n_messages")


def live_observations(readings: Mapping[str, DataFrame]) -> Batchwise:
    """``(topic, value)`` messages of room observations, from a stream of long readings for each sensor.

    Every room and second at which all measurements have a usable reading gives a message
    for each distinct combination of their values.  Readings meet whatever order they arrive
    in, and nothing is too late: there is no watermark.  What has arrived is kept in files, not
    in a state store, which would hold each reading several times and in memory.
    """
    # Names are compared once the readings are kept: until then each look at one cuts it out of its file's path anew.
    streams = [split_validated(validate_readings(readings[sensor]))[0] for sensor, _ in observations.MEASURED]

    def messages(batch: DataFrame, batch_id: int, memory: str) -> DataFrame:
        rows = observations.new_observations(batch, batch_id, memory)
        return msg.publish_rows(rows).select(F.lit(INPUT_TOPIC).alias("topic"), "value")

    return Batchwise(reduce(DataFrame.unionByName, streams), messages)


def sensor_streams(spark: SparkSession, root: str, files: str = "*/{sensor}.csv", **options) -> dict[str, DataFrame]:
    """A stream of long readings for each measurement, from its own files only.

    ``files`` names a sensor's files under ``root``, so that each file is read once.
    """
    stream = lambda s: to_long_readings(read_sensor_files_stream(spark, root, files.format(sensor=s), **options))
    return {s: stream(s) for s, _ in ALIGNED_SENSORS[1:]}


def read_observations(spark: SparkSession, sink: str) -> DataFrame:
    """The messages of a topic-partitioned sink, parsed into their six fields."""
    records = read_topic_sink(spark, sink).where(F.col("topic") == F.lit(INPUT_TOPIC))
    return msg.parse_messages(records, ()).select(*MESSAGE_FIELDS)


def ingest_file_stream(spark: SparkSession, root: str, sink: str, checkpoint: str, files: str = "*/*.csv",
                       available_now: bool = True, interval: str | None = None, **options) -> StreamingQuery:
    """Read newly arrived sensor files as long readings and append them to a table.

    The file source remembers which files it has read in the checkpoint, so a
    restart appends only the rows of files that arrived since.
    """
    long = to_long_readings(read_sensor_files_stream(spark, root, files, **options)).select(*LONG_COLUMNS)
    query = _writer(long, checkpoint, available_now, interval=interval).format("parquet").start(sink)
    return _finish(query, available_now)
