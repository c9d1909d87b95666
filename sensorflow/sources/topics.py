"""Message topics: a Kafka topic, or a Parquet folder with the same record schema.

Records carry ``key, value, topic, partition, offset, timestamp, timestampType`` as the
Kafka source yields them.  Given ``servers``, these functions use the Kafka connector
(which must be on the classpath); given ``path``, they use Parquet files with that
schema, which is how the jobs run without a broker.  Outgoing records are
``(topic, value)`` rows: Kafka routes each row to its ``topic`` column, and the Parquet
form is partitioned by topic, so one write serves every topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)


def _check(servers: str | None, path: str | None) -> None:
    if (servers is None) == (path is None):
        raise ValueError("give exactly one of servers (Kafka) or path (Parquet records)")


def read_topic(spark: SparkSession, topic: str | None = None, *, servers: str | None = None,
               path: str | None = None, **options) -> DataFrame:
    """All records of a topic as a table; ``startingOffsets`` defaults to earliest."""
    _check(servers, path)
    if servers is not None:
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
        )
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.load()
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, topic: str | None = None, *, servers: str | None = None,
                      path: str | None = None, **options) -> DataFrame:
    """A topic as a stream.  Kafka starts at the latest offsets unless told otherwise."""
    _check(servers, path)
    if servers is not None:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
        )
    else:
        reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).format("parquet")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load() if servers is not None else reader.load(path)


def write_topic(df: DataFrame, *, servers: str | None = None, path: str | None = None,
                topic: str | None = None) -> None:
    """Append ``(topic, value)`` rows; ``topic`` fills the column when the rows lack it."""
    from pyspark.sql import functions as F

    _check(servers, path)
    rows = df if topic is None else df.withColumn("topic", F.lit(topic))
    rows = rows.select("topic", F.col("value").cast("string").alias("value"))
    if servers is not None:
        rows.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    else:
        rows.write.mode("append").partitionBy("topic").parquet(path)
