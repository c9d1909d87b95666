"""Input messages: decode, parse, reject, de-duplicate, publish and route.

The same functions serve a table of records and a stream of them: none keeps state,
and each is a projection or filter of built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.messages import decode_value, message_fields, split_fields
from sensorflow.schemas import ACTIVITY_TOPIC, MEASUREMENTS, MESSAGE_FIELDS, NO_ACTIVITY_TOPIC, TIME_FORMAT

TEXT = "text"


def decode_messages(records: DataFrame) -> DataFrame:
    """Each record's value as UTF-8 text; key, topic, partition, offset and time are dropped."""
    return records.select(decode_value("value").alias("value"))


def parse_messages(records: DataFrame, keep: Sequence[str] = ("partition", "offset"), sep: str = ",") -> DataFrame:
    """The six scoring fields of each record, with the ``keep`` columns of the record.

    Never raises: an absent, empty or malformed field is NULL and a NULL value gives
    all NULL.  The decoded line is kept as ``text`` for callers that need it.
    """
    decoded = records.select(*keep, decode_value("value").alias(TEXT))
    # Split once in its own projection; the optimizer keeps a non-trivial expression
    # that is used six times computed once instead of inlining it into every field.
    split = decoded.select(*keep, TEXT, split_fields(TEXT, sep).alias("__parts"))
    return split.select(*keep, *message_fields(TEXT, F.col("__parts")), TEXT)


def reject_reason(text: Column | str = TEXT) -> Column:
    """The first reason a parsed message cannot be scored, or NULL when it can.

    'no_value' (NULL or empty), 'too_few_fields' (under six), 'bad_number' (a
    measurement NULL or NaN; header lines land here), 'bad_time', 'no_room'.
    """
    raw = F.col(text) if isinstance(text, str) else text
    bad_number = F.lit(False)
    for c in MEASUREMENTS:
        bad_number = bad_number | F.col(c).isNull() | F.isnan(c)
    return (
        F.when(raw.isNull() | (raw == F.lit("")), F.lit("no_value"))
        .when(F.size(split_fields(raw)) < F.lit(len(MESSAGE_FIELDS)), F.lit("too_few_fields"))
        .when(bad_number, F.lit("bad_number"))
        .when(F.col("time").isNull(), F.lit("bad_time"))
        .when(F.col("room").isNull(), F.lit("no_room"))
    )


def with_reason(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("reason", reject_reason())


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``df`` for which ``condition`` holds, tested after ``df`` is computed.

    A plain filter on parsed fields is pushed below the parsing projection, where
    every field's parse is inlined into the predicate and the line is decoded and
    split again for each one.  Expanding each row into zero or one copies of itself
    keeps the test above the projection, so each line is parsed once.
    """
    cols = df.columns
    one = F.array(F.struct(*[F.col(c) for c in cols]))
    return df.select(F.inline(F.filter(one, lambda _: F.coalesce(condition, F.lit(False)))))


def scorable(parsed: DataFrame) -> DataFrame:
    """Parsed messages that can be scored (a seventh field is fine)."""
    return rows_where(parsed, reject_reason().isNull())


def rejects(parsed: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Messages that cannot be scored, with their reason: input = scorable + rejected."""
    reasons = with_reason(parsed).select(*keep, "reason")
    return rows_where(reasons, F.col("reason").isNotNull())


def dedupe(records: DataFrame) -> DataFrame:
    """One row per distinct message value: its first arrival and how many copies came.

    Copies are equal value bytes; NULL and empty values are dropped.  The first copy
    is the earliest timestamp, then the lowest (partition, offset).  ``min_by`` is
    combined map-side, so a value re-sent many times is collapsed before the shuffle.
    """
    present = records.where(F.col("value").isNotNull() & (F.length("value") > 0))
    first = F.min_by(
        F.struct("partition", "offset", "timestamp"), F.struct("timestamp", "partition", "offset")
    )
    grouped = present.groupBy("value").agg(first.alias("first"), F.count(F.lit(1)).alias("n_copies"))
    return grouped.select(
        "first.partition", "first.offset", "first.timestamp", decode_value("value").alias("value"), "n_copies"
    )


_DELAY_BUCKETS = (("lt_10s", 10), ("lt_1m", 60), ("lt_1h", 3600), ("lt_1d", 86400))


def delay_bucket(delay_s: Column) -> Column:
    """'early' below 0 s, then lt_10s, lt_1m, lt_1h, lt_1d and ge_1d."""
    out = F.when(delay_s < F.lit(0), F.lit("early"))
    for name, limit in _DELAY_BUCKETS:
        out = out.when(delay_s < F.lit(limit), F.lit(name))
    return out.otherwise(F.lit("ge_1d"))


def lateness(parsed_with_arrival: DataFrame, arrival: str = "timestamp", time: str = "time") -> DataFrame:
    """Messages per delay bucket and the largest delay, delay = arrival - event time (s)."""
    rows = parsed_with_arrival.where(F.col(time).isNotNull()).withColumn(
        "delay_s", ((F.unix_micros(arrival) - F.unix_micros(time)) / F.lit(1_000_000)).cast("double")
    )
    return rows.groupBy(delay_bucket(F.col("delay_s")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.max("delay_s").alias("max_delay_s")
    )


def _field_text(column: str, dtype) -> Column:
    from pyspark.sql import types as T

    if isinstance(dtype, T.TimestampType):
        text = F.date_format(column, TIME_FORMAT)
    else:
        text = F.col(column).cast("string")
    return F.coalesce(text, F.lit(""))


def publish_rows(rows: DataFrame, exclude: Sequence[str] = (), sep: str = ",") -> DataFrame:
    """One message per row: the remaining columns joined by ``sep``, NULL as an empty field.

    No quoting or padding.  Doubles are written in their shortest exact form, so they
    parse back to the same value; times are written to the second.  Excluding a
    column that does not exist raises ``ValueError``.
    """
    missing = [c for c in exclude if c not in rows.columns]
    if missing:
        raise ValueError(f"cannot exclude unknown columns {missing}")
    fields = [f for f in rows.schema.fields if f.name not in set(exclude)]
    return rows.select(F.concat_ws(sep, *[_field_text(f.name, f.dataType) for f in fields]).alias("value"))


def filter_prediction(predictions: DataFrame, value: float, prediction: str = "prediction") -> DataFrame:
    """Rows predicted ``value`` (1.0 for activity, 0.0 for none)."""
    return predictions.where(F.col(prediction) == F.lit(float(value)))


def encode_predictions(columns: Sequence[str] = ("prediction",)) -> Column:
    """The outgoing message value: one column as text ('1.0' or '0.0'), or several
    columns as one comma-separated line."""
    if len(columns) == 1:
        return F.col(columns[0]).cast("string")
    return F.to_csv(F.struct(*[F.col(c) for c in columns]), {"timestampFormat": TIME_FORMAT})


def route(predictions: DataFrame, prediction: str = "prediction", keep: Sequence[str] = (),
          payload: Sequence[str] = ("prediction",)) -> DataFrame:
    """``(topic, value)`` rows: 1.0 to the activity topic, 0.0 to the no-activity topic.

    The value is the prediction as text, exactly '1.0' or '0.0', unless ``payload``
    names more columns (room, time, ...).  One write of these rows serves both topics.
    """
    pred = F.col(prediction)
    return predictions.select(
        *keep,
        F.when(pred == F.lit(1.0), F.lit(ACTIVITY_TOPIC)).otherwise(F.lit(NO_ACTIVITY_TOPIC)).alias("topic"),
        encode_predictions(payload).alias("value"),
    )


def threshold_predictions(parsed: DataFrame, column: str = "co2_value", threshold: float = 700.0) -> DataFrame:
    """A fixed rule in place of a model: 1.0 when ``column`` >= ``threshold``, else 0.0."""
    return parsed.withColumn(
        "prediction", F.when(F.col(column) >= F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))
    )
