"""Declared schemas and the names shared by every stage.

One schema per boundary: the raw file lines, the long readings, the aligned and the
labelled tables, and the six fields of an input message.  The exporter and the message
parser share ``MESSAGE_FIELDS`` so that a published row parses back to itself.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a headerless sensor file: epoch seconds, then the reading.
FILE_SCHEMA = T.StructType(
    [
        T.StructField("epoch", T.LongType(), True),
        T.StructField("reading", T.DoubleType(), True),
    ]
)

# One raw line as the file reader yields it, with the file it came from.
RAW_LINE_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType(), False)] + list(FILE_SCHEMA.fields)
)

LONG_COLUMNS = ("time", "value", "room", "sensor")

LONG_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("room", T.StringType(), True),
        T.StructField("sensor", T.StringType(), True),
    ]
)

# The five sensors of the alignment and their column in the aligned table, in the
# order the aligned table lists them (motion first).
ALIGNED_SENSORS = (
    ("pir", "pir_value"),
    ("co2", "co2_value"),
    ("temperature", "temp_value"),
    ("light", "light_value"),
    ("humidity", "humidity_value"),
)

MOTION_SENSOR = "pir"
MOTION_COLUMN = "pir_value"

# Sampling period in seconds of each aligned sensor (motion 10 s, the others 5 s).
SENSOR_PERIOD_S = {"pir": 10, "co2": 5, "temperature": 5, "light": 5, "humidity": 5}

# The four model measurements, in feature order.
MEASUREMENTS = ("co2_value", "temp_value", "light_value", "humidity_value")

KEYS = ("room", "time")

ALIGNED_COLUMNS = tuple(c for _, c in ALIGNED_SENSORS) + ("time", "room")

LABEL = "label"

LABELLED_COLUMNS = MEASUREMENTS + ("time", "room", LABEL)

LABELLED_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType(), True) for c in MEASUREMENTS]
    + [
        T.StructField("time", T.TimestampType(), True),
        T.StructField("room", T.StringType(), True),
        T.StructField(LABEL, T.IntegerType(), True),
    ]
)

# Positional fields of one input message line.
MESSAGE_FIELDS = MEASUREMENTS + ("time", "room")

# Time layout of exported rows and of message time fields.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Topic names of the scoring stream.
INPUT_TOPIC = "office-input"
ACTIVITY_TOPIC = "office-activity"
NO_ACTIVITY_TOPIC = "office-no-activity"
