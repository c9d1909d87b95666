"""Sources and sinks: Parquet tables, raw sensor files, CSV exports and message topics."""

from sensorflow.sources.tables import read_table
from sensorflow.sources.sensor_files import (
    read_sensor_files,
    read_sensor_files_stream,
    read_sensor_tree,
    write_sensor_tree,
)
from sensorflow.sources.csv_export import export_csv, read_exported_csv
from sensorflow.sources.topics import TOPIC_RECORD_SCHEMA, read_topic, read_topic_stream, write_topic

__all__ = [
    "read_table",
    "read_sensor_files",
    "read_sensor_files_stream",
    "read_sensor_tree",
    "write_sensor_tree",
    "export_csv",
    "read_exported_csv",
    "TOPIC_RECORD_SCHEMA",
    "read_topic",
    "read_topic_stream",
    "write_topic",
]
