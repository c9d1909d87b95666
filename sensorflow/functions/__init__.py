"""Column expressions shared by the operators: path identity, labels, message fields."""

from sensorflow.functions.paths import decode_file_uri, room_from_path, sensor_from_path
from sensorflow.functions.predicates import is_missing, occupancy_label
from sensorflow.functions.messages import decode_value, message_fields, parse_double, parse_time

__all__ = [
    "decode_file_uri",
    "room_from_path",
    "sensor_from_path",
    "is_missing",
    "occupancy_label",
    "decode_value",
    "message_fields",
    "parse_double",
    "parse_time",
]
