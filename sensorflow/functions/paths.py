"""Room and sensor identity from a sensor file's path.

Raw files are laid out as ``<root>/<room>/<sensor>.csv``: the parent directory names
the room and the file name, without one trailing ``.csv``, names the sensor.  Both keep
case, spaces, leading zeros and non-ASCII letters.

Spark writes the same series as ``<root>/room=<room>/sensor=<sensor>/<part file>``.  There
the folders name them, with some characters percent-encoded, and all part files of a
folder are one series.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The folder name that Spark gives to NULL.
_NO_NAME = "__HIVE_DEFAULT_PARTITION__"


def path_end(path: Column | str) -> Column:
    """The file's name and the two folders above it, which tell its room and sensor.

    To find them takes longer than all that follows, so jobs that need both names cut a path once.
    """
    # substring_index cuts at separators without building arrays or running a regex.
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -3)


def _decoded(text: Column) -> Column:
    """Percent-encoded text as plain text.

    A literal ``+`` is escaped first, because URL decoding would otherwise turn it into a
    space.  Most texts have nothing to decode, and decoding each row costs more than reading it.
    """
    return F.when(text.contains("%"), F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))).otherwise(text)


def _by_layout(end: Column, key: str, folder: Column, raw: Column) -> Column:
    """What the folder ``<key>=<name>`` names, or ``raw`` for a file of the export layout.

    All cuts but those of ``raw`` start from the left, as part files have long names.
    """
    folders = F.substring_index(end, "/", 2)
    partitioned = end.startswith("room=") & folders.contains("/sensor=") & (folders != end)
    named = F.substr(folder, F.lit(len(key) + 2))
    return F.when(partitioned, F.when(named != _NO_NAME, _decoded(named))).otherwise(raw)


def room_from_end(end: Column | str) -> Column:
    """The name of the file's parent directory, or the room of a partitioned folder, from a :func:`path_end`."""
    col = F.col(end) if isinstance(end, str) else end
    # A path without a separator has no parent folder.
    parent = F.when(F.instr(col, "/") > 0, F.substring_index(F.substring_index(col, "/", -2), "/", 1))
    return _by_layout(col, "room", F.substring_index(col, "/", 1), parent)


def sensor_from_end(end: Column | str) -> Column:
    """The file name with one trailing ``.csv`` removed, or the sensor of a partitioned folder, from a :func:`path_end`."""
    col = F.col(end) if isinstance(end, str) else end
    name = F.substring_index(col, "/", -1)
    stem = F.substring(name, F.lit(1), F.length(name) - F.lit(4))
    return _by_layout(col, "sensor", F.substring_index(F.substring_index(col, "/", 2), "/", -1), F.when(col.endswith(".csv"), stem).otherwise(name))


def room_from_path(path: Column | str) -> Column:
    """:func:`room_from_end` of a whole path."""
    return room_from_end(path_end(path))


def sensor_from_path(path: Column | str) -> Column:
    """:func:`sensor_from_end` of a whole path."""
    return sensor_from_end(path_end(path))


def decode_file_uri(uri: Column | str) -> Column:
    """A reader's percent-encoded file URI as a plain path.

    ``_metadata.file_path`` is a URI such as ``file:/data/a%20b/co2.csv``.
    """
    plain = _decoded(F.col(uri) if isinstance(uri, str) else uri)
    return F.when(plain.startswith("file://"), F.substr(plain, F.lit(8))).when(plain.startswith("file:"), F.substr(plain, F.lit(6))).otherwise(plain)
