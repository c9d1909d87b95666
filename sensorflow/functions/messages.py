"""Expressions that decode and split one input message line.

A message value is one comma-separated line: ``co2,temperature,light,humidity,time,room``.
Splitting ignores quoting, each field loses surrounding ASCII spaces only (a trailing
no-break space stays part of the room), and bad text becomes NULL instead of raising,
so one malformed message can never stop a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorflow.schemas import ISO_TIME_FORMAT, MESSAGE_FIELDS, TIME_FORMAT

# Decimal numbers with an optional exponent, or the special values Spark reads.
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL = r"^(?i)[+-]?(nan|inf|infinity)$"


def decode_value(value: Column | str) -> Column:
    """Message bytes as UTF-8 text; invalid sequences become U+FFFD, NULL stays NULL."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def split_fields(text: Column | str, sep: str = ",") -> Column:
    """Every separator splits (no quoting), trailing empty fields included."""
    import re

    col = F.col(text) if isinstance(text, str) else text
    return F.split(col, re.escape(sep), -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field, trimmed of spaces; absent or empty gives NULL."""
    return F.nullif(F.trim(F.get(fields, index)), F.lit(""))


def parse_double(text: Column) -> Column:
    """A number, or NULL for anything that is not one (``n/a``, ``ERR``, ``--``, headers)."""
    ok = text.rlike(_NUMBER) | text.rlike(_SPECIAL)
    return F.when(ok, text.try_cast("double"))


def parse_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or the ISO form with ``T``, read as UTC; else NULL."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit(TIME_FORMAT)),
        F.try_to_timestamp(text, F.lit(ISO_TIME_FORMAT)),
    )


def message_fields(text: Column | str, parts: Column | None = None, sep: str = ",") -> list[Column]:
    """The six scoring columns of a decoded message, named as in ``MESSAGE_FIELDS``.

    ``parts`` may name an already split line, so a line is split once, not per field.
    """
    parts = split_fields(text, sep) if parts is None else parts
    out = [parse_double(field(parts, i)).alias(name) for i, name in enumerate(MESSAGE_FIELDS[:4])]
    out.append(parse_time(field(parts, 4)).alias(MESSAGE_FIELDS[4]))
    out.append(field(parts, 5).alias(MESSAGE_FIELDS[5]))
    return out
