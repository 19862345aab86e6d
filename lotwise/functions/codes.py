"""Format and parse business keys. Zero padding sets a minimum width, so large numbers are never truncated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lot_code(number: Column | str) -> Column:
    return F.format_string("LOT%05d", number)


def parse_lot_number(code: Column | str = "lot_code") -> Column:
    """Extract the number from a ``LOT<digits>`` code, or return null for any other format."""
    # Convert non-matches (empty strings) to null first, since each failed cast throws an exception internally.
    return F.nullif(F.regexp_extract(code, r"\ALOT([0-9]+)\z", 1), F.lit("")).try_cast(
        "bigint"
    )


def sensor_code(position: Column | str) -> Column:
    return F.format_string("S%03d", position)


def sensor_name(position: Column | str) -> Column:
    return F.format_string("Sensor %03d", position)
