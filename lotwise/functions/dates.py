"""Parse, truncate and format fab-local timestamps independently of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.values import as_column


def fab_time_literal(timestamp: datetime | date | str) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit(datetime)`` would be interpreted in the system time zone."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def parse_fab_time(text: Column, pattern: str) -> Column:
    """Parse a timestamp, returning null if it does not match ``pattern``. Parses as UTC to avoid DST gaps."""
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), fab_time_literal("1970-01-01")
    )


def truncate_to_day(timestamp: Column | str = "measure_time") -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: Column | str = "measure_time") -> Column:
    """Return the first day of the month. Group by this before formatting, as dates are cheaper than strings."""
    return F.trunc(truncate_to_day(timestamp), "month")


def format_month(month: Column | str = "month") -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(as_column(month).cast("string"), 1, 7)
