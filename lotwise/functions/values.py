"""Column helpers for reading values and pass/fail results."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.schema import PASS


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_finite(value: Column | str = "value") -> Column:
    """Test for finite values. A range allows Parquet pushdown and excludes NaN, which Spark sorts above infinity."""
    return (as_column(value) > -math.inf) & (as_column(value) < math.inf)


def finite_value() -> Column:
    """Return the reading's value if it is finite, otherwise null."""
    return F.when(is_finite(), F.col("value"))


def nan_to_null(value: Column | str = "value") -> Column:
    """Replace NaN with null so that missing readings do not turn means into NaN. Infinity is preserved."""
    return F.nanvl(as_column(value), F.lit(None).cast("double"))


def passed() -> Column:
    return F.col("pass_fail") == PASS


def row_count_aggs() -> list[Column]:
    """Return aggregates that count all readings (``n_rows``) and null readings (``n_nulls``)."""
    return [
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("value")).alias("n_nulls"),
    ]
