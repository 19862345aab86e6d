"""Percentages with exact rounding to two decimal places.

In floating point, 23 out of 160 rounds to 14.37 instead of 14.38, and 0.01 can determine whether a day
is an excursion. Rounding therefore uses integer hundredths, and only the result is a double.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from lotwise.functions.values import as_column


def _round_from_hundredths(numerator: Column, denominator: Column) -> Column:
    """Round a quotient in hundredths half up and divide by 100. Return null if the denominator is zero."""
    rounded = F.call_function("div", 2 * numerator + denominator, 2 * denominator)
    return F.when(denominator > 0, rounded / 100.0)


def percent(count: Column | str, total: Column | str) -> Column:
    """Return ``100 * count / total`` for integer counts, rounded half up to two decimal places."""
    return _round_from_hundredths(
        10_000 * as_column(count).cast("bigint"), as_column(total)
    )


def moving_avg_percent(rate: Column | str, window: WindowSpec) -> Column:
    """Return the unweighted mean of two-decimal percentages over a window, rounded half up to two decimals."""
    hundredths = F.rint(as_column(rate) * 100).cast("bigint")
    return _round_from_hundredths(
        F.sum(hundredths).over(window), F.count(hundredths).over(window)
    )


def percentage_point_change(rate: Column | str, previous_rate: Column | str) -> Column:
    """Return the difference between two-decimal percentages, rounded to remove floating-point error."""
    return F.round(as_column(rate) - as_column(previous_rate), 2)


def mean_percent(count: Column | str, total: Column | str) -> Column:
    """Aggregate function: return the unweighted mean of unrounded percentages, rounded half up to two decimals.

    The quotients have 17 decimal places. Rounding to 15 first restores ties that an error in the last
    digit would break, for example when thirds sum to an integer.
    """
    rate = (as_column(count) * 100).cast("decimal(21,0)") / as_column(total).cast(
        "decimal(19,0)"
    )
    return F.round(F.round(F.avg(rate), 15), 2).cast("double")
