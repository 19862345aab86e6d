"""Yield, the percentage of lots that pass, over time.

The windows in this module are unpartitioned. They run after aggregation, on one row per calendar
period, so their input does not grow with the number of lots.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.dates import (
    truncate_to_day,
    fab_time_literal,
    format_month,
    truncate_to_month,
)
from lotwise.functions.rates import moving_avg_percent, percent, percentage_point_change
from lotwise.functions.values import passed
from lotwise.operators.checks import first_violation
from lotwise.schema import LOT_FEED

ROLLING_DAYS = 3
EXCURSION_DROP = 5.0


def _aggregate_yield(lots: DataFrame, *periods: Column) -> DataFrame:
    return (
        lots.groupBy(*periods)
        .agg(F.count("*").alias("total_lots"), F.count_if(passed()).alias("pass_lots"))
        .withColumn("yield_pct", percent("pass_lots", "total_lots"))
    )


def compute_overall_yield(lots: DataFrame) -> DataFrame:
    """Return one row with total, pass and fail counts and the yield. Empty input gives zero counts and a null yield."""
    failures = F.col("total_lots") - F.col("pass_lots")
    return _aggregate_yield(lots).select(
        "total_lots", "pass_lots", failures.alias("fail_lots"), "yield_pct"
    )


def compute_yield_in_range(
    lots: DataFrame, start: datetime | date | str, end: datetime | date | str
) -> DataFrame:
    """Return one row with the yield of lots measured from ``start`` (inclusive) to ``end`` (exclusive)."""
    time = F.col("measure_time")
    return _aggregate_yield(
        lots.filter((time >= fab_time_literal(start)) & (time < fab_time_literal(end)))
    )


def count_lots_by_day(lots: DataFrame) -> DataFrame:
    """Compute the daily report's additive measures, ``total_lots`` and ``pass_count``, per ``measure_date``."""
    return lots.groupBy(truncate_to_day().alias("measure_date")).agg(
        F.count("*").alias("total_lots"), F.count_if(passed()).alias("pass_count")
    )


def build_daily_report(counts: DataFrame) -> DataFrame:
    """Sum daily counts, which may be partial or negative, and derive failures and yield."""
    return (
        counts.groupBy("measure_date")
        .agg(
            F.sum("total_lots").alias("total_lots"),
            F.sum("pass_count").alias("pass_count"),
        )
        .filter(F.col("total_lots") > 0)
        .withColumn("fail_count", F.col("total_lots") - F.col("pass_count"))
        .withColumn("yield_pct", percent("pass_count", "total_lots"))
    )


def compute_daily_yield(lots: DataFrame) -> DataFrame:
    """Compute total, pass and fail counts and the yield for each day that has lots, in date order."""
    return build_daily_report(count_lots_by_day(lots)).orderBy("measure_date")


def get_first_days(lots: DataFrame, n: int = 10) -> DataFrame:
    """Return the daily report for the first ``n`` days that have lots."""
    return compute_daily_yield(lots).limit(n)


def get_worst_days(lots: DataFrame, n: int = 10) -> DataFrame:
    """Rank the ``n`` days with the lowest yield, breaking ties by earliest date."""
    sort_cols = ("yield_pct", "measure_date")
    rank = F.row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
    worst_days = compute_daily_yield(lots).orderBy(*sort_cols).limit(n)
    ranked = worst_days.select(
        rank.alias("day_rank"), "measure_date", "total_lots", "pass_count", "yield_pct"
    )
    return ranked.orderBy("day_rank")


def compute_monthly_yield(lots: DataFrame) -> DataFrame:
    """Compute total and pass counts and the yield for each month that has lots (e.g. ``2008-07``), in month order."""
    return (
        _aggregate_yield(lots, truncate_to_month().alias("month"))
        .withColumn("month", format_month())
        .orderBy("month")
    )


def compute_month_over_month(lots: DataFrame) -> DataFrame:
    """Compute each month's yield change, in percentage points, from the previous month that has lots."""
    return (
        compute_monthly_yield(lots)
        .withColumn(
            "prev_month_yield", F.lag("yield_pct").over(Window.orderBy("month"))
        )
        .withColumn(
            "yield_change", percentage_point_change("yield_pct", "prev_month_yield")
        )
        .orderBy("month")
    )


def _build_worst_best_month_aggs() -> tuple[Column, Column]:
    """Build aggregate expressions for the worst and best month, breaking ties by earliest month."""
    yield_pct = F.col("yield_pct")
    return F.min_by("month", F.struct(yield_pct, "month")), F.min_by(
        "month", F.struct(-yield_pct, "month")
    )


def get_best_and_worst_month(lots: DataFrame) -> DataFrame:
    """Return one row with the months of lowest and highest rounded yield, and their yields."""
    worst, best = _build_worst_best_month_aggs()
    return compute_monthly_yield(lots).agg(
        worst.alias("worst_month"),
        F.min("yield_pct").alias("worst_yield_pct"),
        best.alias("best_month"),
        F.max("yield_pct").alias("best_yield_pct"),
    )


def build_trend_report(lots: DataFrame) -> DataFrame:
    """Report the monthly yield, its change and the overall yield, flagging the worst and best month."""
    all_months = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    overall_yield = percent(
        F.sum("pass_lots").over(all_months), F.sum("total_lots").over(all_months)
    )
    worst, best = _build_worst_best_month_aggs()
    report = compute_month_over_month(lots).select(
        "month",
        "total_lots",
        "yield_pct",
        "yield_change",
        overall_yield.alias("overall_yield_pct"),
        (F.col("month") == worst.over(all_months)).alias("is_worst"),
        (F.col("month") == best.over(all_months)).alias("is_best"),
    )
    return report.orderBy("month")


def compute_half_year_yield(lots: DataFrame) -> DataFrame:
    """Compute the lot count, yield and percentage-point change per half-year (e.g. ``H1 2008``), in time order."""
    half = F.when(F.month(truncate_to_day()) <= 6, 1).otherwise(2)
    prev_yield = F.lag("yield_pct").over(Window.orderBy("year", "half"))
    period = F.format_string("H%d %d", "half", "year")
    return (
        _aggregate_yield(
            lots, F.year(truncate_to_day()).alias("year"), half.alias("half")
        )
        .withColumn("change_pct", percentage_point_change("yield_pct", prev_yield))
        .orderBy("year", "half")
        .select(period.alias("period"), "total_lots", "yield_pct", "change_pct")
    )


def mark_excursions(
    daily_report: DataFrame, days: int = ROLLING_DAYS, drop: float = EXCURSION_DROP
) -> DataFrame:
    """Add the rolling yield, its change and ``is_excursion`` to a daily report.

    The rolling yield is the unweighted mean of the rounded yields of the last ``days`` production days,
    ignoring calendar gaps. An excursion is a decrease in it of strictly more than ``drop`` percentage points.
    """
    by_date = Window.orderBy("measure_date")
    return (
        daily_report.withColumn(
            "rolling_3d",
            moving_avg_percent("yield_pct", by_date.rowsBetween(1 - days, 0)),
        )
        .withColumn("prev_rolling_3d", F.lag("rolling_3d").over(by_date))
        .withColumn(
            "drop_pct", percentage_point_change("rolling_3d", "prev_rolling_3d")
        )
        .withColumn("is_excursion", F.coalesce(F.col("drop_pct") < -drop, F.lit(False)))
    )


def rolling(lots: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Return each day's yield with its rolling mean over the last ``days`` production days."""
    return (
        mark_excursions(compute_daily_yield(lots), days)
        .withColumnsRenamed({"measure_date": "day", "total_lots": "lots"})
        .select("day", "lots", "yield_pct", "rolling_3d")
        .orderBy("day")
    )


def get_excursion_events(
    daily_report: DataFrame, days: int = ROLLING_DAYS, drop: float = EXCURSION_DROP
) -> DataFrame:
    """Return the excursion days of a daily report, in date order."""
    return (
        mark_excursions(daily_report, days, drop)
        .filter("is_excursion")
        .select(
            F.col("measure_date").alias("event_date"),
            "rolling_3d",
            "prev_rolling_3d",
            "drop_pct",
        )
        .orderBy("event_date")
    )


def detect_excursions(
    lots: DataFrame, days: int = ROLLING_DAYS, drop: float = EXCURSION_DROP
) -> DataFrame:
    """Find days when the rolling yield fell by more than ``drop`` percentage points; see ``mark_excursions``."""
    return get_excursion_events(compute_daily_yield(lots), days, drop)


def build_control_chart(lots: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Build a p-chart that compares each day's yield with the lower control limit for its lot count.

    A fixed percentage-point threshold raises false alarms on low-volume days and misses real drops on high-volume days.
    """
    all_days = Window.orderBy("measure_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    p_bar, n = F.col("usual"), F.col("total_lots")
    lower_limit = F.greatest(
        p_bar - sigmas * F.sqrt(p_bar * (1 - p_bar) / n), F.lit(0.0)
    )
    return (
        compute_daily_yield(lots)
        .withColumn(
            "usual", F.sum("pass_count").over(all_days) / F.sum(n).over(all_days)
        )
        .withColumns(
            {
                "lower_limit_pct": 100 * lower_limit,
                "out_of_control": F.col("pass_count") / n < lower_limit,
            }
        )
        .select(
            "measure_date",
            "total_lots",
            "yield_pct",
            "lower_limit_pct",
            "out_of_control",
        )
        .orderBy("measure_date")
    )


def compute_first_pass_yield(lots: DataFrame, lot_feed: DataFrame) -> DataFrame:
    """Compute monthly first-pass and final yield from the first and latest verdicts of stored and new lots.

    A stored verdict sorts first, followed by valid messages in arrival order. Upserting them would keep only the
    latest and hide the lots that passed on a retest. Each lot is counted in the month of its first verdict.
    """
    stored_lots = lots.select("lot_code", "measure_time", "pass_fail")
    # Stored verdicts have a null received_at, and nulls sort first.
    verdict = F.struct(
        "received_at",
        "msg_id",
        truncate_to_month().alias("month"),
        passed().alias("passed"),
    )
    first_passed = F.col("first.passed")
    last_passed = F.col("last.passed")
    return (
        stored_lots.unionByName(
            lot_feed.filter(first_violation(LOT_FEED).isNull()),
            allowMissingColumns=True,
        )
        .groupBy("lot_code")
        .agg(F.min(verdict).alias("first"), F.max(verdict).alias("last"))
        .groupBy("first.month")
        .agg(
            F.count("*").alias("total_lots"),
            F.count_if(~first_passed & last_passed).alias("recovered_lots"),
            F.count_if(first_passed & ~last_passed).alias("downgraded_lots"),
            percent(F.count_if(first_passed), F.count("*")).alias(
                "first_pass_yield_pct"
            ),
            percent(F.count_if(last_passed), F.count("*")).alias("final_yield_pct"),
        )
        .withColumn("month", format_month())
        .orderBy("month")
    )
