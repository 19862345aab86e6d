"""Missing readings by sensor, process step and lot.

A missing reading is a row with a null value. If a lot has no row for a sensor, no reading was
expected, so that combination is excluded from null rates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.rates import mean_percent, percent, percentage_point_change
from lotwise.functions.values import row_count_aggs
from lotwise.model import Model
from lotwise.operators.readings import with_sensor_metadata, with_verdicts
from lotwise.plans.picking import get_top_k_per_group

UNRELIABLE_NULL_PCT = 50


def _order_by_null_rate_desc() -> list[Column]:
    return [F.desc("null_pct"), F.asc("sensor_code")]


def count_readings_by_sensor(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``n_nulls`` and ``null_pct`` for every sensor; ``null_pct`` is null if it has no rows.

    The rankings below need no other scan of the readings, so callers that run several of them
    can checkpoint this result.
    """
    return (
        sensors.select("sensor_id", "sensor_code", "process_step")
        .join(readings.groupBy("sensor_id").agg(*row_count_aggs()), "sensor_id", "left")
        .fillna(0, ["n_rows", "n_nulls"])
        .withColumn("null_pct", percent("n_nulls", "n_rows"))
    )


def get_null_rates(counts: DataFrame) -> DataFrame:
    """Return the null rate of every sensor with at least one row."""
    return counts.filter(F.col("n_rows") > 0).select(
        "sensor_code", "process_step", "null_pct"
    )


def filter_above_null_threshold(
    counts: DataFrame, min_pct: float = UNRELIABLE_NULL_PCT
) -> DataFrame:
    """Return sensors whose rounded null rate is strictly above ``min_pct``, highest first."""
    return (
        get_null_rates(counts)
        .filter(F.col("null_pct") > min_pct)
        .orderBy(*_order_by_null_rate_desc())
    )


def get_worst_sensors(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` sensors with the highest rounded null rate, breaking ties by sensor code."""
    return get_null_rates(counts).orderBy(*_order_by_null_rate_desc()).limit(n)


def get_worst_sensors_per_step(counts: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` sensors per step by rounded null rate, highest first."""
    return (
        get_top_k_per_group(
            get_null_rates(counts),
            ["process_step"],
            _order_by_null_rate_desc(),
            k,
            "rank_in_step",
        )
        .select("process_step", "sensor_code", "null_pct", "rank_in_step")
        .orderBy(F.desc("null_pct"), "process_step", "rank_in_step")
    )


def count_bad_sensors_by_step(
    counts: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Count the sensors per step whose null fraction is strictly above ``threshold``, using exact arithmetic."""
    is_bad = (
        F.col("n_nulls") * threshold.denominator > F.col("n_rows") * threshold.numerator
    )
    return (
        counts.groupBy("process_step")
        .agg(
            F.count_if(is_bad).alias("bad_sensors"), F.count("*").alias("total_sensors")
        )
        .withColumn("bad_ratio_pct", percent("bad_sensors", "total_sensors"))
        .orderBy(F.desc("bad_ratio_pct"), "process_step")
    )


def step_health(counts: DataFrame, min_pct: float = UNRELIABLE_NULL_PCT) -> DataFrame:
    """Return each step's mean unrounded sensor null rate and its number of sensors above ``min_pct``.

    Sensors are weighted equally, so a high-volume in-line sensor cannot mask faulty sensors in the same step.
    """
    return (
        counts.filter(F.col("n_rows") > 0)
        .groupBy("process_step")
        .agg(
            mean_percent("n_nulls", "n_rows").alias("avg_null_pct"),
            F.count_if(F.col("n_nulls") * 100 > F.col("n_rows") * min_pct).alias(
                "unreliable_sensors"
            ),
            F.count("*").alias("total_sensors"),
        )
        .orderBy(F.desc("avg_null_pct"), "process_step")
    )


def count_readings_by_lot(lots: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the reading counts ``n_rows`` and ``n_nulls`` to every lot."""
    counts = readings.groupBy("lot_id").agg(*row_count_aggs())
    return lots.join(counts, "lot_id", "left").fillna(0, ["n_rows", "n_nulls"])


def get_top_lots_by_null_rate(
    lots: DataFrame, readings: DataFrame, n: int = 10
) -> DataFrame:
    """Return the ``n`` lots with the highest null rate, breaking ties by lot code."""
    return (
        count_readings_by_lot(lots, readings)
        .filter(F.col("n_rows") > 0)
        .withColumns(
            {"null_count": F.col("n_nulls"), "null_pct": percent("n_nulls", "n_rows")}
        )
        .select("lot_code", "measure_time", "pass_fail", "null_count", "null_pct")
        .orderBy(F.desc("null_pct"), "lot_code")
        .limit(n)
    )


def compute_reading_coverage(model: Model) -> DataFrame:
    """For each sensor, count the lots with a value, with a null reading and with no row.

    Lots with no row are counted by subtraction to avoid a cross join of lots and sensors.
    """
    value_time = F.when(F.isnotnull("value"), F.col("measure_time"))
    counts = (
        model.readings.drop("measure_time")
        .join(model.lots.select("lot_id", "measure_time"), "lot_id")
        .groupBy("sensor_id")
        .agg(
            *row_count_aggs(),
            F.min(value_time).alias("first_time"),
            F.max(value_time).alias("last_time"),
        )
    )
    n_values = F.col("n_rows") - F.col("n_nulls")
    return (
        model.sensors.join(counts, "sensor_id", "left")
        .fillna(0, ["n_rows", "n_nulls"])
        .withColumn("n_lots", model.lots.agg(F.count("*")).scalar())
        .select(
            "sensor_code",
            "process_step",
            n_values.alias("n_values"),
            "n_nulls",
            (F.col("n_lots") - F.col("n_rows")).alias("n_absent"),
            percent(n_values, "n_lots").alias("coverage_pct"),
            F.col("first_time").alias("first_value_time"),
            F.col("last_time").alias("last_value_time"),
        )
    )


def compute_yield_by_missingness(model: Model) -> DataFrame:
    """For each sensor, compare the yield of lots with a null reading to that of lots with a value."""
    is_missing = F.isnull("value")
    is_passing = ~F.col("failed")
    sensor_yields = (
        with_verdicts(model.readings, model.lots)
        .groupBy("sensor_id")
        .agg(
            F.count_if(is_missing).alias("missing_lots"),
            F.count_if(~is_missing).alias("present_lots"),
            percent(F.count_if(is_missing & is_passing), F.count_if(is_missing)).alias(
                "missing_yield_pct"
            ),
            percent(
                F.count_if(~is_missing & is_passing), F.count_if(~is_missing)
            ).alias("present_yield_pct"),
        )
        .withColumn(
            "yield_gap",
            percentage_point_change("missing_yield_pct", "present_yield_pct"),
        )
    )
    return with_sensor_metadata(sensor_yields, model.sensors).select(
        "sensor_code",
        "missing_lots",
        "present_lots",
        "missing_yield_pct",
        "present_yield_pct",
        "yield_gap",
    )
