"""Check readings against the specification limits in effect at measurement time.

A sensor's revisions become contiguous, non-overlapping validity periods. The period table does not grow with the
readings, so the point-in-time join on the sensor is usually a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.moments import mean, spread
from lotwise.functions.values import is_finite
from lotwise.model import Model
from lotwise.operators.readings import filter_finite
from lotwise.plans.joins import lookup

SPEC_LIMIT_COLUMNS = ("lower_spec", "upper_spec")


def build_limit_periods(sensors: DataFrame, revisions: DataFrame) -> DataFrame:
    """Deduplicate the revisions of known sensors and add an exclusive ``valid_to``. Non-finite limits become null."""
    finite_limits = (
        F.when(is_finite(limit), F.col(limit)).alias(limit)
        for limit in SPEC_LIMIT_COLUMNS
    )
    next_start = F.lead("valid_from").over(
        Window.partitionBy("sensor_id").orderBy("valid_from")
    )
    return (
        revisions.select("sensor_id", "valid_from", *finite_limits)
        .distinct()
        .withColumn("valid_to", next_start)
        .join(sensors.select("sensor_id", "sensor_code"), "sensor_id")
    )


def _with_limits(readings: DataFrame, periods: DataFrame) -> DataFrame:
    measure_time = F.col("measure_time")
    is_in_period = (measure_time >= F.col("valid_from")) & (
        F.isnull("valid_to") | (measure_time < F.col("valid_to"))
    )
    return lookup(readings, periods, "sensor_id").filter(is_in_period)


def _is_out_of_spec() -> Column:
    """Check whether a value violates a limit. Null, and so not counted, if none is violated but one is missing."""
    return (F.col("value") < F.col("lower_spec")) | (
        F.col("value") > F.col("upper_spec")
    )


def _has_valid_limits() -> Column:
    """Check that a period has at least one limit and that its limits are not inverted."""
    return F.coalesce(
        F.col("lower_spec") <= F.col("upper_spec"),
        F.coalesce(*SPEC_LIMIT_COLUMNS).isNotNull(),
    )


def compute_process_capability(
    sensors: DataFrame, readings: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Compute process capability indices from the finite values in each validity period.

    ``cp`` is the specification width divided by six sigma, and ``cpk`` is the distance from the mean to the nearer
    limit divided by three sigma. Both are null without a positive standard deviation or without valid limits.
    """
    periods = build_limit_periods(sensors, revisions)
    period_keys = ["sensor_id", "valid_from"]
    period_stats = (
        _with_limits(
            filter_finite(readings).select("sensor_id", "value", "measure_time"),
            periods.drop("sensor_code"),
        )
        .groupBy(*period_keys)
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(_is_out_of_spec()).alias("n_outside"),
            mean().alias("mean_val"),
            spread().alias("stddev_val"),
        )
    )
    lower, upper, mean_val = map(F.col, (*SPEC_LIMIT_COLUMNS, "mean_val"))
    stddev = F.when(
        _has_valid_limits() & (F.col("stddev_val") > 0), F.col("stddev_val")
    )
    return (
        periods.join(period_stats, period_keys, "left")
        .fillna(0, ["n_values", "n_outside"])
        .select(
            "sensor_code",
            "valid_from",
            *SPEC_LIMIT_COLUMNS,
            *period_stats.columns[len(period_keys) :],
        )
        .withColumn("cp", (upper - lower) / (6 * stddev))
        .withColumn("cpk", F.least(upper - mean_val, mean_val - lower) / (3 * stddev))
    )


def assign_lot_dispositions(model: Model, revisions: DataFrame) -> DataFrame:
    """Label each lot ``hold`` if a value violates valid limits, ``unchecked`` if no value has any, else ``release``.

    Infinite values are checked like any other. The pass/fail verdict is included but does not affect the disposition.
    """
    readings = model.readings.filter(F.isnotnull("value")).select(
        "lot_id", "sensor_id", "value", "measure_time"
    )
    checked = _with_limits(
        readings,
        build_limit_periods(model.sensors, revisions).filter(_has_valid_limits()),
    )
    # Pre-aggregate counts so the slower collect_list only processes one row per lot and one per violation.
    per_lot = (
        checked.groupBy(
            "lot_id", F.when(_is_out_of_spec(), F.col("sensor_code")).alias("breach")
        )
        .count()
        .groupBy("lot_id")
        .agg(
            F.sum("count").alias("n_checked"),
            F.count("breach").alias("n_outside"),
            F.array_join(F.sort_array(F.collect_list("breach")), ",").alias(
                "outside_sensors"
            ),
        )
    )
    disposition = (
        F.when(F.col("n_outside") > 0, "hold")
        .when(F.col("n_checked") == 0, "unchecked")
        .otherwise("release")
    )
    return (
        model.lots.join(per_lot, "lot_id", "left")
        .fillna({"n_checked": 0, "n_outside": 0, "outside_sensors": ""})
        .select(
            "lot_code",
            "pass_fail",
            *per_lot.columns[1:],
            disposition.alias("disposition"),
        )
    )
