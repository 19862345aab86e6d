"""Shared filters, joins and baseline statistics for analysing readings.

Readings are aggregated by ``sensor_id`` before sensor metadata is joined, to avoid shuffling string
columns with the largest table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.moments import mean, spread
from lotwise.functions.values import is_finite, passed
from lotwise.model import Model
from lotwise.plans.joins import (
    broadcast_if_small,
    join_on_uniform_key,
    join_by_id,
    lookup,
    prune_scan,
)
from lotwise.plans.scratch import checkpoint

MIN_BASELINE_VALUES = 30

# The full lots table is broadcast up to this fraction of the broadcast limit, roughly Spark's own threshold.
WHOLE_LOTS_SHARE = 1 / 8


def filter_finite(readings: DataFrame) -> DataFrame:
    return readings.filter(is_finite())


def get_readings_for_lots(lots: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the readings for the given lots, joined with the other columns of ``lots``.

    Lot ids are assigned in load order, so scan pruning skips most readings from other loads.
    """
    return join_by_id(prune_scan(readings, lots, "lot_id"), lots, "lot_id")


def filter_failed_lots(lots: DataFrame) -> DataFrame:
    return lots.filter(~passed())


def with_verdicts(readings: DataFrame, lots: DataFrame) -> DataFrame:
    """Add a ``failed`` column indicating whether each reading's lot failed.

    Every reading references an existing lot, so the join needs only the failed lots. This small subset
    can be broadcast even when the full lots table is far too large.
    """
    failed_lots = broadcast_if_small(
        filter_failed_lots(lots).select("lot_id")
    ).withColumn("failed", F.lit(True))
    return readings.join(failed_lots, "lot_id", "left").withColumn(
        "failed", F.isnotnull("failed")
    )


def with_sensor_metadata(sensor_stats: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add ``sensor_code`` and ``process_step`` to per-sensor aggregates."""
    return sensor_stats.join(
        sensors.select("sensor_id", "sensor_code", "process_step"), "sensor_id"
    )


def denormalize_readings(model: Model) -> DataFrame:
    """Enrich each reading with its lot code, pass/fail result, sensor code and process step."""
    readings_with_lots = join_on_uniform_key(
        model.readings,
        model.lots.select("lot_id", "lot_code", "pass_fail"),
        "lot_id",
        WHOLE_LOTS_SHARE,
    )
    sensors = model.sensors.select("sensor_id", "sensor_code", "process_step")
    return lookup(readings_with_lots, sensors, "sensor_id", like=model.readings).select(
        "lot_code", "sensor_code", "process_step", "value", "measure_time", "pass_fail"
    )


def compute_baselines(
    readings: DataFrame, min_values: int = MIN_BASELINE_VALUES
) -> DataFrame:
    """Compute count, mean and standard deviation for non-constant sensors with ``min_values`` or more finite values."""
    return checkpoint(
        filter_finite(readings)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("base_count"),
            mean().alias("base_mean"),
            spread().alias("base_spread"),
        )
        .filter(
            (F.col("base_count") >= min_values)
            & (F.col("base_spread") > 0)
            & is_finite("base_spread")
        )
    )


def compute_passing_baselines(
    labelled_readings: DataFrame, min_values: int = MIN_BASELINE_VALUES
) -> DataFrame:
    """Compute sensor baselines from passing lots only. Requires the ``failed`` column from ``with_verdicts``."""
    return compute_baselines(labelled_readings.filter(~F.col("failed")), min_values)


def z_score() -> Column:
    """Return the signed distance of ``value`` from its baseline mean, in standard deviations."""
    return (F.col("value") - F.col("base_mean")) / F.col("base_spread")
