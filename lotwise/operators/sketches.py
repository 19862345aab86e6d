"""Approximate aggregates with known error bounds, each using one scan and a fixed-size shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.dates import format_month, truncate_to_month
from lotwise.functions.values import row_count_aggs
from lotwise.operators.readings import filter_finite, with_sensor_metadata
from lotwise.plans.joins import lookup

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# 2^14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
HLL_BITS = 14

HASH_BUCKETS = 1_000_000


def estimate_sensor_quantiles(
    sensors: DataFrame, readings: DataFrame, accuracy: int = 4000
) -> DataFrame:
    """Estimate each sensor's median, quartiles and tail percentiles, with a rank error of at most n / ``accuracy``."""
    estimates = F.percentile_approx("value", list(QUANTILES.values()), accuracy)
    quantiles = (
        filter_finite(readings)
        .groupBy("sensor_id")
        .agg(F.count("*").alias("n_values"), estimates.alias("q"))
    )
    return with_sensor_metadata(quantiles, sensors).select(
        "sensor_code",
        "n_values",
        *(F.col("q")[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def estimate_lots_with_nulls(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Estimate the distinct count of lots with a null reading by step and month, by step, by month and overall.

    HyperLogLog sketches are built once, at the finest grain, and merged for the coarser grains.
    """
    null_readings = readings.filter(F.isnull("value")).select(
        "sensor_id", "lot_id", truncate_to_month().alias("month")
    )
    grains = F.lit(["step_month", "step", "month", "all"])
    return (
        lookup(null_readings, sensors.select("sensor_id", "process_step"), "sensor_id")
        .groupBy("process_step", "month")
        .agg(
            F.count("*").alias("n_nulls"),
            F.hll_sketch_agg("lot_id", HLL_BITS).alias("lots"),
        )
        .withColumn("month", format_month())
        .cube("process_step", "month")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("n_nulls").alias("n_nulls"),
            F.hll_sketch_estimate(F.hll_union_agg("lots")).alias("approx_lots"),
        )
        .fillna("All", ["process_step", "month"])
        .select("grain", "process_step", "month", "n_nulls", "approx_lots")
    )


def estimate_null_rates(
    sensors: DataFrame, readings: DataFrame, fraction: float = 0.1
) -> DataFrame:
    """Estimate each sensor's null rate from a sample of whole lots.

    Lots are sampled by a hash of their id, so the sample is deterministic and independent of partitioning.
    """
    is_sampled = F.pmod(F.xxhash64("lot_id"), F.lit(HASH_BUCKETS)) < round(
        fraction * HASH_BUCKETS
    )
    counts = readings.filter(is_sampled).groupBy("sensor_id").agg(*row_count_aggs())
    return sensors.join(counts, "sensor_id", "left").select(
        "sensor_code",
        F.coalesce("n_rows", F.lit(0)).alias("sampled_rows"),
        (100 * F.col("n_nulls") / F.col("n_rows")).alias("est_null_pct"),
    )
