"""Per-sensor summary statistics and the rankings built on them.

Infinite readings count as non-null but are excluded from means and standard deviations to keep those finite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.dates import format_month, truncate_to_month
from lotwise.functions.moments import mean, spread
from lotwise.functions.rates import percent, percentage_point_change
from lotwise.functions.values import finite_value, row_count_aggs
from lotwise.model import Model
from lotwise.operators.health import UNRELIABLE_NULL_PCT
from lotwise.operators.readings import with_sensor_metadata, with_verdicts
from lotwise.plans.picking import get_top_k_per_group

DECIMAL_PLACES = 4

# The coefficient of variation is meaningless when the mean is closer to zero than this.
MIN_ABS_MEAN = 0.001


def _round_columns(*names: str) -> list[Column]:
    return [F.round(name, DECIMAL_PLACES).alias(name) for name in names]


def _coefficient_of_variation(min_abs_mean: float) -> Column:
    return F.when(
        F.abs("mean_val") > min_abs_mean, F.col("stddev_val") / F.abs("mean_val")
    )


def _class_mean_gap() -> Column:
    return F.round(F.abs(F.col("avg_pass") - F.col("avg_fail")), DECIMAL_PLACES)


def _profile_sensors(model: Model) -> DataFrame:
    """Compute counts, means and standard deviation for sensors with readings. Spark prunes unused aggregates."""
    value = finite_value()
    return (
        with_verdicts(model.readings, model.lots)
        .groupBy("sensor_id")
        .agg(
            *row_count_aggs(),
            F.avg(F.when(~F.col("failed"), value)).alias("avg_pass"),
            F.avg(F.when(F.col("failed"), value)).alias("avg_fail"),
            mean(value).alias("mean_val"),
            spread(value).alias("stddev_val"),
        )
    )


def sensor_stats(model: Model) -> DataFrame:
    """Return each sensor's counts, its means in passing and failing lots, and its standard deviation."""
    return (
        model.sensors.join(_profile_sensors(model), "sensor_id", "left")
        .fillna(0, ["n_rows", "n_nulls"])
        .withColumns(
            {
                "n_readings": F.col("n_rows") - F.col("n_nulls"),
                "std_all": F.col("stddev_val"),
            }
        )
        .select(
            "sensor_code",
            "process_step",
            "n_readings",
            "n_nulls",
            *_round_columns("avg_pass", "avg_fail", "std_all"),
        )
    )


def rank_by_pass_fail_gap(model: Model, n: int = 10) -> DataFrame:
    """Return the ``n`` sensors whose unrounded class means differ most, in the sensor's own unit."""
    return (
        with_sensor_metadata(_profile_sensors(model), model.sensors)
        .withColumn("abs_diff", _class_mean_gap())
        .select(
            "sensor_code",
            "process_step",
            *_round_columns("avg_pass", "avg_fail"),
            "abs_diff",
        )
        .orderBy(F.desc_nulls_last("abs_diff"), "sensor_code")
        .limit(n)
    )


def rank_by_gap_from_stats(stats: DataFrame, n: int = 10) -> DataFrame:
    """Rank sensors by the gap between the rounded class means of ``sensor_stats``, skipping any with a null mean."""
    return (
        stats.select("sensor_code", "process_step", _class_mean_gap().alias("delta"))
        .filter(F.isnotnull("delta"))
        .orderBy(F.desc("delta"), "sensor_code")
        .limit(n)
    )


def compute_sensor_cv(
    sensors: DataFrame, readings: DataFrame, min_abs_mean: float = MIN_ABS_MEAN
) -> DataFrame:
    """Compute the mean, standard deviation and coefficient of variation (``cv``) of each sensor with readings."""
    value = finite_value()
    stats = readings.groupBy("sensor_id").agg(
        mean(value).alias("mean_val"), spread(value).alias("stddev_val")
    )
    return with_sensor_metadata(stats, sensors).select(
        "sensor_code",
        "process_step",
        "mean_val",
        "stddev_val",
        _coefficient_of_variation(min_abs_mean).alias("cv"),
    )


def get_top_cv_per_step(
    sensors: DataFrame, readings: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` sensors with the highest ``cv`` in each step, ranked before rounding."""
    sensor_cv = compute_sensor_cv(sensors, readings).filter(F.isnotnull("cv"))
    return (
        get_top_k_per_group(
            sensor_cv, ["process_step"], [F.desc("cv"), "sensor_code"], k, "cv_rank"
        )
        .select(
            "process_step",
            "cv_rank",
            "sensor_code",
            *_round_columns("mean_val", "stddev_val", "cv"),
        )
        .orderBy("process_step", "cv_rank")
    )


def compute_monthly_trend(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each sensor's monthly null rate, mean and standard deviation, and compare with its previous month."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("month")
    value = finite_value()
    monthly_stats = (
        readings.groupBy("sensor_id", truncate_to_month().alias("month"))
        .agg(
            *row_count_aggs(),
            mean(value).alias("mean_val"),
            spread(value).alias("stddev_val"),
        )
        .withColumn("null_pct", percent("n_nulls", "n_rows"))
        .withColumn(
            "null_change",
            percentage_point_change("null_pct", F.lag("null_pct").over(sensor_window)),
        )
        .withColumn("prev_mean", F.lag("mean_val").over(sensor_window))
        .withColumn("month", format_month())
    )
    return with_sensor_metadata(monthly_stats, sensors).select(
        "sensor_code",
        "month",
        "n_rows",
        "null_pct",
        "null_change",
        "mean_val",
        "stddev_val",
        "prev_mean",
    )


def build_maintenance_shortlist(
    model: Model,
    min_pct: float = UNRELIABLE_NULL_PCT,
    per_step: int = 3,
    key_sensors: int = 10,
) -> DataFrame:
    """Return the sensors with a high null rate, the highest ``cv`` in their step, or the largest pass/fail gap.

    All three flags come from one scan of the readings; the ranking windows process one row per sensor.
    """

    def is_in_top_k(k: int, score: Column, *partition_cols: str) -> Column:
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            score.desc_nulls_last(), "sensor_code"
        )
        return score.isNotNull() & (F.row_number().over(rank_window) <= k)

    flagged = with_sensor_metadata(_profile_sensors(model), model.sensors).select(
        "sensor_code",
        "process_step",
        (percent("n_nulls", "n_rows") > min_pct).alias("mostly_missing"),
        is_in_top_k(
            per_step, _coefficient_of_variation(MIN_ABS_MEAN), "process_step"
        ).alias("unstable"),
        is_in_top_k(key_sensors, _class_mean_gap()).alias("key_sensor"),
    )
    return flagged.filter(
        F.col("mostly_missing") | F.col("unstable") | F.col("key_sensor")
    )
