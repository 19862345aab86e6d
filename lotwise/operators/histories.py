"""Anomaly detection on sensor time series: outages, stuck values, jumps and drift.

Each series is ordered by time, then lot, and sliced to avoid a single-task sort; see ``plans.ordering``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotwise.operators.readings import (
    MIN_BASELINE_VALUES,
    compute_baselines,
    filter_finite,
    with_sensor_metadata,
    z_score,
)
from lotwise.plans.joins import lookup
from lotwise.plans.ordering import SLICE_COLUMN, with_slices
from lotwise.plans.scratch import checkpoint
from lotwise.plans.series import (
    smooth_slices,
    compute_starting_levels,
    find_rolling_outliers,
)

TIME_ORDER = ("measure_time", "lot_id")


def _slice_histories(readings: DataFrame) -> DataFrame:
    return with_slices(
        readings.select("sensor_id", *TIME_ORDER, "value"), ["sensor_id", *TIME_ORDER]
    )


def _with_sensor_codes(df: DataFrame, sensors: DataFrame) -> DataFrame:
    return lookup(df, sensors.select("sensor_id", "sensor_code"), "sensor_id")


def _merge_outage_segments(segments: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Merge consecutive segments into runs, closing each run at a non-null reading (``has_ended``).

    All segments in a run are preceded by the same number of ended segments, so that count serves as ``run_no``.
    """
    window = Window.partitionBy(*partition_cols).orderBy(*TIME_ORDER)
    run_columns = {
        "run_no": F.count_if("has_ended").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "follows_value": F.lag("has_ended", default=False).over(window),
    }
    return (
        segments.withColumns(run_columns)
        .filter("n_missing > 0 OR NOT follows_value")
        .groupBy(*partition_cols, "run_no")
        .agg(
            *(F.min(F.struct(*TIME_ORDER))[name].alias(name) for name in TIME_ORDER),
            F.max("end_time").alias("end_time"),
            F.sum("n_missing").alias("n_missing"),
            F.max("recovered_time").alias("recovered_time"),
            F.bool_or("has_ended").alias("has_ended"),
        )
    )


def find_outages(
    sensors: DataFrame, readings: DataFrame, min_missing: int = 3
) -> DataFrame:
    """Find runs of at least ``min_missing`` consecutive null readings, with their recovery times.

    Runs are detected within each slice. Only each slice's first and last runs are then merged per sensor.
    """
    is_missing = F.isnull("value")
    measure_time = F.col("measure_time")
    segments = _slice_histories(readings).withColumns(
        {
            "end_time": F.when(is_missing, measure_time),
            "n_missing": is_missing.cast("int"),
            "recovered_time": F.when(~is_missing, measure_time),
            "has_ended": ~is_missing,
        }
    )
    is_long = F.col("n_missing") >= min_missing
    at_boundary = (F.col("run_no") == 0) | ~F.col("has_ended")
    runs = checkpoint(
        _merge_outage_segments(segments, ["sensor_id", SLICE_COLUMN])
        .filter(is_long | at_boundary)
        .drop(SLICE_COLUMN)
    )
    merged = _merge_outage_segments(
        runs.filter(at_boundary), ["sensor_id"]
    ).unionByName(runs.filter(~at_boundary))
    return _with_sensor_codes(merged.filter(is_long), sensors).select(
        "sensor_code",
        F.col("lot_id").alias("first_lot_id"),
        measure_time.alias("start_time"),
        "end_time",
        "n_missing",
        "recovered_time",
    )


def _merge_run_segments(
    segments: DataFrame,
    partition_cols: list[str],
    window: WindowSpec,
    continues_run: Column,
) -> DataFrame:
    """Merge consecutive segments into runs, starting a new run wherever ``continues_run`` is false or null."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        segments.withColumns(
            {
                "opens": ~continues_run.eqNullSafe(True),
                "is_first": F.row_number().over(window) == 1,
            }
        )
        .withColumn(
            "recovered_time",
            F.coalesce("recovered_time", F.lead("measure_time").over(window)),
        )
        .withColumn("run_no", F.count_if("opens").over(cumulative_window))
        .groupBy(*partition_cols, "run_no")
        .agg(
            F.min("measure_time").alias("measure_time"),
            F.min(F.when(F.col("opens"), F.col("lot_id"))).alias("lot_id"),
            F.min("value").alias("value"),
            F.sum("n_values").alias("n_values"),
            F.max("end_time").alias("end_time"),
            F.when(
                F.count("recovered_time") == F.count("*"), F.max("recovered_time")
            ).alias("recovered_time"),
            F.bool_or("is_first").alias("is_first"),
        )
    )


def find_stuck_runs(
    sensors: DataFrame, readings: DataFrame, min_values: int = 3
) -> DataFrame:
    """Find runs of at least ``min_values`` consecutive equal values, ignoring nulls, with their recovery times.

    Runs are detected within each slice. Only a slice's first and last runs can cross a slice boundary, so only
    those are then merged per sensor.
    """
    values = _slice_histories(readings).filter(F.isnotnull("value"))
    segments = values.selectExpr(
        "*",
        "1L AS n_values",
        "measure_time AS end_time",
        "CAST(NULL AS timestamp_ntz) AS recovered_time",
    )
    slice_window, sensor_window = (
        Window.partitionBy("sensor_id", *cols).orderBy(*TIME_ORDER)
        for cols in ([SLICE_COLUMN], [])
    )
    is_long = F.col("n_values") >= min_values
    at_boundary = F.col("is_first") | F.isnull("recovered_time")

    same_value = F.col("value") == F.lag("value").over(slice_window)
    runs = checkpoint(
        _merge_run_segments(
            segments, ["sensor_id", SLICE_COLUMN], slice_window, same_value
        ).filter(is_long | at_boundary)
    )
    crosses_boundary = F.col("is_first") & (
        F.col("value") == F.lag("value").over(sensor_window)
    )
    merged = _merge_run_segments(
        runs.filter(at_boundary), ["sensor_id"], sensor_window, crosses_boundary
    )
    return _with_sensor_codes(
        merged.unionByName(runs.filter(~at_boundary).drop(SLICE_COLUMN)).filter(
            is_long
        ),
        sensors,
    ).select(
        "sensor_code",
        F.col("lot_id").alias("first_lot_id"),
        F.col("value").alias("stuck_value"),
        "n_values",
        F.col("measure_time").alias("start_time"),
        "end_time",
        "recovered_time",
        (F.col("is_first") & F.isnull("recovered_time")).alias("is_constant"),
    )


def detect_jumps(
    sensors: DataFrame, readings: DataFrame, window_size: int = 30, sigmas: float = 4.0
) -> DataFrame:
    """Find values more than ``sigmas`` standard deviations from the mean of the previous ``window_size`` values."""
    outliers = find_rolling_outliers(
        filter_finite(_slice_histories(readings)),
        "sensor_id",
        TIME_ORDER,
        window_size,
        sigmas,
    )
    return _with_sensor_codes(outliers, sensors).select(
        "sensor_code", "lot_id", "measure_time", "value", "recent_mean", "recent_stddev"
    )


def compute_ewma_drift(
    sensors: DataFrame,
    readings: DataFrame,
    alpha: float = 0.2,
    sigmas: float = 1.0,
    min_values: int = MIN_BASELINE_VALUES,
) -> DataFrame:
    """Compute an EWMA control chart over each sensor's full history and return one summary row per sensor.

    The EWMA is initialised to the sensor's mean and uses smoothing factor ``alpha``. A reading raises
    an alarm when the updated EWMA is more than ``sigmas`` standard deviations from the mean.
    """
    baselines = compute_baselines(readings, min_values)
    # The z-scores of n values are bounded by sqrt(n), and so is each slice's starting level. This lets
    # us filter out most rows as unable to raise an alarm before the starting levels are known.
    scores = lookup(
        filter_finite(_slice_histories(readings)), baselines, "sensor_id"
    ).select(
        "sensor_id",
        SLICE_COLUMN,
        *TIME_ORDER,
        z_score().alias("z"),
        F.sqrt("base_count").alias("max_start"),
    )
    may_alarm = F.abs("level") + F.col("weight") * F.col("max_start") > sigmas
    smoothed = checkpoint(
        smooth_slices(scores, "sensor_id", TIME_ORDER, "z", alpha).filter(
            may_alarm | F.col("is_edge")
        )
    )

    alarm_time = F.when(F.abs("level") > sigmas, F.col("measure_time"))
    drift_summary = (
        smoothed.join(
            compute_starting_levels(smoothed, "sensor_id", TIME_ORDER),
            ["sensor_id", SLICE_COLUMN],
        )
        .withColumn("level", F.col("level") + F.col("weight") * F.col("start"))
        .groupBy("sensor_id")
        .agg(
            F.count(alarm_time).alias("n_alarms"),
            F.min(alarm_time).alias("first_alarm_time"),
            F.max(alarm_time).alias("last_alarm_time"),
            F.max_by("level", F.struct(*TIME_ORDER)).alias("last_z"),
        )
        .join(baselines, "sensor_id")
        .withColumnRenamed("base_count", "n_values")
        .withColumn(
            "last_level", F.col("base_mean") + F.col("last_z") * F.col("base_spread")
        )
    )
    return with_sensor_metadata(drift_summary, sensors).select(
        "sensor_code",
        "n_values",
        "n_alarms",
        "first_alarm_time",
        "last_alarm_time",
        "last_level",
    )
