"""Sensor control limits and analysis of the lots that violate them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.model import Model
from lotwise.operators.readings import (
    filter_failed_lots,
    filter_finite,
    compute_passing_baselines,
    with_sensor_metadata,
    with_verdicts,
    z_score,
)
from lotwise.plans.joins import lookup, prune_scan
from lotwise.plans.picking import get_top_k_per_group
from lotwise.plans.scratch import checkpoint

SIGMAS = 3.0

# Fraction of a sensor's values in each tail, and the approximate quantile accuracy. Both affect only performance.
TAIL_SHARE = 0.04
QUANTILE_ACCURACY = 200


def _aggregate_value_buckets(values: DataFrame, core_bounds: DataFrame) -> DataFrame:
    """Aggregate each sensor's values into a core bucket (``core_from`` to ``core_to``) and one per distinct tail value.

    Each bucket holds a count, min and max, plus the sum and sum of squares of offsets from the sensor's ``centre``.
    """
    in_tail = ~F.col("value").between(F.col("core_from"), F.col("core_to"))
    offset = F.col("value") - F.col("centre")
    return checkpoint(
        lookup(values, core_bounds, "sensor_id")
        .groupBy(
            "sensor_id", "centre", F.when(in_tail, F.col("value")).alias("tail_value")
        )
        .agg(
            F.count("*").alias("n"),
            F.sum(offset).alias("total"),
            F.sum(offset * offset).alias("squares"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )


def _build_summary_aggs() -> list[Column]:
    """Build summary aggregates over buckets. ``core_low`` and ``core_high`` bound the unsplittable core bucket."""
    n = F.sum("n")
    total = F.sum("total")
    is_constant = F.min("low") == F.max("high")
    variance = F.greatest(
        F.sum("squares") - total * total / n, F.lit(0.0)
    ) / F.greatest(n - 1, F.lit(1))
    return [
        n.alias("n_kept"),
        F.when(is_constant, F.min("low"))
        .otherwise(F.min("centre") + total / n)
        .alias("mean_val"),
        F.when(is_constant, 0.0).otherwise(F.sqrt(variance)).alias("stddev_val"),
        F.min("low").alias("lowest"),
        F.max("high").alias("highest"),
        F.min(F.when(F.isnull("tail_value"), F.col("low"))).alias("core_low"),
        F.max(F.when(F.isnull("tail_value"), F.col("high"))).alias("core_high"),
    ]


def compute_robust_limits(
    sensors: DataFrame,
    readings: DataFrame,
    sigmas: float = SIGMAS,
    max_iterations: int = 10,
) -> DataFrame:
    """Compute control limits by sigma clipping until no outliers remain or ``max_iterations`` is reached.

    The retained values always form an interval, and clipping rarely reaches the core of the distribution. One scan
    finds each sensor's core bounds, a second buckets the core and tails, and clipping iterates on those buckets.
    Sensors whose limits would split the core share a third scan that keeps all their values, so the result is exact.
    """
    if sigmas < 1:
        raise ValueError(
            "limits of less than one deviation could trim away every value"
        )
    values = filter_finite(readings).select("sensor_id", "value")
    lower = F.col("mean_val") - sigmas * F.col("stddev_val")
    upper = F.col("mean_val") + sigmas * F.col("stddev_val")
    needs_clipping = ((F.col("lowest") < lower) | (F.col("highest") > upper)) & (
        F.col("n_rounds") < max_iterations
    )
    splits_core = F.coalesce(
        (F.col("core_low") < lower) | (F.col("core_high") > upper), F.lit(False)
    )
    clip_bounds = [
        F.greatest("lowest", lower).alias("keep_from"),
        F.least("highest", upper).alias("keep_to"),
    ]

    def clip_outliers(state: DataFrame, buckets: DataFrame) -> DataFrame:
        while not (pending := state.filter(needs_clipping & ~splits_core)).isEmpty():
            clipped = (
                lookup(
                    buckets,
                    pending.select("sensor_id", "n_values", "n_rounds", *clip_bounds),
                    "sensor_id",
                )
                .filter(
                    (F.col("low") >= F.col("keep_from"))
                    & (F.col("high") <= F.col("keep_to"))
                )
                .groupBy(
                    "sensor_id", "n_values", (F.col("n_rounds") + 1).alias("n_rounds")
                )
                .agg(*_build_summary_aggs())
            )
            state = checkpoint(
                state.filter(~needs_clipping | splits_core).unionByName(clipped)
            )
        return state

    quantiles = F.percentile_approx(
        "value", [TAIL_SHARE, 0.5, 1 - TAIL_SHARE], QUANTILE_ACCURACY
    )
    quantile_aggs = (
        quantiles[i].alias(name)
        for i, name in enumerate(("core_from", "centre", "core_to"))
    )
    core_bounds = checkpoint(values.groupBy("sensor_id").agg(*quantile_aggs))
    buckets = _aggregate_value_buckets(values, core_bounds)
    initial_stats = (
        buckets.groupBy("sensor_id")
        .agg(*_build_summary_aggs())
        .filter(F.col("n_kept") >= 2)
    )
    state = clip_outliers(
        checkpoint(
            initial_stats.selectExpr("*", "n_kept AS n_values", "0L AS n_rounds")
        ),
        buckets,
    )
    if not (rescan_ids := state.filter(needs_clipping).select("sensor_id")).isEmpty():
        empty_core = {"core_from": F.lit(math.inf), "core_to": F.lit(-math.inf)}
        rescanned = prune_scan(values, rescan_ids, "sensor_id")
        buckets = _aggregate_value_buckets(
            rescanned, core_bounds.join(rescan_ids, "sensor_id").withColumns(empty_core)
        )
        state = clip_outliers(
            state.withColumns(
                dict.fromkeys(("core_low", "core_high"), F.lit(None).cast("double"))
            ),
            buckets,
        )

    limits = state.withColumns({"lower_limit": lower, "upper_limit": upper})
    return with_sensor_metadata(limits, sensors).select(
        "sensor_code",
        "n_values",
        "n_kept",
        "n_rounds",
        "mean_val",
        "stddev_val",
        "lower_limit",
        "upper_limit",
    )


def _score_readings(model: Model) -> DataFrame:
    """Return finite readings with ``failed``, sensor metadata and a ``z_score`` against the passing-lot baseline."""
    labelled = with_verdicts(
        filter_finite(model.readings).select("lot_id", "sensor_id", "value"), model.lots
    )
    baselines = with_sensor_metadata(compute_passing_baselines(labelled), model.sensors)
    return lookup(labelled, baselines, "sensor_id").withColumn("z_score", z_score())


def diagnose_failed_lots(model: Model, k: int = 3) -> DataFrame:
    """Return the top ``k`` readings of each failed lot by absolute z-score against the passing-lot baseline."""
    sort_order = [F.abs("z_score").desc(), "sensor_code"]
    return (
        get_top_k_per_group(
            _score_readings(model).filter("failed"),
            ["lot_id"],
            sort_order,
            k,
            "reading_rank",
        )
        .join(filter_failed_lots(model.lots).select("lot_id", "lot_code"), "lot_id")
        .select(
            "lot_code",
            "reading_rank",
            "sensor_code",
            "process_step",
            "value",
            "z_score",
        )
    )


def _greedy_set_cover(patterns: DataFrame, max_sensors: int) -> list[str]:
    """Repeatedly select the sensor that flags the most failed lots not yet covered, up to ``max_sensors``."""
    selected: list[str] = []
    uncovered = patterns.filter(F.col("fails") > 0)
    while len(selected) < max_sensors:
        by_sensor = uncovered.select(
            F.explode("flags").alias("sensor_code"), "fails"
        ).groupBy("sensor_code")
        best = (
            by_sensor.agg(F.sum("fails").alias("gain"))
            .orderBy(F.desc("gain"), "sensor_code")
            .first()
        )
        if best is None:
            break
        selected.append(best.sensor_code)
        uncovered = uncovered.filter(~F.array_contains("flags", best.sensor_code))
    return selected


def select_screening_sensors(
    model: Model, max_sensors: int = 10, sigmas: float = SIGMAS
) -> DataFrame:
    """Greedily select sensors whose limits together flag the most failed lots, and report their false positives.

    Lots are first aggregated by the set of sensors that flag them, so the greedy search runs on
    these patterns without rescanning the readings.
    """
    patterns = checkpoint(
        _score_readings(model)
        .filter(F.abs("z_score") > sigmas)
        .groupBy("lot_id", "failed")
        .agg(F.sort_array(F.collect_list("sensor_code")).alias("flags"))
        .groupBy("flags")
        .agg(
            F.count_if("failed").alias("fails"),
            F.count_if(~F.col("failed")).alias("passes"),
        )
    )
    selected = F.lit(_greedy_set_cover(patterns, max_sensors)).cast("array<string>")
    first_match_pos = F.array_position(
        F.transform(selected, lambda code: F.array_contains("flags", code)), True
    )
    cumulative_window = Window.orderBy("pick_no")
    return (
        patterns.withColumn("pick_no", first_match_pos)
        .filter(F.col("pick_no") > 0)
        .groupBy("pick_no")
        .agg(
            F.sum("fails").alias("new_fail_lots"),
            F.sum("passes").alias("new_pass_lots"),
        )
        .select(
            "pick_no",
            F.element_at(selected, F.col("pick_no").cast("int")).alias("sensor_code"),
            "new_fail_lots",
            F.sum("new_fail_lots").over(cumulative_window).alias("caught_fail_lots"),
            F.sum("new_pass_lots").over(cumulative_window).alias("flagged_pass_lots"),
        )
        .orderBy("pick_no")
    )
