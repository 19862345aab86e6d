"""Yield excursion analysis: episodes, suspect sensors and null rates by process step."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.dates import truncate_to_day
from lotwise.functions.moments import mean, spread
from lotwise.functions.rates import percent
from lotwise.functions.values import row_count_aggs
from lotwise.model import Model
from lotwise.operators import yields
from lotwise.operators.readings import (
    MIN_BASELINE_VALUES,
    filter_finite,
    with_sensor_metadata,
)
from lotwise.plans.joins import broadcast_if_small, lookup
from lotwise.plans.picking import get_top_k_per_group
from lotwise.plans.scratch import checkpoint


def find_excursion_episodes(lots: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Group excursions at most ``max_gap_days`` apart into episodes and count the lots in each.

    A day belongs to an episode when the nearest excursions on or before it and on or after it are
    within ``max_gap_days`` of each other. The unpartitioned windows process only one row per production day.
    """
    day = F.col("measure_date")
    event_date = F.when(F.col("is_excursion"), day)
    by_date = Window.orderBy(day)
    prev_event_date = F.max(event_date).over(
        by_date.rowsBetween(Window.unboundedPreceding, -1)
    )
    enclosing_gap = F.datediff(
        F.min(event_date).over(Window.orderBy(day.desc())),
        F.max(event_date).over(by_date),
    )
    continues_episode = F.coalesce(
        F.datediff(day, prev_event_date) <= max_gap_days, F.lit(False)
    )
    return (
        yields.mark_excursions(yields.compute_daily_yield(lots))
        .withColumn("opens", F.col("is_excursion") & ~continues_episode)
        .withColumn("inside", enclosing_gap <= max_gap_days)
        .filter("inside")
        .withColumn("start_date", F.max(F.when(F.col("opens"), day)).over(by_date))
        .groupBy("start_date")
        .agg(
            F.max(day).alias("end_date"),
            F.count_if("is_excursion").alias("n_events"),
            F.min_by("prev_rolling_3d", day).alias("rolling_before"),
            F.min("rolling_3d").alias("lowest_rolling"),
            F.sum("total_lots").alias("total_lots"),
            F.sum("fail_count").alias("fail_lots"),
        )
        .orderBy("start_date")
    )


def _get_excursion_dates(lots: DataFrame) -> DataFrame:
    return checkpoint(yields.detect_excursions(lots).select("event_date"))


def _get_lots_on_dates(lots: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the ids and dates of lots measured on ``dates``, broadcast if small for the join to readings."""
    (date_col,) = dates.columns
    return broadcast_if_small(
        lookup(
            lots.select("lot_id", truncate_to_day().alias(date_col)),
            dates,
            date_col,
            "left_semi",
        )
    )


def rank_suspect_sensors(
    model: Model, k: int = 3, min_baseline: int = MIN_BASELINE_VALUES
) -> DataFrame:
    """Return the ``k`` sensors per excursion whose daily mean is the most standard errors from baseline.

    The baseline covers the sensor's values on all non-excursion days. These aggregate under a null date,
    so a single scan of the readings produces both the baselines and the daily means.
    """
    sensor_stats = checkpoint(
        filter_finite(model.readings)
        .join(
            _get_lots_on_dates(model.lots, _get_excursion_dates(model.lots)),
            "lot_id",
            "left",
        )
        .groupBy("sensor_id", "event_date")
        .agg(
            F.count("*").alias("n_values"),
            mean().alias("day_mean"),
            spread().alias("spread"),
        )
    )
    baselines = sensor_stats.filter(
        F.isnull("event_date")
        & (F.col("n_values") >= min_baseline)
        & (F.col("spread") > 0)
    ).select(
        "sensor_id",
        F.col("day_mean").alias("base_mean"),
        F.col("spread").alias("base_spread"),
    )
    score = (
        F.abs(F.col("day_mean") - F.col("base_mean"))
        * F.sqrt("n_values")
        / F.col("base_spread")
    )
    scored = (
        sensor_stats.filter(F.isnotnull("event_date"))
        .join(baselines, "sensor_id")
        .withColumn("score", score)
    )
    ranked = get_top_k_per_group(
        with_sensor_metadata(scored, model.sensors),
        ["event_date"],
        [F.desc("score"), "sensor_code"],
        k,
        "suspect_rank",
    )
    return ranked.select(
        "event_date",
        "suspect_rank",
        "sensor_code",
        "n_values",
        "day_mean",
        "base_mean",
        "score",
    ).orderBy("event_date", "suspect_rank")


def compare_step_null_rates(model: Model, prior_days: int = 7) -> DataFrame:
    """Compare each step's null rate on an excursion day with its rate over the preceding ``prior_days`` days."""
    events = _get_excursion_dates(model.lots)
    window_dates = events.select(
        F.explode(F.sequence(F.date_sub("event_date", prior_days), "event_date")).alias(
            "day"
        )
    ).distinct()
    sensor_counts = (
        model.readings.join(_get_lots_on_dates(model.lots, window_dates), "lot_id")
        .groupBy("sensor_id", "day")
        .agg(*row_count_aggs())
    )
    prior_window = (
        Window.partitionBy("process_step")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-prior_days, -1)
    )
    return (
        with_sensor_metadata(sensor_counts, model.sensors)
        .groupBy("process_step", "day")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_nulls").alias("n_nulls"))
        .select(
            F.col("day").alias("event_date"),
            "process_step",
            "n_rows",
            percent("n_nulls", "n_rows").alias("null_pct"),
            F.coalesce(F.sum("n_rows").over(prior_window), F.lit(0)).alias(
                "prior_rows"
            ),
            percent(
                F.sum("n_nulls").over(prior_window), F.sum("n_rows").over(prior_window)
            ).alias("prior_null_pct"),
        )
        .join(events, "event_date", "left_semi")
        .orderBy("event_date", "process_step")
    )
