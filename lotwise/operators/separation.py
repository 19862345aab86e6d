"""Exact rank statistics that measure how well a sensor's values separate failing lots from passing ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.rates import percent
from lotwise.model import Model
from lotwise.operators.readings import (
    compute_baselines,
    filter_finite,
    with_sensor_metadata,
    with_verdicts,
    z_score,
)
from lotwise.plans.grouping import preaggregate_hot_keys, merge_groups
from lotwise.plans.joins import lookup
from lotwise.plans.ordering import SLICE_COLUMN, with_running_totals, with_slices
from lotwise.plans.sizing import repartition_by_keys, compute_num_tasks


def compute_cumulative_class_counts(
    labeled: DataFrame, group_col: str, proxy_df: DataFrame | None = None
) -> DataFrame:
    """Return per-value, cumulative and total class counts for each ``group_col`` and distinct ``value``.

    The counts are ``passes`` and ``fails``, plus their ``_before`` (lower values) and ``_total`` variants.
    Hot keys are pre-aggregated before the shuffle and the values are split into range slices, so neither
    a stuck sensor nor a high-volume one overloads a single task.
    """
    proxy_df = labeled if proxy_df is None else proxy_df
    keys = [group_col, "value"]
    merge_funcs = {"passes": F.sum, "fails": F.sum}
    n_rows = proxy_df.count()
    classes = {"passes": ~F.col("failed"), "fails": F.col("failed")}
    indicators = labeled.select(
        *keys,
        *(F.when(cond, 1).otherwise(0).alias(name) for name, cond in classes.items()),
    )
    sliced = with_slices(
        preaggregate_hot_keys(indicators, keys, merge_funcs, n_rows, proxy_df),
        keys,
        proxy_df,
        compute_num_tasks(n_rows),
    )
    counts = merge_groups(
        repartition_by_keys(sliced, n_rows, group_col, SLICE_COLUMN),
        [*keys, SLICE_COLUMN],
        merge_funcs,
    )
    return with_running_totals(
        counts, [group_col], ["value"], {name: F.col(name) for name in merge_funcs}
    )


def auc() -> Column:
    """Return the AUC as an aggregate over the output of ``compute_cumulative_class_counts``.

    The AUC is the probability that a failing value exceeds a passing one, with ties counted as half.
    Using the Mann-Whitney U statistic avoids materializing pairs. Null if either class is empty.
    """
    passes = F.col("passes").cast("double")
    fails = F.col("fails").cast("double")
    net_concordant_pairs = F.sum(
        fails * F.col("passes_before") - passes * F.col("fails_before")
    )
    return (1 + F.try_divide(net_concordant_pairs, F.sum(fails) * F.sum(passes))) / 2


def _rank_readings(model: Model) -> DataFrame:
    return compute_cumulative_class_counts(
        with_verdicts(filter_finite(model.readings), model.lots),
        "sensor_id",
        model.readings,
    )


def compute_class_separation(model: Model) -> DataFrame:
    """Compute the effect size and AUC of each sensor with values in both classes.

    Both metrics are invariant to the sensor's scale and offset. Class means are computed on z-scores,
    because subtracting two raw means far from zero would cause catastrophic cancellation.
    """
    labeled = with_verdicts(
        filter_finite(model.readings).select("lot_id", "sensor_id", "value"), model.lots
    )
    class_counts = compute_cumulative_class_counts(labeled, "sensor_id", model.readings)
    passes = F.col("passes")
    fails = F.col("fails")
    z = F.col("z")

    def weighted_mean(value: Column, weight: Column) -> Column:
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    n_lots = passes + fails
    variance = (
        weighted_mean(z * z, n_lots) - weighted_mean(z, n_lots) ** 2
    ) * F.try_divide(F.sum(n_lots), F.sum(n_lots) - 1)
    metrics = (
        lookup(
            class_counts,
            compute_baselines(model.readings, min_values=2),
            "sensor_id",
            "left",
            like=model.readings,
        )
        .withColumn("z", z_score())
        .groupBy("sensor_id")
        .agg(
            F.sum(passes).alias("n_pass"),
            F.sum(fails).alias("n_fail"),
            F.try_divide(
                weighted_mean(z, fails) - weighted_mean(z, passes), F.sqrt(variance)
            ).alias("effect_size"),
            auc().alias("auc"),
        )
        .filter("n_pass > 0 AND n_fail > 0")
    )
    return with_sensor_metadata(metrics, model.sensors).select(
        "sensor_code", "n_pass", "n_fail", "effect_size", "auc"
    )


def compute_yield_by_decile(model: Model) -> DataFrame:
    """Compute the yield per decile of each sensor's values. Equal values share a decile."""
    n_below = F.col("passes_before") + F.col("fails_before")
    decile = 1 + F.call_function(
        "div", 10 * n_below, F.col("passes_total") + F.col("fails_total")
    )
    deciles = (
        _rank_readings(model)
        .groupBy("sensor_id", decile.alias("decile"))
        .agg(
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
            F.sum(F.col("passes") + F.col("fails")).alias("total_lots"),
            F.sum("passes").alias("pass_lots"),
        )
        .withColumn("yield_pct", percent("pass_lots", "total_lots"))
    )
    return with_sensor_metadata(deciles, model.sensors).select(
        "sensor_code",
        "decile",
        "low_value",
        "high_value",
        "total_lots",
        "pass_lots",
        "yield_pct",
    )


def find_fail_thresholds(model: Model) -> DataFrame:
    """Find the threshold per sensor where the fractions of failing and passing values above it differ most.

    This is the location of the Kolmogorov-Smirnov statistic; ties go to the lowest threshold. The fractions
    are compared by cross-multiplying in decimals, which is exact beyond the range of 64-bit integers.
    """

    def count_above(name: str) -> Column:
        return F.col(f"{name}_total") - F.col(f"{name}_before") - F.col(name)

    def multiply_exact(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")

    count_cols = ("fail_above", "n_fail", "pass_above", "n_pass")
    candidate = F.struct(
        -F.abs("lead"), F.col("value").alias("threshold"), "lead", *count_cols
    )
    thresholds = (
        _rank_readings(model)
        .withColumns(
            {"fail_above": count_above("fails"), "pass_above": count_above("passes")}
        )
        .withColumnsRenamed({"fails_total": "n_fail", "passes_total": "n_pass"})
        .filter("n_fail > 0 AND n_pass > 0 AND fail_above + pass_above > 0")
        .withColumn(
            "lead",
            multiply_exact("fail_above", "n_pass")
            - multiply_exact("pass_above", "n_fail"),
        )
        .groupBy("sensor_id")
        .agg(F.min(candidate).alias("best"))
        .select("sensor_id", "best.*")
        .withColumn("fail_side", F.when(F.col("lead") >= 0, "above").otherwise("below"))
    )
    return with_sensor_metadata(thresholds, model.sensors).select(
        "sensor_code", "threshold", "fail_side", *count_cols
    )
