"""Sensor correlation analysis: correlated pairs, redundant sensor groups and missing value imputation.

Pearson correlations use pairwise deletion: only lots in which both sensors have a finite value are
included, so each pair has its own means and standard deviations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.moments import mean, spread
from lotwise.functions.values import is_finite
from lotwise.operators.pair_sums import compute_pair_sums
from lotwise.operators.readings import (
    MIN_BASELINE_VALUES,
    compute_baselines,
    filter_finite,
)
from lotwise.plans.components import connected_components
from lotwise.plans.joins import broadcast_if_small, lookup
from lotwise.plans.scratch import checkpoint

# A centred sum of squares below this fraction of the raw sum is unreliable due to catastrophic cancellation.
MIN_REMAINING_FRACTION = 1e-5

PAIR_COLUMNS = (
    "id_a",
    "id_b",
    "n_lots",
    "correlation",
    "mean_a",
    "mean_b",
    "spread_a",
    "spread_b",
)


def _correlate_from_sums(sums: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute ``PAIR_COLUMNS`` from sums of z-scores and flag numerically unstable pairs as ``doubtful``."""
    n = F.col("n_lots")
    m2, columns = {}, {}
    for side in "ab":
        scale = baselines.select("sensor_id", "base_mean", "base_spread")
        sums = sums.join(
            scale.toDF(f"id_{side}", f"origin_{side}", f"unit_{side}"), f"id_{side}"
        )
        total = F.col(f"sum_{side}")
        base_stddev = F.col(f"unit_{side}")
        m2[side] = F.col(f"squares_{side}") - total * total / n
        columns[f"mean_{side}"] = F.col(f"origin_{side}") + base_stddev * total / n
        columns[f"spread_{side}"] = base_stddev * F.sqrt(m2[side] / (n - 1))

    comoment = F.col("products") - F.col("sum_a") * F.col("sum_b") / n
    unstable_a, unstable_b = (
        m2[side] <= MIN_REMAINING_FRACTION * F.col(f"squares_{side}") for side in "ab"
    )
    columns["correlation"] = F.try_divide(comoment, F.sqrt(m2["a"] * m2["b"]))
    columns["doubtful"] = unstable_a | unstable_b
    return sums.withColumns(columns | {"n_lots": n.cast("bigint")}).select(
        *PAIR_COLUMNS, "doubtful"
    )


def _correlate_from_readings(pairs: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute ``PAIR_COLUMNS`` for the given pairs from raw readings, dropping pairs with a constant sensor.

    The join starts from ``id_b``, the sensor with fewer readings, to avoid fanning out a high-volume sensor's rows.
    """
    values = filter_finite(readings).select("lot_id", "sensor_id", "value")
    return (
        values.toDF("lot_id", "id_b", "b")
        .join(broadcast_if_small(pairs.select("id_a", "id_b")), "id_b")
        .join(values.toDF("lot_id", "id_a", "a"), ["lot_id", "id_a"])
        .groupBy("id_a", "id_b")
        .agg(
            F.count("*").alias("n_lots"),
            F.try_divide(F.covar_samp("a", "b"), spread("a") * spread("b")).alias(
                "correlation"
            ),
            *(mean(side).alias(f"mean_{side}") for side in "ab"),
            *(spread(side).alias(f"spread_{side}") for side in "ab"),
        )
        .filter(F.isnotnull("correlation"))
    )


def find_correlated_pairs(
    readings: DataFrame, min_abs_corr: float, min_lots: int = MIN_BASELINE_VALUES
) -> DataFrame:
    """Return ``PAIR_COLUMNS`` for sensor pairs with an absolute correlation of at least ``min_abs_corr``.

    Nearly all pairs are computed from matrix sums. If a sensor has zero or near-zero variance over the
    shared lots, the sums suffer catastrophic cancellation and the pair is recomputed from raw readings.
    """
    baselines = compute_baselines(readings, min_lots)
    is_strong = F.abs("correlation") >= min_abs_corr
    sums = compute_pair_sums(readings, baselines).filter(
        F.col("n_lots") >= max(min_lots, 2)
    )
    candidates = checkpoint(
        _correlate_from_sums(sums, baselines).filter(F.col("doubtful") | is_strong)
    )

    pairs = candidates.filter(~F.col("doubtful")).drop("doubtful")
    unstable_pairs = candidates.filter("doubtful")
    if not unstable_pairs.isEmpty():
        pairs = checkpoint(
            pairs.unionByName(
                _correlate_from_readings(unstable_pairs, readings).filter(is_strong)
            )
        )
    return pairs.withColumn(
        "correlation", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "correlation"))
    )


def sensor_correlations(
    sensors: DataFrame, readings: DataFrame, min_abs_corr: float = 0.7
) -> DataFrame:
    """Return strongly correlated pairs by sensor code, with the lower code in ``sensor_a``."""
    codes = sensors.select("sensor_id", "sensor_code")
    return (
        find_correlated_pairs(readings, min_abs_corr)
        .join(codes.toDF("id_a", "code_a"), "id_a")
        .join(codes.toDF("id_b", "code_b"), "id_b")
        .withColumns(
            {
                "sensor_a": F.least("code_a", "code_b"),
                "sensor_b": F.greatest("code_a", "code_b"),
            }
        )
        .select("sensor_a", "sensor_b", "n_lots", "correlation")
    )


def group_redundant_sensors(
    sensors: DataFrame, readings: DataFrame, min_abs_corr: float = 0.9
) -> DataFrame:
    """Group redundant sensors by connected component of the correlation graph.

    Each group is identified by its lowest sensor code. The member with the most values is flagged ``is_kept``.
    """
    labels = connected_components(
        find_correlated_pairs(readings, min_abs_corr).select("id_a", "id_b")
    )
    members = (
        sensors.join(labels.toDF("sensor_id", "label"), "sensor_id", "left")
        .join(
            filter_finite(readings)
            .groupBy("sensor_id")
            .agg(F.count("*").alias("n_values")),
            "sensor_id",
            "left",
        )
        .fillna(0, ["n_values"])
        .select(
            "sensor_code", "n_values", F.coalesce("label", "sensor_id").alias("group")
        )
    )
    groups = members.groupBy("group").agg(
        F.min("sensor_code").alias("group_code"),
        F.count("*").alias("group_size"),
        F.min_by("sensor_code", F.struct(-F.col("n_values"), "sensor_code")).alias(
            "kept"
        ),
    )
    return members.join(groups, "group").select(
        "sensor_code",
        "group_code",
        "group_size",
        (F.col("sensor_code") == F.col("kept")).alias("is_kept"),
    )


def _regression_lines(pairs: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return both least-squares fits for each pair, each regressing ``sensor_id`` on ``source_id``."""

    def fit_line(target: str, source: str) -> Column:
        return F.struct(
            F.col(f"id_{target}").alias("sensor_id"),
            F.col(f"id_{source}").alias("source_id"),
            F.col(f"mean_{target}").alias("target_mean"),
            F.col(f"mean_{source}").alias("source_mean"),
            (
                F.col("correlation")
                * F.col(f"spread_{target}")
                / F.col(f"spread_{source}")
            ).alias("slope"),
        )

    sort_key = -F.round(F.abs("correlation"), 6)
    lines = pairs.select(
        sort_key.alias("weakness"),
        F.inline(F.array(fit_line("a", "b"), fit_line("b", "a"))),
    )
    return lines.join(
        sensors.select("sensor_id", "sensor_code").toDF("source_id", "source_code"),
        "source_id",
    )


def impute_missing_readings(
    sensors: DataFrame, readings: DataFrame, min_abs_corr: float = 0.7
) -> DataFrame:
    """Impute each missing reading by regression on the most correlated sensor with a value for that lot.

    Falls back to the sensor's mean if there is none. Each missing reading checks its sensor's sources,
    strongest first, against a map of the lot's values, which avoids exploding to one row per source.
    The source array and the map each hold at most one entry per sensor.
    """
    lines = _regression_lines(find_correlated_pairs(readings, min_abs_corr), sensors)
    source = F.struct(
        "weakness", "source_code", "source_id", "target_mean", "source_mean", "slope"
    )
    sources = lines.groupBy("sensor_id").agg(
        F.sort_array(F.collect_list(source)).alias("sources")
    )
    means = filter_finite(readings).groupBy("sensor_id").agg(mean().alias("fallback"))
    imputation_params = checkpoint(
        sensors.select("sensor_id", "sensor_code")
        .join(sources, "sensor_id", "left")
        .join(means, "sensor_id", "left")
    )

    # Correlation is symmetric, so only sensors that have sources can be sources. Group only their readings by lot.
    values = readings.select("lot_id", "sensor_id", "value")
    correlated = imputation_params.dropna(subset=["sources"])
    unpaired_nulls = lookup(
        values.filter(F.isnull("value")),
        correlated.select("sensor_id"),
        "sensor_id",
        "left_anti",
    )
    paired_nulls = (
        lookup(values, correlated.select("sensor_id"), "sensor_id", "left_semi")
        .groupBy("lot_id")
        .agg(
            F.collect_list(F.when(F.isnull("value"), F.col("sensor_id"))).alias(
                "missed"
            ),
            F.collect_list(F.when(is_finite(), F.struct("sensor_id", "value"))).alias(
                "known"
            ),
        )
        .select("lot_id", F.explode("missed").alias("sensor_id"), "known")
    )
    missing_readings = paired_nulls.unionByName(
        unpaired_nulls.drop("value"), allowMissingColumns=True
    )

    available_sources = F.filter(
        "sources", lambda line: F.try_element_at("known", line["source_id"]).isNotNull()
    )
    offset = F.try_element_at("known", F.col("best.source_id")) - F.col(
        "best.source_mean"
    )
    estimate = F.coalesce(
        F.col("best.target_mean") + F.col("best.slope") * offset, "fallback"
    )
    return (
        lookup(missing_readings, imputation_params, "sensor_id", like=readings)
        .withColumn("known", F.map_from_entries("known"))
        .withColumn("best", F.get(available_sources, 0))
        .select("lot_id", "sensor_code", "best.source_code", estimate.alias("estimate"))
    )
