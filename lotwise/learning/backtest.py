"""Walk-forward backtest of lot failure prediction: each month is scored by a model fitted on earlier months.

The model is a linear discriminant that treats sensors as independent. It needs only counts, means
and variances, which can be accumulated across months, so one pass over the readings fits all the
monthly models and a second pass computes all the scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.dates import format_month, truncate_to_month
from lotwise.functions.moments import Moments
from lotwise.functions.values import passed
from lotwise.operators.readings import MIN_BASELINE_VALUES, filter_finite
from lotwise.operators.separation import auc, compute_cumulative_class_counts
from lotwise.plans.joins import broadcast_if_small, lookup
from lotwise.plans.scratch import checkpoint

# Contributions are rounded to integer multiples of 1 / SCORE_GRID. This makes their sums order-independent,
# so lots with equal readings tie exactly.
SCORE_GRID = 2.0**40


def _fit_monthly_models(
    readings: DataFrame, months: DataFrame, min_values: int
) -> DataFrame:
    """Fit a ``slope`` and ``midpoint`` for each ``month`` and usable sensor, training on all earlier months."""
    failed, value = F.col("failed"), F.col("value")
    monthly_moments = readings.groupBy("sensor_id", "month").agg(
        *Moments.aggregate(F.when(~failed, value)).named("pass"),
        *Moments.aggregate(F.when(failed, value)).named("fail"),
    )
    pass_moments = Moments.read("pass")
    fail_moments = Moments.read("fail")
    window = Window.partitionBy("sensor_id").orderBy("month")

    # Centre the running sums on the sensor's first mean to keep them small and numerically stable.
    def centred_mean(moments: Moments) -> Column:
        return moments.mean - F.col("origin")

    sum_squares = sum(
        moments.m2 + moments.n * centred_mean(moments) ** 2
        for moments in (pass_moments, fail_moments)
    )
    stats = monthly_moments.withColumn(
        "origin",
        F.first(F.coalesce(pass_moments.average(), fail_moments.average())).over(
            window
        ),
    )
    stats = stats.select(
        "sensor_id",
        "origin",
        F.col("month").alias("learned_in"),
        F.lead("month").over(window).alias("valid_to"),
        F.sum(pass_moments.n).over(window).alias("n_pass"),
        F.sum(fail_moments.n).over(window).alias("n_fail"),
        F.sum(pass_moments.n * centred_mean(pass_moments))
        .over(window)
        .alias("sum_pass"),
        F.sum(fail_moments.n * centred_mean(fail_moments))
        .over(window)
        .alias("sum_fail"),
        F.sum(sum_squares).over(window).alias("squares"),
    ).filter((F.least("n_pass", "n_fail") >= min_values) & (F.col("squares") > 0))

    n = F.col("n_pass") + F.col("n_fail")
    total = F.col("sum_pass") + F.col("sum_fail")
    variance = (F.col("squares") - total * total / n) / (n - 1)
    pass_mean = F.col("sum_pass") / F.col("n_pass")
    fail_mean = F.col("sum_fail") / F.col("n_fail")
    test_months = F.filter(
        "calendar",
        lambda month: (month > F.col("learned_in"))
        & (month <= F.coalesce("valid_to", month)),
    )
    return stats.withColumn(
        "calendar", months.agg(F.collect_list("month")).scalar()
    ).select(
        "sensor_id",
        F.explode(test_months).alias("month"),
        F.try_divide(fail_mean - pass_mean, variance).alias("slope"),
        (F.col("origin") + (fail_mean + pass_mean) / 2).alias("midpoint"),
    )


def fail_score_backtest(
    lots: DataFrame, readings: DataFrame, min_values: int = MIN_BASELINE_VALUES
) -> DataFrame:
    """Return, per month, the number of sensors its model used and the AUC on that month's lots."""
    lots = lots.select(
        "lot_id", truncate_to_month().alias("month"), (~passed()).alias("failed")
    )
    months = lots.groupBy("month").agg(
        F.count("*").alias("total_lots"), F.count_if("failed").alias("fail_lots")
    )
    labelled = (
        filter_finite(readings)
        .select("lot_id", "sensor_id", "value")
        .join(broadcast_if_small(lots), "lot_id")
    )
    models = checkpoint(_fit_monthly_models(labelled, months, min_values))

    contribution = F.rint(
        F.col("slope") * (F.col("value") - F.col("midpoint")) * SCORE_GRID
    )
    totals = (
        lookup(labelled, models, ["sensor_id", "month"])
        .groupBy("lot_id")
        .agg(F.sum(contribution).alias("sum"))
    )
    scores = lots.join(totals, "lot_id", "left").select(
        "month", "failed", F.zeroifnull("sum").alias("value")
    )
    monthly_auc = (
        compute_cumulative_class_counts(checkpoint(scores), "month")
        .groupBy("month")
        .agg(auc().alias("auc"))
    )
    return (
        months.join(monthly_auc, "month")
        .join(
            models.groupBy("month").agg(F.count("*").alias("n_sensors")),
            "month",
            "left",
        )
        .select(
            format_month().alias("month"),
            "total_lots",
            "fail_lots",
            F.zeroifnull("n_sensors").alias("n_sensors"),
            F.when(F.col("n_sensors") > 0, F.col("auc")).alias("auc"),
        )
        .orderBy("month")
    )
