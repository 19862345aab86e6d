"""Logistic regression for lot failure, with risk scores, sensor importances and per-lot explanations."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.dates import fab_time_literal
from lotwise.functions.values import passed
from lotwise.learning.features import FeatureSpace
from lotwise.model import Model
from lotwise.operators.readings import (
    filter_failed_lots,
    filter_finite,
    get_readings_for_lots,
    with_sensor_metadata,
    z_score,
)
from lotwise.plans.joins import lookup
from lotwise.plans.scratch import checkpoint
from lotwise.schema import Table
from lotwise.sources.warehouse import Snapshot, Warehouse

# L2 regularisation strength: the weight of the sum of squared coefficients relative to the mean log loss.
REG_PARAM = 0.005
# The default penalty corresponds to a normal prior with this standard deviation on each coefficient.
PRIOR_STDDEV = 0.15

RISK_WEIGHTS = Table.of(
    "risk_weights",
    sensor_id="bigint",
    base_count="bigint",
    base_mean="double",
    base_spread="double",
    weight="double",
)
INTERCEPT_PROPERTY = "risk_intercept"


@dataclass(frozen=True)
class RiskModel:
    """Models the log odds of failure as ``intercept`` plus a weighted sum of z-scores.

    The weights are a table keyed by sensor, so scoring is a join and a sum over the long-format readings.
    """

    intercept: float
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        lots: DataFrame,
        readings: DataFrame,
        before: date | str | None = None,
        penalty: float | None = None,
        min_coverage: Fraction = Fraction(0),
    ) -> RiskModel:
        """Fit on all lots, or only on those measured ``before`` a cutoff time.

        Every non-constant sensor is a feature, unless it covers less than ``min_coverage`` of the lots. With the
        default penalty, a sensor's weight does not shrink with the number of lots it did not measure.

        With only one class or no features, the model predicts the overall failure rate for every lot.
        """
        if before is not None:
            lots = lots.filter(F.col("measure_time") < fab_time_literal(before))
            readings = get_readings_for_lots(lots.select("lot_id"), readings)
        space = FeatureSpace.of(lots, readings, min_coverage)
        n_failed = filter_failed_lots(lots).count()
        n_passed = space.n_lots - n_failed
        empty_weights = RISK_WEIGHTS.empty(lots.sparkSession)
        if not n_failed or not n_passed:
            return cls(math.inf if n_failed else -math.inf, empty_weights)
        if not space.width:
            return cls(math.log(n_failed / n_passed), empty_weights)

        train_df = space.sparse_vectors(lots, readings).select(
            "features", (~passed()).cast("double").alias("label")
        )
        if penalty is None:
            penalty = 1 / (2 * PRIOR_STDDEV**2 * space.n_lots)
        # Spark's L2 penalty is regParam / 2 times the sum of squares, and the features are already standardised.
        estimator = LogisticRegression(
            regParam=2 * penalty, standardization=False, tol=1e-8, maxIter=500
        )
        lr_model = estimator.fit(checkpoint(train_df))
        weight = F.get(F.lit(lr_model.coefficients.toArray()), "place")
        return cls(
            lr_model.intercept,
            RISK_WEIGHTS.conform(space.sensors.withColumn("weight", weight)),
        )

    def save(self, warehouse: Warehouse) -> Snapshot:
        """Publish this as the warehouse's current model. Previous models remain available in earlier versions."""
        draft = warehouse.draft()
        draft.replace(RISK_WEIGHTS, self.weights)
        draft.marks[INTERCEPT_PROPERTY] = repr(self.intercept)
        return draft.publish()

    @classmethod
    def load(cls, snapshot: Snapshot) -> RiskModel:
        if INTERCEPT_PROPERTY not in snapshot.marks:
            raise LookupError(f"no risk model is saved in {snapshot.warehouse.root}")
        return cls(
            float(snapshot.marks[INTERCEPT_PROPERTY]), snapshot.read(RISK_WEIGHTS)
        )

    def _probability(self, total_contribution: Column) -> Column:
        return 1 / (1 + F.exp(-(F.zeroifnull(total_contribution) + self.intercept)))

    def contributions(self, readings: DataFrame) -> DataFrame:
        """Compute each reading's contribution to its lot's log odds.

        The model is linear and the features have mean 0, so these are the exact Shapley values.
        """
        values = filter_finite(readings).select("lot_id", "sensor_id", "value")
        contribution = F.col("weight") * z_score()
        return lookup(values, self.weights, "sensor_id").select(
            *values.columns, contribution.alias("contribution")
        )

    def score(self, lots: DataFrame, readings: DataFrame) -> DataFrame:
        """Add ``fail_probability`` to the lots, using only their readings."""
        readings = get_readings_for_lots(lots.select("lot_id"), readings)
        totals = (
            self.contributions(readings)
            .groupBy("lot_id")
            .agg(F.sum("contribution").alias("total"))
        )
        scored = lots.join(totals, "lot_id", "left")
        return scored.withColumn(
            "fail_probability", self._probability(F.col("total"))
        ).drop("total")

    def importances(self, model: Model) -> DataFrame:
        """Rank sensors by mean absolute contribution per lot, and process steps by total sensor importance."""
        n_lots = model.lots.agg(F.count("*")).scalar()
        sensor_importances = (
            self.contributions(model.readings)
            .groupBy("sensor_id")
            .agg(F.sum(F.abs("contribution")).alias("total"))
            .select("sensor_id", (F.col("total") / n_lots).alias("sensor_importance"))
        )
        sensor_window = Window.orderBy(F.desc("sensor_importance"), "sensor_code")
        step_window = Window.orderBy(F.desc("step_importance"), "process_step")
        return (
            with_sensor_metadata(sensor_importances, model.sensors)
            .withColumn(
                "sensor_rank", F.row_number().over(sensor_window).cast("bigint")
            )
            .withColumn(
                "step_importance",
                F.sum("sensor_importance").over(Window.partitionBy("process_step")),
            )
            .withColumn("step_rank", F.dense_rank().over(step_window).cast("bigint"))
        )

    def explain(self, model: Model) -> DataFrame:
        """Return one row per lot and contributing sensor, ranked within the lot and across the fab.

        ``base_log_odds`` plus a lot's contributions is the log odds of its ``fail_probability``. A
        lot with no contributing sensors has one row with null sensor columns.
        """
        lot_window = Window.partitionBy("lot_id").orderBy(
            F.abs("contribution").desc(), "sensor_id"
        )
        unbounded_window = lot_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        explanations = (
            model.lots.select("lot_id", "lot_code")
            .join(
                self.contributions(model.readings).repartition("lot_id"),
                "lot_id",
                "left",
            )
            .withColumn(
                "fail_probability",
                self._probability(F.sum("contribution").over(unbounded_window)),
            )
            .withColumn("rank_in_lot", F.row_number().over(lot_window).cast("bigint"))
        )
        return lookup(
            explanations, checkpoint(self.importances(model)), "sensor_id", "left"
        ).select(
            "lot_code",
            "fail_probability",
            F.lit(self.intercept).alias("base_log_odds"),
            "rank_in_lot",
            "sensor_code",
            "process_step",
            "value",
            F.zeroifnull("contribution").alias("contribution"),
            "sensor_importance",
            "sensor_rank",
            "step_importance",
            "step_rank",
        )
