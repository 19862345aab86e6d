"""Queries for failure prediction, lot clustering and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.dates import fab_time_literal
from lotwise.learning import backtest, patterns
from lotwise.learning.features import MIN_COVERAGE
from lotwise.learning.risk import REG_PARAM, RiskModel
from lotwise.operators.readings import with_sensor_metadata
from lotwise.queries.shared import VALUES_CTE, create_empty_warehouse
from lotwise.schema import LOTS, READINGS
from lotwise.sources.tables import read_model, read_tables

TRAINING_CUTOFF = "2009-05-01"


def fail_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on lots before May 2009, save and reload the model, and score the remaining lots."""
    lots, readings = read_tables(spark, data_dir, LOTS, READINGS)
    saved = RiskModel.fit(lots, readings, before=TRAINING_CUTOFF).save(
        create_empty_warehouse(spark)
    )
    predictions = RiskModel.load(saved).score(
        lots.filter(F.col("measure_time") >= fab_time_literal(TRAINING_CUTOFF)),
        readings,
    )
    return predictions.select("lot_code", "pass_fail", "fail_probability")


def sensor_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's coefficient in the multivariate failure risk model."""
    sensors, lots, readings = read_model(spark, data_dir)
    weights = with_sensor_metadata(
        RiskModel.fit(
            lots, readings, penalty=REG_PARAM, min_coverage=MIN_COVERAGE
        ).weights,
        sensors,
    )
    return weights.select(
        "sensor_code", F.col("base_count").alias("n_values"), "weight"
    )


def fail_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each lot's failure risk to its sensors, and rank sensors and process steps by contribution."""
    model = read_model(spark, data_dir)
    return RiskModel.fit(model.lots, model.readings).explain(model)


def fail_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the failure score month by month, using class means fitted on earlier months."""
    return backtest.fail_score_backtest(*read_tables(spark, data_dir, LOTS, READINGS))


FAIL_SCORE_BACKTEST_SQL = f"""
WITH {VALUES_CTE}, dated AS (
    SELECT lot_id, strftime(measure_time, '%Y-%m') AS month, pass_fail <> -1 AS failed FROM lots
), months AS (
    SELECT month, count(*) AS total_lots, count(*) FILTER (failed) AS fail_lots FROM dated GROUP BY ALL
), models AS (
    SELECT month, sensor_id, avg(value) FILTER (failed) AS f, avg(value) FILTER (NOT failed) AS p,
           var_samp(value) AS v
    FROM months JOIN vals ON strftime(lot_time, '%Y-%m') < month GROUP BY ALL
    HAVING least(count(*) FILTER (failed), count(*) FILTER (NOT failed)) >= 30 AND min(value) < max(value)
), scores AS (
    SELECT month, lot_id, dated.failed,
           coalesce(list_sum(list((f - p) * (value - (f + p) / 2) / v ORDER BY sensor_id)), 0) AS score
    FROM dated LEFT JOIN vals USING (lot_id) LEFT JOIN models USING (month, sensor_id) GROUP BY ALL
), areas AS (
    SELECT month, avg((sign(a.score - b.score) + 1) / 2) AS auc
    FROM scores a JOIN scores b USING (month) WHERE a.failed AND NOT b.failed GROUP BY ALL
)
SELECT months.*, coalesce(n, 0) AS n_sensors, if(n > 0, auc, NULL) AS auc
FROM months LEFT JOIN areas USING (month)
LEFT JOIN (SELECT month, count(*) AS n FROM models GROUP BY ALL) USING (month)
ORDER BY month
"""


def lot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lots by their readings into four operating modes and report each cluster's yield."""
    return patterns.cluster_lots(*read_tables(spark, data_dir, LOTS, READINGS))


def lot_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lot's anomaly scores in the principal component and residual subspaces."""
    return patterns.anomaly_scores(*read_tables(spark, data_dir, LOTS, READINGS))
