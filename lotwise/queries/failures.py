"""Queries that identify which sensors separate failing lots from passing lots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import limits, separation
from lotwise.queries.shared import (
    PASSING_BASELINE_CTE,
    VALUES_CTE,
    percent_sql,
    stddev_sql,
)
from lotwise.sources.tables import read_model


def pass_fail_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scale-independent pass/fail separation metrics (effect size and AUC) per sensor."""
    return separation.compute_class_separation(read_model(spark, data_dir))


PASS_FAIL_SEPARATION_SQL = f"""
WITH {VALUES_CTE}, ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS midrank
    FROM vals WINDOW w AS (PARTITION BY sensor_id ORDER BY value)
)
SELECT sensor_code, count(*) FILTER (NOT failed) AS n_pass, count(*) FILTER (failed) AS n_fail,
       (avg(value) FILTER (failed) - avg(value) FILTER (NOT failed))
           / nullif({stddev_sql("value")}, 0) AS effect_size,
       (sum(midrank) FILTER (failed) - n_fail * (n_fail + 1) / 2) / (n_fail * n_pass) AS auc
FROM ranked GROUP BY sensor_code HAVING n_pass > 0 AND n_fail > 0
"""


def yield_by_sensor_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yield per decile of each sensor's values to find the ranges in which lots pass."""
    return separation.compute_yield_by_decile(read_model(spark, data_dir))


YIELD_BY_SENSOR_DECILE_SQL = f"""
WITH {VALUES_CTE}, binned AS (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY sensor_id ORDER BY value) - 1)
                  // count(*) OVER (PARTITION BY sensor_id) AS decile
    FROM vals
)
SELECT sensor_code, decile, min(value) AS low_value, max(value) AS high_value, count(*) AS total_lots,
       count(*) FILTER (NOT failed) AS pass_lots, {percent_sql("pass_lots", "total_lots")} AS yield_pct
FROM binned GROUP BY sensor_code, decile
"""


def sensor_fail_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that best separates failing from passing lots for each sensor."""
    return separation.find_fail_thresholds(read_model(spark, data_dir))


SENSOR_FAIL_THRESHOLDS_SQL = f"""
WITH {VALUES_CTE}, candidates AS (
    SELECT sensor_code, value AS threshold,
           count(*) FILTER (failed) OVER above AS fail_above, count(*) FILTER (failed) OVER w AS n_fail,
           count(*) FILTER (NOT failed) OVER above AS pass_above,
           count(*) FILTER (NOT failed) OVER w AS n_pass
    FROM vals
    WINDOW w AS (PARTITION BY sensor_id),
           above AS (PARTITION BY sensor_id ORDER BY value DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT sensor_code, threshold, if(fail_above * n_pass >= pass_above * n_fail, 'above', 'below') AS fail_side,
       fail_above, n_fail, pass_above, n_pass
FROM candidates WHERE n_fail > 0 AND n_pass > 0 AND fail_above + pass_above > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY sensor_code ORDER BY abs(fail_above * n_pass - pass_above * n_fail) DESC, threshold
)
"""


def failed_lot_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed lot's top three readings by absolute z-score against the passing-lot baseline."""
    return limits.diagnose_failed_lots(read_model(spark, data_dir))


FAILED_LOT_DIAGNOSIS_SQL = f"""
WITH {VALUES_CTE}, {PASSING_BASELINE_CTE}
SELECT lot_code,
       row_number() OVER (PARTITION BY lot_id ORDER BY abs(z_score) DESC, sensor_code) AS reading_rank,
       sensor_code, process_step, value, z_score
FROM (SELECT *, (value - mean) / sd AS z_score FROM vals JOIN baseline USING (sensor_code) WHERE failed)
QUALIFY reading_rank <= 3
"""


def failure_screen_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten sensors whose control limits together flag the most failing lots."""
    return limits.select_screening_sensors(read_model(spark, data_dir))


FAILURE_SCREEN_SELECTION_SQL = f"""
WITH RECURSIVE {VALUES_CTE}, {PASSING_BASELINE_CTE}, flagged AS (
    SELECT lot_id, failed, list(sensor_code) AS codes
    FROM vals JOIN baseline USING (sensor_code) WHERE abs(value - mean) > 3 * sd GROUP BY ALL
), screens AS (
    SELECT []::VARCHAR[] AS picks, 0::BIGINT AS gain
    UNION ALL
    SELECT list_append(picks, code), n FROM (
        SELECT picks, code, count(*) AS n
        FROM (SELECT picks, unnest(codes) AS code FROM screens JOIN flagged ON failed AND NOT codes && picks)
        WHERE len(picks) < 10 GROUP BY ALL ORDER BY n DESC, code LIMIT 1
    )
)
SELECT len(picks) AS pick_no, picks[-1] AS sensor_code, gain AS new_fail_lots,
       count(*) FILTER (failed) AS caught_fail_lots, count(*) FILTER (NOT failed) AS flagged_pass_lots
FROM screens JOIN flagged ON codes && picks GROUP BY ALL ORDER BY pick_no
"""
