"""Queries for per-sensor summary statistics and stability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import histories, limits, sketches, statistics
from lotwise.queries.health import SENSOR_NULL_RATE_SQL
from lotwise.queries.shared import NULL_COUNT_EXPR, VALUES_CTE, percent_sql, stddev_sql
from lotwise.schema import READINGS, SENSORS
from lotwise.sources.tables import read_model, read_tables

_CLASS_MEANS_CTE = f"""{VALUES_CTE}, means AS (
    SELECT sensor_id, avg(value) FILTER (NOT failed) AS passing, avg(value) FILTER (failed) AS failing,
           avg(value) AS mean, {stddev_sql("value")} AS sd
    FROM vals GROUP BY ALL
)"""


def sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's reading counts, means for passing and failing lots, and standard deviation."""
    return statistics.sensor_stats(read_model(spark, data_dir))


SENSOR_STATS_SQL = f"""
WITH {_CLASS_MEANS_CTE}
SELECT sensor_code, process_step,
       (SELECT count(value) FROM sensor_data d WHERE d.sensor_id = s.sensor_id) AS n_readings,
       (SELECT {NULL_COUNT_EXPR} FROM sensor_data d WHERE d.sensor_id = s.sensor_id) AS n_nulls,
       round(passing, 4) AS avg_pass, round(failing, 4) AS avg_fail, round(sd, 4) AS std_all
FROM sensors s LEFT JOIN means USING (sensor_id)
"""


def pass_fail_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sensors whose mean differs most between passing and failing lots."""
    return statistics.rank_by_pass_fail_gap(read_model(spark, data_dir))


PASS_FAIL_GAP_SQL = f"""
WITH {_CLASS_MEANS_CTE}
SELECT sensor_code, process_step, round(passing, 4) AS avg_pass, round(failing, 4) AS avg_fail,
       round(abs(passing - failing), 4) AS abs_diff
FROM sensors SEMI JOIN sensor_data USING (sensor_id) LEFT JOIN means USING (sensor_id)
ORDER BY abs_diff DESC NULLS LAST, sensor_code LIMIT 10
"""


def pass_fail_gap_from_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sensors by absolute difference between the rounded means in ``sensor_stats``."""
    return statistics.rank_by_gap_from_stats(sensor_stats(spark, data_dir))


PASS_FAIL_GAP_FROM_STATS_SQL = f"""
SELECT sensor_code, process_step, round(abs(avg_fail - avg_pass), 4) AS delta
FROM ({SENSOR_STATS_SQL}) WHERE delta IS NOT NULL ORDER BY delta DESC, sensor_code LIMIT 10
"""


def sensor_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean, standard deviation and coefficient of variation."""
    return statistics.compute_sensor_cv(
        *read_tables(spark, data_dir, SENSORS, READINGS)
    )


SENSOR_CV_SQL = f"""
WITH {_CLASS_MEANS_CTE}
SELECT sensor_code, process_step, mean AS mean_val, sd AS stddev_val,
       if(abs(mean) > 0.001, sd / abs(mean), NULL) AS cv
FROM sensors SEMI JOIN sensor_data USING (sensor_id) LEFT JOIN means USING (sensor_id)
"""


def top_cv_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three sensors with the highest coefficient of variation in each process step."""
    return statistics.get_top_cv_per_step(
        *read_tables(spark, data_dir, SENSORS, READINGS)
    )


TOP_CV_PER_STEP_SQL = f"""
SELECT step AS process_step, row_number() OVER (PARTITION BY step ORDER BY ratio DESC, code) AS cv_rank,
       code AS sensor_code, round(mean, 4) AS mean_val, round(sd, 4) AS stddev_val, round(ratio, 4) AS cv
FROM ({SENSOR_CV_SQL}) AS rated(code, step, mean, sd, ratio)
WHERE ratio IS NOT NULL QUALIFY cv_rank <= 3 ORDER BY process_step, cv_rank
"""


def sensor_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's monthly null rate, mean and standard deviation."""
    return statistics.compute_monthly_trend(
        *read_tables(spark, data_dir, SENSORS, READINGS)
    )


SENSOR_MONTHLY_TREND_SQL = f"""
SELECT sensor_code, month, n_rows, null_pct, round(null_pct - lag(null_pct) OVER w, 2) AS null_change,
       mean_val, stddev_val, lag(mean_val) OVER w AS prev_mean
FROM (
    SELECT sensor_code, strftime(measure_time, '%Y-%m') AS month, count(*) AS n_rows,
           {percent_sql(NULL_COUNT_EXPR, "count(*)")} AS null_pct, avg(x) AS mean_val, {stddev_sql("x")} AS stddev_val
    FROM (SELECT *, if(isfinite(value), value, NULL) AS x FROM sensor_data) JOIN sensors USING (sensor_id)
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY sensor_code ORDER BY month)
"""


def maintenance_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist sensors for maintenance based on null rate, coefficient of variation or pass/fail mean gap."""
    return statistics.build_maintenance_shortlist(read_model(spark, data_dir))


MAINTENANCE_SHORTLIST_SQL = f"""
WITH {_CLASS_MEANS_CTE}, restless AS (
    SELECT sensor_code FROM means JOIN sensors USING (sensor_id) WHERE sd IS NOT NULL AND abs(mean) > 0.001
    QUALIFY row_number() OVER (PARTITION BY process_step ORDER BY sd / abs(mean) DESC, sensor_code) <= 3
), telling AS (
    SELECT sensor_code FROM means JOIN sensors USING (sensor_id) WHERE passing - failing IS NOT NULL
    ORDER BY round(abs(passing - failing), 4) DESC, sensor_code LIMIT 10
)
SELECT * FROM (
    SELECT sensor_code, process_step, null_pct > 50 AS mostly_missing,
           sensor_code IN (FROM restless) AS unstable, sensor_code IN (FROM telling) AS key_sensor
    FROM ({SENSOR_NULL_RATE_SQL})
)
WHERE mostly_missing OR unstable OR key_sensor
"""


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's median, quartiles and tail quantiles."""
    return sketches.estimate_sensor_quantiles(
        *read_tables(spark, data_dir, SENSORS, READINGS)
    )


def robust_sensor_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier-resistant control limits using iterative sigma clipping."""
    return limits.compute_robust_limits(
        *read_tables(spark, data_dir, SENSORS, READINGS)
    )


ROBUST_SENSOR_LIMITS_SQL = f"""
WITH RECURSIVE kept AS (
    SELECT 0 AS trims, sensor_id, value FROM sensor_data WHERE isfinite(value)
    UNION ALL
    SELECT trims + 1, sensor_id, value FROM kept WHERE trims < 10
    WINDOW w AS (PARTITION BY sensor_id)
    QUALIFY min(value) OVER w = max(value) OVER w
         OR abs(value - avg(value) OVER w) <= 3 * stddev_samp(value) OVER w
), steps AS (
    SELECT sensor_id, trims, count(*) AS n, avg(value) AS mean, {stddev_sql("value")} AS sd
    FROM kept GROUP BY ALL
)
SELECT sensor_code, max(n) AS n_values, min(n) AS n_kept, count(DISTINCT n) - 1 AS n_rounds,
       arg_max(mean, trims) AS mean_val, arg_max(sd, trims) AS stddev_val,
       mean_val - 3 * stddev_val AS lower_limit, mean_val + 3 * stddev_val AS upper_limit
FROM steps JOIN sensors USING (sensor_id) GROUP BY sensor_code HAVING n_values >= 2
"""


def sensor_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings more than four standard deviations from the mean of the sensor's previous 30 values."""
    return histories.detect_jumps(*read_tables(spark, data_dir, SENSORS, READINGS))


SENSOR_JUMPS_SQL = f"""
WITH {VALUES_CTE}
SELECT sensor_code, lot_id, measure_time, value, avg(value) OVER w AS recent_mean,
       stddev_samp(value) OVER w AS recent_stddev
FROM vals
WINDOW w AS (PARTITION BY sensor_id ORDER BY measure_time, lot_id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 30 AND min(value) OVER w < max(value) OVER w
    AND abs(value - recent_mean) > 4 * recent_stddev
"""


def sensor_smoothed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gradual drift using an exponentially weighted moving average (EWMA) of each sensor's full history."""
    return histories.compute_ewma_drift(
        *read_tables(spark, data_dir, SENSORS, READINGS)
    )
