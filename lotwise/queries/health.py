"""Queries for missing readings by sensor, process step and lot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs import reports
from lotwise.operators import health, histories, sketches
from lotwise.plans.scratch import make_scratch_path
from lotwise.queries.shared import NULL_COUNT_EXPR, percent_sql
from lotwise.schema import LOTS, READINGS, SENSORS
from lotwise.sources.tables import read_model, read_tables

_NULL_PCT = percent_sql(NULL_COUNT_EXPR, "count(*)")


def _load_sensor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.count_readings_by_sensor(
        *read_tables(spark, data_dir, SENSORS, READINGS)
    )


def sensor_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each sensor."""
    return health.get_null_rates(_load_sensor_counts(spark, data_dir))


SENSOR_NULL_RATE_SQL = f"""
SELECT sensor_code, process_step, {_NULL_PCT} AS null_pct
FROM sensor_data JOIN sensors USING (sensor_id) GROUP BY ALL
"""


def sensors_over_null_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensors with a null rate above 50%."""
    return health.filter_above_null_threshold(_load_sensor_counts(spark, data_dir))


SENSORS_OVER_NULL_THRESHOLD_SQL = f"""
{SENSOR_NULL_RATE_SQL} HAVING null_pct > 50 ORDER BY null_pct DESC, sensor_code
"""


def worst_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sensors with the highest null rate."""
    return health.get_worst_sensors(_load_sensor_counts(spark, data_dir))


WORST_SENSORS_SQL = (
    f"{SENSOR_NULL_RATE_SQL} ORDER BY null_pct DESC, sensor_code LIMIT 10"
)


def worst_sensor_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor with the highest null rate in each process step."""
    return health.get_worst_sensors_per_step(_load_sensor_counts(spark, data_dir))


WORST_SENSOR_PER_STEP_SQL = f"""
SELECT process_step, first(code ORDER BY rate DESC, code) AS sensor_code, max(rate) AS null_pct,
       1::BIGINT AS rank_in_step
FROM ({SENSOR_NULL_RATE_SQL}) AS rates(code, process_step, rate)
GROUP BY process_step ORDER BY null_pct DESC, process_step
"""


def bad_sensors_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sensors with a null rate above 80% in each process step."""
    return health.count_bad_sensors_by_step(_load_sensor_counts(spark, data_dir))


BAD_SENSORS_BY_STEP_SQL = f"""
SELECT process_step, count(*) FILTER (5 * n_values < n_rows) AS bad_sensors, count(*) AS total_sensors,
       {percent_sql("bad_sensors", "total_sensors")} AS bad_ratio_pct
FROM sensors
LEFT JOIN (SELECT sensor_id, count(value) AS n_values, count(*) AS n_rows FROM sensor_data GROUP BY ALL)
USING (sensor_id)
GROUP BY process_step ORDER BY bad_ratio_pct DESC, process_step
"""


def sensor_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sensor health per process step and export the top ten sensors by null rate as CSV."""
    sensors, readings = read_tables(spark, data_dir, SENSORS, READINGS)
    return reports.sensor_health(sensors, readings, make_scratch_path(spark, "reports"))


SENSOR_HEALTH_REPORT_SQL = """
SELECT process_step, round((100 * avg(share))::DECIMAL(18, 11), 2)::DOUBLE AS avg_null_pct,
       count(*) FILTER (share > 0.5) AS unreliable_sensors, count(*) AS total_sensors
FROM (SELECT sensor_id, avg((value IS NULL)::INT) AS share FROM sensor_data GROUP BY ALL)
JOIN sensors USING (sensor_id)
GROUP BY ALL ORDER BY avg_null_pct DESC, process_step
"""


def dirtiest_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lots with the highest null rate."""
    return health.get_top_lots_by_null_rate(
        *read_tables(spark, data_dir, LOTS, READINGS)
    )


DIRTIEST_LOTS_SQL = f"""
SELECT lot_code, lots.measure_time, pass_fail, {NULL_COUNT_EXPR} AS null_count, {_NULL_PCT} AS null_pct
FROM lots JOIN sensor_data USING (lot_id) GROUP BY ALL ORDER BY null_pct DESC, lot_code LIMIT 10
"""


def reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lots with a value, a null reading or no row for each sensor."""
    return health.compute_reading_coverage(read_model(spark, data_dir))


READING_COVERAGE_SQL = f"""
SELECT sensor_code, process_step, count(value) AS n_values, count(id) - n_values AS n_nulls,
       (SELECT count(*) FROM lots) - count(id) AS n_absent,
       {percent_sql("n_values", "SELECT count(*) FROM lots")} AS coverage_pct,
       min(l.measure_time) FILTER (value IS NOT NULL) AS first_value_time,
       max(l.measure_time) FILTER (value IS NOT NULL) AS last_value_time
FROM sensors LEFT JOIN sensor_data USING (sensor_id) LEFT JOIN lots l USING (lot_id)
GROUP BY sensor_code, process_step
"""


def yield_by_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lot yield for null and non-null readings of each sensor. Check this before dropping a sensor."""
    return health.compute_yield_by_missingness(read_model(spark, data_dir))


YIELD_BY_MISSINGNESS_SQL = f"""
SELECT sensor_code, {NULL_COUNT_EXPR} AS missing_lots, count(value) AS present_lots,
       {percent_sql("count(*) FILTER (value IS NULL AND pass_fail = -1)", NULL_COUNT_EXPR)} AS missing_yield_pct,
       {percent_sql("count(value) FILTER (pass_fail = -1)", "count(value)")} AS present_yield_pct,
       round(missing_yield_pct - present_yield_pct, 2) AS yield_gap
FROM sensor_data JOIN sensors USING (sensor_id) JOIN lots USING (lot_id) GROUP BY sensor_code
"""


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive null readings per sensor."""
    return histories.find_outages(*read_tables(spark, data_dir, SENSORS, READINGS))


SENSOR_OUTAGES_SQL = """
WITH ordered AS (
    SELECT sensor_code, lot_id, measure_time, value, row_number() OVER w AS place,
           lead(measure_time) OVER w AS next_time
    FROM sensor_data JOIN sensors USING (sensor_id)
    WINDOW w AS (PARTITION BY sensor_id ORDER BY measure_time, lot_id)
), gaps AS (
    SELECT *, place - row_number() OVER (PARTITION BY sensor_code ORDER BY place) AS run
    FROM ordered WHERE value IS NULL
)
SELECT sensor_code, arg_min(lot_id, place) AS first_lot_id, min(measure_time) AS start_time,
       max(measure_time) AS end_time, count(*) AS n_missing, arg_max_null(next_time, place) AS recovered_time
FROM gaps GROUP BY sensor_code, run HAVING n_missing >= 3
"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of identical values per sensor, which may mask missing readings."""
    return histories.find_stuck_runs(*read_tables(spark, data_dir, SENSORS, READINGS))


STUCK_SENSORS_SQL = """
WITH ordered AS (
    SELECT *, row_number() OVER w AS place, lead(measure_time) OVER w AS next_time,
           place - row_number() OVER (PARTITION BY sensor_id, value + 0 ORDER BY measure_time, lot_id) AS run,
           count(*) OVER (PARTITION BY sensor_id) AS n_all
    FROM sensor_data WHERE value IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY measure_time, lot_id)
)
SELECT sensor_code, arg_min(lot_id, place) AS first_lot_id, value + 0 AS stuck_value, count(*) AS n_values,
       min(measure_time) AS start_time, max(measure_time) AS end_time,
       arg_max_null(next_time, place) AS recovered_time, count(*) = max(n_all) AS is_constant
FROM ordered JOIN sensors USING (sensor_id) GROUP BY sensor_code, stuck_value, run HAVING count(*) >= 3
"""


def approx_lots_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct lots with null readings, per process step and month and in total."""
    return sketches.estimate_lots_with_nulls(
        *read_tables(spark, data_dir, SENSORS, READINGS)
    )


def approx_sensor_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's null rate from a deterministic 10% sample of lots."""
    return sketches.estimate_null_rates(
        *read_tables(spark, data_dir, SENSORS, READINGS)
    )
