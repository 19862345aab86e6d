"""Queries for the sensor catalogue, lot tracking and ad-hoc SQL."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs import reports
from lotwise.operators import tracking
from lotwise.plans.scratch import make_scratch_path
from lotwise.queries.shared import NULL_COUNT_EXPR, PASS_COUNT_EXPR, percent_sql
from lotwise.schema import LOTS, SENSORS
from lotwise.sources import catalog
from lotwise.sources.tables import read_model, read_table

READINGS_BY_STATUS = """
SELECT process_step, count(DISTINCT lot_id) AS n_lots, count(*) AS n_rows, count_if(value IS NULL) AS n_nulls
FROM v_lot_full AS lot JOIN sensor_data USING (lot_id) JOIN sensors USING (sensor_id)
WHERE status_label = :status AND lot.measure_time >= :start AND lot.measure_time < :end
GROUP BY process_step
"""


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dataset's row counts, date range and overall yield."""
    return tracking.build_overview(read_model(spark, data_dir))


OVERVIEW_REPORT_SQL = f"""
SELECT (SELECT count(sensor_id) FROM sensors) AS n_sensors, count(*) AS n_lots,
       (SELECT count(id) FROM sensor_data) AS n_readings,
       min(measure_time::DATE) AS start_date, max(measure_time::DATE) AS end_date,
       {PASS_COUNT_EXPR} AS pass_lots, n_lots - pass_lots AS fail_lots, {percent_sql(PASS_COUNT_EXPR, "n_lots")} AS yield_pct
FROM lots
"""


def sensors_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sensors in each process step."""
    return tracking.count_sensors_per_step(read_table(spark, data_dir, SENSORS))


SENSORS_PER_STEP_SQL = """
SELECT process_step, count(sensor_id) AS sensor_count FROM sensors GROUP BY ALL ORDER BY 2 DESC, 1
"""


def process_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the process steps alphabetically, as filter options for a lot trace."""
    return tracking.list_process_steps(read_table(spark, data_dir, SENSORS))


PROCESS_STEPS_SQL = "SELECT process_step FROM sensors GROUP BY ALL ORDER BY ALL"


def lot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot with its pass/fail flag and status label."""
    return tracking.get_lot_status(read_table(spark, data_dir, LOTS))


LOT_STATUS_SQL = """
SELECT lot_id, lot_code, measure_time, pass_fail, pass_fail = -1 AS is_pass,
       if(is_pass, 'PASS', 'FAIL') AS status_label
FROM lots
"""


def lot_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all lots available for tracing, sorted and numbered by lot code."""
    return tracking.list_lots(read_table(spark, data_dir, LOTS))


LOT_LIST_SQL = """
SELECT row_number() OVER (ORDER BY lot_code) AS list_position, lot_code, measure_time, pass_fail,
       pass_fail = -1 AS is_pass
FROM lots ORDER BY list_position
"""


def lot_step_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings for lot LOT00001 at the Photolithography step."""
    readings_df = tracking.lot_readings(
        read_model(spark, data_dir), "LOT00001", "Photolithography"
    )
    return readings_df.select("sensor_code", "process_step", "value")


LOT_STEP_READINGS_SQL = """
SELECT sensor_code, process_step, value
FROM sensor_data JOIN sensors USING (sensor_id) JOIN lots USING (lot_id)
WHERE (lot_code, process_step) = ('LOT00001', 'Photolithography') ORDER BY sensor_code
"""


def lot_tracker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp, verdict and readings of the first lot by code, and export the report as CSV."""
    return reports.lot_tracker(
        read_model(spark, data_dir), make_scratch_path(spark, "reports")
    ).readings


LOT_TRACKER_REPORT_SQL = f"""
SELECT lot_code, lot.measure_time, status_label, sensor_code, process_step, value
FROM ({LOT_STATUS_SQL} ORDER BY lot_code LIMIT 1) AS lot
JOIN sensor_data USING (lot_id) JOIN sensors USING (sensor_id) ORDER BY sensor_code
"""


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized query that counts readings per step for lots that failed in August 2008."""
    parameters = {
        "status": "FAIL",
        "start": datetime(2008, 8, 1),
        "end": datetime(2008, 9, 1),
    }
    return catalog.run_sql(read_model(spark, data_dir), READINGS_BY_STATUS, parameters)


FAILED_LOT_READINGS_BY_STEP_SQL = f"""
SELECT process_step, count(DISTINCT lot_id) AS n_lots, count(*) AS n_rows, {NULL_COUNT_EXPR} AS n_nulls
FROM lots JOIN sensor_data USING (lot_id) JOIN sensors USING (sensor_id)
WHERE pass_fail = 1 AND strftime(lots.measure_time, '%Y-%m') = '2008-08' GROUP BY ALL
"""
