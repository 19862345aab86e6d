"""Streaming queries that process all available feed data in a directory and return the output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.queries.shared import (
    LATEST_VERDICTS_CTE,
    NEWEST_FIRST,
    PASSING_BASELINE_CTE,
    VALUES_CTE,
    daily_yield_sql,
    create_empty_warehouse,
    moving_yield_ctes,
    percent_sql,
)
from lotwise.schema import LOT_FEED, READING_FEED, SENSORS
from lotwise.sources.tables import read_model, read_table, stream_table
from lotwise.streaming import matching, readings, verdicts

_MESSAGE_COUNTS = f"""
count(*) AS n_messages, count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing,
{percent_sql("n_missing", "n_messages")} AS null_pct
"""


def stream_yield_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily yield incrementally from streamed verdicts, including late data and corrections."""
    feed = stream_table(spark, data_dir, LOT_FEED)
    warehouse = create_empty_warehouse(spark)
    verdicts.start_daily_yield(feed, warehouse, alerts=False).awaitTermination()
    return warehouse.read(verdicts.LIVE_YIELD).orderBy("measure_date")


LIVE_DAILY_YIELD_SQL = f"WITH {LATEST_VERDICTS_CTE} {daily_yield_sql('verdicts')}"


def stream_yield_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the excursion alerts that remain active after all late data and corrections are applied."""
    feed = stream_table(spark, data_dir, LOT_FEED)
    warehouse = create_empty_warehouse(spark)
    verdicts.start_daily_yield(feed, warehouse).awaitTermination()
    return warehouse.read(verdicts.YIELD_ALERTS).orderBy("event_date")


ACTIVE_ALERTS_SQL = f"""
WITH {LATEST_VERDICTS_CTE}, {moving_yield_ctes("verdicts")} SELECT * FROM events ORDER BY event_date
"""


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per lot and sensor from a feed with duplicates and late data."""
    feed = stream_table(spark, data_dir, READING_FEED)
    warehouse = create_empty_warehouse(spark)
    readings.start_latest_readings(feed, warehouse).awaitTermination()
    latest_df = warehouse.read(readings.LIVE_READINGS)
    return latest_df.select(
        "lot_code", "sensor_code", "msg_id", "value", "measure_time"
    )


LATEST_READINGS_SQL = f"""
SELECT lot_code, sensor_code, msg_id, if(isnan(value), NULL, value) AS value, measure_time
FROM reading_feed WHERE lot_code || sensor_code || measure_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lot_code, sensor_code {NEWEST_FIRST}) = 1
"""


def stream_step_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily null rate of streamed readings per process step."""
    feed = stream_table(spark, data_dir, READING_FEED)
    warehouse = create_empty_warehouse(spark)
    readings.start_step_health(
        feed, read_table(spark, data_dir, SENSORS), warehouse
    ).awaitTermination()
    return warehouse.read(readings.STEP_HEALTH)


LIVE_STEP_HEALTH_SQL = f"""
SELECT measure_time::DATE AS measure_date, process_step, {_MESSAGE_COUNTS},
       n_missing > n_messages / 2 AS unreliable
FROM (SELECT DISTINCT * FROM reading_feed) JOIN sensors USING (sensor_code)
WHERE measure_time IS NOT NULL GROUP BY measure_date, process_step
"""


def stream_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass and fail means per sensor, joining readings to verdicts regardless of arrival order."""
    feeds = [stream_table(spark, data_dir, table) for table in (READING_FEED, LOT_FEED)]
    warehouse = create_empty_warehouse(spark)
    matching.start_sensor_stats(
        *feeds, read_table(spark, data_dir, SENSORS), warehouse
    ).awaitTermination()
    return warehouse.read(matching.LIVE_SENSOR_STATS)


LIVE_SENSOR_STATS_SQL = f"""
WITH tests AS (
    SELECT lot_code, measure_time, first(pass_fail {NEWEST_FIRST}) AS verdict
    FROM lot_feed WHERE pass_fail IN (-1, 1) GROUP BY ALL
)
SELECT sensor_code, count(*) FILTER (verdict = -1) AS n_pass, count(*) FILTER (verdict = 1) AS n_fail,
       count(*) - count(verdict) AS n_pending, avg(value) FILTER (verdict = -1) AS avg_pass,
       avg(value) FILTER (verdict = 1) AS avg_fail
FROM (SELECT DISTINCT * FROM reading_feed WHERE isfinite(value))
SEMI JOIN sensors USING (sensor_code) LEFT JOIN tests USING (lot_code, measure_time)
GROUP BY ALL
"""


def stream_limit_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alarm for each streamed reading outside its sensor's control limits, based on passing lots."""
    feed = stream_table(spark, data_dir, READING_FEED)
    warehouse = create_empty_warehouse(spark)
    readings.set_alarm_limits(warehouse, read_model(spark, data_dir))
    readings.start_limit_alarms(feed, warehouse).awaitTermination()
    alarms_df = warehouse.read(readings.LIMIT_ALARMS)
    return alarms_df.select(
        "msg_id", "lot_code", "sensor_code", "measure_time", "value", "z_score"
    )


LIMIT_ALARMS_SQL = f"""
WITH {VALUES_CTE}, {PASSING_BASELINE_CTE}
SELECT DISTINCT msg_id, lot_code, sensor_code, measure_time, value, (value - mean) / sd AS z_score
FROM reading_feed JOIN baseline USING (sensor_code) WHERE isfinite(value) AND abs(z_score) > 3
"""


def stream_lot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed readings into measurement runs per lot and compute each run's null rate."""
    feed = stream_table(spark, data_dir, READING_FEED)
    warehouse = create_empty_warehouse(spark)
    readings.start_lot_runs(feed, warehouse).awaitTermination()
    return warehouse.read(readings.LOT_RUNS)


MEASUREMENT_RUNS_SQL = f"""
WITH spaced AS (
    SELECT *, measure_time - lag(measure_time) OVER (PARTITION BY lot_code ORDER BY measure_time) AS pause
    FROM (SELECT DISTINCT * FROM reading_feed WHERE lot_code || measure_time IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY lot_code ORDER BY measure_time) AS run
    FROM spaced
)
SELECT lot_code, min(measure_time) AS run_start, max(measure_time) AS run_end, {_MESSAGE_COUNTS}
FROM numbered GROUP BY lot_code, run
"""
