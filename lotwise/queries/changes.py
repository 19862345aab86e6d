"""Inserts, upserts and deletes on a copy of the stored tables, and incremental refreshes of summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.dates import fab_time_literal
from lotwise.jobs import deleting, inserting, merging, refreshing, reports
from lotwise.model import Feeds
from lotwise.operators.health import count_readings_by_lot
from lotwise.operators.readings import denormalize_readings
from lotwise.plans.picking import union_all
from lotwise.plans.scratch import make_scratch_path
from lotwise.queries.shared import (
    LATEST_VERDICTS_CTE,
    NEWEST_FIRST,
    NULL_COUNT_EXPR,
    PASS_COUNT_EXPR,
    daily_yield_sql,
    create_empty_warehouse,
    percent_sql,
    stddev_sql,
    create_working_copy,
)
from lotwise.schema import (
    DELETE_REQUESTS,
    LOT_FEED,
    LOTS,
    READING_FEED,
    READINGS,
    SENSOR_FEED,
    SENSORS,
)
from lotwise.sources.tables import read_feeds, read_model, read_table

SECOND_LOAD_FROM = "2009-01-01"
DELIVERIES = 3

_FIRST_LOAD_PREDICATE = f"coalesce(lots.created_at < '{SECOND_LOAD_FROM}', true)"


def upsert_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sensor descriptions from the feed into the sensors table and return the result."""
    feed = read_table(spark, data_dir, SENSOR_FEED)
    merged = merging.upsert_sensors(create_working_copy(spark, data_dir, SENSORS), feed)
    return merging.with_merge_actions(merged, SENSORS).select(
        "sensor_code", "sensor_id", "sensor_name", "process_step", "unit", "action"
    )


# The surrogate keys of inserted rows are arbitrary, so this reference query and the next omit the id column.
MERGED_SENSORS_SQL = f"""
WITH latest AS (
    SELECT * FROM sensor_feed
    WHERE len(sensor_code) <= 20 AND len(sensor_name) <= 100 AND len(process_step) <= 50
      AND coalesce(len(unit), 0) <= 20
    QUALIFY row_number() OVER (PARTITION BY sensor_code {NEWEST_FIRST}) = 1
)
SELECT sensor_code, m.sensor_name, m.process_step, m.unit,
       CASE WHEN sensor_id IS NULL THEN 'inserted'
            WHEN m.sensor_name = s.sensor_name AND m.process_step = s.process_step
                 AND m.unit IS NOT DISTINCT FROM s.unit THEN 'unchanged'
            ELSE 'updated' END AS action
FROM latest m LEFT JOIN sensors s USING (sensor_code)
UNION ALL
SELECT sensor_code, sensor_name, process_step, unit, 'unchanged'
FROM sensors ANTI JOIN latest USING (sensor_code)
"""


def upsert_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new lots, retests and pass/fail corrections into the lots table and return the result."""
    feed = read_table(spark, data_dir, LOT_FEED)
    merged = merging.upsert_lots(create_working_copy(spark, data_dir, LOTS), feed)
    return merging.with_merge_actions(merged, LOTS).select(
        "lot_code", "lot_id", "measure_time", "pass_fail", "is_pass", "action"
    )


MERGED_LOTS_SQL = f"""
WITH {LATEST_VERDICTS_CTE}
SELECT lot_code, m.measure_time, m.pass_fail, m.pass_fail = -1 AS is_pass,
       CASE WHEN lot_id IS NULL THEN 'inserted'
            WHEN (m.measure_time, m.pass_fail) = (l.measure_time, l.pass_fail) THEN 'unchanged'
            ELSE 'updated' END AS action
FROM verdicts m LEFT JOIN lots l USING (lot_code)
UNION ALL
SELECT lot_code, measure_time, pass_fail, pass_fail = -1, 'unchanged'
FROM lots ANTI JOIN verdicts USING (lot_code)
"""


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and repeated measurements into the readings table and return the result."""
    merged = merging.upsert_readings(
        create_working_copy(spark, data_dir), read_table(spark, data_dir, READING_FEED)
    )
    return merging.with_merge_actions(merged, READINGS).drop("id")


MERGED_READINGS_SQL = f"""
WITH latest AS (
    SELECT lot_id, sensor_id, if(isnan(value), NULL, value) AS value, lots.measure_time
    FROM reading_feed JOIN lots USING (lot_code) JOIN sensors USING (sensor_code)
    QUALIFY row_number() OVER (PARTITION BY lot_id, sensor_id {NEWEST_FIRST}) = 1
)
SELECT lot_id, sensor_id, m.value, coalesce(d.measure_time, m.measure_time) AS measure_time,
       if(id IS NULL, 'inserted', if(m.value IS DISTINCT FROM d.value, 'updated', 'unchanged')) AS action
FROM latest m LEFT JOIN sensor_data d USING (lot_id, sensor_id)
UNION ALL
SELECT lot_id, sensor_id, value, measure_time, 'unchanged'
FROM sensor_data ANTI JOIN latest USING (lot_id, sensor_id)
"""


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all three feeds in three out-of-order batches and return the final readings."""
    warehouse = create_working_copy(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    for batch_id in range(DELIVERIES):
        merging.merge_feeds(
            warehouse,
            Feeds(
                *(
                    feed.filter(F.pmod("msg_id", DELIVERIES) == batch_id)
                    for feed in feeds
                )
            ),
        )
    return denormalize_readings(warehouse.model())


READINGS_AFTER_DELIVERIES_SQL = f"""
WITH {LATEST_VERDICTS_CTE}, described AS (
    SELECT sensor_code, process_step FROM sensor_feed
    WHERE length(sensor_code) <= 20 AND length(sensor_name) <= 100 AND length(process_step) <= 50
      AND coalesce(length(unit), 0) <= 20
    QUALIFY row_number() OVER (PARTITION BY sensor_code {NEWEST_FIRST}) = 1
), final_sensors AS (
    FROM described UNION ALL SELECT sensor_code, process_step FROM sensors ANTI JOIN described USING (sensor_code)
), final_lots AS (
    SELECT lot_code, measure_time AS lot_time, pass_fail, true AS was_sent FROM verdicts
    UNION ALL SELECT lot_code, measure_time, pass_fail, false FROM lots ANTI JOIN verdicts USING (lot_code)
), sent AS (
    SELECT lot_code, sensor_code, msg_id, if(isnan(value), NULL, value) AS new_value FROM reading_feed
    QUALIFY row_number() OVER (PARTITION BY lot_code, sensor_code {NEWEST_FIRST}) = 1
), stored AS (
    SELECT lot_code, sensor_code, value AS old_value, sensor_data.measure_time AS old_time
    FROM sensor_data JOIN lots USING (lot_id) JOIN sensors USING (sensor_id)
)
SELECT lot_code, sensor_code, process_step, if(msg_id IS NULL, old_value, new_value) AS value,
       if(was_sent, lot_time, coalesce(old_time, lot_time)) AS measure_time, pass_fail
FROM stored FULL JOIN sent USING (lot_code, sensor_code)
JOIN final_lots USING (lot_code) JOIN final_sensors USING (sensor_code)
"""


def insert_feeds_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the three feeds with all constraints enforced, and count the messages by outcome."""
    return inserting.insert_feeds(
        create_working_copy(spark, data_dir), read_feeds(spark, data_dir)
    )


def _outcomes_sql(
    feed_table: str, key_columns: str, target_table: str, violation_cases: str
) -> str:
    return f"""
    SELECT *, coalesce(fault, if(
        is_stored OR row_number() OVER (PARTITION BY {key_columns}, fault ORDER BY received_at, msg_id) > 1,
        'duplicate', 'inserted'
    )) AS outcome
    FROM (SELECT DISTINCT *, CASE {violation_cases} END AS fault FROM {feed_table})
    LEFT JOIN (SELECT {key_columns}, true AS is_stored FROM {target_table}) USING ({key_columns})
    """


_SENSOR_VIOLATION_CASES = """
WHEN sensor_code || sensor_name || process_step IS NULL THEN 'null'
WHEN len(sensor_code) > 20 OR len(unit) > 20 OR len(process_step) > 50 OR len(sensor_name) > 100 THEN 'length'
"""
_LOT_VIOLATION_CASES = """
WHEN lot_code || measure_time || pass_fail IS NULL THEN 'null'
WHEN len(lot_code) > 20 THEN 'length'
WHEN pass_fail NOT IN (-1, 1) THEN 'domain'
"""
_READING_VIOLATION_CASES = """
WHEN lot_code || sensor_code || measure_time IS NULL THEN 'null'
WHEN len(lot_code) > 20 OR len(sensor_code) > 20 THEN 'length'
WHEN lot_code NOT IN (SELECT lot_code FROM lots UNION SELECT lot_code FROM l WHERE outcome = 'inserted')
  OR sensor_code NOT IN (
      SELECT sensor_code FROM sensors UNION SELECT sensor_code FROM s WHERE outcome = 'inserted'
  ) THEN 'reference'
"""
_READINGS_WITH_CODES = (
    "sensor_data JOIN lots USING (lot_id) JOIN sensors USING (sensor_id)"
)

INSERT_OUTCOMES_SQL = f"""
WITH s AS ({_outcomes_sql("sensor_feed", "sensor_code", "sensors", _SENSOR_VIOLATION_CASES)}),
     l AS ({_outcomes_sql("lot_feed", "lot_code", "lots", _LOT_VIOLATION_CASES)}),
     r AS ({_outcomes_sql("reading_feed", "lot_code, sensor_code", _READINGS_WITH_CODES, _READING_VIOLATION_CASES)})
SELECT 'sensors' AS table_name, outcome, count(*) AS n_messages FROM s GROUP BY outcome
UNION ALL SELECT 'lots', outcome, count(*) FROM l GROUP BY outcome
UNION ALL SELECT 'sensor_data', outcome, count(*) FROM r GROUP BY outcome
"""


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested lots and sensors along with their readings, and return the remaining lots."""
    delete_requests = read_table(spark, data_dir, DELETE_REQUESTS)
    _, lots, readings = deleting.cascade_delete(
        create_working_copy(spark, data_dir), delete_requests
    ).model()
    return count_readings_by_lot(lots, readings).select(
        "lot_id", "lot_code", "n_rows", "n_nulls"
    )


LOTS_AFTER_DELETION_SQL = """
SELECT lot_id, lot_code, count(id) AS n_rows, count(id) - count(value) AS n_nulls
FROM lots ANTI JOIN delete_requests USING (lot_id)
LEFT JOIN (FROM sensor_data ANTI JOIN delete_requests USING (sensor_id)) USING (lot_id)
GROUP BY ALL
"""


def republish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three reports, overwrite them after applying the delete requests, and return both runs' output."""
    warehouse = create_working_copy(spark, data_dir)
    out_dir = make_scratch_path(spark, "reports")
    first_run = reports.publish_reports(warehouse.model(), out_dir)
    remaining = deleting.cascade_delete(
        warehouse, read_table(spark, data_dir, DELETE_REQUESTS)
    ).model()
    second_run = reports.publish_reports(remaining, out_dir, replace=True)
    return first_run.selectExpr("1L AS run_no", "*").union(
        second_run.selectExpr("2L", "*")
    )


REPORT_LINES_SQL = f"""
WITH run_lots AS (
    SELECT 1::BIGINT AS run_no, * FROM lots UNION ALL SELECT 2, * FROM lots ANTI JOIN delete_requests USING (lot_id)
), run_sensors AS (
    SELECT 1 AS run_no, * FROM sensors UNION ALL SELECT 2, * FROM sensors ANTI JOIN delete_requests USING (sensor_id)
), run_readings AS (
    SELECT run_no, lot_code, sensor_code, value
    FROM sensor_data JOIN run_lots USING (lot_id) JOIN run_sensors USING (run_no, sensor_id)
), figures AS (
    SELECT run_no, 'monthly_yield' AS report, strftime(measure_time, '%Y-%m') AS label,
           {percent_sql(PASS_COUNT_EXPR, "count(*)")} AS figure
    FROM run_lots GROUP BY ALL
    UNION ALL
    SELECT run_no, 'worst10_sensors', sensor_code, {percent_sql(NULL_COUNT_EXPR, "count(*)")} FROM run_readings GROUP BY ALL
    UNION ALL
    SELECT run_no, 'lot_readings', sensor_code, value
    FROM run_readings JOIN (SELECT run_no, min(lot_code) AS lot_code FROM run_lots GROUP BY 1) USING (run_no, lot_code)
)
SELECT run_no, report, row_number() OVER in_order AS line_no, label, figure FROM figures
WINDOW in_order AS (PARTITION BY run_no, report ORDER BY if(report = 'worst10_sensors', -figure, 0), label)
QUALIFY report <> 'worst10_sensors' OR line_no <= 10
"""


def prune_unreliable_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sensors with over 50% null readings, and return before/after statistics for each process step."""
    return deleting.drop_unreliable_sensors(
        create_working_copy(spark, data_dir, SENSORS, READINGS)
    )


PRUNING_EFFECT_SQL = f"""
WITH counted AS (
    SELECT process_step, count(id) AS n, count(id) - count(value) AS missing,
           coalesce({percent_sql("missing", "n")} <= 50, true)::INT AS kept
    FROM sensors LEFT JOIN sensor_data USING (sensor_id) GROUP BY sensor_id, process_step
)
SELECT process_step, count(*) AS sensors_before, sum(kept)::BIGINT AS sensors_after,
       sum(n)::BIGINT AS rows_before, sum(kept * n)::BIGINT AS rows_after,
       {percent_sql("sum(missing)", "rows_before")} AS null_pct_before,
       {percent_sql("sum(kept * missing)", "rows_after")} AS null_pct_after
FROM counted GROUP BY process_step
"""


def _split_lots_by_load(lots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lots into the first load (``created_at`` is null or before ``SECOND_LOAD_FROM``) and the second."""
    created_at = F.col("created_at")
    cutoff = fab_time_literal(SECOND_LOAD_FROM)
    return lots.filter(created_at.isNull() | (created_at < cutoff)), lots.filter(
        created_at >= cutoff
    )


def refresh_daily_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily yield for the first load, merge in the second load, and report which days were restated."""
    warehouse = create_empty_warehouse(spark)
    first_load, second_load = _split_lots_by_load(read_table(spark, data_dir, LOTS))
    before = refreshing.add_to_daily_yield(warehouse, 1, first_load)
    return refreshing.diff_daily_yield(
        before, refreshing.add_to_daily_yield(warehouse, 2, second_load)
    )


RESTATED_DAYS_SQL = f"""
SELECT measure_date, coalesce(a.total_lots, 0) AS old_total_lots, a.yield_pct AS old_yield_pct,
       b.total_lots, b.yield_pct,
       CASE old_total_lots WHEN 0 THEN 'inserted' WHEN b.total_lots THEN 'unchanged' ELSE 'updated' END
           AS action
FROM ({daily_yield_sql(f"lots WHERE {_FIRST_LOAD_PREDICATE}")}) a
RIGHT JOIN ({daily_yield_sql("lots")}) b USING (measure_date)
"""


def refresh_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored sensor statistics after each of the two loads and after applying the delete requests."""
    warehouse = create_empty_warehouse(spark)
    model = read_model(spark, data_dir)
    first_load, second_load = _split_lots_by_load(model.lots)
    after_delete = deleting.cascade_delete(
        create_working_copy(spark, data_dir),
        read_table(spark, data_dir, DELETE_REQUESTS),
    )
    snapshots = [
        refreshing.add_to_sensor_stats(warehouse, 1, model._replace(lots=first_load)),
        refreshing.add_to_sensor_stats(warehouse, 2, model._replace(lots=second_load)),
        refreshing.remove_from_sensor_stats(warehouse, 3, after_delete),
    ]
    return union_all(
        refreshing.stored_sensor_stats(snapshot).select(
            F.lit(snapshot.version).cast("bigint").alias("version"), "*"
        )
        for snapshot in snapshots
    )


SENSOR_STATS_BY_VERSION_SQL = f"""
WITH covered AS (
    SELECT 1 AS version, lot_id, pass_fail FROM lots WHERE {_FIRST_LOAD_PREDICATE}
    UNION ALL SELECT 2, lot_id, pass_fail FROM lots
    UNION ALL SELECT 3, lot_id, pass_fail FROM lots ANTI JOIN delete_requests USING (lot_id)
), catalogue AS (
    SELECT unnest(generate_series(1, 2)) AS version, sensor_id, sensor_code FROM sensors
    UNION ALL SELECT 3, sensor_id, sensor_code FROM sensors ANTI JOIN delete_requests USING (sensor_id)
), figures AS (
    SELECT version, sensor_id, count(x) AS n, {NULL_COUNT_EXPR} AS missing, avg(x) FILTER (pass_fail = -1) AS avg_pass,
           avg(x) FILTER (pass_fail <> -1) AS avg_fail, {stddev_sql("x")} AS std_all
    FROM (SELECT *, if(isfinite(value), value, NULL) AS x FROM sensor_data) JOIN covered USING (lot_id)
    GROUP BY ALL
)
SELECT version, sensor_code, coalesce(n, 0) AS n_values, coalesce(missing, 0) AS n_nulls,
       avg_pass, avg_fail, std_all
FROM catalogue LEFT JOIN figures USING (version, sensor_id)
"""
