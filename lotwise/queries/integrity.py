"""Queries for schema constraint violations in the feeds and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import audit, checks, keys
from lotwise.schema import LOT_FEED, LOTS, READING_FEED, SENSORS
from lotwise.sources.tables import read_feeds, read_model, read_table, read_tables

_FIELDS_CTE = """fields AS (
    SELECT 'sensor_feed' AS table_name, msg_id,
           unnest(['sensor_code', 'sensor_name', 'process_step', 'unit']) AS column_name,
           unnest([sensor_code, sensor_name, process_step, unit]) AS content
    FROM sensor_feed
    UNION ALL
    SELECT 'lot_feed', msg_id, unnest(['lot_code', 'measure_time', 'pass_fail']),
           unnest([lot_code, measure_time::DATE::VARCHAR, pass_fail::VARCHAR])
    FROM lot_feed
    UNION ALL
    SELECT 'reading_feed', msg_id, unnest(['lot_code', 'sensor_code', 'measure_time']),
           unnest([lot_code, sensor_code, measure_time::DATE::VARCHAR])
    FROM reading_feed
)"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required feed column."""
    return checks.check_not_null(read_feeds(spark, data_dir))


NULL_COUNTS_SQL = f"""
WITH {_FIELDS_CTE}, required AS (
    SELECT table_name, unnest(names) AS column_name FROM (VALUES
        ('sensor_feed', ['sensor_code', 'sensor_name', 'process_step']),
        ('lot_feed', ['lot_code', 'measure_time', 'pass_fail']),
        ('reading_feed', ['lot_code', 'sensor_code', 'measure_time'])
    ) AS feeds(table_name, names)
)
SELECT table_name, column_name, count(msg_id) - count(content) AS null_rows, count(msg_id) AS total_rows
FROM required LEFT JOIN fields USING (table_name, column_name) GROUP BY ALL
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in each feed, distinguishing redeliveries from distinct messages."""
    return checks.check_unique(read_feeds(spark, data_dir))


DUPLICATE_KEYS_SQL = """
SELECT table_name, lot_code, sensor_code, count(*) AS n_rows, count(DISTINCT msg_id) AS n_messages
FROM (
    SELECT 'reading_feed' AS table_name, lot_code, sensor_code, msg_id FROM reading_feed
    UNION ALL SELECT 'lot_feed', lot_code, '', msg_id FROM lot_feed
    UNION ALL SELECT 'sensor_feed', '', sensor_code, msg_id FROM sensor_feed
)
WHERE lot_code IS NOT NULL AND sensor_code IS NOT NULL GROUP BY ALL HAVING n_rows > 1
"""


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lot feed messages with an invalid pass/fail label."""
    return checks.check_domain(read_table(spark, data_dir, LOT_FEED))


INVALID_LABELS_SQL = """
SELECT DISTINCT msg_id, lot_code, pass_fail, received_at FROM lot_feed WHERE pass_fail NOT IN (-1, 1)
"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lot and sensor codes in the reading feed with no match in the stored tables or their feeds."""
    return checks.check_foreign_key(
        read_feeds(spark, data_dir), *read_tables(spark, data_dir, SENSORS, LOTS)
    )


ORPHAN_CODES_SQL = """
SELECT column_name, code, count(DISTINCT msg_id) AS n_messages, min(received_at) AS first_received
FROM (
    SELECT 'lot_code' AS column_name, lot_code AS code, msg_id, received_at
    FROM reading_feed ANTI JOIN lots USING (lot_code) ANTI JOIN lot_feed USING (lot_code)
    UNION ALL
    SELECT 'sensor_code', sensor_code, msg_id, received_at
    FROM reading_feed ANTI JOIN sensors USING (sensor_code) ANTI JOIN sensor_feed USING (sensor_code)
)
WHERE code IS NOT NULL GROUP BY ALL
"""


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed strings that exceed their column's maximum length."""
    return checks.check_length(read_feeds(spark, data_dir))


LENGTH_VIOLATIONS_SQL = f"""
WITH {_FIELDS_CTE}
SELECT DISTINCT table_name, msg_id, column_name, length(content) AS actual_length,
       CASE column_name WHEN 'sensor_name' THEN 100 WHEN 'process_step' THEN 50 ELSE 20 END::BIGINT
           AS max_length
FROM fields WHERE actual_length > max_length
"""


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve incoming readings' business keys to surrogate keys, with a status explaining failed lookups."""
    resolved = keys.resolve_keys(
        *read_tables(spark, data_dir, READING_FEED, SENSORS, LOTS)
    )
    return resolved.select("msg_id", "lot_id", "sensor_id", "value", "status")


RESOLVED_READINGS_SQL = """
SELECT DISTINCT msg_id, lot_id, sensor_id, if(isnan(value), NULL, value) AS value,
       if(lot_id IS NULL, 'unknown_lot', if(sensor_id IS NULL, 'unknown_sensor', 'ok')) AS status
FROM reading_feed LEFT JOIN lots USING (lot_code) LEFT JOIN sensors USING (sensor_code)
"""


def audit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each schema rule in the stored tables."""
    return audit.audit(read_model(spark, data_dir))


def _duplicate_key_sql(*key_columns: str) -> str:
    not_null_condition = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    return f"{not_null_condition} AND count(*) OVER (PARTITION BY {', '.join(key_columns)}) > 1"


def _orphan_key_sql(table: str, column: str) -> str:
    return f"NOT EXISTS (FROM {table} other WHERE other.{column} = t.{column})"


_AUDIT_RULES = {
    "sensors": {
        "null": "sensor_id || sensor_code || sensor_name || process_step IS NULL",
        "repeated_id": _duplicate_key_sql("sensor_id"),
        "repeated_key": _duplicate_key_sql("sensor_code"),
        "length": "len(sensor_code) > 20 OR len(unit) > 20 OR len(process_step) > 50 OR len(sensor_name) > 100",
        "unread": _orphan_key_sql("sensor_data", "sensor_id"),
    },
    "lots": {
        "null": "lot_id || lot_code || measure_time || pass_fail IS NULL",
        "repeated_id": _duplicate_key_sql("lot_id"),
        "repeated_key": _duplicate_key_sql("lot_code"),
        "length": "len(lot_code) > 20",
        "unread": _orphan_key_sql("sensor_data", "lot_id"),
        "label": "pass_fail NOT IN (-1, 1)",
    },
    "sensor_data": {
        "null": "id IS NULL OR lot_id IS NULL OR sensor_id IS NULL OR measure_time IS NULL",
        "repeated_id": _duplicate_key_sql("id"),
        "repeated_key": _duplicate_key_sql("lot_id", "sensor_id"),
        "orphan": f"lot_id IS NOT NULL AND {_orphan_key_sql('lots', 'lot_id')}"
        f" OR sensor_id IS NOT NULL AND {_orphan_key_sql('sensors', 'sensor_id')}",
        "time_copy": "EXISTS (FROM lots WHERE lot_id = t.lot_id AND measure_time <> t.measure_time)",
    },
}

MODEL_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS n_rows,"
    f" count(*) FILTER (caught) AS n_found FROM (SELECT {predicate} AS caught FROM {table} t)"
    for table, rules in _AUDIT_RULES.items()
    for rule, predicate in rules.items()
)
