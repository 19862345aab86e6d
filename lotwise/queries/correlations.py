"""Queries for sensor correlation, redundancy and imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import correlations
from lotwise.queries.shared import VALUES_CTE
from lotwise.schema import READINGS, SENSORS
from lotwise.sources.tables import read_tables

_PAIRS_CTE = f"""{VALUES_CTE}, pairs AS (
    SELECT a.sensor_code AS sensor_a, b.sensor_code AS sensor_b, count(*) AS n_lots,
           corr(a.value, b.value) AS correlation, regr_slope(a.value, b.value) AS slope,
           avg(a.value) AS mean_a, avg(b.value) AS mean_b
    FROM vals a JOIN vals b ON a.lot_id = b.lot_id AND a.sensor_id <> b.sensor_id
    GROUP BY ALL HAVING n_lots >= 30 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)"""


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensor pairs with an absolute correlation of at least 0.7."""
    return correlations.sensor_correlations(
        *read_tables(spark, data_dir, SENSORS, READINGS)
    )


SENSOR_CORRELATIONS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT sensor_a, sensor_b, n_lots, correlation FROM pairs
WHERE sensor_a < sensor_b AND abs(correlation) >= 0.7
"""


def redundant_sensor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated sensors and select one representative per group."""
    return correlations.group_redundant_sensors(
        *read_tables(spark, data_dir, SENSORS, READINGS)
    )


REDUNDANT_SENSOR_GROUPS_SQL = f"""
WITH RECURSIVE {_PAIRS_CTE}, links AS MATERIALIZED (
    SELECT sensor_a, sensor_b FROM pairs WHERE abs(correlation) >= 0.9
), reach AS (
    SELECT sensor_code, sensor_code AS other FROM sensors
    UNION
    SELECT sensor_code, sensor_b FROM reach JOIN links ON other = sensor_a
), sizes AS (
    SELECT sensor_code AS other, count(*) AS n FROM vals GROUP BY ALL
)
SELECT sensor_code, min(other) AS group_code, count(*) AS group_size,
       sensor_code = first(other ORDER BY n DESC, other) AS is_kept
FROM reach LEFT JOIN sizes USING (other) GROUP BY sensor_code
"""


def missing_reading_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing readings from a correlated sensor's value for the same lot, falling back to the mean."""
    return correlations.impute_missing_readings(
        *read_tables(spark, data_dir, SENSORS, READINGS)
    )


MISSING_READING_ESTIMATES_SQL = f"""
WITH {_PAIRS_CTE}, gaps AS (
    SELECT lot_id, sensor_code FROM sensor_data JOIN sensors USING (sensor_id) WHERE value IS NULL
), best AS (
    SELECT gaps.*, sensor_b AS source_code, mean_a + slope * (value - mean_b) AS fitted
    FROM gaps JOIN pairs ON sensor_a = gaps.sensor_code AND abs(correlation) >= 0.7
    JOIN vals ON vals.lot_id = gaps.lot_id AND vals.sensor_code = sensor_b
    QUALIFY 1 = row_number() OVER (
        PARTITION BY gaps.lot_id, sensor_a ORDER BY round(abs(correlation), 6) DESC, sensor_b
    )
)
SELECT lot_id, sensor_code, source_code, coalesce(fitted, mean) AS estimate
FROM gaps LEFT JOIN best USING (lot_id, sensor_code)
LEFT JOIN (SELECT sensor_code, avg(value) AS mean FROM vals GROUP BY ALL) USING (sensor_code)
"""
