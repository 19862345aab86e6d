"""Queries that check readings against their specification limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import specifications
from lotwise.queries.shared import stddev_sql
from lotwise.schema import READINGS, SENSOR_LIMITS, SENSORS
from lotwise.sources.tables import read_model, read_table, read_tables

_EFFECTIVE_LIMITS_CTES = """revisions AS (
    SELECT DISTINCT sensor_id, sensor_code, valid_from, if(isfinite(lower_spec), lower_spec, NULL) AS low,
           if(isfinite(upper_spec), upper_spec, NULL) AS high, coalesce(low > high, false) AS is_inverted
    FROM sensor_limits JOIN sensors USING (sensor_id)
), in_force AS (
    SELECT r.*, lot_id, value, coalesce(value < low OR value > high, false) AS is_outside
    FROM sensor_data d ASOF JOIN revisions r ON d.sensor_id = r.sensor_id AND measure_time >= valid_from
)"""


def sensor_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cp and Cpk per sensor for the effective period of each spec limit revision."""
    return specifications.compute_process_capability(
        *read_tables(spark, data_dir, SENSORS, READINGS, SENSOR_LIMITS)
    )


CAPABILITY_SQL = f"""
WITH {_EFFECTIVE_LIMITS_CTES}, figures AS (
    SELECT sensor_id, valid_from, count(*) AS n, count(*) FILTER (is_outside) AS outside, avg(value) AS mean_val,
           {stddev_sql("value")} AS stddev_val
    FROM in_force WHERE isfinite(value) GROUP BY ALL
)
SELECT sensor_code, valid_from, low AS lower_spec, high AS upper_spec, coalesce(n, 0) AS n_values,
       coalesce(outside, 0) AS n_outside, mean_val, stddev_val,
       if(is_inverted, NULL, (high - low) / (6 * nullif(stddev_val, 0))) AS cp,
       if(is_inverted, NULL, least(high - mean_val, mean_val - low) / (3 * nullif(stddev_val, 0))) AS cpk
FROM revisions LEFT JOIN figures USING (sensor_id, valid_from)
"""


def lot_spec_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's pass/fail label and its disposition under the spec limits effective at measurement time."""
    return specifications.assign_lot_dispositions(
        read_model(spark, data_dir), read_table(spark, data_dir, SENSOR_LIMITS)
    )


LOT_DISPOSITIONS_SQL = f"""
WITH {_EFFECTIVE_LIMITS_CTES}, checked AS (
    FROM in_force WHERE value IS NOT NULL AND coalesce(low, high) IS NOT NULL AND NOT is_inverted
)
SELECT lot_code, pass_fail, count(value) AS n_checked, count(*) FILTER (is_outside) AS n_outside,
       coalesce(string_agg(sensor_code, ',' ORDER BY sensor_code) FILTER (is_outside), '') AS outside_sensors,
       CASE WHEN n_outside > 0 THEN 'hold' WHEN n_checked = 0 THEN 'unchecked' ELSE 'release' END AS disposition
FROM lots LEFT JOIN checked USING (lot_id) GROUP BY lot_code, pass_fail
"""
