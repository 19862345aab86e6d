"""Sensor metric boundary cases, and brute-force checks of analyses that SQL cannot express."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotwise import Model, read_model
from lotwise.operators import (
    correlations,
    health,
    histories,
    separation,
    sketches,
    statistics,
    tracking,
)
from lotwise.operators.pair_sums import compute_pair_sums
from lotwise.operators.limits import compute_robust_limits
from lotwise.operators.readings import compute_baselines, get_readings_for_lots
from lotwise.queries.failures import SENSOR_FAIL_THRESHOLDS_SQL
from lotwise.queries.shared import VALUES_CTE
from lotwise.schema import LOTS, READINGS, SENSORS
from tests.regular import N_READINGS, generate_dense_tables
from tests.support import (
    assert_matches_sql,
    assert_same_frames,
    assert_same_rows,
    query_duckdb,
    event_log,
    make_df,
    physical_plan,
    scanned_rows,
    get_shuffle_records_read,
    collect_sorted_tuples,
    write_data_dir,
)

NOON = datetime(2008, 1, 1, 12)


def make_model(spark, *series: list, failing: tuple[int, ...] = ()) -> Model:
    """Build a model with a single process step, one sensor per series and one lot per series index."""
    sensors = [(s, f"S{s + 1:03d}", "Gauge", "CVD") for s in range(len(series))]
    lots = [
        (i, f"LOT{i:05d}", NOON, 1 if i in failing else -1)
        for i in range(max(map(len, series)))
    ]
    readings = [
        (s * 10**6 + i, i, s, x, NOON)
        for s, values in enumerate(series)
        for i, x in enumerate(values)
    ]
    return Model(
        make_df(spark, SENSORS, sensors),
        make_df(spark, LOTS, lots),
        make_df(spark, READINGS, readings),
    )


def make_sensor_counts(spark, *nulls_and_totals: tuple[int, int]):
    model = make_model(
        spark,
        *(
            [None] * n_nulls + [0.0] * (n_rows - n_nulls)
            for n_nulls, n_rows in nulls_and_totals
        ),
    )
    return health.count_readings_by_sensor(model.sensors, model.readings)


def load_sensor_histories(data_dir: str):
    sql = f"WITH {VALUES_CTE} SELECT sensor_code, measure_time, value FROM vals ORDER BY measure_time, lot_id"
    return query_duckdb(data_dir, sql).to_pandas().groupby("sensor_code")


def test_null_threshold_uses_rounded_rate_and_step_health_uses_exact_rate(spark):
    counts = make_sensor_counts(spark, (12_501, 25_000), (1, 2))
    assert health.filter_above_null_threshold(counts).collect() == []
    assert collect_sorted_tuples(
        health.step_health(counts), "unreliable_sensors", "total_sensors"
    ) == [(1, 2)]


def test_step_avg_null_rate_rounds_half_up_with_repeating_decimals(spark):
    counts = make_sensor_counts(spark, (1, 3), (1, 3), (1, 3), (1, 5000))
    assert collect_sorted_tuples(health.step_health(counts), "avg_null_pct") == [
        (25.01,)
    ]


def test_exactly_80_percent_null_is_not_bad_and_total_includes_sensors_without_readings(
    spark,
):
    assert collect_sorted_tuples(
        health.count_bad_sensors_by_step(
            make_sensor_counts(spark, (4, 5), (5, 6), (0, 0))
        )
    ) == [("CVD", 1, 3, 33.33)]


def test_gap_rankings_round_at_different_stages(spark):
    model = make_model(spark, [1.00006, 0.00004], failing=(1,))
    assert statistics.rank_by_pass_fail_gap(model).first().abs_diff == 1.0
    assert (
        statistics.rank_by_gap_from_stats(statistics.sensor_stats(model)).first().delta
        == 1.0001
    )


def test_cv_is_ranked_before_rounding(spark):
    sensors, _, readings = make_model(
        spark, [1 - 0.10001, 1, 1 + 0.10001], [1 - 0.10004, 1, 1 + 0.10004]
    )
    ranked = statistics.get_top_cv_per_step(sensors, readings)
    assert collect_sorted_tuples(ranked, "cv_rank", "sensor_code", "cv") == [
        (1, "S002", 0.1),
        (2, "S001", 0.1),
    ]


def test_cv_of_single_value_zero_mean_and_constant_sensors(spark):
    sensors, _, readings = make_model(spark, [5.0], [-1.0, 1.0], [0.1] * 999)
    cv_df = statistics.compute_sensor_cv(sensors, readings.repartition(7))
    assert collect_sorted_tuples(cv_df, "sensor_code", "cv") == [
        ("S001", None),
        ("S002", None),
        ("S003", 0.0),
    ]


def test_lot_code_is_safe_from_sql_injection(spark, sample):
    assert (
        tracking.lot_readings(read_model(spark, sample), "x' OR '1'='1").collect() == []
    )


def test_lot_readings_pushes_lot_id_filter_down_to_both_scans(spark, sample):
    plan = physical_plan(tracking.lot_readings(read_model(spark, sample), "LOT00001"))
    assert plan.count("EqualTo(lot_id,") == 2


@pytest.mark.parametrize(
    ("chosen", "pushed"),
    [
        ("lot_id < 9", "In(lot_id"),
        ("lot_code > 'LOT05000'", "GreaterThanOrEqual(lot_id"),
    ],
)
def test_lot_ids_are_pushed_down_to_readings_scan(
    spark, sample, chosen, pushed, monkeypatch
):
    monkeypatch.setattr("lotwise.plans.joins.MAX_LISTED_IDS", 2_000)
    _, lots, readings = read_model(spark, sample)
    lot_ids = lots.where(chosen).select("lot_id")
    assert pushed in physical_plan(get_readings_for_lots(lot_ids, readings))
    assert_same_frames(
        get_readings_for_lots(lot_ids, readings), readings.join(lot_ids, "lot_id")
    )


def test_null_rates_prune_readings_scan_to_two_columns(spark, sample):
    sensors, _, readings = read_model(spark, sample)
    plan = physical_plan(
        health.get_null_rates(health.count_readings_by_sensor(sensors, readings))
    )
    assert "ReadSchema: struct<sensor_id:bigint,value:double>" in plan


@pytest.mark.parametrize(("alpha", "sigmas"), [(0.2, 1.0), (0.001, 0.02)])
def test_ewma_drift_matches_reference_loop(spark, data_dir, alpha, sigmas):
    expected = []
    for code, history in load_sensor_histories(data_dir):
        values = history.value.to_numpy()
        if len(values) < 30 or values.min() == values.max():
            continue
        mean = values.mean()
        limit = sigmas * values.std(ddof=1)
        alarms = []
        ewma = mean
        for value, time in zip(values, history.measure_time):
            ewma = alpha * value + (1 - alpha) * ewma
            if abs(ewma - mean) > limit:
                alarms.append(time)
        alarm_range = min(alarms, default=None), max(alarms, default=None)
        expected.append((code, len(values), len(alarms), *alarm_range, ewma))

    sensors, _, readings = read_model(spark, data_dir)
    actual = histories.compute_ewma_drift(sensors, readings, alpha, sigmas).toArrow()
    expected_rows = [dict(zip(actual.schema.names, row)) for row in expected]
    assert_same_rows(
        actual, pa.Table.from_pylist(expected_rows, actual.schema), slack=1e-6
    )


def test_separation_and_correlation_are_invariant_to_large_offset(spark, awkward):
    sensors, lots, readings = read_model(spark, awkward)
    # Multiples of 1/1024 stay exactly representable after the offset, so any difference comes from the query.
    quantized = readings.where("sensor_id <= 10").withColumn(
        "value", F.rint(F.col("value") * 1024) / 1024
    )
    shifted = quantized.withColumn("value", F.col("value") + 1e12)
    assert_same_frames(
        *(
            separation.compute_class_separation(Model(sensors, lots, df))
            for df in (shifted, quantized)
        )
    )
    assert_same_frames(
        *(correlations.sensor_correlations(sensors, df) for df in (shifted, quantized))
    )


def test_pair_sums_are_independent_of_tile_size(spark, awkward):
    readings = read_model(spark, awkward).readings
    baselines = compute_baselines(readings)
    assert_same_frames(
        compute_pair_sums(readings, baselines, tile=4),
        compute_pair_sums(readings, baselines),
    )


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark, data_dir):
    sensors, _, readings = read_model(spark, data_dir)
    estimates = {
        row.sensor_code: row
        for row in sketches.estimate_sensor_quantiles(sensors, readings).collect()
    }
    histories_by_code = load_sensor_histories(data_dir)
    assert estimates.keys() == histories_by_code.groups.keys()
    for code, history in histories_by_code:
        values, row = np.sort(history.value), estimates[code]
        assert row.n_values == len(values)
        for name, quantile in sketches.QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_estimates_of_lots_with_nulls_are_within_five_percent(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """
        SELECT ['step_month', 'step', 'month', 'all'][grouping(step, month) + 1] AS grain,
               coalesce(step, 'All') AS s, coalesce(month, 'All') AS m, count(*), count(DISTINCT lot_id)
        FROM (
            SELECT process_step AS step, strftime(measure_time, '%Y-%m') AS month, lot_id
            FROM sensor_data JOIN sensors USING (sensor_id) WHERE value IS NULL
        )
        GROUP BY CUBE (step, month) ORDER BY grain, s, m
        """,
    )
    sensors, _, readings = read_model(spark, data_dir)
    estimated = collect_sorted_tuples(
        sketches.estimate_lots_with_nulls(sensors, readings)
    )
    for (*group, estimate), row in zip(estimated, exact.to_pylist(), strict=True):
        *expected_group, n_lots = row.values()
        assert group == expected_group and abs(estimate - n_lots) <= max(
            3, 0.05 * n_lots
        )


def test_sampled_null_rates_are_deterministic_and_within_tolerance(spark, data_dir):
    sensors, _, readings = read_model(spark, data_dir)
    sampled = collect_sorted_tuples(sketches.estimate_null_rates(sensors, readings))
    assert sampled == collect_sorted_tuples(
        sketches.estimate_null_rates(sensors, readings.repartition(5))
    )
    exact = collect_sorted_tuples(
        health.count_readings_by_sensor(sensors, readings),
        "sensor_code",
        "n_rows",
        "n_nulls",
    )
    for (_, n_sampled, estimate), (_, n_rows, n_nulls) in zip(
        sampled, exact, strict=True
    ):
        assert abs(n_sampled - n_rows / 10) <= 2 + 2 * math.sqrt(n_rows)
        if n_sampled:
            assert abs(estimate - 100 * n_nulls / n_rows) <= 300 / math.sqrt(n_sampled)
        else:
            assert estimate is None


def test_robust_limits_scan_readings_at_most_three_times(spark, sample):
    sensors, _, readings = read_model(spark, sample)
    with scanned_rows(spark) as counts:
        compute_robust_limits(sensors, readings).collect()
    assert (
        0 < sum(count > readings.count() / 2 for count in counts if count > 10_000) <= 3
    )


def test_fail_thresholds_bound_shuffle_reads_per_task(spark, tmp_path, small_tasks):
    data_dir = write_data_dir(tmp_path, generate_dense_tables())
    with event_log(spark) as events:
        assert_matches_sql(
            separation.find_fail_thresholds(read_model(spark, data_dir)),
            data_dir,
            SENSOR_FAIL_THRESHOLDS_SQL,
        )
    assert max(get_shuffle_records_read(events)) < N_READINGS / 8
