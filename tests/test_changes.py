"""Tests for the results and idempotency of merges, inserts, deletes and refreshes."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lotwise import Warehouse, read_model, read_table
from lotwise.jobs import deleting, merging, refreshing
from lotwise.model import Feeds
from lotwise.operators import yields
from lotwise.operators.readings import denormalize_readings
from lotwise.schema import DELETE_REQUESTS, FEED_TABLES, LOTS, READINGS, SENSORS
from tests.support import (
    assert_same_frames,
    make_df,
    scanned_rows,
    collect_sorted_tuples,
    write_data_dir,
)


@pytest.fixture
def stored(spark, awkward, tmp_path):
    return Warehouse.copy_of(spark, awkward, str(tmp_path / "copy"))


def test_drop_unreliable_sensors_matches_report_and_is_idempotent(stored):
    after_cols = ("process_step", "sensors_after", "rows_after", "null_pct_after")
    first, second = (deleting.drop_unreliable_sensors(stored) for _ in range(2))
    assert first.filter("sensors_after < sensors_before").count() == 2
    assert collect_sorted_tuples(
        second, "process_step", "sensors_before", "rows_before", "null_pct_before"
    ) == collect_sorted_tuples(first, *after_cols)
    assert collect_sorted_tuples(second, *after_cols) == collect_sorted_tuples(
        first, *after_cols
    )


def test_daily_yield_refresh_is_idempotent(spark, awkward, warehouse):
    lots = read_table(spark, awkward, LOTS)
    for change_no in (0, 0, 1, 0, 1):
        refreshing.add_to_daily_yield(
            warehouse, change_no, lots.filter(F.col("lot_id") % 2 == change_no)
        )
    assert_same_frames(
        warehouse.read(refreshing.DAILY_YIELD), yields.compute_daily_yield(lots)
    )


def test_outlier_delete_restores_zero_stddev_and_is_idempotent(
    spark, awkward, warehouse, stored
):
    model = read_model(spark, awkward)
    requests = read_table(spark, awkward, DELETE_REQUESTS)

    def get_outlier_sensor_stats():
        return (
            refreshing.stored_sensor_stats(warehouse.snapshot())
            .filter("sensor_code = 'S011'")
            .first()
        )

    for _ in range(2):
        refreshing.add_to_sensor_stats(warehouse, 1, model)
    stats_before = get_outlier_sensor_stats()
    for change_no in (2, 2, 3):
        refreshing.remove_from_sensor_stats(
            warehouse, change_no, deleting.cascade_delete(stored, requests)
        )
    assert stats_before.std_all > 1e6
    assert get_outlier_sensor_stats()[1:] == (
        stats_before.n_values - 2,
        0,
        0.3,
        0.3,
        0.0,
    )


def test_refresh_after_scattered_deletes_scans_only_deleted_rows(
    spark, warehouse, tmp_path
):
    timestamp = datetime(2008, 1, 1)
    tables = {
        SENSORS: [(sensor, f"S{sensor}", "name", "step") for sensor in range(2)],
        LOTS: [
            (lot, f"L{lot}", timestamp, 1 if lot % 7 == 0 else -1)
            for lot in range(30_000)
        ],
        READINGS: [
            (n, n // 2, n % 2, None if n % 9 == 0 else float(n % 101), timestamp)
            for n in range(60_000)
        ],
    }
    source_warehouse = Warehouse.copy_of(
        spark, write_data_dir(tmp_path / "in", tables), str(tmp_path / "copy")
    )
    refreshing.add_to_sensor_stats(warehouse, 1, source_warehouse.model())
    after_delete = deleting.cascade_delete(
        source_warehouse, spark.range(0, 30_000, 12).toDF("lot_id")
    )
    with scanned_rows(spark) as counts:
        refreshed = refreshing.remove_from_sensor_stats(warehouse, 2, after_delete)
    assert 5_000 <= sum(counts) < 5_100

    recomputed = refreshing.add_to_sensor_stats(
        Warehouse(spark, str(tmp_path / "fresh")), 1, after_delete.model()
    )
    assert_same_frames(*map(refreshing.stored_sensor_stats, (refreshed, recomputed)))


def test_merge_ignores_stale_messages_and_defers_unmatched_readings(spark, warehouse):
    early = datetime(2008, 1, 1)
    late = datetime(2008, 1, 2)

    def merge_batch(*messages: list[tuple]) -> list[tuple]:
        version = warehouse.latest_version()
        merged = merging.merge_feeds(
            warehouse,
            Feeds(*(make_df(spark, *feed) for feed in zip(FEED_TABLES, messages))),
        )
        assert merged.version == version + 1
        return collect_sorted_tuples(denormalize_readings(merged.model()))

    readings = [(5, "A", "S", 2.0, None, late), (6, None, "S", 2.0, late, late)]
    assert merge_batch([(5, "S", "new", "CVD", None, late)], [], readings) == []
    assert collect_sorted_tuples(
        warehouse.read(merging.PENDING_READINGS), "msg_id", "status"
    ) == [(5, "unknown_lot")]
    assert collect_sorted_tuples(
        warehouse.read(merging.QUARANTINE_TABLES[READINGS]), "msg_id"
    ) == [(6,)]

    expected = [("A", "S", "CVD", 2.0, late, -1)]
    assert (
        merge_batch([], [(5, "A", late, -1, late)], [(9, "A", "S", 1.0, early, early)])
        == expected
    )
    stale = (
        [(9, "S", "old", "CMP", None, early)],
        [(4, "A", early, 1, late)],
        [(8, "A", "S", None, early, early)],
    )
    assert merge_batch(*stale) == expected
    assert warehouse.read(merging.PENDING_READINGS).isEmpty()
