"""Tests for the catalog, the clustered layout and report exports."""

from __future__ import annotations

import csv
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lotwise import Warehouse, read_model, read_table
from lotwise.jobs import loading
from lotwise.operators import health, statistics, tracking, yields
from lotwise.queries.tracking import READINGS_BY_STATUS
from lotwise.schema import LOTS, READINGS, SENSORS, WIDE_LINES
from lotwise.sources import catalog, exports
from lotwise.sources.layout import CLUSTERED_TABLES, ClusteredTables, cluster_new_files
from tests.awkward import FIRST_LOT_ID, DST_GAP_TIME
from tests.regular import N_LOTS, N_READINGS, generate_dense_tables
from tests.support import (
    assert_same_frames,
    physical_plan,
    scanned_rows,
    collect_sorted_tuples,
    write_data_dir,
)


def exported(path: Path) -> list[list[str]]:
    return list(csv.reader(path.read_text(encoding="utf-8").splitlines()))


def count_scanned_files(df) -> int:
    return (
        df._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .selectedPartitions()
        .totalNumberOfFiles()
    )


def test_views_match_operators_and_reflect_table_changes(spark, awkward, tmp_path):
    model = read_model(spark, awkward)
    for _ in range(2):
        catalog.create_model(model, str(tmp_path), "views_test")
    assert_same_frames(
        spark.table("views_test.v_lot_full"), tracking.get_lot_status(model.lots)
    )
    assert_same_frames(
        spark.table("views_test.v_yield_by_day"), yields.compute_daily_yield(model.lots)
    )
    assert_same_frames(
        spark.table("views_test.v_sensor_stats"), statistics.sensor_stats(model)
    )
    assert spark.catalog.getTable("views_test.lots").description
    assert all(
        column.description for column in spark.catalog.listColumns("views_test.lots")
    )

    spark.sql(
        "INSERT INTO views_test.lots VALUES (1, 'LATE', TIMESTAMP_NTZ '2020-01-01', 1, false, NULL)"
    )
    assert spark.table("views_test.v_yield_by_day").tail(1)[0][1:] == (1, 0, 1, 0.0)


def test_bucketed_tables_join_and_group_by_lot_without_a_shuffle(
    spark, awkward, tmp_path, no_broadcasts
):
    catalog.create_model(
        read_model(spark, awkward), str(tmp_path), "bucket_test", lot_buckets=3
    )
    _, lots, readings = catalog.read_catalog_model(spark, "bucket_test")
    assert "Exchange" not in physical_plan(health.count_readings_by_lot(lots, readings))


def test_create_model_does_not_drop_existing_managed_table(spark, empty, tmp_path):
    spark.sql("CREATE DATABASE managed_test")
    spark.range(3).write.saveAsTable("managed_test.lots")
    with pytest.raises(ValueError, match="would delete data"):
        catalog.create_model(read_model(spark, empty), str(tmp_path), "managed_test")
    assert spark.table("managed_test.lots").count() == 3


def test_sql_parameters_are_safe_from_injection(spark, awkward):
    model = read_model(spark, awkward)
    malicious_params = {
        "status": "FAIL' OR '1'='1",
        "start": datetime(2000, 1, 1),
        "end": datetime(2030, 1, 1),
    }
    assert catalog.run_sql(model, READINGS_BY_STATUS, malicious_params).collect() == []
    result_df = catalog.run_sql(
        model, "SELECT :time, :text", {"time": DST_GAP_TIME, "text": "\\'; --"}
    )
    assert tuple(result_df.first()) == (DST_GAP_TIME, "\\'; --")


def test_clustering_preserves_rows_and_enables_file_skipping(spark, awkward, tmp_path):
    model = read_model(spark, awkward)
    clustered = ClusteredTables.write(model, str(tmp_path))
    for rewritten, original in zip(read_model(spark, str(tmp_path)), model):
        assert_same_frames(rewritten, original)

    time = F.col("measure_time").cast("string")
    lookups = [
        (clustered.readings_of_lot(FIRST_LOT_ID), F.col("lot_id") == FIRST_LOT_ID),
        (clustered.readings_of_sensor(9), F.col("sensor_id") == 9),
        (
            clustered.between(READINGS, "2008-07-30", "2008-08-03"),
            (time >= "2008-07-30") & (time < "2008-08-03"),
        ),
    ]
    for result_df, condition in lookups:
        assert_same_frames(result_df, model.readings.filter(condition))
        assert (
            0
            < count_scanned_files(result_df)
            < count_scanned_files(clustered.model().readings) / 2
        )


def test_export_prevents_path_traversal_and_overwrite(spark, tmp_path):
    path = exports.export_report(spark.range(1), str(tmp_path), "../a/b")
    assert Path(path).parent == tmp_path and Path(path).is_file()
    with pytest.raises(Exception, match="already exists"):
        exports.export_report(spark.range(1), str(tmp_path), "../a/b")


def test_report_replacement_is_atomic_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    exports.export_report(spark.range(1), str(tmp_path), "ids")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        exports.export_report(
            spark.range(3).selectExpr("1 div (2 - id) AS id"),
            str(tmp_path),
            "ids",
            replace=True,
        )
    assert exported(tmp_path / "ids.csv") == [["id"], ["0"]]
    exports.export_report(spark.range(5, 7), str(tmp_path), "ids", replace=True)
    assert collect_sorted_tuples(exports.read_report(spark, str(tmp_path), "ids")) == [
        ("5", 1),
        ("6", 2),
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["ids.csv", "notes.txt"]


def test_wide_export_escapes_only_commas_and_newlines_and_reports_data_loss(
    spark, tmp_path
):
    codes = ["S+1", "S%2C", 'a"b\\c', "tab\t|", "x,y\r\n", ""]
    lots = [
        (1, "A", datetime(2008, 1, 1), -1),
        (2, "B", datetime(2008, 1, 1, 0, 0, 0, 1), 1),
    ]
    sensors = [
        (sensor_id, code, "name", "step") for sensor_id, code in enumerate(codes)
    ]
    model = read_model(
        spark, write_data_dir(tmp_path / "in", {SENSORS: sensors, LOTS: lots})
    )
    assert exports.export_wide(model, str(tmp_path / "out")) == (1, 1)
    (file,) = (tmp_path / "out").glob("*.csv")
    assert (
        file.read_bytes().split(b"\n")[0]
        == b'Time,S+1,S%2C,a"b\\c,tab\t|,x%2Cy%0D%0A,,Pass/Fail'
    )
    profile = exports.profile_wide(model.sensors, str(tmp_path / "out"))
    assert collect_sorted_tuples(profile, "column_no", "sensor_code") == list(
        enumerate(codes, start=1)
    )


def test_lot_lookup_finds_readings_outside_lot_month(spark, tmp_path):
    times = [datetime(2008, 1, 31, 23, 59), datetime(2008, 2, 1)]
    tables = {
        LOTS: [(1, "A", times[1], -1)],
        READINGS: [(n, 1, n, 0.5, time) for n, time in enumerate(times)],
    }
    clustered = ClusteredTables.write(
        read_model(spark, write_data_dir(tmp_path / "in", tables)),
        str(tmp_path / "out"),
    )
    assert collect_sorted_tuples(clustered.readings_of_lot(1), "measure_time") == [
        (time,) for time in times
    ]


def test_lookups_include_appended_rows_and_only_new_files_are_clustered(
    spark, awkward, tmp_path
):
    ClusteredTables.write(read_model(spark, awkward), str(tmp_path / "clustered"))
    warehouse = Warehouse.copy_of(
        spark, str(tmp_path / "clustered"), str(tmp_path / "fab"), CLUSTERED_TABLES
    )
    old_files = set(warehouse.read(READINGS).inputFiles())
    loading.load_lines(warehouse, read_table(spark, awkward, WIDE_LINES), append=True)
    appended = warehouse.snapshot()
    draft = warehouse.draft()
    cluster_new_files(draft)
    clustered = draft.publish()
    assert old_files < set(clustered.read(READINGS).inputFiles())

    readings = appended.read(READINGS)
    last_lot_id = appended.last_id(LOTS)
    for tables in map(ClusteredTables.of_snapshot, (appended, clustered)):
        lookups = [
            (tables.readings_of_lot(last_lot_id), F.col("lot_id") == last_lot_id),
            (tables.readings_of_sensor(1), F.col("sensor_id") == 1),
            (
                tables.between(READINGS, "2009-01-01", "2009-01-02"),
                F.col("measure_time").cast("date") == "2009-01-01",
            ),
        ]
        for result_df, condition in lookups:
            assert_same_frames(result_df, readings.filter(condition))
            assert (
                0
                < count_scanned_files(result_df)
                < count_scanned_files(tables.model().readings) / 2
            )


def test_files_are_pruned_by_name_without_row_level_filter(spark, tmp_path):
    draft = Warehouse.copy_of(
        spark,
        write_data_dir(tmp_path / "in", generate_dense_tables()),
        str(tmp_path / "a b [1]"),
    ).draft()
    with scanned_rows(spark) as counts:
        cluster_new_files(draft)
    assert counts.count(N_READINGS) == 2
    result_df = ClusteredTables.of_snapshot(draft.publish()).readings_of_sensor(100)
    assert result_df.count() == N_LOTS
    assert "regexp_extract" not in physical_plan(result_df)
