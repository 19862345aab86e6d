"""Tests for streaming jobs with out-of-order batches, injected failures and restarts."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lotwise import read_model, read_table
from lotwise.jobs.loading import QUARANTINED_FILES, SKIPPED_FILES
from lotwise.queries import streams
from lotwise.schema import LOT_FEED, READING_FEED, SENSORS, Table
from lotwise.sources.tables import stream_table
from lotwise.sources.warehouse import Draft
from lotwise.streaming import files, matching, readings, verdicts
from tests.awkward import VALID_LINE, HEADER, generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    query_duckdb,
    scanned_rows,
    collect_sorted_tuples,
    write_csv_files,
)

NOON = datetime(2008, 1, 1, 12)


class FeedSimulator:
    """Simulate the lot and reading feeds by writing one Parquet file at a time."""

    def __init__(self, spark, base_dir):
        self._spark = spark
        self._folder = base_dir
        self._n_files = 0
        for table in (LOT_FEED, READING_FEED):
            (base_dir / f"{table.name}.parquet").mkdir(parents=True)

    def deliver(self, table: Table, rows: list[tuple]) -> None:
        self._n_files += 1
        pq.write_table(make_arrow_table(table, rows), self._folder / "in_transit")
        (self._folder / "in_transit").rename(
            self._folder / f"{table.name}.parquet/{self._n_files}.parquet"
        )

    def stream(self, table: Table):
        return stream_table(self._spark, str(self._folder), table)


@pytest.fixture
def inbox(spark, tmp_path):
    return FeedSimulator(spark, tmp_path / "inbox")


def run_and_crash(start_query, after_publishing: bool) -> None:
    """Fail a micro-batch just before publishing its tables, or between publishing and the checkpoint commit."""
    original_publish = Draft.publish

    def failing_publish(draft):
        if after_publishing:
            original_publish(draft)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        patch.setattr(Draft, "publish", failing_publish)
        start_query().awaitTermination()


JOBS = {
    "yield": (
        lambda inbox, sensors, warehouse: verdicts.start_daily_yield(
            inbox.stream(LOT_FEED), warehouse
        ),
        {
            verdicts.LIVE_YIELD: streams.LIVE_DAILY_YIELD_SQL,
            verdicts.YIELD_ALERTS: streams.ACTIVE_ALERTS_SQL,
        },
    ),
    "latest readings": (
        lambda inbox, sensors, warehouse: readings.start_latest_readings(
            inbox.stream(READING_FEED), warehouse
        ),
        {readings.LIVE_READINGS: streams.LATEST_READINGS_SQL},
    ),
    "step health": (
        lambda inbox, *args: readings.start_step_health(
            inbox.stream(READING_FEED), *args
        ),
        {readings.STEP_HEALTH: streams.LIVE_STEP_HEALTH_SQL},
    ),
    "alarms": (
        lambda inbox, sensors, warehouse: readings.start_limit_alarms(
            inbox.stream(READING_FEED), warehouse
        ),
        {readings.LIMIT_ALARMS: streams.LIMIT_ALARMS_SQL},
    ),
    "runs": (
        lambda inbox, sensors, warehouse: readings.start_lot_runs(
            inbox.stream(READING_FEED), warehouse
        ),
        {readings.LOT_RUNS: streams.MEASUREMENT_RUNS_SQL},
    ),
    "sensor stats": (
        lambda inbox, *args: matching.start_sensor_stats(
            *map(inbox.stream, (READING_FEED, LOT_FEED)), *args
        ),
        {matching.LIVE_SENSOR_STATS: streams.LIVE_SENSOR_STATS_SQL},
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_order_batching_and_crashes_do_not_change_the_result(
    spark, awkward, inbox, warehouse, job
):
    start_job, sql_by_table = JOBS[job]
    model = read_model(spark, awkward)
    tables = generate_edge_case_tables()
    readings.set_alarm_limits(warehouse, model)
    feeds = {
        feed: random.Random(3).sample(tables[feed], len(tables[feed]))
        for feed in (LOT_FEED, READING_FEED)
    }

    def start_query():
        return start_job(inbox, model.sensors, warehouse)

    for batch in range(3):
        for feed, rows in feeds.items():
            inbox.deliver(feed, rows[batch::3])
        if batch < 2:
            run_and_crash(start_query, after_publishing=batch == 0)
        start_query().awaitTermination()

    for table, sql in sql_by_table.items():
        expected = query_duckdb(awkward, sql)
        assert_same_rows(
            warehouse.read(table).select(*expected.schema.names).toArrow(), expected
        )


def test_correction_withdraws_alert_in_running_stream(inbox, warehouse):
    next_day = NOON + timedelta(days=1)
    inbox.deliver(LOT_FEED, [(1, "A", NOON, -1, NOON), (2, "B", next_day, 1, next_day)])
    query = verdicts.start_daily_yield(
        inbox.stream(LOT_FEED), warehouse, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_tuples(warehouse.read(verdicts.YIELD_ALERTS)) == [
            (date(2008, 1, 2), 50.0, 100.0, -50.0)
        ]
        inbox.deliver(LOT_FEED, [(3, "B", NOON, 1, next_day)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(warehouse.read(verdicts.LIVE_YIELD)) == [
        (date(2008, 1, 1), 2, 1, 1, 50.0)
    ]
    assert warehouse.read(verdicts.YIELD_ALERTS).isEmpty()
    assert collect_sorted_tuples(
        warehouse.read(verdicts.ALERT_HISTORY), "version", "change"
    ) == [(1, "raised"), (2, "withdrawn")]


def test_stream_periodically_compacts_small_files(inbox, warehouse, monkeypatch):
    monkeypatch.setattr("lotwise.streaming.runner.BATCHES_PER_COMPACTION", 3)
    for batch in range(3):
        inbox.deliver(
            READING_FEED,
            [
                (10 * batch + i, f"LOT{batch}", f"S{i}", 1.0, NOON, NOON)
                for i in range(10)
            ],
        )
        readings.start_latest_readings(
            inbox.stream(READING_FEED), warehouse
        ).awaitTermination()
    live_readings = warehouse.read(readings.LIVE_READINGS)
    assert (live_readings.count(), len(live_readings.inputFiles())) == (30, 1)


def test_late_message_merges_two_runs(inbox, warehouse):
    def ingest_and_get_run_sizes(*minutes: int) -> list[tuple]:
        inbox.deliver(
            READING_FEED,
            [(m, "A", None, 1.0, NOON + timedelta(minutes=m), NOON) for m in minutes],
        )
        readings.start_lot_runs(
            inbox.stream(READING_FEED), warehouse
        ).awaitTermination()
        return collect_sorted_tuples(warehouse.read(readings.LOT_RUNS), "n_messages")

    assert ingest_and_get_run_sizes(0, 60) == [(1,), (1,)]
    assert ingest_and_get_run_sizes(30) == [(3,)]


def test_corrected_verdict_removes_outlier_from_mean_without_precision_loss(
    spark, sample, inbox, warehouse
):
    def refresh_sensor_stats() -> list[tuple]:
        feeds = map(inbox.stream, (READING_FEED, LOT_FEED))
        matching.start_sensor_stats(
            *feeds, read_table(spark, sample, SENSORS), warehouse
        ).awaitTermination()
        return collect_sorted_tuples(warehouse.read(matching.LIVE_SENSOR_STATS))

    inbox.deliver(
        READING_FEED,
        [(1, "A", "S001", 0.25, NOON, NOON), (2, "B", "S001", 1e30, NOON, NOON)],
    )
    assert refresh_sensor_stats() == [("S001", 0, 0, 2, None, None)]
    inbox.deliver(LOT_FEED, [(1, "A", NOON, -1, NOON), (2, "B", NOON, -1, NOON)])
    assert refresh_sensor_stats() == [("S001", 2, 0, 0, 5e29, None)]
    inbox.deliver(LOT_FEED, [(3, "B", NOON, 1, NOON)])
    assert refresh_sensor_stats() == [("S001", 1, 1, 0, 0.25, 1e30)]


def test_file_stream_loads_each_file_or_records_it_as_skipped(warehouse, tmp_path):
    def ingest_and_get_skipped(lines_by_file: dict[str, list[str]]) -> list[tuple]:
        files.start_file_loader(
            write_csv_files(tmp_path / "landing", lines_by_file), warehouse
        ).awaitTermination()
        return collect_sorted_tuples(warehouse.read(SKIPPED_FILES))

    names = ("_b.csv", "c.Csv", "day=1/lots.csv", "day=2/lots.csv")
    assert ingest_and_get_skipped(dict.fromkeys(names, [HEADER, VALID_LINE])) == [
        ("_b.csv", "hidden")
    ]
    assert ingest_and_get_skipped({"c.Csv": [HEADER, VALID_LINE, VALID_LINE]}) == [
        ("_b.csv", "hidden"),
        ("c.Csv", "changed"),
    ]
    assert collect_sorted_tuples(
        files.get_loaded_lots(warehouse.snapshot()), "file_name"
    ) == [(name,) for name in names[1:]]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("yield", verdicts.LIVE_VERDICTS),
        ("latest readings", readings.LIVE_READINGS),
        ("runs", readings.LOT_RUNS),
        ("sensor stats", matching.TEST_SUMS),
    ],
    ids=lambda value: getattr(value, "name", None),
)
def test_small_batch_scans_few_rows_of_large_table_and_rewrites_no_files(
    spark, sample, inbox, warehouse, job, table
):
    def ingest_batch(first_msg_id: int, lot_numbers: list[int], verdict: int) -> None:
        messages = list(
            enumerate((f"LOT{lot:06d}" for lot in lot_numbers), first_msg_id)
        )
        inbox.deliver(
            LOT_FEED, [(msg_id, code, NOON, verdict, NOON) for msg_id, code in messages]
        )
        inbox.deliver(
            READING_FEED,
            [(msg_id, code, "S001", 1.0, NOON, NOON) for msg_id, code in messages],
        )
        JOBS[job][0](
            inbox, read_table(spark, sample, SENSORS), warehouse
        ).awaitTermination()

    ingest_batch(0, list(range(50_000)), -1)
    initial_files = set(warehouse.read(table).inputFiles())
    # The batch is 1% of the table size: new lots, updates to recent lots and a few scattered corrections.
    with scanned_rows(spark) as counts:
        ingest_batch(10**6, [*range(49_800, 50_290), *range(0, 49_000, 4_900)], 1)
    assert max(counts) < 2_500
    assert initial_files < set(warehouse.read(table).inputFiles())
    assert warehouse.read(table).select("lot_code").distinct().count() == 50_290
