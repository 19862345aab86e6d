"""Tests that merging a batch too large to broadcast still shuffles few existing readings."""

from __future__ import annotations

import pytest

from lotwise import Warehouse
from lotwise.jobs import merging
from lotwise.operators.readings import denormalize_readings
from lotwise.plans import joins
from lotwise.queries.changes import READINGS_AFTER_DELIVERIES_SQL
from lotwise.schema import LOT_FEED, READING_FEED
from lotwise.sources.tables import read_feeds
from tests.regular import LATE, N_LOTS, N_READINGS, generate_dense_tables
from tests.support import (
    assert_matches_sql,
    assert_same_frames,
    event_log,
    get_shuffle_records_read,
    get_task_metrics,
    write_data_dir,
)


def test_merge_rewrites_readings_once_and_limits_shuffle(
    spark, tmp_path, no_broadcasts, small_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_LISTED_IDS", 1)
    monkeypatch.setattr(joins, "MAX_LISTED_RANGES", 1)
    feeds = {
        LOT_FEED: [(lot, f"L{lot}", LATE, 1, LATE) for lot in range(0, N_LOTS, 150)],
        READING_FEED: [
            (lot, f"L{lot}", "S3", -1.0, LATE, LATE) for lot in range(0, N_LOTS, 100)
        ],
    }
    input_dir = write_data_dir(tmp_path / "in", generate_dense_tables() | feeds)
    with event_log(spark) as events:
        merged = merging.merge_feeds(
            Warehouse.copy_of(spark, input_dir, str(tmp_path / "fab")),
            read_feeds(spark, input_dir),
        )
    assert_matches_sql(
        denormalize_readings(merged.model()), input_dir, READINGS_AFTER_DELIVERIES_SQL
    )
    assert (
        sum(get_task_metrics(events, "Output Metrics", "Records Written"))
        < 1.5 * N_READINGS
    )
    assert sum(get_shuffle_records_read(events)) < N_READINGS / 10


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_sparse_join_matches_plain_join_with_bitmap_collisions(
    spark, no_broadcasts, monkeypatch, how, kind
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 3)
    df = spark.range(2000).selectExpr(f"{kind}(nullif(id % 900 - 400, 7)) AS key", "id")
    lookup_df = spark.range(60).selectExpr(
        f"{kind}(nullif(id % 50 * 23 - 500, 6)) AS key", "id AS payload"
    )
    assert_same_frames(
        joins.sparse_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_pushdown_filter_merges_nearby_ids_into_ranges(spark):
    ids = spark.range(0, 2**16, 7).union(spark.range(2**18, 2**18 + 2**16, 7))
    condition = joins.build_pushdown_filter(ids, "id")
    assert str(condition).count(">=") == 2
    assert (
        ids.filter(~condition).isEmpty()
        and spark.range(2**16, 2**18).filter(condition).isEmpty()
    )
