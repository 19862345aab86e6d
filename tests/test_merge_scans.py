"""Tests that a merge updates every affected row despite scanning existing readings only once."""

from __future__ import annotations

import pytest

from lotwise import Warehouse
from lotwise.jobs import loading, merging
from lotwise.model import Feeds
from lotwise.schema import FEED_TABLES, LOTS, READINGS, SENSORS, WIDE_LINES, Table
from lotwise.sources.warehouse import Snapshot
from tests.regular import EARLY, LATE
from tests.support import make_df, collect_sorted_tuples


def deliver(warehouse: Warehouse, lots=(), readings=()) -> Snapshot:
    feeds = (
        make_df(warehouse.spark, *feed)
        for feed in zip(FEED_TABLES, ((), lots, readings))
    )
    return merging.merge_feeds(warehouse, Feeds(*feeds))


def publish_files(warehouse: Warehouse, *files: tuple[Table, list[tuple]]) -> Snapshot:
    draft = warehouse.draft()
    for table, rows in ((SENSORS, [(1, "S", "name", "step")]), *files):
        draft.append(table, make_df(warehouse.spark, table, rows).coalesce(1))
    return draft.publish()


@pytest.mark.parametrize("broadcasts", [True, False])
def test_merge_handles_duplicate_and_null_ids_consistently_across_files(
    warehouse, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    # These rows deliberately violate schema constraints: reading 1 appears in three files, once with a different lot.
    before = publish_files(
        warehouse,
        (
            LOTS,
            [
                (1, "A", EARLY, -1),
                (2, "B", EARLY, -1),
                (3, "C", EARLY, -1),
                (4, None, EARLY, -1),
            ],
        ),
        (READINGS, [(1, 1, 1, 0.5, EARLY), (None, 2, 1, 0.5, None)]),
        (READINGS, [(1, 1, 1, 7.0, EARLY)]),
        (READINGS, [(1, 4, 1, 0.5, EARLY)]),
        (READINGS, [(2, 3, 1, 0.5, EARLY), (3, None, None, 0.5, EARLY)]),
    )
    lots = [
        (1, "B", LATE, -1, LATE),
        (2, "C", EARLY, 1, LATE),
        (3, None, LATE, 1, LATE),
    ]
    keys = [(1, "A", "S"), (1, "A", "S"), (2, None, "S"), (3, "C", None)]
    merged = deliver(warehouse, lots, [(*key, 7.0, LATE, LATE) for key in keys])
    assert collect_sorted_tuples(merged.read(READINGS)) == [
        (None, 2, 1, 0.5, LATE),
        (1, 1, 1, 7.0, EARLY),
        (1, 1, 1, 7.0, EARLY),
        (1, 4, 1, 7.0, EARLY),
        (2, 3, 1, 0.5, EARLY),
        (3, None, None, 0.5, EARLY),
    ]
    assert (
        len(
            set(before.read(READINGS).inputFiles())
            & set(merged.read(READINGS).inputFiles())
        )
        == 1
    )
    assert collect_sorted_tuples(
        deliver(warehouse).read(READINGS)
    ) == collect_sorted_tuples(merged.read(READINGS))


def test_interleaved_merges_and_loads_continue_id_and_code_sequences(spark, warehouse):
    publish_files(warehouse, (LOTS, [(-5, "A", EARLY, -1)]), (READINGS, []))
    deliver(
        warehouse, [(1, "LOT00040", LATE, 1, LATE)], [(1, "A", "S", 1.0, LATE, LATE)]
    )
    lines = [("a.csv", 1, "Time,x,Pass/Fail"), ("a.csv", 2, "2008-01-03 00:00:00,2,-1")]
    loading.load_lines(warehouse, make_df(spark, WIDE_LINES, lines), append=True)
    merged = deliver(
        warehouse, [(2, "B", LATE, 1, LATE)], [(2, "B", "S", 3.0, LATE, LATE)]
    )
    assert collect_sorted_tuples(merged.read(LOTS), "lot_id", "lot_code") == [
        (-5, "A"),
        (-4, "LOT00040"),
        (-3, "LOT00041"),
        (-2, "B"),
    ]
    assert collect_sorted_tuples(merged.read(READINGS), "id", "value") == [
        (1, 1.0),
        (2, 2.0),
        (3, 3.0),
    ]
