"""Tests for warehouse publishing, versioning and file-level copy-on-write."""

from __future__ import annotations

import shutil

import pytest

from lotwise import Warehouse
from lotwise.schema import Table
from tests.support import make_df, collect_sorted_tuples

NOTES = Table.of("notes", key=("id",), id="bigint", text="string")


def publish_notes(warehouse: Warehouse, *rows_per_file: list[tuple]):
    draft = warehouse.draft()
    for rows in rows_per_file:
        draft.append(NOTES, make_df(warehouse.spark, NOTES, rows).coalesce(1))
    return draft.publish()


def test_draft_is_invisible_until_published(spark, warehouse):
    draft = warehouse.draft()
    draft.append(NOTES, make_df(spark, NOTES, [(1, "a")]))
    assert collect_sorted_tuples(draft.read(NOTES)) == [(1, "a")]
    assert collect_sorted_tuples(warehouse.read(NOTES)) == []
    draft.publish()
    assert collect_sorted_tuples(warehouse.read(NOTES)) == [(1, "a")]


def test_stale_draft_is_rejected_after_concurrent_publish(warehouse):
    stale_draft = warehouse.draft()
    publish_notes(warehouse, [(1, "first")])
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert collect_sorted_tuples(warehouse.read(NOTES)) == [(1, "first")]


def test_latest_version_increments_on_each_publish(warehouse):
    for version in range(12):
        assert warehouse.latest_version() == version
        warehouse.draft().publish()


def test_merge_rewrites_only_affected_files_and_preserves_history(spark, warehouse):
    before = publish_notes(warehouse, [(1, "a"), (2, "b")], [(3, "c")])
    draft = warehouse.draft()
    draft.merge(NOTES, make_df(spark, NOTES, [(2, "B"), (4, "d")]))
    after = draft.publish()
    assert collect_sorted_tuples(after.read(NOTES)) == [
        (1, "a"),
        (2, "B"),
        (3, "c"),
        (4, "d"),
    ]
    assert (
        len(set(before.read(NOTES).inputFiles()) & set(after.read(NOTES).inputFiles()))
        == 1
    )
    assert collect_sorted_tuples(warehouse.snapshot(1).read(NOTES)) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_update_can_set_null_and_does_not_insert_rows(spark, warehouse):
    publish_notes(warehouse, [(1, "a"), (2, "b")])
    draft = warehouse.draft()
    draft.update(NOTES, make_df(spark, NOTES, [(1, None), (9, "z")]), on="id")
    assert collect_sorted_tuples(draft.read(NOTES)) == [(1, None), (2, "b")]


def test_copied_warehouse_reads_from_new_location(spark, tmp_path):
    publish_notes(Warehouse(spark, str(tmp_path / "here")), [(1, "a")])
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    notes = Warehouse(spark, str(tmp_path / "there")).read(NOTES)
    assert collect_sorted_tuples(notes) == [(1, "a")] and all(
        "/there/" in file for file in notes.inputFiles()
    )


def test_copy_does_not_overwrite_existing_warehouse(spark, warehouse, sample):
    publish_notes(warehouse, [(1, "a")])
    with pytest.raises(FileExistsError):
        Warehouse.copy_of(spark, sample, warehouse.root)


def test_layers_replace_all_rows_per_key_and_compact_into_base_only_when_large(
    spark, warehouse
):
    layered_table = NOTES.in_layers()
    draft = warehouse.draft()

    def merge_and_compact(*layers: list[tuple]) -> list[tuple]:
        for rows in layers:
            draft.merge(layered_table, make_df(spark, layered_table, rows))
        before = collect_sorted_tuples(draft.read(layered_table))
        assert collect_sorted_tuples(draft.find(layered_table, spark.range(2))) == [
            row for row in before if row[0] < 2
        ]
        draft.compact(layered_table)
        assert collect_sorted_tuples(draft.read(layered_table)) == before
        return before

    old_rows = [(note_id, "old") for note_id in range(10)]
    assert merge_and_compact(
        [*old_rows, (1, "too")], [(1, "a"), (1, "b")], [(0, "c"), (1, "d")]
    ) == [(0, "c"), (1, "d"), *old_rows[2:]]
    assert len(draft.paths[layered_table.name]) == 2
    new_rows = [(note_id, "new") for note_id in range(1, 10)]
    assert merge_and_compact(new_rows) == [(0, "c"), *new_rows]
    assert len(draft.paths[layered_table.name]) == 1


def test_unused_files_lists_files_referenced_only_by_old_versions(spark, warehouse):
    first_snapshot = publish_notes(warehouse, [(1, "a")], [(2, "b")])
    draft = warehouse.draft()
    draft.merge(NOTES, make_df(spark, NOTES, [(2, "B")]))
    replaced = first_snapshot.files(NOTES).subtract(draft.publish().files(NOTES))
    assert (
        collect_sorted_tuples(warehouse.unused_files())
        == collect_sorted_tuples(replaced)
        and replaced.count() == 1
    )
    assert warehouse.unused_files(keep_versions=2).isEmpty()


def test_find_matches_all_string_keys_when_in_list_limit_is_exceeded(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("lotwise.plans.joins.MAX_LISTED_IDS", 10)
    notes = [(number, f"{'é' * (number % 3)}'{number}") for number in range(900)]
    lookup_keys = make_df(spark, NOTES, [*notes[::7], (0, None)]).select("text")
    assert (
        collect_sorted_tuples(publish_notes(warehouse, notes).find(NOTES, lookup_keys))
        == notes[::7]
    )
