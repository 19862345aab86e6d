"""Merge the feeds into the stored tables, keeping the latest valid message for each key.

A feed is small relative to its table. The table is therefore scanned once for candidate rows that may match the
feed's keys, changes are computed against those rows, and only files containing a changed row are rewritten. The
latest message for each key is tracked, so late-arriving older messages are ignored and merges are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.values import nan_to_null
from lotwise.model import Feeds
from lotwise.operators.checks import any_of, first_violation
from lotwise.operators.keys import RESOLVED, resolve_keys
from lotwise.plans.concurrency import run_concurrently
from lotwise.plans.joins import broadcast_if_small, split_by_bitmap, sparse_join
from lotwise.plans.ordering import assign_ids
from lotwise.plans.picking import get_latest_messages, union_all
from lotwise.plans.scratch import Workspace, checkpoint, new_workspace
from lotwise.schema import (
    FEED_TABLES,
    LOT_FEED,
    LOTS,
    MODEL_TABLES,
    READING_FEED,
    READINGS,
    SENSOR_FEED,
    SENSORS,
    Table,
)
from lotwise.sources.warehouse import Draft, Snapshot, Warehouse

# For each stored table, its rejected messages and the rows changed by its last merge.
QUARANTINE_TABLES = {
    table: Table(
        f"refused_{feed.name}",
        feed.extended(feed.name, reason="string").fields,
        key=("msg_id",),
    )
    for table, feed in zip(MODEL_TABLES, FEED_TABLES)
}
CHANGE_LOGS = {
    table: Table.of(f"{table.name}_changes", **{table.id: "bigint"}, action="string")
    for table in MODEL_TABLES
}

ARRIVAL_ORDER = ("received_at", "msg_id")
MAX_LAYERS = 50
# For each stored table, the arrival time and ID of the latest message applied to each key.
LATEST_MESSAGE_TABLES = {
    table: Table(
        f"{table.name}_winners",
        tuple(field for field in feed.fields if field.name in feed.key + ARRIVAL_ORDER),
        feed.key,
    ).in_layers()
    for table, feed in zip(MODEL_TABLES, FEED_TABLES)
}
# The latest message for each (lot, sensor) pair whose lot or sensor does not exist yet.
PENDING_READINGS = READING_FEED.extended("waiting_readings", status="string")


def with_ids_and_created_at(
    snapshot: Snapshot, table: Table, df: DataFrame
) -> DataFrame:
    """Assign the next unused IDs of ``table`` and add a ``created_at`` timestamp."""
    with_ids = assign_ids(df, table.key, table.id, after=snapshot.last_id(table))
    return table.conform(with_ids.withColumn("created_at", F.localtimestamp()))


def with_lot_times(messages: DataFrame, lots: DataFrame) -> DataFrame:
    """Convert resolved messages to readings, always taking ``measure_time`` from the lot."""
    return messages.select(*READINGS.key, "value").join(
        lots.select("lot_id", "measure_time"), "lot_id"
    )


def _distinct_values(df: DataFrame, column: str) -> DataFrame:
    return checkpoint(df.select(column).distinct())


def _get_latest_messages(
    draft: Draft, table: Table, valid: DataFrame, codes: DataFrame | None = None
) -> DataFrame:
    """Return the latest message per key, with ``is_news`` true unless it or a later one was already merged.

    ``codes`` optionally provides the precomputed distinct values of the first key column.
    """
    state_table = LATEST_MESSAGE_TABLES[table]
    key = list(LATEST_MESSAGE_TABLES[table].key)
    latest = get_latest_messages(valid, key)
    if not draft.has(state_table):
        return latest.withColumn("is_news", F.lit(True))
    codes = _distinct_values(valid, key[0]) if codes is None else codes
    last_seen = draft.candidates(state_table, codes, key[0]).select(
        *key, F.struct(*ARRIVAL_ORDER).alias("seen")
    )
    is_newer = F.isnull("seen") | (F.struct(*ARRIVAL_ORDER) > F.col("seen"))
    return (
        latest.join(last_seen, key, "left").withColumn("is_news", is_newer).drop("seen")
    )


def _record_messages(
    draft: Draft, table: Table, updates: DataFrame, rejected: DataFrame
) -> None:
    """Record ``updates`` as the latest messages for their keys, and quarantine the rejected messages."""
    state_table = LATEST_MESSAGE_TABLES[table]
    run_concurrently(
        draft.spark,
        lambda: draft.merge(state_table, updates),
        lambda: draft.merge(QUARANTINE_TABLES[table], rejected.distinct()),
    )
    if len(draft.paths[state_table.name]) >= MAX_LAYERS:
        draft.compact(state_table)


def _find_candidate_rows(
    draft: Draft, workspace: Workspace, table: Table, keys: DataFrame
) -> DataFrame:
    """Return the stored rows that may match ``keys`` on the first key column."""
    return workspace.keep(draft.candidates(table, keys, table.key[0], located=True))


def _upsert_rows(
    draft: Draft,
    workspace: Workspace,
    table: Table,
    source: DataFrame,
    candidates: DataFrame,
    fields: Sequence[str],
    **pending_updates: DataFrame,
) -> None:
    """Insert ``source`` rows with new keys, and update ``fields`` of the stored rows where they differ.

    ``pending_updates`` to other fields share the same rewrite. ``candidates`` must hold the stored rows for both.
    """
    target = (
        split_by_bitmap(candidates, source, table.key[0])[0]
        if pending_updates
        else candidates
    )
    target = target.select(*table.key, table.id, F.struct(*fields).alias("old"))
    is_new = F.isnull(table.id)
    is_changed = any_of(~F.col(name).eqNullSafe(F.col("old")[name]) for name in fields)
    changes = workspace.keep(
        source.join(target, list(table.key), "left")
        .filter(is_new | is_changed)
        .drop("old")
    )

    updated = changes.filter(~is_new).select(table.id, *fields)
    # Updates preserve IDs and new IDs are contiguous, so the next merge need not scan for the max ID.
    last_id = draft.last_id(table)
    draft.update_all(table, {**pending_updates, table.id: updated}, candidates)
    draft.remember(table, last_id=last_id)
    inserted = draft.append(
        table, with_ids_and_created_at(draft, table, changes.filter(is_new))
    )
    draft.remember(table, last_id=last_id + inserted.count())
    actions = (
        df.select(table.id, F.lit(action).alias("action"))
        for action, df in (("updated", updated), ("inserted", inserted))
    )
    draft.replace(CHANGE_LOGS[table], union_all(actions))


def _quarantine_and_get_updates(
    draft: Draft, workspace: Workspace, table: Table, validated: DataFrame
) -> DataFrame:
    """Quarantine messages with a ``reason``. Record and return each key's latest valid message, if newer."""
    latest = _get_latest_messages(
        draft, table, validated.filter(F.isnull("reason")).drop("reason")
    )
    updates = workspace.keep(latest.filter("is_news").drop("is_news"))
    _record_messages(draft, table, updates, validated.filter(F.isnotnull("reason")))
    return updates


def _merge_sensors(draft: Draft, workspace: Workspace, feed: DataFrame) -> None:
    updates = _quarantine_and_get_updates(
        draft,
        workspace,
        SENSORS,
        feed.withColumn("reason", first_violation(SENSOR_FEED)),
    )
    candidates = _find_candidate_rows(draft, workspace, SENSORS, updates)
    _upsert_rows(
        draft,
        workspace,
        SENSORS,
        updates,
        candidates,
        ["sensor_name", "process_step", "unit"],
    )


def _merge_lots(
    draft: Draft, workspace: Workspace, feed: DataFrame
) -> DataFrame | None:
    """Merge the lot feed and return the lot times to propagate, or ``None`` if no readings are stored.

    ``measure_time`` is denormalised onto readings, so it must be propagated for every upserted lot.
    """
    updates = _quarantine_and_get_updates(
        draft, workspace, LOTS, feed.withColumn("reason", first_violation(LOT_FEED))
    )
    _upsert_rows(
        draft,
        workspace,
        LOTS,
        updates,
        _find_candidate_rows(draft, workspace, LOTS, updates),
        ["measure_time", "pass_fail"],
    )
    if not draft.has(READINGS):
        return None
    return workspace.keep(
        draft.find(LOTS, updates.select("lot_code")).select("lot_id", "measure_time")
    )


def _changed_times(
    draft: Draft, workspace: Workspace, lot_times: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Filter ``lot_times`` to lots that have a reading with a stale time in ``candidates``."""
    reading_times = (
        draft.find(READINGS, lot_times.select("lot_id"), candidates)
        .select(*lot_times.columns)
        .distinct()
    )
    stale_lots = reading_times.join(lot_times, lot_times.columns, "left_anti").select(
        "lot_id"
    )
    return workspace.keep(lot_times.join(stale_lots, "lot_id", "left_semi"))


def _find_candidate_lots(
    draft: Draft, workspace: Workspace, lot_codes: DataFrame
) -> DataFrame:
    """Return the stored lots that may match ``lot_codes``, so joins avoid shuffling the whole table."""
    return workspace.keep(
        draft.candidates(LOTS, lot_codes, "lot_code").select(
            "lot_id", "lot_code", "measure_time"
        )
    )


def _deduplicate_code_ids(table: Table, df: DataFrame) -> DataFrame:
    """Keep the lowest ID per code, so a duplicated code cannot fan a message out into several readings."""
    return df.groupBy(*table.key).agg(F.min(table.id).alias(table.id))


def _merge_readings(
    draft: Draft,
    workspace: Workspace,
    updates: DataFrame,
    lots: DataFrame,
    lot_times: DataFrame | None = None,
) -> None:
    """Apply ``updates`` and the new ``lot_times`` with a single scan and a single rewrite of the readings."""
    lot_ids = union_all(
        df.select("lot_id") for df in (updates, lot_times) if df is not None
    )
    candidates = _find_candidate_rows(
        draft, workspace, READINGS, _distinct_values(lot_ids, "lot_id")
    )
    pending_updates = (
        {}
        if lot_times is None
        else {"lot_id": _changed_times(draft, workspace, lot_times, candidates)}
    )
    readings = with_lot_times(
        updates, broadcast_if_small(lots.select("lot_id", "measure_time"))
    )
    _upsert_rows(
        draft, workspace, READINGS, readings, candidates, ["value"], **pending_updates
    )


def upsert_sensors(warehouse: Warehouse, feed: DataFrame) -> Snapshot:
    """Upsert sensors. Each message is a full record, so a null unit overwrites the stored one."""
    draft = warehouse.draft()
    with new_workspace(warehouse.spark) as workspace:
        _merge_sensors(draft, workspace, feed)
    return draft.publish()


def upsert_lots(warehouse: Warehouse, feed: DataFrame) -> Snapshot:
    """Insert new lots, and apply retests and corrections to the time and pass/fail result of existing ones."""
    draft = warehouse.draft()
    with new_workspace(warehouse.spark) as workspace:
        if (lot_times := _merge_lots(draft, workspace, feed)) is not None:
            candidates = _find_candidate_rows(draft, workspace, READINGS, lot_times)
            draft.update_all(
                READINGS,
                {"lot_id": _changed_times(draft, workspace, lot_times, candidates)},
                candidates,
            )
    return draft.publish()


def upsert_readings(warehouse: Warehouse, feed: DataFrame) -> Snapshot:
    """Insert late-arriving readings and update remeasured ones, for existing lots and sensors."""
    draft = warehouse.draft()
    with new_workspace(warehouse.spark) as workspace:
        lots = _find_candidate_lots(
            draft, workspace, _distinct_values(feed, "lot_code")
        )
        resolved = resolve_keys(feed, draft.read(SENSORS), lots)
        validated = workspace.keep(
            resolved.withColumn("reason", F.nullif("status", F.lit(RESOLVED))).drop(
                "status"
            )
        )
        _merge_readings(
            draft,
            workspace,
            _quarantine_and_get_updates(draft, workspace, READINGS, validated),
            lots,
        )
    return draft.publish()


def merge_feeds(warehouse: Warehouse, feeds: Feeds) -> Snapshot:
    """Merge one batch of the three feeds, and publish all its changes as one version.

    A reading stays in ``PENDING_READINGS`` until its lot and sensor exist; one with a null code is quarantined.
    The final tables therefore do not depend on how messages are batched or ordered.
    """
    draft = warehouse.draft()
    with new_workspace(warehouse.spark) as workspace:
        _, lot_times = run_concurrently(
            warehouse.spark,
            lambda: _merge_sensors(draft, workspace, feeds.sensors),
            lambda: _merge_lots(draft, workspace, feeds.lots),
        )
        messages = READING_FEED.conform(feeds.readings).union(
            READING_FEED.conform(draft.read(PENDING_READINGS))
        )
        has_null_key = any_of(map(F.isnull, READING_FEED.key))
        rejected = messages.filter(has_null_key).withColumns(
            {"value": nan_to_null(), "reason": F.lit("null")}
        )
        lot_codes = _distinct_values(messages, "lot_code")
        lots = _find_candidate_lots(draft, workspace, lot_codes)
        id_lookups = _deduplicate_code_ids(
            SENSORS, draft.read(SENSORS)
        ), _deduplicate_code_ids(LOTS, lots)
        # Applied and pending readings both need only the latest message per key, so they share one shuffle.
        latest = _get_latest_messages(
            draft, READINGS, messages.filter(~has_null_key), lot_codes
        )
        with_status = workspace.keep(resolve_keys(latest, *id_lookups, like=messages))
        is_pending = F.col("status") != RESOLVED
        updates = with_status.filter(~is_pending & F.col("is_news"))
        run_concurrently(
            warehouse.spark,
            lambda: _merge_readings(draft, workspace, updates, lots, lot_times),
            lambda: _record_messages(draft, READINGS, updates, rejected),
            lambda: draft.replace(PENDING_READINGS, with_status.filter(is_pending)),
        )
    return draft.publish()


def with_merge_actions(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return the table with each row's ``action`` in the last merge: inserted, updated or unchanged."""
    with_actions = sparse_join(
        snapshot.read(table), snapshot.read(CHANGE_LOGS[table]), [table.id], "left"
    )
    return with_actions.fillna({"action": "unchanged"})
