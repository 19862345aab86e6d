"""Insert feeds with database-style constraint checks, quarantining rejected messages instead of failing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.jobs.merging import (
    QUARANTINE_TABLES,
    with_ids_and_created_at,
    with_lot_times,
)
from lotwise.model import Feeds
from lotwise.operators.checks import first_violation
from lotwise.operators.keys import RESOLVED, resolve_keys
from lotwise.plans.concurrency import run_concurrently
from lotwise.plans.picking import get_earliest_messages, union_all
from lotwise.plans.scratch import Workspace, new_workspace
from lotwise.schema import (
    LOT_FEED,
    LOTS,
    READING_FEED,
    READINGS,
    SENSOR_FEED,
    SENSORS,
    Table,
)
from lotwise.sources.warehouse import Draft, Warehouse

INSERT_OUTCOMES = Table.of(
    "insert_outcomes", table_name="string", outcome="string", n_messages="bigint"
)


def _insert_new_rows(
    draft: Draft, workspace: Workspace, table: Table, validated: DataFrame
) -> DataFrame:
    """Insert the earliest valid message for each new key, quarantine the rest, and return counts by outcome.

    The anti join for rejected messages uses ``msg_id``, since a heavily duplicated reading would skew the table key.
    """
    validated = workspace.keep(validated)
    earliest = workspace.keep(
        get_earliest_messages(validated.filter(F.isnull("reason")), table.key)
    )
    new_rows = workspace.keep(
        earliest.join(
            draft.find(table, earliest.select(*table.key)), list(table.key), "left_anti"
        )
    )
    rejected = validated.join(new_rows, "msg_id", "left_anti").fillna(
        {"reason": "duplicate"}
    )
    if table is READINGS:
        new_rows = with_lot_times(new_rows, draft.read(LOTS))
    inserted, quarantined = run_concurrently(
        draft.spark,
        lambda: draft.append(table, with_ids_and_created_at(draft, table, new_rows)),
        lambda: draft.merge(QUARANTINE_TABLES[table], rejected),
    )
    outcomes = inserted.select(F.lit("inserted").alias("outcome")).union(
        quarantined.select("reason")
    )
    return outcomes.groupBy(F.lit(table.name).alias("table_name"), "outcome").agg(
        F.count("*").alias("n_messages")
    )


def insert_feeds(warehouse: Warehouse, feeds: Feeds) -> DataFrame:
    """Insert sensors and lots, then readings, in one commit, and return message counts by outcome.

    A message is rejected with the first applicable reason: ``null``, ``length``, ``domain``,
    ``reference`` (its lot or sensor does not exist) or ``duplicate``. Existing rows are never updated.
    """
    draft = warehouse.draft()
    with new_workspace(warehouse.spark) as workspace:

        def insert_parents(table: Table, schema: Table, feed: DataFrame) -> DataFrame:
            return _insert_new_rows(
                draft,
                workspace,
                table,
                feed.distinct().withColumn("reason", first_violation(schema)),
            )

        outcomes = run_concurrently(
            warehouse.spark,
            lambda: insert_parents(SENSORS, SENSOR_FEED, feeds.sensors),
            lambda: insert_parents(LOTS, LOT_FEED, feeds.lots),
        )
        sensors, lots, _ = draft.model()
        reason = F.coalesce(
            first_violation(READING_FEED),
            F.when(F.col("status") != RESOLVED, "reference"),
        )
        readings = resolve_keys(feeds.readings, sensors, lots).withColumn(
            "reason", reason
        )
        outcomes.append(_insert_new_rows(draft, workspace, READINGS, readings))
    draft.replace(INSERT_OUTCOMES, union_all(outcomes))
    return draft.publish().read(INSERT_OUTCOMES)
