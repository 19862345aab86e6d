"""Streaming daily yield and the excursion alerts derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotwise.jobs.refreshing import DAILY_YIELD
from lotwise.operators import yields
from lotwise.operators.checks import first_violation
from lotwise.plans.picking import aggregate_latest_messages
from lotwise.schema import LOT_FEED, Table
from lotwise.sources.warehouse import Draft, Warehouse
from lotwise.streaming.runner import start_warehouse_stream

LIVE_VERDICTS = LOT_FEED.extended("live_verdicts").in_layers()
LIVE_YIELD = DAILY_YIELD.extended("live_daily_yield")
YIELD_ALERTS = Table.of(
    "yield_alerts",
    event_date="date",
    rolling_3d="double",
    prev_rolling_3d="double",
    drop_pct="double",
)
ALERT_HISTORY = YIELD_ALERTS.extended(
    "yield_alert_history", change="string", version="bigint"
)


def _update_yield(draft: Draft, batch: DataFrame) -> None:
    """Add the current counts for the batch's lots to the daily yield and retract their previous counts."""
    new_verdicts = draft.merge(LIVE_VERDICTS, batch)
    old_verdicts = draft.base.find(LIVE_VERDICTS, new_verdicts.select("lot_code"))
    added = yields.count_lots_by_day(new_verdicts)
    retracted = yields.count_lots_by_day(old_verdicts).select(
        "measure_date", -F.col("total_lots"), -F.col("pass_count")
    )
    counts = draft.read(LIVE_YIELD).select(*added.columns).union(added).union(retracted)
    draft.replace(LIVE_YIELD, yields.build_daily_report(counts))


def _update_alerts(draft: Draft) -> None:
    """Recompute active alerts from the daily yield and record which were raised or withdrawn."""
    old_alerts = draft.read(YIELD_ALERTS)
    new_alerts = draft.replace(
        YIELD_ALERTS, yields.get_excursion_events(draft.read(LIVE_YIELD))
    )
    raised = new_alerts.join(old_alerts, "event_date", "left_anti").withColumn(
        "change", F.lit("raised")
    )
    withdrawn = old_alerts.join(new_alerts, "event_date", "left_anti").withColumn(
        "change", F.lit("withdrawn")
    )
    draft.append(
        ALERT_HISTORY,
        raised.unionByName(withdrawn).withColumn("version", F.lit(draft.version)),
    )


def start_daily_yield(
    lot_feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    alerts: bool = True,
) -> StreamingQuery:
    """Start a stream that updates ``LIVE_YIELD`` and, if ``alerts`` is set, ``YIELD_ALERTS``.

    Each lot is counted once, using its latest valid message. A correction can therefore change a
    verdict, move a lot to another day, and withdraw an alert.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        _update_yield(draft, batch)
        if alerts:
            _update_alerts(draft)

    verdicts = aggregate_latest_messages(
        lot_feed.filter(first_violation(LOT_FEED).isNull()), LOT_FEED.key
    )
    return start_warehouse_stream(
        "daily_yield", verdicts, warehouse, process_batch, "update", interval
    )
