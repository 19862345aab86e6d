"""Top-k and deduplication helpers that reduce each group map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_k_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``.

    Filtering directly on ``row_number`` lets Spark keep only ``k`` rows per group in each task
    before the shuffle, so no single task receives all rows of a hot key.
    """
    ranked = rows.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_column) <= k).withColumn(
        rank_column, F.col(rank_column).cast("bigint")
    )


def get_latest_messages(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest message received for each key, breaking ties by ``msg_id``."""
    return get_top_k_per_group(
        feed, keys, [F.desc("received_at"), F.desc("msg_id")], 1, "_rank"
    ).drop("_rank")


def aggregate_latest_messages(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``get_latest_messages``, but as an aggregation that a streaming query can keep in state and update."""
    order_columns = ["received_at", "msg_id"]
    payload_columns = [
        name for name in feed.columns if name not in (*keys, *order_columns)
    ]
    return (
        feed.groupBy(*keys)
        .agg(F.max(F.struct(*order_columns, *payload_columns)).alias("last"))
        .select(*keys, "last.*")
    )


def get_earliest_messages(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the earliest message received for each key."""
    return get_top_k_per_group(feed, keys, ["received_at", "msg_id"], 1, "_rank").drop(
        "_rank"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
