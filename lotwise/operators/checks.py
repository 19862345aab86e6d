"""Constraint checks on incoming messages. Each returns the violations instead of raising.

String comparisons are case- and whitespace-sensitive, and empty strings are not treated as null.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.model import Feeds
from lotwise.plans.picking import union_all
from lotwise.schema import LABELS, Table


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def row_rules(table: Table) -> dict[str, Column]:
    """Return the table's row-level rules by name, each as a predicate that is true when the rule is violated."""
    rules = {"null": any_of(F.isnull(name) for name in table.required)}
    if table.max_lengths:
        rules["length"] = any_of(
            F.char_length(name) > limit for name, limit in table.max_lengths.items()
        )
    if "pass_fail" in table.columns:
        rules["domain"] = ~F.col("pass_fail").isin(*LABELS)
    return rules


def first_violation(table: Table) -> Column:
    """Return the name of the first rule in ``row_rules`` that a row violates, or null for a valid row."""
    return F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in row_rules(table).items())
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its ``null_rows`` and ``total_rows``, computed in a single pass."""
    column_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("null_rows"),
        )
        for name in columns
    ]
    aggregated = df.agg(
        F.array(*column_counts).alias("findings"), F.count("*").alias("total_rows")
    )
    return aggregated.select(F.inline("findings"), "total_rows")


def find_duplicate_keys(feed: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``n_rows`` and ``n_messages``, ignoring keys that contain a null."""
    return (
        feed.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("n_rows"), F.count_distinct("msg_id").alias("n_messages")
        )
        .filter(F.col("n_rows") > 1)
    )


def find_length_violations(
    feed: DataFrame, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Return one row per message and column whose value exceeds its maximum length in code points."""
    column_lengths = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.char_length(name).cast("bigint").alias("actual_length"),
            F.lit(limit).cast("bigint").alias("max_length"),
        )
        for name, limit in max_lengths.items()
    ]
    return (
        feed.filter(
            any_of(F.char_length(name) > limit for name, limit in max_lengths.items())
        )
        .select("msg_id", F.inline(F.array(*column_lengths)))
        .filter(F.col("actual_length") > F.col("max_length"))
        .distinct()
    )


def _with_table_name(table: Table, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table.name).alias("table_name"), "*")


def check_not_null(feeds: Feeds) -> DataFrame:
    """Count nulls in each required column of every feed. Duplicate deliveries are counted separately."""
    return union_all(
        _with_table_name(table, null_counts(feed, table.required))
        for table, feed in feeds.by_table().items()
    )


def check_unique(feeds: Feeds) -> DataFrame:
    """Find duplicate keys in every feed. Code columns outside a feed's key are reported as empty strings."""

    def find_violations(table: Table, feed: DataFrame) -> DataFrame:
        code_columns = [
            name if name in table.key else F.lit("").alias(name)
            for name in ("lot_code", "sensor_code")
        ]
        return _with_table_name(
            table,
            find_duplicate_keys(feed, table.key).select(
                *code_columns, "n_rows", "n_messages"
            ),
        )

    return union_all(
        find_violations(table, feed) for table, feed in feeds.by_table().items()
    )


def check_length(feeds: Feeds) -> DataFrame:
    """Find strings in every feed that exceed their column's maximum length."""
    return union_all(
        _with_table_name(table, find_length_violations(feed, table.max_lengths))
        for table, feed in feeds.by_table().items()
    )


def check_domain(lot_feed: DataFrame, allowed: Sequence[int] = LABELS) -> DataFrame:
    """Find lot messages whose ``pass_fail`` label is not in ``allowed``. Null labels are left to the null check."""
    violations = lot_feed.filter(~F.col("pass_fail").isin(*allowed))
    return violations.select(
        "msg_id", "lot_code", "pass_fail", "received_at"
    ).distinct()


def check_foreign_key(feeds: Feeds, sensors: DataFrame, lots: DataFrame) -> DataFrame:
    """Find lot and sensor codes in incoming readings that are missing from both the parent table and its feed.

    Both sides are reduced to one row per code before the join to avoid skew from hot keys.
    """

    def find_orphans(
        join_key: str, stored: DataFrame, incoming: DataFrame
    ) -> DataFrame:
        return (
            feeds.readings.filter(F.isnotnull(join_key))
            .groupBy(join_key)
            .agg(
                F.count_distinct("msg_id").alias("n_messages"),
                F.min("received_at").alias("first_received"),
            )
            .join(
                stored.select(join_key).union(incoming.select(join_key)).distinct(),
                join_key,
                "left_anti",
            )
            .withColumnRenamed(join_key, "code")
            .select(F.lit(join_key).alias("column_name"), "*")
        )

    return find_orphans("lot_code", lots, feeds.lots).unionByName(
        find_orphans("sensor_code", sensors, feeds.sensors)
    )
