"""Tests for the distributed primitives: correctness and load balancing under heavy skew."""

from __future__ import annotations

import random
import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotwise.plans import joins, ordering, scratch
from lotwise.plans.components import connected_components
from lotwise.plans.concurrency import run_concurrently
from lotwise.plans.picking import get_top_k_per_group
from tests.support import (
    assert_same_frames,
    event_log,
    physical_plan,
    get_shuffle_records_read,
    collect_sorted_tuples,
)

N_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(N_ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    )


def max_group_fraction(df, group_col) -> float:
    return df.groupBy(group_col).count().agg(F.max("count")).first()[0] / N_ROWS


def test_slices_split_hot_key_and_preserve_order(skewed):
    sliced = ordering.with_slices(skewed, ["key", "id"])
    assert max_group_fraction(sliced, ordering.SLICE_COLUMN) < 0.06
    slice_ids = [row[-1] for row in sliced.orderBy("key", "id").collect()]
    assert slice_ids == sorted(slice_ids)


def test_slices_preserve_microsecond_precision(spark):
    df = spark.range(N_ROWS).selectExpr(
        "id", "TIMESTAMP_NTZ '2008-01-01 00:00:00.000007' AS time"
    )
    assert (
        max_group_fraction(
            ordering.with_slices(df, ["time", "id"]), ordering.SLICE_COLUMN
        )
        < 0.06
    )


def test_running_totals_match_plain_window(skewed):
    df, amount = skewed.fillna(-1), F.col("id") % 7
    totals = ordering.with_running_totals(
        ordering.with_slices(df, ["key", "id"]), ["key"], ["id"], {"x": amount}
    )
    window = Window.partitionBy("key")
    expected = df.withColumns(
        {
            "x_before": F.sum(amount).over(window.orderBy("id")) - amount,
            "x_total": F.sum(amount).over(window),
        }
    )
    assert_same_frames(totals.select(*expected.columns), expected)


def test_query_planning_is_fast_at_max_slices(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 1)
    df = spark.range(300_000).selectExpr("id", "id % 5 AS key").filter("id % 11 <> 3")
    sliced = ordering.with_slices(df, ["key", "id"])
    start_time = time.monotonic()
    physical_plan(
        ordering.with_running_totals(sliced, ["key"], ["id"], {"rows": F.lit(1)})
    )
    assert time.monotonic() - start_time < 30
    assert (
        sliced.agg(F.max(ordering.SLICE_COLUMN)).first()[0] == ordering.MAX_SLICES - 1
    )


def test_row_numbers_are_consecutive_and_follow_sort_order(spark):
    numbered = ordering.sort_and_number(
        spark.range(0, 9000, 3).repartition(7), ["id"], "n", after=2**40
    )
    assert numbered.collect() == [(3 * i, 2**40 + 1 + i) for i in range(3000)]


def test_assigned_ids_are_consecutive_and_independent_of_partitioning(spark):
    first, second = (
        ordering.assign_ids(spark.range(500).repartition(n), ["id"], "n", 10)
        for n in (1, 5)
    )
    assert collect_sorted_tuples(first, "n") == [(n,) for n in range(11, 511)]
    assert collect_sorted_tuples(first) == collect_sorted_tuples(second)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how, no_broadcasts):
    lookup_df = spark.range(0, 400, 2).selectExpr("id AS key", "id * 10 AS payload")
    assert_same_frames(
        joins.lookup(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys(
    spark, skewed, no_broadcasts, not_adaptive
):
    joined = joins.lookup(
        skewed, spark.range(500).selectExpr("id AS key", "id AS payload"), "key", "left"
    )
    assert max_group_fraction(joined, F.spark_partition_id()) < 1 / 3


def test_salted_join_does_not_replicate_false_hot_keys_from_small_sample(
    spark, no_broadcasts
):
    df = spark.range(500).toDF("key")
    lookup_df = spark.range(500).selectExpr("id AS key", "id AS payload")
    with event_log(spark) as events:
        assert len(joins.salted_join(df, lookup_df, ["key"]).collect()) == 500
    assert sum(get_shuffle_records_read(events)) < 1100


def test_broadcast_depends_on_measured_bytes(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)

    def is_broadcast(text_length: int) -> bool:
        lookup_df = spark.range(100).withColumn(
            "text", F.repeat(F.lit("x"), text_length)
        )
        return "Broadcast" in physical_plan(
            spark.range(1000).join(joins.broadcast_if_small(lookup_df), "id")
        )

    assert is_broadcast(10)
    assert not is_broadcast(1000)


def test_top_k_applies_group_limit_before_shuffle(skewed):
    plan = physical_plan(get_top_k_per_group(skewed, ["key"], ["id"], 3, "rank"))
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_connected_components_converge_on_long_random_chains(spark):
    nodes = random.Random(1).sample(range(600), 600)
    chains = nodes[:500], nodes[500:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    labels = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert dict(collect_sorted_tuples(labels)) == {
        node: min(chain) for chain in chains for node in chain
    }


def test_workspace_removes_only_its_own_directory(spark):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark))
    with scratch.new_workspace(spark) as workspace:
        checkpoint_file = Path(
            urlparse(workspace.keep(spark.range(3)).inputFiles()[0]).path
        )
        assert checkpoint_file.exists() and checkpoint_file.is_relative_to(
            checkpoint_dir
        )
    assert checkpoint_dir.exists() and not checkpoint_file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


@pytest.mark.parametrize("kind", ["string", "binary"])
def test_long_values_count_towards_broadcast_limit(spark, monkeypatch, kind):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 50_000)
    small_df, large_df = (
        spark.range(100).withColumn("payload", F.lit("x" * size).cast(kind))
        for size in (10, 1000)
    )
    assert joins.broadcast_if_small(small_df) is not small_df
    assert joins.broadcast_if_small(large_df) is large_df
