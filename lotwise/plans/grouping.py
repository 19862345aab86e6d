"""High-cardinality aggregations (nearly as many groups as rows) with bounded task sizes.

Spark's partial aggregation keeps state for every group that a task reads. That only benefits hot keys, so only
those are pre-aggregated here, and the remaining rows are aggregated after repartitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame

from lotwise.plans.joins import build_hot_key_filter
from lotwise.plans.sizing import should_repartition, repartition_by_keys

# Maps each non-key column to an aggregate that can be reapplied to its partial results, such as sum or min.
MergeFunctions = Mapping[str, Callable[[str], Column]]


def merge_groups(
    df: DataFrame, keys: list[str], merge_funcs: MergeFunctions
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(merge_func(name).alias(name) for name, merge_func in merge_funcs.items())
    )


def preaggregate_hot_keys(
    df: DataFrame,
    keys: list[str],
    merge_funcs: MergeFunctions,
    n_rows: int,
    proxy_df: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each hot key to a single row ahead of ``repartition_by_keys``.

    ``proxy_df`` is an optional DataFrame that has the same hot keys as ``df`` and is cheaper to evaluate.
    """
    is_hot = (
        build_hot_key_filter(df if proxy_df is None else proxy_df, keys)
        if should_repartition(n_rows)
        else None
    )
    return (
        df
        if is_hot is None
        else df.filter(~is_hot).unionByName(
            merge_groups(df.filter(is_hot), keys, merge_funcs)
        )
    )


def reduce_by_key(
    df: DataFrame, keys: list[str], merge_funcs: MergeFunctions, n_keys: int
) -> DataFrame:
    """Aggregate to one row per key. ``n_keys`` is an approximate upper bound on the number of distinct keys."""
    return merge_groups(
        repartition_by_keys(
            preaggregate_hot_keys(df, keys, merge_funcs, n_keys), n_keys, *keys
        ),
        keys,
        merge_funcs,
    )
