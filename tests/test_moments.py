"""Tests for merging and subtracting moments, checked against NumPy statistics on the raw values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.functions.moments import Moments

SPLITS = [
    ([1.0, 2.0, 4.0], [8.0, 16.0]),
    ([1e6 + 0.5, 1e6 - 0.25], [1e6, 1e6 + 2, 1e6 - 1]),
    ([3.0], [5.0]),
    ([], [1.0, 2.0]),
    ([1.0, 2.0], []),
    ([], []),
]


def compute_moments(spark, left: list[float], right: list[float]):
    df = spark.createDataFrame(
        [(True, x) for x in left] + [(False, x) for x in right],
        "is_left boolean, x double",
    )
    filters = {
        "left": F.col("is_left"),
        "right": ~F.col("is_left"),
        "both": F.lit(True),
    }
    aggregates = (
        Moments.aggregate(F.when(condition, F.col("x"))).named(name)
        for name, condition in filters.items()
    )
    return df.agg(*(column for columns in aggregates for column in columns))


def summary(values: list[float]) -> tuple:
    mean = pytest.approx(np.mean(values), rel=1e-8) if values else None
    stddev = (
        pytest.approx(np.std(values, ddof=1), rel=1e-8) if len(values) > 1 else None
    )
    return len(values), mean, stddev


@pytest.mark.parametrize(("left", "right"), SPLITS)
def test_plus_and_minus_match_full_recomputation(spark, left, right):
    merged = Moments.read("left").plus(Moments.read("right"))
    remaining = Moments.read("both").minus(Moments.read("right"))
    stats = (
        stat
        for moments in (merged, remaining)
        for stat in (moments.n, moments.average(), moments.deviation())
    )
    assert tuple(compute_moments(spark, left, right).select(*stats).first()) == summary(
        left + right
    ) + summary(left)


def test_merging_constant_values_gives_exactly_zero_stddev(spark):
    merged = Moments.read("left").plus(Moments.read("right"))
    assert compute_moments(spark, [0.1] * 7, [0.1] * 30).select(
        merged.average(), merged.deviation()
    ).first() == (0.1, 0.0)
