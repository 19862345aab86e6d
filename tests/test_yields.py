"""Tests for yield metrics against hand-calculated values."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from lotwise import read_table
from lotwise.functions.rates import percent
from lotwise.operators import excursions, yields
from lotwise.schema import LOTS
from tests.support import make_df, physical_plan, collect_sorted_tuples


def make_lots_with_yields(spark, passes_by_day: dict[int, int]):
    """Build 100 lots per day from a mapping of day offset (from 2008-01-01) to number of passing lots."""
    rows = [
        (
            100 * day + i,
            f"LOT{day}-{i}",
            datetime(2008, 1, 1) + timedelta(days=day),
            -1 if i < n_passes else 1,
        )
        for day, n_passes in passes_by_day.items()
        for i in range(100)
    ]
    return make_df(spark, LOTS, rows)


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (23, 160, 14.38),
        (201, 20_000, 1.01),
        (2, 3, 66.67),
        (0, 0, None),
        (23 * 10**12, 160 * 10**12, 14.38),
    ],
)
def test_percent_rounds_half_up(spark, part, whole, expected):
    counts = spark.sql(f"SELECT {part}L AS part, {whole}L AS whole")
    assert counts.select(percent("part", "whole")).first()[0] == expected


def test_yield_drop_of_exactly_five_points_is_not_an_excursion(spark):
    assert (
        yields.detect_excursions(
            make_lots_with_yields(spark, {0: 100, 1: 100, 2: 100, 3: 85})
        ).collect()
        == []
    )


def test_yield_drop_over_five_points_is_an_excursion(spark):
    events = yields.detect_excursions(
        make_lots_with_yields(spark, {0: 100, 1: 100, 2: 100, 3: 84})
    )
    assert collect_sorted_tuples(events) == [(date(2008, 1, 4), 94.67, 100.0, -5.33)]


def test_calendar_gaps_do_not_shrink_rolling_yield_window(spark):
    rolling_yield = yields.rolling(make_lots_with_yields(spark, {0: 90, 1: 81, 19: 60}))
    assert [row.rolling_3d for row in rolling_yield.collect()] == [90.0, 85.5, 77.0]


def test_half_years_are_ordered_chronologically_not_by_label(spark):
    half_years = yields.compute_half_year_yield(
        make_lots_with_yields(spark, {365: 90, 366: 95})
    )
    assert [tuple(row) for row in half_years.collect()] == [
        ("H2 2008", 100, 90.0, None),
        ("H1 2009", 100, 95.0, 5.0),
    ]


def test_best_and_worst_month_break_ties_by_earliest_month(spark):
    lots = make_lots_with_yields(spark, {0: 90, 31: 80, 60: 90, 91: 80})
    assert collect_sorted_tuples(yields.get_best_and_worst_month(lots)) == [
        ("2008-02", 80.0, "2008-01", 90.0)
    ]


def test_date_range_includes_start_and_excludes_end(spark):
    lots = make_lots_with_yields(spark, {0: 10, 1: 20, 2: 30})
    assert collect_sorted_tuples(
        yields.compute_yield_in_range(lots, date(2008, 1, 2), datetime(2008, 1, 3))
    ) == [(100, 20, 20.0)]
    assert collect_sorted_tuples(
        yields.compute_yield_in_range(lots, "2009-01-01", "2009-02-01")
    ) == [(0, 0, None)]


def test_date_range_filter_is_pushed_down_to_scan(spark, sample):
    plan = physical_plan(
        yields.compute_yield_in_range(
            read_table(spark, sample, LOTS), "2008-08-01", "2008-09-01"
        )
    )
    assert (
        "PushedFilters: [IsNotNull(measure_time), GreaterThanOrEqual(measure_time"
        in plan
    )
    assert "ReadSchema: struct<measure_time:timestamp_ntz,pass_fail:smallint>" in plan


@pytest.mark.parametrize(
    ("second_fall", "events_per_episode"), [(10, [2]), (11, [1, 1])]
)
def test_excursions_at_most_a_week_apart_form_one_episode(
    spark, second_fall, events_per_episode
):
    passes_by_day = dict.fromkeys(range(14), 100) | {3: 70, second_fall: 70}
    episodes = excursions.find_excursion_episodes(
        make_lots_with_yields(spark, passes_by_day)
    ).collect()
    assert [episode.n_events for episode in episodes] == events_per_episode
    assert sum(episode.fail_lots for episode in episodes) == 60
