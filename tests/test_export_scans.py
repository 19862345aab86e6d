"""Tests for reading back wide exports in a single pass, regardless of their contents."""

from __future__ import annotations

import pytest
from lotwise.schema import SENSORS
from lotwise.sources import exports
from tests.regular import EARLY
from tests.support import make_df, collect_sorted_tuples, write_csv_files

TWO_SENSORS = [(1, "S", "name", "step"), (2, "", "name", "step")]
FAILED_LOT = (1, "A", EARLY, 1)


def test_headers_define_columns_and_are_not_counted_as_lots(spark, tmp_path):
    header = "Time,S,Pass/Fail"
    files = {
        "a.csv": [header],
        "b.csv": [header, f"{EARLY},2.5,1"],
        "c.csv": [header, f"{EARLY},,-1"],
    }
    profile = exports.profile_wide(
        make_df(spark, SENSORS, TWO_SENSORS), write_csv_files(tmp_path, files)
    )
    assert collect_sorted_tuples(profile) == [("S", 1, 1, 1, 1, 2.5, 2.5)]
