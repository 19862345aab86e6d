"""Column helpers for per-document operators that use only built-in Spark functions."""

from __future__ import annotations

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stashed_column_name(place: int) -> str:
    return f"given_{place}"


def stash_columns(docs: DataFrame) -> DataFrame:
    """Rename all input columns to avoid collisions with intermediate columns, and add a non-null ``text``."""
    rows = docs.select("*", F.coalesce("text", F.lit("")))
    return rows.toDF(*map(_stashed_column_name, range(len(docs.columns))), "text")


def restore_columns(
    rows: DataFrame, docs: DataFrame, added_cols: Sequence[str] = ()
) -> DataFrame:
    """Undo ``stash_columns(docs)`` and keep ``added_cols``, which replace any original columns of the same name."""
    original_cols = (
        F.col(_stashed_column_name(i)).alias(name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in added_cols
    )
    return rows.select(*original_cols, *added_cols)


def with_columns_evaluated_once(rows: DataFrame, **values: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer inlines an ordinary column's expression into the filters and lambdas that use it, so an array
    would be recomputed for each of its own elements. A generator acts as an optimization barrier.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in values.items())))
        ),
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON, passing it to Spark in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def extract_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_at_spaces(text: Column | str) -> Column:
    """Split on spaces and drop empty tokens. This is several times faster than matching words with a regex."""
    return F.array_remove(F.split(text, " "), "")


def lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
