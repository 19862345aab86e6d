"""Exact distinct counts of ids using 64-bit bitmaps.

Ids are assigned in contiguous ranges. Grouping by ``bitmap_word_index`` and OR-ing ``bitmap_bit_mask`` lets
a task pre-aggregate up to 64 ids into one row before the shuffle, whereas grouping by id needs one row per id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_word_index(id_column: Column | str) -> Column:
    """Return the index of the 64-bit word that contains the id."""
    return F.shiftright(id_column, 6)


def bitmap_bit_mask(id_column: str) -> Column:
    """Return the bit mask for the id's position within its word."""
    return F.expr(f"shiftleft(1L, int({id_column} & 63))")


def bitmap_count_distinct(bit_mask: Column | str) -> Column:
    """Aggregate function: count the distinct ids within a word."""
    return F.bit_count(F.bit_or(bit_mask))
