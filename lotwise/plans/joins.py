"""Join helpers that broadcast a table only after checking its size, and otherwise salt hot keys to handle skew."""

from __future__ import annotations

import heapq
import itertools
import math
import os.path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from lotwise.functions.bitmaps import bitmap_bit_mask, bitmap_word_index
from lotwise.plans.sizing import repartition_by_keys

BROADCAST_BYTES = 64 * 1024 * 1024
WORD_BYTES = 8
ROW_OVERHEAD_BYTES = 16

# Spark estimates sizes from compressed files; rows can be up to this many times larger in memory.
MAX_EXPANSION = 32

MAX_LISTED_IDS = 10_000
MAX_LISTED_RANGES = 64
MAX_PAGE_RANGES = 160
# Each range predicate is evaluated on every row, so a gap below this fraction of the range is not worth skipping.
MIN_GAP_SHARE = 1 / 16

# Number of bitmap words that fit within the broadcast limit. Prime, so that strided ids map to all words.
SIEVE_WORDS = 2_097_143

# A key is hot if it has at least this share of the rows, so there are at most 1 / HOT_KEY_MIN_SHARE hot keys.
HOT_KEY_MIN_SHARE = 0.001
HOT_KEY_SAMPLE_FRACTION = 0.02
SALTS_PER_PARTITION = 64


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _variable_length_bytes(field: StructField) -> Column | None:
    """Return the bytes used beyond the fixed-width slot by a string, binary, or array of numbers or flat structs."""
    if isinstance(field.dataType, StringType | BinaryType):
        return F.octet_length(field.name)
    if isinstance(field.dataType, ArrayType):
        element_type = field.dataType.elementType
        words_per_element = (
            len(element_type) + 2 if isinstance(element_type, StructType) else 1
        )
        return F.array_size(field.name) * (words_per_element * WORD_BYTES)
    return None


def _estimate_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _measure_bytes(rows: DataFrame) -> int:
    size_aggs = [
        F.sum(size)
        for size in map(_variable_length_bytes, rows.schema)
        if size is not None
    ]
    n_rows, *variable_bytes = rows.agg(F.count("*"), *size_aggs).first()
    return n_rows * (ROW_OVERHEAD_BYTES + WORD_BYTES * len(rows.columns)) + sum(
        filter(None, variable_bytes)
    )


def fits_broadcast(rows: DataFrame, n_rows: int) -> bool:
    """Return whether ``n_rows`` fixed-width rows fit within the broadcast limit, without evaluating ``rows``."""
    return (
        n_rows * (ROW_OVERHEAD_BYTES + WORD_BYTES * len(rows.columns))
        <= BROADCAST_BYTES
    )


def _is_small(rows: DataFrame, share: float = 1.0) -> bool:
    """Return whether ``rows`` fits in a ``share`` of the broadcast limit. Runs a job unless its source files are tiny.

    Spark's own check is not enough: its estimate does not shrink after a filter or an aggregation, and by
    the time adaptive query execution (AQE) has the actual size, the large side is already being shuffled.
    """
    max_bytes = share * BROADCAST_BYTES
    return (
        _estimate_bytes(rows) * MAX_EXPANSION <= max_bytes
        or _measure_bytes(rows) <= max_bytes
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits the limit. Larger inputs shuffle as usual, so avoid skewed join keys.

    The size check may evaluate ``rows``, so checkpoint expensive inputs first.
    """
    return F.broadcast(rows) if _is_small(rows) else rows


def _to_sql_literal(key: int | str) -> str:
    return (
        f"CAST(X'{key.encode().hex()}' AS STRING)" if isinstance(key, str) else str(key)
    )


def _merge_nearby_ranges(ranges: list[tuple]) -> list[tuple]:
    merged = []
    for low, high in sorted(ranges):
        if (
            merged
            and isinstance(low, int)
            and low - merged[-1][1] < MIN_GAP_SHARE * (high - low)
        ):
            merged[-1] = (merged[-1][0], high)
        else:
            merged.append((low, high))
    return merged


def _compute_prefix_ranges(keys: DataFrame) -> list[tuple]:
    """Return (min, max) key ranges, grouping by the longest prefix that keeps the number of groups small."""
    if isinstance(keys.schema[0].dataType, StringType):
        prefixes = [F.substring(keys[0], 1, length) for length in range(20)]
    else:
        prefixes = [F.shiftright(keys[0], bits) for bits in range(63, 0, -3)]
    counts = keys.agg(*map(F.approx_count_distinct, prefixes)).first()
    longest = [
        prefix for prefix, count in zip(prefixes, counts) if count <= MAX_LISTED_RANGES
    ][-1]
    return _merge_nearby_ranges(
        [
            row[1:]
            for row in keys.groupBy(longest)
            .agg(F.min(keys[0]), F.max(keys[0]))
            .collect()
        ]
    )


def _split_keys_into_ranges(keys: list) -> list[tuple]:
    """Split sorted keys at their widest gaps and return the (min, max) of each range."""

    def gap_before(index: int) -> int:
        low, high = keys[index - 1], keys[index]
        return (
            -len(os.path.commonprefix([low, high]))
            if isinstance(low, str)
            else high - low
        )

    split_points = sorted(
        heapq.nlargest(MAX_PAGE_RANGES - 1, range(1, len(keys)), key=gap_before)
    )
    return [
        (keys[start], keys[end - 1])
        for start, end in itertools.pairwise([0, *split_points, len(keys)])
    ]


def _in_ranges(column: str, ranges: list[tuple]) -> Column:
    return F.expr(
        " OR ".join(
            f"({column} >= {_to_sql_literal(low)} AND {column} <= {_to_sql_literal(high)})"
            for low, high in ranges
        )
    )


def build_pushdown_filter(
    keys_df: DataFrame, column: str, is_ordered: bool = False
) -> Column:
    """Build a predicate on the integer or string keys in ``keys_df`` that can be pushed down to Parquet.

    A join alone scans every row. A small key set is pushed down as an IN list, and a large one as key ranges.
    Parquet can skip row groups with an IN list but needs ranges to skip pages, so a table sorted by the column
    (``is_ordered``) gets both. The filter has no false negatives, but a join must still remove false positives.
    """
    keys = keys_df.select(column).dropna()
    if not isinstance(keys.schema[0].dataType, IntegralType | StringType):
        return F.lit(True)
    key_rows = keys.take(MAX_LISTED_IDS + 1)
    if len(key_rows) > MAX_LISTED_IDS:
        return _in_ranges(column, _compute_prefix_ranges(keys))
    sorted_keys = sorted({key for (key,) in key_rows})
    in_list = F.expr(
        f"{column} IN ({', '.join(map(_to_sql_literal, sorted_keys)) or 'NULL'})"
    )
    return (
        in_list & _in_ranges(column, _split_keys_into_ranges(sorted_keys))
        if is_ordered and sorted_keys
        else in_list
    )


def prune_scan(rows: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Pre-filter ``rows`` before a join with ``keys_df``; see ``build_pushdown_filter``."""
    return rows.filter(build_pushdown_filter(keys_df, column))


def _get_bitmap_position(
    rows: DataFrame, keys_df: DataFrame, column: str
) -> tuple[Column, Column] | None:
    """Return a key's word index and bit mask, or None unless the key columns are both integers or both strings."""
    key_types = [side.schema[column].dataType for side in (rows, keys_df)]
    if all(isinstance(key_type, IntegralType) for key_type in key_types):
        key_sql = f"bigint({column})"
    elif all(key_type == StringType() for key_type in key_types):
        key_sql = f"xxhash64({column})"
    else:
        return None
    return F.pmod(
        bitmap_word_index(F.expr(key_sql)), F.lit(SIEVE_WORDS)
    ), bitmap_bit_mask(key_sql)


def _join_bitmap(
    rows: DataFrame, bitmap: DataFrame, word_index: Column, bit_mask: Column, how: str
) -> DataFrame:
    return rows.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        how,
    )


def split_by_bitmap(
    rows: DataFrame, keys_df: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys_df`` and definite non-matches, without shuffling ``rows``.

    The key bitmap is bounded in size, so it can always be broadcast. A join must still remove false positives.
    """
    if (position := _get_bitmap_position(rows, keys_df, column)) is None:
        return rows, rows.limit(0)
    word_index, bit_mask = position
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return _join_bitmap(rows, bitmap, word_index, bit_mask, "left_semi"), _join_bitmap(
        rows, bitmap, word_index, bit_mask, "left_anti"
    )


def sparse_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join a ``table`` that matches few of ``rows``. If it is too large to broadcast, shuffle only candidate rows.

    ``how`` is inner, left, left_semi or left_anti. Candidates are selected using the first join key.
    """
    if _is_small(table):
        return rows.join(F.broadcast(table), keys, how)
    candidates, unmatched = split_by_bitmap(rows, table, keys[0])
    # Without the merge hint, Spark may still broadcast the table based on its file size.
    joined = candidates.join(table.hint("merge"), keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def join_on_uniform_key(
    rows: DataFrame, table: DataFrame, key: str, share: float = 1.0
) -> DataFrame:
    """Inner join on an unskewed key: broadcast within a ``share`` of the limit, else sort-merge in bounded tasks."""
    if _is_small(table, share):
        return rows.join(F.broadcast(table), key)
    return repartition_by_keys(rows, rows.count(), key).join(table.hint("merge"), key)


def join_by_id(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Like ``join_on_uniform_key``, but broadcast a large table of only unique ids as an exact bitmap if that fits."""
    if _is_small(table):
        return rows.join(F.broadcast(table), key)
    if table.columns == [key] and all(
        isinstance(side.schema[key].dataType, IntegralType) for side in (rows, table)
    ):
        word_index = bitmap_word_index(key)
        bit_mask = bitmap_bit_mask(key)
        words = table.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits"), F.count(key).alias("n_ids")
        )
        bitmap = words.drop("n_ids")
        if (
            _is_small(bitmap)
            and words.filter(F.col("n_ids") > F.bit_count("_bits")).isEmpty()
        ):
            return _join_bitmap(rows, bitmap, word_index, bit_mask, "left_semi").select(
                key, *rows.drop(key).columns
            )
    return join_on_uniform_key(rows, table, key)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str | list[str],
    how: str = "inner",
    like: DataFrame | None = None,
    share: float = 1.0,
    n_rows: int = 0,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` that has one row per key.

    ``how`` is any join that preserves only the left side: inner, left, left_semi or left_anti.
    ``like`` is a DataFrame with the same hot keys that is cheaper to sample. A job that chains many
    lookups can restrict each to a ``share`` of the broadcast limit. If the row count ``n_rows`` is
    given, a shuffle join is repartitioned to bound the number of rows sorted per task.
    """
    keys = [key] if isinstance(key, str) else key
    if _is_small(table, share):
        return rows.join(F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, how, like, n_rows)


def _build_key_hash_sql(keys: list[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _sample_hot_keys(rows: DataFrame, keys: list[str]) -> dict[int, tuple[float, int]]:
    """Sample ``rows`` and map each hot key's hash to its share and row count in the sample."""
    counts = (
        rows.sample(fraction=HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(F.expr(_build_key_hash_sql(keys)).alias("key"))
        .count()
    )
    shares = counts.withColumn(
        "share", F.col("count") / counts.agg(F.sum("count")).scalar()
    )
    return {
        key_hash: (share, count)
        for key_hash, count, share in shares.filter(
            F.col("share") >= HOT_KEY_MIN_SHARE
        ).collect()
    }


def build_hot_key_filter(rows: DataFrame, keys: list[str]) -> Column | None:
    """Return a non-nullable predicate matching the hot keys of ``rows``, or None if there are no hot keys."""
    hot_hashes = ", ".join(f"{key_hash}L" for key_hash in _sample_hot_keys(rows, keys))
    return (
        F.expr(f"{_build_key_hash_sql(keys)} IN ({hot_hashes})") if hot_hashes else None
    )


def _compute_salt_counts(rows: DataFrame, keys: list[str]) -> Column:
    """Return the number of salts for each row's key: proportional to its share for a hot key, otherwise 1.

    In a tiny sample every key has a large share, so the number is capped at the key's sampled row count.
    """
    salt_budget = SALTS_PER_PARTITION * get_shuffle_partitions(rows)
    hot_keys = _sample_hot_keys(rows, keys).items()
    entries = ", ".join(
        f"{key_hash}L, {min(math.ceil(share * salt_budget), count)}"
        for key_hash, (share, count) in hot_keys
    )
    return F.expr(
        f"coalesce(try_element_at(map({entries}), {_build_key_hash_sql(keys)}), 1)"
        if entries
        else "1"
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    like: DataFrame | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Shuffle join, salting hot keys (including null) to distribute their rows across all partitions.

    Hot keys are detected by sampling, and only their ``table`` rows are replicated for each salt. The salt is a
    hash of the row rather than a random number, so a retried task sends its rows to the same partitions.
    """
    n_salts = _compute_salt_counts(rows if like is None else like, keys).cast("bigint")
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), n_salts))
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return (
        repartition_by_keys(salted, n_rows, *keys, "_salt")
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )
