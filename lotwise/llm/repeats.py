"""Exact substring deduplication using the suffix order of a corpus's prefix-free parse (see ``parsing``).

1. Parse each block of documents and count phrases across the corpus. A repeated window contains at least one
   whole phrase, and only repeated ones, so keep just the parse suffixes that cover the repetitive text.
2. Deduplicate parse suffixes that match over the full span of their windows. All those windows are repeated.
3. Partition the distinct suffixes by first phrase. Each shard combines the dictionary and parse suffix arrays
   into corpus suffix order, and reports the windows that have no equal neighbour and are therefore unique.
4. Remove the bytes covered by the remaining candidate windows from each block.

The cost after phrase counting scales with the amount of distinct repetitive text, not the number of copies. Phrases
and parse suffixes are identified by 128-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwise.llm.batches import (
    Batches,
    to_list_array,
    sizes_to_offsets,
    to_binary_array,
    flatten_to_bytes,
    map_batches,
    offsets_to_parent_indices,
    runs,
    spread,
)
from lotwise.llm.blocks import (
    BlockStore,
    lookup_key_counts,
    deliver,
    serialize_block,
    deserialize_blocks,
)
from lotwise.llm.parsing import PrefixFreeParser, iter_substrings, find_unique_windows
from lotwise.plans.joins import get_shuffle_partitions
from lotwise.plans.scratch import checkpoint, new_workspace, releasing_shuffles

MIN_REPEAT_BYTES = 200
SUFFIXES_PER_SHARD = 100_000
# Phrases with more occurrences than this are hot keys. Their windows are partitioned individually to avoid skew.
HOT_PHRASE = 50_000

# Ranges of window start offsets in a block. Weight 1 marks candidate repeats; weight -1 cancels those found unique.
STARTS_SCHEMA = "block long, first long, count long, weight int"


def _fingerprints(values: Iterable[bytes]) -> pa.Array:
    digests = np.fromiter(map(xxhash.xxh3_128_digest, values), "V16")
    return to_binary_array(digests.view(np.uint8), 16 * np.arange(len(digests) + 1))


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side steps of the search. A parse suffix is stored as ``context``, the bytes its windows span."""

    parser: PrefixFreeParser
    hot_phrase: int

    def phrase_hashes(self, texts: pa.Array) -> np.ndarray:
        return self.parser.parse(flatten_to_bytes(texts)[0].tobytes())[1]

    def repetitive_part(
        self, block: int, docs: pa.RecordBatch, key_counts: pa.Table
    ) -> pa.Table:
        """Return one row with the distinct parse suffixes that start with a repeated phrase, and window starts."""
        data, offsets = flatten_to_bytes(docs["text"])
        text = data.tobytes()
        length = self.parser.length
        trigger_bytes = self.parser.trigger_bytes
        triggers, hashes = self.parser.parse(text)
        counts = lookup_key_counts(hashes, key_counts)
        starts = triggers[:-1]
        ends = triggers[1:] + trigger_bytes
        doc_idx = np.searchsorted(offsets, starts, "right") - 1

        # Assign each window to its first phrase. It must end before the end of the next non-repeated phrase.
        run_starts, run_ends = runs((counts > 1) & (ends <= offsets[doc_idx + 1]))
        phrase_idx = spread(run_starts, run_ends - run_starts)
        run_limit = np.repeat(
            np.append(ends - 1, len(text))[run_ends], run_ends - run_starts
        )
        first = np.maximum(
            np.append(-1, starts)[phrase_idx] + 1, offsets[doc_idx[phrase_idx]]
        )
        last = np.minimum(
            starts[phrase_idx],
            np.minimum(run_limit, offsets[doc_idx[phrase_idx] + 1]) - length,
        )
        phrase_idx, first, last = (
            values[first <= last] for values in (phrase_idx, first, last)
        )

        contexts = _fingerprints(
            iter_substrings(text, first, last + length)
        ).dictionary_encode()
        _, distinct_idx, copies = np.unique(
            contexts.indices.to_numpy(), return_index=True, return_counts=True
        )
        suffixes = {
            "context": pa.array(
                iter_substrings(text, first[distinct_idx], last[distinct_idx] + length),
                pa.binary(),
            ),
            "copies": copies,
            "first": first[distinct_idx],
            "lead": (starts[phrase_idx] - first)[distinct_idx],
            "phrase_bytes": (ends - starts)[phrase_idx][distinct_idx],
            "is_hot": counts[phrase_idx][distinct_idx] > self.hot_phrase,
        }
        is_range_start = np.append(True, first[1:] > last[:-1] + 1)[: len(first)]
        return pa.table(
            {
                "block": [block],
                "payload": [serialize_block(pa.record_batch(suffixes))],
                "n_suffixes": [len(distinct_idx)],
                "first": [first[is_range_start]],
                "count": [
                    last[np.roll(is_range_start, -1)] + 1 - first[is_range_start]
                ],
            }
        )

    def fingerprints(self, batches: Batches) -> Batches:
        for block, suffixes in deserialize_blocks(batches):
            yield pa.record_batch(
                {
                    "fingerprint": _fingerprints(
                        suffixes["context"].to_numpy(zero_copy_only=False)
                    ),
                    "block": np.full(len(suffixes), block),
                    "copies": suffixes["copies"],
                }
            )

    def spell(
        self, block: int, suffixes: pa.RecordBatch, canonical: pa.Table, n_shards: int
    ) -> pa.Table:
        """Split this block's canonical parse suffixes around their first phrase and assign them to shards."""
        length = self.parser.length
        context_hashes = _fingerprints(
            suffixes["context"].to_numpy(zero_copy_only=False)
        )
        suffixes = suffixes.take(
            pc.index_in(
                canonical["fingerprint"].cast(pa.binary()), context_hashes
            ).combine_chunks()
        )
        data, offsets = flatten_to_bytes(suffixes["context"])
        text = data.tobytes()
        is_hot = suffixes["is_hot"].to_numpy(zero_copy_only=False)

        n_parts = np.where(is_hot, np.diff(offsets) - length + 1, 1)
        row_idx = offsets_to_parent_indices(sizes_to_offsets(n_parts))
        start = spread(offsets[:-1], n_parts)
        is_hot = is_hot[row_idx]
        prefix_bytes = suffixes["lead"].to_numpy()[row_idx]
        end = np.where(is_hot, start + length, offsets[row_idx + 1])
        phrase_start = offsets[row_idx] + prefix_bytes
        phrase_end = phrase_start + suffixes["phrase_bytes"].to_numpy()[row_idx]
        shard_keys = iter_substrings(
            text,
            np.where(is_hot, start, phrase_start),
            np.where(is_hot, end, phrase_end),
        )
        return pa.table(
            {
                "shard": np.fromiter(
                    map(xxhash.xxh3_64_intdigest, shard_keys), np.uint64
                )
                % np.uint64(n_shards),
                "before": pa.array(
                    iter_substrings(text, start, phrase_start), pa.binary()
                ),
                "phrase": _fingerprints(
                    iter_substrings(text, phrase_start, phrase_end)
                ),
                "phrase_bytes": phrase_end - phrase_start,
                "after": pa.array(iter_substrings(text, phrase_end, end), pa.binary()),
                "block": np.full(len(row_idx), block),
                # Duplicated suffixes are known repeats, included only for comparison, so their position is null.
                "position": pa.array(
                    suffixes["first"].to_numpy()[row_idx] + prefix_bytes,
                    mask=canonical["copies"].to_numpy()[row_idx] > 1,
                ),
            }
        )

    def unique_starts(self, shard: pa.Table) -> pa.Table:
        row_idx, distance, count = find_unique_windows(shard, self.parser.length)
        unique_ranges = {
            "block": shard["block"].take(row_idx),
            "first": pc.subtract(shard["position"].take(row_idx), distance + count - 1),
            "count": count,
            "weight": np.full(len(row_idx), -1, np.int32),
        }
        return pa.table(unique_ranges).drop_null()


def _find_repeat_starts(blocks: BlockStore, length: int) -> DataFrame:
    """Return ``STARTS_SCHEMA`` rows whose weights sum to 1 exactly where a repeated window starts."""
    if length < 3:
        raise ValueError("repeats must have at least 3 bytes")
    spark = blocks.stored.sparkSession
    finder = _RepeatFinder(PrefixFreeParser(length), HOT_PHRASE)
    with new_workspace(spark) as workspace, releasing_shuffles(spark):
        phrase_counts = blocks.census(finder.phrase_hashes, (finder.parser.gap + 1) / 2)
        parse_schema = "block long, payload binary, n_suffixes long, first array<long>, count array<long>"
        parsed = workspace.keep(
            deliver(blocks.stored, phrase_counts, finder.repetitive_part, parse_schema)
        )
        n_suffixes = parsed.agg(F.sum("n_suffixes")).first()[0] or 0
        n_shards = max(
            get_shuffle_partitions(parsed), math.ceil(n_suffixes / SUFFIXES_PER_SHARD)
        )

        suffix_blocks = parsed.select("block", "payload")
        canonical = (
            map_batches(
                suffix_blocks,
                finder.fingerprints,
                "fingerprint binary, block long, copies long",
            )
            .groupBy("fingerprint")
            .agg(F.min("block").alias("block"), F.sum("copies").alias("copies"))
        )
        suffixes = deliver(
            suffix_blocks,
            canonical,
            lambda block, batch, canonical_rows: finder.spell(
                block, batch, canonical_rows, n_shards
            ),
            "shard long, before binary, phrase binary, phrase_bytes int, after binary, block long, position long",
        )
        unique_starts = suffixes.groupBy("shard").applyInArrow(
            lambda shard: finder.unique_starts(shard), STARTS_SCHEMA
        )
        candidate_starts = parsed.select(
            "block", F.inline(F.arrays_zip("first", "count")), F.lit(1).alias("weight")
        )
        return checkpoint(candidate_starts.union(unique_starts))


def _build_repeat_mask(n_bytes: int, starts: pa.Table, length: int) -> np.ndarray:
    """Return a boolean mask of the block's bytes that fall in a repeated window."""

    def build_coverage_mask(
        range_starts: np.ndarray, range_ends: np.ndarray, weights: np.ndarray | int
    ) -> np.ndarray:
        deltas = np.zeros(n_bytes + 1, np.int32)
        np.add.at(deltas, range_starts, weights)
        np.subtract.at(deltas, range_ends, weights)
        return np.cumsum(deltas[:-1], dtype=np.int32) > 0

    first, count, weight = (
        starts[name].to_numpy() for name in ("first", "count", "weight")
    )
    run_starts, run_ends = runs(build_coverage_mask(first, first + count, weight))
    return build_coverage_mask(run_starts, run_ends - 1 + length, 1)


def _remove_spans(
    data: np.ndarray, offsets: np.ndarray, is_removed: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return the maximal removed spans and the remaining bytes of each text."""
    starts, ends = runs(is_removed)
    inner_offsets = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    split_points = inner_offsets[
        is_removed[inner_offsets - 1] & is_removed[inner_offsets]
    ]
    starts = np.sort(np.append(starts, split_points))
    ends = np.sort(np.append(ends, split_points))

    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = offsets[offsets_to_parent_indices(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return to_list_array(spans, span_offsets), to_binary_array(
        data[~is_removed], offsets - sizes_to_offsets(ends - starts)[span_offsets]
    )


def find_repeats(docs: DataFrame, length: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Add ``spans``, the maximal runs of repeated bytes in the UTF-8 text, and ``kept``, the remaining bytes.

    A byte is repeated if it falls in a substring of ``length`` bytes that also occurs elsewhere, even at an
    overlapping position in the same document. Every occurrence is marked, including the first, and substrings never
    cross documents. Spans have zero-based byte offsets ``start`` and ``end`` (exclusive), and may split a character.

    Null text is treated as empty. Each row is a separate document, so duplicate rows count as repeats regardless of
    their ids. Existing ``spans`` and ``kept`` columns are replaced; other columns pass through.
    """
    docs = docs.drop("spans", "kept")
    added_fields = StructType.fromDDL(
        "spans array<struct<start: long, end: long>>, kept binary"
    )
    schema = StructType([*docs.schema.toNullable(), *added_fields])

    def annotate_block(_: int, batch: pa.RecordBatch, starts: pa.Table) -> pa.Table:
        data, offsets = flatten_to_bytes(batch["text"])
        return pa.table(
            [
                *batch.columns,
                *_remove_spans(
                    data, offsets, _build_repeat_mask(len(data), starts, length)
                ),
            ],
            schema.names,
        )

    blocks = BlockStore.of(docs)
    return deliver(
        blocks.stored, _find_repeat_starts(blocks, length), annotate_block, schema
    )


def remove_repeats(docs: DataFrame, length: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from ``text``, preserving all rows and columns.

    If any byte of a character is removed, the whole character is, so texts stay valid UTF-8. Null text stays null.
    """

    def deduplicate_block(_: int, batch: pa.RecordBatch, starts: pa.Table) -> pa.Table:
        data, offsets = flatten_to_bytes(batch["text"])
        is_removed = _build_repeat_mask(len(data), starts, length)
        is_continuation = np.append((data & 0xC0) == 0x80, False)
        is_continuation[offsets] = False
        continuation_idx = np.flatnonzero(is_continuation)
        while len(
            split_idx := continuation_idx[
                is_removed[continuation_idx - 1] != is_removed[continuation_idx]
            ]
        ):
            is_removed[split_idx - 1] = is_removed[split_idx] = True
        texts = pc.if_else(
            batch["text"].is_valid(),
            _remove_spans(data, offsets, is_removed)[1].view(pa.string()),
            None,
        )
        return pa.table(batch).set_column(
            batch.schema.get_field_index("text"), "text", texts
        )

    blocks = BlockStore.of(docs)
    return deliver(
        blocks.stored,
        _find_repeat_starts(blocks, length),
        deduplicate_block,
        docs.schema.toNullable(),
    )
