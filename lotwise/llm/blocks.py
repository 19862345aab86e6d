"""Store a corpus as compressed blocks of documents and count keys across all blocks.

Deduplication generates a key for nearly every word. One Spark row per key would shuffle many times the corpus
size, even though most keys are unique. Instead, each block sends four bytes per distinct key and receives the
global counts. A key that occurs in every document costs one entry per block, which avoids hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwise.llm.batches import (
    Batches,
    to_binary_array,
    flatten_to_bytes,
    find_run_starts,
    map_batches,
    slice_bounds,
)
from lotwise.plans.joins import get_shuffle_partitions
from lotwise.plans.scratch import checkpoint

BLOCK_BYTES = 3 * 1024 * 1024
KEYS_PER_RANGE = 1_500_000


def serialize_block(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_blocks(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the ID and the deserialized rows of each stored block."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for block_id, payload in zip(batch["block"].to_pylist(), batch["payload"]):
            yield block_id, pa.ipc.open_stream(
                payload.as_buffer(), options=options
            ).read_next_batch()


def deliver(
    blocks: DataFrame,
    messages: DataFrame,
    kernel: Callable[[int, pa.RecordBatch, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup blocks and messages by ``block``, and call ``kernel(block_id, rows, messages)`` once per block."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(block_table: pa.Table, block_messages: pa.Table) -> pa.Table:
        ((block_id, rows),) = deserialize_blocks(block_table.to_batches())
        return kernel(block_id, rows, block_messages).cast(arrow_schema)

    grouped_blocks = (
        blocks.select("block", "payload").toDF("block", "payload").groupBy("block")
    )
    return grouped_blocks.cogroup(messages.groupBy("block")).applyInArrow(
        apply_kernel, schema
    )


def _sum_key_counts(requests: pa.Table) -> pa.Table:
    """Sum the key counts in one hash range and return each block's totals in the order it sent the keys."""
    keys, offsets = flatten_to_bytes(requests["keys"])
    _, key_indices = np.unique(keys.view(np.uint32), return_inverse=True)
    totals = np.bincount(
        key_indices, flatten_to_bytes(requests["counts"])[0].view(np.uint32)
    )
    response_counts = np.minimum(totals, 2**32 - 1).astype(np.uint32)[key_indices]
    return requests.select(["block", "range"]).append_column(
        "counts", to_binary_array(response_counts, offsets // 4)
    )


def lookup_key_counts(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Look up in ``responses`` the global count of each of the ``keys`` a block sent to ``BlockStore.census``."""
    totals = flatten_to_bytes(responses.sort_by("range")["counts"])[0].view(np.uint32)
    return totals[np.unique(keys, return_inverse=True)[1]]


@dataclass(frozen=True)
class BlockStore:
    """Blocks held in ``stored`` as a ``block`` ID and a ``payload``. Block ID plus row offset is a unique row ID."""

    stored: DataFrame
    text_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> BlockStore:
        """Read ``docs`` once and checkpoint it to shared storage, so that every later pass sees the same blocks."""
        max_bytes = BLOCK_BYTES

        def split_into_blocks(batches: Batches) -> Batches:
            for batch in batches:
                rows = pa.RecordBatch.from_struct_array(batch["doc"])
                for start, end in slice_bounds(rows["text"], max_bytes):
                    block = rows[start:end]
                    columns = [
                        batch["row"][start : start + 1],
                        [block["text"].nbytes],
                        [serialize_block(block)],
                    ]
                    yield pa.record_batch(columns, ["block", "text_bytes", "payload"])

        indexed_docs = docs.select(
            F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")
        )
        blocks = checkpoint(
            map_batches(
                indexed_docs,
                split_into_blocks,
                "block long, text_bytes long, payload binary",
            )
        )
        return cls(blocks, blocks.agg(F.sum("text_bytes")).first()[0] or 0)

    def census(
        self, extract_keys: Callable[[pa.Array], np.ndarray], bytes_per_key: float
    ) -> DataFrame:
        """Count the 64-bit hashes from ``extract_keys`` across all texts. Return messages for ``lookup_key_counts``.

        Hashes are range-partitioned and only 32 bits of each are shuffled, so about one in 3,000 collides with
        another, regardless of corpus size. Counts are never underestimated, and equal keys always get the same
        count. They are safe for ordering and pruning keys but must not be used to decide a match.
        """
        n_ranges = max(
            get_shuffle_partitions(self.stored),
            math.ceil(self.text_bytes / bytes_per_key / KEYS_PER_RANGE),
        )

        def build_requests(batches: Batches) -> Batches:
            for block_id, docs in deserialize_blocks(batches):
                keys, counts = np.unique(extract_keys(docs["text"]), return_counts=True)
                range_ids = (((keys >> 32) * np.uint64(n_ranges)) >> 32).astype(
                    np.int64
                )
                starts = find_run_starts(range_ids)
                offsets = np.append(starts, len(keys))
                yield pa.record_batch(
                    {
                        "block": np.full(len(starts), block_id),
                        "range": range_ids[starts],
                        "keys": to_binary_array(keys.astype(np.uint32), offsets),
                        "counts": to_binary_array(counts.astype(np.uint32), offsets),
                    }
                )

        requests = map_batches(
            self.stored,
            build_requests,
            "block long, range long, keys binary, counts binary",
        )
        return requests.groupBy("range").applyInArrow(
            _sum_key_counts, "block long, range long, counts binary"
        )
