"""Publish each micro-batch of a stream to a warehouse exactly once.

Late rows and corrections may be weeks old and must all be processed, so no stream has a watermark. State
grows with the number of distinct keys, so it is stored in RocksDB rather than on the executor heap.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotwise.sources.warehouse import STREAM_MARKER_PREFIX, Draft, Warehouse

BATCHES_PER_COMPACTION = 50

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = threading.Lock()


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``msg_id``, regardless of how often or how late a message is redelivered.

    Spark's streaming deduplication shuffles every copy of an id to the same task. Each Arrow batch is
    deduplicated locally first, to avoid skew when a producer keeps resending one message.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["msg_id"].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(["msg_id"])


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a stream copies when it starts."""
    unset_keys = [key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_warehouse_stream(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[Draft, DataFrame], object],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that writes each batch to a draft via ``apply_batch``, which must read it exactly once.

    The batch id is committed in the same manifest as the tables, so writes are idempotent: a batch
    replayed after a restart is either applied in full or skipped. With a trigger ``interval`` such as
    ``"1 minute"`` the stream keeps running; without one it stops after processing all available data.
    """
    marker_key = STREAM_MARKER_PREFIX + name

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        draft = warehouse.draft()
        if draft.marks.get(marker_key, -1) >= batch_id:
            # Already committed, but Spark's state store advances only if the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        apply_batch(draft, batch)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in list(draft.grown):
                draft.compact(table)
        draft.marks[marker_key] = batch_id
        draft.publish()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(publish_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _stream_start_lock, _use_state_store_defaults(stream.sparkSession):
        return writer.start(checkpointLocation=f"{warehouse.root}/_streams/{name}")
