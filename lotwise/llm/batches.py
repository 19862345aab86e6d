"""Run vectorised code over Arrow batches of documents, a bounded amount of text at a time."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotwise.plans.scratch import make_scratch_path
from lotwise.sources.filesystem import Folder

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2 * 1024 * 1024

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors via the shared scratch directory, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    package = Path(__file__).parents[1]
    # A package running from an archive was passed to spark-submit, which already distributes it.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        folder = Folder(spark, make_scratch_path(spark, "code"))
        zip_name = f"{package.name}-tasks.zip"
        folder.create(zip_name, buffer.getvalue())
        spark.sparkContext.addPyFile(folder.child(zip_name))
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(kernel, schema)


def slice_bounds(texts: pa.Array, target_bytes: int) -> Iterator[tuple[int, int]]:
    """Return row ranges that each hold less than ``target_bytes`` of text, excluding their last row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_run_starts((np.cumsum(sizes) - sizes) // target_bytes).tolist()
    return zip(starts, [*starts[1:], len(texts)])


def slice_text_batches(batches: Batches, target_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches into slices holding about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"], target_bytes):
            yield batch[start:end]


def annotate(
    docs: DataFrame, kernel: Callable[[pa.Array], Sequence[pa.Array]], columns_ddl: str
) -> DataFrame:
    """Add the columns declared in ``columns_ddl``, which ``kernel`` computes from an array of non-null texts."""
    added_schema = StructType.fromDDL(columns_ddl)
    keep_indices = [
        index
        for index, name in enumerate(docs.columns)
        if name.lower() not in added_schema.names
    ]
    schema = StructType(
        [*(docs.schema[index] for index in keep_indices), *added_schema]
    )

    def annotate_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                [
                    *batch.select(keep_indices).columns,
                    *kernel(batch["text"].fill_null("")),
                ],
                schema.names,
            )

    return map_batches(docs, annotate_batches, schema)


def flatten_to_bytes(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(values) + 1`` offsets, treating null as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the element ``offsets`` into a binary array that shares its memory."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def dictionary_encode_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the ordered spans of ``data``, returning the distinct byte strings and each span's index."""
    spans_and_gaps = to_binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    encoded = spans_and_gaps.take(
        np.arange(0, len(spans_and_gaps), 2)
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def as_strings(values: pa.Array) -> list[str]:
    """Decode to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        value.decode(errors="replace")
        for value in values.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment sizes to cumulative offsets, from 0 to their total."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
