"""Bin-pack tokenized documents into training sequences, splitting only those that exceed the sequence length.

Documents are tokenized in their input partitions. Their chunks are hash-partitioned into groups of bounded size,
and each group is packed with best-fit decreasing and improved by swaps (see ``bins``). Each group is a
representative sample of the corpus, so packing them independently costs about half a sequence per group.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from lotwise.llm.batches import (
    Batches,
    to_list_array,
    as_strings,
    sizes_to_offsets,
    flatten_to_bytes,
    map_batches,
    offsets_to_parent_indices,
    ship_package,
    spread,
    slice_text_batches,
)
from lotwise.llm.bins import best_fit_decreasing, improve_by_swaps
from lotwise.llm.vocabulary import SPACE, VocabularyFile, WordCache, space_boundary_mask
from lotwise.plans.joins import broadcast_if_small
from lotwise.plans.scratch import Workspace, checkpoint, make_scratch_path

SEQUENCE_TOKENS = 4096
PIECES_PER_GROUP = 50_000

# Config of tokenizers that lowercase their input, drop whitespace and encode each word independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def _encodes_words_independently(config: dict) -> bool:
    def is_special_token(token: dict) -> bool:
        content = token["content"]
        return (
            content[:2] + content[-2:] == "<||>"
            and content[2:-2].isalpha()
            and not token["single_word"]
        )

    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(map(is_special_token, config["added_tokens"]))
    )


def _normalize_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return text that tokenizes identically but has fewer distinct words, and its word boundary mask.

    Converts whitespace to spaces, lowercases initial capitals, and splits periods and commas from the preceding word.
    """
    data = np.where((data >= ord("\t")) & (data <= ord("\r")), np.uint8(SPACE), data)
    capitals = np.flatnonzero((data[1:-1] >= ord("A")) & (data[1:-1] <= ord("Z"))) + 1
    # Uppercase and lowercase letters can compose differently with a combining accent, so the next byte must be ASCII.
    data[capitals[(data[capitals - 1] == SPACE) & (data[capitals + 1] < 0x80)]] += ord(
        "a"
    ) - ord("A")
    is_boundary = space_boundary_mask(data)
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[
        punctuation[
            (data[punctuation - 1] >= ord("a")) & (data[punctuation - 1] <= ord("z"))
        ]
    ] = True
    return data, is_boundary


class _Encoder:
    def __init__(self, config: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(config)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = (
            WordCache(self._ids_of_words)
            if _encodes_words_independently(json.loads(config))
            else None
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _ids_of_words(self, words: list[bytes]) -> list[list[int]]:
        return self._ids([word.decode(errors="replace") for word in words])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._cache is None:
            encoded = [np.array(ids, np.int32) for ids in self._ids(as_strings(texts))]
            return np.concatenate(encoded), sizes_to_offsets(list(map(len, encoded)))
        data, offsets = flatten_to_bytes(texts)
        data, is_boundary = _normalize_words(data)
        return self._cache.encode(data, offsets, is_boundary)


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: VocabularyFile) -> _Encoder:
    return _Encoder(vocabulary.content)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each document with a ``tokenizers`` file, append ``end_id``, and split it every ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``piece`` (0-based index), ``start`` (token offset in the document),
    ``length``, ``ids_crc32`` (over the ids as little-endian 32-bit integers) and ``ids``. Set ``with_ids=False``
    to plan a packing without moving any tokens; the checksum lets a loader verify that it tokenized a chunk
    identically.

    A null or empty text yields one chunk containing only ``end_id``. Rows with a null or duplicate ``doc_id`` are
    treated as ordinary documents. Other columns are ignored.
    """
    vocabulary = VocabularyFile.share(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            ids, doc_offsets = _get_encoder(vocabulary).encode(batch["text"])
            ids = np.insert(ids, doc_offsets[1:], end_id).astype("<i4", copy=False)
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
            n_chunks = -(-np.diff(doc_offsets) // capacity)
            doc_idx = offsets_to_parent_indices(sizes_to_offsets(n_chunks))
            chunk_idx = spread(np.zeros_like(n_chunks), n_chunks)
            chunk_offsets = np.append(
                doc_offsets[doc_idx] + chunk_idx * capacity, len(ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * capacity,
                "length": np.diff(chunk_offsets),
                "ids_crc32": [
                    zlib.crc32(chunk) for chunk in np.split(ids, chunk_offsets[1:-1])
                ],
            }
            yield pa.record_batch(
                columns
                | ({"ids": to_list_array(ids, chunk_offsets)} if with_ids else {})
            )

    added_ddl = "piece int, start long, length long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(added_ddl)])
    return map_batches(docs.select("doc_id", "text"), chunk_batches, schema)


def assign_chunks_to_sequences(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_size: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding ``sequence_id`` and ``offset`` (contiguous from 0 within a sequence).

    Every row, including duplicates, is assigned exactly once, and rows of equal length are assigned in input order.
    Raises ``ValueError`` if a length is null, below 1 or above ``capacity``. Existing ``sequence_id`` and ``offset``
    columns are replaced; other columns pass through. Sequence ids are not consecutive.
    """
    ship_package(chunks.sparkSession)
    chunks = chunks.drop("sequence_id", "offset")
    numbered = checkpoint(
        chunks.select(
            F.monotonically_increasing_id().alias("row"), F.struct("*").alias("piece")
        )
    )
    n_chunks, n_valid = numbered.agg(
        F.count("*"), F.count_if(F.col("piece.length").between(1, capacity))
    ).first()
    if n_valid < n_chunks:
        raise ValueError(
            f"{n_chunks - n_valid} pieces have no length from 1 to {capacity}"
        )
    n_groups = max(1, math.ceil(n_chunks / group_size))
    schema = StructType(
        [
            *chunks.schema.toNullable(),
            *StructType.fromDDL("sequence_id long, offset long"),
        ]
    )

    def pack_group(group: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(group.sort_by("row")["piece"])
        sizes = rows["length"].to_pylist()
        bins = improve_by_swaps(best_fit_decreasing(sizes, capacity), sizes, capacity)
        order = np.concatenate(bins)
        bin_offsets = sizes_to_offsets(list(map(len, bins)))
        bin_idx = offsets_to_parent_indices(bin_offsets)
        token_offsets = sizes_to_offsets(np.take(sizes, order))
        added_columns = [
            bin_idx * n_groups + group["group"][0].as_py(),
            token_offsets[:-1] - token_offsets[bin_offsets[bin_idx]],
        ]
        return pa.table([*rows.take(order).columns, *added_columns], schema.names)

    bucketed = numbered.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(n_groups)))
    return (
        bucketed.repartition(n_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Run ``tokenize_and_chunk``, then ``assign_chunks_to_sequences``.

    The token ids of a whole group would take hundreds of MB in one task, so they are staged in shared scratch
    storage while the chunks are packed by length, and then joined back to the assignments.
    """
    chunks = tokenize_and_chunk(docs, tokenizer_path, end_id, capacity, with_ids)
    if not with_ids:
        return assign_chunks_to_sequences(chunks, capacity)
    workspace = Workspace(
        docs.sparkSession, make_scratch_path(docs.sparkSession, "pieces")
    )
    numbered = workspace.keep(chunks.withColumn("row", F.monotonically_increasing_id()))
    assignments = workspace.keep(
        assign_chunks_to_sequences(
            numbered.select("row", "length").orderBy("row"), capacity
        ).drop("length")
    )
    return numbered.join(broadcast_if_small(assignments), "row").drop("row")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated ``ids``, ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
