"""Broadcast vocabulary files to tasks and cache tokenizer output per word."""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from lotwise.llm.batches import sizes_to_offsets, to_binary_array, spread

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 1024 * 1024

CACHED_WORDS = 690_000
CACHED_WORD_BYTES = 48
WORDS_PER_CALL = 4096

SPACE = ord(" ")


def vocabulary_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


@dataclass(frozen=True)
class VocabularyFile:
    """A broadcast copy of a file, so tasks need no access to it. Compared by content digest for use as a cache key."""

    digest: str
    shared: Broadcast = field(compare=False)

    @classmethod
    def share(cls, spark: SparkSession, path: str) -> VocabularyFile:
        if os.path.getsize(path) > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        content = Path(path).read_bytes()
        return cls(
            hashlib.sha256(content).hexdigest(), spark.sparkContext.broadcast(content)
        )

    @property
    def content(self) -> bytes:
        return self.shared.value


def space_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` that is true where a space follows a non-space byte."""
    is_space = data == SPACE
    boundary_mask = np.zeros(len(data) + 1, dtype=bool)
    boundary_mask[1:-1] = is_space[1:] & ~is_space[:-1]
    return boundary_mask


class WordCache:
    """Bounded cache that encodes texts word by word, for tokenizers whose tokens never cross word boundaries."""

    def __init__(self, encode_words: Callable[[list[bytes]], Iterable[Sequence[int]]]):
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        # Frequent words tend to be seen first, so evict the newest entries.
        while cache and len(cache) + len(words) > CACHED_WORDS:
            cache.popitem()
        packed_ids = list(map(cache.get, words))
        cache_misses = [idx for idx, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indices = cache_misses[start : start + WORDS_PER_CALL]
            for idx, ids in zip(
                indices, self._encode_words([words[idx] for idx in indices])
            ):
                packed_ids[idx] = array("i", ids).tobytes()
                if len(words[idx]) <= CACHED_WORD_BYTES:
                    cache[words[idx]] = packed_ids[idx]
        return packed_ids

    def encode(
        self, data: np.ndarray, bounds: np.ndarray, boundary_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts delimited by ``bounds`` in ``data``, returning flat token IDs and per-text offsets.

        ``boundary_mask`` marks the offsets where a text can be split without changing its tokenization.
        """
        boundary_mask = boundary_mask.copy()
        boundary_mask[bounds] = True
        word_bounds = np.flatnonzero(boundary_mask)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        packed_ids = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )

        sizes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        word_idx = words.indices.to_numpy()
        ids = np.frombuffer(b"".join(packed_ids), np.int32)[
            spread(sizes_to_offsets(sizes)[word_idx], sizes[word_idx])
        ]
        return (
            ids,
            sizes_to_offsets(sizes[word_idx])[np.searchsorted(word_bounds, bounds)],
        )
