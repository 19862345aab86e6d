"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on the parse.

A *trigger* is a content-defined window of bytes. A *phrase* runs from one trigger to the end of the next, so
identical text is parsed the same way at any position, and no phrase suffix longer than a trigger is a prefix of
another. A suffix of the corpus is then a suffix of a dictionary phrase followed by a suffix of the parse, and
sorts by the first and then by the second. A *window* below is the first ``length`` bytes of such a suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from lotwise.llm.batches import flatten_to_bytes, find_run_starts, runs

MAX_GAP = 64
SCAN_BYTES = 128 * 1024
# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_substrings(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Yield substrings lazily to limit memory use: in a run of one character, every byte starts a phrase."""
    return map(text.__getitem__, map(slice, memoryview(starts), memoryview(ends)))


@dataclass(frozen=True)
class PrefixFreeParser:
    """Splits text into phrases short enough that every substring of ``length`` bytes contains a complete phrase.

    A rolling hash is computed over byte n-grams. A window of ``gap + 1`` n-grams is a trigger if its first or last
    n-gram has the minimum hash (closed syncmers; Edgar, 2021). Unlike a modulo test on the hash, this guarantees
    at most ``gap`` bytes between consecutive triggers in any text.
    """

    length: int

    @property
    def gram(self) -> int:
        return min(8, max(1, self.length // 4))

    @property
    def gap(self) -> int:
        return min(MAX_GAP, (self.length - self.gram + 1) // 3)

    @property
    def trigger_bytes(self) -> int:
        return self.gap + self.gram

    def _triggers_in(self, chunk: bytes) -> np.ndarray:
        words = np.ndarray(
            len(chunk) - self.gram + 1, "<u8", chunk + bytes(8), strides=1
        )
        hashes = (
            (((words & np.uint64(256**self.gram - 1)) + 1) * HASH_MULTIPLIER) >> 32
        ).astype(np.uint32)
        rolling_min, width = hashes, 1
        while width <= self.gap:
            step = min(width, self.gap + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        return np.flatnonzero(
            (rolling_min == hashes[: -self.gap]) | (rolling_min == hashes[self.gap :])
        )

    def parse(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigger offsets and the hash of the phrase starting at each trigger except the last."""
        chunk_triggers = [
            start
            + self._triggers_in(
                text[start : start + SCAN_BYTES + self.trigger_bytes - 1]
            )
            for start in range(0, len(text) - self.trigger_bytes + 1, SCAN_BYTES)
        ]
        triggers = np.concatenate([np.zeros(0, np.int64), *chunk_triggers])
        phrases = iter_substrings(
            text, triggers[:-1], triggers[1:] + self.trigger_bytes
        )
        return triggers, np.fromiter(map(xxhash.xxh3_64_intdigest, phrases), np.uint64)


def _to_padded_matrix(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte strings as rows of a zero-padded matrix, along with their lengths."""
    data, offsets = flatten_to_bytes(values)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), sizes.max() + 1), np.uint8)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = data
    return matrix, sizes


def _build_parse_suffix_array(
    phrase_ids: np.ndarray, after: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of the parse and its longest common prefix (LCP) array.

    Each LCP value counts the bytes after the first phrase that an entry shares with the previous entry, or is -1
    if their first phrases differ. Because phrases are prefix-free, sorting the later phrases by their text is
    equivalent to sorting by their dictionary ranks.
    """
    order = np.argsort(after.view(f"S{after.shape[1]}").ravel(), kind="stable")
    order = order[np.argsort(phrase_ids[order], kind="stable")]
    differs = after[order[1:]] != after[order[:-1]]
    lcp = np.append(
        -1, np.where(differs.any(axis=1), differs.argmax(axis=1), after.shape[1])
    )
    lcp[find_run_starts(phrase_ids[order])] = -1
    return order, lcp


def find_unique_windows(
    suffixes: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the windows that occur exactly once in ``suffixes``, as runs of (row, minimum distance, count).

    Each row is a parse suffix: the fingerprint of its first ``phrase``, that phrase's size in ``phrase_bytes``, the
    text ``after`` it, and the end of the phrase ``before`` it. A row has a window starting at each distance before
    the phrase from which ``length`` bytes are available.

    At distance 0, rows are in the suffix order of the parse. Each further step stable-sorts by one more byte of the
    preceding phrase. This induces the suffix array of the dictionary with ties left in parse order, which gives the
    suffix order of the corpus. Duplicate windows are adjacent in that order.
    """
    phrase_ids = (
        suffixes["phrase"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    before, before_offsets = flatten_to_bytes(suffixes["before"])
    after, n_after = _to_padded_matrix(suffixes["after"])
    rows, lcp = _build_parse_suffix_array(phrase_ids, after)
    before_end = before_offsets[1:][rows]
    n_before = np.diff(before_offsets)[rows]
    n_after = n_after[rows]
    n_beyond_phrase = length - suffixes["phrase_bytes"].to_numpy()[rows]

    # A padding column prevents runs in adjacent rows from merging when flattened.
    is_unique = np.zeros((len(rows), n_before.max() + 2), dtype=bool)
    order = np.arange(len(rows))
    dictionary_rank = phrase_ids[rows]
    for distance in range(n_before.max() + 1):
        if distance:
            in_bounds = n_before[order] >= distance
            order = order[in_bounds]
            dictionary_rank = dictionary_rank[in_bounds]
            byte = before[before_end[order] - distance]
            induced = np.argsort(byte, kind="stable")
            order = order[induced]
            byte = byte[induced]
            previous_rank = dictionary_rank[induced]
            is_new_rank = (byte[1:] != byte[:-1]) | (
                previous_rank[1:] != previous_rank[:-1]
            )
            dictionary_rank = np.append(0, np.cumsum(is_new_rank))

        n_required = np.maximum(n_beyond_phrase - distance, 0)
        is_complete = n_after[order] >= n_required[order]
        windows = order[is_complete]
        head_rank = dictionary_rank[is_complete]
        tail_rank = np.cumsum(lcp < n_required)[order[is_complete]]
        differs = np.ones(len(windows) + 1, dtype=bool)
        differs[1:-1] = (head_rank[1:] != head_rank[:-1]) | (
            tail_rank[1:] != tail_rank[:-1]
        )
        is_unique[windows, distance] = differs[:-1] & differs[1:]

    starts, ends = runs(is_unique.ravel())
    suffix_idx, distance = np.divmod(starts, is_unique.shape[1])
    return rows[suffix_idx], distance, ends - starts
