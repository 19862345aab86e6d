"""SentencePiece text normalisation that tracks the source offset of each output byte."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

from lotwise.llm.batches import sizes_to_offsets, spread
from lotwise.llm.vocabulary import SPACE

SPACE_SYMBOL = "▁".encode()


class CharacterMap:
    """A model's precompiled rules: a double-array trie of byte strings, followed by NUL-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        self._label = units & 0x800000FF
        self._ends_key = (units & 0x100) != 0
        self._offset = (units >> 10) << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self._replacements = compiled[4 + trie_bytes :]

    def longest_matches(
        self, source: np.ndarray, starts: np.ndarray
    ) -> dict[int, tuple[int, bytes]]:
        """Return the length and replacement of the longest matching key, if any, at each offset in ``starts``.

        The trie traversal is vectorized over all offsets and advances one byte per iteration.
        """
        matches: dict[int, tuple[int, bytes]] = {}
        if not len(self._label):
            return matches
        node = np.full(len(starts), self._offset[0])
        depth = 0
        while len(starts):
            byte = source.take(starts + depth, mode="clip")
            node = node ^ byte
            has_transition = (starts + depth < len(source)) & (
                self._label[node] == byte
            )
            starts = starts[has_transition]
            node = node[has_transition]
            depth = depth + 1
            is_terminal = self._ends_key[node]
            node = node ^ self._offset[node]
            for start, value in zip(
                starts[is_terminal].tolist(), self._value[node[is_terminal]].tolist()
            ):
                matches[start] = (
                    depth,
                    self._replacements[value : self._replacements.index(0, value)],
                )
        return matches


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's normalisation rules. ``protected`` holds user-defined symbols, which no rule may change."""

    rules: CharacterMap
    protected: tuple[bytes, ...]
    adds_space: bool
    space_is_suffix: bool
    squeezes_spaces: bool
    escapes_spaces: bool

    def _rewrite(self, text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Apply the rules left to right by longest match, copying unmatched characters unchanged.

        Returns the output bytes, their source offsets, and the source offset of the first match or character that
        did not normalise to a single space.
        """
        source = np.frombuffer(text, np.uint8)
        is_char_start = (source & 0xC0) != 0x80
        is_char_start[:1] = True
        starts = np.flatnonzero(is_char_start)
        sizes = np.diff(starts, append=len(text))
        matches = self.rules.longest_matches(source, starts)
        if not matches:
            return source, np.repeat(starts, sizes), len(text) - len(text.lstrip(b" "))
        for symbol in sorted(self.protected, key=len):
            for match in re.finditer(b"(?=%b)" % re.escape(symbol), text):
                matches[match.start()] = len(symbol), symbol

        buffer = bytearray(text)
        buffer_offsets = starts.copy()
        consumed = 0
        is_inside_match = np.zeros(len(starts), dtype=bool)
        byte_to_char = np.append(np.cumsum(is_char_start) - 1, len(starts))
        for start, (length, replacement) in sorted(matches.items()):
            if start >= consumed:
                char_idx = byte_to_char[start]
                consumed = start + length
                buffer_offsets[char_idx], sizes[char_idx] = len(buffer), len(
                    replacement
                )
                is_inside_match[char_idx + 1 : byte_to_char[consumed]] = True
                buffer += replacement
        starts = starts[~is_inside_match]
        buffer_offsets = buffer_offsets[~is_inside_match]
        sizes = sizes[~is_inside_match]
        buffer = np.frombuffer(buffer, np.uint8)
        non_space_starts = starts[
            (sizes != 1) | (buffer.take(buffer_offsets, mode="clip") != SPACE)
        ]
        return (
            buffer[spread(buffer_offsets, sizes)],
            np.repeat(starts, sizes),
            non_space_starts.min(initial=len(text)),
        )

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each of its bytes, plus an end offset.

        Spaces are left unescaped. If the model escapes them, ``SPACE_SYMBOL`` also becomes a space, because the two
        encode identically.
        """
        data, source_offsets, first_non_space = self._rewrite(text)
        start = first_non_space if self.squeezes_spaces else 0
        if start == len(text):
            return b"", np.array([len(text)])
        if self.squeezes_spaces:
            # Drop leading spaces, and spaces that continue a run from an earlier match or character.
            run_start = np.maximum.accumulate(
                np.where(data == SPACE, 0, np.arange(1, len(data) + 1))
            )
            is_extra = (data == SPACE) & (
                (run_start == 0)
                | (source_offsets.take(run_start, mode="clip") < source_offsets)
            )
            data = data[~is_extra]
            source_offsets = source_offsets[~is_extra]

        normalized = data.tobytes()
        if self.escapes_spaces and SPACE_SYMBOL in normalized:
            ends = sizes_to_offsets(
                [
                    len(part) + len(SPACE_SYMBOL)
                    for part in normalized.split(SPACE_SYMBOL)
                ]
            )[1:-1]
            normalized, source_offsets = normalized.replace(
                SPACE_SYMBOL, b" "
            ), np.delete(source_offsets, np.append(ends - 2, ends - 1))

        prefix = b" " if self.adds_space and not self.space_is_suffix else b""
        normalized, source_offsets = prefix + normalized, np.concatenate(
            [np.full(len(prefix), start), source_offsets, [len(text)]]
        )
        if self.squeezes_spaces:
            normalized = normalized.rstrip(b" ")
            source_offsets = source_offsets[: len(normalized) + 1]
        if self.adds_space and self.space_is_suffix:
            normalized, source_offsets = normalized + b" ", np.append(
                source_offsets, source_offsets[-1]
            )
        return normalized, source_offsets
