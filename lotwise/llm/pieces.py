"""SentencePiece encoding and decoding, with a source byte span for every encoded piece.

Text is normalised by ``normalizer``, which records the alignment. The sentencepiece library segments the
normalised text, with results cached per word where the model allows it. The byte widths of the pieces are then
mapped through the alignment to spans of the original text. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lotwise.llm.batches import (
    annotate,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    ship_package,
)
from lotwise.llm.normalizer import SPACE_SYMBOL, CharacterMap, Normalizer
from lotwise.llm.vocabulary import VocabularyFile, WordCache, space_boundary_mask

# Protobuf field numbers and enum values used in a model file.
MODEL_PIECE = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT, PIECE_TYPE = 1, 3
TRAINER_ALGORITHM, TRAINER_SPACE_IS_SUFFIX = 3, 24
NORMALIZER_MAP = 2
NORMALIZER_ADDS_SPACE = 3
NORMALIZER_SQUEEZES = 4
NORMALIZER_ESCAPES = 5
USER_DEFINED_PIECE, BYTE_PIECE = 4, 6
BPE_ALGORITHM = 2


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = offset
    while message[end] & 0x80:
        end += 1
    return (
        sum(
            (byte & 0x7F) << (7 * i) for i, byte in enumerate(message[offset : end + 1])
        ),
        end + 1,
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Yield the number, value and raw bytes of each field in a protobuf message."""
    start = 0
    while start < len(message):
        tag, end = _read_varint(message, start)
        if tag & 7 == 0:
            value, end = _read_varint(message, end)
        else:
            size, end = (
                _read_varint(message, end)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, end)
            )
            value, end = message[end : end + size], end + size
        yield tag >> 3, value, message[start:end]
        start = end


def _parse_field_values(message: bytes) -> dict[int, int | bytes]:
    return {number: value for number, value, _ in _fields(message)}


class _SentencePieceModel:
    def __init__(self, content: bytes):
        fields = list(_fields(content))
        pieces = [
            _parse_field_values(value)
            for number, value, _ in fields
            if number == MODEL_PIECE
        ]
        trainer_spec, normalizer_spec = (
            _parse_field_values(
                b"".join(value for number, value, _ in fields if number == spec_number)
            )
            for spec_number in (MODEL_TRAINER, MODEL_NORMALIZER)
        )
        self._normalizer = Normalizer(
            CharacterMap(normalizer_spec.get(NORMALIZER_MAP, b"")),
            protected=tuple(
                piece[PIECE_TEXT]
                for piece in pieces
                if piece.get(PIECE_TYPE) == USER_DEFINED_PIECE
            ),
            adds_space=bool(normalizer_spec.get(NORMALIZER_ADDS_SPACE, True)),
            space_is_suffix=bool(trainer_spec.get(TRAINER_SPACE_IS_SUFFIX, False)),
            squeezes_spaces=bool(normalizer_spec.get(NORMALIZER_SQUEEZES, True)),
            escapes_spaces=bool(normalizer_spec.get(NORMALIZER_ESCAPES, True)),
        )
        escapes = self._normalizer.escapes_spaces

        # Segment with the same vocabulary, but with a normaliser that is a no-op apart from the model's space escaping.
        noop_spec = bytes(
            [
                NORMALIZER_ADDS_SPACE << 3,
                0,
                NORMALIZER_SQUEEZES << 3,
                0,
                NORMALIZER_ESCAPES << 3,
                escapes,
            ]
        )
        base_proto = b"".join(
            encoded
            for number, _, encoded in fields
            if number in (MODEL_PIECE, MODEL_TRAINER)
        )
        noop_field = bytes([MODEL_NORMALIZER << 3 | 2, len(noop_spec)]) + noop_spec
        self._segmenter = SentencePieceProcessor(model_proto=base_proto + noop_field)
        self._decoder = SentencePieceProcessor(model_proto=content)

        piece_texts = [
            (
                piece[PIECE_TEXT].replace(SPACE_SYMBOL, b" ")
                if escapes
                else piece[PIECE_TEXT]
            )
            for piece in pieces
        ]
        is_byte = [piece.get(PIECE_TYPE) == BYTE_PIECE for piece in pieces]
        self._widths = np.where(is_byte, 1, list(map(len, piece_texts)))
        splits_on_spaces = b" " in piece_texts and not any(
            b" " in text.lstrip(b" ") for text in piece_texts
        )
        is_cacheable = (
            splits_on_spaces and trainer_spec.get(TRAINER_ALGORITHM) == BPE_ALGORITHM
        )
        self._cache = WordCache(self._segment_each) if is_cacheable else None

    def _segment_each(self, normalized_texts: list[bytes]) -> list[list[int]]:
        return self._segmenter.encode(normalized_texts, num_threads=1)

    def _segment(self, normalized_texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self._cache is None:
            encoded = [
                np.array(ids, np.int32) for ids in self._segment_each(normalized_texts)
            ]
            return np.concatenate(encoded), sizes_to_offsets(list(map(len, encoded)))
        data = np.frombuffer(b"".join(normalized_texts), np.uint8)
        return self._cache.encode(
            data,
            sizes_to_offsets(list(map(len, normalized_texts))),
            space_boundary_mask(data),
        )

    def _measure(self, normalized: bytes) -> np.ndarray:
        """Compute byte widths from a text's piece strings, since the width of an unknown piece depends on the input."""
        space = SPACE_SYMBOL if self._normalizer.escapes_spaces else b" "
        return np.array(
            [
                len(piece.replace(space, b" "))
                for piece in self._segmenter.encode(normalized, out_type=bytes)
            ]
        )

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return the token ids of each text, with the start and end byte offsets of each piece."""
        normalized_texts, source_offsets = zip(
            *map(self._normalizer.normalize, texts.cast(pa.large_binary()).to_pylist())
        )
        ids, doc_offsets = self._segment(list(normalized_texts))
        widths = self._widths[ids]
        doc_idx = offsets_to_parent_indices(doc_offsets)
        for unk_doc in np.unique(doc_idx[ids == self._segmenter.unk_id()]):
            widths[doc_offsets[unk_doc] : doc_offsets[unk_doc + 1]] = self._measure(
                normalized_texts[unk_doc]
            )
        # Shift by the document index, because each text's source offsets include an extra end offset.
        ends, source_offsets = np.cumsum(widths) + doc_idx, np.concatenate(
            source_offsets, dtype=np.int32
        )
        return [
            to_list_array(values, doc_offsets)
            for values in (ids, source_offsets[ends - widths], source_offsets[ends])
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        rows = (
            row.values.drop_null().to_numpy() if row.is_valid else () for row in ids
        )
        return pa.array(
            [
                self._decoder.decode(row, out_type=bytes) if len(row) else b""
                for row in rows
            ],
            pa.string(),
        )


@lru_cache(maxsize=1)
def _get_model(vocabulary: VocabularyFile) -> _SentencePieceModel:
    return _SentencePieceModel(vocabulary.content)


def encode_pieces(
    docs: DataFrame, model_path: str, with_decoded: bool = False
) -> DataFrame:
    """Add token ``ids`` and their source spans. The ids match sentencepiece without sampling or BOS/EOS tokens.

    Piece ``i`` covers the UTF-8 bytes of the text from ``starts[i]`` up to ``ends[i]``. When several pieces come
    from one character or rule, the last gets the span and the others get empty spans, as does an added space.
    ``with_decoded`` also decodes the ids into a ``decoded`` column in the same pass.

    A null or empty text has no pieces. Duplicate rows get identical results. Existing columns with these names are
    replaced; other columns pass through.
    """
    vocabulary = VocabularyFile.share(docs.sparkSession, model_path)

    def encode(texts: pa.Array) -> list[pa.Array]:
        model = _get_model(vocabulary)
        ids, *spans = model.encode(texts)
        return [ids, *spans, model.decode(ids)] if with_decoded else [ids, *spans]

    added_ddl = "ids array<int>, starts array<int>, ends array<int>"
    return annotate(
        docs, encode, f"{added_ddl}, decoded string" if with_decoded else added_ddl
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` array column into text, adding or replacing the ``decoded`` column.

    A null or empty array decodes to an empty string, and null ids are skipped. An out-of-range id raises an error.
    """
    vocabulary = VocabularyFile.share(df.sparkSession, model_path)
    ship_package(df.sparkSession)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _get_model(vocabulary).decode(ids)

    return df.withColumn("decoded", decode(F.col("ids").cast("array<int>")))
