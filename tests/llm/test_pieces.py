from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from lotwise.llm import pieces, queries
from lotwise.llm.vocabulary import vocabulary_path
from tests.llm.support import collect_sorted_by_id, documents, with_placeholder_columns
from tests.support import collect_sorted_tuples

FRAGMENTS = [*"ab  \t\n\x00\x01\xa0　▁¨ﬁ①ｶﾞẹ́각漢😀\U0001f9ffﷺ", "the", "   ", "<b>"]

NFKC_COLLAPSE_WHITESPACE = {
    "rule_name": "nmt_nfkc",
    "add_dummy_prefix": True,
    "remove_extra_whitespaces": True,
}

# Additional field numbers and enum values from the SentencePiece model protobuf.
TRAINER_BYTE_FALLBACK, UNIGRAM_ALGORITHM = 35, 1


@pytest.fixture(scope="module")
def model_path():
    return vocabulary_path("piece_bpe_32k.model")


def with_normalizer(model: bytes, **options) -> bytes:
    """Return the model with a different SentencePiece normaliser and the same vocabulary."""
    spec = SentencePieceNormalizer(
        escape_whitespaces=True, **options
    ).serialized_normalizer_spec()
    length_varint = bytes(
        [*((len(spec) >> shift) & 0x7F | 0x80 for shift in (0, 7, 14)), len(spec) >> 21]
    )
    other_fields = b"".join(
        encoded
        for field_number, _, encoded in pieces._fields(model)
        if field_number != pieces.MODEL_NORMALIZER
    )
    return (
        other_fields + bytes([pieces.MODEL_NORMALIZER << 3 | 2]) + length_varint + spec
    )


def encode_proto_field(field_number: int, value: int | bytes) -> bytes:
    """Encode a protobuf field. Its integer value or byte length must be less than 128."""
    wire_type, body = (
        (0, bytes([value]))
        if isinstance(value, int)
        else (2, bytes([len(value)]) + value)
    )
    tag = field_number << 3 | wire_type
    return bytes([tag & 0x7F | 0x80, tag >> 7] if tag > 0x7F else [tag]) + body


def with_trainer_setting(model: bytes, field_number: int, value: int) -> bytes:
    return model + encode_proto_field(
        pieces.MODEL_TRAINER, encode_proto_field(field_number, value)
    )


def as_unigram(model: bytes) -> bytes:
    return with_trainer_setting(model, pieces.TRAINER_ALGORITHM, UNIGRAM_ALGORITHM)


def without_byte_fallback(model: bytes) -> bytes:
    retained_fields = (
        encoded
        for field_number, value, encoded in pieces._fields(model)
        if field_number != pieces.MODEL_PIECE
        or pieces._parse_field_values(value).get(pieces.PIECE_TYPE) != pieces.BYTE_PIECE
    )
    return with_trainer_setting(b"".join(retained_fields), TRAINER_BYTE_FALLBACK, 0)


def with_user_defined_symbols(model: bytes) -> bytes:
    """Add user-defined symbols, the last two of which would be changed by normalisation."""
    type_field = encode_proto_field(pieces.PIECE_TYPE, pieces.USER_DEFINED_PIECE)
    symbols = (
        encode_proto_field(pieces.PIECE_TEXT, symbol.encode()) + type_field
        for symbol in ("<b>", "<b>①", "<b>   ")
    )
    return model + b"".join(
        encode_proto_field(pieces.MODEL_PIECE, symbol) for symbol in symbols
    )


VARIANTS = {
    "own rules": lambda model: model,
    "squeezed NFKC": lambda model: with_normalizer(model, **NFKC_COLLAPSE_WHITESPACE),
    "case folding": lambda model: with_normalizer(
        model,
        rule_name="nfkc_cf",
        add_dummy_prefix=False,
        remove_extra_whitespaces=False,
    ),
    "unigram": as_unigram,
    "unknown pieces": without_byte_fallback,
    "unigram with unknown pieces": lambda model: as_unigram(
        without_byte_fallback(with_normalizer(model, **NFKC_COLLAPSE_WHITESPACE))
    ),
    "symbols": lambda model: with_user_defined_symbols(
        with_normalizer(model, **NFKC_COLLAPSE_WHITESPACE)
    ),
    "space as suffix": lambda model: with_trainer_setting(
        model, pieces.TRAINER_SPACE_IS_SUFFIX, 1
    ),
}


@pytest.fixture(scope="module", params=VARIANTS)
def ours_and_library(request, model_path):
    model_proto = VARIANTS[request.param](Path(model_path).read_bytes())
    return pieces._SentencePieceModel(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


def test_token_ids_and_decoded_text_match_sentencepiece(
    spark, corpus_dir, texts, model_path
):
    reference = SentencePieceProcessor(model_file=model_path)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = reference.encode(text or "")
        outputs = ",".join(map(str, ids)), reference.decode(ids)
        digests = (hashlib.sha256(output.encode()).hexdigest() for output in outputs)
        expected.append((doc_id, len(ids), *digests, len((text or "").encode())))
    assert (
        collect_sorted_tuples(queries.sentencepiece_round_trip(spark, corpus_dir))
        == expected
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_token_ids_and_spans_match_sentencepiece_with_precompiled_rules(
    ours_and_library, batch
):
    model, reference = ours_and_library
    for text, ids, starts, ends in zip(
        batch, *(column.to_pylist() for column in model.encode(pa.array(batch)))
    ):
        expected = reference.encode_as_offset_mapping(text)
        assert ids == expected["ids"]
        byte_offsets = [
            (len(text[:start].encode()), len(text[:end].encode()))
            for start, end in expected["offsets"]
        ]
        assert list(zip(starts, ends)) == byte_offsets


def test_spans_map_to_unnormalized_text_and_other_columns_are_preserved(
    spark, model_path, tmp_path
):
    path = tmp_path / "nfkc.model"
    path.write_bytes(
        with_normalizer(Path(model_path).read_bytes(), **NFKC_COLLAPSE_WHITESPACE)
    )
    text = "  the ﬁrst   ｗｏｒｄ "
    docs = with_placeholder_columns(
        documents(spark, [text, text, None], [1, 1, 2]), "ids", "width"
    ).coalesce(1)
    round_trip_df = pieces.decode_pieces(
        pieces.encode_pieces(docs, str(path)), str(path)
    )
    assert round_trip_df.columns == [
        "doc_id",
        "text",
        "width",
        "ids",
        "starts",
        "ends",
        "decoded",
    ]
    first_row, duplicate_row, null_row = collect_sorted_by_id(round_trip_df)
    span_texts = [
        text.encode()[start:end].decode()
        for start, end in zip(first_row.starts, first_row.ends)
    ]
    assert span_texts == ["the", " ﬁrst", "   ｗｏｒｄ"]
    assert first_row == duplicate_row and first_row.decoded == "the first word"
    assert (null_row.text, null_row.ids, null_row.decoded) == (None, [], "")


def test_decoding_skips_null_ids(spark, model_path):
    word_ids = SentencePieceProcessor(model_file=model_path).encode("word")
    df = spark.createDataFrame(
        [(0, None), (1, [None, *word_ids])], "doc_id long, ids array<long>"
    ).coalesce(1)
    assert [
        row.decoded
        for row in collect_sorted_by_id(pieces.decode_pieces(df, model_path))
    ] == ["", "word"]


def test_empty_corpus_returns_no_pieces(spark, empty_corpus):
    assert queries.sentencepiece_round_trip(spark, empty_corpus).collect() == []
