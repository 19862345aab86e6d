from __future__ import annotations

import itertools
import struct
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotwise.llm import packing, queries
from lotwise.llm.bins import best_fit_decreasing, improve_by_swaps
from lotwise.llm.vocabulary import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_placeholder_columns,
)
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return packing._Encoder(tokenizer.to_str().encode())


def assert_gapless(packed_df, capacity):
    sequence_lengths = []
    for _, chunks in itertools.groupby(
        collect_sorted_tuples(packed_df, "sequence_id", "offset", "length"),
        key=lambda row: row[0],
    ):
        _, offsets, lengths = zip(*chunks)
        assert list(offsets) == [0, *itertools.accumulate(lengths)][:-1]
        sequence_lengths.append(sum(lengths))
    assert max(sequence_lengths) <= capacity
    return sequence_lengths


def test_chunks_match_reference_token_ids_and_pack_into_fewest_sequences(
    spark, corpus_dir, texts, tokenizer
):
    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    packed_df = queries.packed_sequences(spark, corpus_dir)
    assert (
        collect_sorted_tuples(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    sequence_lengths = assert_gapless(packed_df, 4096)
    assert len(sequence_lengths) == -(-sum(sequence_lengths) // 4096)


FRAGMENTS = [
    *"aAzZJ.,'s1!< \t\n\x0b\x1c\x85\xa0́̌ÉΣİ",
    "<|endoftext|>",
    "<|Endoftext|>",
    "'ll",
    "'T",
]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, tokenizer, batch):
    ids, offsets = encoder.encode(pa.array(batch))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in batch]
    assert [
        ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == expected


def test_word_cache_overflow_does_not_change_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr("lotwise.llm.vocabulary.CACHED_WORDS", 150)
    for text in map(prose, range(4), itertools.repeat(120)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize(
    ("sizes", "capacity", "by_best_fit", "after_swaps"),
    [
        ([3, 3, 2, 2, 2, 2], 7, 3, 2),
        ([5, 4, 4, 3, 2, 2], 10, 3, 2),
        ([44, 44, 28, 28, 28, 28] * 6, 100, 14, 12),
    ],
)
def test_swaps_reduce_best_fit_bin_count(sizes, capacity, by_best_fit, after_swaps):
    bins = best_fit_decreasing(sizes, capacity)
    assert (len(bins), len(improve_by_swaps(bins, sizes, capacity))) == (
        by_best_fit,
        after_swaps,
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_swaps_preserve_items_and_never_decrease_sum_of_squared_loads(sizes):
    def bin_loads(bins):
        return [sum(sizes[item] for item in items) for items in bins]

    singleton_bins = [[item] for item in range(len(sizes))]
    for bins in (singleton_bins, best_fit_decreasing(sizes, 30)):
        improved_bins = improve_by_swaps(bins, sizes, 30)
        assert sorted(itertools.chain(*improved_bins)) == list(range(len(sizes)))
        assert all(0 < load <= 30 for load in bin_loads(improved_bins))
        assert sum(load**2 for load in bin_loads(improved_bins)) >= sum(
            load**2 for load in bin_loads(bins)
        )


def test_packing_preserves_all_tokens_of_edge_case_rows_with_another_tokenizer(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, "one", "one"], [*range(len(EDGE_CASE_TEXTS)), 3, None]
    )
    chunks_df = packing.tokenize_and_chunk(
        with_placeholder_columns(docs, "length", "ids"), path, end_id=50256, capacity=64
    )
    packed_df = packing.assign_chunks_to_sequences(
        with_placeholder_columns(chunks_df, "row", "group", "offset"),
        capacity=64,
        group_size=8,
    )
    assert_gapless(packed_df, 64)
    assert packed_df.select("row", "group").distinct().collect() == [("row", "group")]

    reference = Tokenizer.from_file(path)
    token_ids_per_doc = [
        [*reference.encode(text or "").ids, 50256]
        for text in (*EDGE_CASE_TEXTS, "one", "one")
    ]
    actual = [
        row.ids[start:end]
        for row in packing.assemble_sequences(packed_df).collect()
        for start, end in itertools.pairwise([*row.offsets, len(row.ids)])
    ]
    assert sorted(actual) == sorted(
        ids[start : start + 64]
        for ids in token_ids_per_doc
        for start in range(0, len(ids), 64)
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.assign_chunks_to_sequences(
            spark.createDataFrame([(5,), (9,), (None,)], "length long"), capacity=8
        )


def test_empty_corpus_returns_no_chunks(spark, empty_corpus):
    assert queries.packed_sequences(spark, empty_corpus).collect() == []
