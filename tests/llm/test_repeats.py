from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm import queries, repeats
from lotwise.llm.parsing import PrefixFreeParser
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    prose,
    with_placeholder_columns,
)
from tests.support import collect_sorted_tuples


def brute_force_repeats(texts, length=200):
    """Return the removed spans and the remaining bytes of each text."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[offset : offset + length]
        for content in contents
        for offset in range(len(content) - length + 1)
    )
    results = []
    for content in contents:
        removed_mask = bytearray(len(content))
        for offset in range(len(content) - length + 1):
            if counts[content[offset : offset + length]] > 1:
                removed_mask[offset : offset + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removed_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", removed_mask)], kept_bytes)
        )
    return results


def collect_marked_repeats(spark, texts, length):
    rows = collect_sorted_by_id(repeats.find_repeats(documents(spark, texts), length))
    return [([tuple(span) for span in row.spans], row.kept) for row in rows]


def test_sample_and_edge_case_texts_match_brute_force(spark, corpus_dir, texts):
    expected = []
    for doc_id, (spans, kept_bytes) in enumerate(brute_force_repeats(texts)):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert (
        collect_sorted_tuples(queries.repeated_passages(spark, corpus_dir)) == expected
    )


@pytest.mark.parametrize("hot_phrase", [repeats.HOT_PHRASE, 3])
def test_passages_near_minimum_length_match_brute_force(
    spark, small_blocks, monkeypatch, hot_phrase
):
    monkeypatch.setattr(repeats, "HOT_PHRASE", hot_phrase)
    rng = random.Random(0)
    source = "".join(rng.choices("abcdefgh \0", k=30_000))
    texts = []
    for i in range(60):
        passage = source[400 * i :][: 196 + i % 9]
        texts += [f"{prose(i, i % 7)}<{passage}>", f"{passage}]{prose(i + 99, i % 5)}"]
    texts += [
        f"{prose(seed, 20)}{source[-260 + seed :]}{prose(-seed, 20)}"
        for seed in range(1, 70, 3)
    ]
    texts += ["z" * 200, "y" * 201, "ab" * 101, "cd" * 100 + "c"]
    texts += [source[25_000:25_100], source[25_100:25_200], source[25_000:25_200]]
    assert collect_marked_repeats(spark, texts, 200) == brute_force_repeats(texts)


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [(3, ascii_lowercase), (12, "ab"), (17, "a\0é"), (400, "a" * 150 + "b")],
)
def test_dense_repeats_of_other_lengths_match_brute_force(
    spark, small_blocks, length, alphabet
):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 4 * length))) for _ in range(150)
    ]
    assert collect_marked_repeats(spark, texts, length) == brute_force_repeats(
        texts, length
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.integers(3, 60),
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"ab" * 9]), max_size=80).map(
        b"".join
    ),
)
def test_every_window_contains_a_phrase_and_long_phrase_suffixes_are_prefix_free(
    length, text
):
    parser = PrefixFreeParser(length)
    triggers, _ = parser.parse(text)
    starts = triggers[:-1]
    ends = triggers[1:] + parser.trigger_bytes
    assert all(
        np.any((starts >= offset) & (ends <= offset + length))
        for offset in range(len(text) - length + 1)
    )
    phrases = zip(starts, triggers[1:], ends)
    suffixes = sorted(
        {
            text[offset:end]
            for start, last_trigger, end in phrases
            for offset in range(start, last_trigger)
        }
    )
    assert not any(
        next_suffix.startswith(suffix)
        for suffix, next_suffix in zip(suffixes, suffixes[1:])
    )


def test_remove_repeats_returns_valid_utf8_and_preserves_other_columns(spark):
    passage = prose(1, 80)
    duplicated_text = prose(2, 80)
    # In UTF-8, the two emoji share their first three bytes and the two accented letters share their last byte.
    texts = [
        f"oneé{passage}😀two",
        f"threeũ{passage}😁four",
        None,
        duplicated_text,
        duplicated_text,
    ]
    docs = with_placeholder_columns(
        documents(spark, texts, [1, 2, 3, None, None]), "block", "kept", "spans"
    )
    expected = [(None, ""), (None, ""), (1, "onetwo"), (2, "threefour"), (3, None)]
    assert collect_sorted_tuples(repeats.remove_repeats(docs)) == [
        (*row, "block", "kept", "spans") for row in expected
    ]
    assert repeats.find_repeats(docs).columns == [
        "doc_id",
        "text",
        "block",
        "spans",
        "kept",
    ]


def test_long_single_character_run_is_one_span(spark):
    assert collect_marked_repeats(spark, ["start" + "-" * 1_000_000 + "end"], 200) == [
        ([(5, 1_000_005)], b"startend")
    ]


def test_empty_corpus_returns_no_repeats(spark, empty_corpus):
    assert queries.repeated_passages(spark, empty_corpus).collect() == []
