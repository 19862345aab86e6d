from __future__ import annotations

import itertools
import random

import pytest
from tokenizers import Tokenizer

from lotwise.llm import queries
from lotwise.llm.token_counts import (
    ALLOCATION_RULES,
    SECTIONS_TYPE,
    count_section_tokens,
    join_fields,
)
from lotwise.llm.vocabulary import vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_placeholder_columns
from tests.support import collect_sorted_tuples

SECTIONED_DOCS_SCHEMA = f"doc_id long, text string, sections {SECTIONS_TYPE}"


@pytest.fixture(scope="module")
def ranks():
    return vocabulary_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def token_spans():
    """Return a function that computes token character spans using a reference tokenizer with the same vocabulary."""
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def test_lines_cover_each_text_and_token_counts_sum_to_document_total(
    spark, corpus_dir, texts, token_spans
):
    rows = sorted(queries.line_token_counts(spark, corpus_dir).collect())
    lines_per_doc = [
        list(lines) for _, lines in itertools.groupby(rows, key=lambda row: row.doc_id)
    ]
    for text, lines in zip(texts, lines_per_doc, strict=True):
        line_texts = [(text or "")[line.start : line.end] for line in lines]
        assert "".join(line_texts) == (text or "") and not any(
            "\n" in line_text[:-1] for line_text in line_texts
        )
        assert (
            sum(line.n_tokens for line in lines)
            == lines[0].doc_tokens
            == len(token_spans(text))
        )


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_allocation_rules_match_cross_join_of_tokens_and_sections(
    spark, ranks, token_spans, rule
):
    rng, rows, expected = random.Random(0), [], []
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS[2:-1], prose(1, 40), "internationalization " * 3]
    ):
        sections = list(
            itertools.pairwise(
                sorted([0, len(text), *rng.choices(range(len(text) + 1), k=25)])
            )
        )
        rows.append(
            (
                doc_id,
                text,
                [
                    ("part", section_end - section_start)
                    for section_start, section_end in sections
                ],
            )
        )
        token_counts, crossing_counts = [0.0] * len(sections), [0] * len(sections)
        for start, end in token_spans(text):
            overlaps = {
                i: min(end, section_end) - max(start, section_start)
                for i, (section_start, section_end) in enumerate(sections)
            }
            overlapping_sections = [i for i, overlap in overlaps.items() if overlap > 0]
            assigned_section = {
                "first": overlapping_sections[0],
                "last": overlapping_sections[-1],
                "majority": max(overlapping_sections, key=overlaps.get),
            }.get(rule)
            for i in overlapping_sections:
                token_counts[i] += (
                    overlaps[i] / (end - start)
                    if assigned_section is None
                    else i == assigned_section
                )
                crossing_counts[i] += len(overlapping_sections) > 1
        expected += [
            (doc_id, i, pytest.approx(token_counts[i]), crossing_counts[i])
            for i in range(len(sections))
        ]
    counts_df = count_section_tokens(
        spark.createDataFrame(rows, SECTIONED_DOCS_SCHEMA).coalesce(2), ranks, rule
    )
    assert (
        collect_sorted_tuples(counts_df, "doc_id", "section", "n_tokens", "n_crossing")
        == expected
    )


def test_invalid_sections_are_clipped_and_remaining_text_gets_a_section(spark, ranks):
    rows = [
        (1, "one two", None),
        (2, "one two", [("a", 3)]),
        (3, "one two", [("a", -1), None, ("b", None), ("c", 99), ("d", 2**62)]),
        (None, None, []),
        (None, None, []),
    ]
    docs = with_placeholder_columns(
        spark.createDataFrame(rows, SECTIONED_DOCS_SCHEMA), "name", "start"
    )
    counts_df = count_section_tokens(docs.coalesce(1), ranks)
    assert collect_sorted_tuples(
        counts_df, "doc_id", "section", "name", "start", "end", "n_tokens"
    ) == [
        (None, 0, None, 0, 0, 0),
        (None, 0, None, 0, 0, 0),
        (1, 0, None, 0, 7, 2),
        (2, 0, "a", 0, 3, 1),
        (2, 1, None, 3, 7, 1),
        (3, 0, "a", 0, 0, 0),
        (3, 1, None, 0, 0, 0),
        (3, 2, "b", 0, 0, 0),
        (3, 3, "c", 0, 7, 2),
        (3, 4, "d", 7, 7, 0),
    ]


def test_field_tokens_are_counted_within_concatenated_text(spark, ranks):
    schema = "doc_id long, title string, text string, note string"
    docs = spark.createDataFrame([(1, "Hello", "big world", None)], schema)
    counts_df = count_section_tokens(
        join_fields(docs, ["title", "text", "note"], " ").coalesce(1), ranks
    )
    # Tokens are "Hello", " big", " world" and " ". The second starts in `title` but lies mostly in `text`.
    assert collect_sorted_tuples(
        counts_df, "section", "name", "n_tokens", "n_crossing"
    ) == [
        (0, "title", 1, 1),
        (1, "text", 3, 1),
        (2, "note", 0, 0),
    ]


def test_counts_tokens_in_whitespace_runs_over_a_million_characters(
    spark, ranks, token_spans
):
    texts = [
        f"a{whitespace * run_length}b"
        for whitespace in " \n"
        for run_length in (255, 256, 257, 513)
    ] + [" " * 1_100_000 + "b"]
    docs = spark.createDataFrame(
        [(doc_id, text, None) for doc_id, text in enumerate(texts)],
        SECTIONED_DOCS_SCHEMA,
    )
    counts_df = count_section_tokens(docs.coalesce(1), ranks)
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens") == list(
        enumerate(len(token_spans(text)) for text in texts)
    )


def test_empty_corpus_returns_no_counts(spark, empty_corpus):
    assert queries.line_token_counts(spark, empty_corpus).collect() == []
