from __future__ import annotations

import itertools
import zlib

import numpy as np
import pytest

from lotwise.llm import queries
from lotwise.llm.chain import forward_backward
from lotwise.llm.toxicity import ToxicityTagger, find_cues
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    stored,
    with_placeholder_columns,
    write_corpus,
)
from tests.support import sample_folder

# Made-up words that stand in for toxic language.
INSULTS = ("grobnik", "snarfle", "wuzzock")


def abusive(seed: int) -> str:
    return f"{prose(seed, 30)} {INSULTS[seed % 3]} {prose(seed + 1000, 30)}"


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [(abusive(seed), 1) for seed in range(30)] + [
        (prose(seed, 60), 0) for seed in range(100, 400)
    ]
    rows += [(None, 1), ("", 0), (abusive(0), None)]
    return ToxicityTagger.fit(
        spark.createDataFrame(rows, "text string, toxic int").coalesce(2)
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 1.0, 6.0])
def test_forward_backward_marginals_match_brute_force(coupling):
    log_odds = np.random.default_rng(0).normal(-coupling, 2, 11)
    is_first = np.isin(np.arange(11), [0, 6, 7])
    tag_sequences = np.array(list(itertools.product((0, 1), repeat=11)))
    pairs = tag_sequences[:, :-1] * tag_sequences[:, 1:] * ~is_first[1:]
    weights = np.exp(tag_sequences @ log_odds + coupling * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = forward_backward(log_odds, is_first, coupling)
    np.testing.assert_allclose(
        unary_marginals, weights @ tag_sequences / weights.sum(), atol=1e-7
    )
    np.testing.assert_allclose(
        pairwise_marginals, weights @ pairs / weights.sum(), atol=1e-7
    )


def test_held_out_documents_are_classified(spark):
    # The smaller samples have too few toxic documents to train on in three of their four languages.
    data_dir = sample_folder("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in stored(data_dir, "labels")}
    scores = queries.toxicity_scores(spark, data_dir).collect()
    assert len(scores) == len(stored(data_dir, "documents"))
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) == bool(
            row.spans
        )
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row in scores
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.01 and recall > 0.92


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(200) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    docs = [
        (doc_id, abusive(doc_id) if doc_id in held_out_ids else prose(doc_id, 60))
        for doc_id in range(200)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=docs,
        labels=[(doc_id, 1, int(doc_id in held_out_ids)) for doc_id, _ in docs],
    )
    assert (
        queries.toxicity_scores(spark, data_dir).filter("score > 0.001").collect() == []
    )


def test_spans_are_character_offsets_of_toxic_words_at_any_text_length(spark, tagger):
    texts = ["😀 é “Grobnik” ka lo, WUZZOCK", prose(7, 60_000) + " snarfle", "snarfle"]
    tagged_rows = collect_sorted_by_id(tagger.tag(documents(spark, texts)))
    span_texts = [
        [row.text[span.start : span.end] for span in row.spans] for row in tagged_rows
    ]
    assert span_texts == [["Grobnik", "WUZZOCK"], ["snarfle"], ["snarfle"]]


def test_edge_case_and_long_clean_texts_are_not_flagged_and_columns_are_preserved(
    spark, tagger
):
    docs = with_placeholder_columns(
        documents(spark, [*EDGE_CASE_TEXTS, prose(7, 60_000), "grob", "nik"]),
        "toxic",
        "score",
    )
    tagged_df = tagger.tag(docs)
    assert tagged_df.columns == [
        "doc_id",
        "text",
        "toxic",
        "score",
        "toxic_words",
        "spans",
    ]
    rows = collect_sorted_by_id(tagged_df)
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[0].text is None
    assert all(
        row.score < 0.3 and not row.spans and row.toxic == "toxic" for row in rows
    )
    assert tagger.tag(documents(spark, [None])).first().spans == []


def test_ambiguous_word_is_flagged_only_at_high_local_density(spark):
    def make_dense_text(seed: int) -> str:
        return " grobnik ".join(prose(10 * seed + i, 15) for i in range(9))

    def make_sparse_text(seed: int) -> str:
        return f"{prose(seed, 200)} grobnik {prose(seed + 1000, 200)}"

    rows = [(make_dense_text(seed), 1) for seed in range(30)] + [
        (make_sparse_text(seed), 0) for seed in range(400, 440)
    ]
    tagger = ToxicityTagger.fit(
        spark.createDataFrame(rows, "text string, toxic int").coalesce(2)
    )
    texts = [
        make_dense_text(50),
        make_sparse_text(500),
        f"{prose(1, 20_000)} {make_dense_text(51)} {prose(2, 20_000)}",
    ]
    assert [
        len(row.spans)
        for row in collect_sorted_by_id(tagger.tag(documents(spark, texts).coalesce(1)))
    ] == [8, 0, 8]


def test_repeated_lines_and_single_document_words_do_not_produce_cues(spark):
    varied_text = " ".join(f"{i} oaf {i} cad" for i in range(10))
    rows = [
        ("so rude\n" * 50, True),
        ("so rude\n" * 60, True),
        (varied_text, True),
        ("oaf", True),
        ("oaf", False),
    ]
    cues_df = find_cues(
        spark.createDataFrame(rows, "text string, toxic boolean").coalesce(2)
    )
    assert cues_df.filter("form = 0").drop("form").collect() == [("oaf", 3, 2, 12, 11)]


@pytest.mark.parametrize("ending", ["", " page{}"], ids=["copies", "near copies"])
def test_heavily_duplicated_toxic_text_causes_no_false_negatives_or_positives(
    spark, ending
):
    rows = [(f"{abusive(seed)} alpha beta gamma", 1) for seed in range(30)]
    rows += [
        (prose(seed, 60) + " alpha beta gamma" * (seed % 10 == 0), 0)
        for seed in range(100, 400)
    ]
    rows += [(rows[0][0] + ending.format(i), 1) for i in range(len(rows) // 2)]
    tagger = ToxicityTagger.fit(
        spark.createDataFrame(rows, "text string, toxic int").coalesce(2)
    )
    tagged_rows = collect_sorted_by_id(
        tagger.tag(
            documents(
                spark, [*map(abusive, (60, 61, 62)), f"{prose(7, 60)} alpha beta gamma"]
            )
        )
    )
    span_texts = [
        [row.text[span.start : span.end] for span in row.spans] for row in tagged_rows
    ]
    assert span_texts == [*([insult] for insult in INSULTS), []]


def test_near_duplicates_count_once_per_label_with_union_of_their_words(spark):
    labelled_suffixes = [
        ("oaf", True),
        ("oaf", True),
        ("oaf so oaf", True),
        ("cad", True),
        ("so", False),
    ]
    rows = [
        (f"{prose(seed, 100)} {suffix}", is_toxic)
        for seed in range(3)
        for suffix, is_toxic in labelled_suffixes
    ]
    cues_df = find_cues(
        spark.createDataFrame(rows, "text string, toxic boolean").coalesce(2)
    )
    assert sorted(cues_df.filter("form = 0").drop("form").collect()) == [
        ("cad", 3, 3, 3, 3),
        ("oaf", 3, 3, 6, 6),
    ]


def test_fit_spans_learns_to_tag_multi_word_phrases(spark):
    phrase = "you utter wuzzock"
    contexts = [prose(seed, 20) for seed in range(40)]
    rows = [
        (
            f"{context} {phrase} {context}",
            [(len(context) + 1, len(context) + 1 + len(phrase))],
        )
        for context in contexts
    ]
    rows += [
        (f"{prose(seed, 9)} you {prose(seed, 5)} utter {prose(seed, 7)}", [])
        for seed in range(80)
    ]
    rows += [("skipped", None), ("kalo", [(None, 2), (3, 1)])]
    annotated_df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: long, end: long>>"
    ).coalesce(2)
    tagger = ToxicityTagger.fit_spans(annotated_df, sample_bytes=12_000)
    assert tagger.chain.coupling > 0
    tagged_rows = collect_sorted_by_id(
        tagger.tag(documents(spark, [f"ka lo {phrase} mi", "ka you lo utter mi"]))
    )
    assert [
        [row.text[span.start : span.end] for span in row.spans] for row in tagged_rows
    ] == [[phrase], []]


def test_handles_edge_case_labels_and_empty_corpus(
    spark, corpus_dir, texts, empty_corpus
):
    assert queries.toxicity_scores(spark, corpus_dir).filter(
        "score BETWEEN 0 AND 1"
    ).count() == len(texts)
    assert queries.toxicity_scores(spark, empty_corpus).collect() == []


def test_cue_is_learned_despite_many_stronger_cues_outside_the_sample(spark):
    # Four forms per word produce 120,000 cues, all in texts that are too long to fit in the sample.
    distractor_words = [f"{i:04x}" for i in range(30_000)]
    rows = [
        (" ".join(np.random.default_rng(seed).permutation(distractor_words)), 1)
        for seed in range(11)
    ]
    rows += [(abusive(seed), 1) for seed in range(30)] + [
        (prose(seed, 60), 0) for seed in range(100, 400)
    ]
    labelled_df = spark.createDataFrame(rows, "text string, toxic int").coalesce(2)
    tagged_rows = collect_sorted_by_id(
        ToxicityTagger.fit(labelled_df, sample_bytes=250_000).tag(
            documents(spark, map(abusive, (60, 61, 62)))
        )
    )
    span_texts = [
        [row.text[span.start : span.end] for span in row.spans] for row in tagged_rows
    ]
    assert span_texts == [[insult] for insult in INSULTS]
