from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from lotwise.llm import queries
from lotwise.llm.quality import STATISTICS, QualityModel
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    prose,
    stored,
    with_placeholder_columns,
)
from tests.support import physical_plan, collect_sorted_tuples

NEUTRAL_MODEL = QualityModel((0.0,))


def statistics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force_without_python_udfs_or_shuffles(
    spark, corpus_dir, texts
):
    verdicts_df = queries.quality_verdicts(spark, corpus_dir)
    assert not re.search("Python|Arrow|Exchange", physical_plan(verdicts_df))
    expected_stats = [statistics(text or "") for text in texts]
    expected = [
        (doc_id, *row, row[0] < 50 or 2 * row[-1] > row[0])
        for doc_id, row in enumerate(expected_stats)
    ]
    assert (
        collect_sorted_tuples(verdicts_df, "doc_id", *STATISTICS, "base_failed")
        == expected
    )


def test_thresholds_are_inclusive(spark):
    unique_words = [f"w{i}" for i in range(50)]
    cases = [
        unique_words,
        unique_words[1:],
        unique_words[:25] + ["x"] * 25,
        unique_words[:24] + ["x"] * 26,
        [],
    ]
    assessed_rows = collect_sorted_by_id(
        NEUTRAL_MODEL.assess(
            documents(spark, [*map(" ".join, cases), None]), min_log_ratio=0.0
        )
    )
    assert [(row.n_repeat_words, row.kept) for row in assessed_rows] == [
        (0, True),
        (0, False),
        (25, True),
        (26, False),
        (0, False),
        (0, False),
    ]


def test_log_ratio_is_the_mean_over_unigrams_and_bigrams(spark):
    raw_df = documents(spark, ["a b", "c c"])
    trusted_df = documents(spark, ["a b"])
    model = QualityModel.fit(raw_df, trusted_df, smoothing=1.0)
    # The trusted text has 3 n-grams and the corpus has 6, so an n-gram's expected count is half its corpus count.
    expected = [math.log(2 / 1.5), (2 * math.log(1 / 2) + math.log(1 / 1.5)) / 3, 0.0]
    assessed_rows = collect_sorted_by_id(
        model.assess(documents(spark, ["a b", "c c", "unseen"]))
    )
    assert [row.log_ratio for row in assessed_rows] == pytest.approx(expected)


def test_heavily_duplicated_text_is_not_rejected(spark):
    clean_texts = [prose(seed, 150) for seed in range(100)]
    duplicated_text = prose(100, 150)
    trusted_df = documents(spark, clean_texts)
    model = QualityModel.fit(
        documents(
            spark, [*clean_texts, *[duplicated_text] * 500, *clean_texts[:1] * 7]
        ),
        trusted_df,
    )
    assert model == QualityModel.fit(
        documents(spark, [*clean_texts, duplicated_text]), trusted_df
    )
    assert model.assess(documents(spark, [duplicated_text])).first().kept


def test_held_out_documents_are_classified_correctly(spark, sample):
    labels = {row["doc_id"]: row["quality"] for row in stored(sample, "labels")}
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    trusted_df = docs.filter(
        docs.doc_id.isin(
            [
                doc_id
                for doc_id, is_high_quality in labels.items()
                if is_high_quality and doc_id % 2
            ]
        )
    )
    held_out_rows = [
        row
        for row in QualityModel.fit(docs, trusted_df)
        .assess(docs)
        .filter("NOT base_failed")
        .collect()
        if row.doc_id in labels and not row.doc_id % 2
    ]
    assert {row.kept for row in held_out_rows} == {True, False}
    assert [row.kept for row in held_out_rows] == [
        labels[row.doc_id] == 1 for row in held_out_rows
    ]


def test_other_columns_pass_through_and_empty_trusted_set_rejects_nothing(spark):
    docs = with_placeholder_columns(
        documents(spark, [prose(1, 80)] * 2, [None, None]),
        "words",
        "doc",
        "ngrams",
        "a.b",
        "kept",
    )
    assessed_df = QualityModel.fit(docs, docs.limit(0)).assess(docs)
    assert assessed_df.columns == [
        *docs.columns[:-1],
        *STATISTICS,
        "base_failed",
        "kept",
        "log_ratio",
    ]
    assert [(*row[2:6], row.kept) for row in assessed_df.collect()] == [
        ("words", "doc", "ngrams", "a.b", True)
    ] * 2


def test_empty_corpus_returns_no_verdicts(spark, empty_corpus):
    assert queries.quality_verdicts(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_fit_counts_duplicates_once_regardless_of_frequency(
    spark, request, is_broadcast
):
    if not is_broadcast:
        request.getfixturevalue("no_broadcasts")
    unique_texts = [f"{prose(seed, 5)} {seed}" for seed in range(5000)]
    duplicates = [unique_texts[0], *[unique_texts[1]] * 2, *[unique_texts[2]] * 1000]
    expected_model = QualityModel.fit(
        documents(spark, unique_texts), documents(spark, unique_texts[:100])
    )
    assert (
        QualityModel.fit(
            documents(spark, unique_texts + duplicates),
            documents(spark, unique_texts[:100] + duplicates),
        )
        == expected_model
    )
