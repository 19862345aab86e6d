from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest

from lotwise.llm import jaccard, queries
from tests.llm.support import documents, prose, with_placeholder_columns, words
from tests.support import collect_sorted_tuples


def brute_force_clusters(texts, width=5, min_pct=75):
    shingle_sets = []
    for text in texts:
        tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(tokens[i : i + width])
                for i in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    labels = list(range(len(shingle_sets)))
    for (a, first), (b, second) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(first & second)
        if overlap and 100 * overlap >= min_pct * (len(first) + len(second) - overlap):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    cluster_sizes = Counter(labels)
    return [
        (doc_id, len(shingle_sets[doc_id]), label, cluster_sizes[label])
        for doc_id, label in enumerate(labels)
    ]


def replace_random_words(base: list[str], n_edits: int, rng: random.Random) -> str:
    replacements = dict.fromkeys(
        rng.sample(range(len(base)), n_edits), f"x{rng.randrange(10**6)}"
    )
    return " ".join(replacements.get(pos, word) for pos, word in enumerate(base))


def test_components_match_brute_force_on_sample_and_edge_cases(
    spark, corpus_dir, texts
):
    assert collect_sorted_tuples(
        queries.near_duplicate_components(spark, corpus_dir)
    ) == brute_force_clusters(texts)


def test_threshold_pairs_chains_and_sparse_clusters_match_brute_force(
    spark, small_blocks, no_broadcasts
):
    rng = random.Random(0)
    chain_words = [f"w{i}" for i in range(400)]
    base = words(1, 120)
    # Sharing 6 of 8 shingles is exactly at the 75% threshold; 5 of 7 is below it.
    texts = [
        "a b c d e f g h i j k l",
        "A b\tc d e f g h i j",
        "m n o p q r s t u v w",
        "m n o p q r s t u",
    ]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 200, 10)]
    texts += [replace_random_words(base, rng.randint(1, 4), rng) for _ in range(80)]
    texts += [
        " ".join(base[:60] + words(seed, rng.randint(1, 40))) for seed in range(40)
    ]
    texts += ["É x", "é x", "one two", "ONE  two", "one two three"]
    components = jaccard.similarity_components(documents(spark, texts), n_fragments=3)
    assert collect_sorted_tuples(components) == brute_force_clusters(texts)


def test_custom_width_and_threshold_match_brute_force(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefg", k=rng.randint(0, 14))) for _ in range(250)]
    components = jaccard.similarity_components(
        documents(spark, texts), width=2, min_pct=45
    )
    assert collect_sorted_tuples(components) == brute_force_clusters(texts, 2, 45)


def test_candidate_pair_count_is_bounded_for_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    pair_counts = []
    original_sum_overlaps = jaccard.sum_partial_overlaps

    def spy_sum_overlaps(pairs, segments):
        pair_counts.append(pairs.count())
        return original_sum_overlaps(pairs, segments)

    monkeypatch.setattr(jaccard, "sum_partial_overlaps", spy_sum_overlaps)
    rng = random.Random(2)
    base = words(2, 150)
    passage = words(3, 84)
    texts = [replace_random_words(base, 1, rng) for _ in range(600)]
    # The shared passage accounts for 80 of each text's 100 shingles, so every pair has 67% Jaccard similarity.
    texts += [
        " ".join([*passage, *(f"own{i}.{pos}" for pos in range(20))])
        for i in range(600)
    ]
    components = jaccard.similarity_components(documents(spark, texts))
    assert collect_sorted_tuples(components.groupBy("component_size").count()) == [
        (1, 600),
        (600, 600),
    ]
    assert sum(pair_counts) <= 3 * 600


@pytest.mark.parametrize("n_fragments", [1, 4])
def test_total_overlap_is_independent_of_fragment_count(spark, n_fragments):
    multiples = [(row, list(range(0, 60, row))) for row in range(1, 7)]
    shingle_sets = spark.createDataFrame(multiples, "row long, shared array<long>")
    segments = jaccard.split_into_segments(shingle_sets, n_fragments)
    assert (segments.select("fragment").distinct().count() > 1) == (n_fragments > 1)
    pairs = spark.createDataFrame([(2, 3), (1, 5), (4, 6)], "row long, other long")
    assert collect_sorted_tuples(jaccard.sum_partial_overlaps(pairs, segments)) == [
        (1, 5, 12),
        (2, 3, 10),
        (4, 6, 5),
    ]


def test_deduplication_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    first, second = prose(1, 100), prose(2, 100)
    texts = [first, first + " more", first, first, second, second, None, None]
    docs = documents(spark, texts, [None, 7, 3, 3, None, None, 3, 3])
    deduplicated = jaccard.drop_near_duplicates(
        with_placeholder_columns(docs, "row", "block", "size")
    )
    expected = [(None, second), (3, None), (3, None), (3, first)]
    assert collect_sorted_tuples(deduplicated) == [
        (*row, "row", "block", "size") for row in expected
    ]


def test_empty_corpus_returns_no_components(spark, empty_corpus):
    assert queries.near_duplicate_components(spark, empty_corpus).collect() == []
