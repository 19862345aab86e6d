from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from lotwise.llm import neighbours, queries
from lotwise.llm.neighbours import VectorIndex
from lotwise.llm.scanning import normalize_vectors, prune_candidates
from tests.llm.support import stored, with_placeholder_columns, write_corpus
from tests.support import sample_folder, collect_sorted_tuples


def table(spark, matrix):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(matrix)), "embedding": list(matrix)})
    ).coalesce(3)


def validate_and_compute_recall(result, matrix, query_ids, k):
    """Validate ranks, ordering and scores, then return recall@k against brute-force search."""
    rows_by_query = {
        query_id: list(rows)
        for query_id, rows in itertools.groupby(
            collect_sorted_tuples(result), key=lambda row: row[0]
        )
    }
    assert list(rows_by_query) == list(query_ids)
    true_positives = 0
    for query_id, rows in rows_by_query.items():
        _, ranks, ids, scores = map(list, zip(*rows))
        exact_scores = (matrix * matrix[query_id]).sum(axis=1)
        exact_scores[query_id] = -np.inf
        assert ranks == list(range(1, k + 1)) and len(set(ids)) == k
        assert rows == sorted(rows, key=lambda row: (-row[3], row[2]))
        np.testing.assert_allclose(scores, exact_scores[ids], rtol=1e-12)
        true_positives += len(
            set(ids) & set(np.argsort(-exact_scores, kind="stable")[:k])
        )
    return true_positives / (k * len(rows_by_query))


def test_recall_on_sample_against_brute_force(spark):
    sample_dir = sample_folder("sf0.1")
    matrix = np.array(
        [
            row["embedding"]
            for row in sorted(
                stored(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
            )
        ]
    )
    assert (
        validate_and_compute_recall(
            queries.nearest_neighbours(spark, sample_dir),
            matrix,
            range(0, len(matrix), 20),
            20,
        )
        >= 0.95
    )


def test_sharded_search_handles_varying_norms_and_duplicate_vector_skew(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 16)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(12, 40))[rng.integers(12, size=1500)] + 0.4 * rng.normal(
        size=(1500, 40)
    )
    matrix *= rng.lognormal(0, 0.7, size=(1500, 1))
    matrix[::3] = 30 * matrix[0]
    vectors = table(spark, matrix)
    index = VectorIndex.build(vectors, shard_size=100)
    query_vectors = vectors.filter("vec_id % 20 = 0")
    shard_sizes = (
        index.cells.selectExpr("shard", "length(ids) / 8 AS n")
        .groupBy("shard")
        .sum("n")
    )
    assert max(size for _, size in shard_sizes.collect()) < 150

    result = index.search(query_vectors, k=10).cache()
    recall = validate_and_compute_recall(result, matrix, range(0, 1500, 20), 10)
    assert recall >= 0.9 and index.measure_recall(
        query_vectors, result, k=10
    ) == pytest.approx(recall)
    assert [
        row[2] for row in collect_sorted_tuples(result.filter("query_id = 0"))
    ] == list(range(3, 33, 3))
    result.unpersist()


def test_partial_distance_check_prunes_distant_candidates_early():
    rng = np.random.default_rng(1)
    query = normalize_vectors(rng.normal(size=(1, 128)))[0].astype(np.float32)
    near_vectors = normalize_vectors(query + 0.02 * rng.normal(size=(50, 128)))[0]
    # These differ from the query only in the first block. Their full scores would pass, but they are pruned early.
    false_negatives = np.repeat(query, 50, axis=0)
    false_negatives[:, :16] *= -1
    candidates = np.vstack(
        [
            near_vectors,
            false_negatives,
            normalize_vectors(rng.normal(size=(900, 128)))[0],
        ]
    ).T.astype(np.float32)
    min_score = float(false_negatives[0] @ query[0]) - 0.01
    assert prune_candidates(query, candidates, np.full((1, 1000), min_score), 2.1)[
        1
    ].tolist() == list(range(50))
    assert prune_candidates(query, candidates, np.full((1, 1000), min_score), math.inf)[
        1
    ].tolist() == list(range(100))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    rows = [
        (0, [1, 0]),
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [2, -5]),
        (3, [-1]),
        (4, [0.5, 0, 9]),
        (None, [9, 9]),
    ]
    rows += [
        (20, None),
        (40, [0, -0.0]),
        (60, [1, None]),
        (80, [math.nan, 1]),
        (100, [math.inf, 1]),
        (120, []),
    ]
    result = queries.nearest_neighbours(spark, write_corpus(tmp_path, embeddings=rows))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result.collect() == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 4, 0.5),
        (0, 4, 3, -1.0),
    ]


def test_ignores_extra_columns(spark):
    vectors = with_placeholder_columns(
        table(spark, np.array([[1.0, 0], [1, 1]])), "list", "shard", "floor", "score"
    )
    assert collect_sorted_tuples(VectorIndex.build(vectors).search(vectors, k=5)) == [
        (0, 1, 1, 1.0),
        (1, 1, 0, 1.0),
    ]


def test_empty_corpus_returns_no_neighbours(spark, empty_corpus):
    assert queries.nearest_neighbours(spark, empty_corpus).collect() == []
