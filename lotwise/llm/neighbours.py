"""Approximate maximum inner product search over an inverted file (IVF) index with adaptive pruning.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated and split into
equal-sized shards, so a skewed list simply spans many shards. Queries are routed in bounded blocks to the shards
of the lists they probe, in two passes. The first scans the nearest lists to set a score threshold, and the second
scans the remaining probed lists, where most candidates are pruned early (see ``scanning``).

Input DataFrames need ``vec_id`` and ``embedding`` columns; other columns are ignored. Rows are dropped if the id
is null, or if the vector is null, empty, zero or has a null or non-finite component. Rows are deduplicated by id,
keeping the lexicographically smallest vector. Vectors of different lengths are zero-padded.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import (
    Batches,
    to_list_array,
    sizes_to_offsets,
    find_run_starts,
    map_batches,
    spread,
)
from lotwise.llm.columns import nested_literal
from lotwise.llm.scanning import (
    TopKCandidates,
    normalize_vectors,
    inner_products,
    prune_candidates,
)
from lotwise.plans.joins import broadcast_if_small, get_shuffle_partitions
from lotwise.plans.picking import get_top_k_per_group
from lotwise.plans.scratch import checkpoint

SAMPLE_VECTORS = 32_768
SAMPLE_QUERIES = 256
SAMPLES_PER_LIST = 8
KMEANS_STEPS = 8

VECTORS_PER_SHARD = 8192
VECTORS_PER_CELL = 512
QUERIES_PER_BLOCK = 2048
INITIAL_PROBE_LISTS = 4

# Number of standard errors by which a partial distance must exceed the radius before its candidate is pruned.
SIGNIFICANCE = 2.1

CELL_SCHEMA = (
    "shard long, list int, ids binary, lengths binary, columns binary, vectors binary"
)
RESULT_SCHEMA = "query_id long, vec_id long, score double"


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return checkpoint(df.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def _sample(vectors: DataFrame, n_rows: int, size: int) -> pa.Table:
    """Collect a deterministic sample of at most ``size`` rows, selected by a hash of ``vec_id``."""
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(max(n_rows, 1)))
    return vectors.filter(bucket < size).orderBy(bucket, "vec_id").limit(size).toArrow()


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    """Stack the vectors as zero-padded rows, truncated to ``n_dimensions`` as extra components would multiply zeros."""
    sizes = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(sizes), max(n_dimensions, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix[:, :n_dimensions]


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch[start : start + VECTORS_PER_CELL]
            for start in range(0, len(batch), VECTORS_PER_CELL)
        )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    ranked = get_top_k_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


@dataclass(frozen=True)
class _Cell:
    """A batch of vectors from one inverted list. ``columns`` holds the rotated unit vectors, one dimension per row."""

    list: int
    ids: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    vectors: np.ndarray

    @classmethod
    def read(cls, serialized: pa.Table | pa.RecordBatch) -> Iterator[_Cell]:
        for row_idx in range(len(serialized)):
            (row,) = serialized.slice(row_idx, 1).to_pylist()
            ids = np.frombuffer(row["ids"], np.int64)
            columns = np.frombuffer(row["columns"], np.float32).reshape(-1, len(ids))
            vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
            yield cls(row["list"], ids, np.frombuffer(row["lengths"]), columns, vectors)


@dataclass(frozen=True)
class _CoarseQuantizer:
    """A random rotation matrix and the unit-norm centroids of the inverted lists."""

    rotation: np.ndarray
    centroids: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int, seed: int) -> _CoarseQuantizer:
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2)
        )
        points = normalize_vectors(sample)[0].astype(np.float32)
        distinct = points[np.sort(np.unique(points, axis=0, return_index=True)[1])]
        quantizer = cls(
            rotation,
            (
                distinct[:n_lists].copy()
                if len(distinct)
                else rotation[:1].astype(np.float32)
            ),
        )
        for _ in range(KMEANS_STEPS):
            sums = np.zeros_like(quantizer.centroids)
            for batch in np.split(
                distinct, range(VECTORS_PER_CELL, len(distinct), VECTORS_PER_CELL)
            ):
                np.add.at(sums, (batch @ quantizer.centroids.T).argmax(axis=1), batch)
            is_used = sums.any(axis=1)
            quantizer.centroids[is_used] = normalize_vectors(sums[is_used])[0]
        return quantizer

    def matrix(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return _to_matrix(rows["embedding"], len(self.rotation))

    def closeness(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the scaled cosine similarity between each row and each centroid.

        Both sides are rounded to fixed point to make the sums exact, so a row ranks the lists the same in any batch.
        """
        return np.rint(normalize_vectors(self.matrix(rows))[0] * 2**20) @ np.rint(
            self.centroids.T.astype(np.float64) * 2**20
        )

    def probe_order(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.argsort(-self.closeness(rows), axis=1, kind="stable")

    def lay_out(self, shard: pa.Table) -> pa.Table:
        """Serialize the vectors of a shard into cells."""
        shard = shard.sort_by([("list", "ascending"), ("vec_id", "ascending")])
        lists = shard["list"].to_numpy()
        ids = shard["vec_id"].to_numpy()
        vectors = self.matrix(shard)
        unit_vectors, norms = normalize_vectors(vectors)
        rotated = (unit_vectors @ self.rotation).astype(np.float32)
        starts = np.flatnonzero(
            (np.arange(len(lists)) - np.searchsorted(lists, lists)) % VECTORS_PER_CELL
            == 0
        )
        cells = [
            slice(start, end)
            for start, end in itertools.pairwise([*starts, len(lists)])
        ]
        return pa.table(
            {
                "shard": shard["shard"].take(starts),
                "list": lists[starts],
                "ids": [ids[cell].tobytes() for cell in cells],
                "lengths": [norms[cell].tobytes() for cell in cells],
                "columns": [rotated[cell].T.tobytes() for cell in cells],
                "vectors": [vectors[cell].tobytes() for cell in cells],
            }
        )

    def scan(
        self, cells: pa.Table, requests: pa.Table, k: int, significance: float
    ) -> pa.Table:
        """Return each request's top ``k`` candidates from its ``lists`` that score at least its ``floor``."""
        query_ids = requests["vec_id"].to_numpy()
        min_scores = requests["floor"].to_numpy()
        vectors = self.matrix(requests)
        unit_vectors, norms = normalize_vectors(vectors)
        rotated = (unit_vectors @ self.rotation).astype(np.float32)
        probes = requests["lists"].combine_chunks()
        probe_lists = probes.flatten().to_numpy()
        probe_queries = pc.list_parent_indices(probes).to_numpy()

        top_k = TopKCandidates.empty(len(requests), k)
        for cell in _Cell.read(cells):
            cell_queries = probe_queries[probe_lists == cell.list]
            thresholds = np.maximum(
                min_scores[cell_queries], top_k.scores[cell_queries, -1]
            )
            min_cosines = (thresholds / norms[cell_queries])[:, None] / cell.lengths
            query, candidate = prune_candidates(
                rotated[cell_queries], cell.columns, min_cosines, significance
            )
            scores = inner_products(
                vectors, cell.vectors, cell_queries[query], candidate
            )
            is_eligible = (cell.ids[candidate] != query_ids[cell_queries[query]]) & (
                scores >= thresholds[query]
            )
            top_k.offer(
                cell_queries[query][is_eligible],
                cell.ids[candidate][is_eligible],
                scores[is_eligible],
            )
        return pa.table(top_k.found(query_ids))


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. ``members`` maps each ``vec_id`` to its ``list``. List ``n`` starts at slot ``list_bounds[n]``."""

    space: Broadcast
    members: DataFrame
    cells: DataFrame
    list_bounds: np.ndarray
    shard_size: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_size: int = SAMPLE_VECTORS,
        shard_size: int = VECTORS_PER_SHARD,
        seed: int = 0,
    ) -> VectorIndex:
        """Index all valid vectors, fitting the centroids on at most ``sample_size`` of them.

        The number of lists is the square root of the vector count, capped at ``sample_size // SAMPLES_PER_LIST``.
        Shards hold about ``shard_size`` vectors, or fewer where that would leave partitions idle.
        """
        vectors = _clean_vectors(vectors)
        n_rows, n_dimensions = vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        sample = _to_matrix(
            _sample(vectors, n_rows, sample_size)["embedding"], n_dimensions or 1
        )
        n_lists = max(1, min(math.isqrt(n_rows), sample_size // SAMPLES_PER_LIST))
        quantizer = vectors.sparkSession.sparkContext.broadcast(
            _CoarseQuantizer.fit(sample, n_lists, seed)
        )

        def assign_lists(batches: Batches) -> Batches:
            for batch in _split_batches(batches):
                yield batch.append_column(
                    "list",
                    pa.array(
                        quantizer.value.closeness(batch).argmax(axis=1), pa.int32()
                    ),
                )

        assignments = checkpoint(
            map_batches(
                vectors, assign_lists, "vec_id long, embedding array<double>, list int"
            )
        )
        counts = dict(assignments.groupBy("list").count().collect())
        shard_size = min(
            shard_size,
            max(VECTORS_PER_CELL, math.ceil(n_rows / get_shuffle_partitions(vectors))),
        )
        list_bounds = sizes_to_offsets(
            [
                counts.get(list_id, 0)
                for list_id in range(len(quantizer.value.centroids))
            ]
        )
        start, end = (
            F.get(
                nested_literal(list_bounds.tolist(), "array<long>"),
                F.col("list") + step,
            )
            for step in (0, 1)
        )
        slot = start + F.pmod(F.xxhash64("vec_id"), end - start)
        shards = assignments.withColumn("shard", F.floor(slot / shard_size)).groupBy(
            "shard"
        )
        cells = checkpoint(
            shards.applyInArrow(
                lambda shard: quantizer.value.lay_out(shard), CELL_SCHEMA
            )
        )
        return cls(
            quantizer,
            assignments.select("vec_id", "list"),
            cells,
            list_bounds,
            shard_size,
        )

    def _exact(self, queries: pa.Table, k: int) -> DataFrame:
        """Find the exact neighbours of a small set of queries by brute force over all vectors."""
        query_ids = queries["vec_id"].to_numpy()
        matrix = self.space.value.matrix(queries)

        def scan_partition(batches: Batches) -> Batches:
            top_k = TopKCandidates.empty(len(query_ids), k)
            for cell in itertools.chain.from_iterable(map(_Cell.read, batches)):
                scores = np.einsum("qd,cd->qc", matrix, cell.vectors)
                query, candidate = np.nonzero(
                    (scores >= top_k.scores[:, -1:]) & (query_ids[:, None] != cell.ids)
                )
                top_k.offer(query, cell.ids[candidate], scores[query, candidate])
            yield pa.record_batch(top_k.found(query_ids))

        return _select_top_k(map_batches(self.cells, scan_partition, RESULT_SCHEMA), k)

    def _probes_for(
        self, queries: DataFrame, k: int, recall: float, sample_size: int
    ) -> int:
        """Return the minimum number of probes that reaches the target ``recall`` on a sample of the queries."""
        sample = _sample(queries, queries.count(), sample_size)
        # The exact neighbours are safe to broadcast: at most sample_size * k rows.
        ground_truth = self.members.join(
            F.broadcast(checkpoint(self._exact(sample, k))), "vec_id"
        ).toArrow()
        ranks = np.argsort(self.space.value.probe_order(sample), axis=1)
        required_ranks = ranks[
            pc.index_in(ground_truth["query_id"], sample["vec_id"]).to_numpy(),
            ground_truth["list"].to_numpy(),
        ]
        return (
            1 + int(np.quantile(required_ranks, recall, method="higher"))
            if len(required_ranks)
            else 1
        )

    def _probe(
        self, queries: DataFrame, ranks: slice, k: int, significance: float
    ) -> DataFrame:
        """Scan the lists at the given ``ranks`` of each query's probe order.

        After the first pass, a query that still has no finite ``floor`` scans all remaining lists.
        """
        quantizer = self.space
        bounds = self.list_bounds
        shard_size = self.shard_size
        first_shard = bounds[:-1] // shard_size
        n_shards = np.where(
            np.diff(bounds), (bounds[1:] - 1) // shard_size - first_shard + 1, 0
        )

        def route_to_shards(batches: Batches) -> Batches:
            for batch in _split_batches(batches):
                rank = np.argsort(quantizer.value.probe_order(batch), axis=1)
                needs_full_scan = np.isinf(batch["floor"].to_numpy()) & (
                    ranks.start > 0
                )
                query, list_ids = np.nonzero(
                    (rank >= ranks.start)
                    & ((rank < ranks.stop) | needs_full_scan[:, None])
                )
                shard = spread(first_shard[list_ids], n_shards[list_ids])
                query = np.repeat(query, n_shards[list_ids])
                list_ids = np.repeat(list_ids, n_shards[list_ids])
                starts = find_run_starts(shard * len(batch) + query)
                lists = to_list_array(
                    list_ids.astype(np.int32), np.append(starts, len(list_ids))
                )
                yield batch.take(query[starts]).append_column(
                    "shard", shard[starts]
                ).append_column("lists", lists)

        schema = "vec_id long, embedding array<double>, floor double, shard long, lists array<int>"
        requests = checkpoint(map_batches(queries, route_to_shards, schema))
        block_counts = requests.groupBy("shard").agg(
            F.ceil(F.count("*") / QUERIES_PER_BLOCK).alias("n_blocks")
        )
        block_counts = broadcast_if_small(checkpoint(block_counts))
        requests = requests.join(block_counts, "shard").withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), "n_blocks")
        )
        block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
        cells = self.cells.join(block_counts, "shard").withColumn("block", block_ids)

        cells, requests = (
            df.toDF(*df.columns)
            .repartition(get_shuffle_partitions(df), "shard", "block")
            .groupBy("shard", "block")
            for df in (cells, requests)
        )
        return cells.cogroup(requests).applyInArrow(
            lambda cell_group, request_group: quantizer.value.scan(
                cell_group, request_group, k, significance
            ),
            RESULT_SCHEMA,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        sample_size: int = SAMPLE_QUERIES,
        significance: float = SIGNIFICANCE,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each valid query.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the exact
        inner product of the original vectors, in double precision. Ties go to the smaller id, and a query never
        matches its own id. A query gets fewer than ``k`` rows only if the index has too few vectors.

        The number of probes is calibrated on at most ``sample_size`` queries, which are answered by brute force.
        Enough lists are probed to cover a fraction ``recall`` of their exact neighbours.
        """
        queries = _clean_vectors(queries)
        n_probes = self._probes_for(queries, k, recall, sample_size)
        n_initial_probes = min(INITIAL_PROBE_LISTS, n_probes)
        unbounded = queries.withColumn("floor", F.lit(-math.inf))
        first_pass = checkpoint(
            _select_top_k(
                self._probe(unbounded, slice(0, n_initial_probes), k, significance), k
            )
        )

        min_scores = (
            first_pass.filter(F.col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        bounded = queries.join(min_scores, "vec_id", "left").fillna(
            {"floor": -math.inf}
        )
        second_pass = self._probe(
            bounded, slice(n_initial_probes, n_probes), k, significance
        )
        return _select_top_k(first_pass.drop("rank").union(second_pass), k)

    def measure_recall(
        self,
        queries: DataFrame,
        results: DataFrame,
        k: int,
        sample_size: int = SAMPLE_QUERIES,
    ) -> float:
        """Return recall@k of ``results`` on at most ``sample_size`` queries, or 1 if they have no neighbours."""
        queries = _clean_vectors(queries)
        ground_truth = checkpoint(
            self._exact(_sample(queries, queries.count(), sample_size), k)
        )
        n_true = ground_truth.count()
        return (
            ground_truth.join(results, ["query_id", "vec_id"], "left_semi").count()
            / n_true
            if n_true
            else 1.0
        )
