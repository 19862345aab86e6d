"""Cluster documents by the exact Jaccard similarity of their word shingles, using vertical partitioning.

1. Shingles are ordered globally by document frequency, rarest first. Shingles unique to one document only
   contribute to its set size. Identical sets are deduplicated before comparison.
2. The global order is partitioned into fragments, which splits every set into segments (Rong et al., 2017). The
   overlap of two sets is computed per fragment, and the partial overlaps are summed for each pair.
3. Prefix filtering (Xiao et al., 2008) generates the candidate pairs: similar sets must share a prefix shingle.
   Sets containing such a shingle are first compared with one leader, which merges a group of near-duplicates into
   one component at linear cost. A final pass verifies all remaining cross-component candidates, so no
   component is left split. Pairs within a component are never enumerated.

Shingles are compared by 56-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwise.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    dictionary_encode_spans,
    flatten_to_bytes,
    offsets_to_parent_indices,
    runs,
    spread,
)
from lotwise.llm.blocks import BlockStore, lookup_key_counts, deliver
from lotwise.plans.components import connected_components
from lotwise.plans.joins import broadcast_if_small, lookup
from lotwise.plans.picking import get_top_k_per_group
from lotwise.plans.scratch import (
    Workspace,
    checkpoint,
    new_workspace,
    releasing_shuffles,
)

SHINGLE_WORDS = 5
MIN_SIMILARITY_PCT = 75
NUM_FRAGMENTS = 8
LEADERS_PER_SET = 2
# Another leader pass is worthwhile while more pairs than this remain per posting and the last pass halved them.
PAIRS_PER_POSTING = 8

PAIR_COLUMNS = ("row", "size", "label", "other", "other_size", "other_label")

BYTES_PER_WORD = 6
HASH_BITS = 56
CLASSES_PER_DOUBLING = 3
# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each pass broadcasts several tables, and earlier broadcasts stay in memory until Spark garbage-collects them.
_lookup = partial(lookup, share=1 / 8)


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in itertools.pairwise(offsets.tolist()):
        values[start:end].sort()


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text offsets."""
    # Append a space to each text so its last word does not merge with the next text.
    lowercased = pc.ascii_lower(texts.fill_null("")).cast(pa.binary())
    data, text_offsets = flatten_to_bytes(
        pc.binary_join_element_wise(lowercased, b"", b" ")
    )
    starts, ends = runs((data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))))
    vocab, word_ids = dictionary_encode_spans(data, starts, ends)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False)), np.uint64
    )

    # Zero-pad each text so that one with fewer than `width` words still yields a single shingle.
    n_words = np.diff(np.searchsorted(starts, text_offsets))
    padded_offsets = sizes_to_offsets(n_words + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[spread(padded_offsets[:-1], n_words)] = word_hashes[word_ids]
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes + padded[shift : shift + len(rolling_hashes)]
        ) * HASH_MULTIPLIER

    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    hashes = rolling_hashes[spread(padded_offsets[:-1], n_shingles)]
    offsets = sizes_to_offsets(n_shingles)
    _sort_segments(hashes, offsets)
    is_first = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    is_first[offsets[:-1][n_shingles > 0]] = True
    return hashes[is_first], sizes_to_offsets(is_first)[offsets]


def _build_ordered_sets(
    blocks: BlockStore, schema: StructType, width: int, min_pct: int
) -> DataFrame:
    """Return each document's ``row`` number, ``size``, ``fingerprint``, and ``shared`` shingles in global order.

    The last two are null if the document shares too few shingles to meet the similarity threshold with any other.
    """

    def build_block_sets(
        block: int, docs: pa.RecordBatch, key_counts: pa.Table
    ) -> pa.Table:
        hashes, offsets = shingle_sets(docs["text"], width)
        doc_freqs = lookup_key_counts(hashes, key_counts)
        sizes = np.diff(offsets)
        n_shared = np.diff(sizes_to_offsets(doc_freqs > 1)[offsets])
        candidate_mask = (sizes > 0) & (100 * n_shared >= min_pct * sizes)
        shingle_mask = (doc_freqs > 1) & candidate_mask[
            offsets_to_parent_indices(offsets)
        ]

        freq_classes = (
            CLASSES_PER_DOUBLING * np.log2(doc_freqs[shingle_mask], dtype=np.float64)
        ).astype(np.int64)
        ranks = (freq_classes << HASH_BITS) | (
            hashes[shingle_mask] >> (64 - HASH_BITS)
        ).astype(np.int64)
        rank_offsets = sizes_to_offsets(n_shared * candidate_mask)
        _sort_segments(ranks, rank_offsets)
        fingerprints = [
            xxhash.xxh3_128_digest(doc_hashes) if is_candidate else None
            for doc_hashes, is_candidate in zip(
                np.split(hashes, offsets[1:-1]), candidate_mask
            )
        ]
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "block": np.full(len(docs), block),
                "row": block + np.arange(len(docs)),
                "size": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "shared": to_list_array(ranks, rank_offsets),
            }
        )

    shingle_counts = blocks.census(
        lambda texts: shingle_sets(texts, width)[0], BYTES_PER_WORD
    )
    set_fields = StructType.fromDDL(
        "block long, row long, size long, fingerprint binary, shared array<long>"
    )
    return deliver(
        blocks.stored,
        shingle_counts,
        build_block_sets,
        StructType([schema.toNullable()["doc_id"], *set_fields]),
    )


def split_into_segments(sets: DataFrame, n_fragments: int) -> DataFrame:
    """Range-partition ``shared`` ranks into balanced fragments, returning ``row``, ``fragment`` and ``segment``.

    Split points are estimated from one sampled rank per set. They do not affect the resulting overlaps.
    """
    sampled_rank = F.get(
        "shared", F.pmod(F.xxhash64("row"), F.size("shared")).cast("int")
    )
    quantiles = [i / n_fragments for i in range(n_fragments)]
    splits = (sets.agg(F.percentile_approx(sampled_rank, quantiles)).first()[0] or [])[
        1:
    ]
    lows, highs = (
        F.array(*(F.lit(bound).cast("long") for bound in bounds))
        for bounds in ([0, *splits], [*splits, 2**63 - 1])
    )
    segments = F.zip_with(
        lows,
        highs,
        lambda low, high: F.filter(
            "shared", lambda rank: (rank >= low) & (rank < high)
        ),
    )
    return sets.select(
        "row", F.posexplode(segments).alias("fragment", "segment")
    ).filter(F.size("segment") > 0)


def sum_partial_overlaps(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``overlap`` to the distinct pairs (``row``, ``other``) that have segments in a common fragment."""
    left_segments = pairs.join(segments, "row")
    segment_pairs = left_segments.join(
        segments.toDF("other", "fragment", "other_segment"), ["other", "fragment"]
    )
    partial_overlap = F.size(F.array_intersect("segment", "other_segment"))
    return segment_pairs.groupBy(*pairs.columns).agg(
        F.sum(partial_overlap).alias("overlap")
    )


@dataclass(frozen=True)
class _ComponentFinder:
    """Finds connected components in the similarity graph of distinct sets (``row``, ``size``, ``shared``).

    A *posting* holds one prefix shingle of a set, the number of shingles from that position onward (``left``), and
    the set's current component ``label``.
    """

    work: Workspace
    min_pct: int

    def _reaches(self, overlap: Column) -> Column:
        return 100 * overlap >= self.min_pct * (
            F.col("size") + F.col("other_size") - overlap
        )

    def _may_link(self) -> Column:
        """Check whether sets in different components could be similar if this were their first shared shingle."""
        return (F.col("label") != F.col("other_label")) & self._reaches(
            F.least("left", "other_left")
        )

    def _may_be_smaller(self) -> Column:
        """Check whether enough shingles remain to match an equal-sized set, as required of a pair's smaller set."""
        return 100 * F.col("left") >= self.min_pct * (2 * F.col("size") - F.col("left"))

    def _postings(self, sets: DataFrame) -> DataFrame:
        prefix_length = (
            F.size("shared") - F.expr(f"(size * {self.min_pct} + 99) div 100") + 1
        )
        prefix = F.posexplode(F.slice("shared", 1, prefix_length.cast("int"))).alias(
            "place", "shingle"
        )
        return sets.select(
            "row", "size", F.size("shared").alias("n_shared"), prefix
        ).select(
            "shingle",
            "row",
            "size",
            (F.col("n_shared") - F.col("place")).alias("left"),
            F.col("row").alias("label"),
        )

    def _unsettled(self, postings: DataFrame) -> tuple[DataFrame, int, float]:
        """Return postings whose shingle spans multiple components, their count, and the estimated pairs remaining.

        Postings that cannot match even the shingle's smallest candidate set are pruned. This removes shingles from
        boilerplate that makes up most of many documents, but not enough to meet the threshold.
        ``is_minor`` flags postings outside their shingle's largest component. Every remaining pair includes one.
        """
        min_size = F.min(F.when(self._may_be_smaller(), F.col("size"))).alias(
            "other_size"
        )
        label_stats = postings.groupBy("shingle", "label").agg(
            F.count("*").alias("count"), min_size
        )
        shingle_stats = label_stats.groupBy("shingle").agg(
            F.max(F.struct("count", "label"))["label"].alias("major"),
            F.sum("count").alias("n_holders"),
            F.count("*").alias("n_labels"),
            F.min("other_size").alias("other_size"),
        )
        shingle_stats = self.work.keep(
            shingle_stats.filter("n_labels > 1 AND other_size IS NOT NULL").drop(
                "n_labels"
            )
        )
        flagged = _lookup(postings, shingle_stats, "shingle").withColumn(
            "is_minor", F.col("label") != F.col("major")
        )
        flagged = self.work.keep(
            flagged.filter(self._reaches(F.col("left"))).drop("major", "other_size")
        )
        n_pairs = F.zeroifnull(
            F.sum(F.when(F.col("is_minor"), F.col("n_holders").cast("double")))
        )
        return flagged.drop("n_holders"), *flagged.agg(F.count("*"), n_pairs).first()

    def _pairs_with_leaders(self, postings: DataFrame, attempt: int) -> DataFrame:
        """Pair each set with its shingles' most frequent leaders: the most representative sets first, then random ones."""
        score = (
            F.xxhash64("row", F.lit(attempt))
            if attempt
            else F.col("left") / F.col("size")
        )
        leader = F.max(F.struct(score, "row", "size", "left", "label")).alias("leader")
        leaders = self.work.keep(
            _alias_as_other(
                postings.groupBy("shingle").agg(leader).select("shingle", "leader.*")
            )
        )
        candidates = _lookup(postings, leaders, "shingle").filter(self._may_link())
        pair_counts = candidates.groupBy(*PAIR_COLUMNS).count()
        top_pairs = get_top_k_per_group(
            pair_counts, ["row"], [F.desc("count"), "other"], LEADERS_PER_SET, "rank"
        )
        return top_pairs.select(*PAIR_COLUMNS)

    def _remaining_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each set with smaller sets in other components, without self-joining a shingle's largest component."""
        smaller = postings.filter(self._may_be_smaller())
        is_minor = F.col("is_minor")
        candidates = _lookup(
            postings, _alias_as_other(smaller.filter(is_minor)), "shingle"
        ).unionByName(
            _lookup(
                _alias_as_other(smaller.filter(~is_minor)),
                postings.filter(is_minor),
                "shingle",
            )
        )
        is_larger = F.array("size", "row") > F.array("other_size", "other")
        return (
            candidates.filter(self._may_link() & is_larger)
            .select(*PAIR_COLUMNS)
            .distinct()
        )

    def _merges(self, pairs: DataFrame, segments: DataFrame) -> DataFrame | None:
        """Verify candidate pairs and map each changed label (``node``) to its new ``label``; None if no pair matches."""
        pairs = self.work.keep(pairs)
        if pairs.isEmpty():
            return None
        row_ids = pairs.select(
            F.explode(F.array("row", "other")).alias("row")
        ).distinct()
        overlaps = sum_partial_overlaps(
            pairs, segments.join(broadcast_if_small(row_ids), "row", "left_semi")
        )
        edges = self.work.keep(
            overlaps.filter(self._reaches(F.col("overlap"))).select(
                "label", "other_label"
            )
        )
        return (
            None
            if edges.isEmpty()
            else self.work.keep(connected_components(edges).filter("node != label"))
        )

    def components(self, sets: DataFrame, n_fragments: int) -> DataFrame:
        """Map each set's row (``node``) to the first row of its component (``label``), omitting those first rows."""
        postings, n_postings, n_pairs = self._unsettled(self._postings(sets))
        candidate_rows = broadcast_if_small(postings.select("row").distinct())
        segments = self.work.keep(
            split_into_segments(
                sets.join(candidate_rows, "row", "left_semi"), n_fragments
            )
        )
        labels = sets.sparkSession.range(0).selectExpr("id AS node", "id AS label")

        attempt, use_leaders = 0, True
        while n_postings:
            pairs = (
                self._pairs_with_leaders(postings, attempt)
                if use_leaders
                else self._remaining_pairs(postings)
            )
            merges = self._merges(pairs, segments)
            prev_n_pairs = n_pairs
            if merges is not None:
                labels = _apply_label_merges(labels, merges).unionByName(merges)
            if not use_leaders:
                break
            if merges is not None:
                postings, n_postings, n_pairs = self._unsettled(
                    _apply_label_merges(postings.drop("is_minor"), merges)
                )
            attempt = attempt + 1
            use_leaders = PAIRS_PER_POSTING * n_postings < n_pairs <= prev_n_pairs / 2
        return labels


def _alias_as_other(postings: DataFrame) -> DataFrame:
    projected = postings.select("shingle", "row", "size", "left", "label")
    return projected.toDF("shingle", "other", "other_size", "other_left", "other_label")


def _apply_label_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    joined = _lookup(
        rows, merges.select("node", "label").toDF("label", "merged"), "label", "left"
    )
    return joined.withColumn("label", F.coalesce("merged", "label")).drop("merged")


def _assign_components(
    blocks: BlockStore, schema: StructType, width: int, min_pct: int, n_fragments: int
) -> DataFrame:
    """Return ``doc_id``, ``block``, ``row`` and ``size`` per document, with its component's id, size and first row."""
    if width < 1 or n_fragments < 1 or not 0 < min_pct <= 100:
        raise ValueError(
            "shingles need a word, the order a fragment, and the similarity 1 to 100 percent"
        )
    spark = blocks.stored.sparkSession
    with new_workspace(spark) as workspace, releasing_shuffles(spark):
        sets = workspace.keep(_build_ordered_sets(blocks, schema, width, min_pct))
        candidates = sets.filter("fingerprint IS NOT NULL")
        canonical_rows = workspace.keep(
            candidates.groupBy("fingerprint").agg(F.min("row").alias("original"))
        )
        deduped = candidates.join(
            broadcast_if_small(canonical_rows.select("original").toDF("row")),
            "row",
            "left_semi",
        )
        labels = _ComponentFinder(workspace, min_pct).components(
            deduped.select("row", "size", "shared"), n_fragments
        )

        columns = ["doc_id", "block", "row", "size"]
        fingerprint_labels = workspace.keep(
            _apply_label_merges(canonical_rows.toDF("fingerprint", "label"), labels)
        )
        members = _lookup(
            candidates.select(*columns, "fingerprint"),
            fingerprint_labels,
            "fingerprint",
        )
        first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row"))
        components = members.groupBy("label").agg(
            first["doc_id"].alias("component_id"),
            F.count("*").alias("component_size"),
            first["row"].alias("first_row"),
        )
        assigned = _lookup(members, workspace.keep(components), "label").select(
            *columns, *components.columns[1:]
        )
        singletons = sets.filter("fingerprint IS NULL").select(
            *columns, "doc_id", F.lit(1), "row"
        )
        return checkpoint(assigned.union(singletons))


def similarity_components(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    min_pct: int = MIN_SIMILARITY_PCT,
    n_fragments: int = NUM_FRAGMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each document.

    Text is lowercased (A-Z only) and tokenized on ASCII whitespace. A document's set holds its distinct shingles of
    ``width`` words, or a single shingle of all its words if it has fewer. Two documents are connected when their
    Jaccard similarity is at least ``min_pct`` percent. ``component_id`` is the smallest id in the connected component.

    Text that is null or has no words matches nothing. Each row is treated as a separate document, even if its id is
    duplicated. Null ids sort last. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    members = _assign_components(
        BlockStore.of(docs), docs.schema, width, min_pct, n_fragments
    )
    return members.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    min_pct: int = MIN_SIMILARITY_PCT,
    n_fragments: int = NUM_FRAGMENTS,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the ``similarity_components``, preserving all columns.

    Ties are broken by keeping the first row read.
    """

    def drop_duplicate_rows(
        block: int, rows: pa.RecordBatch, duplicates: pa.Table
    ) -> pa.Table:
        return pa.table(
            rows.take(
                np.setdiff1d(np.arange(len(rows)), duplicates["row"].to_numpy() - block)
            )
        )

    blocks = BlockStore.of(docs)
    members = _assign_components(blocks, docs.schema, width, min_pct, n_fragments)
    duplicates = members.filter("row != first_row").select("block", "row")
    return deliver(
        blocks.stored, duplicates, drop_duplicate_rows, docs.schema.toNullable()
    )
