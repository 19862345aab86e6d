"""Queries that run each corpus operator on a full table with standard parameters, given ``(spark, data_dir)``.

Large outputs, such as token ids and cleaned texts, are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import (
    corpus,
    jaccard,
    licenses,
    pieces,
    quality,
    repeats,
    token_counts,
    warc,
)
from lotwise.llm.license_notices import MENTIONS, NOTICES
from lotwise.llm.neighbours import VectorIndex
from lotwise.llm.vocabulary import vocabulary_path
from lotwise.plans.scratch import make_scratch_path


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, storing duplicate payloads as revisit records, and read the record metadata back."""
    archives = warc.write_warc(
        corpus.read(spark, data_dir, "pages"), make_scratch_path(spark, "warc")
    )
    return warc.read_warc(archives).select(
        F.col("fields")["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("fields")["refers-to-page-id"].cast("long").alias("refers_to"),
        "url",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, aiming for the fewest, and return each chunk's placement."""
    return corpus.plan_sequences(corpus.read(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition statistics, similarity to documents labelled good, and filter flags."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    model = corpus.fit_quality_model(docs, corpus.read(spark, data_dir, "labels"))
    return model.assess(docs).select(
        "doc_id", *quality.STATISTICS, "base_failed", "kept", "log_ratio"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a tagger trained without the held-out labels."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    tagged = corpus.fit_toxicity_tagger(
        docs, corpus.read(spark, data_dir, "labels")
    ).tag(docs, corpus.TOXIC_SCORE)
    predicted = (F.col("score") >= corpus.TOXIC_SCORE).cast("int")
    held_out = F.coalesce(corpus.is_held_out(), F.lit(False))
    return tagged.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document. The ``base`` columns cover mentions only; ``labels`` also covers notices."""
    scanned = licenses.scan_licenses(
        corpus.read(spark, data_dir, "documents").select("doc_id", "text"),
        MENTIONS + NOTICES,
    )
    mentions = F.filter("matches", lambda match: match["notice"] < len(MENTIONS))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["word"]).alias("first_word"),
        F.array_max(mentions["word"]).alias("last_word"),
        licenses.concat_labels(mentions).alias("base_labels"),
        "labels",
        "score",
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document line. A token that spans lines is assigned to the line it overlaps most."""
    lines = token_counts.split_sections(
        corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return token_counts.count_section_tokens(
        lines, vocabulary_path("byte_bpe_50k.tiktoken"), "majority"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those whose five-word shingles have Jaccard similarity >= 0.75."""
    return jaccard.similarity_components(corpus.read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the remaining bytes."""
    annotated = repeats.find_repeats(
        corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return annotated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text, plus token and spanned-byte counts."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode_pieces(
        docs, vocabulary_path("piece_bpe_32k.model"), with_decoded=True
    )
    spanned_bytes = F.try_element_at("ends", F.lit(-1)) - F.get("starts", 0)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(spanned_bytes, F.lit(0)).cast("long").alias("spanned_bytes"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = corpus.read(spark, data_dir, "embeddings")
    neighbours = VectorIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )
    return neighbours.orderBy("query_id", "rank")
