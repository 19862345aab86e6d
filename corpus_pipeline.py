"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the ``labels`` table.
All stages except the last preserve the input columns. Null text is treated as empty, each row is treated as a
separate document, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import corpus, jaccard, repeats
from lotwise.llm.columns import restore_columns, stash_columns
from lotwise.plans.scratch import Workspace, make_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, short, repetitive or dissimilar to those labelled good."""
    model = corpus.fit_quality_model(docs, corpus.read(spark, sf_dir, "labels"))
    return restore_columns(model.assess(stash_columns(docs)).filter("kept"), docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity tagger on the labelled documents and drop any document with a toxic span."""
    tagger = corpus.fit_toxicity_tagger(docs, corpus.read(spark, sf_dir, "labels"))
    return restore_columns(
        tagger.tag(stash_columns(docs)).filter(F.col("score") < corpus.TOXIC_SCORE),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ``doc_id`` in each group."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of at least 200 bytes and recompute ``n_chars``. No rows are dropped."""
    cleaned = repeats.remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence of up to 4,096 tokens.

    ``packing.assemble_sequences`` needs only this output to build one row per sequence.
    """
    return corpus.fill_sequences(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    workspace = Workspace(spark, make_scratch_path(spark, "corpus"))
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.keep(stage(spark, docs, sf_dir))
    return docs
