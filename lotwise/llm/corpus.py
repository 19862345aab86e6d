"""Corpus table loading, plus the models and settings shared by the built-in jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.packing import pack_documents
from lotwise.llm.quality import QualityModel
from lotwise.llm.toxicity import ToxicityTagger
from lotwise.llm.vocabulary import vocabulary_path
from lotwise.plans.joins import lookup
from lotwise.plans.scratch import checkpoint
from lotwise.sources.filesystem import escape_glob

TOXIC_SCORE = 0.3
FOLDS, HELD_OUT_FOLD = 4, 2

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table}.parquet"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the fold held out from toxicity training."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    )


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model, using documents whose ``quality`` labels are all 1 as the trusted set."""
    trusted_ids = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .filter("quality = 1")
        .select("doc_id")
    )
    docs = docs.select("doc_id", "text")
    return QualityModel.fit(
        docs, lookup(docs, checkpoint(trusted_ids), "doc_id", "left_semi")
    )


def fit_toxicity_tagger(docs: DataFrame, labels: DataFrame) -> ToxicityTagger:
    """Fit the tagger on labels outside the held-out fold. A document is toxic if any of its labels is toxic."""
    train_labels = (
        labels.filter(~is_held_out())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return ToxicityTagger.fit(
        lookup(docs.select("doc_id", "text"), checkpoint(train_labels), "doc_id")
    )


def plan_sequences(docs: DataFrame) -> DataFrame:
    """Assign each document chunk a position in packed sequences of 4,096 tokens."""
    return pack_documents(
        docs, vocabulary_path(PACKING_VOCABULARY), END_OF_DOCUMENT_ID, with_ids=False
    )


def fill_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents as in ``plan_sequences`` and include the token ``ids`` of each chunk."""
    return pack_documents(
        docs, vocabulary_path(PACKING_VOCABULARY), END_OF_DOCUMENT_ID, with_ids=True
    )
