from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lotwise.llm import corpus
from lotwise.llm.packing import assemble_sequences
from lotwise.llm.vocabulary import vocabulary_path
from lotwise.plans.scratch import Workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_placeholder_columns,
    words,
    write_corpus,
)
from tests.support import collect_sorted_tuples

CLEAN = {doc_id: prose(doc_id, 150) for doc_id in range(200)} | {
    200: prose(200, 20_000)
}
# Synthetic low-quality and toxic documents.
JUNK = {doc_id: " | ".join(words(doc_id, 150)) for doc_id in range(300, 320)}
TOXIC = {
    doc_id: f"{prose(doc_id, 70)} grobnik {prose(doc_id + 1000, 70)}"
    for doc_id in range(400, 420)
}
DUPLICATES = {500: CLEAN[0], 501: f"{CLEAN[1]} ka lo"}
SHARED_PASSAGE = prose(999, 70)
SHARED_PASSAGE_DOCS = {
    600: f"{prose(600, 100)} a{SHARED_PASSAGE}b",
    601: f"{prose(601, 100)} c{SHARED_PASSAGE}d",
}
SHORT = dict(enumerate(EDGE_CASE_TEXTS, 700))


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    texts = [
        *(CLEAN | JUNK | TOXIC | DUPLICATES | SHARED_PASSAGE_DOCS | SHORT).items(),
        (2, CLEAN[2]),
        (None, CLEAN[3]),
    ]
    docs = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in CLEAN | JUNK | TOXIC
        if doc_id % 4
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), documents=docs, labels=labels
    )


def test_each_stage_removes_only_the_defects_it_targets(spark, planted, tmp_path):
    docs = with_placeholder_columns(
        spark.read.parquet(f"{planted}/documents.parquet"),
        "doc",
        "kept",
        "score",
        "spans",
        "row",
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            Workspace(spark, str(tmp_path)).keep(stage(spark, results[-1], planted))
        )
    _, high_quality_df, non_toxic_df, deduplicated_df, repeats_removed_df, packed_df = (
        results
    )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    def collect_doc_ids(df):
        return [doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")]

    assert collect_doc_ids(high_quality_df) == [
        None,
        *sorted([2, *CLEAN, *TOXIC, *DUPLICATES, *SHARED_PASSAGE_DOCS]),
    ]
    assert collect_doc_ids(non_toxic_df) == [
        None,
        *sorted([2, *CLEAN, *DUPLICATES, *SHARED_PASSAGE_DOCS]),
    ]
    assert collect_doc_ids(deduplicated_df) == [*CLEAN, *SHARED_PASSAGE_DOCS]
    expected_texts = CLEAN | {
        doc_id: text.replace(SHARED_PASSAGE, "")
        for doc_id, text in SHARED_PASSAGE_DOCS.items()
    }
    placeholders = ("doc", "kept", "score", "spans", "row")
    assert collect_sorted_tuples(repeats_removed_df) == [
        (doc_id, text, None, "web", len(text), *placeholders)
        for doc_id, text in expected_texts.items()
    ]
    assert collect_doc_ids(packed_df.filter("piece = 0")) == list(expected_texts)
    chunk_columns = ("doc_id", "piece", "length", "ids_crc32")
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, planted), *chunk_columns
    ) == collect_sorted_tuples(packed_df, *chunk_columns)


def test_empty_corpus_returns_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_training_sequences_can_be_assembled_from_the_last_stage_alone(
    spark, request, planted, is_broadcast
):
    if not is_broadcast:
        request.getfixturevalue("no_broadcasts")
    texts = [CLEAN[0], CLEAN[1], CLEAN[200], ""]
    docs = documents(spark, texts)
    packed_df = corpus_pipeline.pack_sequences(spark, docs, planted)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    token_ids_per_doc = [[] for _ in texts]
    for row in packed_df.orderBy("doc_id", "piece").collect():
        token_ids_per_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    tokenizer = Tokenizer.from_file(vocabulary_path(corpus.PACKING_VOCABULARY))
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert token_ids_per_doc == [
        [*encoding.ids, corpus.END_OF_DOCUMENT_ID] for encoding in encodings
    ]
    assert collect_sorted_tuples(packed_df.drop("ids")) == collect_sorted_tuples(
        corpus.plan_sequences(docs)
    )
