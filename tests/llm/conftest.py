from __future__ import annotations

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, prose, stored, write_corpus
from tests.support import sample_folder


@pytest.fixture(scope="session")
def texts():
    """Return the smallest sample corpus, followed by edge cases, a very long text and some duplicates."""
    sample_docs = sorted(
        stored(sample_folder("sf0.001"), "documents"), key=lambda row: row["doc_id"]
    )
    return [
        *(row["text"] for row in sample_docs),
        *EDGE_CASE_TEXTS,
        prose(1, 40_000),
        *EDGE_CASE_TEXTS[:5],
    ]


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, texts):
    """Write ``texts`` to a data directory, using each text's index as its document id."""
    labels = [tuple(row.values()) for row in stored(sample_folder("sf0.001"), "labels")]
    edge_case_labels = [
        (None, 1, 1),
        (len(texts) - 1, None, None),
        (10**9, 1, 0),
        *labels[:3],
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=enumerate(texts),
        labels=labels + edge_case_labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no corpus"))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr("lotwise.llm.blocks.BLOCK_BYTES", 2000)
