from __future__ import annotations

import random
import re

import pytest

from lotwise.llm import queries
from lotwise.llm.license_notices import MENTIONS, NOTICES, LicenseNotice
from lotwise.llm.licenses import scan_licenses
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    prose,
    with_placeholder_columns,
    write_corpus,
)
from tests.support import physical_plan, collect_sorted_tuples

PHRASES = {
    "cc-by": ["cc", "by"],
    "gpl": ["general", "public", "license"],
    "reserved": ["all", "rights", "reserved"],
}


def expected_license_mentions(text: str) -> tuple:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.encode().lower().decode())
    matches = [
        (pos, label)
        for pos in range(len(words))
        for label, phrase in PHRASES.items()
        if words[pos : pos + len(phrase)] == phrase
    ]
    first_pos, last_pos = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(words),
        len(matches),
        first_pos,
        last_pos,
        ",".join(sorted({label for _, label in matches})),
    )


def test_mentions_match_brute_force_without_python_udfs_or_shuffle(
    spark, texts, tmp_path
):
    cases = [
        *texts,
        "CC-BY cc_by cc cc by by",
        "écc by",
        "ALL\nRIGHTS, RESERVED",
        "general public",
    ]
    cases.append(prose(2, 50_000) + " cc by")
    result = queries.license_labels(
        spark, write_corpus(tmp_path, documents=enumerate(cases))
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(result))
    expected = [
        (doc_id, *expected_license_mentions(text or ""))
        for doc_id, text in enumerate(cases)
    ]
    assert (
        collect_sorted_tuples(
            result,
            "doc_id",
            "n_words",
            "n_base",
            "first_word",
            "last_word",
            "base_labels",
        )
        == expected
    )


def test_notices_allow_word_substitutions_but_require_key_phrases(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": ("apache-2.0", 1.0),
        "Distributed under the Apache Licence, Version 2.0.": ("apache-2.0", 0.75),
        "Licensed under the Apache License, Version 1.1.": ("", 0.0),
        "Under the MIT License": ("mit", 0.8),
        "Released under the BSD License by MIT": ("", 0.0),
        "This work is licensed under the GNU General Public License, version 3.": (
            "gpl,gpl-3.0",
            1.0,
        ),
        "Licensed under CC BY-NC 4.0. All rights reserved.": (
            "cc-by,cc-by-nc,reserved",
            1.0,
        ),
    }
    assert [
        (row.labels, row.score)
        for row in collect_sorted_by_id(scan_licenses(documents(spark, cases)))
    ] == list(cases.values())


def test_every_notice_matches_its_own_wording(spark):
    notices = MENTIONS + NOTICES
    scanned = collect_sorted_by_id(
        scan_licenses(
            documents(spark, [f"ka lo {notice.wording} mi" for notice in notices])
        )
    )
    for notice_index, (row, notice) in enumerate(zip(scanned, notices)):
        assert (2, notice_index, notice.label, 1.0) in row.matches


def test_rare_word_index_matches_brute_force(spark):
    notices = [
        LicenseNotice("x", "a b c d e a b c", ("e",)),
        LicenseNotice("y", "d d b a", ("d d",)),
        LicenseNotice("z", "c"),
    ]
    key_offsets = [[4], [0, 1], [0]]
    rng = random.Random(0)
    texts = [
        rng.choices("abcde", [8, 6, 3, 2, 2], k=rng.randint(0, 400)) for _ in range(30)
    ]
    for row, words in zip(
        collect_sorted_by_id(
            scan_licenses(documents(spark, map(" ".join, texts)), notices, min_pct=50)
        ),
        texts,
    ):
        expected = []
        for start in range(-8, len(words)):
            for notice_index, notice in enumerate(notices):
                aligned_words = enumerate(notice.wording.split(), start)
                matched = [
                    0 <= pos < len(words) and words[pos] == word
                    for pos, word in aligned_words
                ]
                if 2 * sum(matched) >= len(matched) and all(
                    matched[offset] for offset in key_offsets[notice_index]
                ):
                    expected.append(
                        (
                            max(start, 0),
                            notice_index,
                            notice.label,
                            sum(matched) / len(matched),
                        )
                    )
        assert row.matches == expected


def test_preserves_extra_columns_for_duplicate_rows(spark):
    docs = with_placeholder_columns(
        documents(spark, ["cc by"] * 2, [None, None]), "words", "votes", "doc", "score"
    )
    scanned = scan_licenses(docs)
    assert scanned.columns == [
        *docs.columns[:-1],
        "matches",
        "n_words",
        "labels",
        "score",
    ]
    assert [(*row[2:5], row.labels) for row in scanned.collect()] == [
        ("words", "votes", "doc", "cc-by")
    ] * 2


def test_rejects_key_phrase_missing_from_wording(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(documents(spark, []), [LicenseNotice("x", "a b", ("c",))])


def test_empty_corpus_returns_no_labels(spark, empty_corpus):
    assert queries.license_labels(spark, empty_corpus).collect() == []
