"""Detect license notices with a positional index of their rarest words, using only built-in Spark functions.

One pass over the corpus computes the inverse document frequency (IDF) of the notices' words. Each notice's
highest-IDF words are indexed with their positions. Only those words are looked up; a hit at document position ``i``
on a posting at position ``p`` votes for the notice starting at ``i - p``. Only starts with at least two votes are
verified. The index is as small as the notices, so it is embedded in the query plan and documents are never shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.columns import (
    nested_literal,
    lower_ascii,
    extract_matches,
    restore_columns,
    stash_columns,
    with_columns_evaluated_once,
)
from lotwise.llm.license_notices import MENTIONS, NOTICES, LicenseNotice

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _split_words(wording: str) -> list[str]:
    return re.findall(WORD_PATTERN, wording.encode().lower().decode())


@dataclass(frozen=True)
class _NoticeTemplate:
    label: str
    words: list[str]
    key_places: list[int]
    min_equal: int

    @classmethod
    def of(cls, notice: LicenseNotice, min_pct: int) -> _NoticeTemplate:
        words = _split_words(notice.wording)
        key_positions = set()
        for phrase in map(_split_words, notice.key_phrases or [notice.wording]):
            starts = [
                start
                for start in range(len(words))
                if phrase and words[start : start + len(phrase)] == phrase
            ]
            if not starts:
                raise ValueError(
                    f"a key phrase of {notice.label} is not part of its wording"
                )
            key_positions.update(range(starts[0], starts[0] + len(phrase)))
        return cls(
            notice.label,
            words,
            sorted(key_positions),
            math.ceil(min_pct * len(words) / 100),
        )

    def anchors(self, idf: Mapping[str, float]) -> list[int]:
        """Return the positions of the rarest words, just enough to guarantee that every match hits two of them."""
        positions = []
        max_mismatches = len(self.words) - self.min_equal
        for pos in sorted(
            range(len(self.words)), key=lambda pos: -idf[self.words[pos]]
        ):
            positions.append(pos)
            n_optional = len(set(positions).difference(self.key_places))
            if len(positions) - min(n_optional, max_mismatches) >= 2:
                return positions
        # Only one word is guaranteed to match, so index it twice to reach the two-vote threshold.
        return self.key_places * 2


def _with_words(docs: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        stash_columns(docs), words=extract_matches(lower_ascii("text"), WORD_PATTERN)
    )


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each word in ``vocabulary`` over all documents."""
    # Words are never empty, so an empty-string sentinel counts the documents in the same pass.
    doc_terms = F.array_append(
        F.array_distinct(F.filter("words", lambda word: word.isin(*vocabulary))), ""
    )
    counts = dict(
        _with_words(docs)
        .select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _alignment_votes(
    templates: Sequence[_NoticeTemplate], idf: Mapping[str, float]
) -> Column:
    """Return a document's sorted alignment votes, each encoded as ``start * len(templates) + template_id``."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        for pos in template.anchors(idf):
            postings[template.words[pos]].append(template_id - pos * len(templates))
    index = nested_literal(postings, "map<string, array<bigint>>")

    def lookup_votes(pos: Column) -> Column:
        return F.transform(
            index[F.get("words", pos)],
            lambda posting: pos.cast("long") * len(templates) + posting,
        )

    hit_positions = F.array_compact(
        F.transform("words", lambda word, pos: F.when(word.isin(*postings), pos))
    )
    return F.sort_array(F.flatten(F.transform(hit_positions, lookup_votes)))


def _verify_match(vote: Column, templates: Sequence[_NoticeTemplate]) -> Column:
    """Return the match encoded by ``vote``, or null if a key phrase is missing or too many other words differ."""
    schema = "array<struct<label: string, words: array<string>, key_places: array<int>, min_equal: int>>"
    template_id = F.pmod(vote, len(templates)).cast("int")
    template = F.get(
        nested_literal([asdict(template) for template in templates], schema),
        template_id,
    )
    start = F.floor(vote / len(templates))
    template_words = template["words"]

    def matches_at(pos: Column) -> Column:
        return F.get("words", (start + pos).cast("int")).eqNullSafe(
            F.get(template_words, pos)
        )

    n_matched = F.size(F.filter(template_words, lambda _, pos: matches_at(pos)))
    match = F.struct(
        F.greatest(start, F.lit(0)).alias("word"),
        template_id.alias("notice"),
        template["label"].alias("label"),
        (n_matched / F.size(template_words)).alias("score"),
    )
    return F.when(
        F.forall(template["key_places"], matches_at)
        & (n_matched >= template["min_equal"]),
        match,
    )


def concat_labels(matches: Column) -> Column:
    """Return the distinct labels of an array of matches as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = MENTIONS + NOTICES,
    min_pct: int = 75,
) -> DataFrame:
    """Add ``n_words``, all license ``matches`` in order, their ``labels`` and their highest ``score``.

    Text is ASCII-lowercased and split on non-alphanumeric ASCII characters. A notice matches when all its key
    phrases and at least ``min_pct`` percent of its words are at their expected positions: substitutions are
    allowed, but an insertion or deletion shifts the words after it. The IDF affects only cost, never the result.
    Each match holds its starting ``word`` (zero-based), its ``notice`` (an index into ``notices``), that notice's
    ``label``, and a ``score``, the fraction of matching words. Overlapping and repeated matches are all listed.

    Texts without a match, including null or empty ones, get empty labels ("") and a score of 0. Duplicate rows get
    identical results. Other columns pass through, unless they share a name with one of the four output columns.
    """
    if not notices:
        raise ValueError("there are no notices to look for")
    templates = [_NoticeTemplate.of(notice, min_pct) for notice in notices]
    idf = inverse_document_frequencies(
        docs, sorted({word for template in templates for word in template.words})
    )

    df = with_columns_evaluated_once(
        _with_words(docs), votes=_alignment_votes(templates, idf)
    )
    candidates = F.array_distinct(
        F.filter("votes", lambda vote, i: vote == F.get("votes", i + 1))
    )
    df = with_columns_evaluated_once(
        df,
        matches=F.array_compact(
            F.transform(candidates, lambda vote: _verify_match(vote, templates))
        ),
    )
    summary_cols = {
        "n_words": F.size("words").cast("long"),
        "labels": concat_labels(F.col("matches")),
        "score": F.coalesce(F.array_max("matches.score"), F.lit(0.0)),
    }
    return restore_columns(
        df.withColumns(summary_cols), docs, ["matches", *summary_cols]
    )
