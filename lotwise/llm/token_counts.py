"""Count tokens per field or section, encoding each full document once.

Encoding sections separately gives counts that do not sum to the model's input length, because tokens merge across
section boundaries. Instead, each token's character span is joined to the sections it overlaps, and an allocation
rule assigns the tokens that cross a boundary. No shuffle is needed.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwise.llm.batches import (
    Batches,
    as_strings,
    sizes_to_offsets,
    map_batches,
    offsets_to_parent_indices,
    spread,
    slice_text_batches,
)
from lotwise.llm.columns import (
    extract_matches,
    restore_columns,
    stash_columns,
    with_columns_evaluated_once,
)
from lotwise.llm.vocabulary import VocabularyFile

# Pre-tokenization pattern for GPT-2-style byte-level BPE. Whitespace runs are matched in chunks, because matching
# a million characters one at a time overflows the regex engine's stack.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s{1,256}(?!\S)|\s+"""

LINE_PATTERN = r"[^\n]*\n|[^\n]+"
ALLOCATION_RULES = ("first", "last", "majority", "proportional")
SECTIONS_TYPE = "array<struct<name: string, length: bigint>>"


class _Encoder:
    def __init__(self, ranks_file: bytes, pattern: str):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "sections", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._chars_begun, self._starts_inside = np.zeros(
            (2, max(ranks.values()) + 1), np.int64
        )
        for token, rank in ranks.items():
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            self._chars_begun[rank], self._starts_inside[rank] = is_continuation.count(
                False
            ), any(is_continuation[:1])

    def spans(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token start and end character offsets in the concatenated texts, and each text's token count.

        A token that contains part of a character spans that whole character.
        """
        encoded = [
            np.array(self._encoding.encode_ordinary(text), np.int32) for text in texts
        ]
        ids = np.concatenate(encoded)
        offsets = sizes_to_offsets(self._chars_begun[ids])
        return (
            offsets[:-1] - self._starts_inside[ids],
            offsets[1:],
            np.array(list(map(len, encoded))),
        )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: VocabularyFile, pattern: str) -> _Encoder:
    return _Encoder(vocabulary.content, pattern)


def _section_struct(name: Column, content: Column) -> Column:
    return F.struct(
        name.alias("name"), F.char_length(content).cast("long").alias("length")
    )


def split_sections(
    docs: DataFrame, pattern: str = LINE_PATTERN, name: str = "line"
) -> DataFrame:
    """Add ``sections``, one per match of ``pattern`` (lines by default). Matches must cover the text without gaps."""
    sections = F.transform(
        extract_matches("text", pattern),
        lambda content: _section_struct(F.lit(name), content),
    )
    return restore_columns(
        with_columns_evaluated_once(stash_columns(docs), sections=sections),
        docs,
        ["sections"],
    )


def join_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text`` and add ``sections`` named after them. Nulls are treated as empty.

    Each separator belongs to the preceding field.
    """
    contents = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    contents = [
        *(F.concat(content, F.lit(separator)) for content in contents[:-1]),
        contents[-1],
    ]
    sections = F.array(
        *(
            _section_struct(F.lit(field), content)
            for field, content in zip(fields, contents)
        )
    )
    return df.withColumns({"sections": sections, "text": F.concat(*contents)})


def _align_sections(
    sections: pa.ListArray, n_chars: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Clip or pad sections to cover each text exactly, and return their document indices, names and lengths."""
    flat_sections = sections.flatten()
    list_offsets = sizes_to_offsets(
        pc.list_value_length(sections).fill_null(0).to_numpy()
    )
    doc_idx = offsets_to_parent_indices(list_offsets)
    char_offsets = sizes_to_offsets(
        np.clip(
            pc.struct_field(flat_sections, "length").fill_null(0).to_numpy(),
            0,
            n_chars[doc_idx],
        )
    )
    doc_ends = char_offsets[list_offsets[doc_idx]] + n_chars[doc_idx]
    lengths = np.minimum(char_offsets[1:], doc_ends) - np.minimum(
        char_offsets[:-1], doc_ends
    )

    remaining_chars = np.maximum(n_chars - np.diff(char_offsets[list_offsets]), 0)
    docs_to_pad = np.flatnonzero((remaining_chars > 0) | (np.diff(list_offsets) == 0))
    names = pa.concat_arrays(
        [
            pc.struct_field(flat_sections, "name").cast(pa.string()),
            pa.nulls(len(docs_to_pad), pa.string()),
        ]
    )
    doc_idx = np.append(doc_idx, docs_to_pad)
    order = np.argsort(doc_idx, kind="stable")
    return (
        doc_idx[order],
        names.take(order),
        np.append(lengths, remaining_chars[docs_to_pad])[order],
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allocated and boundary-crossing token counts for each section delimited by ``offsets``."""
    section_starts = offsets[:-1]
    section_ends = offsets[1:]
    n_contained = np.maximum(
        np.searchsorted(ends, section_ends, "right")
        - np.searchsorted(starts, section_starts),
        0,
    )

    # Materialize the interval join only for tokens that have a section boundary strictly inside them.
    next_token_idx = np.searchsorted(ends, offsets, "right")
    crossing_idx = np.unique(
        spread(
            next_token_idx,
            np.maximum(np.searchsorted(starts, offsets) - next_token_idx, 0),
        )
    )
    first_section = np.searchsorted(offsets, starts[crossing_idx], "right") - 1
    n_overlaps = np.searchsorted(offsets, ends[crossing_idx]) - first_section
    token_idx = np.repeat(crossing_idx, n_overlaps)
    section_idx = spread(first_section, n_overlaps)
    overlap = np.minimum(ends[token_idx], section_ends[section_idx]) - np.maximum(
        starts[token_idx], section_starts[section_idx]
    )

    if rule == "proportional":
        weights = overlap / (ends - starts)[token_idx]
    else:
        sort_key = {"first": section_idx, "last": -section_idx, "majority": -overlap}[
            rule
        ]
        weights = np.zeros(len(token_idx))
        weights[
            np.lexsort((sort_key, token_idx))[sizes_to_offsets(n_overlaps)[:-1]]
        ] = 1
    return n_contained + np.bincount(
        section_idx, weights, len(section_starts)
    ), np.bincount(section_idx[overlap > 0], minlength=len(section_starts))


def count_section_tokens(
    docs: DataFrame,
    ranks_path: str,
    rule: str = "majority",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Count tokens per section with a ``.tiktoken`` vocabulary. Requires ``doc_id``, ``text`` and ``sections``.

    ``sections`` lists the ``name`` and character ``length`` of consecutive parts of the text; see
    ``split_sections`` and ``join_fields``. ``rule`` assigns a token that crosses a boundary to the section with its
    ``first`` or ``last`` character, to the one with the ``majority`` of its characters (the earlier on a tie), or to
    each in ``proportional`` fractions. Under every rule, section counts sum to the document total.

    Returns one row per section: ``doc_id``, ``section`` (zero-based), ``name``, ``start`` and ``end`` (zero-based
    character offsets, end exclusive), ``n_tokens`` (a double only for ``proportional``), ``n_crossing`` (tokens
    shared with other sections) and ``doc_tokens``. Sections are clipped to the text, and null or negative lengths
    count as 0. Text after the last section becomes an extra unnamed section, as does a document without sections,
    even if its text is null or empty. Duplicate rows are counted separately. Other columns are ignored.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ALLOCATION_RULES)}")
    vocabulary = VocabularyFile.share(docs.sparkSession, ranks_path)
    count_type = "double" if rule == "proportional" else "long"

    def count_tokens(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            texts = as_strings(batch["text"])
            n_chars = np.array(list(map(len, texts)))
            starts, ends, doc_tokens = _get_encoder(vocabulary, pattern).spans(texts)
            doc_idx, names, lengths = _align_sections(batch["sections"], n_chars)
            offsets = sizes_to_offsets(lengths)
            doc_start = sizes_to_offsets(n_chars)[doc_idx]
            n_tokens, n_crossing = _allocate_tokens(starts, ends, offsets, rule)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "section": (
                        np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)
                    ).astype(np.int32),
                    "name": names,
                    "start": offsets[:-1] - doc_start,
                    "end": offsets[1:] - doc_start,
                    "n_tokens": n_tokens.astype(
                        np.float64 if count_type == "double" else np.int64
                    ),
                    "n_crossing": n_crossing,
                    "doc_tokens": doc_tokens[doc_idx],
                }
            )

    added_fields = f"section int, name string, start long, end long, n_tokens {count_type}, n_crossing long, doc_tokens long"
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(added_fields)])
    return map_batches(
        docs.select("doc_id", "text", F.col("sections").cast(SECTIONS_TYPE)),
        count_tokens,
        schema,
    )
