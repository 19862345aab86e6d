"""Tag toxic spans with a conditional random field (CRF, see ``chain``) and score documents by its marginals.

The CRF is trained on token labels. When only document labels are available, token labels are derived from cues:
words and prefixes that, across all labelled documents, occur almost exclusively in toxic ones.
A cue that also occurs in clean documents is *ambiguous*. For these words the CRF also uses the density of nearby
cues as a feature, which lets it distinguish an isolated occurrence from sustained abuse.

Exact and near-duplicates with the same label count as one document. Otherwise the ordinary words of a heavily
duplicated toxic text would become the strongest cues.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import (
    Batches,
    annotate,
    to_list_array,
    as_strings,
    sizes_to_offsets,
    dictionary_encode_spans,
    flatten_to_bytes,
    find_run_starts,
    map_batches,
    offsets_to_parent_indices,
    runs,
    spread,
    slice_text_batches,
)
from lotwise.llm.chain import LinearChainCRF, TaggedTokens
from lotwise.llm.jaccard import similarity_components
from lotwise.plans.joins import broadcast_if_small, lookup
from lotwise.plans.scratch import checkpoint

SAMPLE_BYTES = 16 * 1024 * 1024
STEP_BYTES = 128 * 1024
MIN_PRECISION = 0.75

# Each toxic document votes for its top cues, provided their support exceeds this fraction of its strongest cue's.
VOTES_PER_DOCUMENT = 3
MIN_RELATIVE_SUPPORT = 0.3
CUE_SORT_KEYS = [
    ("n_toxic", "descending"),
    ("n_docs", "ascending"),
    ("form", "ascending"),
    ("cue", "ascending"),
]

# Word forms as character slices: the full word, plus prefixes shared by its inflections.
WORD_FORMS = ((0, None), (0, 4), (0, 5), (0, 6))
# Token features as (form, distance): the token's own forms, plus the full previous and next words.
FEATURE_TEMPLATES = (*((form, 0) for form in range(len(WORD_FORMS))), (0, -1), (0, 1))

# Cues are counted within this many words on either side. Their mean spacing is a feature, bucketed by powers of two.
CONTEXT_WORDS = 256
SPACING_CLASSES = (2 * CONTEXT_WORDS + 1).bit_length()

# Word bytes are ASCII alphanumerics and all non-ASCII bytes. Unicode punctuation blocks are masked out below.
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    mask = np.append(_IS_WORD_BYTE[data], [False, False])
    latin1_symbols = np.flatnonzero(data == 0xC2)
    general_punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    mask[latin1_symbols[:, None] + np.arange(2)] = False
    mask[general_punctuation[:, None] + np.arange(3)] = False
    return mask


class _Tokens:
    """Flattened word tokens for a batch of texts. ``forms`` are computed once per distinct ``word``."""

    def __init__(self, texts: pa.Array):
        data, text_bounds = flatten_to_bytes(texts)
        self._starts, self._ends = runs(_word_byte_mask(data))
        self._continuations = np.flatnonzero((data & 0xC0) == 0x80)
        self._text_bounds = text_bounds
        self.bounds = np.searchsorted(self._starts, text_bounds)
        self.doc = offsets_to_parent_indices(self.bounds)
        self.is_first = np.diff(self.doc, prepend=-1) != 0
        words, self.word = dictionary_encode_spans(data, self._starts, self._ends)
        try:
            words = words.cast(pa.string())
        except pa.ArrowInvalid:
            words = pa.array(as_strings(words), pa.string())
        words = pc.utf8_lower(words)
        self.forms = [pc.utf8_slice_codeunits(words, *form) for form in WORD_FORMS]

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        # Append a space to each text so that its last word does not merge with the next text.
        return cls(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", b" "
            )
        )

    def _chars(self, offsets: np.ndarray) -> np.ndarray:
        return offsets - np.searchsorted(self._continuations, offsets)

    def char_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets, within each text, of token ranges ``first`` to ``last``."""
        text_start = self._chars(self._text_bounds)[self.doc[first]]
        return (
            self._chars(self._starts[first]) - text_start,
            self._chars(self._ends[last]) - text_start,
        )

    def overlapping(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the tokens that overlap any of their text's ``spans``."""
        doc = pc.list_parent_indices(spans).to_numpy()
        text_offsets = self._chars(self._text_bounds)
        start, end = (
            np.clip(
                pc.struct_field(spans.flatten(), name).to_numpy(),
                0,
                np.diff(text_offsets)[doc],
            )
            + text_offsets[doc]
            for name in ("start", "end")
        )
        first = np.searchsorted(self._chars(self._ends), start, "right")
        tags = np.zeros(len(self.doc), dtype=bool)
        tags[
            spread(
                first,
                np.maximum(np.searchsorted(self._chars(self._starts), end) - first, 0),
            )
        ] = True
        return tags

    def find(self, form: int, values: pa.Array) -> np.ndarray:
        """Return the index of each token's form in ``values``, or -1 if absent."""
        return pc.index_in(self.forms[form], values).fill_null(-1).to_numpy()[self.word]

    def shifted(self, values: np.ndarray, distance: int) -> np.ndarray:
        """Return the value of each token's neighbour at ``distance`` in the same text, or -1 if there is none."""
        if not distance:
            return values
        at_boundary = self.is_first if distance < 0 else np.roll(self.is_first, -1)
        return np.where(at_boundary, -1, np.roll(values, -distance))

    def spacing_classes(self, is_cue: np.ndarray) -> np.ndarray:
        """Return floor(log2(words per cue)) over each cue's context window, clipped to its text."""
        positions = np.flatnonzero(is_cue)
        start = np.maximum(positions - CONTEXT_WORDS, self.bounds[self.doc[positions]])
        end = np.minimum(
            positions + CONTEXT_WORDS + 1, self.bounds[self.doc[positions] + 1]
        )
        classes = np.zeros(len(is_cue), np.int32)
        classes[positions] = np.log2(
            (end - start)
            // (np.searchsorted(positions, end) - np.searchsorted(positions, start))
        )
        return classes

    def features(
        self, vocabulary: Sequence[pa.Array], is_ambiguous: np.ndarray
    ) -> np.ndarray:
        """Return each token's 1-based feature ID for each template, with 0 for out-of-vocabulary features.

        An extra final row holds the spacing class of tokens that have a feature flagged in ``is_ambiguous``.
        """
        base_ids = 1 + sizes_to_offsets(list(map(len, vocabulary)))
        indices = [
            self.shifted(self.find(form, terms), distance)
            for (form, distance), terms in zip(FEATURE_TEMPLATES, vocabulary)
        ]
        feature_ids = np.array(
            [np.where(idx < 0, 0, base + idx) for base, idx in zip(base_ids, indices)],
            np.int32,
        )
        form_ids = feature_ids[: len(WORD_FORMS)]
        spacing = np.where(
            is_ambiguous[form_ids].any(axis=0),
            base_ids[-1] + self.spacing_classes(form_ids.any(axis=0)),
            0,
        )
        return np.vstack([feature_ids, spacing], dtype=np.int32)

    def uses(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each occurrence's word and text indices, deduplicated by bigram per text to discount repeated lines."""
        n_texts = len(self.bounds) - 1
        n_contexts = len(self.forms[0]) + 1
        word_doc_keys = self.word.astype(np.int64) * n_texts + self.doc
        bigram_keys = np.sort(
            word_doc_keys * n_contexts + self.shifted(self.word, -1) + 1
        )
        return np.divmod(
            bigram_keys[find_run_starts(bigram_keys)] // n_contexts, n_texts
        )


def _with_duplicate_groups(labelled: DataFrame) -> DataFrame:
    """Return each labelled ``text`` with its ``toxic`` label, a ``fingerprint`` of both, and its duplicate ``group``.

    The group is the minimum fingerprint among exact and near-duplicates with the same label. It is null for a text
    that has no duplicates.
    """
    docs = labelled.select("text", F.col("toxic").cast("boolean")).filter(
        "toxic IS NOT NULL"
    )
    docs = docs.withColumn(
        "fingerprint",
        F.xxhash64("text").bitwiseAND(~1).bitwiseOR(F.col("toxic").cast("long")),
    )
    components = similarity_components(
        docs.select(F.col("fingerprint").alias("doc_id"), "text")
    )
    members = (
        components.filter("component_size > 1")
        .groupBy("doc_id")
        .agg(F.min("component_id").alias("component_id"))
    )
    members = checkpoint(members.withColumn("label", F.col("doc_id").bitwiseAND(1)))
    group_ids = members.groupBy("component_id", "label").agg(
        F.min("doc_id").alias("group")
    )
    groups = lookup(members, group_ids, ["component_id", "label"]).select(
        F.col("doc_id").alias("fingerprint"), "group"
    )
    # Identical rows would get the same join salt, so add the source partition ID to distinguish them.
    docs = docs.withColumn("origin", F.spark_partition_id())
    return lookup(docs, checkpoint(groups), "fingerprint", "left").drop("origin")


def _count_cues(batches: Batches) -> Batches:
    aggregations = {"n_holders": "count", "all_uses": "sum", "most_uses": "max"}
    for batch in slice_text_batches(batches):
        tokens = _Tokens.of(batch["text"])
        word_ids, doc_ids = tokens.uses()
        for form, terms in enumerate(tokens.forms):
            cues = terms.dictionary_encode()
            cue_ids = cues.indices.to_numpy().astype(np.int64)[word_ids]
            cue_doc_keys, n_uses = np.unique(
                cue_ids * len(batch) + doc_ids, return_counts=True
            )
            cue, doc = np.divmod(cue_doc_keys, len(batch))
            keys = {
                "cue": cue,
                "group": batch["group"].take(doc),
                "toxic": batch["toxic"].take(doc),
            }
            grouped = pa.table(keys | {"uses": n_uses}).group_by(
                list(keys), use_threads=False
            )
            for counts in grouped.aggregate(
                [("uses", agg) for agg in aggregations.values()]
            ).to_batches():
                yield pa.record_batch(
                    {
                        "form": np.full(len(counts), form, np.int32),
                        "cue": cues.dictionary.take(counts["cue"]),
                        "group": counts["group"],
                        "toxic": counts["toxic"],
                        **{
                            name: counts[f"uses_{agg}"]
                            for name, agg in aggregations.items()
                        },
                    }
                )


def _select_cues_from_groups(
    docs: DataFrame, min_precision: float = MIN_PRECISION
) -> DataFrame:
    schema = "form int, cue string, group long, toxic boolean, n_holders long, all_uses long, most_uses long"
    counts = map_batches(docs.select("text", "group", "toxic"), _count_cues, schema)
    is_unique = F.isnull("group")
    toxic = F.col("toxic").cast("long")
    group_counts = counts.groupBy("form", "cue", "group", "toxic").agg(
        F.when(is_unique, F.sum("n_holders")).otherwise(1).alias("docs"),
        F.when(is_unique, F.sum("all_uses"))
        .otherwise(F.max("most_uses"))
        .alias("uses"),
    )
    totals = group_counts.groupBy("form", "cue").agg(
        F.sum("docs").alias("n_docs"),
        F.sum(toxic * F.col("docs")).alias("n_toxic"),
        F.sum("uses").alias("n_uses"),
        F.sum(toxic * F.col("uses")).alias("n_toxic_uses"),
    )
    meets_doc_precision = F.col("n_toxic") >= min_precision * (F.col("n_docs") + 1)
    meets_occurrence_precision = (F.col("n_toxic") > 1) & (
        F.col("n_toxic_uses") >= min_precision * (F.col("n_uses") + 2)
    )
    return totals.filter(meets_doc_precision | meets_occurrence_precision)


def find_cues(labelled: DataFrame, min_precision: float = MIN_PRECISION) -> DataFrame:
    """Find words and prefixes (``form``, ``cue``) that predict ``toxic`` with at least ``min_precision``.

    A cue can qualify by documents or by occurrences. Smoothing adds one clean document and two clean occurrences,
    so a cue needs several toxic ones (``n_toxic``, ``n_toxic_uses``). Occurrences in one document are not enough.

    Exact and near-duplicates (see ``similarity_components``) with the same label count as one document. It contains
    the union of their words, each with its maximum occurrence count in any one member.
    """
    return _select_cues_from_groups(_with_duplicate_groups(labelled), min_precision)


def _list_forms(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        for form, terms in enumerate(map(pc.unique, _Tokens.of(batch["text"]).forms)):
            yield pa.record_batch(
                {"form": np.full(len(terms), form, np.int32), "cue": terms}
            )


def _find_cues_in_sample(sample: DataFrame, cues: DataFrame) -> pa.Table:
    """Collect the ``cues`` found in the sample's toxic texts, strongest first. Only these can tag its tokens."""
    forms = map_batches(
        sample.filter("toxic").select("text"), _list_forms, "form int, cue string"
    )
    matched_cues = cues.join(
        broadcast_if_small(checkpoint(forms.distinct())), ["form", "cue"], "left_semi"
    )
    return matched_cues.toArrow().sort_by(CUE_SORT_KEYS)


def _group_cues_by_form(cues: pa.Table) -> list[pa.Array]:
    return [
        cues["cue"].filter(pc.equal(cues["form"], form)).combine_chunks()
        for form in range(len(WORD_FORMS))
    ]


def _tags_from_cues(
    token_batches: Sequence[_Tokens], is_toxic: Sequence[np.ndarray], cues: pa.Table
) -> list[np.ndarray]:
    """Tag tokens in toxic texts that match one of the top-ranked cues of any toxic text.

    ``cues`` must be sorted strongest first. Voting filters out words that merely co-occur with abuse, such as
    rare words in a heavily duplicated toxic document.
    """
    no_cue = len(cues)
    support = np.append(cues["n_toxic"].to_numpy(), 0)
    cues_by_form = _group_cues_by_form(cues)
    ranks = [
        np.append(np.flatnonzero(cues["form"].to_numpy() == form), no_cue)
        for form in range(len(WORD_FORMS))
    ]
    is_selected = np.zeros(no_cue + 1, dtype=bool)
    best_ranks = []
    for tokens, toxic in zip(token_batches, is_toxic):
        matched_ranks = [
            ranks[form][tokens.find(form, cues_by_form[form])]
            for form in range(len(WORD_FORMS))
        ]
        best_ranks.append(
            np.where(toxic[tokens.doc], np.min(matched_ranks, axis=0), no_cue)
        )
        for doc_ranks in np.split(best_ranks[-1], tokens.bounds[1:-1]):
            top_ranks = np.unique(doc_ranks)[:VOTES_PER_DOCUMENT]
            is_selected[
                top_ranks[
                    support[top_ranks] > MIN_RELATIVE_SUPPORT * support[top_ranks[:1]]
                ]
            ] = True
    return [is_selected[token_ranks] for token_ranks in best_ranks]


def _draw_sample(labelled: DataFrame, max_bytes: int) -> DataFrame:
    """Sample whole documents by hash into a single partition, with at most half of ``max_bytes`` per class."""
    docs = labelled.withColumns(
        {"size": F.octet_length("text"), "draw": F.xxhash64("text")}
    )
    docs = docs.filter(F.col("size").between(1, max_bytes // 2))
    class_bytes = dict(
        docs.select("toxic", "draw", "size")
        .distinct()
        .groupBy("toxic")
        .agg(F.sum("size"))
        .collect()
    )
    fractions = [
        min(1.0, max_bytes / 2 / class_bytes.get(toxic, 1)) for toxic in (True, False)
    ]
    is_sampled = F.pmod("draw", F.lit(2**40)) / 2**40 < F.when(
        F.col("toxic"), fractions[0]
    ).otherwise(fractions[1])

    def trim_to_budget(batches: Batches) -> Batches:
        if not (batches := list(batches)):
            return
        sample = pa.Table.from_batches(batches).sort_by(
            [("draw", "ascending"), ("toxic", "ascending")]
        )
        is_toxic = sample["toxic"].to_numpy()
        sizes = sample["size"].to_numpy()
        cumulative_bytes = np.where(
            is_toxic, np.cumsum(sizes * is_toxic), np.cumsum(sizes * ~is_toxic)
        )
        yield from sample.filter(cumulative_bytes <= max_bytes // 2).select(
            columns
        ).to_batches()

    columns = labelled.columns
    # Duplicates share a hash and are sampled together, so deduplicate before shuffling to one partition.
    return checkpoint(
        map_batches(
            docs.filter(is_sampled).distinct().repartition(1),
            trim_to_budget,
            labelled.schema,
        )
    )


def _fit_on_sample(
    sample: DataFrame, fit: Callable[[list[pa.RecordBatch]], ToxicityTagger]
) -> ToxicityTagger:
    """Run ``fit`` in the task that reads the sample."""

    def fit_partition(batches: Batches) -> Batches:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        yield pa.record_batch(
            {
                "tagger": [
                    pickle.dumps(
                        fit(list(slice_text_batches(table.to_batches(), STEP_BYTES)))
                    )
                ]
            }
        )

    fitted = map_batches(sample, fit_partition, "tagger binary").collect()
    return pickle.loads(fitted[0].tagger) if fitted else fit([])


@dataclass(frozen=True)
class ToxicityTagger:
    """CRF tagger for toxic spans. ``vocabulary`` holds, per template, the features seen on toxic training tokens."""

    vocabulary: tuple[pa.Array, ...]
    is_ambiguous: np.ndarray
    chain: LinearChainCRF

    @classmethod
    def _fit_tokens(
        cls,
        token_batches: Sequence[_Tokens],
        tags: Sequence[np.ndarray],
        cues: pa.Table | None = None,
    ) -> ToxicityTagger:
        """Fit the CRF, limiting a word's own features to ``cues`` if given, as the sample may lack clean uses of others."""
        vocabulary, ambiguity_masks = [], [[False]]
        for form, distance in FEATURE_TEMPLATES:
            word_ids = [
                tokens.shifted(tokens.word, distance)[labels]
                for tokens, labels in zip(token_batches, tags)
            ]
            seen_forms = [
                tokens.forms[form].take(ids[ids >= 0])
                for tokens, ids in zip(token_batches, word_ids)
            ]
            terms = pc.unique(pa.chunked_array(seen_forms, pa.string()))
            ambiguous_cues = terms[:0]
            if cues is not None and not distance:
                terms = terms.filter(pc.is_in(terms, _group_cues_by_form(cues)[form]))
                ambiguous_cues = _group_cues_by_form(
                    cues.filter(pc.field("n_docs") > pc.field("n_toxic"))
                )[form]
            vocabulary.append(terms)
            ambiguity_masks.append(
                pc.is_in(terms, ambiguous_cues).to_numpy(zero_copy_only=False)
            )
        lexicon = tuple(vocabulary), np.concatenate(ambiguity_masks)
        batches = [
            TaggedTokens(tokens.features(*lexicon), tokens.is_first, labels)
            for tokens, labels in zip(token_batches, tags)
        ]
        return cls(
            *lexicon,
            LinearChainCRF.fit(
                batches, 1 + sum(map(len, vocabulary)) + SPACING_CLASSES
            ),
        )

    @classmethod
    def fit_spans(
        cls, annotated: DataFrame, sample_bytes: int = SAMPLE_BYTES
    ) -> ToxicityTagger:
        """Train on rows with a ``text`` and its toxic ``spans``, each with a ``start`` and an exclusive ``end``.

        The CRF is fitted on a sample of at most ``sample_bytes``. Rows with null text or spans are ignored,
        as are spans that are empty or missing an offset.
        """

        def fit(sample: list[pa.RecordBatch]) -> ToxicityTagger:
            token_batches = [_Tokens.of(batch["text"]) for batch in sample]
            return cls._fit_tokens(
                token_batches,
                [
                    tokens.overlapping(batch["spans"])
                    for tokens, batch in zip(token_batches, sample)
                ],
            )

        spans = F.filter("spans", lambda span: span["start"] < span["end"])
        docs = annotated.select(
            "text", spans.alias("spans"), (F.size(spans) > 0).alias("toxic")
        )
        return _fit_on_sample(
            _draw_sample(docs.filter("spans IS NOT NULL"), sample_bytes), fit
        )

    @classmethod
    def fit(
        cls, labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES
    ) -> ToxicityTagger:
        """Train on rows with a ``text`` and a ``toxic`` label of 0 or 1.

        Cues are counted over all rows, then used to label the tokens of a sample of at most ``sample_bytes``,
        on which the CRF is fitted. This limit also bounds the model size. Rows with a null text or label
        are ignored. If no cues are found, the tagger marks nothing as toxic.

        Exact and near-duplicates with the same label count once (see ``find_cues``), and only one representative
        per group is eligible for sampling.
        """
        docs = _with_duplicate_groups(labelled)
        representatives = docs.filter("group IS NULL OR group = fingerprint").select(
            "text", "toxic"
        )
        sampled_docs = _draw_sample(representatives, sample_bytes)
        cues = _find_cues_in_sample(sampled_docs, _select_cues_from_groups(docs))

        def fit(sample: list[pa.RecordBatch]) -> ToxicityTagger:
            token_batches = [_Tokens.of(batch["text"]) for batch in sample]
            is_toxic = [
                batch["toxic"].to_numpy(zero_copy_only=False) for batch in sample
            ]
            return cls._fit_tokens(
                token_batches, _tags_from_cues(token_batches, is_toxic, cues), cues
            )

        return _fit_on_sample(sampled_docs, fit)

    def _tag_texts(self, texts: pa.Array, threshold: float) -> list[pa.Array]:
        tokens = _Tokens.of(texts)
        marginals, _ = self.chain.marginals(
            tokens.features(self.vocabulary, self.is_ambiguous), tokens.is_first
        )
        scores = np.zeros(len(texts))
        scores[tokens.doc[tokens.is_first]] = np.maximum.reduceat(
            marginals, np.flatnonzero(tokens.is_first)
        )

        tagged = np.flatnonzero(marginals >= threshold)
        run_starts = np.flatnonzero(
            tokens.is_first[tagged] | (np.diff(tagged, prepend=-2) > 1)
        )
        first = tagged[run_starts]
        last = np.maximum.reduceat(tagged, run_starts)
        spans = pa.StructArray.from_arrays(
            [
                *tokens.char_spans(first, last),
                np.maximum.reduceat(marginals[tagged], run_starts),
            ],
            ["start", "end", "score"],
        )
        expected_counts = np.bincount(tokens.doc, marginals, len(texts)).astype(
            np.float64
        )
        return [
            pa.array(scores),
            pa.array(expected_counts),
            to_list_array(spans, np.searchsorted(first, tokens.bounds)),
        ]

    def tag(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score``, ``toxic_words`` and ``spans`` columns, computed solely from each row's full text.

        ``score`` is the maximum marginal probability that a word is toxic, so it does not grow with the length
        of a clean text. ``toxic_words`` is the sum of those probabilities. ``spans`` are the runs of words at or above
        ``threshold``, each with 0-based character offsets (``start``, exclusive ``end``) and its own ``score``.

        Null texts and texts without words score 0. Duplicate rows get identical results. Existing columns with
        these names are replaced, and all others pass through.
        """
        broadcast_tagger = docs.sparkSession.sparkContext.broadcast(self)
        annotation_schema = "score double, toxic_words double, spans array<struct<start: long, end: long, score: double>>"
        return annotate(
            docs,
            lambda texts: broadcast_tagger.value._tag_texts(texts, threshold),
            annotation_schema,
        )
