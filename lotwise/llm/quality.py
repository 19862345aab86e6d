"""Quality filtering by repetition rules and similarity to trusted text, using only built-in Spark functions.

The similarity score is the log-likelihood ratio of two multinomials over hashed word unigrams and bigrams, one
fitted on trusted documents and one on the raw corpus (Xie et al., 2023), divided by the number of n-grams.
Fitting shuffles text hashes and bucket counts. The texts themselves are shuffled only if the hashes of duplicated
texts exceed the broadcast threshold. Scoring needs no shuffle.

Spark falls back from codegen to interpreted evaluation for a projection that contains a lambda, so each
higher-order function is isolated in its own projection.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.columns import (
    nested_literal,
    restore_columns,
    stash_columns,
    with_columns_evaluated_once,
    split_at_spaces,
)
from lotwise.plans.joins import lookup
from lotwise.plans.scratch import checkpoint

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Number of low bits in a packed trigram hash (the "stamps" column) that hold the trigram's position.
POSITION_BITS = 31

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _normalize_whitespace() -> Column:
    """Replace each ASCII whitespace character in ``text`` with a space."""
    return F.regexp_replace("text", r"[\x09-\x0D]", " ")


def _tokenize(normalized_text: Column | str) -> Column:
    """Split on spaces, treating runs of ASCII punctuation as separate tokens: "word!!" gives "word" and "!!"."""
    return split_at_spaces(
        F.regexp_replace(normalized_text, r"\p{Punct}\p{Punct}*", " $0 ")
    )


def _hash_bucket(n_buckets: int, *cols: Column) -> Column:
    """Return the hash bucket of a unigram given its token, or of a bigram given its two unigram buckets."""
    return F.pmod(F.hash(*cols), n_buckets)


def _sliding_windows(array_col: str, width: int) -> list[Column]:
    """Return ``width`` arrays, where the i-th array holds the i-th element of every sliding window."""
    n_windows = F.greatest(F.size(array_col) - (width - 1), F.lit(0))
    return [F.slice(array_col, offset + 1, n_windows) for offset in range(width)]


def _explode_ngrams(texts: DataFrame, n_buckets: int) -> DataFrame:
    """Return one row per unigram and bigram, with its ``bucket`` and its text's occurrence count, ``copies``."""
    df = with_columns_evaluated_once(texts, tokens=_tokenize(_normalize_whitespace()))
    pairs = F.inline(
        F.arrays_zip("tokens", F.slice("tokens", 2, F.size("tokens")))
    ).alias("token", "follower")
    first, second = (
        _hash_bucket(n_buckets, F.col(name)) for name in ("token", "follower")
    )
    buckets = F.array(
        first, F.when(F.isnotnull("follower"), _hash_bucket(n_buckets, first, second))
    )
    return (
        df.select("copies", pairs)
        .select("copies", F.explode(buckets).alias("bucket"))
        .dropna()
    )


def _bucket_counts(docs: DataFrame, n_buckets: int) -> dict[int, int]:
    """Count n-grams per bucket, counting duplicate texts once. The integer division by ``copies`` is exact."""
    texts = stash_columns(docs).select("text", F.xxhash64("text").alias("fingerprint"))
    text_counts = texts.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    # Add the source partition id so that identical rows do not all get the same salt.
    texts = texts.withColumn("origin", F.spark_partition_id())
    weighted = lookup(
        texts, checkpoint(text_counts.filter("copies > 1")), "fingerprint", "left"
    ).fillna({"copies": 1})
    ngram_counts = (
        _explode_ngrams(weighted, n_buckets).groupBy("bucket", "copies").count()
    )
    return dict(
        ngram_counts.groupBy("bucket").agg(F.sum(F.expr("count div copies"))).collect()
    )


def _with_log_ratio(df: DataFrame, log_ratios: tuple[float, ...]) -> DataFrame:
    """Add the mean ``log_ratio`` over the same n-grams as ``_explode_ngrams``, computed per row to avoid a join."""
    n_buckets = len(log_ratios)
    lookup_table = nested_literal(log_ratios, "array<double>")
    df = with_columns_evaluated_once(df, tokens=_tokenize("spaced"))
    df = with_columns_evaluated_once(
        df, unigrams=F.transform("tokens", lambda token: _hash_bucket(n_buckets, token))
    )
    firsts, seconds = _sliding_windows("unigrams", 2)
    df = with_columns_evaluated_once(df, firsts=firsts, seconds=seconds)
    bigrams = F.zip_with(
        "firsts",
        "seconds",
        lambda first, second: _hash_bucket(n_buckets, first, second),
    )

    def sum_log_ratios(buckets: Column | str) -> Column:
        return F.aggregate(
            buckets, F.lit(0.0), lambda acc, bucket: acc + F.get(lookup_table, bucket)
        )

    n_ngrams = F.greatest(F.size("unigrams") + F.size("firsts"), F.lit(1))
    return with_columns_evaluated_once(
        df, log_ratio=(sum_log_ratios("unigrams") + sum_log_ratios(bigrams)) / n_ngrams
    )


def _filter_repeated_elements(
    df: DataFrame, array_col: str, are_equal: Callable[[Column, Column], Column]
) -> DataFrame:
    """Sort an array column and keep the distinct elements that match an adjacent element under ``are_equal``."""
    earlier, later = _sliding_windows("ordered", 2)
    df = with_columns_evaluated_once(
        with_columns_evaluated_once(df, ordered=F.sort_array(array_col)),
        earlier=earlier,
        later=later,
    ).drop(array_col)
    pairs = F.zip_with(
        "earlier",
        "later",
        lambda a, b: F.when(are_equal(a, b), F.array(a, b)).otherwise(F.array()),
    )
    return with_columns_evaluated_once(
        df, **{array_col: F.array_distinct(F.flatten(pairs))}
    ).drop("ordered", "earlier", "later")


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``. Find candidate trigrams by sorting hashes, then verify them by comparing words."""
    position_mask = 2**POSITION_BITS - 1

    def pack_trigram(first_hash: Column, position: Column) -> Column:
        window_hash = F.xxhash64(
            first_hash, F.get("middles", position), F.get("lasts", position)
        )
        return window_hash.bitwiseAND(~position_mask).bitwiseOR(position)

    def format_trigram(packed: Column) -> Column:
        position = packed.bitwiseAND(position_mask).cast("int")
        return F.concat_ws(
            " ",
            *(F.get("words", position + offset) for offset in range(3)),
            position.cast("string"),
        )

    def get_word_positions(candidate: Column) -> Column:
        position = F.substring_index(candidate, " ", -1).cast("int")
        return F.sequence(position, position + 2)

    leads, middles, lasts = _sliding_windows("hashes", 3)
    df = with_columns_evaluated_once(
        df, hashes=F.transform("words", lambda word: F.xxhash64(word))
    )
    df = with_columns_evaluated_once(
        with_columns_evaluated_once(df, leads=leads, middles=middles, lasts=lasts),
        stamps=F.transform("leads", pack_trigram),
    )
    df = _filter_repeated_elements(
        df,
        "stamps",
        lambda a, b: F.shiftright(a, POSITION_BITS) == F.shiftright(b, POSITION_BITS),
    )
    df = with_columns_evaluated_once(df, suspects=F.transform("stamps", format_trigram))
    df = _filter_repeated_elements(
        df,
        "suspects",
        lambda a, b: F.substring_index(a, " ", 3) == F.substring_index(b, " ", 3),
    )
    positions = F.array_distinct(F.flatten(F.transform("suspects", get_word_positions)))
    return with_columns_evaluated_once(
        df, n_repeat_words=F.size(positions).cast("long")
    )


def _with_statistics(df: DataFrame) -> DataFrame:
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    df = with_columns_evaluated_once(
        with_columns_evaluated_once(
            with_columns_evaluated_once(df, spaced=_normalize_whitespace()), lines=lines
        ),
        words=split_at_spaces("spaced"),
    )
    df = with_columns_evaluated_once(
        df,
        n_words=F.size("words").cast("long"),
        word_chars=F.char_length(F.concat_ws("", "words")).cast("long"),
        n_symbols=F.regexp_count("text", F.lit(SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
    )
    return _with_repeated_words(df)


@dataclass(frozen=True)
class QualityModel:
    """Hashed n-gram model that stores each bucket's log probability ratio of trusted text to the raw corpus."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        raw_docs: DataFrame,
        trusted_docs: DataFrame,
        n_buckets: int = 10_000,
        smoothing: float = 5.0,
    ) -> QualityModel:
        """Fit the model on the full n-gram counts of the raw and trusted documents.

        Duplicate texts within an input count once, regardless of its size. Otherwise a heavily duplicated text
        would inflate the raw counts of its own n-grams, and all its copies would be rejected.

        Each bucket gets a trusted pseudocount of ``smoothing`` and a proportional raw pseudocount, so sparse
        buckets have log ratios near 0. If either input has no text, all log ratios are 0.
        """
        raw_counts = _bucket_counts(raw_docs, n_buckets)
        trusted_counts = _bucket_counts(trusted_docs, n_buckets)
        raw_total = sum(raw_counts.values())
        trusted_total = sum(trusted_counts.values())
        log_ratios = [0.0] * n_buckets
        for bucket in range(n_buckets) if raw_total else ():
            n_raw = raw_counts.get(bucket, 0)
            n_trusted = trusted_counts.get(bucket, 0)
            log_ratios[bucket] = math.log(
                (n_trusted + smoothing)
                / (n_raw * trusted_total / raw_total + smoothing)
            )
        return cls(tuple(log_ratios))

    def assess(
        self,
        docs: DataFrame,
        min_log_ratio: float = -0.25,
        min_words: int = 50,
        max_repeat_pct: int = 50,
    ) -> DataFrame:
        """Add quality statistics and filter flags to each document. Words are split on ASCII whitespace.

        - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
        - ``n_symbols``: characters among ``#*$%&|<>``;
        - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
        - ``n_repeat_words``: words in a trigram that occurs at least twice, including its first occurrence;
        - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_pct`` percent repeated words;
        - ``kept``: not ``base_failed``, and ``log_ratio`` is at least ``min_log_ratio``. No sampling is applied;
        - ``log_ratio``: the mean log-likelihood ratio per n-gram, in nats.

        Null or empty texts get all-zero statistics and are not kept. Values exactly at a threshold pass, and
        identical texts get identical results. Other columns pass through, unless they have one of these names.
        """
        df = _with_log_ratio(_with_statistics(stash_columns(docs)), self.log_ratios)
        is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_pct * F.col(
            "n_words"
        )
        df = df.withColumn(
            "base_failed", (F.col("n_words") < min_words) | is_repetitive
        )
        df = df.withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
        )
        return restore_columns(
            df, docs, [*STATISTICS, "base_failed", "kept", "log_ratio"]
        )
