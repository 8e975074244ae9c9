"""Document quality filtering using only Spark's built-in functions.

Two heuristics reject very short and very repetitive texts. The rest are scored by how much likelier
their hashed unigrams and bigrams are among trusted documents than in the raw corpus (Xie et al.,
"Data selection for language models via importance resampling", NeurIPS 2023). The log-ratio is
normalized by text length and compared with a fixed threshold, so the result is deterministic.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.llm.columns import constant_array, let, text_or_empty, with_fields
from ordermesh.session import run_concurrently

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
THRESHOLD = -0.25

# In Java regex, this matches any run of characters other than ASCII whitespace.
_WORD = r"\S++"
_SYMBOLS = r"[#*$%&|<>]+"
# For n-grams, a run of ASCII punctuation is a separate token. Separators are listed individually
# because Java uses a lookup table for single characters but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_TOKEN = rf"[^{_SEPARATORS}]++|\p{{Punct}}++"
_REPEAT_WINDOW = 8


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_trusted: int = 50_000
) -> DataFrame:
    """Return the ``text`` of up to ``max_trusted`` ids labelled ``quality`` 1, sampled by hash."""
    trusted_ids = labels.filter("quality = 1").select("doc_id").distinct()
    sampled_ids = trusted_ids.orderBy(F.xxhash64("doc_id")).limit(max_trusted)
    return docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    )


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, buckets: int = 1 << 15, prior: float = 5.0
) -> list[float]:
    """Compute the log-ratio of trusted to raw n-gram probability for each hash bucket.

    All n-grams in both inputs are counted. For smoothing, ``prior`` is added to each bucket's
    observed and expected trusted counts, so sparse buckets get a ratio near 1. With no trusted
    text, every ratio is exactly 1.
    """

    def count_ngrams(docs: DataFrame) -> DataFrame:
        hashes = docs.select(F.explode(_ngram_hashes(text_or_empty())).alias("hash"))
        return hashes.groupBy(F.pmod("hash", F.lit(buckets))).count()

    trusted_counts, raw_counts = map(
        dict,
        run_concurrently(
            raw.sparkSession, [count_ngrams(trusted).collect, count_ngrams(raw).collect]
        ),
    )
    scale = sum(trusted_counts.values()) / max(1, sum(raw_counts.values()))
    return [
        round(
            math.log(
                (trusted_counts.get(b, 0) + prior)
                / (raw_counts.get(b, 0) * scale + prior)
            ),
            4,
        )
        for b in range(buckets)
    ]


def assess_quality(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = THRESHOLD
) -> DataFrame:
    """Add quality metrics and pass/fail flags to ``docs``, row by row and without a shuffle.

    Words are split on ASCII whitespace. A null or empty text has no words, scores 0 on every metric
    and fails. Added columns overwrite any of the same name. Empty input gives empty output.

    Returns:
        ``docs`` with ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines``, the non-blank
        lines that duplicate an earlier line; ``n_repeat_words``, the words covered by 8-word
        windows that repeat within the text; ``log_ratio``, the mean over its n-grams;
        ``base_failed``, whether it is too short or too repetitive; and ``kept``, whether it passes
        both heuristics and ``log_ratio`` is at least ``threshold``.
    """
    text = text_or_empty()
    metrics = let(
        _words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _count_symbols(text).cast("long").alias("n_symbols"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            _mean_log_ratio(text, log_ratios).alias("log_ratio"),
        ),
    )
    failed = _fails_heuristics(F.col("n_words"), F.col("n_repeat_words"))
    return with_fields(docs, metrics).withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("log_ratio") >= threshold)}
    )


def drop_low_quality(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged. Computes only the needed metrics."""
    text = text_or_empty()
    failed = let(
        _words(text),
        lambda words: _fails_heuristics(F.size(words), _count_repeated_words(words)),
    )
    return docs.filter(~failed & (_mean_log_ratio(text, log_ratios) >= threshold))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _fails_heuristics(n_words: Column, n_repeated: Column) -> Column:
    """Return whether a text with these word counts is too short or too repetitive."""
    n_words = n_words.cast("long")
    n_repeated = n_repeated.cast("long")
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)


def _pair_hashes(
    values: Column, distance: int, hash_fn: Callable = F.xxhash64
) -> Column:
    """Hash every pair of values that are ``distance`` positions apart."""
    n_pairs = F.greatest(F.size(values) - distance, F.lit(0))
    return F.zip_with(
        F.slice(values, 1, n_pairs),
        F.slice(values, distance + 1, n_pairs),
        lambda first, second: hash_fn(first, second),
    )


def _ngram_hashes(text: Column) -> Column:
    """Return a 32-bit hash of every unigram and bigram."""
    return let(
        F.transform(
            F.regexp_extract_all(text, F.lit(_TOKEN), 0), lambda token: F.hash(token)
        ),
        lambda unigrams: F.concat(unigrams, _pair_hashes(unigrams, 1, F.hash)),
    )


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    lookup = constant_array(log_ratios, "double")
    buckets = F.lit(len(log_ratios))

    def compute_mean(hashes: Column) -> Column:
        total = F.aggregate(
            hashes, F.lit(0.0), lambda acc, x: acc + F.get(lookup, F.pmod(x, buckets))
        )
        return total / F.greatest(F.size(hashes), F.lit(1))

    return let(_ngram_hashes(text), compute_mean)


def _count_symbols(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.regexp_replace(text, _SYMBOLS, ""))


def _count_duplicate_lines(text: Column) -> Column:
    return let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    windows = words
    for step in range(_REPEAT_WINDOW.bit_length() - 1):
        windows = let(
            windows, lambda halves, width=2**step: _pair_hashes(halves, width)
        )

    def count_repeated(hashes: Column) -> Column:
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(_duplicate_positions(hashes), _count_covered_words)
        )

    return let(windows, count_repeated)


def _duplicate_positions(values: Column) -> Column:
    """The places of the values that occur more than once, in ascending order."""

    def find_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before, after = (
                F.get(sorted_entries, index + step)["value"] for step in (-1, 1)
            )
            return (entry["value"] == before) | (entry["value"] == after)

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["place"])

    indexed = F.transform(
        values, lambda value, i: F.struct(value.alias("value"), i.alias("place"))
    )
    return let(F.sort_array(indexed), find_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the union of the windows at these sorted start positions."""
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(_REPEAT_WINDOW)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)
