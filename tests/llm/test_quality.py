import math
import random
import re
import string
from collections import Counter

import pytest

from ordermesh.llm import quality
from tests.llm.hashes import murmur3_hash
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    assert_rows,
    edge_case_rows,
    generate_text,
)
from tests.support.inspection import executed_plan


def reference_metrics(doc_id, text):
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeat_words = len(
        {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
    )
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    metrics = len(words), len("".join(words)), n_symbols, n_dup_lines, n_repeat_words
    return doc_id, *metrics, failed, not failed


def test_metrics_match_reference(docs_of):
    rng = random.Random(5)
    parts = ["a ", "a ", "a\n", "a ", "A\r\n", "<é> ", " \n"]
    rows = [
        (n, "".join(rng.choices(parts, k=n))) for n in range(150)
    ] + edge_case_rows()
    rows.append((1, "again " * 100_000))
    assessed_df = quality.assess_quality(
        docs_of(rows, [*CONFLICTING_COLUMNS, "kept", "n_words"]), [0.0]
    )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    assert_rows(
        assessed_df.select(*columns.split()), [reference_metrics(*row) for row in rows]
    )
    assert_extra_columns_preserved(assessed_df)
    filtered_df = quality.drop_low_quality(docs_of(rows), [0.0])
    assert_rows(filtered_df, [row for row in rows if reference_metrics(*row)[-1]])
    assert not re.search(
        "Python|Arrow|Exchange", executed_plan(assessed_df.select("kept"))
    )


def test_drops_documents_dissimilar_to_trusted_sample(spark, docs_of):
    good = [(n, generate_text(n, 60)) for n in range(200)]
    # Synthetic low-quality documents that pass the length and repetition rules.
    low_quality = [
        (n, generate_text(n, 60).replace(" ", "### ")) for n in range(200, 230)
    ]
    docs = docs_of([*good, *low_quality, good[0], (None, None)], CONFLICTING_COLUMNS)
    labels = spark.createDataFrame(
        [(n, 1) for n in range(80)] + [(0, 1), (200, 0), (201, None), (None, 1)],
        "doc_id long, quality int",
    )
    log_ratios = quality.fit_log_ratios(
        quality.sample_trusted_documents(docs, labels), docs
    )
    filtered_df = quality.drop_low_quality(docs, log_ratios)
    assert_rows(filtered_df.select("doc_id", "text"), [*good, good[0]])
    assert filtered_df.columns == docs.columns
    assert (
        quality.sample_trusted_documents(docs_of(good), labels, max_trusted=9).count()
        <= 9
    )


def test_log_ratio_is_averaged_over_unigrams_and_bigrams(docs_of):
    # The 3 trusted n-grams ("a", "b", "a b") each have observed count 1 and expected count 0.5.
    raw_df = docs_of([(1, "a b"), (2, "c d")])
    log_ratios = quality.fit_log_ratios(raw_df.filter("doc_id = 1"), raw_df, prior=0.5)
    scores = sorted(
        quality.assess_quality(docs_of([(1, "a b"), (2, "a d")]), log_ratios).collect()
    )
    assert [row.log_ratio for row in scores] == pytest.approx(
        [0.4055, (0.4055 - 0.6931) / 3]
    )


def reference_buckets(text, num_buckets):
    token_pattern = rf"[0-9A-Za-z\x80-\U0010FFFF]+|[{re.escape(string.punctuation)}]+"
    unigrams = [
        murmur3_hash(token.encode()) for token in re.findall(token_pattern, text or "")
    ]
    packed = [value.to_bytes(4, "little") for value in unigrams]
    bigrams = [
        murmur3_hash(second, murmur3_hash(first))
        for first, second in zip(packed, packed[1:])
    ]
    return [value % num_buckets for value in unigrams + bigrams]


def test_log_ratios_and_kept_flags_match_reference(docs_of):
    # Synthetic low-quality documents.
    low_quality = [generate_text(n, 60).replace(" ", "#$ ") for n in range(10)]
    texts = (
        [generate_text(n, 60) for n in range(40)]
        + low_quality
        + [text for _, text in edge_case_rows()[:-2]]
    )
    ngrams = [reference_buckets(text, 512) for text in texts]
    trusted, raw = (
        Counter(b for buckets in corpus for b in buckets)
        for corpus in (ngrams[:30], ngrams)
    )

    def log_ratio(bucket):
        return math.log(
            (trusted[bucket] + 5) / (raw[bucket] * trusted.total() / raw.total() + 5)
        )

    means = [sum(map(log_ratio, buckets)) / max(1, len(buckets)) for buckets in ngrams]
    kept = [
        reference_metrics(0, text)[-1] and mean >= -0.25
        for text, mean in zip(texts, means)
    ]
    docs = docs_of(enumerate(texts))
    log_ratios = quality.fit_log_ratios(docs.filter("doc_id < 30"), docs, buckets=512)
    rows = sorted(quality.assess_quality(docs, log_ratios).collect())
    assert [row.log_ratio for row in rows] == pytest.approx(means, abs=1e-4)
    assert (
        [row.kept for row in rows] == kept and all(kept[:40]) and not any(kept[40:50])
    )


def test_empty_tables(docs_of):
    assert set(
        quality.fit_log_ratios(docs_of([]), docs_of([(1, "a b")]), buckets=8)
    ) == {0}
    empty_df = docs_of([])
    assert quality.drop_low_quality(
        empty_df, quality.fit_log_ratios(empty_df, empty_df)
    ).isEmpty()
