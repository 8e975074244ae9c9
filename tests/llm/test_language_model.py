import math
import random
from collections import Counter
from copy import deepcopy

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermesh.llm import arrays, language_model, weight_updates
from ordermesh.llm.maxent import MaxEnt
from ordermesh.llm.training_shares import TrainingSchedule, deal
from tests.llm.hashes import GOLDEN_GAMMA, fingerprint, mix, to_signed_int64
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    assert_rows,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.compare import collect_sorted_rows
from tests.support.inspection import executed_plan

NUM_SYMBOLS = 1_024


def test_next_symbol_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    model = MaxEnt.untrained(rng.integers(1, 100, NUM_SYMBOLS), feature_bits=10)
    model.learn(rng.integers(0, 40, 20_000), np.array([0, 20_000]))
    texts = np.column_stack(
        [np.tile([3, 5, 7], (NUM_SYMBOLS, 1)), np.arange(NUM_SYMBOLS)]
    )
    log_probs = model.log_probabilities(texts.ravel(), np.arange(0, texts.size + 1, 4))[
        3::4
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)
    assert np.exp(log_probs[:40]).sum() > 0.2


@pytest.mark.parametrize(
    "sizes", [(1,), (32,), (33,), (3, 50, 999), (5, 700, 2_000, 40_000)]
)
def test_probabilities_are_normalized_for_any_vocabulary_size(sizes):
    counts = np.array([9_000, 70, 2, 0.5])[: len(sizes)]
    model = MaxEnt.untrained(counts, feature_bits=10, sizes=np.array(sizes))
    freqs = np.repeat(counts, sizes)
    unigrams = np.arange(len(freqs)), np.arange(len(freqs) + 1)
    assert np.exp(model.log_probabilities(*unigrams)) == pytest.approx(
        freqs / freqs.sum(), rel=1e-4
    )
    model.learn(*unigrams)
    assert np.exp(model.log_probabilities(*unigrams)).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_batched_tree_steps_match_unbatched_for_repeated_and_unknown_symbols():
    tree = MaxEnt.untrained(np.array([900, 7, 0.5]), 4, np.array([3, 50, 2_000])).tree
    symbols = np.array([2_052, 0, -5, 40, 2_052, 0, -5, 700])
    unbatched_steps = [
        (pos, *step)
        for pos, symbol in enumerate(symbols)
        for _, *step in zip(*tree.steps(np.array([symbol])))
    ]
    assert list(zip(*tree.steps(symbols))) == unbatched_steps
    assert {pos for pos, *_ in unbatched_steps} == {0, 1, 3, 4, 5, 7}


def test_weight_updates_are_bounded_for_repeated_word_minibatch():
    model = MaxEnt.untrained(np.ones(32), feature_bits=16)
    batch = np.zeros(1_000, np.int64), np.array([0, 1_000])
    initial_log_prob = model.log_probabilities(*batch).sum()
    model.learn(*batch)
    assert 0.6 < np.abs(model.weights).max() <= 0.7
    assert model.log_probabilities(*batch).sum() > initial_log_prob / 2


@pytest.mark.parametrize("shared", [10**6, 100])
def test_learns_bigrams_of_rare_words_with_same_prefix(docs_of, scratch, shared):
    common_texts = [" ".join(f"common{n}" for n in range(1_100))] * 40
    pairs = [f"rare{n} rarer{n}" for n in range(40)]
    train_docs = docs_of(enumerate(common_texts + pairs * 30))
    model = language_model.fit(
        train_docs, scratch, feature_bits=16, max_shared_counts=shared
    )
    mismatched_pairs = [f"rare{n} rarer{(n + 1) % 40}" for n in range(40)]
    scored = language_model.score(
        docs_of(enumerate(pairs + mismatched_pairs)), model, scratch
    )
    scores = np.array([row.score for row in scored.orderBy("doc_id").collect()])
    assert np.all(scores[:40] > scores[40:] + 1)


def test_learns_ngrams_and_skip_grams(docs_of, scratch):
    rng = random.Random(8)

    def make_text(get_closing_id):
        brackets = rng.choices(range(6), k=60)
        return " ".join(
            f"open{n} w{rng.randrange(50)} close{get_closing_id(n)}" for n in brackets
        )

    model = language_model.fit(
        docs_of((n, make_text(int)) for n in range(900)), scratch, feature_bits=14
    )
    docs = docs_of([(1, make_text(int)), (2, make_text(lambda n: (n + 1) % 6))])
    matched, mismatched = (
        language_model.score(docs, model, scratch).orderBy("doc_id").collect()
    )
    assert matched.score > matched.base_score + 60
    assert matched.score > mismatched.score + 20


def test_counts_are_exact_regardless_of_max_shared_counts(docs_of, scratch):
    train_rows = [(n, generate_text(n, 50)) for n in range(60)] + edge_case_rows()
    rows = [*train_rows[::2], (100, "never seen ba ko"), (101, None)]
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    expected = []
    for _, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        base_score = math.fsum(
            math.log10((count + 1) / total) for count in token_counts
        )
        expected.append((len(token_counts), sum(map(bool, token_counts)), base_score))

    scores = []
    for max_shared in (10**6, 1_200):
        model = language_model.fit(
            docs_of(train_rows), scratch, 12, max_shared_counts=max_shared
        )
        assert (
            model.lexicon.tokens == counts.total()
            and len(model.lexicon.counts) <= max_shared
        )
        scored = language_model.score(
            docs_of(rows, CONFLICTING_COLUMNS), model, scratch
        )
        actual = np.array(
            collect_sorted_rows(scored, "n_tokens", "n_known", "base_score", "score")
        )
        assert actual[:, :3] == pytest.approx(np.array(sorted(expected)), rel=1e-10)
        assert np.all(actual[:, 3] < 0)
        scores.append(actual[:, 3])
    assert scores[0] == pytest.approx(scores[1])


def reference_score(model, token_to_symbol, text):
    """Compute the text's log10 probability with a hierarchical softmax, one token at a time."""
    words = split_words(text)
    predictor = model.predictor
    tokens = [to_signed_int64(fingerprint(word)) for word in words] + [0]
    symbols = [
        token_to_symbol.get(token, to_signed_int64(token | 2**63)) for token in tokens
    ]
    prefixes = [int.from_bytes(word.encode()[:2].ljust(2, b"\0")) for word in words] + [
        0
    ]
    contexts = [(symbols, lags) for lags in ([1], [1, 2], [2], [3])]
    contexts += [(prefixes, [1]), (prefixes, [2])]
    oov_prob = 0.5 / (model.lexicon.tokens + 1)
    log_prob = 0.0
    for pos, symbol in enumerate(symbols):
        if symbol < 0:
            log_prob += math.log10(oov_prob)
            continue
        log_prob += math.log10(1 - oov_prob * (len(token_to_symbol) + 1))
        features = []
        for key, (values, lags) in enumerate(contexts, 1):
            for lag in lags:
                key = mix(
                    key * GOLDEN_GAMMA
                    + (values[pos - lag] if lag <= pos else 2**63 - 1)
                )
            features.append(key >> 32)
        for _, node, prior_index, child in zip(
            *predictor.tree.steps(np.array([symbol]))
        ):
            rows = [
                (feature + int(node)) % len(predictor.weights) for feature in features
            ]
            exp_logits = np.exp(
                predictor.tree.priors[prior_index] + predictor.weights[rows].sum(axis=0)
            )
            log_prob += math.log10(exp_logits[child] / exp_logits.sum())
    return log_prob


def test_scores_match_reference(docs_of, scratch):
    model = language_model.fit(
        docs_of((n, generate_text(n, 50)) for n in range(60)), scratch, 12, syncs=1
    )
    token_to_symbol = dict(collect_sorted_rows(model.counts, "token", "symbol"))
    texts = [generate_text(1, 50), generate_text(99, 50), "Never seen ba ko é", None]
    scored = language_model.score(docs_of(enumerate(texts)), model, scratch)
    expected = [reference_score(model, token_to_symbol, text) for text in texts]
    assert [
        row[1] for row in collect_sorted_rows(scored, "doc_id", "score")
    ] == pytest.approx(expected, 1e-5)


def test_scores_are_independent_of_order_partitioning_and_batch_size(
    docs_of, scratch, configure
):
    rows = [(n, generate_text(n % 150, 80)) for n in range(200)] + edge_case_rows()
    scores = []
    for num_partitions in (1, 4, 32):
        random.Random(num_partitions).shuffle(rows)
        configure(
            {"spark.sql.execution.arrow.maxRecordsPerBatch": str(3 * num_partitions)}
        )
        docs = docs_of(rows).repartition(num_partitions)
        model = language_model.fit(docs, scratch, 12, 2, 1_000, share_tokens=15_000)
        scores.append(Counter(language_model.score(docs, model, scratch).collect()))
    assert scores[0] == scores[1] == scores[2] and scores[0].total() == len(rows)


def test_slices_are_independent_of_batch_size():
    texts = pa.table({"text": ["x" * 300_000, None, "", "é" * 700_000, "y"] * 3})
    slices = [
        [
            part["text"].to_pylist()
            for part in arrays.deterministic_slices(iter(texts.to_batches(size)))
        ]
        for size in (1, 4, 100)
    ]
    assert slices[0] == slices[1] == slices[2] and len(slices[0]) > 3
    assert [text for part in slices[0] for text in part] == texts["text"].to_pylist()


def test_duplicate_rows_are_partitioned_evenly(docs_of, scratch):
    rows = (
        [(None, "same")] * 9_000
        + [(n, "same") for n in range(3_000)]
        + edge_case_rows()
    )
    partitioned = deal(docs_of(rows, CONFLICTING_COLUMNS), 6, scratch)
    assert_rows(partitioned, rows)
    sizes = Counter(partitioned.select(F.spark_partition_id()).collect()).values()
    assert len(sizes) == 6 and max(sizes) < 1.2 * min(sizes)


def test_sync_count_grows_with_corpus_and_shard_size_stays_bounded():
    sizes = [0, 10**6, 10**9, 10**11, 10**13]
    schedules = [TrainingSchedule.of(num_tokens, 2_000_000, 3) for num_tokens in sizes]
    assert [schedule.syncs for schedule in schedules] == [3, 3, 11, 111, 1_118]
    assert all(
        size <= 2_000_000 * schedule.shares for size, schedule in zip(sizes, schedules)
    )


@pytest.mark.parametrize(("fan_in", "levels"), [(3, 3), (32, 1)])
def test_tree_aggregation_of_sparse_updates_is_exact_at_any_depth(
    spark, fan_in, levels
):
    rng = np.random.default_rng(3)
    model = MaxEnt.untrained(np.ones(4), feature_bits=12)
    replicas = [deepcopy(model) for _ in range(16)]
    for replica_id, replica in enumerate(replicas[1:], 1):
        rows = np.append(rng.integers(1, 3_000, 20), 0)
        replica.weights[rows] = (
            rng.integers(-(2**replica_id), 2**replica_id, (21, 32))
            * weight_updates.QUANTIZATION_STEP
        )
        replica.evidence[rows] = 2**replica_id
    updates = pa.Table.from_batches(
        batch
        for n, replica in enumerate(replicas)
        for batch in weight_updates.report(n, model, replica)
    )
    assert updates.nbytes < model.weights.nbytes / 10

    totals = weight_updates.total(spark.createDataFrame(updates), len(replicas), fan_in)
    assert (
        executed_plan(totals).partition("Initial Plan")[0].count("Exchange hash")
        == levels
    )
    assert collect_sorted_rows(totals, "block") == [(0,), (1,), (2,)]
    weight_updates.apply_mean_update(model, totals.collect(), len(replicas))
    assert np.array_equal(
        model.weights, np.mean([replica.weights for replica in replicas], axis=0)
    )
    assert np.array_equal(
        model.evidence, np.mean([replica.evidence for replica in replicas], axis=0)
    )


def test_empty_tables(docs_of, scratch):
    model = language_model.fit(docs_of([]), scratch, feature_bits=10)
    assert language_model.score(docs_of([]), model, scratch).collect() == []
    [row] = language_model.score(docs_of([(1, "a b")]), model, scratch).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
