"""Train a language model on a corpus and use it to score documents.

Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-sequence (EOS) token is
appended. Every training token, however rare, gets its own *symbol*: an ID equal to its frequency
rank. A maximum-entropy model predicts each symbol from the preceding ones. Out-of-vocabulary (OOV)
words share a fixed probability mass.
"""

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermesh.llm import arrays, weight_updates
from ordermesh.llm.maxent import MaxEnt
from ordermesh.llm.training_shares import TrainingSchedule, deal
from ordermesh.llm.words import NON_SPACE, TokenizedTexts
from ordermesh.operators.numbering import number_rows
from ordermesh.session import run_concurrently
from ordermesh.sources.scratch import Scratch

# Maximum number of tokens to broadcast. Symbols for rarer tokens are looked up with a join.
MAX_SHARED_COUNTS = 500_000
# A training task emits updates for most weights, so it needs about 20 MB of text to be worthwhile.
TOKENS_PER_SHARD = 3_300_000

# Absolute discount on each count, reserved for OOV words (assumed as numerous as known words).
_DISCOUNT = 0.5
_SLICES_PER_TASK = 20
# A token's code is its symbol, or the bitwise complement of its index in the slice's ``rare`` list.
_SLICE_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "bounds": pa.list_(pa.int64()),
        "codes": pa.binary(),
        "shapes": pa.binary(),
        "rare": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Lexicon:
    """Training vocabulary statistics that are broadcast to every task.

    Attributes:
        tokens, distinct: total and distinct token counts.
        counts: counts of the most frequent tokens, indexed by fingerprint and ordered by symbol.
        run_counts, run_sizes: distinct counts, descending, and the number of symbols with each.
    """

    tokens: int
    distinct: int
    counts: pd.Series
    run_counts: np.ndarray
    run_sizes: np.ndarray

    def counts_of(self, symbols: np.ndarray) -> np.ndarray:
        """Return the training count of each symbol, or 0 for negative (OOV) symbols."""
        runs = np.searchsorted(
            arrays.lengths_to_bounds(self.run_sizes), symbols, "right"
        )
        return np.append(0, self.run_counts)[runs]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` is the full (token, count, symbol) table in scratch storage."""

    counts: DataFrame
    lexicon: Lexicon
    predictor: MaxEnt


def fit(
    docs: DataFrame,
    scratch: Scratch,
    feature_bits: int = 18,
    syncs: int = 3,
    max_shared_counts: int = MAX_SHARED_COUNTS,
    share_tokens: int = TOKENS_PER_SHARD,
) -> LanguageModel:
    """Build the vocabulary of ``docs`` and train the model for one epoch.

    Rows are sharded by a hash of ``doc_id`` and ``text``, and shards are grouped into rounds. In
    each round, one task per shard takes gradient steps and Spark averages the weight updates
    (McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron",
    2010). The weights are deterministic regardless of row order, partitioning or core count. Null
    text is treated as empty, duplicate rows count each time, other columns are ignored, and empty
    input gives an empty vocabulary. Task memory grows with the longest text.

    Args:
        feature_bits: log2 of the number of 128-byte rows in the weight table. Features are hashed
            into these rows, so more rows mean fewer collisions and a better fit on a large corpus.
        syncs: minimum number of rounds. A large corpus gets more; see ``TrainingSchedule``.
        max_shared_counts: maximum number of tokens to broadcast. Does not affect the result.
        share_tokens: approximate number of tokens a task trains on before updates are averaged.
    """
    sc = docs.sparkSession.sparkContext
    counts = (
        docs.select("text")
        .mapInArrow(_count_tokens, "token long, shape long, count long")
        .groupBy("token", "shape")
        .agg(F.sum("count").alias("count"))
        # Break ties by prefix so that similar words get adjacent symbols and share classes.
        .transform(number_rows, [F.desc("count"), "shape", "token"], "rank", scratch)
        .selectExpr("token", "count", "rank - 1 AS symbol")
    )
    lexicon = _build_lexicon(counts, max_shared_counts)
    predictor = MaxEnt.untrained(
        lexicon.run_counts - _DISCOUNT, feature_bits, lexicon.run_sizes
    )
    model = LanguageModel(counts, lexicon, predictor)
    schedule = TrainingSchedule.of(lexicon.tokens, share_tokens, syncs)
    with Scratch(docs.sparkSession) as train_scratch:
        sharded = deal(docs, schedule.shares, train_scratch)
        encoded = _encode_documents(
            sharded, model, F.expr(f"share DIV {schedule.tasks}"), train_scratch
        )
        for round_id in range(schedule.syncs):
            predictor_bc = sc.broadcast(predictor)
            updates = (
                encoded.where(F.col("lot") == round_id)
                .repartitionById(schedule.tasks, F.col("share") % schedule.tasks)
                .transform(_sort_by_slice)
                .mapInArrow(
                    partial(_train_partition, predictor_bc), weight_updates.SCHEMA
                )
            )
            totals = train_scratch.keep(weight_updates.total(updates, schedule.tasks))
            weight_updates.apply_mean_update(
                predictor, totals.toLocalIterator(), schedule.tasks
            )
            predictor_bc.destroy()
    return model


def score(docs: DataFrame, model: LanguageModel, scratch: Scratch) -> DataFrame:
    """Score the full text of each row of ``docs``. Null text is scored as a single EOS token.

    Other columns are ignored, and empty input gives an empty result.

    Returns:
        One row per input row: ``doc_id``; ``n_tokens``; ``n_known``, the in-vocabulary token count;
        ``score``, the text's log10 probability; and ``base_score``, its log10 probability under a
        unigram model with add-one smoothing.
    """
    sc = docs.sparkSession.sparkContext
    encoded = _encode_documents(docs, model, F.lit(0), scratch)
    num_slices = encoded.select("slice").distinct().count()
    num_tasks = max(
        1, min(num_slices, sc.defaultParallelism), num_slices // _SLICES_PER_TASK
    )
    model_bc = sc.broadcast((model.lexicon, model.predictor))
    return _sort_by_slice(encoded.repartition(num_tasks, "slice")).mapInArrow(
        partial(_score_batches, model_bc),
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )


def _build_lexicon(counts: DataFrame, max_shared_counts: int) -> Lexicon:
    # Safe to collect: there are fewer than sqrt(2 * total tokens) distinct counts.
    histogram, frequent = run_concurrently(
        counts.sparkSession,
        [
            counts.groupBy("count").agg(F.count("*")).collect,
            counts.where(F.col("symbol") < max_shared_counts).toArrow,
        ],
    )
    run_counts, run_sizes = (
        np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 2).T
    )
    order = np.argsort(frequent["symbol"].to_numpy())
    top_counts = pd.Series(
        frequent["count"].to_numpy()[order], frequent["token"].to_numpy()[order]
    )
    num_tokens = int(run_counts @ run_sizes)
    vocab_size = int(run_sizes.sum())
    return Lexicon(num_tokens, vocab_size, top_counts, run_counts, run_sizes)


def _encode_documents(
    docs: DataFrame, model: LanguageModel, round_id: Column, scratch: Scratch
) -> DataFrame:
    """Encode and materialize texts as slices of token codes. ``share`` is the input partition ID.

    A slice with rare in-vocabulary tokens has a second row, whose ``found`` column lists their
    indices and symbols. ``round_id`` is an expression over ``share``. It is written as the ``lot``
    partition column, so reading one round prunes the files of all others.
    """
    spark = docs.sparkSession

    def materialize(df: DataFrame) -> DataFrame:
        df = df.withColumn("lot", round_id)
        url = scratch.new_url()
        df.write.option("parquet.enable.dictionary", "false").parquet(
            url, partitionBy="lot"
        )
        return spark.read.schema(df.schema).parquet(url)

    frequent_bc = spark.sparkContext.broadcast(model.lexicon.counts.index)
    slices = materialize(
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(
            partial(_encode_batches, frequent_bc), from_arrow_schema(_SLICE_SCHEMA)
        )
        .withColumn("share", F.spark_partition_id())
        .withColumn("slice", F.expr("shiftleft(bigint(share), 30) + slice"))
    )
    frequent_bc.destroy()
    rare_symbols = materialize(
        slices.select("share", "slice", F.posexplode("rare").alias("place", "token"))
        .join(model.counts.where(F.col("symbol") >= len(model.lexicon.counts)), "token")
        .repartition("share")
        # Aggregate per slice, since every row passed to Python has overhead regardless of size.
        .groupBy("share", "slice")
        .agg(F.collect_list(F.struct("place", "symbol")).alias("found"))
    )
    return slices.unionByName(rare_symbols, allowMissingColumns=True)


def _sort_by_slice(encoded: DataFrame) -> DataFrame:
    """Sort each partition by slice, placing each ``found`` row directly before its slice."""
    return encoded.sortWithinPartitions(F.expr("2 * slice + int(found IS NULL)"))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token fingerprints and shapes (both 0 for EOS), and the offsets of the texts.

    A word's shape is its first two bytes, packed into an integer that preserves their sort order.
    """
    words = TokenizedTexts(texts, NON_SPACE)
    shapes = words.beginnings(2).astype(np.uint16).byteswap()
    tokens, shapes = (
        np.insert(column, words.bounds[1:], 0)
        for column in (words.fingerprints().view(np.int64), shapes)
    )
    return tokens, shapes, words.bounds + np.arange(len(words.bounds))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.text_slices(batch["text"], 4 * arrays.SLICE_BYTES):
            tokens, shapes, _ = _tokens(batch["text"][chunk])
            codes, vocab = pd.factorize(tokens)
            vocab_shapes = np.empty_like(vocab)
            vocab_shapes[codes] = shapes
            counts = np.bincount(codes)
            yield pa.record_batch(
                {"token": vocab, "shape": vocab_shapes, "count": counts}
            )


def _encode_batches(
    frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one encoded row per slice of texts, numbered within the partition."""
    for slice_id, docs in enumerate(arrays.deterministic_slices(batches)):
        tokens, shapes, bounds = _tokens(docs["text"])
        codes = frequent.value.get_indexer(tokens).astype(np.int32)
        is_rare = codes < 0
        rare_indices, rare = pd.factorize(tokens[is_rare])
        codes[is_rare] = ~rare_indices
        row = (
            slice_id,
            docs["doc_id"].to_pylist(),
            bounds,
            codes.tobytes(),
            shapes.tobytes(),
            rare,
        )
        yield pa.record_batch([[value] for value in row], schema=_SLICE_SCHEMA)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield ``(doc_ids, symbols, bounds, shapes)`` per slice. OOV words get negative symbols."""
    rare_lookup = None
    for batch in batches:
        for row in range(len(batch)):
            if batch["found"][row].is_valid:
                rare_lookup = batch["found"][row].values
                continue
            rare = batch["rare"][row].values.to_numpy() | np.iinfo(np.int64).min
            if rare_lookup is not None:
                rare[rare_lookup.field("place").to_numpy()] = rare_lookup.field(
                    "symbol"
                ).to_numpy()
                rare_lookup = None
            symbols = np.frombuffer(batch["codes"][row].as_py(), np.int32).astype(
                np.int64
            )
            is_rare = symbols < 0
            symbols[is_rare] = rare[~symbols[is_rare]]
            bounds = batch["bounds"][row].values.to_numpy()
            shapes = np.frombuffer(batch["shapes"][row].as_py(), np.uint16)
            yield batch["doc_ids"][row].values, symbols, bounds, shapes


def _train_partition(
    start: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train a copy of the broadcast model on one partition and yield weight updates by block."""
    model = deepcopy(start.value)
    for _, symbols, bounds, shapes in _decode_batches(batches):
        model.learn(symbols, bounds, shapes)
    yield from weight_updates.report(
        TaskContext.get().partitionId(), start.value, model
    )


def _score_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, symbols, bounds, shapes in _decode_batches(batches):
        lexicon, predictor = shared.value
        is_known = symbols >= 0
        oov_prob = _DISCOUNT / (lexicon.tokens + 1)
        known_mass = 1 - oov_prob * (lexicon.distinct + 1)
        scores = predictor.log_probabilities(symbols, bounds, shapes) / np.log(10)
        scores += np.where(is_known, np.log10(known_mass), np.log10(oov_prob))
        unigram_probs = (lexicon.counts_of(symbols) + 1) / (
            lexicon.tokens + lexicon.distinct + 1
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": np.diff(bounds),
                "n_known": arrays.row_sums(is_known.astype(np.int64), bounds),
                "base_score": arrays.row_sums(np.log10(unigram_probs), bounds),
                "score": arrays.row_sums(scores, bounds),
            }
        )
