"""Toxicity scoring with sentence-level attribution, trained on document labels.

Uses multiple-instance learning. A logistic model scores each sentence, and a document is toxic if
any of its sentences is: its score is the noisy-OR, one minus the product of their complements.
Training needs only document labels, but the model can still identify the offending sentences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ordermesh.llm import arrays
from ordermesh.llm.columns import with_fields
from ordermesh.llm.words import ALPHANUMERIC, NON_SPACE, TokenizedTexts, byte_class
from ordermesh.sources.scratch import Scratch

_SENTENCE_TERMINATORS = byte_class(rb"[.!?]")
_LINE_BREAKS = byte_class(rb"\n")
_STEM_BYTES = (4, 5, 6, 7)

_SENTENCE_TYPE = pa.struct(
    {"start": pa.int64(), "text": pa.string(), "score": pa.float64()}
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "offending": pa.list_(_SENTENCE_TYPE)}
)

# Corresponds to a prior of about one toxic sentence in a thousand.
_INITIAL_BIAS = -7.0
# Minimum G statistic for a feature to count as associated with toxic documents.
_MIN_ASSOCIATION = 10.0
# A toxic text usually has several insults, so a few could explain every label and leave the rest
# with zero weight. Each training step therefore drops this fraction of its candidate sentences.
_DROPOUT = 0.3


class _SentenceFeatures:
    """Sentence boundaries and per-word features for a batch of texts, skipping wordless sentences.

    A sentence ends at a line break, or at a terminator followed by whitespace. The features are the
    word, its byte prefixes (stems that match other inflections), and its bigram with the prior word.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = TokenizedTexts(texts, ALPHANUMERIC)
        is_end = words.bytes_in(_LINE_BREAKS).copy()
        is_end[1:] |= (
            words.bytes_in(_SENTENCE_TERMINATORS)[:-1] & ~words.bytes_in(NON_SPACE)[1:]
        )
        ends = np.flatnonzero(is_end)
        word_counts = np.diff(np.searchsorted(words.starts, ends), prepend=0)
        self.word_bounds = arrays.lengths_to_bounds(word_counts[word_counts > 0])
        self.starts = words.starts[self.word_bounds[:-1]]
        self.ends = ends[word_counts > 0]
        self.bounds = np.searchsorted(self.starts, words.text_bounds)

        unigrams = words.fingerprints()
        previous = np.roll(unigrams, 1)
        previous[self.word_bounds[:-1]] = 1
        prefixes = words.beginnings(8)
        stems = [arrays.mix64(prefixes << 64 - 8 * size | size) for size in _STEM_BYTES]
        self.features = np.stack(
            [unigrams, *stems, previous * arrays.GOLDEN_RATIO_64 + unigrams]
        ).view(np.int64)

    def occurrences(self, features: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index (ascending) and feature index of each match of ``features``."""
        feature_idx = features.get_indexer(self.features.ravel("F"))
        matches = np.flatnonzero(feature_idx >= 0)
        word_idx = matches // len(self.features)
        return (
            np.searchsorted(self.word_bounds, word_idx, "right") - 1,
            feature_idx[matches],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model where a sentence's log-odds are ``bias`` plus the weights of its features.

    During training, the bias accounts for toxic labels that no feature explains. Scoring subtracts
    this base rate so that length alone does not make a harmless text score as toxic.
    """

    features: pd.Index
    weights: np.ndarray
    bias: float

    def judge(self, texts: pa.Array, sentence_threshold: float) -> pa.StructArray:
        sentences = _SentenceFeatures(texts)
        sentence_idx, feature_idx = sentences.occurrences(self.features)
        log_odds = self.bias + np.bincount(
            sentence_idx, self.weights[feature_idx], len(sentences.starts)
        )
        hazards = np.logaddexp(0, log_odds) - np.logaddexp(0, self.bias)
        scores = -np.expm1(-hazards)

        offending = np.flatnonzero(scores >= sentence_threshold)
        text_idx = arrays.element_row_indices(sentences.bounds)[offending]
        starts = sentences.starts[offending]
        ends = sentences.ends[offending]
        # Tokenization appends a line break to each text, so adjust offsets for the original bytes.
        original, _ = arrays.pack_texts(texts)
        excerpts = [
            original[start:end]
            for start, end in zip(starts - text_idx, ends - text_idx)
        ]
        columns = [
            starts - sentences.words.text_bounds[text_idx],
            excerpts,
            scores[offending],
        ]
        columns = [
            pa.array(column, field.type)
            for column, field in zip(columns, _SENTENCE_TYPE)
        ]
        offending_by_doc = arrays.list_array(
            pa.StructArray.from_arrays(columns, fields=_SENTENCE_TYPE),
            np.searchsorted(offending, sentences.bounds),
        )
        doc_scores = -np.expm1(-arrays.row_sums(hazards, sentences.bounds))
        return pa.StructArray.from_arrays(
            [pa.array(doc_scores), offending_by_doc], fields=_PREDICTION_TYPE
        )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Return ``text`` and ``toxic`` for up to ``max_examples`` labelled ids, sampled by hash.

    Null labels and ids are skipped. A document with conflicting labels counts as toxic.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def fit(
    examples: DataFrame, scratch: Scratch, shrinkage: float = 1.0, steps: int = 300
) -> ToxicityModel:
    """Train on a bounded sample of ``text`` and boolean ``toxic`` (see ``sample_labelled_examples``).

    Spark counts all features and selects those associated with toxic texts; only their occurrences
    are collected to the driver. Examples are deduplicated, and texts without words are ignored. If
    either class has no examples, the model has no features.

    Args:
        shrinkage: the L2 penalty for a feature at the minimum association. It decays with the square
            of the association, which suppresses spurious features but not well-supported ones.
    """
    examples = scratch.keep(examples.select("text", "toxic").dropna().distinct())
    associations = _rank_toxic_features(examples)
    features = associations.index
    bags = examples.mapInArrow(
        partial(_build_feature_bags, features),
        "toxic boolean, size long, sentences array<long>, features array<long>",
    )
    bags = bags.where("size > 0").withColumn("hash", F.xxhash64(*bags.columns))
    penalties = shrinkage * (_MIN_ASSOCIATION / associations.to_numpy()) ** 2
    weights, bias = _maximize_likelihood(
        bags.toArrow().sort_by("hash"), penalties, steps
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.3
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the ``offending`` sentences to ``docs``.

    Each offending sentence has a ``start`` offset in UTF-8 bytes, its ``text``, and a ``score`` of
    at least ``sentence_threshold``. Only the text is read, without truncation. Null or wordless
    texts score 0. Existing ``score`` and ``offending`` columns are replaced, and empty input gives
    empty output. No shuffle is needed, and a task's memory use scales with its longest text.
    """

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(
            partial(model.judge, sentence_threshold=sentence_threshold), texts
        )

    return with_fields(docs, predict("text"))


def _rank_toxic_features(examples: DataFrame) -> pd.Series:
    """Return the G statistics, descending, of features at least twice as frequent in toxic texts."""
    num_toxic, num_texts = examples.agg(F.count_if("toxic"), F.count("*")).first()
    if num_toxic in (0, num_texts):
        return pd.Series([], pd.Index([], np.int64), np.float64)
    toxic_rate = num_toxic / num_texts
    counts = (
        examples.mapInArrow(_feature_counts, "feature long, toxic long, harmless long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
    )
    total = counts.toxic + counts.harmless
    association = 2 * sum(
        F.when(
            observed > 0, observed * F.log(observed / (total * expected_rate))
        ).otherwise(0)
        for observed, expected_rate in [
            (counts.toxic, toxic_rate),
            (counts.harmless, 1 - toxic_rate),
        ]
    )
    ranked_features = (
        counts.where(
            counts.toxic / toxic_rate >= 2 * counts.harmless / (1 - toxic_rate)
        )
        .select("feature", association.alias("association"))
        .where(F.col("association") >= _MIN_ASSOCIATION)
        .orderBy(F.desc("association"), "feature")
    )
    return ranked_features.toArrow().to_pandas().set_index("feature")["association"]


def _example_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_SentenceFeatures, pa.Array]]:
    for batch in batches:
        for row_slice in arrays.text_slices(batch["text"]):
            yield _SentenceFeatures(batch["text"][row_slice]), batch["toxic"][row_slice]


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and harmless texts that contain each feature, per slice."""
    for sentences, toxic in _example_slices(batches):
        features_by_text = np.split(
            sentences.features, sentences.words.bounds[1:-1], axis=1
        )
        unique_by_text = [pd.unique(features.ravel()) for features in features_by_text]
        is_toxic = np.repeat(
            toxic.to_pylist(), [len(features) for features in unique_by_text]
        )
        codes, features = pd.factorize(np.concatenate(unique_by_text))
        codes_by_class = codes[is_toxic], codes[~is_toxic]
        counts = [
            np.bincount(class_codes, minlength=len(features))
            for class_codes in codes_by_class
        ]
        yield pa.record_batch([features, *counts], ["feature", "toxic", "harmless"])


def _build_feature_bags(
    features: pd.Index, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each example as its label, sentence count and (sentence, feature) occurrences."""
    for sentences, toxic in _example_slices(batches):
        sentence_idx, feature_idx = sentences.occurrences(features)
        bounds = np.searchsorted(sentence_idx, sentences.bounds)
        yield pa.record_batch(
            {
                "toxic": toxic,
                "size": np.diff(sentences.bounds),
                "sentences": arrays.list_array(
                    arrays.places(sentences.bounds)[sentence_idx], bounds
                ),
                "features": arrays.list_array(feature_idx, bounds),
            }
        )


def _maximize_likelihood(
    bags: pa.Table, penalties: np.ndarray, steps: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by maximizing the penalized likelihood with RMSProp."""
    toxic = bags["toxic"].to_numpy()
    sizes = bags["size"].to_numpy()
    feature_idx = pc.list_flatten(bags["features"]).to_numpy()
    parent_idx = pc.list_parent_indices(bags["features"]).to_numpy()
    # Sentences with features get one row each; a bag's featureless sentences share a weighted row.
    runs = arrays.run_bounds(parent_idx, pc.list_flatten(bags["sentences"]).to_numpy())
    sentence_idx = arrays.element_row_indices(runs)
    bag_idx = parent_idx[runs[:-1]]
    featureless_counts = sizes - np.bincount(bag_idx, minlength=len(sizes))
    row_weights = np.concatenate([np.ones(len(bag_idx)), featureless_counts])
    is_candidate = np.concatenate([toxic[bag_idx], np.zeros(len(sizes), bool)])
    bag_idx = np.concatenate([bag_idx, np.arange(len(sizes))])

    parameters = np.append(np.zeros_like(penalties), _INITIAL_BIAS)
    lower_bounds = np.append(np.zeros_like(penalties), 2 * _INITIAL_BIAS)
    mean_square = np.zeros_like(parameters)
    rng = np.random.default_rng(0)
    for lr in np.linspace(0.3, 0.01, steps):
        masked_weights = np.where(
            is_candidate & (rng.random(len(bag_idx)) < _DROPOUT), 0, row_weights
        )
        log_odds = parameters[-1] + np.bincount(
            sentence_idx, parameters[feature_idx], len(bag_idx)
        )
        hazards = np.logaddexp(0, log_odds)
        bag_hazards = np.bincount(bag_idx, masked_weights * hazards, len(sizes)) + 1e-9
        bag_grad = np.where(toxic, np.exp(-bag_hazards) / np.expm1(-bag_hazards), 1.0)
        logit_grad = -np.expm1(-hazards) * masked_weights * bag_grad[bag_idx]
        feature_grad = np.bincount(
            feature_idx, logit_grad[sentence_idx], len(penalties)
        )
        gradient = np.append(
            feature_grad + penalties * parameters[:-1], logit_grad.sum()
        )
        mean_square += 0.1 * (gradient**2 - mean_square)
        parameters = np.maximum(
            parameters - lr * gradient / np.sqrt(mean_square + 1e-12), lower_bounds
        )
    return parameters[:-1], float(parameters[-1])
