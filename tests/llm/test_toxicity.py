import math
import random
import re

import pytest

from ordermesh.llm import toxicity
from tests.llm.hashes import GOLDEN_GAMMA, fingerprint, mix, to_signed_int64
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    edge_case_rows,
    generate_text,
    split_words,
)

# Nonsense words used as placeholders for insults.
INSULTS = ["zorgle", "zorgled", "zorgling", "quaxx"]


@pytest.fixture
def train(spark, docs_of, scratch):
    def fit(rows, labels):
        labels = spark.createDataFrame(labels, "doc_id long, toxic int")
        return toxicity.fit(
            toxicity.sample_labelled_examples(docs_of(rows, ["toxic"]), labels), scratch
        )

    return fit


@pytest.fixture
def model(train):
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {INSULTS[n % 4] if n % 5 == 0 else ''} {generate_text(-n - 500, 30)}",
        )
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    return train(
        rows + edge_case_rows(),
        labels + [(9001, 1), (9002, 1), (9004, None), (None, 1), (0, 0)],
    )


def test_locates_toxic_sentences_from_document_level_labels(docs_of, model):
    prefix = f"Été. {generate_text(700, 2_200)} "
    text = f"{prefix}Ko Zorgles mi!\nba ko"
    [row] = toxicity.score(docs_of([(1, text)]), model).collect()
    assert row.score > 0.5
    assert [(s.start, s.text) for s in row.offending] == [
        (len(prefix.encode()), "Ko Zorgles mi!")
    ]


def test_learns_co_occurring_insults_individually(docs_of, train):
    insults = [f"{letter}orgle" for letter in "cjqvwxyz"]
    rng = random.Random(2)

    def make_text(n):
        words = rng.sample(insults, 5) if n % 3 == 0 else ["ba"] * 5
        return "\n".join(
            f"{generate_text(5 * n + i, 8)} {word}" for i, word in enumerate(words)
        )

    model = train(
        [(n, make_text(n)) for n in range(450)],
        [(n, int(n % 3 == 0)) for n in range(450)],
    )
    assert (
        toxicity.score(docs_of(enumerate(insults)), model)
        .filter("score < 0.3")
        .collect()
        == []
    )


def test_learns_every_insult_in_large_vocabulary(docs_of, train):
    rng = random.Random(3)
    insults = ["".join(rng.choices("cjqvwxyz", k=9)) for _ in range(1_200)]

    def make_text(n):
        return (
            ". ".join(insults[n // 3 % 40 :: 40] if n % 3 == 0 else [])
            + f". {generate_text(n, 10)}"
        )

    ids = range(1_200)
    model = train([(n, make_text(n)) for n in ids], [(n, int(n % 3 == 0)) for n in ids])
    assert len(model.features) > 4_000
    assert (
        toxicity.score(docs_of(enumerate(insults)), model).filter("score = 0").collect()
        == []
    )


def test_document_score_is_noisy_or_of_sentence_scores(docs_of, model):
    docs = docs_of(
        [(1, "ba"), (2, "quaxx ba. ko mi? re 3.5 zorgle\n...\nsa")], partitions=1
    )
    row = toxicity.score(docs, model, sentence_threshold=0).filter("doc_id = 2").first()
    assert [s.text for s in row.offending] == [
        "quaxx ba.",
        "ko mi?",
        "re 3.5 zorgle",
        "sa",
    ]
    assert row.score == pytest.approx(1 - math.prod(1 - s.score for s in row.offending))


def reference_score(model, text):
    weights = dict(zip(model.features, model.weights))
    non_toxic_prob = 1.0
    for sentence in re.split(r"\n|(?<=[.!?])[ \t-\r]", text or ""):
        log_odds, prev_hash = model.bias, 1
        for word in split_words(sentence, r"[0-9a-z\x80-\U0010ffff]+"):
            data, word_hash = word.encode(), fingerprint(word)
            stems = [
                int.from_bytes(data[:n], "little") << 64 - 8 * n | n
                for n in (4, 5, 6, 7)
            ]
            features = [
                word_hash,
                *map(mix, stems),
                prev_hash * GOLDEN_GAMMA + word_hash,
            ]
            log_odds += sum(
                weights.get(to_signed_int64(feature), 0) for feature in features
            )
            prev_hash = word_hash
        non_toxic_prob *= (1 + math.exp(model.bias)) / (1 + math.exp(log_odds))
    return 1 - non_toxic_prob


def test_scores_match_reference(docs_of, model):
    texts = [
        "Quaxx. ba zorgles! é\nko.zorgling",
        "zorg mi",
        "zorgled",
        *(t for _, t in edge_case_rows()),
    ]
    scored_df = (
        toxicity.score(docs_of(enumerate(texts)), model)
        .orderBy("doc_id")
        .select("score")
    )
    expected = [reference_score(model, text) for text in texts]
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-9
    )


def test_edge_case_rows_score_as_non_toxic(docs_of, model):
    scored_df = toxicity.score(
        docs_of(edge_case_rows(), [*CONFLICTING_COLUMNS, "Score"]), model
    )
    rows = scored_df.collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.score < 0.3 for row in rows
    )
    assert {row.score for row in rows if not (row.text or "").strip()} == {0}
    assert_extra_columns_preserved(scored_df)
    assert toxicity.score(docs_of([]), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_empty_or_single_class_labels_produce_model_without_features(
    docs_of, train, labels
):
    model = train([(1, "ba ko.")], labels)
    assert len(model.features) == 0
    assert toxicity.score(docs_of([(2, "mi")]), model).first().score == 0


def test_sample_size_is_capped(spark, docs_of):
    labels = spark.range(50).selectExpr("id AS doc_id", "0 AS toxic")
    assert (
        toxicity.sample_labelled_examples(
            docs_of((n, "t") for n in range(50)), labels, 7
        ).count()
        == 7
    )
