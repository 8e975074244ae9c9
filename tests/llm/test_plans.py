"""Tests for the prebuilt jobs, run against the sample tables."""

import hashlib
import os
import struct
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermesh.llm import plans, plans_sql, quality
from tests.llm.test_chunked_bpe import build_reference_encoding
from tests.llm.test_quality import reference_metrics
from tests.llm.test_repeats import reference_repeats
from tests.llm.texts import assert_rows, read_table_rows
from tests.support.compare import assert_same_rows, connect


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def documents(sample):
    return read_table_rows(sample, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "name",
    [
        "archived_pages",
        "near_duplicate_groups",
        "benchmark_overlap",
        "filter_interactions",
    ],
)
def test_plan_matches_reference_sql(spark, sample, name):
    result = getattr(plans, name)(spark, sample)
    with connect(sample) as connection:
        for table in ("documents", "pages", "benchmark", "labels"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(plans_sql, name.upper()))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_shards_are_balanced_and_contain_all_documents(spark, sample, documents):
    result = plans.shuffled_shards(spark, sample)
    assert_rows(
        result.select("slot", "shard"), [divmod(n, 40) for n in range(len(documents))]
    )
    encoded = [(doc_id, text.encode()) for doc_id, text in documents]
    expected = [
        (n, len(data) + 16, zlib.crc32(data), "rows", None) for n, data in encoded
    ]
    assert_rows(result.drop("shard", "slot"), expected)


def test_detects_toxicity_in_held_out_documents(spark, large_sample):
    scores = plans.toxicity_scores(spark, large_sample).filter("held_out")
    # Low-quality documents can be labelled toxic even when no toxic words remain in the text.
    labelled_df = scores.join(plans.read_table(spark, large_sample, "labels"), "doc_id")
    legible_prediction = F.when(F.expr("quality = 1 OR toxic = 0"), F.col("predicted"))
    positive_rates = F.avg(legible_prediction).alias("legible"), F.avg(
        "predicted"
    ).alias("all")
    non_toxic, toxic = sorted(
        labelled_df.groupBy("toxic").agg(*positive_rates).collect()
    )
    assert toxic.legible > 0.95 and toxic.all > 0.9 and non_toxic.all < 0.01


def test_pseudonymization_replaces_all_sample_addresses(spark, sample, documents):
    result = {
        row.doc_id: row
        for row in plans.pseudonymized_documents(spark, sample).collect()
    }
    assert any("example.com" in text for _, text in documents)
    for doc_id, text in documents:
        assert "example.com" not in result[doc_id].text
        assert (result[doc_id].text == text) == (result[doc_id].n_replaced == 0)


def test_token_digests_match_reference_tokenizer(spark, sample, documents):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], plans.VOCABULARY)
    )
    expected = []
    for doc_id, text in documents:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        ids_csv = ",".join(map(str, ids))
        expected.append(
            (doc_id, len(ids), sha256(ids_csv.encode()), sha256(text.encode()))
        )
    assert_rows(plans.token_round_trip(spark, sample), expected)


def test_chunked_token_digests_match_reference_tokenizer(spark, sample, documents):
    tokenizer = build_reference_encoding()
    expected = []
    for doc_id, text in documents:
        ids = tokenizer.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((doc_id, len(ids), sha256(packed), sha256(text.encode())))
    assert_rows(plans.chunked_token_round_trip(spark, sample), expected)


def test_quality_verdicts_match_labels(spark, sample, documents):
    result = plans.quality_verdicts(spark, sample)
    assert_rows(
        result.drop("kept", "log_ratio"),
        [reference_metrics(*row)[:-1] for row in documents],
    )
    labelled_df = result.filter("NOT base_failed").join(
        plans.read_table(spark, sample, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.2


def test_quality_filter_generalizes_to_held_out_documents(spark, sample):
    docs, labels = (
        plans.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    trusted_df = quality.sample_trusted_documents(docs, labels.filter("doc_id % 2 = 0"))
    assessed_df = quality.assess_quality(
        docs, quality.fit_log_ratios(trusted_df, docs)
    ).filter("NOT base_failed")
    labelled_df = assessed_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.2


def test_repeated_passages_match_reference(spark, sample, documents):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept),
            len(spans),
            sha256(kept),
        )
        for (_, text), (doc_id, spans, kept) in zip(
            documents, reference_repeats(documents)
        )
    ]
    assert_rows(plans.repeated_passages(spark, sample), expected)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample
):
    held_out_df = plans.language_model_scores(spark, sample).filter("held_out")
    gain, num_tokens = held_out_df.agg(
        F.expr("sum(score - base_score)"), F.sum("n_tokens")
    ).first()
    assert gain / num_tokens > 0.1
