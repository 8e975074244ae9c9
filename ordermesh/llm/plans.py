"""Predefined corpus jobs that take ``(spark, folder)`` and report on every input row.

The folder contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
Large outputs are reported as digests so that results can be compared across runs or systems.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.llm import (
    bpe,
    chunked_bpe,
    decontamination,
    filter_audit,
    language_model,
    merkle,
    near_duplicates,
    pii,
    quality,
    repeats,
    sharding,
    toxicity,
    warc,
)
from ordermesh.llm.columns import text_or_empty
from ordermesh.llm.ranks import Ranks
from ordermesh.llm.runtime import corpus_session
from ordermesh.sources.inputs import dataset_path
from ordermesh.sources.scratch import Scratch, save_result

VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.ordermesh.surrogate.secret"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(folder, name))


def surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key. The default is public and for testing only."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "public trial key").encode()


def shuffled_shards(
    spark: SparkSession, folder: str, shards: int = 40, seed: int = 0
) -> DataFrame:
    """Assign each document a shard and slot in a deterministic shuffle with balanced row counts."""
    with corpus_session(spark), Scratch(spark) as scratch:
        docs = read_table(spark, folder, "documents").select(
            "doc_id",
            (F.octet_length(text_or_empty()).cast("long") + 16).alias("size"),
            F.crc32(text_or_empty()).alias("text_crc32"),
        )
        return save_result(
            sharding.assign_shards(docs, shards, scratch, seed=seed).select(
                *docs.columns,
                F.lit("rows").alias("law"),
                "shard",
                "slot",
                F.lit(None).cast("int").alias("grown_shard"),
            )
        )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and describe each record's payload."""
    with corpus_session(spark), Scratch(spark) as scratch:
        archive_url = scratch.new_url()
        warc.write_archive(read_table(spark, folder, "pages"), archive_url, scratch)
        records = scratch.keep(
            warc.read_archive(spark, archive_url).select(
                "page_id",
                "record_type",
                F.coalesce("original_id", "record_id").alias("response_id"),
                F.length("payload").cast("long").alias("payload_bytes"),
                F.sha2("payload", 256).alias("payload_digest"),
            )
        )
        responses = records.filter("record_type = 'response'").selectExpr(
            "response_id", "page_id AS response_page", "payload_bytes", "payload_digest"
        )
        pages = records.drop("payload_bytes", "payload_digest")
        return save_result(
            pages.join(responses, "response_id", "left").selectExpr(
                "page_id",
                "payload_bytes",
                "payload_digest",
                "record_type",
                "if(record_type = 'revisit', response_page, NULL) AS refers_to",
            )
        )


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's toxicity and list offending sentences, holding out 25% of labels."""
    with corpus_session(spark), Scratch(spark) as scratch:
        docs = read_table(spark, folder, "documents")
        train_labels = read_table(spark, folder, "labels").filter(~_is_held_out(4))
        model = toxicity.fit(
            toxicity.sample_labelled_examples(docs, train_labels), scratch
        )
    return toxicity.score(docs, model, threshold).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        F.size("offending").alias("n_offending"),
        F.to_json("offending").alias("offending"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents linked by at least 80% Jaccard similarity of their 5-word shingles."""
    with corpus_session(spark), Scratch(spark) as scratch:
        docs = read_table(spark, folder, "documents")
        return save_result(near_duplicates.near_duplicate_groups(docs, scratch))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replacement count."""
    with corpus_session(spark), Scratch(spark) as scratch:
        docs = read_table(spark, folder, "documents").select("doc_id", "text")
        flagged, unflagged = pii.split_and_pseudonymize(
            docs, surrogate_key(spark), scratch
        )
        return save_result(flagged).unionByName(unflagged)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark passages, and with which items."""
    with corpus_session(spark), Scratch(spark) as scratch:
        docs, benchmark = (
            read_table(spark, folder, name) for name in ("documents", "benchmark")
        )
        return save_result(
            decontamination.find_contamination(docs, benchmark, scratch).select(
                "doc_id",
                "n_words",
                "n_hit",
                F.size("item_ids").cast("long").alias("n_items"),
                _list_digest("item_ids").alias("items_sha256"),
                "contaminated",
            )
        )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(VOCABULARY, tokenizer_folder)
    with corpus_session(spark), Scratch(spark) as scratch:
        encoded = bpe.encode(
            read_table(spark, folder, "documents"), vocabulary, scratch
        )
        return save_result(
            bpe.decode(encoded, vocabulary).select(
                "doc_id",
                F.size("ids").cast("long").alias("n_tokens"),
                _list_digest("ids").alias("ids_sha256"),
                F.sha2("decoded", 256).alias("decoded_sha256"),
            )
        )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it resembles those labelled as good."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    trusted_docs = quality.sample_trusted_documents(
        docs, read_table(spark, folder, "labels")
    )
    return quality.assess_quality(
        docs, quality.fit_log_ratios(trusted_docs, docs)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document and report what remains of each."""
    with corpus_session(spark), Scratch(spark) as scratch:
        docs = read_table(spark, folder, "documents").select("doc_id", "text")
        n_bytes = F.octet_length(text_or_empty()).cast("long")
        return save_result(
            repeats.remove_repeats(docs, scratch).select(
                "doc_id",
                n_bytes.alias("n_bytes"),
                (n_bytes - F.length("kept")).alias("n_removed"),
                F.size("removed").cast("long").alias("n_spans"),
                F.sha2("kept", 256).alias("kept_sha256"),
            )
        )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus."""
    with corpus_session(spark), Scratch(spark) as scratch:
        docs = read_table(spark, folder, "documents")
        model = language_model.fit(docs.filter(~_is_held_out(7)), scratch)
        return save_result(
            language_model.score(docs, model, scratch).select(
                "doc_id",
                _is_held_out(7).alias("held_out"),
                "n_tokens",
                "n_known",
                F.lit(model.lexicon.tokens).cast("long").alias("train_tokens"),
                "base_score",
                "score",
            )
        )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each of five common filters removes per language, for all 120 filter orders."""
    filters = {
        "A": filter_audit.too_short(min_words=100),
        "B": filter_audit.repetitive(min_percent=80),
        "C": filter_audit.shouting(max_percent=10),
        "D": filter_audit.contains_pattern("[#$%&*|]"),
        "E": filter_audit.CorpusFilter.EXACT_COPY,
    }
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    subsets = {
        "good_lost": labels.filter("quality = 1"),
        "toxic_lost": labels.filter("toxic = 1"),
    }
    with corpus_session(spark), Scratch(spark) as scratch:
        steps = filter_audit.audit_filters(
            docs, filters, scratch, watched=subsets
        ).drop("filter")
        return save_result(
            steps.withColumn("filter_order", F.array_join("filter_order", ""))
        )


def chunked_token_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode each document in chunks and decode it, returning digests of the ids and bytes."""
    ranks = Ranks.load(MULTILINGUAL_RANKS, tokenizer_folder)
    with corpus_session(spark), Scratch(spark) as scratch:
        encoded = chunked_bpe.encode(
            read_table(spark, folder, "documents"), ranks, scratch
        )
        return save_result(
            chunked_bpe.decode(encoded, ranks).select(
                "doc_id",
                F.size("ids").cast("long").alias("n_tokens"),
                F.sha2(chunked_bpe.to_token_bytes(F.col("ids"), ranks), 256).alias(
                    "ids_sha256"
                ),
                F.sha2("decoded", 256).alias("decoded_sha256"),
            )
        )


def verify_received_texts(docs: DataFrame) -> DataFrame:
    """Build a Merkle manifest of ``docs`` and verify each ``received_text`` against its proof."""
    received_digest = merkle.leaf_digest([*merkle.FIELDS[:-1], "received_text"])
    siblings = F.transform(
        "proof", lambda step: F.concat(step["before"], step["after"])
    )
    with corpus_session(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        manifest = merkle.build_manifest(docs, scratch, note=received_digest)
        return save_result(
            merkle.verify_proofs(
                merkle.build_proofs(manifest), "note", manifest.root
            ).select(
                "doc_id",
                "leaf",
                "subroot",
                F.lit(manifest.root).cast("string").alias("root"),
                F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                "folded_root",
                "verified",
            )
        )


def _is_held_out(n_folds: int) -> Column:
    """Check whether a row is in the held-out fold. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def _list_digest(column: str) -> Column:
    return F.sha2(F.array_join(F.col(column).cast("array<string>"), ","), 256)
