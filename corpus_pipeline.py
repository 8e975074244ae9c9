"""Convert raw documents to token ids: filter, deduplicate, decontaminate, pseudonymize, encode.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Each stage takes the previous stage's output and the input folder, from which it reads ``labels``
or ``benchmark``. Its result depends on small temporary tables: pass a ``Scratch`` and close it
after writing the result, as ``run`` does. All stages accept null ids and texts, duplicate rows,
arbitrary extra columns and empty tables. Only the last stage adds columns, overwriting any with
the same names. The command requires your own secret key in ``spark.ordermesh.surrogate.secret``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.llm import bpe, decontamination, near_duplicates, pii, quality
from ordermesh.llm.columns import text_or_empty, unpack_row
from ordermesh.llm.plans import (
    SURROGATE_KEY_SETTING,
    VOCABULARY,
    read_table,
    surrogate_key,
)
from ordermesh.llm.runtime import corpus_session
from ordermesh.session import build_session
from ordermesh.sources.scratch import Scratch


def drop_junk(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    trusted_docs = quality.sample_trusted_documents(
        docs, read_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, quality.fit_log_ratios(trusted_docs, docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate group. Texts without words are not grouped."""
    with corpus_session(spark):
        return near_duplicates.drop_near_duplicates(docs, scratch or Scratch(spark))


def decontaminate(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest. Keep null texts."""
    with corpus_session(spark):
        benchmark_df = read_table(spark, sf_dir, "benchmark")
        clean_docs = decontamination.decontaminate(
            docs, benchmark_df, scratch or Scratch(spark)
        )
        return _refresh_n_chars(clean_docs)


def pseudonymize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Replace PII with surrogate values. No documents are dropped, and null texts stay null."""
    with corpus_session(spark):
        key = surrogate_key(spark)
        return _refresh_n_chars(
            pii.pseudonymize(docs, key, scratch or Scratch(spark), count_as=None)
        )


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag. Treat null text as empty."""
    with corpus_session(spark):
        vocabulary = bpe.Vocabulary.load(VOCABULARY)
        df = docs.select("text", F.struct("*").alias("row"))
        decoded_df = bpe.decode(
            bpe.encode(df, vocabulary, scratch or Scratch(spark)), vocabulary
        )
    return unpack_row(
        decoded_df,
        ids=F.col("ids"),
        n_tokens=F.size("ids").cast("long"),
        lossless=F.col("decoded") == text_or_empty("row.text"),
    )


STAGES = [
    ("quality_rules", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii_surrogates", pseudonymize),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's ``documents``, materializing the output of each stage.

    Only the final table is left in the shared folder.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_outputs = Scratch(spark)
    for _, stage in STAGES:
        with corpus_session(spark), Scratch(spark) as scratch:
            docs = stage_outputs.advance(docs, stage(spark, docs, sf_dir, scratch))
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the updated text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def main(input_folder: str, output_folder: str) -> None:
    """Run the pipeline in production, requiring a secret key instead of the public demo key."""
    spark = build_session()
    if not spark.conf.get(SURROGATE_KEY_SETTING, None):
        sys.exit(
            f"set {SURROGATE_KEY_SETTING}, or anybody can trace the surrogates back"
        )
    run(spark, input_folder).write.parquet(output_folder)


if __name__ == "__main__":
    main(*sys.argv[1:])
