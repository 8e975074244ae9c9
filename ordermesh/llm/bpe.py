"""Byte-level BPE encoding that tokenizes each distinct word in a corpus only once.

Spark splits the texts into words and deduplicates them, tracking which input partitions contain
each word. The words are encoded into a shared lookup table. A second pass over the texts joins each
partition to its own subset of that table by word. The texts are never shuffled, frequent words
cause no skew, and each task holds only the words that occur in its input.
"""

import base64
import json
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileType
from pyspark import Accumulator, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.llm import arrays
from ordermesh.llm.columns import constant_array, text_or_empty, with_fields
from ordermesh.llm.task_files import resolve_filesystem
from ordermesh.operators.joins import shuffle_partitions
from ordermesh.sources.scratch import Scratch

# Input partitions per word table directory. Each gets one bit in a word's partition bitmask.
_GROUP_SIZE = 16
_WORDS_PER_CALL = 10_000
_TABLE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})


class Vocabulary:
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library.

    Raises:
        ValueError: if its normalization or pre-tokenization differs from standard byte-level BPE.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added = config["added_tokens"]
        if (
            config["model"]["type"] != "BPE"
            or config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token[flag]
                for token in added
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self._definition = definition
        self._added = {token["id"]: token["content"] for token in added}

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> Self:
        """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")
        )

    def words(self, text: Column) -> Column:
        """Split a text losslessly into pre-tokens, whose boundaries BPE merges never cross.

        A character that is newer than the JVM's Unicode tables may be a letter, a digit or neither.
        Its pre-token extends to the next whitespace, and the tokenizer itself splits it further.
        """
        space = r"\p{IsWhite_Space}"
        added_tokens = sorted(self._added.values(), key=len, reverse=True)
        special = "|".join(rf"\Q{token}\E" for token in added_tokens) or "(?!)"

        def one_or_more(char_class: str) -> str:
            return f"(?:(?!{special}){char_class})++"

        # A lookahead per letter is slow, and only needed if a special token starts with a letter.
        letters = (
            one_or_more(r"\p{L}")
            if any(t[0].isalpha() for t in added_tokens)
            else r"\p{L}++"
        )
        digits = one_or_more(r"\p{N}")
        symbols = one_or_more(rf"[^{space}\p{{L}}\p{{N}}\p{{Cn}}]")
        unknown = r"(?=\p{Cn})" + one_or_more(f"[^{space}]")
        alternatives = [
            special,
            f" ?{letters}(?:{unknown})?",
            "'(?:s|t|re|ve|m|ll|d)",
            f" ?(?:{digits}|{symbols})(?:{unknown})?",
            f" ?{unknown}",
            rf"{space}+(?={space}|{special}|\z)",
            space,
        ]
        return F.regexp_extract_all(text, F.lit("|".join(alternatives)), 0)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word."""
        id_batches = [pa.array([], _TABLE_SCHEMA.field("ids").type)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = self._merger.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            bounds = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            id_batches.append(
                arrays.list_array(pa.array(encoding.ids, pa.int32()), bounds)
            )
        return pa.concat_arrays(id_batches)

    def pieces(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        # Vocabularies store printable bytes as themselves and map the rest to U+0100 onwards.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unicode_to_byte = dict(
            enumerate(sorted(set(range(0x100)) - set(printable)), 0x100)
        )
        pieces_by_id = {
            token_id: piece.translate(unicode_to_byte).encode("latin-1")
            for piece, token_id in json.loads(self._definition)["model"][
                "vocab"
            ].items()
            if token_id not in self._added
        } | {token_id: content.encode() for token_id, content in self._added.items()}
        return [
            pieces_by_id.get(token_id, b"") for token_id in range(max(pieces_by_id) + 1)
        ]

    @cached_property
    def _merger(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    scratch: Scratch,
    misses: Accumulator | None = None,
) -> DataFrame:
    """Add the token ``ids`` of each full text to ``docs``. Null or empty texts get an empty array.

    Special tokens that appear in a text are encoded, but none are inserted. An existing ``ids``
    column is replaced, and empty input gives empty output. ``docs`` is scanned twice. If its
    partitioning changes between scans, each task encodes the words missing from its lookup table.
    Tasks fail if the table has been deleted.

    Args:
        misses: counts the words not found in a task's subset of the lookup table.
    """
    spark = docs.sparkSession
    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)
    words = vocabulary.words(text_or_empty())
    table_url = scratch.new_url()

    @F.arrow_udf("array<int>")
    def encode_words(distinct_words: pa.Array) -> pa.Array:
        return vocabulary_bc.value.encode_words(distinct_words)

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        word_table = None
        for split_texts in batches:
            if word_table is None:
                word_table = _load_partition_words(
                    table_url, TaskContext.get().partitionId()
                )
            ids, miss_count = _join_by_position(
                split_texts, word_table, vocabulary_bc.value
            )
            if misses is not None:
                misses.add(miss_count)
            yield ids

    word_usage_df = scratch.keep(
        docs.select(F.spark_partition_id().alias("partition"), "text")
        .selectExpr(
            f"int(partition DIV {_GROUP_SIZE}) AS group",
            f"shiftleft(1, partition % {_GROUP_SIZE}) AS user",
            "text",
        )
        .select("group", "user", F.explode(words).alias("word"))
        .groupBy("group", "word")
        .agg(F.bit_or("user").alias("users"))
    )
    # BPE is expensive relative to the data size, so pin the partition count to prevent coalescing.
    by_word_df = word_usage_df.repartition(shuffle_partitions(spark), "word")
    encoded_df = (
        by_word_df.select("word").distinct().withColumn("ids", encode_words("word"))
    )
    lookup_df = by_word_df.join(encoded_df, "word").hint("rebalance", "group")
    lookup_df.write.parquet(table_url, partitionBy="group", compression="zstd")
    return with_fields(docs, F.struct(encode_texts(words).alias("ids")))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` text column.

    The id-to-piece table has a fixed size, so it is sent to every task for a map-side lookup.
    Unknown ids are skipped, invalid UTF-8 becomes U+FFFD, and null ``ids`` decode to null.
    """
    base64_pieces = [base64.b64encode(piece).decode() for piece in vocabulary.pieces()]
    pieces = constant_array(base64_pieces, "binary").cast("array<string>")
    text = F.array_join(
        F.transform("ids", lambda token_id: F.get(pieces, token_id)), ""
    )
    return with_fields(encoded_df, F.struct(F.make_valid_utf8(text).alias("decoded")))


def _load_partition_words(table_url: str, partition_id: int) -> pa.Table:
    group, bit = divmod(partition_id, _GROUP_SIZE)
    fs, table_path = resolve_filesystem(table_url)
    if fs.get_file_info(table_path).type == FileType.NotFound:
        raise FileNotFoundError(f"this task cannot find the word table {table_url}")
    batches = []
    for file in fs.get_file_info(
        FileSelector(f"{table_path}/group={group}", allow_not_found=True)
    ):
        if file.extension == "parquet":
            with pq.ParquetFile(file.path, filesystem=fs) as reader:
                for batch in reader.iter_batches(use_threads=False):
                    partition_rows = batch.filter(
                        batch["users"].to_numpy() >> bit & 1 == 1
                    )
                    batches.append(
                        partition_rows.select(_TABLE_SCHEMA.names).cast(_TABLE_SCHEMA)
                    )
    return pa.Table.from_batches(batches, _TABLE_SCHEMA).combine_chunks()


def _join_by_position(
    split_texts: pa.Array, word_table: pa.Table, vocabulary: Vocabulary
) -> tuple[pa.Array, int]:
    """Return each text's token ids in word order, and the number of lookup misses."""
    words = split_texts.flatten().cast(pa.string())
    row_indices = pc.index_in(words, word_table["word"])
    if miss_count := row_indices.null_count:
        missing = words.filter(row_indices.is_null()).unique()
        new_rows = pa.table(
            [missing, vocabulary.encode_words(missing)], schema=_TABLE_SCHEMA
        )
        word_table = pa.concat_tables([word_table, new_rows])
        row_indices = pc.index_in(words, word_table["word"])
    ids = word_table["ids"].take(row_indices).combine_chunks()
    word_bounds = arrays.lengths_to_bounds(split_texts.value_lengths().to_numpy())
    return (
        arrays.list_array(ids.values, ids.offsets.to_numpy()[word_bounds]),
        miss_count,
    )
