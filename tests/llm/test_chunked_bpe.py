import base64
import os
import random
import re
import struct
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermesh.llm import arrays, chunked_bpe
from ordermesh.llm.plans import MULTILINGUAL_RANKS
from ordermesh.llm.pretokens import SPLIT_PATTERN
from ordermesh.llm.ranks import Ranks
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    assert_rows,
    edge_case_rows,
    generate_text,
)

FRAGMENTS = [
    *"''  \n\tsStrevmld7.#é漢😀²\x00\x1c\x85\u00a0\u2003\u0301\uffff",
    "'ll",
    " '",
    "word",
]


def read_ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS).read_text().splitlines()
    )
    return {base64.b64decode(line.split()[0]): int(line.split()[1]) for line in lines}


def build_reference_encoding(pattern=SPLIT_PATTERN):
    ranks = read_ranks()
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return Ranks.load(MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def library():
    return build_reference_encoding()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_pretokens_match_split_pattern(ranks, texts):
    data, bounds = arrays.pack_texts(pa.array(texts))
    offsets = [*np.flatnonzero(ranks.splitter.starts(data, bounds)), len(data)]
    expected = [match for text in texts for match in regex.findall(SPLIT_PATTERN, text)]
    assert [data[start:stop].decode() for start, stop in pairwise(offsets)] == expected


def test_character_classes_match_reference_across_unicode_planes(ranks, library):
    code_points = [cp for cp in range(0, 0x34000, 7) if not 0xD800 <= cp < 0xE000]
    text = "".join(f"{chr(cp)}'s " for cp in code_points)
    packed = arrays.pack_texts(pa.array([text]))
    [ids] = ranks.encode(*packed, ranks.splitter.starts(*packed)).to_pylist()
    assert ids == library.encode_ordinary(text)


def test_edge_case_rows_match_reference_and_round_trip(
    docs_of, scratch, ranks, library
):
    rows = [
        *edge_case_rows(),
        (1, "<|endoftext|> is text"),
        *[(None, generate_text(2, 20_000))] * 2,
    ]
    docs = docs_of(rows, [*CONFLICTING_COLUMNS, "IDS", "decoded", "data", "offset"])
    result = scratch.keep(
        chunked_bpe.decode(chunked_bpe.encode(docs, ranks, scratch), ranks)
    )
    expected = [
        (n, text, library.encode_ordinary(text or ""), (text or "").encode())
        for n, text in rows
    ]
    assert_rows(result.select("doc_id", "text", "ids", "decoded"), expected)
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize(("chunk_bytes", "overlap"), [(7, 7), (31, 16)])
def test_chunk_boundaries_do_not_affect_ids(
    docs_of, scratch, ranks, library, chunk_bytes, overlap
):
    rng = random.Random(chunk_bytes)
    texts = [
        "".join(
            part * rng.choice([1] * 12 + [2, 40])
            for part in rng.choices(FRAGMENTS, k=size)
        )
        for size in range(300)
    ]
    encoded = chunked_bpe.encode(
        docs_of(enumerate(texts)), ranks, scratch, chunk_bytes, overlap
    )
    assert_rows(encoded.drop("text"), enumerate(map(library.encode_ordinary, texts)))


def test_merges_only_chunks_without_shared_boundary(spark, docs_of, scratch, ranks):
    text = "ab " * 100 + "x" * 230 + " ab" * 100
    chunks = chunked_bpe.chunk_texts(docs_of([(1, text), (2, text)]), 100, 20)
    aligned = chunked_bpe.align_chunks(
        chunks, spark.sparkContext.broadcast(ranks), 20, scratch
    )
    spans = sorted(
        aligned.selectExpr("offset", "offset + first", "offset + last").collect()
    )
    assert [offset for offset, _, _ in spans] == [0, 100, 200, 600, 700, 800]
    assert [start for _, start, _ in spans] == [0] + [stop for _, _, stop in spans[:-1]]
    assert spans[-1][2] == len(text)


class DigitTripletSplitter:
    """Split digits into triplets, so chunks of a long number can agree on incorrect boundaries."""

    pattern = "[0-9]{1,3}|[^0-9]"

    def starts(self, data, bounds):
        starts = np.zeros(len(data), bool)
        for start, stop in pairwise(bounds):
            matches = re.compile(self.pattern.encode()).finditer(data, start, stop)
            starts[[match.start() for match in matches]] = True
        return starts


def test_misaligned_chunks_are_merged_to_end_of_text(docs_of, scratch):
    text = "a b c d e f g h i j k l m n o p q r" + "1234567890" * 40
    ranks = Ranks(read_ranks(), DigitTripletSplitter())
    [row] = chunked_bpe.encode(docs_of([(1, text)]), ranks, scratch, 18, 15).collect()
    assert row.ids == build_reference_encoding(
        DigitTripletSplitter.pattern
    ).encode_ordinary(text)


def test_decoding_concatenates_raw_bytes(spark, ranks, library):
    lead_byte_id = library.encode_single_token("é".encode()[:1])
    id_lists = [[lead_byte_id], [lead_byte_id, -1, None, 10**6, lead_byte_id], [], None]
    encoded = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    assert_rows(
        chunked_bpe.decode(encoded, ranks),
        zip(id_lists, [b"\xc3", b"\xc3\xc3", b"", None]),
    )


def test_token_files_are_little_endian(spark, ranks):
    packed = (
        spark.range(1)
        .select(chunked_bpe.to_token_bytes(F.lit([1, 50_255]), ranks))
        .first()[0]
    )
    assert packed == struct.pack("<2I", 1, 50_255)


def test_empty_input_returns_no_rows(docs_of, scratch, ranks):
    encoded = chunked_bpe.encode(docs_of([]), ranks, scratch)
    assert chunked_bpe.decode(encoded, ranks).collect() == []


def test_rejects_invalid_parameters(docs_of, scratch, ranks):
    with pytest.raises(ValueError, match="overlap"):
        chunked_bpe.encode(docs_of([]), ranks, scratch, chunk_bytes=8, overlap=9)
    with pytest.raises(ValueError, match="every byte"):
        Ranks({b"a": 0})
