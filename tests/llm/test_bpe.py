import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermesh.llm import bpe
from ordermesh.llm.plans import VOCABULARY
from ordermesh.sources.scratch import Scratch
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    assert_rows,
    edge_case_rows,
)
from tests.support.inspection import executed_plan

FRAGMENTS = [
    *"a Z é 7 ² Ⅷ . ' 's 'S 'll 't < | > 😀 漢 \u0301 \x00 \ufeff \u200b".split(),
    *"the <|endoftext|> <|endof".split(),
    *"  \n\t\r\x0b\x1c\x85\xa0\u180e\u2028\u3000",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(VOCABULARY)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def reference_encode(tokenizer, rows):
    for doc_id, text in rows:
        yield doc_id, tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids, text or ""


def make_edge_case_rows(count):
    rng = random.Random(3)
    return [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25)))) for n in range(count)
    ]


def test_encoding_matches_reference_and_round_trips(
    docs_of, scratch, vocabulary, library
):
    rows = (
        make_edge_case_rows(3_000)
        + edge_case_rows()
        + [(1, " " * 50_000 + "!" * 50_000 + "1" * 50_000)]
    )
    docs = docs_of(rows, [*CONFLICTING_COLUMNS, "ids", "decoded"])
    decoded = bpe.decode(bpe.encode(docs, vocabulary, scratch), vocabulary)
    assert_rows(
        decoded.select("doc_id", "ids", "decoded"), reference_encode(library, rows)
    )
    assert_extra_columns_preserved(decoded)
    assert "hashpartitioning" not in executed_plan(decoded.select(F.size("ids")))


def test_characters_unknown_to_jvm_match_reference(
    docs_of, scratch, vocabulary, library
):
    # Letters, digits and an emoji from Unicode 14 and 15, plus an unassigned code point.
    new_chars = "\u0870\u9ffd\U00031350\U00016ac0\U00011f50\U0001fae0\u0378"
    rng = random.Random(6)
    fragments = [*new_chars * 2, *FRAGMENTS]
    rows = [(n, "".join(rng.choices(fragments, k=12))) for n in range(2_000)]
    decoded = bpe.decode(bpe.encode(docs_of(rows), vocabulary, scratch), vocabulary)
    assert_rows(
        decoded.select("doc_id", "ids", "decoded"), reference_encode(library, rows)
    )


def test_each_partition_loads_only_its_own_words(
    spark, scratch, vocabulary, monkeypatch
):
    table_url = scratch.new_url()
    monkeypatch.setattr(scratch, "new_url", lambda: table_url)
    docs = spark.range(20, numPartitions=20).selectExpr(
        "concat('hot hot ', id) AS text"
    )
    bpe.encode(docs, vocabulary, scratch)
    for partition in (0, 15, 16, 19):
        words = bpe._load_partition_words(table_url, partition)["word"].to_pylist()
        assert sorted(words) == [f" {partition}", " hot", "hot"]


def test_repartitioning_between_passes_preserves_results(
    docs_of, scratch, vocabulary, library
):
    rows = make_edge_case_rows(200)
    decoded = bpe.decode(
        bpe.encode(docs_of(rows), vocabulary, scratch), vocabulary
    ).coalesce(1)
    assert_rows(
        decoded.select("doc_id", "ids", "decoded"), reference_encode(library, rows)
    )


def test_counts_lookup_misses_and_raises_on_missing_word_table(
    spark, docs_of, vocabulary
):
    misses = spark.sparkContext.accumulator(0)
    with Scratch(spark) as scratch:
        encoded = bpe.encode(
            docs_of(make_edge_case_rows(200)), vocabulary, scratch, misses
        )
        encoded.collect()
        assert misses.value == 0
        encoded.coalesce(1).collect()
        assert misses.value > 0
    with pytest.raises(Exception, match="cannot find the word table"):
        encoded.select("ids").collect()


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(4)
    id_lists = [rng.choices([*range(90, 260), 50_256, 60_000], k=8) for _ in range(300)]
    decoded = bpe.decode(
        spark.createDataFrame(zip([*id_lists, None]), "ids array<int>"), vocabulary
    )
    expected = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in id_lists
    ]
    assert_rows(decoded, [*expected, (None, None)])


def test_handles_empty_input_and_null_text(docs_of, scratch, vocabulary):
    assert bpe.encode(docs_of([]), vocabulary, scratch).collect() == []
    assert bpe.encode(docs_of([(1, None)]), vocabulary, scratch).collect() == [
        (1, None, [])
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        bpe.Vocabulary.load("word_bpe_49k.json")
