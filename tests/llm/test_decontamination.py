import random

import pytest

from ordermesh.llm import decontamination
from ordermesh.llm.automaton import Item, SuffixAutomaton
from ordermesh.llm.decontamination import decontaminate, find_contamination
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    assert_rows,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.inspection import files_of, count_scanned_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_contamination(rows, items, window):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text, WORD_PATTERN)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = split_words(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), contaminated


@pytest.fixture
def benchmark_of(docs_of):
    return lambda items: docs_of(items, ["words", "window"]).withColumnRenamed(
        "doc_id", "item_id"
    )


def test_automaton_finds_all_windows_and_longest_match():
    rng = random.Random(0)

    def random_text(max_length):
        return "".join(rng.choices("abc", k=rng.randint(1, max_length)))

    for _ in range(300):
        texts, stream = [random_text(9) for _ in range(4)], random_text(40)
        items = [
            Item(str(n), text.encode(), min(4, len(text)))
            for n, text in enumerate(texts)
        ]
        automaton = SuffixAutomaton(items)
        matches = set()
        for end, window, longest_match in automaton.matches(stream.encode()):
            matches |= {(end, name) for name in automaton.items_with([window])}
            assert longest_match == max(
                n for n in range(end + 1) if stream[end - n : end] in " ".join(texts)
            )
        assert matches == {
            (end, item.name)
            for item, text in zip(items, texts)
            for end in range(item.window, len(stream) + 1)
            if stream[end - item.window : end] in text
        }


@pytest.mark.parametrize(("window", "block_words"), [(13, 100_000), (6, 1_200)])
def test_contamination_matches_brute_force_ngram_lookup(
    docs_of, benchmark_of, scratch, window, block_words
):
    rng = random.Random(2)

    def random_text(num_words):
        return " ".join(rng.choices(["A", "a,", "b", "é-b"], k=num_words))

    long_item = generate_text(5, 2_500)
    items = [(n, random_text(rng.randint(4, 30))) for n in range(25)]
    items += [
        (30, long_item),
        (30, "one"),
        (31, None),
        (32, "?!"),
        (None, generate_text(9010, 30)),
        items[0],
    ]
    rows = (
        [(n, random_text(rng.randint(1, 300))) for n in range(60)]
        + edge_case_rows()
        + [(70, long_item)]
    )
    docs = docs_of(rows, [*CONFLICTING_COLUMNS, "spans"])
    result = find_contamination(
        docs, benchmark_of(items), scratch, window, block_words=block_words
    )
    assert_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        reference_contamination(rows, items, window),
    )
    assert_extra_columns_preserved(result)


def test_multiple_blocks_use_one_scan_and_long_items_match_in_full(
    docs_of, benchmark_of, scratch, monkeypatch
):
    monkeypatch.setattr(decontamination, "RESIDENT_BLOCKS", 2)
    items = [(n, generate_text(n, 100)) for n in range(60)] + [
        (60, generate_text(60, 3_000))
    ]
    rows = [(n, f"{generate_text(n + 100, 5)} {text}") for n, text in items[::3]]
    docs = scratch.keep(docs_of(rows))
    result = find_contamination(docs, benchmark_of(items), scratch, block_words=1_000)
    assert files_of(result) == files_of(docs) and count_scanned_rows(result) == len(
        rows
    )
    assert_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        reference_contamination(rows, items, 13),
    )
    assert max(row.longest_match for row in result.collect()) == 3_000


def test_matches_passage_regardless_of_surrounding_words(
    docs_of, benchmark_of, scratch
):
    passage = generate_text(1, 13)
    docs = docs_of((n, f"x{n} {passage} y{n} z{n} alone x{n}") for n in range(500))
    result = find_contamination(
        docs, benchmark_of([(1, passage), (2, "alone")]), scratch
    )
    assert result.select("n_hit", "item_ids").distinct().collect() == [(14, ["1", "2"])]


def test_drops_contaminated_docs_and_removes_spans_from_others(
    docs_of, benchmark_of, scratch
):
    filler = " ".join(["Über"] * 57)
    rows = [
        (1, f"{filler} (What, is LOVE)"),
        (2, f"{filler} (What, is LOVE) x"),
        (3, "what is"),
        (4, None),
    ]
    cleaned = decontaminate(
        docs_of(rows, CONFLICTING_COLUMNS),
        benchmark_of([(1, "What is love?")]),
        scratch,
    )
    assert_rows(cleaned.select("doc_id", "text"), [(2, f"{filler} () x"), *rows[2:]])
    assert_extra_columns_preserved(cleaned)


def test_item_percent_allows_partial_match_of_short_item(
    docs_of, benchmark_of, scratch
):
    docs = docs_of([(1, "x b c d x"), (2, "a b x")])
    items = benchmark_of([(1, "a b c d")])
    result = find_contamination(docs, items, scratch, item_percent=75)
    assert_rows(
        result.select("doc_id", "n_hit", "longest_match"), [(1, 3, 3), (2, 0, 0)]
    )


def test_empty_tables(docs_of, benchmark_of, scratch):
    assert decontaminate(docs_of([(1, "a")]), benchmark_of([]), scratch).collect() == [
        (1, "a")
    ]
    assert decontaminate(docs_of([]), benchmark_of([(1, "a")]), scratch).collect() == []
