import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermesh.llm import filter_audit
from ordermesh.llm.decision_diagram import DecisionDiagram, adjacent_swaps
from ordermesh.llm.filter_audit import CorpusFilter, audit_filters
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    assert_rows,
    edge_case_rows,
    generate_text,
)

FILTER_NAMES = ("short", "repetitive", "shouting", "symbols", "copy")


def make_filters():
    conditions = [
        filter_audit.too_short(10),
        filter_audit.repetitive(80),
        filter_audit.shouting(10),
        filter_audit.contains_pattern("[#|]"),
        CorpusFilter.EXACT_COPY,
    ]
    return dict(zip(FILTER_NAMES, conditions))


def reference_failures(rows):
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier_texts = [
            other or ""
            for n, other, _ in rows
            if None not in (n, doc_id) and n < doc_id
        ]
        failure_flags = [
            len(words) < 10,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "#" in text or "|" in text,
            text in earlier_texts,
        ]
        yield {name for name, fails in zip(FILTER_NAMES, failure_flags) if fails}


def reference_audit(rows, watched_ids):
    """Compute the expected audit rows by applying the filters sequentially in every order."""
    evaluated = [
        (n, lang or "", failed)
        for (n, _, lang), failed in zip(rows, reference_failures(rows))
    ]
    steps, shapley = [], Counter()
    for group_key in {group_key for _, group_key, _ in evaluated}:
        members = [(n, failed) for n, lang, failed in evaluated if lang == group_key]
        for order in permutations(FILTER_NAMES):
            remaining = members
            for step, name in enumerate(order, 1):
                removed = [n for n, failed in remaining if name in failed]
                remaining = [
                    (n, failed) for n, failed in remaining if name not in failed
                ]
                num_redundant = sum(name in failed for _, failed in members) - len(
                    removed
                )
                num_unique = sum(failed == {name} for _, failed in members)
                num_watched_removed = sum(n in watched_ids for n in removed)
                counts = (
                    len(remaining),
                    len(removed),
                    num_redundant,
                    num_unique,
                    num_watched_removed,
                )
                steps.append((group_key, list(order), step, name, *counts))
                shapley[group_key, name] += len(removed)
    return [(*step, shapley[step[0], step[3]]) for step in steps]


def test_audit_matches_sequential_filtering_in_every_order(spark, scratch):
    rng = random.Random(5)
    suffixes = ["", "", " ba" * 9, " LOUD" * 4, " #", " a|b"]
    texts = [
        generate_text(rng.randrange(25), rng.choice([3, 9, 10, 30]))
        + "".join(rng.sample(suffixes, 2))
        for _ in range(300)
    ]
    boundary_texts = [
        "a b c d e f g h a b",
        "a b c d e f g a b c",
        "Abcdefghi😀",
        "Abcdefgh😀",
    ]
    langs = ["en", "de", "", None]
    rows = [
        (*row, rng.choice(langs))
        for row in [*enumerate(texts + boundary_texts), *edge_case_rows()]
    ]
    rows.append((9100, generate_text(9100, 20), "alone"))
    table = pa.table(list(zip(*rows)), ["doc_id", "text", "lang"])
    extra_cols = [*CONFLICTING_COLUMNS, "part", "mask", "first", "counts"]
    docs = spark.createDataFrame(table).select(
        "*", *(F.lit(name).alias(name) for name in extra_cols)
    )
    good_ids = [*range(0, 300, 3), 3, 9007, 123456]
    labels = spark.createDataFrame(pa.table({"doc_id": [*good_ids, None]}))

    result = audit_filters(docs, make_filters(), scratch, watched={"good_lost": labels})
    assert_rows(result, reference_audit(rows, set(good_ids)))


def test_null_condition_passes_filter(docs_of, scratch):
    docs = docs_of([(1, "a"), (2, None), (3, "b")], ["lang"])
    result = audit_filters(docs, {"is_a": F.col("text") == "a"}, scratch)
    assert_rows(result, [("lang", ["is_a"], 1, "is_a", 2, 1, 0, 1, 1)])


def test_empty_input_returns_no_rows(docs_of, scratch):
    assert audit_filters(docs_of([], ["lang"]), make_filters(), scratch).collect() == []


@pytest.mark.parametrize("size", [0, filter_audit.MAX_FILTERS + 1])
def test_rejects_invalid_filter_count(docs_of, scratch, size):
    with pytest.raises(ValueError, match="filters"):
        audit_filters(docs_of([]), {str(n): F.lit(True) for n in range(size)}, scratch)


@pytest.mark.parametrize("tests", range(1, 7))
def test_adjacent_swaps_cover_all_permutations(tests):
    rng = random.Random(tests)
    counts = {rng.randrange(1 << tests): (rng.randrange(3), 1) for _ in range(20)}
    diagram = DecisionDiagram(counts, tests)
    orders = [tuple(diagram.order)]
    for level in adjacent_swaps(tests):
        diagram.swap(level)
        orders.append(tuple(diagram.order))
        passed_mask = 0
        for test_index, pass_counts, _ in diagram.all_pass_path():
            passed_mask |= 1 << test_index
            assert pass_counts[0] == sum(
                n for mask, (n, _) in counts.items() if not mask & passed_mask
            )
    assert sorted(orders) == list(permutations(range(tests)))


def test_swaps_preserve_node_sharing():
    diagram = DecisionDiagram({0b00100101: (7,)}, 8)
    for level in [*range(7), 3, 2]:
        diagram.swap(level)
        assert diagram.size == 1 + 2 * 8


@pytest.mark.parametrize(
    "costs", [{}, {"a": 9, "b": 2, "c": 4}, dict.fromkeys("abcd", 0)]
)
def test_cheapest_order_matches_brute_force(docs_of, scratch, costs):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["ab", "a", "a", "c", "d", "", ""], k=2)) for _ in range(80)
    ]

    def compute_cost(order):
        remaining, total_cost = texts, 0
        for letter in order:
            total_cost += costs.get(letter, 1) * len(remaining)
            remaining = [text for text in remaining if letter not in text]
        return total_cost

    filters = {letter: filter_audit.contains_pattern(letter) for letter in "abcd"}
    steps = audit_filters(docs_of(enumerate(texts), ["lang"]), filters, scratch)
    best, *_, worst = sorted(permutations("abcd"), key=compute_cost)
    expected = [("lang", list(best), compute_cost(best), compute_cost(worst))]
    assert (
        list(map(tuple, filter_audit.cheapest_orders(steps, costs).collect()))
        == expected
    )
    assert filter_audit.cheapest_orders(steps.limit(0), costs).collect() == []
