import random
from itertools import combinations

import pytest

from ordermesh.llm import near_duplicates, shingles
from ordermesh.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    assert_rows,
    edge_case_rows,
    generate_text,
    split_words,
)


def build_shingle_sets(rows, width=5):
    return [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (split_words(text) for _, text in rows)
    ]


def reference_duplicate_groups(rows, width=5, percent=80):
    sets = build_shingle_sets(rows, width)
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    labeled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            len(shingle_set),
            min((n for other, n in labeled_ids if other == label), default=None),
        )
        for (doc_id, _), shingle_set, label in zip(rows, sets, labels)
    ]


def make_near_duplicates(count):
    """Generate texts by editing earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(1)
    texts = [
        generate_text(seed, 30 + 25 * seed).split() + generate_text(99, 25).split()
        for seed in range(5)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 3)] = [f"w{rng.randrange(4)}"]
        texts.append(words)
    return list(zip(rng.sample(range(count), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "percent", "orders"), [(5, 80, 3), (5, 90, 1), (2, 93, 5)]
)
def test_groups_match_all_pairs_reference(docs_of, scratch, width, percent, orders):
    rows = make_near_duplicates(300) + edge_case_rows()
    result = near_duplicate_groups(
        docs_of(rows, CONFLICTING_COLUMNS), scratch, width, percent, orders
    )
    assert_rows(result, reference_duplicate_groups(rows, width, percent))


@pytest.mark.parametrize("all_links", [False, True])
def test_links_meet_threshold_and_span_each_component(docs_of, scratch, all_links):
    rows = [*make_near_duplicates(200), (200, None), (201, "alone")]
    members, links = near_duplicates.near_duplicate_links(
        docs_of(rows), scratch, all_links=all_links
    )
    assert_rows(members.drop("set_id"), reference_duplicate_groups(rows))
    by_id = {row.doc_id: row for row in members.collect()}
    sets = {
        by_id[doc_id].set_id: shingle_set
        for (doc_id, _), shingle_set in zip(rows, build_shingle_sets(rows))
    }
    similar_pairs = {
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    edges = [tuple(link) for link in links.collect()]
    assert len(edges) == len(set(edges))
    assert (set(edges) == similar_pairs) if all_links else (set(edges) <= similar_pairs)

    labels = {set_id: set_id for set_id in sets}
    for a, b in edges:
        labels = {
            key: labels[a] if label == labels[b] else label
            for key, label in labels.items()
        }
    assert len(set(labels.values())) == len(
        {row.component_id for row in by_id.values()}
    )


def test_hot_shingle_skew_handling_preserves_results(docs_of, scratch, monkeypatch):
    monkeypatch.setattr(shingles, "HOT_COUNT", 5)
    monkeypatch.setattr(shingles, "MAX_HOT_SHINGLES", 200)
    rows = make_near_duplicates(200) * 2
    assert_rows(
        near_duplicate_groups(docs_of(rows), scratch), reference_duplicate_groups(rows)
    )


def test_similarity_threshold_is_inclusive(docs_of, scratch):
    rows = [
        (1, "a b c d e f g h"),
        (2, "a b c d e f g h i"),
        (3, "k l m n o p q"),
        (4, "k l m n o p q r"),
    ]
    expected = [(1, 4, 1), (2, 5, 1), (3, 3, 3), (4, 4, 4)]
    assert_rows(near_duplicate_groups(docs_of(rows), scratch), expected)


def test_large_group_avoids_all_pairs_comparison(docs_of, scratch, monkeypatch):
    original_verify = near_duplicates._verified
    candidate_counts = []

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    words = generate_text(1, 150).split()
    rows = [
        (n, " ".join([*words[: n % 150], f"v{n}", *words[n % 150 + 1 :]]))
        for n in range(600)
    ]
    groups = near_duplicate_groups(docs_of(rows), scratch)
    assert groups.filter("component_id = 0").count() == 600
    assert sum(candidate_counts) < 5 * 600


def test_each_prefix_filter_prunes_pairs_before_fetching_full_sets(
    docs_of, scratch, monkeypatch
):
    rng = random.Random(4)
    texts = [
        " ".join(generate_text(n, 40) for n in rng.sample(range(30), 6))
        for _ in range(150)
    ]
    original_filter = near_duplicates._passing
    calls = []

    def filter_spy(pairs, sets, *args):
        calls.append((pairs, sets))
        return original_filter(pairs, sets, *args)

    monkeypatch.setattr(near_duplicates, "_passing", filter_spy)
    near_duplicates._find_similar_sets(docs_of(enumerate(texts)), scratch, 5, 80, 3)
    (candidates, sets), (final_candidates, _) = calls[-2:]
    pruned = (
        near_duplicates._apply_prefix_filters(range(1, n), candidates, sets)
        for n in (1, 2, 3)
    )
    pair_counts = [pairs.count() for pairs in pruned]
    assert pair_counts[0] > pair_counts[1] > pair_counts[2] == final_candidates.count()


def test_deduplication_keeps_one_complete_row_per_group(docs_of, scratch):
    text = generate_text(1, 100)
    rows = [
        (None, text),
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (3, "other"),
    ]
    empty_text_rows = [(7, None), (8, None), (9, "")]
    deduped = drop_near_duplicates(
        docs_of([*rows, *empty_text_rows, (None, "alone")], CONFLICTING_COLUMNS),
        scratch,
    )
    assert_rows(
        deduped.select("doc_id", "text"), [*rows[3:], *empty_text_rows, (None, "alone")]
    )
    assert_extra_columns_preserved(deduped)


def test_empty_input_returns_no_rows(docs_of, scratch):
    assert near_duplicate_groups(docs_of([]), scratch).collect() == []
