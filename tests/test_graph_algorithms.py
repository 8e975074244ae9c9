"""Compare the iterative graph algorithms with brute-force Python reference implementations."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ordermesh.frames import literal_dataframe
from ordermesh.operators.graph import circles, pagerank
from ordermesh.plans import graph_reports
from ordermesh.sources.inputs import read_graph
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.made_up import edges, nodes, read_folder


def get_edge_pairs(datasets: dict, *rel_types: str) -> set[tuple[int, int]]:
    return {
        (e["src"], e["dst"])
        for e in datasets["graph_edges"]
        if e["rel_type"] in rel_types
    }


def get_classmate_neighbourhoods(datasets: dict) -> dict[int, set[int]]:
    """Map each student to their closed neighbourhood: the student and their classmates."""
    groups = defaultdict(set)
    for student, group in get_edge_pairs(datasets, "attends"):
        groups[group].add(student)
    students = [
        node["node_id"]
        for node in datasets["graph_nodes"]
        if node["label"] == "student"
    ]
    neighbourhoods = {student: {student} for student in students}
    for members in groups.values():
        for student in members:
            neighbourhoods[student] |= members
    return neighbourhoods


def bfs_distances(source: int, neighbours: dict[int, set[int]]) -> dict[int, int]:
    hops, frontier, distance = {}, {source}, 0
    while frontier:
        hops |= dict.fromkeys(frontier, distance)
        frontier = (
            set().union(*(neighbours[student] for student in frontier)) - hops.keys()
        )
        distance += 1
    return hops


def with_community_sizes(labels: dict[int, int]) -> list[tuple[int, int, int]]:
    sizes = Counter(labels.values())
    return [(student, label, sizes[label]) for student, label in labels.items()]


@pytest.fixture(scope="module")
def sparse_folder(folder_of) -> str:
    """Write a sparse graph with many small components, long chains and randomly ordered ids."""
    rng = random.Random(3)
    students = rng.sample(range(-1000, 1000), 250)
    attends = [(rng.choice(students), 5000 + i // 2) for i in range(280)]
    return folder_of(
        graph_nodes=nodes("student", *students),
        graph_units=nodes("programme", 9000, 9001, name="Informatics"),
        graph_edges=edges("attends", *attends)
        + edges(
            "studies", *((student, 9000 + student % 2) for student in students[:12])
        ),
    )


@pytest.fixture(params=["sample", "messy_folder", "sparse_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_connected_components_match_reference_bfs(spark, folder):
    neighbours = get_classmate_neighbourhoods(read_folder(folder))
    expected = with_community_sizes(
        {student: min(bfs_distances(student, neighbours)) for student in neighbours}
    )
    assert_same_rows(graph_reports.classmate_components(spark, folder), expected)


def test_connected_components_converge_in_few_iterations_on_long_chain(spark, scratch):
    labels_df = circles.connected_components(
        spark.range(5000).selectExpr("id", "id + 1"), scratch
    )
    assert [
        size for _, size in collect_sorted_rows(labels_df.groupBy("label").count())
    ] == [5001]
    checkpoint_dirs = {file.rpartition("/")[0] for file in labels_df.inputFiles()}
    assert len(checkpoint_dirs) < 25


def test_distances_match_reference_bfs_from_each_source(spark, folder):
    datasets = read_folder(folder)
    neighbours = get_classmate_neighbourhoods(datasets)
    programme_ids = {
        unit["node_id"]
        for unit in datasets["graph_units"]
        if unit["name"] == "Informatics"
    }
    distances = defaultdict(list)
    for source in {
        student
        for student, unit in get_edge_pairs(datasets, "studies")
        if unit in programme_ids
    }:
        for student, hops in bfs_distances(source, neighbours).items():
            distances[student].append((hops, source))
    expected = [
        (student, *min(distances[student], default=(None, None)))
        for student in neighbours
    ]
    assert_same_rows(graph_reports.classmate_distance(spark, folder), expected)


def test_classmate_distances_deduplicates_sources(spark, graph_of, scratch):
    graph = graph_of(nodes("student", 1, 2), edges("attends", (1, 9), (2, 9)))
    sources_df = literal_dataframe(spark, [(1,), (1,)], "id long")
    assert collect_sorted_rows(
        circles.classmate_distances(graph, sources_df, scratch)
    ) == [(1, 0, 1), (2, 1, 1)]


def test_each_hop_joins_only_unvisited_groups(spark, graph_of, scratch, monkeypatch):
    original_advance, row_counts = scratch.advance, []

    def advance_and_record_count(previous_df, df):
        checkpointed_df = original_advance(previous_df, df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(scratch, "advance", advance_and_record_count)
    graph = graph_of(
        nodes("student", 1, 2, 3), edges("attends", (1, 8), (2, 8), (2, 9), (3, 9))
    )
    actual_df = circles.classmate_distances(
        graph, literal_dataframe(spark, [(1,)], "id long"), scratch
    )
    assert collect_sorted_rows(actual_df) == [(1, 0, 1), (2, 1, 1), (3, 2, 1)]
    assert row_counts == [4, 2, 0]


@pytest.mark.parametrize("passes", [1, 3])
def test_communities_match_reference_label_propagation(
    spark, sparse_folder, scratch, passes
):
    neighbours = get_classmate_neighbourhoods(read_folder(sparse_folder))
    labels = {student: student for student in neighbours}
    for _ in range(passes):
        votes = {
            student: Counter(map(labels.get, neighbours[student])) for student in labels
        }
        labels = {
            student: max(sorted(counts), key=counts.get)
            for student, counts in votes.items()
        }
    actual_df = circles.classmate_communities(
        read_graph(spark, sparse_folder), scratch, passes
    )
    assert_same_rows(actual_df, with_community_sizes(labels))


def test_label_propagation_handles_large_group_without_join_explosion(
    graph_of, scratch
):
    students = range(100_000)
    graph = graph_of(
        nodes("student", *students),
        edges("attends", *((student, -1) for student in students[1:])),
        edges("attends", *((student, -2 - student // 2) for student in students)),
    )
    communities_df = circles.classmate_communities(graph, scratch, passes=2)
    assert collect_sorted_rows(
        communities_df.groupBy("community").agg(F.max("size"))
    ) == [(0, 1), (1, 99_999)]


@pytest.mark.parametrize(
    ("passes", "links_per_shard", "stray_link"),
    [(20, 1000, False), (3, 2, False), (4, 2, True)],
)
def test_pagerank_matches_reference_power_iteration(
    graph_of, messy_rows, scratch, passes, links_per_shard, stray_link
):
    books = [
        node["node_id"] for node in messy_rows["graph_nodes"] if node["label"] == "book"
    ]
    edge_rows = messy_rows["graph_edges"] + (
        edges("borrowed", books[:2]) if stray_link else []
    )
    neighbours = defaultdict(set)
    for src, dst in get_edge_pairs(
        {"graph_edges": edge_rows}, "borrowed", "wrote", "recommended_for"
    ):
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(passes):
        contributions = {
            node: scores[node] / len(neighbours[node]) for node in neighbours
        }
        scores = {
            node: 0.15 + 0.85 * sum(map(contributions.get, neighbours[node]))
            for node in neighbours
        }

    graph = graph_of(messy_rows["graph_nodes"], edge_rows)
    actual_df = pagerank.book_pagerank(graph, scratch, passes, links_per_shard).drop(
        "title"
    )
    assert_same_rows(
        actual_df,
        [(book, len(neighbours[book]), scores.get(book, 0.15)) for book in books],
    )
