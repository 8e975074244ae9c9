import datetime as dt
import math
from collections import Counter
from statistics import mean

from ordermesh.model.graph import GRADES
from ordermesh.operators.graph import generate
from ordermesh.plans import graph_building
from ordermesh.sources.inputs import read_graph
from tests.support.compare import collect_sorted_rows


def assert_plausible(count: int, trials: int, p: float) -> None:
    assert abs(count - trials * p) <= 1 + 4 * math.sqrt(trials * p * (1 - p))


def test_generated_nodes_have_uniform_and_independent_properties(spark, large_sample):
    exam_dates = [(dt.date(2025, 6, day),) for day in range(1, 31)]
    year_copies_pairs = [
        (year, copies) for year in range(2000, 2025) for copies in range(1, 11)
    ]
    domains = {
        "student": (["study_year"], [(1,), (2,), (3,)]),
        "exam": (["exam_date"], exam_dates),
        "grade": (["grade_value"], [(grade,) for grade in GRADES]),
        "book": (["pub_year", "copies"], year_copies_pairs),
    }
    generated = graph_building.graph_nodes_from_range(spark, large_sample).collect()
    for label, (properties, domain) in domains.items():
        n = read_graph(spark, large_sample).nodes[label].count()
        rows = [row.asDict() for row in generated if row.label == label]
        expected = [(node_id, f"{label}{node_id}") for node_id in range(1, n + 1)]
        assert sorted((row["id"], row["name"]) for row in rows) == expected
        non_null_cols = {
            col for row in rows for col, value in row.items() if value is not None
        }
        assert non_null_cols == {"label", "id", "name", *properties}
        counts = Counter(tuple(row[name] for name in properties) for row in rows)
        assert set(counts) <= set(domain)
        for values in domain:
            assert_plausible(counts[values], n, 1 / len(domain))


def test_node_properties_depend_on_seed_but_not_node_count(spark):
    def generate_books(n: int, seed: int) -> list[tuple]:
        return collect_sorted_rows(generate.nodes_from_range(spark, "book", n, seed))

    assert (
        generate_books(50, seed=1)
        == generate_books(500, seed=1)[:50]
        != generate_books(50, seed=2)
    )
    assert generate_books(0, seed=1) == []


def test_edges_are_sampled_independently(spark, large_sample):
    nodes = read_graph(spark, large_sample).nodes
    num_books = nodes["book"].count()
    num_libraries = nodes["library"].count()
    edges = collect_sorted_rows(graph_building.graph_sample_edges(spark, large_sample))

    assert len(set(edges)) == len(edges)
    assert_plausible(len(edges), num_books * num_libraries, 0.8)
    for in_degree in Counter(library for _, library in edges).values():
        assert_plausible(in_degree, num_books, 0.8)
    num_in_all_libraries = list(Counter(book for book, _ in edges).values()).count(
        num_libraries
    )
    assert_plausible(num_in_all_libraries, num_books, 0.8**num_libraries)


def test_jittered_sampling_favours_pairs_with_a_higher_probability(spark, large_sample):
    nodes = read_graph(spark, large_sample).nodes
    num_students = nodes["student"].count()
    edges = collect_sorted_rows(
        graph_building.graph_sample_edges_jittered(spark, large_sample)
    )

    assert_plausible(len(edges), num_students * nodes["programme"].count(), 0.075)
    for in_degree in Counter(programme for _, programme, _ in edges).values():
        assert_plausible(in_degree, num_students, 0.075)
    assert all(0.05 <= p < 0.10 for *_, p in edges)
    assert abs(mean(p for *_, p in edges) - 7 / 90) < 0.06 / math.sqrt(len(edges))


def test_edge_sampling_is_independent_of_node_count_and_partitioning(spark):
    def sample(num_src: int, num_dst: int, partitions: int):
        node_dfs = (
            spark.range(n).toDF("node_id").repartition(partitions)
            for n in (num_src, num_dst)
        )
        return generate.sample_edges_jittered(*node_dfs, low=0.2, high=0.6, seed=5)

    subset_df = sample(2500, 1100, partitions=7).filter("src < 30 AND dst < 20")
    assert (
        collect_sorted_rows(subset_df)
        == collect_sorted_rows(sample(30, 20, partitions=1))
        != []
    )
