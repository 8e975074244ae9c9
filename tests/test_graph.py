import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermesh.model.graph import EDGE_FEED_SCHEMA, PROPERTIES
from ordermesh.operators.graph import edit, enrich, library, university
from ordermesh.operators.graph.structure import census
from ordermesh.operators.graph.transcripts import transcripts
from ordermesh.sources.graph_store import EDGES, load_graph, save_graph
from ordermesh.sources.inputs import read_dataset, read_graph
from ordermesh.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows
from tests.support.made_up import edges, make_dataframe, nodes


def test_student_average_rounds_half_up_and_falls_back_to_carried_avg(graph_of):
    graph = graph_of(
        nodes("student", 1, 2, carried_avg=3.333) + nodes("student", 3),
        nodes("grade", 10, grade_value=5.0) + nodes("grade", 11, grade_value=4.5),
        nodes("grade", 12),
        edges("earned", *[(1, 10)] * 19, (1, 11), (1, 12), (2, 12)),
    )
    averages = collect_sorted_rows(
        enrich.student_averages(graph), "node_id", "grades", "avg_grade"
    )
    assert averages == [(1, 20, 4.98), (2, 0, 3.333), (3, 0, None)]
    top_students = collect_sorted_rows(
        university.top_students(graph, k=1), "ranking", "avg_grade"
    )
    assert top_students == [("all", None), ("graded", 4.98)]


def test_course_average_counts_grade_once_per_path(graph_of):
    graph = graph_of(
        nodes("grade", 1, grade_value=5.0) + nodes("grade", 2, grade_value=2.0),
        nodes("exam", 10, 11) + nodes("course", 20, name="Logic"),
        edges("for_exam", (1, 10), (1, 11), (2, 10))
        + edges("exam_of", (10, 20), (11, 20)),
    )
    assert collect_sorted_rows(university.course_averages(graph)) == [(1, "Logic", 4.0)]


def test_faculty_enrolments_count_student_once_per_programme(graph_of):
    graph = graph_of(
        nodes("student", 1)
        + nodes("programme", 10, 11)
        + nodes("faculty", 20, name="Arts"),
        edges("studies", (1, 10), (1, 11)) + edges("belongs_to", (10, 20), (11, 20)),
    )
    assert collect_sorted_rows(university.enrolments(graph)) == [
        ("faculty", "Arts", 2),
        ("programme", None, 2),
    ]
    assert library.programme_books(graph, "Unknown").isEmpty()


def test_book_for_another_lecturers_course_is_in_book_activity_but_not_own_books(
    graph_of,
):
    graph = graph_of(
        nodes("lecturer", 1, first_name="Ada", last_name="Oak"),
        nodes("author", 3, last_name="Oak"),
        nodes("lecturer", 2, first_name="Bo", last_name="oak"),
        nodes("book", 10, title="Trees") + nodes("course", 20),
        edges("wrote", (3, 10))
        + edges("recommended_for", (10, 20))
        + edges("teaches", (2, 20)),
    )
    assert library.own_books(graph).isEmpty()
    assert collect_sorted_rows(library.book_activity(graph)) == [
        ("lecturer", "Ada Oak", 1)
    ]


def test_skewed_course_is_counted_exactly_without_join_explosion(graph_of, scratch):
    students = range(30_000)
    books = range(40_000, 70_000)
    lecturers = range(80_000, 80_100)
    graph = graph_of(
        nodes("book", *books) + nodes("lecturer", *lecturers[1:]),
        nodes("lecturer", lecturers[0], last_name="Oak"),
        edges(
            "attends", *((student, -1) for student in students), (0, -2), (30_000, -2)
        ),
        edges("group_of", (-1, -11), (-2, -12)),
        edges("recommended_for", *((book, -11) for book in books), (books[0], -12)),
        edges(
            "teaches", *((lecturer, -11) for lecturer in lecturers), (lecturers[1], -12)
        ),
    )
    demand_df = library.book_demand(graph, scratch).groupBy("assigned_students").count()
    assert collect_sorted_rows(demand_df) == [(30_000, 29_999), (30_001, 1)]
    reach_df = university.lecturer_reach(graph, scratch)
    assert collect_sorted_rows(reach_df) == [
        (1, None, None, 30_001),
        (2, None, "Oak", 30_000),
    ]


def test_classmate_edges_are_deduplicated_across_groups_and_merges(graph_of, warehouse):
    graph = graph_of(
        edges("attends", (2, 10), (1, 10), (1, 10), (1, 11), (2, 11), (3, 12))
    )
    for batch_id in ("first", "second"):
        edit.merge_edges(warehouse, batch_id, "classmate", enrich.classmates(graph))
    assert collect_sorted_rows(warehouse[EDGES]) == [(1, 2, "classmate")]


def test_build_graph_overwrites_existing_graph(spark, sample, messy_folder, warehouse):
    edit.build_graph(spark, sample, warehouse.root)
    built = edit.build_graph(spark, messy_folder, warehouse.root)
    source = read_graph(spark, messy_folder)

    assert collect_sorted_rows(census(built)) == collect_sorted_rows(
        census(enrich.enrich_graph(source))
    )
    assert collect_sorted_rows(
        census(enrich.enrich_graph(built))
    ) == collect_sorted_rows(census(built))
    for label, properties in PROPERTIES.items():
        derived_columns = ["avg_grade"] if label == "student" else []
        assert built.nodes[label].columns == ["node_id", *properties, *derived_columns]
    assert collect_sorted_rows(university.top_students(built)) == collect_sorted_rows(
        university.top_students(source)
    )


def test_validate_edges_requires_known_type_and_valid_endpoints(spark, graph_of):
    graph = graph_of(nodes("student", 1) + nodes("programme", 2))
    cases = [
        (None, 2, "studies", "bad_src"),
        (1, 2, None, "unknown_type"),
        (1, 2, "Studies", "unknown_type"),
        (1, 2, "attends", "bad_dst"),
        (1, 2, "studies", None),
        (1, 3, "studies", "bad_dst"),
        (2, 1, "studies", "bad_src"),
    ]
    feed = [edges(rel_type, (src, dst))[0] for src, dst, rel_type, _ in cases]
    validated_df = edit.validate_edges(
        make_dataframe(spark, feed, EDGE_FEED_SCHEMA), graph
    )
    assert collect_sorted_rows(validated_df.drop("seen_at")) == cases


def test_merging_same_feed_twice_adds_no_duplicate_edges(
    spark, messy_folder, warehouse
):
    source = read_graph(spark, messy_folder)
    feed_df = read_dataset(spark, messy_folder, "graph_edge_feed")
    save_graph(warehouse, "save", source)
    edit.merge_feed(warehouse, "first", feed_df, load_graph(warehouse))
    merged_edges = collect_sorted_rows(warehouse[EDGES])
    edit.merge_feed(warehouse, "second", feed_df, load_graph(warehouse))

    assert len(merged_edges) > source.all_edges.count()
    assert collect_sorted_rows(Warehouse(spark, warehouse.root)[EDGES]) == merged_edges
    invalid_df = edit.validate_edges(feed_df, source).filter(F.isnotnull("reason"))
    assert collect_sorted_rows(
        warehouse.read(edit.QUARANTINE_TABLE, "first")
    ) == collect_sorted_rows(invalid_df)


def test_detach_delete_drops_incident_edges_and_keeps_nodes_with_null_properties(
    graph_of,
):
    graph = graph_of(
        nodes("student", 1, study_year=3) + nodes("student", 2),
        nodes("book", 10, pub_year=1999) + nodes("book", 11, pub_year=2020),
        edges("borrowed", (1, 10), (1, 11), (2, 10), (2, 11), (2, 11)),
    )
    conditions = {"student": F.col("study_year") == 3, "book": F.col("pub_year") < 2005}
    remaining_graph = edit.detach_delete(graph, conditions)
    assert collect_sorted_rows(remaining_graph.labels) == [(2, "student"), (11, "book")]
    assert collect_sorted_rows(remaining_graph.nodes["student"], "node_id") == [(2,)]
    assert collect_sorted_rows(remaining_graph.all_edges) == [(2, 11, "borrowed")] * 2
    assert census(edit.detach_delete(graph)).filter("n > 0").isEmpty()


def test_unknown_edge_type_raises_key_error(graph_of):
    with pytest.raises(KeyError, match="borowed"):
        graph_of().edges("borowed")


def test_transcripts_deduplicate_grades_and_weight_best_grades_by_credits(
    graph_of, scratch
):
    first_date = dt.date(2025, 6, 2)
    resit_date = dt.date(2025, 6, 20)
    graph = graph_of(
        nodes("student", 1, 2, 3) + nodes("lecturer", 4),
        [
            *nodes("grade", 10, 12, grade_value=2.0),
            *nodes("grade", 11, grade_value=4.0),
        ],
        nodes("grade", 13, grade_value=5.0) + nodes("grade", 14),
        nodes("exam", 20, exam_date=first_date)
        + nodes("exam", 21, exam_date=resit_date),
        nodes("exam", 22, 23),
        nodes("course", 30, name="Moss", ects=6)
        + nodes("course", 31, name="Moss", ects=2),
        nodes("course", 32),
        edges(
            "earned",
            (1, 10),
            (1, 10),
            (1, 11),
            (1, 12),
            (1, 13),
            (2, 13),
            (3, 14),
            (4, 11),
        ),
        edges("for_exam", (10, 20), (11, 20), (11, 21), (12, 22), (13, 23), (14, 20)),
        edges("exam_of", (20, 30), (20, 30), (21, 30), (22, 31), (23, 32)),
    )
    assert collect_sorted_rows(transcripts(graph, scratch)) == [
        (1, 30, "Moss", 6, 2, 4.0, resit_date, True, 6, 3.5),
        (1, 31, "Moss", 2, 1, 2.0, None, False, 6, 3.5),
        (1, 32, None, None, 1, 5.0, None, True, 6, 3.5),
        (2, 32, None, None, 1, 5.0, None, True, 0, None),
    ]
