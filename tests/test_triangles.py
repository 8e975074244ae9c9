import random
from itertools import product

import pytest

from ordermesh.frames import literal_dataframe
from ordermesh.operators.graph import library
from ordermesh.operators.graph.university import course_students
from ordermesh.operators.triangles import build_wedges, triangle_join
from tests.support.compare import collect_sorted_rows
from tests.support.made_up import edges, nodes


@pytest.mark.parametrize("few", [0, 4, 100])
def test_triangle_join_matches_natural_join_for_any_split_threshold(spark, few):
    rng = random.Random(few)
    values = [None, *range(8), 0, 0, 0, 1]
    ab, bc, ac = (
        [tuple(rng.choices(values, k=2)) for _ in range(40)] for _ in range(3)
    )
    expected = [
        (a, b, c)
        for (a, b), (other_b, c), closing_edge in product(ab, bc, ac)
        if None not in (a, b, c) and (other_b, closing_edge) == (b, (a, c))
    ]
    edge_dfs = [
        literal_dataframe(spark, rows, f"{x} int, {y} int")
        for rows, (x, y) in zip((ab, bc, ac), ("ab", "bc", "ac"), strict=True)
    ]
    assert collect_sorted_rows(triangle_join(*edge_dfs, few)) == sorted(expected) != []


def test_high_degree_book_avoids_reader_course_cross_product(graph_of):
    """Student 0 covers the opposite skew: they take every course and borrow a book for each."""
    student_ids = range(1, 301)
    graph = graph_of(
        edges(
            "borrowed",
            *((n, 9000) for n in student_ids),
            *((0, 9000 + n) for n in student_ids),
        ),
        edges(
            "recommended_for",
            *((book, 2000 + n) for n in student_ids for book in (9000, 9000 + n)),
        ),
        edges(
            "attends", *((student, 1000 + n) for n in student_ids for student in (0, n))
        ),
        edges("group_of", *((1000 + n, 2000 + n) for n in student_ids)),
    )
    edge_dfs = (
        graph.hop("borrowed"),
        graph.hop("recommended_for"),
        course_students(graph),
    )
    assert sum(
        wedges_df.count() for wedges_df, _ in build_wedges(*edge_dfs)
    ) == 2 * len(student_ids)
    expected = [(0, 2000 + n, 9000 + n) for n in student_ids] + [
        (n, 2000 + n, 9000) for n in student_ids
    ]
    assert collect_sorted_rows(library.course_reading(graph)) == expected


def test_own_books_includes_book_recommended_for_many_courses(graph_of):
    graph = graph_of(
        nodes("lecturer", 1, first_name="Ida", last_name="Moss"),
        nodes("lecturer", 2, first_name="Ola", last_name="Moss"),
        nodes("author", 3, last_name="Moss") + nodes("book", 4, title="Ferns"),
        edges("wrote", (3, 4)) + edges("teaches", (1, 150), (2, 99)),
        edges("recommended_for", *((4, course) for course in range(100, 200))),
    )
    assert collect_sorted_rows(library.own_books(graph)) == [
        ("Ida", "Moss", ("Ferns",))
    ]
