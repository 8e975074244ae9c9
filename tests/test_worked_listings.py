"""Test lookups and small reports against hand-computed expected rows and schemas."""

import datetime as dt

import pytest
from pyspark.sql.types import StructType

from ordermesh.plans.catalog import PLANS
from tests.support.compare import assert_same_rows
from tests.support.made_up import (
    edges,
    item,
    line,
    nodes,
    order,
    request,
    make_minimal_store,
    uid,
)

ADA, BO, RAKE, HOE, SPADE, TOOLS, POST, BROOK = map(
    uid, ["Ada", "Bo", "Rake", "Hoe", "Spade", "Tools", "Post", "Brook"]
)
NEW_YEAR = dt.date(2024, 1, 1)
LEAP_DAY = dt.date(2024, 2, 29)
YEAR_END = dt.date(2024, 12, 31)
NEXT_YEAR = dt.date(2025, 1, 1)
EXAM_DAY = dt.date(2025, 6, 20)

ORDERS = [
    order("first", NEW_YEAR),
    order("same day", NEW_YEAR, ship_date=LEAP_DAY),
    order("leap", LEAP_DAY, ship_date=YEAR_END),
    order("last", YEAR_END, ship_date=NEXT_YEAR, customer_id=BO),
    order("next", NEXT_YEAR, customer_id=BO),
]
LINES = [
    line("a", "leap"),
    line("b", "leap", quantity=2, sales=20.25, profit=None),
    line("c", "next", product_id=HOE, sales=5.0, discount=None, profit=1.0),
    line(
        "d", "next", product_id=HOE, quantity=3, sales=None, discount=10.0, profit=None
    ),
]
REQUESTS = [
    request(
        1,
        customer_name=" Ada",
        state_name="Lowland",
        country_name="VELMORIA ",
        market_name=None,
        items=[item(), item(category_name="GARDEN ", sub_category_name="tools")],
    ),
    request(
        2,
        ship_mode_name="POST ",
        customer_id=uid("Cy"),
        city_name="Elsewhere",
        state_name="Lowland",
        items=[item(category_name="Kitchen"), item()],
    ),
    request(3, ship_mode_name=" Post", customer_id=None, items=None),
]
NODES = [
    *nodes("student", 1, first_name="Ada", last_name="Ash", study_year=1),
    *nodes("student", 2, first_name="Bo", study_year=3),
    *nodes("student", 3, first_name="Cy", last_name="Cole", study_year=4),
    *nodes("grade", 10, grade_value=5.0),
    *nodes("grade", 11, grade_value=2.0),
    *nodes("grade", 12),
    *nodes("grade", 13, grade_value=3.0),
    *nodes("class_group", 20),
    *nodes("course", 30),
    *nodes("exam", 35, 36, exam_date=EXAM_DAY),
    *nodes("exam", 37),
    *nodes("book", 40, pub_year=1999, copies=2),
    *nodes("book", 41, pub_year=2000, copies=0),
    *nodes("book", 42),
]
EDGES = [
    *edges("studies", (1, 50)),
    *edges("belongs_to", (50, 60), (50, 61)),
    *edges("attends", (1, 20), (1, 20), (2, 20)),
    *edges("group_of", (20, 30)),
    *edges("borrowed", (1, 40), (1, 40), (3, 40), (2, 42)),
    *edges("recommended_for", (40, 30), (41, 30)),
    *edges("for_exam", (10, 35), (11, 35), (13, 36), (12, 37)),
    *edges("held_at", (40, 71), (40, 70), (40, 71)),
]

# Expected schema and rows for each plan.
EXAMPLES = {
    "name_directory": (
        "kind string, id string, name string",
        [("customer", uid(name), name) for name in ("Ada", "Bo")]
        + [("product", uid(name), name) for name in ("Rake", "Hoe", "Spade")],
    ),
    "list_price_sales": (
        "line_id string, product_id string, list_price double",
        [(uid("a"), RAKE, 10.0)],
    ),
    "orders_in_period": (
        "id string, order_date date, ship_date date, ship_mode_id string, customer_id string, "
        "city_id string",
        ORDERS[:4],
    ),
    "lines_missing_profit": (
        "line_id string, order_id string, sales double",
        [(uid("b"), uid("leap"), 20.25)],
    ),
    "order_frequency": ("orders bigint, customers bigint", [(2, 1), (3, 1)]),
    "line_details": (
        "line_id string, order_date date, product_name string, sub_category_name string, "
        "city_name string, country_name string, sales double",
        [
            (uid("a"), LEAP_DAY, "Rake", "Tools", "Brook", "Velmoria", 10.0),
            (uid("b"), LEAP_DAY, "Rake", "Tools", "Brook", "Velmoria", 20.25),
            (uid("c"), NEXT_YEAR, "Hoe", "Tools", "Brook", "Velmoria", 5.0),
            (uid("d"), NEXT_YEAR, "Hoe", "Tools", "Brook", "Velmoria", None),
        ],
    ),
    "items_in_known_subcategories": (
        "seq bigint, position int, sub_category_id string",
        [(1, 0, TOOLS), (1, 1, TOOLS), (2, 1, TOOLS)],
    ),
    "unsold_products": (
        "product_id string, product_name string, sub_category_id string",
        [(SPADE, "Spade", TOOLS)],
    ),
    "requests_of_known_customers": ("seq bigint, customer_id string", [(1, ADA)]),
    "requested_ship_modes": (
        "seq bigint, ship_mode_name string, ship_mode_id string",
        [(1, "Post", POST), (2, "POST ", POST), (3, " Post", None)],
    ),
    "repeat_orders": (
        "order_id string, customer_id string, days int",
        [(uid("leap"), ADA, 59), (uid("next"), BO, 1)],
    ),
    "sales_by_discount": (
        "product_id string, discount double, sales double, profit double",
        [(RAKE, 0.0, 30.25, 2.0), (HOE, None, 5.0, 1.0), (HOE, 10.0, None, None)],
    ),
    "shipments_per_city": (
        "city_id string, orders bigint, shipped bigint",
        [(BROOK, 5, 3)],
    ),
    "requested_category_spellings": (
        "category_name string, sub_category_name string",
        [("Garden", "Tools"), ("GARDEN ", "tools"), ("Kitchen", "Tools")],
    ),
    "newest_orders_per_city": (
        "city_id string, order_id string, order_date date, place int",
        [
            (BROOK, uid("next"), NEXT_YEAR, 1),
            (BROOK, uid("last"), YEAR_END, 2),
            (BROOK, uid("leap"), LEAP_DAY, 3),
        ],
    ),
    "shipping_backlog": (
        "ship_mode_id string, order_date date, order_id string",
        [(POST, NEXT_YEAR, uid("next")), (POST, NEW_YEAR, uid("first"))],
    ),
    "best_selling_products": (
        "position int, product_id string, quantity bigint",
        [(1, HOE, 4), (2, RAKE, 3)],
    ),
    "effective_discounts": (
        "line_id string, discount double",
        [(uid("a"), 0.0), (uid("b"), 0.0), (uid("c"), 0.0), (uid("d"), 10.0)],
    ),
    "billing_periods": (
        "order_id string, month_start date, next_month_start date",
        [
            (uid("first"), NEW_YEAR, dt.date(2024, 2, 1)),
            (uid("same day"), NEW_YEAR, dt.date(2024, 2, 1)),
            (uid("leap"), dt.date(2024, 2, 1), dt.date(2024, 3, 1)),
            (uid("last"), dt.date(2024, 12, 1), NEXT_YEAR),
            (uid("next"), NEXT_YEAR, dt.date(2025, 2, 1)),
        ],
    ),
    "sales_by_product_hierarchy": (
        "level string, id string, name string, lines bigint, quantity bigint, sales double, "
        "profit double, avg_sales double",
        [
            ("product", RAKE, "Rake", 2, 3, 30.25, 2.0, 15.125),
            ("product", HOE, "Hoe", 2, 4, 5.0, 1.0, 5.0),
            ("sub_category", TOOLS, "Tools", 4, 7, 35.25, 3.0, 11.75),
            ("category", uid("Garden"), "Garden", 4, 7, 35.25, 3.0, 11.75),
            ("total", None, None, 4, 7, 35.25, 3.0, 11.75),
        ],
    ),
    "approx_frequent_products": (
        "product_id string, sub_category_id string, sub_category_lines bigint, "
        "lines_estimate bigint",
        [(RAKE, TOOLS, 4, 2), (HOE, TOOLS, 4, 2)],
    ),
    "ingest_overrides": (
        "seq bigint, field string, supplied string, stored string",
        [(1, "state_name", "Lowland", "Upland"), (1, "customer_name", " Ada", "Ada")],
    ),
    "students_of_year": (
        "node_id bigint, first_name string, last_name string, study_year bigint, "
        "carried_avg double",
        [(1, "Ada", "Ash", 1, None)],
    ),
    "loans_by_book": ("src bigint, dst bigint", [(40, 1), (40, 1), (40, 3), (42, 2)]),
    "student_faculties": (
        "student_id bigint, programme_id bigint, faculty_id bigint",
        [(1, 50, 60), (1, 50, 61)],
    ),
    "course_reading": (
        "student_id bigint, course_id bigint, book_id bigint",
        [(1, 30, 40)],
    ),
    "exam_averages": (
        "exam_id bigint, avg_grade double",
        [(35, 3.5), (36, 3.0), (37, None)],
    ),
    "exam_day_averages": (
        "exam_date date, avg_grade double",
        [(EXAM_DAY, 3.33), (None, None)],
    ),
    "group_sizes": ("class_group_id bigint, students bigint", [(20, 2)]),
    "book_locations": ("book_id bigint, libraries array<bigint>", [(40, [70, 71])]),
    "books_in_use": ("book_id bigint", [(40,), (41,), (42,)]),
    "student_captions": (
        "node_id bigint, caption string",
        [(1, "Ada Ash, year 1"), (2, None), (3, "Cy Cole, year 4")],
    ),
    "study_stages": (
        "node_id bigint, stage string",
        [(1, "first year"), (2, "final year"), (3, None)],
    ),
    "marking_deadlines": (
        "exam_id bigint, exam_date date, deadline date",
        [(exam, EXAM_DAY, dt.date(2025, 7, 4)) for exam in (35, 36)]
        + [(37, None, None)],
    ),
    "book_decades": (
        "book_id bigint, pub_year bigint, first_year bigint, last_year bigint",
        [(40, 1999, 1990, 1999), (41, 2000, 2000, 2009), (42, None, None, None)],
    ),
    "book_copies": ("book_id bigint, copy_number bigint", [(40, 1), (40, 2)]),
}

# Same format, for plans that cover every edge type. Only the "borrowed" rows are listed.
LOAN_EXAMPLES = {
    "graph_degree_profile": (
        "rel_type string, direction string, degree bigint, nodes bigint, edges bigint",
        [
            ("borrowed", "out", 1, 3, 4),
            ("borrowed", "in", 0, 1, 0),
            ("borrowed", "in", 1, 1, 1),
            ("borrowed", "in", 2, 1, 3),
        ],
    ),
    "graph_edge_density": (
        "rel_type string, sources bigint, targets bigint, linked_pairs bigint, density double",
        [("borrowed", 3, 3, 3, 1 / 3)],
    ),
}


@pytest.fixture(scope="module")
def folder(folder_of) -> str:
    store = make_minimal_store() | {"order_headers": ORDERS, "order_products": LINES}
    store["customers"].append({"id": BO, "name": "Bo", "segment_id": uid("Consumer")})
    store["products"] += [
        {"id": uid(name), "name": name, "sub_category_id": TOOLS}
        for name in ("Hoe", "Spade")
    ]
    return folder_of(
        **store,
        order_requests=REQUESTS,
        graph_nodes=NODES,
        graph_units=nodes("programme", 50)
        + nodes("faculty", 60, 61)
        + nodes("library", 70, 71),
        graph_edges=EDGES,
    )


@pytest.mark.parametrize("name", EXAMPLES | LOAN_EXAMPLES)
def test_plan_returns_expected_schema_and_rows(spark, folder, name):
    expected_ddl, expected_rows = (EXAMPLES | LOAN_EXAMPLES)[name]
    result_df = PLANS[name](spark, folder)
    if name in LOAN_EXAMPLES:
        result_df = result_df.filter("rel_type = 'borrowed'")
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(expected_ddl).simpleString()
    )
    assert_same_rows(result_df, expected_rows)
