"""Test plans against hand-computed expected rows and schemas."""

import datetime as dt

import pytest
from pyspark.sql.types import StructType

from ordermesh.plans.catalog import PLANS
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.made_up import (
    DAY,
    edges,
    item,
    line,
    lookup,
    nodes,
    order,
    request,
    make_minimal_store,
    uid,
)

STAGED = [
    lookup("markets", ""),
    {"table_name": "countries"},
    lookup("cities", "é" * 100, "Upland") | {"postal_code": "1".ljust(101)},
    lookup("products", "RAKE  ", "Tools", label="Rake"),
    lookup("products", " rake", "Garden"),
    lookup("products", "Hoe", "Later"),
    lookup("products", "Hoe", "Later"),
    lookup("sub_categories", "x" * 101, "Garden", label="Later"),
    lookup("segments", "Rake"),
    line("bad", "nowhere", table_name="order_products", quantity=-1, discount=90.5),
    line(
        "loose", "stored order", table_name="order_products", quantity=0, discount=90.0
    ),
    line(
        "bare", "stored order", table_name="order_products", quantity=None, sales=None
    ),
]

# Expected schema and rows for each plan. Staged rows are numbered from 0 in the order above.
EXAMPLES = {
    "check_not_null": (
        "seq bigint, column_name string, table_name string",
        [(1, column, "countries") for column in ("id", "name", "parent_id")]
        + [(11, "quantity", "order_products")],
    ),
    "check_length": (
        "seq bigint, column_name string, table_name string, actual_length int",
        [(2, "postal_code", "cities", 101), (7, "name", "sub_categories", 101)],
    ),
    "check_predicate": (
        "seq bigint, rule string, id string, bad_value double",
        [(9, "quantity", uid("bad"), -1.0), (9, "discount", uid("bad"), 90.5)],
    ),
    "check_primary_key": (
        "table_name string, id string, problem string, stored_count bigint, staged_count bigint, "
        "first_seq bigint",
        [
            ("countries", None, "null", 0, 1, 1),
            ("products", uid("Rake"), "repeated", 1, 1, 3),
            ("products", uid("Hoe"), "repeated", 0, 2, 5),
        ],
    ),
    "check_unique": (
        "name_key string, row_count bigint, distinct_ids bigint, stored_id string",
        [("rake", 2, 1, uid("Rake")), ("hoe", 2, 1, None)],
    ),
    "check_foreign_key": (
        "seq bigint, column_name string, table_name string, parent_table string, missing_id string",
        [
            (4, "parent_id", "products", "sub_categories", uid("Garden")),
            (9, "order_id", "order_products", "orders", uid("nowhere")),
        ],
    ),
    "check_nonempty_order": (
        "origin string, seq bigint, order_id string",
        [("request", 1, None), ("request", 2, uid("asked"))]
        + [("store", None, uid(delay)) for delay in (-1, 0, 1, 2, 9)],
    ),
    "shipping_delay_by_mode": (
        "ship_mode string, order_month date, orders bigint, unshipped bigint, "
        "shipped_early bigint, avg_days double, median_days double, max_days int",
        [("Post", dt.date(2025, 10, 1), 6, 1, 1, 3.0, 1.5, 9)],
    ),
    "graph_nodes_from_list": (
        "id bigint, seq bigint, name string, category_path string",
        [(1, 3, None, None), (2, 3, "Rake", None), (3, 4, "Rake", "Garden / Tools")],
    ),
    "graph_reading_gaps": (
        "student_id bigint, course_id bigint, recommended bigint, missing_books array<bigint>",
        [(1, 30, 2, [41]), (3, 30, 2, [40, 41])],
    ),
    "graph_programme_ranking": (
        "programme_id bigint, student_id bigint, study_year bigint, avg_grade double, place int, "
        "cohort_size bigint",
        [(50, 1, None, 4.0, 1, 3), (50, 2, None, 4.0, 1, 3), (50, 3, None, 2.0, 3, 3)],
    ),
}


@pytest.fixture(scope="module")
def folder(folder_of) -> str:
    store = make_minimal_store()
    store["order_headers"] += [
        order(delay, ship_date=DAY + dt.timedelta(delay)) for delay in (-1, 0, 1, 2, 9)
    ]
    new_customer = {"customer_id": uid("Bo"), "segment_name": "TRADE "}
    return folder_of(
        **store,
        staged_rows=[row | {"seq": seq} for seq, row in enumerate(STAGED)],
        order_requests=[
            request(4, **new_customer, customer_name="Bob"),
            request(1, items=None, customer_name="Renamed", segment_name="Trade"),
            request(2, items=[], order_id=uid("asked"), customer_id=None),
            request(
                3,
                **new_customer,
                customer_name="Bo",
                items=[None, item(category_name=None)],
            ),
        ],
        graph_nodes=[
            *nodes("student", 1, 2, 3, carried_avg=4.0),
            *nodes("student", 4),
            *nodes("grade", 10, grade_value=5.0),
            *nodes("grade", 11, grade_value=2.0),
            *nodes("class_group", 20, 21),
            *nodes("course", 30, 31),
            *nodes("book", 40, 41),
        ],
        graph_units=nodes("programme", 50),
        graph_edges=[
            *edges("earned", (1, 10), (1, 10), (1, 11), (3, 11)),
            *edges("studies", (1, 50), (1, 50), (2, 50), (3, 50), (4, 50)),
            *edges("attends", (1, 20), (1, 21), (2, 20), (3, 21)),
            *edges("group_of", (20, 30), (21, 30), (21, 31)),
            *edges("recommended_for", (41, 30), (40, 30), (40, 30)),
            *edges("borrowed", (1, 40), (2, 40), (2, 41)),
        ],
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_returns_expected_schema_and_rows(spark, folder, name):
    expected_ddl, expected_rows = EXAMPLES[name]
    result_df = PLANS[name](spark, folder)
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(expected_ddl).simpleString()
    )
    assert_same_rows(result_df, expected_rows)


def test_customers_are_matched_by_id_only(spark, folder):
    result_df = PLANS["customer_get_or_create"](spark, folder)
    assert collect_sorted_rows(
        result_df, "first_seq", "given_id", "name", "segment_name"
    ) == [
        (None, uid("Ada"), "Ada", "Consumer"),
        (2, None, "Ada", "Consumer"),
        (3, uid("Bo"), "Bo", "Trade"),
    ]
