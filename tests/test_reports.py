import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from ordermesh.frames import literal_dataframe
from ordermesh.operators.orders import baskets, customer_counts, reports, sales
from ordermesh.plans.catalog import PLANS
from ordermesh.sources.inputs import read_order_tables
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.inspection import executed_plan, inject_task_failure, shuffled_rows
from tests.support.made_up import line, order, make_minimal_store, uid


@pytest.fixture
def tables_with(spark, folder_of):
    def build_tables(orders: list[dict], lines: list[dict]):
        datasets = make_minimal_store() | {
            "order_headers": orders,
            "order_products": lines,
        }
        return read_order_tables(spark, folder_of(**datasets))

    return build_tables


def newest_first(row) -> int:
    return -row.order_date.toordinal()


def by_customer(row) -> tuple:
    return row.customer_name.lower(), newest_first(row)


def largest_first(row) -> tuple:
    return -row.n, row.kind, row.name is None, row.name


@pytest.mark.parametrize(
    ("plan", "key"),
    [
        ("orders_by_subcategory_country", newest_first),
        ("month_orders", lambda row: (newest_first(row), row.order_id)),
        ("latest_lines_per_customer", by_customer),
        ("latest_orders_per_customer", by_customer),
        (
            "shipping_backlog",
            lambda row: (row.ship_mode_id, newest_first(row), row.order_id),
        ),
        ("graph_enrolment_union", largest_first),
        ("graph_book_activity_union", largest_first),
    ],
)
def test_reports_are_sorted(spark, sample, plan, key):
    sort_keys = [key(row) for row in PLANS[plan](spark, sample).collect()]
    assert len(sort_keys) > 10 and sort_keys == sorted(sort_keys)


def test_latest_lines_can_share_an_order_and_empty_orders_are_skipped(tables_with):
    lines_per_year = {2022: 1, 2023: 1, 2024: 3, 2025: 0}
    tables = tables_with(
        [order(year, dt.date(year, 1, 1)) for year in lines_per_year],
        [
            line((year, n), year)
            for year, count in lines_per_year.items()
            for n in range(count)
        ],
    )

    def get_order_years(report) -> list[int]:
        return [row.order_date.year for row in report(tables).collect()]

    assert get_order_years(reports.latest_lines_per_customer) == [2024, 2024]
    assert get_order_years(reports.latest_orders_per_customer) == [
        2024,
        2024,
        2024,
        2023,
    ]


def test_per_customer_limit_is_applied_before_shuffle(spark, sample):
    plan = executed_plan(PLANS["latest_lines_per_customer"](spark, sample))
    assert "row_number(), 2, Partial" in plan


def test_month_filter_is_pushed_down_to_scan(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(PLANS["month_orders"](spark, sample))
    assert (
        "GreaterThanOrEqual(order_date,2024-12-01), LessThan(order_date,2025-01-01)"
        in plan
    )
    assert "shipping_cost" not in plan


def test_monthly_report_defaults_to_current_month(tables_with):
    orders = [order("new", dt.date.today()), order("old", dt.date(2001, 1, 1))]
    tables = tables_with(orders, [line(1, "new"), line(2, "old")])
    assert collect_sorted_rows(reports.month_orders(tables), "order_id") == [
        (uid("new"),)
    ]


def test_summary_of_selected_orders_preserves_null_profit(tables_with):
    lines = [line(1, "a", profit=None), line(2, "a", profit=None), line(3, "b")]
    summary_df = reports.order_summary(
        tables_with([order("a"), order("b")], lines), [uid("a")]
    )
    assert collect_sorted_rows(summary_df, "total_sales", "total_profit") == [
        (20.0, None)
    ]


def test_previous_sales_are_null_after_year_without_orders(tables_with):
    years = [2020, 2021, 2023]
    tables = tables_with(
        [order(year, dt.date(year, 6, 1)) for year in years],
        [line(year, year) for year in years],
    )
    report_df = sales.sales_by_geography_year(tables).select(
        "order_year", "previous_sales"
    )
    assert collect_sorted_rows(report_df) == [(2020, None), (2021, 10.0), (2023, None)]


def test_customer_counts_refresh_is_incremental_and_atomic(tables_with, warehouse):
    tables = dict(tables_with([order(1), order(2)], []))
    orders_df = tables.pop("orders")
    customer_counts.rebuild(warehouse, "old", orders_df, tables)
    with pytest.raises(Exception, match="made up"):
        customer_counts.refresh(
            warehouse, "new", inject_task_failure(orders_df), tables
        )
    assert collect_sorted_rows(
        customer_counts.CUSTOMER_COUNTS.read(warehouse), "orders_count"
    ) == [(2,)]
    customer_counts.refresh(warehouse, "new", orders_df, tables)
    assert collect_sorted_rows(
        customer_counts.CUSTOMER_COUNTS.read(warehouse), "orders_count"
    ) == [(4,)]


@pytest.mark.parametrize("min_orders", [1, 2, 5])
def test_product_pair_counts_are_exact_for_any_min_support(spark, scratch, min_orders):
    rng = random.Random(min_orders)
    orders = [
        rng.choices("abcdefghijklmnop", k=rng.choice([1, 3, 3, 20])) for _ in range(25)
    ]
    counts = Counter(
        pair for products in orders for pair in combinations(sorted(set(products)), 2)
    )
    lines = [
        (str(n), product) for n, products in enumerate(orders) for product in products
    ]
    rules_df = baskets.product_pair_rules(
        literal_dataframe(spark, lines, "order_id string, product_id string"),
        scratch,
        min_orders,
    )
    expected = [(*pair, count) for pair, count in counts.items() if count >= min_orders]
    assert expected
    assert_same_rows(rules_df.select("product_a", "product_b", "orders_both"), expected)


def test_large_order_is_counted_without_enumerating_its_pairs(spark, scratch):
    large_order_df = spark.range(300_000).selectExpr(
        "'giant' AS order_id", "string(id) AS product_id"
    )
    two_item_orders_df = spark.range(300_000).selectExpr(
        "explode(array(concat('a', id div 2), concat('b', id div 2))) AS order_id",
        "string(id) AS product_id",
    )
    rules_df = baskets.product_pair_rules(
        large_order_df.union(two_item_orders_df), scratch
    )
    assert collect_sorted_rows(rules_df.groupBy("orders_both").count()) == [
        (3, 150_000)
    ]


def test_lines_are_filtered_by_subcategory_before_shuffle(tables_with, configure):
    other_lines = [line(n, "a", product_id=uid(n % 5)) for n in range(500)]
    tables = tables_with([order("a")], [line("wanted", "a"), *other_lines])
    latest_lines = collect_sorted_rows(reports.latest_lines_per_customer(tables, n=501))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    report_df = reports.orders_by_subcategory_country(tables, "Tools", "Velmoria")
    assert shuffled_rows(report_df) < 50
    assert collect_sorted_rows(report_df, "order_id", "product_name") == [
        (uid("a"), "Rake")
    ]
    assert (
        collect_sorted_rows(reports.latest_lines_per_customer(tables, n=501))
        == latest_lines
        != []
    )
