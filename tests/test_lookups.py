"""Lookups and the monthly report skip most of the stored data."""

import datetime as dt

import pytest

from ordermesh.model.orders import REQUEST_SCHEMA
from ordermesh.operators.orders import lookups
from ordermesh.operators.orders.dated_store import DatedStore
from ordermesh.operators.orders.reports import order_summary
from ordermesh.plans import reports
from ordermesh.sources import parquet_options
from ordermesh.sources.inputs import read_dataset
from ordermesh.sources.order_store import seed_store
from tests.support.compare import collect_sorted_rows, fetch_sql_rows
from tests.support.inspection import (
    get_compression_codecs,
    list_parquet_files,
    count_scanned_rows,
    shuffled_rows,
)
from tests.support.made_up import (
    DAY,
    make_dataframe,
    item,
    line,
    order,
    request,
    make_minimal_store,
    uid,
)

OLD_DAY = dt.date(2021, 5, 5)

# Select the value of the given key column that has the fewest order lines.
RAREST_KEYS_SQL = """
SELECT {key}::VARCHAR, count(*) FROM order_products JOIN order_headers o ON o.id = order_id
GROUP BY ALL ORDER BY 2, 1 LIMIT 1
"""
# Among products sold on over ten days and in at least six years, select the one with fewest lines.
RARELY_SOLD_PRODUCTS_SQL = """
SELECT p.id, p.name, count(DISTINCT order_date) AS days, count(*)
FROM order_products JOIN order_headers o ON o.id = order_id JOIN products p ON p.id = product_id
GROUP BY ALL HAVING days > 10 AND count(DISTINCT year(order_date)) >= 6 ORDER BY 4, 1 LIMIT 1
"""
KEYS = {"order": "order_id", "customer": "customer_id", "day": "order_date"}


@pytest.fixture(scope="module")
def large_store(spark, large_sample, tmp_path_factory) -> DatedStore:
    """The large sample plus a product sold only once, since sample products sell in most years."""
    store = DatedStore.fill(spark, large_sample, str(tmp_path_factory.mktemp("large")))
    store.archive(dt.date(2022, 1, 1))
    rare_product_request = request(
        1, order_date=OLD_DAY, items=[item(product_name="Hoe")]
    )
    store.load_requests(
        "rarity", make_dataframe(spark, [rare_product_request], REQUEST_SCHEMA)
    )
    store.ranges.compact()
    return store


@pytest.fixture(scope="module")
def small_store(spark, folder_of, tmp_path_factory) -> DatedStore:
    """Three orders: one archived with two identical lines, one without lines, one newly loaded."""
    items = [item(), item(product_name="Hoe")]
    datasets = {
        "order_headers": [order("old", OLD_DAY), order("bare")],
        "order_products": [line(n, "old", profit=None) for n in (1, 2)],
        "order_requests": [request(1, order_id=uid("new"), items=items)],
    }
    folder = folder_of(**make_minimal_store() | datasets)
    store = DatedStore.fill(spark, folder, str(tmp_path_factory.mktemp("small")))
    store.archive(dt.date(2022, 1, 1))
    files_before = list_parquet_files(store.warehouse.root)
    store.load_requests("requests", read_dataset(spark, folder, "order_requests"))
    assert files_before < list_parquet_files(store.warehouse.root)
    return store


@pytest.mark.parametrize("kind", lookups.KINDS)
def test_rare_key_lookup_skips_most_orders_and_lines(
    large_store, large_sample, scratch, monkeypatch, kind
):
    key, line_count = "Hoe", 1
    if kind in KEYS:
        [(key, line_count)] = fetch_sql_rows(
            large_sample, RAREST_KEYS_SQL.format(key=KEYS[kind])
        )
    [(total_lines,)] = fetch_sql_rows(
        large_sample, "SELECT count(*) FROM order_products"
    )
    original_keep, scratch_dfs = scratch.keep, []
    monkeypatch.setattr(
        scratch, "keep", lambda df: scratch_dfs.append(df) or original_keep(df)
    )
    summary_df = lookups.look_up(large_store, kind, [key], scratch).summary()
    assert (
        0
        < sum(count_scanned_rows(df, "/order") for df in [*scratch_dfs, summary_df])
        < total_lines / 4
    )
    assert [row.lines for row in summary_df.collect()] == [line_count]


def test_multi_year_product_lookup_scans_only_pages_for_its_sale_dates(
    large_store, large_sample, scratch, monkeypatch
):
    [(product_id, name, day_count, line_count)] = fetch_sql_rows(
        large_sample, RARELY_SOLD_PRODUCTS_SQL
    )
    entries_df = large_store.ranges.index.entries_of("product_id", [product_id])
    assert day_count <= count_scanned_rows(entries_df) <= 3 * parquet_options.PAGE_ROWS
    original_keep, scratch_dfs = scratch.keep, []
    monkeypatch.setattr(
        scratch, "keep", lambda df: scratch_dfs.append(df) or original_keep(df)
    )
    assert (
        lookups.look_up(large_store, "product", [name], scratch).lines.count()
        == line_count
    )
    scanned_count = sum(count_scanned_rows(df, "/order_products") for df in scratch_dfs)
    assert line_count <= scanned_count <= 1.5 * day_count * parquet_options.PAGE_ROWS


def test_monthly_report_scans_about_one_month_of_lines(spark, large_store):
    report_df = reports.month_orders(
        spark, large_store.warehouse.root, dt.date(2024, 6, 15)
    )
    count_df = report_df.groupBy().count()
    scanned_count, [(result_count,)] = (
        count_scanned_rows(count_df, "/order_products"),
        count_df.collect(),
    )
    assert (
        0
        < result_count
        <= scanned_count
        <= result_count + 2 * parquet_options.PAGE_ROWS
    )


def test_unknown_product_name_scans_no_rows(large_store):
    products_df = large_store.warehouse["products"]
    assert (
        count_scanned_rows(
            products_df.filter("name_key = 'made up for the test'"), "/products"
        )
        == 0
    )


def test_single_order_summary_scans_few_row_groups_in_plain_store(
    spark, sample, warehouse, monkeypatch
):
    monkeypatch.setattr(parquet_options, "ROW_GROUP_ROWS", 1024)
    [(order_id, _)] = fetch_sql_rows(sample, RAREST_KEYS_SQL.format(key="order_id"))
    summary_df = order_summary(seed_store(spark, sample, warehouse.root), [order_id])
    assert 0 < count_scanned_rows(summary_df, "/order") <= 2 * 1024
    assert len(summary_df.collect()) == 1


@pytest.mark.parametrize(
    ("kind", "keys", "expected"),
    [
        (
            "order",
            [uid("old"), uid("bare"), uid("new"), uid("new"), "unknown", None],
            [
                (uid("old"), 1, 2, OLD_DAY, 20.0, None),
                (uid("bare"), 1, 0, DAY, None, None),
                (uid("new"), 1, 2, DAY, 20.0, 4.0),
                ("unknown", 0, 0, None, None, None),
            ],
        ),
        ("customer", [uid("Ada")], [(uid("Ada"), 3, 4, DAY, 40.0, 4.0)]),
        (
            "day",
            ["2025-10-12", "2021-5-5", "soon"],
            [("2025-10-12", 2, 2, DAY, 20.0, 4.0)]
            + [(key, 0, 0, None, None, None) for key in ("2021-5-5", "soon")],
        ),
        (
            "product",
            ["RAKE  ", "rake", "Hoe", " hoe"],
            [("rake", 2, 3, DAY, 30.0, 2.0), ("hoe", 1, 1, DAY, 10.0, 2.0)]
            + [(" hoe", 0, 0, None, None, None)],
        ),
        ("order", [], []),
    ],
)
def test_lookup_results_do_not_depend_on_key_limit(
    small_store, scratch, monkeypatch, kind, keys, expected
):
    for limit in (lookups.MAX_LISTED_KEYS, 0):
        monkeypatch.setattr(lookups, "MAX_LISTED_KEYS", limit)
        result = lookups.look_up(small_store, kind, keys, scratch)
        assert collect_sorted_rows(result.summary()) == sorted(expected)


def test_rejects_unknown_lookup_kind(small_store, scratch):
    with pytest.raises(ValueError, match="not by 'city'"):
        lookups.look_up(small_store, "city", ["Brook"], scratch)


def test_lines_are_shuffled_once_on_write_and_not_materialized_on_lookup(
    spark, folder_of, warehouse, scratch, configure, watch_writes, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    orders = [order(n, DAY - dt.timedelta(n)) for n in range(10)]
    datasets = {
        "order_headers": orders,
        "order_products": [line(n, n % 10) for n in range(200)],
    }
    shuffled_counts = watch_writes(shuffled_rows, "live/order_products")
    store = DatedStore.fill(
        spark, folder_of(**make_minimal_store() | datasets), warehouse.root
    )
    assert shuffled_counts == [200 + 10] and get_compression_codecs(
        store.ranges.lines()
    ) == {"ZSTD"}

    monkeypatch.setattr(lookups, "MAX_LISTED_KEYS", 0)
    written_counts = watch_writes(lambda df: df.count())
    summary_df = lookups.look_up(store, "product", ["Rake"], scratch).summary()
    assert (
        collect_sorted_rows(summary_df) == [("rake", 10, 200, DAY, 2000.0, 400.0)]
        and max(written_counts) == 1
    )
