"""Tests for the key-to-date index and conversion of unpartitioned stores. All data is synthetic."""

import datetime as dt

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordermesh.errors import ConfigurationError, ConstraintError
from ordermesh.model.orders import REQUEST_SCHEMA, STAGED_SCHEMA, TABLES
from ordermesh.operators.layout.day_index import DAY_INDEX, runs_to_merge
from ordermesh.operators.orders import daily_load, ingest, lookups
from ordermesh.operators.orders.dated_store import DatedStore
from ordermesh.sources.order_store import create_store, seed_store
from ordermesh.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows
from tests.support.inspection import files_of, read_rows_per_file
from tests.support.made_up import (
    DAY,
    make_dataframe,
    line,
    order,
    request,
    make_minimal_store,
    uid,
)

OLD_DAY = dt.date(2021, 5, 5)


@given(st.lists(st.integers(1, 10**6), max_size=60))
def test_each_run_exceeds_twice_the_total_size_of_newer_runs(batch_sizes):
    run_sizes = {}
    for run_id, size in enumerate(batch_sizes):
        run_sizes[run_id] = size
        if selected_runs := runs_to_merge(run_sizes):
            run_sizes[run_id] = sum(run_sizes.pop(run) for run in selected_runs)
        remaining_sizes = [run_sizes[run] for run in sorted(run_sizes)]
        assert all(
            size > 2 * sum(remaining_sizes[i + 1 :])
            for i, size in enumerate(remaining_sizes)
        )
    assert sum(run_sizes.values()) == sum(batch_sizes)


def test_small_runs_are_merged_without_rewriting_large_run():
    assert runs_to_merge({0: 10**9, 3: 50, 4: 70, 9: 20}) == [3, 4, 9]


def test_index_stays_in_sync_with_partition_changes(
    spark, folder_of, warehouse, scratch
):
    store = DatedStore.fill(spark, folder_of(**make_minimal_store()), warehouse.root)
    index = store.ranges.index
    initial_files = files_of(store.warehouse[DAY_INDEX])
    late_orders = [order("old", OLD_DAY, seq=1), order("last", dt.date.max, seq=2)]
    store.ranges.merge_late_orders(
        "late orders", make_dataframe(spark, late_orders, STAGED_SCHEMA)
    )
    store.archive(dt.date(2022, 1, 1))
    staged_rows = [line("late line", "old", seq=1, table_name="order_products")]
    store.append_staged("late line", make_dataframe(spark, staged_rows, STAGED_SCHEMA))
    assert initial_files < files_of(store.warehouse[DAY_INDEX])

    store.ranges.compact()
    [entries] = read_rows_per_file(index.entries(), "key", "key_column", "order_date")
    assert entries == sorted(set(entries))
    assert index.days_of("product_id", [uid("Rake")], 2) == [OLD_DAY, DAY]
    assert index.days_of("product_id", [uid("Rake")], 1) is None
    assert index.days_of("id", [uid("old"), uid("Rake")], 2) == [OLD_DAY]

    def get_customer_counts():
        result = lookups.look_up(store, "customer", [uid("Ada")], scratch)
        return collect_sorted_rows(result.summary(), "orders", "lines")

    assert get_customer_counts() == [(3, 2)]
    with store.warehouse.batch("no index") as batch:
        batch.drop(DAY_INDEX)
    assert get_customer_counts() == [(3, 2)]


def test_conversion_is_idempotent_and_supports_further_loads(
    spark, folder_of, warehouse, scratch
):
    input_dir = folder_of(
        **make_minimal_store(), order_requests=[request(1), request(2, items=[])]
    )
    source_store = create_store(spark, warehouse.root)
    ingest.ingest_requests(
        source_store, "monday", make_dataframe(spark, [request(1)], REQUEST_SCHEMA)
    )
    rows_before = {table: collect_sorted_rows(source_store[table]) for table in TABLES}

    converted_store = DatedStore.convert(source_store)
    assert {
        table: collect_sorted_rows(converted_store.tables[table]) for table in TABLES
    } == rows_before
    assert "order_products" not in source_store
    assert any(
        path.startswith(f"{source_store.root}/order_products/")
        for path in source_store.unused_folders()
    )
    batches = source_store.batches
    assert DatedStore.convert(source_store).warehouse.batches == batches
    assert (
        DatedStore.fill(spark, input_dir, source_store.root).warehouse.batches
        == batches
    )

    for batch_id, order_count in (("monday", 1), ("tuesday", 2)):
        overview_df = daily_load.load_and_report(
            spark, input_dir, source_store.root, batch_id, DAY
        )
        assert collect_sorted_rows(overview_df) == [
            ("Consumer", 1, order_count, order_count, 10.0 * order_count)
        ]
    result = lookups.look_up(
        DatedStore(Warehouse(spark, source_store.root)), "product", ["Rake"], scratch
    )
    assert result.lines.count() == 2


def test_lossy_conversion_fails_and_leaves_store_unchanged(spark, folder_of, warehouse):
    with pytest.raises(ConfigurationError, match="not an order store"):
        DatedStore.convert(warehouse)
    input_dir = folder_of(
        **make_minimal_store() | {"order_products": [line("stray", "no such order")]}
    )
    with pytest.raises(ConstraintError, match="order_products has 1 rows, but 0"):
        DatedStore.convert(seed_store(spark, input_dir, warehouse.root))
    assert Warehouse(spark, warehouse.root)["order_products"].count() == 1
