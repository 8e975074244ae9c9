import datetime as dt
import shutil
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermesh.errors import AmbiguousNameError, ConstraintError, SchemaMismatchError
from ordermesh.model.orders import REQUEST_SCHEMA, TABLES
from ordermesh.operators.layout.clustering import recompress
from ordermesh.operators.orders import (
    customer_counts,
    daily_load,
    dimensions,
    ingest,
    reports,
)
from ordermesh.operators.orders.constraints import audit
from ordermesh.operators.orders.hierarchies import hierarchy
from ordermesh.operators.orders.requests import nest_orders
from ordermesh.plans.ingestion import ingest_resume
from ordermesh.sources.inputs import read_dataset, read_order_tables
from ordermesh.sources.order_store import (
    INITIAL_LOAD,
    create_store,
    create_store_from_input,
    seed_store,
)
from ordermesh.sources.warehouse import Batch, Warehouse
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.inspection import list_parquet_files
from tests.support.made_up import (
    DAY,
    make_dataframe,
    item,
    lookup,
    request,
    make_minimal_store,
    uid,
)
from tests.support.one_by_one import ReferenceStore


@pytest.fixture(scope="module")
def template(spark, folder_of, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("store")
    seed_store(spark, folder_of(**make_minimal_store()), str(root))
    return root


@pytest.fixture
def store(spark, template, tmp_path) -> Warehouse:
    """Return a store with one row in each table."""
    return Warehouse(spark, str(shutil.copytree(template, tmp_path / "store")))


def load(store: Warehouse, *requests: dict, batch_id: str = "batch", **options) -> None:
    requests_df = make_dataframe(store.spark, list(requests), REQUEST_SCHEMA)
    ingest.ingest_requests(
        store, batch_id, requests_df, ingest.IngestOptions(**options)
    )


def sizes(store: Warehouse) -> dict[str, int]:
    return {table: store[table].count() for table in TABLES}


def test_first_order_populates_empty_store_and_appears_in_reports(spark, warehouse):
    store = create_store(spark, warehouse.root)
    assert set(sizes(store).values()) == {0}
    lamp = item(
        category_name="Home",
        sub_category_name="Lights",
        product_name="Lamp",
        sales=12.5,
    )
    load(
        store, request(1, customer_id=None, segment_name="Trade", items=[item(), lamp])
    )

    two_row_tables = {"categories", "sub_categories", "products", "order_products"}
    assert sizes(store) == {
        table: 2 if table in two_row_tables else 1 for table in TABLES
    }
    summary_df = reports.order_summary(store).drop("order_id")
    assert collect_sorted_rows(summary_df) == [(DAY, "Ada", "Brook", 22.5, 4.0)]
    lights_df = reports.orders_by_subcategory_country(store, "LIGHTS ", "velmoria")
    assert collect_sorted_rows(lights_df, "product_name") == [("Lamp",)]
    assert reports.latest_lines_per_customer(store, "Consumer").isEmpty()
    assert reports.month_orders(store, dt.date(2025, 10, 1)).count() == 2
    assert reports.month_orders(store, dt.date(2025, 11, 1)).isEmpty()


def test_seeding_existing_store_is_noop(spark, store, messy_folder):
    files = list_parquet_files(store.root)
    reseeded_store = seed_store(spark, messy_folder, store.root)
    assert (
        list_parquet_files(store.root) == files
        and reseeded_store["orders"].count() == 1
    )


def test_store_from_input_does_not_copy_or_modify_input_files(spark, folder_of):
    folder = folder_of(**make_minimal_store())
    original_contents = {file: file.read_bytes() for file in list_parquet_files(folder)}
    store = create_store_from_input(spark, folder)
    assert not list_parquet_files(f"{store.root}/orders")

    load(store, request(1))
    orders_df = store.read_with_batch_ids("orders")
    assert collect_sorted_rows(orders_df, "batch_id") == [("batch",), (INITIAL_LOAD,)]
    assert {
        file: file.read_bytes() for file in list_parquet_files(folder)
    } == original_contents


def test_input_with_missing_column_raises_schema_mismatch(spark, folder_of, warehouse):
    folder = folder_of(**make_minimal_store())
    path = f"{folder}/cities.parquet"
    pq.write_table(pq.read_table(path).drop_columns("postal_code"), path)
    with pytest.raises(SchemaMismatchError, match="postal_code"):
        seed_store(spark, folder, warehouse.root)
    assert not list_parquet_files(warehouse.root)


def test_rejected_request_is_quarantined_unchanged_and_adds_no_rows(spark, store):
    invalid_request = request(
        1, city_name="Elsewhere", items=[item(product_name="Hoe"), item(quantity=-1)]
    )
    load(store, invalid_request)
    assert set(sizes(store).values()) == {1}
    expected_df = make_dataframe(spark, [invalid_request], REQUEST_SCHEMA).withColumn(
        "reason", F.lit("bad_quantity")
    )
    assert collect_sorted_rows(store[ingest.REFUSED]) == collect_sorted_rows(
        expected_df
    )


def test_strict_load_fails_on_rejected_request(store):
    with pytest.raises(ConstraintError, match="request 2 is refused: empty_items"):
        load(store, request(1), request(2, items=[]), strict=True)
    assert "batch" not in store.batches


def test_serial_load_creates_customer_from_first_request(store):
    first_request = request(1, customer_id=uid("Bo"), customer_name="Bo")
    load(
        store,
        first_request,
        request(2, customer_id=uid("Bo"), customer_name=None),
        serial=True,
    )
    assert collect_sorted_rows(store[ingest.ACCEPTED], "seq") == [(1,), (2,)]
    assert collect_sorted_rows(store["customers"], "name") == [("Ada",), ("Bo",)]


@pytest.mark.parametrize(
    ("scoped", "added"),
    [
        (False, [("Ford ", "Lowland", None)]),
        (True, [("FORD", "Upland", "2"), ("Ford ", "Lowland", None)]),
    ],
)
def test_cities_are_deduplicated_by_name_unless_scoped(store, scoped, added):
    load(
        store,
        request(2, city_name="FORD", postal_code="2"),
        request(1, city_name="Ford ", state_name="Lowland", postal_code=None),
        scope_geography=scoped,
    )
    cities = collect_sorted_rows(
        hierarchy(store, "cities"), "city_name", "state_name", "postal_code"
    )
    assert cities == [("Brook", "Upland", "100"), *added]


def test_ambiguous_name_fails_load_only_when_referenced(spark, folder_of, warehouse):
    datasets = make_minimal_store()
    datasets["order_lookups"] += [
        lookup("ship_modes", "Cart"),
        lookup("ship_modes", "CART "),
    ]
    store = seed_store(spark, folder_of(**datasets), warehouse.root)
    with pytest.raises(AmbiguousNameError, match="ship_modes"):
        load(store, request(1, ship_mode_name="cart"))
    load(store, request(1))
    assert store["orders"].count() == 2


def test_batches_with_same_seq_generate_distinct_ids(store):
    for batch_id in ("monday", "tuesday"):
        load(store, request(1, customer_id=None), batch_id=batch_id)
    for table in ("customers", "orders", "order_products"):
        assert store[table].select("id").distinct().count() == 3


def test_ingest_satisfies_constraints_and_is_idempotent(spark, messy_folder, warehouse):
    store = seed_store(spark, messy_folder, warehouse.root)
    requests_df = read_dataset(spark, messy_folder, "order_requests")
    ingest.ingest_requests(store, "batch", requests_df)
    assert collect_sorted_rows(audit(store)) == []

    files = list_parquet_files(store.root)
    ingest.ingest_requests(Warehouse(spark, store.root), "batch", requests_df)
    assert list_parquet_files(store.root) == files


def test_upsert_dimensions_is_idempotent_across_batches(
    spark, store, messy_folder, scratch
):
    requests_df = read_dataset(spark, messy_folder, "order_requests")
    dimension_specs = [dimensions.geography(scope_by_parent=True), dimensions.PRODUCTS]
    assert dimensions.upsert_dimensions(
        store, "first", requests_df, dimension_specs, scratch
    ).new_rows()
    assert not dimensions.upsert_dimensions(
        store, "second", requests_df, dimension_specs, scratch
    ).new_rows()


def test_orders_round_trip_through_export_and_ingest(spark, sample, warehouse, scratch):
    tables = dict(read_order_tables(spark, sample))
    tables["order_products"] = tables["order_products"].dropna(
        subset=["sales", "discount"]
    )
    exported_df = scratch.keep(nest_orders(tables).filter(F.size("items") > 0))
    store = create_store(spark, warehouse.root)
    ingest.ingest_requests(
        store, "all", exported_df.withColumn("seq", F.xxhash64("order_id"))
    )
    assert collect_sorted_rows(nest_orders(store)) == collect_sorted_rows(exported_df)


def test_resumed_monthly_ingest_matches_reference_store(
    spark, messy_rows, messy_folder
):
    def get_received_month(row: dict) -> dt.date:
        return row["received_at"].date().replace(day=1)

    reference = ReferenceStore(messy_rows)
    expected = []
    for month, requests in groupby(
        sorted(messy_rows["order_requests"], key=get_received_month), get_received_month
    ):
        counts_before = reference.sizes()
        reference.load(list(requests))
        expected += [
            (month, table, n - counts_before[table], n)
            for table, n in reference.sizes().items()
        ]
    assert len(expected) == 3 * 12
    assert_same_rows(ingest_resume(spark, messy_folder), expected)


def test_daily_load_recovers_from_failure_at_every_stage(
    spark, folder_of, warehouse, monkeypatch
):
    folder = folder_of(
        **make_minimal_store(),
        order_requests=[request(1), request(2, customer_id=None)],
    )
    original_commit = Batch.commit
    failed_batch_ids = []

    def fail_once_per_batch(batch: Batch) -> None:
        if batch.id not in failed_batch_ids:
            failed_batch_ids.append(batch.id)
            batch.flush()
            raise InterruptedError
        original_commit(batch)

    monkeypatch.setattr(Batch, "commit", fail_once_per_batch)
    overview_df = None
    while overview_df is None:
        try:
            overview_df = daily_load.load_and_report(
                spark, folder, warehouse.root, "batch", DAY
            )
        except InterruptedError:
            assert len(failed_batch_ids) <= 6
    assert len(failed_batch_ids) == 6
    assert collect_sorted_rows(overview_df) == [("Consumer", 2, 3, 3, 30.0)]


def test_order_counts_remain_correct_after_orders_compaction(store):
    customer_counts.catch_up(store)
    load(store, request(1))
    recompress(store, "compact", "orders")
    customer_counts.catch_up(store)
    assert collect_sorted_rows(
        customer_counts.CUSTOMER_COUNTS.read(store), "orders_count"
    ) == [(2,)]


def test_order_counts_with_duplicate_customer_are_not_published(store):
    tables_with_duplicates = {
        **store,
        "customers": store["customers"].union(store["customers"]),
    }
    with pytest.raises(ConstraintError, match="more than once"):
        customer_counts.rebuild(
            store, "counts", store["orders"], tables_with_duplicates
        )
    assert customer_counts.CUSTOMER_COUNTS.table not in store
