from ordermesh.model.orders import STAGED_SCHEMA, TABLES
from ordermesh.operators.orders import staging
from ordermesh.operators.orders.constraints import audit
from ordermesh.plans.integrity import audit_store
from ordermesh.sources.inputs import read_dataset, read_order_tables
from ordermesh.sources.order_store import seed_store
from ordermesh.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.inspection import list_parquet_files
from tests.support.made_up import (
    make_dataframe,
    line,
    lookup,
    order,
    make_minimal_store,
    uid,
)


def test_valid_store_has_no_violations(spark, sample):
    assert collect_sorted_rows(audit_store(spark, sample)) == [
        (table, 0) for table in sorted(TABLES)
    ]


def test_audit_detects_all_injected_violations(spark, folder_of):
    datasets = make_minimal_store()
    datasets["order_lookups"] += [
        lookup("states", "Adrift"),
        lookup("states", "Under a market", "North"),
        lookup("markets", "x" * 101, label="wide"),
    ]
    datasets["products"] += [
        {"id": uid("twin"), "name": "RAKE ", "sub_category_id": uid("Tools")}
    ]
    datasets["order_headers"] += [order("stored order")]
    datasets["order_products"] += [line("negative", "stored order", quantity=-1)]
    assert_same_rows(
        audit(read_order_tables(spark, folder_of(**datasets))),
        [
            ("states", "missing_value", uid("Adrift")),
            ("states", "orphan", uid("Under a market")),
            ("markets", "too_long", uid("wide")),
            ("products", "duplicate_name", min(uid("Rake"), uid("twin"))),
            ("orders", "duplicate_id", uid("stored order")),
            ("order_products", "bad_value", uid("negative")),
        ],
    )


def test_rejections_cascade_to_child_rows_regardless_of_arrival_order(
    spark, folder_of, scratch
):
    cases = [
        ("orphan", line("of a lost order", "lost") | {"table_name": "order_products"}),
        (
            "appended",
            line("of a later order", "later") | {"table_name": "order_products"},
        ),
        ("orphan", order("lost", city_id=uid("Ghost town")) | {"table_name": "orders"}),
        ("appended", order("later") | {"table_name": "orders"}),
        ("orphan", lookup("cities", "Ghost town", "wide state")),
        ("too_long", lookup("states", "x" * 101, "Velmoria", label="wide state")),
        ("missing_value", lookup("products", "Hoe")),
        ("duplicate_name", lookup("products", "rake ", "Tools", label="Hoe")),
        # The previous row is rejected for a duplicate name, but has already reserved this ID.
        ("duplicate_id", lookup("products", "Hoe", "Tools")),
        ("appended", lookup("products", "HOE", "Tools")),
        ("duplicate_name", lookup("products", "hoe", "Tools")),
        ("duplicate_id", lookup("markets", "North")),
        ("appended", lookup("segments", "North")),
    ]
    staged_rows = [row | {"seq": seq} for seq, (_, row) in enumerate(cases)]
    tables = read_order_tables(spark, folder_of(**make_minimal_store()))
    validated_df = staging.validate_staged_rows(
        make_dataframe(spark, staged_rows, STAGED_SCHEMA), tables, scratch
    )
    expected = [(seq, outcome) for seq, (outcome, _) in enumerate(cases)]
    assert collect_sorted_rows(validated_df, "seq", "outcome") == expected


def test_every_staged_row_is_appended_or_quarantined_once(
    spark, messy_folder, warehouse
):
    store = seed_store(spark, messy_folder, warehouse.root)
    staged_df = read_dataset(spark, messy_folder, "staged_rows")
    staging.append_staged(store, "staged", staged_df)

    assert collect_sorted_rows(audit(store)) == []
    appended_count = sum(store.read(table, "staged").count() for table in TABLES)
    assert (
        0
        < appended_count
        == staged_df.count() - store[staging.QUARANTINE_TABLE].count()
    )
    valid_df = staged_df.exceptAll(
        store[staging.QUARANTINE_TABLE].select(*staged_df.columns)
    )
    valid_lines_df = TABLES["order_products"].rows_in(valid_df)
    assert collect_sorted_rows(
        store.read("order_products", "staged")
    ) == collect_sorted_rows(valid_lines_df)

    files_before = list_parquet_files(store.root)
    staging.append_staged(Warehouse(spark, store.root), "staged", staged_df)
    assert list_parquet_files(store.root) == files_before
