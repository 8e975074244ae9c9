"""Deliveries into a store kept by date range and into a built graph. All rows are made up."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from ordermesh.errors import ConfigurationError
from ordermesh.model.orders import STAGED_SCHEMA
from ordermesh.operators.graph import edit, library
from ordermesh.operators.orders import constraints, ingest, staging
from ordermesh.operators.orders.dated_store import DatedStore
from ordermesh.operators.report_tables import write_reports
from ordermesh.plans import reports, workflows, workflows_sql
from ordermesh.sources.files import Folder
from ordermesh.sources.graph_store import load_graph
from ordermesh.sources.inputs import read_dataset
from ordermesh.sources.order_store import create_store
from ordermesh.sources.warehouse import Batch, Warehouse
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.inspection import (
    executed_plan,
    files_of,
    list_parquet_files,
    read_rows_per_file,
)
from tests.support.made_up import (
    DAY,
    NOON,
    edges,
    make_dataframe,
    line,
    nodes,
    order,
    request,
    make_minimal_store,
    uid,
)

OLD_DAY = dt.date(2021, 5, 5)
CUTOFF = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def folder(folder_of) -> str:
    """Write a single-line order in each of ranges 3 and 7, a valid request and an empty one."""
    datasets = {
        "order_headers": [order("old", OLD_DAY), order("recent")],
        "order_products": [line("old line", "old"), line("recent line", "recent")],
        "order_requests": [request(1, order_id=uid("new")), request(2, items=[])],
    }
    return folder_of(**make_minimal_store() | datasets)


@pytest.fixture
def store(spark, folder, tmp_path) -> DatedStore:
    return DatedStore.fill(spark, folder, str(tmp_path))


def test_load_appends_to_its_partition_idempotently_and_updates_reports(
    spark, folder, store
):
    root = store.warehouse.root
    files_before = list_parquet_files(f"{root}/live")
    reports_df = workflows.store_reports(spark, folder, root=root)

    files_after = list_parquet_files(f"{root}/live")
    assert files_before < files_after and {
        file.parent.name for file in files_after - files_before
    } == {"range_id=7"}
    assert collect_sorted_rows(Warehouse(spark, root)[ingest.REFUSED], "seq") == [(2,)]
    expected_order_ids = sorted([(uid("new"),), (uid("recent"),)])
    assert (
        collect_sorted_rows(reports_df.filter("report = 'month_orders'"), "order_id")
        == expected_order_ids
    )
    assert collect_sorted_rows(
        reports_df.filter("report = 'customers_with_orders'"), "orders_count"
    ) == [(3,)]

    all_files = list_parquet_files(root)
    assert collect_sorted_rows(
        workflows.store_reports(spark, folder, root=root)
    ) == collect_sorted_rows(reports_df)
    assert list_parquet_files(root) == all_files

    # Corrupt the other partition's files to verify pruning: reading any of them would fail.
    assert [
        file.write_bytes(b"not Parquet")
        for file in files_after
        if file.parent.name != "range_id=7"
    ]
    assert (
        collect_sorted_rows(reports.month_orders(spark, root, DAY), "order_id")
        == expected_order_ids
    )


def test_late_data_is_archived_even_after_interrupted_move(spark, store, monkeypatch):
    original_move, completed_moves = Folder.move, []

    def fail_after_first_move(parent_folder: Folder, source: str, target: str) -> None:
        if completed_moves:
            raise InterruptedError
        completed_moves.append(original_move(parent_folder, source, target))

    report_config = {reports.month_orders: {"as_of": OLD_DAY}}
    assert write_reports(store.warehouse, report_config)["month_orders"].count() == 1
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", fail_after_first_move)
        store.archive(CUTOFF)
    store = DatedStore(Warehouse(spark, store.warehouse.root))
    assert collect_sorted_rows(store.ranges.inventory()) == [
        (3, "archive", 1, 1, 10),
        (7, "live", 1, 1, 10),
    ]

    staged_rows = [
        order("late", dt.date(2022, 2, 2), seq=1, table_name="orders"),
        order("old", seq=2, table_name="orders"),
        line("late line", "old", seq=3, table_name="order_products"),
        line("old line", "recent", seq=4, table_name="order_products"),
    ]
    for batch_id in ("delivery", "delivery", "sent again"):
        store.append_staged(batch_id, make_dataframe(spark, staged_rows, STAGED_SCHEMA))

    quarantined_df = store.warehouse.read(staging.QUARANTINE_TABLE, "delivery")
    assert collect_sorted_rows(quarantined_df, "seq", "outcome") == [
        (2, "duplicate_id"),
        (4, "duplicate_id"),
    ]
    assert collect_sorted_rows(store.ranges.additions("delivery")) == [
        (3, 0, 1),
        (4, 1, 0),
    ]
    assert collect_sorted_rows(store.ranges.inventory()) == [
        (3, "archive", 1, 2, 20),
        (4, "archive", 1, 0, 0),
        (7, "live", 1, 1, 10),
    ]
    assert write_reports(store.warehouse, report_config)["month_orders"].count() == 2


def test_store_lifecycle_recovers_from_interrupted_commits(
    spark, folder_of, tmp_path, monkeypatch
):
    received_later = {"received_at": NOON + dt.timedelta(days=30)}
    new_customer = {
        "customer_id": uid("Bo"),
        "customer_name": "Bo",
        "segment_name": "Trade",
    }
    datasets = {
        "order_headers": [order("old", OLD_DAY), order("recent")],
        "order_products": [line("old line", "old"), line("recent line", "recent")],
        "order_requests": [
            request(1, order_id=uid("new")),
            request(2, order_date=OLD_DAY, **received_later | new_customer),
            request(3, **received_later | new_customer | {"customer_name": None}),
        ],
        "staged_rows": [
            line("late line", "old", seq=1, table_name="order_products"),
            order("new", seq=2, table_name="orders"),
            order("by hand", seq=3, table_name="orders", customer_id=uid("Bo")),
        ],
    }
    folder = folder_of(**make_minimal_store() | datasets)
    root = str(tmp_path)
    original_commit = Batch.commit
    failure_points = ["ingest:1", "stage_census:appended", "compact-range:7"]

    def commit_with_injected_failure(batch: Batch) -> None:
        if failure_points and batch.id.startswith(failure_points[0]):
            batch.flush()
            raise InterruptedError(
                f"stop made up for the test in {failure_points.pop(0)}"
            )
        original_commit(batch)

    monkeypatch.setattr(Batch, "commit", commit_with_injected_failure)
    while failure_points:
        with pytest.raises(Exception, match="stop made up"):
            workflows.store_lifecycle(spark, folder, root=root)
    stage_counts_df = workflows.store_lifecycle(spark, folder, root=root)
    assert_matches_sql(stage_counts_df, folder, workflows_sql.STORE_LIFECYCLE)

    store = DatedStore(Warehouse(spark, root))
    order_counts_df = store.warehouse["customers_with_orders"]
    assert collect_sorted_rows(order_counts_df, "customer_name", "orders_count") == [
        ("Ada", 3),
        ("Bo", 2),
    ]
    assert collect_sorted_rows(store.warehouse[ingest.REFUSED], "seq", "reason") == [
        (3, "missing_value")
    ]
    assert collect_sorted_rows(
        store.warehouse[staging.QUARANTINE_TABLE], "seq", "outcome"
    ) == [(2, "duplicate_id")]
    assert constraints.audit(store.tables).isEmpty()

    all_files = list_parquet_files(root)
    workflows.store_lifecycle(spark, folder, root=root)
    assert store.ranges.compact() == [] and list_parquet_files(root) == all_files


def test_compaction_writes_one_compressed_file_per_changed_partition(spark, store):
    store.archive(CUTOFF)
    assert store.ranges.compact() == [3, 7]
    live_files_before = list_parquet_files(f"{store.warehouse.root}/live")
    late_lines = [line("late line", "old", seq=1, table_name="order_products")]
    store.append_staged("delivery", make_dataframe(spark, late_lines, STAGED_SCHEMA))
    rows_before = collect_sorted_rows(store.ranges.lines())

    assert store.ranges.compact() == [3]
    assert collect_sorted_rows(store.ranges.lines()) == rows_before
    live_files, archived_files = (
        list_parquet_files(f"{store.warehouse.root}/{name}")
        for name in ("live", "archive")
    )
    assert live_files == live_files_before and len(archived_files) == 2
    assert live_files | archived_files == files_of(store.ranges.orders()) | files_of(
        store.ranges.lines()
    )
    column_chunks = [
        pq.read_metadata(file).row_group(0).column(0) for file in archived_files
    ]
    assert {chunk.compression for chunk in column_chunks} == {"ZSTD"}


def test_opening_store_as_wrong_type_raises(spark, store, tmp_path_factory):
    with pytest.raises(ConfigurationError, match="kept by date range"):
        create_store(spark, store.warehouse.root)
    with pytest.raises(ConfigurationError, match="plain store"):
        DatedStore(create_store(spark, str(tmp_path_factory.mktemp("plain"))))


def test_merge_updates_stored_averages_and_classmates(spark, folder_of, tmp_path):
    folder = folder_of(
        graph_nodes=nodes("student", 1, 2, 3, carried_avg=3.25)
        + nodes("class_group", 10, 11)
        + nodes("grade", 20, grade_value=3.0)
        + nodes("grade", 21, grade_value=4.5)
        + nodes("lecturer", 30, first_name="Ida", last_name="Moss")
        + nodes("author", 31, last_name="Moss")
        + nodes("book", 40),
        graph_edges=edges("attends", (1, 10), (2, 10), (1, 11))
        + edges("earned", (1, 20), (1, 20), (2, 20))
        + edges("wrote", (31, 40)),
        graph_edge_feed=edges("attends", (2, 11), (3, 11), (3, 11), seen_at=NOON)
        + edges("earned", (1, 21), (2, 20), seen_at=NOON),
    )
    edit.build_graph(spark, folder, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    feed_df = read_dataset(spark, folder, "graph_edge_feed")
    for batch_id in ("feed", "sent again"):
        edit.merge_feed(warehouse, batch_id, feed_df, load_graph(warehouse))
        graph = load_graph(warehouse)
        averages = collect_sorted_rows(graph.nodes["student"], "node_id", "avg_grade")
        assert averages == [(1, 3.5), (2, 3.0), (3, 3.25)]
        assert collect_sorted_rows(graph.edges("classmate")) == [(1, 2), (1, 3), (2, 3)]

    activity_df = library.book_activity(graph)
    assert collect_sorted_rows(activity_df) == [("lecturer", "Ida Moss", 1)]
    assert "is_author" in executed_plan(activity_df)


def test_compaction_merges_and_sorts_lines_without_a_shuffle(
    spark, store, watch_writes
):
    late_lines = [
        line(n, "recent", seq=n, table_name="order_products") for n in range(20)
    ]
    store.append_staged("delivery", make_dataframe(spark, late_lines, STAGED_SCHEMA))
    plans = watch_writes(executed_plan, "/live/")
    store.ranges.compact()
    assert plans and not any("Exchange" in plan for plan in plans)
    rows_per_file = read_rows_per_file(
        store.ranges.lines(), "order_date", "order_id", "id"
    )
    assert sorted(map(len, rows_per_file)) == [1, 21] and all(
        rows == sorted(rows) for rows in rows_per_file
    )
