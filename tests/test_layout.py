import datetime as dt
import zlib
from itertools import chain

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermesh.functions.dates import Period
from ordermesh.model.orders import STAGED_SCHEMA
from ordermesh.operators.layout import clustering
from ordermesh.operators.layout.bucketing import BucketedPair, store_bucketed
from ordermesh.operators.layout.date_partitions import (
    ARCHIVE_OF,
    LIVE_LINES,
    LIVE_ORDERS,
    PartitionedOrders,
)
from ordermesh.operators.orders.reports import month_orders
from ordermesh.plans import layouts, layouts_sql
from ordermesh.sources.files import Folder
from ordermesh.sources.graph_store import node_table
from ordermesh.sources.inputs import read_graph, read_order_tables
from ordermesh.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.inspection import (
    executed_plan,
    inject_task_failure,
    files_of,
    list_parquet_files,
    read_rows_per_file,
)
from tests.support.made_up import make_dataframe, order

CUTOFF = dt.date(2022, 1, 1)


@pytest.fixture(scope="module")
def tables(spark, sample):
    return read_order_tables(spark, sample)


@pytest.fixture
def partitioned(tables, warehouse) -> PartitionedOrders:
    partitioned_orders = PartitionedOrders(warehouse)
    partitioned_orders.store("store", tables["orders"], tables["order_products"])
    return partitioned_orders


def range_of(file) -> int:
    return int(file.parent.name.removeprefix("range_id="))


def test_files_are_globally_sorted_and_balanced_despite_date_skew(tables, warehouse):
    skewed_date = F.when(F.hash("id") % 3 == 0, dt.date(2024, 12, 2)).otherwise(
        F.col("order_date")
    )
    orders_df = tables["orders"].withColumn("order_date", skewed_date)
    for _run in range(2):
        clustering.store_extract(
            warehouse, "sort", "orders", orders_df, order=["order_date", "id"], files=12
        )

    rows_per_file = sorted(read_rows_per_file(warehouse["orders"], "order_date", "id"))
    assert list(chain(*rows_per_file)) == collect_sorted_rows(
        orders_df, "order_date", "id"
    )
    assert max(map(len, rows_per_file)) < orders_df.count() / 6
    assert list_parquet_files(warehouse.root) == files_of(warehouse["orders"])


def test_node_tables_are_sorted_by_lookup_property(spark, sample, warehouse):
    graph = read_graph(spark, sample)
    clustering.cluster_nodes(warehouse, "nodes", graph)
    for label, lookup_column in clustering.LOOKUP_PROPERTIES.items():
        written_df = warehouse[node_table(label)]
        assert collect_sorted_rows(written_df) == collect_sorted_rows(
            graph.nodes[label]
        )
        assert read_rows_per_file(written_df, lookup_column) == [
            collect_sorted_rows(written_df, lookup_column)
        ]


def test_recompress_reduces_table_size_and_preserves_rows(tables, warehouse):
    with warehouse.batch("copy") as batch:
        batch.replace("lines", tables["order_products"], compression="uncompressed")
    files_before = files_of(warehouse["lines"])
    clustering.recompress(warehouse, "shrink", "lines")
    files_after = files_of(warehouse["lines"])

    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in files_after
    } == {"ZSTD"}
    assert sum(file.stat().st_size for file in files_after) < sum(
        file.stat().st_size for file in files_before
    )
    assert collect_sorted_rows(warehouse["lines"]) == collect_sorted_rows(
        tables["order_products"]
    )


def test_bucketed_joins_avoid_shuffle_and_isolate_hot_key(spark, sample, tables):
    layouts.layout_bucketed(spark, sample, buckets=2)
    table_names = {table.name for table in spark.catalog.listTables()}
    result_df = layouts.layout_bucketed(spark, sample, buckets=16)
    assert {table.name for table in spark.catalog.listTables()} == table_names

    hot_products_df = spark.table(
        f"by_product_{zlib.crc32(sample.encode()):08x}_hot_parents"
    )
    assert collect_sorted_rows(hot_products_df, "id") == collect_sorted_rows(
        tables["order_products"].agg(F.mode("product_id"))
    )
    assert_matches_sql(result_df, sample, layouts_sql.LAYOUT_BUCKETED)
    branches = executed_plan(result_df).split("functions=[count(1)]")
    bucketed_branches = [branch for branch in branches if "SortMergeJoin" in branch]
    assert len(bucketed_branches) == 3 and not any(
        "Exchange" in branch for branch in bucketed_branches
    )


def test_each_partition_file_is_sorted(partitioned):
    rows_per_file = read_rows_per_file(
        partitioned.warehouse[LIVE_ORDERS], "order_date", "id"
    )
    assert len(rows_per_file) > 5 and all(
        rows == sorted(rows) for rows in rows_per_file
    )


def test_period_reads_prune_partitions(partitioned, tables):
    # Corrupt the files in all other partitions so that reading any of them fails.
    for file in list_parquet_files(partitioned.warehouse.root):
        if range_of(file) not in (5, 6):
            file.write_bytes(b"not Parquet")
    period = Period(dt.date(2023, 7, 1), dt.date(2025, 1, 1))
    expected_df = tables["orders"].filter(period.contains("order_date"))
    assert collect_sorted_rows(
        partitioned.read_period(period).drop("range_id")
    ) == collect_sorted_rows(expected_df)
    pruned_df = month_orders(partitioned.tables_for(period, tables), period.start)
    assert collect_sorted_rows(pruned_df) == collect_sorted_rows(
        month_orders(tables, period.start)
    )


def test_archive_moves_only_partitions_before_cutoff(partitioned):
    warehouse = partitioned.warehouse
    files_before = list_parquet_files(warehouse.root)
    partitioned.archive("first", CUTOFF)
    files_after = list_parquet_files(warehouse.root)

    assert list_parquet_files(f"{warehouse.root}/live") == {
        file for file in files_before if range_of(file) > 3
    }
    assert {
        range_of(file) for file in list_parquet_files(f"{warehouse.root}/archive")
    } == {1, 2, 3}
    assert len(files_after) == len(files_before)
    partitioned.archive("second", CUTOFF)
    assert list_parquet_files(warehouse.root) == files_after


@pytest.mark.parametrize("renames_before_stop", [0, 1, 3])
def test_interrupted_archive_does_not_lose_or_duplicate_rows(
    spark, partitioned, tables, monkeypatch, renames_before_stop
):
    original_move, completed_moves = Folder.move, []
    inventory_before = collect_sorted_rows(partitioned.inventory().drop("location"))

    def move_until_interrupted(folder: Folder, source: str, target: str) -> None:
        if len(completed_moves) == renames_before_stop:
            raise InterruptedError
        completed_moves.append(original_move(folder, source, target))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_until_interrupted)
        partitioned.archive("archive", CUTOFF)

    reopened = Warehouse(spark, partitioned.warehouse.root)
    assert (
        collect_sorted_rows(PartitionedOrders(reopened).inventory().drop("location"))
        == inventory_before
    )
    assert reopened.unused_folders() == []
    PartitionedOrders(reopened).archive("archive", CUTOFF)
    for live_table, source in ((LIVE_ORDERS, "orders"), (LIVE_LINES, "order_products")):
        combined_df = reopened[live_table].union(reopened[ARCHIVE_OF[live_table]])
        assert collect_sorted_rows(
            combined_df, *tables[source].columns
        ) == collect_sorted_rows(tables[source])


def test_archived_partition_is_not_recreated_in_live_table(spark, partitioned, tables):
    partitioned.archive("first", CUTOFF)
    inventory_before = collect_sorted_rows(partitioned.inventory())
    partitioned.store("store again", tables["orders"], tables["order_products"])
    assert collect_sorted_rows(partitioned.inventory()) == inventory_before
    partitioned.archive("second", CUTOFF)

    late_df = make_dataframe(
        spark, [order("late", dt.date(2021, 5, 5), seq=1)], STAGED_SCHEMA
    )
    assert partitioned.merge_late_orders("late", late_df) == [3]
    expected = [
        (n, location, num_orders + (n == 3), *rest)
        for n, location, num_orders, *rest in inventory_before
    ]
    assert collect_sorted_rows(partitioned.inventory()) == expected


def test_late_orders_rewrite_only_affected_partitions(spark, partitioned, tables):
    existing_id = tables["orders"].first().id
    late_orders = [
        order("late", dt.date(2021, 5, 5), seq=1),
        order("late", dt.date(2024, 5, 5), seq=2),
        order("known", dt.date(2023, 5, 5), seq=3, id=existing_id),
        order("undated", None, seq=4),
    ]
    late_df = make_dataframe(spark, late_orders, STAGED_SCHEMA)
    files_before = files_of(partitioned.warehouse[LIVE_ORDERS])

    assert partitioned.merge_late_orders("late", late_df) == [3]
    orders_df = partitioned.warehouse[LIVE_ORDERS]
    assert {range_of(file) for file in files_of(orders_df) ^ files_before} == {3}
    assert orders_df.count() == tables["orders"].count() + 1
    assert all(
        rows == sorted(rows)
        for rows in read_rows_per_file(orders_df, "order_date", "id")
    )
    assert partitioned.merge_late_orders("late again", late_df) == []


def test_failed_overwrite_leaves_existing_partition_readable(
    spark, partitioned, tables
):
    warehouse = partitioned.warehouse
    with pytest.raises(Exception, match="made up"), warehouse.batch("rebuild") as batch:
        batch.replace_partitions(
            LIVE_ORDERS, inject_task_failure(warehouse[LIVE_ORDERS]), [3]
        )
    assert (
        Warehouse(spark, warehouse.root)[LIVE_ORDERS].count()
        == tables["orders"].count()
    )


def test_all_layouts_save_bytes_and_date_layouts_skip_files(spark, large_sample):
    report = layouts.layout_savings_report(spark, large_sample).collect()
    source_tables = read_order_tables(spark, large_sample)
    assert len(report) == 6
    for row in report:
        assert row.row_count == source_tables[row.table_name].count()
        assert 0 < row.report_bytes <= row.bytes
        assert (
            (row.bytes_saved > 0)
            == (row.report_bytes_saved > 0)
            == (row.layout != "plain")
        )
        assert (row.report_files_saved > 0) == (row.layout in ("sorted", "partitioned"))


def test_bucket_size_stays_bounded_as_data_grows(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "50000"})
    pair = BucketedPair("sized", "parent_id")
    max_rows_per_file = []
    for size in (4_000, 16_000):
        children_df = spark.range(size).selectExpr(
            "id AS parent_id", "repeat('x', 84) AS text"
        )
        store_bucketed(spark.range(size), children_df, pair, str(tmp_path))
        assert sum(joined_df.count() for joined_df in pair.joins(spark)) == size
        max_rows_per_file.append(
            max(
                map(len, read_rows_per_file(spark.table("sized_children"), "parent_id"))
            )
        )
    assert max_rows_per_file[1] < 1.2 * max_rows_per_file[0]
