"""Test that the cost of updating a few keys in a stored table is independent of table size."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermesh.operators.orders import customer_counts
from ordermesh.operators.orders.customer_counts import CUSTOMER_COUNTS
from ordermesh.operators.running_aggregate import RunningAggregate
from ordermesh.sources.keyed_table import MAX_ROWS_SETTING, PARTITION_COLUMN, KeyedTable
from ordermesh.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows
from tests.support.inspection import inject_task_failure, files_of
from tests.support.made_up import DAY


def test_rows_rewritten_by_refresh_do_not_scale_with_table_size(
    spark, configure, tmp_path
):
    configure({MAX_ROWS_SETTING: "100"})

    def make_orders(num_customers: int):
        customer_id = F.col("id").cast("string").alias("customer_id")
        return spark.range(num_customers).select(
            customer_id, F.lit(DAY).alias("order_date")
        )

    rewritten_counts = []
    for size in (400, 12_000):
        names_df = spark.range(size).selectExpr("string(id) AS id", "'Ada' AS name")
        tables = {
            "customers": names_df.withColumn("segment_id", F.lit("0")),
            "segments": names_df,
        }
        warehouse = Warehouse(spark, str(tmp_path / str(size)))
        customer_counts.rebuild(warehouse, "old", make_orders(size), tables)
        files_before = files_of(CUSTOMER_COUNTS.read(warehouse))
        customer_counts.refresh(warehouse, "new", make_orders(3), tables)

        stored_df = warehouse[CUSTOMER_COUNTS.table]
        expected = sorted((str(n), 1 + (n < 3)) for n in range(size))
        assert collect_sorted_rows(stored_df, "customer_id", "orders_count") == expected
        rewritten_counts.append(
            sum(
                pq.read_metadata(f).num_rows for f in files_of(stored_df) - files_before
            )
        )
    assert (
        max(rewritten_counts) <= 3 * 120
        and rewritten_counts[1] <= 2 * rewritten_counts[0]
    )


@pytest.mark.parametrize("section", [None, lambda: F.col("id") % 2 - 1])
def test_partitions_split_as_aggregate_grows(
    spark, configure, warehouse, scratch, section
):
    configure({MAX_ROWS_SETTING: "50"})
    totals = RunningAggregate("t", ("id",), {"n": F.sum}, section)
    expected, partition_counts = Counter(), []
    for batch_index, ids in enumerate(
        [range(30), range(20, 130), range(100, 400), range(0, 400, 50)]
    ):
        with warehouse.batch(str(batch_index)) as batch:
            partial_df = spark.range(ids.start, ids.stop, ids.step).selectExpr(
                "id", "1L AS n"
            )
            totals.fold(batch, partial_df, scratch)
        expected.update(ids)
        partition_counts.append(len(warehouse.partitions("t")))
    stored_rows = collect_sorted_rows(warehouse["t"], "id", "n", PARTITION_COLUMN)
    assert [row[:2] for row in stored_rows] == sorted(expected.items())
    assert (
        (2 if section else 1)
        == partition_counts[0]
        < partition_counts[1]
        < partition_counts[2]
    )
    assert max(Counter(partition for *_, partition in stored_rows).values()) <= 70


def test_rows_reinserted_into_emptied_partitions_are_readable(
    spark, configure, warehouse
):
    configure({MAX_ROWS_SETTING: "2"})
    table = KeyedTable("t", ("id",))
    initial_df = spark.range(16)
    with warehouse.batch("fill") as batch:
        table.start(batch, initial_df)
    with warehouse.batch("empty") as batch:
        table.revise(
            batch,
            initial_df.filter("id > 0"),
            lambda stored_df: stored_df.filter("id = 0"),
        )
    assert len(warehouse.partitions("t")) == 1

    new_df = spark.range(5, 9)
    with pytest.raises(Exception, match="made up"), warehouse.batch("refill") as batch:
        table.revise(
            batch,
            new_df,
            lambda stored_df: inject_task_failure(stored_df.union(new_df)),
        )
    with warehouse.batch("refill") as batch:
        table.revise(batch, new_df, new_df.union)
    assert collect_sorted_rows(table.read(warehouse)) == [(0,), (5,), (6,), (7,), (8,)]
    partition_rows = collect_sorted_rows(table.read_near(warehouse, spark.range(7, 8)))
    assert (7,) in partition_rows and len(partition_rows) < 5


def test_unpartitioned_table_is_migrated_to_keyed_layout(spark, warehouse):
    with warehouse.batch("plain") as batch:
        batch.replace("t", spark.range(3))
    table = KeyedTable("t", ("id",))
    with warehouse.batch("revise") as batch:
        table.revise(
            batch, spark.range(1), lambda stored_df: stored_df.filter("id > 0")
        )
    assert collect_sorted_rows(table.read(warehouse)) == [(1,), (2,)]
