"""Tests for writing late-arriving rows to an archive. All data is synthetic."""

import datetime as dt

from ordermesh.model.orders import TABLES
from ordermesh.operators.layout.date_partitions import PartitionedOrders
from tests.support.compare import collect_sorted_rows
from tests.support.inspection import get_compression_codecs
from tests.support.made_up import make_dataframe, line, order

ORDERS, LINES = (TABLES[name].schema for name in ("orders", "order_products"))


def test_late_rows_use_target_partition_compression_codec(spark, warehouse, scratch):
    def make_orders_and_lines(label: str):
        orders_df = make_dataframe(spark, [order(label, dt.date(2021, 5, 5))], ORDERS)
        return orders_df, make_dataframe(spark, [line(label, label)], LINES)

    partitioned_orders = PartitionedOrders(warehouse)
    partitioned_orders.store("first", *make_orders_and_lines("first"))
    partitioned_orders.archive("archive", dt.date(2024, 1, 1))
    with warehouse.batch("late") as batch:
        partitioned_orders.add(batch, *make_orders_and_lines("late"), scratch)
    for df in (partitioned_orders.orders(), partitioned_orders.lines()):
        assert collect_sorted_rows(df, "location") == [
            ("archive",)
        ] * 2 and get_compression_codecs(df) == {"ZSTD"}
