"""Lines that arrive before their order are buffered across restarts. All data is synthetic."""

from pathlib import Path

import pytest

from ordermesh.model.orders import TABLES
from ordermesh.sources.inputs import read_order_tables
from ordermesh.sources.keyed_table import MAX_ROWS_SETTING
from ordermesh.sources.warehouse import Warehouse
from ordermesh.streaming import matching
from ordermesh.streaming import orders as order_jobs
from ordermesh.streaming.replay import read_input_stream
from tests.support.compare import collect_sorted_rows
from tests.support.inspection import get_compression_codecs
from tests.support.made_up import (
    DAY,
    make_dataframe,
    line,
    order,
    make_minimal_store,
    uid,
)

ORDERS, LINES = (
    TABLES[name].schema.toNullable() for name in ("orders", "order_products")
)


@pytest.fixture
def stream_of(spark, tmp_path: Path):
    """Return a helper that appends rows to an input directory and streams all of its contents."""

    def append_and_stream(input_dir: str, rows: list[dict], schema):
        make_dataframe(spark, rows, schema).write.parquet(
            str(tmp_path / input_dir), mode="append"
        )
        return read_input_stream(spark, str(tmp_path / input_dir), schema)

    return append_and_stream


def run(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def test_lines_are_counted_once_regardless_of_arrival_order(
    spark, folder_of, stream_of, warehouse, configure
):
    configure({MAX_ROWS_SETTING: "2"})
    tables = read_order_tables(spark, folder_of(**make_minimal_store()))

    def restart_with(orders: list[dict], lines: list[dict]) -> tuple[list, list, list]:
        reopened = Warehouse(spark, warehouse.root)
        streams = stream_of("orders", orders, ORDERS), stream_of("lines", lines, LINES)
        run(matching.match_orders_with_lines(*streams, reopened, tables))
        line_dfs = matching.EARLY_LINES.read(reopened), reopened[matching.MATCHED_LINES]
        return collect_sorted_rows(matching.read_order_totals(reopened)), *(
            collect_sorted_rows(df, "id") for df in line_dfs
        )

    def make_id_rows(*labels: object) -> list[tuple]:
        return sorted((uid(label),) for label in labels)

    orphan_totals = (uid("never"), "waiting", None, None, None, 1, 10.0, None)
    early_lines = [line(1, "late"), line(2, "late"), line(3, "never", profit=None)]
    totals, pending_ids, matched_ids = restart_with([order("early")], early_lines)
    assert (pending_ids, matched_ids) == (make_id_rows(1, 2, 3), [])
    assert set(totals) == {
        (uid("early"), "no_lines", DAY, "Ada", "Brook", 0, None, None),
        (uid("late"), "waiting", None, None, None, 2, 20.0, 4.0),
        orphan_totals,
    }

    late_order = order("late", customer_id=uid("nobody"))
    totals, pending_ids, matched_ids = restart_with(
        [late_order], [line(4, "late"), line(5, "early")]
    )
    assert (pending_ids, matched_ids) == (make_id_rows(3), make_id_rows(1, 2, 4, 5))
    assert len(totals) == 3 and set(totals) == {
        (uid("early"), "matched", DAY, "Ada", "Brook", 1, 10.0, 2.0),
        (uid("late"), "matched", DAY, None, "Brook", 3, 30.0, 6.0),
        orphan_totals,
    }


def test_monthly_sales_count_each_line_once_after_restart_with_new_orders(
    spark, stream_of, warehouse
):
    def restart_with(order_labels: list[str], lines: list[dict]) -> tuple[list, list]:
        reopened = Warehouse(spark, warehouse.root)
        tables = {
            "orders": make_dataframe(spark, list(map(order, order_labels)), ORDERS)
        }
        run(
            order_jobs.sum_month_sales(
                stream_of("lines", lines, LINES), reopened, tables
            )
        )
        sales = order_jobs.MONTH_SALES
        pending = order_jobs.UNDATED_LINES
        return collect_sorted_rows(sales.read(reopened), "lines"), collect_sorted_rows(
            pending.read(reopened), "id"
        )

    assert restart_with(["a"], [line(1, "a"), line(2, "b")]) == ([(1,)], [(uid(2),)])
    assert restart_with(["a", "b"], [line(3, "b"), line(4, "c")]) == (
        [(3,)],
        [(uid(4),)],
    )


def test_matched_lines_are_materialized_once_before_write(
    spark, folder_of, stream_of, warehouse, configure, watch_writes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = read_order_tables(spark, folder_of(**make_minimal_store()))
    lines = [line(n, "a") for n in range(100)] + [line("early", "b")]
    streams = stream_of("orders", [order("a")], ORDERS), stream_of(
        "lines", lines, LINES
    )
    written_counts = watch_writes(lambda df: df.count(), "/scratch-")
    run(matching.match_orders_with_lines(*streams, warehouse, tables))
    assert sum(written_counts) < 110 and get_compression_codecs(
        warehouse[matching.MATCHED_LINES]
    ) == {"ZSTD"}

    late_order_stream = stream_of("orders", [order("b")], ORDERS)
    run(
        matching.match_orders_with_lines(
            late_order_stream, streams[1], warehouse, tables
        )
    )
    assert collect_sorted_rows(warehouse[matching.MATCHED_LINES], "id") == sorted(
        (row["id"],) for row in lines
    )
    assert matching.EARLY_LINES.read(warehouse).isEmpty()
    totals = collect_sorted_rows(
        matching.read_order_totals(warehouse), "status", "customer_name", "lines"
    )
    assert totals == [("matched", "Ada", 1), ("matched", "Ada", 100)]
