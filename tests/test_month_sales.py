"""Write and shuffle volume of a monthly sales micro-batch. All data is synthetic."""

from ordermesh.model.orders import TABLES
from ordermesh.streaming.orders import MONTH_SALES, sum_month_sales
from ordermesh.streaming.replay import read_input_stream
from tests.support.compare import collect_sorted_rows
from tests.support.inspection import get_compression_codecs, shuffled_rows
from tests.support.made_up import make_dataframe, line, order, uid

ORDERS, LINES = (
    TABLES[name].schema.toNullable() for name in ("orders", "order_products")
)


def test_materializes_lines_once_and_shuffles_totals_once(
    spark, warehouse, watch_writes, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    tables = {"orders": make_dataframe(spark, [order("a")], ORDERS)}
    lines = [line(n, "a", product_id=uid(n % 20)) for n in range(100)]
    make_dataframe(spark, lines, LINES).write.parquet(input_dir)
    written_counts = watch_writes(lambda df: df.count(), "/scratch-")
    shuffled_counts = watch_writes(shuffled_rows, f"/{MONTH_SALES.table}/")
    writer = sum_month_sales(
        read_input_stream(spark, input_dir, LINES), warehouse, tables
    )
    writer.trigger(availableNow=True).start().awaitTermination()

    totals_df = MONTH_SALES.read(warehouse)
    assert collect_sorted_rows(totals_df, "lines", "sales") == [(5, 50.0)] * 20
    assert (written_counts, shuffled_counts, get_compression_codecs(totals_df)) == (
        [100, 20],
        [20],
        {"ZSTD"},
    )
