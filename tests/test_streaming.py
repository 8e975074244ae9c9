"""Each streaming job matches its batch equivalent, even when micro-batches are interrupted."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermesh.operators.graph import edit
from ordermesh.operators.orders import ingest
from ordermesh.plans import streams, streams_sql
from ordermesh.sources.inputs import read_dataset, read_graph
from ordermesh.sources.order_store import seed_store
from ordermesh.sources.warehouse import Batch
from ordermesh.streaming import graph as graph_jobs
from ordermesh.streaming import orders as order_jobs
from ordermesh.streaming.replay import assign_batches_by_range, replay
from ordermesh.streaming.sink import write_batches
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.made_up import (
    DAY,
    NOON,
    edges,
    line,
    nodes,
    order,
    request,
    make_minimal_store,
)
from tests.support.one_by_one import ReferenceStore


@pytest.fixture
def attempts(monkeypatch) -> Counter:
    """Inject two failures into every stream's second micro-batch, restarting after each.

    The first occurs after the rows are written but before the batch is committed. The second
    occurs after the commit but before Spark checkpoints it, so the micro-batch is redelivered.
    """
    original_commit = Batch.commit
    original_start = DataStreamWriter.start
    counts = Counter()

    def commit_with_failures(batch: Batch) -> None:
        attempt = counts["stops"] if batch.id.endswith(":1") else None
        if attempt == 0:
            batch.flush()
        else:
            original_commit(batch)
        if attempt in (0, 1):
            counts["stops"] += 1
            raise InterruptedError("stop made up for the test")

    def start_with_retries(writer: DataStreamWriter):
        while True:
            query = original_start(writer)
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as exc:
                assert "stop made up for the test" in str(exc)

    monkeypatch.setattr(Batch, "commit", commit_with_failures)
    monkeypatch.setattr(DataStreamWriter, "start", start_with_retries)
    return counts


@pytest.mark.parametrize(
    "name", [name for name in dir(streams) if name.startswith("stream_")]
)
def test_restarts_do_not_lose_or_duplicate_rows(spark, messy_folder, attempts, name):
    result_df = getattr(streams, name)(spark, messy_folder)
    assert attempts["stops"] == 2
    assert_matches_sql(result_df, messy_folder, getattr(streams_sql, name.upper()))


def test_replay_delivers_rows_exactly_once_and_in_order(spark, warehouse):
    df = spark.range(120).repartition(5)

    def append_batch(batch_df, batch, _scratch):
        batch.append("t", batch_df)

    def build_writer(stream):
        return write_batches(stream, warehouse, "copy", append_batch)

    replay(df, build_writer, assign_batches_by_range(df, "id", deliveries=4))
    result_df = warehouse.read_with_batch_ids("t")
    assert collect_sorted_rows(result_df) == [
        (row_id, f"copy:{row_id // 30}") for row_id in range(120)
    ]


def test_serial_stream_matches_row_by_row_reference(
    spark, messy_rows, messy_folder, warehouse
):
    store = seed_store(spark, messy_folder, warehouse.root)
    requests_df = read_dataset(spark, messy_folder, "order_requests")
    options = ingest.IngestOptions(serial=True)
    batch_index = assign_batches_by_range(requests_df, "seq", deliveries=2)
    replay(
        requests_df,
        lambda stream: order_jobs.ingest_stream(stream, store, options),
        batch_index,
    )

    reference = ReferenceStore(messy_rows)
    outcomes = reference.load(messy_rows["order_requests"], serial=True)
    rejected = {
        seq: outcome for seq, outcome in outcomes.items() if outcome != "accepted"
    }
    assert dict(collect_sorted_rows(store[ingest.REFUSED], "seq", "reason")) == rejected
    assert {
        table: store[table].count() for table in reference.rows
    } == reference.sizes()


def test_stream_quarantines_invalid_edges(spark, messy_folder, warehouse):
    graph = read_graph(spark, messy_folder)
    feed_df = read_dataset(spark, messy_folder, "graph_edge_feed")
    replay(
        feed_df, lambda stream: graph_jobs.merge_edge_stream(stream, warehouse, graph)
    )
    invalid_df = edit.validate_edges(feed_df, graph).filter(F.isnotnull("reason"))
    assert (
        collect_sorted_rows(warehouse[edit.QUARANTINE_TABLE])
        == collect_sorted_rows(invalid_df)
        != []
    )


@pytest.mark.parametrize(
    ("name", "table", "columns", "states"),
    [
        (
            "stream_customers_with_orders",
            "customers_with_orders",
            ["customer_name", "orders_count"],
            [[("Ada", 1)], [("Ada", 2)]],
        ),
        (
            "stream_month_sales",
            "month_sales",
            ["order_month", "lines", "sales"],
            [[(DAY.replace(day=1), 1, 10.0)], [(DAY.replace(day=1), 2, 20.0)]],
        ),
        ("stream_intake_hourly", "hourly_intake", ["requests"], [[(1,)], [(2,)]]),
        (
            "stream_student_average",
            "student_averages",
            ["node_id", "added", "avg_grade"],
            [
                [(1, added, mean), (2, 0, 4.25)]
                for added, mean in enumerate([4.25, 2.0, 3.5])
            ],
        ),
    ],
)
def test_sink_table_is_up_to_date_after_each_micro_batch(
    spark, folder_of, monkeypatch, name, table, columns, states
):
    original_commit, snapshots = Batch.commit, []

    def commit_and_snapshot(batch: Batch) -> None:
        is_new = batch.id not in batch.warehouse.batches
        original_commit(batch)
        if is_new:
            snapshots.append(collect_sorted_rows(batch.warehouse[table], *columns))

    def replay_row_by_row(df, job) -> None:
        replay(df, job, F.monotonically_increasing_id())

    monkeypatch.setattr(Batch, "commit", commit_and_snapshot)
    monkeypatch.setattr(streams, "replay", replay_row_by_row)
    grades = nodes("grade", 10, grade_value=2.0) + nodes("grade", 11, grade_value=5.0)
    datasets = make_minimal_store() | {
        "order_headers": [order(1), order(2)],
        "order_products": [line("a", 1), line("b", 2)],
        "order_requests": [request(1), request(2)],
        "graph_nodes": nodes("student", 1, 2, carried_avg=4.25) + grades,
        "graph_edge_feed": edges("earned", (1, 10), (1, 11), seen_at=NOON),
    }
    getattr(streams, name)(spark, folder_of(**datasets))
    assert snapshots == states
