"""End-to-end workflows that ingest data into an order store or graph and query the result."""

import datetime as dt
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.frames import union_all
from ordermesh.functions.dates import utc_midnight
from ordermesh.model.graph import Graph
from ordermesh.operators.graph import edit, enrich, retraction
from ordermesh.operators.orders import ingest, lookups
from ordermesh.operators.orders.dated_store import DatedStore
from ordermesh.operators.report_tables import write_reports
from ordermesh.plans import graph_reports as on_graph
from ordermesh.plans import reports as on_store
from ordermesh.session import run_concurrently
from ordermesh.sources.graph_store import load_graph
from ordermesh.sources.inputs import read_dataset
from ordermesh.sources.order_store import create_store_from_input
from ordermesh.sources.scratch import Scratch, create_scratch_folder, save_result
from ordermesh.sources.warehouse import Warehouse
from ordermesh.streaming.orders import ingest_stream, read_pre_stream_tables
from ordermesh.streaming.replay import Feed, replay_feeds, assign_batches_by_range

# Table that records the store's counts after each lifecycle stage.
_STAGE_CENSUS = "stage_census"

_GRAPH_REPORTS = (
    on_graph.graph_course_average,
    on_graph.graph_top_students,
    on_graph.graph_lecturer_reach,
    on_graph.graph_enrolment_union,
    on_graph.graph_programme_books,
    on_graph.graph_own_books,
    on_graph.graph_book_activity_union,
)

# Maps report-specific columns to their shared names in the combined graph report.
_SHARED_COLUMNS = {
    "course": "name",
    "programme": "name",
    "ranking": "kind",
    "students": "n",
    "books": "n",
}


def store_reports(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = dt.date(2025, 10, 12),
    root: str = "",
) -> DataFrame:
    """Load the requests into a store kept by date range, and list four sales reports made from it.

    The store lies at ``root``, by default in a new folder. A second run there changes no table.
    """
    store = DatedStore.fill(
        spark, folder, root or create_scratch_folder(spark, "store").root
    )
    store.load_requests(
        "requests", read_dataset(spark, folder, "order_requests", verify=True)
    )
    report_params = {
        on_store.orders_by_subcategory_country: {},
        on_store.latest_lines_per_customer: {},
        on_store.month_orders: {"as_of": as_of},
        on_store.customers_with_orders: {},
    }
    reports = write_reports(store.warehouse, report_params)
    reports["latest_lines_per_customer"] = reports[
        "latest_lines_per_customer"
    ].withColumnsRenamed({"product_name": "latest_product", "sales": "latest_sales"})
    return _union_reports(reports).select(
        *("report", "order_id", "order_date", "ship_date"),
        *(
            "product_name",
            "sales",
            "quantity",
            "profit",
            "latest_product",
            "latest_sales",
        ),
        *("customer_id", "customer_name", "segment", "orders_count"),
    )


def graph_reports(spark: SparkSession, folder: str, root: str = "") -> DataFrame:
    """Build the graph, merge the feed, and union seven reports with the classmate edge count.

    The graph is written to ``root`` (a new folder by default), overwriting any existing graph.
    """
    root = root or create_scratch_folder(spark, "graph").root
    graph = edit.build_graph(spark, folder, root)
    warehouse = Warehouse(spark, root)
    feed = read_dataset(spark, folder, "graph_edge_feed", verify=True)
    edit.merge_feed(warehouse, "feed", feed, graph)

    reports = write_reports(warehouse, {report: {} for report in _GRAPH_REPORTS})
    aligned_reports = {
        name: df.withColumnsRenamed(_SHARED_COLUMNS) for name, df in reports.items()
    }
    aligned_reports["graph_classmates"] = (
        load_graph(warehouse).edges("classmate").selectExpr("count(*) n")
    )
    return _union_reports(aligned_reports).select(
        "report",
        "kind",
        "position",
        "name",
        "first_name",
        "last_name",
        "n",
        "avg_grade",
        "titles",
    )


def archive_late_delivery(
    spark: SparkSession,
    folder: str,
    cutoff: dt.date = dt.date(2024, 1, 1),
    next_cutoff: dt.date = dt.date(2025, 1, 1),
) -> DataFrame:
    """Append staged rows to a partly archived store and return partition stats at two cutoffs."""
    store = DatedStore.fill(spark, folder, create_scratch_folder(spark, "store").root)
    store.archive(cutoff)
    store.append_staged(
        "delivery", read_dataset(spark, folder, "staged_rows", verify=True)
    )
    # Archiving moves files, so materialize the first inventory before advancing the cutoff.
    inventory_before = save_result(_partition_inventory(store, cutoff, "delivery"))
    store.archive(next_cutoff)
    return inventory_before.unionByName(
        _partition_inventory(store, next_cutoff, "delivery")
    )


def store_lifecycle(
    spark: SparkSession,
    folder: str,
    stream_from: dt.date = dt.date(2025, 11, 1),
    cutoff: dt.date = dt.date(2025, 1, 1),
    root: str = "",
) -> DataFrame:
    """Load, archive, stream into, append to and compact a store, recording counts after each stage.

    Requests received before ``stream_from`` are loaded as a batch, and the rest are streamed. The
    store is located at ``root``, which defaults to a new folder. Rerunning with the same ``root``
    resumes after the last completed batch, micro-batch or partition, so the job is idempotent.
    """
    requests = read_dataset(spark, folder, "order_requests", verify=True)
    staged = read_dataset(spark, folder, "staged_rows", verify=True)
    is_batch = (F.col("received_at") < utc_midnight(stream_from)).eqNullSafe(True)
    store = DatedStore(
        Warehouse(spark, root or create_scratch_folder(spark, "store").root)
    )
    stages = {
        "created": partial(store.take_over, folder),
        "loaded": partial(store.load_requests, "requests", requests.filter(is_batch)),
        "archived": partial(store.archive, cutoff),
        "streamed": partial(_stream_into, store.warehouse, requests.filter(~is_batch)),
        "appended": partial(store.append_staged, "delivery", staged),
        "compacted": store.ranges.compact,
    }
    for stage, run_stage in stages.items():
        batch_id = f"{_STAGE_CENSUS}:{stage}"
        if batch_id not in store.warehouse.batches:
            run_stage()
            with store.warehouse.batch(batch_id) as batch:
                batch.append(
                    _STAGE_CENSUS,
                    store.census().select(F.lit(stage).alias("stage"), "*"),
                )
    return store.warehouse[_STAGE_CENSUS]


def store_lookups(spark: SparkSession, folder: str, root: str = "") -> DataFrame:
    """Load the requests, then look up every order, customer, date and product they reference."""
    store = DatedStore.fill(
        spark, folder, root or create_scratch_folder(spark, "store").root
    )
    requests = read_dataset(spark, folder, "order_requests", verify=True)
    store.load_requests("requests", requests)
    keys = ("order_id", "customer_id", "order_date", F.explode("items.product_name"))

    def summarize_lookup(kind: str, key: Column | str) -> DataFrame:
        with Scratch(spark) as scratch:
            result = lookups.look_up(store, kind, requests.select(key), scratch)
            return save_result(result.summary().select(F.lit(kind).alias("kind"), "*"))

    tasks = [
        partial(summarize_lookup, *pair)
        for pair in zip(lookups.KINDS, keys, strict=True)
    ]
    return union_all(run_concurrently(spark, tasks))


def store_conversion(
    spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2023, 1, 1)
) -> DataFrame:
    """Convert a plain store to one kept by date range, archive its old years, and size each range.

    A range's different ``customers`` and ``products`` are counted in the index alone.
    """
    store = DatedStore.convert(create_store_from_input(spark, folder))
    store.archive(cutoff)
    index_entries = store.ranges.with_range(store.ranges.index.entries())
    distinct_counts = (
        index_entries.filter(F.col("key_column") != "id")
        .dropDuplicates(["range_id", "key_column", "key"])
        .groupBy("range_id")
        .agg(
            F.count_if(F.col("key_column") == "customer_id").alias("customers"),
            F.count_if(F.col("key_column") == "product_id").alias("products"),
        )
    )
    return store.ranges.inventory().join(distinct_counts, "range_id")


def graph_retract(
    spark: SparkSession,
    folder: str,
    final_year: int = 3,
    closed_semester: str = "autumn",
    annulled_from: dt.date = dt.date(2025, 6, 24),
) -> DataFrame:
    """Build the graph, delete obsolete nodes, and compare node metrics before and after.

    Deletes final-year students, closed class groups, annulled exams (cascading to their grades)
    and authors with no books. Returns the stored average and link count of each remaining student
    and lecturer, before and after the deletion.
    """
    root = create_scratch_folder(spark, "graph").root
    graph_before = edit.build_graph(spark, folder, root)
    annulled_exams = graph_before.nodes["exam"].filter(
        F.col("exam_date") >= annulled_from
    )
    annulled_edges = graph_before.edges("for_exam").join(
        annulled_exams.selectExpr("node_id AS dst"), "dst"
    )
    authors_with_books = (
        graph_before.edges("wrote").selectExpr("src AS node_id").distinct()
    )
    nodes_to_delete = [
        graph_before.find("student", study_year=final_year),
        graph_before.find("class_group", semester=closed_semester),
        annulled_exams,
        graph_before.nodes["grade"].join(
            annulled_edges.selectExpr("src AS node_id"), "node_id", "left_semi"
        ),
        graph_before.nodes["author"].join(authors_with_books, "node_id", "left_anti"),
    ]
    warehouse = Warehouse(spark, root)
    retraction.withdraw_nodes(
        warehouse, "withdraw", union_all(df.select("node_id") for df in nodes_to_delete)
    )

    def get_node_metrics(graph: Graph, suffix: str) -> DataFrame:
        return enrich.standings(graph).toDF(
            "node_id", "label", f"avg_{suffix}", f"links_{suffix}"
        )

    return (
        get_node_metrics(graph_before, "before")
        .join(get_node_metrics(load_graph(warehouse), "after"), ["node_id", "label"])
        .select(
            "node_id", "label", "avg_before", "avg_after", "links_before", "links_after"
        )
    )


def _stream_into(store: Warehouse, requests: DataFrame) -> None:
    """Stream the requests into the store.

    The input folder is kept in the store next to the checkpoint, so that both survive a restart.
    """
    options = ingest.IngestOptions(known=read_pre_stream_tables(store))
    job = partial(ingest_stream, store=store, options=options)
    replay_feeds(
        [Feed(requests, assign_batches_by_range(requests, "seq"))],
        job,
        store.stream_folder("requests"),
    )


def _union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    tagged_reports = (
        df.withColumn("report", F.lit(name)) for name, df in reports.items()
    )
    return union_all(tagged_reports, fill_missing=True)


def _partition_inventory(
    store: DatedStore, cutoff: dt.date, batch_id: str
) -> DataFrame:
    return (
        store.ranges.inventory()
        .join(store.ranges.additions(batch_id), "range_id", "left")
        .fillna({"orders_added": 0, "lines_added": 0})
        .select(
            F.lit(cutoff).alias("cutoff"),
            *(
                "range_id",
                "location",
                "orders",
                "lines",
                "orders_added",
                "lines_added",
                "sales",
            ),
        )
    )
