"""Command-line interface, run with ``python -m ordermesh <command>`` or ``spark-submit``."""

import argparse
import datetime as dt
import inspect
import sys
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ordermesh.errors import OrderMeshError
from ordermesh.model.orders import REQUEST_SCHEMA
from ordermesh.operators.graph import edit, retraction, structure
from ordermesh.operators.layout import clustering
from ordermesh.operators.layout.date_partitions import PartitionedOrders
from ordermesh.operators.orders import constraints, daily_load, lookups, staging
from ordermesh.operators.orders.dated_store import DatedStore
from ordermesh.operators.orders.ingest import IngestOptions
from ordermesh.operators.report_tables import report_table, write_reports
from ordermesh.plans.catalog import PLANS
from ordermesh.session import build_session
from ordermesh.sources.graph_store import load_graph
from ordermesh.sources.inputs import (
    is_date_partitioned,
    read_dataset,
    read_store_tables,
)
from ordermesh.sources.order_store import create_store, seed_store
from ordermesh.sources.scratch import Scratch
from ordermesh.sources.warehouse import Warehouse
from ordermesh.streaming.orders import ingest_stream
from ordermesh.streaming.replay import read_input_stream

_ARGUMENT_HELP = {
    "folder": "the input folder",
    "store": "the root folder of the order store",
    "graph": "the root folder of the stored graph",
    "warehouse": "the root folder of an order store or a stored graph",
    "batch_id": "a name for this change; one that is complete is not applied again",
    "inbox": "the folder in which Parquet files of requests arrive",
    "table": "the name of the table",
    "nodes": "a Parquet dataset with the column node_id",
    "cutoff": "a date; the ranges that lie wholly before it are archived",
    "plan": "the name of a plan; see the command 'list'",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        return arguments.action(arguments) or 0
    except OrderMeshError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _list(_arguments: argparse.Namespace) -> None:
    """List the plans that 'run' accepts."""
    for name, plan in PLANS.items():
        print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a plan on an input folder, a store or a graph, and show or write its result."""
    plan, parameters = _resolve_plan(arguments)
    _write_or_show(
        plan(build_session(), arguments.folder, **parameters), arguments.output
    )


def _report(arguments: argparse.Namespace) -> None:
    """Run a report on a store or a graph and save it as a table in the same warehouse."""
    plan, parameters = _resolve_plan(arguments)
    write_reports(_open_existing_warehouse(arguments.warehouse), {plan: parameters})
    print(report_table(plan, parameters))


def _load(arguments: argparse.Namespace) -> None:
    """Load order requests into a store, refresh its order counts and write the monthly report."""
    summary_df = daily_load.load_and_report(
        build_session(),
        arguments.folder,
        arguments.store,
        arguments.batch_id,
        arguments.report_date,
        IngestOptions(arguments.scope_geography, arguments.serial, arguments.strict),
    )
    PartitionedOrders(_open_existing_warehouse(arguments.store)).catch_up()
    _show(summary_df)


def _load_inbox(arguments: argparse.Namespace) -> None:
    """Incrementally load new request files from an inbox folder into any type of store."""
    spark = build_session()
    requests_df = read_input_stream(spark, arguments.inbox, REQUEST_SCHEMA)
    options = IngestOptions(
        arguments.scope_geography, arguments.serial, arguments.strict
    )
    store = Warehouse(spark, arguments.store)
    if not is_date_partitioned(store):
        store = create_store(spark, arguments.store)
    ingest_stream(requests_df, store, options).trigger(
        availableNow=True
    ).start().awaitTermination()
    PartitionedOrders(store).catch_up()


def _append(arguments: argparse.Namespace) -> None:
    """Append staged rows to a store, enforcing all constraints."""
    spark = build_session()
    staged_df = read_dataset(spark, arguments.folder, "staged_rows", verify=True)
    if is_date_partitioned(store := Warehouse(spark, arguments.store)):
        DatedStore(store).append_staged(arguments.batch_id, staged_df)
    else:
        store = seed_store(spark, arguments.folder, arguments.store)
        staging.append_staged(store, arguments.batch_id, staged_df)
        PartitionedOrders(store).catch_up()
    _show(store.read(staging.OUTCOMES, arguments.batch_id).groupBy("outcome").count())


def _load_by_date(arguments: argparse.Namespace) -> None:
    """Load order requests into a store that keeps orders and lines only in date partitions."""
    spark = build_session()
    store = DatedStore.fill(spark, arguments.folder, arguments.store)
    requests_df = read_dataset(spark, arguments.folder, "order_requests", verify=True)
    options = IngestOptions(
        arguments.scope_geography, arguments.serial, arguments.strict
    )
    store.load_requests(arguments.batch_id, requests_df, options)
    _show(store.ranges.additions(arguments.batch_id).orderBy("range_id"))


def _append_by_date(arguments: argparse.Namespace) -> None:
    """Append staged rows to a store kept by date range, checked against its archive as well."""
    spark = build_session()
    store = DatedStore.fill(spark, arguments.folder, arguments.store)
    staged_df = read_dataset(spark, arguments.folder, "staged_rows", verify=True)
    store.append_staged(arguments.batch_id, staged_df)
    _show(store.ranges.additions(arguments.batch_id).orderBy("range_id"))


def _convert(arguments: argparse.Namespace) -> None:
    """Turn a plain store into one kept by date range, which holds each order and line once."""
    store = DatedStore.convert(_open_existing_warehouse(arguments.store))
    _show(store.ranges.inventory().orderBy("range_id"))


def _archive(arguments: argparse.Namespace) -> None:
    """Move the old ranges of a store kept by date range to its archive."""
    DatedStore(_open_existing_warehouse(arguments.store)).archive(arguments.cutoff)


def _compact_ranges(arguments: argparse.Namespace) -> None:
    """Compact and compress the date partitions that have new files, and list those partitions."""
    print(*PartitionedOrders(_open_existing_warehouse(arguments.store)).compact())


def _look_up(arguments: argparse.Namespace) -> None:
    """Sum up, or list, what a store kept by date range has under some keys of one kind."""
    store = DatedStore(_open_existing_warehouse(arguments.store))
    with Scratch(store.warehouse.spark) as scratch:
        result = lookups.look_up(store, arguments.kind, arguments.keys, scratch)
        _write_or_show(
            result.lines if arguments.lines else result.summary(), arguments.output
        )


def _audit(arguments: argparse.Namespace) -> int:
    """Validate a store against all constraints and exit with status 1 on any violation."""
    violations = constraints.audit(
        read_store_tables(_open_existing_warehouse(arguments.store))
    )
    counts = violations.groupBy("table_name", "rule").count().collect()
    for table, rule, count in sorted(counts):
        print(f"{table}: {rule} ({count})")
    return 1 if counts else 0


def _build_graph(arguments: argparse.Namespace) -> None:
    """Enrich and store the graph from an input folder, overwriting any existing graph."""
    graph = edit.build_graph(build_session(), arguments.folder, arguments.graph)
    _show(structure.census(graph).orderBy("kind", "name"))


def _merge_edges(arguments: argparse.Namespace) -> None:
    """Merge an input folder's edge feed into a stored graph, updating averages and classmates."""
    warehouse = _open_existing_warehouse(arguments.graph)
    feed_df = read_dataset(
        warehouse.spark, arguments.folder, "graph_edge_feed", verify=True
    )
    edit.merge_feed(warehouse, arguments.batch_id, feed_df, load_graph(warehouse))
    _show(structure.census(load_graph(warehouse)).orderBy("kind", "name"))


def _withdraw_nodes(arguments: argparse.Namespace) -> None:
    """Delete nodes and their edges from a stored graph, updating averages and classmates."""
    warehouse = _open_existing_warehouse(arguments.graph)
    nodes_df = warehouse.spark.read.parquet(arguments.nodes)
    retraction.withdraw_nodes(warehouse, arguments.batch_id, nodes_df)
    _show(structure.census(load_graph(warehouse)).orderBy("kind", "name"))


def _compact(arguments: argparse.Namespace) -> None:
    """Compact a table by merging and compressing its per-batch files."""
    warehouse = _open_existing_warehouse(arguments.warehouse)
    if arguments.table not in warehouse:
        raise OrderMeshError(
            f"there is no table {arguments.table!r} among {sorted(warehouse)}"
        )
    clustering.recompress(warehouse, f"compact-{uuid.uuid4()}", arguments.table)


def _unused(arguments: argparse.Namespace) -> None:
    """List data folders no longer referenced by any table, without deleting them."""
    for folder in _open_existing_warehouse(arguments.warehouse).unused_folders():
        print(folder)


def _old_manifests(arguments: argparse.Namespace) -> None:
    """List superseded manifests, oldest first, without deleting them."""
    for manifest in _open_existing_warehouse(arguments.warehouse).old_manifests():
        print(manifest)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermesh")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command_parser.set_defaults(action=action)
        for positional in positionals:
            command_parser.add_argument(positional, help=_ARGUMENT_HELP[positional])
        return command_parser

    add_command("list", _list)
    run_cmd = add_command("run", _run, "plan", "folder")
    for plan_cmd in (run_cmd, add_command("report", _report, "plan", "warehouse")):
        plan_cmd.add_argument(
            "--set", action="append", default=[], metavar="PARAMETER=VALUE"
        )
    lookup_cmd = add_command("look-up", _look_up, "store")
    lookup_cmd.add_argument("kind", choices=lookups.KINDS)
    lookup_cmd.add_argument(
        "keys", nargs="+", help="ids, dates as yyyy-mm-dd, or product names"
    )
    lookup_cmd.add_argument(
        "--lines", action="store_true", help="list the lines instead of totals"
    )
    for query_cmd in (run_cmd, lookup_cmd):
        query_cmd.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
    load_cmd = add_command("load", _load, "folder", "store", "batch_id")
    load_cmd.add_argument(
        "--report-date", type=dt.date.fromisoformat, default=dt.date.today()
    )
    by_date_cmd = add_command(
        "load-by-date", _load_by_date, "folder", "store", "batch_id"
    )
    for ingest_cmd in (
        load_cmd,
        by_date_cmd,
        add_command("load-inbox", _load_inbox, "inbox", "store"),
    ):
        for flag, help_text in (
            ("--scope-geography", "keep namesake places under different parents apart"),
            ("--serial", "judge requests as if they were loaded one by one"),
            ("--strict", "load nothing if any request is refused"),
        ):
            ingest_cmd.add_argument(flag, action="store_true", help=help_text)
    add_command("append", _append, "folder", "store", "batch_id")
    add_command("append-by-date", _append_by_date, "folder", "store", "batch_id")
    add_command("convert", _convert, "store")
    archive_cmd = add_command("archive", _archive, "store")
    archive_cmd.add_argument(
        "cutoff", type=dt.date.fromisoformat, help=_ARGUMENT_HELP["cutoff"]
    )
    add_command("compact-ranges", _compact_ranges, "store")
    add_command("audit", _audit, "store")
    add_command("build-graph", _build_graph, "folder", "graph")
    add_command("merge-edges", _merge_edges, "folder", "graph", "batch_id")
    add_command("withdraw-nodes", _withdraw_nodes, "nodes", "graph", "batch_id")
    add_command("compact", _compact, "warehouse", "table")
    add_command("unused", _unused, "warehouse")
    add_command("old-manifests", _old_manifests, "warehouse")
    return parser


def _resolve_plan(arguments: argparse.Namespace) -> tuple[Callable, dict[str, object]]:
    if arguments.plan not in PLANS:
        raise OrderMeshError(
            f"there is no plan {arguments.plan!r}; see the command 'list'"
        )
    plan = PLANS[arguments.plan]
    parameters = dict(_parse_parameter(plan, setting) for setting in arguments.set)
    if "as_of" in inspect.signature(plan).parameters:
        parameters.setdefault("as_of", dt.date.today())
    return plan, parameters


def _parse_parameter(plan: Callable, setting: str) -> tuple[str, object]:
    """Parse ``name=value``, casting the value to the type of that parameter's default."""
    name, _, raw_value = setting.partition("=")
    parameters = inspect.signature(plan).parameters.values()
    defaults = {p.name: p.default for p in parameters if p.default is not p.empty}
    if name not in defaults:
        raise OrderMeshError(
            f"{plan.__name__} has no parameter {name!r}, only {list(defaults)}"
        )
    param_type = type(defaults[name])
    try:
        return name, (
            dt.date.fromisoformat(raw_value)
            if param_type is dt.date
            else param_type(raw_value)
        )
    except ValueError as error:
        raise OrderMeshError(
            f"{name} must be of type {param_type.__name__}, not {raw_value!r}"
        ) from error


def _open_existing_warehouse(root: str) -> Warehouse:
    warehouse = Warehouse(build_session(), root)
    if not warehouse.batches:
        raise OrderMeshError(f"nothing is stored at {root}")
    return warehouse


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(50, truncate=False)
