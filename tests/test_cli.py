import datetime as dt
import shutil

import pytest

from ordermesh import cli
from ordermesh.plans.catalog import PLANS
from ordermesh.sources.order_store import seed_store
from ordermesh.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows
from tests.support.made_up import (
    NOON,
    edges,
    line,
    lookup,
    nodes,
    order,
    request,
    make_minimal_store,
    uid,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test session, checks the exit code and returns output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args: object, status: int = 0) -> str:
        assert cli.main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_list_prints_all_plans(run):
    assert [row.split(maxsplit=1)[0] for row in run("list").splitlines()] == list(PLANS)


def test_run_parses_typed_parameters_and_writes_output(run, spark, folder_of, tmp_path):
    input_dir = folder_of(**make_minimal_store())
    output_dir = tmp_path / "result"
    run(
        "run",
        "month_orders",
        input_dir,
        "--set",
        "as_of=2025-10-31",
        "--output",
        output_dir,
    )
    assert collect_sorted_rows(spark.read.parquet(str(output_dir)), "product_name") == [
        ("Rake",)
    ]


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        (["run", "no_such_plan", "."], "no plan"),
        (["run", "month_orders", ".", "--set", "day=1"], "no parameter"),
        (["run", "month_orders", ".", "--set", "as_of=soon"], "must be of type date"),
        (["audit", "no-such-store"], "nothing is stored"),
    ],
)
def test_invalid_arguments_print_error_message(run, words, complaint):
    assert complaint in run(*words, status=1)


def test_load_append_compact_and_audit_store(run, spark, folder_of, tmp_path):
    staged_rows = [lookup("markets", "South") | {"seq": 1}]
    input_dir = folder_of(
        **make_minimal_store(), order_requests=[request(1)], staged_rows=staged_rows
    )
    store_dir = tmp_path / "store"

    assert "Consumer" in run(
        "load", input_dir, store_dir, "monday", "--report-date", "2025-10-12"
    )
    assert "appended" in run("append", input_dir, store_dir, "tuesday")
    run("compact", store_dir, "markets")
    superseded_tables = [
        path.split("/")[-2] for path in run("unused", store_dir).splitlines()
    ]
    assert superseded_tables == ["markets", "markets", "customers_with_orders"]
    assert run("audit", store_dir) == ""
    assert collect_sorted_rows(Warehouse(spark, str(store_dir))["markets"], "name") == [
        ("North",),
        ("South",),
    ]

    assert "live" in run("convert", store_dir)
    late_lines = [line("late line", "stored order", seq=1, table_name="order_products")]
    assert "appended" in run(
        "append", folder_of(staged_rows=late_lines), store_dir, "wednesday"
    )
    assert "|rake|2|3|" in run("look-up", store_dir, "product", "Rake").replace(" ", "")


def test_superseded_manifests_are_listed(run, warehouse):
    for batch_id in ("first", "second"):
        warehouse.batch(batch_id).commit()
    manifest_paths = run("old-manifests", warehouse.root).splitlines()
    assert manifest_paths == [f"{warehouse.root}/_manifests/00000001.json"]


def test_current_month_report_reads_only_matching_partition(
    run, spark, folder_of, tmp_path
):
    historical_data = {"order_headers": [order("stored order", dt.date(2019, 5, 5))]}
    current_request = request(1, order_date=dt.date.today(), order_id=uid("today"))
    store_dir = tmp_path / "store"
    output_dir = tmp_path / "result"
    run(
        "load",
        folder_of(
            **make_minimal_store() | historical_data, order_requests=[current_request]
        ),
        store_dir,
        "monday",
    )

    # Corrupt the other order and line files so that the report fails if it reads any of them.
    for pattern in ("order*/*/*.parquet", "live/*/*/range_id=1/*.parquet"):
        assert [file.write_bytes(b"not Parquet") for file in store_dir.glob(pattern)]
    run("run", "month_orders", store_dir, "--output", output_dir)
    assert collect_sorted_rows(spark.read.parquet(str(output_dir)), "order_id") == [
        (uid("today"),)
    ]


def test_audit_fails_on_orphaned_rows(run, spark, folder_of, tmp_path):
    input_dir = folder_of(
        **make_minimal_store() | {"order_products": [line("stray", "no such order")]}
    )
    seed_store(spark, input_dir, str(tmp_path))
    assert run("audit", tmp_path, status=1) == "order_products: orphan (1)\n"


def test_each_inbox_file_is_loaded_once(run, spark, folder_of, tmp_path):
    inbox_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    inbox_dir.mkdir()
    shutil.copy(
        f"{folder_of(order_requests=[request(1)])}/order_requests.parquet", inbox_dir
    )
    for _run in range(2):
        run("load-inbox", inbox_dir, store_dir)
    assert Warehouse(spark, str(store_dir))["orders"].count() == 1


def test_edge_feed_can_be_replayed_after_graph_rebuild(run, spark, folder_of, tmp_path):
    input_dir = folder_of(
        graph_nodes=nodes("student", 1) + nodes("book", 2),
        graph_edge_feed=edges("borrowed", (1, 2), (2, 1), seen_at=NOON),
    )
    for _generation in range(2):
        run("build-graph", input_dir, tmp_path)
        assert "quarantine/edges" not in Warehouse(spark, str(tmp_path))
        run("merge-edges", input_dir, tmp_path, "feed")
        graph = Warehouse(spark, str(tmp_path))
        assert collect_sorted_rows(graph["edges"]) == [(1, 2, "borrowed")]
        assert collect_sorted_rows(graph["quarantine/edges"], "src", "dst") == [(2, 1)]
    assert "quarantine/edges" in run("unused", tmp_path)
    assert collect_sorted_rows(PLANS["loans_by_book"](spark, str(tmp_path))) == [(2, 1)]
    run("withdraw-nodes", f"{input_dir}/graph_nodes.parquet", tmp_path, "everything")
    assert collect_sorted_rows(PLANS["loans_by_book"](spark, str(tmp_path))) == []


def test_load_archive_and_report_on_date_partitioned_store(
    run, spark, folder_of, tmp_path
):
    late_lines = [line("late line", "stored order", seq=1, table_name="order_products")]
    input_dir = folder_of(
        **make_minimal_store(), order_requests=[request(1)], staged_rows=late_lines
    )
    run("load-by-date", input_dir, tmp_path, "monday")
    run("archive", tmp_path, "2026-01-01")
    run("append-by-date", input_dir, tmp_path, "tuesday")
    requests_dir = folder_of(
        order_requests=[request(2, order_date=dt.date(2026, 3, 3))]
    )
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{requests_dir}/order_requests.parquet", tmp_path / "inbox")
    run("load-inbox", tmp_path / "inbox", tmp_path)
    assert run("compact-ranges", tmp_path) == "7 8\n"
    assert run("audit", tmp_path) == ""
    assert "|rake|3|4|2026-03-03|" in run(
        "look-up", tmp_path, "product", "Rake"
    ).replace(" ", "")

    report_table = run(
        "report", "month_orders", tmp_path, "--set", "as_of=2025-10-31"
    ).strip()
    store = Warehouse(spark, str(tmp_path))
    assert store[report_table].count() == store["archive/order_products"].count() == 3
