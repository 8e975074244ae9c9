"""Deleting nodes from a stored graph matches a rebuild without them. All data is synthetic."""

import pytest

from ordermesh.frames import literal_dataframe
from ordermesh.model.graph import EDGE_FEED_SCHEMA
from ordermesh.operators.graph import edit, enrich
from ordermesh.operators.graph.retraction import withdraw_nodes
from ordermesh.sources.graph_store import load_graph, save_graph
from ordermesh.sources.keyed_table import MAX_ROWS_SETTING
from ordermesh.sources.warehouse import Batch, Warehouse
from tests.support.compare import collect_sorted_rows
from tests.support.inspection import files_of
from tests.support.made_up import NOON, edges, make_dataframe, nodes

ROWS = [
    *nodes("student", 1, 2, 3, 4, *range(100, 120), carried_avg=3.25),
    *nodes("class_group", 10, 11, 12),
    *nodes("grade", 20, grade_value=2.0),
    *nodes("grade", 21, grade_value=5.0),
    *nodes("grade", 22),
    *nodes("lecturer", 30, last_name="Moss"),
    *nodes("author", 31, 32, last_name="Moss"),
    *nodes("book", 40),
    *nodes("course", 50),
    *edges(
        "attends",
        (1, 10),
        (2, 10),
        (3, 10),
        (1, 11),
        (2, 11),
        (2, 11),
        (3, 12),
        (4, 12),
    ),
    *edges("earned", (1, 20), (1, 21), (1, 21), (2, 20), (2, 22), (3, 21), (4, 21)),
    *edges("recommended_for", (40, 50)),
]


def content(graph):
    return [
        collect_sorted_rows(df)
        for df in (graph.labels, graph.all_edges, graph.nodes["student"])
    ]


def files(warehouse):
    return set().union(*map(files_of, warehouse.values()))


def rows_without_nodes(node_ids):
    return [
        row
        for row in ROWS
        if node_ids.isdisjoint(map(row.get, ("node_id", "src", "dst")))
    ]


def ids(spark, *node_ids):
    return literal_dataframe(spark, zip(node_ids), "node_id long")


@pytest.fixture
def built(graph_of, warehouse, configure) -> Warehouse:
    configure({MAX_ROWS_SETTING: "4"})
    save_graph(warehouse, "build", enrich.enrich_graph(graph_of(ROWS)))
    return warehouse


def test_node_deletion_matches_rebuild_after_failed_commit(
    spark, graph_of, built, monkeypatch
):
    deleted_ids = {4, 10, 20, 31}
    deletes_df = ids(spark, *deleted_ids, 4, None, 999)
    files_before = files(built)

    def fail_commit(batch: Batch) -> None:
        batch.flush()
        raise InterruptedError("stop made up for the test")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Batch, "commit", fail_commit)
        withdraw_nodes(built, "withdraw", deletes_df)
    built = Warehouse(spark, built.root)
    assert files(built) == files_before

    withdraw_nodes(built, "withdraw", deletes_df)
    graph = load_graph(built)
    assert content(graph) == content(
        enrich.enrich_graph(graph_of(rows_without_nodes(deleted_ids)))
    )
    assert collect_sorted_rows(enrich.standings(graph).filter("node_id < 100")) == [
        (1, "student", 5.0, 1),
        (2, "student", 3.25, 1),
        (3, "student", 5.0, 0),
        (30, "lecturer", None, 1),
    ]

    files_after = files(built)
    withdraw_nodes(built, "again", deletes_df)
    assert files(built) == files_after


def test_adding_or_deleting_grade_rewrites_only_affected_partitions(spark, built):
    def get_replaced_partitions(old_files):
        old_dirs = {
            file.parent.relative_to(built.root.removeprefix("file:"))
            for file in old_files
        }
        current_dirs = {
            file.parent.relative_to(built.root.removeprefix("file:"))
            for file in files(built)
        }
        return sorted(
            path.parts[1 if path.parts[0] == "nodes" else 2]
            for path in old_dirs - current_dirs
        )

    files_before = files(built)
    withdraw_nodes(built, "withdraw", ids(spark, 22))
    assert get_replaced_partitions(files_before) == [
        "grade",
        "rel_type=earned",
        "student",
    ]
    assert len(built.partitions("nodes/student")) > 4

    files_before = files(built)
    feed_df = make_dataframe(
        spark, edges("earned", (100, 21), seen_at=NOON), EDGE_FEED_SCHEMA
    )
    edit.merge_feed(built, "feed", feed_df, load_graph(built))
    assert get_replaced_partitions(files_before) == ["student"]


def test_node_deletion_adds_no_derived_data_to_unenriched_graph(
    spark, graph_of, warehouse
):
    save_graph(warehouse, "store", graph_of(ROWS))
    withdraw_nodes(warehouse, "withdraw", ids(spark, 1, 21))
    assert content(load_graph(warehouse)) == content(
        graph_of(rows_without_nodes({1, 21}))
    )
