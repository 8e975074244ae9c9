from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermesh.errors import (
    ConcurrentWriteError,
    ConfigurationError,
    SchemaMismatchError,
)
from ordermesh.operators.running_aggregate import RunningAggregate
from ordermesh.sources.scratch import Scratch, get_shared_folder
from ordermesh.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows
from tests.support.inspection import (
    inject_task_failure,
    files_of,
    list_parquet_files,
    local_path,
)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root)


def append(warehouse: Warehouse, batch_id: str, df) -> None:
    with warehouse.batch(batch_id) as batch:
        batch.append("numbers", df)


def test_batches_accumulate_and_are_readable_by_id(spark, warehouse):
    append(warehouse, "first", spark.range(2))
    append(warehouse, "second", spark.range(2, 3))
    reopened = reopen_warehouse(warehouse)
    assert reopened.batches == ("first", "second")
    assert collect_sorted_rows(reopened.read("numbers", "second")) == [(2,)]
    with_batch_ids_df = reopened.read_with_batch_ids("numbers")
    assert collect_sorted_rows(with_batch_ids_df) == [
        (0, "first"),
        (1, "first"),
        (2, "second"),
    ]


def test_replaying_committed_batch_writes_nothing(spark, warehouse):
    append(warehouse, "first", spark.range(2))
    files = list_parquet_files(warehouse.root)
    append(reopen_warehouse(warehouse), "first", spark.range(5))
    assert list_parquet_files(warehouse.root) == files
    assert reopen_warehouse(warehouse)["numbers"].count() == 2


def test_failed_batch_commits_nothing_and_can_be_retried(spark, warehouse):
    append(warehouse, "first", spark.range(2))
    with pytest.raises(Exception, match="made up"), warehouse.batch("second") as batch:
        batch.replace("numbers", spark.range(10))
        batch.append("others", inject_task_failure(spark.range(1)))
    assert list(reopen_warehouse(warehouse)) == ["numbers"]
    assert reopen_warehouse(warehouse)["numbers"].count() == 2

    append(reopen_warehouse(warehouse), "second", spark.range(1))
    assert reopen_warehouse(warehouse)["numbers"].count() == 3


def test_dataframe_keeps_its_snapshot_after_table_is_replaced(spark, warehouse):
    append(warehouse, "first", spark.range(2))
    snapshot_df = warehouse["numbers"]
    with warehouse.batch("second") as batch:
        batch.replace("numbers", snapshot_df.selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]
    assert collect_sorted_rows(warehouse["numbers"]) == [(10,), (11,)]
    assert set(map(local_path, warehouse.unused_folders())) == {
        f.parent for f in files_of(snapshot_df)
    }


def test_cleanup_deletes_only_superseded_folders_from_current_run(spark, warehouse):
    append(warehouse, "earlier run", spark.range(2))
    previous_run_files = files_of(warehouse["numbers"])
    reopened = reopen_warehouse(warehouse)
    append(reopened, "this run", spark.range(2, 3))
    with reopened.batch("compact") as batch:
        batch.rewrite("numbers", "zstd")
    reopened.discard_own_unused("numbers")
    assert list_parquet_files(reopened.root) == previous_run_files | files_of(
        reopened["numbers"]
    )


@pytest.mark.parametrize(
    "columns", [["int(id) AS id"], ["id AS other"], ["id", "1 AS more"]]
)
def test_append_rejects_schema_mismatch(spark, warehouse, columns):
    append(warehouse, "first", spark.range(1))
    with pytest.raises(SchemaMismatchError):
        append(warehouse, "second", spark.range(1).selectExpr(*columns))


def test_concurrent_writer_cannot_overwrite_commit(spark, warehouse):
    concurrent_writer = reopen_warehouse(warehouse)
    append(warehouse, "mine", spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        append(concurrent_writer, "theirs", spark.range(5))
    assert reopen_warehouse(warehouse).batches == ("mine",)


def test_stale_writers_are_rejected_after_old_manifests_are_deleted(spark, warehouse):
    stale_writers = []
    for batch_id in "abc":
        stale_writers.append(reopen_warehouse(warehouse))
        append(warehouse, batch_id, spark.range(1))
    old_manifests = [local_path(url) for url in warehouse.old_manifests()]
    assert [path.name for path in old_manifests] == ["00000001.json", "00000002.json"]
    for path in old_manifests:
        path.unlink()

    for writer in stale_writers:
        with pytest.raises(ConcurrentWriteError):
            writer.batch("late").commit()
    append(reopen_warehouse(warehouse), "d", spark.range(1))
    assert reopen_warehouse(warehouse).batches == tuple("abcd")
    assert reopen_warehouse(warehouse)["numbers"].count() == 4


def test_root_path_may_contain_spaces_and_equals_signs(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "my data" / "env=test"))
    with warehouse.batch("first") as batch:
        batch.replace(
            "parts", spark.range(2).selectExpr("id + 5 AS part", "id"), "part"
        )
    assert collect_sorted_rows(reopen_warehouse(warehouse)["parts"]) == [(5, 0), (6, 1)]
    assert warehouse.unused_folders() == []


def test_running_aggregate_rewrites_only_changed_partitions(spark, warehouse, scratch):
    totals = RunningAggregate(
        "totals", ("id",), {"n": F.sum, "last": F.max}, lambda: F.col("id")
    )
    files_by_batch = []
    for batch_number, num_keys in enumerate([3, 1, 0]):
        with warehouse.batch(str(batch_number)) as batch:
            partial_df = spark.range(num_keys).selectExpr(
                "id", "1L AS n", f"{batch_number} AS last"
            )
            totals.fold(batch, partial_df, scratch)
        files_by_batch.append(files_of(warehouse["totals"]))
    assert collect_sorted_rows(warehouse["totals"], "id", "n", "last") == [
        (0, 2, 1),
        (1, 1, 0),
        (2, 1, 0),
    ]
    changed_tables = [
        pq.ParquetFile(file).read() for file in files_by_batch[0] ^ files_by_batch[1]
    ]
    assert [table["id"].to_pylist() for table in changed_tables] == [[0], [0]]
    assert files_by_batch[1] == files_by_batch[2]

    rows_before = collect_sorted_rows(totals.read(warehouse))
    with warehouse.batch("compact") as batch:
        batch.rewrite("totals", "zstd")
    assert collect_sorted_rows(totals.read(warehouse)) == rows_before


def test_scratch_writes_to_shared_folder_and_deletes_only_its_own_tables(
    spark, scratch
):
    external_df = scratch.keep(spark.range(3))
    with Scratch(spark) as inner_scratch:
        first_df = inner_scratch.keep(spark.range(3))
        first_files = files_of(first_df)
        second_files = files_of(inner_scratch.advance(first_df, first_df))
        inner_scratch.advance(external_df, external_df)
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
        assert all(
            file.exists() and file.is_relative_to(checkpoint_dir)
            for file in second_files
        )
        assert not any(file.exists() for file in first_files)
    assert not any(file.exists() for file in second_files)
    assert external_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
