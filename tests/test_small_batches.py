"""A small batch is validated against a large store without shuffling the store."""

import pytest
from pyspark.sql import functions as F

from ordermesh.operators import bloom, joins
from ordermesh.operators.graph import generate
from ordermesh.operators.orders import (
    constraints,
    customer_counts,
    ingest,
    sales,
    staging,
)
from ordermesh.sources.inputs import read_dataset, read_order_tables
from ordermesh.streaming.orders import UNDATED_LINES
from tests.support.compare import collect_sorted_rows
from tests.support.inspection import executed_plan, shuffled_rows, find_shuffled_scans
from tests.support.made_up import item, line, request

LARGE_DATASETS = (
    "order_headers.parquet",
    "order_products.parquet",
    "/products.parquet",
)


@pytest.fixture
def tables(spark, large_sample, configure):
    """A store whose orders, lines and products are too large to broadcast."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "40k",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )
    return read_order_tables(spark, large_sample)


@pytest.fixture
def batch(spark, folder_of, tables):
    """A batch with both existing and unknown keys, since Spark optimizes away empty joins."""
    existing_line = tables["order_products"].first().asDict()
    product = tables["products"].first()
    lines = [existing_line | {"seq": 1}, line("new", "no such order", seq=2)]
    folder = folder_of(
        order_products=lines,
        staged_rows=[row | {"table_name": "order_products"} for row in lines],
        order_requests=[
            request(1, items=[item(), item(product_name=product.name)]),
            request(2, order_id=existing_line["order_id"]),
        ],
    )
    return lambda name: read_dataset(spark, folder, name)


@pytest.fixture
def shuffled(scratch, monkeypatch) -> list[str]:
    """Record the paths of the scans shuffled to build a job's intermediate tables."""
    original_keep, paths = scratch.keep, []

    def record_shuffled_scans(df):
        paths.extend(find_shuffled_scans(df))
        return original_keep(df)

    monkeypatch.setattr(scratch, "keep", record_shuffled_scans)
    return paths


def large(paths: list[str]) -> list[str]:
    return [path for path in paths if path.endswith(LARGE_DATASETS)]


def test_plain_anti_join_shuffles_large_tables(tables, batch):
    assert large(
        find_shuffled_scans(
            batch("staged_rows").join(tables["orders"], "id", "left_anti")
        )
    )


def test_foreign_key_check_does_not_shuffle_large_tables(tables, batch):
    assert not large(
        find_shuffled_scans(
            constraints.dangling_references(batch("staged_rows"), tables)
        )
    )


def test_staged_row_validation_does_not_shuffle_large_tables(
    tables, batch, scratch, shuffled
):
    staging.validate_staged_rows(batch("staged_rows"), tables, scratch)
    assert not large(shuffled)


def test_ingest_does_not_shuffle_large_tables(tables, batch, scratch, shuffled):
    ingest.prepare_batch(tables, "small", batch("order_requests"), scratch)
    assert not large(shuffled)


NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "check", [constraints.key_violations, constraints.dangling_references]
)
def test_constraint_checks_shuffle_few_keys_without_broadcasts(
    tables, batch, configure, check
):
    expected = collect_sorted_rows(check(batch("staged_rows"), tables))
    configure(NO_BROADCASTS)
    violations_df = check(batch("staged_rows"), tables)
    assert shuffled_rows(violations_df) < 50
    assert sorted(map(tuple, violations_df.collect())) == expected != []


@pytest.fixture
def moved(tables, scratch, configure, monkeypatch) -> list[int]:
    """Disable auto-broadcast joins and record the shuffled row count per intermediate table."""
    configure(NO_BROADCASTS)
    original_keep, counts = scratch.keep, []

    def record_shuffled_count(df):
        counts.append(shuffled_rows(df))
        return original_keep(df)

    monkeypatch.setattr(scratch, "keep", record_shuffled_count)
    return counts


def test_ingest_shuffles_few_keys_without_broadcasts(tables, batch, scratch, moved):
    inserts = ingest.prepare_batch(tables, "small", batch("order_requests"), scratch)
    assert max(*moved, shuffled_rows(inserts["customers"])) < 100
    assert collect_sorted_rows(inserts[ingest.REFUSED], "seq", "reason") == [
        (2, "duplicate_order")
    ]


def test_order_month_join_shuffles_few_rows_without_broadcasts(
    tables, batch, warehouse, scratch, moved
):
    lines_df = batch("order_products")
    months_df = sales.order_months(tables)
    with warehouse.batch("lines") as write_batch:
        assert (
            UNDATED_LINES.settle(
                write_batch, lines_df, lines_df.limit(0), months_df, scratch
            ).count()
            == 1
        )
        customer_counts.add_orders(
            write_batch, scratch.keep(tables["orders"].limit(2)), tables, scratch
        )
    assert max(moved) < 50


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 50).selectExpr("int(id) AS id")
    candidate_ids = {
        row_id
        for (row_id,) in collect_sorted_rows(bloom.bloom_prefilter(df, keys_df, ["id"]))
    }
    assert (
        candidate_ids >= set(range(0, 200_000, 50))
        and len(candidate_ids) < 4_000 + 200_000 * 0.003
    )
    assert bloom.bloom_prefilter(df, keys_df.filter("id < 0"), ["id"]).isEmpty()
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 4)
    assert bloom.bloom_prefilter(df, keys_df, ["id"]) is df


def test_edges_are_sampled_against_whichever_side_is_small(spark, monkeypatch):
    large_df, small_df = (
        spark.range(size).select(F.col("id").alias("node_id")) for size in (200, 5)
    )
    expected = collect_sorted_rows(
        generate.sample_edges(small_df, large_df, 0.5, seed=1)
    )
    monkeypatch.setattr(generate, "MAX_SMALL_SIDE", 5)
    sampled_df = generate.sample_edges(small_df, large_df, 0.5, seed=1)
    assert collect_sorted_rows(sampled_df) == expected
    assert "Exchange" not in executed_plan(sampled_df)
    with pytest.raises(ValueError, match="at most 5 nodes"):
        generate.sample_edges(large_df, large_df, 0.5, seed=1)


def test_batch_keys_are_not_broadcast_through_driver(spark):
    new_rows_df = joins.find_new_rows(
        spark.range(900, 1_100), spark.range(1_000), ["id"]
    )
    assert "BroadcastExchange" not in executed_plan(new_rows_df)
    assert collect_sorted_rows(new_rows_df, "id") == [
        (row_id,) for row_id in range(1_000, 1_100)
    ]
