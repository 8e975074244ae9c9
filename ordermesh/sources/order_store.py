"""The order store: a warehouse that holds the twelve model tables."""

from collections.abc import Sequence
from functools import partial
from operator import getitem

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermesh.errors import ConfigurationError
from ordermesh.frames import literal_dataframe, union_all
from ordermesh.model.orders import TABLES, Tables
from ordermesh.session import run_concurrently
from ordermesh.sources.inputs import (
    OWN_DATASETS,
    dataset_path,
    is_date_partitioned,
    read_order_tables,
)
from ordermesh.sources.parquet_options import bloom_filter_options
from ordermesh.sources.scratch import create_scratch_folder
from ordermesh.sources.warehouse import Warehouse

INITIAL_LOAD = "initial-load"

# Order id column used for point lookups in each of the two large tables.
_ORDER_ID_COLUMNS = {"orders": "id", "order_products": "order_id"}


def create_store(spark: SparkSession, root: str) -> Warehouse:
    """Open the store at ``root``, creating any missing model tables as empty tables.

    Raises:
        ConfigurationError: if the store is date-partitioned, as empty tables would shadow its rows.
    """
    store = Warehouse(spark, root)
    if is_date_partitioned(store):
        raise ConfigurationError(
            f"{root} is kept by date range; this job needs a plain store"
        )
    with store.batch("create-tables") as batch:
        for table in TABLES.values():
            lookup_column = _ORDER_ID_COLUMNS.get(table.name)
            batch.declare(
                table.name,
                table.schema,
                options=lookup_column and bloom_filter_options(lookup_column),
            )
    return store


def append_rows(store: Warehouse, batch_id: str, rows_by_table: Tables) -> None:
    """Append trusted rows to several tables in one batch, validating only their schemas."""
    with store.batch(batch_id) as batch:
        for table, df in rows_by_table.items():
            batch.append(table, df)


def seed_store(
    spark: SparkSession,
    folder: str,
    root: str,
    tables: Sequence[str] = tuple(TABLES),
    in_place: bool = False,
) -> Warehouse:
    """Open the store at ``root`` and load ``tables`` from an input folder unless already seeded.

    Args:
        in_place: link the large datasets instead of copying them. Linking is fast regardless of
            size, but the source files must not change afterwards.

    Raises:
        SchemaMismatchError: if a dataset's columns or types differ from its declared schema.
    """
    store = create_store(spark, root)
    if INITIAL_LOAD in store.batches:
        return store
    source = read_order_tables(spark, folder, verify=True)
    validated_dfs = run_concurrently(
        spark, [partial(getitem, source, table) for table in tables]
    )
    with store.batch(INITIAL_LOAD) as batch:
        for table, df in zip(tables, validated_dfs, strict=True):
            if in_place and table in OWN_DATASETS:
                batch.link(table, dataset_path(folder, OWN_DATASETS[table]))
            else:
                batch.append(table, df)
    return store


def create_store_from_input(spark: SparkSession, folder: str) -> Warehouse:
    """Create a store in the shared folder, seeded from an input folder without modifying it."""
    return seed_store(
        spark, folder, create_scratch_folder(spark, "store").root, in_place=True
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Return the data type, row count and null count for each column of every model table."""

    def profile_table(table: str) -> DataFrame:
        df = tables[table]
        column_stats = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(column)).alias("null_count"),
            )
            for column, data_type in df.dtypes
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(profile_table(table) for table in TABLES)


def get_batch_history(store: Warehouse) -> DataFrame:
    """Return ``rows_added`` and cumulative ``rows_after`` per committed batch and model table.

    Row counts are computed from the written data files.
    """
    written_df = union_all(
        store.read_with_batch_ids(table).select(
            "batch_id", F.lit(table).alias("table_name")
        )
        for table in TABLES
    )
    counts = written_df.groupBy("batch_id", "table_name").agg(
        F.count("*").alias("rows_added")
    )
    batches = literal_dataframe(
        store.spark, enumerate(store.batches), "number int, batch_id string"
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("number")
    return (
        batches.withColumn("table_name", F.explode(F.lit(list(TABLES))))
        .join(counts, ["batch_id", "table_name"], "left")
        .fillna({"rows_added": 0})
        .withColumn("rows_after", F.sum("rows_added").over(cumulative_window))
        .drop("number")
    )
