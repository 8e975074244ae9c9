"""An order store that holds each order and line in one date partition, either live or archived."""

import datetime as dt
from collections import ChainMap
from collections.abc import Callable
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.errors import ConfigurationError, ConstraintError
from ordermesh.frames import literal_dataframe, union_all
from ordermesh.functions.names import name_key
from ordermesh.functions.numbers import round_to_cents
from ordermesh.model.orders import ENTITIES, TABLES, Tables
from ordermesh.operators.layout.date_partitions import PartitionedOrders
from ordermesh.operators.orders.customer_counts import (
    CUSTOMER_COUNTS,
    add_orders,
    count_orders,
)
from ordermesh.operators.orders.ingest import (
    DEFAULT_OPTIONS,
    IngestOptions,
    prepare_batch,
)
from ordermesh.operators.orders.staging import prepare_staged
from ordermesh.sources.inputs import (
    is_date_partitioned,
    read_order_tables,
    read_store_tables,
)
from ordermesh.sources.order_store import INITIAL_LOAD
from ordermesh.sources.parquet_options import bloom_filter_options
from ordermesh.sources.scratch import Scratch
from ordermesh.sources.warehouse import Batch, Warehouse

# Dimension tables also store the normalized name used for matching, so scans can filter on it.
NAME_KEY = "name_key"

_BUYER_TABLES = ("customers", "segments")


class DatedStore:
    """Loads into date partitions, enforcing every constraint across live and archived rows.

    Each change is one warehouse batch: it commits atomically across all tables and the stored
    ``CUSTOMER_COUNTS``, and is skipped if replayed. A load only appends files to the model tables,
    so write volume scales with the load, not with the store.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        if "orders" in warehouse:
            raise ConfigurationError(
                f"{warehouse.root} is a plain store, not kept by date range"
            )
        self.warehouse = warehouse
        self.ranges = PartitionedOrders(warehouse)

    @classmethod
    def fill(cls, spark: SparkSession, input_dir: str, root: str) -> Self:
        """Open the store at ``root``, seeding it from ``input_dir`` on first use."""
        store = cls(Warehouse(spark, root))
        store.take_over(input_dir)
        return store

    @classmethod
    def convert(cls, warehouse: Warehouse) -> Self:
        """Turn a plain store, where it lies, into one kept by date range; or open such a one.

        One batch switches all tables, so readers see the plain store until the other is complete.
        Quarantine, reports, batch ids and stream progress stay: nothing is loaded again afterwards.
        The files of the plain tables are left to ``unused_folders``.

        Raises:
            ConfigurationError: if the warehouse is no order store.
            ConstraintError: if rows would be lost or doubled, as a line without its order would be.
        """
        if is_date_partitioned(warehouse):
            return cls(warehouse)
        if "orders" not in warehouse:
            raise ConfigurationError(f"{warehouse.root} is not an order store")
        with warehouse.batch("keep-by-date") as batch:
            batch.drop(*TABLES)
            for table, df in _initialize_store(batch, warehouse).items():
                if (written_count := df.count()) != (
                    source_count := warehouse[table].count()
                ):
                    raise ConstraintError(
                        f"{table} has {source_count} rows, but {written_count} by date range"
                    )
        return cls(warehouse)

    @property
    def tables(self) -> Tables:
        """The current state of the twelve model tables, including archived rows."""
        return read_store_tables(self.warehouse)

    def take_over(self, input_dir: str) -> None:
        """Seed the store from the tables in ``input_dir``, unless it is already initialized."""
        if is_date_partitioned(self.warehouse):
            return
        source = read_order_tables(self.warehouse.spark, input_dir, verify=True)
        with self.warehouse.batch(INITIAL_LOAD) as batch:
            _initialize_store(batch, source)

    def load_requests(
        self,
        batch_id: str,
        requests: DataFrame,
        options: IngestOptions = DEFAULT_OPTIONS,
    ) -> None:
        """Load valid requests into their date partitions and quarantine the rest."""
        prepare = partial(
            prepare_batch, self.tables, batch_id, requests, options=options
        )
        self._change(batch_id, prepare)

    def append_staged(self, batch_id: str, staged: DataFrame) -> None:
        """Append valid rows, including late-arriving ones, and quarantine the rest."""
        self._change(batch_id, partial(prepare_staged, self.tables, staged))

    def add(self, batch: Batch, new_rows: Tables, scratch: Scratch) -> None:
        """Append already validated rows in ``batch`` and update the customer order counts."""
        orders = scratch.keep(new_rows["orders"])
        customer_tables = {
            name: scratch.keep(new_rows[name])
            for name in _BUYER_TABLES
            if name in new_rows
        }
        self.ranges.add(batch, orders, new_rows["order_products"], scratch)
        for table, df in ChainMap(customer_tables, new_rows).items():
            if table in ENTITIES:
                _append_dimension_rows(batch, table, df)
            elif table not in TABLES:
                batch.append(table, df)
        updated_tables = {
            name: self.tables[name].unionByName(df)
            for name, df in customer_tables.items()
        }
        add_orders(batch, orders, ChainMap(updated_tables, self.tables), scratch)

    def archive(self, cutoff: dt.date) -> None:
        """Archive partitions that end by ``cutoff``. Their late-arriving rows are archived too."""
        self.ranges.archive(f"archive-{cutoff}", cutoff)

    def census(self) -> DataFrame:
        """Return ``row_count`` and ``archived_rows`` for each model table and the customer counts.

        Also reports total ``sales`` for the lines and total ``orders_count`` for the aggregate.
        """
        is_archived = (F.col("location") == "archive").alias("archived")
        projections = {name: self.warehouse[name].select() for name in ENTITIES} | {
            "orders": self.ranges.orders().select(is_archived),
            "order_products": self.ranges.lines().select(is_archived, "sales"),
            CUSTOMER_COUNTS.table: CUSTOMER_COUNTS.read(self.warehouse).select(
                "orders_count"
            ),
        }
        tagged = (
            df.withColumn("table_name", F.lit(name)) for name, df in projections.items()
        )
        totals = (
            union_all(tagged, fill_missing=True)
            .groupBy("table_name")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if("archived").alias("archived_rows"),
                round_to_cents(F.sum("sales")).alias("sales"),
                F.sum("orders_count").alias("orders_count"),
            )
        )
        table_names = literal_dataframe(
            self.warehouse.spark, zip(projections), "table_name string"
        )
        table_by_metric = {
            "sales": "order_products",
            "orders_count": CUSTOMER_COUNTS.table,
        }
        metric_columns = {
            column: F.when(F.col("table_name") == table, F.col(column))
            for column, table in table_by_metric.items()
        }
        return (
            table_names.join(totals, "table_name", "left")
            .fillna(0)
            .withColumns(metric_columns)
        )

    def _change(self, batch_id: str, prepare: Callable[[Scratch], Tables]) -> None:
        if batch_id in self.warehouse.batches:
            return
        # Opening the batch completes any interrupted move, so read the tables only afterwards.
        with Scratch(self.warehouse.spark) as scratch, self.warehouse.batch(
            batch_id
        ) as batch:
            self.add(batch, prepare(scratch), scratch)


def _initialize_store(batch: Batch, source: Tables) -> Tables:
    """Write the model tables, order counts and index in ``batch``. Return the facts as written."""
    partitions = PartitionedOrders(batch.warehouse)
    for table in ENTITIES:
        _append_dimension_rows(batch, table, source[table])
    partitions.start(batch, source["orders"], source["order_products"])
    CUSTOMER_COUNTS.start(batch, count_orders(source["orders"], source))
    written_facts = partitions.preview(batch)
    partitions.index.build(batch, written_facts)
    return written_facts


def _append_dimension_rows(batch: Batch, table: str, df: DataFrame) -> None:
    keyed = df.withColumn(NAME_KEY, name_key("name"))
    batch.declare(table, keyed.schema, options=bloom_filter_options("id", NAME_KEY))
    batch.append(table, keyed)
