"""A secondary index from keys to order dates, for date-partitioned orders and lines.

Bloom filters only skip whole row groups, and every row group's filter must be checked. This index
maps an order, customer or product directly to its dates, narrowing a lookup to a few pages in a few
partitions. It stores dates rather than file paths, so it stays valid after archival and compaction.

Each load appends one *run* of entries sorted by key. A key lookup reads about one page per run.
"""

import datetime as dt
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.frames import union_all
from ordermesh.model.orders import Tables
from ordermesh.operators.layout.clustering import choose_file_count, isin_with_pruning
from ordermesh.operators.packing import shuffle_packed
from ordermesh.sources.parquet_options import DENSE_CODEC, small_page_options
from ordermesh.sources.warehouse import Batch, Warehouse

DAY_INDEX = "index/days"
# Indexed columns per model table. Each column name appears under only one table.
SEARCH_KEYS = {"orders": ("id", "customer_id"), "order_products": ("product_id",)}

_RUN_COLUMN = "run"
_ENTRY_COLUMNS = ["key", "key_column", "order_date"]


@dataclass(frozen=True)
class DayIndex:
    """A warehouse index whose entries hold a ``key``, its ``key_column`` and an ``order_date``."""

    warehouse: Warehouse

    def build(self, batch: Batch, tables: Tables) -> None:
        """Stage a full index rebuild from orders and lines, which must have an ``order_date``."""
        run = self._run(_build_index_entries(tables))
        batch.replace(DAY_INDEX, run, _RUN_COLUMN, DENSE_CODEC, small_page_options())

    def extend(self, batch: Batch, tables: Tables) -> None:
        """Stage a run for new orders or lines if the index exists. Existing files are unchanged."""
        if DAY_INDEX in self.warehouse:
            batch.append(DAY_INDEX, self._run(_build_index_entries(tables)))

    def entries(self) -> DataFrame:
        """Return all index entries, without deduplicating across runs."""
        return self.warehouse[DAY_INDEX].select(*_ENTRY_COLUMNS)

    def entries_of(self, column: str, keys: Collection[str]) -> DataFrame:
        """Return the entries for ``keys`` in ``column``, using page pruning."""
        return self.entries().filter(
            isin_with_pruning("key", keys) & (F.col("key_column") == column)
        )

    def days_of(
        self, column: str, keys: Collection[str], max_days: int
    ) -> list[dt.date] | None:
        """Return the dates for ``keys``, or None if there is no index or over ``max_days`` match."""
        if DAY_INDEX not in self.warehouse:
            return None
        days = (
            self.entries_of(column, keys)
            .select("order_date")
            .distinct()
            .take(max_days + 1)
        )
        return sorted(day for (day,) in days) if len(days) <= max_days else None

    def merge_runs(self) -> None:
        """Merge the newest runs so that each run is over twice the size of all newer runs combined.

        This keeps the run count logarithmic in the number of entries. A large old run is rewritten
        only once the newer runs reach half its size.
        """
        warehouse = self.warehouse
        if len(warehouse.partitions(DAY_INDEX)) < 2:
            return
        run_sizes = dict(warehouse[DAY_INDEX].groupBy(_RUN_COLUMN).count().collect())
        if selected_runs := runs_to_merge(run_sizes):
            days_by_key = _collect_days_by_key(
                warehouse.read_partitions(DAY_INDEX, selected_runs)
            )
            num_files = choose_file_count(
                sum(run_sizes[run] for run in selected_runs), at_least=1
            )
            with warehouse.batch(f"merge-index@{len(warehouse.batches)}") as batch:
                batch.replace_partitions(
                    DAY_INDEX,
                    self._run(days_by_key, num_files),
                    selected_runs,
                    DENSE_CODEC,
                )
            warehouse.discard_own_unused(DAY_INDEX)

    def _run(self, days_by_key: DataFrame, num_files: int | None = None) -> DataFrame:
        """Build a sorted run of deduplicated entries from each key's ``days`` arrays."""
        repartition_args = [num_files, "key"] if num_files else ["key"]

        def repartition_and_merge(packed: DataFrame) -> DataFrame:
            days = F.array_distinct(F.flatten(F.collect_list("days"))).alias("days")
            return (
                packed.repartitionByRange(*repartition_args)
                .groupBy("key", "key_column")
                .agg(days)
            )

        return (
            shuffle_packed(days_by_key, repartition_and_merge, ["key"])
            .selectExpr("key", "key_column", "inline(days)")
            .sortWithinPartitions(*_ENTRY_COLUMNS)
            .withColumn(_RUN_COLUMN, F.lit(len(self.warehouse.batches)))
        )


def runs_to_merge(run_sizes: Mapping[int, int]) -> list[int]:
    """Find the oldest run at most twice the total size of newer runs, and return it with them."""
    runs = sorted(run_sizes)
    newer_size = sum(run_sizes.values())
    for i, run in enumerate(runs[:-1]):
        newer_size -= run_sizes[run]
        if run_sizes[run] <= 2 * newer_size:
            return runs[i:]
    return []


def _build_index_entries(tables: Tables) -> DataFrame:
    def build_column_entries(table: str, column: str) -> DataFrame:
        entries = tables[table].unpivot("order_date", column, "key_column", "key")
        if column == "id":
            # Each order has a single date, so no aggregation is needed.
            return entries.selectExpr(
                "key", "key_column", "array(struct(order_date)) AS days"
            )
        return _collect_days_by_key(entries)

    return union_all(
        build_column_entries(table, column)
        for table in tables
        for column in SEARCH_KEYS[table]
    )


def _collect_days_by_key(entries: DataFrame) -> DataFrame:
    """Collect distinct ``days`` per key. Each task shuffles one row per key, even for hot keys."""
    days = F.collect_set(F.struct("order_date")).alias("days")
    return shuffle_packed(
        entries, lambda packed: packed.groupBy("key", "key_column").agg(days), ["key"]
    )
