"""Orders and order lines partitioned by date range, for per-partition reads, updates and archival.

The order date is denormalized onto each line, and both tables are sorted by date within a range, so
reading part of a range skips irrelevant Parquet pages. Lookups on other keys use Bloom filters or a
``DayIndex``, which is kept up to date if the warehouse has one.
"""

import datetime as dt
import math
from collections import ChainMap, defaultdict
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.frames import literal_dataframe, union_all
from ordermesh.functions.dates import YEARLY_RANGES, DateRanges, Period
from ordermesh.functions.numbers import round_to_cents_or_zero
from ordermesh.model.orders import TABLES, Tables
from ordermesh.operators.joins import (
    fits_broadcast,
    prefilter_unless_broadcast,
    find_existing_keys,
)
from ordermesh.operators.layout.clustering import isin_with_pruning
from ordermesh.operators.layout.day_index import DayIndex
from ordermesh.operators.packing import join_packed, shuffle_packed
from ordermesh.sources.parquet_options import (
    DENSE_CODEC,
    bloom_filter_options,
    small_page_options,
)
from ordermesh.sources.scratch import Scratch
from ordermesh.sources.warehouse import Batch, Warehouse

LIVE_ORDERS = "live/orders"
LIVE_LINES = "live/order_products"
ARCHIVE_OF = {LIVE_ORDERS: "archive/orders", LIVE_LINES: "archive/order_products"}

# Per model table: the sort keys applied after range and date, and the lookup keys.
_SORT_KEYS = {"orders": ["id"], "order_products": ["order_id", "id"]}
_SEARCH_KEYS = {
    "orders": ["id", "customer_id"],
    "order_products": ["order_id", "product_id"],
}

_COMPACTION_PREFIX = "compact-range:"
# Target rows per compaction task, small enough to sort in memory.
_COMPACTED_ROWS = 1_000_000


def range_occupancy(orders: DataFrame, ranges: DateRanges = YEARLY_RANGES) -> DataFrame:
    """Return each range's bounds, order count and min/max order dates, including empty ranges."""
    bounds = literal_dataframe(
        orders.sparkSession,
        ranges.bounds(),
        "range_id int, lower_bound date, upper_bound date",
    )
    range_stats = orders.groupBy(ranges.range_id("order_date").alias("range_id")).agg(
        F.count("*").alias("orders"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return bounds.join(range_stats, "range_id", "left").fillna({"orders": 0})


@dataclass(frozen=True)
class PartitionedOrders:
    """The live and archived orders in a warehouse, with one partition per date range."""

    warehouse: Warehouse
    ranges: DateRanges = YEARLY_RANGES

    @property
    def index(self) -> DayIndex:
        return DayIndex(self.warehouse)

    def store(
        self, batch_id: str, orders: DataFrame, lines: DataFrame | None = None
    ) -> None:
        """Overwrite the live orders, and write any ``lines`` to the same ranges as their orders.

        Large ranges are split into several sorted files, so one task does not write a whole year.
        Rows in archived ranges are appended to the archive unless they already exist there.
        """
        if batch_id in self.warehouse.batches:
            return
        with self.warehouse.batch(batch_id) as batch:
            self.start(batch, orders, lines)

    def start(
        self, batch: Batch, orders: DataFrame, lines: DataFrame | None = None
    ) -> None:
        """Stage the same writes as ``store`` in an existing batch.

        Lines are shuffled once. If the join to orders needs that shuffle, they are only sorted
        within each task, so a day spans a few pages of every file in its range instead of one file.
        """
        ranged_orders = self.with_range(orders)
        tables = {LIVE_ORDERS: ranged_orders} | (
            {LIVE_LINES: _with_partition_keys(lines, ranged_orders)} if lines else {}
        )
        for live_table, rows in tables.items():
            is_shuffled = live_table == LIVE_LINES and not fits_broadcast(
                _order_partition_keys(ranged_orders)
            )
            apply_layout = _sort_within_partitions if is_shuffled else _cluster_by_date
            live_rows = apply_layout(live_table, rows.filter(~self._is_archived()))
            batch.replace(
                live_table,
                live_rows,
                "range_id",
                DENSE_CODEC,
                _writer_options(live_table),
            )
            if self._archived():
                self._add_absent(
                    batch, ARCHIVE_OF[live_table], rows.filter(self._is_archived())
                )
        self.index.extend(
            batch,
            {
                _model_table_name(live_table): rows
                for live_table, rows in tables.items()
            },
        )

    def preview(self, batch: Batch) -> Tables:
        """Return all orders and lines as they will be once a batch staged by ``start`` commits."""
        return {
            _model_table_name(live_table): union_all(
                map(
                    batch.preview,
                    (
                        [live_table, archive_table]
                        if archive_table in batch
                        else [live_table]
                    ),
                )
            )
            for live_table, archive_table in ARCHIVE_OF.items()
        }

    def add(
        self, batch: Batch, orders: DataFrame, lines: DataFrame, scratch: Scratch
    ) -> None:
        """Stage an append of new orders and lines to their live or archived partitions.

        Lines are joined to both new and stored orders. Existing files are not modified. ``orders``
        is read several times.
        """
        ranged_orders = self.with_range(orders)
        lines = scratch.keep(lines)
        stored_orders = self.orders().select("id", "order_date", "range_id")
        stored_orders = prefilter_unless_broadcast(
            stored_orders, lines.selectExpr("order_id AS id"), ["id"]
        )
        ranged_lines = scratch.keep(
            _with_partition_keys(
                lines, stored_orders.union(ranged_orders.select(*stored_orders.columns))
            )
        )
        for live_table, rows in (
            (LIVE_ORDERS, ranged_orders),
            (LIVE_LINES, ranged_lines),
        ):
            batch.append(
                live_table,
                _cluster_by_date(live_table, rows.filter(~self._is_archived())),
            )
            if self._archived():
                batch.append(
                    ARCHIVE_OF[live_table],
                    _cluster_by_date(live_table, rows.filter(self._is_archived())),
                )
        self.index.extend(
            batch, {"orders": ranged_orders, "order_products": ranged_lines}
        )

    def catch_up(self) -> None:
        """Copy orders and lines from the order store's pending batches into the date partitions."""
        store = self.warehouse
        for source_batch_id in self._uncopied():
            lines = store.read("order_products", source_batch_id)
            tables = {
                LIVE_ORDERS: self.with_range(store.read("orders", source_batch_id)),
                LIVE_LINES: _with_partition_keys(
                    lines, self.with_range(store["orders"])
                ),
            }
            with store.batch(f"by-date:{source_batch_id}") as batch:
                for live_table, rows in tables.items():
                    batch.declare(
                        live_table, rows.schema, "range_id", _writer_options(live_table)
                    )
                    self._add_absent(
                        batch, live_table, rows.filter(~self._is_archived())
                    )
                    self._add_absent(
                        batch, ARCHIVE_OF[live_table], rows.filter(self._is_archived())
                    )

    def is_current(self) -> bool:
        """Return whether the partitions contain all orders and lines in the order store."""
        return LIVE_LINES in self.warehouse and not self._uncopied()

    def orders(self) -> DataFrame:
        """Return all orders with their ``range_id`` and ``location`` (live or archive)."""
        return self._live_and_archived(LIVE_ORDERS)

    def lines(self) -> DataFrame:
        """Return all lines with their order's ``order_date``, ``range_id`` and ``location``."""
        return self._live_and_archived(LIVE_LINES)

    def with_range(self, rows: DataFrame) -> DataFrame:
        """Add a ``range_id`` column derived from ``order_date``."""
        return rows.withColumn("range_id", self.ranges.range_id("order_date"))

    def on_days(self, rows: DataFrame, days: Collection[dt.date]) -> DataFrame:
        """Filter stored orders or lines to ``days``, with partition and page pruning."""
        range_ids = set(map(self.ranges.range_of, days))
        return rows.filter(
            F.col("range_id").isin(range_ids) & isin_with_pruning("order_date", days)
        )

    def read_period(self, period: Period) -> DataFrame:
        """Read the orders in ``period``, scanning only the partitions that overlap it."""
        return self._within(self.orders(), period).drop("location")

    def tables_for(self, period: Period, dimensions: Tables) -> Tables:
        """Return the model tables for a report, with orders and lines filtered to ``period``."""
        facts = {
            name: self._within(rows, period).select(*TABLES[name].columns)
            for name, rows in (
                ("orders", self.orders()),
                ("order_products", self.lines()),
            )
        }
        return ChainMap(facts, dimensions)

    def merge_late_orders(self, batch_id: str, incoming_orders: DataFrame) -> list[int]:
        """Insert new late-arriving orders, rewriting only the affected partitions.

        An order must have an ``order_date`` and an ``id`` that is not already live or archived.
        Orders are deduplicated by id, keeping the lowest ``seq``. Archived partitions are rewritten
        in the archive. Returns the ids of the rewritten ranges.
        """
        if batch_id in self.warehouse.batches:
            return []
        valid_orders = incoming_orders.dropna(subset=["id", "order_date"])
        existing_ids = find_existing_keys(valid_orders, self.orders(), ["id"])
        first_seqs = (
            valid_orders.groupBy("id")
            .agg(F.min("seq").alias("seq"))
            .join(existing_ids, "id", "left_anti")
        )
        new_orders = valid_orders.join(first_seqs, "seq", "left_semi").select(
            *TABLES["orders"].columns
        )
        with Scratch(self.warehouse.spark) as scratch, self.warehouse.batch(
            batch_id
        ) as batch:
            late_orders = scratch.keep(self.with_range(new_orders))
            affected_ranges = sorted(
                row.range_id
                for row in late_orders.select("range_id").distinct().collect()
            )
            archived_ranges = set(affected_ranges).intersection(self._archived())
            ranges_by_table = {
                LIVE_ORDERS: set(affected_ranges) - archived_ranges,
                ARCHIVE_OF[LIVE_ORDERS]: archived_ranges,
            }
            for table, range_ids in ranges_by_table.items():
                if range_ids:
                    rows = self.warehouse[table].unionByName(late_orders)
                    clustered = _cluster_by_date(
                        table, rows.filter(F.col("range_id").isin(range_ids))
                    )
                    batch.replace_partitions(table, clustered, range_ids)
            self.index.extend(batch, {"orders": late_orders})
        return affected_ranges

    def archive(self, batch_id: str, cutoff: dt.date) -> None:
        """Archive the order and line partitions whose ranges end by ``cutoff``.

        Directories are renamed, so the cost is independent of row count. The move is logged first:
        after an interruption, readers still see every row and the next batch completes the move.
        """
        with self.warehouse.batch(batch_id) as batch:
            for live_table, archive_table in ARCHIVE_OF.items():
                if live_table in self.warehouse:
                    batch.move_partitions(
                        live_table, archive_table, self.ranges.ending_by(cutoff)
                    )

    def compact(self, codec: str = "zstd") -> list[int]:
        """Compact each range with new files since its last compaction into a few sorted files.

        Each range is rewritten in its own batch and stays live or archived, so an interruption only
        loses work on the current range. Superseded files written through this warehouse instance
        are deleted; the rest are left to ``unused_folders``. The newest index runs are also merged.
        Returns the ids of the rewritten ranges.

        Each task merges and sorts its own input files, so orders and lines are not shuffled.
        """
        warehouse = self.warehouse
        tables_by_range = defaultdict(list)
        for table in (*ARCHIVE_OF, *ARCHIVE_OF.values()):
            for range_id, batch_ids in warehouse.partitions(table).items():
                if not all(
                    batch_id.startswith(_COMPACTION_PREFIX) for batch_id in batch_ids
                ):
                    tables_by_range[int(range_id)].append(table)
        for range_id, tables in sorted(tables_by_range.items()):
            with warehouse.batch(
                f"{_COMPACTION_PREFIX}{range_id}@{len(warehouse.batches)}"
            ) as batch:
                for table in tables:
                    rows = warehouse.read_partitions(table, [range_id])
                    num_files = max(1, math.ceil(rows.count() / _COMPACTED_ROWS))
                    compacted = _sort_within_partitions(table, rows.coalesce(num_files))
                    batch.replace_partitions(table, compacted, [range_id], codec)
            for table in tables:
                warehouse.discard_own_unused(table)
        self.index.merge_runs()
        return sorted(tables_by_range)

    def additions(self, batch_id: str) -> DataFrame:
        """Return ``orders_added`` and ``lines_added`` for each range a batch added rows to."""
        added = union_all(
            self._live_and_archived(live_table, batch_id).select(
                "range_id", F.lit(live_table).alias("table")
            )
            for live_table in ARCHIVE_OF
        )
        return added.groupBy("range_id").agg(
            F.count_if(F.col("table") == LIVE_ORDERS).alias("orders_added"),
            F.count_if(F.col("table") == LIVE_LINES).alias("lines_added"),
        )

    def inventory(self) -> DataFrame:
        """Return ``orders``, ``lines`` and ``sales`` totals per range and ``location``."""
        group_keys = ["range_id", "location"]
        line_totals = (
            self.lines()
            .groupBy(*group_keys)
            .agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"))
        )
        return (
            self.orders()
            .groupBy(*group_keys)
            .agg(F.count("*").alias("orders"))
            .join(line_totals, group_keys, "left")
            .fillna({"lines": 0})
            .withColumn("sales", round_to_cents_or_zero("sales"))
        )

    def _within(self, rows: DataFrame, period: Period) -> DataFrame:
        partition_filter = F.col("range_id").isin(*self.ranges.touched_by(period))
        return rows.filter(partition_filter & period.contains("order_date"))

    def _archived(self) -> list[int]:
        return self.warehouse.partitions_moved_to(ARCHIVE_OF[LIVE_ORDERS])

    def _is_archived(self) -> Column:
        return F.col("range_id").isin(self._archived()).eqNullSafe(True)

    def _uncopied(self) -> list[str]:
        store = self.warehouse
        source_batch_ids = dict.fromkeys(
            store.batches_of("orders") + store.batches_of("order_products")
        )
        return [
            batch_id
            for batch_id in source_batch_ids
            if f"by-date:{batch_id}" not in store.batches
        ]

    def _add_absent(self, batch: Batch, table: str, rows: DataFrame) -> None:
        if table in self.warehouse:
            existing_ids = find_existing_keys(rows, self.warehouse[table], ["id"])
            rows = rows.join(existing_ids, "id", "left_anti")
        if not rows.isEmpty():
            batch.declare(table, rows.schema, "range_id", _writer_options(table))
            batch.append(table, _cluster_by_date(table, rows))

    def _live_and_archived(
        self, live_table: str, batch_id: str | None = None
    ) -> DataFrame:
        return union_all(
            self.warehouse.read(table, batch_id).withColumn("location", F.lit(location))
            for location, table in (
                ("live", live_table),
                ("archive", ARCHIVE_OF[live_table]),
            )
            if table in self.warehouse
        )


def _order_partition_keys(ranged_orders: DataFrame) -> DataFrame:
    return ranged_orders.selectExpr("id AS order_id", "order_date", "range_id")


def _with_partition_keys(lines: DataFrame, ranged_orders: DataFrame) -> DataFrame:
    joined = join_packed(lines, _order_partition_keys(ranged_orders), ["order_id"])
    return joined.select(*lines.columns, "order_date", "range_id")


def _cluster_by_date(table: str, rows: DataFrame) -> DataFrame:
    """Range-partition and sort ``rows`` by date, then ids, so a skewed day can span partitions."""
    repartitioned = shuffle_packed(
        rows, lambda packed: packed.repartitionByRange(*_sort_order(table))
    )
    return _sort_within_partitions(table, repartitioned)


def _sort_within_partitions(table: str, rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions(*_sort_order(table))


def _sort_order(table: str) -> list[str]:
    return ["range_id", "order_date", *_SORT_KEYS[_model_table_name(table)]]


def _writer_options(table: str) -> dict[str, str]:
    return (
        bloom_filter_options(*_SEARCH_KEYS[_model_table_name(table)])
        | small_page_options()
    )


def _model_table_name(table: str) -> str:
    return table.rpartition("/")[2]
