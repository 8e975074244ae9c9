"""Buffer streamed order lines until their orders arrive, with no timeout."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.frames import empty_dataframe
from ordermesh.model.orders import TABLES
from ordermesh.operators.joins import find_matching_rows, prefilter_for_shuffle_join
from ordermesh.operators.packing import join_packed
from ordermesh.sources.keyed_table import KeyedTable
from ordermesh.sources.parquet_options import DENSE_CODEC
from ordermesh.sources.scratch import Scratch
from ordermesh.sources.warehouse import Batch, Warehouse

_LINES = TABLES["order_products"]


@dataclass(frozen=True)
class PendingLineBuffer:
    """A warehouse table of lines that have no matching order yet.

    Lines are added or removed in the same batch that writes the downstream results, so after any
    restart a line is either pending or counted, never both.
    """

    table: str

    def read(self, warehouse: Warehouse, orders: DataFrame | None = None) -> DataFrame:
        """Read all pending lines, or use a pruned scan to read only those matching ``orders``."""
        if self.table not in warehouse:
            return empty_dataframe(warehouse.spark, _LINES.schema)
        if orders is None:
            return self._stored.read(warehouse)
        return find_matching_rows(
            self._stored.read_near(warehouse, orders), orders, ["order_id"]
        )

    def recall(self, warehouse: Warehouse, orders: DataFrame) -> DataFrame:
        """Read all pending lines of ``orders``, and of a few false positives, without a shuffle."""
        if self.table not in warehouse:
            return self.read(warehouse)
        return prefilter_for_shuffle_join(
            self._stored.read_near(warehouse, orders), orders, ["order_id"]
        )

    def settle(
        self,
        batch: Batch,
        new_lines: DataFrame,
        pending_lines: DataFrame,
        orders: DataFrame,
        scratch: Scratch,
    ) -> DataFrame:
        """Return the matched lines with their order's columns, and buffer the unmatched ones.

        Args:
            new_lines: incoming lines. Read several times, as is ``pending_lines``.
            pending_lines: buffered lines to retry; must include all or none of an order's lines.
            orders: one row per known ``order_id``; scanned, but only matching rows are shuffled.
        """
        lines = new_lines.withColumn("waited", F.lit(False)).unionByName(
            pending_lines.withColumn("waited", F.lit(True))
        )
        candidate_orders = prefilter_for_shuffle_join(
            orders, lines, ["order_id"]
        ).withColumn("met", F.lit(True))
        joined = scratch.keep(
            join_packed(lines, candidate_orders, ["order_id"], "left")
        )
        inserts = joined.filter("met IS NULL AND NOT waited").select(*_LINES.columns)
        deletes = joined.filter("met AND waited").select(*_LINES.columns)

        def apply_changes(buffered: DataFrame) -> DataFrame:
            delete_keys = deletes.select("order_id").distinct().hint("rebalance")
            return inserts.unionByName(
                join_packed(buffered, delete_keys, ["order_id"], "left_anti")
            )

        self._stored.revise(batch, inserts.union(deletes), apply_changes)
        return joined.filter("met").drop("met", "waited")

    @property
    def _stored(self) -> KeyedTable:
        return KeyedTable(self.table, ("order_id",), codec=DENSE_CODEC)
