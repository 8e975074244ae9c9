"""A stored aggregate that is updated incrementally, without rescanning earlier input rows."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from ordermesh.sources.keyed_table import PARTITION_COLUMN, KeyedTable
from ordermesh.sources.scratch import Scratch
from ordermesh.sources.warehouse import Batch, Warehouse


@dataclass(frozen=True)
class RunningAggregate:
    """A ``KeyedTable`` with one current row per key, whose measures can be merged in any order.

    Updates are *partial aggregates*: DataFrames with one row per key and a subset of the measures.

    Attributes:
        table: name of the table that stores the aggregate.
        keys: grouping columns.
        merges: maps each measure to the aggregate function that combines its partial values.
        section: see ``KeyedTable``.
        derived: additional stored columns, as expressions over the merged measures.
        codec: see ``KeyedTable``.
    """

    table: str
    keys: tuple[str, ...]
    merges: Mapping[str, Callable[[str], Column]]
    section: Callable[[], Column] | None = None
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    codec: str | None = None

    @property
    def stored(self) -> KeyedTable:
        return KeyedTable(self.table, self.keys, self.section, self.codec)

    def start(self, batch: Batch, totals: DataFrame) -> None:
        """Overwrite the aggregate with ``totals``, which has one row per key and all measures."""
        self.stored.start(batch, self._with_derived(totals))

    def fold(self, batch: Batch, partial_agg: DataFrame, scratch: Scratch) -> None:
        """Merge in a partial aggregate, reading and rewriting only the affected partitions."""
        updates = scratch.keep(partial_agg)

        def union_updates(existing: DataFrame) -> DataFrame:
            return existing.unionByName(updates, allowMissingColumns=True)

        def reaggregate(combined: DataFrame) -> DataFrame:
            return self._with_derived(
                self.merge(combined, PARTITION_COLUMN), PARTITION_COLUMN
            )

        self.stored.revise(batch, updates, union_updates, reaggregate)

    def merge(self, partials: DataFrame, *extra_keys: str) -> DataFrame:
        """Aggregate ``partials`` by the keys and ``extra_keys``. Requires all measure columns."""
        measures = [
            merge_fn(column).alias(column) for column, merge_fn in self.merges.items()
        ]
        return partials.groupBy(*self.keys, *extra_keys).agg(*measures)

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.stored.read(warehouse)

    def _with_derived(self, totals: DataFrame, *extra_columns: str) -> DataFrame:
        derived = [
            expression().alias(name) for name, expression in self.derived.items()
        ]
        return totals.select(*self.keys, *self.merges, *derived, *extra_columns)
