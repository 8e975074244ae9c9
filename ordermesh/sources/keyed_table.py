"""A hash-partitioned table in which updating a few keys rewrites only a few files.

Rows are partitioned by a hash of their key. The table starts with one partition, and a partition
that exceeds the row limit is split in half as part of a rewrite. The rows rewritten per changed key
are therefore bounded by that limit, regardless of table size.

Each partition covers a hash range and uses the midpoint as its id. The lowest set bit of the id is
half the range's width, so the partition layout can be derived from the folder names alone.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.operators.packing import shuffle_packed
from ordermesh.sources.warehouse import Batch, Warehouse

PARTITION_COLUMN = "part"
# Approximate row limit per partition. Lower values make small updates cheaper and files smaller.
MAX_ROWS_SETTING = "spark.ordermesh.partition.maxRows"

_DEFAULT_MAX_ROWS = 50_000
# Half the width of an unsplit section's hash range.
_ROOT_PARTITION = 1 << 31


@dataclass(frozen=True)
class KeyedTable:
    """A warehouse table with lookups and updates by key. It may be modified once per batch.

    Attributes:
        name: the table name in the warehouse.
        keys: the columns to hash. Keys need not be unique.
        section: an integer expression over the keys, such as a month. Sections never share a
            partition, so updates limited to a few sections do not rewrite the others.
        codec: the compression codec; defaults to the session's.
    """

    name: str
    keys: tuple[str, ...]
    section: Callable[[], Column] | None = None
    codec: str | None = None

    def start(self, batch: Batch, df: DataFrame) -> None:
        """Overwrite the table with ``df``, then split any oversized partitions."""
        batch.replace(self.name, self._routed(df, set()), PARTITION_COLUMN, self.codec)
        written_df = batch.preview(self.name)
        if split_ids := _find_partitions_to_split(
            _count_rows_by_partition(written_df), _max_rows(df.sparkSession)
        ):
            repartitioned_df = self._routed(written_df, split_ids).hint(
                "rebalance", PARTITION_COLUMN
            )
            batch.replace(self.name, repartitioned_df, PARTITION_COLUMN, self.codec)

    def revise(
        self,
        batch: Batch,
        changes: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Rewrite the partitions that cover the keys in ``changes``, without reading any others.

        Args:
            changes: one row per potential insert, update or delete; evaluated several times.
            update_fn: maps the existing rows of those partitions to their new rows. If the table
                does not exist yet, it receives an empty DataFrame with the schema of ``changes``.
            merge_fn: merges the updated rows; each key must have few rows. Its input is partitioned
                by ``PARTITION_COLUMN``, so grouping by that and the keys needs no extra shuffle.
        """
        warehouse = batch.warehouse
        if (
            self.name in warehouse
            and warehouse.partition_column(self.name) != PARTITION_COLUMN
        ):
            df = update_fn(self.read(warehouse))
            self.start(
                batch,
                (
                    merge_fn(self._routed(df, set())).drop(PARTITION_COLUMN)
                    if merge_fn
                    else df
                ),
            )
            return
        split_ids = self._halved(warehouse)
        row_counts = _count_rows_by_partition(self._routed(changes, split_ids))
        existing_df = changes.limit(0)
        if self.name in warehouse:
            existing_df = warehouse.read_partitions(self.name, row_counts)
            row_counts += _count_rows_by_partition(existing_df)
        split_ids |= _find_partitions_to_split(row_counts, _max_rows(warehouse.spark))
        df = self._routed(update_fn(existing_df.drop(PARTITION_COLUMN)), split_ids)
        if merge_fn:
            df = merge_fn(
                shuffle_packed(df, lambda packed: packed.repartition(PARTITION_COLUMN))
            )
        else:
            df = shuffle_packed(
                df, lambda packed: packed.hint("rebalance", PARTITION_COLUMN)
            )
        batch.declare(self.name, df.schema, partition_by=PARTITION_COLUMN)
        if row_counts:
            batch.replace_partitions(self.name, df, row_counts, self.codec)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the whole table, without the partition column."""
        return warehouse[self.name].drop(PARTITION_COLUMN)

    def read_near(self, warehouse: Warehouse, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the partitions that cover the keys in ``keys_df``."""
        row_counts = _count_rows_by_partition(
            self._routed(keys_df, self._halved(warehouse))
        )
        return warehouse.read_partitions(self.name, row_counts).drop(PARTITION_COLUMN)

    def _halved(self, warehouse: Warehouse) -> set[int]:
        """Return the ids of previously split partitions, i.e. the ancestors of the stored ones."""
        stored_ids = map(int, warehouse.partitions(self.name))
        return {ancestor for part in stored_ids for ancestor in _ancestors(part)}

    def _routed(self, df: DataFrame, split_ids: Iterable[int]) -> DataFrame:
        """Assign each row to the widest unsplit partition that contains its key hash."""
        key_hash = F.pmod(F.xxhash64(*self.keys), F.lit(2 * _ROOT_PARTITION))
        if self.section:
            key_hash += F.coalesce(self.section().cast("long"), F.lit(0)) * (
                2 * _ROOT_PARTITION
            )

        def midpoint_sql(half_width: int) -> str:
            return f"({PARTITION_COLUMN} & {-2 * half_width}L | {half_width}L)"

        # Build a SQL string: passing thousands of literals to the JVM one by one takes seconds.
        branches, half_width = [], _ROOT_PARTITION
        while in_list := ", ".join(
            f"{part}L" for part in split_ids if _half(part) == half_width
        ):
            branches.append(
                f"if({midpoint_sql(half_width)} IN ({in_list}), NULL, {midpoint_sql(half_width)})"
            )
            half_width //= 2
        part = F.expr(f"coalesce({', '.join([*branches, midpoint_sql(half_width)])})")
        return df.withColumn(PARTITION_COLUMN, key_hash).withColumn(
            PARTITION_COLUMN, part
        )


def _max_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_ROWS_SETTING, str(_DEFAULT_MAX_ROWS)))


def _count_rows_by_partition(df: DataFrame) -> Counter[int]:
    return Counter(dict(df.groupBy(PARTITION_COLUMN).count().collect()))


def _half(part: int) -> int:
    return part & -part


def _ancestors(part: int) -> Iterator[int]:
    while (half_width := 2 * _half(part)) <= _ROOT_PARTITION:
        part = part & -2 * half_width | half_width
        yield part


def _find_partitions_to_split(
    row_counts: Mapping[int, float], max_rows: int
) -> set[int]:
    """Recursively find the partitions to split until each is expected to fit in ``max_rows``."""
    oversized = {
        part
        for part, count in row_counts.items()
        if count > max_rows and _half(part) > 1
    }
    child_counts = {
        part + sign * _half(part) // 2: row_counts[part] / 2
        for part in oversized
        for sign in (-1, 1)
    }
    return oversized and oversized | _find_partitions_to_split(child_counts, max_rows)
