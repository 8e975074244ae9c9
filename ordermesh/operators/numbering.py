"""Assign global row numbers without sorting all rows in a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.frames import literal_dataframe
from ordermesh.sources.scratch import Scratch


def top_k(rows: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """Return the top ``k`` rows by ``order``, with a 1-based ``position`` as the first column.

    Each task emits only its local top ``k``, and the window processes at most ``k`` rows.
    """
    position = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(k).select(position.alias("position"), "*")


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], column: str, scratch: Scratch
) -> DataFrame:
    """Add ``column`` with consecutive 1-based row numbers, ordered by ``order``.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row
    count of the preceding partitions. The sorted rows are materialized first because Spark samples
    the range boundaries, which could change on recomputation. Collects one row per partition.
    """
    sorted_rows = scratch.keep(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_rows.groupBy("part").agg(F.min("serial"), F.count("*")).collect()
    )
    starts = accumulate((row_count for _, _, row_count in partition_stats), initial=1)
    offsets = literal_dataframe(
        rows.sparkSession,
        [
            (partition_id, start - min_serial)
            for (partition_id, min_serial, _), start in zip(
                partition_stats, starts, strict=False
            )
        ],
        "part int, shift long",
    )
    with_offsets = sorted_rows.join(F.broadcast(offsets), "part")
    return with_offsets.select(
        (F.col("serial") + F.col("shift")).alias(column), *rows.columns
    )
