"""Bucketed storage of parent and child tables for shuffle-free joins."""

import math
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ordermesh.operators.layout.clustering import choose_file_count
from ordermesh.session import run_concurrently
from ordermesh.sources.files import Folder

# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000
# Fixed size of each field in a shuffled row. String and binary values add their own length.
_FIELD_BYTES = 8


@dataclass(frozen=True)
class BucketedPair:
    """Parent and child rows stored as four catalog tables, regardless of data size.

    ``<name>_parents`` is bucketed and sorted by ``id``, and ``<name>_children`` by ``key``. Each
    bucket is read by one task, so a parent with more children than an average bucket would cause a
    straggler in every join. These few parents are stored in ``<name>_hot_parents``, and their
    children are evenly distributed in ``<name>_hot_children``.
    """

    name: str
    key: str

    def joins(self, spark: SparkSession) -> list[DataFrame]:
        """Return two shuffle-free joins of ``child`` to ``parent``: bucketed keys and hot keys.

        No parent appears in both. Aggregate each before the union, which loses the bucketing.
        """

        def read_table(suffix: str, alias: str) -> DataFrame:
            return spark.table(f"{self.name}_{suffix}").alias(alias)

        condition = F.col(f"child.{self.key}") == F.col("parent.id")
        hot_parents = F.broadcast(read_table("hot_parents", "parent"))
        return [
            read_table("children", "child").join(
                read_table("parents", "parent").hint("merge"), condition
            ),
            read_table("hot_children", "child").join(hot_parents, condition),
        ]


def store_bucketed(
    parents: DataFrame,
    children: DataFrame,
    pair: BucketedPair,
    root: str,
    num_buckets: int = 0,
) -> None:
    """Write the pair's tables to new folders under ``root``, rows unchanged, and register them.

    Catalog tables with the same names are replaced, but their files are not deleted. By default,
    ``num_buckets`` is chosen so that each child bucket is about the size of one scan partition,
    ``spark.sql.files.maxPartitionBytes``.
    """
    spark = parents.sparkSession
    row_count, size_bytes = _estimate_table_size(children)
    num_buckets = num_buckets or _choose_bucket_count(spark, row_count, size_bytes)
    hot_keys = _hot_keys(children, pair.key, row_count // num_buckets)
    folder = Folder(spark, f"{root}/{pair.name}-{uuid.uuid4().hex}")

    def save_table(suffix: str, writer: DataFrameWriter) -> None:
        writer.saveAsTable(
            f"{pair.name}_{suffix}", "parquet", "overwrite", path=folder.url(suffix)
        )

    writes = []
    for suffix, df, key in [
        ("parents", parents, "id"),
        ("children", children, pair.key),
    ]:
        is_hot = F.col(key).isin(*hot_keys).eqNullSafe(True)
        writes.append(
            partial(
                save_table,
                suffix,
                _bucketed_writer(df.filter(~is_hot), key, num_buckets),
            )
        )
        writes.append(
            partial(
                save_table, f"hot_{suffix}", df.filter(is_hot).hint("rebalance").write
            )
        )
    run_concurrently(spark, writes)


def _estimate_table_size(df: DataFrame) -> tuple[int, int]:
    length_exprs = (
        F.octet_length(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    row_count, *lengths = df.agg(F.count("*"), *map(F.sum, length_exprs)).first()
    return row_count, row_count * len(df.columns) * _FIELD_BYTES + sum(
        filter(None, lengths)
    )


def _choose_bucket_count(spark: SparkSession, row_count: int, size_bytes: int) -> int:
    bytes_per_task = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return min(
        max(choose_file_count(row_count), math.ceil(size_bytes / bytes_per_task)),
        _MAX_BUCKETS,
    )


def _bucketed_writer(df: DataFrame, key: str, num_buckets: int) -> DataFrameWriter:
    return df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)


def _hot_keys(children: DataFrame, key: str, threshold: int) -> tuple[str, ...]:
    """Collect the keys with more than ``threshold`` rows.

    With the average bucket size as the threshold, there are fewer such keys than buckets.
    """
    hot_key_counts = children.groupBy(key).count().filter(F.col("count") > threshold)
    return tuple(sorted(row[key] for row in hot_key_counts.dropna().collect()))
