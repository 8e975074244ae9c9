"""Deterministic sharding of a corpus across training tasks, based only on row content."""

from dataclasses import dataclass
from math import isqrt
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.operators.joins import shuffle_partitions
from ordermesh.sources.scratch import Scratch

# Maximum number of copies of a duplicate row that one task expands at a time.
_COPIES = 4_096


@dataclass(frozen=True)
class TrainingSchedule:
    """A schedule of ``syncs`` rounds in which ``tasks`` model replicas each train on one shard."""

    syncs: int
    tasks: int

    @classmethod
    def of(cls, total_tokens: int, tokens_per_shard: int, min_syncs: int) -> Self:
        """Plan shards averaging at most ``tokens_per_shard``. Syncs and tasks grow as sqrt(shards)."""
        if tokens_per_shard < 1 or min_syncs < 1:
            raise ValueError(
                "a share needs at least one token, and training at least one sync"
            )
        num_shards = max(1, -(-total_tokens // tokens_per_shard))
        syncs = max(min_syncs, isqrt(num_shards) // 2)
        return cls(syncs, -(-num_shards // syncs))

    @property
    def shares(self) -> int:
        return self.syncs * self.tasks


def deal(docs: DataFrame, num_shards: int, scratch: Scratch) -> DataFrame:
    """Repartition the ``doc_id`` and ``text`` of every row into one partition per shard.

    A row hash determines both the shard and the position within it, so neither depends on how
    ``docs`` is ordered or partitioned. Duplicate rows are counted, then expanded with a copy number
    as salt, which spreads even heavily duplicated rows across all shards.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    duplicate_keys = scratch.keep(
        keyed.groupBy("key").count().filter("count > 1").select("key")
    )
    salted_duplicates = (
        keyed.join(duplicate_keys, "key", "left_semi")
        .groupBy("doc_id", "text")
        .count()
        .withColumn("start", F.expr(f"explode(sequence(1, count, {_COPIES}L))"))
        .repartition(shuffle_partitions(docs.sparkSession), "doc_id", "text", "start")
        .withColumn("stop", F.least("count", F.col("start") + _COPIES - 1))
        .select("doc_id", "text", F.explode(F.sequence("start", "stop")).alias("copy"))
    )
    unique_docs = keyed.join(duplicate_keys, "key", "left_anti").selectExpr(
        "doc_id", "text", "1L AS copy"
    )
    return (
        unique_docs.unionByName(salted_duplicates)
        .select("doc_id", "text", F.xxhash64("doc_id", "text", "copy").alias("draw"))
        .repartitionById(num_shards, F.pmod("draw", F.lit(num_shards)).cast("int"))
        .sortWithinPartitions("draw")
        .drop("draw")
    )
