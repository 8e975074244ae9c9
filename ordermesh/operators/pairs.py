"""Skew-aware joins for jobs that generate pairs, such as classmate edges.

A key's output is the product of its row counts on both sides, so a hot key can overload a task long
before its input is large enough for adaptive query execution to split it. Here each side of a hot
key is salted into blocks, and each pair of a left and a right block forms a tile. Tiles act as
ordinary join keys: they are distributed across the cluster, each yields about ``block_size``
squared rows, and no pair is lost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.operators.joins import join_aggregate, shuffle_partitions
from ordermesh.session import run_concurrently

BLOCK_SIZE = 1_000

_BLOCK_COUNTS = ["left_blocks", "right_blocks"]
_TILE_COLUMNS = ["left_block", "right_block"]


def count_rows_per_side(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count the ``left`` and ``right`` rows for each non-null ``key``."""
    combined = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    return (
        combined.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.count_if("is_left").alias("left"),
            F.count_if(~F.col("is_left")).alias("right"),
        )
    )


def skew_join(
    left: DataFrame, right: DataFrame, key: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Inner join two DataFrames on ``key``, salting hot keys to spread their work across tiles.

    Both inputs are read once to detect the hot keys, and again for the join.
    """
    hot_keys = (
        count_rows_per_side(left, right, key)
        .select(
            key,
            F.ceil(F.col("left") / block_size).alias("left_blocks"),
            F.ceil(F.col("right") / block_size).alias("right_blocks"),
        )
        .filter(F.greatest(*_BLOCK_COUNTS) > 1)
    )
    if hot_keys.isEmpty():
        return _repartitioned_join(left, right, [key])

    def with_block_counts(df: DataFrame) -> DataFrame:
        joined = join_aggregate(df, hot_keys, key, "left").fillna(1, _BLOCK_COUNTS)
        return joined.filter(F.least(*_BLOCK_COUNTS) > 0)

    tiles = _replicate_to_tiles(
        with_block_counts(left), with_block_counts(right), *map(F.col, _BLOCK_COUNTS)
    )
    return _repartitioned_join(
        *(side.drop(*_BLOCK_COUNTS) for side in tiles), [key, *_TILE_COLUMNS]
    ).drop(*_TILE_COLUMNS)


def shared_group_counts(
    memberships: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Count the shared ``groups`` for each member pair ``a`` < ``b`` that has at least one.

    Each member's partners are shuffled as short arrays, rather than as pairs, to one task that
    explodes and counts them. There are two exceptions for skew. Groups too large for an array use a
    tiled self-join. The few members with the most groups would overload their task, so their pairs
    are partially aggregated map-side and merged after the shuffle.

    Args:
        memberships: two columns, group and member. Duplicates count once. Read multiple times.
    """
    spark = memberships.sparkSession
    num_partitions = shuffle_partitions(spark)
    df = memberships.toDF("group", "a")
    hot_groups, hot_members = (
        df.groupBy(column).count().filter(F.col("count") > block_size)
        for column in df.columns
    )
    no_hot_groups, top_hot_members = run_concurrently(
        spark,
        [
            hot_groups.isEmpty,
            hot_members.orderBy(F.desc("count")).limit(num_partitions).collect,
        ],
    )

    small_group_rows = (
        df if no_hot_groups else join_aggregate(df, hot_groups, "group", "left_anti")
    )
    adjacency_lists = (
        small_group_rows.repartition(num_partitions, "group")
        .groupBy("group")
        .agg(F.sort_array(F.collect_set("a")).alias("members"))
        .selectExpr(
            "posexplode(slice(members, 1, size(members) - 1)) AS (place, a)", "members"
        )
        .selectExpr("a", "slice(members, place + 2, size(members)) AS partners")
    )
    if not no_hot_groups:
        hot_group_rows = join_aggregate(df.distinct(), hot_groups, "group", "left_semi")
        hot_group_pairs = skew_join(
            hot_group_rows, hot_group_rows.toDF("group", "b"), "group", block_size
        )
        adjacency_lists = adjacency_lists.unionByName(
            hot_group_pairs.filter("a < b").selectExpr("a", "array(b) AS partners")
        )

    def count_pairs(partner_lists: DataFrame) -> DataFrame:
        pairs = partner_lists.select("a", F.explode("partners").alias("b"))
        return pairs.groupBy("a", "b").agg(F.count("*").alias("groups"))

    is_hot_member = F.col("a").isin([member.a for member in top_hot_members])
    regular_counts = count_pairs(
        adjacency_lists.filter(~is_hot_member).repartition(num_partitions, "a")
    )
    return (
        regular_counts.unionByName(count_pairs(adjacency_lists.filter(is_hot_member)))
        if top_hot_members
        else regular_counts
    )


def _replicate_to_tiles(
    left: DataFrame, right: DataFrame, left_blocks: Column, right_blocks: Column
) -> tuple[DataFrame, DataFrame]:
    """Hash each row to a block on its own side and replicate it for every block on the other."""

    def hash_to_block(df: DataFrame, num_blocks: Column) -> Column:
        return F.pmod(F.xxhash64(*df.columns), num_blocks)

    def explode_blocks(num_blocks: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), num_blocks - 1))

    return (
        left.select(
            "*",
            hash_to_block(left, left_blocks).alias("left_block"),
            explode_blocks(right_blocks).alias("right_block"),
        ),
        right.select(
            "*",
            explode_blocks(left_blocks).alias("left_block"),
            hash_to_block(right, right_blocks).alias("right_block"),
        ),
    )


def _repartitioned_join(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Join with a fixed partition count, since Spark would size partitions by input, not output."""
    num_partitions = shuffle_partitions(left.sparkSession)
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys).hint("merge"), keys
    )
