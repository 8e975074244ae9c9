"""The generic operators return exact results and distribute a hot key across many tasks."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordermesh.frames import literal_dataframe
from ordermesh.operators.joins import join_aggregate
from ordermesh.operators.numbering import number_rows, top_k
from ordermesh.operators.pairs import skew_join, shared_group_counts
from ordermesh.operators.set_unions import split_unions, union_sizes
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.inspection import executed_plan


def largest_task_share(df) -> float:
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_join_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "xxhash64(id) AS v"
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), "key")
    assert "skew=true" in executed_plan(
        joined_df.agg(F.max(F.col("v") % F.col("count")))
    )


@pytest.mark.parametrize("block_size", [3, 1000])
def test_skew_join_matches_plain_join(spark, block_size):
    rng = random.Random(1)
    left, right = (
        [
            (rng.choice([None, 0, 0, 0, 1, 2, unmatched_key]), rng.randrange(15))
            for _ in range(60)
        ]
        for unmatched_key in (8, 9)
    )
    joined_df = skew_join(
        literal_dataframe(spark, left, "key int, a int"),
        literal_dataframe(spark, right, "key int, b int"),
        "key",
        block_size,
    )
    matches = [
        (key, a, b) for key, a in left for right_key, b in right if key == right_key
    ]
    assert_same_rows(joined_df, [row for row in matches if row[0] is not None])


def test_skew_join_distributes_hot_key_across_tasks(spark):
    df = spark.range(300).selectExpr("id div 1000 AS key", "id")
    joined_df = skew_join(
        df.toDF("key", "a"), df.toDF("key", "b"), "key", block_size=20
    )
    assert joined_df.count() == 300 * 300
    assert largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize("block_size", [5, 1000])
def test_shared_group_counts_are_exact_with_group_and_member_skew(spark, block_size):
    rng = random.Random(3)
    memberships = [(rng.randrange(40), rng.randrange(30)) for _ in range(130)]
    memberships += [(0, member) for member in range(25)] + [
        (group, 7) for group in range(35)
    ] * 2
    groups = defaultdict(set)
    for group, member in memberships:
        groups[group].add(member)
    expected = Counter(
        pair for members in groups.values() for pair in combinations(sorted(members), 2)
    )
    counts_df = shared_group_counts(
        literal_dataframe(spark, memberships, "g int, m int"), block_size
    )
    assert_same_rows(counts_df, [(*pair, count) for pair, count in expected.items()])


@pytest.mark.parametrize("max_listed", [0, 1000])
def test_union_sizes_are_exact(spark, scratch, max_listed):
    rng = random.Random(2)
    set_members = {(rng.randrange(12), rng.randrange(40)) for _ in range(120)}
    owner_sets = [(rng.randrange(25), rng.randrange(14)) for _ in range(70)]
    unions = defaultdict(set)
    for owner, owned_set_id in owner_sets:
        unions[owner] |= {
            member for set_id, member in set_members if set_id == owned_set_id
        }
    sizes_df = union_sizes(
        literal_dataframe(spark, owner_sets, "a int, b int"),
        literal_dataframe(spark, set_members, "b int, c int"),
        scratch,
        max_listed,
    )
    assert_same_rows(
        sizes_df, [(owner, len(union)) for owner, union in unions.items() if union]
    )


def test_large_set_is_not_expanded_per_owner(spark, scratch):
    large_set_df = spark.range(20_000).selectExpr("-1L AS set_id", "id AS member")
    small_sets_df = spark.range(10_000, 30_000).selectExpr(
        "id AS set_id", "id AS member"
    )
    owner_sets_df = small_sets_df.selectExpr(
        "member AS owner", "explode(array(set_id, -1L)) AS set_id"
    )
    anchors_df, remainder_df = split_unions(
        owner_sets_df, large_set_df.union(small_sets_df), scratch
    )
    assert collect_sorted_rows(anchors_df.groupBy("anchor", "anchor_size").count()) == [
        (-1, 20_000, 20_000)
    ]
    assert remainder_df.count() == 10_000


def test_row_numbers_are_consecutive_across_range_partitions(spark, scratch, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shuffled_df = spark.range(5000).repartition(7)
    numbered_df = number_rows(shuffled_df, [F.desc("id")], "place", scratch)
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df) == [
        (rank, 5000 - rank) for rank in range(1, 5001)
    ]


def test_top_k_applies_limit_before_ranking(spark):
    top_df = top_k(spark.range(1000), 2, [F.desc("id")])
    assert collect_sorted_rows(top_df) == [(1, 999), (2, 998)]
    assert "TakeOrderedAndProject" in executed_plan(top_df)
