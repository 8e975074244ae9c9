"""Exact unions of shared sets, such as the students of all the courses that a lecturer teaches.

Joining owners to members would replicate a large set for each of its owners. To avoid this fan-out,
each owner's largest set, the *anchor*, is referenced by id and only members outside it are listed.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.operators.joins import join_aggregate
from ordermesh.operators.pairs import BLOCK_SIZE, skew_join, count_rows_per_side
from ordermesh.sources.scratch import Scratch


class SplitUnions(NamedTuple):
    """Each owner's union as two disjoint parts. Owners with an empty union are omitted."""

    anchors: DataFrame
    """One row per ``owner``, with its ``anchor`` set id and ``anchor_size``."""

    others: DataFrame
    """Distinct (``owner``, ``anchor``, ``member``) rows for members outside the anchor set."""


def split_unions(
    owner_sets: DataFrame, members: DataFrame, scratch: Scratch
) -> SplitUnions:
    """Split the union of each owner's sets into the largest set and the remaining members.

    Args:
        owner_sets: two columns, owner and set id. Duplicates are allowed.
        members: two columns, set id and member. Must be deduplicated. Scanned multiple times.
    """
    owner_sets = owner_sets.toDF("owner", "set_id")
    members = members.toDF("set_id", "member")
    set_sizes = members.groupBy("set_id").agg(F.count("*").alias("size"))
    anchors = scratch.keep(
        join_aggregate(owner_sets, set_sizes, "set_id")
        .groupBy("owner")
        .agg(
            F.max_by("set_id", "size").alias("anchor"),
            F.max("size").alias("anchor_size"),
        )
    )
    non_anchor_sets = (
        owner_sets.distinct()
        .join(anchors.select("owner", "anchor"), "owner")
        .filter(F.col("set_id") != F.col("anchor"))
    )
    non_anchor_members = (
        skew_join(non_anchor_sets, members, "set_id")
        .join(members.toDF("anchor", "member"), ["anchor", "member"], "left_anti")
        .select("owner", "anchor", "member")
        .distinct()
    )
    return SplitUnions(anchors, non_anchor_members)


def union_sizes(
    owner_sets: DataFrame,
    members: DataFrame,
    scratch: Scratch,
    max_fanout: int = BLOCK_SIZE**2,
) -> DataFrame:
    """Return the exact union ``size`` for each ``owner`` with any members. See ``split_unions``.

    If no set produces more than ``max_fanout`` rows when joined to its owners, a plain join is
    used to avoid the overhead of computing anchors.
    """
    owner_sets = owner_sets.toDF("owner", "set_id")
    members = members.toDF("set_id", "member")
    fanout = F.col("left").cast("double") * F.col("right")
    if (
        count_rows_per_side(owner_sets, members, "set_id")
        .filter(fanout > max_fanout)
        .isEmpty()
    ):
        owner_members = owner_sets.join(members, "set_id")
        return owner_members.groupBy("owner").agg(
            F.count_distinct("member").alias("size")
        )

    anchors, non_anchor_members = split_unions(owner_sets, members, scratch)
    partial_counts = anchors.select(
        "owner", F.col("anchor_size").alias("size")
    ).unionByName(non_anchor_members.select("owner", F.lit(1).alias("size")))
    return partial_counts.groupBy("owner").agg(F.sum("size").alias("size"))
