"""Skew-aware triangle join: a cyclic three-table join with bounded intermediate results.

Two consecutive joins would produce a Cartesian product of the edges on either side of a hub.
Instead, each edge is extended from its lower-degree endpoint, bounding the number of wedges at
N^1.5 for N input rows. See Ngo, Ré and Rudra, "Skew strikes back", 2013.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.frames import union_all
from ordermesh.operators.joins import join_aggregate
from ordermesh.operators.pairs import skew_join

# Nodes at or below this degree are not hubs and are expanded without comparing endpoint degrees.
LOW_DEGREE_THRESHOLD = 32


class Wedges(NamedTuple):
    """Two-edge paths and the candidate edges for closing them into triangles."""

    paths: DataFrame
    closing: DataFrame


def triangle_join(
    ab: DataFrame,
    bc: DataFrame,
    ac: DataFrame,
    degree_threshold: int = LOW_DEGREE_THRESHOLD,
) -> DataFrame:
    """Natural-join three DataFrames, each pair sharing one column. Each input is rescanned."""
    columns = list(dict.fromkeys(ab.columns + bc.columns + ac.columns))
    return union_all(
        paths.join(closing_edges, _common_columns(paths, closing_edges)).select(
            *columns
        )
        for paths, closing_edges in build_wedges(ab, bc, ac, degree_threshold)
    )


def build_wedges(
    ab: DataFrame,
    bc: DataFrame,
    ac: DataFrame,
    degree_threshold: int = LOW_DEGREE_THRESHOLD,
) -> list[Wedges]:
    """Join each ``ab`` row to ``bc``, or to ``ac`` if ``b`` is a hub and that gives fewer paths."""
    [a], [b] = _common_columns(ab, ac), _common_columns(ab, bc)
    hubs = (
        bc.groupBy(b)
        .agg(F.count("*").alias("from_b"))
        .filter(F.col("from_b") > degree_threshold)
    )
    if hubs.isEmpty():
        return [Wedges(ab.join(bc, b), ac)]

    a_degrees = ac.groupBy(a).agg(F.count("*").alias("from_a"))
    ab_with_degrees = join_aggregate(join_aggregate(ab, hubs, b, "left"), a_degrees, a)
    expand_from_b = F.isnull("from_b") | (F.col("from_b") <= F.col("from_a"))
    return [
        Wedges(
            skew_join(ab_with_degrees.filter(expand_from_b).select(*ab.columns), bc, b),
            ac,
        ),
        Wedges(
            skew_join(
                ab_with_degrees.filter(~expand_from_b).select(*ab.columns), ac, a
            ),
            bc,
        ),
    ]


def _common_columns(left: DataFrame, right: DataFrame) -> list[str]:
    return [column for column in left.columns if column in right.columns]
