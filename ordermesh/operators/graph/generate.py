"""Bulk node and edge generation. Random values are deterministic given the seed and row ids."""

import datetime as dt
import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.functions.draws import choice, date_between, integer_between, uniform
from ordermesh.model.graph import GRADES
from ordermesh.operators.numbering import number_rows
from ordermesh.sources.scratch import Scratch

# Maximum node count of the smaller side when sampling edges. The other side is unbounded.
MAX_SMALL_SIDE = 100_000

# Maps a uniform random value in [0, 1) to a property value.
Distribution = Callable[[Column], Column]

# Default property distributions for each node label.
DISTRIBUTIONS: dict[str, dict[str, Distribution]] = {
    "student": {"study_year": partial(integer_between, low=1, high=3)},
    "lecturer": {"title": partial(choice, values=("tutor", "reader", "chair"))},
    "class_group": {
        "group_kind": partial(choice, values=("plenary", "seminar", "studio")),
        "semester": partial(choice, values=("autumn", "spring")),
    },
    "course": {"ects": partial(integer_between, low=3, high=5)},
    "exam": {
        "exam_date": partial(
            date_between, first=dt.date(2025, 6, 1), last=dt.date(2025, 6, 30)
        ),
        "room": partial(choice, values=[f"Room {number}" for number in range(10)]),
    },
    "grade": {"grade_value": partial(choice, values=GRADES)},
    "book": {
        "pub_year": partial(integer_between, low=2000, high=2024),
        "copies": partial(integer_between, low=1, high=10),
    },
    "publication": {"pub_year": partial(integer_between, low=2010, high=2024)},
}


def nodes_from_range(
    spark: SparkSession,
    label: str,
    n: int,
    seed: int,
    properties: Mapping[str, Distribution] | None = None,
) -> DataFrame:
    """Generate nodes with ``id`` 1 to ``n``, a name built from label and id, and random properties.

    Increasing ``n`` does not change the nodes with lower ids.
    """
    if properties is None:
        properties = DISTRIBUTIONS.get(label, {})
    return spark.range(1, n + 1).select(
        F.lit(label).alias("label"),
        "id",
        F.concat(F.lit(label), "id").alias("name"),
        *(
            distribution(uniform(seed, f"{label}.{name}", "id")).alias(name)
            for name, distribution in properties.items()
        ),
    )


def nodes_from_list(
    rows: DataFrame,
    array_column: str,
    order: Sequence[str],
    properties: Callable[[Column], Mapping[str, Column]],
    scratch: Scratch,
) -> DataFrame:
    """Explode an array column into one node per element.

    ``id`` is assigned consecutively from 1, sorted by ``order`` and then by array position.

    Args:
        order: columns that uniquely identify an input row; retained in the output.
        properties: maps an array element to named property columns.
    """
    elements = rows.select(
        *order, F.posexplode(array_column).alias("position", "element")
    )
    nodes = elements.withColumns(dict(properties(F.col("element")))).drop("element")
    return number_rows(nodes, [*order, "position"], "id", scratch).drop("position")


def sample_edges(
    sources: DataFrame, targets: DataFrame, p: float | Column, seed: int
) -> DataFrame:
    """Sample each (``src``, ``dst``) node pair independently with probability ``p``.

    Sampling is deterministic given the seed and both ids. ``p`` may reference ``src`` and ``dst``.
    The small side's ids are sent to every task; the large side is scanned once and never shuffled.

    Raises:
        ValueError: if both sides have more than ``MAX_SMALL_SIDE`` nodes.
    """
    src = sources.selectExpr("node_id AS src")
    dst = targets.selectExpr("node_id AS dst")
    for large, small in [(src, dst), (dst, src)]:
        ids = [node_id for (node_id,) in small.take(MAX_SMALL_SIDE + 1)]
        if len(ids) <= MAX_SMALL_SIDE:
            exploded_ids = F.explode(F.from_json(F.lit(json.dumps(ids)), "array<long>"))
            pairs = large.select("*", exploded_ids.alias(*small.columns)).select(
                "src", "dst"
            )
            return pairs.filter(uniform(seed, "keep", "src", "dst") < p)
    raise ValueError(
        f"one side of a sample of all pairs must have at most {MAX_SMALL_SIDE} nodes"
    )


def sample_edges_jittered(
    sources: DataFrame, targets: DataFrame, low: float, high: float, seed: int
) -> DataFrame:
    """Sample edges with a per-pair probability in [``low``, ``high``), returned as column ``p``."""
    p = uniform(seed, "probability", "src", "dst") * (high - low) + low
    return sample_edges(sources, targets, p, seed).withColumn("p", p)
