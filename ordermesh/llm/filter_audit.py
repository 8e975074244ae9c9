"""Measure what each filter in a cleaning pipeline removes under every possible filter order.

The texts are scanned once to compute a bitmask of failed filters per document. Spark counts these
masks per corpus subset (``part``). Each subset's counts form a decision diagram, and swapping
adjacent levels enumerates all orders. The all-pass path gives the per-step counts for each order.
"""

from collections.abc import Iterator, Mapping, Sequence
from enum import Enum

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermesh.llm.columns import text_or_empty
from ordermesh.llm.decision_diagram import DecisionDiagram, adjacent_swaps
from ordermesh.operators.joins import join_aggregate
from ordermesh.sources.scratch import Scratch

# Eight filters have 40,320 permutations, which a single task enumerates for each part.
MAX_FILTERS = 8

_STEP_SCHEMA = pa.schema(
    {
        "part": pa.string(),
        "filter_order": pa.list_(pa.string()),
        "step": pa.int32(),
        "filter": pa.string(),
        "kept": pa.int64(),
        "removed": pa.int64(),
        "lost": pa.list_(pa.int64()),
    }
)


class CorpusFilter(Enum):
    """Filters whose result for a document depends on the rest of the corpus."""

    # Exact duplicate of a text with a smaller id in any part, even if that one is filtered out.
    EXACT_COPY = "exact copy"


Filter = Column | CorpusFilter


def too_short(min_words: int) -> Column:
    """Flag texts with fewer than ``min_words`` words, split on ASCII whitespace."""
    return F.size(_words()) < min_words


def repetitive(min_percent: int) -> Column:
    """Flag texts where under ``min_percent`` percent of words are distinct (case-sensitive)."""
    return 100 * _size_as_long(
        F.array_distinct(_words())
    ) < min_percent * _size_as_long(_words())


def shouting(max_percent: int) -> Column:
    """Flag texts where over ``max_percent`` percent of code points are uppercase A to Z."""
    uppercase_count = F.regexp_count(text_or_empty(), F.lit("[A-Z]")).cast("long")
    return 100 * uppercase_count > max_percent * F.length(text_or_empty()).cast("long")


def contains_pattern(pattern: str) -> Column:
    """Flag texts that contain a match for a Java regular expression."""
    return text_or_empty().rlike(pattern)


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Filter],
    scratch: Scratch,
    part_col: str = "lang",
    watched: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and one-based ``step``, with its ``filter``.

    Null texts and parts are treated as empty strings, and a null condition counts as a pass. Every
    row is a document. Rows with the same id are not duplicates of each other, and rows with a null
    id are excluded from duplicate detection. Other columns are ignored, and empty input gives empty
    output. Memory usage scales with the longest single text.

    Args:
        filters: maps each filter name to the condition under which a document fails.
        part_col: the column to group the corpus by.
        watched: maps an output column name to the ``doc_id`` values whose removal is counted
            separately, such as documents labeled as good. Duplicate and null ids are ignored.

    Returns:
        Document counts within each part: ``kept`` after the step; ``removed`` by it; ``redundant``,
        which fail the filter but were removed earlier; ``unique_fails``, which fail only this
        filter; removals from each watched set; and ``shapley``, the filter's removals summed over
        all orders. Divide that by the number of orders to get the filter's Shapley value.

    Raises:
        ValueError: if ``filters`` is empty or has more than ``MAX_FILTERS`` entries.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    names, watched = list(filters), watched or {}

    def list_steps(masks: pa.Table) -> pa.Table:
        counts = dict(
            zip(masks["mask"].to_pylist(), map(tuple, masks["counts"].to_pylist()))
        )
        steps = _iter_audit_steps(
            masks["part"][0].as_py(), DecisionDiagram(counts, len(names)), names
        )
        return pa.table(list(zip(*steps)), schema=_STEP_SCHEMA)

    masks_df = _failure_masks(docs, list(filters.values()), part_col, scratch)
    counts_df = _mask_counts(masks_df, list(watched.values()))
    steps_df = counts_df.groupBy("part").applyInArrow(
        list_steps, from_arrow_schema(_STEP_SCHEMA)
    )

    removed = F.col("removed")
    filter_window = Window.partitionBy("part", "filter")

    def removed_at(step: int) -> Column:
        return F.max(F.when(F.col("step") == step, removed)).over(filter_window)

    return steps_df.select(
        *_STEP_SCHEMA.names[:-1],
        (removed_at(1) - removed).alias("redundant"),
        removed_at(len(names)).alias("unique_fails"),
        *(F.col("lost")[index].alias(name) for index, name in enumerate(watched)),
        F.sum(removed).over(filter_window).alias("shapley"),
    )


def cheapest_orders(steps_df: DataFrame, costs: Mapping[str, int]) -> DataFrame:
    """Return the cheapest ``filter_order``, its ``cost`` and the ``worst_cost`` for each ``part``.

    All orders keep the same documents, but each filter only evaluates those that pass the earlier
    ones. The audit counts are exact, so the result is optimal however the filters overlap. Ties are
    broken lexicographically by filter name. Empty input gives empty output.

    Args:
        costs: each filter's integer cost per document, in any unit. Unlisted filters cost 1.
    """
    unit_cost = F.lit(1)
    for name, cost in costs.items():
        unit_cost = F.when(F.col("filter") == name, cost).otherwise(unit_cost)
    total_cost = F.sum(unit_cost * (F.col("kept") + F.col("removed")))
    return (
        steps_df.groupBy("part", "filter_order")
        .agg(total_cost.alias("cost"))
        .groupBy("part")
        .agg(
            F.min(F.struct("cost", "filter_order")).alias("best"),
            F.max("cost").alias("worst"),
        )
        .selectExpr("part", "best.filter_order", "best.cost", "worst AS worst_cost")
    )


def _failure_masks(
    docs: DataFrame, filters: Sequence[Filter], part_col: str, scratch: Scratch
) -> DataFrame:
    """Return each document's ``doc_id``, ``part`` and ``mask``, with one bit per failed filter."""
    mask, duplicate_bits = F.lit(0), 0
    for bit, condition in enumerate(filters):
        if condition is CorpusFilter.EXACT_COPY:
            duplicate_bits |= 1 << bit
        else:
            mask += F.shiftleft(condition.eqNullSafe(True).cast("int"), bit)
    part_name = text_or_empty(F.col(part_col).cast("string"))
    columns = ["doc_id", part_name.alias("part"), mask.alias("mask")]
    if not duplicate_bits:
        return docs.select(*columns)

    digest = F.unhex(F.sha2(text_or_empty(), 256))
    hashed_df = scratch.keep(docs.select(*columns, digest.alias("digest")))
    canonical_df = hashed_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(1).alias("first")
    )
    # Including the id in the join key spreads duplicates across tasks and avoids skew.
    joined_df = join_aggregate(hashed_df, canonical_df, ["digest", "doc_id"], "left")
    is_duplicate = F.isnull("first") & F.isnotnull("doc_id")
    return joined_df.withColumn(
        "mask", F.col("mask") + is_duplicate.cast("int") * duplicate_bits
    ).select("doc_id", "part", "mask")


def _mask_counts(masks_df: DataFrame, watched: Sequence[DataFrame]) -> DataFrame:
    """Count documents per ``part`` and ``mask``, both in total and for each watched set."""
    counts = [F.count("*")]
    for index, watched_df in enumerate(watched):
        flags_df = (
            watched_df.select("doc_id")
            .distinct()
            .withColumn(f"in_{index}", F.lit(True))
        )
        masks_df = join_aggregate(masks_df, flags_df, "doc_id", "left")
        counts.append(F.count(f"in_{index}"))
    return masks_df.groupBy("part", "mask").agg(F.array(*counts).alias("counts"))


def _iter_audit_steps(
    part: str, diagram: DecisionDiagram, names: Sequence[str]
) -> Iterator[tuple]:
    def iter_current_steps() -> Iterator[tuple]:
        order = [names[test] for test in diagram.order]
        for step, (test, passed, (removed, *watched_removed)) in enumerate(
            diagram.all_pass_path(), 1
        ):
            yield part, order, step, names[test], passed[0], removed, watched_removed

    yield from iter_current_steps()
    for level in adjacent_swaps(len(names)):
        diagram.swap(level)
        yield from iter_current_steps()


def _words() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"), 0)


def _size_as_long(values: Column) -> Column:
    return F.size(values).cast("long")
