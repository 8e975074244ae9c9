"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Prefix filtering relies on the fact that two sufficiently similar sets share one of their first few
shingles under any global ordering. Candidate pairs are generated from the prefixes under one
ordering and must pass the prefix filter under several others before their overlap is computed
(Rong et al., "Efficient and scalable processing of string similarity join", TKDE 2013).

To avoid an all-pairs comparison within large groups, each set is first compared only with the most
typical set (the hub) for each of its prefix shingles. All candidate pairs not already connected
through a hub are then checked, so no link between groups is missed.
"""

from collections.abc import Iterator
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermesh.frames import union_all
from ordermesh.llm import arrays
from ordermesh.llm.columns import text_key_columns
from ordermesh.llm.shingles import shingle_sets
from ordermesh.operators.bloom import split_by_bloom_filter
from ordermesh.operators.graph.circles import connected_components
from ordermesh.operators.joins import join_aggregate
from ordermesh.operators.pairs import skew_join
from ordermesh.sources.scratch import Scratch

_SET_SCHEMA = pa.schema(
    {
        "set_id": pa.int64(),
        "size": pa.int64(),
        "typicality": pa.float64(),
        "shared": pa.list_(pa.int64()),
        "prefixes": pa.list_(pa.list_(pa.int64())),
    }
)


class _SearchResult(NamedTuple):
    """Document-to-set mapping, shingle sets, set-to-hub links, and cross-hub links."""

    members: DataFrame
    sets: DataFrame
    spokes: DataFrame
    others: DataFrame


def near_duplicate_groups(
    docs: DataFrame,
    scratch: Scratch,
    width: int = 5,
    percent: int = 80,
    orders: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the group's minimum id) per document.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle set holds the distinct
    n-grams of ``width`` words, or a single shingle of all words if there are fewer. Null text or
    text without words has an empty set and matches nothing. Duplicate rows each get a result. Null
    ids are ignored when taking the minimum, so ``component_id`` is null only if all ids in the
    group are null. Empty input gives empty output. Task memory scales with the longest text.

    Args:
        percent: minimum Jaccard similarity, as a percentage, for two documents to be linked.
        orders: number of global orderings used for prefix filtering. Does not affect the result.
    """
    members = _label_members(
        _find_similar_sets(docs, scratch, width, percent, orders), scratch
    )
    return _assign_group_ids(members).drop("set_id")


def near_duplicate_links(
    docs: DataFrame,
    scratch: Scratch,
    width: int = 5,
    percent: int = 80,
    orders: int = 3,
    all_links: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``near_duplicate_groups`` and the verified links that connect each group.

    Documents with identical shingles share one set and are linked unless that set is empty. By
    default the links span each group but are not exhaustive: two sets that are already connected
    transitively may never be compared.

    Args:
        all_links: return every link, which takes time quadratic in the group size.

    Returns:
        One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id``.
        One row per link: the smaller ``set_id`` as ``set_a`` and the larger as ``set_b``.
    """
    result = _find_similar_sets(docs, scratch, width, percent, orders, all_links)
    result = result._replace(others=scratch.keep(result.others))
    pairs = result.spokes.select("a", "b").union(result.others.select("a", "b"))
    links = pairs.selectExpr(
        "least(a, b) AS set_a", "greatest(a, b) AS set_b"
    ).distinct()
    return _assign_group_ids(_label_members(result, scratch)), links


def drop_near_duplicates(
    docs: DataFrame,
    scratch: Scratch,
    width: int = 5,
    percent: int = 80,
    orders: int = 3,
) -> DataFrame:
    """Keep one full row, the one with the smallest id, from each of the ``near_duplicate_groups``.

    Texts without words are all kept, but rows with the same id and text are always deduplicated.
    Few rows are shuffled besides dropped rows and such duplicates. Empty input gives empty output.
    """
    members = _label_members(
        _find_similar_sets(docs, scratch, width, percent, orders), scratch
    )
    counts = members.groupBy(
        F.struct("doc_id", "content").alias("key"), "label", "size"
    ).count()
    first = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key")).alias("key")
    firsts = (
        counts.where("size > 0")
        .groupBy("label")
        .agg(first)
        .selectExpr("key", "true AS first")
    )
    duplicate_keys = scratch.keep(
        counts.join(firsts, "key", "left")
        .withColumn("stays", F.expr("size = 0 OR first IS NOT NULL"))
        .where("NOT stays OR count > 1")
        .select("key", "stays")
    )

    rows = docs.select(
        F.struct(*text_key_columns()).alias("key"), F.struct("*").alias("row")
    )
    candidate_rows, unique_rows = split_by_bloom_filter(rows, duplicate_keys, ["key"])
    dedup_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    deduplicated_rows = (
        candidate_rows.join(duplicate_keys.where("NOT stays"), "key", "left_anti")
        .withColumn("repeat", F.row_number().over(dedup_window))
        .where("repeat = 1")
    )
    return union_all(df.select("row.*") for df in (unique_rows, deduplicated_rows))


def _find_similar_sets(
    docs: DataFrame,
    scratch: Scratch,
    width: int,
    percent: int,
    orders: int,
    all_links: bool = False,
) -> _SearchResult:
    if width < 1 or orders < 1 or not 0 < percent <= 100:
        raise ValueError("width and orders must be positive, and percent from 1 to 100")
    members, shared = shingle_sets(docs, width, scratch)
    sets = scratch.keep(
        shared.join(
            members.groupBy("set_id").agg(F.max("size").alias("size")), "set_id"
        )
        .where(F.size("shared").cast("long") * 100 >= percent * F.col("size"))
        .select("set_id", "size", "shared.shingle", "shared.frequency")
        .mapInArrow(
            partial(_with_prefixes, percent, orders), from_arrow_schema(_SET_SCHEMA)
        )
    )
    postings = sets.selectExpr(
        "set_id",
        "size",
        "typicality",
        "size(shared) AS shared",
        "posexplode(prefixes[0])",
    ).selectExpr(
        "col AS shingle", "typicality", "set_id", "size", "shared - pos AS remaining"
    )

    candidates = _hub_candidates(postings, percent)
    if all_links:
        # With no set-to-hub links, every set is its own hub, so no pair is skipped.
        candidates = candidates.limit(0)
    spokes = scratch.keep(_verified(candidates, sets, percent, orders))
    hubs = spokes.groupBy(F.col("a").alias("set_id")).agg(
        F.max_by("b", F.struct("typicality", "b")).alias("hub")
    )
    postings = postings.join(hubs, "set_id", "left").withColumn(
        "hub", F.coalesce("hub", "set_id")
    )
    cross_hub = _verified(
        _cross_hub_candidates(postings, percent, scratch), sets, percent, orders
    )
    return _SearchResult(members, sets, spokes, cross_hub)


def _label_members(result: _SearchResult, scratch: Scratch) -> DataFrame:
    """Return each document with its set and the ``label`` of its connected component."""
    members, sets, spokes, others = result
    links = scratch.keep(
        spokes.select("a", "b").union(others.select("hub_a", "hub_b")).distinct()
    )

    labels = connected_components(links, scratch).toDF("set_id", "label")
    labelled = members.join(labels, "set_id", "left")
    return scratch.advance(
        sets, labelled.withColumn("label", F.coalesce("label", "set_id"))
    )


def _assign_group_ids(members: DataFrame) -> DataFrame:
    """Replace each member's label with the minimum document id in its group."""
    non_empty = members.where("size > 0")
    min_ids = non_empty.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    empty = members.where("size = 0").withColumn("component_id", F.col("doc_id"))
    return (
        join_aggregate(non_empty, min_ids, "label")
        .unionByName(empty)
        .selectExpr("doc_id", "size AS n_shingles", "component_id", "set_id")
    )


def _with_prefixes(
    percent: int, orders: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each set's shared shingles and those in its prefix under each ordering.

    Every ordering starts with shingles unique to one set, which take up prefix positions but never
    match. The first ordering then sorts by frequency. The others sort by increasingly coarse
    frequency buckets, then by a hash of the exact frequency. This keeps the shingles of a common
    passage adjacent, so each ordering puts a different passage of the text in its prefix.
    """
    for batch in batches:
        rows = batch.select(["set_id", "size"]).to_pylist()
        for row, shingles, frequencies in zip(
            rows, batch["shingle"], batch["frequency"]
        ):
            shared, indices = np.unique(shingles.values.to_numpy(), return_index=True)
            counts = frequencies.values.to_numpy()[indices].view(np.uint64)
            log_counts = np.log2(counts)
            min_overlap = -(-percent * row["size"] // 100)
            prefix_length = len(shared) - min_overlap + 1
            keys = np.stack([shared.view(np.uint64), counts])
            rankings = [(shared, log_counts)] + [
                (*arrays.mix64(keys + order), log_counts // 4**order)
                for order in range(1, orders)
            ]
            row["shared"] = shared
            row["prefixes"] = [
                shared[np.lexsort(ranking)[:prefix_length]] for ranking in rankings
            ]
            row["typicality"] = log_counts.sum() / row["size"]
        yield pa.RecordBatch.from_pylist(rows, _SET_SCHEMA)


def _is_similar(overlap: Column, percent: int) -> Column:
    """Check whether ``overlap`` meets the Jaccard threshold for the set structs ``x`` and ``y``."""
    overlap = overlap.cast("long")
    return 100 * overlap >= percent * (F.col("x.size") + F.col("y.size") - overlap)


def _passes_positional_filter(percent: int) -> Column:
    """Check whether two postings can reach the threshold if this is their first common shingle."""
    return _is_similar(F.least("x.remaining", "y.remaining"), percent)


def _hub_candidates(postings: DataFrame, percent: int) -> DataFrame:
    """Pair each set ``a`` with the most typical set ``b`` for each of its prefix shingles."""
    posting = F.struct("typicality", "set_id", "size", "remaining")
    hubs = postings.groupBy("shingle").agg(
        F.max(posting).alias("y"), F.count("*").alias("sets")
    )
    return (
        postings.select("shingle", posting.alias("x"))
        .transform(join_aggregate, hubs.where("sets > 1"), "shingle")
        .where(
            (F.col("x.set_id") != F.col("y.set_id"))
            & _passes_positional_filter(percent)
        )
        .selectExpr("x.set_id AS a", "y.set_id AS b", "y.typicality")
        .distinct()
    )


def _cross_hub_candidates(
    postings: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Return sets ``a`` and ``b`` from different hubs that share a prefix shingle, with their hubs.

    Sets in a shingle's largest hub are never paired with each other. In the smaller set of a pair,
    the shingle must occur early enough to pass the positional filter against a set of equal size.
    """
    multi_hub_shingles = (
        postings.groupBy("shingle", "hub")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "hub"))["hub"].alias("largest"),
            F.count("*").alias("hubs"),
        )
        .where("hubs > 1")
    )
    multi_hub_postings = scratch.keep(
        join_aggregate(postings, multi_hub_shingles, "shingle").selectExpr(
            "shingle",
            "hub = largest AS in_largest",
            "struct(size, set_id, remaining, hub) AS x",
        )
    )
    smaller = (
        multi_hub_postings.withColumn("y", F.col("x"))
        .where(_passes_positional_filter(percent))
        .selectExpr("xxhash64(shingle, in_largest) AS meeting", "x")
    )
    larger = multi_hub_postings.selectExpr(
        "*", "explode(if(in_largest, array(false), array(false, true))) AS side"
    ).selectExpr("xxhash64(shingle, side) AS meeting", "x AS y")
    return (
        skew_join(smaller, larger, "meeting")
        .where(F.expr("x < y AND x.hub != y.hub") & _passes_positional_filter(percent))
        .selectExpr(
            "x.set_id AS a", "y.set_id AS b", "x.hub AS hub_a", "y.hub AS hub_b"
        )
        .distinct()
    )


def _verified(
    candidates: DataFrame, sets: DataFrame, percent: int, orders: int
) -> DataFrame:
    """Return the candidate pairs that pass every prefix filter and meet the Jaccard threshold.

    Full shingle lists are joined in only for pairs that pass the prefix filters.
    """
    filtered_pairs = _apply_prefix_filters(range(1, orders), candidates, sets)
    overlap = F.size(F.array_intersect("x.shared", "y.shared"))
    full_set = F.struct("size", "shared")
    return _passing(filtered_pairs, sets, full_set, _is_similar(overlap, percent))


def _apply_prefix_filters(
    orders: range, candidates: DataFrame, sets: DataFrame
) -> DataFrame:
    """Keep the candidate pairs whose prefixes share a shingle under each of the given orderings."""
    if not orders:
        return candidates
    prefixes = F.array(*(F.col("prefixes")[order] for order in orders))
    overlap_conditions = (
        F.size(F.array_intersect(F.col("x")[index], F.col("y")[index])) > 0
        for index in range(len(orders))
    )
    return _passing(candidates, sets, prefixes, reduce(and_, overlap_conditions))


def _passing(
    pairs: DataFrame, sets: DataFrame, detail: Column, test: Column
) -> DataFrame:
    """Filter pairs on ``test``, with ``detail`` joined as ``x`` for ``a`` and ``y`` for ``b``."""
    details = sets.select("set_id", detail)
    joined = pairs.join(details.toDF("a", "x"), "a").join(details.toDF("b", "y"), "b")
    return joined.where(test).select(*pairs.columns)
