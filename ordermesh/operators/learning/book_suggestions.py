"""Recommend unread books using item-based collaborative filtering on loans.

A book's score for a student is the sum of its affinities to all books the student has borrowed. The
top-k books are found with the threshold algorithm (Fagin, Lotem and Naor, "Optimal aggregation
algorithms for middleware", 2003), which scans a popular book's long affinity list only as deep as
needed and gives exactly the same result as a full scan.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermesh.frames import union_all
from ordermesh.model.graph import Graph
from ordermesh.operators.joins import join_aggregate, shuffle_partitions
from ordermesh.operators.numbering import number_rows
from ordermesh.operators.pairs import (
    skew_join,
    shared_group_counts,
    count_rows_per_side,
)
from ordermesh.sources.scratch import Scratch

# Smooth a book's co-borrowing rates as if this many extra readers had borrowed only that book.
PRIOR_READERS = 20

# Fixed-point scale for affinities, so that summation order cannot affect ties.
SCORE_UNITS = 10**12

# Target number of affinity list entries aggregated or looked up per task.
ENTRIES_PER_TASK = 500_000

# Initial scan depth of the affinity lists, and its multiplier for each subsequent pass.
_FIRST_DEPTH = 32
_DEPTH_GROWTH = 8

_LOAN = ["student_id", "book_id"]


def suggest_books(graph: Graph, scratch: Scratch, k: int = 10) -> DataFrame:
    """For each student with a loan, recommend ``k`` books that only other students have borrowed.

    Returns ``student_id``, 1-based ``position``, ``book_id`` and ``score``. If a student has too few
    related books, the list is padded with the most popular books at a score of 0. It is shorter than
    ``k`` only if no candidates remain.
    """
    loans = scratch.keep(graph.hop("borrowed").distinct())
    reader_counts = loans.groupBy("book_id").agg(F.count("*").alias("readers"))
    books = number_rows(reader_counts, [F.desc("readers"), "book_id"], "rank", scratch)
    loan_counts = scratch.keep(
        loans.groupBy("student_id").agg(F.count("*").alias("borrowed"))
    )

    personalized = _top_k_related(
        loans, related_books(loans, books, scratch), scratch, k
    )
    candidates = personalized.unionByName(
        _popular_fallback_candidates(personalized, loans, loan_counts, books, k)
    )
    return _top_k_per_student(candidates, k).select(
        "student_id",
        "position",
        "book_id",
        (F.col("score") / SCORE_UNITS).alias("score"),
    )


def related_books(loans: DataFrame, books: DataFrame, scratch: Scratch) -> DataFrame:
    """Rank the books co-borrowed with each ``read`` book by ``affinity``, with a 0-based ``place``.

    Uses a range-partitioned sort instead of a per-book sort, so a long list spans multiple tasks.
    """
    cooccurrences = shared_group_counts(loans.select(*_LOAN)).selectExpr(
        "stack(2, a, b, b, a) AS (read, book_id)", "groups"
    )
    affinity = F.floor(
        F.col("groups") / (F.col("readers") + PRIOR_READERS) * SCORE_UNITS
    )
    affinities = (
        cooccurrences.join(books.select("book_id", "rank"), "book_id")
        .join(books.selectExpr("book_id AS read", "readers"), "read")
        .select("read", "book_id", "rank", affinity.alias("affinity"))
    )
    numbered = number_rows(
        affinities, ["read", F.desc("affinity"), "rank"], "number", scratch
    )
    offsets = numbered.groupBy("read").agg(F.min("number").alias("start"))
    with_offsets = join_aggregate(numbered, offsets, "read")
    return scratch.advance(
        numbered,
        with_offsets.selectExpr(*affinities.columns, "number - start AS place"),
    )


def _top_k_related(
    loans: DataFrame, affinities: DataFrame, scratch: Scratch, k: int
) -> DataFrame:
    """Return each student's top ``k`` related books with their ``score`` and popularity ``rank``.

    An unseen book's score is bounded by the sum of the next entries in the student's affinity lists.
    If it reaches that bound, its rank is no better than any of theirs. The search stops for a student
    once ``k`` books beat this threshold.
    """
    results, depth = [], _FIRST_DEPTH
    while True:
        borrowed_books = loans.withColumnRenamed("book_id", "read")
        next_entries = scratch.keep(
            borrowed_books.join(affinities.filter(F.col("place") == depth), "read")
        )
        entries = borrowed_books.join(affinities.filter(F.col("place") < depth), "read")
        num_partitions = _choose_partition_count(scratch.spark, entries.count())
        candidates = scratch.keep(
            _aggregate_scores(entries, num_partitions)
            .withColumnRenamed("score", "affinity")
            .join(loans, _LOAN, "left_anti")
        )
        tails = affinities.filter(F.col("place") >= depth)
        tail_entries = _lookup_candidate_entries(
            candidates.select(*_LOAN),
            next_entries.select(*borrowed_books.columns),
            tails,
        )
        exact_scores = _aggregate_scores(
            candidates.unionByName(tail_entries.select(*candidates.columns)),
            num_partitions,
        )
        top_books = scratch.advance(
            candidates, _top_k_per_student(exact_scores, k).drop("position")
        )

        thresholds = next_entries.groupBy("student_id").agg(
            F.sum("affinity").alias("unmet_score"), F.max("rank").alias("unmet_rank")
        )
        confirmed_books = top_books.join(thresholds, "student_id").filter(
            "score > unmet_score OR score = unmet_score AND rank <= unmet_rank"
        )
        completed_students = (
            confirmed_books.groupBy("student_id").count().filter(F.col("count") == k)
        )
        pending_students = thresholds.join(
            completed_students, "student_id", "left_anti"
        )
        loans = scratch.keep(loans.join(pending_students, "student_id", "left_semi"))
        results.append(top_books.join(loans, "student_id", "left_anti"))
        if loans.isEmpty():
            return union_all(results)
        depth *= _DEPTH_GROWTH


def _lookup_candidate_entries(
    candidates: DataFrame, borrowed_books: DataFrame, affinities: DataFrame
) -> DataFrame:
    """Look up each student's candidates in the affinity lists of the books they have borrowed."""
    row_counts = count_rows_per_side(candidates, borrowed_books, "student_id")
    [(num_lookups,)] = row_counts.agg(F.sum(F.col("left") * F.col("right"))).collect()
    num_partitions = _choose_partition_count(affinities.sparkSession, num_lookups or 0)
    join_keys = ["read", "book_id"]
    lookups = skew_join(candidates, borrowed_books, "student_id")
    return lookups.repartition(num_partitions, *join_keys).join(
        affinities.repartition(num_partitions, *join_keys), join_keys
    )


def _aggregate_scores(entries: DataFrame, num_partitions: int) -> DataFrame:
    repartitioned = entries.repartition(num_partitions, *_LOAN)
    return repartitioned.groupBy(*_LOAN, "rank").agg(F.sum("affinity").alias("score"))


def _choose_partition_count(spark: SparkSession, entries: int) -> int:
    """Scale partitions with ``entries``, since the session default suits the far smaller loans."""
    return max(shuffle_partitions(spark), math.ceil(entries / ENTRIES_PER_TASK))


def _popular_fallback_candidates(
    personalized: DataFrame,
    loans: DataFrame,
    loan_counts: DataFrame,
    books: DataFrame,
    k: int,
) -> DataFrame:
    """Return popular books as fallbacks for students with fewer than ``k`` recommendations.

    For a student with ``n`` loans, the ``n + k`` most popular books include ``k`` unread ones.
    """
    completed_students = (
        personalized.groupBy("student_id").count().filter(F.col("count") >= k)
    )
    ranks = F.explode(F.sequence(F.lit(1).cast("long"), F.col("borrowed") + k))
    candidate_ranks = loan_counts.join(
        completed_students, "student_id", "left_anti"
    ).select("student_id", ranks.alias("rank"))
    return (
        candidate_ranks.join(books, "rank")
        .join(loans.unionByName(personalized.select(*_LOAN)), _LOAN, "left_anti")
        .select(*_LOAN, F.lit(0).alias("score"), "rank")
    )


def _top_k_per_student(rows: DataFrame, k: int) -> DataFrame:
    """Return each student's top ``k`` rows with their ``position``, breaking ties by popularity."""
    score_window = Window.partitionBy("student_id").orderBy(F.desc("score"), "rank")
    position = F.row_number().over(score_window)
    return rows.withColumn("position", position).filter(F.col("position") <= k)
