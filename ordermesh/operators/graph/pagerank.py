"""PageRank of books in the undirected graph of books, readers, authors and courses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.model.graph import Graph
from ordermesh.sources.scratch import Scratch

# A node's score is the base score plus the damped sum of its neighbours' contributions.
BASE_SCORE = 0.15
DAMPING = 0.85

LINKS_PER_SHARD = 20_000

_LINK_TYPES = ["borrowed", "wrote", "recommended_for"]
_CHECKPOINT_INTERVAL = 5


def book_pagerank(
    graph: Graph,
    scratch: Scratch,
    iterations: int = 20,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Return each book's distinct ``links`` count and PageRank ``score`` after ``iterations``."""
    adjacency = _ShardedAdjacency(graph, scratch, links_per_shard)
    scores = checkpoint = adjacency.starting_scores(iterations)
    for iteration in range(1, iterations + 1):
        scores = adjacency.spread(scores)
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = checkpoint = scratch.advance(checkpoint, scores)
    return (
        graph.properties("book", "title")
        .join(scores.selectExpr("node AS book_id", "links", "score"), "book_id", "left")
        .fillna({"links": 0, "score": BASE_SCORE})
    )


class _ShardedAdjacency:
    """Per-node adjacency lists, split into shards of bounded size.

    Each iteration joins one row per shard rather than one per link. A hub (high-degree node) has
    several shards with different join keys, which distributes it across tasks and avoids skew.
    """

    def __init__(self, graph: Graph, scratch: Scratch, links_per_shard: int) -> None:
        src_is_book = "rel_type = 'recommended_for'"
        symmetrize_expr = (
            f"stack(2, src, dst, {src_is_book}, dst, src, NOT {src_is_book})"
        )
        side_flags = [
            F.max("book_end").alias("book_end"),
            F.max("other_end").alias("other_end"),
        ]
        links = scratch.keep(
            graph.all_edges.filter(F.col("rel_type").isin(_LINK_TYPES))
            .selectExpr(f"{symmetrize_expr} AS (node, neighbour, book_end)")
            .withColumn("other_end", ~F.col("book_end"))
            .groupBy("node", "neighbour")
            .agg(*side_flags)
        )
        self._nodes = scratch.keep(
            links.groupBy("node").agg(F.count("*").alias("links"), *side_flags)
        )
        is_hub = F.col("links") > links_per_shard
        self._has_hubs, self._sides_overlap = self._nodes.agg(
            F.bool_or(is_hub), F.bool_or(F.col("book_end") & F.col("other_end"))
        ).first()
        self._shards = F.ceil(F.col("links") / links_per_shard)
        shard = F.coalesce(F.pmod(F.xxhash64("neighbour"), self._shards), F.lit(0))
        self._lists = scratch.keep(
            links.join(
                self._nodes.filter(is_hub).select("node", "links"), "node", "left"
            )
            .withColumn("shard", shard)
            .repartition("node", "shard")
            .groupBy("node", "shard")
            .agg(F.collect_list("neighbour").alias("neighbours"))
        )

    def starting_scores(self, iterations: int) -> DataFrame:
        """Initialize scores to 1 for nodes that can reach a book in exactly ``iterations`` hops.

        If the graph is bipartite between books and other nodes, scores alternate between the two
        sides. Initializing only the side whose scores end up on the books halves the work.
        """
        nodes = self._nodes
        if not self._sides_overlap:
            nodes = nodes.filter("other_end" if iterations % 2 else "book_end")
        return nodes.withColumn("score", F.lit(1.0))

    def spread(self, scores: DataFrame) -> DataFrame:
        """Run one PageRank iteration.

        A node receives one contribution per link, so counting them also gives its ``links``.
        """
        contributions = scores.selectExpr("node", "links", "score / links AS share")
        join_keys = ["node"]
        if self._has_hubs:
            shard_ids = F.sequence(F.lit(0).cast("long"), self._shards - 1)
            contributions = contributions.withColumn("shard", F.explode(shard_ids))
            join_keys.append("shard")
        return (
            self._lists.join(contributions.hint("merge"), join_keys)
            .selectExpr("explode(neighbours) AS node", "share")
            .groupBy("node")
            .agg(
                F.count("*").alias("links"),
                (F.sum("share") * DAMPING + BASE_SCORE).alias("score"),
            )
        )
