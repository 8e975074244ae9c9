"""Connected components, distances and communities of students linked by shared class groups.

The algorithms run directly on attendance edges, which are far fewer than classmate pairs. Each
iteration is checkpointed to scratch storage, so query plans stay short and a lost executor costs
at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.frames import union_all
from ordermesh.model.graph import Graph
from ordermesh.operators.joins import join_aggregate
from ordermesh.operators.set_unions import SplitUnions, split_unions
from ordermesh.sources.scratch import Scratch


def classmate_components(graph: Graph, scratch: Scratch) -> DataFrame:
    """Return each student's connected ``component`` (its lowest student id) and its ``size``.

    Each student is first labelled with the lowest id among themselves and their classmates. This
    leaves few distinct labels, which are then linked when they occur in the same group.
    """
    attendance = scratch.keep(_attendance(graph))
    labels = scratch.keep(_min_classmate_labels(attendance))
    group_labels = (
        attendance.join(labels, "student_id")
        .select("class_group_id", "label")
        .distinct()
    )
    min_labels = group_labels.groupBy("class_group_id").agg(
        F.min("label").alias("lowest")
    )
    edges = join_aggregate(group_labels, min_labels, "class_group_id").filter(
        "label != lowest"
    )
    label_map = connected_components(
        scratch.keep(edges.select("label", "lowest").distinct()), scratch
    )

    members = scratch.keep(_relabel(_with_isolated_students(graph, labels), label_map))
    components = members.groupBy("label").agg(
        F.min("node_id").alias("component"), F.count("*").alias("size")
    )
    return join_aggregate(members, components, "label").drop("label")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Find the connected components of an undirected, two-column edge list.

    Returns ``node_id`` and ``label``, the id of a representative node in the same component.

    Randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    ICDE 2020): every node merges into its neighbour with the lowest hash, which removes a constant
    fraction of the nodes. The iteration count is logarithmic in a component's size, regardless of
    its diameter.
    """
    edges = edges.toDF("a", "b")
    label_maps = []
    for seed in count():
        label_map = scratch.keep(
            edges.selectExpr(
                "explode(array(a, b)) AS node_id",
                f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS label",
            )
            .groupBy("node_id")
            .agg(F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias("label"))
        )
        label_maps.append(label_map)
        edges = scratch.advance(
            edges,
            edges.join(label_map.toDF("a", "new_a"), "a")
            .join(label_map.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct(),
        )
        if edges.isEmpty():
            break

    labels = label_maps.pop()
    for previous_labels in reversed(label_maps):
        labels = _relabel(previous_labels, labels)
    return labels


def classmate_distances(
    graph: Graph, sources: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each student's ``nearest`` source and the distance to it in classmate ``hops``.

    Runs a multi-source breadth-first search from ``sources``, a single column of student ids, until
    the frontier is empty. Visited groups are pruned, so each hop joins fewer attendance rows and
    newly reached students only need an anti-join against the previous frontier.
    Ties go to the lowest source id. Both columns are null if no source is reachable.
    """
    unvisited = labelled = scratch.keep(_attendance(graph))
    min_source = F.min("nearest").alias("nearest")
    initial_frontier = (
        sources.toDF("student_id").distinct().selectExpr("*", "student_id AS nearest")
    )
    frontiers = [scratch.keep(initial_frontier)]
    while not frontiers[-1].isEmpty():
        groups = (
            unvisited.join(frontiers[-1], "student_id")
            .groupBy("class_group_id")
            .agg(min_source)
        )
        labelled = scratch.advance(
            labelled, join_aggregate(unvisited, groups, "class_group_id", "left")
        )
        reached = (
            labelled.filter("nearest IS NOT NULL").groupBy("student_id").agg(min_source)
        )
        frontiers.append(
            scratch.keep(reached.join(frontiers[-1], "student_id", "left_anti"))
        )
        unvisited = labelled.filter("nearest IS NULL").drop("nearest")

    distances = union_all(
        frontier.selectExpr("student_id AS node_id", f"{hops} AS hops", "nearest")
        for hops, frontier in enumerate(frontiers)
    )
    return graph.nodes["student"].select("node_id").join(distances, "node_id", "left")


def classmate_communities(graph: Graph, scratch: Scratch, passes: int = 5) -> DataFrame:
    """Return each student's ``community`` and its ``size``, using synchronous label propagation.

    Labels are initialized to student ids. In each pass, every student adopts the most frequent
    label among themselves and their distinct classmates. Ties go to the lowest label.
    """
    if passes < 1:
        raise ValueError("label propagation needs at least one pass")
    attendance = scratch.keep(_attendance(graph))
    anchors, others = split_unions(
        attendance, attendance.select("class_group_id", "student_id"), scratch
    )
    neighbours = SplitUnions(anchors, scratch.keep(others))

    # Initial labels are unique, so every vote is a tie and the first pass just takes the minimum.
    labels = scratch.keep(_min_classmate_labels(attendance))
    for _ in range(passes - 1):
        labels = scratch.advance(
            labels, _majority_labels(attendance, neighbours, labels)
        )

    members = _with_isolated_students(graph, labels).toDF("node_id", "community")
    sizes = members.groupBy("community").agg(F.count("*").alias("size"))
    return join_aggregate(members, sizes, "community").select(
        "node_id", "community", "size"
    )


def _attendance(graph: Graph) -> DataFrame:
    """Return distinct (``student_id``, ``class_group_id``) pairs; only students may link groups."""
    students = graph.properties("student")
    return graph.hop("attends").join(students, "student_id", "left_semi").distinct()


def _majority_labels(
    attendance: DataFrame, neighbours: SplitUnions, labels: DataFrame
) -> DataFrame:
    """Run one label propagation pass, pre-aggregating the votes of each student's largest group.

    A label that no classmate outside that group has can only win if it ranks first in the group,
    so the only candidates are the group's top label and the labels of classmates outside it.
    """
    # Bitwise NOT makes max() prefer the lowest label and, unlike negation, cannot overflow.
    top_vote = F.expr("max(struct(votes, ~label AS inverted_label))")
    vote_counts = (
        attendance.join(labels, "student_id")
        .groupBy(F.col("class_group_id").alias("anchor"), "label")
        .agg(F.count("*").alias("votes"))
    )
    top_labels = vote_counts.groupBy("anchor").agg(top_vote.alias("leader"))
    anchor_candidates = join_aggregate(
        neighbours.anchors, top_labels, "anchor"
    ).selectExpr("owner", "~leader.inverted_label AS label", "leader.votes")
    other_candidates = (
        neighbours.others.join(labels.toDF("member", "label"), "member")
        .groupBy("owner", "anchor", "label")
        .agg(F.count("*").alias("outside_votes"))
        .transform(join_aggregate, vote_counts, ["anchor", "label"], "left")
        .selectExpr("owner", "label", "outside_votes + coalesce(votes, 0) AS votes")
    )
    return (
        anchor_candidates.unionByName(other_candidates)
        .groupBy(F.col("owner").alias("student_id"))
        .agg(F.bitwise_not(top_vote["inverted_label"]).alias("label"))
    )


def _min_classmate_labels(attendance: DataFrame) -> DataFrame:
    """Label each attending student with the lowest id among themselves and their classmates."""
    group_labels = attendance.groupBy("class_group_id").agg(
        F.min("student_id").alias("label")
    )
    candidates = join_aggregate(attendance, group_labels, "class_group_id")
    return candidates.groupBy("student_id").agg(F.min("label").alias("label"))


def _relabel(labels: DataFrame, label_map: DataFrame) -> DataFrame:
    """Map each ``label`` through ``label_map``, leaving unmapped labels unchanged."""
    return labels.join(label_map.toDF("label", "final"), "label", "left").select(
        "node_id", F.coalesce("final", "label").alias("label")
    )


def _with_isolated_students(graph: Graph, labels: DataFrame) -> DataFrame:
    """Return ``node_id`` and ``label`` for all students, defaulting the label to their own id."""
    return (
        graph.nodes["student"]
        .join(labels.toDF("node_id", "label"), "node_id", "left")
        .select("node_id", F.coalesce("label", "node_id").alias("label"))
    )
