"""Dataset manifests: a Merkle root that commits to every row, with per-row inclusion proofs.

Each group of rows, such as a language, has a Merkle tree, and a top tree combines their subroots.
Spark builds the trees level by level. To generate proofs, leaves are partitioned into contiguous
ranges. Each partition identifies the nodes it cannot derive, fetches them in a single join, and
expands its proofs locally, so a few dozen nodes are shuffled per partition rather than per leaf.

All digests are lowercase hex SHA-256 strings. Parent nodes hash that text, not the raw bytes.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ordermesh.frames import literal_dataframe, union_all
from ordermesh.functions.rules import first_matching_rule
from ordermesh.llm.multiproof import Level, expand_multiproof, missing_nodes
from ordermesh.operators.numbering import number_rows
from ordermesh.sources.scratch import Scratch
from ordermesh.sources.warehouse import Warehouse

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PARTITION_LEAVES = 4096

# ID of the tree built over the subroots. Group trees are numbered from 1 in group order.
_TOP_TREE = 0

_NODE_KEY_COLUMNS = ["tree", "height", "index"]
_REQUEST_SCHEMA = pa.schema(
    dict.fromkeys(["partition", *_NODE_KEY_COLUMNS], pa.int64())
)
_SIBLINGS_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})
_PROOF_SCHEMA = pa.schema({"subroot": pa.string(), "proof": pa.list_(_SIBLINGS_TYPE)})


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a dataset.

    Attributes:
        leaves: each row's ``doc_id``, ``group``, ``leaf`` digest, ``note``, 1-based global
            ``position``, ``tree`` ID, that tree's leaf count (``width``), and ``index`` within it.
        nodes: ``tree``, ``height``, ``index`` and ``digest`` of every node, including leaves.
        root: the digest to publish, or ``None`` for an empty dataset.
        groups: the number of subroots.
        fanout: the maximum number of children per node.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    groups: int
    fanout: int

    def save(self, warehouse: Warehouse, version: str) -> None:
        """Save the manifest atomically. An existing version is left unchanged."""
        header = [(self.root, self.groups, self.fanout)]
        schema = "root string, groups long, fanout int"
        with warehouse.batch(f"manifest:{version}") as batch:
            batch.replace(
                f"{version}/head", literal_dataframe(warehouse.spark, header, schema)
            )
            batch.replace(f"{version}/leaves", self.leaves)
            batch.replace(f"{version}/nodes", self.nodes)

    @classmethod
    def load(cls, warehouse: Warehouse, version: str) -> Self:
        header, *tables = (
            warehouse[f"{version}/{name}"] for name in ("head", "leaves", "nodes")
        )
        return cls(*tables, *header.first())


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    texts = (F.col(field).cast("string") for field in fields)
    prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in prefixed)), 256)


def build_manifest(
    docs: DataFrame,
    scratch: Scratch,
    fields: Sequence[str] = FIELDS,
    group: str = "lang",
    fanout: int = 8,
    note: Column | None = None,
) -> Manifest:
    """Hash every row and build the Merkle trees. Texts are read once, in full, and never shuffled.

    Groups are sorted by UTF-8 bytes and leaves by ``doc_id``, both ascending with nulls first. Ties
    are broken by digest, and each duplicate row gets its own leaf. Null and empty fields hash
    differently. A trailing sibling group is hashed even if it has one node, but a single-node level
    is the root of its tree. Other columns are ignored. Empty input gives no leaves and no root.

    Args:
        note: optional metadata to store with each leaf, such as its source file. It is not hashed.
    """
    if fanout < 2:
        raise ValueError("a node needs at least two children")
    hashed = docs.select(
        "doc_id",
        F.col(group).cast("string").alias("group"),
        leaf_digest(fields).alias("leaf"),
        (F.lit(None).cast("string") if note is None else note).alias("note"),
    )
    numbered = number_rows(
        scratch.keep(hashed), ["group", "doc_id", "leaf"], "position", scratch
    )
    group_ranges = numbered.groupBy(F.col("group").alias("name")).agg(
        F.min("position").alias("first"), F.count("*").alias("width")
    )
    trees = scratch.keep(number_rows(group_ranges, ["name"], "tree", scratch))
    num_groups, max_width = trees.agg(F.count("*"), F.max("width")).first()
    leaves = scratch.keep(
        numbered.join(trees, F.col("group").eqNullSafe(F.col("name"))).selectExpr(
            *hashed.columns, "position", "tree", "width", "position - first AS index"
        )
    )

    leaf_nodes = leaves.selectExpr("tree", "index", "width", "leaf AS digest")
    subtrees = _with_ancestors(leaf_nodes, Level(max_width or 0, fanout), scratch)
    subroots = subtrees.where("width = 1").selectExpr(
        f"{_TOP_TREE}L AS tree",
        "tree - 1 AS index",
        f"{num_groups}L AS width",
        "digest",
    )
    top_tree = _with_ancestors(
        scratch.keep(subroots), Level(num_groups, fanout), scratch
    )
    root = top_tree.where("width = 1").agg(F.max("digest")).first()[0]
    return Manifest(
        leaves, subtrees.unionByName(top_tree).drop("width"), root, num_groups, fanout
    )


def build_multiproofs(
    manifest: Manifest, leaves: DataFrame, partition_leaves: int = PARTITION_LEAVES
) -> DataFrame:
    """Return the proof nodes that each ``partition`` of the given ``leaves`` cannot derive."""
    subroot_level = Level(manifest.groups, manifest.fanout)

    def build_requests(partition: pa.Table) -> pa.Table:
        trees = _group_by_tree(partition, subroot_level.fanout, "index")
        known_by_tree = {
            **trees,
            _TOP_TREE: (subroot_level, {tree - 1 for tree in trees}),
        }
        rows = [
            dict(
                zip(
                    _REQUEST_SCHEMA.names,
                    (partition["partition"][0].as_py(), tree, *node),
                )
            )
            for tree, (level, indices) in known_by_tree.items()
            for node in missing_nodes(indices, level)
        ]
        return pa.Table.from_pylist(rows, _REQUEST_SCHEMA)

    leaf_keys = _assign_partitions(leaves, partition_leaves).select(
        "partition", "tree", "width", "index"
    )
    requests = leaf_keys.groupBy("partition").applyInArrow(
        build_requests, from_arrow_schema(_REQUEST_SCHEMA)
    )
    return requests.join(manifest.nodes, _NODE_KEY_COLUMNS)


def build_proofs(
    manifest: Manifest,
    leaves: DataFrame | None = None,
    partition_leaves: int = PARTITION_LEAVES,
) -> DataFrame:
    """Add ``subroot`` and ``proof`` columns to a subset of ``manifest.leaves`` (all by default).

    A proof has one step per level, from the leaf through the subroot to the root. Each step has the
    sibling digests ``before`` and ``after`` the node. Tasks hold one partition's proofs at a time.
    """
    leaves = manifest.leaves if leaves is None else leaves
    subroot_level = Level(manifest.groups, manifest.fanout)

    def expand_partition(partition: pa.Table, nodes: pa.Table) -> pa.Table:
        proof_nodes = defaultdict(dict)
        for node in nodes.to_pylist():
            proof_nodes[node["tree"]][node["height"], node["index"]] = node["digest"]
        subroots, paths = {}, {}
        for tree, (level, digests) in _group_by_tree(
            partition, subroot_level.fanout, "leaf"
        ).items():
            subroots[tree - 1], paths[tree] = expand_multiproof(
                digests, proof_nodes[tree], level
            )
        _, top_paths = expand_multiproof(
            subroots, proof_nodes[_TOP_TREE], subroot_level
        )
        keys = zip(partition["tree"].to_pylist(), partition["index"].to_pylist())
        rows = [
            (subroots[tree - 1], paths[tree][leaf] + top_paths[tree - 1])
            for tree, leaf in keys
        ]
        for field, values in zip(_PROOF_SCHEMA, zip(*rows)):
            partition = partition.append_column(field, pa.array(values, field.type))
        return partition.drop_columns("partition")

    grouped_nodes = build_multiproofs(manifest, leaves, partition_leaves).groupBy(
        "partition"
    )
    schema = StructType([*leaves.schema, *from_arrow_schema(_PROOF_SCHEMA)])
    grouped_leaves = _assign_partitions(leaves, partition_leaves).groupBy("partition")
    return grouped_leaves.cogroup(grouped_nodes).applyInArrow(expand_partition, schema)


def verify_proofs(proofs: DataFrame, leaf: Column | str, root: str | None) -> DataFrame:
    """Compute ``folded_root`` from ``leaf`` and ``proof``; set ``verified`` if it equals ``root``.

    Only the published ``root`` needs to be trusted. A null leaf or proof fails verification.
    """

    def hash_parent(node: Column, siblings: Column) -> Column:
        return F.sha2(F.concat(siblings["before"], node, siblings["after"]), 256)

    with_root = proofs.withColumn(
        "folded_root", F.aggregate("proof", leaf, hash_parent)
    )
    return with_root.withColumn(
        "verified", (F.col("folded_root") == F.lit(root)).eqNullSafe(True)
    )


def reconcile(
    docs: DataFrame,
    manifest: Manifest,
    root: str | None,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Reconcile a dataset with its manifest and verify the manifest against the published ``root``.

    Only digests are shuffled. Rows with the same ID, including null, are compared as a group, so
    duplicate counts must match the manifest. Columns outside ``fields`` are ignored, and the result
    is empty if both sides are. A row deleted from both ``docs`` and the manifest's leaves is not
    detected; to rule that out, build a new manifest from ``docs`` and compare roots.

    Returns:
        One row per ``doc_id`` on either side, with ``recorded`` and ``delivered`` row counts and
        the first matching ``status``. ``unproven``: a proof does not match ``root`` (one forged
        leaf invalidates its whole partition). ``added``: not in the manifest. ``missing``: not in
        ``docs``. ``altered``: the two sides differ. Otherwise ``intact``.
    """
    recorded = verify_proofs(build_proofs(manifest), "leaf", root).select(
        "doc_id", "leaf", "verified"
    )
    delivered = docs.select("doc_id", leaf_digest(fields).alias("leaf"))
    leaf_counts = (
        recorded.unionByName(delivered, allowMissingColumns=True)
        .groupBy("doc_id", "leaf")
        .agg(
            F.count("verified").alias("recorded"),
            F.count_if(F.isnull("verified")).alias("delivered"),
            F.every("verified").alias("verified"),
        )
    )
    rules = {
        "unproven": ~F.every("verified"),
        "added": F.sum("recorded") == 0,
        "missing": F.sum("delivered") == 0,
        "altered": F.some(F.col("recorded") != F.col("delivered")),
        "intact": F.lit(True),
    }
    totals = (F.sum(side).alias(side) for side in ("recorded", "delivered"))
    return leaf_counts.groupBy("doc_id").agg(
        *totals, first_matching_rule(rules).alias("status")
    )


def _with_ancestors(
    leaf_nodes: DataFrame, widest_level: Level, scratch: Scratch
) -> DataFrame:
    """Build the trees bottom-up and return all nodes, including leaves, with their ``height``."""
    fanout = widest_level.fanout
    sorted_digests = F.sort_array(F.collect_list(F.struct("index", "digest")))["digest"]
    levels = [leaf_nodes]
    while widest_level.width > 1:
        children = (
            levels[-1]
            .where("width > 1")
            .withColumn("run", F.expr(f"index DIV {fanout}"))
        )
        parents = (
            children.groupBy("tree", "width", "run")
            .agg(F.sha2(F.array_join(sorted_digests, ""), 256).alias("digest"))
            .selectExpr(
                "tree",
                "run AS index",
                f"(width - 1) DIV {fanout} + 1 AS width",
                "digest",
            )
        )
        levels.append(scratch.keep(parents))
        widest_level = widest_level.above()
    return union_all(
        nodes.selectExpr("*", f"{n}L AS height") for n, nodes in enumerate(levels)
    )


def _assign_partitions(leaves: DataFrame, partition_leaves: int) -> DataFrame:
    return leaves.withColumn(
        "partition", F.expr(f"(position - 1) DIV {partition_leaves}")
    )


def _group_by_tree(
    partition: pa.Table, fanout: int, column: str
) -> dict[int, tuple[Level, dict]]:
    """Map each tree in a partition to its leaf level and its ``column`` values by leaf index."""
    trees = {}
    for tree, width, index, value in zip(
        *(partition[name].to_pylist() for name in ("tree", "width", "index", column))
    ):
        if tree not in trees:
            trees[tree] = Level(width, fanout), {}
        trees[tree][1][index] = value
    return trees
