import hashlib
from itertools import batched, groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermesh.llm import merkle
from ordermesh.llm.multiproof import Level, missing_nodes
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    assert_rows,
    edge_case_rows,
    generate_text,
)

SCHEMA = pa.schema(zip(merkle.FIELDS, ["int64", "string", "string", "int64", "string"]))


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_tree(nodes, fanout):
    """Return the Merkle root and each leaf's proof: the left and right sibling digests per level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = list(batched(nodes, fanout))
        for proof, pos in zip(proofs, positions):
            group, offset = groups[pos // fanout], pos % fanout
            proof.append(
                {
                    "before": "".join(group[:offset]),
                    "after": "".join(group[offset + 1 :]),
                }
            )
        nodes, positions = [sha256(*group) for group in groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fanout=8):
    """Return the Merkle root and a (row, subroot, proof) tuple for each row."""

    def sort_key(row):
        doc_id, _, lang, _, _ = row
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_of(row),
        )

    groups = [
        list(members)
        for _, members in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [reference_tree(list(map(leaf_of, members)), fanout) for members in groups]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], fanout)
    return root, [
        (row, subroot, proof + subroot_proof)
        for members, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(members, proofs)
    ]


def make_dataset():
    """Build language groups with edge-case sizes and keys that sort differently in UTF-8 and UTF-16."""
    sizes = {None: 9, "": 1, "de": 8, "en": 150, "es": 64, "fr": 65, "Z": 2, "é": 7}
    sizes |= {"😀": 3, "～": 1}
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        (37 * n % 311, "web", lang, n, generate_text(n, 5))
        for n, lang in enumerate(langs)
    ]
    return rows + [
        (doc_id, None, "en", None, text) for doc_id, text in edge_case_rows()
    ]


@pytest.fixture
def frame_of(spark):
    def build_df(rows):
        table = pa.Table.from_pylist(
            [dict(zip(merkle.FIELDS, row)) for row in rows], SCHEMA
        )
        extra_cols = [*CONFLICTING_COLUMNS, "leaf", "group", "tree", "note"]
        return spark.createDataFrame(table).select(
            "*", *(F.lit(0).alias(name) for name in extra_cols)
        )

    return build_df


@pytest.mark.parametrize(("fanout", "partition_leaves"), [(8, 4096), (3, 20)])
def test_root_and_proofs_match_reference(frame_of, scratch, fanout, partition_leaves):
    root, expected = reference_manifest(make_dataset(), fanout)
    manifest = merkle.build_manifest(frame_of(make_dataset()), scratch, fanout=fanout)
    proofs = merkle.verify_proofs(
        merkle.build_proofs(manifest, None, partition_leaves), "leaf", root
    )
    assert manifest.root == root
    assert_rows(
        proofs.select("doc_id", "leaf", "subroot", "proof", "verified"),
        [
            (row[0], leaf_of(row), subroot, proof, True)
            for row, subroot, proof in expected
        ],
    )


def test_saved_manifest_detects_modified_rows(frame_of, scratch, warehouse):
    rows = [(n, "web", "en", 4, f"Text {n}") for n in range(100)]
    merkle.build_manifest(frame_of(rows), scratch).save(warehouse, "v1")
    manifest = merkle.Manifest.load(warehouse, "v1")
    # The second and third rows are intentionally corrupted.
    received_docs = frame_of(
        [rows[3], (4, "web", "en", 4, "text 4"), (99, "we", "ben", 4, "Text 99")]
    )
    received_digests = received_docs.select(
        "doc_id", merkle.leaf_digest().alias("received")
    )

    proofs = merkle.build_proofs(
        manifest, manifest.leaves.join(received_digests, "doc_id")
    )
    result = merkle.verify_proofs(proofs, "received", manifest.root)
    assert_rows(
        result.select("doc_id", "verified"), [(3, True), (4, False), (99, False)]
    )

    nodes = merkle.build_multiproofs(manifest, manifest.leaves, partition_leaves=64)
    assert_rows(nodes.select("partition", "height", "index"), [(0, 2, 1), (1, 2, 0)])


def test_missing_nodes_excludes_derivable_nodes():
    assert sorted(missing_nodes({0, 1, 2, 6}, Level(7, 2))) == [(0, 3), (1, 2)]
    assert list(missing_nodes(set(range(70)), Level(70, 8))) == []
    assert len(list(missing_nodes({100}, Level(512, 8)))) == 3 * 7


def test_single_leaf_is_root(frame_of, scratch):
    manifest = merkle.build_manifest(frame_of([(None,) * 5]), scratch)
    [row] = merkle.verify_proofs(
        merkle.build_proofs(manifest), "leaf", manifest.root
    ).collect()
    assert row.leaf == row.subroot == manifest.root == sha256("-----")
    assert row.proof == [] and row.verified


def test_empty_input_has_no_root_or_proofs(frame_of, scratch):
    manifest = merkle.build_manifest(frame_of([]), scratch)
    assert manifest.root is None
    assert (
        merkle.verify_proofs(
            merkle.build_proofs(manifest), "leaf", manifest.root
        ).collect()
        == []
    )


def test_reconciles_delivered_rows_against_manifest(docs_of, scratch):
    fields = ("doc_id", "text")
    unchanged = [
        (1, "as it was"),
        (None, "no id"),
        (2, None),
        (3, "twice"),
        (3, "twice"),
    ]
    original = docs_of([*unchanged, (4, None), (5, "lost"), (6, "once")], ["lang"])
    # The delivered rows contain intentional discrepancies.
    delivered = docs_of(
        [*unchanged, (4, ""), (6, "once"), (6, "once"), (7, "new")], ["leaf", "status"]
    )
    manifest = merkle.build_manifest(original, scratch, fields)
    intact = [
        (1, 1, 1, "intact"),
        (None, 1, 1, "intact"),
        (2, 1, 1, "intact"),
        (3, 2, 2, "intact"),
    ]
    mismatches = [
        (4, 1, 1, "altered"),
        (5, 1, 0, "missing"),
        (6, 1, 2, "altered"),
        (7, 0, 1, "added"),
    ]
    assert_rows(
        merkle.reconcile(delivered, manifest, manifest.root, fields),
        intact + mismatches,
    )

    forged_manifest = merkle.build_manifest(
        delivered.withColumn("lang", F.lit("lang")), scratch, fields
    )
    result = merkle.reconcile(
        delivered, forged_manifest, manifest.root, fields
    ).collect()
    assert {row.status for row in result} == {"unproven"}
    empty_manifest = merkle.build_manifest(original.limit(0), scratch, fields)
    assert (
        merkle.reconcile(original.limit(0), empty_manifest, None, fields).collect()
        == []
    )
