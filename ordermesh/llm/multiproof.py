"""Merkle multiproofs and their expansion into per-leaf inclusion proofs.

Leaf-to-root paths overlap, and any node on a path can be recomputed, so a multiproof needs only the
siblings that are on no path. This is the Octopus algorithm; see Aumasson and Endignoux, "Improving
stateless hash-based signatures", 2018.
"""

import hashlib
from collections.abc import Collection, Iterator, Mapping
from typing import NamedTuple, Self

# A node's left and right sibling digests, each side concatenated into one string.
Siblings = tuple[str, str]


class Level(NamedTuple):
    """A tree level of ``width`` nodes, where each group of ``fanout`` siblings shares a parent."""

    width: int
    fanout: int
    height: int = 0

    def above(self) -> Self:
        return self._replace(
            width=-(-self.width // self.fanout), height=self.height + 1
        )

    def runs_with(self, nodes: Collection[int]) -> dict[int, range]:
        """Return the sibling groups containing any of ``nodes``, keyed by parent index."""
        starts = {node - node % self.fanout for node in nodes}
        return {
            start // self.fanout: range(start, min(start + self.fanout, self.width))
            for start in starts
        }


def missing_nodes(known: Collection[int], level: Level) -> Iterator[tuple[int, int]]:
    """Yield the minimal set of ``(height, index)`` nodes needed to get the root from ``known``."""
    while level.width > 1:
        sibling_groups = level.runs_with(known)
        for siblings in sibling_groups.values():
            yield from ((level.height, node) for node in siblings if node not in known)
        known, level = sibling_groups.keys(), level.above()


def expand_multiproof(
    known: Mapping[int, str], proof_nodes: Mapping[tuple[int, int], str], level: Level
) -> tuple[str, dict[int, list[Siblings]]]:
    """Return the root and each known node's proof path. Shared ancestors are hashed only once.

    Args:
        known: digests of the known nodes in ``level``, keyed by index.
        proof_nodes: digests of their ``missing_nodes``, keyed by ``(height, index)``.
    """
    if level.width == 1:
        return known[0], {0: []}
    parents, siblings = {}, {}
    for parent, children in level.runs_with(known).items():
        digests = [
            known.get(node) or proof_nodes[level.height, node] for node in children
        ]
        parents[parent] = hashlib.sha256("".join(digests).encode()).hexdigest()
        for offset, node in enumerate(children):
            siblings[node] = "".join(digests[:offset]), "".join(digests[offset + 1 :])
    root, parent_paths = expand_multiproof(parents, proof_nodes, level.above())
    return root, {
        node: [siblings[node], *parent_paths[node // level.fanout]] for node in known
    }
