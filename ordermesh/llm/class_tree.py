"""A class hierarchy over a vocabulary of any size, built as a 32-ary Huffman tree.

Each symbol is a leaf. Frequent symbols are close to the root, and the tree deepens as the
vocabulary grows. Symbols with equal counts are run-length encoded, so memory usage scales with the
number of distinct counts rather than the number of symbols.
"""

from dataclasses import dataclass
from heapq import heappop, heappush
from typing import Self

import numpy as np
import pandas as pd

from ordermesh.llm import arrays

BRANCHING_FACTOR = 32


@dataclass(frozen=True)
class ClassTree:
    """A Huffman tree with zero-based node ids: ``symbols`` first, then classes, then the ``root``.

    A node's *slot* is its parent's class index times ``BRANCHING_FACTOR``, plus its child index.

    Attributes:
        firsts: the first node of each run of nodes with consecutive slots, in ascending order.
        shifts: per run, the offset to add to a node id to get its slot.
        kinds: per run, the row of ``priors`` for its parent classes.
        priors: the log-probabilities of a class's children, derived from their counts.
    """

    symbols: int
    root: int
    firsts: np.ndarray
    shifts: np.ndarray
    kinds: np.ndarray
    priors: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, run_lengths: np.ndarray) -> Self:
        """Build a tree from runs of ``run_lengths[i]`` symbols with count ``counts[i]`` > 0."""
        *starts, num_symbols = arrays.lengths_to_bounds(run_lengths).tolist()
        heap = sorted(zip(counts.tolist(), starts, run_lengths.tolist()))
        num_classes = max(1, -(-(num_symbols - 1) // (BRANCHING_FACTOR - 1)))
        # Pad the least frequent class with empty slots so that every other class is full.
        slot = num_classes * (BRANCHING_FACTOR - 1) + 1 - num_symbols
        child_counts = [0] * slot
        runs = []
        count_rows = []
        while heap and slot < num_classes * BRANCHING_FACTOR:
            count, first_node, run_length = heappop(heap)
            full_classes = 0 if child_counts else run_length // BRANCHING_FACTOR
            num_assigned = full_classes * BRANCHING_FACTOR or min(
                run_length, BRANCHING_FACTOR - len(child_counts)
            )
            runs.append((first_node, slot - first_node, len(count_rows)))
            child_counts += [count] * min(num_assigned, BRANCHING_FACTOR)
            if num_assigned < run_length:
                heappush(
                    heap, (count, first_node + num_assigned, run_length - num_assigned)
                )
            if len(child_counts) == BRANCHING_FACTOR:
                heappush(
                    heap,
                    (
                        sum(child_counts),
                        num_symbols + slot // BRANCHING_FACTOR,
                        full_classes or 1,
                    ),
                )
                count_rows.append(child_counts)
                child_counts = []
            slot += num_assigned

        weights = np.array(count_rows, float).reshape(-1, BRANCHING_FACTOR)
        with np.errstate(divide="ignore"):
            priors = np.log(weights / weights.sum(axis=1, keepdims=True)).astype(
                np.float32
            )
        columns = np.array(sorted(runs), np.int64).reshape(-1, 3).T.copy()
        return cls(num_symbols, num_symbols + num_classes - 1, *columns, priors)

    def steps(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the edges on the path between the root and each symbol, skipping negative symbols.

        Edges are grouped by input position, and each distinct symbol's path is computed only once.

        Returns:
            Per edge: its index in ``symbols``, parent class, row of ``priors``, and child index.
        """
        codes, uniques = pd.factorize(symbols, sort=True)
        edge_codes, *edge_columns = self._climb(uniques)
        sort_order = np.argsort(edge_codes, kind="stable")
        depths = np.bincount(edge_codes, minlength=len(uniques))
        bounds = arrays.lengths_to_bounds(depths.take(codes))
        positions = arrays.element_row_indices(bounds)
        edge_indices = (
            arrays.lengths_to_bounds(depths).take(codes) - bounds[:-1]
        ).take(positions)
        edge_indices += np.arange(len(positions))
        return positions, *(
            column.take(sort_order).take(edge_indices) for column in edge_columns
        )

    def _climb(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the same edges as ``steps``, grouped by level. Fastest for ascending symbols."""
        positions = np.flatnonzero(symbols >= 0)
        nodes, levels = symbols[positions], []
        while len(nodes) or not levels:
            runs = np.searchsorted(self.firsts, nodes, "right") - 1
            classes, child_indices = np.divmod(
                nodes + self.shifts[runs], BRANCHING_FACTOR
            )
            levels.append((positions, classes, self.kinds[runs], child_indices))
            nodes = self.symbols + classes
            below_root = nodes != self.root
            positions = positions[below_root]
            nodes = nodes[below_root]
        return tuple(map(np.concatenate, zip(*levels)))
