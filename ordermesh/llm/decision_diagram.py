"""An ordered decision diagram with counts as leaves and support for swapping adjacent levels.

See Rudell, "Dynamic variable ordering for ordered binary decision diagrams", 1993.
"""

from collections.abc import Hashable, Iterator, Mapping
from itertools import batched, chain
from operator import add

Counts = tuple[int, ...]


class DecisionDiagram:
    """Maps each bitmask of failed tests to its row counts.

    Level ``i`` branches on test ``order[i]``. A node is a (pass, fail) pair of child indices into
    the next level, weighted by the total counts of all paths from it. Identical nodes within a
    level are deduplicated, so masks with no rows share a single path.
    """

    def __init__(self, counts: Mapping[int, Counts], num_tests: int) -> None:
        """Build the diagram from non-empty ``counts``, where test ``t`` is bit ``t`` of a mask."""
        zero_counts = (0,) * len(next(iter(counts.values())))
        self.order = list(reversed(range(num_tests)))
        self._nodes: list[list[tuple[int, int]]] = [[] for _ in range(num_tests)]
        self._weights: list[list[Counts]] = [[] for _ in range(num_tests + 1)]
        leaves = [counts.get(mask, zero_counts) for mask in range(1 << num_tests)]
        self._weights[num_tests], children = _factorize(leaves)
        for level in reversed(range(num_tests)):
            children = self._fill(level, list(batched(children, 2)))

    @property
    def size(self) -> int:
        """The number of nodes and leaves."""
        return sum(map(len, self._weights))

    def swap(self, level: int) -> None:
        """Swap the tests at ``level`` and ``level + 1``, leaving other levels unchanged."""
        lower = self._nodes[level + 1]
        transposed = (
            zip(lower[on_pass], lower[on_fail])
            for on_pass, on_fail in self._nodes[level]
        )
        children = self._fill(level + 1, list(chain.from_iterable(transposed)))
        self._nodes[level] = list(batched(children, 2))
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def all_pass_path(self) -> Iterator[tuple[int, Counts, Counts]]:
        """Yield each test in order, with pass and fail counts for rows passing all prior tests."""
        node = 0
        for level, test in enumerate(self.order):
            node, on_fail = self._nodes[level][node]
            yield test, self._weights[level + 1][node], self._weights[level + 1][
                on_fail
            ]

    def _fill(self, level: int, nodes: list[tuple[int, int]]) -> list[int]:
        """Store the deduplicated ``nodes`` at ``level`` and return each input node's index."""
        weights = self._weights[level + 1]
        self._nodes[level], indices = _factorize(nodes)
        self._weights[level] = [
            tuple(map(add, weights[a], weights[b])) for a, b in self._nodes[level]
        ]
        return indices


def adjacent_swaps(size: int) -> Iterator[int]:
    """Yield adjacent swap positions that visit each remaining permutation of ``size`` items once.

    Uses Steinhaus-Johnson-Trotter order: the last item sweeps back and forth, and the other items
    advance by one swap between sweeps.
    """
    if size < 2:
        return
    at_front = True
    yield from reversed(range(size - 1))
    for position in adjacent_swaps(size - 1):
        yield position + at_front
        yield from range(size - 1) if at_front else reversed(range(size - 1))
        at_front = not at_front


def _factorize[T: Hashable](values: list[T]) -> tuple[list[T], list[int]]:
    """Return the distinct values and each input value's index among them."""
    index_by_value: dict[T, int] = {}
    indices = [
        index_by_value.setdefault(value, len(index_by_value)) for value in values
    ]
    return list(index_by_value), indices
