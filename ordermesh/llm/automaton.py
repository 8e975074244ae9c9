"""A generalized suffix automaton that recognizes every substring of multiple token sequences.

See Blumer et al., "Complete inverted files for efficient text retrieval and analysis", 1987.
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple


class Item(NamedTuple):
    """A token sequence in which any ``window`` consecutive tokens count as a match."""

    name: str | None
    tokens: Sequence[int]
    window: int


class SuffixAutomaton:
    """Matches the token windows (n-grams) of all items in a single pass over a token stream.

    There are at most two states per item token. Each state represents a substring and those of its
    suffixes with the same end positions. Its suffix link points to the state of the next shorter
    suffix. The built automaton is a few flat arrays, about 60 bytes per token, so it is fast to
    serialize and load.
    """

    def __init__(self, items: Sequence[Item]) -> None:
        builder = _AutomatonBuilder(items)
        self._names = [item.name for item in items]
        self._links = array("i", builder.links)
        self._lengths = array("i", builder.lengths)

        # Store each state's transitions contiguously, sorted by token.
        self._move_bounds = _sizes_to_bounds(map(len, builder.moves))
        self._tokens = array("q")
        self._targets = array("i")
        for transitions in builder.moves:
            tokens = sorted(transitions)
            self._tokens.extend(tokens)
            self._targets.extend(map(transitions.get, tokens))

        # Use the same contiguous layout for each state's windows and the items containing them.
        self._window_lengths = array("i")
        self._owners = array("i")
        self._owner_bounds = _sizes_to_bounds([])
        window_counts = [0] * len(builder.lengths)
        for (state, length), entries in groupby(
            sorted(builder.marks(items)), lambda entry: entry[:2]
        ):
            window_counts[state] += 1
            self._window_lengths.append(length)
            self._owners.extend(item_id for _, _, item_id in entries)
            self._owner_bounds.append(len(self._owners))
        self._window_bounds = _sizes_to_bounds(window_counts)

        # For each state, find the nearest state with windows on its suffix link path, including
        # the state itself, or 0 if there is none.
        self._nearest = array("i", [0]) * len(builder.lengths)
        for state in sorted(
            range(1, len(builder.lengths)), key=builder.lengths.__getitem__
        ):
            nearest_ancestor = self._nearest[builder.links[state]]
            self._nearest[state] = state if window_counts[state] else nearest_ancestor

    def matches(
        self, tokens: Iterable[int]
    ) -> Iterator[tuple[int, tuple[int, int], int]]:
        """Find every occurrence of an item window in ``tokens``.

        Yields:
            The exclusive end offset, the window as ``(id, length)``, and the length of the longest
            substring of any item that ends at that offset.
        """
        links = self._links
        nearest = self._nearest
        window_bounds = self._window_bounds
        state = match_length = 0
        for end, token in enumerate(tokens, 1):
            while not (target := self._move(state, token)) and state:
                state = links[state]
                match_length = self._lengths[state]
            state = target
            match_length = match_length + 1 if target else 0
            match_state = nearest[state]
            while match_state:
                for window_id in range(
                    window_bounds[match_state], window_bounds[match_state + 1]
                ):
                    if self._window_lengths[window_id] <= match_length:
                        yield end, (
                            window_id,
                            self._window_lengths[window_id],
                        ), match_length
                match_state = nearest[links[match_state]]

    def items_with(self, windows: Iterable[tuple[int, int]]) -> set[str]:
        """Return the names of the items that contain any of the given windows."""
        id_groups = (
            self._owners[slice(*self._owner_bounds[i : i + 2])] for i, _ in windows
        )
        return {
            self._names[item_id] for item_ids in id_groups for item_id in item_ids
        } - {None}

    def _move(self, state: int, token: int) -> int:
        """Return the target of the transition from ``state`` on ``token``, or 0 if none exists."""
        stop = self._move_bounds[state + 1]
        index = bisect_left(self._tokens, token, self._move_bounds[state], stop)
        return (
            self._targets[index] if index < stop and self._tokens[index] == token else 0
        )


class _AutomatonBuilder:
    """Builds the states of a suffix automaton incrementally, one token at a time."""

    def __init__(self, items: Sequence[Item]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for item in items:
            state = 0
            for token in item.tokens:
                state = self._extend(state, token)

    def marks(self, items: Sequence[Item]) -> set[tuple[int, int, int]]:
        """Return a ``(state, window length, item id)`` entry for every window."""
        entries = set()
        for item_id, item in enumerate(items):
            state = 0
            for end, token in enumerate(item.tokens, 1):
                state = self.moves[state][token]
                while self.lengths[self.links[state]] >= item.window:
                    state = self.links[state]
                if end >= item.window:
                    entries.add((state, item.window, item_id))
        return entries

    def _extend(self, last: int, token: int) -> int:
        """Return the state for the substring of ``last`` plus ``token``, creating it if needed."""
        if token in self.moves[last]:
            return self._successor(last, token)
        new_state = self._add_state({}, 0, self.lengths[last] + 1)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.links[last]
        if last >= 0:
            self.links[new_state] = self._successor(last, token)
        return new_state

    def _successor(self, state: int, token: int) -> int:
        """Follow a transition, cloning the target state if it also represents longer substrings."""
        target = self.moves[state][token]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.lengths) - 1


def _sizes_to_bounds(sizes: Iterable[int]) -> array:
    return array("i", accumulate(sizes, initial=0))
