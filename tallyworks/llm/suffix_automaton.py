"""A generalised suffix automaton over sequences of word ids, packed into flat arrays."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain

ROOT = 0


class SuffixAutomaton:
    """Matches any substring of the indexed items and reports the items whose minimum match length is reached.

    A state represents substrings that are suffixes of one another and share the same end positions in the items.
    Its suffix link points to the state of the next shorter suffix. A *window* is a substring of an item with
    exactly that item's minimum match length, and is recorded on its state.
    """

    def __init__(
        self, items: Sequence[Sequence[int]], min_match_lengths: Sequence[int]
    ):
        builder = _AutomatonBuilder()
        for item in items:
            builder.add(item)
        self._link = array("i", builder.link)
        self._longest = array("i", builder.longest)
        self._moves_from, self._move_word, self._move_target = _pack_state_pairs(
            edges.items() for edges in builder.moves
        )

        windows = defaultdict(set)
        for item_index, (item, min_length) in enumerate(
            zip(items, min_match_lengths, strict=True)
        ):
            for state in builder.window_states(item, min_length):
                windows[state].add((min_length, item_index))
        states = range(len(builder.link))
        self._windows_from, self._window_length, self._window_item = _pack_state_pairs(
            windows.get(s, ()) for s in states
        )

        # For each state, the nearest state with a window on its suffix link path to the root, itself included.
        self._noted = array("i", [ROOT]) * len(states)
        for state in sorted(states, key=builder.longest.__getitem__)[1:]:
            self._noted[state] = (
                state if state in windows else self._noted[builder.link[state]]
            )

    def to_arrays(self) -> dict[str, bytes]:
        """Serialise each flat array to bytes, keyed by attribute name."""
        return {name: values.tobytes() for name, values in vars(self).items()}

    @classmethod
    def from_arrays(cls, arrays: dict[str, bytes]) -> SuffixAutomaton:
        """Deserialise an automaton from the output of `to_arrays` without rebuilding it."""
        automaton = cls.__new__(cls)
        vars(automaton).update(
            {name: array("i", values) for name, values in arrays.items()}
        )
        return automaton

    def matches(self, words: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (end, length, state) of the longest match at each position where a window may end."""
        link = self._link
        longest = self._longest
        nearest_window_state = self._noted
        edge_offsets = self._moves_from
        edge_words = self._move_word
        edge_targets = self._move_target
        state, length = ROOT, 0
        for end, word in enumerate(words, 1):
            while True:
                edges_end = edge_offsets[state + 1]
                edge = bisect_left(edge_words, word, edge_offsets[state], edges_end)
                if edge < edges_end and edge_words[edge] == word:
                    state, length = edge_targets[edge], length + 1
                    break
                if state == ROOT:
                    break
                state = link[state]
                length = longest[state]
            if nearest_window_state[state] != ROOT:
                yield end, length, state

    def windows(self, state: int, length: int) -> tuple[int, list[int]]:
        """Return the maximum length (0 if none) and the item indices of the windows that are suffixes of a match."""
        max_length, item_indices = 0, []
        state = self._noted[state]
        while state != ROOT:
            start = self._windows_from[state]
            end = bisect_left(
                self._window_length, length + 1, start, self._windows_from[state + 1]
            )
            if end > start:
                max_length = max(max_length, self._window_length[end - 1])
                item_indices += self._window_item[start:end]
            state = self._noted[self._link[state]]
        return max_length, item_indices


class _AutomatonBuilder:
    """Builds the automaton incrementally, one word at a time."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]

    def add(self, item: Sequence[int]) -> None:
        last = ROOT
        for word in item:
            last = (
                self._exact_successor(last, word)
                if word in self.moves[last]
                else self._extend(last, word)
            )

    def window_states(self, item: Sequence[int], window_size: int) -> Iterator[int]:
        """Yield the state of each sliding window of `window_size` words in a previously added item."""
        state = ROOT
        for end, word in enumerate(item, 1):
            state = self.moves[state][word]
            while self.longest[self.link[state]] >= window_size:
                state = self.link[state]
            if end >= window_size:
                yield state

    def _extend(self, state: int, word: int) -> int:
        new_state = self._new_state({}, ROOT, self.longest[state] + 1)
        while state != -1 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state != -1:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning the target if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state != -1 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _new_state(self, edges: dict[int, int], link: int, longest: int) -> int:
        self.moves.append(edges)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.link) - 1


def _pack_state_pairs(pairs_by_state: Iterator) -> tuple[array, array, array]:
    """Pack each state's sorted pairs into CSR-style arrays: offsets, first elements and second elements."""
    sizes, flattened = [], array("i")
    for pairs in pairs_by_state:
        sizes.append(len(pairs))
        flattened.extend(chain.from_iterable(sorted(pairs)))
    return array("i", accumulate(sizes, initial=0)), flattened[0::2], flattened[1::2]
