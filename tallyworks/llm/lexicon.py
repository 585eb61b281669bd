"""Fuzzy term lookup that runs each word's Levenshtein automaton over a trie of terms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np

NO_TERM = -1
STEM_WILDCARD = "*"
MAX_EDITS = 2
# Automaton states are stored as the bits of one machine word, which limits the length of a match.
MAX_TERM_LENGTH = 28


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance between a word and a term, or between a word's prefix and a stem.

    Short terms require an exact match because fuzzy matching would produce too many false positives.
    """
    length = len(term.removesuffix(STEM_WILDCARD))
    return 0 if length < 5 else 1 if length < 9 else MAX_EDITS


def find_stem_forms(terms: Sequence[str], words: Sequence[str]) -> dict[str, int]:
    """Map each non-term word to the index of its first matching stem, if it allows more edits than that stem."""
    term_ids = {term: term_id for term_id, term in enumerate(terms)}
    forms = {}
    for word in words:
        prefixes = (word[:length] + STEM_WILDCARD for length in range(1, len(word) + 1))
        stem_ids = [term_ids[prefix] for prefix in prefixes if prefix in term_ids]
        if (
            stem_ids
            and word not in term_ids
            and allowed_edits(word) > allowed_edits(terms[min(stem_ids)])
        ):
            forms[word] = min(stem_ids)
    return forms


@dataclass
class _TrieNode:
    """A trie node. `term` and `stem` index the entries ending here; `edits` is the subtree's largest edit limit."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: int = NO_TERM
    stem: int = NO_TERM
    edits: int = 0


class Lexicon:
    """A trie of distinct terms, each of at most MAX_TERM_LENGTH characters. A term like `fool*` is a stem.

    `forms` maps alternative spellings to term indices. Each form has its own edit distance limit.
    """

    def __init__(self, terms: Sequence[str], forms: Mapping[str, int] | None = None):
        forms = forms or {}
        self._spellings = [*terms, *forms]
        self._term_of = np.array([*range(len(terms)), *forms.values(), NO_TERM])
        self._root = _TrieNode()
        for spelling_id, term in enumerate(self._spellings):
            chars = term.removesuffix(STEM_WILDCARD)
            if not 0 < len(chars) <= MAX_TERM_LENGTH:
                raise ValueError(
                    f"a term must have 1 to {MAX_TERM_LENGTH} characters: {term!r}"
                )
            node = self._root
            for char in chars:
                node = node.children.setdefault(char, _TrieNode())
                node.edits = max(node.edits, allowed_edits(term))
            if chars == term:
                node.term = spelling_id
            else:
                node.stem = spelling_id

    def nearest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term within that term's edit limit (or NO_TERM) and its edit distance.

        Ties go to the earlier term. The automata of all words traverse the trie together, and each is pruned from
        a branch once it has no active states. Bit i of `states[e]` is set if the word's first i characters are
        within e edits of the current trie path.
        """
        best_ids = np.full(len(words), NO_TERM)
        best_distances = np.full(len(words), MAX_EDITS + 1)
        automata = _LevenshteinAutomata(words)
        initial_states = np.array(
            [[2 ** (e + 1) - 1] for e in range(MAX_EDITS + 1)], np.uint32
        )

        def update_best_matches(
            spelling_id: int, indices: np.ndarray, distances: np.ndarray
        ) -> None:
            is_better = (distances < best_distances[indices]) | (
                distances == best_distances[indices]
            ) & (spelling_id < best_ids[indices])
            update_mask = is_better & (
                distances <= allowed_edits(self._spellings[spelling_id])
            )
            best_ids[indices[update_mask]], best_distances[indices[update_mask]] = (
                spelling_id,
                distances[update_mask],
            )

        stack = [
            (
                self._root,
                automata.short,
                initial_states.repeat(len(automata.short), axis=1),
            )
        ]
        while stack:
            node, active_indices, states = stack.pop()
            if node.term != NO_TERM:
                update_best_matches(
                    node.term,
                    active_indices,
                    np.count_nonzero(
                        states & automata.accepting[active_indices] == 0, axis=0
                    ),
                )
            if node.stem != NO_TERM:
                update_best_matches(
                    node.stem, active_indices, np.count_nonzero(states == 0, axis=0)
                )
            for char, child in node.children.items():
                next_states = automata.step(
                    active_indices, states[: child.edits + 1], char
                )
                still_active = np.flatnonzero(next_states[-1])
                if len(still_active):
                    stack.append(
                        (
                            child,
                            active_indices[still_active],
                            next_states.take(still_active, axis=1),
                        )
                    )
        return self._term_of[best_ids], best_distances


class _LevenshteinAutomata:
    """Bit-parallel Levenshtein automata for a batch of words. `short` indexes those short enough to match a term."""

    def __init__(self, words: Sequence[str]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.short = np.flatnonzero(lengths <= MAX_TERM_LENGTH + MAX_EDITS)
        self.accepting = (1 << np.minimum(lengths, 31)).astype(np.uint32)
        self._characters = np.array(words, "<U32").view("<u4").reshape(len(words), 32)
        self._places: dict[str, np.ndarray] = {}

    def step(
        self, active_indices: np.ndarray, states: np.ndarray, char: str
    ) -> np.ndarray:
        """Advance the states by one term character, allowing a match, insertion, substitution or deletion."""
        if char not in self._places:
            self._places[char] = np.packbits(
                self._characters == ord(char), bitorder="little"
            ).view("<u4")
        next_states = (states & self._places[char].take(active_indices)) << 1
        for edits in range(1, len(states)):
            next_states[edits] |= (
                states[edits - 1] | (states[edits - 1] | next_states[edits - 1]) << 1
            )
        return next_states
