"""Subword segmentation with a Viterbi search that reuses work across common prefixes.

Processing words in sorted order is equivalent to a depth-first traversal of their trie. The traversal keeps one
lattice column per character of the current path. It backtracks to the prefix shared with the next word and
computes only the new columns.

A unigram model scores every piece and selects the highest-scoring path. In a BPE model the scores are merge
priorities instead, and the correct segmentation is the only one in which BPE reproduces every adjacent pair from
its concatenation. That is a constraint on transitions in the same lattice, so the same search reproduces the
model's output exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_PAIRS = 200_000


class Segmenter:
    """Segments words into vocabulary pieces. An out-of-vocabulary character becomes its own piece.

    `columns` counts the lattice columns computed, which equals the number of trie nodes visited.
    """

    def __init__(self, scores: Mapping[str, float], by_merging: bool):
        self._scores = scores
        self._by_merging = by_merging
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        # Proper suffixes of all pieces, used to stop the backward scan early.
        self._endings = {
            piece[start:] for piece in scores for start in range(1, len(piece))
        }
        self._neighbours: dict[tuple[str, str], bool] = {}
        self.columns = 0

    def split(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Yield (word, pieces) for each word, in sorted order."""
        # For each prefix of the current word, track the score and last piece of its best segmentation.
        best_scores = [0.0]
        last_pieces = [""]
        prev_word = ""
        for word in sorted(words):
            prefix_length = _common_prefix_length(prev_word, word)
            del best_scores[prefix_length + 1 :], last_pieces[prefix_length + 1 :]
            self._descend(word, best_scores, last_pieces)
            self.columns += len(word) - prefix_length
            pieces, end = [], len(word)
            while end:
                pieces.append(last_pieces[end])
                end -= len(last_pieces[end])
            prev_word = word
            yield word, pieces[::-1]

    def _descend(
        self, word: str, best_scores: list[float], last_pieces: list[str]
    ) -> None:
        """Append lattice columns for the remaining characters of the word."""
        scores = self._scores
        suffixes = self._endings
        is_unigram = not self._by_merging
        for end in range(len(best_scores), len(word) + 1):
            best_score, best_piece = -math.inf, ""
            start = end - 1
            piece = word[start]
            score = scores.get(piece, self._unknown_score)
            while True:
                if score is not None and (
                    is_unigram or self._may_follow(last_pieces[start], piece)
                ):
                    if best_scores[start] + score >= best_score:
                        best_score = best_scores[start] + score
                        best_piece = piece
                    if not is_unigram:
                        break
                if not start or piece not in suffixes:
                    break
                start -= 1
                piece = word[start:end]
                score = scores.get(piece)
            best_scores.append(best_score)
            last_pieces.append(best_piece)

    def _may_follow(self, prev_piece: str, piece: str) -> bool:
        """Check whether BPE reproduces this pair from its concatenation. `prev_piece` is empty at a word's start."""
        allowed = self._neighbours.get((prev_piece, piece))
        if allowed is None:
            if len(self._neighbours) >= _MAX_CACHED_PAIRS:
                self._neighbours.clear()
            allowed = self._merged(prev_piece + piece) == (
                [prev_piece, piece] if prev_piece else [piece]
            )
            self._neighbours[prev_piece, piece] = allowed
        return allowed

    def _merged(self, text: str) -> list[str]:
        """Apply BPE to a short text: repeatedly merge the highest-scoring adjacent pair, leftmost first on ties."""
        pieces, get_score = list(text), self._scores.get
        while len(pieces) > 1:
            pair_scores = [
                get_score(left + right, -math.inf)
                for left, right in zip(pieces, pieces[1:], strict=False)
            ]
            if max(pair_scores) == -math.inf:
                break
            merge_idx = pair_scores.index(max(pair_scores))
            pieces[merge_idx : merge_idx + 2] = [
                pieces[merge_idx] + pieces[merge_idx + 1]
            ]
        return pieces


def _common_prefix_length(left: str, right: str) -> int:
    length = 0
    for left_char, right_char in zip(left, right, strict=False):
        if left_char != right_char:
            break
        length += 1
    return length
