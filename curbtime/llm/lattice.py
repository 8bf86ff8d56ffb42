"""Batch Viterbi segmentation that reuses computation across common word prefixes.

The best path to a position depends only on the preceding characters. Sorted order visits the leaves
of the words' trie from left to right, so a stack of forward scores traverses the trie depth first
and scores each node once.

For a unigram model, the best path has the highest sum of piece scores. The same search supports
BPE: a segmentation matches the BPE output if and only if every pair of adjacent pieces stays
separate when encoded in isolation (Berglund and van der Merwe, 2023). Disallowing all other
transitions leaves exactly one path.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import cache

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


class Lattice:
    """Segments words using a model's piece scores, caching transitions and merge sequences."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool) -> None:
        self._scores, self._by_merges = scores, by_merges
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._arrivals = cache(self._find_arrivals)
        self._merges = cache(self._replay_merges)

    def _replay_merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on a piece, returning each step's score and pre-merge first and last symbols."""
        symbols, steps = list(piece), []
        while True:
            pair_scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(pair_scores, default=-math.inf)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return steps
            idx = pair_scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that no BPE merge crosses the boundary between two pieces. Leftmost wins ties."""
        if not left:
            return True
        left_steps = iter(self._merges(left))
        right_steps = iter(self._merges(right))
        (left_score, _, left_symbol), (right_score, right_symbol, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            cross_score = self._scores.get(left_symbol + right_symbol)
            if (
                cross_score is not None
                and cross_score > left_score
                and cross_score >= right_score
            ):
                return False
            if left_score < right_score:
                right_score, right_symbol, _ = next(right_steps)
            elif left_score == -math.inf:
                return True
            else:
                left_score, _, left_symbol = next(left_steps)

    def _find_arrivals(self, text: str) -> tuple[str, list[tuple[int, str, float]]]:
        """Return the longest suffix of ``text`` that is a piece prefix, and the pieces ending it.

        Each piece includes its negated length, which is the stack index of its start position.
        """
        suffixes = [text[start:] for start in range(len(text))]
        pieces = [
            suffix for suffix in suffixes[:-1] if suffix in self._scores
        ] + suffixes[-1:]
        if self._by_merges:
            pieces = [piece for piece in pieces if self._merges(piece)[-1][1] == piece]
        active_suffix = next(
            (suffix for suffix in suffixes if suffix in self._prefixes), ""
        )
        return active_suffix, [
            (-len(p), p, self._scores.get(p, self._unknown_score)) for p in pieces
        ]

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. Any input order works, but sorting maximises reuse."""
        get_transitions = self._arrivals
        by_merges = self._by_merges
        is_valid_pair = cache(self._stay_apart)
        # One entry per character of the current prefix: (forward score, last piece, active suffix).
        stack, prev_word = [(0.0, "", "")], ""
        for word in sorted_words:
            prefix_len = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                prefix_len += 1
            del stack[prefix_len + 1 :]

            active_suffix = stack[-1][2]
            for next_char in word[prefix_len:]:
                active_suffix, candidates = get_transitions(active_suffix + next_char)
                best_score, best_piece = -math.inf, ""
                for start, piece, score in candidates:
                    prev_score, prev_piece, _ = stack[start]
                    if by_merges:
                        if is_valid_pair(prev_piece, piece):
                            best_score, best_piece = prev_score + score, piece
                            break
                    elif prev_score + score > best_score:
                        best_score, best_piece = prev_score + score, piece
                stack.append((best_score, best_piece, active_suffix))

            pieces, end, prev_word = [], len(word), word
            while end:
                pieces.append(piece := stack[end][1])
                end -= len(piece)
            pieces.reverse()
            yield pieces
