"""Brute-force reference implementations that share no code with the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from functools import cache
from itertools import combinations

import numpy as np

type Texts = Mapping[int, str | None]


def find_nearest_neighbours(
    vectors: Mapping[int, list], query_ids: Iterable[int], k: int
) -> dict[int, list]:
    """Return each query's top ``k`` neighbours by inner product as ``(vec_id, score)``."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), float)
    neighbours = {}
    for query_id in query_ids:
        scores = zip(
            ids, (matrix * np.array(vectors[query_id], float)).sum(axis=1), strict=True
        )
        candidates = [pair for pair in scores if pair[0] != query_id]
        neighbours[query_id] = sorted(candidates, key=lambda pair: (-pair[1], pair[0]))[
            :k
        ]
    return neighbours


def find_repeated_bytes(texts: Texts, min_bytes: int) -> dict[int, np.ndarray]:
    """Return a mask per text of the bytes covered by a repeated window of ``min_bytes``."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        b[i : i + min_bytes]
        for b in encoded.values()
        for i in range(len(b) - min_bytes + 1)
    )
    masks = {doc_id: np.zeros(len(data), bool) for doc_id, data in encoded.items()}
    for doc_id, data in encoded.items():
        for i in range(len(data) - min_bytes + 1):
            if counts[data[i : i + min_bytes]] > 1:
                masks[doc_id][i : i + min_bytes] = True
    return masks


def cluster_near_duplicates(texts: Texts, threshold: float = 0.8) -> dict[int, int]:
    """Map each id to the smallest id in its cluster, by all-pairs weighted Jaccard similarity."""
    bags = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        bags[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    clusters = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = sum(
            min(bags[left][s], bags[right][s]) for s in bags[left].keys() & bags[right]
        )
        if overlap / (bags[left].total() + bags[right].total() - overlap) >= threshold:
            low, high = sorted((clusters[left], clusters[right]))
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return clusters


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each email, IP address, card number and phone number."""

    def digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(numbers: list[int]) -> bool:
        weighted = [number * (1 + i % 2) for i, number in enumerate(reversed(numbers))]
        return sum(number - 9 * (number > 9) for number in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 13 <= len(digits(s)) <= 19 and passes_luhn(digits(s)),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def tokens(text: str | None) -> list[bytes]:
    """Split a text into ASCII-lowercased words and append an end token no word can equal."""
    return [*(text or "").encode().lower().split(), b" end"]


class KatzBackoffModel:
    """In-memory reference implementation of a Katz backoff n-gram model."""

    def __init__(self, texts: Iterable[str | None], order: int) -> None:
        self.order = order
        self.after = defaultdict(Counter)
        for history, word in (ngram for text in texts for ngram in self._events(text)):
            for start in range(order):
                self.after[history[start:]][word] += 1
        self.shares = [self._good_turing(length) for length in range(order)]
        self._context = cache(self._weigh)

    def _events(self, text: str | None) -> list[tuple[tuple, bytes]]:
        padded = [b" start"] * (self.order - 1) + tokens(text)
        ends = range(self.order - 1, len(padded))
        return [(tuple(padded[i - self.order + 1 : i]), padded[i]) for i in ends]

    def _good_turing(self, length: int) -> dict[int, float]:
        n = Counter(
            c
            for h, freqs in self.after.items()
            if len(h) == length
            for c in freqs.values()
        )
        for k in (5, 4, 3, 2):
            counts = range(1, k + 1)
            if (
                all(n[r] for r in counts)
                and (correction := (k + 1) * n[k + 1] / n[1]) < 1
            ):
                discounts = {
                    r: ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (1 - correction)
                    for r in counts
                }
                if all(0 < discount <= 1 for discount in discounts.values()):
                    return discounts
        return {1: 0.5}

    def _weigh(self, history: tuple) -> tuple[dict[bytes, float], float]:
        counts = self.after[history]
        discounts = self.shares[len(history)]
        total = counts.total() + all(
            discounts.get(count, 1) == 1 for count in counts.values()
        )
        probs = {
            word: count * discounts.get(count, 1) / total
            for word, count in counts.items()
        }
        lower_order_mass = (
            math.fsum(self.probability(history[1:], word) for word in probs)
            if history
            else 0
        )
        return probs, (1 - math.fsum(probs.values())) / (1 - lower_order_mass)

    def probability(self, history: tuple, word: bytes) -> float:
        """Return the conditional probability of ``word`` given ``history``."""
        probs, backoff_weight = self._context(history)
        return probs.get(word) or backoff_weight * (
            self.probability(history[1:], word) if history else 1
        )

    def score(self, text: str | None) -> float:
        """Return the log10 probability of a text."""
        return sum(math.log10(self.probability(*ngram)) for ngram in self._events(text))
