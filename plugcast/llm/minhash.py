"""Shingling, MinHash signatures and in-memory near-duplicate search over a few hundred texts."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHashSimilarity:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Signatures are used only to select candidate pairs. The false negative rate is below ``miss_rate``
    for pairs exactly at the threshold, and much lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.min_matches < 1:
            raise ValueError(
                f"{self.coordinates} coordinates cannot find a similarity of {self.percent}%"
            )

    @cached_property
    def min_matches(self) -> int:
        """The highest threshold on matching coordinates that satisfies ``miss_rate``, from the binomial CDF."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_rate for probability in cdf)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One odd multiplier per coordinate; multiplying by an odd number permutes the 64-bit hashes."""
        return np.uint64(
            [
                [xxhash.xxh3_64_intdigest(b"", seed) | 1]
                for seed in range(self.coordinates)
            ]
        )

    def shingles(self, text: str | None) -> np.ndarray:
        """Return the sorted 64-bit hashes of the text's distinct shingles.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
        ``shingle_words`` words produces one shingle, and a text with no words produces none.
        """
        words = (text or "").encode().lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.shingle_words, len(words) or 1)
        shingles = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            shingles = (
                shingles ^ hashes[offset : offset + len(shingles)]
            ) * _HASH_MULTIPLIER
            shingles ^= shingles >> 29
        shingles.sort()
        return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty shingle set: its minimum under each permutation."""
        batches = (
            shingles[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE)
        )
        return np.min(
            [(self._multipliers * batch).min(axis=1) for batch in batches], axis=0
        ).view(np.int64)

    def links(
        self,
        texts: Sequence[str],
        groups: np.ndarray,
        prefixes: Sequence[list[int]],
        is_indexed: Sequence[bool],
    ) -> Iterator[tuple[int, int]]:
        """Merge the ``groups`` of similar texts and return (old id, lowest merged id) for each changed group.

        Each text probes an inverted index of the earlier texts flagged in ``is_indexed``. Only the posting
        lists of its prefix coordinates are merged. The other, longer lists are skipped, and their collisions
        are counted from the candidates' signatures instead. Candidates already in its group are also skipped.
        """
        shingle_sets = [self.shingles(text) for text in texts]
        signatures = np.stack([self.signature(shingles) for shingles in shingle_sets])
        labels = groups.copy()
        postings = defaultdict(list)
        probed_coordinates = set().union(*prefixes)
        for i, signature in enumerate(signatures.tolist()):
            candidates = np.fromiter(
                set().union(*(postings[c, signature[c]] for c in prefixes[i])), np.intp
            )
            collisions = (signatures[candidates] == signatures[i]).sum(axis=1)
            candidates = candidates[
                np.argsort(-collisions)[
                    : np.count_nonzero(collisions >= self.min_matches)
                ]
            ]
            batch_size = 1
            while len(candidates := candidates[labels[candidates] != labels[i]]):
                batch, candidates, batch_size = (
                    candidates[:batch_size],
                    candidates[batch_size:],
                    4 * batch_size,
                )
                for j in batch[
                    self._confirm(shingle_sets[i], [shingle_sets[j] for j in batch])
                ]:
                    labels[labels == max(labels[i], labels[j])] = min(
                        labels[i], labels[j]
                    )
            for c in probed_coordinates if is_indexed[i] else ():
                postings[c, signature[c]].append(i)
        return (
            (old, new)
            for old, new in set(zip(groups.tolist(), labels.tolist()))
            if old != new
        )

    def _confirm(
        self, shingles: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the candidates whose exact Jaccard similarity to ``shingles`` meets the threshold."""
        sizes = np.array([len(candidate) for candidate in candidates])
        flattened = np.concatenate(candidates)
        is_common = (
            shingles.take(shingles.searchsorted(flattened), mode="clip") == flattened
        )
        intersection_sizes = np.add.reduceat(
            is_common, sizes.cumsum() - sizes, dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(shingles) + sizes - intersection_sizes
        )
