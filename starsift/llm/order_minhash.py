"""Order MinHash sketches and banded alignment for texts represented as k-mer sequences (shingles of k words).

The sketch follows Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance" (2019).
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import xxhash

# Odd bit-mixing constant: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CELLS_PER_BATCH = 2**16
_FIRST_MARGIN, _MARGIN_GROWTH = 128, 8
# Prevents floating-point error from rejecting a similarity exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class OrderMinHash:
    """Sketches and compares texts for near-duplicate detection.

    Two texts match if ``1 - edit_distance / max_length``, measured in k-mers, is at least ``threshold``.

    Each text gets ``sketches`` keys, each built from the first ``minima`` k-mers under a random permutation. Texts at
    the threshold share two thirds of their k-mers and, with the defaults, share a key about 99.9% of the time. For long
    texts with a k-mer Jaccard index of 0.8 and the same k-mer order, the false-negative rate is about 1e-7.

    The fewer k-mers a text has, the more likely its minima are to include an edited one. Texts with at most
    ``short_kmers`` k-mers therefore use one fewer minimum, keeping recall at the threshold similar across lengths.
    """

    kmer_words: int = 5
    threshold: float = 0.8
    minima: int = 4
    sketches: int = 32
    seed: int = 0
    short_kmers: int = 40

    def kmers(self, text: str) -> np.ndarray:
        """Return the lower-cased text's k-mer hashes in order. A text shorter than ``kmer_words`` gives one k-mer."""
        words = text.lower().encode().split()
        word_hashes = np.zeros(max(len(words), self.kmer_words), np.uint64)
        word_hashes[: len(words)] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        n_kmers = len(word_hashes) - self.kmer_words + 1
        kmers = word_hashes[:n_kmers].copy()
        for offset in range(1, self.kmer_words):
            kmers *= _HASH_MULTIPLIER
            kmers += word_hashes[offset : offset + n_kmers]
        return kmers

    def sketch(self, text: str) -> np.ndarray:
        """Compute LSH keys by hashing each permutation's lowest-ranked occurrence-labelled k-mers in text order."""
        kmers = hash_kmer_occurrences(self.kmers(text))
        positions = np.empty((self.sketches, min(self.minima, len(kmers))), np.intp)
        batch_size = max(_CELLS_PER_BATCH // len(kmers), 1)
        for start in range(0, self.sketches, batch_size):
            ranks = self._orders[start : start + batch_size, None] * kmers
            row_indices = np.arange(len(ranks))
            for min_positions in positions[start : start + batch_size].T:
                min_positions[:] = ranks.argmin(axis=1)
                ranks[row_indices, min_positions] = 2**64 - 1
        samples = (
            kmers[np.sort(positions[:, :size], axis=1)]
            for size in self._sample_sizes(len(kmers))
        )
        return np.concatenate([self._keys(sample) for sample in samples])

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two k-mer sequences meet the similarity threshold."""
        max_edits = int(
            (1 - self.threshold) * max(len(left), len(right)) + ROUNDING_TOLERANCE
        )
        return is_within_edit_distance(left, right, max_edits)

    def _sample_sizes(self, n_kmers: int) -> list[int]:
        """Return the numbers of minima per key. A short text that could match a long one uses both sizes."""
        if n_kmers > self.short_kmers or self.minima == 1:
            return [self.minima]
        return (
            [self.minima - 1, self.minima]
            if n_kmers > self.threshold * self.short_kmers
            else [self.minima - 1]
        )

    def _keys(self, samples: np.ndarray) -> np.ndarray:
        keys = self._orders
        for kmers in samples.T:
            keys = keys * _HASH_MULTIPLIER + kmers
        return keys.view(np.int64)

    @functools.cached_property
    def _orders(self) -> np.ndarray:
        return np.array(
            [
                xxhash.xxh3_64_intdigest(b"%d" % n, self.seed) | 1
                for n in range(self.sketches)
            ],
            np.uint64,
        )


def hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer with its occurrence index, so that repeated k-mers count as distinct elements."""
    order = kmers.argsort()
    is_repeat = kmers[order[1:]] == kmers[order[:-1]]
    hashes = kmers.copy()
    if is_repeat.any():
        indices = np.arange(1, len(kmers), dtype=np.uint64)
        occurrences = indices - np.maximum.accumulate(np.where(is_repeat, 0, indices))
        hashes[kmers.argsort(kind="stable")[1:]] += occurrences * _HASH_MULTIPLIER
    for _ in range(2):
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    Most pairs are decided by an upper bound (the cost of a single-gap alignment) or a lower bound (the number of
    symbols in the longer sequence with no counterpart in the shorter). The rest use banded alignment, widening the
    band until an alignment is found or it covers every diagonal reachable within ``max_edits``.
    """
    short, long = sorted((left, right), key=len)
    gap = len(long) - len(short)
    if gap > max_edits:
        return False
    prefix_diffs = short != long[: len(short)]
    suffix_diffs = short != long[gap:]
    if (
        gap
        + suffix_diffs.sum()
        + (prefix_diffs.cumsum() - suffix_diffs.cumsum()).min(initial=0)
        <= max_edits
    ):
        return True
    if (
        len(long)
        - len(
            np.intersect1d(
                hash_kmer_occurrences(short),
                hash_kmer_occurrences(long),
                assume_unique=True,
            )
        )
        > max_edits
    ):
        return False
    margin = _FIRST_MARGIN
    max_margin = (max_edits - gap) // 2
    while _banded_edit_distance(short, long, min(margin, max_margin)) > max_edits:
        if margin >= max_margin:
            return False
        margin *= _MARGIN_GROWTH
    return True


def _banded_edit_distance(short: np.ndarray, long: np.ndarray, margin: int) -> int:
    """Return the minimum alignment cost in a band extending ``margin`` beyond the start and end diagonals.

    The dynamic programming row stores each diagonal's cost minus its offset. This makes insertions zero-cost, so a
    running minimum applies them all in one vectorised step.
    """
    gap = len(long) - len(short)
    width, infinity = gap + 2 * margin + 1, 2**30
    padded = np.concatenate(
        [np.zeros(margin, long.dtype), long, np.zeros(margin + 1, long.dtype)]
    )
    row = np.full(width + 1, infinity, np.int32)
    row[margin:width] = 0
    band, next_diagonals = row[:width], row[1:]
    for position, symbol in enumerate(short):
        costs = np.minimum(
            band + (padded[position : position + width] != symbol), next_diagonals + 2
        )
        np.minimum.accumulate(costs, out=band)
    return int(band[margin + gap]) + gap
