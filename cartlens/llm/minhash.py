"""Word shingles and signatures, based on Li and König, "b-Bit Minwise Hashing" (2010)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.llm.tokens import ascii_lowered, splitmix64, split_words

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and the MinHash LSH signature layout derived from them.

    Two texts are near duplicates if the Jaccard similarity of their `shingle_words`-word shingle
    sets is at least `threshold`. For a pair exactly at the threshold, LSH banding and the estimate
    filter each have a false negative rate of at most `miss_rate`; both rates fall steeply as
    similarity rises. `bits` is the number of low bits kept from each MinHash value.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bits: int = 2
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                "threshold and miss_rate must lie strictly between 0 and 1"
            )
        if self.bits not in (1, 2, 4, 8) or min(self.shingle_words, self.band_rows) < 1:
            raise ValueError(
                "bits must be 1, 2, 4 or 8; shingle_words and band_rows at least 1"
            )

    @cached_property
    def bands(self) -> int:
        """The minimum number of LSH bands for a false negative rate of at most `miss_rate`."""
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_rows))
        )

    @cached_property
    def minima(self) -> int:
        """The number of MinHash values needed for all bands, rounded up to a multiple of 64."""
        return 64 * math.ceil(self.bands * self.band_rows / 64)

    @cached_property
    def least_estimate(self) -> float:
        """The estimate cutoff that rejects at most `miss_rate` of pairs at the threshold."""
        p_match = self.threshold + (1 - self.threshold) / 2**self.bits
        n = self.minima
        n_matches = np.arange(n + 1)
        log_comb = np.array([math.log(math.comb(n, k)) for k in range(n + 1)])
        pmf = np.exp(
            log_comb
            + n_matches * math.log(p_match)
            + (n - n_matches) * math.log1p(-p_match)
        )
        min_matches = int(np.searchsorted(np.cumsum(pmf), self.miss_rate))
        return self._corrected(n - min_matches + 0.5)

    def shingle_sets(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than the shingle width yields one shingle; a text with no words yields none.
        """
        words, counts = split_words(texts, ascii_lowered())
        width = self.shingle_words
        text_indices = np.arange(len(texts))
        # Zero-pad each text so that short texts still fill one shingle.
        padded = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words)) + width * np.repeat(text_indices, counts)] = (
            words.hashes()[0]
        )
        shingles = _hash_rows(np.lib.stride_tricks.sliding_window_view(padded, width))
        starts = np.cumsum(counts) - counts + width * text_indices
        ends = starts + np.maximum(counts - width + 1, np.minimum(counts, 1))
        return [
            _sorted_distinct(shingles[start:end]) for start, end in zip(starts, ends)
        ]

    def sketch(
        self, shingle_sets: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed signatures and per-band bucket keys, one row per shingle set.

        Bucket keys hash the full MinHash values: using only a few bits per row would make
        unrelated texts collide in a large corpus.
        """
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
        hashes = np.concatenate(shingle_sets).astype(np.uint32) | 1
        min_hashes = np.zeros((len(shingle_sets), self.minima), np.uint64)
        min_hashes[sizes > 0] = np.transpose(
            [
                np.minimum.reduceat(hashes * multiplier, offsets)
                for multiplier in self._permutations
            ]
        )
        # Rehash, because a product's low bits depend only on the low bits of its factors.
        min_hashes = splitmix64(min_hashes)

        low_bits = (min_hashes & (2**self.bits - 1)).reshape(
            len(shingle_sets), -1, 64 // self.bits
        )
        signatures = np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype="u8"), axis=2
        )
        banded = min_hashes[:, : self.bands * self.band_rows].reshape(
            len(shingle_sets), self.bands, -1
        )
        return signatures.view(np.int64), _hash_rows(banded).view(np.int64)

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity from two packed signatures."""

        def count_mismatches(x: Column, y: Column) -> Column:
            lanes = diff_bits = x.bitwiseXOR(y)
            for shift in range(1, self.bits):
                lanes = lanes.bitwiseOR(F.shiftrightunsigned(diff_bits, shift))
            return F.bit_count(lanes.bitwiseAND(F.lit(self._lowest_bits).cast("long")))

        return self._corrected(
            F.reduce(F.zip_with(left, right, count_mismatches), F.lit(0), _add)
        )

    def estimate_many(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between one signature and each row of `others`."""
        lanes = diff_bits = (others ^ signature).view(np.uint64)
        for shift in range(1, self.bits):
            lanes = lanes | diff_bits >> shift
        mask = np.int64(self._lowest_bits).view(np.uint64)
        return self._corrected(np.bitwise_count(lanes & mask).sum(axis=1))

    def may_link(self, estimate, left_size, right_size):
        """Check whether a pair passes the estimate and size filters. Accepts columns or arrays."""
        return (
            (estimate >= self.least_estimate)
            & self.links(left_size, left_size, right_size)
            & self.links(right_size, left_size, right_size)
        )

    def links(self, overlap, left_size, right_size):
        """Check whether Jaccard similarity meets the threshold, using exact integer arithmetic."""
        numerator, denominator = self._ratio
        return overlap * denominator >= (left_size + right_size - overlap) * numerator

    def _corrected(self, n_mismatches):
        """Return the fraction of matching MinHash values, corrected for random b-bit collisions."""
        p_collision = 0.5**self.bits
        return (1 - n_mismatches / self.minima - p_collision) / (1 - p_collision)

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @cached_property
    def _lowest_bits(self) -> int:
        """A signed 64-bit mask selecting the lowest bit of each packed MinHash value."""
        return (
            -1 if self.bits == 1 else sum(1 << bit for bit in range(0, 64, self.bits))
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each of which permutes the odd 32-bit integers."""
        seeds = np.arange(1, self.minima + 1, dtype=np.uint64) + np.uint64(
            self.seed << 32
        )
        return splitmix64(seeds).astype(np.uint32) | 1


def _add(total: Column, value: Column) -> Column:
    return total + value


def _hash_rows(hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence of hashes along the last axis into a single hash."""
    combined = hashes[..., 0]
    for position in range(1, hashes.shape[-1]):
        combined = combined * _ODD_MULTIPLIER + hashes[..., position]
    return splitmix64(combined)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
