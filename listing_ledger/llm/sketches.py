"""MinHash signatures of word shingles: LSH bands to generate candidates and odd sketches to estimate similarity.

See Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches" (2014).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from listing_ledger.llm.batches import matrix_to_binary, to_list_array, split_batches
from listing_ledger.llm.hashing import (
    GOLDEN_GAMMA,
    hash_grams,
    hash_runs,
    mix64,
    split_words,
)
from listing_ledger.llm.ragged import lengths_to_bounds, concat_ranges, segment_sums

SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, odd binary"
)

# Maximum probability that a pair exactly at the threshold shares no LSH band.
_MAX_FALSE_NEGATIVE_RATE = 1e-5
# A pair is pruned only if its estimated similarity is this many standard deviations below the threshold.
_NUM_STD_DEVS = 6


def shingle_set(text: bytes, size: int) -> set[bytes]:
    """Return the distinct lowercase shingles of ``size`` words. Shorter text yields one, or none if it has no words."""
    words = text.lower().split()
    return set(
        map(
            b" ".join, zip(*(words[offset:] for offset in range(min(size, len(words)))))
        )
    )


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches to find text pairs whose :func:`shingle_set` Jaccard similarity is at least ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5
    samples: int = 256
    odd_bits: int = 512
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.odd_bits % 64:
            raise ValueError(
                "threshold must lie in (0, 1], and odd_bits be a multiple of 64"
            )

    @property
    def band_size(self) -> int:
        """The largest number of samples per band that meets the false negative limit at the threshold."""
        sizes = range(self.samples, 0, -1)
        return next(
            (
                n
                for n in sizes
                if (1 - self.threshold**n) ** (self.samples // n)
                <= _MAX_FALSE_NEGATIVE_RATE
            ),
            1,
        )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a :data:`SKETCH_SCHEMA` row for each text that has words. Equal digests mean equal shingle sets."""
        for batch in split_batches(batches):
            row_indices, shingles, bounds = self._shingle_hashes(batch["text"])
            if len(row_indices):
                signatures = self._min_hashes(shingles, bounds)
                bands = self._bands(signatures)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_indices),
                        "n_shingles": np.diff(bounds),
                        "digest": [
                            xxhash.xxh3_128_digest(doc_shingles)
                            for doc_shingles in np.split(shingles, bounds[1:-1])
                        ],
                        "bands": to_list_array(
                            bands.ravel(),
                            np.arange(len(row_indices) + 1) * bands.shape[1],
                        ),
                        "odd": matrix_to_binary(self._odd_sketches(signatures)),
                    }
                )

    def similarities(self, odd_sketches: np.ndarray) -> np.ndarray:
        """Estimate pairwise similarities from odd sketches, given as rows of 64-bit words.

        Samples shared by two texts cancel in the XOR, so its popcount depends only on the few that differ.
        """
        hamming_distances = np.zeros((len(odd_sketches), len(odd_sketches)), np.int32)
        for word in odd_sketches.T:
            hamming_distances += np.bitwise_count(word[:, None] ^ word)
        parity_bias = np.maximum(
            1 - 2 * np.arange(self.odd_bits + 1) / self.odd_bits, 1e-9
        )
        return np.maximum(
            1 + self.odd_bits / (4 * self.samples) * np.log(parity_bias), 0
        )[hamming_distances]

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity worth verifying, allowing for MinHash and odd sketch variance."""
        load_factor = 2 * self.samples * (1 - self.threshold) / self.odd_bits
        minhash_variance = self.threshold * (1 - self.threshold) / self.samples
        sketch_variance = (
            self.odd_bits
            * (math.expm1(4 * load_factor) - 4 * load_factor)
            / (4 * self.samples) ** 2
        )
        return self.threshold - _NUM_STD_DEVS * math.sqrt(
            minhash_variance + sketch_variance
        )

    def _shingle_hashes(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of rows with words, their sorted distinct shingle hashes, and each row's bounds."""
        words = split_words(pc.ascii_lower(texts))
        size = self.shingle_words
        row_indices = np.flatnonzero(np.diff(words.bounds))
        hashes = words.hashes()
        starts = words.bounds[row_indices]
        lengths = np.diff(words.bounds)[row_indices]
        counts = np.maximum(lengths - size + 1, 1)
        is_short = lengths < size
        bounds = lengths_to_bounds(counts)
        shingles = hash_grams(
            np.pad(hashes, (0, size)), concat_ranges(starts, counts), size
        )
        shingles[bounds[:-1][is_short]] = hash_runs(
            hashes, starts[is_short], lengths[is_short]
        )
        for doc_shingles in np.split(shingles, bounds[1:-1]):
            doc_shingles.sort()
        is_distinct = shingles != np.roll(shingles, 1)
        is_distinct[bounds[:-1]] = True
        return (
            row_indices,
            shingles[is_distinct],
            lengths_to_bounds(segment_sums(is_distinct.astype(np.int64), bounds)),
        )

    def _min_hashes(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute each text's MinHash signature, hashing each minimum together with its permutation index."""
        # The shingles are already hashed, so multiplying by an odd number is a good enough permutation.
        values = (shingles >> 32).astype(np.uint32) | 1
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.samples, dtype=np.uint32
            )
            | 1
        )
        minima = np.stack(
            [
                np.minimum.reduceat(values * multiplier, bounds[:-1])
                for multiplier in multipliers
            ],
            axis=1,
        )
        return mix64(minima | np.arange(self.samples, dtype=np.uint64) << 32)

    def _bands(self, signatures: np.ndarray) -> np.ndarray:
        size = self.band_size
        grouped = signatures[:, : self.samples // size * size].reshape(
            len(signatures), -1, size
        )
        return (grouped.sum(axis=2) * GOLDEN_GAMMA).view(np.int64)

    def _odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Build a bitmap per text, with a bit set wherever an odd number of its samples hash to that position."""
        bit_indices = (signatures % self.odd_bits).astype(np.int64) + np.arange(
            len(signatures)
        )[:, None] * self.odd_bits
        parity = (
            np.bincount(bit_indices.ravel(), minlength=len(signatures) * self.odd_bits)
            & 1
        )
        return np.packbits(parity.reshape(len(signatures), -1), axis=1)
