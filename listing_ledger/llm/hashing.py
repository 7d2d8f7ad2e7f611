"""Vectorized 64-bit hashing of words, n-grams and word sequences for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listing_ledger.llm.batches import flatten_bytes
from listing_ledger.llm.ragged import (
    lengths_to_bounds,
    concat_ranges,
    segment_sums,
    true_runs,
)

# 2 ** 64 divided by the golden ratio: an odd multiplier that spreads small differences over the high bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """The words in a batch of texts, delimited by ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``j`` contains words ``bounds[j]`` to ``bounds[j + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_bytes(self.data, self.starts, self.ends)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace. The texts must be non-null."""
    empty_string = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    data, bounds = flatten_bytes(
        pc.binary_join_element_wise(texts, empty_string, newline)
    )
    starts, ends = true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded, little-endian uint64 at each byte offset, including ``len(data)``."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate((data, np.zeros(8, np.uint8))),
        strides=(1,),
    )


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice ``data[start:end]`` in 8-byte chunks."""
    chunks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    multi_chunk_idx = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[multi_chunk_idx] - 1) >> 3
    slice_idx = np.repeat(multi_chunk_idx, n_tail_chunks)
    offsets = concat_ranges(1, n_tail_chunks) << 3
    tail_chunks = (
        chunks[starts[slice_idx] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[slice_idx] - offsets, 8)]
    )
    hashes[multi_chunk_idx] += segment_sums(
        mix64(mix64(tail_chunks) + offsets.view(np.uint64)),
        lengths_to_bounds(n_tail_chunks),
    )
    return mix64(hashes)


def hash_grams(hashes: np.ndarray, starts: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram of ``ngram_size`` items at each offset in ``starts``."""
    ngram_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset:][starts]
    return mix64(ngram_hashes)


def hash_runs(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash variable-length runs of items. The result differs from :func:`hash_grams` for the same items."""
    positional_hashes = (
        hashes[concat_ranges(starts, lengths)]
        + concat_ranges(1, lengths).view(np.uint64) * GOLDEN_GAMMA
    )
    return segment_sums(mix64(positional_hashes), lengths_to_bounds(lengths))
