"""An incremental corpus index made of a logarithmic number of sparse suffix arrays.

The arrays are sampled by minimizers (Grabowski and Raniszewski, "Sampling the Suffix Array with Minimizers", 2015)
and organised in levels (Bentley and Saxe, "Decomposable Searching Problems", 1980).

A *window* is any ``min_length`` consecutive bytes of a document. Each window selects one suffix, based only on the
window's content, whose first ``depth`` bytes lie inside it. Identical windows therefore select suffixes that are
adjacent in an array sorted to that depth. Neighbouring windows usually select the same suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from listing_ledger.llm.batches import (
    matrix_to_binary,
    flatten_bytes,
    is_first_occurrence,
    split_batches,
)
from listing_ledger.llm.hashing import GOLDEN_GAMMA, LOW_BYTE_MASKS, sliding_uint64
from listing_ledger.llm.ragged import segment_ids_at, winnow
from listing_ledger.llm.workspace import Workspace
from listing_ledger.operators.frames import ensure_parallelism

# A suffix is selected by `windows` consecutive windows from byte offset `start`, and begins at `start + lead`.
LOCATION_COLUMNS = ["doc_id", "start", "windows", "lead"]

_SUFFIX_SCHEMA = "prefix binary, doc_id bigint, start int, windows int, lead int, first boolean, shared boolean"
_SAMPLED_BYTES = 4 << 20


@dataclass(frozen=True)
class SuffixSampler:
    """Samples suffixes so that no repeated substring of ``min_length`` bytes is missed."""

    min_length: int

    @property
    def depth(self) -> int:
        """The sort prefix length in bytes: short enough for a sparse sample, long enough to avoid chance matches."""
        return min(32, -(-self.min_length // 3))

    @property
    def choices(self) -> int:
        """The number of candidate suffixes per window."""
        return self.min_length - self.depth + 1

    def sample(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield sampled suffixes, flagging ``shared`` prefixes and ``first`` occurrences per batch of a few MB."""
        for batch in split_batches(batches, _SAMPLED_BYTES):
            data, bounds = flatten_bytes(batch["text"])
            hashes = sliding_uint64(data)[:-1] & LOW_BYTE_MASKS[min(self.depth, 8)]
            hashes *= GOLDEN_GAMMA
            hashes >>= 32
            suffix_offsets, starts, window_counts = winnow(
                hashes, bounds, self.min_length, self.choices
            )
            if len(suffix_offsets):
                rows = segment_ids_at(bounds, starts)
                prefixes = matrix_to_binary(
                    sliding_window_view(data, self.depth)[suffix_offsets]
                )
                encoded = prefixes.dictionary_encode()
                yield pa.record_batch(
                    {
                        "prefix": prefixes,
                        "doc_id": batch["doc_id"].take(rows),
                        "start": (starts - bounds[rows]).astype(np.int32),
                        "windows": window_counts.astype(np.int32),
                        "lead": (suffix_offsets - starts).astype(np.int32),
                        "first": is_first_occurrence(encoded),
                        "shared": np.bincount(encoded.indices)[encoded.indices] > 1,
                    }
                )


class _IndexLevel(NamedTuple):
    """A suffix array covering ``batches`` input batches, deduplicated by prefix."""

    batches: int
    suffixes: DataFrame
    space: Workspace


class SuffixIndex:
    """An index with levels of 1, 2, 4, ... batches, so each suffix is rewritten only O(log n) times.

    Each array is a table with ``shards`` sorted buckets, so scanning or merging two of them is a sort-merge join
    with no shuffle. The tables are deleted when the index is closed.
    """

    def __init__(self, sampler: SuffixSampler, shards: int):
        self.sampler, self.shards = sampler, shards
        self._levels: list[_IndexLevel] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        while self._levels:
            self._levels.pop().space.close()

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [level.batches for level in self._levels]

    def add(self, texts: DataFrame, output_workspace: Workspace) -> DataFrame:
        """Index a batch of ``doc_id`` and ``text``, and return the :data:`LOCATION_COLUMNS` of its matches.

        Matches are stored in ``output_workspace``. They are the batch's suffixes that share a prefix with any other
        seen so far, plus one counterpart per older level. Across all batches, every suffix with a shared prefix is
        reported at least once.
        """
        # Compaction is deferred until the next batch arrives, since only that batch's scans benefit from it.
        while (
            len(self._levels) > 1
            and self._levels[-2].batches == self._levels[-1].batches
        ):
            self._levels[-2:] = [self._merge(*self._levels[-2:])]
        workspace = Workspace()
        suffix_array = workspace.store_bucketed(
            self._suffix_array(texts), "prefix", self.shards
        )
        new_level = _IndexLevel(
            1,
            suffix_array.filter("first").select("prefix", *LOCATION_COLUMNS),
            workspace,
        )
        matches = [
            suffix_array.filter("shared").select(*LOCATION_COLUMNS),
            *(_find_prefix_matches(level, new_level) for level in self._levels),
        ]
        self._levels.append(new_level)
        return output_workspace.store(reduce(DataFrame.union, matches))

    def _suffix_array(self, texts: DataFrame) -> DataFrame:
        suffixes = ensure_parallelism(texts).mapInArrow(
            self.sampler.sample, _SUFFIX_SCHEMA
        )
        is_first = col("first")
        # Known duplicates need not be co-located, so salt them to keep a hot prefix from skewing one shard.
        salt = when(is_first, lit(b"")).otherwise(
            concat_ws(" ", "doc_id", "start").cast("binary")
        )
        sharded = suffixes.withColumn("prefix", concat("prefix", salt)).repartition(
            self.shards, "prefix"
        )
        prefix_window = Window.partitionBy("prefix").orderBy("doc_id", "start")
        has_previous = lag("start").over(prefix_window).isNotNull()
        has_next = lead("start").over(prefix_window).isNotNull()
        return sharded.withColumns(
            {
                "first": is_first & ~has_previous,
                "shared": col("shared") | has_previous | has_next,
            }
        )

    def _merge(self, older: _IndexLevel, newer: _IndexLevel) -> _IndexLevel:
        joined = _join_on_prefix(older, newer, "full").select(
            "prefix", coalesce("older", "newer").alias("place")
        )
        workspace = Workspace()
        merged = workspace.store_bucketed(
            joined.select("prefix", "place.*"), "prefix", self.shards
        )
        older.space.close()
        newer.space.close()
        return _IndexLevel(older.batches + newer.batches, merged, workspace)


def _find_prefix_matches(older: _IndexLevel, newer: _IndexLevel) -> DataFrame:
    return _join_on_prefix(older, newer, "inner").select(
        inline(array("older", "newer"))
    )


def _join_on_prefix(older: _IndexLevel, newer: _IndexLevel, how: str) -> DataFrame:
    left = older.suffixes.select("prefix", struct(*LOCATION_COLUMNS).alias("older"))
    return left.join(
        newer.suffixes.select("prefix", struct(*LOCATION_COLUMNS).alias("newer")).hint(
            "merge"
        ),
        "prefix",
        how,
    )
