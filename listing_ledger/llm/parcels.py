"""Batched lookups of a corpus's words or n-grams in a distributed table.

Shuffling one row per word is too expensive, so the corpus is stored in *blocks* of a few megabytes, one row per
block. A block's distinct keys are partitioned by *shard* (a hash range) into one compressed payload per shard,
held in the ``parcel`` column. Each shard receives its keys from all blocks and responds to each request in key
order, so responses carry neither keys nor positions, and the blocks are not shuffled for lookups. Each key is sent
once per block regardless of its frequency.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from listing_ledger.llm.batches import split_batches
from listing_ledger.llm.groups import get_shuffle_partitions
from listing_ledger.llm.ragged import run_bounds
from listing_ledger.llm.workspace import MAX_BUCKETS, Workspace
from listing_ledger.operators.frames import ensure_parallelism

BLOCK_BYTES = 8 << 20
MESSAGE_SCHEMA = "block bigint, shard int, parcel binary"


def store_blocks(
    workspace: Workspace, texts: DataFrame, build_columns, schema: str
) -> DataFrame:
    """Store a bucketed table with one row per ``block``. ``build_columns`` maps a batch to single-value columns."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            split_batches(batches, BLOCK_BYTES), first_block_id
        ):
            yield pa.record_batch({"block": [block_id], **build_columns(batch)})

    texts = ensure_parallelism(texts)
    num_buckets = min(max(2 * texts.rdd.getNumPartitions(), 1), MAX_BUCKETS)
    return workspace.store_bucketed(
        texts.mapInArrow(build_blocks, f"block bigint, {schema}"), "block", num_buckets
    )


def choose_num_shards(blocks: DataFrame, keys: str, keys_per_shard: int) -> int:
    """Return a shard count that bounds shard size and uses all cores. ``keys`` is the per-block key count column."""
    total_keys = blocks.agg(zeroifnull(F.sum(keys))).first()[0]
    return max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        total_keys // keys_per_shard + 1,
    )


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition hashes into shard ids. Sorted hashes produce sorted shard ids."""
    return ((hashes >> 32) * np.uint64(shards) >> 32).astype(np.min_scalar_type(shards))


def shard_slices(sorted_shards: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Return each distinct shard id with the slice it occupies in ``sorted_shards``."""
    bounds = run_bounds(sorted_shards)
    return zip(
        sorted_shards[bounds[:-1]].tolist(),
        map(slice, bounds.tolist(), bounds[1:].tolist()),
    )


def build_shard_messages(block: int, payloads: dict[int, bytes]) -> pa.RecordBatch:
    """Build one message row per shard from a block's payloads."""
    return pa.record_batch(
        {
            "block": np.full(len(payloads), block),
            "shard": pa.array(payloads.keys(), pa.int32()),
            "parcel": pa.array(payloads.values(), pa.binary()),
        }
    )


def group_messages_by_shard(messages: DataFrame, shards: int) -> GroupedData:
    """Group messages by shard. If shards far outnumber the session's partitions, each task handles several."""
    num_partitions = min(
        shards,
        4
        * max(
            get_shuffle_partitions(messages),
            messages.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    return messages.repartitionById(num_partitions, "shard").groupBy("shard")


def build_responses(requests: pa.Table, payloads: list[bytes]) -> pa.Table:
    """Build one response row per request, keyed by the requesting block."""
    return pa.table(
        {"block": requests["block"], "shard": requests["shard"], "parcel": payloads}
    )


def cogroup_by_block(blocks: DataFrame, responses: DataFrame) -> PandasCogroupedOps:
    """Cogroup each block with its responses."""
    return blocks.groupBy("block").cogroup(responses.groupBy("block"))


def get_ordered_responses(responses: pa.Table) -> list[bytes]:
    """Return a block's response payloads sorted by shard, which matches the order of its keys."""
    return responses.sort_by("shard")["parcel"].to_pylist()


def pack_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle non-negative integers (all first bytes, then all second bytes, etc.) and compress with zstd."""
    downcast = values.astype(
        np.min_scalar_type(values.max(initial=0)).newbyteorder("<"), order="C"
    )
    return bytes([downcast.itemsize]) + zstandard.compress(
        downcast.reshape(-1, 1).view(np.uint8).T.tobytes(), 1
    )


def unpack_ints(packed: bytes, dtype=np.int64) -> np.ndarray:
    """Decode the output of :func:`pack_ints` into a one-dimensional array."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return (
        np.stack(list(byte_planes), axis=1).view(f"<u{packed[0]}").ravel().astype(dtype)
    )
