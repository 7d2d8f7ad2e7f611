"""Tokenise a corpus using a lookup table of its distinct chunks.

Most subword tokenizers never produce a token that spans a word and the space before the next word. A text can
therefore be split into *chunks*, each a word with its leading spaces, and encoded by concatenating their token ids.
Each distinct chunk in the corpus is tokenised once, and its ids are joined back by position.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from listing_ledger.llm import parcels
from listing_ledger.llm.batches import (
    to_binary_array,
    flatten_bytes,
    column,
    is_first_occurrence,
    to_list_array,
    to_single_list_array,
)
from listing_ledger.llm.hashing import hash_bytes
from listing_ledger.llm.parcels import (
    MESSAGE_SCHEMA,
    build_responses,
    get_ordered_responses,
    pack_ints,
    build_shard_messages,
    assign_shards,
    shard_slices,
    unpack_ints,
)
from listing_ledger.llm.ragged import lengths_to_bounds, concat_ranges, run_bounds
from listing_ledger.llm.workspace import Workspace

Segmenter = Callable[[list[str]], Iterable[list[int]]]
PostProcessor = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

ENCODED_SCHEMA = "doc_id bigint, ids array<int>"

_BLOCK_SCHEMA = "doc_ids array<bigint>, lengths binary, positions binary, chunks binary, n_chunks bigint"
_CHUNKS_PER_SHARD = 500_000
_CHUNKS_PER_BATCH = 20_000
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


def encode_by_chunks(
    workspace: Workspace,
    texts: DataFrame,
    joiners: str,
    load_segmenter: Callable[[], Segmenter],
    eos_id: int,
    post_process: PostProcessor = iter,
    schema: str = ENCODED_SCHEMA,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, ending in ``eos_id``. The result reads from ``workspace``.

    Texts are split before each space that does not follow a character in ``joiners``. ``post_process`` can convert
    the output batches to another ``schema``, which avoids sending all token ids to a second Python worker.
    """
    blocks = parcels.store_blocks(
        workspace, texts, partial(_build_block, joiners), _BLOCK_SCHEMA
    )
    num_shards = parcels.choose_num_shards(blocks, "n_chunks", _CHUNKS_PER_SHARD)
    requests = blocks.select("block", "chunks").mapInArrow(
        lambda batches: _build_shard_requests(batches, num_shards), MESSAGE_SCHEMA
    )
    responses = parcels.group_messages_by_shard(requests, num_shards).applyInArrow(
        lambda shard_requests: _tokenize_requests(shard_requests, load_segmenter()),
        MESSAGE_SCHEMA,
    )
    return parcels.cogroup_by_block(blocks, responses).applyInArrow(
        lambda block, block_responses: pa.Table.from_batches(
            post_process(
                _assemble_token_ids(block, block_responses, num_shards, eos_id)
            )
        ),
        schema,
    )


def _build_block(joiners: str, batch: pa.RecordBatch) -> dict:
    """Dictionary-encode a batch into a block: distinct chunks in first-seen order, and texts as 1-based indices.

    A first occurrence always refers to the next dictionary entry, so it is stored as 0 to save space.
    """
    data, bounds = flatten_bytes(batch["text"])
    chunk_bounds = np.zeros(len(data) + 1, bool)
    chunk_bounds[_find_split_points(data, joiners)] = chunk_bounds[bounds] = True
    chunk_bounds = np.flatnonzero(chunk_bounds)
    dict_encoded = to_binary_array(data, chunk_bounds).dictionary_encode()
    return {
        "doc_ids": to_single_list_array(batch["doc_id"]),
        "lengths": [pack_ints(np.diff(np.searchsorted(chunk_bounds, bounds)))],
        "positions": [
            pack_ints(
                (dict_encoded.indices.to_numpy() + 1)
                * ~is_first_occurrence(dict_encoded)
            )
        ],
        "chunks": [_pack_chunks(dict_encoded.dictionary)],
        "n_chunks": [len(dict_encoded.dictionary)],
    }


def _decode_positions(block: pa.Table) -> np.ndarray:
    positions = unpack_ints(block["positions"][0].as_py(), np.int32) - 1
    first_occurrences = np.flatnonzero(positions < 0)
    positions[first_occurrences] = np.arange(len(first_occurrences))
    return positions


def _find_split_points(data: np.ndarray, joiners: str) -> np.ndarray:
    spaces = np.flatnonzero(data == ord(" "))
    previous_bytes = data[spaces - 1]
    follows_joiner = np.zeros(len(spaces), bool)
    for joiner in map(str.encode, joiners):
        matches = np.flatnonzero(previous_bytes == joiner[-1])
        for offset in range(2, len(joiner) + 1):
            matches = matches[
                data.take(spaces[matches] - offset, mode="clip") == joiner[-offset]
            ]
        follows_joiner[matches] = True
    return spaces[~follows_joiner]


def _build_shard_requests(
    batches: Iterator[pa.RecordBatch], num_shards: int
) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        chunks = _unpack_chunks(row["chunks"])
        shard_indices = _group_by_shard(chunks, num_shards).items()
        yield build_shard_messages(
            row["block"],
            {
                shard: _pack_chunks(chunks.take(indices))
                for shard, indices in shard_indices
            },
        )


def _tokenize_requests(requests: pa.Table, segmenter: Segmenter) -> pa.Table:
    """Tokenise the requested chunks. Each response holds the chunk count, per-chunk token counts and token ids."""
    requested_chunks = [
        _unpack_chunks(payload) for payload in requests["parcel"].to_pylist()
    ]
    dict_encoded = pa.concat_arrays(requested_chunks).dictionary_encode()
    token_batches = []
    for start in range(0, len(dict_encoded.dictionary), _CHUNKS_PER_BATCH):
        chunks = dict_encoded.dictionary[start : start + _CHUNKS_PER_BATCH].to_numpy(
            zero_copy_only=False
        )
        token_batches.append(
            pa.array(
                segmenter([c.decode(errors="replace") for c in chunks]),
                pa.list_(pa.int32()),
            )
        )
    token_lookup = pa.concat_arrays(token_batches)
    bounds = lengths_to_bounds([len(chunks) for chunks in requested_chunks])
    results = (
        token_lookup.take(dict_encoded.indices[start:end])
        for start, end in zip(bounds, bounds[1:])
    )
    return build_responses(
        requests,
        [
            pack_ints(
                np.concatenate(
                    ([len(result)], result.value_lengths(), result.flatten())
                )
            )
            for result in results
        ],
    )


def _assemble_token_ids(
    block: pa.Table, responses: pa.Table, num_shards: int, eos_id: int
) -> Iterator[pa.RecordBatch]:
    unpacked = [
        np.split(values[1:], values[:1])
        for values in (
            unpack_ints(payload, np.int32)
            for payload in get_ordered_responses(responses)
        )
    ]
    # Treat the EOS id as an extra chunk that is appended to every text.
    token_counts, token_ids = (
        np.concatenate(values, dtype=np.int32)
        for values in zip(*unpacked, ([1], [eos_id]))
    )
    token_offsets = lengths_to_bounds(token_counts)
    doc_ids = column(block, "doc_ids").flatten()
    bounds = lengths_to_bounds(unpack_ints(block["lengths"][0].as_py()))
    request_order = np.concatenate(
        [
            np.zeros(0, int),
            *_group_by_shard(
                _unpack_chunks(block["chunks"][0].as_py()), num_shards
            ).values(),
        ]
    )
    response_indices = np.empty(len(request_order), np.int32)
    response_indices[request_order] = np.arange(len(request_order))
    positions = np.insert(
        response_indices[_decode_positions(block)], bounds[1:], len(request_order)
    )
    bounds += np.arange(len(bounds))
    batch_bounds = run_bounds(bounds[:-1] // _CHUNKS_PER_BATCH)
    for start, end in zip(batch_bounds, batch_bounds[1:]):
        chunk_indices = positions[bounds[start] : bounds[end]]
        id_bounds = lengths_to_bounds(token_counts[chunk_indices])[
            bounds[start : end + 1] - bounds[start]
        ]
        encoded = to_list_array(
            token_ids[
                concat_ranges(token_offsets[chunk_indices], token_counts[chunk_indices])
            ],
            id_bounds,
        )
        yield pa.record_batch({"doc_id": doc_ids[start:end], "ids": encoded})


def _group_by_shard(chunks: pa.Array, num_shards: int) -> dict[int, np.ndarray]:
    """Hash-partition the chunks and return the chunk indices of each shard."""
    data, bounds = flatten_bytes(chunks)
    shard_ids = assign_shards(hash_bytes(data, bounds[:-1], bounds[1:]), num_shards)
    sort_indices = np.argsort(shard_ids, kind="stable")
    return {
        shard: sort_indices[shard_slice]
        for shard, shard_slice in shard_slices(shard_ids[sort_indices])
    }


def _pack_chunks(chunks: pa.Array) -> bytes:
    return zstandard.compress(
        flatten_bytes(pc.binary_join_element_wise(chunks, b"", _SEPARATOR))[
            0
        ].tobytes(),
        1,
    )


def _unpack_chunks(packed: bytes) -> pa.Array:
    return pc.split_pattern(
        pa.array([zstandard.decompress(packed)]), _SEPARATOR
    ).flatten()[:-1]
