"""Score documents by the cross-entropy difference between a target and a background language model.

See Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). Neither model is pruned or
broadcast. Their counts stay sharded and are looked up through :mod:`~listing_ledger.llm.parcels`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    isnotnull,
    lit,
    make_valid_utf8,
    posexplode,
    when,
    zeroifnull,
)

from listing_ledger.llm import parcels
from listing_ledger.llm.batches import column, to_single_list_array, text_slices
from listing_ledger.llm.groups import select_id_and_text
from listing_ledger.llm.hashing import GOLDEN_GAMMA, mix64, split_words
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
from listing_ledger.llm.ragged import (
    lengths_to_bounds,
    segment_ids,
    run_bounds,
    segment_sums,
)
from listing_ledger.llm.workspace import Workspace, materialise

_BLOCK_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>, positions binary, words binary, n_words bigint, n_ngrams bigint"
_MODELS = ("target", "background")
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)
_KEYS_PER_SHARD = 2_000_000
_UNKNOWN, _END, _START = mix64(np.arange(1, 4, dtype=np.uint64))


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    background: DataFrame | None = None,
    order: int = 2,
    min_count: int = 2,
    smoothing: float = 100.0,
) -> DataFrame:
    """Score every document with two n-gram models, trained on ``target`` and ``background``.

    Each training set is specified by ``doc_id``, and the background defaults to all documents. To train the target
    model on external texts, add them to ``documents`` and list them in the target only.

    Both models have the same ``order`` and back off to shorter n-grams with a weight of ``smoothing`` pseudo-counts,
    down to add-one smoothed unigrams. They share a vocabulary of the lowercased words that occur at least
    ``min_count`` times in the target; all other words map to one unknown token. Scoring is leave-one-out: a
    document's own n-grams are subtracted from the counts, so neither model benefits from having been trained on it.

    Returns ``doc_id``, ``n_tokens`` (words plus an EOS token), ``target_loss`` and ``background_loss`` in bits per
    token, and their difference as ``score``. A lower score means the document is more similar to the target.

    A null or empty text has only the EOS token, and texts are never truncated. Rows with a null or duplicate id are
    counted and scored like any other, though a null id cannot be listed in a training set. Other columns are ignored.
    An empty target gives an empty vocabulary, and empty input gives empty output.
    """
    if min(order, min_count) < 1 or smoothing <= 0:
        raise ValueError("order, min_count and smoothing must be positive")
    texts = select_id_and_text(documents).withColumn("text", make_valid_utf8("text"))
    with Workspace() as workspace:
        blocks = parcels.store_blocks(
            workspace, texts, partial(_build_block, order), _BLOCK_SCHEMA
        )
        members = workspace.store(_get_model_members(blocks, target, background))
        blocks = blocks.join(members, "block")
        word_responses = workspace.store(_look_up_words(blocks, min_count))
        vocab_size = word_responses.agg(zeroifnull(F.sum("new_words"))).first()[0]
        word_responses = word_responses.drop("new_words")
        ngram_responses = workspace.store(
            _look_up_ngrams(blocks, word_responses, order)
        )
        responses = word_responses.withColumn("about_words", lit(True)).union(
            ngram_responses.withColumn("about_words", lit(False))
        )
        token_totals = tuple(
            members.agg(F.sum("n_target"), F.sum("n_background")).first()
        )
        scorer = _Scorer(
            order, smoothing, vocab_size + len((_UNKNOWN, _END)), token_totals
        )
        losses = parcels.cogroup_by_block(blocks, responses).applyInArrow(
            lambda row, block_responses: scorer.losses(row, block_responses),
            _SCORES_SCHEMA,
        )
        return materialise(
            losses.withColumn("score", col("target_loss") - col("background_loss"))
        )


def _build_block(order: int, batch: pa.RecordBatch) -> dict:
    """Dictionary-encode a batch into a block: sorted distinct word hashes, and texts as indices into them."""
    word_batches = (
        split_words(pc.utf8_lower(batch["text"][row_slice]))
        for row_slice in text_slices(batch["text"])
    )
    hashes, lengths = map(
        np.concatenate,
        zip(*((words.hashes(), np.diff(words.bounds)) for words in word_batches)),
    )
    words, positions = _unique_with_inverse(hashes)
    return {
        "doc_ids": to_single_list_array(batch["doc_id"]),
        "lengths": to_single_list_array(lengths),
        "positions": [pack_ints(positions)],
        "words": [pack_ints(words)],
        "n_words": [len(words)],
        "n_ngrams": [len(words) + (order - 1) * (len(hashes) + len(batch))],
    }


def _get_model_members(
    blocks: DataFrame, target: DataFrame, background: DataFrame | None
) -> DataFrame:
    """Return the positions and token total of each model's training texts per block. Shuffles ids, not texts."""
    texts = blocks.select("block", posexplode(arrays_zip("doc_ids", "lengths"))).select(
        "block", "pos", "col.*"
    )
    aggregates = []
    for name, training_docs in zip(_MODELS, (target, background)):
        is_member = lit(True)
        if training_docs is not None:
            ids = training_docs.select(col("doc_id").alias(name)).distinct()
            texts = texts.join(ids, col("doc_ids") == col(name), "left")
            is_member = isnotnull(name)
        token_count = zeroifnull(F.sum(when(is_member, col("lengths") + 1)))
        aggregates += [
            collect_list(when(is_member, col("pos"))).alias(f"in_{name}"),
            token_count.alias(f"n_{name}"),
        ]
    return texts.groupBy("block").agg(*aggregates)


def _get_text_lengths(row: pa.Table | pa.RecordBatch) -> np.ndarray:
    return column(row, "lengths").flatten().to_numpy()


def _membership_mask(row: pa.Table | pa.RecordBatch, model: str) -> np.ndarray:
    return np.isin(
        np.arange(len(_get_text_lengths(row))),
        column(row, f"in_{model}").flatten().to_numpy(),
    )


def _look_up_words(blocks: DataFrame, min_count: int) -> DataFrame:
    """Return responses flagging each block's in-vocabulary words. ``new_words`` sums to the vocabulary size."""
    num_shards = parcels.choose_num_shards(blocks, "n_words", _KEYS_PER_SHARD)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch[index : index + 1] for batch in batches for index in range(len(batch))
        ):
            words = unpack_ints(row["words"][0].as_py(), np.uint64)
            positions = unpack_ints(row["positions"][0].as_py())
            counts = np.bincount(
                positions[
                    np.repeat(_membership_mask(row, "target"), _get_text_lengths(row))
                ],
                minlength=len(words),
            )
            yield _build_count_messages(
                row["block"][0].as_py(), words, counts[None], num_shards
            )

    def handle_requests(requests: pa.Table) -> pa.Table:
        (totals,), request_indices = _sum_counts_by_key(requests, 1)
        in_vocab = (totals >= min_count).view(np.uint8)
        new_words = pa.array(
            [np.count_nonzero(in_vocab)] + [0] * (len(requests) - 1), pa.int64()
        )
        return build_responses(
            requests, [pack_ints(in_vocab[indices]) for indices in request_indices]
        ).append_column("new_words", new_words)

    requests = blocks.mapInArrow(build_requests, f"{MESSAGE_SCHEMA}, counts binary")
    return parcels.group_messages_by_shard(requests, num_shards).applyInArrow(
        handle_requests, f"{MESSAGE_SCHEMA}, new_words bigint"
    )


def _look_up_ngrams(
    blocks: DataFrame, word_responses: DataFrame, order: int
) -> DataFrame:
    """Return responses with the global target and background counts of each block's n-grams."""
    num_shards = parcels.choose_num_shards(blocks, "n_ngrams", _KEYS_PER_SHARD)

    def build_requests(row: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = _NgramBlock(row, block_responses, order)
        counts = [
            np.bincount(block.grams[:, mask].ravel(), minlength=len(block.keys))
            for mask in block.counted
        ]
        return pa.table(
            _build_count_messages(
                row["block"][0].as_py(), block.keys, np.stack(counts), num_shards
            )
        )

    def handle_requests(requests: pa.Table) -> pa.Table:
        totals, request_indices = _sum_counts_by_key(requests, 2)
        return build_responses(
            requests, [pack_ints(totals[:, indices]) for indices in request_indices]
        )

    requests = parcels.cogroup_by_block(blocks, word_responses).applyInArrow(
        build_requests, f"{MESSAGE_SCHEMA}, counts binary"
    )
    return parcels.group_messages_by_shard(requests, num_shards).applyInArrow(
        handle_requests, MESSAGE_SCHEMA
    )


class _NgramBlock:
    """The n-grams of a block, over the shared vocabulary.

    ``keys`` holds the sorted distinct n-gram hashes, and ``grams[n, i]`` is the index in ``keys`` of the ``n + 1``
    tokens ending at token ``i``. ``counted`` holds the token membership masks for the target and the background.
    """

    def __init__(self, row: pa.Table, word_responses: pa.Table, order: int):
        in_vocab = np.concatenate(
            [
                np.zeros(0, bool),
                *(
                    unpack_ints(payload, bool)
                    for payload in get_ordered_responses(word_responses)
                ),
            ]
        )
        words = np.where(
            in_vocab, unpack_ints(row["words"][0].as_py(), np.uint64), _UNKNOWN
        )
        lengths = _get_text_lengths(row)
        tokens = np.insert(
            words[unpack_ints(row["positions"][0].as_py())], np.cumsum(lengths), _END
        )
        self.bounds = lengths_to_bounds(lengths + 1)
        hashes = np.tile(tokens, (order, 1))
        for n in range(1, order):
            hashes[n] = mix64(
                self.previous(hashes[n - 1], _START + np.uint64(n)) * GOLDEN_GAMMA
                + tokens
            )
        self.keys, ngram_indices = _unique_with_inverse(hashes.ravel())
        self.grams = ngram_indices.reshape(order, -1)
        self.counted = [
            np.repeat(_membership_mask(row, model), lengths + 1) for model in _MODELS
        ]

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each text."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def own_counts(self, ngram_indices: np.ndarray) -> np.ndarray:
        """Count the occurrences of each token's n-gram within the same text."""
        codes = _unique_with_inverse(segment_ids(self.bounds) << 32 | ngram_indices)[1]
        return np.bincount(codes).astype(np.int32)[codes]


@dataclass(frozen=True)
class _Scorer:
    """Scores texts under both models, given the ``vocabulary`` size and the target and background ``tokens`` totals."""

    order: int
    smoothing: float
    vocabulary: int
    tokens: tuple[int, int]

    def losses(self, row: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute the mean per-token loss of each text in a block under each model."""
        block = _NgramBlock(row, responses.filter(responses["about_words"]), self.order)
        ngram_responses = get_ordered_responses(
            responses.filter(pc.invert(responses["about_words"]))
        )
        totals = np.concatenate(
            [unpack_ints(payload).reshape(2, -1) for payload in ngram_responses], axis=1
        )
        doc_counts = [block.own_counts(indices) for indices in block.grams]
        lengths = np.diff(block.bounds)
        result = {"doc_id": column(row, "doc_ids").flatten(), "n_tokens": lengths}
        for name, model_counts, is_member, total_tokens in zip(
            _MODELS, totals, block.counted, self.tokens
        ):
            counts = [
                model_counts[indices] - is_member * doc_count
                for indices, doc_count in zip(block.grams, doc_counts)
            ]
            probs = self._chances(
                block, counts, total_tokens - is_member * np.repeat(lengths, lengths)
            )
            result[f"{name}_loss"] = (
                segment_sums(-np.log2(probs), block.bounds) / lengths
            )
        return pa.table(result)

    def _chances(
        self, block: _NgramBlock, counts: list[np.ndarray], total_tokens: np.ndarray
    ) -> np.ndarray:
        probs = (counts[0] + 1) / (total_tokens + self.vocabulary)
        # Every text has one start and one EOS token, so the EOS count is also the start count.
        start_counts = counts[0][block.bounds[1:] - 1]
        for lower_order_counts, ngram_counts in zip(counts, counts[1:]):
            probs = (ngram_counts + self.smoothing * probs) / (
                block.previous(lower_order_counts, start_counts) + self.smoothing
            )
        return probs


def _build_count_messages(
    block_id: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    slices = dict(shard_slices(assign_shards(keys, num_shards)))
    packed_counts = pa.array(
        [pack_ints(counts[:, shard_slice]) for shard_slice in slices.values()],
        pa.binary(),
    )
    # Delta-encode the sorted hashes for better compression.
    deltas = {
        shard: pack_ints(np.diff(keys[shard_slice], prepend=np.uint64(0)))
        for shard, shard_slice in slices.items()
    }
    return build_shard_messages(block_id, deltas).append_column("counts", packed_counts)


def _sum_counts_by_key(
    requests: pa.Table, num_models: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return per-model totals for a shard's distinct keys, and each request's indices into those totals."""
    keys = [
        np.cumsum(unpack_ints(payload, np.uint64))
        for payload in requests["parcel"].to_pylist()
    ]
    codes = _unique_with_inverse(np.concatenate(keys))[1]
    counts = np.hstack(
        [
            unpack_ints(payload, np.uint32).reshape(num_models, -1)
            for payload in requests["counts"].to_pylist()
        ]
    )
    totals = np.stack(
        [np.bincount(codes, model_counts).astype(np.int64) for model_counts in counts]
    )
    return totals, np.split(
        codes,
        np.cumsum([len(request_keys) for request_keys in keys[:-1]], dtype=np.int64),
    )


def _unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the inverse indices, using less memory than ``np.unique``."""
    sort_indices = np.argsort(hashes)
    bounds = run_bounds(hashes[sort_indices])
    inverse = np.empty(len(hashes), np.int32)
    inverse[sort_indices] = np.repeat(
        np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds)
    )
    return hashes[sort_indices[bounds[:-1]]], inverse
