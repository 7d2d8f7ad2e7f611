"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). For parallel training, see McDonald,
Hall and Mann, "Distributed Training Strategies for the Structured Perceptron" (2010).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from listing_ledger.llm.batches import (
    matrix_to_binary,
    column,
    binary_to_matrix,
    split_batches,
    text_slices,
)
from listing_ledger.llm.groups import select_id_and_text, deduplicate_by_id
from listing_ledger.llm.hashing import GOLDEN_GAMMA, Words, mix64, split_words
from listing_ledger.llm.ragged import segment_ids, run_bounds, segment_sums
from listing_ledger.llm.workspace import Workspace

# Character classes: uppercase, digit and other (including all non-ASCII). Each punctuation mark is its own class.
_CHAR_CLASSES = dict.fromkeys(string.ascii_uppercase, "A") | dict.fromkeys(
    string.digits, "0"
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        ord(char if char in string.punctuation else _CHAR_CLASSES.get(char, "a"))
        for char in map(chr, range(256))
    ],
    np.uint64,
)

# The model is serialised in parts of 2 ** _PART_BITS dimensions, one per row, to bound row size for wide models.
_PART_BITS = 12
_STATE_SCHEMA = "part int, state binary"


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps texts to sparse vectors of ``2 ** bits`` dimensions.

    Features are n-grams of up to ``order`` words, over both the raw words and their *word shapes*. A shape encodes
    the character classes at a word's ends and whether it repeats the previous word. Shapes generalise to unseen words.
    """

    bits: int = 18
    order: int = 2

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature vectors in CSR form: feature indices, values and row bounds.

        Each value is the square root of the feature's relative frequency, which normalises for text length.
        Index 0 is the intercept term and is always 1.
        """
        words = split_words(texts.fill_null(""))
        row_keys = segment_ids(words.bounds).astype(np.uint64) << self.bits
        hashes = words.hashes()
        keys = [np.arange(len(texts), dtype=np.uint64) << self.bits]
        for tokens in (hashes, _hash_word_shapes(words, hashes)):
            ngrams = tokens
            for offset in range(self.order):
                same_text = row_keys[offset:] == row_keys[: len(ngrams)]
                keys.append(
                    (row_keys[offset:] | np.maximum(ngrams >> 64 - self.bits, 1))[
                        same_text
                    ]
                )
                ngrams = ngrams[:-1] * GOLDEN_GAMMA + tokens[offset + 1 :]
        keys = np.sort(
            np.concatenate(keys).astype(np.min_scalar_type(len(texts) << self.bits))
        )
        runs = run_bounds(keys)
        keys = keys[runs[:-1]].astype(np.int64)
        counts = np.diff(runs)
        bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << self.bits)
        values = np.sqrt(counts / np.repeat(np.diff(runs[bounds]), np.diff(bounds)))
        values[bounds[:-1]] = 1
        return keys & (1 << self.bits) - 1, values, bounds


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser. The state holds the paper's ``z`` and ``n`` accumulators as two rows."""

    alpha: float = 4.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss; exactly zero where ``|z| <= l1``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update the state in place with one training example."""
        z, n = state[0, indices], state[1, indices]
        weights = self.weights(z, n)
        gradient = (_logistic(weights @ values) - label) * values
        updated_n = n + gradient**2
        state[0, indices] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, indices] = updated_n


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A logistic regression model with one weight per dimension of ``features``."""

    features: HashedNgrams
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null text or text with no words uses the intercept only."""

        def score_batch(texts: pa.Array) -> pa.Array:
            vectors = (
                self.features.vectors(texts[chunk]) for chunk in text_slices(texts)
            )
            margins = [
                segment_sums(self.weights[indices] * values, bounds)
                for indices, values, bounds in vectors
            ]
            return pa.array(_logistic(np.concatenate([np.zeros(0), *margins])))

        return arrow_udf(score_batch, "double")(text)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 40_000,
    passes: int = 4,
    learners: int = 4,
    features: HashedNgrams = HashedNgrams(),
    updates: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a text classifier on the 0/1 column ``label_col`` of ``labels``, joined to the documents on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by id hash. In each of the ``passes``, the ``learners``
    train on their partitions in parallel, and their states are averaged per model part in a shuffle. Only the final
    weights are collected to the driver. The model does not depend on how the input is partitioned.

    Null ids and labels are ignored, and multiple labels for a document are averaged into one example. Duplicate
    document ids are resolved by keeping the row whose text sorts last. Other columns are ignored. With no training
    examples, every text scores 0.5.
    """
    doc_id = col("doc_id").cast("bigint")
    texts = select_id_and_text(documents)
    mean_labels = (
        labels.groupBy(doc_id.alias("doc_id"))
        .agg(avg(col(label_col).cast("double")).alias("label"))
        .dropna()
    )
    id_hash = xxhash64(doc_id)
    sampled_labels = (
        mean_labels.join(texts, "doc_id", "left_semi")
        .orderBy(id_hash, doc_id)
        .limit(max_examples)
    )
    learner_ids = explode(sequence(lit(0), lit(learners - 1))).alias("learner")
    weights = _init_state(features)[0]
    with Workspace() as workspace:
        examples = deduplicate_by_id(
            workspace.store(texts.join(broadcast(sampled_labels), "doc_id")),
            "doc_id",
            "text",
        )
        assigned_examples = examples.withColumn(
            "learner", pmod(id_hash, lit(learners)).cast("int")
        )
        state = documents.sparkSession.createDataFrame([], _STATE_SCHEMA).limit(0)
        for epoch in range(passes):
            learner_inputs = assigned_examples.unionByName(
                state.select("*", learner_ids), allowMissingColumns=True
            )
            sort_keys = isnull("part"), xxhash64(doc_id, lit(epoch)), doc_id
            shuffled = learner_inputs.repartitionById(
                learners, "learner"
            ).sortWithinPartitions(*sort_keys)
            learner_states = shuffled.mapInArrow(
                partial(_train_learner, features, updates),
                f"learner int, {_STATE_SCHEMA}",
            )
            state = workspace.store(
                learner_states.repartitionById(learners, "part")
                .groupBy("part")
                .applyInArrow(_average_states, _STATE_SCHEMA)
            )
        for part, values in state.mapInArrow(
            partial(_compute_weights, updates), "part int, weights binary"
        ).collect():
            weights[part] = np.frombuffer(values)
    return QualityModel(features, weights.flatten())


def _init_state(features: HashedNgrams) -> np.ndarray:
    """Return zeroed ``z`` and ``n`` accumulators, each with one row per model part."""
    return np.zeros((2, 1 << features.bits)).reshape(
        2, -1, 1 << min(features.bits, _PART_BITS)
    )


def _train_learner(
    features: HashedNgrams, updates: Ftrl, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train one learner on its partition. The initial state rows must precede the training examples."""
    state_parts = _init_state(features)
    learner_id = None
    state = state_parts.reshape(2, -1)
    for batch in split_batches(batches):
        num_state_rows = len(batch) - batch["part"].null_count
        for row in batch[:num_state_rows].to_pylist():
            state_parts[:, row["part"]] = np.frombuffer(row["state"]).reshape(2, -1)
        if len(examples := batch[num_state_rows:]):
            indices, values, bounds = features.vectors(examples["text"])
            for start, end, label in zip(
                bounds, bounds[1:], examples["label"].to_pylist()
            ):
                updates.learn(state, indices[start:end], values[start:end], label)
            learner_id = examples["learner"][0]
    if learner_id is not None:
        num_parts = state_parts.shape[1]
        yield pa.record_batch(
            {
                "learner": pa.repeat(learner_id, num_parts),
                "part": np.arange(num_parts, dtype=np.int32),
                "state": matrix_to_binary(np.hstack(state_parts)),
            }
        )


def _average_states(learnt: pa.Table) -> pa.Table:
    """Average one part's state across learners. Sorting by learner makes floating-point rounding deterministic."""
    states = binary_to_matrix(column(learnt.sort_by("learner"), "state"), np.float64)
    return pa.table(
        {"part": learnt["part"][:1], "state": [states.mean(axis=0).tobytes()]}
    )


def _compute_weights(
    updates: Ftrl, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        z, n = np.hsplit(binary_to_matrix(batch["state"], np.float64), 2)
        yield pa.record_batch(
            {"part": batch["part"], "weights": matrix_to_binary(updates.weights(z, n))}
        )


def _hash_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    first = words.starts
    last = words.ends - 1
    second_last = np.maximum(words.ends - 2, words.starts)
    is_repeat = np.append(hashes == np.roll(hashes, 1), False)
    is_repeat[words.bounds] = False
    shapes = is_repeat[:-1].astype(np.uint64)
    for positions in (first, second_last, last):
        shapes = shapes << 8 | _CHAR_CLASS_BY_BYTE[words.data[positions]]
    return mix64(shapes)


def _logistic(margin):
    return 0.5 * (1 + np.tanh(margin / 2))
