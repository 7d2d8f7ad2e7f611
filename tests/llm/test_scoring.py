"""Tests for top-k search and language-model scores against brute force, and for the classifier on held-out data."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from listing_ledger.llm import parcels
from listing_ledger.llm.cross_entropy import cross_entropy_difference
from listing_ledger.llm.quality import Ftrl, HashedNgrams, train_quality_model
from listing_ledger.llm.top_k import (
    PostingList,
    Segment,
    to_sparse_vectors,
    top_k_search,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower,
    random_text,
    with_edge_case_rows,
)

SPARSE_SCHEMA = "vec_id bigint, terms array<bigint>, weights array<bigint>"
LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_top_k(
    queries: dict, candidates: dict, k: int, exclude_self: bool
) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(w * other.get(t, 0) for t, w in query.items())
            for vec_id, other in candidates.items()
        }
        ranked = sorted(
            (v for v in scores if v != query_id or not exclude_self),
            key=lambda v: (-scores[v], v),
        )
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked[:k], 1)
        ]
    return sorted(rows)


def test_dense_search_matches_brute_force(spark):
    vectors = np.random.default_rng(10).normal(0, 0.2, (900, 12)).tolist()
    vectors += [*[vectors[0]] * 400, [0.0] * 12, [], [0.5], [8e6] + [0.0] * 11]
    invalid_vectors = [None, [None, 1.0], [float("nan")], [float("-inf")], [1e30, 1.0]]
    rows = [
        *enumerate(vectors + invalid_vectors),
        (0, vectors[0]),
        (1, None),
        (None, vectors[1]),
    ]
    embeddings = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    sparse_vectors = to_sparse_vectors(
        embeddings.withColumns(
            {name: lit("extra") for name in ("weights", "terms", "score", "rank")}
        )
    )

    quantised = {
        v: dict(enumerate(math.floor(256 * x) for x in vector))
        for v, vector in enumerate(vectors)
    }
    queries = {
        vec_id: vector for vec_id, vector in quantised.items() if vec_id % 20 < 4
    }
    result = top_k_search(
        sparse_vectors.filter(col("vec_id") % 20 < 4),
        sparse_vectors,
        5,
        exclude_own=True,
    )
    assert sorted(map(tuple, result.collect())) == reference_top_k(
        queries, quantised, 5, True
    )


@pytest.mark.parametrize(
    ("count", "shard_postings"),
    [(1_500, 1_000_000), (600, 150), (2, 1_000), (0, 1_000)],
)
def test_sparse_search_matches_brute_force(spark, count, shard_postings):
    rng = random.Random(11)

    def make_vectors(count: int) -> dict:
        return {
            v: {int(rng.paretovariate(0.5)): rng.randint(-2, 4) for _ in range(v % 9)}
            for v in range(count)
        }

    def make_sparse_df(vectors: dict):
        rows = [
            (vec_id, list(vector), list(vector.values()))
            for vec_id, vector in vectors.items()
        ]
        invalid_rows = [
            (None, [1], [9]),
            (-1, None, [9]),
            (-2, [1], [None]),
            (-3, [None], [9]),
            (-4, [1, 2], [9]),
        ]
        return spark.createDataFrame(
            rows + rows[:3] + invalid_rows, SPARSE_SCHEMA
        ).withColumn("cell", lit("extra"))

    queries = make_vectors(60)
    candidates = make_vectors(count)
    result = top_k_search(
        make_sparse_df(queries),
        make_sparse_df(candidates),
        3,
        shard_postings=shard_postings,
    )
    assert sorted(map(tuple, result.collect())) == reference_top_k(
        queries, candidates, 3, False
    )


def test_non_essential_terms_are_probed_only_for_rows_that_can_reach_threshold(
    monkeypatch,
):
    high_weights = {3: 100, 7: 99, 20: 50}
    rows = [
        {
            "vec_id": v,
            "terms": [1, 2][: 1 + (v in high_weights)],
            "weights": [1, high_weights.get(v)][: 1 + (v in high_weights)],
        }
        for v in range(50)
    ]
    segment = Segment(pa.Table.from_pylist(rows))
    original_probe = PostingList.probe
    probed = []
    monkeypatch.setattr(
        PostingList,
        "probe",
        lambda self, rows: probed.append(rows.tolist()) or original_probe(self, rows),
    )
    ids, scores = segment.reaching([(1, 1), (2, 1)], threshold=100)
    assert (ids.tolist(), scores.tolist(), probed) == ([3, 7], [101, 100], [[3, 7]])


def reference_losses(
    texts: list[list[str]], train_mask: list[bool], vocabulary: set[str], order: int
) -> list[float]:
    padded = [
        ("<start>",) * (order - 1)
        + tuple(w if w in vocabulary else None for w in t)
        + ("",)
        for t in texts
    ]
    doc_ngrams = [
        [tokens[end - order : end] for end in range(order, len(tokens) + 1)]
        for tokens in padded
    ]

    def count_ngrams(ngrams: list[tuple]) -> Counter:
        return Counter(
            key
            for g in ngrams
            for n in range(order)
            for key in (("gram", g[n:]), ("context", g[n:-1]))
        )

    total_counts = count_ngrams(
        [
            g
            for ngrams, in_train in zip(doc_ngrams, train_mask)
            if in_train
            for g in ngrams
        ]
    )
    losses = []
    for ngrams, in_train in zip(doc_ngrams, train_mask):
        held_out_counts, bits = count_ngrams(ngrams * in_train), 0.0
        for ngram in ngrams:
            probability = 1 / (len(vocabulary) + 2)
            prior_weight = len(vocabulary) + 2
            for n in reversed(range(order)):
                keys = ("gram", ngram[n:]), ("context", ngram[n:-1])
                ngram_count, context_count = (
                    total_counts[key] - held_out_counts[key] for key in keys
                )
                probability = (ngram_count + prior_weight * probability) / (
                    context_count + prior_weight
                )
                prior_weight = 100
            bits -= math.log2(probability)
        losses.append(bits / len(ngrams))
    return losses


@pytest.mark.parametrize(
    ("order", "target_ids"), [(2, range(30)), (3, range(10, 80)), (1, range(0))]
)
def test_cross_entropies_match_brute_force(spark, monkeypatch, order, target_ids):
    monkeypatch.setattr(parcels, "BLOCK_BYTES", 2_000)
    rng = random.Random(12)
    rows = with_edge_case_rows(
        [
            random_text(rng, rng.randrange(40, 90), 20 if n < 40 else 400).title()
            for n in range(80)
        ]
    )
    texts = [lower(text).encode().split() for _, text in rows]
    in_target = [doc_id in target_ids for doc_id, _ in rows]
    in_background = [d not in (None, 5) for d, _ in rows]
    word_counts = Counter(
        word
        for words, is_target in zip(texts, in_target)
        if is_target
        for word in words
    )
    vocabulary = {word for word, count in word_counts.items() if count >= 2}
    target, background = (
        reference_losses(texts, mask, vocabulary, order)
        for mask in (in_target, in_background)
    )
    expected = [
        (d or 0, len(words) + 1, t, b, t - b)
        for (d, _), words, t, b in zip(rows, texts, target, background)
    ]

    documents = make_documents_df(spark, rows)
    doc_id = col("doc_id")
    training_sets = documents.filter(doc_id.isin(list(target_ids))), documents.filter(
        doc_id != 5
    )
    result = cross_entropy_difference(documents, *training_sets, order)
    scores = sorted(map(tuple, result.fillna(0, "doc_id").collect()))
    assert np.allclose(
        np.array(scores, float), np.array(sorted(expected), float), rtol=1e-9, atol=1e-9
    )
    if order == 2:
        score_by_id = {row[0]: row[-1] for row in scores}
        assert (
            max(score_by_id[n] for n in range(30, 40))
            < 0
            < min(score_by_id[n] for n in range(40, 80))
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_cross_entropy_handles_empty_or_blank_corpus(spark, rows):
    result = cross_entropy_difference(
        make_documents_df(spark, rows), make_documents_df(spark, rows)
    ).collect()
    assert sorted((row.doc_id, row.n_tokens, row.score) for row in result) == [
        (doc_id, 1, 0) for doc_id, _ in rows
    ]


def test_classifier_separates_held_out_documents_regardless_of_partitioning(spark):
    rng = random.Random(13)
    # Three kinds of synthetic spam.
    spam_generators = [
        lambda: random_text(rng, 40).upper().replace(" ", "!! "),
        lambda: f"{random_text(rng, 1, 10**9)} " * 40,
        lambda: f"{random_text(rng, 20)} " + "buy cheap pills now " * 5,
    ]
    texts = [
        (
            random_text(rng, rng.randrange(20, 200))
            if n % 4
            else rng.choice(spam_generators)()
        )
        for n in range(800)
    ]
    rows = with_edge_case_rows(texts)
    label_rows = [(n, int(n % 4 > 0)) for n in range(600)]
    labels = spark.createDataFrame(
        [*label_rows, label_rows[2], (3, None), (None, 0), (10**6, 0)], LABELS_SCHEMA
    )
    documents = make_documents_df(spark, rows)

    model = train_quality_model(
        documents, labels.withColumn("text", lit("extra")), max_examples=500
    )
    scores = documents.select("doc_id", "text", model.score("text")).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for *_, score in scores)
    assert all(
        (score >= 0.5) == (doc_id % 4 > 0)
        for doc_id, _, score in scores
        if doc_id in range(600, 800)
    )
    assert len({score for _, text, score in scores if not (text or "").strip()}) == 1
    assert np.count_nonzero(model.weights) < len(model.weights) / 20
    retrained_model = train_quality_model(
        documents.repartition(3), labels.repartition(5), max_examples=500
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_training_collects_only_final_weights(spark, monkeypatch):
    documents = make_documents_df(
        spark, [(n, random_text(random.Random(n), 10)) for n in range(30)]
    )
    labels = spark.createDataFrame([(n, n % 2) for n in range(30)], LABELS_SCHEMA)
    original_collect = type(documents).collect
    sizes = []

    def collect_and_record_sizes(df):
        rows = original_collect(df)
        sizes.extend(
            len(value)
            for row in rows
            for value in row
            if isinstance(value, bytes | bytearray)
        )
        return rows

    monkeypatch.setattr(type(documents), "collect", collect_and_record_sizes)
    model = train_quality_model(documents, labels)
    assert sum(sizes) == model.weights.nbytes and max(sizes) <= 32 << 10


@pytest.mark.parametrize(("count", "learners", "bits"), [(40, 3, 14), (2, 5, 6)])
def test_each_epoch_starts_from_mean_state_of_non_empty_learners(
    spark, count, learners, bits
):
    documents = make_documents_df(
        spark, [(n, random_text(random.Random(n), 10)) for n in range(count)]
    )
    labels = spark.createDataFrame([(n, n % 2) for n in range(count)], LABELS_SCHEMA)
    features = HashedNgrams(bits)
    optimiser = Ftrl()
    state = np.zeros((2, 1 << bits))
    sharded = documents.select(
        "doc_id", "text", pmod(xxhash64("doc_id"), lit(learners))
    )
    for epoch in range(2):
        learner_states = {}
        for doc_id, text, learner in sharded.orderBy(
            xxhash64("doc_id", lit(epoch))
        ).collect():
            indices, values, _ = features.vectors(pa.array([text]))
            optimiser.learn(
                learner_states.setdefault(learner, state.copy()),
                indices,
                values,
                doc_id % 2,
            )
        state = np.mean(
            [learner_states[learner] for learner in sorted(learner_states)], axis=0
        )

    model = train_quality_model(
        documents, labels, passes=2, learners=learners, features=features
    )
    assert model.weights.any() and np.array_equal(
        model.weights, optimiser.weights(*state)
    )


def test_classifier_scores_one_half_without_training_examples(spark):
    model = train_quality_model(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert make_documents_df(spark, [(1, "any text"), (2, None)]).select(
        model.score("text")
    ).distinct().collect() == [(0.5,)]
    assert make_documents_df(spark, []).select(model.score("text")).collect() == []


def test_features_are_independent_of_batching():
    features = HashedNgrams(order=3)
    texts = [*EDGE_CASE_TEXTS, "same", "same same"]
    indices, values, offsets = features.vectors(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        unbatched = features.vectors(pa.array([text], pa.string()))
        assert (indices[start:end].tolist(), values[start:end].tolist()) == (
            unbatched[0].tolist(),
            unbatched[1].tolist(),
        )


def test_ftrl_without_regularisation_matches_adagrad():
    optimiser = Ftrl(alpha=0.3, beta=1, l1=0, l2=0)
    state = np.zeros((2, 1))
    weight = 0.0
    squared_gradient_sum = 0.0
    for value, label in [(1.0, 1), (2.0, 0), (0.5, 1)]:
        optimiser.learn(state, np.array([0]), np.array([value]), label)
        gradient = (1 / (1 + math.exp(-weight * value)) - label) * value
        squared_gradient_sum += gradient**2
        weight -= 0.3 / (1 + math.sqrt(squared_gradient_sum)) * gradient
        assert optimiser.weights(*state)[0] == pytest.approx(weight)
