"""Tests for near-duplicate document and vector detection against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from listing_ledger.llm.batches import binary_to_matrix
from listing_ledger.llm.near_documents import (
    drop_near_duplicates,
    near_duplicate_documents,
)
from listing_ledger.llm.near_vectors import (
    CrossPolytopeHash,
    hadamard_transform,
    near_duplicate_vectors,
)
from listing_ledger.llm.sketches import Sketcher
from tests.llm.corpus import (
    deduplicate_by_id,
    make_documents_df,
    least_reachable,
    random_text,
    with_edge_case_rows,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def mutate_text(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = random_text(rng, 1)
    return " ".join(words)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(-1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=-1, keepdims=True)


@pytest.mark.parametrize("block_rows", [200, 4])
def test_document_clusters_match_brute_force(spark, block_rows):
    rng = random.Random(5)
    long_text = random_text(rng, 300)
    short_text = random_text(rng, 115)
    chain = [random_text(rng, 150)]
    for _ in range(40):
        chain.append(mutate_text(rng, chain[-1], 2))
    at_threshold = random_text(rng, 24)
    below_threshold = random_text(rng, 23)
    texts = [
        *(mutate_text(rng, long_text, 1) for _ in range(40)),
        *(mutate_text(rng, short_text, rng.choice([1, 2])) for _ in range(60)),
        *rng.sample(chain, len(chain)),
        *[long_text.upper().replace(" ", "\t\n")] * 30,
        *(
            at_threshold,
            at_threshold.rsplit(" ", 3)[0],
            below_threshold,
            below_threshold.rsplit(" ", 3)[0],
            "É",
            "é",
            "TWO  words",
        ),
    ]
    rows = with_edge_case_rows(texts)
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in deduplicate_by_id(rows).items()
    }
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap
        >= 85 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        > 0
    ]
    roots = least_reachable(shingle_sets, edges)

    result = near_duplicate_documents(
        make_documents_df(spark, rows), Sketcher(0.85), block_rows
    )
    assert sorted(map(tuple, result.collect())) == [
        (d, len(shingle_sets[d]), roots[d], roots[d] == d) for d in shingle_sets
    ]
    assert (texts.index(at_threshold), texts.index(at_threshold) + 1) in edges


def test_finds_edges_across_anchor_neighbourhoods(spark):
    words = random_text(random.Random(17), 2_000, 10**9).split()
    # Sliding windows with an 8-word stride have Jaccard similarity 0.852; a longer stride every 100 breaks the chain.
    texts = [
        " ".join(words[start + start // 800 :][:104]) for start in range(0, 1_600, 8)
    ]
    result = near_duplicate_documents(
        make_documents_df(spark, list(enumerate(texts))), Sketcher(0.85)
    ).collect()
    assert {row.doc_id: row.component_id for row in result} == {
        n: n // 100 * 100 for n in range(200)
    }


def test_odd_sketches_estimate_high_similarities_accurately():
    rng, sketcher = random.Random(6), Sketcher(0.85)
    base = random_text(rng, 1_000)
    texts = [
        base,
        *(
            mutate_text(rng, base, n_changes)
            for n_changes in range(1, 17)
            for _ in range(10)
        ),
        random_text(rng, 1_000),
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    odd_sketches = pa.Table.from_batches(sketcher.sketch([batch]))[
        "odd"
    ].combine_chunks()
    estimates = sketcher.similarities(binary_to_matrix(odd_sketches, np.uint64))[0]
    shingle_sets = list(map(shingles, texts))
    errors = estimates - [
        len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
        for other in shingle_sets
    ]
    assert np.abs(errors[:-1]).mean() < 0.025
    assert estimates[-1] < sketcher.least_estimate < estimates[:-1].min()


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(("within", "block_rows"), [("label", 5), (None, 256)])
def test_vector_clusters_match_brute_force(spark, within, block_rows):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(30, 48))
    chain = [rng.normal(size=48)]
    for _ in range(20):
        chain.append(rotate_vectors(rng, chain[-1], 0.985))
    cluster = rotate_vectors(rng, np.tile(base[0], (50, 1)), 0.992)
    similar = [
        *base,
        *rotate_vectors(rng, base, 0.981),
        *rotate_vectors(rng, base, 0.979),
        *chain,
        *cluster,
        *[cluster[0]] * 20,
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 48,
        [None] * 48,
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [3.0, 4.0],
        [3.0, 4.0, 0.0],
    ]
    vectors = [
        vector.tolist() for vector in (*similar, base[1] * 1e200, base[1] * 1e-200)
    ] + edge_cases * 2
    rows = [
        (vec_id, vector, [1, 1, 1, 2, None][vec_id % 5])
        for vec_id, vector in enumerate(vectors)
    ]

    scaled = {
        (vec_id, len(vector), label if within else 0): np.array(vector)
        / np.abs(vector).max()
        for vec_id, vector, label in rows
        if vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
        and (label or not within)
    }
    unit_vectors = {
        key: vector / np.linalg.norm(vector) for key, vector in scaled.items()
    }
    edges = [
        (a[0], b[0])
        for a, b in combinations(unit_vectors, 2)
        if a[1:] == b[1:] and unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    roots = least_reachable(range(len(rows)), edges)
    degrees = np.bincount(np.ravel(edges), minlength=len(rows))

    embeddings = spark.createDataFrame(
        [*rows, rows[0], (1, None, 1), (None, *rows[0][1:])], EMBEDDINGS_SCHEMA
    )
    with_name_collisions = embeddings.withColumns(
        {name: lit("extra") for name in ("node", "group", "buckets", "kept", "_share")}
    )
    result = near_duplicate_vectors(
        with_name_collisions,
        within=within,
        hasher=CrossPolytopeHash(16),
        block_rows=block_rows,
    )
    assert sorted(map(tuple, result.collect())) == [
        (v, degrees[v], root, root == v) for v, root in roots.items()
    ]


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_default_lsh_finds_pairs_at_threshold(dimensions):
    rng = np.random.default_rng(8)
    hasher = CrossPolytopeHash()
    vectors = rotate_vectors(rng, rng.normal(size=(1_000, dimensions)), 1)
    primary_buckets = hasher.buckets(vectors)[..., :1]
    probes = hasher.buckets(rotate_vectors(rng, vectors, 0.98))
    assert (primary_buckets == probes).any(axis=(1, 2)).mean() >= 0.99
    assert (primary_buckets == probes).any(axis=2).mean() > 1.4 * (
        primary_buckets == probes[..., :1]
    ).mean()
    assert (
        dimensions == 3
        or (primary_buckets == probes[::-1]).any(axis=(1, 2)).mean() < 0.005
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == matrix


def test_near_duplicate_vectors_handles_empty_input(spark):
    assert (
        near_duplicate_vectors(
            spark.createDataFrame([], EMBEDDINGS_SCHEMA), within="label"
        ).collect()
        == []
    )
