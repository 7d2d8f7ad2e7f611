"""Near-duplicate detection for embeddings using cross-polytope LSH.

See Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    exists,
    floor,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from listing_ledger.llm.batches import (
    column,
    flatten_lists,
    to_list_array,
    columns_to_numpy,
    rebatch_by_key,
)
from listing_ledger.llm.components import find_component_roots, label_components
from listing_ledger.llm.groups import (
    replicate_to_tiles,
    deduplicate_by_id,
    with_group_totals,
)
from listing_ledger.llm.vectors import is_finite
from listing_ledger.llm.workspace import Workspace, materialise
from listing_ledger.operators.frames import ensure_parallelism

_ROTATION_ROUNDS = 3
_NUM_PROBE_VERTICES = 3
_MIN_DIMENSIONS = 16
_ELEMENTS_PER_BATCH = 1 << 18
_MIN_BATCH_ROWS = 128


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multi-probe LSH that buckets vectors by direction in several independent hash ``tables``.

    Each hash applies a random rotation and takes the nearest cross-polytope vertex: the axis and sign of the
    largest-magnitude component. A bucket key combines several ``hashes``. In each table, a vector is indexed in one
    primary bucket and queries ``probes`` buckets: the primary and the next most likely ones.

    With 64 dimensions the defaults give two million buckets per table and miss about 1 in 30,000 pairs at a cosine
    similarity of 0.98, and far fewer above it. Each additional hash multiplies the bucket count by twice the number
    of dimensions and requires about 50% more tables for the same recall.
    """

    tables: int = 8
    hashes: int = 3
    probes: int = 4
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each vector and table, with the primary bucket first."""
        rotated = self.rotate(vectors)
        magnitudes = np.abs(rotated)
        axes = np.argsort(-magnitudes)[..., :_NUM_PROBE_VERTICES]
        top_values = np.take_along_axis(rotated, axes, -1)
        vertices = 2 * axes + (top_values < 0)
        costs = (np.abs(top_values[..., :1]) - np.abs(top_values)) ** 2
        hash_idx = np.arange(self.hashes)
        choices = np.array(
            list(product(range(_NUM_PROBE_VERTICES), repeat=self.hashes))
        )
        best_probes = np.argsort(costs[:, :, hash_idx, choices].sum(-1), kind="stable")[
            ..., : self.probes
        ]
        codes = (
            vertices[:, :, hash_idx, choices] * (2 * rotated.shape[-1] + 1) ** hash_idx
        ).sum(-1)
        return np.take_along_axis(codes, best_probes, -1)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Rotate each vector once per table and hash, using rounds of random sign flips and Hadamard transforms."""
        n_vectors, input_dim = vectors.shape
        padded_dim = max(1 << (input_dim - 1).bit_length(), _MIN_DIMENSIONS)
        signs = np.random.default_rng(self.seed).choice(
            [-1, 1], (_ROTATION_ROUNDS, padded_dim, self.tables * self.hashes, 1)
        )
        rotated = np.zeros((padded_dim, 1, n_vectors), np.float32)
        rotated[:input_dim, 0] = vectors.T
        for sign_flips in (signs / np.sqrt(padded_dim)).astype(np.float32):
            rotated = hadamard_transform(rotated * sign_flips)
        return np.ascontiguousarray(rotated.T).reshape(
            n_vectors, self.tables, self.hashes, padded_dim
        )


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    size = len(values)
    values = np.array(values, order="C")
    for level in range(size.bit_length() - 1):
        halves = values.reshape(1 << level, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return values


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    hasher: CrossPolytopeHash = CrossPolytopeHash(),
    block_rows: int = 256,
) -> DataFrame:
    """Match vectors with cosine similarity >= ``threshold`` and flag the smallest id per connected component to keep.

    If ``within`` is set, only rows with the same value in that column are compared. Two vectors are candidates if
    the one with the higher id probes a primary bucket of the other. Every candidate is verified in double precision,
    so there are no false positives. Exact duplicates are hashed once, and buckets of any size are searched
    exhaustively in ``block_rows`` by ``block_rows`` tiles. Pairs are counted during verification and are never
    materialised as rows.

    Returns one row per vector: ``vec_id``, ``n_links`` (the number of direct matches), ``component_id`` and ``kept``.
    A vector never matches if it is null, empty or all zeros, has a null or non-finite element, or has a null
    ``within`` value. Vectors of different dimensions never match each other. Rows with a null id are dropped, and for
    duplicate ids the row with the greatest vector is used. Other columns are ignored. Empty input produces empty
    output.
    """
    vector = col("embedding")
    group = lit(0) if within is None else col(within)
    rows = embeddings.select(col("vec_id").cast("bigint"), vector, group.alias("group"))
    rows = deduplicate_by_id(rows, "vec_id", "embedding")
    valid_rows = rows.filter(
        col("group").isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    )
    with Workspace() as workspace:
        with_node_ids = with_group_totals(
            valid_rows, ["group", "embedding"], ["vec_id"], node=(F.min, "vec_id")
        )
        duplicate_groups = workspace.store(
            with_node_ids.withColumnRenamed("group_size", "copies")
        )
        distinct_vectors = duplicate_groups.filter(col("vec_id") == col("node")).drop(
            "vec_id"
        )
        hashed = workspace.store(
            _with_buckets(ensure_parallelism(distinct_vectors), hasher)
        )
        matches = _build_bucket_tiles(hashed, hasher, block_rows).mapInArrow(
            lambda batches: _verify_candidates(batches, threshold, hasher.tables),
            "node bigint, target bigint, links bigint",
        )
        edges = workspace.store(
            matches.groupBy("node", "target").agg(F.sum("links").alias("links"))
        )
        counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        results = (
            distinct_vectors.select("node")
            .join(counts, "node", "left")
            .join(find_component_roots(edges), "node", "left")
        )
        return materialise(
            _propagate_results(rows, duplicate_groups, workspace.store(results))
        )


def _with_buckets(distinct_vectors: DataFrame, hasher: CrossPolytopeHash) -> DataFrame:
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        dims = np.diff(flatten_lists(vectors)[1])
        codes = np.zeros((len(vectors), hasher.buckets(np.ones((1, 1))).size), np.int64)
        for dim in np.unique(dims):
            row_idx = np.flatnonzero(dims == dim)
            batch_size = (
                _ELEMENTS_PER_BATCH // (dim * hasher.tables * hasher.hashes) + 1
            )
            for batch_idx in np.split(
                row_idx, range(batch_size, len(row_idx), batch_size)
            ):
                codes[batch_idx] = hasher.buckets(
                    _normalize_vectors(vectors.take(batch_idx))
                ).reshape(len(batch_idx), -1)
        return to_list_array(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1])

    return distinct_vectors.withColumn(
        "buckets", arrow_udf(compute_buckets, "array<bigint>")("embedding")
    )


def _build_bucket_tiles(
    hashed: DataFrame, hasher: CrossPolytopeHash, block_rows: int
) -> DataFrame:
    """Build comparison tiles from vectors that have a candidate in a bucket. Only ids are shuffled to find them."""
    node = col("node")
    position = col("place")
    n_probes = F.size("buckets") / hasher.tables
    table = floor(position / n_probes).cast("int")
    probes = hashed.select("*", posexplode("buckets").alias("place", "code")).select(
        node,
        table.alias("table"),
        xxhash64("group", F.size("embedding"), table, "code").alias("bucket"),
        (position % n_probes == 0).alias("at_home"),
    )
    min_indexed_node = (F.min, when(col("at_home"), node))
    max_query_node = (F.max, node)
    candidates = with_group_totals(
        probes, ["bucket"], ["node"], first=min_indexed_node, last=max_query_node
    )
    candidates = candidates.filter(col("first") < col("last")).filter(
        node >= col("first")
    )
    n_blocks = ceil(col("group_size") / block_rows)
    candidate_vectors = candidates.drop("first", "last").join(
        hashed.drop("group"), "node"
    )
    return replicate_to_tiles(
        candidate_vectors, "bucket", pmod(xxhash64(node), n_blocks), n_blocks
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float, n_tables: int
) -> Iterator[pa.RecordBatch]:
    """For each batch of tiles, yield each matched vector's match count and the smallest id in its local component."""
    for rows in rebatch_by_key(batches, "tile", _MIN_BATCH_ROWS):
        node, tile, side, table, is_primary, n_copies = columns_to_numpy(
            rows, "node", "tile", "side", "table", "at_home", "copies"
        )
        unit_vectors = _normalize_vectors(column(rows, "embedding"))
        is_candidate = (
            (tile[:, None] == tile)
            & (side[:, None] == -side)
            & is_primary[:, None]
            & (node[:, None] < node)
        )
        indexed_rows, query_rows = np.nonzero(
            is_candidate & (unit_vectors @ unit_vectors.T >= threshold)
        )
        # Count each pair only in the first hash table where it collides.
        buckets = (
            column(rows, "buckets")
            .flatten()
            .to_numpy()
            .reshape(len(rows), n_tables, -1)
        )
        for earlier_table in range(n_tables - 1):
            collides = (
                buckets[indexed_rows, earlier_table, :1]
                == buckets[query_rows, earlier_table]
            ).any(axis=1)
            is_new_pair = ~collides | (table[indexed_rows] <= earlier_table)
            indexed_rows = indexed_rows[is_new_pair]
            query_rows = query_rows[is_new_pair]
        match_counts = np.zeros(len(rows), np.int64)
        np.add.at(match_counts, indexed_rows, n_copies[query_rows])
        np.add.at(match_counts, query_rows, n_copies[indexed_rows])
        node_ids, node_idx = np.unique(node, return_inverse=True)
        target = node_ids[
            label_components(
                node_idx[indexed_rows], node_idx[query_rows], len(node_ids)
            )[node_idx]
        ]
        yield pa.record_batch(
            {"node": node, "target": target, "links": match_counts}
        ).filter(pa.array(match_counts > 0))


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return L2-normalized vectors in double precision, zero-padded to the largest dimension."""
    values, bounds = flatten_lists(vectors)
    dims = np.diff(bounds)
    matrix = np.zeros((len(vectors), dims.max()))
    matrix[np.arange(dims.max()) < dims[:, None]] = values.to_numpy()
    # Scale first to avoid overflow or underflow when squaring very large or very small values.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _propagate_results(
    rows: DataFrame, duplicate_groups: DataFrame, results: DataFrame
) -> DataFrame:
    """Propagate each distinct vector's result to its exact duplicates, and add back the invalid rows."""
    members = duplicate_groups.select("vec_id", "node").join(
        results.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    )
    propagated = with_group_totals(
        members, ["node"], ["vec_id"], others=(F.max, "links"), least=(F.min, "root")
    )
    component = coalesce("least", "node", "vec_id")
    return (
        rows.select("vec_id")
        .join(propagated, "vec_id", "left")
        .select(
            "vec_id",
            (zeroifnull("others") + zeroifnull(col("group_size") - 1)).alias("n_links"),
            component.alias("component_id"),
            (component == col("vec_id")).alias("kept"),
        )
    )
