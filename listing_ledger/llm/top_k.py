"""Exact top-k search by integer inner product, with MaxScore pruning.

See Turtle and Flood, "Query Evaluation: Strategies and Optimizations" (1995).
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
    zeroifnull,
)

from listing_ledger.llm.batches import column, flatten_lists, columns_to_numpy
from listing_ledger.llm.groups import deduplicate_by_id, get_shuffle_partitions
from listing_ledger.llm.ragged import segment_ids, run_bounds
from listing_ledger.llm.vectors import quantise
from listing_ledger.llm.workspace import materialise
from listing_ledger.operators.frames import with_columns_computed_once
from listing_ledger.operators.ranking import top_per_group

_FIRST_SEGMENT_ROWS = 128
_SEGMENT_GROWTH = 8
_NO_THRESHOLD = -(2**63)


def to_sparse_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id``, ``terms`` and ``weights``, where each dimension is a term with weight ``floor(scale * x)``.

    Drops rows with a null id, and vectors that are null, contain a null or non-finite component, or have a norm
    large enough for a score to overflow a long. Deduplicates by id, keeping the greatest vector.
    """
    deduplicated = deduplicate_by_id(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    quantised = with_columns_computed_once(
        deduplicated, weights=quantise(col("embedding"), scale)
    ).filter(col("weights").isNotNull())
    return materialise(
        quantised.select(
            "vec_id",
            transform("weights", lambda _, term: term).alias("terms"),
            "weights",
        )
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own: bool = False,
    shard_postings: int = 1_000_000,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs hold sparse vectors: a ``vec_id``, distinct integer ``terms`` and matching integer ``weights``, which
    may be negative. Candidates are hash-partitioned into shards and queries into blocks of about ``shard_postings``
    weights each. A task indexes one shard and searches it for one block, then the per-shard results are merged.

    Ranks start at 1 and ties go to the smaller id. A candidate with no terms in common scores 0, and a query with
    fewer than ``k`` candidates returns them all. ``exclude_own`` skips the candidate with the query's own id. Rows
    containing any null are dropped, and the rest are deduplicated by id, keeping the greatest weights. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _clean_sparse_vectors(queries)
    candidates = _clean_sparse_vectors(candidates)
    num_cores = candidates.sparkSession.sparkContext.defaultParallelism
    num_blocks = _count_postings(queries) // shard_postings + 1
    num_shards = max(
        _count_postings(candidates) // shard_postings + 1, -(-num_cores // num_blocks)
    )

    def replicate_to_cells(
        rows: DataFrame,
        num_partitions: int,
        stride: int,
        num_replicas: int,
        replica_stride: int,
    ) -> DataFrame:
        first_cell = pmod(xxhash64("vec_id"), lit(num_partitions)) * stride
        cell_ids = sequence(
            first_cell,
            first_cell + (num_replicas - 1) * replica_stride,
            lit(replica_stride),
        )
        return rows.withColumn("cell", explode(cell_ids))

    query_cells = replicate_to_cells(
        queries, num_blocks, num_shards, num_shards, 1
    ).withColumn("is_query", lit(True))
    candidate_cells = replicate_to_cells(
        candidates, num_shards, 1, num_blocks, num_shards
    ).withColumn("is_query", lit(False))
    num_tasks = min(
        num_blocks * num_shards, max(num_cores, get_shuffle_partitions(candidates))
    )
    cells = query_cells.unionByName(candidate_cells).withColumn(
        "task", (col("cell") % num_tasks).cast("int")
    )
    shard_top_k = (
        cells.repartitionById(num_tasks, "task")
        .groupBy("task", "cell")
        .applyInArrow(
            lambda rows: _search_shard(rows, k, exclude_own),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    merged = top_per_group(
        shard_top_k, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return merged.select("query_id", "rank", "vec_id", "score")


class PostingList:
    """The row indices and weights of one term in a segment. Stored as a dense array if most rows contain the term."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, segment_size: int):
        self.least = min(int(weights.min()), 0)
        self.greatest = max(int(weights.max()), 0)
        self.rows, self.weights = rows, weights
        if 2 * len(rows) > segment_size:
            self.rows = None
            self.weights = np.zeros(segment_size, np.int64)
            self.weights[rows] = weights

    def traverse(self, scores: np.ndarray, query_weight: int) -> None:
        """Add each posting's weight, scaled by ``query_weight``, to its row's score in place."""
        if self.rows is None:
            scores += query_weight * self.weights
        else:
            scores[self.rows] += query_weight * self.weights

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the term's weight in each of the given rows, returning 0 where it is absent."""
        if self.rows is None:
            return self.weights[rows]
        positions = np.searchsorted(self.rows[:-1], rows)
        return self.weights[positions] * (self.rows[positions] == rows)


class Segment:
    """An inverted index over a subset of the candidates."""

    def __init__(self, candidates: pa.Table):
        (self.ids,), (terms, bounds) = columns_to_numpy(
            candidates, "vec_id"
        ), flatten_lists(column(candidates, "terms"))
        order = np.argsort(terms.to_numpy(), kind="stable")
        terms, rows = terms.to_numpy()[order], segment_ids(bounds)[order]
        weights = column(candidates, "weights").flatten().to_numpy()[order]
        term_bounds = run_bounds(terms)
        self.lists = {
            int(terms[start]): PostingList(
                rows[start:end], weights[start:end], len(self.ids)
            )
            for start, end in zip(term_bounds, term_bounds[1:])
        }

    def reaching(
        self, query: list[tuple[int, int]], threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of all rows scoring at least ``threshold`` for the query's (term, weight) pairs.

        The lowest-impact terms, whose upper bounds sum to less than the threshold, are non-essential: no row can
        qualify on them alone. Only the essential posting lists are traversed. The rest are probed in descending
        order of upper bound, for rows that could still qualify if all remaining terms scored their maximum.
        """
        matched = (
            (weight, self.lists[term])
            for term, weight in query
            if weight and term in self.lists
        )
        bounded = (
            (
                weight * (postings.greatest if weight > 0 else postings.least),
                weight,
                postings,
            )
            for weight, postings in matched
        )
        terms = sorted(bounded, key=itemgetter(0))
        cumulative_bounds = list(accumulate(map(itemgetter(0), terms), initial=0))
        num_nonessential = max(bisect_left(cumulative_bounds, threshold) - 1, 0)

        scores = np.zeros(len(self.ids), np.int64)
        for _, weight, postings in terms[num_nonessential:]:
            postings.traverse(scores, weight)
        rows = np.flatnonzero(scores >= threshold - cumulative_bounds[num_nonessential])
        scores = scores[rows]
        while num_nonessential and len(rows):
            num_nonessential -= 1
            _, weight, postings = terms[num_nonessential]
            scores += weight * postings.probe(rows)
            is_competitive = scores >= threshold - cumulative_bounds[num_nonessential]
            rows = rows[is_competitive]
            scores = scores[is_competitive]
        return self.ids[rows], scores


def _search_shard(rows: pa.Table, k: int, exclude_own: bool) -> pa.Table:
    segments = list(
        _build_segments(rows.filter(pc.invert(rows["is_query"])).sort_by("vec_id"))
    )
    results = [np.zeros((3, 0), np.int64)]
    for query in rows.filter(rows["is_query"]).to_pylist():
        terms, top_ids, top_scores = list(
            zip(query["terms"], query["weights"])
        ), *np.zeros((2, 0), np.int64)
        for segment in segments:
            # Later segments have larger ids, which lose ties, so they must strictly beat the k-th score.
            ids, scores = segment.reaching(
                terms, int(top_scores[-1]) + 1 if len(top_ids) == k else _NO_THRESHOLD
            )
            is_eligible = (ids != query["vec_id"]) | (not exclude_own)
            ids = np.append(top_ids, ids[is_eligible])
            scores = np.append(top_scores, scores[is_eligible])
            top_indices = np.argsort(-scores, kind="stable")[:k]
            top_ids = ids[top_indices]
            top_scores = scores[top_indices]
        results.append((np.full(len(top_ids), query["vec_id"]), top_ids, top_scores))
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _build_segments(candidates: pa.Table) -> Iterator[Segment]:
    """Yield geometrically growing segments, so small early ones cheaply set a pruning threshold for most rows."""
    start, size = 0, _FIRST_SEGMENT_ROWS
    while start < len(candidates):
        yield Segment(candidates.slice(start, size))
        start, size = start + size, size * _SEGMENT_GROWTH


def _clean_sparse_vectors(rows: DataFrame) -> DataFrame:
    def has_no_nulls(name: str) -> Column:
        return ~exists(name, lambda item: item.isNull())

    types = {"vec_id": "bigint", "terms": "array<bigint>", "weights": "array<bigint>"}
    typed = rows.select(
        *(col(name).cast(data_type) for name, data_type in types.items())
    )
    valid = typed.filter(
        has_no_nulls("terms")
        & has_no_nulls("weights")
        & (F.size("terms") == F.size("weights"))
    )
    return deduplicate_by_id(valid, "vec_id", "weights")


def _count_postings(rows: DataFrame) -> int:
    return rows.agg(zeroifnull(F.sum(F.size("terms") + 1))).first()[0]
