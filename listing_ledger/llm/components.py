"""Group near-duplicate pairs into connected components."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from listing_ledger.llm.batches import columns_to_numpy
from listing_ledger.operators.graphs import connected_components

# This many edges use about 100 MB of memory per task.
MAX_BUFFERED_EDGES = 1_000_000


def find_component_roots(
    edges: DataFrame, links_at_once: int = MAX_BUFFERED_EDGES
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges`` has the columns ``node`` and ``target``. Each task first contracts its edges into star graphs, about
    ``links_at_once`` at a time. Edges found together are colocated, so few distributed iterations remain.
    """
    edges = edges.select("node", "target").filter(col("node") != col("target"))
    return connected_components(
        edges.mapInArrow(
            partial(_contract_edges, links_at_once), "node bigint, target bigint"
        )
    )


def label_components(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _contract_edges(
    links_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= links_at_once:
            yield _to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _to_star_edges(buffer)


def _to_star_edges(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Rewrite the edges so that each node points directly to the smallest node in its component."""
    endpoints = columns_to_numpy(pa.Table.from_batches(edge_batches), "node", "target")
    nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    roots = nodes[label_components(*np.split(node_indices, 2), len(nodes))]
    return pa.record_batch({"node": nodes, "target": roots}).filter(
        pa.array(nodes != roots)
    )
