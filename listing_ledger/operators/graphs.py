"""Iterative graph algorithms on edge lists with ``node`` and ``target`` columns.

Each iteration is saved to the shared folder to truncate lineage, so executor loss costs at most one iteration.
Convergence metrics are observed during the write, which avoids a separate job.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from listing_ledger.operators.frames import (
    checkpoint_frame,
    checkpoint_with_metrics,
    stored,
    materialise_with_metrics,
)
from listing_ledger.operators.joins import SaltedJoin, skew_join
from listing_ledger.sources.folders import create_scratch_folder

EDGES_PER_SLICE = 100_000
_EDGES_PER_TASK = 500_000


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Follow each node's single pointer to the end of its chain, returning ``node``, ``end`` and ``hops``.

    ``end`` and ``hops`` are null for nodes that lead into a cycle. Pointer jumping doubles the distance covered in
    each iteration. If an iteration resolves no chains, only cycles remain.
    """
    paths = pointers.select(
        "node", "target", lit(1).cast("bigint").alias("hops"), lit(False).alias("ended")
    )
    paths, metrics = materialise_with_metrics(paths, open=F.count("*"))
    previous_unresolved = None
    while metrics["open"] not in (0, previous_unresolved):
        previous_unresolved = metrics["open"]
        successors = paths.select(
            col("node").alias("target"),
            struct("target", "hops", "ended").alias("onward"),
        )
        extended_paths = skew_join(paths, successors, ["target"]).select(
            "node",
            coalesce("onward.target", "target").alias("target"),
            (col("hops") + zeroifnull("onward.hops")).alias("hops"),
            coalesce("onward.ended", lit(True)).alias("ended"),
        )
        paths, metrics = materialise_with_metrics(
            extended_paths, open=count_if(~col("ended"))
        )
    ended = col("ended")
    return paths.select(
        "node",
        when(ended, col("target")).alias("end"),
        when(ended, col("hops")).alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of iterations is logarithmic in the chain length. The steps concentrate a component's
    edges at its root, so each iteration computes node degrees and salts the joins for high-degree nodes.
    """
    high = col("high")
    low = col("low")
    least = col("least")
    links = edges.select(
        greatest("node", "target").alias("high"), F.least("node", "target").alias("low")
    )
    links, metrics = materialise_with_metrics(
        links.filter(high != low).distinct(), moved=F.count("*")
    )
    while metrics["moved"]:
        salted_join = SaltedJoin(
            links.select(explode(array(high, low)).alias("end")), ["end"]
        )
        # Large-star: replace each edge's lower endpoint with that node's minimum neighbour, if smaller.
        large_star = salted_join.join(
            links.select(high, low, low.alias("end")),
            _get_min_neighbours(links),
            "left",
        ).select(
            high, coalesce(least, low).alias("low"), least.isNotNull().alias("moved")
        )
        # Small-star: keep each node's edge to its minimum neighbour and reattach its other edges to that neighbour.
        small_star = salted_join.join(
            large_star.withColumn("end", high), _get_min_neighbours(large_star), "left"
        ).select(
            when(low == least, high).otherwise(low).alias("high"),
            least.alias("low"),
            (col("moved") | (low != least)).alias("moved"),
        )
        deduplicated = small_star.groupBy("high", "low").agg(
            bool_or("moved").alias("moved")
        )
        links, metrics = materialise_with_metrics(deduplicated, moved=count_if("moved"))
    return links.select(high.alias("node"), low.alias("root"))


def shortest_paths(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``starts``, its ``depth``, and the smallest ``start`` at that distance.

    Runs a breadth-first search. Edges are sliced and partitioned once, as in :func:`page_rank`. Each level writes only
    newly visited nodes, with accurate size statistics, so a small frontier is broadcast and the edges are not shuffled.
    """
    edges, metrics = materialise_with_metrics(edges, edges=F.count("*"))
    slice_counts = edges.groupBy("node").agg(
        ceil(F.count("*") / EDGES_PER_SLICE).alias("slices")
    )
    hubs = stored(slice_counts.filter(col("slices") > 1))
    num_slices = coalesce("slices", lit(1))
    sliced_edges = skew_join(edges, hubs, ["node"]).select(
        "node", pmod(xxhash64("target"), num_slices).alias("slice"), "target"
    )
    exploded_slices = explode(sequence(lit(0), num_slices - 1)).alias("slice")

    levels_dir = create_scratch_folder(edges.sparkSession, "levels")
    new_nodes = starts.select(
        "node", lit(0).alias("depth"), col("node").alias("start")
    ).distinct()
    reader = edges.sparkSession.read.schema(new_nodes.schema).option(
        "recursiveFileLookup", True
    )
    with _cache_partitioned(
        sliced_edges, 1 + metrics["edges"] // _EDGES_PER_TASK, "node", "slice"
    ) as sliced_edges:
        for depth in count(1):
            new_nodes.write.parquet(path := (levels_dir / str(depth)).path)
            if (frontier := reader.parquet(path)).isEmpty():
                return reader.parquet(levels_dir.path)
            frontier_slices = frontier.join(hubs, "node", "left").select(
                "node", exploded_slices, "start"
            )
            frontier_edges = sliced_edges.join(frontier_slices, ["node", "slice"])
            agg_exprs = lit(depth).alias("depth"), F.min("start").alias("start")
            targets = stored(
                frontier_edges.groupBy(col("target").alias("node")).agg(*agg_exprs)
            )
            visited = reader.parquet(levels_dir.path).join(targets, "node", "left_semi")
            new_nodes = targets.join(visited, "node", "left_anti")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` and ``in_links`` count for ``nodes`` and all endpoints of the distinct ``edges``.

    The score of a dangling node is redistributed across all nodes, so scores sum to 1. Edges are partitioned once
    and cached, so each iteration shuffles only scores. The edges of a high-degree node are split into slices,
    and its score is replicated to each slice.
    """
    endpoints = (
        edges.select("node", lit(1).alias("outgoing"))
        .unionByName(
            edges.select(col("target").alias("node"), lit(1).alias("incoming")), True
        )
        .unionByName(nodes.select("node"), True)
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("outgoing").alias("out_links"), F.count("incoming").alias("in_links")
    )
    state, metrics = checkpoint_with_metrics(
        degrees, nodes=F.count("*"), edges=zeroifnull(F.sum("out_links"))
    )
    node_count = max(metrics["nodes"], 1)
    num_slices = ceil(col("out_links") / EDGES_PER_SLICE)
    slice_id = pmod(xxhash64("target"), num_slices).alias("slice")
    sliced_edges = skew_join(edges, state, ["node"]).select("node", slice_id, "target")

    exploded_slices = explode(sequence(lit(0), num_slices - 1)).alias("slice")
    sum_exprs = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("out_links", "in_links", "received")
    ]
    score = lit(1 / node_count)
    with _cache_partitioned(
        checkpoint_frame(sliced_edges),
        1 + metrics["edges"] // _EDGES_PER_TASK,
        "node",
        "slice",
    ) as sliced_edges:
        for _ in range(iterations):
            contribution = (damping * score / col("out_links")).alias("received")
            contributions = state.filter("out_links > 0").select(
                "node", exploded_slices, contribution
            )
            messages = sliced_edges.join(
                contributions.hint("merge"), ["node", "slice"]
            ).selectExpr("target AS node", "received")
            next_state = (
                messages.unionByName(state.drop("received"), allowMissingColumns=True)
                .groupBy("node")
                .agg(*sum_exprs)
            )
            state, metrics = checkpoint_with_metrics(next_state, received=sum_exprs[-1])
            # Distribute the remaining rank mass (teleportation and dangling nodes) uniformly.
            score = col("received") + (1 - metrics["received"]) / node_count
    return state.select("node", score.alias("score"), "in_links")


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy(col("high").alias("end")).agg(F.min("low").alias("least"))


@contextmanager
def _cache_partitioned(
    rows: DataFrame, partitions: int, *keys: str
) -> Iterator[DataFrame]:
    cached = rows.repartition(partitions, *keys).sortWithinPartitions(*keys).persist()
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()
