"""Near-duplicate detection: MinHash LSH candidates, filtered by odd sketches and verified on full shingle sets.

Candidate pairs are never materialised as rows. Documents that share an LSH bucket (a band) are grouped by *anchor*
document into *blocks* of bounded size, and each block is compared internally and against its anchor. This connects
a near-duplicate cluster of any size in linear time.

A second pass compares documents that are still in different components. Documents whose anchors are already
connected form an *anchor component* (the ``family`` column), which is searched once rather than once per shared
band. Buckets are searched only for pairs from different anchor components.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from listing_ledger.llm.batches import (
    column,
    binary_to_matrix,
    columns_to_numpy,
    rebatch_by_key,
)
from listing_ledger.llm.components import find_component_roots
from listing_ledger.llm.groups import (
    colocate_by_key,
    select_id_and_text,
    replicate_to_tiles,
    deduplicate_by_id,
    with_group_totals,
)
from listing_ledger.llm.sketches import SKETCH_SCHEMA, Sketcher, shingle_set
from listing_ledger.llm.workspace import Workspace, materialise
from listing_ledger.operators.frames import ensure_parallelism
from listing_ledger.operators.joins import SaltedJoin

# Each document uses one slot in a block, plus one extra slot per this many shingles.
_SHINGLES_PER_SLOT = 2_000
_MIN_BATCH_ROWS = 64


def near_duplicate_documents(
    documents: DataFrame, sketcher: Sketcher = Sketcher(), block_rows: int = 200
) -> DataFrame:
    """Match documents whose Jaccard similarity meets the sketcher's threshold and find the connected components.

    There are no false positives. The false negative rate is below 1 in 100,000 for a pair exactly at the threshold,
    and far lower above it. Buckets of any size are searched exhaustively in ``block_rows`` by ``block_rows`` tiles.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and
    ``kept``. Texts that are null or have no words never match, and long texts are never truncated. Rows with a null
    id are dropped, and for duplicate ids the row with the greatest text is used. Other columns are ignored. Empty
    input produces empty output.
    """
    texts = deduplicate_by_id(select_id_and_text(documents), "doc_id", "text")
    doc_id = col("doc_id")
    with Workspace() as workspace:
        sketches = workspace.store(
            ensure_parallelism(texts).mapInArrow(sketcher.sketch, SKETCH_SCHEMA)
        )
        digests = sketches.select(doc_id, "n_shingles", "digest")
        digest_groups = workspace.store(
            with_group_totals(
                digests, ["digest"], ["doc_id"], first=(F.min, doc_id)
            ).drop("digest")
        )
        distinct_sketches = sketches.join(
            digest_groups.filter(doc_id != col("first")), "doc_id", "left_anti"
        )
        banded = distinct_sketches.select(doc_id, explode("bands").alias("bucket"))
        bucket_members = workspace.store(
            with_group_totals(banded, ["bucket"], ["doc_id"]).filter(
                col("group_size") > 1
            )
        )

        anchored = _assign_anchors(workspace, bucket_members).join(
            sketches.select(doc_id, "n_shingles", "odd"), "doc_id"
        )
        anchored = workspace.store(anchored.join(texts, "doc_id"))
        candidates = workspace.store(
            _assign_blocks(anchored.drop("text"), block_rows).withColumn(
                "component", doc_id
            )
        )
        candidate_texts = anchored.select(doc_id, "text")
        edges = workspace.store(
            _verify_candidates(
                _build_anchor_comparison_groups(candidates),
                candidates,
                candidate_texts,
                sketcher,
            )
        )
        roots = workspace.store(find_component_roots(edges))

        candidates = workspace.store(_with_anchor_components(candidates, roots))
        comparison_groups = workspace.store(
            _build_cross_block_comparison_groups(
                workspace, bucket_members, candidates, sketcher, block_rows
            )
        )
        if not comparison_groups.isEmpty():
            edges = _verify_candidates(
                comparison_groups, candidates, candidate_texts, sketcher
            ).union(roots)
            roots = workspace.store(find_component_roots(workspace.store(edges)))
        return materialise(_propagate_components(texts, digest_groups, roots))


def drop_near_duplicates(
    documents: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Return the documents that :func:`near_duplicate_documents` flags as ``kept``, preserving all columns."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    duplicates = near_duplicate_documents(documents, sketcher).filter(~col("kept"))
    return documents.join(
        duplicates.select("doc_id").hint("merge"), "doc_id", "left_anti"
    )


def _assign_anchors(workspace: Workspace, bucket_members: DataFrame) -> DataFrame:
    """Assign each document an ``anchor``: the most central member of its buckets, possibly itself.

    A document's centrality is the total size of the buckets it belongs to.
    """
    centrality = bucket_members.groupBy("doc_id").agg(
        F.sum("group_size").alias("company")
    )
    scored_members = workspace.store(
        bucket_members.select("doc_id", "bucket").join(centrality, "doc_id")
    )
    with_leaders = with_group_totals(
        scored_members,
        ["bucket"],
        ["doc_id"],
        leader=(F.max, struct("company", "doc_id")),
    )
    return with_leaders.groupBy("doc_id").agg(F.max("leader")["doc_id"].alias("anchor"))


def _slot_count() -> Column:
    return 1 + floor(col("n_shingles") / _SHINGLES_PER_SLOT)


def _assign_blocks(anchored: DataFrame, block_rows: int) -> DataFrame:
    salt = pmod(xxhash64("doc_id"), ceil(col("places") / block_rows))
    with_slot_totals = with_group_totals(
        anchored, ["anchor"], ["doc_id"], places=(F.sum, _slot_count())
    )
    return with_slot_totals.select(
        *anchored.columns, xxhash64("anchor", salt).alias("block")
    )


def _build_anchor_comparison_groups(candidates: DataFrame) -> DataFrame:
    member_id = explode(array("doc_id", "anchor")).alias("doc_id")
    return (
        candidates.select(member_id, col("block").alias("meeting"))
        .distinct()
        .withColumn("side", lit(0))
    )


def _with_anchor_components(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    """Label each document with its own ``component`` and its anchor's component (``family``)."""
    with_doc_roots = candidates.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    with_anchor_roots = SaltedJoin(candidates, ["anchor"]).join(
        with_doc_roots, roots.toDF("anchor", "family"), "left"
    )
    labels = {
        "component": coalesce("root", "doc_id"),
        "family": coalesce("family", "anchor"),
    }
    return with_anchor_roots.withColumns(labels).drop("root", "anchor")


def _build_cross_block_comparison_groups(
    workspace: Workspace,
    bucket_members: DataFrame,
    candidates: DataFrame,
    sketcher: Sketcher,
    block_rows: int,
) -> DataFrame:
    """Build a comparison group (``meeting``) per tile, containing only documents in unconnected candidate pairs.

    Anchor components are split into subgroups (``party``) by component, and buckets by anchor component. Documents
    in the largest subgroup are screened against the other subgroups, but not against each other.
    """
    buckets = bucket_members.join(candidates, "doc_id").withColumn(
        "party", col("family")
    )
    anchor_components = candidates.withColumns(
        {"bucket": xxhash64("family"), "party": col("component")}
    )
    columns = "doc_id", "bucket", "party", "block", _slot_count().alias("places")
    min_max_aggs = {
        f"{agg_fn.__name__}_{name}": (agg_fn, name)
        for name in ("party", "block")
        for agg_fn in (F.min, F.max)
    }
    all_members = buckets.select(*columns).union(anchor_components.select(*columns))
    with_min_max = with_group_totals(
        all_members, ["bucket"], ["doc_id"], **min_max_aggs
    )
    unresolved = workspace.store(
        with_min_max.filter("min_party < max_party AND min_block < max_block").drop(
            "block", *min_max_aggs
        )
    )
    subgroups = with_group_totals(
        unresolved.drop("group_size"),
        ["bucket", "party"],
        ["doc_id"],
        size=(F.sum, "places"),
    )
    bucket_aggs = {
        "taken": (F.sum, "places"),
        "largest": (F.max, struct("size", "party")),
    }
    with_bucket_stats = with_group_totals(
        subgroups.drop("group_size"), ["bucket"], ["doc_id"], **bucket_aggs
    )

    in_largest = col("party") == col("largest.party")
    doc_hash = xxhash64("doc_id")
    n_other_blocks = ceil((col("taken") - col("largest.size")) / block_rows)
    n_largest_blocks = ceil(col("largest.size") / block_rows)
    tiles = replicate_to_tiles(
        with_bucket_stats.join(candidates, "doc_id"),
        "bucket",
        block=when(
            in_largest, n_other_blocks + pmod(doc_hash, n_largest_blocks)
        ).otherwise(pmod(doc_hash, n_other_blocks)),
        partners=n_other_blocks + when(in_largest, 0).otherwise(n_largest_blocks),
    )
    return tiles.select(
        "tile", "side", "doc_id", "party", "component", "block", "n_shingles", "odd"
    ).mapInArrow(
        lambda batches: _screen_candidates(batches, sketcher),
        "doc_id bigint, meeting bigint, side tinyint",
    )


def _screen_candidates(
    batches: Iterator[pa.RecordBatch], sketcher: Sketcher
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_key(batches, "tile", _MIN_BATCH_ROWS):
        doc_id, tile, side, subgroup, block = columns_to_numpy(
            rows, "doc_id", "tile", "side", "party", "block"
        )
        needs_comparison = (
            (tile[:, None] == tile)
            & (subgroup[:, None] != subgroup)
            & (block[:, None] != block)
        )
        has_candidate = (
            needs_comparison & _find_candidate_pairs(rows, sketcher)[0]
        ).any(axis=1)
        yield pa.record_batch(
            {
                "doc_id": doc_id[has_candidate],
                "meeting": tile[has_candidate],
                "side": side[has_candidate],
            }
        )


def _find_candidate_pairs(
    rows: pa.Table, sketcher: Sketcher
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of candidate pairs and the pairwise similarity estimates.

    Candidates are on opposite sides (or both on side 0), belong to different components, and pass the set size and
    odd sketch filters.
    """
    side, component, sizes = columns_to_numpy(rows, "side", "component", "n_shingles")
    estimates = sketcher.similarities(binary_to_matrix(column(rows, "odd"), np.uint64))
    passes_size_filter = sizes[:, None] + 1 > sketcher.threshold * sizes
    passes_filters = (
        passes_size_filter
        & passes_size_filter.T
        & (estimates >= sketcher.least_estimate)
    )
    return (
        passes_filters & (side[:, None] == -side) & (component[:, None] != component),
        estimates,
    )


def _verify_candidates(
    groups: DataFrame, candidates: DataFrame, texts: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Verify the candidate pairs in each comparison group and return edges between the components they connect."""
    members = groups.join(
        candidates.select("doc_id", "component", "n_shingles", "odd"), "doc_id"
    ).join(texts, "doc_id")
    return colocate_by_key(members, "meeting").mapInArrow(
        lambda batches: _verify_comparison_groups(batches, sketcher),
        "node bigint, target bigint",
    )


def _verify_comparison_groups(
    batches: Iterator[pa.RecordBatch], sketcher: Sketcher
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_key(batches, "meeting"):
        (old_component,), new_component = columns_to_numpy(
            rows, "component"
        ), _merge_components(rows, sketcher)
        if (changed := old_component != new_component).any():
            yield pa.record_batch(
                {"node": old_component[changed], "target": new_component[changed]}
            )


def _merge_components(rows: pa.Table, sketcher: Sketcher) -> np.ndarray:
    """Merge components by exact Jaccard similarity, checking the highest estimates first and skipping connected pairs."""
    texts, (component,) = column(rows, "text").cast(
        pa.large_binary()
    ), columns_to_numpy(rows, "component")
    get_shingles = cache(
        lambda row_idx: shingle_set(texts[row_idx].as_py(), sketcher.shingle_words)
    )
    numerator, denominator = Fraction(str(sketcher.threshold)).as_integer_ratio()
    is_candidate, estimates = _find_candidate_pairs(rows, sketcher)
    pairs = np.argwhere(np.triu(is_candidate))
    for left, right in pairs[np.argsort(-estimates[tuple(pairs.T)])].tolist():
        if component[left] != component[right]:
            n_shared = len(get_shingles(left)) - len(
                get_shingles(left) - get_shingles(right)
            )
            if n_shared * denominator >= numerator * (
                len(get_shingles(left)) + len(get_shingles(right)) - n_shared
            ):
                low, high = sorted((component[left], component[right]))
                component = np.where(component == high, low, component)
    return component


def _propagate_components(
    texts: DataFrame, digest_groups: DataFrame, roots: DataFrame
) -> DataFrame:
    """Propagate component ids to documents with identical shingle sets, and add back documents with no words."""
    members = digest_groups.drop("group_size").join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    propagated = with_group_totals(
        members, ["first"], ["doc_id"], least=(F.min, "root")
    )
    component = coalesce("least", "first", "doc_id")
    return (
        texts.select("doc_id")
        .join(propagated, "doc_id", "left")
        .select(
            "doc_id",
            zeroifnull("n_shingles").alias("n_shingles"),
            component.alias("component_id"),
            (component == col("doc_id")).alias("kept"),
        )
    )
