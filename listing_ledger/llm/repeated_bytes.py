"""Exact substring deduplication with suffix arrays: remove long byte strings that occurred earlier in the corpus.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022) for the motivation.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    percentile_approx,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from listing_ledger.llm.batches import (
    to_binary_array,
    matrix_to_binary,
    flatten_bytes,
    column,
    is_first_occurrence,
    flatten_lists,
    to_list_array,
    columns_to_numpy,
    split_batches,
    rebatch_by_key,
)
from listing_ledger.llm.groups import (
    colocate_by_key,
    select_id_and_text,
    deduplicate_by_id,
    get_shuffle_partitions,
    with_group_totals,
)
from listing_ledger.llm.ragged import (
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    run_bounds,
    true_runs,
)
from listing_ledger.llm.results import with_results
from listing_ledger.llm.suffix_index import SuffixIndex, SuffixSampler
from listing_ledger.llm.workspace import MAX_BUCKETS, Workspace, materialise

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_NARROWING_FACTOR = 8
_MIN_BATCH_ROWS = 500
_REGIONS_PER_BATCH = 10_000


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = 100,
    batches: int = 4,
    shards: int | None = None,
    group_rows: int = 1_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also starts at an earlier position.

    Positions are ordered by document id, then by offset within the document. Substrings are matched against the
    original input, may overlap, and never cross document boundaries.

    Documents are added to a :class:`SuffixIndex` with ``shards`` shards in ``batches`` roughly equal batches. The
    windows around each match are then compared byte for byte, at most ``group_rows`` matches at a time. These three
    parameters do not affect the result.

    Returns the documents with ``n_bytes``, ``removed`` (the ``start`` and ``end`` of each maximal removed span, in
    UTF-8 bytes), ``kept_bytes``, and ``text`` (the retained bytes, decoded without any partially removed
    characters). These overwrite columns of the same names; other columns pass through. A null text counts as zero
    bytes and stays null, and long texts are never truncated. Rows with a null id are dropped, and duplicate ids
    resolve to the row with the greatest text. Empty input produces empty output.
    """
    if min(min_length, batches, group_rows) < 1:
        raise ValueError("min_length, batches and group_rows must be positive")
    documents = deduplicate_by_id(documents, "doc_id", "text")
    texts = select_id_and_text(documents)
    sampler = SuffixSampler(min_length)
    with Workspace() as workspace:
        with SuffixIndex(
            sampler, shards or min(get_shuffle_partitions(texts), MAX_BUCKETS)
        ) as index:
            suffix_matches = reduce(
                DataFrame.union,
                [
                    index.add(batch, workspace)
                    for batch in _split_by_id_range(texts, batches)
                ],
            )
        matches_agg = collect_set(struct("start", "windows", "lead")).alias("matches")
        matches_by_doc = workspace.store(
            suffix_matches.groupBy("doc_id").agg(matches_agg)
        )
        regions = texts.join(matches_by_doc, "doc_id").mapInArrow(
            lambda record_batches: _extract_match_regions(record_batches, min_length),
            "doc_id bigint, start int, lead int, text binary",
        )
        first_occurrences = _find_first_occurrences(
            workspace, regions, sampler, group_rows
        )
        first_occurrences_by_doc = first_occurrences.groupBy("doc_id").agg(
            collect_list(struct("start", "windows")).alias("firsts")
        )
        spans_by_doc = matches_by_doc.join(
            first_occurrences_by_doc, "doc_id", "left"
        ).mapInArrow(
            lambda record_batches: (
                _find_spans_to_remove(batch, min_length) for batch in record_batches
            ),
            f"doc_id bigint, spans {_SPANS_SCHEMA}",
        )
        spans_to_remove = materialise(spans_by_doc.filter(size("spans") > 0))
    return with_results(documents, spans_to_remove, _span_removal_columns)


def _split_by_id_range(texts: DataFrame, batches: int) -> list[DataFrame]:
    """Split ``texts`` into ranges that cover all ids. Range filters let each batch skip the other batches' files."""
    doc_id = col("doc_id")
    quantiles = [(i + 1) / batches for i in range(batches)]
    split_points = sorted(
        set((texts.agg(percentile_approx(doc_id, quantiles)).first()[0] or [])[:-1])
    )
    lower_filters = [lit(True), *(doc_id > point for point in split_points)]
    upper_filters = [*(doc_id <= point for point in split_points), lit(True)]
    return [
        texts.filter(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters)
    ]


def _extract_match_regions(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Extract each match's *region*: the bytes covered by all windows that sampled the matched suffix."""
    for batch in split_batches(batches):
        (data, bounds), (matches, match_bounds) = flatten_bytes(
            batch["text"]
        ), flatten_lists(batch["matches"])
        matched_rows = segment_ids(match_bounds)
        for offset in range(0, len(matches), _REGIONS_PER_BATCH):
            chunk = slice(offset, offset + _REGIONS_PER_BATCH)
            rows, (start, windows, lead) = matched_rows[chunk], matches[chunk].flatten()
            lengths = windows.to_numpy() + min_length - 1
            text = to_binary_array(
                data[concat_ranges(bounds[rows] + start.to_numpy(), lengths)],
                lengths_to_bounds(lengths),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": start,
                    "lead": lead,
                    "text": text,
                }
            )


def _find_first_occurrences(
    workspace: Workspace, regions: DataFrame, sampler: SuffixSampler, group_rows: int
) -> DataFrame:
    """Return the runs of windows whose content has no earlier occurrence, as a ``start`` and a ``windows`` count.

    Identical regions are deduplicated, since only the earliest can contain a first occurrence. The remaining regions
    are grouped by their *core*, the substring shared by all their windows. Regions in an oversized group are split
    into regions with fewer windows and therefore a longer core. The loop terminates because a single window is its
    own core.
    """
    results = []
    width = sampler.choices
    min_length = sampler.min_length
    while not results or not regions.isEmpty():
        grouped = _split_regions(regions, width, min_length).groupBy("lead", "text")
        earliest = grouped.agg(F.min(struct("doc_id", "start")).alias("place")).select(
            "place.*", "lead", "text"
        )
        core = substring("text", col("lead") % width + 1, min_length - width + 1)
        with_core_hash = workspace.store(
            earliest.withColumn("core", xxhash64(floor(col("lead") / width), core))
        )
        with_group_size = workspace.store(
            with_group_totals(with_core_hash, ["core"], ["doc_id", "start"])
        )
        needs_split = (col("group_size") > group_rows) & lit(width > 1)
        first_windows = colocate_by_key(
            with_group_size.filter(~needs_split).select(
                "core", "doc_id", "start", "text"
            ),
            "core",
        ).mapInArrow(
            lambda batches: _find_first_windows(batches, min_length),
            "doc_id bigint, start int, windows int",
        )
        results.append(workspace.store(first_windows))
        regions = with_group_size.filter(needs_split)
        width = max(width // _NARROWING_FACTOR, 1)
    return reduce(DataFrame.union, results)


def _split_regions(regions: DataFrame, width: int, min_length: int) -> DataFrame:
    """Split regions where the offset from a window to its sampled suffix is a multiple of ``width``.

    Identical windows have the same suffix offset, so they end up in subregions with the same core.
    """
    lead = col("lead")
    piece_min_lead = col("piece") * width
    last_lead = lead - (length("text") - min_length)
    max_lead = least(lead, piece_min_lead + width - 1).cast("int")
    min_lead = greatest(last_lead, piece_min_lead).cast("int")
    pieces = explode(sequence(floor(last_lead / width), floor(lead / width))).alias(
        "piece"
    )
    return regions.select("*", pieces).select(
        "doc_id",
        (col("start") + lead - max_lead).alias("start"),
        max_lead.alias("lead"),
        substring("text", lead - max_lead + 1, max_lead - min_lead + min_length).alias(
            "text"
        ),
    )


def _find_first_windows(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for regions in rebatch_by_key(batches, "core", _MIN_BATCH_ROWS):
        regions = regions.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        (doc_id, start), (data, bounds) = columns_to_numpy(
            regions, "doc_id", "start"
        ), flatten_bytes(column(regions, "text"))
        window_counts = np.diff(bounds) - min_length + 1
        rows = segment_ids(lengths_to_bounds(window_counts))
        offsets = concat_ranges(bounds[:-1], window_counts)
        is_first = is_first_occurrence(
            matrix_to_binary(sliding_window_view(data, min_length)[offsets])
        )
        runs = run_bounds(2 * rows + is_first)
        run_starts = runs[:-1]
        yield pa.record_batch(
            {
                "doc_id": doc_id[rows[run_starts]],
                "start": (
                    start[rows[run_starts]]
                    + offsets[run_starts]
                    - bounds[rows[run_starts]]
                ).astype(np.int32),
                "windows": np.diff(runs).astype(np.int32),
            }
        ).filter(pa.array(is_first[run_starts]))


def _find_spans_to_remove(batch: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Return each document's byte spans covered by matched windows that are not first occurrences."""
    positions, deltas = [], []
    for name, sign in (("matches", 1), ("firsts", -1)):
        runs, bounds = flatten_lists(batch[name])
        # Pack the row index into the high 32 bits so a single sweep can process all rows.
        starts = (segment_ids(bounds) << 32) + runs.field("start").to_numpy()
        positions += [starts, starts + runs.field("windows").to_numpy()]
        deltas += [np.full(len(runs), sign), np.full(len(runs), -sign)]
    positions, inverse = np.unique(np.concatenate(positions), return_inverse=True)
    run_starts, run_ends = true_runs(
        np.cumsum(np.bincount(inverse, np.concatenate(deltas))) > 0
    )
    starts = positions[run_starts]
    ends = positions[run_ends] + min_length - 1
    merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
    starts = np.delete(starts, merge_indices + 1)
    ends = np.delete(ends, merge_indices)
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    bounds = np.searchsorted(starts, np.arange(len(batch) + 1) << 32)
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "spans": to_list_array(spans, bounds)}
    )


def _span_removal_columns(found: Column) -> dict[str, Column]:
    data = coalesce("text", lit("")).cast("binary")
    spans = found["spans"]
    # Pass null for texts with nothing to remove, to avoid serialising them to the Python workers.
    udf_input = when(found.isNotNull(), data)
    return {
        "text": coalesce(
            arrow_udf(_remove_spans_from_text, "string")(udf_input, spans), "text"
        ),
        "n_bytes": length(data).cast("bigint"),
        "removed": coalesce(spans, array()),
        "kept_bytes": coalesce(
            arrow_udf(_remove_spans_from_bytes, "binary")(udf_input, spans), data
        ),
    }


def _remove_spans_from_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [parts and b"".join(parts) for parts in _iter_retained_parts(texts, spans)],
        pa.binary(),
    )


def _remove_spans_from_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    retained_texts = [
        parts and "".join(part.decode(errors="ignore") for part in parts)
        for parts in _iter_retained_parts(texts, spans)
    ]
    return pa.array(retained_texts, pa.string())


def _iter_retained_parts(
    texts: pa.Array, spans: pa.Array
) -> Iterator[list[bytes] | None]:
    for text, removed_spans in zip(texts, spans.to_pylist()):
        if removed_spans is None:
            yield None
        else:
            data, bounds = text.as_py(), [
                0,
                *(offset for span in removed_spans for offset in span.values()),
                None,
            ]
            yield [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
