"""Hash-based deduplication of text units: lines or paragraphs, and passages embedded in them."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
    when,
)

from listing_ledger.llm.batches import flatten_lists, split_batches
from listing_ledger.llm.groups import (
    select_id_and_text,
    find_duplicate_rows,
    deduplicate_by_id,
    with_group_totals,
)
from listing_ledger.llm.hashing import Words, hash_grams, hash_runs, split_words
from listing_ledger.llm.ragged import (
    lengths_to_bounds,
    coverage_mask,
    segment_ids,
    segment_ids_at,
    segment_sums,
    true_runs,
    winnow,
)
from listing_ledger.llm.results import with_results
from listing_ledger.llm.workspace import Workspace, materialise
from listing_ledger.operators.frames import ensure_parallelism
from listing_ledger.operators.unions import union_by_name

_SEPARATOR_NEWLINES = {"line": 1, "paragraph": 2}
_OCCURRENCE_SCHEMA = (
    "doc_id bigint, rank double, digest bigint, start int, end int, is_unit boolean"
)
_ORDER_COLUMNS = ["rank", "doc_id", "start"]
_REMOVAL_SCHEMA = "text string, removed array<struct<start: int, end: int>>"


def remove_repeated_units(
    documents: DataFrame,
    unit: str = "line",
    min_unit_bytes: int = 30,
    passage_words: int | None = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Deduplicate lines (or paragraphs, with ``unit="paragraph"``) and long passages, keeping the first occurrence.

    Units are compared by 64-bit digest after lowercasing and whitespace normalisation. Units shorter than
    ``min_unit_bytes`` when single-spaced, such as headings, are kept. Occurrences are ordered by ascending numeric
    ``rank`` (nulls last), then ``doc_id``, then offset.

    Line matching misses text pasted into the middle of a line, so each window of ``passage_words`` consecutive
    words is also a unit, unless all its words are already removed as duplicate lines. Pass ``None`` to compare whole
    lines only. A passage is hashed only if a sampled n-gram a third of its length is duplicated; this prefilter has
    no false negatives.

    Returns the documents with the updated ``text`` and ``removed``: the ``start`` and ``end`` of each removed span,
    as character offsets into the original text. These overwrite columns of the same name; other columns pass
    through. Null and empty texts are unchanged, and long text is never truncated. Rows with a null id are dropped,
    and duplicate ids are resolved by keeping the row whose text sorts last. Empty input returns an empty DataFrame.
    """
    if unit not in _SEPARATOR_NEWLINES:
        raise ValueError(f"unit must be one of {', '.join(_SEPARATOR_NEWLINES)}")
    hasher = _OccurrenceHasher(_SEPARATOR_NEWLINES[unit], min_unit_bytes, passage_words)
    documents = deduplicate_by_id(documents, "doc_id", "text")
    rank = (
        lit(0.0) if rank is None else coalesce(rank.cast("double"), lit(float("inf")))
    )
    valid_text = make_valid_utf8("text")
    is_unit = col("is_unit")
    texts = select_id_and_text(documents, rank.alias("rank")).withColumn(
        "text", valid_text
    )
    with Workspace() as workspace:
        occurrences = workspace.store(
            ensure_parallelism(texts).mapInArrow(
                hasher.of_units_and_samples, _OCCURRENCE_SCHEMA
            )
        )
        duplicate_units = workspace.store(
            find_duplicate_rows(occurrences.filter(is_unit), ["digest"], _ORDER_COLUMNS)
        )
        if passage_words:
            samples = with_group_totals(
                occurrences.filter(~is_unit), ["digest"], ["doc_id", "start"]
            )
            candidate_starts = _collect_word_ranges(
                samples.filter(col("group_size") > 1), "starts"
            )
            candidate_texts = texts.join(candidate_starts, "doc_id").join(
                _collect_word_ranges(duplicate_units, "gone"), "doc_id", "left"
            )
            passages = workspace.store(
                candidate_texts.mapInArrow(hasher.of_passages, _OCCURRENCE_SCHEMA)
            )
            removals = materialise(
                _with_duplicate_passages(duplicate_units, passages, passage_words)
            )
        else:
            removals = materialise(_collect_word_ranges(duplicate_units, "words"))

    def build_output_columns(removal: Column) -> dict[str, Column]:
        # Pass null for texts with nothing to remove, to avoid serialising them to Python.
        result = arrow_udf(_remove_word_ranges, _REMOVAL_SCHEMA)(
            when(removal.isNotNull(), valid_text), removal["words"]
        )
        return {"text": coalesce(result["text"], "text"), "removed": result["removed"]}

    return with_results(documents, removals, build_output_columns)


@dataclass(frozen=True)
class _OccurrenceHasher:
    """Hashes texts into occurrence rows: a digest and the ``start`` and ``end`` word offsets it represents."""

    line_feeds: int
    min_unit_bytes: int
    passage_words: int | None

    def of_units_and_samples(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Hash lines or paragraphs, and sampled n-grams. A sample's range covers the starts of passages that selected it."""
        for batch in split_batches(batches):
            words = _split_lowercase_words(batch)
            hashes = words.hashes()
            starts, lengths = self._units(words)
            yield _build_occurrences(
                batch, words, hash_runs(hashes, starts, lengths), starts, lengths, True
            )
            if passage_words := self.passage_words:
                ngram_size = max(passage_words // 3, 1)
                # Rank by bigram so that a single frequent word does not start most samples.
                ranks = (
                    hashes * 3 + np.roll(hashes, -1) if ngram_size > 1 else hashes
                ) >> 32
                minimisers, starts, lengths = winnow(
                    ranks, words.bounds, passage_words, passage_words - ngram_size + 1
                )
                yield _build_occurrences(
                    batch,
                    words,
                    hash_grams(hashes, minimisers, ngram_size),
                    starts,
                    lengths,
                    False,
                )

    def of_passages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Hash passages that begin in the ``starts`` ranges, skipping those fully within removed (``gone``) ranges."""
        passage_words = self.passage_words
        for batch in split_batches(batches):
            words = _split_lowercase_words(batch)
            starts = np.flatnonzero(_build_word_mask(batch["starts"], words))
            retained_cumsum = lengths_to_bounds(~_build_word_mask(batch["gone"], words))
            starts = starts[
                retained_cumsum[starts + passage_words] > retained_cumsum[starts]
            ]
            yield _build_occurrences(
                batch,
                words,
                hash_grams(words.hashes(), starts, passage_words),
                starts,
                passage_words,
                True,
            )

    def _units(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        next_words = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        line_starts, newline_counts = np.unique(next_words, return_counts=True)
        bounds = np.union1d(
            words.bounds, line_starts[newline_counts >= self.line_feeds]
        )
        lengths = np.diff(bounds)
        space_counts = lengths - 1
        meets_min_size = (
            segment_sums(words.ends - words.starts, bounds) + space_counts
            >= self.min_unit_bytes
        )
        return bounds[:-1][meets_min_size], lengths[meets_min_size]


def _split_lowercase_words(batch: pa.RecordBatch) -> Words:
    return split_words(pc.utf8_lower(batch["text"]))


def _build_occurrences(
    batch: pa.RecordBatch,
    words: Words,
    digests: np.ndarray,
    starts: np.ndarray,
    lengths,
    is_unit: bool,
) -> pa.RecordBatch:
    rows = segment_ids_at(words.bounds, starts)
    starts = starts - words.bounds[rows]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "rank": batch["rank"].take(rows),
            "digest": digests.view(np.int64),
            "start": starts.astype(np.int32),
            "end": (starts + lengths).astype(np.int32),
            "is_unit": np.full(len(rows), is_unit),
        }
    )


def _collect_word_ranges(occurrences: DataFrame, output_col: str) -> DataFrame:
    return occurrences.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias(output_col)
    )


def _with_duplicate_passages(
    duplicate_units: DataFrame, passages: DataFrame, passage_words: int
) -> DataFrame:
    """Return the ranges of ``words`` to remove from each document: its duplicate units and duplicate passages.

    Almost every word of duplicated text starts a passage, so joining passages back on digest is too expensive.
    Instead, aggregate each digest to its first occurrence and remove each document's other passages.
    """
    first_occurrences = passages.groupBy("digest").agg(
        F.min(struct(*_ORDER_COLUMNS)).alias("place")
    )
    combined = union_by_name(
        [
            duplicate_units.select("doc_id", struct("start", "end").alias("unit")),
            passages.select("doc_id", col("start").alias("passage")),
            first_occurrences.select(
                "place.doc_id", col("place.start").alias("earliest")
            ),
        ]
    )
    duplicate_starts = array_except(collect_list("passage"), collect_list("earliest"))
    ranges = transform(
        duplicate_starts,
        lambda start: struct(
            start.alias("start"), (start + passage_words).alias("end")
        ),
    )
    removals = combined.groupBy("doc_id").agg(
        concat(collect_list("unit"), ranges).alias("words")
    )
    return removals.filter(size("words") > 0)


def _build_word_mask(word_ranges: pa.Array, words: Words) -> np.ndarray:
    ranges, bounds = flatten_lists(word_ranges)
    doc_offsets = words.bounds[segment_ids(bounds)]
    return coverage_mask(
        doc_offsets + ranges.field("start").to_numpy(),
        doc_offsets + ranges.field("end").to_numpy(),
        len(words.starts),
    )


def _remove_word_ranges(texts: pa.Array, word_ranges: pa.Array) -> pa.Array:
    cleaned_texts = [None] * len(texts)
    removed_spans = [[]] * len(texts)
    for row in np.flatnonzero(word_ranges.is_valid()).tolist():
        words = split_words(texts[row : row + 1])
        text = words.data[:-1].tobytes()
        removal_mask = _build_word_mask(word_ranges[row : row + 1], words)
        cleaned_texts[row], removed_spans[row] = _remove_byte_spans(
            text, _byte_spans(text, words, removal_mask)
        )
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.string()), pa.array(removed_spans, spans_type)],
        ["text", "removed"],
    )


def _byte_spans(
    text: bytes, words: Words, removal_mask: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the byte span of each run of masked words plus whitespace on one side. The side with more newlines is kept."""
    num_words = len(removal_mask)
    for run_start, run_end in zip(*true_runs(removal_mask)):
        start = words.starts[run_start]
        end = words.ends[run_end - 1]
        prev_end = words.ends[run_start - 1] if run_start else 0
        next_start = words.starts[run_end] if run_end < num_words else len(text)
        if not run_start:
            yield 0, next_start
        elif run_end < num_words and text.count(b"\n", prev_end, start) > text.count(
            b"\n", end, next_start
        ):
            yield start, next_start
        else:
            yield prev_end, end


def _remove_byte_spans(
    text: bytes, byte_spans: Iterator[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    byte_offsets = [0, *(offset for span in byte_spans for offset in span), len(text)]
    parts = [
        text[start:end].decode() for start, end in zip(byte_offsets, byte_offsets[1:])
    ]
    char_offsets = lengths_to_bounds([len(part) for part in parts]).tolist()
    return "".join(parts[::2]), list(zip(char_offsets[1:-1:2], char_offsets[2::2]))
