"""Pack documents into fixed-length training sequences with little padding and few document splits."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    inline,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from listing_ledger.llm.batches import to_binary_array, flatten_lists
from listing_ledger.llm.byte_pairs import BytePairTokenizer
from listing_ledger.llm.groups import with_group_row_number, deduplicate_by_id
from listing_ledger.llm.pack_plan import Pattern, plan_patterns
from listing_ledger.llm.ragged import lengths_to_bounds, concat_ranges
from listing_ledger.llm.workspace import Workspace, materialise

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_COLUMNS = ["length", "first", "count", "position", "stride"]


def pack_documents(
    documents: DataFrame,
    tokenizer: BytePairTokenizer,
    end_id: int,
    window: int = 1024,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenise the documents and pack their token ids into sequences of at most ``window`` tokens.

    Each document is split into full windows plus a remainder, and :func:`place_pieces` bin-packs the remainders.
    Every token is assigned to exactly one sequence.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens``,
    its ``ids`` as the bytes of a ``tokenizer.id_type`` array, and its ``sequence_id`` and ``offset``.

    Null or empty text is encoded as just ``end_id``, and long text is never truncated. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the row whose text sorts last. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    id_type = tokenizer.id_type

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_split_into_pieces(batch, window, id_type) for batch in batches)

    with Workspace() as workspace:
        pieces = materialise(
            tokenizer.encode(workspace, texts, end_id, split_documents, _PIECE_SCHEMA)
        )
    return place_pieces(pieces, id_type.itemsize, window, max_padding)


def place_pieces(
    pieces: DataFrame, id_bytes: int, window: int, max_padding: float
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both contiguous from 0. Pieces must fit the window.

    Only the length histogram is collected to the driver, for :func:`plan_patterns`. If a pattern's padding fraction
    would exceed ``max_padding``, its pieces are concatenated and split at sequence boundaries instead, so only the
    final sequence can exceed the limit. Pieces of equal length are assigned in hash order, so the result does not
    depend on partitioning.
    """
    patterns = plan_patterns(dict(pieces.groupBy("length").count().collect()), window)
    slot_rows = np.array(
        list(_generate_slots(patterns, window, max_padding)), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    # Safe to broadcast: the plan has only a few patterns per possible length, regardless of the number of pieces.
    slots = broadcast(
        pieces.sparkSession.createDataFrame(pa.table(list(slot_rows.T), _SLOT_COLUMNS))
    )
    index_in_slot = col("number") - col("first")
    position = col("position") + index_in_slot * col("stride")
    head_length = least("length", window - position % window)

    def slice_piece(slice_start: Column, length: Column) -> Column:
        return struct(
            col("doc_id"),
            (col("start") + slice_start).alias("start"),
            length.alias("length"),
            col("doc_tokens"),
            substring("ids", slice_start * id_bytes + 1, length * id_bytes).alias(
                "ids"
            ),
            call_function("div", position + slice_start, lit(window)).alias(
                "sequence_id"
            ),
            ((position + slice_start) % window).alias("offset"),
        )

    candidates = with_group_row_number(
        pieces, ["length"], ["doc_id", "start"], "number"
    ).join(slots, "length")
    slices = array(
        slice_piece(lit(0), head_length),
        slice_piece(head_length, col("length") - head_length),
    )
    return (
        candidates.filter(index_in_slot.between(0, col("count") - 1))
        .select(inline(slices))
        .filter(col("length") > 0)
    )


def assemble_sequences(
    pieces: DataFrame, id_bytes: int, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``ids``, and its pieces' ``doc_ids`` and ``offsets``.

    Sequences are padded to ``window`` unless their token count is a power of two.
    """
    parts = col("parts")
    n_tokens = col("n_tokens")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"),
    )
    ids = aggregate(parts["ids"], lit(b""), lambda acc, x: concat(acc, x))
    padded_bytes = when(bit_count(n_tokens) == 1, n_tokens).otherwise(window) * id_bytes
    return sequences.select(
        "sequence_id",
        n_tokens,
        rpad(
            ids, padded_bytes.cast("int"), lit(pad_id.to_bytes(id_bytes, "little"))
        ).alias("ids"),
        parts["doc_id"].alias("doc_ids"),
        parts["offset"].alias("offsets"),
    )


def _split_into_pieces(
    batch: pa.RecordBatch, window: int, id_type: np.dtype
) -> pa.RecordBatch:
    ids, bounds = flatten_lists(batch["ids"])
    token_counts = np.diff(bounds)
    piece_counts = -(-token_counts // window)
    rows = np.repeat(np.arange(len(batch)), piece_counts)
    starts = concat_ranges(0, piece_counts) * window
    lengths = np.minimum(token_counts[rows] - starts, window)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[rows],
            "ids": to_binary_array(
                ids.to_numpy().astype(id_type), lengths_to_bounds(lengths)
            ),
        }
    )


def _generate_slots(
    patterns: list[Pattern], window: int, max_padding: float
) -> Iterator[tuple[int, ...]]:
    """Yield slots that map pieces to global token positions across all sequences.

    A slot holds ``count`` pieces of the same ``length``, starting at row number ``first``. They are placed
    ``stride`` tokens apart, starting at ``position``.
    """
    assigned_counts = Counter()
    leftover_counts = Counter()
    position = 0
    for lengths, repeats in patterns:
        if sum(lengths) < window * (1 - max_padding):
            leftover_counts.update(
                {length: count * repeats for length, count in Counter(lengths).items()}
            )
            continue
        for length, offset in zip(lengths, lengths_to_bounds(lengths)):
            yield length, assigned_counts[length], repeats, position + offset, window
            assigned_counts[length] += repeats
        position += repeats * window
    for length, count in leftover_counts.items():
        yield length, assigned_counts[length], count, position, length
        position += count * length
