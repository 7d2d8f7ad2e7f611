"""Line-level deduplication: long runs are detected by winnowing, and shorter duplicates line by line.

See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
Uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from listing_ledger.llm.groups import (
    select_id_and_text,
    find_duplicate_rows,
    deduplicate_by_id,
    with_group_totals,
)
from listing_ledger.llm.results import with_results
from listing_ledger.llm.workspace import Workspace, materialise
from listing_ledger.operators.frames import (
    ensure_parallelism,
    with_columns_computed_once,
)
from listing_ledger.operators.unions import union_by_name

_PADDING = " \t\r\f\v"


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = 3,
    gram_lines: int = 2,
    short_below: int = 10,
    rare_below: int = 5,
) -> DataFrame:
    """Remove duplicate lines and runs of at least ``min_lines`` lines corpus-wide, keeping the first occurrence.

    A line with fewer than ``short_below`` bytes and fewer than ``rare_below`` total occurrences is treated as a
    coincidental match and is removed only as part of a duplicate run. Set either to 0 to remove all duplicate lines.

    Every n-gram of ``gram_lines`` lines is hashed, and the minimum hash in each window of ``min_lines`` lines becomes
    a fingerprint, so identical runs are guaranteed to share one. Fingerprint matches are extended in both directions
    to ``min_lines`` lines and removed if they still match an earlier position. These windows overlap, so longer runs
    are removed in full. Duplicates are detected on the original input, using 64-bit line hashes.

    Lines are trimmed before comparison. Blank lines are ignored when matching and are removed only when they fall
    inside a duplicate run.

    Returns the documents with the deduplicated ``text``, the original ``n_lines`` and ``removed_lines`` (zero-based
    line numbers). These overwrite columns of the same name; other columns pass through. Null and empty texts have
    no lines and are unchanged, and long texts are never truncated. Rows with a null id are dropped, and for duplicate
    ids the row with the greatest text is used. Empty input produces empty output.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must lie between 1 and min_lines")
    documents = deduplicate_by_id(documents, "doc_id", "text")
    texts = ensure_parallelism(select_id_and_text(documents))
    with Workspace() as workspace:
        fingerprints = workspace.store(
            compute_fingerprints(texts, min_lines, gram_lines)
        )
        matches = with_group_totals(
            fingerprints, ["fingerprint"], ["doc_id", "position"]
        ).filter(col("group_size") > 1)
        duplicate_runs = find_duplicate_rows(
            workspace.store(_extend_matches(matches, min_lines)),
            ["run"],
            ["doc_id", "first"],
        )
        duplicate_lines = _find_duplicate_lines(
            workspace.store(_hash_lines(texts)), short_below, rare_below
        )
        duplicates = union_by_name([duplicate_runs.drop("run"), duplicate_lines])
        line_numbers = flatten(collect_list(sequence("first", "last")))
        removed = materialise(
            duplicates.groupBy("doc_id").agg(
                sort_array(array_distinct(line_numbers)).alias("lines")
            )
        )
    return with_results(documents, removed, _line_removal_columns)


def compute_fingerprints(
    texts: DataFrame, min_lines: int, gram_lines: int
) -> DataFrame:
    """Return one row per document ``fingerprint``, with its ``position`` among non-blank lines and its ``context``.

    The context holds the ``number`` and ``hash`` of each line in any ``min_lines`` window containing the fingerprint.
    """
    lines = col("lines")
    ngrams = col("grams")
    max_offset = min_lines - gram_lines

    def build_line_struct(line: Column, line_number: Column) -> Column:
        trimmed = btrim(line, lit(_PADDING))
        return when(
            trimmed != "",
            struct(line_number.alias("number"), xxhash64(trimmed).alias("hash")),
        )

    def hash_ngram(start: Column) -> Column:
        return xxhash64(
            *(lines[start + offset]["hash"] for offset in range(gram_lines))
        )

    def find_window_argmin(start: Column) -> Column:
        positions = (start + offset for offset in range(max_offset + 1))
        return array_min(
            array(
                *(
                    struct(ngrams[pos].alias("hash"), pos.alias("at"))
                    for pos in positions
                )
            )
        )["at"]

    def build_fingerprint_struct(pos: Column) -> Column:
        context = array_compact(
            array(
                *(get(lines, pos + offset) for offset in range(-max_offset, min_lines))
            )
        )
        return struct(
            ngrams[pos].alias("fingerprint"),
            pos.alias("position"),
            context.alias("context"),
        )

    hashed = with_columns_computed_once(
        texts, lines=array_compact(transform(split("text", "\n"), build_line_struct))
    )
    eligible_docs = hashed.filter(size(lines) >= min_lines).select("doc_id", lines)
    with_ngrams = with_columns_computed_once(
        eligible_docs, grams=transform(_window_starts(lines, gram_lines), hash_ngram)
    )
    fingerprint_positions = array_distinct(
        transform(_window_starts(lines, min_lines), find_window_argmin)
    )
    return with_ngrams.select(
        "doc_id", inline(transform(fingerprint_positions, build_fingerprint_struct))
    )


def _extend_matches(matches: DataFrame, min_lines: int) -> DataFrame:
    """Explode each match into ``min_lines`` windows, with line hashes (``run``) and ``first``/``last`` line numbers."""
    context, start = col("context"), col("start")
    return matches.select(
        "doc_id", context, explode(_window_starts(context, min_lines)).alias("start")
    ).select(
        "doc_id",
        F.slice(context["hash"], start + 1, min_lines).alias("run"),
        context[start]["number"].alias("first"),
        context[start + min_lines - 1]["number"].alias("last"),
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return the ``number``, ``hash`` and byte ``length`` of each non-blank line."""
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("number", "line")
    )
    trimmed = btrim("line", lit(_PADDING))
    return lines.filter(trimmed != "").select(
        "doc_id",
        "number",
        xxhash64(trimmed).alias("hash"),
        octet_length(trimmed).alias("length"),
    )


def _find_duplicate_lines(
    lines: DataFrame, short_below: int, rare_below: int
) -> DataFrame:
    """Return repeats of earlier lines as one-line ``first``/``last`` spans, unless they are both short and rare."""
    order_cols = ["doc_id", "number"]
    n_occurrences = col("group_size")
    position = struct(*order_cols)
    line_stats = with_group_totals(
        lines,
        ["hash"],
        order_cols,
        earliest=(F.min, position),
        n_bytes=(F.max, "length"),
    )
    is_short_and_rare = (col("n_bytes") < short_below) & (n_occurrences < rare_below)
    duplicates = line_stats.filter((n_occurrences > 1) & ~is_short_and_rare).filter(
        position > col("earliest")
    )
    return duplicates.select(
        "doc_id", col("number").alias("first"), col("number").alias("last")
    )


def _window_starts(items: Column, window_size: int) -> Column:
    return sequence(lit(0), size(items) - window_size)


def _line_removal_columns(removed: Column) -> dict[str, Column]:
    text, lines = col("text"), split("text", "\n")

    def join_remaining_lines(all_lines: Column) -> Column:
        return array_join(
            transform(
                array_except(_window_starts(all_lines, 1), removed["lines"]),
                lambda i: all_lines[i],
            ),
            "\n",
        )

    return {
        # Passing the lines through a lambda splits the text once instead of once per line.
        "text": when(removed.isNull(), text).otherwise(
            transform(array(lines), join_remaining_lines)[0]
        ),
        "n_lines": when(text != "", size(lines)).otherwise(0),
        "removed_lines": coalesce(removed["lines"], array()),
    }
