"""Turn raw documents into packed training sequences: filter by quality, deduplicate at three levels, and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels`` tables.
All stages except the last preserve the input columns and keep ``n_chars`` in sync with the text.

Every stage processes the full text, passes other columns through regardless of name, and returns no rows for empty
input. Rows with a null id are dropped, and duplicate ids resolve to the row whose text sorts last. Null text is
treated as empty. A stage drops documents that it empties, but is not responsible for those that were already empty.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from listing_ledger.llm.groups import deduplicate_by_id
from listing_ledger.llm.jobs import (
    MIN_QUALITY,
    build_packing_manifest,
    build_quality_score,
    read_corpus_table,
)
from listing_ledger.llm.line_runs import remove_repeated_lines
from listing_ledger.llm.near_documents import drop_near_duplicates
from listing_ledger.llm.repeated_units import remove_repeated_units
from listing_ledger.llm.sketches import Sketcher
from listing_ledger.llm.workspace import Workspace
from listing_ledger.operators.frames import with_columns_computed_once


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return docs.filter(
        build_quality_score(docs, read_corpus_table(spark, sf_dir, "labels"))
        >= MIN_QUALITY
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen lines. Lines that are both very short and rare are only removed within a repeated run."""
    return _apply_text_removal(docs, remove_repeated_lines, "removed_lines")


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs, Sketcher(threshold=0.8, shingle_words=5))


def dedup_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate single lines and 50-word passages, keeping the first occurrence."""
    return _apply_text_removal(docs, remove_repeated_units, "removed")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into sequences of 1,024 tokens."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_near_copies),
    ("substring_dedup", dedup_substrings),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_workspace = Workspace()
    for _, stage in STAGES:
        current_workspace = Workspace()
        docs = current_workspace.store(stage(spark, docs, sf_dir))
        previous_workspace.close()
        previous_workspace = current_workspace
    return docs


def _apply_text_removal(
    docs: DataFrame, remove_fn: Callable[[DataFrame], DataFrame], removed_col: str
) -> DataFrame:
    """Apply ``remove_fn`` to the text, update ``n_chars``, and drop documents that become blank."""
    cleaned = remove_fn(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    flagged = with_columns_computed_once(
        cleaned, new_text=col("text"), changed=size(removed_col) > 0
    )
    text = col("new_text")
    changed = col("changed")
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(changed, length).otherwise(col("row.n_chars"))
        )
    return (
        flagged.filter(~changed | text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )
