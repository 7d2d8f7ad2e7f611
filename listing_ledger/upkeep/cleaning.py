"""Changelog deduplication, row replacement and small-file compaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, when, year

from listing_ledger.operators.changelog import BATCH_APP_KEYS
from listing_ledger.operators.counting import count_positions
from listing_ledger.operators.joins import KeySet, skew_join
from listing_ledger.sources.tables import Table

# Records the table part a row was read from. Attribute keys never contain spaces, so the name cannot collide.
SOURCE_PART_COLUMN = "stored in"


class CompactionError(RuntimeError):
    """Raised when a compacted copy does not match the original table. The table is left unchanged."""


def keep_first_visits(entries: DataFrame) -> DataFrame:
    """Deduplicate entries and keep only those from each app's first visit in each batch.

    All visits with an empty ``app_name`` are kept, since they may be different apps.
    """
    unnamed_visit_key = when(col("app_name") == "", col("page_seq"))
    first_visits = entries.groupBy(*BATCH_APP_KEYS, unnamed_visit_key).agg(
        F.min("page_seq").alias("page_seq")
    )
    return skew_join(
        entries.distinct(), first_visits, [*BATCH_APP_KEYS, "page_seq"], "left_semi"
    ).select(entries.columns)


def build_cleaning_report(entries: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Count the rows :func:`keep_first_visits` dropped per batch as duplicates (``copies``) and as ``revisits``."""
    visit_counts = count_positions(entries, ["batch_id", "page_seq"])
    input_counts = visit_counts.groupBy("batch_id").agg(
        F.sum("rows").alias("rows_in"), F.sum("positions").alias("unique")
    )
    output_counts = cleaned.groupBy("batch_id").agg(count("*").alias("rows_kept"))
    return input_counts.join(output_counts, "batch_id").select(
        "batch_id",
        "rows_in",
        (col("rows_in") - col("unique")).alias("copies"),
        (col("unique") - col("rows_kept")).alias("revisits"),
        "rows_kept",
    )


def replace_rows(
    table: Table,
    parts: Sequence[str],
    keys: DataFrame,
    new_rows: DataFrame | None = None,
) -> None:
    """Atomically delete rows matching ``keys`` from ``parts`` and insert any ``new_rows``. Keys must be distinct."""
    output_rows = new_rows
    if parts:
        retained_rows = (
            KeySet(keys)
            .omit(table.read(parts=parts, origin=SOURCE_PART_COLUMN))
            .drop(SOURCE_PART_COLUMN)
        )
        output_rows = (
            retained_rows
            if new_rows is None
            else retained_rows.unionByName(new_rows, allowMissingColumns=True)
        )
    table.replace(
        output_rows,
        parts,
        partition_by=["entry_year"] if "entry_year" in output_rows.columns else [],
    )


def compact_by_year(table: Table, date_column: str = "date") -> None:
    """Compact a table into one partition per ``entry_year`` of ``date_column``; null dates get their own partition.

    Spark sizes the files: it coalesces a small year into one file and splits a large year across tasks. The new
    copy is committed only after its row count is validated, and readers see the old one until then. Loads
    appended concurrently are left unchanged.
    """
    parts = table.parts()
    df = table.read(parts=parts).withColumn("entry_year", year(date_column))
    expected_count = df.count()

    def validate_row_count(compacted: DataFrame) -> None:
        if (actual_count := compacted.count()) != expected_count:
            raise CompactionError(
                f"the copy of {table.folder.path} has {actual_count} rows instead of {expected_count}"
            )

    if expected_count:
        table.replace(
            df.hint("rebalance", "entry_year"),
            parts=parts,
            partition_by=["entry_year"],
            check=validate_row_count,
        )


def read_years(
    table: Table, start_year: int, end_year: int, date_column: str = "date"
) -> DataFrame:
    """Read the rows in an inclusive year range, using partition pruning if the table is compacted."""
    df = table.read().filter(year(date_column).between(start_year, end_year))
    if "entry_year" not in df.columns:
        return df
    # Rows appended since the last compaction are not partitioned yet, so their entry_year is null.
    return df.filter(
        isnull("entry_year") | col("entry_year").between(start_year, end_year)
    ).drop("entry_year")


def summarise_by_year(history: DataFrame, date_column: str = "date") -> DataFrame:
    """Return row, app and batch counts and the date range for each ``entry_year`` of a history."""
    batch_app_stats = history.groupBy(
        year(date_column).alias("entry_year"), *BATCH_APP_KEYS
    ).agg(
        count("*").alias("rows"),
        F.min(date_column).alias("first"),
        F.max(date_column).alias("last"),
    )
    return batch_app_stats.groupBy("entry_year").agg(
        F.sum("rows").alias("row_count"),
        count_distinct("app_name").alias("apps"),
        count_distinct("batch_id").alias("batches"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
