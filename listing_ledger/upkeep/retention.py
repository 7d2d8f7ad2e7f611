"""Retention for history tables: archive old snapshots without data loss.

A *snapshot* is the set of history rows for one batch and app.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, trunc, when

from listing_ledger.functions.dates import timestamp_literal
from listing_ledger.operators.changelog import BATCH_APP_KEYS
from listing_ledger.operators.frames import stored
from listing_ledger.operators.joins import KeySet
from listing_ledger.operators.unions import count_rows_by_key
from listing_ledger.sources.tables import Table
from listing_ledger.upkeep.cleaning import SOURCE_PART_COLUMN, replace_rows

# How long every crawl is retained when no cutoff is given.
RETENTION = timedelta(days=184)

_SNAPSHOT_KEY_SCHEMA = "batch_id bigint, app_name string"


def get_snapshot_times(fragments: DataFrame) -> DataFrame:
    """Return the latest fetch timestamp for each batch and app as ``time``."""
    return fragments.groupBy(*BATCH_APP_KEYS).agg(F.max("fetched_at").alias("time"))


def expire_snapshots(
    history: Table, archive: Table, snapshot_times: DataFrame, cutoff: datetime
) -> None:
    """Move snapshots older than ``cutoff`` to the archive, retaining the latest of them per app and quarter.

    Snapshots without a timestamp are retained, as are those without an app name, which may mix apps. Rows are
    archived with their source part name before they are deleted. A retry uses that name to skip archived rows, so it
    completes an interrupted run without creating duplicates. Only parts with expired rows are rewritten.
    """
    part_snapshot_keys = [SOURCE_PART_COLUMN, *BATCH_APP_KEYS]
    snapshots = (
        history.read(_SNAPSHOT_KEY_SCHEMA, origin=SOURCE_PART_COLUMN)
        .distinct()
        .join(snapshot_times, list(BATCH_APP_KEYS))
    )
    old_snapshots = snapshots.filter(
        (col("time") < timestamp_literal(cutoff)) & (col("app_name") != "")
    )
    by_quarter = old_snapshots.groupBy(
        "app_name", trunc(col("time").cast("date"), "quarter")
    )
    latest_per_quarter = by_quarter.agg(
        F.max(struct("time", "batch_id"))["batch_id"].alias("batch_id")
    )
    expired = stored(
        old_snapshots.join(
            latest_per_quarter, list(BATCH_APP_KEYS), "left_anti"
        ).select(part_snapshot_keys)
    )
    if parts := [
        row[SOURCE_PART_COLUMN]
        for row in expired.select(SOURCE_PART_COLUMN).distinct().collect()
    ]:
        expired_keys = expired.select(*BATCH_APP_KEYS).distinct()
        archived_keys = stored(
            archive.read(f"`{SOURCE_PART_COLUMN}` string, {_SNAPSHOT_KEY_SCHEMA}")
            .filter(col(SOURCE_PART_COLUMN).isin(parts))
            .distinct()
        )
        expired_rows = KeySet(expired_keys).pick(
            history.read(parts=parts, origin=SOURCE_PART_COLUMN)
        )
        archive.append(KeySet(archived_keys).omit(expired_rows))
        replace_rows(history, parts, expired_keys)
    history.free_space()


def build_retention_report(
    history: Table, archive: Table, snapshot_times: DataFrame
) -> DataFrame:
    """Return each app's retained and archived row and snapshot counts, and the batch of its oldest retained snapshot."""
    is_retained = col("kept") > 0
    is_archived = col("archived") > 0
    row_counts = count_rows_by_key(
        BATCH_APP_KEYS,
        {
            "kept": history.read(_SNAPSHOT_KEY_SCHEMA),
            "archived": archive.read(_SNAPSHOT_KEY_SCHEMA),
        },
    )
    return (
        row_counts.join(snapshot_times, list(BATCH_APP_KEYS), "left")
        .groupBy("app_name")
        .agg(
            F.sum("kept").alias("rows_kept"),
            F.sum("archived").alias("rows_archived"),
            count_if(is_retained).alias("snapshots_kept"),
            count_if(is_archived).alias("snapshots_archived"),
            F.min(when(is_retained, struct("time", "batch_id")))["batch_id"].alias(
                "oldest_batch_id"
            ),
        )
    )
