"""Track install milestones from a stream of changelog entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter

from listing_ledger.functions.changelog import install_level
from listing_ledger.operators.changelog import (
    filter_install_events,
    pair_milestones,
    with_date,
)
from listing_ledger.operators.frames import checkpoint_frame, with_columns_computed_once
from listing_ledger.operators.ranking import last_n_per_group
from listing_ledger.sources.folders import Folder
from listing_ledger.sources.tables import KeyedTable, Table
from listing_ledger.streaming.job import StreamJob, micro_batch_load_id


class MilestoneAlerts(StreamJob):
    """Appends an alert the first time an app is seen at an install level, ignoring duplicates from recrawls.

    The state holds one row per alert. Deduplication uses an aggregation, which combines rows map-side, because
    ``dropDuplicates`` would shuffle every event for a popular app's level to a single task.
    """

    INPUTS = ("changelog_entries",)
    UNREAD = {"changelog_entries": ("status_text", "change_type")}

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = (
            "app_name string, level bigint, batch_id bigint, fetched_at timestamp_ntz"
        )
        self.alerts = Table(folder / "milestone_alerts", schema)

    def writer(self, entries: DataFrame) -> DataStreamWriter:
        install_events = with_columns_computed_once(
            entries, level=install_level(col("description"))
        ).filter(isnotnull("level"))
        # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across replays.
        milestones = (
            install_events.withColumn("arrived_at", current_timestamp())
            .groupBy("app_name", "level")
            .agg(
                F.min(struct("fetched_at", "batch_id")).alias("first"),
                (F.min("arrived_at") == F.max("arrived_at")).alias("is_new"),
            )
        )
        alerts = milestones.filter("is_new").select(
            "app_name", "level", "first.batch_id", "first.fetched_at"
        )
        return alerts.writeStream.outputMode("update").foreachBatch(self._append)

    def read(self) -> DataFrame:
        """Return all alerts so far, each with the earliest event from the micro-batch that triggered it."""
        return self.alerts.read()

    def _append(self, alerts: DataFrame, micro_batch_id: int) -> None:
        # A replayed micro-batch must be evaluated even if its alerts are already stored, or its state would be lost.
        self.alerts.append(
            checkpoint_frame(alerts), micro_batch_load_id(micro_batch_id)
        )


class LatestMilestones(StreamJob):
    """Maintains each app's latest two distinct milestones across all batches. The table is the only state."""

    INPUTS = ("changelog_entries",)
    UNREAD = {"changelog_entries": ("status_text", "change_type")}

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = "app_name string, date timestamp_ntz, label string"
        self.milestones = KeyedTable(
            folder / "latest_milestones",
            schema,
            ["app_name"],
            _keep_last_two_milestones,
        )

    def writer(self, entries: DataFrame) -> DataStreamWriter:
        milestones = (
            filter_install_events(with_date(entries))
            .select("app_name", "date", "label")
            .dropna()
        )
        return milestones.writeStream.foreachBatch(
            lambda batch_df, _: self.milestones.upsert(batch_df)
        )

    def read(self) -> DataFrame:
        """Return each app's latest and previous milestone. If an app has only one, it is used for both."""
        pairs = pair_milestones(
            self.milestones.current(), ("app_name",), struct("date", "label")
        )
        return pairs.select(
            "app_name",
            "latest_date",
            "latest_installs",
            "previous_date",
            "previous_installs",
        )


def _keep_last_two_milestones(milestones: DataFrame) -> DataFrame:
    return last_n_per_group(
        milestones.distinct(), ["app_name"], ["date", "label"], 2
    ).drop("from_end")
