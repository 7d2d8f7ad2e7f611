"""Streaming jobs that monitor a running crawl: fetch failures, lag and throughput."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from listing_ledger.functions.charts import PAYLOAD_ASSIGNMENT
from listing_ledger.functions.dates import hour_of, seconds_between, time_bucket
from listing_ledger.operators.attributes import VISIT_KEYS
from listing_ledger.operators.crawl import FETCH_ORDER, PAGE_KEYS, get_final_url
from listing_ledger.operators.frames import checkpoint_frame
from listing_ledger.operators.joins import IdSet, skew_join
from listing_ledger.operators.pages import LAYOUT, Layout, parse_page_links
from listing_ledger.operators.sequences import join_next_event, sessionise
from listing_ledger.operators.unions import union_by_name
from listing_ledger.sources.folders import Folder
from listing_ledger.sources.tables import KeyedTable, Table
from listing_ledger.streaming.job import StreamJob, micro_batch_load_id

# URL substring that identifies the site's content warning page.
CONTENT_WARNING = "mature-warning"


class FetchHealth(StreamJob):
    """Maintains hourly counts over a stream of app page fetches. The state is one row per run and hour."""

    INPUTS = ("app_pages",)
    # The state is too small to benefit from more partitions, regardless of crawl size.
    SETTINGS = {"spark.sql.shuffle.partitions": "4"}
    COUNTS = ("fetches", "failed", "redirected", "warnings", "no_chart")

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = "run_id bigint, hour_start timestamp_ntz, " + ", ".join(
            f"{name} bigint" for name in self.COUNTS
        )
        self.hours = KeyedTable(
            folder / "fetch_health",
            schema,
            ["run_id", "hour_start"],
            self._latest_counts,
        )

    def writer(self, app_pages: DataFrame) -> DataStreamWriter:
        html = coalesce("html", lit(""))
        hourly_counts = app_pages.groupBy(
            "run_id", hour_of(col("fetched_at")).alias("hour_start")
        ).agg(
            count("*").alias("fetches"),
            count_if(html == "").alias("failed"),
            count_if(col("final_url") != col("url")).alias("redirected"),
            count_if(get_final_url().contains(CONTENT_WARNING)).alias("warnings"),
            count_if((html != "") & ~html.contains(PAYLOAD_ASSIGNMENT)).alias(
                "no_chart"
            ),
        )
        return hourly_counts.writeStream.outputMode("update").foreachBatch(
            lambda df, _: self.hours.upsert(df)
        )

    def read(self) -> DataFrame:
        """Return total, failed, redirected, content-warning and missing-chart fetch counts per run and hour."""
        return self.hours.current()

    def _latest_counts(self, hourly_counts: DataFrame) -> DataFrame:
        """Return the latest counts per run and hour. Counts never decrease, so the maximum is the latest."""
        return hourly_counts.groupBy("run_id", "hour_start").agg(
            *(F.max(name).alias(name) for name in self.COUNTS)
        )


class LinkFetchLag(StreamJob):
    """Matches each link in a stream of developer pages to its first fetch in a stream of app pages.

    A stream-stream join would pair every link to a promoted app with every fetch of it, and could report a
    link as unfetched only by dropping late rows. Instead, both sides are persisted, and each micro-batch looks
    for an earlier match for the links it affects.
    """

    INPUTS = ("developer_pages", "app_pages")
    UNREAD = {"app_pages": ("final_url", "html")}
    _LINK = ("developer_fetch_id", "pos", *PAGE_KEYS, "fetched_at")

    def __init__(
        self, folder: Folder, max_lag_seconds: int = 6 * 3_600, layout: Layout = LAYOUT
    ):
        super().__init__(folder)
        self.max_lag_seconds = max_lag_seconds
        self.layout = layout
        page_fields = "run_id bigint, url string, fetched_at timestamp_ntz"
        event_field = "event struct<fetched_at: timestamp_ntz, fetch_id: bigint>"
        self.fetches = Table(folder / "app_fetches", f"{page_fields}, fetch_id bigint")
        link_schema = (
            f"developer_fetch_id bigint, pos bigint, {page_fields}, {event_field}"
        )
        self.links = KeyedTable(
            folder / "link_matches", link_schema, self._LINK, self._best_matches
        )

    def writer(
        self, developer_pages: DataFrame, app_pages: DataFrame
    ) -> DataStreamWriter:
        streams = [
            developer_pages.select(
                *PAGE_KEYS, *FETCH_ORDER, "html", lit(False).alias("is_app")
            ),
            app_pages.select(*PAGE_KEYS, *FETCH_ORDER, lit(True).alias("is_app")),
        ]
        return union_by_name(streams).writeStream.foreachBatch(self.take_in)

    def take_in(self, micro_batch: DataFrame, micro_batch_id: int) -> None:
        """Match new links, and existing links to newly fetched pages, against all fetches from their runs."""
        new_fetches = self.fetches.append(
            micro_batch.filter("is_app").select(*PAGE_KEYS, *FETCH_ORDER),
            micro_batch_load_id(micro_batch_id),
        )
        new_links = parse_page_links(
            micro_batch.filter("not is_app"), self.layout.app_link
        ).select(
            col("fetch_id").alias("developer_fetch_id"),
            "pos",
            "run_id",
            col("link").alias("url"),
            "fetched_at",
        )
        in_run_range = IdSet(micro_batch, "run_id").in_range
        existing_links = self.links.read().filter(in_run_range).drop("event")
        affected_links = skew_join(
            existing_links,
            new_fetches.select(*PAGE_KEYS).distinct(),
            PAGE_KEYS,
            "left_semi",
        ).distinct()
        links = checkpoint_frame(affected_links.unionByName(new_links))
        self.links.upsert(
            join_next_event(
                links,
                self.fetches.read().filter(in_run_range),
                PAGE_KEYS,
                "fetched_at",
                slot_seconds=600,
            )
        )

    def read(self) -> DataFrame:
        """Return each link with its next fetch and the lag; both are null if none followed within ``max_lag_seconds``."""
        lag = seconds_between(col("fetched_at"), col("event.fetched_at"))
        within_max_lag = lag <= self.max_lag_seconds
        return self.links.current().select(
            "developer_fetch_id",
            "pos",
            col("url").alias("link"),
            when(within_max_lag, col("event.fetch_id")).alias("app_fetch_id"),
            when(within_max_lag, lag.cast("double")).alias("lag_seconds"),
        )

    def _best_matches(self, links: DataFrame) -> DataFrame:
        return links.groupBy(*self._LINK).agg(F.min("event").alias("event"))


class CrawlSessions(StreamJob):
    """Sessionises each crawl batch's visits by inactivity gap, from a stream of any fragment table.

    A late visit can merge two sessions that were already emitted, which a streaming ``session_window`` cannot
    retract. Visits are therefore persisted, and each micro-batch replaces the sessions of the crawl batches it affects.
    """

    INPUTS = ("rating_payloads",)
    UNREAD = {"rating_payloads": ("app_name", "payload")}

    def __init__(self, folder: Folder, max_gap_seconds: int = 300):
        super().__init__(folder)
        self.max_gap_seconds = max_gap_seconds
        self.visits = Table(
            folder / "visits",
            "batch_id bigint, page_seq bigint, fetched_at timestamp_ntz",
        )
        self.sessions = KeyedTable(
            folder / "crawl_sessions",
            "batch_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, visits bigint, revision bigint",
            ["batch_id"],
            _keep_latest_revision,
        )

    def writer(self, fragments: DataFrame) -> DataStreamWriter:
        return fragments.select(*VISIT_KEYS, "fetched_at").writeStream.foreachBatch(
            self.take_in
        )

    def take_in(self, visits: DataFrame, micro_batch_id: int) -> None:
        """Append one micro-batch of visits and recompute the sessions of the affected crawl batches."""
        batch_ids = IdSet(
            self.visits.append(visits, micro_batch_load_id(micro_batch_id)), "batch_id"
        )
        sessions = sessionise_visits(
            batch_ids.pick(self.visits.read()), self.max_gap_seconds
        )
        self.sessions.upsert(
            sessions.withColumn("revision", lit(micro_batch_id).cast("bigint"))
        )

    def read(self) -> DataFrame:
        """Return each session with its visit count and the mean number of seconds between visits."""
        duration = seconds_between(col("started_at"), col("ended_at")).cast("double")
        seconds_per_page = try_divide(duration, col("visits") - 1)
        return (
            self.sessions.current()
            .drop("revision")
            .withColumn("seconds_per_page", seconds_per_page)
        )


def sessionise_visits(visits: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Group each batch's distinct visits into sessions.

    No gap within a time bucket of ``max_gap_seconds`` can end a session, so visits are pre-aggregated to one row
    per bucket. A batch's window partition then holds only one row per few minutes, regardless of its page count.
    """
    buckets = (
        visits.distinct()
        .groupBy("batch_id", time_bucket(col("fetched_at"), max_gap_seconds))
        .agg(
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
            count("*").alias("visits"),
        )
    )
    max_gap = make_dt_interval(secs=lit(max_gap_seconds))
    sessions = sessionise(buckets, ["batch_id"], "first", "last", max_gap).groupBy(
        "batch_id", "stretch"
    )
    return sessions.agg(
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        F.sum("visits").alias("visits"),
    ).drop("stretch")


def _keep_latest_revision(sessions: DataFrame) -> DataFrame:
    latest_revision = F.max("revision").over(Window.partitionBy("batch_id"))
    return (
        sessions.withColumn("latest", latest_revision)
        .filter(col("revision") == col("latest"))
        .drop("latest")
        .distinct()
    )
