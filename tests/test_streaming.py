"""Test late-data handling and crash recovery in streaming jobs. Full results are verified in the all-jobs tests."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from listing_ledger.history.options import LoadOptions
from listing_ledger.plans import streams
from listing_ledger.plans.sql import SqlLibrary
from listing_ledger.sources.crawl import SCHEMAS
from listing_ledger.sources.folders import Folder
from listing_ledger.streaming.ingest import BatchIngest, PageExtraction
from listing_ledger.streaming.job import replay
from listing_ledger.streaming.milestones import LatestMilestones, MilestoneAlerts
from listing_ledger.streaming.monitoring import CrawlSessions, FetchHealth, LinkFetchLag
from tests.support.tables import assert_same_rows, query

BASE_TIME = datetime(2024, 1, 1, 12)


def process_micro_batch(job, **tables):
    input_folder = job.folder / "inbox"
    for name in job.INPUTS:
        df = job.folder.spark.createDataFrame(tables.get(name, []), SCHEMAS[name])
        df.write.parquet((input_folder / name).path, "append")
    job.watch(input_folder).awaitTermination()
    return job.read()


def make_timestamp(seconds):
    return BASE_TIME + timedelta(seconds=seconds)


def test_emits_one_alert_per_milestone_matching_a_source_row(spark, data_dir):
    observations = set(query(data_dir, SqlLibrary().statement("milestone_sightings")))
    alerts = streams.stream_milestone_alerts(spark, data_dir).collect()
    assert_same_rows(
        (alert[:2] for alert in alerts),
        {observation[:2] for observation in observations},
    )
    assert set(map(tuple, alerts)) <= observations


def test_late_observation_does_not_change_existing_alert(folder):
    def make_entry(batch_id, seconds, description):
        return (
            batch_id,
            0,
            0,
            "app",
            make_timestamp(seconds),
            None,
            None,
            description,
            None,
        )

    job = MilestoneAlerts(folder)
    process_micro_batch(job, changelog_entries=[make_entry(2, 0, "10+ installs")])
    alerts_df = process_micro_batch(
        job,
        changelog_entries=[
            make_entry(1, -(10**7), "10+ installs"),
            make_entry(1, -(10**7), "5+ installs"),
        ],
    )
    assert_same_rows(
        alerts_df, [("app", 10, 2, BASE_TIME), ("app", 5, 1, make_timestamp(-(10**7)))]
    )


def test_late_visit_merges_two_sessions(folder):
    def make_visits(batch_id, *offsets):
        return [
            (batch_id, offset, "app", make_timestamp(offset), None)
            for offset in offsets
        ]

    job = CrawlSessions(folder)
    assert (
        process_micro_batch(
            job, rating_payloads=make_visits(1, 0, 600, 901) + make_visits(2, 0)
        ).count()
        == 4
    )
    expected = [
        (1, BASE_TIME, make_timestamp(600), 3, 300.0),
        (1, make_timestamp(901), make_timestamp(901), 1, None),
        (2, BASE_TIME, BASE_TIME, 1, None),
    ]
    assert_same_rows(
        process_micro_batch(job, rating_payloads=make_visits(1, 300, 600)), expected
    )


def test_link_match_is_updated_when_earlier_fetch_arrives_late(folder):
    def make_fetch(fetch_id, seconds):
        return fetch_id, 1, "https://s.example/a", None, make_timestamp(seconds), None

    job = LinkFetchLag(folder)
    link = (1, 0, "https://s.example/a")
    page = (
        1,
        1,
        "https://s.example/d/",
        None,
        BASE_TIME,
        "<a class=dev-page-table-app-link href=/a>",
    )
    assert_same_rows(
        process_micro_batch(
            job,
            developer_pages=[page],
            app_pages=[make_fetch(2, -1), make_fetch(3, 21_601)],
        ),
        [(*link, None, None)],
    )
    assert_same_rows(
        process_micro_batch(job, app_pages=[make_fetch(4, 21_600)]),
        [(*link, 4, 21_600.0)],
    )
    assert_same_rows(
        process_micro_batch(job, app_pages=[make_fetch(6, 0.5), make_fetch(5, 0.5)]),
        [(*link, 5, 0.5)],
    )


@pytest.mark.parametrize(
    "job_type",
    [
        BatchIngest,
        PageExtraction,
        MilestoneAlerts,
        LatestMilestones,
        FetchHealth,
        LinkFetchLag,
        CrawlSessions,
    ],
)
def test_crash_after_write_does_not_lose_or_duplicate_rows(
    awkward_dir, folder, job_type
):
    def create_job(name):
        return job_type(
            folder / name,
            *((awkward_dir, LoadOptions()) if job_type is BatchIngest else ()),
        )

    original_rename = Folder.rename_to

    def publish_and_crash(source, target):
        original_rename(source, target)
        if "_staging" in source.path:
            raise OSError("crashed")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(Folder, "rename_to", publish_and_crash)
        replay(create_job("crashing"), awkward_dir, deliveries=1)

    restarted_job = create_job("crashing")
    restarted_job.watch(restarted_job.folder / "inbox").awaitTermination()
    assert_same_rows(
        restarted_job.read(),
        replay(create_job("smooth"), awkward_dir, deliveries=1).collect(),
    )
