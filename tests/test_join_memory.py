"""Test join memory usage. A task retains the sort buffers of every partition it joins, so it must join at most one."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id

from listing_ledger.operators.joins import IdSet, SaltedJoin
from listing_ledger.plans.catalog import JOBS
from tests.support.plans import capture_job_operators, get_operator_names
from tests.support.tables import assert_same_rows

JOINING_JOBS = [
    "changelog_revisions",
    "crawl_coverage",
    "audit_damaged_pages",
    "download_history_from_pages",
    "repair_history",
    "scrape_to_history",
]


@pytest.fixture(autouse=True)
def joins_are_sorted(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize(
    ("count", "tasks"), [(200, 4), (1_000, 16), (10_000, 20), (30_000, 30)]
)
def test_salted_join_uses_one_partition_per_task_and_scales_with_row_count(
    spark, settings, count, tasks
):
    settings({"spark.sql.shuffle.partitions": "20"})
    df = spark.range(count)
    lookup_df = spark.range(count).selectExpr("id", "-id AS content")
    joined_df = SaltedJoin(df, ["id"], rows_per_task=1_000).join(df, lookup_df)
    partitions_df = joined_df.select(
        spark_partition_id(), pmod(F.hash("id"), lit(tasks))
    ).distinct()
    assert_same_rows(
        partitions_df, [(partition_id, partition_id) for partition_id in range(tasks)]
    )
    assert joined_df.filter("content = -id").count() == count


@pytest.mark.parametrize("name", JOINING_JOBS)
def test_joined_partitions_are_not_coalesced(spark, awkward_dir, name):
    operators = {
        operator
        for operator, _ in capture_job_operators(lambda: JOBS[name](spark, awkward_dir))
    }
    assert "SortMergeJoin" in operators and "Coalesce" not in operators


def test_developer_pages_are_hash_partitioned_by_fetch_id_to_avoid_sort(
    spark, awkward_dir
):
    operators = capture_job_operators(
        lambda: JOBS["crawl_coverage"](spark, awkward_dir)
    )
    shuffles = [
        details
        for operator, details in operators
        if operator == "Exchange" and "html#" in details
    ]
    assert shuffles and all(
        "hashpartitioning(fetch_id#" in details for details in shuffles
    )


def test_audit_does_not_buffer_pages_or_text_values(spark, awkward_dir):
    operators = capture_job_operators(
        lambda: JOBS["audit_damaged_pages"](spark, awkward_dir)
    )
    collect_set_aggs = [
        details for _, details in operators if "partial_collect_set" in details
    ]
    assert len(collect_set_aggs) == 2 and not any(
        "value#" in details for details in collect_set_aggs
    )
    assert not any("RoundRobinPartitioning" in details for _, details in operators)


@pytest.mark.parametrize(
    ("count", "join"), [(8, "ShuffledHashJoin"), (9, "SortMergeJoin")]
)
def test_id_set_uses_hash_join_only_within_partition_limit(
    spark, settings, monkeypatch, count, join
):
    settings({"spark.sql.shuffle.partitions": "4"})
    monkeypatch.setattr(IdSet, "MAX_BROADCAST", 0)
    monkeypatch.setattr(IdSet, "MAX_PER_PARTITION", 2)
    df = spark.createDataFrame([(3,), (3,), (None,), (7,), (20,)], "id bigint")
    matched_df = IdSet(spark.range(count), "id").pick(df)
    assert join in get_operator_names(matched_df)
    assert_same_rows(matched_df, [(3,), (3,), (7,)])


@pytest.mark.parametrize("name", ["download_history_from_pages", "scrape_to_history"])
def test_large_load_filters_pages_without_sorting_html(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(IdSet, "MAX_BROADCAST", 0)
    html_operators = {
        operator
        for operator, details in capture_job_operators(
            lambda: JOBS[name](spark, awkward_dir)
        )
        if "html#" in details
    }
    assert "Exchange" in html_operators and "Sort" not in html_operators


def test_repair_report_aggregates_history_before_sorting(spark, awkward_dir):
    operators = get_operator_names(JOBS["repair_history"](spark, awkward_dir))
    assert operators[operators.index("Union") + 1] == "HashAggregate"
