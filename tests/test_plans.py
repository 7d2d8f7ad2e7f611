"""Test the physical plan properties that affect scalability, and job behaviour on empty tables."""

import re

import pytest

from listing_ledger.operators import graphs
from listing_ledger.operators.joins import IdSet
from listing_ledger.plans.catalog import JOBS
from tests.support.ahead import run_in_background
from tests.support.plans import (
    capture_job_operators,
    assert_sound,
    get_operator_names,
    explain_plan,
    watching_computed_frames,
)
from tests.support.tables import assert_same_rows

JOBS_ACCEPTING_EMPTY_WATCHLIST = [name for name in JOBS if name != "scrape_to_history"]


@pytest.fixture(scope="module")
def check_on_empty_tables(spark, empty_dir):
    def assert_empty_result(name):
        assert JOBS[name](spark, empty_dir).collect() == []

    with watching_computed_frames(assert_sound):
        yield from run_in_background(
            assert_empty_result, JOBS_ACCEPTING_EMPTY_WATCHLIST
        )


@pytest.fixture
def nothing_is_broadcast(settings, monkeypatch):
    monkeypatch.setattr(IdSet, "MAX_BROADCAST", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("name", JOBS_ACCEPTING_EMPTY_WATCHLIST)
def test_empty_input_returns_no_rows_and_passes_plan_checks(
    check_on_empty_tables, name
):
    check_on_empty_tables(name)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("tag_changelog", 0),
        ("last_two_milestones", 1),
        ("first_releases", 1),
        ("app_summary", 2),
        ("vote_velocity", 2),
    ],
)
def test_shuffle_count(spark, sample_dir, name, shuffles):
    assert (
        get_operator_names(JOBS[name](spark, sample_dir)).count("Exchange") == shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "app_summary",
        "first_releases",
        "release_cohorts",
        "install_tile_check",
        "widen_attributes",
        "star_scores",
    ],
)
def test_rows_are_reduced_before_every_shuffle(spark, sample_dir, name):
    operators = get_operator_names(JOBS[name](spark, sample_dir))
    shuffle_inputs = {
        upstream for upstream, op in zip(operators, operators[1:]) if op == "Exchange"
    }
    assert shuffle_inputs and shuffle_inputs <= {
        "WindowGroupLimit",
        "HashAggregate",
        "ObjectHashAggregate",
        "SortAggregate",
    }


def test_tag_filter_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = explain_plan(JOBS["install_growth"](spark, sample_dir))
    assert "StringContains(description,installs)" in plan
    assert (
        "ReadSchema: struct<app_name:string,date_text:string,description:string>"
        in plan
    )


@pytest.mark.parametrize(
    "name", ["extract_changelog", "extract_tiles", "extract_rating_payload"]
)
def test_pages_are_parsed_once_with_column_pruning(spark, sample_dir, name):
    result_df = JOBS[name](spark, sample_dir)
    assert get_operator_names(result_df).count("MapInArrow") == 1
    assert "ReadSchema: struct<fetch_id:bigint,html:string>" in explain_plan(result_df)


@pytest.mark.parametrize(
    "name", ["rating_points", "decode_rating_items", "rating_trend"]
)
def test_payloads_are_decoded_in_single_jvm_operator(spark, sample_dir, name):
    plan = explain_plan(JOBS[name](spark, sample_dir))
    assert sum("read to the end" in op for op in plan.split("\n\n(")) == 1
    assert not re.search("Python|Arrow", plan)


def test_plan_check_detects_nested_loop_join_on_write(spark, folder):
    with watching_computed_frames(assert_sound), pytest.raises(
        AssertionError, match="NestedLoop"
    ):
        spark.range(2).crossJoin(spark.range(2).toDF("other")).write.parquet(
            folder.path
        )


@pytest.mark.parametrize(
    ("name", "tables"),
    [("follow_links", 1), ("latest_page_snapshots", 1), ("load_rejects", 2)],
)
def test_html_is_shuffled_once_and_never_ranked_or_aggregated(
    spark, awkward_dir, nothing_is_broadcast, name, tables
):
    html_operators = [
        op
        for op, details in capture_job_operators(lambda: JOBS[name](spark, awkward_dir))
        if "html#" in details
    ]
    assert html_operators.count("Exchange") == tables
    assert not [op for op in html_operators if re.search("Window|Aggregate", op)]


def test_download_history_scans_changelog_entries_twice(
    spark, awkward_dir, nothing_is_broadcast
):
    operators = capture_job_operators(
        lambda: JOBS["download_history"](spark, awkward_dir)
    )
    assert (
        sum(
            op == "Scan" and "changelog_entries.parquet" in details
            for op, details in operators
        )
        == 2
    )


def test_expire_history_scans_tiles_once_and_does_not_shuffle_stored_rows(
    spark, awkward_dir
):
    operators = capture_job_operators(
        lambda: JOBS["expire_history"](spark, awkward_dir)
    )
    assert not [
        op
        for op, details in operators
        if op == "Exchange" and re.search("rating_status#|update#", details)
    ]
    assert not [op for op, details in operators if "file_path" in details]
    assert (
        sum(
            op == "Scan" and "info_tiles.parquet" in details
            for op, details in operators
        )
        == 1
    )


def test_each_bfs_level_writes_only_its_own_nodes(
    spark, nothing_is_broadcast, monkeypatch
):
    monkeypatch.setattr(graphs, "EDGES_PER_SLICE", 2)
    edges_df = spark.createDataFrame(
        [*((0, n) for n in range(1, 8)), (7, 8), (8, 0), (8, 9)], "node int, target int"
    )
    paths_df = graphs.shortest_paths(
        edges_df, edges_df.select("node").filter("node = 0")
    )
    assert_same_rows(
        paths_df, [(0, 0, 0), *((n, 1, 0) for n in range(1, 8)), (8, 2, 0), (9, 3, 0)]
    )
    assert all(
        spark.read.parquet(file).select("depth").distinct().count() <= 1
        for file in paths_df.inputFiles()
    )
