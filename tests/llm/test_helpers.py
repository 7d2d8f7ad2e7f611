"""Tests for the helpers shared by the corpus operators."""

import random
from itertools import groupby
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from listing_ledger.llm.batches import rebatch_by_key
from listing_ledger.llm.components import find_component_roots
from listing_ledger.llm.groups import with_group_row_number, with_group_totals
from listing_ledger.llm.hashing import split_words
from listing_ledger.llm.parcels import pack_ints, unpack_ints
from listing_ledger.llm.ragged import lengths_to_bounds, winnow
from listing_ledger.llm.workspace import Workspace
from listing_ledger.sources.folders import get_shared_root
from tests.llm.corpus import least_reachable
from tests.support.plans import get_operator_names

no_deadline = hypothesis_settings(deadline=None)


@no_deadline
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=20), max_size=5),
    st.integers(1, 6),
    st.integers(0, 3),
)
def test_winnow_selects_leftmost_minimum_per_span(sequences, window_size, extra_length):
    ranks = sum(sequences, [])
    bounds = lengths_to_bounds(list(map(len, sequences)))
    span_length = window_size + extra_length
    expected = [
        (start, min(range(start, start + window_size), key=ranks.__getitem__))
        for first, end in zip(bounds, bounds[1:])
        for start in range(first, end - span_length + 1)
    ]
    actual = zip(*winnow(np.array(ranks, np.uint32), bounds, span_length, window_size))
    assert [
        (start, min_index)
        for min_index, first, count in actual
        for start in range(first, first + count)
    ] == expected


@no_deadline
@given(
    st.lists(
        st.text("ab\x00é \n\x0b\x1c", max_size=40) | st.text("a", max_size=40),
        max_size=8,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [text.encode().split() for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    hashes = words.hashes().tolist()
    flat_words = sum(expected, [])
    assert len(set(zip(hashes, flat_words))) == len(set(hashes)) == len(set(flat_words))


@no_deadline
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)))
def test_pack_ints_round_trip(values):
    assert (
        unpack_ints(pack_ints(np.array(values, np.uint64)), np.uint64).tolist()
        == values
    )


@no_deadline
@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 7), st.integers(1, 7))
def test_rebatch_splits_at_first_key_boundary_after_min_rows(
    keys, batch_size, min_rows
):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    expected = [[]]
    for _, group in groupby(keys):
        expected += [[]] * (len(expected[-1]) >= min_rows)
        expected[-1] = expected[-1] + list(group)
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", min_rows)
    ] == list(filter(None, expected))


def test_skewed_key_is_distributed_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(9_000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    totals, numbered = with_group_totals(
        skewed_df, ["key"], ["id"], last=(F.max, "id")
    ), with_group_row_number(skewed_df, ["key"], ["id"], "n")
    totals, numbered = (
        result.withColumn("task", spark_partition_id()).collect()
        for result in (totals, numbered)
    )
    assert all(
        (row.group_size, row.last) == ((1, row.id) if row.key else (3_000, 8_997))
        for row in totals
    )
    assert sorted(row.n for row in numbered) == [0] * 6_000 + list(range(3_000))
    assert all(
        np.bincount([row.task for row in result]).max() < 9_000 / 12
        for result in (totals, numbered)
    )


@pytest.mark.parametrize(("tasks", "links_at_once"), [(1, 1_000), (3, 10)])
def test_connected_components_are_independent_of_partitioning(
    spark, settings, tasks, links_at_once
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(16)
    edges = [(rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(90)]
    edges_df = spark.createDataFrame(edges, "node bigint, target bigint").repartition(
        tasks
    )
    expected = [
        (node, root)
        for node, root in least_reachable(range(-60, 60), edges).items()
        if node != root
    ]
    assert (
        sorted(map(tuple, find_component_roots(edges_df, links_at_once).collect()))
        == expected
    )


def test_workspace_stores_bucketed_tables_in_shared_root_and_cleans_up(spark):
    tables_before = spark.catalog.listTables()
    with Workspace() as workspace:
        left, right = (
            workspace.store_bucketed(spark.range(9), "id", 4) for _ in range(2)
        )
        joined = left.join(right.hint("merge"), "id")
        files = [Path(urlparse(file).path) for file in left.inputFiles()]
        assert "Exchange" not in get_operator_names(joined) and joined.count() == 9
        assert all(
            file.is_relative_to(urlparse(get_shared_root(spark)).path) and file.exists()
            for file in files
        )
    assert (
        not any(file.exists() for file in files)
        and spark.catalog.listTables() == tables_before
    )
