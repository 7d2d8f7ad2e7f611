"""Test the generic operators against brute-force results on random data and edge cases."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from listing_ledger.operators import attributes, graphs, joins, sequences
from listing_ledger.operators.counting import count_positions
from listing_ledger.operators.frames import ensure_parallelism
from tests.support.plans import get_plan_operators
from tests.support.tables import assert_same_rows

START_TIME = datetime(2024, 1, 1)


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "node bigint, target bigint")


def test_skew_join_splits_hot_key_that_plain_join_does_not(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    join_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1_000)
    skewed_df = spark.range(300_000, numPartitions=16).select(
        "id", join_key.alias("key")
    )
    key_counts_df = skewed_df.groupBy("key").count()

    def get_max_partition_fraction(joined_df):
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(F.count("count").alias("rows"), F.sum("id"))
            .collect()
        )
        assert sum(partition.rows for partition in partition_stats) == 300_000
        return max(partition.rows for partition in partition_stats) / 300_000

    assert (
        get_max_partition_fraction(skewed_df.join(key_counts_df, "key", "left")) > 1 / 3
    )
    assert (
        get_max_partition_fraction(joins.skew_join(skewed_df, key_counts_df, ["key"]))
        < 0.1
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    visits_df = spark.range(6_000).selectExpr(
        "CASE WHEN id < 2000 THEN 0 WHEN id > 2009 THEN id END AS page"
    )
    pages_df = spark.range(5_000).selectExpr("id AS page", "-id AS content")
    joined_df = joins.SaltedJoin(visits_df, ["page"], rows_per_task=200).join(
        visits_df, pages_df, "left"
    )
    assert_same_rows(joined_df, visits_df.join(pages_df, "page", "left").collect())
    assert (
        max(
            partition["count"]
            for partition in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 400
    )


def test_salted_join_partitioning_is_deterministic_when_retry_reorders_rows(spark):
    def get_partition_ids(visit_expr):
        visits_df = spark.range(1_000, numPartitions=1).selectExpr(
            "id DIV 1000 AS page", f"{visit_expr} AS visit"
        )
        joined_df = joins.SaltedJoin(visits_df, ["page"]).join(
            visits_df, spark.range(1).toDF("page")
        )
        return dict(joined_df.select("visit", spark_partition_id()).collect())

    forward_partitions = get_partition_ids("id")
    reversed_partitions = get_partition_ids("999 - id")
    assert (
        forward_partitions == reversed_partitions
        and len(set(forward_partitions.values())) > 1
    )


@pytest.mark.parametrize(("limit", "shuffles"), [(0, 1), (1_000, 0)])
def test_key_set_filters_rows_exactly_with_at_most_one_shuffle(
    spark, settings, monkeypatch, limit, shuffles
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins.KeySet, "MAX_BROADCAST_BYTES", limit)
    key_set = joins.KeySet(
        spark.createDataFrame(
            [(1, "a"), (2, "b"), (3, None)], "batch bigint, app string"
        )
    )
    matched_rows = [("x", 1, "a")] * 20
    unmatched_rows = [("y", 1, "b"), ("y", 1, "b"), ("z", 3, None), (None, None, "a")]
    df = spark.createDataFrame(
        matched_rows + unmatched_rows, "`v1.note` string, batch bigint, app string"
    )
    for actual_df, expected in (
        (key_set.pick(df), matched_rows),
        (key_set.omit(df), unmatched_rows),
    ):
        assert (
            sum(
                operator == "Exchange" and "note#" in details
                for operator, details in get_plan_operators(actual_df)
            )
            == shuffles
        )
        assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("limit", [0, 100])
def test_id_set_filters_rows_exactly_with_and_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins.IdSet, "MAX_BROADCAST", limit)
    ids_df = spark.createDataFrame([(3,), (3,), (None,), (7,), (99,)], "id bigint")
    assert_same_rows(joins.IdSet(ids_df, "id").pick(spark.range(10)), [(3,), (7,)])


def test_ensure_parallelism_repartitions_only_inputs_with_too_few_partitions(spark):
    partitioned_df = spark.range(100, numPartitions=64)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_attribute_column_names_allow_special_characters(spark):
    rows = [(1, 0, "b.`c", "x", 0), (2, 0, "b.`c", "y", 0), (1, 0, "rare", "z", 0)]
    long_df = spark.createDataFrame(
        rows, "batch_id int, page_seq int, key string, value string, precedence int"
    )
    wide_df = attributes.expand_attribute_map(
        attributes.aggregate_visit_attributes(long_df),
        attributes.collect_attribute_keys(long_df),
    )
    assert wide_df.columns == ["batch_id", "page_seq", "b.`c", "rare"]
    assert_same_rows(wide_df, [(1, 0, "x", "z"), (2, 0, "y", None)])


def test_count_positions_returns_exact_distinct_count(spark):
    positions = [*range(-70, 200), 2**40, 2**63 - 1, -(2**63)]
    fragments_df = spark.createDataFrame(
        [(1, pos) for pos in [*positions, *positions, None]], "page int, pos bigint"
    )
    totals_df = count_positions(fragments_df, ["page"]).agg(
        F.sum("rows"), F.sum("positions")
    )
    assert_same_rows(totals_df, [(2 * len(positions) + 1, len(positions))])


def test_join_next_event_matches_brute_force(spark):
    rng = Random(1)

    def generate_rows(count):
        return [
            (
                rng.choice([1, 1, 2, None]),
                START_TIME + timedelta(seconds=rng.randrange(90)),
                n,
            )
            for n in range(count)
        ]

    probes = generate_rows(150)
    events = generate_rows(25)
    dfs = (
        spark.createDataFrame(rows, "key int, at timestamp_ntz, id int")
        for rows in (probes, events)
    )
    expected = [
        (
            key,
            ts,
            id_,
            min(
                (
                    event[1:]
                    for event in events
                    if key and event[0] == key and event[1] >= ts
                ),
                default=None,
            ),
        )
        for key, ts, id_ in probes
    ]
    assert_same_rows(
        sequences.join_next_event(*dfs, ["key"], "at", slot_seconds=5), expected
    )


def test_with_rank_counts_matches_brute_force(spark):
    rng = Random(2)
    rows = [
        (rng.choice("aab"), rng.choice([-0.5, 0.05, 0.1, rng.random()]))
        for _ in range(200)
    ]
    groups = {name: [value for group, value in rows if group == name] for name in "ab"}
    expected = [
        (
            name,
            value,
            sum(v < value for v in groups[name]),
            sum(v > value for v in groups[name]),
            len(groups[name]),
        )
        for name, value in rows
    ]
    df = spark.createDataFrame(rows, "name string, value double")
    assert_same_rows(
        sequences.with_rank_counts(df, ["name"], "value", band_width=0.1), expected
    )


def test_resolve_pointer_chains_handles_long_chains_and_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(300)]
    cycle_edges = [
        (1_000, 1_001),
        (1_001, 1_002),
        (1_002, 1_000),
        (999, 1_000),
        (2_000, 2_001),
        (2_001, 2_000),
    ]
    expected = [(node, 300, 300 - node) for node, _ in chain_edges] + [
        (node, None, None) for node, _ in cycle_edges
    ]
    assert_same_rows(
        graphs.resolve_pointer_chains(
            create_edges_df(spark, chain_edges + cycle_edges)
        ),
        expected,
    )


def test_connected_components_on_long_random_path_and_star(spark):
    path = Random(3).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((2_000, leaf) for leaf in range(1_000, 1_100)),
        (5_000, 5_000),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1_000) for node in (*range(1_001, 1_100), 2_000)
    ]
    assert_same_rows(
        graphs.connected_components(create_edges_df(spark, edges)), expected
    )


def test_shortest_paths_use_nearest_source_and_break_ties_by_lowest_id(spark):
    edges_df = create_edges_df(
        spark, [(1, 3), (2, 3), (3, 4), (2, 4), (4, 5), (5, 3), (9, 1)]
    )
    paths_df = graphs.shortest_paths(
        edges_df, spark.createDataFrame([(1,), (2,), (2,)], "node bigint")
    )
    assert_same_rows(paths_df, [(1, 0, 1), (2, 0, 2), (3, 1, 1), (4, 1, 2), (5, 2, 2)])


def test_splitting_hub_edges_does_not_change_page_rank(spark, monkeypatch):
    edges_df = create_edges_df(
        spark, [*((0, leaf) for leaf in range(1, 40)), (1, 0), (2, 1)]
    )
    nodes_df = spark.createDataFrame([(99,)], "node bigint")
    expected = graphs.page_rank(nodes_df, edges_df, iterations=3).collect()
    monkeypatch.setattr(graphs, "EDGES_PER_SLICE", 4)
    assert_same_rows(graphs.page_rank(nodes_df, edges_df, iterations=3), expected)
    assert sum(row.score for row in expected) == pytest.approx(1)
