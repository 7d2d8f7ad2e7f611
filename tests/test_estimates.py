"""Test that approximate aggregations are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col

from listing_ledger.analytics import estimates
from listing_ledger.plans import growth, quality, ratings
from listing_ledger.plans.sql import SqlLibrary
from tests.support.tables import query

SQL = SqlLibrary()


def test_approx_updated_apps(spark, data_dir):
    sql = SQL.statement("exact_updated_apps")
    estimated = dict(growth.approx_updated_apps(spark, data_dir).collect())
    assert estimated == pytest.approx(dict(query(data_dir, sql)), rel=0.03)


def test_approx_rating_quantiles(spark, data_dir):
    ratings_by_month = dict(query(data_dir, SQL.statement("sorted_monthly_ratings")))
    estimated = ratings.approx_rating_quantiles(spark, data_dir).collect()
    assert {row.month: row.ratings for row in estimated} == {
        month: len(values) for month, values in ratings_by_month.items()
    }
    for month, count, *quantiles in estimated:
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            ranks = range(
                bisect_left(ratings_by_month[month], value) + 1,
                bisect_right(ratings_by_month[month], value) + 1,
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def test_approx_crawl_overlap(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in query(data_dir, SQL.statement("exact_crawl_overlap"))
    }
    estimated = {
        row[:2]: row[2:]
        for row in quality.approx_crawl_overlap(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for month_pair, counts in exact.items():
        assert estimated[month_pair] == pytest.approx(counts, abs=0.03 * counts[0])


def test_sketches_stay_accurate_at_high_cardinality(spark):
    entries_df = spark.range(600_000).selectExpr(
        "cast(id % 400000 AS string) AS app_name",
        "if(id < 300000, timestamp_ntz'2024-01-05', timestamp_ntz'2024-04-05') AS fetched_at",
        "'2020-01-01' AS date_text",
        "'Version 1' AS description",
    )
    assert estimates.estimate_crawl_overlap(entries_df).first()[2:] == pytest.approx(
        (400_000, 200_000), rel=0.03
    )
    total_df = estimates.estimate_updated_apps(
        estimates.monthly_update_sketches(entries_df)
    ).filter(col("period") == "all")
    assert total_df.first().apps == pytest.approx(400_000, rel=0.03)
