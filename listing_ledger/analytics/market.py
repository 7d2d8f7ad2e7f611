"""Distribution of apps and installs by release year, category and developer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    isnotnull,
    lit,
    struct,
    year,
    zeroifnull,
)

from listing_ledger.analytics.apps import app_profiles, with_developer


def release_cohorts(entries: DataFrame) -> DataFrame:
    """Aggregate released apps and installs by year and category, with ``grain`` identifying the subtotal level."""
    apps = (
        app_profiles(entries)
        .filter(isnotnull("released_on"))
        .withColumn("release_year", year("released_on"))
    )
    grain = get(
        lit(["year_category", "year", "category", "all"]), grouping_id().cast("int")
    )
    cohorts = apps.cube("release_year", "category").agg(
        grain.alias("grain"),
        count("*").alias("apps"),
        F.sum(zeroifnull("installs")).alias("installs"),
        count_if(col("installs") >= 10_000).alias("apps_10k"),
    )
    return cohorts.select(
        "grain", "release_year", "category", "apps", "installs", "apps_10k"
    )


def developer_portfolio(entries: DataFrame, sheet: DataFrame) -> DataFrame:
    """Summarise each developer's app and category counts, installs, most installed app and release date range."""
    apps = with_developer(app_profiles(entries), sheet).fillna(0, ["installs"])
    return apps.groupBy("developer").agg(
        count("*").alias("apps"),
        count_distinct("category").alias("categories"),
        F.sum("installs").alias("installs"),
        _top_by_installs("app_name").alias("top_app"),
        F.min("released_on").alias("first_release"),
        F.max("released_on").alias("last_release"),
    )


def category_concentration(entries: DataFrame, sheet: DataFrame) -> DataFrame:
    """Compute the top developer's share of installs and the Herfindahl-Hirschman index per category."""
    apps = with_developer(
        app_profiles(entries).dropna(subset=["category", "installs"]), sheet
    )
    developer_installs = apps.groupBy("category", "developer").agg(
        F.sum("installs").alias("installs")
    )
    total = F.sum("installs")
    return developer_installs.groupBy("category").agg(
        count("*").alias("developers"),
        total.alias("installs"),
        _top_by_installs("developer").alias("top_developer"),
        (F.max("installs") / total).alias("top_share"),
        (F.sum(F.pow("installs", 2)) / F.pow(total, 2)).alias("hhi"),
    )


def _top_by_installs(col_name: str) -> Column:
    """Return an aggregate for ``col_name`` of the row with the most installs, breaking ties by smallest value."""
    return F.min(struct(-col("installs"), col_name))[col_name]
