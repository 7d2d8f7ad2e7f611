"""Approximate aggregates from fixed-size sketches, which can be stored and merged without rescanning the crawl."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    sequence,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from listing_ledger.analytics.apps import extract_versions
from listing_ledger.functions.dates import month_of
from listing_ledger.operators.changelog import with_date
from listing_ledger.operators.frames import checkpoint_with_metrics

# Log2 of the sketch sizes. The standard errors are 0.8 and 0.4 percent respectively.
_HLL_LG_CONFIG_K = 14
_THETA_LG_NOM_ENTRIES = 16


def monthly_update_sketches(entries: DataFrame) -> DataFrame:
    """Build a monthly HyperLogLog ``sketch`` of the apps that released a version."""
    # Hash the name first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("app_name"), _HLL_LG_CONFIG_K)
    return (
        extract_versions(entries)
        .groupBy(month_of(col("day")).alias("month"))
        .agg(sketch.alias("sketch"))
    )


def estimate_updated_apps(sketches: DataFrame) -> DataFrame:
    """Estimate distinct apps per month, per year and overall (``all``). A month may have multiple sketches."""
    month = col("month").cast("string")
    periods = explode(array(substring(month, 1, 7), substring(month, 1, 4), lit("all")))
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.select(periods.alias("period"), "sketch")
        .groupBy("period")
        .agg(estimate.alias("apps"))
    )


def rating_quantiles(ratings: DataFrame) -> DataFrame:
    """Compute the monthly count and approximate p10, p50 and p90 of daily ratings (0.1 percent rank error)."""
    quantiles = percentile_approx("rating", [0.1, 0.5, 0.9], accuracy=1_000)
    columns = (
        quantiles[index].alias(name) for index, name in enumerate(("p10", "p50", "p90"))
    )
    return ratings.groupBy(month_of(col("day")).alias("month")).agg(
        count("*").alias("ratings"), *columns
    )


def estimate_crawl_overlap(entries: DataFrame) -> DataFrame:
    """Estimate distinct entries in the union (``in_either``) and intersection (``in_both``) of each crawl month pair.

    The entries are scanned once to build a theta sketch per month. Only the sketches are compared.
    """
    sketch = theta_sketch_agg(
        xxhash64("app_name", "date", "description"), _THETA_LG_NOM_ENTRIES
    )
    sketches = (
        with_date(entries)
        .groupBy(month_of(col("fetched_at")).alias("month"))
        .agg(sketch.alias("sketch"))
    )
    sketches, metrics = checkpoint_with_metrics(sketches, last=F.max("month"))

    month_range = sequence(
        "month_a", lit(metrics["last"]).cast("date"), expr("INTERVAL 1 MONTH")
    )
    candidates = sketches.toDF("month_a", "a").withColumn(
        "month_b", explode(month_range)
    )
    pairs = candidates.filter(col("month_a") < col("month_b")).join(
        sketches.toDF("month_b", "b"), "month_b"
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", _THETA_LG_NOM_ENTRIES))
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("a", "b")), union_size
    )
    return pairs.select(
        "month_a",
        "month_b",
        union_size.alias("in_either"),
        intersection_size.alias("in_both"),
    )
