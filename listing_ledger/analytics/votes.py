"""Vote counts and scores derived from star-rating histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    lag,
    map_contains_key,
    struct,
    transform,
    try_divide,
    when,
)

from listing_ledger.functions.arrays import last_value_by_key
from listing_ledger.functions.attributes import star_pairs, vote_count
from listing_ledger.operators.frames import with_columns_computed_once

STARS = (1, 2, 3, 4, 5)


def latest_histograms(
    cells: DataFrame, keys: Sequence[str] = ("app_name",)
) -> DataFrame:
    """Return the one- to five-star ``counts`` from each group's latest visit, and their sum as ``votes``.

    A visit can have multiple blocks, and each star value takes its count from the last block that contains it.
    One struct maximum per star value selects both the visit and the block, so a single aggregation suffices.
    """
    blocks = with_columns_computed_once(
        cells, shown=last_value_by_key(star_pairs(col("votes"), col("srcs")))
    )

    def latest_count_agg(stars: int) -> Column:
        key = f"star_{stars}"
        block_pos = when(map_contains_key("shown", key), col("pos"))
        candidate = struct(
            "fetched_at",
            "batch_id",
            "page_seq",
            block_pos,
            col("shown")[key].alias("text"),
        )
        return F.max(candidate)["text"]

    raw_counts = blocks.groupBy(*keys).agg(
        array(*map(latest_count_agg, STARS)).alias("texts")
    )
    histograms = with_columns_computed_once(
        raw_counts, counts=transform("texts", vote_count)
    ).drop("texts")
    return histograms.withColumn(
        "votes", sum(_votes_for_stars(stars) for stars in STARS)
    )


def star_scores(cells: DataFrame, prior_votes: int = 100) -> DataFrame:
    """Compute each app's mean stars and a Bayesian average ``score`` with ``prior_votes`` votes at the global mean."""
    apps = latest_histograms(cells).withColumn(
        "points", sum(stars * _votes_for_stars(stars) for stars in STARS)
    )
    points, votes = col("points"), col("votes")
    global_mean = apps.select(
        try_divide(F.sum(points.cast("double")), F.sum(votes.cast("double")))
    ).scalar()
    return apps.select(
        "app_name",
        votes,
        try_divide(points, votes).alias("mean_stars"),
        try_divide(_votes_for_stars(1), votes).alias("one_star_share"),
        ((points + prior_votes * global_mean) / (votes + prior_votes)).alias("score"),
    )


def vote_velocity(cells: DataFrame) -> DataFrame:
    """Compute each app's vote count per crawl date and the votes gained per day since the previous crawl."""
    daily_histograms = latest_histograms(
        cells.withColumn("day", col("fetched_at").cast("date")), ["app_name", "day"]
    )
    day_window = Window.partitionBy("app_name").orderBy("day")
    deltas = daily_histograms.select(
        "app_name",
        "day",
        "votes",
        (col("votes") - lag("votes").over(day_window)).alias("gained"),
        datediff("day", lag("day").over(day_window)).alias("days"),
    )
    return deltas.withColumn("votes_per_day", col("gained") / col("days"))


def _votes_for_stars(stars: int) -> Column:
    return col("counts")[stars - 1]
