"""Convert rating chart payloads to rows.

Each payload is decoded, validated and forward-filled within its own row, then exploded. None of these steps
needs a shuffle, so they are unaffected by skew in the number of payloads per app or batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_repeat,
    array_size,
    col,
    exists,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    sequence,
    transform,
    try_element_at,
    when,
)

from listing_ledger.functions.arrays import let, run_bounds
from listing_ledger.functions.charts import (
    annotation_text,
    parse_chart_points,
    has_annotation,
    parse_series_values,
)
from listing_ledger.functions.dates import DateParser, parse_day, parse_timestamp
from listing_ledger.functions.literals import (
    is_null_or_array,
    is_object,
    is_string,
    number_or_flag,
    number_value,
    string_value,
    token_kind,
)
from listing_ledger.functions.text import empty_to_null
from listing_ledger.operators.frames import with_columns_computed_once
from listing_ledger.operators.ranking import last_per_group

# Sort columns for ratings of the same app and day; the row that sorts last is the most recent.
RATING_RECENCY_ORDER = ("fetched_at", "batch_id", "page_seq", "point_pos")


def decode_items(payloads: DataFrame) -> DataFrame:
    """Return one row per item with its position, ``kind`` and raw value, without validating or forward-filling."""
    keys = [name for name in payloads.columns if name != "payload"]
    points = payloads.select(
        *keys,
        posexplode(parse_chart_points(col("payload"))).alias("point_pos", "point"),
    )
    item = col("item")
    return points.select(
        *keys, "point_pos", posexplode("point").alias("item_pos", "item")
    ).select(
        *keys,
        col("point_pos").cast("bigint"),
        col("item_pos").cast("bigint"),
        token_kind(item).alias("kind"),
        when(is_object(item), annotation_text(item))
        .otherwise(string_value(item))
        .alias("text_value"),
        number_or_flag(item).alias("number_value"),
    )


def validate_payloads(
    payloads: DataFrame, date_parser: DateParser = parse_timestamp
) -> DataFrame:
    """Add each payload's decoded ``points`` and a rejection ``reason``, which is null for valid payloads.

    The reason names the first failed check:

    * ``no_payload``: the payload is null.
    * ``bad_payload``: the payload cannot be decoded to a series of points.
    * ``no_first_date``: the first item is a rating or an annotation, so it has no associated date.
    * ``no_annotation``: an object item has no annotation key.
    * ``bad_date``: a non-empty string item cannot be parsed as a date.
    """
    items = flatten("points")
    reason = (
        when(isnull("payload"), "no_payload")
        .when(isnull("points"), "bad_payload")
        .when(token_kind(get(items, 0)).isin("number", "object"), "no_first_date")
        .when(
            exists(items, lambda item: is_object(item) & ~has_annotation(item)),
            "no_annotation",
        )
        .when(has_bad_date(transform(items, string_value), date_parser), "bad_date")
    )
    return with_columns_computed_once(
        with_columns_computed_once(payloads, points=parse_chart_points(col("payload"))),
        reason=reason,
    )


def has_bad_date(date_strings: Column, date_parser: DateParser) -> Column:
    """Check whether an array contains a non-null, non-empty string that cannot be parsed as a date."""
    return exists(
        array_compact(date_strings),
        lambda text: (text != "") & date_parser(text).isNull(),
    )


def explode_items(
    valid_payloads: DataFrame,
    keys: Sequence[str],
    date_parser: DateParser = parse_timestamp,
) -> DataFrame:
    """Explode valid payloads to one row per item, with its ``pos`` across all points and the state after it.

    For example, the point ``[date, rating, annotation]`` produces three progressively filled rows.
    """
    positions = sequence(lit(0), array_size(flatten("points")) - 1)
    return forward_fill_rating_state(
        valid_payloads, keys, positions, date_parser
    ).withColumnRenamed("label", "pos")


def explode_points(
    valid_payloads: DataFrame,
    keys: Sequence[str],
    date_parser: DateParser = parse_timestamp,
) -> DataFrame:
    """Explode valid payloads to one row per non-empty point, with ``point_pos`` and the state after its last item."""

    def label_last_item(point: Column, point_pos: Column) -> Column:
        size = array_size(point)
        return F.slice(
            array_append(array_repeat(lit(None).cast("int"), size), point_pos), 2, size
        )

    point_end_labels = flatten(transform("points", label_last_item))
    return forward_fill_rating_state(
        valid_payloads, keys, point_end_labels, date_parser
    ).withColumnRenamed("label", "point_pos")


def forward_fill_rating_state(
    valid_payloads: DataFrame,
    keys: Sequence[str],
    labels: Column,
    date_parser: DateParser,
) -> DataFrame:
    """Return the date, rating and status in effect after each item with a non-null entry in the ``labels`` array.

    A chart is split into runs, each starting with a date or a blank item, and the state resets between runs.
    Within a run, the date comes from the first item, the rating from the latest number (zero becomes null), and
    the status from the item's own annotation. Runs can span points, so a point without a date inherits one.
    """
    charts = with_columns_computed_once(
        valid_payloads, items=flatten("points"), labels=labels
    )
    charts = with_columns_computed_once(
        charts,
        runs=run_bounds(
            col("items"), lambda item: is_string(item) | is_null_or_array(item)
        ),
    )
    slice_args = col("start") + 1, col("end") - col("start")
    runs = with_columns_computed_once(
        charts.select(*keys, "items", "labels", inline("runs")),
        run=F.slice("items", *slice_args),
        run_labels=F.slice("labels", *slice_args),
        date_text=string_value(get("items", "start")),
    )
    dated_runs = runs.withColumn("rating_history_date", date_parser(col("date_text")))
    item = col("item")
    previous_item = get("run", col("at") - 1)
    # An annotation takes its rating from earlier items. The previous item is enough unless it is also an annotation.
    lookback_items = when(is_object(previous_item), F.slice("run", 1, "at")).otherwise(
        array(previous_item)
    )
    items = with_columns_computed_once(
        dated_runs.select("*", posexplode("run").alias("at", "item")),
        label=get("run_labels", "at").cast("bigint"),
        earlier=when(is_object(item), lookback_items),
    )

    last_non_annotation = try_element_at(
        F.filter("earlier", lambda x: ~is_object(x)), lit(-1)
    )
    rating = when(is_object(item), let(last_non_annotation, number_or_flag)).otherwise(
        number_or_flag(item)
    )
    return items.filter(isnotnull("label")).select(
        *keys,
        "label",
        "rating_history_date",
        nullif(rating, lit(0.0)).alias("rating_moving_avg"),
        when(is_object(item), empty_to_null(annotation_text(item))).alias(
            "rating_status"
        ),
    )


def extract_rated_points(payloads: DataFrame) -> DataFrame:
    """Extract ``day`` and ``rating`` from every point of the form ``[date, nonzero number, ...]``.

    Unlike the rating history, this keeps the valid points of a payload that also contains invalid ones.
    """
    exploded_points = posexplode(parse_series_values(col("payload"))).alias(
        "point_pos", "point"
    )
    points = payloads.select(
        "app_name", "fetched_at", "batch_id", "page_seq", exploded_points
    )
    points = with_columns_computed_once(
        points,
        date_text=string_value(get("point", 0)),
        rating=number_value(get("point", 1)),
    )
    dated_points = with_columns_computed_once(
        points.filter(col("rating") != 0), day=parse_day(col("date_text"))
    )
    return dated_points.filter(isnotnull("day")).drop("point", "date_text")


def latest_ratings(points: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`extract_rated_points` to the most recently crawled row per app and day."""
    return last_per_group(points, ["app_name", "day"], RATING_RECENCY_ORDER)


def get_daily_ratings(payloads: DataFrame) -> DataFrame:
    """Return one ``rating`` per ``app_name`` and ``day``, which bounds an app's rows however often it is crawled."""
    return latest_ratings(extract_rated_points(payloads)).select(
        "app_name", "day", "rating"
    )


def get_current_ratings(payloads: DataFrame) -> DataFrame:
    """Return the latest daily ``rating`` per ``app_name`` (see :func:`get_daily_ratings`)."""
    return last_per_group(
        extract_rated_points(payloads), ["app_name"], ["day", *RATING_RECENCY_ORDER]
    ).select("app_name", "rating")
