"""Extraction and parsing of date strings in the crawled data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from listing_ledger.functions.free_form_dates import parse_free_form, parse_relative
from listing_ledger.operators.frames import with_columns_computed_once
from listing_ledger.operators.ratings import decode_items


def extract_history_date_texts(entries: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return ``source``, ``date_text`` and ``fetched_at`` for every date in the changelog and rating charts."""
    string_items = decode_items(payloads.select("fetched_at", "payload")).filter(
        col("kind") == "string"
    )
    return entries.select(
        lit("changelog").alias("source"), "date_text", "fetched_at"
    ).union(string_items.select(lit("rating"), "text_value", "fetched_at"))


def parse_date_texts(date_texts: DataFrame, day_first: bool = False) -> DataFrame:
    """Parse date strings and count ``occurrences`` per ``source``, ``date_text`` and parsed ``date``.

    ``reading`` is the parse status: ``absolute``, ``unreadable`` or ``relative``. Relative strings such as
    ``yesterday`` get one row per crawl day. Strings are pre-aggregated so each is parsed once per crawl day.
    """
    date_text = col("date_text")
    daily_counts = date_texts.groupBy(
        "source", date_text, col("fetched_at").cast("date").alias("today")
    ).count()
    parsed_dates = with_columns_computed_once(
        daily_counts,
        absolute=parse_free_form(date_text, day_first),
        relative=parse_relative(date_text, col("today")),
    )
    date = coalesce("absolute", "relative")
    return (
        parsed_dates.filter(date_text.isNotNull())
        .groupBy(
            "source",
            date_text,
            date.alias("date"),
            _date_parse_status().alias("reading"),
        )
        .agg(F.sum("count").alias("occurrences"))
    )


def parse_page_dates(page_dates: DataFrame) -> DataFrame:
    """Parse each distinct row of ``page_dates``, adding its UTC ``date`` and parse status (``reading``).

    A numeric date with two interpretations is ``ambiguous``: ``date`` is month-first and ``other_date`` is day-first.
    """
    date_text = col("date_text")
    parsed_dates = with_columns_computed_once(
        page_dates.distinct(),
        absolute=parse_free_form(date_text),
        day_first=when(
            date_text.rlike(r"\A\D*\d\d?\D+\d\d?\D+\d"),
            parse_free_form(date_text, day_first=True),
        ),
        relative=parse_relative(date_text, col("fetched_at").cast("date")),
    )
    other_date = when(col("day_first") != col("absolute"), col("day_first"))
    return parsed_dates.select(
        *page_dates.drop("fetched_at").columns,
        coalesce("absolute", "relative").alias("date"),
        other_date.alias("other_date"),
        when(other_date.isNotNull(), "ambiguous")
        .otherwise(_date_parse_status())
        .alias("reading"),
    )


def _date_parse_status() -> Column:
    return (
        when(isnotnull("absolute"), "absolute")
        .when(isnotnull("relative"), "relative")
        .otherwise("unreadable")
    )
