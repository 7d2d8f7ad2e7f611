"""Operators on ordered series: as-of joins, stretches, differences between snapshots and running counts.

A window puts a whole partition into one task. Each operator therefore either expects a series that the
calendar bounds, such as one row per app and day, or splits the series into slots and stitches them together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    rint,
    struct,
    when,
    zeroifnull,
)

from listing_ledger.functions.dates import time_bucket
from listing_ledger.operators.joins import skew_join


def as_of_join(
    probes: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    series_time: str,
) -> DataFrame:
    """Add to each probe the columns of its key's latest series row at or before it; null if there is none.

    Both sides are sorted together, so no pairs are formed. A key's rows must be bounded.
    """
    values = struct(*(name for name in series.columns if name not in keys))
    timeline = series.select(
        *keys, col(series_time).alias(probe_time), values.alias("_row")
    ).unionByName(probes, allowMissingColumns=True)
    order = Window.partitionBy(*keys).orderBy(probe_time, isnull("_row"))
    latest = last("_row", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn("_latest", latest)
        .filter(isnull("_row"))
        .select(*probes.columns, "_latest.*")
    )


def join_next_event(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    slot_seconds: int,
) -> DataFrame:
    """Add to each probe ``event``, its key's earliest event at or after it, as a struct that starts with ``time``.

    Events of one instant are ordered by their other columns. A key may have any number of rows: the search
    runs within time slots, and a probe that finds nothing there takes the first event of the later slots.
    """
    event = struct(
        time, *(name for name in events.columns if name not in (*keys, time))
    )
    instants = (
        events.select(*keys, time, event.alias("event"))
        .unionByName(probes.select(*keys, time), allowMissingColumns=True)
        .dropna(subset=[*keys, time])
        .groupBy(*keys, time)
        .agg(F.min("event").alias("event"))
        .withColumn("_slot", time_bucket(col(time), slot_seconds))
    )
    later_slots = (
        Window.partitionBy(*keys)
        .orderBy(desc("_slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slots = instants.groupBy(*keys, "_slot").agg(
        F.min(F.min("event")).over(later_slots).alias("_after_slot")
    )

    from_here = (
        Window.partitionBy(*keys, "_slot")
        .orderBy(desc(time))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    answers = (
        instants.withColumn("event", F.min("event").over(from_here))
        .join(slots, [*keys, "_slot"])
        .select(*keys, time, coalesce("event", "_after_slot").alias("event"))
    )
    return skew_join(probes, answers, [*keys, time])


def sessionise(
    rows: DataFrame, keys: Sequence[str], start: str, end: str, max_gap: Column
) -> DataFrame:
    """Add ``stretch``, which counts up whenever a row starts more than ``max_gap`` after the last one ended.

    A key's rows must not overlap and must be bounded, so aggregate them to days or time slots first.
    """
    order = Window.partitionBy(*keys).orderBy(start)
    marked = rows.withColumn("stretch", col(start) > lag(end).over(order) + max_gap)
    return marked.withColumn(
        "stretch",
        count_if("stretch").over(order.rowsBetween(Window.unboundedPreceding, 0)),
    )


def with_adjacent_snapshots(
    snapshots: DataFrame, keys: Sequence[str], order: Sequence[str], label: str
) -> DataFrame:
    """Give each snapshot its ``label`` as ``current``, and those of the ``previous`` and ``following`` ones."""
    series = Window.partitionBy(*keys).orderBy(*order)
    return snapshots.withColumns(
        {
            "previous": lag(label).over(series),
            "current": col(label),
            "following": lead(label).over(series),
        }
    )


def diff_snapshots(members: DataFrame, identity: Sequence[str]) -> DataFrame:
    """What each snapshot gained and lost, given one row per member of the snapshots of :func:`with_neighbours`.

    Returns the ``identity`` columns, the labels of the ``older`` and ``newer`` snapshot, and the ``change``.
    A member takes part in two comparisons, and differs in one if it comes from one side only. That is an
    aggregation and no join, so nulls equal each other and repeats count once.
    """

    def side(older: str, newer: str, is_newer: bool) -> Column:
        return struct(
            col(older).alias("older"),
            col(newer).alias("newer"),
            lit(is_newer).alias("is_newer"),
        )

    sides = array(
        side("previous", "current", True), side("current", "following", False)
    )
    change = when(bool_and("is_newer"), "added").when(~bool_or("is_newer"), "removed")
    return (
        members.select(*identity, inline(sides))
        .dropna(subset=["older", "newer"])
        .groupBy(*identity, "older", "newer")
        .agg(change.alias("change"))
        .filter(isnotnull("change"))
    )


def with_rank_counts(
    rows: DataFrame, keys: Sequence[str], value: str, band_width: float
) -> DataFrame:
    """Add how many rows of the group have a value ``below`` and ``above`` this one's, and the group's ``size``.

    This is a rank without sorting a group in one task: equal values are counted first, those counts are added
    up within bands of ``band_width``, and only the bands' totals meet per group.
    """
    counts = (
        rows.groupBy(*keys, value)
        .count()
        .withColumn("_band", rint(col(value) / band_width))
    )
    before = (Window.unboundedPreceding, -1)
    group = Window.partitionBy(*keys)
    bands = counts.groupBy(*keys, "_band").agg(
        F.sum(F.sum("count"))
        .over(group.orderBy("_band").rowsBetween(*before))
        .alias("_lower_bands"),
        F.sum(F.sum("count")).over(group).alias("size"),
    )
    in_band = F.sum("count").over(
        Window.partitionBy(*keys, "_band").orderBy(value).rowsBetween(*before)
    )
    below = zeroifnull("_lower_bands") + zeroifnull("_in_band")
    standings = (
        counts.withColumn("_in_band", in_band)
        .join(bands, [*keys, "_band"])
        .select(
            *keys,
            value,
            below.alias("below"),
            (col("size") - below - col("count")).alias("above"),
            "size"
        )
    )
    return skew_join(rows, standings, [*keys, value])
