"""Listing attribute storage: a wide table with an evolving schema, and validity periods (SCD Type 2)."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    map_from_arrays,
    max_by,
    when,
)

from listing_ledger.concurrency import run_concurrently
from listing_ledger.functions.dates import time_bucket
from listing_ledger.history.rows import ENTRY_COLUMNS
from listing_ledger.operators.attributes import (
    VISIT_KEYS,
    collect_attribute_keys,
    clean_tile_attributes,
    aggregate_visit_attributes,
    expand_attribute_map,
    sanitise_attribute_keys,
)
from listing_ledger.operators.frames import quoted, stored, materialise_with_metrics
from listing_ledger.operators.joins import skew_join
from listing_ledger.operators.ranking import last_per_group
from listing_ledger.sources.folders import Folder
from listing_ledger.sources.tables import KeyedTable, Table

_RESERVED_COLUMNS = (*ENTRY_COLUMNS, "installs", "update")
# Attribute keys never contain spaces, so this name cannot collide with one.
_MONTH_COLUMN = "crawl month"

_ATTRIBUTE_KEYS = ("app_name", "tile_key")
_PERIOD_KEYS = (*_ATTRIBUTE_KEYS, "valid_from")
_PERIOD_SCHEMA = (
    "app_name string, tile_key string, valid_from timestamp_ntz, valid_to timestamp_ntz, tile_value string, "
    "observations bigint, last_seen timestamp_ntz, revision bigint, is_open boolean"
)
_SLOT_SECONDS = 3_600


def pivot_visit_tiles(tiles: DataFrame) -> DataFrame:
    """Pivot tiles to one row per visit, with one string column per attribute present in the input."""
    attributes = sanitise_attribute_keys(
        clean_tile_attributes(tiles), _RESERVED_COLUMNS
    )
    return expand_attribute_map(
        aggregate_visit_attributes(attributes), collect_attribute_keys(attributes)
    )


def append_new_visits(table: Table, tiles_by_month: Mapping[str, DataFrame]) -> None:
    """Append visits not yet in the table, as one load of :func:`pivot_visit_tiles` output per month."""
    is_new_table = not table.exists()
    existing_visits = table.read(
        f"batch_id bigint, page_seq bigint, `{_MONTH_COLUMN}` string"
    )

    def append_month(month: str) -> None:
        new_tiles = skew_join(
            tiles_by_month[month],
            existing_visits.filter(col(_MONTH_COLUMN) == month),
            VISIT_KEYS,
            "left_anti",
        )
        if is_new_table or not new_tiles.isEmpty():
            table.append(
                pivot_visit_tiles(new_tiles).withColumn(_MONTH_COLUMN, lit(month))
            )

    run_concurrently(table.folder.spark, append_month, tiles_by_month)


def profile_columns(wide_df: DataFrame) -> DataFrame:
    """Return non-null, null and distinct counts for each attribute column of :func:`pivot_visit_tiles` output."""
    attribute_columns = [
        name for name in wide_df.columns if name not in (*VISIT_KEYS, _MONTH_COLUMN)
    ]
    attribute_map = map_from_arrays(
        lit(attribute_columns), array(*map(quoted, attribute_columns))
    ).cast("map<string, string>")
    non_null_values = wide_df.select(
        explode(attribute_map).alias("column_name", "value")
    ).dropna()
    column_stats = non_null_values.groupBy("column_name").agg(
        count("*").alias("filled_rows"),
        count_distinct("value").alias("distinct_values"),
    )
    null_count = wide_df.select(count("*")).scalar() - col("filled_rows")
    return column_stats.select(
        "column_name", "filled_rows", null_count.alias("null_rows"), "distinct_values"
    )


class AttributeVersions:
    """Incrementally maintains the validity periods (SCD Type 2) of each app's attribute values.

    A load newer than the stored data extends or closes the open periods. A late-arriving observation can
    split a period, and the periods alone lack the detail to do that. All observations are therefore stored
    too, and only the attributes affected by late data are rebuilt from them.

    A load writes only the periods it changes, under a new ``revision``; a period with zero observations is a tombstone.
    Closed periods are stored in separate partitions, which are not read for a load without late data.
    """

    def __init__(self, folder: Folder):
        keep_latest_revision = partial(
            last_per_group, keys=_PERIOD_KEYS, order=["revision", "observations"]
        )
        self.periods = KeyedTable(
            folder / "attribute_versions",
            _PERIOD_SCHEMA,
            _PERIOD_KEYS,
            keep_latest_revision,
            partition_by=["is_open"],
        )
        self.observations = Table(folder / "attribute_observations")

    def read(self) -> DataFrame:
        """Return one row per period; ``valid_to`` is null for the current period."""
        return (
            self.periods.current()
            .filter(col("observations") > 0)
            .drop("last_seen", "revision", "is_open")
        )

    def apply(self, tiles: DataFrame, load_id: str | None = None) -> None:
        """Ingest a load of raw tiles. Idempotent and independent of load order."""
        cleaned = clean_tile_attributes(tiles).withColumnsRenamed(
            {"key": "tile_key", "value": "tile_value"}
        )
        deduplicated = _deduplicate_observations(
            cleaned.select(
                *_ATTRIBUTE_KEYS, "tile_value", "fetched_at", *VISIT_KEYS, "pos"
            )
        )
        new_observations = self.observations.append(deduplicated, load_id)
        changed_periods = (
            self._changes(new_observations)
            if self.periods.exists()
            else _merge_periods(_to_open_periods(new_observations))
        )
        revision = lit(len(self.periods.parts()) + len(self.periods.superseded())).cast(
            "bigint"
        )
        is_open = isnull("valid_to") & (col("observations") > 0)
        self.periods.upsert(
            changed_periods.withColumns({"revision": revision, "is_open": is_open})
        )

    def _changes(self, new_observations: DataFrame) -> DataFrame:
        existing_periods = self.periods.read()
        columns = _to_open_periods(new_observations).columns
        start_times = stored(
            new_observations.groupBy(*_ATTRIBUTE_KEYS).agg(
                F.min("fetched_at").alias("start")
            )
        )
        # Each load writes one open period per attribute it contains, so only the latest revision is still open.
        open_periods = last_per_group(
            existing_periods.filter("is_open").join(start_times, list(_ATTRIBUTE_KEYS)),
            _ATTRIBUTE_KEYS,
            ["revision"],
        )
        is_late = col("start") <= col("last_seen")
        open_periods, metrics = materialise_with_metrics(
            open_periods, late=count_if(is_late)
        )
        in_order_periods = open_periods.filter(~is_late).select(columns)
        if not metrics["late"]:
            return _merge_periods(
                in_order_periods.unionByName(_to_open_periods(new_observations))
            )

        late_keys = open_periods.filter(is_late).select(*_ATTRIBUTE_KEYS)
        history = _deduplicate_observations(
            skew_join(self.observations.read(), late_keys, _ATTRIBUTE_KEYS, "left_semi")
        )
        observations = skew_join(
            new_observations, late_keys, _ATTRIBUTE_KEYS, "left_anti"
        ).unionByName(history)
        tombstones = (
            skew_join(existing_periods, late_keys, _ATTRIBUTE_KEYS, "left_semi")
            .select(columns)
            .withColumn("observations", lit(0))
        )
        return _merge_periods(
            in_order_periods.unionByName(_to_open_periods(observations))
        ).unionByName(tombstones)


def _deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Keep the last-crawled observation for each app, attribute and timestamp."""
    return last_per_group(
        observations, [*_ATTRIBUTE_KEYS, "fetched_at"], [*VISIT_KEYS, "pos"]
    )


def _to_open_periods(observations: DataFrame) -> DataFrame:
    return observations.select(
        *_ATTRIBUTE_KEYS,
        col("fetched_at").alias("valid_from"),
        lit(None).cast("timestamp_ntz").alias("valid_to"),
        "tile_value",
        lit(1).cast("bigint").alias("observations"),
        col("fetched_at").alias("last_seen"),
    )


def _merge_periods(periods: DataFrame) -> DataFrame:
    """Merge consecutive open periods with equal values and close the others, avoiding skew on hot apps.

    The first pass merges within time buckets. Only a bucket's first and last periods can merge across buckets, so
    the second pass regroups only those two by attribute; the rest stay partitioned by bucket.
    """
    bucketed = periods.withColumn("slot", time_bucket(col("valid_from"), _SLOT_SECONDS))
    merged_per_bucket = _merge_adjacent_periods(bucketed, [*_ATTRIBUTE_KEYS, "slot"])
    is_interior = (col("period") > 1) & isnotnull("valid_to")
    regrouped = merged_per_bucket.withColumn("slot", when(is_interior, col("slot")))
    return _merge_adjacent_periods(regrouped, [*_ATTRIBUTE_KEYS, "slot"]).drop(
        "slot", "period"
    )


def _merge_adjacent_periods(
    periods: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*partition_keys).orderBy("valid_from")
    previous_open_value = lag(when(isnull("valid_to"), col("tile_value"))).over(window)
    flagged = periods.withColumns(
        {
            "starts": ~previous_open_value.eqNullSafe(col("tile_value")),
            "valid_to": coalesce("valid_to", lead("valid_from").over(window)),
        }
    )
    numbered = flagged.withColumn(
        "period",
        count_if("starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return numbered.groupBy(*partition_keys, "period", "tile_value").agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "valid_from").alias("valid_to"),
        F.sum("observations").alias("observations"),
        F.max("last_seen").alias("last_seen"),
    )
