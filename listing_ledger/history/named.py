"""Download and rating history stored as tables in the session catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from listing_ledger.concurrency import run_concurrently
from listing_ledger.history.rows import RESERVED_COLUMNS
from listing_ledger.operators.changelog import BATCH_APP_KEYS
from listing_ledger.operators.frames import quoted, stored
from listing_ledger.operators.joins import skew_join
from listing_ledger.operators.unions import count_rows_by_key, union_by_name
from listing_ledger.sources.catalog import NamedTable
from listing_ledger.sources.tables import Table
from listing_ledger.upkeep.backfill import split_by

# Attribute keys never contain a space, so this name cannot collide with an attribute column.
_RUN_ID_COLUMN = "run id"


class NamedWarehouse:
    """An alternative to ``Warehouse`` that loads history into catalog tables and rejects into a folder."""

    def __init__(self, downloads: NamedTable, ratings: NamedTable, rejects: Table):
        self.downloads = downloads
        self.ratings = ratings
        self.rejects = rejects

    def append(
        self,
        downloads: DataFrame,
        ratings: DataFrame,
        rejects: DataFrame,
        load_id: str | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Append one load and return its download and rating rows. Both are materialized before any table changes."""
        if load_id is not None:
            raise ValueError("named tables do not record load ids")
        downloads, ratings = run_concurrently(
            downloads.sparkSession, stored, [downloads, ratings]
        )
        self.downloads.append(downloads)
        self.ratings.append(ratings)
        self.rejects.append(rejects)
        return downloads, ratings

    def append_by_run(
        self,
        downloads: DataFrame,
        ratings: DataFrame,
        rejects: DataFrame,
        sheet: DataFrame,
    ) -> None:
        """Append each run as a separate load, in ascending run ID order with null run IDs last.

        Each load writes only the attribute columns in which it has a non-null value. The last download load writes
        all of them, so that columns that are null in every run are still added to the schema.
        """
        batch_runs = _get_batch_run_ids(sheet)
        attributes = _attribute_columns(downloads)

        def split_by_run(df: DataFrame) -> dict[str | None, DataFrame]:
            run_dfs = split_by(
                skew_join(df, batch_runs, ["batch_id"]).select(
                    *map(quoted, df.columns), _RUN_ID_COLUMN
                ),
                _RUN_ID_COLUMN,
            )
            return run_dfs or {None: df.limit(0)}

        downloads, ratings = run_concurrently(
            sheet.sparkSession, split_by_run, [downloads, ratings]
        )
        attribute_dfs = [
            df.select(lit(run).alias("run"), _explode_present_attributes(attributes))
            for run, df in downloads.items()
        ]
        run_attributes = set(
            map(tuple, union_by_name(attribute_dfs).distinct().collect())
        )
        last_run = max(downloads, key=_run_sort_key)
        for run in sorted(downloads | ratings, key=_run_sort_key):
            if run in downloads:
                excluded_columns = {
                    name
                    for name in attributes
                    if (run, name) not in run_attributes and run != last_run
                }
                output_columns = [
                    quoted(name)
                    for name in downloads[run].columns
                    if name not in excluded_columns
                ]
                self.downloads.append(downloads[run].select(output_columns))
            if run in ratings:
                self.ratings.append(ratings[run])
        self.rejects.append(rejects)

    def report_by_run(self, sheet: DataFrame) -> DataFrame:
        """Count each run's download rows, rating rows, apps, populated attributes and first-seen attributes."""
        downloads = self.downloads.read()
        batch_runs = _get_batch_run_ids(sheet)
        counts = count_rows_by_key(
            BATCH_APP_KEYS,
            {"download_rows": downloads, "rating_rows": self.ratings.read()},
        )
        batch_attributes = downloads.select(
            "batch_id", _explode_present_attributes(_attribute_columns(downloads))
        ).distinct()
        run_attributes = stored(
            skew_join(batch_attributes, batch_runs, ["batch_id"])
            .select(_RUN_ID_COLUMN, "attribute")
            .distinct()
        )
        first_seen = run_attributes.groupBy(
            col("attribute").alias("new_attribute")
        ).agg(F.min(_RUN_ID_COLUMN).alias(_RUN_ID_COLUMN))
        combined = union_by_name(
            [skew_join(counts, batch_runs, ["batch_id"]), run_attributes, first_seen]
        )
        return combined.groupBy(col(_RUN_ID_COLUMN).alias("run_id")).agg(
            F.sum("download_rows").alias("download_rows"),
            F.sum("rating_rows").alias("rating_rows"),
            count_distinct("app_name").alias("apps"),
            count("attribute").alias("attributes"),
            count("new_attribute").alias("new_attributes"),
        )


def _get_batch_run_ids(sheet: DataFrame) -> DataFrame:
    return sheet.select("batch_id", col("run_id").alias(_RUN_ID_COLUMN))


def _run_sort_key(run: str | None) -> tuple[bool, int]:
    return run is None, int(run or 0)


def _attribute_columns(downloads: DataFrame) -> list[str]:
    return [name for name in downloads.columns if name not in RESERVED_COLUMNS]


def _explode_present_attributes(attributes: Sequence[str]) -> Column:
    """Explode the names of the non-null attribute columns into one ``attribute`` row each."""
    names = array(*(when(quoted(name).isNotNull(), lit(name)) for name in attributes))
    return explode(array_compact(names.cast("array<string>"))).alias("attribute")
