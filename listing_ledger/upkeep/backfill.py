"""Split an archive into loads by crawl time for backfilling."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from listing_ledger.functions.dates import month_of, timestamp_literal
from listing_ledger.sources.folders import create_scratch_folder

# Spark's placeholder for null in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def split_by(df: DataFrame, column: str) -> dict[str | None, DataFrame]:
    """Return one DataFrame per value of ``column``, without that column, keyed and ordered by the value as a string.

    The input is computed once and written partitioned by ``column``, so each split scans only its own partition.
    """
    folder = create_scratch_folder(df.sparkSession, "loads") / "split"
    df.write.partitionBy(column).parquet(folder.path)
    reader = df.sparkSession.read.schema(df.drop(column).schema)
    partition_dirs = {
        unquote(name.partition("=")[2]): name for name in folder.names() if "=" in name
    }
    return {
        None if value == _NULL_PARTITION else value: reader.parquet(
            (folder / name).path
        )
        for value, name in partition_dirs.items()
    }


def split_by_month(
    df: DataFrame, time_column: str = "fetched_at"
) -> dict[str, DataFrame]:
    """Return one DataFrame per calendar month of ``time_column``, oldest first, with keys such as ``2024-01``."""
    month = substring(month_of(col(time_column)).cast("string"), 1, 7)
    return split_by(df.withColumn("load_month", month), "load_month")


def split_at_time_midpoint(
    df: DataFrame, time_column: str = "fetched_at"
) -> list[DataFrame]:
    """Split the rows into two loads at the midpoint of their time range; return an empty list for empty input."""
    min_time, max_time = df.agg(F.min(time_column), F.max(time_column)).first()
    if min_time is None:
        return []
    is_after_midpoint = col(time_column) > timestamp_literal(
        min_time + (max_time - min_time) // 2
    )
    return [df.filter(~is_after_midpoint), df.filter(is_after_midpoint)]
