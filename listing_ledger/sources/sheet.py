"""Read and write the control sheet as spreadsheet-compatible CSV."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, spark_partition_id
from pyspark.sql.types import StringType, StructField, StructType

from listing_ledger.sources.crawl import SCHEMAS, read_table, table_path

REQUIRED_COLUMNS = ("batch_id", "run_id", "url", "scrape")

# A batch id is its run id followed by ten digits, which leaves room for run ids such as 20241201.
_IDS_PER_RUN = 10**10
_RUN_IDS = range(2**63 // _IDS_PER_RUN)
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33

# RFC 4180, with whitespace preserved: "enable " must not be trimmed to "enable".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class SheetError(ValueError):
    """Raised when the control sheet cannot be used for a load."""


def require_columns(columns: list[str]) -> None:
    """Raise :class:`SheetError` unless the sheet has every required column."""
    missing = [name for name in REQUIRED_COLUMNS if name not in columns]
    if missing:
        raise SheetError(
            f"the control sheet has no column {', '.join(missing)}; it has {columns}"
        )


def read_stored_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``watchlist``, validating its columns first because a declared schema reads missing ones as null."""
    require_columns(spark.read.parquet(table_path(data_dir, "watchlist")).columns)
    return read_table(spark, data_dir, "watchlist")


def write_sheet(sheet: DataFrame, path: str) -> None:
    """Export the sheet as CSV with a header, preserving whitespace, quotes and newlines in cells."""
    sheet.write.options(**_CSV_OPTIONS).csv(path)


def read_sheet(spark: SparkSession, path: str, run_id: int | None = None) -> DataFrame:
    """Read a CSV sheet with the declared types. Columns are matched by name, so they may be added or reordered.

    If the crawl's ``run_id`` is given, only ``url`` and ``scrape`` are required. Each row's ``batch_id`` is then
    generated from the run id and the row's position in the sheet.
    """
    # Use a null marker that never occurs in the data, so only unquoted empty cells are null and "" stays empty.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue="\0",
        mode="FAILFAST",
        enforceSchema=False,
    )
    header = reader.csv(path).columns
    require_columns(header if run_id is None else [*header, "run_id", "batch_id"])
    schema = StructType.fromDDL(SCHEMAS["watchlist"])
    csv_fields = [
        schema[name] if name in schema.names else StructField(name, StringType())
        for name in header
    ]
    sheet = reader.schema(StructType(csv_fields)).csv(path)
    return sheet.withColumns(
        {} if run_id is None else _generate_batch_ids(sheet, run_id)
    ).to(schema)


def _generate_batch_ids(sheet: DataFrame, run_id: int) -> dict[str, Column]:
    """Build ``run_id`` and consecutive ``batch_id`` columns in partition order. Only partition sizes are collected."""
    if run_id not in _RUN_IDS:
        raise SheetError(
            f"to number its batches in 64 bits, a run id must lie between 0 and {_RUN_IDS[-1]}"
        )
    row_counts = dict(
        sheet.select(spark_partition_id().alias("partition"))
        .groupBy("partition")
        .count()
        .collect()
    )
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=0,
    )
    row_index = (
        lit(list(offsets))[spark_partition_id()]
        + monotonically_increasing_id() % _IDS_PER_PARTITION
    )
    return {"run_id": lit(run_id), "batch_id": row_index + run_id * _IDS_PER_RUN}
