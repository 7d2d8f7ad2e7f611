"""Intermediate tables, written to the shared checkpoint folder to truncate lineage and survive executor loss."""

import uuid
from typing import Self

from pyspark.sql import DataFrame

from listing_ledger.session import changed_settings
from listing_ledger.sources.folders import ManagedFolder, create_scratch_folder

# Spark's default limit.
MAX_BUCKETS = 100_000

_WRITE_CONF = {
    # A step's shuffle files are no longer needed once its result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Let sort-merge joins skip the sort when each bucket is a single sorted file.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Limit batch size, since each batch of texts is held both off-heap and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
    "spark.sql.parquet.compression.codec": "zstd",
}


class Workspace:
    """Stores temporary tables until the workspace is closed or the application ends."""

    def __init__(self):
        self._folders: list[ManagedFolder] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        """Delete all tables stored in this workspace."""
        while self._folders:
            self._folders.pop().remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly write ``df`` to Parquet and return a DataFrame that reads it back."""
        path = self._new_path(df)
        with changed_settings(df.sparkSession, _WRITE_CONF):
            df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def store_bucketed(self, df: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Like :meth:`store`, but bucket and sort by ``key`` so joins and aggregations on it avoid a shuffle."""
        spark = df.sparkSession
        table_name = f"scratch_{uuid.uuid4().hex}"
        with changed_settings(spark, _WRITE_CONF):
            df.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
                table_name, "parquet", path=self._new_path(df)
            )
        # Bucketing requires a catalog table. After the drop, the DataFrame keeps the bucket spec and the files remain.
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def _new_path(self, df: DataFrame) -> str:
        self._folders.append(create_scratch_folder(df.sparkSession, "corpus"))
        return (self._folders[-1] / "rows").path


def materialise(df: DataFrame) -> DataFrame:
    """Store a result until the application ends, so its upstream tables can be deleted."""
    return Workspace().store(df)
