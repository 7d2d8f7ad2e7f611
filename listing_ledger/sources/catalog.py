"""Tables registered in the session catalog and queryable by name from SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType


class NamedTable:
    """A catalog table with additive schema evolution. Append atomicity depends on ``data_source``.

    The first load creates the table at ``location`` if given, otherwise at the catalog's default location.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_source: str = "parquet",
        location: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.data_source = data_source
        self.location = location

    def read(self) -> DataFrame:
        """Read the full table."""
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append ``df``. New columns are null in existing rows, and columns missing from ``df`` are written as null."""
        if not self.spark.catalog.tableExists(self.name):
            df.write.saveAsTable(
                self.name,
                self.data_source,
                **({"path": self.location} if self.location else {}),
            )
            return
        schema = self.read().schema
        existing_cols = {name.lower() for name in schema.names}
        new_fields = [
            StructField(field.name, field.dataType)
            for field in df.schema
            if field.name.lower() not in existing_cols
        ]
        if new_fields:
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(?) ADD COLUMNS ({StructType(new_fields).toDDL()})",
                [self.name],
            )
        df.to(StructType(schema.fields + new_fields).toNullable()).write.insertInto(
            self.name
        )
