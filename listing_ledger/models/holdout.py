"""Deterministic split of apps into training and holdout sets."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32

HOLDOUT_MODULUS = 5


class ModelResult(NamedTuple):
    """A model's predictions for all rows, and a single row of evaluation metrics on the holdout set."""

    predictions: DataFrame
    quality: DataFrame


def with_holdout(df: DataFrame) -> DataFrame:
    """Add a ``held_out`` flag based only on the app name, so all of an app's rows always fall in the same split."""
    return df.withColumn(
        "held_out", crc32(col("app_name").cast("binary")) % HOLDOUT_MODULUS == 0
    )
