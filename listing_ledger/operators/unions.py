"""Combine DataFrames using unions, which takes one shuffle where a chain of joins would take several."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def count_rows_by_key(
    keys: Sequence[str], frames: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows for every key found in any input, with one count column per named DataFrame."""
    unioned = union_by_name(
        [df.select(*keys, lit(True).alias(name)) for name, df in frames.items()]
    )
    return unioned.groupBy(*keys).agg(*(count(name).alias(name) for name in frames))
