"""Select the first, last or top N rows per group.

Every function applies the group limit within each input partition before the shuffle, so even a skewed group
holding a third of the table sends only a few rows per partition to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per group in the given order, with a 1-based row number in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per group by ``order`` (ascending, nulls last)."""
    return top_per_group(
        rows, keys, [asc_nulls_last(name) for name in order], 1, "_place"
    ).drop("_place")


def last_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the last ``n`` rows per group by ``order`` (ascending, nulls last); ``from_end`` is 1 for the last row."""
    return top_per_group(
        rows, keys, [desc_nulls_first(name) for name in order], n, "from_end"
    )


def last_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per group by ``order`` (ascending, nulls last)."""
    return last_n_per_group(rows, keys, order, 1).drop("from_end")
