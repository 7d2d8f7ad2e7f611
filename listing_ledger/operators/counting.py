"""Deduplicated fragment counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, bit_or, count, expr, shiftright, zeroifnull


def count_positions(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return partial counts of ``rows`` and distinct ``positions`` per group, which the caller must sum.

    A distinct count would shuffle every fragment, since nearly all are distinct. A bitmap with one bit per ``pos``
    shuffles only one row per group and block of 64 positions, and most pages fit in a single block.
    """
    bitmap = bit_or(expr("shiftleft(1L, cast(pos & 63 AS int))"))
    blocks = fragments.groupBy(*keys, shiftright("pos", 6).alias("block"))
    return blocks.agg(
        count("*").alias("rows"), zeroifnull(bit_count(bitmap)).alias("positions")
    ).drop("block")
