"""Column functions for embeddings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    forall,
    lit,
    transform,
    when,
)


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN components."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to a long using ``floor(scale * x)``.

    Returns null unless the vector is finite, with a norm small enough for any two results' inner product to fit a long.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    fits_in_long = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < float(
        2**62
    )
    return when(fits_in_long, transform(scaled, lambda x: floor(x)))
