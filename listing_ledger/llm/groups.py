"""Grouping operations that keep partitions balanced when keys are heavily skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    signum,
    struct,
    to_json,
    xxhash64,
)

from listing_ledger.operators.frames import quoted
from listing_ledger.operators.ranking import top_per_group

# An aggregate function that can merge its own partial results, such as ``F.min`` or ``F.sum``, and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_id(rows: DataFrame, id_column: str, value_column: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``value_column`` for each id.

    Null values rank lowest, and the other columns break ties. If there are no duplicates, only the ids are shuffled.
    """
    rows = rows.filter(col(id_column).isNotNull())
    if not rows.groupBy(id_column).count().filter(col("count") > 1).count():
        return rows
    nested = rows.select(
        id_column, value_column, struct(*map(quoted, rows.columns)).alias("row")
    )
    return top_per_group(
        nested, [id_column], [desc(value_column), to_json("row")], 1
    ).select("row.*")


def select_id_and_text(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with null as empty. Dropping unlisted columns avoids name collisions."""
    return documents.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).alias("text"),
        *extra_columns
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    **aggregates: AggregateSpec
) -> DataFrame:
    """Add ``group_size`` and the given aggregates to each row, grouping by ``keys``, which must be non-null.

    Each group is salted into one bucket per shuffle partition by hashing ``id_columns``, which identify its rows.
    Only one partial aggregate per bucket is shuffled by group key, and the totals are joined back on keys and salt.
    The input is read twice, so pass a materialised table. A filter on the totals alone is pushed below the join.
    """
    aggregates = {"group_size": (F.sum, lit(1)), **aggregates}
    salted = _with_salt(rows, id_columns)
    group_window = Window.partitionBy(*keys)
    partial_totals = salted.groupBy(*keys, "_share").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items())
    )
    group_totals = partial_totals.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(group_totals, [*keys, "_share"]).drop("_share")


def find_duplicate_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rows with duplicate ``keys``, excluding each group's first row by ``order``."""
    sort_key = struct(*order)
    duplicates = with_group_totals(rows, keys, order, _first=(F.min, sort_key)).filter(
        col("group_size") > 1
    )
    return duplicates.filter(sort_key > col("_first")).select(*rows.columns)


def with_group_row_number(
    rows: DataFrame, keys: Sequence[str], id_columns: Sequence[str], output_column: str
) -> DataFrame:
    """Number the rows of each group from 0, in an arbitrary order determined only by the unique ``id_columns``.

    Each salt bucket covers a hash range and is numbered independently, offset by the sizes of the preceding buckets.
    """
    salted = _with_salt(rows, id_columns)
    running_window = Window.partitionBy(*keys).orderBy("_share")
    bucket_sizes = salted.groupBy(*keys, "_share").count()
    bucket_offsets = bucket_sizes.select(
        *keys,
        "_share",
        (F.sum("count").over(running_window) - col("count")).alias("_first")
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(*keys, "_share").orderBy(xxhash64(*id_columns), *id_columns)
    )
    return salted.join(bucket_offsets, [*keys, "_share"]).select(
        *rows.columns, (col("_first") + bucket_row_number - 1).alias(output_column)
    )


def replicate_to_tiles(
    rows: DataFrame, key: str, block: Column, partners: Column
) -> DataFrame:
    """Replicate rows into tiles (block pairs) so that large groups can be compared blockwise as matrices.

    A row in the given ``block`` of its group is copied to one ``tile`` per block index below ``partners``. Its
    ``side`` is -1 or 1, or 0 when a block is paired with itself. The output is partitioned and locally sorted by tile.
    """
    block_id = col("_block")
    partner_id = col("_partner")
    replicated = rows.select("*", block.cast("bigint").alias("_block")).select(
        "*", explode(sequence(lit(0), partners.cast("bigint") - 1)).alias("_partner")
    )
    tile = xxhash64(key, least(block_id, partner_id), greatest(block_id, partner_id))
    tiled = replicated.select(
        *rows.columns,
        tile.alias("tile"),
        signum(block_id - partner_id).cast("tinyint").alias("side")
    )
    return colocate_by_key(tiled, "tile")


def colocate_by_key(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """Repartition and sort within partitions by ``key``, so that a task can process many small groups at once."""
    return rows.repartition(key).sortWithinPartitions(key, *order)


def _with_salt(rows: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    bucket_width = 2**32 // get_shuffle_partitions(rows) + 1
    return rows.withColumn(
        "_share",
        floor(shiftright(xxhash64(*id_columns), 32) / bucket_width).cast("int"),
    )
