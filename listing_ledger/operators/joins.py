"""Join strategies for skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from listing_ledger.operators.frames import quoted


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a ``lookup`` table with one row per key.

    Adaptive query execution splits a skewed join partition across tasks, but only if both sides are read
    directly from a shuffle. A table that was just aggregated by the same keys is not, which would leave the
    hot key in a single task. Adding the key hash to the join keys forces a shuffle on both sides, and lets
    them sort by an integer instead of by strings with a long common prefix. Spark still broadcasts the lookup
    table if its measured size is small.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    joined = rows.select("*", key_hash).join(
        lookup.select("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


class SaltedJoin:
    """A salted join to a lookup table with one row per key, balanced by row count rather than size in bytes.

    :func:`skew_join` relies on byte size, which underestimates skew in two cases: duplicate rows compress to almost
    nothing, and a narrow row may be exploded into hundreds after the join. This class counts the keys of ``rows``
    once, salts every key with too many rows for one task, and replicates the matching lookup row for each salt.
    For pre-aggregated input, ``weight`` names the column that holds the row counts.

    Each task joins exactly one partition, because a task holds all its sort buffers until it finishes. A small join
    uses one partition per core. Larger joins scale up to the session's shuffle partition count, and beyond that
    use one partition per ``rows_per_task`` rows.
    """

    # Any key outside this many most frequent keys accounts for less than 0.1% of the rows.
    MAX_HOT_KEYS = 1_000
    SHARES_PER_TASK = 16

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        rows_per_task: int = 1_000_000,
        weight: str | None = None,
    ):
        self.keys = list(keys)
        hashed = rows.select(
            xxhash64(*keys).alias("key"),
            (col(weight) if weight else lit(1)).alias("weight"),
        )
        key_counts = hashed.rollup("key").agg(F.sum("weight").alias("count"))
        top_key_counts = dict(
            key_counts.orderBy(desc("count")).limit(self.MAX_HOT_KEYS + 1).collect()
        )
        total_rows = top_key_counts.pop(None, 0)
        spark = rows.sparkSession
        num_tasks = max(
            spark.sparkContext.defaultParallelism, total_rows // rows_per_task
        )
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.partitions = max(
            num_tasks,
            min(shuffle_partitions, self.SHARES_PER_TASK * total_rows // rows_per_task),
        )
        # Salt buckets are much smaller than a task so that hash partitioning distributes them evenly.
        loads = {
            key: count * num_tasks / total_rows for key, count in top_key_counts.items()
        }
        self.hot_shares = {
            key: math.ceil(self.SHARES_PER_TASK * load)
            for key, load in loads.items()
            if load > 1
        }

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to ``lookup``. The rows should have the same key distribution as the constructor's input."""
        join_keys = self.keys
        if self.hot_shares:
            join_keys, key_hash = [*self.keys, "_share"], xxhash64(*self.keys)
            salt_counts = map_from_arrays(
                lit(list(self.hot_shares)), lit(list(self.hot_shares.values()))
            )
            num_salts = when(
                key_hash.isin(*self.hot_shares), salt_counts[key_hash]
            ).otherwise(1)
            # Sort first so that salt assignment is deterministic across task retries.
            sorted_rows = rows.sortWithinPartitions(*map(quoted, rows.columns))
            rows = sorted_rows.withColumn(
                "_share", pmod(F.hash(monotonically_increasing_id()), num_salts)
            )
            lookup = lookup.withColumn(
                "_share", explode(sequence(lit(0), num_salts - 1))
            )
        # When a shuffle feeds directly into a join, Spark raises its partition count to the session default, which is
        # excessive for a small join. Renaming a key in between preserves the requested count.
        first_key, *other_keys = join_keys
        repartitioned = (
            side.repartition(self.partitions, *join_keys) for side in (rows, lookup)
        )
        rows, lookup = (
            side.withColumnRenamed(first_key, "_key") for side in repartitioned
        )
        return (
            rows.join(lookup, ["_key", *other_keys], how)
            .withColumnRenamed("_key", first_key)
            .drop("_share")
        )


class IdSet:
    """The distinct IDs in a column, used to filter large tables. The source DataFrame should be cheap to re-read."""

    # Broadcasting a million 64-bit IDs takes a few tens of megabytes.
    MAX_BROADCAST = 1_000_000
    # A partition's hash table cannot spill, so fall back to a sort-merge join above this many IDs per partition.
    MAX_PER_PARTITION = 2_000_000

    def __init__(self, rows: DataFrame, column: str):
        self.column = column
        self.ids = rows.select(column).dropna().distinct()
        self.count, min_id, max_id = self.ids.agg(
            F.count("*"), F.min(column), F.max(column)
        ).first()
        # IDs increase over time, so a range filter lets scans skip files from other periods.
        self.in_range = col(column).between(min_id, max_id)
        self.is_small = self.count <= self.MAX_BROADCAST

    def pick(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ID is in the set. A small set is broadcast to avoid shuffling the rows.

        Otherwise each task holds only its partition of the IDs and streams the rows, which may contain whole pages.
        """
        candidates = rows.filter(self.in_range)
        if self.is_small:
            return candidates.join(broadcast(self.ids), self.column, "left_semi")
        ids = self.ids.distinct()
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if self.count <= num_partitions * self.MAX_PER_PARTITION:
            ids = ids.hint("shuffle_hash")
        return skew_join(candidates, ids, [self.column], "left_semi")


class KeySet:
    """Distinct keys of one or more columns, used to filter large tables. The keys should be cheap to re-read.

    The filtered rows are not shuffled if the keys are small enough to broadcast, and are shuffled once otherwise.
    """

    MAX_BROADCAST_BYTES = 32 << 20
    # Broadcast memory overhead per key, in addition to its values.
    _OVERHEAD_BYTES = 64

    def __init__(self, keys: DataFrame):
        self.keys = keys
        key_bytes = (
            octet_length(concat_ws("", *map(quoted, keys.columns)))
            + self._OVERHEAD_BYTES
        )
        self.is_small = (
            keys.agg(zeroifnull(F.sum(key_bytes))).first()[0]
            <= self.MAX_BROADCAST_BYTES
        )

    def pick(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self._filter(rows, matching=True)

    def omit(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join), including those with a null key column."""
        return self._filter(rows, matching=False)

    def _filter(self, rows: DataFrame, matching: bool) -> DataFrame:
        join_keys = self.keys.columns
        if self.is_small:
            filtered = rows.join(
                broadcast(self.keys),
                join_keys,
                "left_semi" if matching else "left_anti",
            )
        else:
            # Use a left join: Spark would push a semi or anti join below the repartition and shuffle the rows twice.
            flagged = SaltedJoin(rows, join_keys).join(
                rows, self.keys.withColumn("is listed", lit(True)), "left"
            )
            filtered = flagged.filter(
                isnotnull("is listed") if matching else isnull("is listed")
            )
        return filtered.select(*map(quoted, rows.columns))
