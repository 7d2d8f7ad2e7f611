"""Parquet tables with atomic writes.

Each write is staged in a hidden folder and then renamed into place as a *part* of the table::

    download_history/load=00000001-january/     rows appended by the load named "january"
    download_history/load=00000002-february/
    download_history/snapshot=00000001/         rows that replace earlier parts

A table consists of all parts except those that the latest snapshot lists as superseded, so a load committed
while a snapshot is being written is preserved. An interrupted job leaves only a hidden folder behind. Like a
streaming checkpoint, this requires a file system with atomic renames; :mod:`~listing_ledger.sources.catalog` does not.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, substring_index, xxhash64
from pyspark.sql.types import StructType

from listing_ledger.concurrency import run_concurrently
from listing_ledger.operators.unions import union_by_name
from listing_ledger.sources.folders import Folder, ManagedFolder

MAX_ROWS_PER_FILE = 10_000_000

_PART_PATTERN = re.compile(r"(load|snapshot)=(\d+)(?:-(.+))?")
_LOAD_ID_PATTERN = re.compile(r"[\w.-]+", re.ASCII)
_SUPERSEDED = "_superseded"


class ConflictError(RuntimeError):
    """Raised when a concurrent job has already replaced the same parts of a table. That job's write is kept."""


class Table:
    """An incrementally loaded Parquet table. Without a declared ``schema``, schemas are merged across loads."""

    def __init__(self, folder: Folder, schema: StructType | str | None = None):
        self.folder = folder
        self.schema = schema
        self._written: dict[str, ManagedFolder] = {}

    def exists(self) -> bool:
        """Return whether the table has any committed parts."""
        return bool(self.parts())

    def parts(self) -> list[str]:
        """Return the folder names of the active parts."""
        return self._listing()[0]

    def superseded(self) -> list[str]:
        """Return the folder names of the superseded parts, which new readers no longer need."""
        return self._listing()[1]

    def read(
        self,
        schema: StructType | str | None = None,
        parts: Sequence[str] | None = None,
        origin: str | None = None,
    ) -> DataFrame:
        """Read the table, optionally restricted to the columns in ``schema`` or to specific ``parts``.

        ``origin`` names an extra column holding each row's source part. Later writes do not affect the returned
        DataFrame. If a schema is available, an unwritten table reads as empty.
        """
        spark, schema, parts = (
            self.folder.spark,
            schema or self.schema,
            self.parts() if parts is None else parts,
        )
        if not parts:
            if schema is None:
                raise FileNotFoundError(f"there is no table at {self.folder.path}")
            return (
                spark.createDataFrame([], schema)
                .withColumns({origin: lit("")} if origin else {})
                .limit(0)
            )
        reader = (
            spark.read.schema(schema)
            if schema
            else spark.read.option("mergeSchema", True)
        )
        # Read snapshots separately, since each may be partitioned differently.
        loads = [part for part in parts if part.startswith("load")]
        groups = filter(
            None, [*([part] for part in parts if part.startswith("snapshot")), loads]
        )

        def read_group(group: list[str]) -> DataFrame:
            rows = reader.parquet(*((self.folder / part).path for part in group))
            return rows.withColumn(origin, _source_part(group)) if origin else rows

        return union_by_name([read_group(group) for group in groups])

    def append(self, rows: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append a load and return its rows as stored. Idempotent for a given ``load_id``."""
        return append_to_tables({self: rows}, load_id)[0]

    def replace(
        self,
        rows: DataFrame,
        parts: Sequence[str] | None = None,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace ``parts`` (by default, all active parts) with ``rows`` and return the rows as stored.

        If ``rows`` is derived from this table, pass the parts it was read from. The table is unchanged if ``check``
        raises on the staged rows, or if any of the parts was replaced concurrently.
        """
        parts = self.parts() if parts is None else parts
        reader = self.folder.spark.read.schema(rows.schema)
        staged = self._stage(rows, partition_by)
        if check:
            check(reader.parquet(staged.path))
        active, superseded = self._listing()
        if not set(parts) <= set(active):
            raise ConflictError(f"{self.folder.path} was rewritten by another job")
        (staged / _SUPERSEDED).write_text("\n".join([*superseded, *parts]))
        return reader.parquet(
            self._publish(staged, _next_part_name("snapshot", active + superseded)).path
        )

    def free_space(self) -> None:
        """Delete the superseded parts written by this instance. DataFrames that still read them will fail."""
        for part in self._written.keys() & self.superseded():
            self._written.pop(part).remove()

    def _stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> Folder:
        staged = self.folder / "_staging" / uuid.uuid4().hex
        rows.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy(
            *partition_by
        ).parquet(staged.path)
        return staged

    def _publish(self, staged: Folder, part: str) -> Folder:
        published = ManagedFolder(self.folder.spark, (self.folder / part).path)
        staged.rename_to(published)
        self._written[part] = published
        return published

    def _listing(self) -> tuple[list[str], list[str]]:
        """Return the active and superseded part names."""
        existing_parts = list(filter(_PART_PATTERN.fullmatch, self.folder.names()))
        latest_snapshot = max(
            (part for part in existing_parts if part.startswith("snapshot")),
            default=None,
        )
        superseded = (
            (self.folder / latest_snapshot / _SUPERSEDED).read_text().split()
            if latest_snapshot
            else []
        )
        return sorted(set(existing_parts).difference(superseded)), superseded

    def _all_parts(self) -> list[str]:
        active, superseded = self._listing()
        return active + superseded


def append_to_tables(
    loads: Mapping[Table, DataFrame], load_id: str | None = None
) -> list[DataFrame]:
    """Like :meth:`Table.append`, but for multiple tables: stage the writes concurrently, then publish in order.

    A failed staging write leaves all tables unchanged, and they are only briefly inconsistent between renames.
    """
    load_id = load_id or uuid.uuid4().hex
    if not _LOAD_ID_PATTERN.fullmatch(load_id):
        raise ValueError(
            f"a load id consists of letters, digits, '_', '.' and '-', unlike {load_id!r}"
        )
    spark = next(iter(loads)).folder.spark
    parts = {
        table: part
        for table in loads
        for part in table._all_parts()
        if _PART_PATTERN.fullmatch(part)[3] == load_id
    }
    pending = [table for table in loads if table not in parts]
    for table, staged in zip(
        pending,
        run_concurrently(spark, lambda table: table._stage(loads[table]), pending),
    ):
        parts[table] = f"{_next_part_name('load', table._all_parts())}-{load_id}"
        table._publish(staged, parts[table])
    # If a load is replayed much later, its part may already have been deleted.
    return [
        table.read(rows.schema, list({parts[table]} & set(table.folder.names())))
        for table, rows in loads.items()
    ]


class KeyedTable(Table):
    """A merge-on-read table maintained by upserts.

    ``combine`` reduces rows of the table's schema to the current rows for each value of ``keys``. It must be
    insensitive to row order and duplicates, so that late and replayed loads are safe. :meth:`current` applies it,
    whereas :meth:`read` returns the stored rows, including outdated ones.

    An upsert writes only the incoming rows. Compaction is size-tiered: a part is rewritten only together with
    smaller parts that total a substantial fraction of its size. Each row is therefore rewritten a logarithmic
    number of times, and small loads do not rewrite large parts. Compacted parts are partitioned by ``partition_by``.
    """

    PARTS_BEFORE_FOLDING = 16
    # Broadcasting a million 64-bit hashes takes tens of megabytes.
    MAX_BROADCAST_KEYS = 1_000_000
    # Below this size, shuffling the whole part is faster than finding the affected rows.
    MIN_BYTES_LEFT_IN_PLACE = 64 << 20

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(folder, schema)
        self.keys = keys
        self.combine = combine
        self.partition_by = partition_by

    def current(self) -> DataFrame:
        """Return the current rows. If the other parts are small, only affected keys in the largest part are shuffled."""
        sizes = self._sizes()
        if len(sizes) < 2:
            return self.read(parts=list(sizes))
        *delta_parts, base_part = sizes
        base_df = self.read(parts=[base_part])
        delta_df = self.read(parts=delta_parts)
        if (
            sizes[base_part] < self.MIN_BYTES_LEFT_IN_PLACE
            or delta_df.count() > self.MAX_BROADCAST_KEYS
        ):
            return self.combine(base_df.unionByName(delta_df)).select(base_df.columns)
        key_hash = xxhash64(*self.keys)
        delta_keys = broadcast(delta_df.select(key_hash.alias("_touched")))
        join_condition = key_hash == col("_touched")
        merged_df = self.combine(
            base_df.join(delta_keys, join_condition, "left_semi").unionByName(delta_df)
        )
        return base_df.join(delta_keys, join_condition, "left_anti").unionByName(
            merged_df
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert new keys and update existing ones."""
        if parts_to_compact := self._worth_folding():
            self.replace(
                self.combine(self.read(parts=parts_to_compact).unionByName(rows)),
                parts_to_compact,
                self.partition_by,
            )
        elif self.exists():
            self.append(self.combine(rows))
        else:
            self.replace(self.combine(rows), [], self.partition_by)

    def _worth_folding(self) -> list[str]:
        """Select the parts to compact.

        With fewer than ``PARTS_BEFORE_FOLDING`` parts, select all if the largest is no bigger than the rest combined,
        and otherwise none. From that threshold on, select parts up to and including the largest one that is at most
        twice the combined size of the smaller parts.
        """
        sizes = self._sizes()
        min_ratio = 0.5 if len(sizes) >= self.PARTS_BEFORE_FOLDING else 1
        cumulative_sizes = accumulate(sizes.values(), initial=0)
        eligible = [
            smaller_total >= min_ratio * size
            for size, smaller_total in zip(sizes.values(), cumulative_sizes)
        ]
        num_parts = max(
            (rank for rank, is_eligible in enumerate(eligible, 1) if is_eligible),
            default=0,
        )
        return (
            list(sizes)[:num_parts] if min_ratio < 1 or num_parts == len(sizes) else []
        )

    def _sizes(self) -> dict[str, int]:
        """Return the size of each active part in bytes, smallest first."""
        return dict(
            sorted(
                ((part, (self.folder / part).size()) for part in self.parts()),
                key=lambda item: item[1],
            )
        )


def _source_part(group: Sequence[str]) -> Column:
    """Return each row's source part name. Only load parts are read together, and they have no subdirectories."""
    if len(group) == 1:
        return lit(group[0])
    return substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)


def _next_part_name(part_type: str, parts: list[str]) -> str:
    sequence_numbers = (
        int(match[2])
        for match in map(_PART_PATTERN.fullmatch, parts)
        if match[1] == part_type
    )
    return f"{part_type}={max(sequence_numbers, default=0) + 1:08d}"
