"""Base class for streaming jobs, and a helper to backfill a job from stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from listing_ledger.session import changed_settings
from listing_ledger.sources.crawl import read_table, stream_table
from listing_ledger.sources.folders import Folder


class StreamJob(ABC):
    """A streaming query whose output tables and checkpoint are stored under one folder.

    The tables detect replayed micro-batches by id, so they must be kept together with the checkpoint.
    """

    # Crawl tables consumed as input streams, in order.
    INPUTS: ClassVar[tuple[str, ...]]
    # Unused columns of each input table, which a replay does not copy.
    UNREAD: ClassVar[Mapping[str, tuple[str, ...]]] = {}
    # Session settings that apply to this job's query only.
    SETTINGS: ClassVar[Mapping[str, str]] = {}

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the query from the input streams to the sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the output tables."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger``, it processes all available data and then stops."""
        writer = self.writer(*streams).option(
            "checkpointLocation", (self.folder / "_checkpoint").path
        )
        # A query captures the session settings at start, so they can be restored afterwards.
        with changed_settings(self.folder.spark, self.SETTINGS):
            return writer.trigger(**(trigger or {"availableNow": True})).start()

    def watch(self, inbox: Folder, **trigger: str | bool) -> StreamingQuery:
        """Call :meth:`start` on the Parquet files arriving under ``<inbox>/<table>``."""
        return self.start(
            *(
                stream_table(inbox.spark, (inbox / name).path, name)
                for name in self.INPUTS
            ),
            **trigger,
        )


def micro_batch_load_id(micro_batch_id: int) -> str:
    """Return the load id for a micro-batch. Spark reuses a micro-batch id only when replaying that micro-batch."""
    return f"arrival-{micro_batch_id}"


def replay(job: StreamJob, data_dir: str, deliveries: int = 2) -> DataFrame:
    """Backfill a new job from the stored crawl tables and return its result.

    Each table is split randomly into ``deliveries`` chunks, regardless of time or key. The job starts after
    each delivery and stops once it has caught up, as it would under a scheduler.
    """
    staging = job.folder / "_waiting"
    inbox = job.folder / "inbox"
    for name in job.INPUTS:
        df = read_table(job.folder.spark, data_dir, name).drop(
            *job.UNREAD.get(name, ())
        )
        df = df.withColumn("delivery", floor(rand(0) * deliveries))
        df.write.partitionBy("delivery").parquet((staging / name).path)
        (inbox / name).create()

    for delivery_id in range(deliveries):
        partition_dir = f"delivery={delivery_id}"
        for name in job.INPUTS:
            if partition_dir in (staging / name).names():
                (staging / name / partition_dir).rename_to(inbox / name / partition_dir)
        job.watch(inbox).awaitTermination()
    return job.read()
