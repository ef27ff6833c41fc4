"""Base class for streaming jobs, providing checkpointing and exactly-once table writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from assaymill.session import session_settings, shuffle_partitions
from assaymill.sources.filesystem import exists, glob
from assaymill.sources.versioned import VersionedTable
from assaymill.sources.workspace import new_temp_path

# State never expires, so keep it on disk rather than on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder``. Reusing the folder resumes the job.

    Writes are idempotent: micro-batch n writes version n of each table and only reads versions up to n. After
    a partial failure, Spark replays the micro-batch, which then writes only the missing versions.
    """

    output_mode = "append"
    # Tables are compacted after this many micro-batches, then at increasing intervals.
    compact_every = 64

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (folder or new_temp_path(spark, "stream")).rstrip("/")
        self._tables: list[VersionedTable] = []

    def table(self, name: str, schema: str, keys: Sequence[str] = ()) -> VersionedTable:
        table = VersionedTable(self.spark, f"{self.folder}/{name}", schema, keys)
        self._tables.append(table)
        return table

    def state_partitions(self) -> int:
        """Return the number of state partitions. On resume, the checkpoint overrides the session setting."""
        checkpoint_dir = f"{self.folder}/checkpoint"
        commits = glob(self.spark, checkpoint_dir, "commits/[0-9]*")
        metadata = (
            self.spark.read.format("state-metadata").load(checkpoint_dir).first()
            if commits
            else None
        )
        return metadata.numPartitions if metadata else shuffle_partitions(self.spark)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, version: int) -> None:
        """Write one micro-batch of ``transform`` output as ``version`` of the job's tables."""

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with ``trigger_interval``, e.g. "1 minute". If omitted, process available input and stop."""
        checkpoint_dir = f"{self.folder}/checkpoint"
        if not exists(self.spark, checkpoint_dir) and any(
            table.version() >= 0 for table in self._tables
        ):
            raise RuntimeError(
                f"{self.folder} has tables but no checkpoint, so new input would pass for a replay."
            )
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(self._take_batch)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        # The query copies the session settings at startup, so they can be restored afterwards.
        with session_settings(self.spark, self._default_settings()):
            return writer.start()

    def drain(self, *streams: DataFrame) -> None:
        """Process all input that has arrived since the last run."""
        query = self.start(*streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _take_batch(self, batch_df: DataFrame, version: int) -> None:
        self.store(batch_df, version)
        # Compact four times per doubling of the history to keep total rewrite cost linear in the input size.
        interval = max(self.compact_every, (1 << (version + 1).bit_length()) // 8)
        if (version + 1) % interval == 0:
            for table in self._tables:
                table.compact()

    def _default_settings(self) -> dict[str, object]:
        defaults = _ROCKSDB_STATE_CONFIG | {
            "spark.sql.shuffle.partitions": shuffle_partitions(self.spark)
        }
        return {
            name: value
            for name, value in defaults.items()
            if self.spark.conf.get(name, None) is None
        }
