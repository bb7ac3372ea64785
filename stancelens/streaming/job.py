"""Shared streaming infrastructure: checkpointing, exactly-once writes and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stancelens.sources.files import list_names, path_exists
from stancelens.sources.outputs import Outputs
from stancelens.workspace import cached, settings

# State is never evicted and would outgrow the heap, so use RocksDB. Changelog checkpointing uploads
# only each batch's changes. Row count tracking is disabled because it costs a read per write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming queries that write micro-batches to stored tables in ``out_dir``.

    Writes are idempotent because the table version is derived from the batch ID. When Spark replays
    a batch after a crash, tables that already committed it skip the write and the others catch up.
    """

    inputs: tuple[str, ...]
    """Names of the tables that define the input stream schemas, in ``start`` argument order."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.out = Outputs(spark, out_dir)

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running with trigger interval ``every``.

        ``state_partitions`` defaults to the session's number of shuffle partitions and cannot be
        changed after the first run.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._progress_folder())
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
        )
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with settings(streams[0].sparkSession, _STATE_SETTINGS | partition_conf):
            return writer.start()

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, version: int) -> None:
        """Write one micro-batch of ``transform`` output, passing ``version`` to every write."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last stored batch."""

    def _progress_folder(self) -> str:
        """Return the checkpoint location, rejecting an output directory used by another job.

        That job's table versions would be mistaken for already committed batches.
        """
        spark, out_dir = self.out.spark, self.out.folder
        checkpoint_dir = self.out.path(f"progress/{type(self).__name__}")
        if list_names(spark, out_dir) and not path_exists(spark, checkpoint_dir):
            raise FileExistsError(
                f"{out_dir} is in use; a streaming job needs a folder of its own"
            )
        return checkpoint_dir

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Force evaluation so that the state store advances even if every write is skipped.
            batch_df.count()
            self.store(batch_df, batch_id + 1)


def deduplicate_stream(
    stream_df: DataFrame, key_cols: list[str] | None = None
) -> DataFrame:
    """Deduplicate on ``key_cols`` (default: all columns), however late the duplicates arrive.

    Streaming ``dropDuplicates`` has no partial aggregation and would shuffle every copy of a hot
    row to one task, so rows are first deduplicated map-side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_cols
    )
