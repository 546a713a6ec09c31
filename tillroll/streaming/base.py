"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import default_settings
from tillroll.sinks.stored_table import BucketSpec, StoredTable
from tillroll.sources.feeds import FILES_PER_BATCH, read_parquet_stream
from tillroll.sources.layouts import Layout
from tillroll.storage.workspace import scratch_space

# Late rows are never dropped, so state is unbounded. RocksDB keeps it on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder. Reuse the folder to resume the job.

    Each table tracks its committed batch IDs, so replaying a batch after a restart is idempotent.
    """

    # Input layout and output table schema.
    reads: Layout
    schema: str

    def __init__(
        self, spark: SparkSession, folder: str, bucket_spec: BucketSpec | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.table = StoredTable(spark, f"{folder}/table", self.schema, bucket_spec)

    def watch(self, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream Parquet files from a folder. The job also accepts any other stream with the same columns."""
        return read_parquet_stream(self.spark, folder, self.reads, files_per_batch)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply any transformations that use Spark's state store. Defaults to a no-op."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one transformed micro-batch. Implementations must consume every row."""

    def result(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.read()

    def appended_tables(self) -> dict[StoredTable, str]:
        """Map each append-only table, which gains a folder per batch, to its lookup key column."""
        return {}

    def compact(self) -> None:
        """Compact and sort the append-only tables so later batches open fewer files. The job must not be running."""
        for table, key in self.appended_tables().items():
            if table.version:
                table.compact(key)

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, with an optional trigger such as processingTime="1 minute"."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with default_settings(self.spark, ROCKSDB_STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.is_done(batch_id):
            # The table will skip this replayed batch, but Spark's state only advances when the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()
        with scratch_space(self.spark):
            self.apply(batch_df, batch_id)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would send every duplicate of a row to the same task, whereas partial aggregation
    combines them before the shuffle. A row is new if its minimum and maximum batch timestamps are equal.
    """
    timestamped_df = stream_df.withColumn("_batchTime", current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("_batchTime") == F.max("_batchTime")).alias("_isNew")
    )
    return flagged_df.where("_isNew").drop("_isNew")
