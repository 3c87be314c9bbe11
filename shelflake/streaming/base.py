"""The streaming source for landing directories, and the base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from shelflake.sources import folders
from shelflake.sources.run_log import RunLog, current_run_time
from shelflake.sources.scratch import scratch_scope

# Process a backlog in micro-batches of about this size, to limit the work lost if the query stops.
BYTES_PER_BATCH = 256 * 2**30
# By default, Spark silently skips files that are more than a week older than the newest file.
MAX_FILE_AGE = "36500d"


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a landing directory of Parquet files, or a single Parquet file, as a stream with an explicit schema."""
    folders.require_path(spark, path, "landing folder")
    if folders.is_file(spark, path):
        # The file source requires a directory or glob pattern, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(path)


class StreamJob(ABC):
    """Base class for a streaming job that maintains a table and its checkpoint under `output`.

    Spark replays the unfinished micro-batch after a restart, so `apply` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output table with one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""

    def run_log(self) -> RunLog:
        """Create a run log for one micro-batch."""
        return RunLog(self.spark, self.output, type(self).__name__, current_run_time())

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query.

        With a `trigger_interval` such as `"1 minute"` it keeps running. Otherwise it processes the available data and stops.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch_df, batch_id)

        trigger_options = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        return writer.trigger(**trigger_options).start(
            checkpointLocation=f"{self.output}/checkpoint"
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the output table."""
        self.start(stream_df).awaitTermination()
        return self.read()
