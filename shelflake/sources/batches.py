"""Parquet tables with atomic commits.

A commit marker is written after the data. A job that fails midway leaves no marker, so readers keep
seeing the previous state, and the retry overwrites the same directory. Each table supports only one
writer at a time.
"""

import math
import re
from collections.abc import Container, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelflake.schemas import BIGINT, build_schema
from shelflake.sources import folders
from shelflake.sources.tables import create_small_df, write_parquet

_COMMITTED = "_COMMITTED"


class BatchTable:
    """A table stored as numbered batches, each committed atomically."""

    _partition_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = folders.matching(self.spark, f"{self.path}/batch=*/{_COMMITTED}")
        return sorted(
            int(re.search(r"batch=(\d+)/[^/]+$", path)[1]) for path in markers
        )

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def append(self, df: DataFrame) -> int:
        """Write `df` as the next batch and return its row count. An empty batch is not committed."""
        return self.write(df, self.next_batch(), keep_empty=False)

    def write(self, df: DataFrame, batch_id: int, keep_empty: bool = True) -> int:
        """Write the given batch, overwriting any previous attempt, and return its row count."""
        row_count = write_parquet(
            df.select(*self.schema.names), self._folder(batch_id), self._partition_by
        )
        if row_count or keep_empty:
            folders.touch(self.spark, f"{self._folder(batch_id)}/{_COMMITTED}")
        return row_count

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed ones), with the batch ID in the `batch` column."""
        return self._read(
            [
                self._folder(batch_id)
                for batch_id in (self.batches() if batch_ids is None else batch_ids)
            ]
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema = build_schema(self.schema, batch=BIGINT)
        if not paths:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


class PartitionedBatchTable(BatchTable):
    """A `BatchTable` partitioned by a column, such as month, so reads and writes touch only the partitions they need.

    A partition is identified by the column's value as a string.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_column: str
    ):
        super().__init__(spark, path, schema)
        self.column = partition_column
        self._partition_by = (partition_column,)

    def last_batches(self, through: float = math.inf) -> dict[str, int]:
        """Map each partition to the latest committed batch that contains it, up to and including `through`."""
        return {
            partition: batch_id
            for partition, batch_id in self._parts()
            if batch_id <= through
        }

    def replace(self, df: DataFrame, batch_id: int, partitions: Iterable[str]) -> int:
        """Write a batch that supersedes the given partitions, including those for which `df` has no rows."""
        row_count = write_parquet(
            df.select(*self.schema.names), self._folder(batch_id), self._partition_by
        )
        for partition in partitions:
            folders.ensure_directory(self.spark, self._part_folder(partition, batch_id))
        folders.touch(self.spark, f"{self._folder(batch_id)}/{_COMMITTED}")
        return row_count

    def read_parts(self, partitions: Container[str]) -> DataFrame:
        """Read the given partitions across all committed batches, without listing files in other partitions."""
        return self._read(
            [
                self._part_folder(partition, batch_id)
                for partition, batch_id in self._parts()
                if partition in partitions
            ]
        )

    def read_latest(
        self, partitions: Container[str] | None = None, through: float = math.inf
    ) -> DataFrame:
        """Read the latest batch of the given partitions (default: all), for tables whose batches replace partitions."""
        latest_batches = self.last_batches(through).items()
        return self._read(
            [
                self._part_folder(partition, batch_id)
                for partition, batch_id in latest_batches
                if partitions is None or partition in partitions
            ]
        )

    def _parts(self) -> list[tuple[str, int]]:
        """Return the sorted (partition, batch ID) pairs of committed batches, parsed from directory names."""
        committed_ids = set(self.batches())
        paths = folders.matching(self.spark, f"{self.path}/batch=*/{self.column}=*")
        matches = (
            re.search(rf"batch=(\d+)/{self.column}=([^/]+)$", path) for path in paths
        )
        return sorted(
            (match[2], int(match[1]))
            for match in matches
            if int(match[1]) in committed_ids
        )

    def _part_folder(self, partition: str, batch_id: int) -> str:
        return f"{self._folder(batch_id)}/{self.column}={partition}"


class SnapshotTable:
    """A table that is overwritten in full. Writes alternate between two slots so the last version stays readable."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _latest(self) -> tuple[int, int]:
        """Return the latest committed version and the slot that holds it."""
        markers = folders.matching(self.spark, f"{self.path}/slot-*/_VERSION_*")
        matches = (re.search(r"slot-(\d)/_VERSION_(\d+)$", path) for path in markers)
        return max(
            ((int(match[2]), int(match[1])) for match in matches), default=(-1, 1)
        )

    def version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return self._latest()[0]

    def write(self, df: DataFrame, version: int) -> None:
        """Commit `df` as the given version. A version no newer than the latest is treated as a replay and skipped."""
        latest_version, slot = self._latest()
        if version > latest_version:
            slot_path = f"{self.path}/slot-{1 - slot}"
            df.select(*self.schema.names).write.parquet(slot_path, mode="overwrite")
            folders.touch(self.spark, f"{slot_path}/_VERSION_{version}")

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        latest_version, slot = self._latest()
        if latest_version < 0:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/slot-{slot}")
