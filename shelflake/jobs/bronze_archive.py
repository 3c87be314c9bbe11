"""Incremental bronze ingestion. Each file is loaded once, and a redelivered file replaces its previous version."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from shelflake.operators.joins import LookupTable
from shelflake.plans.bronze import (
    IS_LOADED,
    CsvFiles,
    get_latest_file_versions,
    build_lineage_columns,
)
from shelflake.schemas import (
    BRONZE_RECORDS_SCHEMA,
    QUARANTINED_RECORDS,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    build_schema,
)
from shelflake.sources.batches import BatchTable
from shelflake.sources.csv_records import list_files, read_file_records
from shelflake.sources.run_log import RunLog
from shelflake.sources.scratch import scratch_scope

# A file version is uniquely identified by its path and the id of the batch that loaded it.
FILE_VERSION_KEY = ["file_path", "batch"]


class IncrementalBronzeTable:
    """An incrementally loaded bronze table with a ledger of ingested files.

    A batch is committed once its ledger entry, which is written last, is complete. Rows from an
    uncommitted batch are never read and are overwritten by the next load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._rows = BatchTable(spark, f"{path}/records", QUARANTINED_RECORDS)
        ledger_schema = build_schema(
            file_path=STRING, arrived_at=TIMESTAMP, column_names=STRING_ARRAY
        )
        self._ledger = BatchTable(spark, f"{path}/files", ledger_schema)

    def last_load(self) -> int:
        """Return the id of the last committed batch, or -1 if there is none."""
        return self._ledger.next_batch() - 1

    def loaded_files(self) -> DataFrame:
        """Return every file version loaded so far, with its batch id in `batch`."""
        return self._ledger.read()

    def current_files(self, as_of_batch: int) -> DataFrame:
        """Return the latest version of each file in `loaded_files` as of the given batch, inclusive."""
        return get_latest_file_versions(
            self.loaded_files().filter(col("batch") <= as_of_batch)
        )

    def _unseen(self, files_df: DataFrame) -> DataFrame:
        """Return files with a new path, or a later arrival time than the ledger records for that path."""
        last_arrivals_df = (
            self.loaded_files()
            .groupBy("file_path")
            .agg(F.max("arrived_at").alias("known_arrival"))
        )
        joined_df = files_df.join(last_arrivals_df, "file_path", "left")
        return joined_df.filter(
            "known_arrival IS NULL OR arrived_at > known_arrival"
        ).drop("known_arrival")

    def load_folder(self, path: str, run_time: str) -> int:
        """Like `load`, for a directory of CSV files. Files older than the oldest unprocessed file are never opened."""
        with RunLog(
            self.spark, self.path, "bronze_new_files", run_time
        ) as log, scratch_scope(self.spark):
            (min_arrival,) = (
                self._unseen(list_files(self.spark, path))
                .agg(F.min(unix_seconds("arrived_at")))
                .first()
            )
            if min_arrival is None:
                return 0
            return self._load(
                read_file_records(
                    self.spark, path, datetime.fromtimestamp(min_arrival, timezone.utc)
                ),
                log,
            )

    def load(self, records_df: DataFrame, run_time: str) -> int:
        """Load records from unprocessed files, log row counts and return the number of rows loaded."""
        with RunLog(
            self.spark, self.path, "bronze_new_files", run_time
        ) as log, scratch_scope(self.spark):
            return self._load(records_df, log)

    def _load(self, records_df: DataFrame, log: RunLog) -> int:
        files_df = records_df.groupBy("file_path").agg(
            F.max("arrived_at").alias("arrived_at")
        )
        pending_files = LookupTable(self._unseen(files_df), ["file_path"])
        if pending_files.is_empty:
            return 0

        batch_id = self._ledger.next_batch()
        csv_files = CsvFiles(pending_files.join(records_df, "semi"))
        rows_read = self._rows.write(
            csv_files.data_records().select(
                "*", *build_lineage_columns("file_path", lit(log.run_time))
            ),
            batch_id,
        )
        rows_loaded = self._rows.read([batch_id]).filter(IS_LOADED).count()
        log.info("files", self._ledger.write(csv_files.headers.rows, batch_id))
        log.counts("rows", {"read": rows_read, "loaded": rows_loaded})
        (log.warning if rows_loaded < rows_read else log.info)(
            "rows.set_aside", rows_read - rows_loaded
        )
        return rows_loaded

    def rows_of(self, files_df: DataFrame) -> DataFrame:
        """Return the loaded rows of the given file versions, with their `batch`. Other batches are not scanned."""
        version_lookup = LookupTable(
            files_df.select(*FILE_VERSION_KEY),
            FILE_VERSION_KEY,
            loads="collect_set(batch)",
        )
        loaded_df = self._rows.read(version_lookup.found["loads"]).filter(IS_LOADED)
        return version_lookup.join(loaded_df, "semi").select(
            *BRONZE_RECORDS_SCHEMA.names, "batch"
        )

    def read(self) -> DataFrame:
        """Return the rows of the latest version of each file name, breaking arrival-time ties by greatest path."""
        return self.rows_of(self.current_files(self.last_load())).drop("batch")

    def quarantined(self) -> DataFrame:
        """Return overlong and malformed records from all file versions, with their `outcome` and `record_text`."""
        return self._rows.read(self._ledger.batches()).filter(f"NOT {IS_LOADED}")
