"""Streaming jobs that process the point-of-sale (till) exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelflake.concurrency import run_concurrently
from shelflake.functions.utc import to_utc_date
from shelflake.jobs.bronze import BRONZE_EXPORTS
from shelflake.jobs.sales_ledger import SalesLedger, StoreSales
from shelflake.plans import transactions
from shelflake.plans.bronze import fill_nulls_with_empty_string, build_lineage_columns
from shelflake.schemas import (
    DATE,
    STORE_TRANSACTIONS_SCHEMA,
    STRING,
    TILL_EXPORT_SCHEMA,
    build_schema,
)
from shelflake.sources.batches import BatchTable
from shelflake.sources.run_log import current_run_time
from shelflake.streaming.base import StreamJob


class BronzeStream(StreamJob):
    """Appends each incoming row to the bronze table exactly once, as raw strings with lineage columns."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._table = BatchTable(
            spark,
            f"{output}/transactions",
            build_schema(BRONZE_EXPORTS, arrival_date=DATE),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self._table.batches():
            return
        bronze_df = batch.select(
            *fill_nulls_with_empty_string(TILL_EXPORT_SCHEMA.names),
            *build_lineage_columns("source_path", lit(current_run_time())),
            to_utc_date("arrived_at").alias("arrival_date"),
        )
        with self.run_log() as log:
            log.info(f"batch.{batch_id}.rows", self._table.write(bronze_df, batch_id))

    def read(self) -> DataFrame:
        return self._table.read().drop("batch")


class SilverStream(StreamJob):
    """Appends deduplicated sales to silver, however late the duplicates arrive, and quarantines invalid rows."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._ledger = SalesLedger(spark, f"{output}/transactions")
        self._quarantine = BatchTable(
            spark,
            f"{output}/quarantine",
            build_schema(STORE_TRANSACTIONS_SCHEMA, outcome=STRING),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def quarantine_invalid_rows() -> None:
            if batch_id not in self._quarantine.batches():
                normalised_df = transactions.normalise_missing_values(
                    batch, keep=["source_path", "arrived_at"]
                )
                self._quarantine.write(
                    transactions.rejected_sales(
                        transactions.with_validation_outcome(normalised_df)
                    ),
                    batch_id,
                )

        with self.run_log() as log:
            new_entry_count, _ = run_concurrently(
                self.spark, lambda: self._ledger.merge(batch), quarantine_invalid_rows
            )
            log.info(f"batch.{batch_id}.new_entries", new_entry_count)

    def read(self) -> DataFrame:
        return self._ledger.read()

    def quarantined(self) -> DataFrame:
        """Return all unparseable, negative or inconsistent rows with their source file and validation `outcome`."""
        return self._quarantine.read().drop("batch")


class StoreSalesStream(StreamJob):
    """Incrementally updates the daily sales aggregates for each store.

    Lateness is derived from each sale's own timestamps. A watermark would make it depend on which
    other records have arrived, and would drop late sales that should be counted.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._daily = StoreSales(spark, output)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with self.run_log() as log:
            log.info(f"batch.{batch_id}.months_rewritten", self._daily.merge(batch))

    def read(self) -> DataFrame:
        return self._daily.read()
