"""The silver transactions ledger that new batches are merged into, and the daily aggregates maintained from it."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, isnull, lit, when
from pyspark.sql.types import StructType

from shelflake.functions.columns import alias_columns
from shelflake.functions.text import FINGERPRINT_SCHEMA, fingerprint
from shelflake.functions.utc import gap_exceeds_hours, to_utc_date, format_utc_month
from shelflake.operators.copies import aggregate_duplicates
from shelflake.operators.joins import LookupTable
from shelflake.plans import transactions
from shelflake.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    SILVER_TRANSACTIONS,
    STRING,
    TILL_EXPORT_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from shelflake.sources.batches import PartitionedBatchTable
from shelflake.sources.scratch import materialise_with_metrics

LATE_AFTER_HOURS = 168


class SalesLedger:
    """Deduplicated sales, each with the earliest arrival time among its duplicates.

    Duplicates can arrive arbitrarily far apart, so no watermark could safely evict streaming state. They do
    share a transaction time, so the ledger is partitioned by sale month and sorted by date. Only incoming
    sales on dates already in the ledger are checked, and only against the fingerprints for those dates.

    A duplicate with an earlier arrival time than the stored sale appends a correction entry, which records
    the `known_arrival` it supersedes. `columns` can restrict which silver columns are stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = tuple(SILVER_TRANSACTIONS.names),
    ):
        self.columns = columns
        sale_schema = build_schema(
            **{name: SILVER_TRANSACTIONS[name].dataType for name in columns}
        )
        entry_schema = build_schema(
            sale_schema,
            sale_key=FINGERPRINT_SCHEMA,
            arrived_at=TIMESTAMP,
            known_arrival=TIMESTAMP,
            sale_date=DATE,
        )
        self.log = PartitionedBatchTable(
            spark, path, build_schema(entry_schema, month=STRING), "month"
        )

    def merge(self, exports: DataFrame) -> int:
        """Append new sales and corrections from a batch of till exports; return the number of entries written."""
        normalised = transactions.normalise_missing_values(exports, keep=["arrived_at"])
        deduplicated = aggregate_duplicates(
            normalised, TILL_EXPORT_SCHEMA.names, arrived_at="min(arrived_at)"
        )
        validated = transactions.with_validation_outcome(
            deduplicated.withColumn("sale_key", fingerprint(*TILL_EXPORT_SCHEMA.names))
        )
        date_columns = alias_columns(
            sale_date=to_utc_date("transaction_time"),
            month=format_utc_month("transaction_time"),
        )
        sales = transactions.get_valid_sales(validated).select(
            *self.columns, "sale_key", "arrived_at", *date_columns
        )
        entries = sales.withColumn("known_arrival", lit(None).cast(TIMESTAMP))
        if self.log.batches():
            entries = self._news_among(entries)
        return self.log.append(entries.sortWithinPartitions("month", "sale_date"))

    def _news_among(self, entries: DataFrame) -> DataFrame:
        """Return the entries for sales that are missing from the ledger or stored with a later arrival time."""
        incoming, affected = materialise_with_metrics(
            entries, months="collect_set(month)", days="collect_set(sale_date)"
        )
        existing = self.log.read_parts(list(affected["months"])).filter(
            col("sale_date").isin(list(affected["days"]))
        )
        is_existing_date = col("sale_date").isin(
            existing.agg(collect_set("sale_date")).first()[0]
        )
        possible_duplicates = incoming.filter(is_existing_date).drop("known_arrival")
        candidates = LookupTable(
            possible_duplicates.select("sale_key"), ["sale_key"]
        ).prefilter(existing)
        known_arrivals = candidates.groupBy("sale_key").agg(
            F.min("arrived_at").alias("known_arrival")
        )
        new_entries = possible_duplicates.join(
            known_arrivals, "sale_key", "left"
        ).filter("known_arrival IS NULL OR arrived_at < known_arrival")
        return incoming.filter(~is_existing_date).unionByName(new_entries)

    def read(self) -> DataFrame:
        """Return the deduplicated silver transactions."""
        return self.log.read().filter(is_initial_entry()).select(*self.columns)


def is_initial_entry() -> Column:
    """Return a predicate that matches a sale's first ledger entry and excludes later corrections."""
    return isnull("known_arrival")


def is_first_on_time_entry(is_on_time: Callable[[Column], Column]) -> Column:
    """Return a predicate that matches exactly one entry per on-time sale: the first whose arrival satisfies `is_on_time`."""
    return is_on_time(col("arrived_at")) & ~coalesce(
        is_on_time(col("known_arrival")), lit(False)
    )


class DailySales(ABC):
    """Ledger totals per day and `KEY`, partitioned by month.

    Totals are additive, so a refresh reads only new ledger entries and rewrites only the
    affected month partitions.
    """

    KEY: str
    # The silver columns required to compute the totals, and the schema of the totals.
    MEASURED: tuple[str, ...]
    TOTALS: StructType

    def __init__(self, spark: SparkSession, path: str, table: str = "daily"):
        self.ledger = SalesLedger(
            spark, f"{path}/ledger", [self.KEY, *self.MEASURED, "transaction_time"]
        )
        schema = build_schema(
            self.TOTALS, sale_date=DATE, **{self.KEY: STRING}, month=STRING
        )
        self._table = PartitionedBatchTable(spark, f"{path}/{table}", schema, "month")

    @abstractmethod
    def contributions(self) -> dict[str, Column]:
        """Return expressions for the amount that one ledger entry adds to each total."""

    def merge(self, exports: DataFrame) -> list[str]:
        """Merge a batch of till exports and return the months whose totals were rewritten."""
        self.ledger.merge(exports)
        return self.refresh()

    def refresh(self) -> list[str]:
        """Apply pending ledger batches. Each output batch takes the ID of the last ledger batch it includes."""
        pending_batches = range(self._table.next_batch(), self.ledger.log.next_batch())
        months = sorted(
            month
            for month, batch in self.ledger.log.last_batches().items()
            if batch in pending_batches
        )
        if months:
            group_keys = ["month", "sale_date", self.KEY]
            entries = self.ledger.log.read(pending_batches)
            existing_totals = self._table.read_latest(months).drop("batch")
            partial_totals = existing_totals.unionByName(
                entries.select(*group_keys, *alias_columns(**self.contributions()))
            )
            totals = partial_totals.groupBy(*group_keys).agg(
                *alias_columns(**{name: F.sum(name) for name in self.TOTALS.names})
            )
            self._table.write(totals, pending_batches[-1])
        return months

    def read(self) -> DataFrame:
        """Return the latest daily totals."""
        return self._table.read_latest().select(
            self.KEY, "sale_date", *self.TOTALS.names
        )


class StoreSales(DailySales):
    """Daily sales per store. Sales that arrive over a week late count only towards `late_transactions`."""

    KEY = "store_id"
    MEASURED = ("quantity", "total_amount")
    TOTALS = build_schema(
        transactions=BIGINT, units=BIGINT, revenue=DOUBLE, late_transactions=BIGINT
    )

    def contributions(self) -> dict[str, Column]:
        on_time = is_first_on_time_entry(
            lambda arrival: ~gap_exceeds_hours(
                arrival, "transaction_time", LATE_AFTER_HOURS
            )
        )
        return {
            "transactions": on_time.cast("bigint"),
            "units": when(on_time, col("quantity")).otherwise(0),
            "revenue": when(on_time, col("total_amount")).otherwise(0),
            "late_transactions": is_initial_entry().cast("bigint")
            - on_time.cast("bigint"),
        }


class RestatedSales(DailySales):
    """Daily sales per category, alongside the totals as of `published_at`.

    Each publication time has its own table. The tables share one ledger, so adding one requires no reload.
    """

    KEY = "product_category"
    MEASURED = ("total_amount",)
    TOTALS = build_schema(
        transactions=BIGINT,
        revenue=DOUBLE,
        published_transactions=BIGINT,
        published_revenue=DOUBLE,
    )

    def __init__(self, spark: SparkSession, path: str, published_at: datetime):
        super().__init__(
            spark,
            path,
            f"published-{published_at.astimezone(timezone.utc):%Y%m%dT%H%M%S.%f}",
        )
        self.published_at = published_at

    def contributions(self) -> dict[str, Column]:
        was_published = is_first_on_time_entry(
            lambda arrival: arrival < lit(self.published_at)
        )
        return {
            "transactions": is_initial_entry().cast("bigint"),
            "revenue": when(is_initial_entry(), col("total_amount")),
            "published_transactions": when(was_published, 1),
            "published_revenue": when(was_published, col("total_amount")),
        }

    def read(self) -> DataFrame:
        """Return the latest daily totals; a day is `restated` if it was published and has gained sales since."""
        restated = expr("nvl(transactions > published_transactions, false) AS restated")
        return (
            super().read().select("sale_date", self.KEY, *self.TOTALS.names, restated)
        )
