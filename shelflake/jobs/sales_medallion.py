"""Incremental pipeline from transaction files through bronze and silver to daily sales."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import collect_set, row_number

from shelflake.functions.columns import alias_columns
from shelflake.functions.text import FINGERPRINT_SCHEMA
from shelflake.functions.utc import to_utc_date, format_utc_month
from shelflake.jobs.bronze_archive import FILE_VERSION_KEY, IncrementalBronzeTable
from shelflake.operators.joins import LookupTable
from shelflake.plans import transactions
from shelflake.plans.transaction_files import FILE_SALES_SCHEMA, validate_records
from shelflake.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, STRING, build_schema
from shelflake.sources.batches import PartitionedBatchTable
from shelflake.sources.run_log import RunLog
from shelflake.sources.scratch import materialise_with_metrics, scratch_scope

DAILY_SALES_KEYS = ["sale_date", "layout", "product_category"]
DAILY_SALES_SCHEMA = build_schema(
    sale_date=DATE,
    layout=STRING,
    product_category=STRING,
    transactions=BIGINT,
    units=BIGINT,
    revenue=DOUBLE,
)


class SalesMedallion:
    """Bronze, silver and gold tables that always match a full rebuild from the latest version of every file.

    Silver stores one row per sale and current source file, and flags the first with `is_first`. When a file is
    replaced, its rows are removed and a duplicate from another file, if any, becomes the first. Only month
    partitions with added or removed sales are read and rewritten. Each layer's batches take the ID of the bronze
    load they include, so after an interruption the next run resumes whichever layer is behind.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.bronze = IncrementalBronzeTable(spark, f"{path}/bronze")
        silver_schema = build_schema(
            FILE_SALES_SCHEMA,
            sale_key=FINGERPRINT_SCHEMA,
            is_first=BOOLEAN,
            month=STRING,
        )
        self._silver = PartitionedBatchTable(
            spark, f"{path}/silver", silver_schema, "month"
        )
        self._gold = PartitionedBatchTable(
            spark,
            f"{path}/gold",
            build_schema(DAILY_SALES_SCHEMA, month=STRING),
            "month",
        )

    def refresh(self, records: DataFrame, run_time: str) -> None:
        """Process the files in `records` through all layers, skipping files that are already loaded."""
        self._refresh(lambda: self.bronze.load(records, run_time), run_time)

    def refresh_from_folder(self, landing_dir: str, run_time: str) -> None:
        """Like `refresh`, but read from a directory of CSV files."""
        self._refresh(lambda: self.bronze.load_folder(landing_dir, run_time), run_time)

    def read_sales(self) -> DataFrame:
        """Return the deduplicated silver sales."""
        return (
            self._silver.read_latest()
            .filter("is_first")
            .select(*FILE_SALES_SCHEMA.names)
        )

    def read_daily(self) -> DataFrame:
        """Return a snapshot of the gold table. Later runs do not affect the returned DataFrame."""
        return self._gold.read_latest().select(*DAILY_SALES_SCHEMA.names)

    def _refresh(self, load_bronze: Callable[[], int], run_time: str) -> None:
        steps = {
            "bronze": load_bronze,
            "silver": self._update_silver,
            "gold": self._update_gold,
        }
        with RunLog(
            self.spark, self.path, "sales_medallion", run_time
        ) as log, scratch_scope(self.spark):
            for layer, update_layer in steps.items():
                with log.step(layer):
                    log.info(f"{layer}.rows_written", update_layer())

    def _update_silver(self) -> int:
        processed_load = self._silver.next_batch() - 1
        latest_load = self.bronze.last_load()
        if processed_load == latest_load:
            return 0
        previous_files = self.bronze.current_files(processed_load)
        current_files = self.bronze.current_files(latest_load)
        new_sales = self._sales_in(
            current_files.join(previous_files, FILE_VERSION_KEY, "anti")
        )
        new_sales, metrics = materialise_with_metrics(
            new_sales, months="collect_set(month)"
        )
        months = set(metrics["months"])
        replaced_files = LookupTable(
            previous_files.join(current_files, FILE_VERSION_KEY, "anti"), ["file_path"]
        )
        if not replaced_files.is_empty:
            months.update(
                self._sales_in(replaced_files.rows).agg(collect_set("month")).first()[0]
            )

        merged_sales = new_sales.union(
            replaced_files.join(self._silver.read_latest(months), "anti").select(
                *new_sales.columns
            )
        )
        is_first = (
            row_number().over(Window.partitionBy("sale_key").orderBy("file_path")) == 1
        )
        return self._silver.replace(
            merged_sales.withColumn("is_first", is_first), latest_load, months
        )

    def _sales_in(self, files: DataFrame) -> DataFrame:
        sales = transactions.get_valid_sales(
            validate_records(self.bronze.rows_of(files), files, per_file=True)
        )
        return sales.select(
            *FILE_SALES_SCHEMA.names,
            "sale_key",
            format_utc_month("transaction_time").alias("month"),
        )

    def _update_gold(self) -> int:
        pending_batches = range(self._gold.next_batch(), self._silver.next_batch())
        if not pending_batches:
            return 0
        months = [
            month
            for month, batch in self._silver.last_batches().items()
            if batch in pending_batches
        ]
        sales = (
            self._silver.read_latest(months)
            .filter("is_first")
            .withColumn("sale_date", to_utc_date("transaction_time"))
        )
        agg_exprs = alias_columns(
            transactions="count(*)", units="sum(quantity)", revenue="sum(total_amount)"
        )
        return self._gold.replace(
            sales.groupBy("month", *DAILY_SALES_KEYS).agg(*agg_exprs),
            pending_batches[-1],
            months,
        )


def join_baseline_sales(daily_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Add `first_transactions` and `first_revenue` from a baseline snapshot; values missing on either side become 0."""
    baseline_totals = baseline_df.selectExpr(
        *DAILY_SALES_KEYS,
        "transactions AS first_transactions",
        "revenue AS first_revenue",
    )
    combined = daily_df.unionByName(baseline_totals, allowMissingColumns=True)
    agg_exprs = {
        name: f"nvl(sum({name}), 0)"
        for name in combined.drop(*DAILY_SALES_KEYS).columns
    }
    return combined.groupBy(*DAILY_SALES_KEYS).agg(*alias_columns(**agg_exprs))
