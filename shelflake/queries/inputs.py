"""Input loaders and helpers shared across queries."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from shelflake.jobs.bronze import ingest_files
from shelflake.plans import inventory, kpi_tables, segments, transactions
from shelflake.plans.gold_rows import Cleaning
from shelflake.plans.segmentation import Segmentation
from shelflake.sources.scratch import new_scratch_path
from shelflake.sources.tables import read_table, table_path

# Default run timestamp, fixed so that query results are reproducible.
RUN_TIME = "2026-05-01 00:00:00"


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, run_time: str = RUN_TIME
) -> str:
    """Run the bronze job on the transaction files and return its output path."""
    output_path = new_scratch_path(spark)
    ingest_files(
        spark,
        table_path(data_dir, "transaction_csv_records"),
        output_path,
        run_time,
        source_format="parquet",
    )
    return output_path


def load_raw_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw inventory landing table."""
    return read_table(spark, data_dir, "inventory_raw")


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver inventory from the raw table."""
    return inventory.silver_rows(load_raw_inventory(spark, data_dir))


def load_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver inventory without deduplicating, to avoid a shuffle when exact duplicates do not matter."""
    return inventory.get_valid_rows(load_raw_inventory(spark, data_dir))


def fit_cleaning(
    spark: SparkSession, data_dir: str, keep: Sequence[str] | None = None
) -> Cleaning:
    """Deduplicate the gold rows and fit outlier bounds. If `keep` is given, select only it and the outlier columns."""
    return Cleaning.of(load_valid_rows(spark, data_dir), keep)


def load_clean_rows(
    spark: SparkSession, data_dir: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Load the gold rows with duplicates and outliers removed by `fit_cleaning`."""
    return fit_cleaning(spark, data_dir, keep).rows


def load_kpi_rows(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Load the clean rows with the columns required by the KPI tables, plus any `extra_columns`."""
    return load_clean_rows(spark, data_dir, [*kpi_tables.INPUT_COLUMNS, *extra_columns])


def fit_product_segmentation(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = (),
    also_try: Sequence[int] = (),
) -> Segmentation:
    """Fit the product segmentation on the clean rows."""
    return Segmentation(
        load_clean_rows(spark, data_dir, [*segments.PRODUCT_CONFIG.features, *keep]),
        segments.PRODUCT_CONFIG,
        also_try,
    )


def fit_supplier_segmentation(
    clean_df: DataFrame, also_try: Sequence[int] = ()
) -> Segmentation:
    """Fit supplier tiers on the supplier performance table built from `clean_df`."""
    return Segmentation(
        kpi_tables.supplier_performance(clean_df), segments.SUPPLIER_CONFIG, also_try
    )


def fit_and_save_product_model(spark: SparkSession, data_dir: str) -> str:
    """Fit and save the product segmentation model and return its path."""
    path = new_scratch_path(spark)
    fit_product_segmentation(spark, data_dir).model.save(spark, path)
    return path


def load_latest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid update for each updated product."""
    return inventory.get_latest_updates(
        read_table(spark, data_dir, "inventory_updates")
    )


def load_web_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned web shop sales."""
    return transactions.clean_web_sales(
        read_table(spark, data_dir, "customer_purchases")
    )


def load_till_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned till sales (the silver transactions)."""
    return transactions.clean_till_sales(
        read_table(spark, data_dir, "store_transactions")
    )


def load_unified_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned till and web shop sales in a common schema."""
    till_df, web_df = (
        read_table(spark, data_dir, name)
        for name in ("store_transactions", "customer_purchases")
    )
    return transactions.build_unified_sales(till_df, web_df)


def get_arrival_midpoint(df: DataFrame) -> datetime:
    """Return the midpoint of the earliest and latest arrival times, used to split the input into two batches."""
    arrival_seconds = unix_seconds("arrived_at")
    (midpoint,) = df.agg((F.min(arrival_seconds) + F.max(arrival_seconds)) / 2).first()
    return datetime.fromtimestamp(midpoint or 0, timezone.utc)


def split_by_arrival_time(df: DataFrame, cut_off: datetime) -> list[DataFrame]:
    """Split `df` into rows that arrived before `cut_off` and rows that arrived at or after it."""
    return [
        df.filter(col("arrived_at") < cut_off),
        df.filter(col("arrived_at") >= cut_off),
    ]
