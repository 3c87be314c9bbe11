"""Silver-layer queries: cleaned inventory and transactions."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.jobs import silver
from shelflake.operators.ordering import top
from shelflake.operators.profiling import (
    approx_summarise_by_group,
    summarise_numeric_columns,
)
from shelflake.plans import transactions
from shelflake.plans.inventory import NUMERIC_COLUMNS
from shelflake.queries import inputs
from shelflake.queries.inputs import RUN_TIME
from shelflake.sources.scratch import materialise, new_scratch_path
from shelflake.sources.tables import read_table, table_path


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate, incomplete and negative inventory rows, parse the price, and add value and low-stock columns."""
    return silver.clean_inventory(
        spark, table_path(data_dir, "inventory_raw"), new_scratch_path(spark), RUN_TIME
    )


def silver_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw inventory rows rejected by the silver job, with the rejection reason."""
    return silver.quarantine_inventory(
        spark, table_path(data_dir, "inventory_raw"), new_scratch_path(spark)
    )


def silver_csv_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver inventory after a CSV round trip, as the gold jobs read it."""
    return silver.export_silver_csv(
        inputs.silver_rows(spark, data_dir), new_scratch_path(spark), RUN_TIME
    )


def silver_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first silver rows, sorted by all columns so the result is deterministic."""
    inventory_df = inputs.silver_rows(spark, data_dir)
    return top(inventory_df, rows, inventory_df.columns, "row_no")


def silver_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric silver column."""
    return summarise_numeric_columns(
        materialise(inputs.silver_rows(spark, data_dir).select(*NUMERIC_COLUMNS)),
        NUMERIC_COLUMNS,
    )


def approx_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns per category in a single pass, with approximate quartiles."""
    inventory_df = inputs.silver_rows(spark, data_dir).withColumnRenamed(
        "catagory", "category"
    )
    return approx_summarise_by_group(inventory_df, ["category"], NUMERIC_COLUMNS).drop(
        "std_dev"
    )


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, typed till transactions, excluding unparseable, negative and inconsistent rows."""
    return silver.clean_transactions(
        spark,
        table_path(data_dir, "store_transactions"),
        new_scratch_path(spark),
        RUN_TIME,
    )


def transactions_unify_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cleaned till and web shop transactions into one table."""
    till_path, web_path = (
        table_path(data_dir, table)
        for table in ("store_transactions", "customer_purchases")
    )
    return silver.unify_transactions(
        spark, till_path, web_path, new_scratch_path(spark), RUN_TIME
    )


def silver_transactions_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transaction files of any layout into bronze, then clean the latest version of each file."""
    bronze = inputs.ingest_transaction_files(spark, data_dir)
    return silver.clean_transaction_files(
        spark, bronze, RUN_TIME, new_scratch_path(spark)
    )


def silver_transactions_run_log(
    spark: SparkSession, data_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Return the silver load's audit log: per transaction file, counts of kept records and dropped ones by reason."""
    output_path = new_scratch_path(spark)
    silver.clean_transaction_files(
        spark,
        inputs.ingest_transaction_files(spark, data_dir, run_time),
        run_time,
        output_path,
    )
    return silver.read_file_audit(spark, output_path, run_time).drop("error")


def transaction_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected till transactions as raw strings, with the rejection reason and occurrence count."""
    return silver.quarantine_transactions(
        spark, table_path(data_dir, "store_transactions"), new_scratch_path(spark)
    )


def transaction_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per store and validation outcome (kept, or the rejection reason)."""
    return transactions.count_outcomes(
        read_table(spark, data_dir, "store_transactions"), ["store_id"]
    )


def category_text_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw product category value to its normalised form, with row counts for both."""
    return transactions.build_category_mapping(
        read_table(spark, data_dir, "store_transactions")
    )
