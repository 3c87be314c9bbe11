"""Bronze queries: raw file ingestion and profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelflake import schemas
from shelflake.jobs import bronze
from shelflake.jobs.bronze_archive import IncrementalBronzeTable
from shelflake.plans.bronze import CsvFiles, profile_missing_cells
from shelflake.plans.inventory_files import infer_column_types
from shelflake.queries import inputs
from shelflake.queries.inputs import RUN_TIME
from shelflake.sources.scratch import new_scratch_path
from shelflake.sources.tables import read_table, table_path


def bronze_file_ingest(
    spark: SparkSession, data_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Ingest the transaction files and return the bronze records: header names, string values and lineage."""
    return bronze.read_bronze_records(
        spark, inputs.ingest_transaction_files(spark, data_dir, run_time)
    )


def bronze_run_log(
    spark: SparkSession, data_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Return the bronze load log, with counts of what was read, loaded and rejected per transaction file."""
    file_log = bronze.read_file_log(
        spark, inputs.ingest_transaction_files(spark, data_dir, run_time), run_time
    )
    return file_log.drop(
        "column_names",
        "missing_names",
        "extra_names",
        "rows_broken",
        "arrived_at",
        "run_time",
    )


def bronze_transactions_load(
    spark: SparkSession, data_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Load the till exports into bronze CSV and read them back, with load time and source file."""
    output_path = new_scratch_path(spark)
    bronze.load_till_exports(
        spark, table_path(data_dir, "store_transactions"), output_path, run_time
    )
    return bronze.read_bronze_exports(spark, output_path)


def bronze_incremental_load(
    spark: SparkSession, data_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Load bronze incrementally, at the arrival midpoint and at the end. A redelivered file replaces the original."""
    records = read_table(spark, data_dir, "transaction_csv_records")
    early_records, _ = inputs.split_by_arrival_time(
        records, inputs.get_arrival_midpoint(records)
    )
    bronze_table = IncrementalBronzeTable(spark, new_scratch_path(spark))
    for landing_snapshot in (early_records, records):
        bronze_table.load(landing_snapshot, run_time)
    return bronze_table.read().select(
        "bronze_source_file", "record_no", "file_path", "cells"
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expected, missing and extra column names of each transaction file."""
    return CsvFiles(
        read_table(spark, data_dir, "transaction_csv_records")
    ).header_drift(schemas.TRANSACTION_HEADER)


def bronze_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty strings and missing-value tokens in both raw transaction tables, per column and in total."""
    table_schemas = {
        "store_transactions": schemas.TILL_EXPORT_SCHEMA,
        "customer_purchases": schemas.CUSTOMER_PURCHASES_SCHEMA,
    }
    till_profile, web_profile = (
        profile_missing_cells(read_table(spark, data_dir, table), schema.names).select(
            lit(table).alias("table_name"), "*"
        )
        for table, schema in table_schemas.items()
    )
    return till_profile.union(web_profile)


def transaction_id_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of every bronze transaction, backfilling stable ids for files without an id column."""
    bronze_path = inputs.ingest_transaction_files(spark, data_dir)
    backfilled = bronze.backfill_transaction_ids(
        spark, bronze_path, RUN_TIME, new_scratch_path(spark)
    )
    return backfilled.select("file_path", "record_no", "transaction_id", "id_generated")


def inventory_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inventory files into one typed table, regardless of header differences."""
    source_path = table_path(data_dir, "inventory_csv_records")
    bronze_path = new_scratch_path(spark)
    bronze.ingest_files(
        spark,
        source_path,
        bronze_path,
        RUN_TIME,
        schemas.INVENTORY_HEADER,
        source_format="parquet",
    )
    return bronze.read_bronze_inventory(spark, bronze_path, RUN_TIME).withColumnRenamed(
        "catagory", "category"
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each inventory file, to detect numeric columns containing non-numeric values."""
    return infer_column_types(
        CsvFiles(read_table(spark, data_dir, "inventory_csv_records"))
    )
