"""Bronze jobs: ingest source data as strings, with lineage columns and an audit log."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from shelflake import schemas
from shelflake.concurrency import run_concurrently
from shelflake.operators.profiling import detect_column_drift
from shelflake.plans.bronze import (
    IS_LOADED,
    CsvFiles,
    fill_nulls_with_empty_string,
    profile_missing_cells,
    build_lineage_columns,
    with_transaction_ids,
)
from shelflake.plans.inventory_files import parse_inventory_records
from shelflake.schemas import BIGINT, INT, STRING, STRING_ARRAY, TIMESTAMP, build_schema
from shelflake.sources import folders
from shelflake.sources.csv_files import read_csv, write_csv
from shelflake.sources.csv_records import read_records
from shelflake.sources.run_log import RunLog
from shelflake.sources.scratch import observe_metrics, scratch_scope
from shelflake.sources.tables import publish_parquet, read_parquet

# Maps each landing subdirectory to the expected header of its files.
FEEDS = {
    "transactions": schemas.TRANSACTION_HEADER,
    "inventory": schemas.INVENTORY_HEADER,
}
FILE_LOG = build_schema(
    file_path=STRING,
    columns_read=INT,
    rows_loaded=BIGINT,
    rows_set_aside=BIGINT,
    empty_cells=BIGINT,
    missing_columns=INT,
    extra_columns=INT,
    log_level=STRING,
    column_names=STRING_ARRAY,
    missing_names=STRING_ARRAY,
    extra_names=STRING_ARRAY,
    rows_broken=BIGINT,
    arrived_at=TIMESTAMP,
    run_time=STRING,
)
BRONZE_EXPORTS = build_schema(
    schemas.TILL_EXPORT_SCHEMA, bronze_loaded_at=STRING, bronze_source_file=STRING
)


def get_run_dir(output: str, run_time: str) -> str:
    """Return the output directory for the given run time."""
    return f"{output}/run-{re.sub(r'[^0-9A-Za-z]', '', run_time)}"


def ingest_files(
    spark: SparkSession,
    source: str,
    output: str,
    run_time: str,
    expected: Sequence[str] = schemas.TRANSACTION_HEADER,
    source_format: str = "csv",
) -> int:
    """Ingest the CSV files under `source`, regardless of their headers, and return the number of rows loaded.

    Valid rows are written to `records/state=loaded`. Overlong and malformed rows are written with their raw
    text to `records/state=quarantined`. Per-file counts and missing and extra column names are recorded in
    `file_log`, even if writing the rows fails. With `source_format="parquet"`, the source is a table of records.
    """
    with RunLog(spark, output, "bronze_files", run_time) as log, scratch_scope(spark):
        csv_files = CsvFiles(read_records(spark, source, source_format))
        state = expr(f"if({IS_LOADED}, 'loaded', 'quarantined') AS state")
        records_df = csv_files.data_records().select(
            "*", *build_lineage_columns("file_path", lit(run_time)), state
        )
        try:
            records_df = publish_parquet(
                records_df, f"{output}/records", partition_by=["state"]
            )
        finally:
            # The audit scans only three narrow columns of the output. Files are re-parsed only if the write failed.
            rows_loaded = _write_file_log(csv_files.audit(records_df, expected), log)
        return rows_loaded


def ingest_landing(
    spark: SparkSession, landing: str, output: str, run_time: str
) -> dict[str, int]:
    """Run `ingest_files` for each of the `FEEDS` and return the number of rows loaded per feed.

    Each feed uses input and output subdirectories named after it. A missing or failed feed raises an
    error but does not block the other feeds.
    """
    with RunLog(spark, output, "bronze_landing", run_time) as log:
        ingest_tasks = (
            partial(
                ingest_files,
                spark,
                f"{landing}/{feed}",
                f"{output}/{feed}",
                run_time,
                header,
            )
            for feed, header in FEEDS.items()
        )
        rows_loaded = dict(zip(FEEDS, run_concurrently(spark, *ingest_tasks)))
        log.counts("rows_loaded", rows_loaded)
        return rows_loaded


def _write_file_log(audit_df: DataFrame, log: RunLog) -> int:
    sum_exprs = {
        name: f"nvl(sum({name}), 0)"
        for name in ("rows_loaded", "empty_cells", "rows_set_aside", "rows_broken")
    }
    audit_df, observation = observe_metrics(
        audit_df.withColumn("run_time", lit(log.run_time)),
        files="count(*)",
        most_columns="max(columns_read)",
        **sum_exprs,
        files_with_missing_columns="count_if(missing_columns > 0)",
        files_with_extra_columns="count_if(extra_columns > 0)",
    )
    audit_df.write.parquet(
        get_run_dir(f"{log.output}/file_log", log.run_time), mode="overwrite"
    )
    for metric, count in observation.get.items():
        should_warn = count and metric in (
            "rows_set_aside",
            "files_with_missing_columns",
        )
        (log.warning if should_warn else log.info)(metric, count)
    return observation.get["rows_loaded"]


def read_bronze_records(
    spark: SparkSession, output: str, state: str = "loaded"
) -> DataFrame:
    """Read the `loaded` rows from `ingest_files`, or the `quarantined` rows with `outcome` and `record_text`."""
    schema = (
        schemas.BRONZE_RECORDS_SCHEMA
        if state == "loaded"
        else schemas.QUARANTINED_RECORDS
    )
    records_df = read_parquet(
        spark, f"{output}/records", build_schema(schema, state=STRING), "bronze records"
    )
    return records_df.filter(col("state") == state).drop("state")


def read_file_log(spark: SparkSession, output: str, run_time: str) -> DataFrame:
    """Read the per-file audit log of one `ingest_files` run."""
    return read_parquet(
        spark, get_run_dir(f"{output}/file_log", run_time), FILE_LOG, "file log"
    )


def read_bronze_inventory(spark: SparkSession, output: str, run_time: str) -> DataFrame:
    """Read the inventory files loaded by one `ingest_files` run as a typed raw inventory table."""
    return parse_inventory_records(
        read_bronze_records(spark, output), read_file_log(spark, output, run_time)
    )


def backfill_transaction_ids(
    spark: SparkSession, bronze: str, run_time: str, output: str
) -> DataFrame:
    """Backfill transaction ids for one bronze run, overwrite `identified` and return the written table."""
    backfilled_df = with_transaction_ids(
        read_bronze_records(spark, bronze), read_file_log(spark, bronze, run_time)
    )
    return publish_parquet(backfilled_df, f"{output}/identified")


def load_till_exports(
    spark: SparkSession, source: str, output: str, run_time: str
) -> int:
    """Publish a Parquet table of POS exports as CSV under `transactions` and return the row count.

    All source columns except `source_path` and `arrived_at` are preserved.
    """
    with RunLog(spark, output, "bronze_exports", run_time) as log:
        folders.require_path(spark, source, "till exports")
        source_df = spark.read.parquet(source)
        data_columns = [
            name
            for name in source_df.columns
            if name not in ("source_path", "arrived_at")
        ]
        exports_df = source_df.withColumns(
            {name: source_df[name].cast("string") for name in data_columns}
        )

        missing_columns, extra_columns = detect_column_drift(
            data_columns, schemas.TRANSACTION_HEADER
        )
        (log.warning if missing_columns else log.info)(
            "missing_columns", missing_columns
        )
        log.info("extra_columns", extra_columns)

        def log_profile() -> None:
            profile = (
                profile_missing_cells(exports_df, data_columns)
                .filter("column_name = '*'")
                .drop("column_name")
                .first()
            )
            log.counts("read", profile.asDict())

        bronze_df = exports_df.select(
            *fill_nulls_with_empty_string(data_columns),
            *build_lineage_columns("source_path", lit(run_time)),
        )
        _, rows_written = run_concurrently(
            spark, log_profile, lambda: write_csv(bronze_df, f"{output}/transactions")
        )
        log.counts("stored", {"rows": rows_written, "columns": len(bronze_df.columns)})
        return rows_written


def read_bronze_exports(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of `load_till_exports` as string columns, with nulls replaced by empty strings."""
    return read_csv(
        spark, f"{output}/transactions", BRONZE_EXPORTS, "bronze transactions"
    ).fillna("")
