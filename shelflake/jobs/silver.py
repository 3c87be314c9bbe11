"""Silver jobs: clean inventory and transaction data, and audit the rows that are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, format_string, lit, raise_error, when
from pyspark.sql.types import StructType

from shelflake import schemas
from shelflake.concurrency import run_concurrently
from shelflake.functions.missing import is_missing
from shelflake.jobs.bronze import read_bronze_records, read_file_log, get_run_dir
from shelflake.operators.copies import count_duplicates
from shelflake.operators.joins import LookupTable
from shelflake.operators.profiling import summarise_numeric_columns
from shelflake.plans import inventory, transactions
from shelflake.plans.bronze import IS_LOADED, CsvFiles, get_latest_file_versions
from shelflake.plans.inventory_files import parse_inventory_records
from shelflake.plans.transaction_files import (
    FILE_SALES_SCHEMA,
    reconcile_file_counts,
    validate_records,
)
from shelflake.schemas import BIGINT, BOOLEAN, STRING, build_schema
from shelflake.sources import folders
from shelflake.sources.csv_files import read_csv, read_csv_as_strings, write_csv
from shelflake.sources.csv_records import read_records
from shelflake.sources.run_log import RunLog
from shelflake.sources.scratch import materialise, observe_metrics, scratch_scope
from shelflake.sources.tables import (
    publish_parquet,
    read_parquet,
    require_columns,
    write_parquet,
)

_RECORD_FATES = (
    "replaced",
    "overlong",
    "duplicate",
    *transactions.REJECTION_REASONS,
    transactions.KEPT,
)
_FILE_COUNTS = (
    "records_read",
    *(f"{outcome}_rows" for outcome in _RECORD_FATES),
    "generated_ids",
)
FILE_ACCOUNTS = build_schema(
    file_path=STRING,
    is_current=BOOLEAN,
    **dict.fromkeys(_FILE_COUNTS, BIGINT),
    run_time=STRING,
    error=STRING,
)
_EITHER_SPELLING = {"category": "catagory"}


class UnreadablePriceError(ValueError):
    """Raised in strict mode when a price cannot be parsed as a number."""


def _read_column_names(
    spark: SparkSession, path: str, file_format: str, what: str
) -> list[str]:
    folders.require_path(spark, path, what)
    return (
        read_csv_as_strings(spark, path)
        if file_format == "csv"
        else spark.read.parquet(path)
    ).columns


def _read_with_schema_check(
    spark: SparkSession, path: str, schema: StructType, file_format: str, what: str
) -> DataFrame:
    """Read CSV or Parquet input with an explicit schema, requiring all of its columns to be present."""
    if file_format == "csv":
        return read_csv(spark, path, schema, what, _EITHER_SPELLING)
    require_columns(
        _read_column_names(spark, path, file_format, what), schema.names, what
    )
    return read_parquet(spark, path, schema, what)


def read_raw_inventory(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the raw inventory. Unparseable numbers in CSV files are treated as missing.

    Inventory often arrives as one very large file, so it is read in blocks. Oversized or malformed records
    raise an error.
    """
    if file_format != "csv":
        return _read_with_schema_check(
            spark, path, schemas.INVENTORY_RAW_SCHEMA, file_format, "raw inventory"
        )
    files = CsvFiles(read_records(spark, path))
    for (header,) in (
        files.headers.rows.select("column_names").distinct().toLocalIterator()
    ):
        column_names = (_EITHER_SPELLING.get(name.lower(), name) for name in header)
        require_columns(
            column_names, schemas.INVENTORY_RAW_SCHEMA.names, "raw inventory"
        )
    error_message = format_string(
        "The record at line %d of %s is %s.", "record_no", "file_path", "outcome"
    )
    records_df = files.data_records().filter(
        when(expr(IS_LOADED), True).otherwise(raise_error(error_message))
    )
    return parse_inventory_records(records_df, files.headers.rows)


def read_silver(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the silver inventory. CSV headers may use either `category` or `catagory`."""
    return _read_with_schema_check(
        spark, path, schemas.SILVER_INVENTORY, file_format, "silver inventory"
    )


def clean_inventory(
    spark: SparkSession,
    source: str,
    output: str,
    run_time: str,
    strict: bool = False,
    source_format: str = "parquet",
) -> DataFrame:
    """Clean the raw inventory, overwrite the silver `inventory` table, and return the written rows.

    Complete rows with an unparseable price go to `quarantine`. If `strict`, they also fail the job before
    the silver table is modified. Missing-value counts per column and summary statistics go to the run log.
    """
    with RunLog(spark, output, "silver_inventory", run_time) as log:
        raw_df = read_raw_inventory(spark, source, source_format)

        def run_quality_checks() -> None:
            missing_exprs = {
                field.name: count_if(is_missing(field))
                for field in schemas.INVENTORY_RAW_SCHEMA
            }
            observed_df, observation = observe_metrics(
                raw_df, rows="count(*)", **missing_exprs
            )
            invalid_count = write_parquet(
                inventory.unreadable_prices(observed_df), f"{output}/quarantine"
            )
            log.info("rows_read", observation.get["rows"])
            log.counts(
                "missing",
                {
                    name: count
                    for name, count in observation.get.items()
                    if name in missing_exprs
                },
            )
            (log.warning if invalid_count else log.info)(
                "unreadable_prices", invalid_count
            )
            if strict and invalid_count:
                raise UnreadablePriceError(
                    f"{invalid_count} rows have an unreadable price; see {output}/quarantine."
                )

        def write_silver() -> DataFrame:
            log.info(
                "rows_stored",
                write_parquet(inventory.silver_rows(raw_df), f"{output}/inventory"),
            )
            silver = read_parquet(
                spark, f"{output}/inventory", schemas.SILVER_INVENTORY
            )
            for summary in summarise_numeric_columns(
                silver, inventory.NUMERIC_COLUMNS
            ).collect():
                stats = summary.asDict()
                log.counts(f"summary.{stats.pop('column_name')}", stats)
            return silver

        if strict:
            run_quality_checks()
            return write_silver()
        return run_concurrently(spark, write_silver, run_quality_checks)[0]


def quarantine_inventory(
    spark: SparkSession, source: str, output: str, source_format: str = "parquet"
) -> DataFrame:
    """Overwrite `rejected_inventory` with all rejected raw rows and their reasons, and return the written rows."""
    rejected_df = inventory.get_rejected_rows(
        read_raw_inventory(spark, source, source_format)
    )
    return publish_parquet(rejected_df, f"{output}/rejected_inventory")


def export_silver_csv(silver: DataFrame, output: str, run_time: str) -> DataFrame:
    """Overwrite the CSV directory `inventory_csv` and return its rows as the gold jobs read them."""
    spark = silver.sparkSession
    with RunLog(spark, output, "silver_export", run_time) as log:
        log.info("rows_written", write_csv(silver, f"{output}/inventory_csv"))
        exported_df = read_silver(
            spark, f"{output}/inventory_csv", "csv"
        ).withColumnRenamed("catagory", "category")
        log.counts(
            "read_back", {"rows": exported_df.count(), "columns": exported_df.columns}
        )
        return exported_df


def read_pos_exports(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read POS exports, such as the bronze CSV directory, as strings. Generate ids if there is no id column."""
    has_id = "transaction_id" in map(
        str.lower, _read_column_names(spark, path, file_format, "till exports")
    )
    columns = [
        name
        for name in schemas.TILL_EXPORT_SCHEMA.names
        if has_id or name != "transaction_id"
    ]
    exports_df = _read_with_schema_check(
        spark, path, schemas.build_string_schema(*columns), file_format, "till exports"
    )
    return transactions.with_generated_ids(exports_df)


def clean_transactions(
    spark: SparkSession,
    source: str,
    output: str,
    run_time: str,
    source_format: str = "parquet",
) -> DataFrame:
    """Clean the POS exports, overwrite the silver `transactions` table, and return the written rows.

    The exports are scanned once: missing values, duplicates and rejected rows are counted in the same pass.
    """
    with RunLog(spark, output, "silver_transactions", run_time) as log:
        exports_df = read_pos_exports(spark, source, source_format)
        missing_exprs = {
            name: f"nvl(sum(if({name} IS NULL, copies, 0)), 0)"
            for name in schemas.TILL_EXPORT_SCHEMA.names
        }
        validated_df, observation = observe_metrics(
            transactions.validate_exports(exports_df),
            **transactions.OUTCOME_COUNT_EXPRESSIONS,
            **missing_exprs,
        )
        write_parquet(
            transactions.get_valid_sales(validated_df).drop("copies"),
            f"{output}/transactions",
        )

        counts = observation.get
        log.info(
            "rows_read",
            sum(counts[outcome] for outcome in transactions.OUTCOME_COUNT_EXPRESSIONS),
        )
        log.counts("missing", {name: counts[name] for name in missing_exprs})
        log.counts(
            "rows",
            {
                outcome: counts[outcome]
                for outcome in transactions.OUTCOME_COUNT_EXPRESSIONS
            },
        )
        return read_parquet(
            spark, f"{output}/transactions", schemas.SILVER_TRANSACTIONS
        )


def quarantine_transactions(
    spark: SparkSession, source: str, output: str, source_format: str = "parquet"
) -> DataFrame:
    """Overwrite `rejected_sales` with each rejected sale, its `outcome` and `copies`, and return the written rows.

    Rows are validated before duplicates are counted, so only the few rejected rows are shuffled.
    """
    exports_df = transactions.normalise_missing_values(
        read_pos_exports(spark, source, source_format)
    )
    rejected_df = count_duplicates(
        transactions.rejected_sales(transactions.with_validation_outcome(exports_df))
    )
    return publish_parquet(rejected_df, f"{output}/rejected_sales")


def unify_transactions(
    spark: SparkSession,
    till_source: str,
    web_source: str,
    output: str,
    run_time: str,
    source_format: str = "parquet",
) -> DataFrame:
    """Overwrite `sales` with the valid POS and web sales, log row counts per outcome, and return the sales."""
    with RunLog(spark, output, "unify_sales", run_time) as log:
        exports_df = _read_with_schema_check(
            spark,
            till_source,
            schemas.TILL_EXPORT_SCHEMA,
            source_format,
            "till exports",
        )
        purchases_df = _read_with_schema_check(
            spark,
            web_source,
            schemas.CUSTOMER_PURCHASES_SCHEMA,
            source_format,
            "web shop purchases",
        )
        validated_df, observation = observe_metrics(
            transactions.validate_and_union_layouts(exports_df, purchases_df),
            **transactions.OUTCOME_COUNT_EXPRESSIONS,
        )
        sales_df = publish_parquet(
            transactions.get_valid_sales(validated_df).drop("copies"), f"{output}/sales"
        )
        log.info("rows_read", sum(observation.get.values()))
        log.counts("rows", observation.get)
        return sales_df


def clean_transaction_files(
    spark: SparkSession, bronze: str, run_time: str, output: str
) -> DataFrame:
    """Overwrite `sales` with the valid sales from one bronze run's transaction files, and return the written rows.

    Only the latest file with each name is used. Invalid sales go to `rejected_sales`, and `file_log` reconciles
    the record counts of every file. If writing the sales fails, `file_log` is still written and includes the error.
    """
    with RunLog(spark, output, "silver_sales_files", run_time) as log, scratch_scope(
        spark
    ):
        files_df = read_file_log(spark, bronze, run_time)
        latest_files = LookupTable(get_latest_file_versions(files_df), ["file_path"])
        validated_df = materialise(
            validate_records(
                latest_files.join(read_bronze_records(spark, bronze), "semi"),
                latest_files.rows,
            )
        )
        try:
            write_parquet(
                transactions.rejected_sales(validated_df).drop("sale_key"),
                f"{output}/rejected_sales",
            )
            sales_df = publish_parquet(
                transactions.get_valid_sales(validated_df).select(
                    *FILE_SALES_SCHEMA.names
                ),
                f"{output}/sales",
            )
        except Exception as error:
            _write_file_audit(
                reconcile_file_counts(files_df, validated_df),
                log,
                f"{type(error).__name__}: {error}",
            )
            raise
        _write_file_audit(reconcile_file_counts(files_df, validated_df), log)
        return sales_df


def _write_file_audit(
    file_counts_df: DataFrame, log: RunLog, error: str | None = None
) -> None:
    audit_df = file_counts_df.withColumns(
        {"run_time": lit(log.run_time), "error": lit(error).cast("string")}
    )
    audit_df, observation = observe_metrics(
        audit_df, **{name: f"nvl(sum({name}), 0)" for name in _FILE_COUNTS}
    )
    audit_df.write.parquet(
        get_run_dir(f"{log.output}/file_log", log.run_time), mode="overwrite"
    )
    log.counts("all_files", observation.get)


def read_file_audit(spark: SparkSession, output: str, run_time: str) -> DataFrame:
    """Read the per-file record counts by outcome for one run of `clean_transaction_files`."""
    return read_parquet(
        spark, get_run_dir(f"{output}/file_log", run_time), FILE_ACCOUNTS, "file log"
    )
