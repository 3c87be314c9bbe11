"""Transform raw transaction file records, in the till or web shop layout, into clean sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from shelflake.functions.columns import alias_columns
from shelflake.functions.parsing import parse_moment
from shelflake.functions.text import fingerprint, deterministic_uuid
from shelflake.operators.copies import aggregate_duplicates
from shelflake.plans import transactions
from shelflake.plans.bronze import get_latest_file_versions, with_columns_from_headers
from shelflake.schemas import (
    BIGINT,
    BOOLEAN,
    SILVER_TRANSACTIONS,
    STRING,
    TILL_EXPORT_SCHEMA,
    build_schema,
)

FILE_SALES_SCHEMA = build_schema(
    layout=STRING,
    **{field.name: field.dataType for field in SILVER_TRANSACTIONS},
    customer_id=STRING,
    gender=STRING,
    id_generated=BOOLEAN,
    file_path=STRING,
    record_no=BIGINT,
)

_SOURCE_COLUMNS = (*TILL_EXPORT_SCHEMA.names, "customer_id", "gender")
_TILL_TO_WEB_COLUMNS = {
    till: web for web, till in transactions.WEB_TO_TILL_COLUMNS.items()
}


def validate_records(
    records: DataFrame, headers: DataFrame, per_file: bool = False
) -> DataFrame:
    """Deduplicate and validate bronze records, adding a validation `outcome` and a `sale_key`.

    Columns are matched by either layout's header name, regardless of case and order. A file with a
    `transaction_date` column has the web layout. Sales from a file without an id column get a deterministic
    id derived from their values, so a sale has the same id in every file. Deduplication keeps the record
    with the lowest `file_path`, then `record_no`; with `per_file`, each file is deduplicated separately.
    """
    header_aliases = {
        name: [name, _TILL_TO_WEB_COLUMNS.get(name, name)]
        for name in (*_SOURCE_COLUMNS, "transaction_date")
    }
    file_metadata = {
        "layout": expr("if(transaction_date IS NULL, 'till', 'web')"),
        "id_generated": isnull("transaction_id"),
    }
    extracted = with_columns_from_headers(records, headers, header_aliases).withColumns(
        file_metadata
    )
    normalised = transactions.normalise_missing_values(
        extracted, _SOURCE_COLUMNS, keep=[*file_metadata, "file_path", "record_no"]
    )
    dedup_keys = [*_SOURCE_COLUMNS, *file_metadata]
    first_occurrence = "min(struct(file_path, record_no))"
    deduplicated = aggregate_duplicates(
        normalised,
        [*dedup_keys, "file_path"] if per_file else dedup_keys,
        first=first_occurrence,
    ).select(*dedup_keys, "first.*")
    transaction_id = when(
        col("id_generated"), deterministic_uuid(*_SOURCE_COLUMNS)
    ).otherwise(col("transaction_id"))
    validated = transactions.with_validation_outcome(
        deduplicated, read_time=_parse_timestamp_by_layout
    ).withColumn("transaction_id", transaction_id)
    return validated.withColumn("sale_key", fingerprint("layout", *_SOURCE_COLUMNS))


def reconcile_file_counts(file_log: DataFrame, validated: DataFrame) -> DataFrame:
    """Break down the record count of each file in a bronze file log by outcome.

    `validated` is the output of `validate_records` for the current file versions. The seven counts after
    `records_read` sum to `records_read`. A record with malformed quoting counts as unreadable.
    """
    outcomes = [*transactions.REJECTION_REASONS, transactions.KEPT]
    outcome_counts = {
        outcome: f"count_if(outcome = '{outcome}')" for outcome in outcomes
    }
    generated_id_count = f"count_if(id_generated AND outcome = '{transactions.KEPT}')"
    file_counts = validated.groupBy("file_path").agg(
        *alias_columns(
            first_copies="count(*)", generated_ids=generated_id_count, **outcome_counts
        )
    )
    current_files = get_latest_file_versions(file_log).selectExpr(
        "file_path", "true AS is_current"
    )
    joined = (
        file_log.join(current_files, "file_path", "left")
        .join(file_counts, "file_path", "left")
        .fillna(0)
        .fillna(False)
    )
    return joined.withColumn(
        "unreadable", expr("unreadable + if(is_current, rows_broken, 0)")
    ).select(
        "file_path",
        "is_current",
        *alias_columns(
            records_read="rows_loaded + rows_set_aside",
            replaced_rows="if(is_current, 0, rows_loaded + rows_set_aside)",
            overlong_rows="if(is_current, rows_set_aside - rows_broken, 0)",
            duplicate_rows="if(is_current, rows_loaded - first_copies, 0)",
            **{f"{outcome}_rows": outcome for outcome in outcomes},
        ),
        "generated_ids",
    )


def _parse_timestamp_by_layout(time: Column) -> Column:
    return when(col("layout") == "web", transactions.parse_web_time(time)).otherwise(
        parse_moment(time)
    )
