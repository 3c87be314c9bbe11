"""Silver transactions: deduplicated, typed sales with normalised categories and validated totals."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from shelflake.functions.columns import (
    evaluate_once,
    first_matching_label,
    alias_columns,
)
from shelflake.functions.missing import null_if_missing
from shelflake.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_boolean,
    parse_moment,
    parse_whole,
)
from shelflake.functions.text import normalise_name, deterministic_uuid
from shelflake.functions.utc import utc_midnight
from shelflake.operators.copies import count_duplicates, aggregate_duplicates
from shelflake.schemas import CUSTOMER_PURCHASES_SCHEMA, TILL_EXPORT_SCHEMA

KEPT = "kept"
REJECTION_REASONS = ("unreadable", "negative", "inconsistent")
# Aggregate expressions over the output of `validate_exports` that count the exported rows per outcome.
OUTCOME_COUNT_EXPRESSIONS = {"duplicate": "nvl(sum(copies - 1), 0)"} | {
    outcome: f"count_if(outcome = '{outcome}')"
    for outcome in (*REJECTION_REASONS, KEPT)
}
# Totals may be off by one cent. The relative margin keeps floating-point error from rejecting a total at that limit.
TOTAL_TOLERANCE, NOISE_MARGIN = 0.01, 1e-15
# Maps web shop column names to till column names where the two differ.
WEB_TO_TILL_COLUMNS = {
    "age": "customer_age",
    "price_per_unit": "unit_price",
    "total_purchase_amount": "total_amount",
    "transaction_date": "transaction_time",
    "discount_applied": "discount",
}
_VALIDATED_COLUMNS = (
    "quantity",
    "unit_price",
    "discount",
    "total_amount",
    "transaction_time",
)


def normalise_missing_values(
    df: DataFrame,
    columns: Sequence[str] = tuple(TILL_EXPORT_SCHEMA.names),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the string `columns` with all missing values as null, so that duplicates compare equal."""
    return df.select(
        *alias_columns(**{name: null_if_missing(name) for name in columns}), *keep
    )


def with_generated_ids(exports: DataFrame) -> DataFrame:
    """Add a `transaction_id` column if absent, derived from the row's values so that duplicates share an id."""
    if "transaction_id" in exports.columns:
        return exports
    non_id_columns = [
        name for name in TILL_EXPORT_SCHEMA.names if name != "transaction_id"
    ]
    return normalise_missing_values(exports, non_id_columns).withColumn(
        "transaction_id", deterministic_uuid(*non_id_columns)
    )


def parse_web_time(text: Column) -> Column:
    """Parse a purchase date as midnight UTC, since the web shop reports no time of day."""
    return utc_midnight(parse_date(text))


def with_validation_outcome(
    df: DataFrame, read_time: Callable[[Column], Column] = parse_moment
) -> DataFrame:
    """Add a validation `outcome` and the parsed `read_*` columns it is based on, keeping the raw strings."""
    parsed = evaluate_once(
        df,
        read_quantity=parse_whole(col("quantity")),
        read_unit_price=parse_decimal(col("unit_price")),
        read_discount=parse_decimal(col("discount")),
        read_total_amount=parse_decimal(col("total_amount")),
        read_transaction_time=read_time(col("transaction_time")),
    )
    required_columns = (name for name in _VALIDATED_COLUMNS if name != "discount")
    expected_total = "read_quantity * read_unit_price * (1 - nvl(read_discount, 0))"
    float_margin = NOISE_MARGIN * expr(
        "greatest(abs(read_total_amount), abs(read_quantity * read_unit_price), 1)"
    )
    outcome = first_matching_label(
        {
            "unreadable": expr(
                " OR ".join(f"read_{name} IS NULL" for name in required_columns)
            ),
            "negative": expr("read_quantity < 0 OR read_unit_price < 0"),
            "inconsistent": expr(f"abs(read_total_amount - {expected_total})")
            > TOTAL_TOLERANCE + float_margin,
        },
        otherwise=KEPT,
    )
    return parsed.withColumn("outcome", outcome)


def validate_exports(exports: DataFrame) -> DataFrame:
    """Deduplicate and validate till exports, recording each row's occurrence count in `copies`."""
    return with_validation_outcome(count_duplicates(normalise_missing_values(exports)))


def get_valid_sales(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with typed values. Extra columns are preserved."""
    typed = validated.filter(col("outcome") == KEPT).withColumns(
        {
            **{name: col(f"read_{name}") for name in _VALIDATED_COLUMNS},
            "product_category": normalise_name(col("product_category")),
            "customer_age": parse_whole(col("customer_age")),
            "loyalty_member": parse_boolean("loyalty_member"),
        }
    )
    return _drop_parsed_columns(typed).drop("outcome")


def rejected_sales(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, as raw strings with their `outcome`."""
    return _drop_parsed_columns(validated.filter(col("outcome") != KEPT))


def _drop_parsed_columns(df: DataFrame) -> DataFrame:
    return df.drop(*(f"read_{name}" for name in _VALIDATED_COLUMNS))


def clean_till_sales(exports: DataFrame) -> DataFrame:
    """Clean till exports into silver transactions."""
    return get_valid_sales(validate_exports(exports)).drop("copies")


def clean_till_sales_with_line_ids(lines: DataFrame) -> DataFrame:
    """Clean individual export lines like `clean_till_sales`, keeping the lowest `line_id` among duplicates."""
    deduplicated = aggregate_duplicates(
        normalise_missing_values(lines, keep=["line_id"]),
        TILL_EXPORT_SCHEMA.names,
        line_id="min(line_id)",
    )
    return get_valid_sales(with_validation_outcome(deduplicated))


def validate_purchases(purchases: DataFrame) -> DataFrame:
    """Deduplicate and validate web shop purchases like `validate_exports`, using the till column names."""
    deduplicated = count_duplicates(
        normalise_missing_values(purchases, CUSTOMER_PURCHASES_SCHEMA.names)
    ).withColumnsRenamed(WEB_TO_TILL_COLUMNS)
    return with_validation_outcome(deduplicated, read_time=parse_web_time)


def clean_web_sales(purchases: DataFrame) -> DataFrame:
    """Clean web shop purchases using the till column names and validation rules."""
    return get_valid_sales(validate_purchases(purchases)).drop("copies")


def validate_and_union_layouts(exports: DataFrame, purchases: DataFrame) -> DataFrame:
    """Validate and union till and web shop rows. Columns missing from a `layout` are null."""
    till = validate_exports(exports).select(lit("till").alias("layout"), "*")
    return till.unionByName(
        validate_purchases(purchases).withColumn("layout", lit("web")),
        allowMissingColumns=True,
    )


def build_unified_sales(exports: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the valid till and web shop sales in one DataFrame."""
    return get_valid_sales(validate_and_union_layouts(exports, purchases)).drop(
        "copies"
    )


def count_outcomes(exports: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows per group and `outcome`, with each outcome's percentage of the group. Zero counts are omitted."""
    map_entries = ", ".join(
        f"'{outcome}', {count_expr}"
        for outcome, count_expr in OUTCOME_COUNT_EXPRESSIONS.items()
    )
    return (
        validate_exports(exports)
        .groupBy(*keys)
        .agg(*alias_columns(all_rows="sum(copies)", counts=f"map({map_entries})"))
        .select(*keys, "all_rows", explode("counts").alias("outcome", "row_count"))
        .filter("row_count > 0")
        .selectExpr(
            *keys, "outcome", "row_count", "100D * row_count / all_rows AS share_pct"
        )
    )


def build_category_mapping(exports: DataFrame) -> DataFrame:
    """Map each raw category value to its normalised form. Normalisation runs on the distinct values only."""
    raw_category_counts = (
        exports.selectExpr("product_category AS raw_category")
        .dropna()
        .groupBy("raw_category")
        .count()
    )
    return raw_category_counts.withColumn(
        "category", normalise_name(null_if_missing("raw_category"))
    ).select(
        "raw_category",
        "category",
        *alias_columns(
            spelling_rows="count",
            category_rows=F.sum("count").over(Window.partitionBy("category")),
        ),
    )


def find_id_conflicts(sales: DataFrame) -> DataFrame:
    """Find transaction ids shared by multiple sales, with the sale count and revenue for each."""
    grouped_by_id = sales.filter("transaction_id IS NOT NULL").groupBy("transaction_id")
    return grouped_by_id.agg(
        *alias_columns(
            sales="count(*)",
            revenue="sum(total_amount)",
            first_sold_at="min(transaction_time)",
            last_sold_at="max(transaction_time)",
        )
    ).filter("sales > 1")
