"""Silver inventory: complete, non-negative rows with a parsed price, an inventory value and a low-stock flag."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull

from shelflake.functions.columns import (
    any_of,
    evaluate_once,
    first_matching_label,
    none_of,
    sum_columns,
)
from shelflake.functions.missing import is_missing
from shelflake.functions.parsing import parse_price
from shelflake.operators.copies import (
    count_duplicates,
    expand_duplicates,
    deduplicate_rows,
)
from shelflake.operators.joins import LookupTable
from shelflake.operators.ordering import get_first_per_group, with_next_value
from shelflake.schemas import CURRENT_INVENTORY, INVENTORY_RAW_SCHEMA

NUMERIC_COLUMNS = (
    "stock_quantity",
    "reorder_level",
    "reorder_quantity",
    "unit_price",
    "sales_volume",
    "inventory_turnover_rate",
    "inventory_value",
)
# The latest update to a product takes precedence; ties on `changed_at` go to the update received last.
CHANGE_ORDER = ("changed_at", "update_id")


def missing_cells() -> Column:
    """Count the missing values across a raw row's inventory columns."""
    return sum_columns(is_missing(field).cast("int") for field in INVENTORY_RAW_SCHEMA)


def with_parsed_price(raw_df: DataFrame) -> DataFrame:
    """Add a numeric `price` parsed from `unit_price`, or null if it cannot be parsed."""
    return evaluate_once(raw_df, price=parse_price(col("unit_price")))


def _build_rejection_rules() -> dict[str, list[Column]]:
    """Map each rejection reason to the conditions that trigger it, in evaluation order."""
    return {
        "missing_value": [is_missing(field) for field in INVENTORY_RAW_SCHEMA],
        "unreadable_price": [isnull("price")],
        "negative_stock": [expr("stock_quantity < 0")],
        "negative_price": [expr("price < 0")],
    }


def with_rejection_reason(raw_df: DataFrame) -> DataFrame:
    """Add the parsed `price` and the first matching rejection `reason`, which is null for valid rows."""
    reasons = {
        reason: any_of(conditions)
        for reason, conditions in _build_rejection_rules().items()
    }
    return with_parsed_price(raw_df).withColumn("reason", first_matching_label(reasons))


def to_silver(parsed_df: DataFrame) -> DataFrame:
    """Replace `unit_price` with the parsed price, and derive `inventory_value` and `low_stock`."""
    return parsed_df.withColumns(
        {
            "unit_price": col("price"),
            "inventory_value": expr("stock_quantity * price"),
            "low_stock": expr("stock_quantity < reorder_level"),
        }
    ).drop("price")


def get_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Apply silver's row-level validation and transforms, which need no shuffle. Duplicates and extra columns are kept."""
    return to_silver(
        with_parsed_price(raw_df).filter(
            none_of(chain(*_build_rejection_rules().values()))
        )
    )


def silver_rows(raw_df: DataFrame) -> DataFrame:
    """Build the silver inventory. Rows are deduplicated before price parsing, so `$4.50` and `4.50` are both kept."""
    return get_valid_rows(deduplicate_rows(raw_df.select(*INVENTORY_RAW_SCHEMA.names)))


def unreadable_prices(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that have no missing values but whose price cannot be parsed."""
    return (
        with_rejection_reason(raw_df)
        .filter("price IS NULL AND reason = 'unreadable_price'")
        .select(*raw_df.columns)
    )


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return every raw row that silver drops, unchanged, with its rejection `reason`."""
    rejection_counts = expr(
        "inline(array("
        "named_struct('reason', 'duplicate', 'copies', copies - 1),"
        " named_struct('reason', reason, 'copies', if(reason IS NULL, 0L, 1L))))"
    )
    distinct_df = with_rejection_reason(
        count_duplicates(raw_df.select(*INVENTORY_RAW_SCHEMA.names))
    )
    return expand_duplicates(
        distinct_df.select(*INVENTORY_RAW_SCHEMA.names, rejection_counts)
    )


def validate_updates(updates_df: DataFrame) -> DataFrame:
    """Apply `with_rejection_reason` to inventory updates, also rejecting those with a null `changed_at`."""
    return with_rejection_reason(updates_df).withColumn(
        "reason", expr("if(changed_at IS NULL, 'missing_change_time', reason)")
    )


def get_valid_updates(updates_df: DataFrame) -> DataFrame:
    """Return the valid updates as silver rows, with `update_id`, `changed_at` and `arrived_at`."""
    return get_valid_rows(updates_df.filter("changed_at IS NOT NULL")).select(
        *CURRENT_INVENTORY.names, "arrived_at"
    )


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest valid update for each updated product."""
    return get_first_per_group(
        get_valid_updates(updates_df),
        ["product_id"],
        [desc(name) for name in CHANGE_ORDER],
    )


def build_scd2_history(
    silver_df: DataFrame, updates_df: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Build the SCD Type 2 product history, with versions valid over [`valid_from`, `valid_to`); null is unbounded.

    Updates superseded at the same timestamp never took effect and are dropped, as are duplicate updates.
    Pass the raw inventory as `skewed_like` to detect skewed join keys more cheaply.
    """
    changes_df = get_valid_updates(updates_df).drop("arrived_at")
    first_change_lookup = LookupTable(
        changes_df.groupBy("product_id").agg(F.min("changed_at").alias("valid_to")),
        ["product_id"],
    )
    versions_df = with_next_value(
        changes_df, ["product_id"], CHANGE_ORDER, "changed_at", "valid_to"
    )
    effective_df = versions_df.filter(
        "valid_to IS NULL OR valid_to > changed_at"
    ).withColumnRenamed("changed_at", "valid_from")
    return effective_df.unionByName(
        first_change_lookup.join(silver_df, skewed_like=skewed_like),
        allowMissingColumns=True,
    )
