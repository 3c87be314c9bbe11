"""Reference SQL for the silver queries."""

from shelflake.queries.bronze_sql import (
    BRONZE_FILE_INGEST,
    BRONZE_RUN_LOG,
    LATEST_FILES,
)
from shelflake.queries.shared_sql import (
    INVENTORY_COLUMNS,
    MISSING_CELL_COUNT,
    TILL_COLUMNS,
    day,
    parse_decimal_sql,
    moment,
    names,
    normalise_category_sql,
    aggregate_per_column_sql,
    null_if_missing_sql,
    parse_integer_sql,
)


def validate_inventory_sql(source_sql: str) -> str:
    """Build a query that adds the parsed `price` and rejection `reason` to raw inventory rows."""
    return f"""
SELECT *, {parse_decimal_sql("replace(unit_price, '$', '')")} AS price,
    CASE WHEN {MISSING_CELL_COUNT} > 0 THEN 'missing_value' WHEN price IS NULL THEN 'unreadable_price'
        WHEN stock_quantity < 0 THEN 'negative_stock' WHEN price < 0 THEN 'negative_price' END AS reason
FROM ({source_sql})"""


def valid_inventory_sql(source_sql: str) -> str:
    """Build a query that selects the valid raw inventory rows in the silver schema."""
    return f"""
SELECT * EXCLUDE (price, reason) REPLACE (price AS unit_price), stock_quantity * price AS inventory_value,
    stock_quantity < reorder_level AS low_stock
FROM ({validate_inventory_sql(source_sql)}) WHERE reason IS NULL"""


SILVER_INVENTORY = valid_inventory_sql("SELECT DISTINCT * FROM inventory_raw")

_NUMBERED_COPIES = f"SELECT *, row_number() OVER (PARTITION BY {INVENTORY_COLUMNS}) AS copy_no FROM inventory_raw"

SILVER_REJECTED_ROWS = f"""
SELECT {INVENTORY_COLUMNS}, CASE WHEN copy_no > 1 THEN 'duplicate' ELSE reason END AS reason
FROM ({validate_inventory_sql(_NUMBERED_COPIES)})
WHERE copy_no > 1 OR reason IS NOT NULL"""

SILVER_CSV_HANDOFF = f"SELECT * RENAME (catagory AS category) FROM ({SILVER_INVENTORY})"

SILVER_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY {INVENTORY_COLUMNS})::INT AS row_no, *
FROM ({SILVER_INVENTORY}) QUALIFY row_no <= 5"""

SILVER_NUMERIC_SUMMARY = aggregate_per_column_sql(
    f"""SELECT COLUMNS(*)::DOUBLE FROM (
        SELECT stock_quantity, reorder_level, reorder_quantity, unit_price, sales_volume, inventory_turnover_rate,
            inventory_value
        FROM ({SILVER_INVENTORY}))""",
    value_count="count(COLUMNS(*))",
    mean_value="avg(COLUMNS(*))",
    std_dev="stddev_samp(COLUMNS(*))",
    min_value="min(COLUMNS(*))",
    q1="quantile_cont(COLUMNS(*), 0.25)",
    median_value="quantile_cont(COLUMNS(*), 0.5)",
    q3="quantile_cont(COLUMNS(*), 0.75)",
    max_value="max(COLUMNS(*))",
)


def _validate_sales_sql(
    source_sql: str, timestamp_expr: str, order_column: str = "arrived_at"
) -> str:
    """Build a query that deduplicates, parses and validates sales.

    Each row also has its raw values (`exported`), occurrence count (`copies`), validation `outcome`
    and the minimum of `order_column` across its duplicates.
    """
    amount_columns = ("unit_price", "discount", "total_amount")
    price, discount, total = (
        parse_decimal_sql(f"raw.{name}", "DECIMAL(18, 6)") for name in amount_columns
    )
    return f"""
SELECT * EXCLUDE (gap),
    CASE WHEN quantity IS NULL OR unit_price IS NULL OR total_amount IS NULL OR transaction_time IS NULL
            THEN 'unreadable'
        WHEN quantity < 0 OR unit_price < 0 THEN 'negative' WHEN gap > 0.01 THEN 'inconsistent'
        ELSE 'kept' END AS outcome
FROM (
    SELECT * REPLACE (
            {normalise_category_sql("product_category")} AS product_category, {parse_integer_sql("quantity")} AS quantity,
            {parse_decimal_sql("unit_price")} AS unit_price, {parse_decimal_sql("discount")} AS discount,
            {parse_decimal_sql("total_amount")} AS total_amount, {parse_integer_sql("customer_age")} AS customer_age,
            CASE lower(loyalty_member) WHEN 'true' THEN true WHEN 'false' THEN false END AS loyalty_member,
            {timestamp_expr} AS transaction_time),
        raw AS exported,
        abs({total} - {price}::DECIMAL(38, 6) * {parse_integer_sql("raw.quantity")} * (1 - coalesce({discount}, 0))) AS gap
    FROM (
        SELECT {null_if_missing_sql(f"COLUMNS(* EXCLUDE ({order_column}))")}, count(*) AS copies, min({order_column}) AS {order_column}
        FROM ({source_sql}) GROUP BY ALL) AS raw)"""


VALIDATED_TILL_SALES = _validate_sales_sql(
    f"SELECT {TILL_COLUMNS}, arrived_at FROM store_transactions",
    moment("transaction_time"),
)

_VALIDATED_WEB_SALES = _validate_sales_sql(
    """SELECT * RENAME (age AS customer_age, price_per_unit AS unit_price, total_purchase_amount AS total_amount,
        discount_applied AS discount, transaction_date AS transaction_time), NULL::TIMESTAMP AS arrived_at
    FROM customer_purchases""",
    f"{day('transaction_time')}::TIMESTAMP",
)

SILVER_TRANSACTIONS = (
    f"SELECT {TILL_COLUMNS} FROM ({VALIDATED_TILL_SALES}) WHERE outcome = 'kept'"
)

TRANSACTIONS_UNIFY_LAYOUTS = f"""
SELECT 'till' AS layout, * FROM ({SILVER_TRANSACTIONS})
UNION ALL BY NAME
SELECT 'web' AS layout, * EXCLUDE (copies, arrived_at, exported, outcome)
FROM ({_VALIDATED_WEB_SALES}) WHERE outcome = 'kept'"""

VALIDATED_RECENT_SALES = _validate_sales_sql(
    f"SELECT {TILL_COLUMNS}, line_id FROM recent_transactions",
    moment("transaction_time"),
    "line_id",
)

_TILL_TO_WEB_HEADERS = {
    "customer_age": "age",
    "unit_price": "price_per_unit",
    "total_amount": "total_purchase_amount",
    "transaction_time": "transaction_date",
    "discount": "discount_applied",
}


def validate_file_sales_sql(files_sql: str) -> str:
    """Build a query that deduplicates and validates the given files' sales. `origin` locates the first occurrence."""
    select_list = ", ".join(
        f"cells[least(list_position(headers, '{name}'), list_position(headers, '{_TILL_TO_WEB_HEADERS.get(name, name)}'))]"
        f" AS {name}"
        for name in [*names(TILL_COLUMNS), "customer_id", "gender"]
    )
    source_sql = f"""
SELECT {select_list}, if('transaction_date' IN headers, 'web', 'till') AS layout,
    if('transaction_id' IN headers, 'own', 'generated') AS id_kind, struct_pack(file_path, record_no) AS origin
FROM (
    SELECT *, [lower(name) FOR name IN column_names] AS headers
    FROM ({BRONZE_FILE_INGEST}) JOIN ({files_sql}) USING (file_path))"""
    timestamp_expr = f"if(layout = 'web', {day('transaction_time')}::TIMESTAMP, {moment('transaction_time')})"
    return _validate_sales_sql(source_sql, timestamp_expr, "origin")


SILVER_TRANSACTIONS_RUN_LOG = f"""
WITH files AS (SELECT *, file_path IN ({LATEST_FILES}) AS is_current FROM ({BRONZE_RUN_LOG}))
SELECT file_path, is_current, rows_loaded + rows_set_aside AS records_read,
    if(is_current, 0, records_read) AS replaced_rows, if(is_current, rows_set_aside, 0) AS overlong_rows,
    if(is_current, rows_loaded - count(outcome), 0) AS duplicate_rows,
    count(*) FILTER (outcome = 'unreadable') AS unreadable_rows,
    count(*) FILTER (outcome = 'negative') AS negative_rows,
    count(*) FILTER (outcome = 'inconsistent') AS inconsistent_rows, count(*) FILTER (outcome = 'kept') AS kept_rows,
    count(*) FILTER (outcome = 'kept' AND id_kind = 'generated') AS generated_ids, '2026-05-01 00:00:00' AS run_time
FROM files LEFT JOIN ({validate_file_sales_sql(LATEST_FILES)}) ON file_path = origin.file_path
GROUP BY file_path, is_current, rows_loaded, rows_set_aside"""

TRANSACTION_REJECTED_ROWS = f"""
SELECT exported.* EXCLUDE (copies, arrived_at), outcome, copies FROM ({VALIDATED_TILL_SALES}) WHERE outcome <> 'kept'"""

TRANSACTION_REJECT_SUMMARY = f"""
WITH judged AS ({VALIDATED_TILL_SALES}),
outcomes AS (
    SELECT store_id, outcome, count(*) AS row_count FROM judged GROUP BY ALL
    UNION ALL
    SELECT store_id, 'duplicate', sum(copies - 1)::BIGINT FROM judged WHERE copies > 1 GROUP BY ALL)
SELECT *, 100 * row_count / sum(row_count) OVER (PARTITION BY store_id) AS share_pct FROM outcomes"""

CATEGORY_TEXT_NORMALISE = f"""
SELECT *, sum(spelling_rows) OVER (PARTITION BY category)::BIGINT AS category_rows
FROM (
    SELECT product_category AS raw_category, {normalise_category_sql(null_if_missing_sql("product_category"))} AS category,
        count(*) AS spelling_rows
    FROM store_transactions WHERE product_category IS NOT NULL GROUP BY product_category)"""
