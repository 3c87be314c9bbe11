"""DuckDB reference SQL for the audit queries."""

from shelflake.queries import gold_sql
from shelflake.queries.gold_sql import (
    GOLD_CLEAN_ROWS,
    GOLD_TYPED_ROWS,
    OUTLIER_COLUMNS,
    outlier_ctes_sql,
)
from shelflake.queries.shared_sql import (
    INVENTORY_COLUMNS,
    missing,
    names,
    normalise_category_sql,
    aggregate_per_column_sql,
    count_if_sql,
)
from shelflake.queries.silver_sql import (
    SILVER_CSV_HANDOFF,
    SILVER_INVENTORY,
    SILVER_REJECTED_ROWS,
    SILVER_TRANSACTIONS,
)

_MISSING_FLAGS = ", ".join(
    f"{missing(name)} AS {name}" for name in names(INVENTORY_COLUMNS)
)

INVENTORY_MISSING_COUNTS = aggregate_per_column_sql(
    f"SELECT {_MISSING_FLAGS} FROM inventory_raw",
    row_count="count(*)",
    missing_cells=count_if_sql("COLUMNS(*)"),
    sole_missing_rows=count_if_sql(
        f"COLUMNS(*) AND list_sum([{INVENTORY_COLUMNS}]::INT[]) = 1"
    ),
)


def _null_counts_sql(source_sql: str, alias: str) -> str:
    return aggregate_per_column_sql(
        source_sql, **{alias: "count(*) - count(COLUMNS(*))"}
    )


CAST_MISSING_AUDIT = f"""
SELECT column_name, missing_raw, missing_silver, missing_typed, missing_typed - missing_silver AS added_by_cast,
    missing_clean
FROM (
    SELECT replace(column_name, 'catagory', 'category') AS column_name, missing_cells AS missing_raw
    FROM ({INVENTORY_MISSING_COUNTS}))
    JOIN ({_null_counts_sql(SILVER_CSV_HANDOFF, "missing_silver")}) USING (column_name)
    JOIN ({_null_counts_sql(GOLD_TYPED_ROWS, "missing_typed")}) USING (column_name)
    JOIN ({_null_counts_sql(GOLD_CLEAN_ROWS, "missing_clean")}) USING (column_name)
WHERE missing_raw + missing_silver + missing_typed + missing_clean > 0"""

CLEANING_ROW_FUNNEL = f"""
WITH rejected AS ({SILVER_REJECTED_ROWS}), typed AS ({GOLD_TYPED_ROWS}), {outlier_ctes_sql()},
steps (step_no, step_name, rows_removed) AS (VALUES
    (1, 'raw_duplicates', (SELECT count(*) FROM rejected WHERE reason = 'duplicate')),
    (2, 'missing_values', (SELECT count(*) FROM rejected WHERE reason = 'missing_value')),
    (3, 'unreadable_price', (SELECT count(*) FROM rejected WHERE reason = 'unreadable_price')),
    (4, 'negative_stock', (SELECT count(*) FROM rejected WHERE reason = 'negative_stock')),
    (5, 'negative_price', (SELECT count(*) FROM rejected WHERE reason = 'negative_price')),
    (6, 'typed_duplicates', (SELECT count(*) FROM typed) - (SELECT count(*) FROM left_0)),
    (7, 'outliers', (SELECT count(*) FROM left_0) - (SELECT count(*) FROM left_4)),
    (8, 'missing_features', (SELECT count(*) FROM left_4
        WHERE stock_quantity + unit_price + sales_volume + inventory_turnover_rate + inventory_value IS NULL)))
SELECT step_no, step_name, rows_left + rows_removed AS rows_in, rows_removed, rows_left
FROM (
    SELECT *, (SELECT count(*) FROM inventory_raw) - sum(rows_removed) OVER (ORDER BY step_no)::BIGINT AS rows_left
    FROM steps)"""

DUPLICATE_PRODUCT_REPORT = f"""
SELECT product_id, raw_rows, distinct_raw_rows, coalesce(kept, 0) AS silver_rows,
    coalesce(versions, 0) AS typed_versions, typed_versions > 1 AS conflicting
FROM (
    SELECT product_id, count(*) AS raw_rows, count(DISTINCT raw) AS distinct_raw_rows FROM inventory_raw AS raw
    WHERE NOT {missing("product_id")} GROUP BY ALL HAVING count(*) > 1)
LEFT JOIN (
    SELECT product_id, count(*) AS kept, count(DISTINCT typed) AS versions
    FROM ({GOLD_TYPED_ROWS}) AS typed GROUP BY ALL)
USING (product_id)"""

SUPPLIER_NAME_VARIANTS = f"""
SELECT *, first(supplier_name) OVER (same_name ORDER BY products DESC, supplier_name) AS usual_spelling,
    count(*) OVER same_name AS spellings, (sum(products) OVER same_name)::BIGINT AS supplier_products
FROM (SELECT supplier_name, count(*) AS products FROM ({SILVER_INVENTORY}) GROUP BY ALL)
WINDOW same_name AS (PARTITION BY {normalise_category_sql("supplier_name")})
QUALIFY spellings > 1"""

TRANSACTION_ID_CONFLICTS = f"""
SELECT transaction_id, count(*) AS sales, sum(total_amount) AS revenue, min(transaction_time) AS first_sold_at,
    max(transaction_time) AS last_sold_at
FROM ({SILVER_TRANSACTIONS}) GROUP BY transaction_id HAVING count(transaction_id) > 1"""


def _step_report_sql(group_keys: str) -> str:
    return " UNION ALL ".join(
        f"""
SELECT {group_keys} {step_no} AS step_no, '{column}' AS column_name, count(*) AS rows_in, max(q1) AS q1, max(q3) AS q3,
    max(lower_bound) AS lower_bound, max(upper_bound) AS upper_bound, count(*) FILTER (NOT kept) AS rows_removed
FROM judged_{step_no} GROUP BY ALL"""
        for step_no, column in enumerate(OUTLIER_COLUMNS, 1)
    )


OUTLIER_BOUNDS_REPORT = f"WITH {outlier_ctes_sql()} {_step_report_sql('')}"

CATEGORY_OUTLIER_BOUNDS = (
    f"WITH {outlier_ctes_sql('PARTITION BY category')} {_step_report_sql('category,')}"
)

OUTLIER_IMPACT_BY_CATEGORY = f"""
WITH {outlier_ctes_sql()},
stages AS (
    SELECT 'typed' AS stage, * FROM ({GOLD_TYPED_ROWS})
    UNION ALL SELECT 'distinct', * FROM left_0
    UNION ALL SELECT 'clean', * FROM left_4)
SELECT category, count(*) FILTER (stage = 'typed') AS products_before,
    count(*) FILTER (stage = 'typed') - count(*) FILTER (stage = 'distinct') AS duplicates_removed,
    count(*) FILTER (stage = 'distinct') - count(*) FILTER (stage = 'clean') AS outliers_removed,
    count(*) FILTER (stage = 'clean') AS products_after,
    sum(inventory_value) FILTER (stage = 'typed') AS value_before,
    coalesce(sum(inventory_value) FILTER (stage = 'clean'), 0) AS value_after,
    avg(unit_price) FILTER (stage = 'typed') AS avg_price_before,
    avg(unit_price) FILTER (stage = 'clean') AS avg_price_after
FROM stages GROUP BY ALL"""


def _warehouse_compatibility_sql(table_name: str, source_sql: str) -> str:
    column_type = "typeof(any_value(COLUMNS(*)))"
    numeric_value = "CASE WHEN typeof(COLUMNS(*)) <> 'VARCHAR' THEN TRY_CAST(COLUMNS(*) AS DOUBLE) END"
    column_stats_sql = aggregate_per_column_sql(
        source_sql,
        warehouse_type=f"CASE {column_type} WHEN 'BIGINT' THEN 'UInt32' WHEN 'DOUBLE' THEN 'Float64' ELSE 'String' END",
        null_values="count(*) - count(COLUMNS(*))",
        min_value=f"min({numeric_value})",
        max_value=f"max({numeric_value})",
        out_of_range=count_if_sql(
            f"typeof(COLUMNS(*)) = 'BIGINT' AND {numeric_value} NOT BETWEEN 0 AND 4294967295"
        ),
    )
    return f"SELECT '{table_name}' AS table_name, * FROM ({column_stats_sql})"


WAREHOUSE_SCHEMA_CHECK = f"""
{_warehouse_compatibility_sql("gold_category_kpi", gold_sql.GOLD_CATEGORY_KPI)}
UNION ALL {_warehouse_compatibility_sql("gold_inventory_status", gold_sql.GOLD_INVENTORY_STATUS)}
UNION ALL {_warehouse_compatibility_sql("gold_supplier_performance", gold_sql.GOLD_SUPPLIER_PERFORMANCE)}"""
