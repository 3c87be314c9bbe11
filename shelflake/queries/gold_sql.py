"""Reference SQL defining the expected results of the gold queries."""

from shelflake.queries.bronze_sql import INVENTORY_FILE_SCAN
from shelflake.queries.shared_sql import (
    billionths,
    day,
    parse_decimal_sql,
    round_half_even_sql,
)
from shelflake.queries.silver_sql import SILVER_INVENTORY

OUTLIER_COLUMNS = ("stock_quantity", "unit_price", "sales_volume", "inventory_value")

GOLD_TYPED_ROWS = f"""
SELECT *, strftime(last_order_date, '%Y-%m') AS month,
    CASE WHEN low_stock THEN 'High Risk' ELSE 'Safe' END AS inventory_risk,
    CASE WHEN inventory_turnover_rate <= 0 OR inventory_turnover_rate > 100 THEN 'nan'
        WHEN inventory_turnover_rate <= 3 THEN 'Low' WHEN inventory_turnover_rate <= 6 THEN 'Medium'
        ELSE 'High' END AS turnover_category
FROM (
    SELECT * REPLACE (
            {parse_decimal_sql("replace(percentage, '%', '')")} AS percentage, {day("date_received")} AS date_received,
            {day("last_order_date")} AS last_order_date, {day("expiration_date")} AS expiration_date)
        RENAME (catagory AS category)
    FROM ({SILVER_INVENTORY}))"""


def outlier_ctes_sql(partition_clause: str = "") -> str:
    """Build CTEs for sequential IQR outlier filtering: `judged_n` flags step n's input and `left_n` is its output."""
    ctes = [f"left_0 AS (SELECT DISTINCT * FROM ({GOLD_TYPED_ROWS}))"]
    for step, column in enumerate(OUTLIER_COLUMNS, 1):
        ctes.append(
            f"""
judged_{step} AS (
    SELECT *, quantile_cont({column}, 0.25) OVER ({partition_clause}) AS q1,
        quantile_cont({column}, 0.75) OVER ({partition_clause}) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound,
        {column} BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9 AS kept
    FROM left_{step - 1}),
left_{step} AS (SELECT * EXCLUDE (q1, q3, lower_bound, upper_bound, kept) FROM judged_{step} WHERE kept)"""
        )
    return ",".join(ctes)


GOLD_CLEAN_ROWS = f"WITH {outlier_ctes_sql()} SELECT * FROM left_4"


def measures_sql(source_sql: str, group_keys: str) -> str:
    """Build SQL that aggregates all KPI measures over the gold rows in `source_sql`, grouped by `group_keys`."""
    price = billionths("unit_price")
    turnover = billionths("inventory_turnover_rate")
    return f"""
SELECT {group_keys}, count(*) AS total_products, count(DISTINCT category) AS categories_supplied,
    sum(inventory_value) AS total_inventory_value, sum(stock_quantity)::BIGINT AS total_stock,
    sum(reorder_quantity)::BIGINT AS total_reorder_qty, sum(sales_volume)::BIGINT AS total_sales_volume,
    count(*) FILTER (low_stock) AS low_stock_count, count(*) FILTER (status = 'Active') AS active_products,
    count(*) FILTER (status = 'Backordered') AS backordered_products,
    count(*) FILTER (status = 'Discontinued') AS discontinued_products, max(month) AS last_order_month,
    {round_half_even_sql(f"sum({price})", "count(*) * 1000000000")} AS avg_unit_price,
    {round_half_even_sql(f"sum({turnover})", "count(*) * 1000000000")} AS avg_turnover_rate,
    {round_half_even_sql("sum(stock_quantity)", "count(*)")} AS avg_stock,
    {round_half_even_sql("sum(sales_volume)", "count(*)")} AS avg_sales_volume,
    {round_half_even_sql("sum(reorder_quantity)", "count(*)", places=1)} AS avg_reorder_quantity,
    {round_half_even_sql("100 * count(*) FILTER (low_stock)", "count(*)")} AS low_stock_pct,
    {round_half_even_sql(f"sum(stock_quantity * {price})", "sum(stock_quantity) * 1000000000")} AS revenue_per_unit_avg
FROM ({source_sql}) GROUP BY {group_keys}"""


def reliability_score_sql(supplier_sql: str, partition_clause: str = "") -> str:
    """Build SQL that adds the reliability score to supplier measures, computed as a single exact fraction."""

    def min_max_terms_sql(alias: str, measure: str) -> str:
        hundredths = f"round({measure} * 100)::HUGEINT"
        minimum = f"min({hundredths}) OVER ({partition_clause})"
        maximum = f"max({hundredths}) OVER ({partition_clause})"
        return f"""CASE WHEN {maximum} > {minimum} THEN {hundredths} - {minimum} ELSE 1 END AS {alias},
            CASE WHEN {maximum} > {minimum} THEN {maximum} - {minimum} ELSE 2 END AS {alias}_range"""

    numerator = "40 * s * t_range * l_range + 30 * t * s_range * l_range + 30 * (l_range - l) * s_range * t_range"
    return f"""
SELECT *, {round_half_even_sql(numerator, "s_range * t_range * l_range")} AS supply_reliability_score
FROM (
    SELECT *, {min_max_terms_sql("s", "total_sales_volume")}, {min_max_terms_sql("t", "avg_turnover_rate")},
        {min_max_terms_sql("l", "low_stock_pct")}
    FROM ({supplier_sql}))"""


GOLD_CATEGORY_KPI = f"""
SELECT category, total_products, total_inventory_value, avg_unit_price, total_stock, avg_stock, total_reorder_qty,
    total_sales_volume, avg_sales_volume, avg_turnover_rate, low_stock_count, active_products, backordered_products,
    discontinued_products, low_stock_pct, revenue_per_unit_avg, last_order_month
FROM ({measures_sql(GOLD_CLEAN_ROWS, "category")})"""

GOLD_INVENTORY_STATUS = f"""
SELECT category, status, total_products AS product_count, total_inventory_value, total_stock, avg_unit_price,
    low_stock_count, avg_reorder_quantity, low_stock_pct, last_order_month
FROM ({measures_sql(GOLD_CLEAN_ROWS, "category, status")})"""

GOLD_SUPPLIER_PERFORMANCE = f"""
SELECT supplier_name, total_products, categories_supplied, total_inventory_value, total_stock, avg_unit_price,
    total_sales_volume, avg_turnover_rate, low_stock_count, active_products, low_stock_pct, supply_reliability_score,
    last_order_month
FROM ({reliability_score_sql(measures_sql(GOLD_CLEAN_ROWS, "supplier_name"))})"""

GOLD_BASIC_PUBLISH = f"""
WITH typed AS ({GOLD_TYPED_ROWS}),
published AS (
    SELECT 'gold_category_kpi' AS table_name, * FROM ({measures_sql("FROM typed", "category")})
    UNION ALL BY NAME
    SELECT 'gold_inventory_status' AS table_name, * EXCLUDE (revenue_per_unit_avg)
    FROM ({measures_sql("FROM typed", "category, status")})
    UNION ALL BY NAME
    SELECT 'gold_supplier_performance' AS table_name, * EXCLUDE (revenue_per_unit_avg)
    FROM ({reliability_score_sql(measures_sql("FROM typed", "supplier_name"))}))
SELECT table_name, category, status, supplier_name, total_products AS products, total_inventory_value, total_stock,
    avg_unit_price, low_stock_count, low_stock_pct, revenue_per_unit_avg, supply_reliability_score
FROM published"""

GOLD_FULL_PUBLISH = f"""
SELECT unnest(['gold_category_kpi', 'gold_inventory_status', 'gold_supplier_performance', 'gold_product_clusters',
        'gold_product_cluster_summary', 'gold_supplier_clusters']) AS table_name,
    unnest([count(DISTINCT category), count(DISTINCT (category, status)), count(DISTINCT supplier_name), count(*),
        3, count(DISTINCT supplier_name)]) AS row_count,
    unnest([18, 11, 14, 17, 13, 11]) AS column_count,
    count(*) AS products, count(*) FILTER (low_stock) AS low_stock_products, '2026-05-01 00:00:00' AS gold_processed_at
FROM ({GOLD_CLEAN_ROWS})"""

WAREHOUSE_TABLE_RELOAD = f"""
SELECT * REPLACE (
        coalesce(percentage, 0) AS percentage, coalesce(date_received::VARCHAR, '') AS date_received,
        coalesce(last_order_date::VARCHAR, '') AS last_order_date,
        coalesce(expiration_date::VARCHAR, '') AS expiration_date, low_stock::INT AS low_stock,
        coalesce(month, '') AS month),
    '2026-05-01 00:00:00' AS gold_processed_at
FROM ({GOLD_CLEAN_ROWS})"""

MEDALLION_RUN_FROM_FILES = f"""
WITH inventory_raw AS (
    SELECT * EXCLUDE (file_path, record_no) RENAME (category AS catagory) FROM ({INVENTORY_FILE_SCAN}))
{GOLD_CATEGORY_KPI}"""
