"""Reference SQL defining the expected contents of the incremental tables after all input is processed."""

from shelflake.queries.bronze_sql import (
    BRONZE_TEXT_COLUMNS,
    EARLIEST_FILES,
    LATEST_FILES,
)
from shelflake.queries.gold_sql import measures_sql, reliability_score_sql
from shelflake.queries.shared_sql import MISSING_CELL_COUNT
from shelflake.queries.silver_sql import (
    VALIDATED_RECENT_SALES,
    VALIDATED_TILL_SALES,
    SILVER_INVENTORY,
    SILVER_TRANSACTIONS,
    validate_file_sales_sql,
    validate_inventory_sql,
    valid_inventory_sql,
)

VALID_UPDATES = valid_inventory_sql(
    "SELECT * EXCLUDE (arrived_at) FROM inventory_updates WHERE changed_at IS NOT NULL"
)

LATEST_UPDATES = f"""
SELECT * FROM ({VALID_UPDATES})
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, update_id DESC) = 1"""

INVENTORY_UPSERT = f"""
WITH latest AS ({LATEST_UPDATES})
SELECT * FROM ({SILVER_INVENTORY}) ANTI JOIN latest USING (product_id) UNION ALL BY NAME SELECT * FROM latest"""

INVENTORY_HISTORY = f"""
WITH changes AS (
    SELECT * RENAME (changed_at AS valid_from) FROM ({VALID_UPDATES})
    QUALIFY update_id = max(update_id) OVER (PARTITION BY product_id, changed_at))
SELECT *, (
    SELECT min(later.valid_from) FROM changes AS later
    WHERE later.product_id = state.product_id AND (later.valid_from > state.valid_from) IS NOT FALSE) AS valid_to
FROM (FROM ({SILVER_INVENTORY}) UNION ALL BY NAME FROM changes) AS state"""

SALES_WITH_STOCK_AT_SALE_TIME = f"""
SELECT line_id, transaction_id, store_id, sale.product_id, transaction_time, quantity, total_amount,
    update_id, valid_from, supplier_name, stock_quantity, reorder_level, low_stock
FROM ({VALIDATED_RECENT_SALES}) AS sale LEFT JOIN ({INVENTORY_HISTORY}) AS state
    ON sale.product_id = state.product_id AND transaction_time >= coalesce(valid_from, '-infinity')
        AND transaction_time < coalesce(valid_to, 'infinity')
WHERE outcome = 'kept'
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY stock_quantity, supplier_name, reorder_level DESC) = 1"""

DAILY_INVENTORY_KPI = f"""
WITH states AS ({INVENTORY_HISTORY}),
days AS (
    SELECT unnest(generate_series(min(valid_from)::DATE, max(valid_from)::DATE, INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM states)
SELECT snapshot_date, catagory AS category, count(*) AS total_products, sum(stock_quantity)::BIGINT AS total_stock,
    sum(inventory_value) AS total_inventory_value, count(*) FILTER (low_stock) AS low_stock_count,
    100 * low_stock_count / total_products AS low_stock_pct,
    100 * count(*) FILTER (status = 'Active') / total_products AS active_pct,
    avg(inventory_turnover_rate) AS avg_turnover_rate,
    CASE WHEN low_stock_pct > 40 THEN 'red' WHEN low_stock_pct >= 20 THEN 'amber' ELSE 'green' END AS band
FROM days JOIN states
    ON (valid_from < snapshot_date + 1) IS NOT FALSE AND (valid_to >= snapshot_date + 1) IS NOT FALSE
GROUP BY snapshot_date, catagory"""

SALES_MEDALLION_REFRESH = f"""
SELECT transaction_time::DATE AS sale_date, layout, product_category, count(*) FILTER (at_end) AS transactions,
    coalesce(sum(quantity) FILTER (at_end), 0)::BIGINT AS units,
    coalesce(sum(total_amount) FILTER (at_end), 0) AS revenue, count(*) FILTER (NOT at_end) AS first_transactions,
    coalesce(sum(total_amount) FILTER (NOT at_end), 0) AS first_revenue
FROM (
    SELECT *, false AS at_end FROM ({validate_file_sales_sql(EARLIEST_FILES)})
    UNION ALL SELECT *, true FROM ({validate_file_sales_sql(LATEST_FILES)}))
WHERE outcome = 'kept' GROUP BY ALL"""


def _supplier_scores_sql(silver_sql: str) -> str:
    return reliability_score_sql(
        measures_sql(
            f"SELECT *, catagory AS category, NULL AS month FROM ({silver_sql})",
            "supplier_name",
        )
    )


SUPPLIER_SCORE_REFRESH = f"""
SELECT supplier_name, total_products, total_sales_volume, avg_turnover_rate, low_stock_pct, supply_reliability_score,
    previous_score
FROM ({_supplier_scores_sql(INVENTORY_UPSERT)})
LEFT JOIN (SELECT supplier_name, supply_reliability_score AS previous_score FROM ({_supplier_scores_sql(SILVER_INVENTORY)}))
USING (supplier_name)"""

LATE_SALES_RESTATEMENT = f"""
SELECT transaction_time::DATE AS sale_date, product_category, count(*) AS transactions, sum(total_amount) AS revenue,
    nullif(count(*) FILTER (arrived_at < '2026-01-01'), 0) AS published_transactions,
    sum(total_amount) FILTER (arrived_at < '2026-01-01') AS published_revenue,
    coalesce(transactions > published_transactions, false) AS restated
FROM ({VALIDATED_TILL_SALES}) WHERE outcome = 'kept' GROUP BY sale_date, product_category"""

STREAM_BRONZE_INGEST = f"""
SELECT {BRONZE_TEXT_COLUMNS}, string_split(source_path, '/')[-1] AS bronze_source_file, arrived_at::DATE AS arrival_date
FROM store_transactions"""

STREAM_SILVER_TRANSACTIONS = SILVER_TRANSACTIONS

STREAM_DAILY_STORE_SALES = f"""
SELECT store_id, transaction_time::DATE AS sale_date, count(*) FILTER (NOT late) AS transactions,
    coalesce(sum(quantity) FILTER (NOT late), 0)::BIGINT AS units,
    coalesce(sum(total_amount) FILTER (NOT late), 0) AS revenue, count(*) FILTER (late) AS late_transactions
FROM (SELECT *, arrived_at > transaction_time + INTERVAL 168 HOURS AS late FROM ({VALIDATED_TILL_SALES}))
WHERE outcome = 'kept' GROUP BY ALL"""

STREAM_CATEGORY_KPI = f"""
SELECT catagory AS category, count(*) AS total_products, sum(stock_quantity)::BIGINT AS total_stock,
    sum(inventory_value) AS total_inventory_value, count(*) FILTER (low_stock) AS low_stock_count,
    count(*) FILTER (status = 'Active') AS active_products,
    100 * count(*) FILTER (low_stock) / count(*) AS low_stock_pct, avg(inventory_turnover_rate) AS avg_turnover_rate
FROM ({INVENTORY_UPSERT}) GROUP BY ALL"""

STREAM_LOW_STOCK_ALERTS = f"""
SELECT update_id, product_id, supplier_name, stock_quantity, reorder_level, changed_at AS raised_at,
    min(changed_at) FILTER (NOT low_stock) OVER (history ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS cleared_at
FROM ({VALID_UPDATES})
WINDOW history AS (PARTITION BY product_id ORDER BY changed_at, update_id)
QUALIFY low_stock AND NOT lag(low_stock, 1, false) OVER history"""

STREAM_QUALITY_MONITOR = f"""
SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS updates, sum({MISSING_CELL_COUNT})::BIGINT AS missing_cells,
    count(*) FILTER (reason IS NOT NULL OR changed_at IS NULL) AS invalid_updates,
    count(*) FILTER (arrived_at > changed_at + INTERVAL 24 HOURS) AS late_updates,
    100 * invalid_updates / updates AS invalid_pct
FROM ({validate_inventory_sql("FROM inventory_updates")}) GROUP BY hour_start"""
