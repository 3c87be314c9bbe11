"""Reference SQL defining the expected results of the procurement queries."""

from shelflake.queries.gold_sql import (
    GOLD_CLEAN_ROWS,
    GOLD_SUPPLIER_PERFORMANCE,
    GOLD_TYPED_ROWS,
    measures_sql,
    reliability_score_sql,
)
from shelflake.queries.silver_sql import SILVER_INVENTORY, SILVER_TRANSACTIONS

_SUPPLIER_SCORES = (
    f"SELECT supplier_name, supply_reliability_score FROM ({GOLD_SUPPLIER_PERFORMANCE})"
)

SUPPLIER_TOP5 = f"""
SELECT row_number() OVER (ORDER BY supply_reliability_score DESC, supplier_name)::INT AS score_rank,
    supplier_name, total_products, total_sales_volume, supply_reliability_score
FROM ({GOLD_SUPPLIER_PERFORMANCE}) QUALIFY score_rank <= 5"""

TOP_SUPPLIERS_PER_CATEGORY = f"""
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY supply_reliability_score DESC, supplier_name)::INT AS score_rank,
    supplier_name, total_products, total_sales_volume, avg_turnover_rate, low_stock_pct, supply_reliability_score
FROM ({reliability_score_sql(measures_sql(GOLD_CLEAN_ROWS, "category, supplier_name"), "PARTITION BY category")})
QUALIFY score_rank <= 5"""

SUPPLIER_REORDER_LIST = f"""
WITH due AS (
    SELECT * FROM ({SILVER_INVENTORY}) WHERE low_stock AND status <> 'Discontinued'
    QUALIFY row_number() OVER (
        PARTITION BY supplier_name, product_id ORDER BY stock_quantity, reorder_quantity DESC, unit_price DESC) = 1)
SELECT supplier_name, count(*) AS products, count(*) FILTER (stock_quantity = 0) AS out_of_stock_products,
    sum(reorder_quantity)::BIGINT AS order_units, sum(reorder_quantity * unit_price) AS order_cost,
    supply_reliability_score
FROM due LEFT JOIN ({_SUPPLIER_SCORES}) USING (supplier_name) GROUP BY ALL"""

ALTERNATIVE_SUPPLIERS = f"""
WITH offers AS (SELECT * FROM ({GOLD_CLEAN_ROWS}) JOIN ({_SUPPLIER_SCORES}) USING (supplier_name)),
shortages AS (
    SELECT product_name, supplier_name, count(*) AS low_stock_products, supply_reliability_score AS supplier_score
    FROM offers WHERE low_stock GROUP BY ALL),
able AS (
    SELECT DISTINCT product_name AS goods, supplier_name AS rival, supply_reliability_score AS score
    FROM offers WHERE status = 'Active' AND NOT low_stock)
SELECT shortages.*, count(rival) AS candidates, first(rival ORDER BY score DESC, rival) AS alternative_supplier,
    max(score) AS alternative_score
FROM shortages LEFT JOIN able ON goods = product_name AND rival <> supplier_name GROUP BY ALL"""

EXPIRING_STOCK_VALUE = f"""
SELECT *, 100 * total_inventory_value / nullif(sum(total_inventory_value) OVER (PARTITION BY category), 0)
    AS value_share_pct
FROM (
    SELECT category,
        CASE WHEN expiration_date IS NULL THEN 'unknown' WHEN expiration_date < DATE '2026-03-01' THEN 'expired'
            WHEN expiration_date <= DATE '2026-03-31' THEN 'expiring' ELSE 'later' END AS expiry_state,
        count(*) AS products, sum(stock_quantity)::BIGINT AS total_stock, sum(inventory_value) AS total_inventory_value
    FROM ({GOLD_TYPED_ROWS}) GROUP BY ALL)"""

TRANSACTIONS_WITH_INVENTORY = f"""
WITH products AS (
    SELECT product_id, min(supplier_name) AS supplier_name,
        CASE WHEN bool_or(low_stock) THEN 'High Risk' ELSE 'Safe' END AS inventory_risk
    FROM ({SILVER_INVENTORY}) GROUP BY ALL)
SELECT transaction_id, store_id, product_id, transaction_time, quantity, total_amount, supplier_name, inventory_risk,
    supply_reliability_score
FROM ({SILVER_TRANSACTIONS}) LEFT JOIN products USING (product_id) LEFT JOIN ({_SUPPLIER_SCORES}) USING (supplier_name)"""

STOCK_COVER_DAYS = f"""
WITH sales AS ({SILVER_TRANSACTIONS}),
held AS (SELECT product_id, sum(stock_quantity)::BIGINT AS stock FROM ({SILVER_INVENTORY}) GROUP BY ALL),
sold AS (SELECT product_id, sum(quantity)::BIGINT AS units FROM sales WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT product_id, stock, coalesce(units, 0) AS units_sold,
    CASE WHEN stock IS NULL THEN 'sales_only' WHEN units IS NULL THEN 'inventory_only' ELSE 'both' END AS found_in,
    stock * (SELECT max(transaction_time)::DATE - min(transaction_time)::DATE + 1 FROM sales) / nullif(units, 0)
        AS cover_days
FROM held FULL JOIN sold USING (product_id)"""

PRODUCT_ABC_CLASSES = f"""
SELECT product_id, units_sold, amount::DOUBLE AS revenue, row_number() OVER ranking AS revenue_rank,
    100 * sum(amount) OVER ranking / nullif(sum(amount) OVER (), 0) AS cumulative_pct,
    CASE WHEN sum(amount) OVER ranking - amount < 0.8 * sum(amount) OVER () THEN 'A'
        WHEN sum(amount) OVER ranking - amount < 0.95 * sum(amount) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT product_id, sum(quantity)::BIGINT AS units_sold, sum(total_amount::DECIMAL(18, 2)) AS amount
    FROM ({SILVER_TRANSACTIONS}) WHERE product_id IS NOT NULL GROUP BY ALL)
WINDOW ranking AS (ORDER BY amount DESC, product_id)"""
