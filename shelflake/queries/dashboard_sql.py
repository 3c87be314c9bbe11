"""Reference SQL defining the expected results of the dashboard queries."""

from shelflake.queries.gold_sql import GOLD_CLEAN_ROWS
from shelflake.queries.silver_sql import SILVER_TRANSACTIONS, TRANSACTIONS_UNIFY_LAYOUTS

KPI_LOW_STOCK_ALERT = f"""
SELECT category, count(*) AS products, count(*) FILTER (low_stock) AS low_stock_products,
    100 * low_stock_products / products AS low_stock_alert,
    CASE WHEN low_stock_alert > 40 THEN 'red' WHEN low_stock_alert >= 20 THEN 'amber' ELSE 'green' END AS band,
    low_stock_alert < 20 AS target_met
FROM ({GOLD_CLEAN_ROWS}) GROUP BY ROLLUP (category) HAVING products > 0"""

KPI_TURNOVER_STATUS = f"""
SELECT category, count(*) AS products, avg(inventory_turnover_rate) AS avg_turnover,
    CASE WHEN avg_turnover >= 50 THEN 'Sehat' WHEN avg_turnover >= 30 THEN 'Perlu Monitor' ELSE 'Kritis' END
        AS turnover_status
FROM ({GOLD_CLEAN_ROWS}) GROUP BY ROLLUP (category) HAVING products > 0"""

KPI_HIGH_RISK_SHARE = f"""
SELECT period, count(*) AS products, count(*) FILTER (inventory_risk = 'High Risk') AS high_risk_products,
    100 * high_risk_products / products AS high_risk_pct, high_risk_pct < 30 AS target_met
FROM (SELECT inventory_risk, unnest([coalesce(month, 'unknown'), 'all']) AS period FROM ({GOLD_CLEAN_ROWS}))
GROUP BY period"""

KPI_ACTIVE_RATE = f"""
SELECT category, count(*) AS total_products, count(*) FILTER (status = 'Active') AS active_products,
    100 * active_products / total_products AS active_rate, active_rate > 70 AS target_met
FROM ({GOLD_CLEAN_ROWS}) GROUP BY ROLLUP (category) HAVING total_products > 0"""

_PREVIOUS_MONTH = "strftime((this.month || '-01')::DATE - 1, '%Y-%m')"

MONTHLY_INVENTORY_TREND = f"""
WITH monthly AS (
    SELECT category, month, count(*) AS products, sum(inventory_value) AS total_inventory_value,
        sum(sales_volume)::BIGINT AS total_sales_volume, 100 * count(*) FILTER (low_stock) / count(*) AS low_stock_pct
    FROM ({GOLD_CLEAN_ROWS}) WHERE month IS NOT NULL GROUP BY ALL)
SELECT this.*, earlier.total_sales_volume AS previous_sales_volume,
    100 * (this.total_sales_volume - previous_sales_volume) / nullif(previous_sales_volume, 0) AS sales_change_pct
FROM monthly AS this
LEFT JOIN monthly AS earlier ON earlier.category = this.category AND earlier.month = {_PREVIOUS_MONTH}"""

TURNOVER_HEATMAP = f"""
SELECT category, inventory_risk, count(*) FILTER (turnover_category = 'Low') AS low_products,
    count(*) FILTER (turnover_category = 'Medium') AS medium_products,
    count(*) FILTER (turnover_category = 'High') AS high_products,
    count(*) FILTER (turnover_category = 'nan') AS unbinned_products,
    coalesce(sum(inventory_value) FILTER (turnover_category = 'Low'), 0) AS low_turnover_value
FROM ({GOLD_CLEAN_ROWS}) GROUP BY ALL"""

DASHBOARD_SLICER_TOTALS = f"""
SELECT grouping(category, month, inventory_risk, turnover_category)::INT AS unsliced,
    category, month, inventory_risk, turnover_category, count(*) AS products,
    count(DISTINCT supplier_name) AS suppliers,
    sum(inventory_value) AS total_inventory_value, sum(sales_volume)::BIGINT AS total_sales_volume,
    avg(inventory_turnover_rate) AS avg_turnover, 100 * count(*) FILTER (low_stock) / count(*) AS low_stock_pct,
    100 * count(*) FILTER (status = 'Active') / count(*) AS active_pct
FROM ({GOLD_CLEAN_ROWS}) GROUP BY CUBE (category, month, inventory_risk, turnover_category) HAVING products > 0"""

MONTHLY_PURCHASE_TREND = f"""
WITH monthly AS (
    SELECT strftime(transaction_time, '%Y-%m') AS month, product_category, count(*) AS transactions,
        sum(quantity)::BIGINT AS units, sum(total_amount) AS revenue
    FROM ({SILVER_TRANSACTIONS}) GROUP BY ALL)
SELECT this.*, 100 * this.revenue / nullif(sum(this.revenue) OVER (PARTITION BY this.month), 0) AS revenue_share_pct,
    earlier.revenue AS previous_revenue,
    100 * (this.revenue - earlier.revenue) / nullif(earlier.revenue, 0) AS revenue_change_pct
FROM monthly AS this
LEFT JOIN monthly AS earlier
    ON earlier.product_category IS NOT DISTINCT FROM this.product_category AND earlier.month = {_PREVIOUS_MONTH}"""

CUSTOMER_GROUP_TREND = f"""
SELECT strftime(transaction_time, '%Y-%m') AS month,
    CASE WHEN customer_age BETWEEN 1 AND 119 THEN customer_age - customer_age % 10 END::INT AS age_decade,
    gender, loyalty_member, count(*) AS transactions, count(DISTINCT customer_id) AS known_customers,
    sum(total_amount) AS revenue, avg(total_amount) AS avg_amount,
    100 * count(*) FILTER (discount > 0) / count(*) AS discounted_pct
FROM ({TRANSACTIONS_UNIFY_LAYOUTS}) GROUP BY ALL"""

# The exact distinct counts that `approx_distinct_reach` estimates.
EXACT_DISTINCT_REACH = f"""
SELECT product_category, period, count(*) AS transactions, count(DISTINCT product_id) AS distinct_products,
    count(DISTINCT customer_id) AS distinct_customers
FROM (SELECT *, unnest([strftime(transaction_time, '%Y-%m'), 'all']) AS period FROM ({TRANSACTIONS_UNIFY_LAYOUTS}))
GROUP BY ALL"""

CUSTOMER_COHORT_RETENTION = f"""
WITH purchases AS (
    SELECT *, min(transaction_time) OVER (PARTITION BY customer_id) AS first_time
    FROM ({TRANSACTIONS_UNIFY_LAYOUTS}) WHERE customer_id IS NOT NULL),
cohorts AS (
    SELECT strftime(first_time, '%Y-%m') AS cohort, strftime(transaction_time, '%Y-%m') AS month,
        datediff('month', first_time, transaction_time)::INT AS months_since, count(DISTINCT customer_id) AS customers,
        sum(total_amount) AS revenue
    FROM purchases GROUP BY ALL)
SELECT *, 100 * customers / first(customers) OVER (PARTITION BY cohort ORDER BY month) AS retention_pct FROM cohorts"""
