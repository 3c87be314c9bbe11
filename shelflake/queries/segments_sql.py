"""Reference SQL for the segmentation queries that do not depend on a trained clustering model."""

from shelflake.queries.gold_sql import GOLD_CLEAN_ROWS, outlier_ctes_sql
from shelflake.queries.incremental_sql import LATEST_UPDATES


def _standardised_sql(feature: str) -> str:
    return f"""CASE WHEN min({feature}) OVER () = max({feature}) OVER () THEN 0
        ELSE ({feature} - avg({feature}) OVER ()) / stddev_pop({feature}) OVER () END"""


_SCALED_FEATURES = f"""{_standardised_sql("stock_quantity")} AS z_stock, {_standardised_sql("unit_price")} AS z_price,
    {_standardised_sql("sales_volume")} AS z_sales, {_standardised_sql("inventory_turnover_rate")} AS z_turnover,
    {_standardised_sql("inventory_value")} AS z_value"""

PRODUCT_FEATURE_SCALING = (
    f"SELECT product_id, {_SCALED_FEATURES} FROM ({GOLD_CLEAN_ROWS})"
)

GROUPING_SEPARATION_METRICS = f"""
WITH members AS (
    FROM (SELECT category, status, inventory_risk, turnover_category, {_SCALED_FEATURES} FROM ({GOLD_CLEAN_ROWS}))
    UNPIVOT (label FOR grouped_by IN (category, status, inventory_risk, turnover_category))),
centres AS (
    SELECT grouped_by, label, [avg(z_stock), avg(z_price), avg(z_sales), avg(z_turnover), avg(z_value)] AS centre
    FROM members GROUP BY ALL),
clusters AS (
    SELECT grouped_by, label, centre, count(*) AS size, avg(distance) AS spread, sum(distance * distance) AS scatter
    FROM (
        SELECT *, list_distance([z_stock, z_price, z_sales, z_turnover, z_value], centre) AS distance
        FROM members JOIN centres USING (grouped_by, label))
    GROUP BY ALL),
compared AS (
    SELECT *, (
        SELECT coalesce(max((own.spread + rival.spread) / nullif(list_distance(own.centre, rival.centre), 0)), 0)
        FROM clusters AS rival WHERE rival.grouped_by = own.grouped_by) AS worst
    FROM clusters AS own)
SELECT grouped_by, coalesce(sum(size), 0)::BIGINT AS points, count(size) AS k, coalesce(sum(scatter), 0) AS inertia,
    CASE WHEN k <= 1 OR k >= points THEN NULL WHEN inertia = 0 THEN 1
        ELSE sum(size * list_inner_product(centre, centre)) / (k - 1) / (inertia / (points - k))
    END AS calinski_harabasz,
    CASE WHEN k > 1 AND k < points THEN avg(worst) END AS davies_bouldin
FROM (SELECT unnest(['category', 'status', 'inventory_risk', 'turnover_category']) AS grouped_by)
    LEFT JOIN compared USING (grouped_by)
GROUP BY grouped_by"""

_FEATURES = (
    "stock_quantity, unit_price, sales_volume, inventory_turnover_rate, inventory_value"
)

FEATURE_DRIFT_REPORT = f"""
WITH {outlier_ctes_sql()},
numbers AS (
    FROM (SELECT COLUMNS(*)::DOUBLE FROM (
        SELECT 0 AS side, {_FEATURES} FROM left_0
        UNION ALL SELECT 1, {_FEATURES} FROM ({LATEST_UPDATES})
        UNION ALL SELECT 2, {_FEATURES} FROM left_4))
    UNPIVOT (number FOR feature IN ({_FEATURES}))),
scales AS (
    SELECT feature, avg(number) AS mean, stddev_pop(number) AS deviation FROM numbers WHERE side = 2 GROUP BY ALL),
bins AS (
    SELECT feature, count(*) FILTER (side = 0) AS earlier, count(*) FILTER (side = 1) AS later,
        sum(z) FILTER (side = 0) AS earlier_sum, sum(z) FILTER (side = 1) AS later_sum
    FROM (SELECT *, coalesce((number - mean) / nullif(deviation, 0), 0) AS z FROM numbers JOIN scales USING (feature))
    WHERE side < 2 GROUP BY feature, least(greatest(floor(2 * z + 0.5), -6), 6)),
shares AS (
    SELECT *, (earlier + 0.5) / sum(earlier + 0.5) OVER (PARTITION BY feature) AS p,
        (later + 0.5) / sum(later + 0.5) OVER (PARTITION BY feature) AS q
    FROM bins)
SELECT feature, sum(earlier)::BIGINT AS fitted_rows, sum(later)::BIGINT AS current_rows,
    sum(later_sum) / current_rows - sum(earlier_sum) / fitted_rows AS mean_shift,
    CASE WHEN current_rows > 0 THEN sum((q - p) * ln(q / p)) END AS stability_index,
    CASE WHEN stability_index < 0.1 THEN 'stable' WHEN stability_index < 0.25 THEN 'watch'
        WHEN stability_index >= 0.25 THEN 'refit' END AS drift
FROM shares GROUP BY feature"""
