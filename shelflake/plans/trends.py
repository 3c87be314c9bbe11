"""Purchase trends over the silver transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    try_divide,
)

from shelflake.functions.columns import alias_columns
from shelflake.functions.utc import to_month_index, format_utc_month

# Ages outside this range are treated as data entry errors.
YOUNGEST, OLDEST = 1, 119
# HyperLogLog sketches with 2**14 registers estimate a distinct count with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def with_previous_month(
    monthly: DataFrame,
    key_col: str,
    measure_col: str,
    previous_col: str,
    change_col: str,
) -> DataFrame:
    """Add a measure's previous calendar month value per key (null if absent) and the percentage change."""
    previous_month_window = (
        Window.partitionBy(key_col)
        .orderBy(to_month_index("month"))
        .rangeBetween(-1, -1)
    )
    return monthly.withColumn(
        previous_col, F.max(measure_col).over(previous_month_window)
    ).withColumn(
        change_col,
        expr(f"try_divide(100D * ({measure_col} - {previous_col}), {previous_col})"),
    )


def compute_purchase_trend(sales: DataFrame) -> DataFrame:
    """Aggregate sales by month and category, with share of monthly revenue and month-over-month change."""
    monthly = sales.groupBy(
        format_utc_month("transaction_time").alias("month"), "product_category"
    ).agg(
        *alias_columns(
            transactions="count(*)", units="sum(quantity)", revenue="sum(total_amount)"
        )
    )
    revenue_share = try_divide(
        100 * col("revenue"), F.sum("revenue").over(Window.partitionBy("month"))
    )
    with_share = monthly.withColumn("revenue_share_pct", revenue_share)
    return with_previous_month(
        with_share,
        "product_category",
        "revenue",
        "previous_revenue",
        "revenue_change_pct",
    )


def compute_customer_group_trend(unified_sales: DataFrame) -> DataFrame:
    """Aggregate sales by month, age decade, gender and loyalty membership."""
    age_decade = f"int(if(customer_age BETWEEN {YOUNGEST} AND {OLDEST}, customer_age DIV 10 * 10, NULL))"
    group_keys = alias_columns(
        month=format_utc_month("transaction_time"), age_decade=age_decade
    )
    return unified_sales.groupBy(*group_keys, "gender", "loyalty_member").agg(
        *alias_columns(
            transactions="count(*)",
            known_customers="count(DISTINCT customer_id)",
            revenue="sum(total_amount)",
            avg_amount="avg(total_amount)",
            discounted_pct="100D * count_if(discount > 0) / count(*)",
        )
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly customer retention and revenue for each first-purchase-month cohort.

    Sales are pre-aggregated by customer and month, so even a high-volume guest account adds only one row
    per month to its window partition.
    """
    customer_months = sales.filter("customer_id IS NOT NULL").groupBy(
        "customer_id", format_utc_month("transaction_time").alias("month")
    )
    cohorts = (
        customer_months.agg(F.sum("total_amount").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy(
            "cohort",
            "month",
            (to_month_index("month") - to_month_index("cohort")).alias("months_since"),
        )
        .agg(*alias_columns(customers="count(*)", revenue="sum(revenue)"))
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return cohorts.withColumn("retention_pct", 100 * col("customers") / cohort_size)


def estimate_distinct_counts(unified_sales: DataFrame) -> DataFrame:
    """Estimate distinct products and customers per category, for each month and overall (period `all`).

    Only one sketch per category and month is shuffled; the overall estimate is the union of the monthly sketches.
    """
    id_columns = {
        "distinct_products": "product_id",
        "distinct_customers": "customer_id",
    }
    sketches = {
        name: hll_sketch_agg(column, _HLL_LG_CONFIG_K)
        for name, column in id_columns.items()
    }
    monthly = unified_sales.groupBy(
        "product_category", format_utc_month("transaction_time").alias("month")
    ).agg(*alias_columns(transactions="count(*)", **sketches))
    estimates = {name: hll_sketch_estimate(hll_union_agg(name)) for name in id_columns}
    return (
        monthly.withColumn("period", expr("explode(array(month, 'all'))"))
        .groupBy("product_category", "period")
        .agg(*alias_columns(transactions="sum(transactions)", **estimates))
    )
