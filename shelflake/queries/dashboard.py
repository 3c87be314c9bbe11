"""Dashboard queries: KPIs against their targets, and chart datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelflake.plans import dashboard, segments, trends
from shelflake.queries import inputs


def kpi_low_stock_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of low-stock products, with traffic-light status and target, per category and overall."""
    return dashboard.low_stock_alert(
        inputs.load_clean_rows(spark, data_dir, ["category", "low_stock"])
    )


def kpi_turnover_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean inventory turnover and its health status, per category and overall."""
    return dashboard.turnover_status(
        inputs.load_clean_rows(spark, data_dir, ["category", "inventory_turnover_rate"])
    )


def kpi_high_risk_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of high-risk products against its target, per order month and overall."""
    return dashboard.high_risk_share(
        inputs.load_clean_rows(spark, data_dir, ["month", "inventory_risk"])
    )


def kpi_active_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of active products against its target, per category and overall."""
    return dashboard.active_rate(
        inputs.load_clean_rows(spark, data_dir, ["category", "status"])
    )


def kpi_top_supplier_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of top-tier suppliers against its target, per category and overall."""
    kpi_rows = inputs.load_kpi_rows(spark, data_dir)
    return dashboard.top_supplier_rate(
        kpi_rows,
        segments.build_supplier_clusters(inputs.fit_supplier_segmentation(kpi_rows)),
    )


def kpi_target_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard: four headline KPIs, their targets and the gap to each target."""
    kpi_rows = inputs.load_kpi_rows(spark, data_dir)
    return dashboard.target_gaps(
        kpi_rows,
        segments.build_supplier_clusters(inputs.fit_supplier_segmentation(kpi_rows)),
    )


def monthly_inventory_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate value, sales and low stock by category and last-order month, compared with the previous month."""
    return dashboard.inventory_trend(
        inputs.load_clean_rows(spark, data_dir, ["category", "month", "low_stock"])
    )


def turnover_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per turnover class for each category and risk level, with the value of slow-moving stock."""
    clean_rows = inputs.load_clean_rows(
        spark, data_dir, ["category", "inventory_risk", "turnover_category"]
    )
    return dashboard.turnover_heatmap(clean_rows)


def dashboard_slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard measures for every combination of the category, month, risk and turnover slicers."""
    return dashboard.slicer_totals(
        inputs.load_kpi_rows(spark, data_dir, *dashboard.SLICERS)
    )


def segment_slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard measures for every combination of the product segment and category slicers."""
    segmentation = inputs.fit_product_segmentation(
        spark, data_dir, ["category", "status", "low_stock"]
    )
    return dashboard.segment_totals(segmentation.assigned())


def cluster_scatter_feed(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Return sales vs. stock points by product segment. The `labels` and `categories` filters apply after fitting."""
    segmentation = inputs.fit_product_segmentation(
        spark, data_dir, ["category", "low_stock"]
    )
    return dashboard.scatter_feed(segmentation.assigned(), labels, categories)


def monthly_purchase_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate till sales by month and category, with share of monthly revenue and month-over-month change."""
    return trends.compute_purchase_trend(inputs.load_till_sales(spark, data_dir))


def customer_group_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly till and web shop sales by customer age, gender and loyalty membership."""
    return trends.compute_customer_group_trend(
        inputs.load_unified_sales(spark, data_dir)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for web shop customers, by first-purchase-month cohort."""
    return trends.compute_cohort_retention(inputs.load_web_sales(spark, data_dir))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products sold and distinct customers per category, by month and overall."""
    return trends.estimate_distinct_counts(inputs.load_unified_sales(spark, data_dir))
