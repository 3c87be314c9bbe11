"""Audit queries: missing values, copies, outliers, and the fit with the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.jobs.gold import KPI_BUILDERS
from shelflake.operators import outliers
from shelflake.operators.quantiles import approximate_quantiles
from shelflake.plans import audits, transactions
from shelflake.plans.gold_rows import (
    OUTLIER_COLUMNS,
    Cleaning,
    materialise_distinct_rows,
)
from shelflake.queries import inputs


def inventory_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per raw inventory column, and the rows in which only that column is missing."""
    return audits.count_missing_values(inputs.load_raw_inventory(spark, data_dir))


def cast_missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in each layer, and how many are caused by failed casts."""
    return audits.count_missing_by_layer(
        inputs.load_raw_inventory(spark, data_dir), inputs.fit_cleaning(spark, data_dir)
    )


def cleaning_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed and remaining at each cleaning step, from raw data to the segmentation input."""
    return audits.build_row_funnel(inputs.load_raw_inventory(spark, data_dir))


def duplicate_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeated products, separating harmless duplicates from conflicting versions that KPIs double-count."""
    return audits.find_duplicate_products(inputs.load_raw_inventory(spark, data_dir))


def supplier_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of supplier names, which split a supplier's KPIs and score."""
    return audits.find_supplier_name_variants(inputs.silver_rows(spark, data_dir))


def transaction_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find till transaction ids that are shared by different sales and so cannot serve as a unique key."""
    return transactions.find_id_conflicts(inputs.load_till_sales(spark, data_dir))


def outlier_bounds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact quartiles, bounds and removed row count for each outlier removal step."""
    cleaning = inputs.fit_cleaning(spark, data_dir, keep=[])
    return outliers.build_bounds_report(cleaning.distinct, cleaning.fences)


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier bounds using approximate quartiles, which take one pass per step regardless of the data."""
    cleaning = Cleaning.of(
        inputs.load_valid_rows(spark, data_dir),
        keep=[],
        quantiles=approximate_quantiles,
    )
    return outliers.build_bounds_report(cleaning.distinct, cleaning.fences)


def category_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier bounds per category, so that expensive or high-volume goods get their own ranges."""
    deduplicated = materialise_distinct_rows(
        inputs.load_valid_rows(spark, data_dir), keep=["category"]
    )
    return outliers.build_bounds_report_by_group(
        deduplicated, "category", OUTLIER_COLUMNS
    )


def outlier_impact_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product counts and inventory value per category between the basic and full gold jobs."""
    return audits.summarise_outlier_impact(
        Cleaning.of(inputs.silver_rows(spark, data_dir), keep=["category", "copies"])
    )


def outlier_trim_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rows remaining when outlier removal is repeated until convergence."""
    return audits.summarise_iterative_outlier_removal(
        materialise_distinct_rows(inputs.load_valid_rows(spark, data_dir), keep=[])
    )


def warehouse_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each KPI table column for nulls that a warehouse load would fill and totals that would overflow."""
    kpi_rows = inputs.load_kpi_rows(spark, data_dir)
    return audits.check_warehouse_compatibility(
        {table.name: build_kpi(kpi_rows) for table, build_kpi in KPI_BUILDERS.items()}
    )
