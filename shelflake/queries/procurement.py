"""Procurement queries: supplier rankings, reorder lists and stock cover."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflake.plans import gold_rows, procurement, transactions
from shelflake.plans.kpi_tables import SCORE_SOURCE_COLUMNS, supplier_scores
from shelflake.queries import inputs
from shelflake.sources.tables import read_table


def supplier_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five suppliers by reliability score."""
    return procurement.top_suppliers(
        inputs.load_clean_rows(spark, data_dir, SCORE_SOURCE_COLUMNS), n=5
    )


def top_suppliers_per_category(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the top `n` suppliers per category by reliability score, normalised within the category."""
    return procurement.get_top_suppliers_per_category(
        inputs.load_clean_rows(spark, data_dir, [*SCORE_SOURCE_COLUMNS, "category"]), n
    )


def supplier_reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reorder quantity, order cost and reliability score for each supplier with products to reorder."""
    cleaning = inputs.fit_cleaning(
        spark,
        data_dir,
        [*SCORE_SOURCE_COLUMNS, "product_id", "status", "reorder_quantity"],
    )
    return procurement.build_reorder_list(
        cleaning.distinct, supplier_scores(cleaning.rows)
    )


def alternative_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most reliable alternative supplier for each supplier's low-stock products."""
    clean_df = inputs.load_clean_rows(
        spark, data_dir, [*SCORE_SOURCE_COLUMNS, "product_name", "status"]
    )
    return procurement.find_alternative_suppliers(clean_df, supplier_scores(clean_df))


def expiring_stock_value(
    spark: SparkSession,
    data_dir: str,
    report_date: date = date(2026, 3, 1),
    horizon_days: int = 30,
) -> DataFrame:
    """Summarise stock and value per category by expiry state, relative to `report_date` and `horizon_days`."""
    typed_df = gold_rows.build_typed_rows(inputs.silver_rows(spark, data_dir))
    return procurement.summarise_expiring_stock(typed_df, report_date, horizon_days)


def transactions_with_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each till sale with its product's supplier, inventory risk and supplier reliability score."""
    raw_sales_df = read_table(spark, data_dir, "store_transactions")
    cleaning = inputs.fit_cleaning(
        spark, data_dir, [*SCORE_SOURCE_COLUMNS, "product_id"]
    )
    sales_df = transactions.clean_till_sales(raw_sales_df)
    return procurement.enrich_sales_with_inventory(
        sales_df,
        cleaning.distinct,
        supplier_scores(cleaning.rows),
        skewed_like=raw_sales_df,
    )


def stock_cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of stock cover per product, flagging unsold products and sold products missing from inventory."""
    return procurement.compute_stock_cover(
        inputs.silver_rows(spark, data_dir), inputs.load_till_sales(spark, data_dir)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to products by cumulative share of till revenue, to prioritise stock monitoring."""
    return procurement.assign_abc_classes(inputs.load_till_sales(spark, data_dir))
