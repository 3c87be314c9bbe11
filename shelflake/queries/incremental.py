"""Queries over tables maintained incrementally by batch merges or streams instead of full rebuilds."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.functions.text import file_name
from shelflake.jobs.inventory_store import InventoryStore, SupplierScores
from shelflake.jobs.sales_ledger import RestatedSales
from shelflake.jobs.sales_medallion import SalesMedallion, join_baseline_sales
from shelflake.operators.joins import LookupTable
from shelflake.operators.ordering import get_first_per_group
from shelflake.plans import inventory, stock_history, transactions
from shelflake.queries import inputs
from shelflake.sources.scratch import new_scratch_path
from shelflake.sources.tables import (
    LANDING_SCHEMAS,
    publish_parquet,
    read_table,
    table_path,
)
from shelflake.streaming.base import read_landing_stream
from shelflake.streaming.inventory import (
    CategoryKpiStream,
    LowStockAlertStream,
    QualityMonitorStream,
)
from shelflake.streaming.segments import AdaptiveSegmentStream, SegmentAssignmentStream
from shelflake.streaming.transactions import (
    BronzeStream,
    SilverStream,
    StoreSalesStream,
)

YEAR_END_CLOSE = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _create_inventory_store(spark: SparkSession, data_dir: str) -> InventoryStore:
    store = InventoryStore(spark, new_scratch_path(spark))
    store.create(inputs.silver_rows(spark, data_dir))
    return store


def _split_update_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    updates_df = read_table(spark, data_dir, "inventory_updates")
    return inputs.split_by_arrival_time(
        updates_df, inputs.get_arrival_midpoint(updates_df)
    )


def _read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_landing_stream(
        spark, table_path(data_dir, table), LANDING_SCHEMAS[table]
    )


def inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest update for each product into the stored silver inventory and return the result."""
    store = _create_inventory_store(spark, data_dir)
    for batch_df in _split_update_batches(spark, data_dir):
        store.merge(batch_df)
    return store.read()


def inventory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 inventory history, with a validity period per product version for point-in-time lookups."""
    raw_df, updates_df = (
        read_table(spark, data_dir, table)
        for table in ("inventory_raw", "inventory_updates")
    )
    return inventory.build_scd2_history(
        inventory.silver_rows(raw_df), updates_df, skewed_like=raw_df
    )


def sales_with_stock_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each recent sale to its product's stock and supplier as of the transaction time."""
    sales_df = transactions.clean_till_sales_with_line_ids(
        read_table(spark, data_dir, "recent_transactions")
    )
    updates_df = inventory.get_valid_updates(
        read_table(spark, data_dir, "inventory_updates")
    )
    return stock_history.join_stock_as_of_sale(
        sales_df, inputs.load_valid_rows(spark, data_dir), updates_df
    )


def daily_inventory_kpi(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily closing stock, value and dashboard metrics per category under `output` and return the table."""
    daily_df = stock_history.compute_daily_kpis(inventory_history(spark, data_dir))
    return publish_parquet(
        daily_df, f"{output or new_scratch_path(spark)}/daily_inventory_kpi"
    )


def sales_medallion_refresh(
    spark: SparkSession, data_dir: str, run_time: str = inputs.RUN_TIME
) -> DataFrame:
    """Return daily sales after ingesting all transaction files, joined to a baseline that excludes redeliveries."""
    records_df = read_table(spark, data_dir, "transaction_csv_records")
    files_df = records_df.groupBy(
        "file_path", file_name("file_path").alias("name")
    ).agg(F.max("arrived_at").alias("arrival"))
    original_files = LookupTable(
        get_first_per_group(files_df, ["name"], ["arrival", "file_path"]), ["file_path"]
    )
    medallion = SalesMedallion(spark, new_scratch_path(spark))
    medallion.refresh(original_files.join(records_df, "semi"), run_time)
    baseline_df = medallion.read_daily()
    medallion.refresh(records_df, run_time)
    return join_baseline_sales(medallion.read_daily(), baseline_df)


def supplier_score_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored supplier KPIs and scores after each merge and return them with the pre-update scores."""
    store = _create_inventory_store(spark, data_dir)
    scores = SupplierScores(store, new_scratch_path(spark))
    scores.refresh()
    for batch_df in _split_update_batches(spark, data_dir):
        store.merge(batch_df)
        scores.refresh()
    return scores.read()


def late_sales_restatement(
    spark: SparkSession, data_dir: str, cut_off: datetime = YEAR_END_CLOSE
) -> DataFrame:
    """Publish daily sales per category at `cut_off`, then merge late-arriving sales and flag restated totals."""
    daily_sales = RestatedSales(spark, new_scratch_path(spark), cut_off)
    for batch_df in inputs.split_by_arrival_time(
        read_table(spark, data_dir, "store_transactions"), cut_off
    ):
        daily_sales.merge(batch_df)
    return daily_sales.read()


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed till exports to the bronze table with exactly-once semantics and return the table."""
    job = BronzeStream(spark, new_scratch_path(spark))
    return job.catch_up(_read_stream(spark, data_dir, "store_transactions")).drop(
        "bronze_loaded_at"
    )


def stream_silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean streamed transactions into silver, removing duplicates even if they arrive long after the original."""
    return SilverStream(spark, new_scratch_path(spark)).catch_up(
        _read_stream(spark, data_dir, "store_transactions")
    )


def stream_daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed sales by store and day, counting those that arrive over a week late separately."""
    return StoreSalesStream(spark, new_scratch_path(spark)).catch_up(
        _read_stream(spark, data_dir, "store_transactions")
    )


def stream_category_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain category KPIs incrementally from the inventory update stream."""
    job = CategoryKpiStream(
        spark, new_scratch_path(spark), inputs.silver_rows(spark, data_dir)
    )
    return job.catch_up(_read_stream(spark, data_dir, "inventory_updates"))


def stream_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert each time a product falls below its reorder level, and clear it when stock recovers."""
    return LowStockAlertStream(spark, new_scratch_path(spark)).catch_up(
        _read_stream(spark, data_dir, "inventory_updates")
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, invalid updates and late arrivals per hour in the inventory stream."""
    return QualityMonitorStream(spark, new_scratch_path(spark)).catch_up(
        _read_stream(spark, data_dir, "inventory_updates")
    )


def stream_segment_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each updated product to its current segment using the saved product model."""
    job = SegmentAssignmentStream(
        spark,
        new_scratch_path(spark),
        inputs.fit_and_save_product_model(spark, data_dir),
    )
    return job.catch_up(_read_stream(spark, data_dir, "inventory_updates")).drop(
        "changed_at"
    )


def stream_adaptive_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the product segment centroids from the inventory stream and return their drift at each step."""
    job = AdaptiveSegmentStream(
        spark,
        new_scratch_path(spark),
        inputs.fit_and_save_product_model(spark, data_dir),
    )
    return job.catch_up(_read_stream(spark, data_dir, "inventory_updates"))
