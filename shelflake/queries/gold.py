"""Gold layer queries: clean rows, KPI tables and publishing."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelflake.jobs import gold
from shelflake.jobs.medallion import MedallionRun
from shelflake.plans import gold_rows, kpi_tables
from shelflake.queries import inputs
from shelflake.queries.inputs import RUN_TIME
from shelflake.sources.scratch import (
    materialise,
    new_scratch_path,
    with_reusable_shuffle,
)
from shelflake.sources.tables import table_path, write_parquet
from shelflake.sources.warehouse import Warehouse, sort_by_table_key


def _write_silver(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark)
    write_parquet(inputs.silver_rows(spark, data_dir), path)
    return path


@contextmanager
def _temporary_database(spark: SparkSession) -> Iterator[str]:
    """Yield a unique database name so queries never touch a real warehouse, and drop the database on exit."""
    name = f"scratch_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def gold_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the silver percentage and date columns, and add the dashboard's month, risk and turnover category."""
    return gold_rows.build_typed_rows(inputs.silver_rows(spark, data_dir))


def gold_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows without duplicates or outliers, which feed the KPI tables and segmentation."""
    return inputs.load_clean_rows(spark, data_dir)


def gold_category_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock, value, sales, turnover and status metrics by category."""
    return kpi_tables.category_kpi(inputs.load_kpi_rows(spark, data_dir))


def gold_inventory_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product counts, inventory value and low-stock metrics by category and status."""
    return kpi_tables.inventory_status(inputs.load_kpi_rows(spark, data_dir))


def gold_supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-supplier metrics, including a reliability score from 0 to 100."""
    return kpi_tables.supplier_performance(inputs.load_kpi_rows(spark, data_dir))


def gold_basic_publish(
    spark: SparkSession, data_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Run the basic gold job and return the main metrics of its three KPI tables, outliers included."""
    tables = gold.publish_basic(
        spark, _write_silver(spark, data_dir), new_scratch_path(spark), run_time
    )
    renames = {"total_products": "products", "product_count": "products"}
    kpi_dfs = [
        df.withColumnsRenamed(renames).withColumn("table_name", lit(name))
        for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), kpi_dfs
    ).select(
        "table_name",
        "category",
        "status",
        "supplier_name",
        "products",
        "total_inventory_value",
        "total_stock",
        "avg_unit_price",
        "low_stock_count",
        "low_stock_pct",
        "revenue_per_unit_avg",
        kpi_tables.SCORE_COLUMN,
    )


def gold_full_publish(
    spark: SparkSession, data_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Run the full gold job and return control totals for the six warehouse tables it loads."""
    silver_path = _write_silver(spark, data_dir)
    with _temporary_database(spark) as database:
        return materialise(
            gold.publish_full(
                spark, silver_path, new_scratch_path(spark), run_time, database
            )
        )


def warehouse_guarded_load(
    spark: SparkSession, data_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Load the six gold tables into an empty warehouse and report filled values and load rejections per column."""
    output_path = new_scratch_path(spark)
    load_checks = gold.export_full(
        spark, _write_silver(spark, data_dir), output_path, run_time
    )
    with _temporary_database(spark) as database:
        return gold.load_warehouse(
            spark, output_path, output_path, run_time, database, load_checks
        )


def warehouse_table_reload(
    spark: SparkSession, data_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """The clean rows as the warehouse holds them after two loads, the second of which replaces the first."""
    clean_df = gold.stamped(inputs.load_clean_rows(spark, data_dir), run_time)
    with _temporary_database(spark) as database:
        warehouse = Warehouse(spark, database, new_scratch_path(spark))
        sorted_df = with_reusable_shuffle(sort_by_table_key(gold.CLEAN_ROWS, clean_df))
        for _ in range(2):
            warehouse.load(gold.CLEAN_ROWS, sorted_df, is_ordered=True)
        return materialise(warehouse.read(gold.CLEAN_ROWS))


def medallion_run_from_files(
    spark: SparkSession, data_dir: str, run_time: str = RUN_TIME
) -> DataFrame:
    """Run the inventory files through persisted bronze, silver and gold layers and return the category KPIs."""
    job = MedallionRun(
        spark,
        table_path(data_dir, "inventory_csv_records"),
        new_scratch_path(spark),
        run_time,
        "parquet",
    )
    job.run()
    return job.read_gold(gold.CATEGORY_KPI).drop("gold_processed_at")
