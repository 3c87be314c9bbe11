"""Dashboard job: build all metric and chart datasets from the published gold tables, without recleaning or refitting."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelflake.concurrency import run_concurrently
from shelflake.jobs import gold
from shelflake.plans import dashboard, segments
from shelflake.schemas import GOLD_ROWS
from shelflake.sources.run_log import RunLog
from shelflake.sources.scratch import materialise, scratch_scope
from shelflake.sources.tables import write_parquet


def publish_dashboard(
    spark: SparkSession, source: str, output: str, run_time: str
) -> dict[str, int]:
    """Overwrite one Parquet dataset per metric or chart, reading from the output directory of `gold.publish_full`.

    Returns the row count of each dataset, keyed by name.
    """
    with RunLog(spark, output, "dashboard", run_time) as log, scratch_scope(spark):
        products = materialise(
            _cast_to_gold_schema(gold.read_export(spark, source, gold.PRODUCT_CLUSTERS))
        )
        supplier_tiers = gold.read_export(spark, source, gold.SUPPLIER_CLUSTERS)
        datasets = {
            "target_gaps": dashboard.target_gaps(products, supplier_tiers),
            "low_stock_alert": dashboard.low_stock_alert(products),
            "turnover_status": dashboard.turnover_status(products),
            "high_risk_share": dashboard.high_risk_share(products),
            "active_rate": dashboard.active_rate(products),
            "top_supplier_rate": dashboard.top_supplier_rate(products, supplier_tiers),
            "inventory_trend": dashboard.inventory_trend(products),
            "turnover_heatmap": dashboard.turnover_heatmap(products),
            "slicer_totals": dashboard.slicer_totals(products),
            "segment_totals": dashboard.segment_totals(products),
            "scatter_feed": dashboard.scatter_feed(products),
            "segment_notes": segments.segment_notes(
                gold.read_export(spark, source, gold.CLUSTER_SUMMARY)
            ),
            "tier_summary": segments.tier_summary(supplier_tiers),
        }
        write_tasks = (
            partial(write_parquet, df, f"{output}/{name}")
            for name, df in datasets.items()
        )
        row_counts = dict(zip(datasets, run_concurrently(spark, *write_tasks)))
        log.counts("rows", row_counts)
        return row_counts


def _cast_to_gold_schema(products: DataFrame) -> DataFrame:
    """Cast to the `GOLD_ROWS` types: the published table stores counts as doubles and the low-stock flag as a number."""
    common_fields = (field for field in GOLD_ROWS if field.name in products.columns)
    return products.withColumns(
        {
            field.name: products[field.name].cast(field.dataType)
            for field in common_fields
        }
    )
