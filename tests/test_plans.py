"""Test the physical plan properties that affect scalability: shuffles, scan pruning and JVM-only execution."""

import re

import pytest

from shelflake.operators import joins
from shelflake.queries import (
    audits,
    bronze,
    dashboard,
    gold,
    incremental,
    procurement,
    silver,
)
from tests.compare import assert_same_rows, run_sql
from tests.results import SQL_BY_QUERY, Results


@pytest.fixture
def plan_of(spark, small_dir, capsys, configure):
    """Return a helper that captures the physical plan of a query's final job."""
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(query) -> str:
        query(spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (gold.gold_typed_rows, 1),
        (audits.inventory_missing_counts, 1),
        (silver.silver_preview, 1),
        (silver.transaction_reject_summary, 2),
        (silver.approx_category_summary, 2),
    ],
)
def test_query_scans_once_and_aggregates_before_each_shuffle(plan_of, query, shuffles):
    plan = plan_of(query)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert len(re.findall(r"Exchange.*\n.*HashAggregate", plan)) == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_scan_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<product_category:string>" in plan_of(
        silver.category_text_normalise
    )


def test_outlier_filters_are_pushed_down_to_scan(plan_of):
    plan = plan_of(dashboard.kpi_low_stock_alert)
    assert (
        re.search(r"PushedFilters: .*LessThanOrEqual\(inventory_value", plan)
        and "supplier_name" not in plan
    )


def test_results_match_sql_with_broadcast_and_partition_coalescing_disabled(
    spark, awkward_dir, configure, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    queries = (
        bronze.bronze_incremental_load,
        bronze.inventory_file_scan,
        audits.duplicate_product_report,
        procurement.top_suppliers_per_category,
        procurement.alternative_suppliers,
        procurement.transactions_with_inventory,
        procurement.product_abc_classes,
        incremental.inventory_upsert,
        incremental.inventory_history,
        incremental.late_sales_restatement,
    )
    with Results(spark, awkward_dir, queries) as results:
        for query in queries:
            assert_same_rows(results[query], run_sql(SQL_BY_QUERY[query], awkward_dir))
