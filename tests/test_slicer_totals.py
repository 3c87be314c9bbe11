"""Test that slicer totals match a plain cube at lower cost. All products and suppliers are synthetic."""

import random
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from shelflake.functions.columns import alias_columns
from shelflake.plans.dashboard import SLICERS, slicer_totals
from shelflake.schemas import GOLD_ROWS
from tests.compare import assert_same_rows
from tests.rows import frame


def build_reference_cube(df: DataFrame) -> DataFrame:
    measures = {
        "products": "count(*)",
        "suppliers": "count(DISTINCT supplier_name)",
        "total_inventory_value": "sum(inventory_value)",
        "total_sales_volume": "sum(sales_volume)",
        "avg_turnover": "avg(inventory_turnover_rate)",
        "low_stock_pct": "100D * count_if(low_stock) / count(*)",
        "active_pct": "100D * count_if(status = 'Active') / count(*)",
    }
    cube_df = df.cube(*SLICERS).agg(
        *alias_columns(unsliced="int(grouping_id())", **measures)
    )
    return cube_df.select("unsliced", *SLICERS, *measures)


def iter_aggregate_group_counts(node) -> Iterator[int]:
    """Yield the number of groups output by each aggregate node in an executed plan."""
    if "Aggregate" in node.nodeName():
        yield node.longMetric("numOutputRows").value()
    for i in range(node.children().size()):
        yield from iter_aggregate_group_counts(node.children().apply(i))


@pytest.mark.parametrize("suppliers", [1, 401, 4_000])
def test_aggregations_output_at_most_two_groups_per_product(
    spark, configure, suppliers
):
    configure("spark.sql.adaptive.enabled", False)
    num_products = 4_000
    df = spark.range(num_products, numPartitions=2).selectExpr(
        f"concat('Farm ', id % {suppliers}) AS supplier_name",
        "concat('Aisle ', id % 5) AS category",
        "concat('2026-0', 1 + id % 7) AS month",
        "if(id % 2 = 0, 'High Risk', 'Safe') AS inventory_risk",
        "elt(int(1 + id % 3), 'Low', 'Medium', 'High') AS turnover_category",
        "id / 4 AS inventory_value",
        "id % 90 AS sales_volume",
        "double(id % 11) AS inventory_turnover_rate",
        "id % 2 = 0 AS low_stock",
        "if(id % 4 = 0, 'Active', 'Backordered') AS status",
    )
    totals_df = slicer_totals(df)
    assert len(totals_df.collect()) == 6 * 8 * 3 * 4
    assert (
        suppliers
        <= max(
            iter_aggregate_group_counts(totals_df._jdf.queryExecution().executedPlan())
        )
        <= 2 * num_products
    )
    assert_same_rows(totals_df, build_reference_cube(df))


def test_distinct_supplier_count_is_exact_with_nulls_duplicates_and_ambiguous_keys(
    spark,
):
    # These synthetic strings mimic parts of an encoded key, or collide when concatenated.
    edge_case_values = [None, "", "*", "-", "a", "A", "aa", "1:a", "0:", "é"]
    rng = random.Random(7)
    products = [
        {name: rng.choice(edge_case_values) for name in ("supplier_name", *SLICERS)}
        | {
            "inventory_value": i / 4,
            "sales_volume": i % 90,
            "inventory_turnover_rate": float(i % 11),
            "low_stock": i % 2 == 0,
            "status": rng.choice(["Active", "active", "Backordered"]),
        }
        for i in range(400)
    ]
    df = frame(spark, products + products[:50], GOLD_ROWS)
    assert_same_rows(slicer_totals(df), build_reference_cube(df))


def test_empty_input_returns_no_totals(spark):
    assert slicer_totals(frame(spark, [], GOLD_ROWS)).collect() == []
