"""Unit tests for the business rules, using small inputs and hand-computed expected results."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import randn

from shelflake import schemas
from shelflake.operators.scaling import Scaling
from shelflake.plans import (
    dashboard,
    gold_rows,
    inventory,
    kpi_tables,
    procurement,
    segment_drift,
    transactions,
)
from shelflake.plans.kpi_tables import SCORE_COLUMN
from shelflake.queries.segments import feature_drift_report
from tests.rows import (
    at,
    make_inventory_update,
    frame,
    make_transaction,
    stock,
    write_tables,
)


@pytest.fixture
def typed(spark):
    """Return a function that converts raw inventory rows to a typed gold DataFrame."""
    return lambda rows: gold_rows.build_typed_rows(
        inventory.get_valid_rows(frame(spark, rows, schemas.INVENTORY_RAW_SCHEMA))
    )


def test_silver_rejects_rows_by_first_failed_rule_and_keeps_price_format_variants(
    spark,
):
    valid_rows = [
        stock(),
        stock(unit_price="2.5"),
        stock(stock_quantity=0, unit_price="$0"),
        stock(stock_quantity=5),
    ]
    invalid_rows = {
        "duplicate": stock(),
        "missing_value": stock(inventory_turnover_rate=math.nan, unit_price="ask"),
        "unreadable_price": stock(unit_price="$1,249.00", stock_quantity=-1),
        "negative_stock": stock(unit_price="-$1", stock_quantity=-1),
        "negative_price": stock(unit_price="-$0.01"),
    }
    raw_df = frame(
        spark, [*valid_rows, *invalid_rows.values()], schemas.INVENTORY_RAW_SCHEMA
    )
    valid_df = inventory.silver_rows(raw_df).select("inventory_value", "low_stock")
    assert sorted(valid_df.collect()) == [
        (0, True),
        (12.5, False),
        (25, False),
        (25, False),
    ]
    rejected_df = inventory.get_rejected_rows(raw_df).select("reason", "unit_price")
    assert sorted(rejected_df.collect()) == sorted(
        (reason, row["unit_price"]) for reason, row in invalid_rows.items()
    )


def test_turnover_categories_include_upper_bound(typed):
    expected = {
        -1.0: "nan",
        0.0: "nan",
        0.1: "Low",
        3.0: "Low",
        6.0: "Medium",
        100.0: "High",
        100.1: "nan",
    }
    df = typed([stock(inventory_turnover_rate=rate) for rate in expected])
    assert (
        dict(df.select("inventory_turnover_rate", "turnover_category").collect())
        == expected
    )


def test_kpis_skip_null_keys_and_values_and_avoid_division_by_zero(spark):
    rows = [
        {"category": None, "stock_quantity": 5, "unit_price": 1.0},
        {"category": "Sold out", "stock_quantity": 0, "unit_price": 2.66},
        {"category": "Sold out", "stock_quantity": 0, "unit_price": 2.67},
        {"category": "Sold out"},
        {"category": "Unknown"},
    ]
    kpi_df = kpi_tables.category_kpi(frame(spark, rows, schemas.GOLD_ROWS))
    metrics_df = kpi_df.select(
        "category",
        "total_products",
        "total_stock",
        "avg_unit_price",
        "revenue_per_unit_avg",
    )
    assert sorted(metrics_df.collect()) == [
        ("Sold out", 3, 0, 2.66, None),
        ("Unknown", 1, 0, None, None),
    ]


def test_supplier_score_weights_sales_turnover_and_availability(typed):
    rows = [
        stock(
            supplier_name="Seller",
            sales_volume=800,
            inventory_turnover_rate=10.0,
            stock_quantity=1,
        ),
        stock(supplier_name="Turner", sales_volume=0, inventory_turnover_rate=50.0),
        stock(
            supplier_name="On a tie", sales_volume=200, inventory_turnover_rate=10.06
        ),
    ]
    assert dict(kpi_tables.supplier_scores(typed(rows)).collect()) == {
        "Seller": 40,
        "Turner": 60,
        "On a tie": 40.04,
    }


def test_suppliers_with_identical_metrics_score_50_and_rank_by_name(typed):
    top_df = procurement.top_suppliers(
        typed([stock(supplier_name=name) for name in ("b", "Z", "é", "a")]), n=3
    )
    assert top_df.select("score_rank", "supplier_name", SCORE_COLUMN).collect() == [
        (1, "Z", 50),
        (2, "a", 50),
        (3, "b", 50),
    ]


def test_alternative_suppliers_exclude_current_supplier(spark, typed):
    rows = [
        stock(supplier_name=name, stock_quantity=units)
        for name, units in [("Best", 1), ("Best", 9), ("Next", 9)]
    ]
    rows.append(stock(product_name="Saffron", supplier_name="Next", stock_quantity=0))
    scores_df = spark.sql(
        f"VALUES ('Best', 90D), ('Next', 20D) AS scores (supplier_name, {SCORE_COLUMN})"
    )
    assert sorted(
        procurement.find_alternative_suppliers(typed(rows), scores_df).collect()
    ) == [
        ("Oat Milk", "Best", 1, 90, 1, "Next", 20),
        ("Saffron", "Next", 1, 20, 0, None, None),
    ]


def test_amber_band_bounds_are_inclusive(typed):
    rows = [
        stock(catagory=f"{low_count} of 5", stock_quantity=0 if i < low_count else 9)
        for low_count in range(4)
        for i in range(5)
    ]
    bands = {
        row.category: (row.band, row.target_met)
        for row in dashboard.low_stock_alert(typed(rows)).collect()
    }
    expected_amber = dict.fromkeys(["1 of 5", "2 of 5", None], ("amber", False))
    assert bands == {
        "0 of 5": ("green", True),
        "3 of 5": ("red", False),
        **expected_amber,
    }


def test_scatter_feed_filters_by_segment_and_category(typed):
    df = typed(
        [
            stock(catagory=category, product_name=label)
            for category in "ab"
            for label in "xy"
        ]
    )
    feed_df = dashboard.scatter_feed(
        df.withColumnRenamed("product_name", "cluster_label"), ["x"], ["b", "c"]
    )
    assert feed_df.collect() == [("b", "x", 40, 10, 1, 0)]


def test_total_amount_has_one_cent_tolerance(spark):
    expected = {
        "4.48": "inconsistent",
        "4.49": "kept",
        "4.51": "kept",
        "4.5101": "inconsistent",
        "void": "unreadable",
    }
    exports_df = frame(
        spark,
        [make_transaction(discount="0.1", total_amount=total) for total in expected],
        schemas.TILL_EXPORT_SCHEMA,
    )
    assert (
        dict(
            transactions.validate_exports(exports_df)
            .select("total_amount", "outcome")
            .collect()
        )
        == expected
    )


def test_product_crossing_revenue_threshold_gets_higher_abc_class(spark):
    revenues = {"a": 79.9, "b": 0.1, "c": 0.1, "d": 14.9, "e": 5.0, None: 500.0}
    rows = [
        {"product_id": product_id, "total_amount": revenue}
        for product_id, revenue in revenues.items()
    ]
    abc_df = procurement.assign_abc_classes(
        frame(spark, rows, schemas.SILVER_TRANSACTIONS)
    ).orderBy("revenue_rank")
    assert [row.product_id + row.abc_class for row in abc_df.collect()] == [
        "aA",
        "dA",
        "eB",
        "bC",
        "cC",
    ]


def test_scd2_history_has_no_gaps_and_skips_zero_duration_and_invalid_updates(spark):
    silver_df = inventory.silver_rows(
        frame(spark, [stock()], schemas.INVENTORY_RAW_SCHEMA)
    )
    updates = [
        make_inventory_update(7, 30),
        make_inventory_update(8, 10),
        make_inventory_update(9, 10),
        make_inventory_update(10, 20, unit_price="ask"),
    ]
    history_df = inventory.build_scd2_history(
        silver_df, frame(spark, updates, schemas.INVENTORY_UPDATES_SCHEMA)
    ).orderBy("valid_from")
    versions = [
        (row["update_id"], row["valid_from"], row["valid_to"])
        for row in history_df.toArrow().to_pylist()
    ]
    assert versions == [
        (None, None, at(minutes=10)),
        (9, at(minutes=10), at(minutes=30)),
        (7, at(minutes=30), None),
    ]


def test_only_drifted_feature_is_flagged_for_refit(spark):
    training_df = spark.range(4_000).select(
        randn(1).alias("same"), randn(2).alias("moved")
    )
    current_df = spark.range(4_000).select(
        randn(30).alias("same"), (randn(40) + 1).alias("moved")
    )
    report_df = segment_drift.compute_feature_drift(
        training_df, current_df, Scaling.fit(training_df, ["same", "moved"])
    )
    assert sorted(
        report_df.select("feature", F.round("mean_shift"), "drift").collect()
    ) == [
        ("moved", 1, "refit"),
        ("same", 0, "stable"),
    ]


@pytest.mark.parametrize(
    ("raised", "expected"), [((), "stable"), ((0,), "refit"), ((0, 1), "refit")]
)
def test_prices_far_outside_outlier_bounds_are_flagged_for_refit(
    spark, tmp_path, raised, expected
):
    def make_product_fields(index: int, price_factor: int) -> dict:
        return {
            "product_id": f"P-{index}",
            "unit_price": str(price_factor * (1 + index % 7)),
        }

    inventory_rows = [stock(**make_product_fields(i, 1)) for i in range(140)]
    updates = [
        make_inventory_update(
            i, 0, **make_product_fields(i, 100 if i % 2 in raised else 1)
        )
        for i in range(70)
    ]
    report_df = feature_drift_report(
        spark,
        write_tables(tmp_path, inventory_raw=inventory_rows, inventory_updates=updates),
    )
    assert report_df.filter("feature = 'unit_price'").select(
        "current_rows", "drift"
    ).first() == (70, expected)


def test_one_cent_tolerance_applies_to_large_totals(spark):
    expected = {
        "20000000.01": "kept",
        "19999999.99": "kept",
        "20000000.02": "inconsistent",
    }
    rows = [
        make_transaction(quantity="1", unit_price="20000000.00", total_amount=total)
        for total in expected
    ]
    validated_df = transactions.with_validation_outcome(
        frame(spark, rows, schemas.TILL_EXPORT_SCHEMA)
    )
    assert dict(validated_df.select("total_amount", "outcome").collect()) == expected


def test_total_inventory_value_preserves_price_precision_beyond_nine_decimals(typed):
    df = typed([stock(unit_price="0.3333333333333", stock_quantity=3_000_000_000)])
    assert kpi_tables.category_kpi(df).first().total_inventory_value == pytest.approx(
        999_999_999.9999, abs=1e-6
    )


def test_mean_turnover_equal_to_target_is_healthy(typed):
    df = typed(
        [
            stock(inventory_turnover_rate=rate)
            for rate in (50.3, 49.9, 49.8)
            for _ in range(7)
        ]
    ).coalesce(1)
    assert set(
        dashboard.turnover_status(df)
        .select("avg_turnover", "turnover_status")
        .collect()
    ) == {(50, "Sehat")}


def test_reliability_scores_across_full_range_of_each_measure(spark):
    # Maps (sales, turnover, low-stock percentage) to the score a procurement team expects.
    expected = {
        (703, 63.09, 36.36): 77.68,
        (179, 89.5, 0.0): 66.02,
        (291, 41.2, 40.0): 45.65,
        (233, 57.5, 75.0): 36.79,
        (30, 100.0, 100.0): 30.53,
        (21, 91.0, 100.0): 27.22,
        (34, 3.0, 100.0): 0.76,
    }
    schema = "total_sales_volume long, avg_turnover_rate double, low_stock_pct double"
    suppliers_df = frame(
        spark,
        [dict(zip(kpi_tables.SCORE_MEASURES, measures)) for measures in expected],
        schema,
    )
    assert {
        tuple(row[:3]): row[SCORE_COLUMN]
        for row in kpi_tables.with_reliability_score(suppliers_df).collect()
    } == expected
