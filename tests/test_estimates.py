"""Accuracy tests for sketches, sampled silhouettes and sampled k-means initialisation on tables large enough to need them."""

import numpy as np
import pandas as pd
import pytest

from shelflake.plans.gold_rows import OUTLIER_COLUMNS
from shelflake.plans.inventory import NUMERIC_COLUMNS
from shelflake.plans.segments import PRODUCT_CONFIG
from shelflake.queries import (
    audits,
    dashboard,
    dashboard_sql,
    gold_sql,
    segments,
    silver,
    silver_sql,
)
from tests import brute_force
from tests.compare import run_sql
from tests.results import Results

APPROXIMATE_QUERIES = (
    silver.approx_category_summary,
    audits.approx_outlier_bounds,
    audits.outlier_trim_until_stable,
    dashboard.approx_distinct_reach,
)


@pytest.fixture(scope="module", params=["medium", "awkward"])
def results(request, spark):
    with Results(
        spark, request.getfixturevalue(f"{request.param}_dir"), APPROXIMATE_QUERIES
    ) as results:
        yield results


@pytest.fixture(scope="module")
def distinct_rows(results) -> pd.DataFrame:
    return run_sql(
        f"SELECT DISTINCT * FROM ({gold_sql.GOLD_TYPED_ROWS})", results.data_dir
    ).to_pandas()


def test_category_summary_has_exact_aggregates_and_quartiles_within_tolerance(results):
    categories = (
        run_sql(silver_sql.SILVER_INVENTORY, results.data_dir)
        .to_pandas()
        .groupby("catagory")
    )
    summary_pdf = results.pandas(silver.approx_category_summary)
    assert len(summary_pdf) == categories.ngroups * len(NUMERIC_COLUMNS)
    for row in summary_pdf.itertuples():
        values = categories.get_group(row.category)[row.column_name]
        exact_stats = [len(values), values.mean(), values.min(), values.max()]
        assert [
            row.value_count,
            row.mean_value,
            row.min_value,
            row.max_value,
        ] == pytest.approx(exact_stats)
        for probability, estimate in {
            0.25: row.q1,
            0.5: row.median_value,
            0.75: row.q3,
        }.items():
            assert brute_force.is_near_quantile(estimate, values, probability)


def test_approx_iqr_bounds_report_exact_removed_row_counts(results, distinct_rows):
    steps_pdf = results.pandas(audits.approx_outlier_bounds).sort_values("step_no")
    remaining_pdf = distinct_rows
    assert tuple(steps_pdf.column_name) == OUTLIER_COLUMNS
    for step in steps_pdf.itertuples():
        values = remaining_pdf[step.column_name]
        iqr_margin = 1.5 * (step.q3 - step.q1)
        assert brute_force.is_near_quantile(step.q1, values, 0.25)
        assert brute_force.is_near_quantile(step.q3, values, 0.75)
        assert (step.lower_bound, step.upper_bound) == (
            step.q1 - iqr_margin,
            step.q3 + iqr_margin,
        )
        remaining_pdf = remaining_pdf[
            values.between(step.lower_bound - 1e-9, step.upper_bound + 1e-9)
        ]
        assert (step.rows_in, step.rows_removed) == (
            len(values),
            len(values) - len(remaining_pdf),
        )


def test_outlier_trimming_stops_after_first_iteration_with_no_removals(
    results, distinct_rows
):
    expected, remaining_pdf = [], distinct_rows
    while not expected or expected[-1][2]:
        rows_in = len(remaining_pdf)
        remaining_pdf = brute_force.remove_outliers(remaining_pdf, OUTLIER_COLUMNS)
        expected.append(
            [
                len(expected) + 1,
                rows_in,
                rows_in - len(remaining_pdf),
                len(remaining_pdf),
                remaining_pdf.inventory_value.sum(),
            ]
        )
    assert len(expected) > 2
    np.testing.assert_allclose(
        results.pandas(audits.outlier_trim_until_stable).sort_values("round_no"),
        expected,
    )


def test_approx_distinct_counts_are_within_tolerance_and_deduplicate_ids_across_months(
    results,
):
    exact_table = run_sql(dashboard_sql.EXACT_DISTINCT_REACH, results.data_dir)
    expected, estimated = (
        {
            (category, period): counts
            for category, period, *counts in table.to_pandas().itertuples(index=False)
        }
        for table in (exact_table, results[dashboard.approx_distinct_reach])
    )
    assert estimated.keys() == expected.keys()
    for key, (transaction_count, *distinct_counts) in expected.items():
        assert estimated[key] == [
            transaction_count,
            *(pytest.approx(count, rel=0.03) for count in distinct_counts),
        ]


def test_sampled_initialisation_is_near_optimal_and_silhouette_is_within_tolerance(
    spark, medium_dir
):
    clean_pdf = run_sql(gold_sql.GOLD_CLEAN_ROWS, medium_dir).to_pandas()
    points = brute_force.standardise(clean_pdf[list(PRODUCT_CONFIG.features)])
    trials = segments.product_k_search(spark, medium_dir).collect()
    assert [trial.points for trial in trials] == [len(points)] * 4
    for trial in trials:
        labels = brute_force.assign_nearest_centroid(points, trial.centres)
        assert brute_force.nearest_centroid_accuracy(points, labels) >= 0.99
        assert brute_force.inertia(points, labels) <= 1.01 * brute_force.best_inertia(
            points, trial.k
        )
        assert trial.silhouette == pytest.approx(
            brute_force.silhouette(points, labels), abs=0.012
        )
