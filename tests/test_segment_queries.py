"""The queries that rest on a learned segmentation, on the odd tables, against brute force and each other."""

import numpy as np
import pandas as pd
import pytest

from shelflake.plans.segments import (
    CUSTOMER_CONFIG,
    SCALED_PRODUCT_COLUMNS,
    PRODUCT_CONFIG,
    SUPPLIER_CONFIG,
    SegmentationConfig,
)
from shelflake.queries import (
    bronze_sql,
    dashboard,
    gold_sql,
    incremental,
    incremental_sql,
    segments,
    silver_sql,
)
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.results import Results

FEATURES = list(PRODUCT_CONFIG.features)
MODEL_BASED_QUERIES = (
    segments.gold_product_clusters,
    segments.gold_supplier_clusters,
    segments.gold_product_cluster_summary,
    segments.product_segment_notes,
    segments.supplier_tier_summary,
    segments.cluster_centroids,
    segments.cluster_evaluation_report,
    segments.product_k_search,
    segments.supplier_k_search,
    segments.product_restart_stability,
    segments.product_segments_warm_start,
    segments.grouping_silhouette,
    segments.category_product_segments,
    segments.customer_segments,
    segments.segment_new_products,
    incremental.stream_segment_assignment,
    segments.segment_migration,
    incremental.stream_adaptive_segments,
    dashboard.kpi_top_supplier_rate,
    dashboard.kpi_target_gaps,
    dashboard.cluster_scatter_feed,
    dashboard.segment_slicer_totals,
)


@pytest.fixture(scope="module")
def results(spark, awkward_dir):
    with Results(spark, awkward_dir, MODEL_BASED_QUERIES) as results:
        yield results


@pytest.fixture(scope="module")
def products(results) -> pd.DataFrame:
    return results.pandas(segments.gold_product_clusters)


@pytest.fixture(scope="module")
def suppliers(results) -> pd.DataFrame:
    return results.pandas(segments.gold_supplier_clusters)


@pytest.fixture(
    params=[PRODUCT_CONFIG, SUPPLIER_CONFIG], ids=lambda recipe: recipe.name
)
def segmented(
    request, products, suppliers
) -> tuple[SegmentationConfig, pd.DataFrame, pd.Series]:
    """A recipe, and the features and label of each of its rows."""
    rows, label = (
        (products, "cluster_label")
        if request.param is PRODUCT_CONFIG
        else (suppliers, "supplier_tier")
    )
    return request.param, rows[list(request.param.features)], rows[label]


def assert_well_segmented(
    recipe: SegmentationConfig, rows: pd.DataFrame, labels: pd.Series
) -> None:
    points = brute_force.standardise(rows[list(recipe.features)])
    assert brute_force.nearest_centroid_accuracy(points, labels) >= 0.99
    assert (
        brute_force.inertia(points, labels)
        <= 1.02 * brute_force.best_inertia(points, 3) + 1e-9
    )
    assert (
        rows.groupby(labels)[recipe.ranked_by]
        .mean()[list(recipe.labels)]
        .is_monotonic_increasing
    )


def assert_metrics_match_brute_force(report, points: np.ndarray, labels) -> None:
    for measure in ("inertia", "silhouette", "davies_bouldin", "calinski_harabasz"):
        assert getattr(report, measure) == pytest.approx(
            getattr(brute_force, measure)(points, labels)
        )


def compute_centroid_distances(
    rows: pd.DataFrame, products: pd.DataFrame
) -> pd.DataFrame:
    """From each row to the mean of each product segment, in deviations of the products' features."""
    deviations = products[FEATURES].std(ddof=0)
    means = products.groupby("cluster_label")[FEATURES].mean() / deviations
    distances = brute_force.distances(
        (rows[FEATURES] / deviations).to_numpy(), means.to_numpy()
    )
    return pd.DataFrame(distances, index=rows.index, columns=means.index)


def assert_assigned_to_nearest_segment(
    placed: pd.DataFrame, rows: pd.DataFrame, products: pd.DataFrame
) -> None:
    assert sorted(placed.index) == sorted(rows.index)
    for key, distances in compute_centroid_distances(rows, products).iterrows():
        assert placed.inventory_value[key] == rows.inventory_value[key]
        assert placed.distance[key] == pytest.approx(distances.min(), abs=0.01)
        assert distances[placed.cluster_label[key]] == pytest.approx(
            distances.min(), abs=0.02
        )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (segments.gold_product_clusters, gold_sql.GOLD_CLEAN_ROWS),
        (segments.category_product_segments, gold_sql.GOLD_CLEAN_ROWS),
        (segments.gold_supplier_clusters, gold_sql.GOLD_SUPPLIER_PERFORMANCE),
    ],
    ids=["products", "products per category", "suppliers"],
)
def test_segmented_rows_are_the_input_rows(results, query, statement):
    source = run_sql(statement, results.data_dir)
    kept = results[query].select(
        [name for name in results[query].column_names if name in source.column_names]
    )
    assert_same_rows(kept, source.select(kept.column_names).cast(kept.schema))


def test_segments_are_as_tight_as_an_independent_fit_and_named_by_rank(segmented):
    assert_well_segmented(*segmented)


def test_the_summary_and_its_notes_describe_the_segments(results, products):
    summary = results.pandas(segments.gold_product_cluster_summary).set_index(
        "cluster_label"
    )
    notes = results.pandas(segments.product_segment_notes).set_index("cluster_label")
    means = [
        "avg_stock",
        "avg_unit_price",
        "avg_sales_volume",
        "avg_turnover_rate",
        "avg_inventory_value",
    ]
    for label, members in products.groupby("cluster_label"):
        row = summary.loc[label]
        assert (row.product_count, row.low_stock_count) == (
            len(members),
            members.low_stock.sum(),
        )
        assert row.backordered_count == (members.status == "Backordered").sum()
        assert row.low_stock_pct == pytest.approx(
            100 * members.low_stock.mean(), abs=0.005
        )
        assert list(row[means]) == pytest.approx(
            list(members[FEATURES].mean()), abs=0.005 + 1e-9
        )
        quoted = row.avg_inventory_value if label == "Premium Stock" else row.avg_stock
        assert {str(len(members)), str(round(quoted))} <= set(notes.note[label].split())
    assert list(notes.sort_values("price_rank").avg_unit_price) == sorted(
        summary.avg_unit_price, reverse=True
    )


def test_the_tier_summary_runs_from_the_best_tier_down(results, suppliers):
    summary = results.pandas(segments.supplier_tier_summary).sort_values("tier_order")
    assert list(summary.supplier_tier) == [
        "Top Supplier",
        "Average Supplier",
        "At-Risk Supplier",
    ]
    for row in summary.itertuples():
        members = suppliers[suppliers.supplier_tier == row.supplier_tier]
        means = members[
            ["supply_reliability_score", "low_stock_count", "total_sales_volume"]
        ].mean()
        assert row.suppliers == len(members)
        assert [
            row.avg_score,
            row.avg_low_stock_count,
            row.avg_sales_volume,
        ] == pytest.approx(list(means))


def test_centroids_are_the_means_of_their_members(results, segmented):
    recipe, rows, labels = segmented
    centroids = results.pandas(segments.cluster_centroids).query(
        "model == @recipe.name"
    )
    assert len(centroids) == len(recipe.labels) * len(recipe.features)
    for row in centroids.itertuples():
        values = rows[row.feature]
        members = values[labels == row.label]
        assert (row.members, row.centroid) == pytest.approx(
            (len(members), members.mean())
        )
        assert (row.overall_mean, row.overall_deviation) == pytest.approx(
            (values.mean(), values.std(ddof=0))
        )
        assert row.scaled_centroid == pytest.approx(
            (row.centroid - row.overall_mean) / row.overall_deviation
        )


def test_the_evaluation_measures_the_published_segments(results, segmented):
    recipe, rows, labels = segmented
    report = results.pandas(segments.cluster_evaluation_report).set_index("model")
    assert_metrics_match_brute_force(
        report.loc[recipe.name], brute_force.standardise(rows), labels
    )
    assert report.silhouette["overall"] == pytest.approx(
        report.silhouette[["product", "supplier"]].mean()
    )
    assert list(report.target_met) == list(report.silhouette >= 0.25)


def test_the_search_fits_and_measures_every_k(results, segmented):
    recipe, rows, _ = segmented
    points = brute_force.standardise(rows)
    trials = results.pandas(getattr(segments, f"{recipe.name}_k_search")).sort_values(
        "k"
    )
    assert list(trials.k) == [2, 3, 4, 5] and trials.inertia.is_monotonic_decreasing
    assert list(trials.is_best) == list(trials.silhouette == trials.silhouette.max())
    for trial in trials.itertuples():
        assert_metrics_match_brute_force(
            trial, points, brute_force.assign_nearest_centroid(points, trial.centres)
        )
        assert trial.inertia <= 1.05 * brute_force.best_inertia(points, trial.k)


def test_every_restart_has_converged_and_is_compared_with_the_best(results, products):
    points = brute_force.standardise(products[FEATURES])
    starts = results.pandas(segments.product_restart_stability)
    assert sorted(starts.start_no) == list(range(1, 11))
    (best,) = starts[starts.is_best].itertuples()
    assert (best.inertia, best.start_no) == min(zip(starts.inertia, starts.start_no))
    for start in starts.itertuples():
        labels = brute_force.assign_nearest_centroid(points, start.centres)
        assert (
            np.linalg.norm(
                np.vstack(start.centres)
                - brute_force.compute_cluster_centroids(points, labels)[1]
            )
            <= 0.01
        )
        assert start.inertia == pytest.approx(brute_force.inertia(points, labels))
        assert start.agreement == pytest.approx(
            (labels == brute_force.assign_nearest_centroid(points, best.centres)).mean()
        )


def test_a_warm_start_follows_lloyds_algorithm_step_by_step(results, products):
    points = brute_force.standardise(products[FEATURES])
    centres = np.array(segments.DIAGONAL_CENTRES)
    moves = []
    for _, step in (
        results.pandas(segments.product_segments_warm_start)
        .sort_values("cluster_id")
        .groupby("round_no")
    ):
        labels, means = brute_force.compute_cluster_centroids(
            points, brute_force.assign_nearest_centroid(points, centres)
        )
        assert list(step.members) == list(np.bincount(labels))
        assert step.inertia.sum() == pytest.approx(brute_force.inertia(points, labels))
        np.testing.assert_allclose(step[list(SCALED_PRODUCT_COLUMNS)], means, atol=1e-9)
        moves.append(((means - centres) ** 2).sum())
        centres = means
    assert min(moves[:-1]) > 1e-4 >= moves[-1]


def test_existing_groupings_get_their_exact_silhouette_while_rows_are_few(
    results, products
):
    points = brute_force.standardise(products[FEATURES])
    report = results.pandas(segments.grouping_silhouette).set_index("grouped_by")
    for name in segments.EXISTING_GROUPINGS:
        expected = [
            len(points),
            products[name].nunique(),
            brute_force.silhouette(points, products[name]),
        ]
        assert list(report.loc[name]) == pytest.approx(expected)


def test_each_category_is_segmented_alone_unless_it_is_too_small(results):
    categories = results.pandas(segments.category_product_segments).groupby("category")
    assert len(categories.get_group("Gifts")) == 2
    for _, members in categories:
        if len(members[FEATURES].drop_duplicates()) < 3:
            assert members.cluster_label.isna().all()
        else:
            assert_well_segmented(PRODUCT_CONFIG, members, members.cluster_label)


def test_customers_are_segmented_without_the_guest_account(results):
    sales = (
        run_sql(silver_sql.TRANSACTIONS_UNIFY_LAYOUTS, results.data_dir)
        .to_pandas()
        .groupby("customer_id")
    )
    last_purchase = sales.transaction_time.max()
    customers = (
        results.pandas(segments.customer_segments).set_index("customer_id").sort_index()
    )
    assert customers.purchases.to_dict() == sales.size().to_dict()
    assert list(customers.total_spend) == pytest.approx(list(sales.total_amount.sum()))
    assert list(customers.days_since_last) == list(
        (last_purchase.max() - last_purchase).dt.days
    )

    usual = brute_force.remove_outliers(customers, ["purchases", "total_spend"])
    assert "C-0" not in usual.index
    assert (
        list(customers.is_outlier)
        == list(~customers.index.isin(usual.index))
        == list(customers.segment.isna())
    )
    assert_well_segmented(CUSTOMER_CONFIG, usual, usual.segment.astype(int).astype(str))


def test_delivered_products_are_placed_by_the_saved_model(results, products):
    priced = silver_sql.validate_inventory_sql(
        f"SELECT *, category AS catagory FROM ({bronze_sql.INVENTORY_FILE_SCAN})"
    )
    rows = (
        run_sql(priced, results.data_dir)
        .to_pandas()
        .set_index(["file_path", "record_no"])
    )
    rows = rows.assign(
        unit_price=rows.price, inventory_value=rows.stock_quantity * rows.price
    ).dropna(subset=FEATURES)
    assert_assigned_to_nearest_segment(
        results.pandas(segments.segment_new_products).set_index(rows.index.names),
        rows,
        products,
    )


def test_changed_products_are_placed_by_their_latest_change(results, products):
    key = ["product_id", "update_id"]
    latest = (
        run_sql(incremental_sql.LATEST_UPDATES, results.data_dir)
        .to_pandas()
        .set_index(key)
    )
    assert_assigned_to_nearest_segment(
        results.pandas(incremental.stream_segment_assignment).set_index(key),
        latest,
        products,
    )


def test_migration_counts_each_changed_product_once(results, products):
    def placed(statement: str) -> pd.DataFrame:
        rows = run_sql(statement, results.data_dir).to_pandas()
        rows["label"] = compute_centroid_distances(rows, products).idxmin(axis=1)
        return (
            rows.sort_values("inventory_value")
            .groupby("product_id")[["label", "inventory_value"]]
            .last()
        )

    moves = placed(incremental_sql.LATEST_UPDATES).join(
        placed(silver_sql.SILVER_INVENTORY), rsuffix="_before"
    )
    expected = moves.fillna({"label_before": "New"}).groupby(["label_before", "label"])
    migration = (
        results.pandas(segments.segment_migration)
        .set_index(["from_label", "to_label"])
        .sort_index()
    )
    assert migration.products.to_dict() == expected.size().to_dict()
    np.testing.assert_allclose(
        migration[["value_after", "value_before"]], expected.sum()
    )
    np.testing.assert_allclose(migration.share_pct.groupby("from_label").sum(), 100)


def test_adaptive_centres_begin_at_the_saved_model_and_keep_their_order(
    results, products
):
    trace = results.pandas(incremental.stream_adaptive_segments).pivot(
        index="step_no", columns="cluster_label"
    )
    assert (
        trace.products.loc[0].to_dict()
        == products.cluster_label.value_counts().to_dict()
    )
    assert (
        list(trace.index) == list(range(len(trace)))
        and (trace.drift.iloc[-1] > 0).all()
    )
    assert (
        np.diff(trace.inventory_value[list(PRODUCT_CONFIG.labels)], axis=1) > 0
    ).all()


def test_the_top_supplier_rate_counts_a_supplier_once_in_each_category_and_once_overall(
    results, products, suppliers
):
    top = set(suppliers.supplier_name[suppliers.supplier_tier == "Top Supplier"])
    supplying = {
        None: set(products.supplier_name),
        **products.groupby("category").supplier_name.agg(set),
    }
    rates = results.pandas(dashboard.kpi_top_supplier_rate)
    assert len(rates) == len(supplying)
    for category, *figures in rates.itertuples(index=False):
        everyone = len(supplying[category])
        best = len(supplying[category] & top)
        assert figures == [
            everyone,
            best,
            pytest.approx(100 * best / everyone),
            10 * best > 3 * everyone,
        ]


def test_the_scorecard_sets_each_figure_against_its_target(
    results, products, suppliers
):
    low = 100 * products.low_stock.mean()
    active = 100 * (products.status == "Active").mean()
    turnover = products.inventory_turnover_rate.mean()
    top = 100 * (suppliers.supplier_tier == "Top Supplier").mean()
    scorecard = {
        kpi: figures
        for kpi, *figures in results.pandas(dashboard.kpi_target_gaps).itertuples(
            index=False
        )
    }
    assert scorecard == {
        "Low Stock Ratio": [
            pytest.approx(low),
            20,
            "%",
            pytest.approx(low - 20),
            low < 20,
        ],
        "Active Product %": [
            pytest.approx(active),
            70,
            "%",
            pytest.approx(active - 70),
            active > 70,
        ],
        "Avg Turnover Rate": [
            pytest.approx(turnover),
            50,
            "x",
            pytest.approx(turnover - 50),
            turnover >= 50,
        ],
        "Supplier Top Tier": [
            pytest.approx(top),
            30,
            "%",
            pytest.approx(top - 30),
            top > 30,
        ],
    }


def test_the_scatter_feed_merges_points_but_loses_no_product(results, products):
    point = ["category", "cluster_label", "sales_volume", "stock_quantity"]
    feed = results.pandas(dashboard.cluster_scatter_feed).set_index(point)
    assert feed.products.to_dict() == products.groupby(point).size().to_dict()
    assert (
        feed.low_stock_products.to_dict()
        == products.groupby(point).low_stock.sum().to_dict()
    )


def test_segment_slicer_totals_equal_the_measures_of_the_chosen_rows(results, products):
    totals = results.pandas(dashboard.segment_slicer_totals)
    assert (
        len(totals)
        == products.groupby(["cluster_label", "category"]).ngroups
        + products.category.nunique()
        + 3
        + 1
    )
    for label, category, *figures in totals.itertuples(index=False):
        rows = products if label is None else products[products.cluster_label == label]
        rows = rows if category is None else rows[rows.category == category]
        sums = [len(rows), rows.inventory_value.sum(), rows.sales_volume.sum()]
        shares = [100 * rows.low_stock.mean(), 100 * (rows.status == "Active").mean()]
        assert figures == pytest.approx(
            [*sums, rows.inventory_turnover_rate.mean(), *shares]
        )
