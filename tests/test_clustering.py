"""Tests for k-means and cluster quality metrics on synthetic data, checked against brute-force implementations."""

import math
from dataclasses import astuple
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelflake.functions.geometry import distances_to_fixed_centres, argmin_distance
from shelflake.jobs.scoring import write_fit_report
from shelflake.operators import cluster_quality, kernels, kmeans
from shelflake.operators.scaling import GroupScaler, Points, Scaling
from shelflake.plans import segments
from shelflake.plans.segmentation import (
    CANDIDATE_K_VALUES,
    SegmentationConfig,
    Segmentation,
    SegmentModel,
    TooFewPointsError,
)
from tests import brute_force
from tests.compare import assert_same_rows
from tests.results import findings
from tests.rows import RUN_TIME, frame

PARCEL_SIZE_RECIPE = SegmentationConfig(
    "parcel", features=("x", "y"), ranked_by="x", labels=("small", "medium", "large")
)


def make_blobs(
    sizes: tuple[int, ...], spread: float = 1.0, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate Gaussian blobs ordered along the x-axis and return the points with their cluster IDs."""
    cluster_ids = np.repeat(np.arange(len(sizes)), sizes)
    centres = np.column_stack([10.0 * cluster_ids, 10.0 * (cluster_ids % 2)])
    return (
        centres + np.random.default_rng(seed).normal(0, spread, centres.shape),
        cluster_ids,
    )


def rows_of(spark, values, **extra_columns):
    x, y = np.asarray(values, dtype=float).T
    return spark.createDataFrame(pa.table({"x": x, "y": y, **extra_columns}))


def compute_cluster_metrics(
    spark, values, labels
) -> tuple[cluster_quality.SeparationMetrics, cluster_quality.SilhouetteEstimate]:
    df = rows_of(spark, values, label=labels)
    points = Points.of(
        df, Scaling.fit(df, PARCEL_SIZE_RECIPE.features), carry=["label"]
    )
    label_columns = {"given": col("label")}
    return (
        cluster_quality.separation(points, label_columns)["given"],
        cluster_quality.estimate_silhouettes(points, label_columns)["given"],
    )


@pytest.fixture(scope="module")
def fitted(spark) -> Segmentation:
    values, _ = make_blobs((6_000, 3_000, 500))
    invalid_df = frame(
        spark,
        [{"x": 1.0}, {"x": math.nan, "y": 1.0}, {"x": 1.0, "y": math.inf}],
        "x double, y double",
    )
    return Segmentation(
        rows_of(spark, values).union(invalid_df),
        PARCEL_SIZE_RECIPE,
        also_try=CANDIDATE_K_VALUES,
    )


def test_scaling_uses_population_stddev_and_maps_constant_features_to_zero(spark):
    df = rows_of(spark, [(1, 0.1), (3, 0.1)] * 3)
    assert set(
        Scaling.fit(df, PARCEL_SIZE_RECIPE.features)
        .apply(df)
        .select("z_x", "z_y")
        .collect()
    ) == {(-1, 0), (1, 0)}


def test_reloaded_model_assigns_holdout_points_to_true_clusters(
    spark, fitted, tmp_path
):
    fitted.model.save(spark, str(tmp_path))
    values, cluster_ids = make_blobs((200, 200, 200), seed=1)
    holdout_df = rows_of(
        spark, values, truth=np.array(PARCEL_SIZE_RECIPE.labels)[cluster_ids]
    )
    assigned_df = SegmentModel.load(spark, str(tmp_path)).assign(holdout_df)
    assert assigned_df.where("cluster_label = truth").count() == len(values)
    assert_same_rows(assigned_df, fitted.model.assign(holdout_df))


def test_rows_with_null_or_non_finite_features_are_dropped_and_counted(fitted):
    assert (fitted.rows_dropped(), fitted.assigned().count(), fitted.model.members) == (
        3,
        9_500,
        (6_000, 3_000, 500),
    )


def test_fit_report_includes_dropped_row_count_and_silhouette_against_target(
    spark, fitted, tmp_path
):
    write_fit_report(fitted, str(tmp_path), RUN_TIME)
    run_log = findings(spark, tmp_path)
    values, cluster_ids = make_blobs((6_000, 3_000, 500))
    exact_silhouette = brute_force.silhouette(
        brute_force.standardise(values), cluster_ids
    )
    assert float(run_log["parcel.silhouette"]) == pytest.approx(
        exact_silhouette, abs=0.02
    )
    expected = {
        "rows_without_features": "3",
        "silhouette_target": "0.25",
        "target_met": "True",
        "converged": "True",
    }
    assert {key: run_log[f"parcel.{key}"] for key in expected} == expected


def test_fit_reports_non_convergence_at_max_iterations(spark, monkeypatch, caplog):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    assert not Segmentation(
        rows_of(spark, make_blobs((500,))[0]), PARCEL_SIZE_RECIPE
    ).published.has_converged
    assert "have not converged" in caplog.text


def test_initialisation_with_high_initial_inertia_runs_to_convergence(spark):
    df = rows_of(
        spark, [(x, 0) for x in range(100)] + [(x, 0) for x in range(200, 230)]
    )
    points = Points.of(df, Scaling.fit(df, PARCEL_SIZE_RECIPE.features))
    local_optimum_init = kmeans.Initialisation(np.outer([-0.5, 1.6, 1.8], [1, 0]), 1)
    slow_init = kmeans.Initialisation(np.outer([-1.17, -1.14, -1.11], [1, 0]), 2)
    best_fit = kmeans.KMeansSearch(
        points.frame, points.axes, [local_optimum_init, slow_init]
    ).best(3)
    assert best_fit.start.number == 2 and best_fit.has_converged


def test_search_returns_once_requested_k_converges_and_resumes_for_slower_k(spark):
    df = rows_of(spark, [(x, 0) for x in range(200)])
    points = Points.of(df, Scaling.fit(df, PARCEL_SIZE_RECIPE.features))
    fast_init, slow_init = (
        kmeans.Initialisation(np.outer(x_coords, [1, 0]))
        for x_coords in ([-1, 1], [-1.7, -1.65, -1.6])
    )
    standalone_passes = list(
        kmeans.run_lloyd_passes(points.frame, points.axes, [slow_init], kmeans.strides)
    )
    with patch.object(kmeans, "_assign", wraps=kmeans._assign) as assign_spy:
        search = kmeans.KMeansSearch(points.frame, points.axes, [fast_init, slow_init])
        assert search.best(2).has_converged and assign_spy.call_count == 2
        assert (
            search.best(3).has_converged
            and assign_spy.call_count == len(standalone_passes) > 2
        )


def test_fit_separation_metrics_match_those_recomputed_from_labels(fitted):
    label_columns = {
        k: argmin_distance(distances_to_fixed_centres(fitted.points.axes, fit.centres))
        for k, fit in fitted.fits.items()
    }
    for k, expected in cluster_quality.separation(fitted.points, label_columns).items():
        assert astuple(fitted.quality[k].separation) == pytest.approx(
            astuple(expected), rel=1e-9
        )


def test_accelerated_steps_reduce_iterations_and_never_increase_inertia(spark):
    df = rows_of(spark, [(x, 0) for x in range(2_000)])
    points = Points.of(df, Scaling.fit(df, PARCEL_SIZE_RECIPE.features))
    slow_inits = [kmeans.Initialisation(np.outer(np.linspace(-1.7, -1.6, 5), [1, 0]))]
    baseline_fits = [
        fit for (fit,) in kmeans.run_lloyd_passes(points.frame, points.axes, slow_inits)
    ]
    accelerated_fits = [
        fit
        for (fit,) in kmeans.run_lloyd_passes(
            points.frame, points.axes, slow_inits, kmeans.strides
        )
    ]
    inertias = [fit.inertia for fit in accelerated_fits]
    assert inertias == sorted(inertias, reverse=True)
    assert (
        accelerated_fits[-1].has_converged
        and len(accelerated_fits) <= len(baseline_fits) / 2
    )
    assert inertias[-1] == pytest.approx(baseline_fits[-1].inertia, rel=0.01)


def test_equidistant_point_is_assigned_only_to_first_centre():
    points = np.array([[0.0], [1.0], [2.0]])
    totals = kernels.sum_cluster_moments(
        points,
        kernels.compute_point_moments(points, np.ones(3)),
        np.array([[2.0], [0.0], [0.0]]),
    )
    assert totals[:, 0].tolist() == [2, 1, 0]


def test_k_search_selects_true_cluster_count(fitted):
    assert {row.k: row.is_best for row in fitted.k_search().collect()} == {
        2: False,
        3: True,
        4: False,
        5: False,
    }


def test_model_is_independent_of_row_order_and_other_candidate_k_values(spark):
    values, _ = make_blobs((9_000,))
    baseline = Segmentation(rows_of(spark, values), PARCEL_SIZE_RECIPE)
    reordered = Segmentation(
        rows_of(spark, values[::-1]).repartition(5),
        PARCEL_SIZE_RECIPE,
        also_try=CANDIDATE_K_VALUES,
    )
    np.testing.assert_allclose(
        reordered.model.centres, baseline.model.centres, atol=1e-9
    )


@pytest.mark.parametrize(
    "odd_rows",
    [[(9_000.0, 9_000.0)], [(4.0, 4.0)] * 10_000],
    ids=["giant", "hot point"],
)
def test_fit_is_near_optimal_with_extreme_outlier_or_heavily_duplicated_point(
    spark, odd_rows
):
    values = np.vstack([make_blobs((12_000, 8_000), spread=3)[0], odd_rows])
    assigned_pdf = (
        Segmentation(rows_of(spark, values), PARCEL_SIZE_RECIPE)
        .assigned()
        .toArrow()
        .to_pandas()
    )
    points = brute_force.standardise(assigned_pdf[["x", "y"]])
    assert brute_force.inertia(
        points, assigned_pdf.cluster_label
    ) <= 1.002 * brute_force.best_inertia(points, 3)


def test_fit_requires_at_least_k_distinct_points(spark):
    segmentation = Segmentation(
        rows_of(spark, [(1, 5)] * 900 + [(2, 5), (3, 5)]),
        PARCEL_SIZE_RECIPE,
        also_try=CANDIDATE_K_VALUES,
    )
    assert segmentation.model.members == (900, 1, 1)
    assert [row.k for row in segmentation.k_search().collect()] == [2]
    with pytest.raises(
        TooFewPointsError,
        match="3 parcel segments need at least 3 distinct points, not 2",
    ):
        Segmentation(
            rows_of(spark, [(1, 5), (2, 5)] * 50), PARCEL_SIZE_RECIPE
        ).assigned()


def test_empty_cluster_keeps_its_centre(spark):
    df = rows_of(spark, [(0, 0), (2, 0)])
    points = Points.of(df, Scaling.fit(df, PARCEL_SIZE_RECIPE.features))
    *_, (fit,) = kmeans.run_lloyd_passes(
        points.frame,
        points.axes,
        [kmeans.Initialisation(np.array([[0.5, 0.0], [9.0, 9.0]]))],
    )
    assert (fit.members.tolist(), fit.means.tolist(), fit.inertia) == (
        [2, 0],
        [[0, 0], [9, 9]],
        2,
    )


def test_fit_per_group_is_near_optimal_across_group_sizes(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SAMPLE_POINTS", 300)
    monkeypatch.setattr(kmeans, "POINTS_PER_ROW", 100)
    sizes_by_group = {
        "large": (2_000, 900, 100),
        "also large": (400, 400, 400),
        "small": (9, 9, 9),
        "too small": (1, 1),
    }
    groups = {
        name: make_blobs(blob_sizes, spread=2)[0]
        for name, blob_sizes in sizes_by_group.items()
    }
    df = rows_of(
        spark,
        np.vstack(list(groups.values())),
        shelf=[name for name in groups for _ in groups[name]],
    )
    points = Points.of(
        df, GroupScaler(df, "shelf", PARCEL_SIZE_RECIPE.features), carry=["shelf"]
    )
    fits_df = kmeans.fit_per_group(points, "shelf", 3, order_axis=0)
    centres_by_group = dict(fits_df.where("converged").drop("converged").collect())

    assert set(centres_by_group) == set(groups) - {"too small"}
    for name, centres in centres_by_group.items():
        scaled = brute_force.standardise(groups[name])
        labels = brute_force.assign_nearest_centroid(scaled, centres)
        assert centres == sorted(centres)
        assert brute_force.inertia(scaled, labels) <= 1.002 * brute_force.best_inertia(
            scaled, 3
        )


def test_metrics_are_exact_on_small_table_with_duplicates_and_singleton_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(cluster_quality, "RIVALS_PER_BLOCK", 2)
    values, labels = (
        np.concatenate([array, array[[0] * 60]])
        for array in make_blobs((80, 40, 9, 2, 1), spread=4)
    )
    separation, silhouette = compute_cluster_metrics(spark, values, labels)
    points = brute_force.standardise(values)
    assert (
        separation.points,
        separation.k,
        silhouette.k,
        silhouette.standard_error,
    ) == (192, 5, 5, 0)
    assert separation.inertia == pytest.approx(brute_force.inertia(points, labels))
    assert separation.calinski_harabasz == pytest.approx(
        brute_force.calinski_harabasz(points, labels)
    )
    assert separation.davies_bouldin == pytest.approx(
        brute_force.davies_bouldin(points, labels)
    )
    assert silhouette.value == pytest.approx(brute_force.silhouette(points, labels))


def test_silhouette_sample_grows_to_meet_error_target_and_accounts_for_tiny_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(cluster_quality, "FIRST_PROBES", 50)
    values, labels = make_blobs((14_000, 11_000), spread=3)
    labels[np.linalg.norm(values, axis=1).argmin()] = 2
    _, silhouette = compute_cluster_metrics(spark, values, labels)
    exact_silhouette = brute_force.silhouette(brute_force.standardise(values), labels)
    assert 0 < silhouette.standard_error <= cluster_quality.STANDARD_ERROR
    assert silhouette.value == pytest.approx(
        exact_silhouette, abs=3 * cluster_quality.STANDARD_ERROR
    )


def test_grid_cell_count_does_not_grow_with_row_count(spark):
    def count_cells(num_rows: int) -> int:
        points_df = spark.range(num_rows).selectExpr(
            "rand(1) * 3 AS x", "rand(99) * 3 AS y", "1 AS weight", "'a' AS labels"
        )
        return cluster_quality.cells(points_df, ["x", "y"], width=0.5).count()

    assert count_cells(5_000) == count_cells(500_000) == 49


def test_grid_is_refined_when_outlier_collapses_clusters_into_one_cell(spark):
    values, labels = make_blobs((2_000, 1_500, 1), spread=3)
    values[-1] = 1e5
    _, silhouette = compute_cluster_metrics(spark, values, labels)
    assert silhouette.cell_error <= cluster_quality.CELL_ERROR
    assert silhouette.value == pytest.approx(
        brute_force.silhouette(brute_force.standardise(values), labels), abs=0.02
    )


def test_davies_bouldin_scales_to_tens_of_thousands_of_clusters(spark):
    df = spark.range(40_000).selectExpr(
        "id DIV 2 AS pair", "10 * pair + 2 * (id % 2) AS x"
    )
    points = Points.of(df, Scaling.fit(df, ["x"]), carry=["pair"])
    metrics = cluster_quality.separation(points, {"pairs": col("pair")})["pairs"]
    # Each point is 1 from its cluster centre and adjacent centres are 10 apart, so the index is (1 + 1) / 10.
    assert (metrics.k, metrics.davies_bouldin) == (20_000, pytest.approx(0.2))


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ("aaaa", (None, None, None)),
        ("abcd", (None, None, None)),
        ("aabb", (1, 0, 1)),
        ("abab", (0, 0, -0.5)),
    ],
    ids=["one group", "all alone", "no scatter", "coinciding centres"],
)
def test_metrics_for_degenerate_clusterings(spark, labels, expected):
    separation, silhouette = compute_cluster_metrics(
        spark, [(0.1, 0.7), (0.1, 0.7), (0.3, 0.2), (0.3, 0.2)], list(labels)
    )
    assert (
        separation.calinski_harabasz,
        separation.davies_bouldin,
        silhouette.value,
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("silhouette", "expected"),
    [
        (0.5, ("BAIK", True)),
        (0.25, ("CUKUP", True)),
        (0.2499, ("LEMAH", False)),
        (None, ("LEMAH", False)),
    ],
)
def test_silhouette_thresholds_are_inclusive(silhouette, expected):
    assert segments.verdict(silhouette) == expected
