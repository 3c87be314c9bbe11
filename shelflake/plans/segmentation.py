"""Segmentation pipeline (standardise, cluster, label clusters by rank) and model persistence."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, posexplode, when
from pyspark.sql.types import ArrayType

from shelflake.concurrency import run_concurrently
from shelflake.functions.columns import any_of, evaluate_once, alias_columns
from shelflake.functions.geometry import (
    centres_literal,
    distances_to_centres,
    distances_to_fixed_centres,
    argmin_distance,
)
from shelflake.functions.missing import is_missing
from shelflake.operators import cluster_quality, kmeans
from shelflake.operators.scaling import Points, Scaling
from shelflake.schemas import BIGINT, DOUBLE, STRING_ARRAY, build_schema
from shelflake.sources.tables import read_parquet, create_small_df

# Values of k compared during model selection, and the target silhouette score for a segmentation.
CANDIDATE_K_VALUES = (2, 3, 4, 5)
SILHOUETTE_TARGET = 0.25

_SAVED_MODEL_SCHEMA = build_schema(
    features=STRING_ARRAY,
    means=ArrayType(DOUBLE),
    deviations=ArrayType(DOUBLE),
    labels=STRING_ARRAY,
    members=ArrayType(BIGINT),
    centres=kmeans.CENTRES,
)


class TooFewPointsError(ValueError):
    """Raised when there are fewer distinct points than segments."""


@dataclass(frozen=True)
class SegmentationConfig:
    """Clustering features and segment labels. Labels are assigned in ascending order of each cluster's mean `ranked_by`."""

    name: str
    features: tuple[str, ...]
    ranked_by: str
    labels: tuple[str, ...]

    @property
    def rank_axis(self) -> int:
        """The index of the ranking feature in `features`."""
        return self.features.index(self.ranked_by)


@dataclass(frozen=True)
class ClusteringMetrics:
    """Inertia, Davies-Bouldin, Calinski-Harabasz and silhouette metrics for one clustering."""

    separation: cluster_quality.SeparationMetrics
    silhouette: cluster_quality.SilhouetteEstimate


def has_valid_features(rows: DataFrame, features: Sequence[str]) -> Column:
    """Return a predicate that is true for rows with no missing feature values."""
    return ~any_of(is_missing(rows.schema[name]) for name in features)


@dataclass(frozen=True)
class SegmentModel:
    """A fitted model for segmenting new rows: scaling parameters, and a centre, label and size per segment."""

    scaling: Scaling
    labels: tuple[str, ...]
    members: tuple[int, ...]
    centres: np.ndarray

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `cluster_id`, `cluster_label` and `distance` for the nearest centre, dropping rows with missing features."""
        standardised_df = self.scaling.apply(
            rows.filter(has_valid_features(rows, self.scaling.features))
        )
        distances_df = evaluate_once(
            standardised_df,
            _distances=distances_to_fixed_centres(self.scaling.axes, self.centres),
        )
        cluster_id = argmin_distance(col("_distances"))
        label = get(lit(list(self.labels)), cluster_id)
        return distances_df.select(
            *rows.columns,
            *alias_columns(
                cluster_id=cluster_id,
                cluster_label=label,
                distance="array_min(_distances)",
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet dataset."""
        scaling = self.scaling
        row = (
            scaling.features,
            scaling.means,
            scaling.deviations,
            self.labels,
            self.members,
            self.centres.tolist(),
        )
        create_small_df(spark, [row], _SAVED_MODEL_SCHEMA).write.parquet(
            path, mode="overwrite"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a model written by `save`."""
        row = read_parquet(spark, path, _SAVED_MODEL_SCHEMA, "segment model").first()
        scaling = Scaling(tuple(row.features), tuple(row.means), tuple(row.deviations))
        return cls(
            scaling, tuple(row.labels), tuple(row.members), np.array(row.centres)
        )


class Segmentation:
    """A k-means segmentation fitted to `rows`, which is scanned several times and should be materialised.

    `also_try` lists additional values of k to fit in the same passes. The published model always has
    one cluster per label, is unaffected by the additional fits, and does not wait for them to converge.
    """

    def __init__(
        self, rows: DataFrame, config: SegmentationConfig, also_try: Sequence[int] = ()
    ):
        self.rows = rows
        self.recipe = config
        self.k = len(config.labels)
        is_valid = has_valid_features(rows, config.features)
        features_df = rows.select(
            *(when(is_valid, rows[name]).alias(name) for name in config.features)
        )
        self.scaling, self.row_count = Scaling.fit_and_count(
            features_df, config.features
        )
        self.points = Points.of(rows.filter(is_valid), self.scaling)
        self.starts = kmeans.choose_initialisations(
            self.points, sorted({self.k, *also_try})
        )
        self._search = kmeans.KMeansSearch(
            self.points.frame, self.points.axes, self.starts
        )

    def _best_fit(self, k: int) -> kmeans.Fit:
        return self._search.best(k).ordered_by(self.recipe.rank_axis)

    @cached_property
    def fits(self) -> dict[int, kmeans.Fit]:
        """The best fit for each k that has enough distinct points."""
        return {k: self._best_fit(k) for k in self._search.ks}

    def _require_enough_points(self) -> None:
        if self.k not in self._search.ks:
            raise TooFewPointsError(
                f"{self.k} {self.recipe.name} segments need at least {self.k} distinct points,"
                f" not {self.points.distinct}."
            )

    @cached_property
    def published(self) -> kmeans.Fit:
        """The best fit with one cluster per label."""
        self._require_enough_points()
        return self._best_fit(self.k)

    @cached_property
    def model(self) -> SegmentModel:
        """The model built from the published fit."""
        fit = self.published
        return SegmentModel(
            self.scaling, self.recipe.labels, tuple(fit.members.tolist()), fit.centres
        )

    def assigned(self) -> DataFrame:
        """Return the input rows with their segment assignments."""
        return self.model.assign(self.rows)

    def rows_dropped(self) -> int:
        """Return the number of rows excluded because of missing features."""
        return self.row_count - self.points.rows

    def _labellings(self, fits: Iterable[kmeans.Fit]) -> dict[int, Column]:
        return {
            fit.k: argmin_distance(
                distances_to_fixed_centres(self.points.axes, fit.centres)
            )
            for fit in fits
        }

    @cached_property
    def quality(self) -> dict[int, ClusteringMetrics]:
        """Clustering metrics of the best fit for each fitted k."""
        if not self.fits:
            return {}
        fits = list(self.fits.values())
        separations, silhouettes = run_concurrently(
            self.rows.sparkSession,
            lambda: cluster_quality.compute_fit_separation(self.points, fits),
            lambda: cluster_quality.estimate_silhouettes(
                self.points, self._labellings(fits)
            ),
        )
        return {
            fit.k: ClusteringMetrics(separation, silhouettes[fit.k])
            for fit, separation in zip(fits, separations)
        }

    def published_quality(self) -> ClusteringMetrics:
        """Return the clustering metrics of the published model."""
        return self.quality[self.published.k]

    def silhouette(self) -> cluster_quality.SilhouetteEstimate:
        """Estimate only the published model's silhouette score. Cheaper than `published_quality`."""
        return cluster_quality.estimate_silhouettes(
            self.points, self._labellings([self.published])
        )[self.k]

    def k_search(self) -> DataFrame:
        """Return metrics for each fitted k below the distinct point count; `is_best` marks the highest silhouette."""
        metrics_by_k = {
            k: metrics
            for k, metrics in self.quality.items()
            if k < self.points.distinct
        }
        best_k = max(
            metrics_by_k,
            key=lambda k: (metrics_by_k[k].silhouette.value, -k),
            default=None,
        )
        rows = [
            (
                k,
                self.points.rows,
                self.fits[k].centres.tolist(),
                metrics.separation.inertia,
                metrics.silhouette.value,
                metrics.separation.davies_bouldin,
                metrics.separation.calinski_harabasz,
                k == best_k,
            )
            for k, metrics in metrics_by_k.items()
        ]
        schema = (
            "k int, points bigint, centres array<array<double>>, inertia double, silhouette double,"
            " davies_bouldin double, calinski_harabasz double, is_best boolean"
        )
        return create_small_df(self.rows.sparkSession, rows, schema)

    def centroids(self) -> DataFrame:
        """Return the centroid value per label and feature, in original units and as a z-score."""
        fit, scaling = self.published, self.scaling
        rows = [
            (
                self.recipe.name,
                label,
                feature,
                int(cluster_size),
                float(centroid),
                float(z_score),
                mean,
                stddev,
            )
            for label, cluster_size, centre in zip(
                self.recipe.labels, fit.members, fit.means
            )
            for feature, centroid, z_score, mean, stddev in zip(
                scaling.features,
                scaling.in_original_units(centre),
                centre,
                scaling.means,
                scaling.deviations,
            )
        ]
        schema = (
            "model string, label string, feature string, members bigint, centroid double,"
            " scaled_centroid double, overall_mean double, overall_deviation double"
        )
        return create_small_df(self.rows.sparkSession, rows, schema)

    def restart_stability(self) -> DataFrame:
        """Run each initialisation to completion and report its centres, inertia and share of rows matching the best fit."""
        self._require_enough_points()
        axes = self.points.axes
        initialisations = [
            initialisation
            for initialisation in self.starts
            if len(initialisation.centres) == self.k
        ]
        *_, final_fits = kmeans.run_lloyd_passes(
            self.points.frame, axes, initialisations
        )
        fits = [fit.ordered_by(self.recipe.rank_axis) for fit in final_fits]
        best_fit = kmeans.select_best_fit(fits)
        assigned_df = evaluate_once(
            self.points.frame,
            best=argmin_distance(distances_to_fixed_centres(axes, best_fit.centres)),
        )
        exploded_centres = posexplode(
            array(*(centres_literal(fit.centres) for fit in fits))
        ).alias("start", "centres")
        match_counts_df = (
            evaluate_once(
                assigned_df.select("*", exploded_centres),
                distances=distances_to_centres(axes, "centres", self.k),
            )
            .filter(argmin_distance(col("distances")) == col("best"))
            .groupBy("start")
            .sum("weight")
        )
        agreement = {
            fit_index: weight / self.points.rows
            for fit_index, weight in match_counts_df.collect()
        }
        rows = [
            (
                fit.start.number,
                self.points.rows,
                fit.centres.tolist(),
                fit.inertia,
                agreement.get(i, 0.0),
                fit is best_fit,
            )
            for i, fit in enumerate(fits)
        ]
        schema = (
            "start_no int, points bigint, centres array<array<double>>, inertia double, agreement double,"
            " is_best boolean"
        )
        return create_small_df(self.rows.sparkSession, rows, schema)
