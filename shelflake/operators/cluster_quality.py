"""Cluster quality metrics: inertia, Calinski-Harabasz, Davies-Bouldin and silhouette.

All distances are Euclidean. Spark's `ClusteringEvaluator` only offers the squared Euclidean silhouette,
which scores much higher and would cross the usual thresholds too early. Multiple labellings of the
same points are evaluated in the same passes, and each may have any number of clusters.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode_outer, to_json

from shelflake.functions.columns import alias_columns
from shelflake.functions.geometry import euclidean_distance
from shelflake.operators import kernels, kmeans
from shelflake.operators.joins import LookupTable
from shelflake.operators.scaling import Points
from shelflake.sources.scratch import materialise_with_metrics

# Initial number of probes (sampled points) for the silhouette. The sample grows until it meets the target standard error.
FIRST_PROBES = 2_048
STANDARD_ERROR = 0.004
# Initial grid cell width in standard deviations. The grid is refined until its error is at most CELL_ERROR.
CELL_WIDTH = 0.35
CELL_ERROR = 0.008
# Approximate number of clusters per block in the pairwise cluster comparison.
RIVALS_PER_BLOCK = 2_000

_SUMS_PER_TASK = 4_000_000
# Standardised distances below this are treated as floating-point noise.
_NEGLIGIBLE = 1e-6

Labellings = Mapping[Hashable, Column]


@dataclass(frozen=True)
class SeparationMetrics:
    """Centroid-based metrics for one labelling. Both indices are None unless 1 < k < points."""

    points: int = 0
    k: int = 0
    inertia: float = 0.0
    calinski_harabasz: float | None = None
    davies_bouldin: float | None = None


@dataclass(frozen=True)
class SilhouetteEstimate:
    """Estimated mean silhouette of a labelling with `k` clusters. `value` is None unless 1 < k < points.

    `standard_error` is the sampling error, and `cell_error` bounds the error from the grid approximation.
    """

    k: int = 0
    value: float | None = None
    standard_error: float = 0.0
    cell_error: float = 0.0


def _with_labels(points: Points, labellings: Labellings) -> DataFrame:
    labels = array(*(label.cast("string") for label in labellings.values()))
    return points.frame.select(*points.axes, "weight", "draw", labels.alias("labels"))


def separation(
    points: Points, labellings: Labellings
) -> dict[Hashable, SeparationMetrics]:
    """Compute exact metrics for each labelling in two passes: one for centroids, one for distances to them."""
    keys = ["labelling", "label"]
    # A non-outer explode would make Spark evaluate the labels two more times to filter out null or empty arrays.
    members_df = _with_labels(points, labellings).select(
        posexplode_outer("labels").alias(*keys), "weight", *points.axes
    )
    centre_sql = f"array({', '.join(f'sum(weight * {axis}) / sum(weight)' for axis in points.axes)})"
    centre_lookup = LookupTable(
        members_df.groupBy(*keys).agg(
            *alias_columns(centre=centre_sql, size="sum(weight)")
        ),
        keys,
    )
    scatter_df = (
        centre_lookup.join(members_df)
        .withColumn("distance", euclidean_distance(points.axes, "centre"))
        .groupBy(*keys)
        .agg(
            *alias_columns(
                spread="sum(weight * distance) / sum(weight)",
                within="sum(weight * distance * distance)",
            )
        )
    )
    totals_df = (
        _with_max_overlap(centre_lookup.join(scatter_df), len(points.axes))
        .groupBy("labelling")
        .agg(
            *alias_columns(
                k="count(*)",
                within="sum(within)",
                between=" + ".join(
                    f"sum(size * centre[{i}] * centre[{i}]) - pow(sum(size * centre[{i}]), 2) / sum(size)"
                    for i in range(len(points.axes))
                ),
                overlap="avg(overlap)",
            )
        )
    )

    names = list(labellings)
    metrics = dict.fromkeys(names, SeparationMetrics())
    for labelling, *stats in totals_df.collect():
        metrics[names[labelling]] = _build_separation_metrics(points.rows, *stats)
    return metrics


def compute_fit_separation(
    points: Points, fits: Sequence[kmeans.Fit]
) -> list[SeparationMetrics]:
    """Compute the `separation` metrics for k-means fits in one pass, reusing their centroids and inertia."""
    metrics = []
    for fit, spreads in zip(
        fits, kmeans.compute_cluster_spreads(points.frame, points.axes, fits)
    ):
        sizes, means, spreads = (
            values[fit.members > 0] for values in (fit.members, fit.means, spreads)
        )
        between = sizes @ ((means - np.average(means, axis=0, weights=sizes)) ** 2).sum(
            axis=1
        )
        overlap = kernels.compute_max_overlaps(
            means, spreads, means, spreads, _NEGLIGIBLE
        ).mean()
        metrics.append(
            _build_separation_metrics(
                points.rows, len(sizes), fit.inertia, float(between), float(overlap)
            )
        )
    return metrics


def _build_separation_metrics(
    rows: int, k: int, within: float, between: float, overlap: float
) -> SeparationMetrics:
    if not 1 < k < rows:
        return SeparationMetrics(rows, k, within)
    has_zero_inertia = within <= rows * _NEGLIGIBLE**2
    return SeparationMetrics(
        rows,
        k,
        within,
        1.0 if has_zero_inertia else (between / (k - 1)) / (within / (rows - k)),
        overlap,
    )


def _with_max_overlap(groups: DataFrame, num_dimensions: int) -> DataFrame:
    """Add each cluster's maximum `overlap` with another in its labelling, comparing one pair of blocks at a time."""
    groups, metrics = materialise_with_metrics(groups, groups="count(*)")
    num_blocks = max(math.ceil(metrics["groups"] / RIVALS_PER_BLOCK), 1)
    block_id_sql = f"int(pmod(xxhash64(label), {num_blocks}))"
    all_blocks_sql = f"explode(sequence(0, {num_blocks - 1}))"
    left_df = groups.selectExpr(
        "*",
        "false AS is_rival",
        f"{block_id_sql} AS own",
        f"{all_blocks_sql} AS rivals",
    )
    right_df = groups.selectExpr(
        "*", "true AS is_rival", f"{all_blocks_sql} AS own", f"{block_id_sql} AS rivals"
    )
    columns = groups.columns

    def get_centres_and_spreads(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return (
            block["centre"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, num_dimensions),
            block["spread"].to_numpy(),
        )

    def compare_blocks(pair: pa.Table) -> pa.Table:
        left = pair.filter(pc.invert(pair["is_rival"]))
        right = pair.filter(pair["is_rival"])
        max_overlaps = kernels.compute_max_overlaps(
            *get_centres_and_spreads(left), *get_centres_and_spreads(right), _NEGLIGIBLE
        )
        return left.select(columns).append_column("overlap", pa.array(max_overlaps))

    block_pairs = left_df.union(right_df).groupBy("labelling", "own", "rivals")
    overlaps_df = block_pairs.applyInArrow(
        compare_blocks, f"{groups.schema.toDDL()}, overlap double"
    )
    return overlaps_df.groupBy(*columns).agg(F.max("overlap").alias("overlap"))


def estimate_silhouettes(
    points: Points, labellings: Labellings
) -> dict[Hashable, SilhouetteEstimate]:
    """Estimate the mean silhouette of each labelling.

    Computing all pairwise distances is infeasible at scale. Instead, rows are aggregated into small grid cells
    per label, and distances are computed from a few thousand probes (sampled points) to the cells. The number of
    cells depends on the volume the data occupies, not on the row count. Since silhouettes lie between -1 and 1, no
    dataset needs many more than 1 / STANDARD_ERROR ** 2 probes. The estimate is exact when there are no more
    rows than probes.
    """
    width = CELL_WIDTH if points.distinct > FIRST_PROBES else 0.0
    while True:
        estimates = _estimate_at_cell_width(points, labellings, width)
        max_cell_error = max(estimate.cell_error for estimate in estimates.values())
        if max_cell_error <= CELL_ERROR:
            return estimates
        width *= min(0.7, math.sqrt(CELL_ERROR / max_cell_error))


def cells(labelled_df: DataFrame, axes: Sequence[str], width: float) -> DataFrame:
    """Aggregate rows by `labels` and grid cell, returning each group's `weight`, centroid and `variance`."""
    cell_keys = (
        expr(f"rint({axis} / {width}D)" if width else axis).alias(f"cell_{axis}")
        for axis in axes
    )
    means = {axis: f"sum(weight * {axis}) / sum(weight)" for axis in axes}
    variance_sql = " + ".join(
        f"sum(weight * {axis} * {axis}) / sum(weight) - pow({means[axis]}, 2)"
        for axis in axes
    )
    aggregates = alias_columns(
        weight="sum(weight)",
        variance=f"if(count(*) > 1, greatest({variance_sql}, 0), 0)",
        **means,
    )
    return (
        labelled_df.groupBy("labels", *cell_keys)
        .agg(*aggregates)
        .select("labels", "weight", "variance", *axes)
    )


def _estimate_at_cell_width(
    points: Points, labellings: Labellings, width: float
) -> dict[Hashable, SilhouetteEstimate]:
    """Estimate silhouettes at one cell width, adding probes until STANDARD_ERROR is met or the grid proves too coarse."""
    names = list(labellings)
    labelled_df = _with_labels(points, labellings)
    estimates = dict.fromkeys(names, SilhouetteEstimate())
    cells_df = cells(labelled_df, points.axes, width)
    # A point is sampled once the target size exceeds its rank, so each sample is a superset of the previous one.
    sample_rank = col("draw") * points.rows / col("weight")
    previous_size, target_size = 0, FIRST_PROBES
    weights = []
    probe_results = defaultdict(list)
    cluster_counts = {}
    while points.rows:
        probes = (
            labelled_df.filter(
                (sample_rank >= previous_size) & (sample_rank < target_size)
            )
            .toArrow()
            .sort_by("draw")
        )
        if probes.num_rows:
            weights += probes["weight"].to_pylist()
            silhouettes = (
                _compute_probe_silhouettes(cells_df, points.axes, probes)
                .toArrow()
                .sort_by("probe")
            )
            for labelling, _, k, *result in zip(*silhouettes.to_pydict().values()):
                cluster_counts[names[labelling]] = k
                probe_results[names[labelling]].append(result)
        for name, k in cluster_counts.items():
            stats = (
                _estimate_mean_and_errors(
                    probe_results[name], np.array(weights), target_size / points.rows
                )
                if 1 < k < points.rows
                else ()
            )
            estimates[name] = SilhouetteEstimate(k, *stats)
        max_std_error = max(estimate.standard_error for estimate in estimates.values())
        if max_std_error <= STANDARD_ERROR or any(
            estimate.cell_error > CELL_ERROR for estimate in estimates.values()
        ):
            break
        previous_size = target_size
        target_size = math.ceil(
            1.25 * target_size * (max_std_error / STANDARD_ERROR) ** 2
        )
    return estimates


def _estimate_mean_and_errors(
    probe_results: Sequence[list], weights: np.ndarray, sample_fraction: float
) -> tuple[float, float, float]:
    """Return the probes' inverse-probability-weighted mean silhouette, its standard error and the mean error bound."""
    values, error_bounds = np.array(probe_results).T
    inclusion_probs = np.minimum(weights * sample_fraction, 1)
    sample_weights = weights / inclusion_probs
    mean = np.average(values, weights=sample_weights)
    variance = ((1 - inclusion_probs) * (sample_weights * (values - mean)) ** 2).sum()
    return (
        float(mean),
        float(math.sqrt(variance) / sample_weights.sum()),
        float(np.average(error_bounds, weights=sample_weights)),
    )


def _compute_probe_silhouettes(
    cells_df: DataFrame, axes: Sequence[str], probes: pa.Table
) -> DataFrame:
    """Return the cluster count, silhouette and error bound for each labelling and probe."""
    # Each task has already pre-aggregated its cells, so one shuffle serves both aggregations.
    sums_df = (
        _compute_distance_bounds(cells_df, axes, probes)
        .selectExpr(
            "labelling",
            "label",
            "size",
            "posexplode(arrays_zip(low, high, is_own)) AS (probe, found)",
        )
        .repartition("labelling", "probe")
        .groupBy("labelling", "label", "probe")
        .agg(
            *alias_columns(
                size="sum(size)",
                low="sum(found.low)",
                high="sum(found.high)",
                is_own="any(found.is_own)",
            )
        )
    )
    intra_aggs = {
        f"own_{bound}": f"max(try_divide({bound}, size - 1)) FILTER (WHERE is_own)"
        for bound in ("low", "high")
    }
    nearest_aggs = {
        f"other_{bound}": f"min({bound} / size) FILTER (WHERE NOT is_own)"
        for bound in ("low", "high")
    }
    means_df = sums_df.groupBy("labelling", "probe").agg(
        *alias_columns(k="count(*)", **intra_aggs, **nearest_aggs)
    )

    def build_silhouette_sql(within: str, between: str) -> str:
        denominator = f"greatest({within}, {between})"
        return f"nvl(if({denominator} > {_NEGLIGIBLE}, ({between} - {within}) / {denominator}, 0), 0)"

    lower = build_silhouette_sql("own_high", "other_low")
    upper = build_silhouette_sql("own_low", "other_high")
    result_columns = alias_columns(
        value=f"({upper} + {lower}) / 2", leeway=f"({upper} - {lower}) / 2"
    )
    return means_df.select("labelling", "probe", "k", *result_columns)


def _compute_distance_bounds(
    cells_df: DataFrame, axes: Sequence[str], probes: pa.Table
) -> DataFrame:
    """Return per-task partial results for each cluster: row count, distance sum bounds per probe, and probe membership."""
    probe_points = kernels.batch_to_points(probes, axes)
    probe_labels = np.array(probes["labels"].to_pylist(), dtype=object)

    def to_record_batch(sizes: dict, distances: dict) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "labelling": [labelling for labelling, _ in sizes],
                "label": pa.array([label for _, label in sizes], pa.string()),
                "size": list(sizes.values()),
                "low": [low for low, _ in distances.values()],
                "high": [high for _, high in distances.values()],
                "is_own": [
                    probe_labels[:, labelling] == label for labelling, label in sizes
                ],
            }
        )

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes = defaultdict(int)
        distances = defaultdict(float)
        for batch in batches:
            centres = kernels.batch_to_points(batch, axes)
            weights = batch["weight"].to_numpy()
            variances = batch["variance"].to_numpy()
            # Compute distances once per label combination, then add them to its cluster in every labelling.
            for _, indices in kernels.group_indices_by_label(batch["combination"]):
                bounds = kernels.distance_sum_bounds(
                    centres[indices], variances[indices], weights[indices], probe_points
                )
                for cluster_key in enumerate(batch["labels"][indices[0]].as_py()):
                    sizes[cluster_key] += weights[indices].sum()
                    distances[cluster_key] += bounds
                if len(sizes) * len(probe_points) > _SUMS_PER_TASK:
                    yield to_record_batch(sizes, distances)
                    sizes = defaultdict(int)
                    distances = defaultdict(float)
        if sizes:
            yield to_record_batch(sizes, distances)

    schema = "labelling long, label string, size long, low array<double>, high array<double>, is_own array<boolean>"
    # Repartition explicitly: Spark sizes partitions by bytes, but the cells are small and expensive to process.
    repartitioned_df = cells_df.repartition(
        cells_df.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.withColumn("combination", to_json("labels")).mapInArrow(
        aggregate_partition, schema
    )
