"""K-means that trains many models in each pass over the data.

`pyspark.ml.clustering.KMeans` fits one model at a time from a single initialisation, and supports
neither custom initial centres nor per-group fits. Ten initialisations for four values of k would scan
the data over a thousand times. Here all initialisations, values of k and groups share each pass, and
initial centres are fitted on a small importance sample, so a few passes are enough. The sample is only
used for initialisation: every run converges on the full dataset before the best one is selected.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_schema

from shelflake.functions.columns import alias_columns
from shelflake.operators import kernels
from shelflake.operators.joins import LookupTable
from shelflake.operators.ordering import get_first_per_group
from shelflake.operators.scaling import Points
from shelflake.schemas import DOUBLE, INT, STRING, build_schema
from shelflake.sources.scratch import materialise, materialise_with_metrics

logger = logging.getLogger(__name__)

STARTS = 10
SEED = 42
MAX_PASSES = 300
# A fit has converged when the sum of its squared centre shifts is at most this value.
TOLERANCE = 1e-4
# The expected size of a seeding sample is at most three times this many points.
SAMPLE_POINTS = 4_096
# Per-group fits pack about this many points into each row, so they share one copy of the group's centres.
POINTS_PER_ROW = 1_024

# Relative tolerance below which inertia differences are treated as floating-point error.
_ROUNDING = 1e-9

CENTRES = ArrayType(ArrayType(DOUBLE))
_SEEDS = build_schema(group=STRING, k=INT, start=INT, centres=CENTRES)


@dataclass(frozen=True)
class Initialisation:
    """The initial centres of one k-means run."""

    centres: np.ndarray
    number: int = 1


@dataclass(frozen=True)
class Fit:
    """The result of assigning every point to the nearest of `centres`."""

    start: Initialisation
    centres: np.ndarray
    totals: np.ndarray

    @property
    def k(self) -> int:
        """The number of clusters."""
        return len(self.centres)

    @property
    def members(self) -> np.ndarray:
        """The number of rows in each cluster."""
        return np.rint(self.totals[:, 0]).astype(int)

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster, which becomes its centre in the next Lloyd iteration."""
        return kernels.means_from_moments(self.totals, self.centres)

    @property
    def cluster_inertia(self) -> np.ndarray:
        """The within-cluster sum of squares of each cluster."""
        return kernels.inertia_from_moments(self.totals)

    @property
    def inertia(self) -> float:
        """The sum of squared distances from all rows to their cluster means."""
        return float(self.cluster_inertia.sum())

    @property
    def has_converged(self) -> bool:
        """Whether the total squared centre shift in the next iteration would be within `TOLERANCE`."""
        return bool(((self.means - self.centres) ** 2).sum() <= TOLERANCE)

    def ordered_by(self, axis: int) -> "Fit":
        """Return a copy with the clusters sorted by ascending mean on the given axis."""
        order = np.argsort(self.means[:, axis], kind="stable")
        return replace(self, centres=self.centres[order], totals=self.totals[order])


def select_best_fit(fits: Iterable[Fit]) -> Fit:
    """Return the lowest-inertia fit, preferring those with no empty cluster. Ties go to the first initialisation."""
    return min(
        fits, key=lambda fit: (not fit.members.all(), fit.inertia, fit.start.number)
    )


def choose_initialisations(
    points: Points, k_values: Sequence[int], n_init: int = STARTS, seed: int = SEED
) -> list[Initialisation]:
    """Return `n_init` initialisations for each k that does not exceed the number of distinct points."""
    if not points.rows:
        return []
    sample_df = _sample_for_seeding(
        points.frame, points.axes, lit(points.rows), lit(points.distinct)
    )
    seeds_df = _initialise_centres(
        sample_df.withColumn("group", lit(None).cast("string")),
        points.axes,
        k_values,
        n_init,
        seed,
    )
    sorted_seeds = sorted(seeds_df.collect(), key=lambda row: (row.k, row.start))
    return [Initialisation(np.array(row.centres), row.start) for row in sorted_seeds]


def fit_per_group(
    points: Points,
    key: str,
    k: int,
    order_axis: int,
    n_init: int = STARTS,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means for each group with at least `k` distinct points and return its best fit.

    The result has the group key, `centres` sorted ascending on `order_axis`, and `converged`. The centres of
    all groups and initialisations stay in a DataFrame that is joined to the points in each pass, so large
    groups are distributed across tasks and the number of groups is not limited.
    """
    points_df = points.frame.withColumnRenamed(key, "group")
    group_sizes = LookupTable(
        points_df.groupBy("group").agg(
            *alias_columns(rows="sum(weight)", points="count(*)")
        ),
        ["group"],
    )
    with_sizes_df = group_sizes.join(points_df, "inner")
    chunks_df = materialise(
        with_sizes_df.groupBy(
            "group", floor(col("draw") * col("points") / POINTS_PER_ROW).alias("chunk")
        ).agg(flatten(collect_list(array("weight", *points.axes))).alias("points"))
    )
    active_df = _initialise_centres(
        _sample_for_seeding(with_sizes_df, points.axes, col("rows"), col("points")),
        points.axes,
        [k],
        n_init,
        seed,
    )
    finished_dfs = []
    for iteration in range(1, MAX_PASSES + 1):
        fits_df, metrics = materialise_with_metrics(
            _run_grouped_lloyd_pass(chunks_df, points.axes, active_df),
            moving="count_if(NOT converged)",
        )
        finished_dfs.append(
            fits_df if iteration == MAX_PASSES else fits_df.where("converged")
        )
        if not metrics["moving"]:
            break
        active_df = fits_df.where("NOT converged")
    else:
        logger.warning(
            "%d k-means starts have not converged after %d passes.",
            metrics["moving"],
            MAX_PASSES,
        )

    best_df = get_first_per_group(
        reduce(DataFrame.union, finished_dfs),
        ["group"],
        ["has_empty_cluster", "inertia", "start"],
    )
    sorted_centres_sql = (
        f"array_sort(centres, (a, b) -> int(signum(a[{order_axis}] - b[{order_axis}])))"
    )
    return best_df.selectExpr(
        f"group AS `{key}`", f"{sorted_centres_sql} AS centres", "converged"
    )


def _run_grouped_lloyd_pass(
    chunks_df: DataFrame, axes: Sequence[str], active_df: DataFrame
) -> DataFrame:
    """Run one Lloyd iteration per `group` and `start`, returning the updated `centres` and fit metrics."""
    moment_cols = ["members", "squares", *axes]
    cluster_schema = build_schema(
        group=STRING, start=INT, cluster=INT, centre=CENTRES.elementType
    )
    schema = build_schema(cluster_schema, **dict.fromkeys(moment_cols, DOUBLE))
    arrow_schema = to_arrow_schema(schema)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster_rows = []
            for group, row_indices in kernels.group_indices_by_label(batch["group"]):
                values = (
                    batch["points"]
                    .take(row_indices)
                    .flatten()
                    .to_numpy()
                    .reshape(-1, 1 + len(axes))
                )
                points_and_moments = values[:, 1:], kernels.compute_point_moments(
                    values[:, 1:], values[:, 0]
                )
                for init_number, centres in map(
                    dict.values, batch["runs"][row_indices[0]].as_py()
                ):
                    totals = kernels.sum_cluster_moments(
                        *points_and_moments, np.array(centres)
                    )
                    cluster_rows += [
                        (group, init_number, i, centre, *totals[i])
                        for i, centre in enumerate(centres)
                    ]
            yield pa.record_batch(list(zip(*cluster_rows)), schema=arrow_schema)

    runs_lookup = LookupTable(
        active_df.groupBy("group").agg(
            collect_list(struct("start", "centres")).alias("runs")
        ),
        ["group"],
    )
    partial_sums_df = runs_lookup.join(chunks_df, "inner").mapInArrow(
        compute_partial_sums, schema
    )
    mean_sql = f"array({', '.join(f'sum({axis}) / sum(members)' for axis in axes)})"
    inertia_sql = f"sum(squares) - ({' + '.join(f'pow(sum({axis}), 2)' for axis in axes)}) / greatest(sum(members), 1)"
    clusters_df = partial_sums_df.groupBy(*cluster_schema.names).agg(
        *alias_columns(
            is_empty="sum(members) = 0",
            mean=f"if(sum(members) = 0, centre, {mean_sql})",
            scatter=inertia_sql,
        )
    )
    squared_shift_sql = " + ".join(
        f"pow(mean[{axis}] - centre[{axis}], 2)" for axis in range(len(axes))
    )
    return clusters_df.groupBy("group", "start").agg(
        *alias_columns(
            centres="sort_array(collect_list(struct(cluster, mean))).mean",
            inertia="sum(scatter)",
            has_empty_cluster="any(is_empty)",
            converged=f"sum({squared_shift_sql}) <= {TOLERANCE}",
        )
    )


class KMeansSearch:
    """Fits several values of k together, lazily running only as many passes as the requested k needs."""

    def __init__(
        self,
        frame: DataFrame,
        axes: Sequence[str],
        initialisations: Sequence[Initialisation],
    ):
        self.ks = sorted({len(init.centres) for init in initialisations})
        self._passes = run_lloyd_passes(frame, axes, initialisations, strides)
        self._fits: list[Fit] = []

    def best(self, k: int) -> Fit:
        """Return the best fit for a k in `ks`, after all its runs have converged or reached `MAX_PASSES`."""
        self._fits = self._fits or next(self._passes)
        while any(fit.k == k and not fit.has_converged for fit in self._fits) and (
            next_fits := next(self._passes, None)
        ):
            self._fits = next_fits
        return select_best_fit(fit for fit in self._fits if fit.k == k)


def compute_cluster_spreads(
    frame: DataFrame, axes: Sequence[str], fits: Sequence[Fit]
) -> list[np.ndarray]:
    """Compute the mean distance from each cluster's rows to its mean, for all fits in a single pass."""
    runs = [(fit.centres, fit.means) for fit in fits]
    distance_sums = _aggregate_cluster_stats(
        frame,
        axes,
        lambda *batch: [kernels.sum_cluster_distances(*batch, *run) for run in runs],
    )
    return [
        fit_sums[:, 0] / np.maximum(fit.members, 1)
        for fit, fit_sums in zip(fits, distance_sums)
    ]


def plain_step(fit: Fit, before: Fit) -> list[np.ndarray]:
    """Propose the standard Lloyd update, which moves each centre to its cluster mean."""
    return [fit.means]


def strides(fit: Fit, before: Fit) -> list[np.ndarray]:
    """Propose the Lloyd update, a doubled update, and two momentum extrapolations from the previous pass.

    When clusters overlap, standard updates move slowly in the same direction for dozens of passes. Evaluating
    more candidates in a pass only costs CPU time, whereas another pass rescans all points.
    """
    momentum = fit.means - before.means
    return [
        fit.means,
        2 * fit.means - fit.centres,
        fit.means + momentum,
        fit.means + 3 * momentum,
    ]


def run_lloyd_passes(
    frame: DataFrame,
    axes: Sequence[str],
    initialisations: Sequence[Initialisation],
    propose_centres: Callable[[Fit, Fit], list[np.ndarray]] = plain_step,
) -> Iterator[list[Fit]]:
    """Run Lloyd's algorithm, yielding all fits after each pass until they converge or reach `MAX_PASSES`.

    `propose_centres` returns candidate centres for a fit. All candidates are evaluated in one pass and the best is kept.
    """
    previous_fits = fits = _assign(
        frame, axes, [(init, init.centres) for init in initialisations]
    )
    yield fits
    for _ in range(MAX_PASSES - 1):
        if all(fit.has_converged for fit in fits):
            return
        candidates = [
            [] if fit.has_converged else propose_centres(fit, previous)
            for fit, previous in zip(fits, previous_fits)
        ]
        previous_fits, fits = fits, _advance(frame, axes, list(zip(fits, candidates)))
        yield fits
    if unconverged_count := sum(not fit.has_converged for fit in fits):
        logger.warning(
            "%d k-means starts have not converged after %d passes.",
            unconverged_count,
            MAX_PASSES,
        )


def _advance(
    frame: DataFrame,
    axes: Sequence[str],
    proposals: Sequence[tuple[Fit, list[np.ndarray]]],
) -> list[Fit]:
    """Update each fit to its best candidate centres. Fits with no candidates are unchanged."""
    candidate_fits = iter(
        _assign(
            frame,
            axes,
            [
                (fit.start, centres)
                for fit, candidates in proposals
                for centres in candidates
            ],
        )
    )
    return [
        (
            reduce(_select_better_step, islice(candidate_fits, len(candidates)))
            if candidates
            else fit
        )
        for fit, candidates in proposals
    ]


def _select_better_step(shorter: Fit, longer: Fit) -> Fit:
    """Return `longer` if it has lower inertia and no empty cluster, unless `shorter` has already converged."""
    is_improvement = longer.members.all() and longer.inertia < shorter.inertia * (
        1 - _ROUNDING
    )
    return longer if is_improvement and not shorter.has_converged else shorter


def _assign(
    frame: DataFrame,
    axes: Sequence[str],
    runs: Sequence[tuple[Initialisation, np.ndarray]],
) -> list[Fit]:
    """Assign every point to its nearest centre, for all runs in a single pass."""
    all_centres = [centres for _, centres in runs]

    def compute_moments(points: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        point_moments = kernels.compute_point_moments(points, weights)
        return [
            kernels.sum_cluster_moments(points, point_moments, centres)
            for centres in all_centres
        ]

    totals = _aggregate_cluster_stats(frame, axes, compute_moments) if runs else []
    return [
        Fit(init, centres, run_totals)
        for (init, centres), run_totals in zip(runs, totals)
    ]


def _aggregate_cluster_stats(
    frame: DataFrame,
    axes: Sequence[str],
    figures: Callable[[np.ndarray, np.ndarray], list[np.ndarray]],
) -> list[np.ndarray]:
    """Sum `figures(points, weights)` over all batches in one pass. Return one array per run, with a row per cluster."""
    zeros = figures(np.zeros((0, len(axes))), np.zeros(0))
    stat_cols = [f"figure_{i}" for i in range(zeros[0].shape[1])]

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.vstack(zeros)
        for batch in batches:
            sums += np.vstack(
                figures(
                    kernels.batch_to_points(batch, axes), batch["weight"].to_numpy()
                )
            )
        yield pa.record_batch([np.arange(len(sums)), *sums.T], ["cluster", *stat_cols])

    schema = ", ".join(["cluster long", *(f"{name} double" for name in stat_cols)])
    totals_df = (
        frame.select("weight", *axes)
        .mapInArrow(sum_partition, schema)
        .groupBy("cluster")
        .sum(*stat_cols)
    )
    totals = np.vstack(zeros)
    for cluster, *values in totals_df.collect():
        totals[cluster] = values
    return np.split(totals, np.cumsum([len(run) for run in zeros[:-1]], dtype=int))


def _sample_for_seeding(
    frame: DataFrame, axes: Sequence[str], rows: Column, distinct_count: Column
) -> DataFrame:
    """Draw a bounded importance sample that retains high-weight and outlying points, reweighted to be unbiased.

    A uniform sample would miss a single very large supplier that should form its own cluster. This is the
    lightweight coreset of Bachem, Lucic and Krause (2018); standardised points have a mean of 0.
    """
    mean_square = expr(
        f"({' + '.join(f'{axis} * {axis}' for axis in axes)}) / {len(axes)}"
    )
    importance = greatest(
        col("weight") * greatest(mean_square, lit(1.0)) / rows, 1 / distinct_count
    )
    return (
        frame.withColumn("chance", least(importance * SAMPLE_POINTS, lit(1.0)))
        .where("draw < chance")
        .withColumn("weight", expr("weight / chance"))
    )


def _initialise_centres(
    sample_df: DataFrame,
    axes: Sequence[str],
    k_values: Sequence[int],
    n_init: int,
    seed: int,
) -> DataFrame:
    """Generate `n_init` sets of initial centres per group and k, using k-means++ refined on the group's sample."""

    def initialise_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        points = kernels.batch_to_points(table, axes)
        weights = table["weight"].to_numpy()
        group_keys = table.select(["group", "k"]).slice(0, 1).to_pylist()[0]
        seed_rows = []
        for init_number in (
            range(1, n_init + 1)
            if len(np.unique(points, axis=0)) >= group_keys["k"]
            else ()
        ):
            centres = kernels.kmeans_plus_plus(
                points,
                weights,
                group_keys["k"],
                np.random.default_rng([seed, init_number]),
            )
            centres = kernels.refine_centres(
                points, weights, centres, TOLERANCE / 100, MAX_PASSES
            )
            seed_rows.append(
                {**group_keys, "start": init_number, "centres": centres.tolist()}
            )
        return pa.Table.from_pylist(seed_rows, to_arrow_schema(_SEEDS))

    exploded_df = sample_df.select(
        "group", "draw", "weight", *axes, explode(lit(list(k_values))).alias("k")
    )
    return exploded_df.groupBy("group", "k").applyInArrow(initialise_group, _SEEDS)
