"""Exact, linearly interpolated quantiles.

Spark's `percentile` merges every distinct value of a group into one in-memory map, which fails on
columns with billions of distinct values. These functions compute the same results from counts.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx

from shelflake.functions.columns import alias_columns
from shelflake.functions.geometry import double_sql
from shelflake.operators.ordering import with_range_slices

# The initial histogram is logarithmic, so the value range need not be known in advance. All doubles
# fit into 750,000 such buckets, and a typical column uses a few thousand.
_BUCKETS_PER_LOG_UNIT = 256
_SUB_BUCKETS = 4_096
# Limits the rank error of approximate quantiles to 1/10,000 of the row count.
SKETCH_ACCURACY = 10_000


class Quantiles(NamedTuple):
    """A column's value count and requested quantiles. Each quantile is None if the count is zero."""

    count: int
    values: list[float | None]


class _Bucket(NamedTuple):
    least: float
    greatest: float
    count: int


def exact_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[float]
) -> Quantiles:
    """Compute exact quantiles of a column, ignoring nulls and NaN.

    The first pass builds a histogram. Further passes split a bucket only if a target rank falls
    among differing values inside it, so discrete columns such as counts and prices take one pass
    and continuous columns take two to four.
    """
    values_df = _select_non_null_values(rows, column)
    buckets = _collect_histogram(
        values_df, "signum(value)", f"floor(ln(abs(value)) * {_BUCKETS_PER_LOG_UNIT})"
    )
    count = sum(bucket.count for bucket in buckets)
    if not count:
        return Quantiles(0, [None] * len(probabilities))

    positions = [probability * (count - 1) for probability in probabilities]
    ranks = {
        rank
        for position in positions
        for rank in (math.floor(position), math.ceil(position))
    }
    value_by_rank, unresolved_buckets = _resolve_ranks(buckets, ranks)
    while unresolved_buckets:
        buckets = sorted(
            [
                *(set(buckets) - unresolved_buckets),
                *_split_buckets(values_df, sorted(unresolved_buckets)),
            ]
        )
        value_by_rank, unresolved_buckets = _resolve_ranks(buckets, ranks)

    def interpolate(position: float) -> float:
        lower = value_by_rank[math.floor(position)]
        upper = value_by_rank[math.ceil(position)]
        return lower + (upper - lower) * (position - math.floor(position))

    return Quantiles(count, [interpolate(position) for position in positions])


def approximate_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[float]
) -> Quantiles:
    """Approximate `exact_quantiles` in a single pass using a mergeable sketch."""
    percentile_agg = percentile_approx("value", list(probabilities), SKETCH_ACCURACY)
    count, values = (
        _select_non_null_values(rows, column).agg(F.count("*"), percentile_agg).first()
    )
    return Quantiles(count, values or [None] * len(probabilities))


def _select_non_null_values(
    rows: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    return rows.select(*keys, col(column).cast("double").alias("value")).dropna()


def _collect_histogram(values_df: DataFrame, *bucket_sql: str) -> list[_Bucket]:
    histogram_df = values_df.groupBy(*map(expr, bucket_sql)).agg(
        *alias_columns(least="min(value)", greatest="max(value)", count="count(*)")
    )
    return sorted(
        _Bucket(*row) for row in histogram_df.select(*_Bucket._fields).collect()
    )


def _resolve_ranks(
    buckets: list[_Bucket], ranks: set[int]
) -> tuple[dict[int, float], set[_Bucket]]:
    """Return the values of the ranks that the histogram resolves, and the buckets to split for the rest."""
    cumulative_counts = list(accumulate(bucket.count for bucket in buckets))
    value_by_rank, unresolved_buckets = {}, set()
    for rank in ranks:
        index = bisect_right(cumulative_counts, rank)
        bucket = buckets[index]
        if (
            bucket.least == bucket.greatest
            or rank == cumulative_counts[index] - bucket.count
        ):
            value_by_rank[rank] = bucket.least
        elif rank == cumulative_counts[index] - 1:
            value_by_rank[rank] = bucket.greatest
        else:
            unresolved_buckets.add(bucket)
    return value_by_rank, unresolved_buckets


def _split_buckets(values_df: DataFrame, buckets: list[_Bucket]) -> list[_Bucket]:
    """Split buckets into sub-buckets. A bucket's min and max are always separated, so refinement terminates."""
    range_filters, cases = [], []
    for index, bucket in enumerate(buckets):
        min_sql = double_sql(bucket.least)
        width_sql = double_sql(bucket.greatest - bucket.least)
        range_filters.append(
            f"value BETWEEN {min_sql} AND {double_sql(bucket.greatest)}"
        )
        sub_bucket_sql = f"floor((value - {min_sql}) / {width_sql} * {_SUB_BUCKETS})"
        cases.append(
            f"WHEN {range_filters[-1]} THEN {sub_bucket_sql} * {len(buckets)} + {index}"
        )
    return _collect_histogram(
        values_df.filter(" OR ".join(range_filters)), f"CASE {' '.join(cases)} END"
    )


def exact_quantiles_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return `value_count` and one quantile column per named probability for each group with non-null keys.

    Scales to any number and size of groups. Value counts are range-partitioned into slices, and
    running totals are computed only for slices that contain a target rank.
    """
    counts_df = with_range_slices(
        _select_non_null_values(rows, column, keys).groupBy(*keys, "value").count(),
        [*keys, "value"],
    )
    positions = {
        name: f"({double_sql(p)} * (value_count - 1))"
        for name, p in probabilities.items()
    }

    group_window = Window.partitionBy(*keys)
    target_slices_df = (
        counts_df.groupBy(*keys, "slice")
        .agg(F.sum("count").alias("held"))
        .withColumns(
            {
                "value_count": F.sum("held").over(group_window),
                "earlier": F.sum("held").over(group_window.orderBy("slice"))
                - col("held"),
            }
        )
        .filter(
            " OR ".join(
                f"ceil({position}) >= earlier AND floor({position}) < earlier + held"
                for position in positions.values()
            )
        )
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "slice").orderBy("value")
    )
    ranked_df = counts_df.join(target_slices_df, [*keys, "slice"]).withColumn(
        "reach", col("earlier") + running_count
    )

    def build_interpolation_sql(position: str) -> str:
        lower, upper = (
            f"min(value) FILTER (WHERE reach > {rounding}({position}))"
            for rounding in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

    quantile_exprs = {
        name: build_interpolation_sql(position) for name, position in positions.items()
    }
    return ranked_df.groupBy(*keys, "value_count").agg(*alias_columns(**quantile_exprs))
