"""Sequential, column-by-column outlier removal using the interquartile range (IQR).

Each column's quartiles are computed after filtering on the preceding columns, so column order
matters. These functions scan their input several times, so pass a materialised DataFrame.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lead, lit

from shelflake.functions.columns import alias_columns
from shelflake.functions.geometry import double_sql
from shelflake.operators.joins import LookupTable
from shelflake.operators.quantiles import (
    Quantiles,
    exact_quantiles,
    exact_quantiles_by_group,
)
from shelflake.sources.tables import create_small_df

# Values more than this many IQRs below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5
# Values within this distance of a bound are kept, so floating-point error does not affect the result.
TOLERANCE = 1e-9

_QUARTILES = {"q1": 0.25, "q3": 0.75}
_REPORT_SCHEMA = (
    "step_no int, column_name string, rows_in bigint, q1 double, q3 double,"
    " lower_bound double, upper_bound double, rows_removed bigint"
)

QuantileMethod = Callable[[DataFrame, str, Sequence[float]], Quantiles]


@dataclass(frozen=True)
class OutlierBounds:
    """The valid range of one column. The quartiles are None if there were no input rows."""

    column: str
    rows_in: int
    q1: float | None
    q3: float | None

    @property
    def bounds(self) -> tuple[float | None, float | None]:
        """The inclusive lower and upper bounds."""
        return _iqr_bounds(self.q1, self.q3) if self.rows_in else (None, None)


def _iqr_bounds(q1, q3):
    """Return the lower and upper bounds for two quartiles, given as numbers or Columns."""
    margin = (q3 - q1) * IQR_MULTIPLIER
    return q1 - margin, q3 + margin


def within(fences: Iterable[OutlierBounds]) -> Column:
    """Build a filter for rows within all bounds, using one range per column for Parquet predicate pushdown."""
    ranges: dict[str, tuple[float, float]] = {}
    for fence in fences:
        if not fence.rows_in:
            return lit(False)
        current_lower, current_upper = ranges.get(fence.column, (-math.inf, math.inf))
        lower, upper = fence.bounds
        ranges[fence.column] = (
            max(current_lower, lower - TOLERANCE),
            min(current_upper, upper + TOLERANCE),
        )
    predicates = [
        f"`{name}` BETWEEN {double_sql(low)} AND {double_sql(high)}"
        for name, (low, high) in ranges.items()
    ]
    return expr(" AND ".join(predicates) or "true")


def _fit_column_bounds(
    df: DataFrame,
    previous_fences: Sequence[OutlierBounds],
    column: str,
    quantile_method: QuantileMethod,
) -> OutlierBounds:
    count, quartiles = quantile_method(
        df.filter(within(previous_fences)), column, list(_QUARTILES.values())
    )
    return OutlierBounds(column, count, *quartiles)


def fit_outlier_bounds(
    df: DataFrame,
    columns: Sequence[str],
    quantile_method: QuantileMethod = exact_quantiles,
) -> list[OutlierBounds]:
    """Fit IQR bounds (Tukey's fences) for each column in order, using only rows within the preceding bounds."""
    fences: list[OutlierBounds] = []
    for column in columns:
        fences.append(_fit_column_bounds(df, fences, column, quantile_method))
    return fences


def fit_bounds_until_stable(
    df: DataFrame, columns: Sequence[str]
) -> list[list[OutlierBounds]]:
    """Repeat `fit_outlier_bounds` on the remaining rows, up to and including the first iteration that removes none."""
    num_columns = len(columns)
    fences: list[OutlierBounds] = []
    for column in cycle(columns):
        fences.append(_fit_column_bounds(df, fences, column, exact_quantiles))
        if (
            len(fences) > num_columns
            and fences[-1].rows_in == fences[-1 - num_columns].rows_in
        ):
            break
    # Every column has now been fitted on the same rows, so any further bounds would repeat.
    first_stable_iteration = math.ceil((len(fences) - 1 - num_columns) / num_columns)
    while len(fences) < (first_stable_iteration + 1) * num_columns:
        fences.append(fences[-num_columns])
    return [
        fences[i * num_columns : (i + 1) * num_columns]
        for i in range(first_stable_iteration + 1)
    ]


def rows_removed(fences: Sequence[OutlierBounds], final_row_count: int) -> list[int]:
    """Return the number of rows removed at each step, given the row count after the last step."""
    input_counts = [fence.rows_in for fence in fences]
    return [
        before - after
        for before, after in zip(input_counts, [*input_counts[1:], final_row_count])
    ]


def build_bounds_report(df: DataFrame, fences: Sequence[OutlierBounds]) -> DataFrame:
    """Return one row per step with its input row count, quartiles, bounds and number of rows removed."""
    removed_counts = rows_removed(fences, df.filter(within(fences)).count())
    report_rows = [
        (
            step_no,
            fence.column,
            fence.rows_in,
            fence.q1,
            fence.q3,
            *fence.bounds,
            removed_counts[step_no - 1],
        )
        for step_no, fence in enumerate(fences, 1)
    ]
    return create_small_df(df.sparkSession, report_rows, _REPORT_SCHEMA)


def build_bounds_report_by_group(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Like `build_bounds_report`, with bounds fitted per group. They stay in a DataFrame to scale to many groups."""
    remaining_df = df.select(key, *columns)
    lower, upper = _iqr_bounds(col("q1"), col("q3"))
    step_dfs = []
    for step_no, column in enumerate(columns, 1):
        quartiles_df = exact_quantiles_by_group(remaining_df, [key], column, _QUARTILES)
        bounds_cols = alias_columns(
            rows_in="value_count",
            q1="q1",
            q3="q3",
            lower_bound=lower,
            upper_bound=upper,
        )
        bounds_lookup = LookupTable(quartiles_df.select(key, *bounds_cols), [key])
        step_dfs.append(
            bounds_lookup.rows.withColumns(
                {"step_no": lit(step_no), "column_name": lit(column)}
            )
        )
        is_within_bounds = col(column).between(
            col("lower_bound") - TOLERANCE, col("upper_bound") + TOLERANCE
        )
        remaining_df = (
            bounds_lookup.join(remaining_df, "inner")
            .filter(is_within_bounds)
            .select(key, *columns)
        )

    final_counts_df = remaining_df.groupBy(key).agg(
        *alias_columns(rows_in="count(*)", step_no=str(len(columns) + 1))
    )
    rows_out = lead("rows_in", 1, 0).over(Window.partitionBy(key).orderBy("step_no"))
    return (
        reduce(DataFrame.unionByName, step_dfs)
        .unionByName(final_counts_df, allowMissingColumns=True)
        .withColumn("rows_removed", col("rows_in") - rows_out)
        .filter(col("step_no") <= len(columns))
        .select(
            key,
            "step_no",
            "column_name",
            "rows_in",
            "q1",
            "q3",
            "lower_bound",
            "upper_bound",
            "rows_removed",
        )
    )
