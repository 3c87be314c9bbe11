"""Data-quality profiling. Counts for all columns are computed in a single pass without shuffling input rows."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    inline,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.types import StructField

from shelflake.concurrency import run_concurrently
from shelflake.functions.columns import alias_columns
from shelflake.functions.missing import is_missing
from shelflake.operators.quantiles import SKETCH_ACCURACY, exact_quantiles

CellPredicate = Callable[[StructField], Column]

_QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


def is_null(field: StructField) -> Column:
    """Return a predicate that is true where the field is null."""
    return isnull(f"`{field.name}`")


def count_cells_per_column(
    rows: DataFrame, columns: Sequence[str], **predicates: CellPredicate
) -> DataFrame:
    """Return one row per `column_name`, with the input `row_count` and the number of cells matching each predicate."""

    def build_counts_struct(name: str) -> Column:
        counts = {
            metric: F.count(when(predicate(rows.schema[name]), 1))
            for metric, predicate in predicates.items()
        }
        return struct(*alias_columns(column_name=lit(name), **counts))

    profile_df = rows.agg(
        *alias_columns(
            row_count="count(*)", findings=array(*map(build_counts_struct, columns))
        )
    )
    return profile_df.select(inline("findings"), "row_count").select(
        "column_name", "row_count", *predicates
    )


def collect_cell_counts(
    rows: DataFrame, predicate: CellPredicate = is_missing
) -> tuple[int, dict[str, int]]:
    """Collect the row count and each column's count of matching cells for logging, omitting columns with none."""
    row_count, *counts = rows.agg(
        F.count("*"), *(count_if(predicate(field)) for field in rows.schema)
    ).first()
    return row_count, {
        name: count for name, count in zip(rows.columns, counts) if count
    }


def detect_column_drift(
    actual: Sequence[str], expected: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Return the missing and the unexpected column names. Names must match exactly."""
    return [name for name in expected if name not in actual], [
        name for name in actual if name not in expected
    ]


def _summary_aggregates(name: str) -> list[Column]:
    value_sql = f"double(`{name}`)"
    return alias_columns(
        column_name=lit(name),
        value_count=f"count({value_sql})",
        mean_value=f"avg({value_sql})",
        std_dev=f"stddev_samp({value_sql})",
        min_value=f"min({value_sql})",
        max_value=f"max({value_sql})",
    )


def _explode_profiles(profiles_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Explode the `profiles` array into one row per element, with a column for each quartile."""
    quartile_cols = alias_columns(
        **{name: get("quartiles", i) for i, name in enumerate(_QUARTILES)}
    )
    return profiles_df.select(*keys, inline("profiles")).select(
        *keys,
        "column_name",
        "value_count",
        "mean_value",
        "std_dev",
        "min_value",
        *quartile_cols,
        "max_value",
    )


def summarise_numeric_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column.

    The quartiles require separate scans for each column, so pass a materialised DataFrame.
    """
    quartile_jobs = (
        partial(exact_quantiles, rows, name, list(_QUARTILES.values()))
        for name in columns
    )
    profiles = [
        struct(
            *_summary_aggregates(name),
            lit(quartiles.values).cast("array<double>").alias("quartiles"),
        )
        for name, quartiles in zip(
            columns, run_concurrently(rows.sparkSession, *quartile_jobs)
        )
    ]
    return _explode_profiles(rows.agg(array(*profiles).alias("profiles")))


def approx_summarise_by_group(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Approximate `summarise_numeric_columns` per group in one pass, shuffling sketches instead of raw values."""

    def build_profile_struct(name: str) -> Column:
        quartiles = percentile_approx(
            col(name).cast("double"), list(_QUARTILES.values()), SKETCH_ACCURACY
        )
        return struct(*_summary_aggregates(name), quartiles.alias("quartiles"))

    return _explode_profiles(
        rows.groupBy(*keys).agg(
            array(*map(build_profile_struct, columns)).alias("profiles")
        ),
        keys,
    )
