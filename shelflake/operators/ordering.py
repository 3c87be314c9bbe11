"""Skew-resistant ranking and window operations that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    last,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from shelflake.functions.columns import alias_columns
from shelflake.sources.scratch import materialise

SortOrder = Sequence[Column | str]


def top(df: DataFrame, n: int, order_by: SortOrder, rank_col: str) -> DataFrame:
    """Return the top `n` rows, ranked from 1. Each task emits only its local top `n`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, order_by: SortOrder, rank_col: str
) -> DataFrame:
    """Return the top `n` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so a group's task receives at most `n` rows
    from each upstream task, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"`{rank_col}` <= {n}")


def get_first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, 1, order_by, "_position").drop("_position")


def with_range_slices(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition the rows into slices of roughly equal size and add the partition ID as `slice`.

    A window over a large group can then be split into a window within each slice and a window over one summary
    row per slice. Range boundaries are sampled, so the result is materialised to keep them fixed for all readers.
    """
    return materialise(
        df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())
    )


def with_running_totals(
    df: DataFrame, order_by: SortOrder, **value_exprs: str
) -> DataFrame:
    """Add a cumulative sum of each SQL expression, including the current row. `order_by` must have no ties."""
    sliced_df = with_range_slices(df, order_by)
    preceding_slices = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sliced_df.groupBy("slice")
        .agg(
            *alias_columns(
                **{name: f"sum({expr})" for name, expr in value_exprs.items()}
            )
        )
        .withColumns(
            {
                name: zeroifnull(F.sum(name).over(preceding_slices))
                for name in value_exprs
            }
        )
    )
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: col(name) + F.sum(F.expr(expr)).over(running_window)
        for name, expr in value_exprs.items()
    }
    return sliced_df.join(offsets_df, "slice").withColumns(totals).drop("slice")


def with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    output_col: str,
) -> DataFrame:
    """Add the `lead` of `column` within each group, or null for the last row. `column` must not contain nulls."""
    slice_keys = [*keys, "slice"]
    sliced_df = with_range_slices(df, [*keys, *order_by])
    next_slice_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(min_by(column, struct(*order_by)).alias("_head"))
        .withColumn(
            "_head", lead("_head").over(Window.partitionBy(*keys).orderBy("slice"))
        )
        .filter("_head IS NOT NULL")
    )
    with_lead_df = sliced_df.withColumn(
        output_col,
        lead(column).over(Window.partitionBy(*slice_keys).orderBy(*order_by)),
    )
    return with_lead_df.join(next_slice_df, slice_keys, "left").select(
        *df.columns, coalesce(output_col, "_head").alias(output_col)
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Replace nulls in `column` with the previous non-null value in the group. `order_by` must have no ties."""
    slice_keys = [*keys, "slice"]
    sliced_df = with_range_slices(df, [*keys, *order_by])
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(
            max_by(column, when(isnotnull(column), struct(*order_by))).alias("_carried")
        )
        .withColumn(
            "_carried", last("_carried", ignorenulls=True).over(preceding_slices)
        )
        .filter("_carried IS NOT NULL")
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = sliced_df.withColumn(
        column, last(column, ignorenulls=True).over(running_window)
    ).join(carry_forward_df, slice_keys, "left")
    return filled_df.withColumn(column, coalesce(column, "_carried")).select(
        *df.columns
    )
