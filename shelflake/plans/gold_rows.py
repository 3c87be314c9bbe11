"""Base rows for every gold table: fully typed silver rows with dashboard fields, without duplicates or outliers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, struct, when

from shelflake.functions.columns import first_matching_label
from shelflake.functions.parsing import parse_date, parse_percent
from shelflake.functions.utc import format_month
from shelflake.operators.copies import count_duplicates, aggregate_duplicates
from shelflake.operators.outliers import (
    OutlierBounds,
    QuantileMethod,
    fit_outlier_bounds,
    within,
)
from shelflake.operators.quantiles import exact_quantiles
from shelflake.sources.scratch import materialise, materialise_with_metrics

DATE_COLUMNS = ("date_received", "last_order_date", "expiration_date")
# Outliers are removed in this order.
OUTLIER_COLUMNS = ("stock_quantity", "unit_price", "sales_volume", "inventory_value")
# Turnover bins as (exclusive lower bound, inclusive upper bound), and the label for rates outside every bin.
TURNOVER_BINS = {"Low": (0, 3), "Medium": (3, 6), "High": (6, 100)}
UNBINNED_LABEL = "nan"
HIGH_RISK, SAFE = "High Risk", "Safe"


def build_cast_expressions() -> dict[str, Column]:
    """Build cast expressions for the percentage and dates, which silver stores as strings. Unparseable values become null."""
    date_casts = {name: parse_date(col(name)) for name in DATE_COLUMNS}
    return {"percentage": parse_percent(col("percentage")), **date_casts}


def cast_columns(silver_df: DataFrame) -> DataFrame:
    """Rename the misspelled `catagory` column and cast the percentage and dates. No rows are dropped."""
    return silver_df.withColumnRenamed("catagory", "category").withColumns(
        build_cast_expressions()
    )


def with_dashboard_fields(df: DataFrame) -> DataFrame:
    """Add the slicer columns `month`, `inventory_risk` and `turnover_category`."""
    bin_conditions = {
        label: expr(
            f"inventory_turnover_rate > {lower} AND inventory_turnover_rate <= {upper}"
        )
        for label, (lower, upper) in TURNOVER_BINS.items()
    }
    return df.withColumns(
        {
            "month": format_month(col("last_order_date")),
            "inventory_risk": when(col("low_stock"), HIGH_RISK).otherwise(SAFE),
            "turnover_category": first_matching_label(
                bin_conditions, otherwise=UNBINNED_LABEL
            ),
        }
    )


def build_typed_rows(silver_df: DataFrame) -> DataFrame:
    """Cast the columns and add the dashboard fields, producing one gold row per silver row."""
    return with_dashboard_fields(cast_columns(silver_df))


def build_distinct_typed_rows(silver_df: DataFrame) -> DataFrame:
    """Build deduplicated gold rows with a `copies` count. Derived fields are added after the shuffle."""
    return with_dashboard_fields(count_duplicates(cast_columns(silver_df)))


@dataclass(frozen=True)
class Cleaning:
    """Materialised, deduplicated gold rows and the outlier bounds fitted on them."""

    distinct: DataFrame
    fences: list[OutlierBounds]

    @classmethod
    def of(
        cls,
        silver_df: DataFrame,
        keep: Sequence[str] | None = None,
        quantiles: QuantileMethod = exact_quantiles,
    ) -> "Cleaning":
        """Deduplicate silver and fit outlier bounds. Pass `keep` to materialise only those and the outlier columns."""
        distinct_df = materialise_distinct_rows(silver_df, keep)
        return cls(
            distinct_df, fit_outlier_bounds(distinct_df, OUTLIER_COLUMNS, quantiles)
        )

    @classmethod
    def audited(cls, silver_df: DataFrame) -> tuple["Cleaning", dict[str, int]]:
        """Like `of`, but also return audit metrics collected in the same scan.

        The metrics are `rows_read`, `missing_in_silver.<column>` and `failed_casts.<column>`.
        """
        null_flags = struct(
            *(isnull(name).alias(name) for name in build_cast_expressions())
        )
        typed_df = cast_columns(silver_df.withColumn("gaps", null_flags))
        source_null_aggs = {
            f"blank_{name}": f"count_if(gaps.{name})"
            for name in build_cast_expressions()
        }
        deduplicated_df = aggregate_duplicates(
            typed_df,
            typed_df.drop("gaps").columns,
            copies="count(*)",
            **source_null_aggs,
        )

        count_exprs = {"rows_read": "copies"}
        for name, typed_name in zip(silver_df.columns, typed_df.columns):
            null_count_sql = f"if({typed_name} IS NULL, copies, 0)"
            count_exprs[f"missing_in_silver.{name}"] = (
                f"blank_{name}"
                if f"blank_{name}" in source_null_aggs
                else null_count_sql
            )
            if f"blank_{name}" in source_null_aggs:
                count_exprs[f"failed_casts.{name}"] = f"{null_count_sql} - blank_{name}"
        metric_exprs = {
            metric: f"nvl(sum({count_sql}), 0)"
            for metric, count_sql in count_exprs.items()
        }
        distinct_df, metrics = materialise_with_metrics(
            with_dashboard_fields(deduplicated_df), **metric_exprs
        )
        return (
            cls(
                distinct_df.drop(*source_null_aggs),
                fit_outlier_bounds(distinct_df, OUTLIER_COLUMNS),
            ),
            metrics,
        )

    @property
    def rows(self) -> DataFrame:
        """The deduplicated rows with outliers removed."""
        return self.distinct.filter(within(self.fences)).drop("copies")


def materialise_distinct_rows(
    silver_df: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Materialise the result of `build_distinct_typed_rows`, since outlier removal scans it several times."""
    distinct_df = build_distinct_typed_rows(silver_df)
    if keep is not None:
        distinct_df = distinct_df.select(*dict.fromkeys([*OUTLIER_COLUMNS, *keep]))
    return materialise(distinct_df)
