"""The three gold KPI tables and the supplier reliability score.

Every KPI is derived from a few additive totals per group. The same totals support both a full build and
an incremental refresh, which adds inserted rows and subtracts deleted rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit
from pyspark.sql.types import StructType

from shelflake import schemas
from shelflake.functions.columns import alias_columns
from shelflake.functions.exact import (
    EXACT_SUM_SCHEMA,
    rounded_ratio,
    divide_and_round_to_cents,
    merge_exact_sums,
    exact_sum,
    exact_sum_to_double,
)
from shelflake.functions.utc import format_month
from shelflake.operators.joins import LookupTable
from shelflake.schemas import BIGINT, STRING, build_schema
from shelflake.sources.scratch import materialise, materialise_with_metrics

# Weight of each measure in the reliability score, out of 100.
SALES_POINTS = 40
TURNOVER_POINTS = 30
AVAILABILITY_POINTS = 30
SCORE_COLUMN = "supply_reliability_score"
SCORE_MEASURES = ("total_sales_volume", "avg_turnover_rate", "low_stock_pct")
# Gold columns required for the score alone, and for the full set of KPIs.
SCORE_SOURCE_COLUMNS = (
    "supplier_name",
    "sales_volume",
    "inventory_turnover_rate",
    "low_stock",
)
INPUT_COLUMNS = (
    *SCORE_SOURCE_COLUMNS,
    "category",
    "status",
    "stock_quantity",
    "reorder_quantity",
    "unit_price",
    "last_order_date",
)

# Per-row SQL expression for each integer total. Means ignore nulls, so each needs its own non-null count.
_INTEGER_TOTALS = {
    "total_products": "1",
    "total_stock": "stock_quantity",
    "total_reorder_qty": "reorder_quantity",
    "total_sales_volume": "sales_volume",
    "low_stock_count": "int(low_stock)",
    "active_products": "int(status = 'Active')",
    "backordered_products": "int(status = 'Backordered')",
    "discontinued_products": "int(status = 'Discontinued')",
    "known_stock": "int(stock_quantity IS NOT NULL)",
    "known_reorder_qty": "int(reorder_quantity IS NOT NULL)",
    "known_sales_volume": "int(sales_volume IS NOT NULL)",
    "known_price": "int(unit_price IS NOT NULL)",
    "known_turnover": "int(inventory_turnover_rate IS NOT NULL)",
    "known_value": "int(unit_price * stock_quantity IS NOT NULL)",
}
# Exact sums of fractional values, as (value, integer multiplier).
_EXACT_SUMS = {
    "price_sum": ("unit_price", "1"),
    "turnover_sum": ("inventory_turnover_rate", "1"),
    "value_sum": ("unit_price", "stock_quantity"),
}
ALL_TOTALS = (*_INTEGER_TOTALS, *_EXACT_SUMS)
SCORE_TOTALS = (
    "total_products",
    "total_sales_volume",
    "turnover_sum",
    "known_turnover",
    "low_stock_count",
)


def totals(
    rows: DataFrame,
    keys: Sequence[str],
    names: Sequence[str] = ALL_TOTALS,
    sign: str = "1",
    nullable_keys: Sequence[str] = (),
    **extra_aggregates: Column | str,
) -> DataFrame:
    """Compute additive totals per group, weighting each row by `sign`. Rows with a null in `keys` are excluded."""

    def build_aggregate(name: str) -> Column | str:
        if name in _EXACT_SUMS:
            value, multiplier = _EXACT_SUMS[name]
            return exact_sum(value, f"{multiplier} * {sign}")
        return f"nvl(sum({_INTEGER_TOTALS[name]} * {sign}), 0)"

    valid_df = rows.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    return valid_df.groupBy(*keys, *nullable_keys).agg(
        *alias_columns(
            **{name: build_aggregate(name) for name in names}, **extra_aggregates
        )
    )


def build_totals_schema(key: str, names: Sequence[str]) -> StructType:
    """Build the storage schema for a grouping key and the given totals."""
    return build_schema(
        **{key: STRING},
        **{name: EXACT_SUM_SCHEMA if name in _EXACT_SUMS else BIGINT for name in names},
    )


def _build_sum_aggregates(names: Sequence[str]) -> dict[str, Column]:
    return {
        name: merge_exact_sums(name) if name in _EXACT_SUMS else F.sum(name)
        for name in names
    }


def merge_totals(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum two tables of totals by key, dropping groups that have no products left."""
    aggregates = _build_sum_aggregates(left_df.drop(*keys).columns)
    return (
        left_df.unionByName(right_df)
        .groupBy(*keys)
        .agg(*alias_columns(**aggregates))
        .filter("total_products > 0")
    )


def select_measures(totals_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select keys, totals and derived measures. Means and ratios are rounded half to even."""
    derived_columns = {
        "product_count": col("total_products"),
        "total_inventory_value": exact_sum_to_double("value_sum"),
        "avg_unit_price": divide_and_round_to_cents("price_sum", "known_price"),
        "avg_turnover_rate": divide_and_round_to_cents(
            "turnover_sum", "known_turnover"
        ),
        "avg_inventory_value": divide_and_round_to_cents("value_sum", "known_value"),
        "avg_stock": rounded_ratio("total_stock", "known_stock"),
        "avg_sales_volume": rounded_ratio("total_sales_volume", "known_sales_volume"),
        "avg_reorder_quantity": rounded_ratio(
            "total_reorder_qty", "known_reorder_qty", places=1
        ),
        "low_stock_pct": rounded_ratio("100 * low_stock_count", "total_products"),
        "revenue_per_unit_avg": divide_and_round_to_cents("value_sum", "total_stock"),
    }
    return totals_df.select(
        *(
            derived_columns[name].alias(name) if name in derived_columns else name
            for name in columns
        )
    )


def _last_order_month() -> Column:
    """Format the latest order date as a month. Taking `max` of a string column would prevent hash aggregation."""
    return format_month(F.max("last_order_date"))


def category_kpi(rows: DataFrame) -> DataFrame:
    """Compute stock, value, sales, turnover and status KPIs per category."""
    return select_measures(
        totals(rows, ["category"], last_order_month=_last_order_month()),
        schemas.CATEGORY_KPI.names,
    )


def inventory_status(rows: DataFrame) -> DataFrame:
    """Compute product count, value and low-stock KPIs per category and status."""
    totals_df = totals(
        rows, ["category", "status"], last_order_month=_last_order_month()
    )
    return select_measures(totals_df, schemas.INVENTORY_STATUS.names)


def build_category_and_status_tables(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build `category_kpi` and `inventory_status` in one scan by rolling up materialised per-status totals."""
    status_totals_df = materialise(
        totals(
            rows,
            ["category"],
            nullable_keys=["status"],
            last_order_month=_last_order_month(),
        )
    )
    category_totals_df = status_totals_df.groupBy("category").agg(
        *alias_columns(
            **_build_sum_aggregates(ALL_TOTALS),
            last_order_month="max(last_order_month)",
        )
    )
    return (
        materialise(select_measures(category_totals_df, schemas.CATEGORY_KPI.names)),
        select_measures(
            status_totals_df.filter("status IS NOT NULL"),
            schemas.INVENTORY_STATUS.names,
        ),
    )


def supplier_performance(rows: DataFrame) -> DataFrame:
    """Compute the KPIs and reliability score of each supplier."""
    extra_aggregates = {
        "categories_supplied": count_distinct("category"),
        "last_order_month": _last_order_month(),
    }
    columns = schemas.SUPPLIER_PERFORMANCE.names
    unscored_df = select_measures(
        totals(rows, ["supplier_name"], **extra_aggregates),
        [name for name in columns if name != SCORE_COLUMN],
    )
    return with_reliability_score(unscored_df).select(*columns)


def select_score_inputs(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the keys, the product count and the three measures used in the score."""
    return select_measures(totals_df, [*keys, "total_products", *SCORE_MEASURES])


def supplier_scores(rows: DataFrame) -> DataFrame:
    """Return only `supplier_name` and the reliability score. Cheaper than `supplier_performance`."""
    keys = ["supplier_name"]
    return with_reliability_score(
        select_score_inputs(totals(rows, keys, SCORE_TOTALS), keys)
    ).select(*keys, SCORE_COLUMN)


def with_reliability_score(suppliers_df: DataFrame) -> DataFrame:
    """Add the reliability score, min-max scaling each measure across all suppliers."""
    materialised_df, metrics = materialise_with_metrics(
        suppliers_df, **_min_max_aggregates()
    )
    bounds = {name: lit(value).cast("double") for name, value in metrics.items()}
    return materialised_df.withColumns(bounds).select(
        *suppliers_df.columns, _build_score_column()
    )


def with_reliability_score_by_group(suppliers_df: DataFrame, key: str) -> DataFrame:
    """Add the reliability score, min-max scaling each measure within each `key` group."""
    materialised_df = materialise(suppliers_df)
    bounds_lookup = LookupTable(
        materialised_df.groupBy(key).agg(*alias_columns(**_min_max_aggregates())), [key]
    )
    return bounds_lookup.join(materialised_df).select(
        *suppliers_df.columns, _build_score_column()
    )


def _to_hundredths_sql(measure: str) -> str:
    """Return SQL that scales a measure (at most two decimals) to whole hundredths, so differences are exact."""
    return f"rint({measure} * 100D)"


def _min_max_aggregates() -> dict[str, str]:
    return {
        f"{agg_func}_{name}": f"{agg_func}({_to_hundredths_sql(name)})"
        for name in SCORE_MEASURES
        for agg_func in ("min", "max")
    }


def _build_score_column() -> Column:
    scaled_sales, scaled_turnover, scaled_low_stock = (
        f"if(max_{name} > min_{name}, ({_to_hundredths_sql(name)} - min_{name}) / (max_{name} - min_{name}), 0.5D)"
        for name in SCORE_MEASURES
    )
    score_sql = f"{SALES_POINTS} * {scaled_sales} + {TURNOVER_POINTS} * {scaled_turnover} + {AVAILABILITY_POINTS} * (1 - {scaled_low_stock})"
    # Floating-point error is below 1e-13, so rounding to 12 places first restores exact ties for half-even rounding.
    return rounded_ratio(f"rint(({score_sql}) * 1e12)", "1e12").alias(SCORE_COLUMN)
