"""Point-in-time inventory queries: as-of joins for sales and end-of-day KPI snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    desc,
    explode,
    expr,
    lead,
    lit,
    sequence,
    struct,
)

from shelflake.functions.columns import alias_columns
from shelflake.functions.exact import running_exact_sum, exact_mean, exact_sum_to_double
from shelflake.functions.utc import to_utc_date
from shelflake.operators.ordering import forward_fill, get_first_per_group
from shelflake.plans import kpi_tables
from shelflake.plans.dashboard import classify_low_stock_share
from shelflake.sources.scratch import materialise_with_metrics

_SALE_COLUMNS = (
    "line_id",
    "transaction_id",
    "store_id",
    "product_id",
    "transaction_time",
    "quantity",
    "total_amount",
)
_STATE_COLUMNS = (
    "update_id",
    "valid_from",
    "supplier_name",
    "stock_quantity",
    "reorder_level",
    "low_stock",
)


def join_stock_as_of_sale(
    sales_df: DataFrame, silver_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Join each sale (identified by `line_id`) to its product's state at sale time, or nulls if it had none yet.

    A change with the same timestamp as a sale applies to it. Duplicate initial rows resolve to the lowest stock.
    Sales and states are unioned and forward-filled rather than range-joined, so the cost for a hot product
    scales with the sum of its sales and changes instead of their cross product.
    """
    lowest_stock_ordering = ["stock_quantity", "supplier_name", desc("reorder_level")]
    initial_states_df = get_first_per_group(
        silver_df, ["product_id"], lowest_stock_ordering
    )
    states_df = changes_df.withColumnRenamed("changed_at", "valid_from").unionByName(
        initial_states_df, allowMissingColumns=True
    )
    stock_event_columns = alias_columns(
        moment="valid_from",
        is_sale="false",
        number="update_id",
        state=struct(*_STATE_COLUMNS),
    )
    sale_event_columns = alias_columns(
        moment="transaction_time", is_sale="true", number="line_id"
    )
    events_df = sales_df.select(*_SALE_COLUMNS, *sale_event_columns).unionByName(
        states_df.select("product_id", *stock_event_columns), allowMissingColumns=True
    )
    filled_df = forward_fill(
        events_df, ["product_id"], ["moment", "is_sale", "number"], "state"
    )
    return filled_df.filter("is_sale").select(*_SALE_COLUMNS, "state.*")


def compute_daily_kpis(history_df: DataFrame) -> DataFrame:
    """Compute end-of-day KPIs per category for every day from the first change to the last.

    Each version contributes a positive delta on `valid_from` and a negative one on `valid_to`, so running
    totals give the daily values without exploding the history to one row per product per day.
    """
    integer_total_columns = (
        "total_products",
        "total_stock",
        "low_stock_count",
        "active_products",
    )
    exact_sum_columns = ("value_sum", "turnover_sum")
    boundary_events_sql = "inline(array(struct(valid_from AS moment, 1 AS sign), struct(valid_to AS moment, -1 AS sign)))"
    signed_events_df = (
        history_df.selectExpr("*", boundary_events_sql)
        .filter("sign = 1 OR moment IS NOT NULL")
        .withColumn("day", to_utc_date("moment"))
    )
    deltas_df = kpi_tables.totals(
        signed_events_df,
        ["catagory"],
        [*integer_total_columns, *exact_sum_columns],
        sign="sign",
        nullable_keys=["day"],
    )
    deltas_df, date_range = materialise_with_metrics(
        deltas_df, first="min(day)", last="max(day)"
    )
    first_day, last_day = (
        lit(date_range[bound]).cast("date") for bound in ("first", "last")
    )

    # Initial states have a null day, so they sort first.
    cumulative_window = Window.partitionBy("catagory").orderBy("day")
    running_totals = {
        name: F.sum(name).over(cumulative_window) for name in integer_total_columns
    }
    running_totals |= {
        name: running_exact_sum(name, cumulative_window) for name in exact_sum_columns
    }
    interval_end = coalesce(date_sub(lead("day").over(cumulative_window), 1), last_day)
    intervals_df = deltas_df.select(
        "catagory",
        *alias_columns(
            **running_totals, since=coalesce("day", first_day), until=interval_end
        )
    )
    low_stock_pct = expr("100D * low_stock_count / total_products")
    return intervals_df.filter("total_products > 0 AND since <= until").select(
        *alias_columns(
            snapshot_date=explode(sequence("since", "until")),
            category="catagory",
            total_products="total_products",
            total_stock="total_stock",
            total_inventory_value=exact_sum_to_double("value_sum"),
            low_stock_count="low_stock_count",
            low_stock_pct=low_stock_pct,
            active_pct="100D * active_products / total_products",
            avg_turnover_rate=exact_mean("turnover_sum", "total_products"),
            band=classify_low_stock_share(low_stock_pct),
        )
    )
