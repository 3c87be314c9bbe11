"""Procurement reports: supplier rankings, reorder lists, and sales versus stock analysis."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, expr, isnull, lit, try_divide

from shelflake.functions.columns import first_matching_label, alias_columns
from shelflake.functions.exact import exact_sum, exact_sum_to_double
from shelflake.functions.utc import to_utc_date
from shelflake.operators.joins import LookupTable
from shelflake.operators.ordering import (
    get_first_per_group,
    top,
    top_n_per_group,
    with_running_totals,
)
from shelflake.plans import kpi_tables
from shelflake.plans.gold_rows import HIGH_RISK, SAFE
from shelflake.plans.kpi_tables import (
    SCORE_COLUMN,
    SCORE_TOTALS,
    select_score_inputs,
    totals,
)
from shelflake.sources.scratch import materialise, materialise_with_metrics

# Cumulative revenue percentage cutoff for each ABC class. Remaining products get the default class.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def get_reliability_ordering() -> list:
    """Return the supplier sort order: reliability score descending, with ties broken by name."""
    return [desc(SCORE_COLUMN), "supplier_name"]


def top_suppliers(gold_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` most reliable suppliers."""
    keys = ["supplier_name"]
    scored_df = kpi_tables.with_reliability_score(
        select_score_inputs(totals(gold_df, keys, SCORE_TOTALS), keys)
    )
    return top(
        scored_df.select(*keys, "total_products", "total_sales_volume", SCORE_COLUMN),
        n,
        get_reliability_ordering(),
        "score_rank",
    )


def get_top_suppliers_per_category(gold_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` most reliable suppliers per category, with scores normalised within the category."""
    keys = ["category", "supplier_name"]
    scored_df = kpi_tables.with_reliability_score_by_group(
        select_score_inputs(totals(gold_df, keys, SCORE_TOTALS), keys), "category"
    )
    ranked_df = top_n_per_group(
        scored_df, ["category"], n, get_reliability_ordering(), "score_rank"
    )
    return ranked_df.select("category", "score_rank", *scored_df.columns[1:])


def build_reorder_list(silver_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Aggregate reorder units and cost per supplier for low-stock products that are not discontinued.

    Rows are deduplicated by supplier and product, keeping the most urgent one.
    """
    urgency_ordering = ["stock_quantity", desc("reorder_quantity"), desc("unit_price")]
    low_stock_df = silver_df.filter("low_stock AND status != 'Discontinued'")
    deduplicated_df = get_first_per_group(
        low_stock_df, ["supplier_name", "product_id"], urgency_ordering
    )
    orders_df = deduplicated_df.groupBy("supplier_name").agg(
        *alias_columns(
            products="count(*)",
            out_of_stock_products="count_if(stock_quantity = 0)",
            order_units="sum(reorder_quantity)",
            order_cost="sum(reorder_quantity * unit_price)",
        )
    )
    return orders_df.join(scores_df, "supplier_name", "left")


def find_alternative_suppliers(gold_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """For each supplier's low-stock products, find the most reliable other supplier that has them in stock.

    Avoids a self-join on product name. Only the top two suppliers per name are needed: the alternative
    is the first, or the second if the first is the supplier itself.
    """
    supplier_stock_df = gold_df.groupBy("product_name", "supplier_name").agg(
        *alias_columns(
            low_stock_products="count_if(low_stock)",
            can_supply="any(status = 'Active' AND NOT low_stock)",
        )
    )
    scored_stock_df = materialise(
        LookupTable(scores_df, ["supplier_name"]).join(
            supplier_stock_df, skewed_like=gold_df
        )
    )
    available_df = scored_stock_df.filter("can_supply")
    top_suppliers_df = (
        top_n_per_group(
            available_df, ["product_name"], 2, get_reliability_ordering(), "place"
        )
        .groupBy("product_name")
        .agg(
            *alias_columns(
                leaders=f"sort_array(collect_list(struct(place, supplier_name AS name, {SCORE_COLUMN} AS score)))"
            )
        )
    )
    candidates_df = (
        available_df.groupBy("product_name")
        .agg(*alias_columns(able_suppliers="count(*)"))
        .join(top_suppliers_df, "product_name")
    )
    alternative_sql = "get(leaders, int(get(leaders, 0).name = supplier_name))"
    return (
        LookupTable(candidates_df, ["product_name"])
        .join(scored_stock_df.filter("low_stock_products > 0"))
        .select(
            "product_name",
            "supplier_name",
            "low_stock_products",
            *alias_columns(
                supplier_score=SCORE_COLUMN,
                candidates="nvl(able_suppliers, 0) - int(can_supply)",
                alternative_supplier=f"{alternative_sql}.name",
                alternative_score=f"{alternative_sql}.score",
            ),
        )
    )


def summarise_expiring_stock(
    typed_df: DataFrame, report_date: date, horizon_days: int
) -> DataFrame:
    """Sum stock and value per category and `expiry_state`: expired, expiring within the horizon, later or unknown."""
    days_left = col("days_left")
    expiry_state = first_matching_label(
        {
            "expired": days_left < 0,
            "expiring": days_left <= horizon_days,
            "later": days_left > horizon_days,
        },
        otherwise="unknown",
    )
    summary_df = (
        typed_df.withColumn("days_left", datediff("expiration_date", lit(report_date)))
        .groupBy("category", expiry_state.alias("expiry_state"))
        .agg(
            *alias_columns(
                products="count(*)",
                total_stock="sum(stock_quantity)",
                total_inventory_value="sum(inventory_value)",
            )
        )
    )
    category_value = F.sum("total_inventory_value").over(Window.partitionBy("category"))
    return summary_df.withColumn(
        "value_share_pct",
        try_divide(100 * col("total_inventory_value"), category_value),
    )


def enrich_sales_with_inventory(
    sales_df: DataFrame,
    silver_df: DataFrame,
    scores_df: DataFrame,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add the product's supplier, inventory risk and supplier score to each sale, keeping one row per sale.

    Pass the raw exports as `skewed_like` to detect hot keys (best-selling products) more cheaply.
    """
    products_df = silver_df.groupBy("product_id").agg(
        *alias_columns(
            supplier_name="min(supplier_name)",
            inventory_risk=f"if(any(low_stock), '{HIGH_RISK}', '{SAFE}')",
        )
    )
    product_lookup = LookupTable(
        LookupTable(scores_df, ["supplier_name"]).join(
            products_df, skewed_like=silver_df
        ),
        ["product_id"],
    )
    sale_lines_df = sales_df.select(
        "transaction_id",
        "store_id",
        "product_id",
        "transaction_time",
        "quantity",
        "total_amount",
    )
    enriched_df = product_lookup.join(sale_lines_df, skewed_like=skewed_like)
    return enriched_df.select(
        *sale_lines_df.columns, "supplier_name", "inventory_risk", SCORE_COLUMN
    )


def compute_stock_cover(silver_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Compute stock, units sold and days of cover at the observed sales rate for each product in either table.

    Aggregating a union needs one shuffle with partial aggregation; a full outer join would need more.
    """
    stock_df = silver_df.select("product_id", "stock_quantity")
    units_sold_df = sales_df.select(
        "product_id", "quantity", to_utc_date("transaction_time").alias("day")
    )
    product_totals_df = (
        stock_df.unionByName(units_sold_df, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            *alias_columns(
                stock="sum(stock_quantity)",
                sold="sum(quantity)",
                first_day="min(day)",
                last_day="max(day)",
            )
        )
    )
    materialised_df, metrics = materialise_with_metrics(
        product_totals_df, days="datediff(max(last_day), min(first_day)) + 1"
    )
    found_in = first_matching_label(
        {"sales_only": isnull("stock"), "inventory_only": isnull("sold")}, "both"
    )
    cover_days = try_divide(col("stock") * lit(metrics["days"]).cast("double"), "sold")
    return materialised_df.filter("product_id IS NOT NULL").select(
        "product_id",
        "stock",
        *alias_columns(
            units_sold="nvl(sold, 0)", found_in=found_in, cover_days=cover_days
        ),
    )


def assign_abc_classes(sales_df: DataFrame) -> DataFrame:
    """Rank products by revenue and assign class A, B or C by the cumulative revenue share of higher-ranked products."""
    sales_by_product = sales_df.filter("product_id IS NOT NULL").groupBy("product_id")
    revenue_df = sales_by_product.agg(
        *alias_columns(units_sold="sum(quantity)", revenue=exact_sum("total_amount"))
    )
    # Running totals in whole cents are exact, so classes do not depend on summation order.
    cents_sql = "rint(revenue * 100)"
    materialised_df, metrics = materialise_with_metrics(
        revenue_df.withColumn("revenue", exact_sum_to_double("revenue")),
        cents=f"sum({cents_sql})",
    )
    ranked_df = with_running_totals(
        materialised_df,
        [desc("revenue"), "product_id"],
        revenue_rank="1",
        cents_so_far=cents_sql,
    )

    def to_revenue_pct(amount_sql: str) -> Column:
        return try_divide(100 * expr(amount_sql), lit(metrics["cents"]).cast("double"))

    class_conditions = {
        name: to_revenue_pct(f"cents_so_far - {cents_sql}") < threshold
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    }
    return ranked_df.select(
        *materialised_df.columns,
        "revenue_rank",
        *alias_columns(
            cumulative_pct=to_revenue_pct("cents_so_far"),
            abc_class=first_matching_label(class_conditions, DEFAULT_ABC_CLASS),
        ),
    )
