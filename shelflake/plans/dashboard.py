"""Dashboard KPIs with their targets, and the datasets for its charts. All are computed from the clean gold rows."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, expr, struct

from shelflake.functions.columns import first_matching_label, alias_columns
from shelflake.functions.exact import exact_sum, exact_mean
from shelflake.operators.joins import LookupTable
from shelflake.plans.gold_rows import HIGH_RISK, TURNOVER_BINS, UNBINNED_LABEL
from shelflake.plans.segments import TOP_TIER
from shelflake.plans.trends import with_previous_month

# Targets in percent, except for turnover, which is a rate.
LOW_STOCK_TARGET = 20
HIGH_RISK_TARGET = 30
ACTIVE_TARGET = 70
TOP_SUPPLIER_TARGET = 30
TURNOVER_TARGET = 50
# A low-stock share above the alert threshold is red. Turnover thresholds are inclusive minimums; below all is critical.
LOW_STOCK_ALERT_THRESHOLD = 40
TURNOVER_STATUS_THRESHOLDS = {"Sehat": TURNOVER_TARGET, "Perlu Monitor": 30}
CRITICAL_TURNOVER_STATUS = "Kritis"

SLICERS = ("category", "month", "inventory_risk", "turnover_category")
# SQL literal that represents an unfiltered slicer in a combination key.
_SLICER_WILDCARD = "'*'"


def classify_low_stock_share(share: Column) -> Column:
    """Classify a percentage of low-stock products as red, amber or green."""
    return first_matching_label(
        {"red": share > LOW_STOCK_ALERT_THRESHOLD, "amber": share >= LOW_STOCK_TARGET},
        otherwise="green",
    )


def low_stock_alert(gold_df: DataFrame) -> DataFrame:
    """Compute the low-stock share, its band and `target_met`, per category and overall (null category)."""
    counts_df = gold_df.rollup("category").agg(
        *alias_columns(products="count(*)", low_stock_products="count_if(low_stock)")
    )
    share = expr("100D * low_stock_products / products")
    band = classify_low_stock_share(share)
    return counts_df.select(
        "*",
        *alias_columns(
            low_stock_alert=share, band=band, target_met=share < LOW_STOCK_TARGET
        ),
    )


def _aggregate_with_avg_turnover(grouped: GroupedData, **aggregates: str) -> DataFrame:
    """Compute the given aggregates plus `avg_turnover`.

    An exact sum is used so that floating-point error cannot push a mean that equals a threshold below it.
    """
    turnover_aggs = alias_columns(
        rate_sum=exact_sum("inventory_turnover_rate"),
        rates="count(inventory_turnover_rate)",
    )
    aggregated_df = grouped.agg(*alias_columns(**aggregates), *turnover_aggs)
    return aggregated_df.withColumn(
        "avg_turnover", exact_mean("rate_sum", "rates")
    ).drop("rate_sum", "rates")


def turnover_status(gold_df: DataFrame) -> DataFrame:
    """Compute mean turnover and its status, per category and overall (null category)."""
    means_df = _aggregate_with_avg_turnover(
        gold_df.rollup("category"), products="count(*)"
    )
    conditions = {
        status: col("avg_turnover") >= threshold
        for status, threshold in TURNOVER_STATUS_THRESHOLDS.items()
    }
    return means_df.withColumn(
        "turnover_status",
        first_matching_label(conditions, otherwise=CRITICAL_TURNOVER_STATUS),
    )


def high_risk_share(gold_df: DataFrame) -> DataFrame:
    """Compute the share of high-risk products per `period`: each order month, `unknown` and `all`."""
    counts_df = (
        gold_df.withColumn("period", expr("nvl(month, 'unknown')"))
        .rollup("period")
        .agg(
            *alias_columns(
                products="count(*)",
                high_risk_products=f"count_if(inventory_risk = '{HIGH_RISK}')",
            )
        )
        .fillna("all", "period")
    )
    share = expr("100D * high_risk_products / products")
    return counts_df.select(
        "*", *alias_columns(high_risk_pct=share, target_met=share < HIGH_RISK_TARGET)
    )


def active_rate(gold_df: DataFrame) -> DataFrame:
    """Compute the share of active products, per category and overall (null category)."""
    counts_df = gold_df.rollup("category").agg(
        *alias_columns(
            total_products="count(*)", active_products="count_if(status = 'Active')"
        )
    )
    share = expr("100D * active_products / total_products")
    return counts_df.select(
        "*", *alias_columns(active_rate=share, target_met=share > ACTIVE_TARGET)
    )


def top_supplier_rate(gold_df: DataFrame, tiers_df: DataFrame) -> DataFrame:
    """Compute the share of suppliers in the top tier, per category and overall (null category)."""
    tier_lookup = LookupTable(
        tiers_df.selectExpr("supplier_name", f"supplier_tier = '{TOP_TIER}' AS is_top"),
        ["supplier_name"],
    )
    category_suppliers_df = tier_lookup.join(
        gold_df.select("category", "supplier_name").distinct(),
        skewed_like=tier_lookup.rows,
    )
    counts_df = (
        category_suppliers_df.unionByName(tier_lookup.rows, allowMissingColumns=True)
        .groupBy("category")
        .agg(*alias_columns(suppliers="count(*)", top_suppliers="count_if(is_top)"))
    )
    share = expr("100D * top_suppliers / suppliers")
    return counts_df.select(
        "*",
        *alias_columns(top_supplier_rate=share, target_met=share > TOP_SUPPLIER_TARGET),
    )


def target_gaps(gold_df: DataFrame, tiers_df: DataFrame) -> DataFrame:
    """Build a scorecard comparing four KPIs with their targets. A positive `gap` means the KPI is above its target."""

    def build_kpi_sql(
        kpi: str, metric_col: str, target: int, unit: str, comparison_op: str
    ) -> str:
        return (
            f"struct('{kpi}' AS kpi, {metric_col} AS measured, {target}D AS target, '{unit}' AS unit,"
            f" {metric_col} - {target} AS gap, {metric_col} {comparison_op} {target} AS target_met)"
        )

    def build_percent_sql(condition: str) -> str:
        return f"try_divide(100D * count_if({condition}), count(*))"

    def unpivot_kpis(metrics_df: DataFrame, *kpi_structs: str) -> DataFrame:
        return metrics_df.selectExpr(f"inline(array({', '.join(kpi_structs)}))")

    product_kpis_df = unpivot_kpis(
        _aggregate_with_avg_turnover(
            gold_df.groupBy(),
            low_pct=build_percent_sql("low_stock"),
            active_pct=build_percent_sql("status = 'Active'"),
        ),
        build_kpi_sql("Low Stock Ratio", "low_pct", LOW_STOCK_TARGET, "%", "<"),
        build_kpi_sql("Active Product %", "active_pct", ACTIVE_TARGET, "%", ">"),
        build_kpi_sql("Avg Turnover Rate", "avg_turnover", TURNOVER_TARGET, "x", ">="),
    )
    supplier_metrics_df = tiers_df.agg(
        *alias_columns(top_pct=build_percent_sql(f"supplier_tier = '{TOP_TIER}'"))
    )
    return product_kpis_df.union(
        unpivot_kpis(
            supplier_metrics_df,
            build_kpi_sql(
                "Supplier Top Tier", "top_pct", TOP_SUPPLIER_TARGET, "%", ">"
            ),
        )
    )


def inventory_trend(gold_df: DataFrame) -> DataFrame:
    """Aggregate value, sales and low stock per category and last-order month, with month-over-month sales change."""
    monthly_df = (
        gold_df.filter("month IS NOT NULL")
        .groupBy("category", "month")
        .agg(
            *alias_columns(
                products="count(*)",
                total_inventory_value="sum(inventory_value)",
                total_sales_volume="sum(sales_volume)",
                low_stock_pct="100D * count_if(low_stock) / count(*)",
            )
        )
    )
    return with_previous_month(
        monthly_df,
        "category",
        "total_sales_volume",
        "previous_sales_volume",
        "sales_change_pct",
    )


def turnover_heatmap(gold_df: DataFrame) -> DataFrame:
    """Count products per turnover bin and sum the low-turnover inventory value, for each category and risk level."""
    bin_labels = {f"{label.lower()}_products": label for label in TURNOVER_BINS} | {
        "unbinned_products": UNBINNED_LABEL
    }
    count_exprs = {
        name: f"count_if(turnover_category = '{label}')"
        for name, label in bin_labels.items()
    }
    low_turnover_value = "sum(if(turnover_category = 'Low', inventory_value, 0))"
    return gold_df.groupBy("category", "inventory_risk").agg(
        *alias_columns(**count_exprs, low_turnover_value=low_turnover_value)
    )


def _slicer_key_sql(slicer: str) -> str:
    """Return SQL for one slicer's part of a combination key. Values are length-prefixed to prevent key collisions."""
    return f"nvl(concat(octet_length({slicer}), ':', {slicer}), '-')"


def _count_suppliers_per_combination(gold_df: DataFrame) -> DataFrame:
    """Compute the exact distinct count of `suppliers` for each slicer `combination` key.

    Each supplier gets one row per category and one for all categories, each holding its set of values
    for the other slicers. The set size is bounded by the number of months and a few classes, regardless
    of the number of products and categories. Rollup keys are deduplicated within the row, so they are
    never shuffled or sorted, and each task holds only one count per combination.
    """
    other_slicers = [name for name in SLICERS if name != "category"]
    keyed_df = gold_df.filter("supplier_name IS NOT NULL").select(
        "supplier_name",
        *alias_columns(
            category=f"explode(array({_slicer_key_sql('category')}, {_SLICER_WILDCARD}))",
            cell=struct(
                *alias_columns(
                    **{name: _slicer_key_sql(name) for name in other_slicers}
                )
            ),
        ),
    )
    supplier_cells_df = keyed_df.groupBy("supplier_name", "category").agg(
        *alias_columns(cells="collect_set(cell)")
    )
    grouping_sets = product(
        *((f"cell.{name}", _SLICER_WILDCARD) for name in other_slicers)
    )
    rollup_keys_sql = ", ".join(
        f"concat({', '.join(grouping_set)})" for grouping_set in grouping_sets
    )
    exploded_df = supplier_cells_df.selectExpr(
        "category",
        f"explode(array_distinct(flatten(transform(cells, cell -> array({rollup_keys_sql}))))) AS others",
    )
    counts_df = exploded_df.groupBy("category", "others").count()
    return counts_df.select(
        *alias_columns(combination="concat(category, others)", suppliers="count")
    )


def slicer_totals(gold_df: DataFrame) -> DataFrame:
    """Aggregate the measures for every slicer combination; `unsliced` is a bitmask of the unfiltered slicers.

    A `cube` with a distinct count would shuffle every row sixteen times. Instead, only pre-aggregated
    sums are cubed, and suppliers are counted separately. This scans the input twice, so materialise it first.
    """
    aggregates = {
        "products": "count(*)",
        "value": "sum(inventory_value)",
        "sales": "sum(sales_volume)",
        "turnover": "sum(inventory_turnover_rate)",
        "low_stock": "count_if(low_stock)",
        "active": "count_if(status = 'Active')",
    }
    preaggregated_df = gold_df.groupBy(*SLICERS).agg(*alias_columns(**aggregates))
    key_parts = (
        f"if(grouping({name}) = 0, {_slicer_key_sql(name)}, {_SLICER_WILDCARD})"
        for name in SLICERS
    )
    totals_df = preaggregated_df.cube(*SLICERS).agg(
        *alias_columns(
            unsliced="int(grouping_id())", combination=f"concat({', '.join(key_parts)})"
        ),
        *alias_columns(**{name: f"sum({name})" for name in aggregates}),
    )
    return totals_df.join(
        _count_suppliers_per_combination(gold_df), "combination", "left"
    ).select(
        "unsliced",
        *SLICERS,
        "products",
        *alias_columns(
            suppliers="nvl(suppliers, 0)",
            total_inventory_value="value",
            total_sales_volume="sales",
            avg_turnover="turnover / products",
            low_stock_pct="100D * low_stock / products",
            active_pct="100D * active / products",
        ),
    )


def segment_totals(segmented_df: DataFrame) -> DataFrame:
    """Aggregate the headline measures for every segment and category combination; null means unfiltered."""
    return segmented_df.cube("cluster_label", "category").agg(
        *alias_columns(
            products="count(*)",
            total_inventory_value="sum(inventory_value)",
            total_sales_volume="sum(sales_volume)",
            avg_turnover="avg(inventory_turnover_rate)",
            low_stock_pct="100D * count_if(low_stock) / count(*)",
            active_pct="100D * count_if(status = 'Active') / count(*)",
        )
    )


def scatter_feed(
    segmented_df: DataFrame,
    labels: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Build scatter plot data of sales against stock per category and segment, counting the products at each point."""
    for column, selected_values in (
        ("cluster_label", labels),
        ("category", categories),
    ):
        if selected_values is not None:
            segmented_df = segmented_df.filter(col(column).isin(list(selected_values)))
    coordinates = [
        col(name).cast("bigint") for name in ("sales_volume", "stock_quantity")
    ]
    return segmented_df.groupBy("category", "cluster_label", *coordinates).agg(
        *alias_columns(
            products="count(*)", low_stock_products="count_if(boolean(low_stock))"
        )
    )
