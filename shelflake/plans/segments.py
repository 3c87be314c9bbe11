"""Product segments, supplier tiers and customer segments, with their summary tables."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    datediff,
    desc,
    format_string,
    get,
    lit,
    when,
)

from shelflake import schemas
from shelflake.concurrency import run_concurrently
from shelflake.functions.columns import evaluate_once, alias_columns
from shelflake.functions.exact import exact_sum, exact_sum_to_double
from shelflake.functions.geometry import distances_to_centres, argmin_distance
from shelflake.functions.utc import to_utc_date
from shelflake.operators import kmeans
from shelflake.operators.joins import LookupTable
from shelflake.operators.ordering import top
from shelflake.operators.outliers import fit_outlier_bounds, within
from shelflake.operators.scaling import GroupScaler, Points, Scaling
from shelflake.plans import kpi_tables
from shelflake.plans.segmentation import (
    SILHOUETTE_TARGET,
    SegmentationConfig,
    Segmentation,
)
from shelflake.sources.scratch import materialise_with_metrics
from shelflake.sources.tables import create_small_df

PRODUCT_CONFIG = SegmentationConfig(
    name="product",
    features=(
        "stock_quantity",
        "unit_price",
        "sales_volume",
        "inventory_turnover_rate",
        "inventory_value",
    ),
    ranked_by="inventory_value",
    labels=("Low Stock", "High Stock", "Premium Stock"),
)
SUPPLIER_CONFIG = SegmentationConfig(
    name="supplier",
    features=(
        "total_products",
        "avg_turnover_rate",
        "low_stock_count",
        "total_sales_volume",
        kpi_tables.SCORE_COLUMN,
    ),
    ranked_by=kpi_tables.SCORE_COLUMN,
    labels=("At-Risk Supplier", "Average Supplier", "Top Supplier"),
)
CUSTOMER_CONFIG = SegmentationConfig(
    name="customer",
    features=("purchases", "total_spend", "days_since_last"),
    ranked_by="total_spend",
    labels=("1", "2", "3"),
)
TOP_TIER = SUPPLIER_CONFIG.labels[-1]
# Output column names for the standardised product features.
SCALED_PRODUCT_COLUMNS = ("z_stock", "z_price", "z_sales", "z_turnover", "z_value")

# Dashboard labels for good, fair and weak silhouette scores, per model and overall.
GOOD_SILHOUETTE_THRESHOLD = 0.5
MODEL_VERDICTS = ("BAIK", "CUKUP", "LEMAH")
OVERALL_VERDICTS = ("SANGAT BAIK", "CUKUP BAIK", "PERLU REVIEW")

_SEGMENT_NOTES = {
    "Premium Stock": (
        "%d products at about %d a unit and %d in stock value each. Monitor them closely.",
        ("avg_unit_price", "avg_inventory_value"),
    ),
    "High Stock": (
        "%d products holding about %d units each. Check them for overstock.",
        ("avg_stock",),
    ),
    "Low Stock": (
        "%d products holding about %d units each, %d%% of them below their reorder level. Reorder soon.",
        ("avg_stock", "low_stock_pct"),
    ),
}
_TIER_NOTES = {
    "Top Supplier": "Rely on these suppliers for key categories and consider longer agreements.",
    "Average Supplier": "Monitor these suppliers and agree on turnover targets.",
    "At-Risk Supplier": "Review these suppliers soon and seek alternatives.",
}


def _map_labels(column: str, mapping: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(col(column) == label, value) for label, value in mapping.items())
    )


def standardise_product_features(products_df: DataFrame) -> DataFrame:
    """Return `product_id` and the five standardised features for each row."""
    scaling = Scaling.fit(products_df, PRODUCT_CONFIG.features)
    return (
        scaling.apply(products_df)
        .select("product_id", *scaling.axes)
        .toDF("product_id", *SCALED_PRODUCT_COLUMNS)
    )


def build_product_clusters(assigned_df: DataFrame) -> DataFrame:
    """Select each product's features and segment, cast to the `PRODUCT_CLUSTERS` schema."""
    return assigned_df.select(
        *(col(field.name).cast(field.dataType) for field in schemas.PRODUCT_CLUSTERS)
    )


def summarise_product_clusters(assigned_df: DataFrame) -> DataFrame:
    """Compute size, feature means, low-stock metrics and status counts per product segment."""
    column_renames = {
        f"{status}_products": f"{status}_count"
        for status in ("active", "backordered", "discontinued")
    }
    totals_df = kpi_tables.totals(assigned_df, ["cluster_label"]).withColumnsRenamed(
        column_renames
    )
    return kpi_tables.select_measures(totals_df, schemas.PRODUCT_CLUSTER_SUMMARY.names)


def segment_notes(summary_df: DataFrame) -> DataFrame:
    """Build a recommendation for each product segment, ranked by descending average unit price."""
    notes = {
        label: format_string(
            template,
            "product_count",
            *(bround(name).cast("bigint") for name in metric_columns),
        )
        for label, (template, metric_columns) in _SEGMENT_NOTES.items()
    }
    ranked_df = top(
        summary_df,
        len(PRODUCT_CONFIG.labels),
        [desc("avg_unit_price"), "cluster_label"],
        "price_rank",
    )
    note = _map_labels("cluster_label", notes)
    return ranked_df.select(
        "cluster_label",
        "price_rank",
        "product_count",
        "avg_unit_price",
        note.alias("note"),
    )


def build_supplier_clusters(segmentation: Segmentation) -> DataFrame:
    """Return each supplier with its features and tier."""
    column_renames = {
        "cluster_id": "supplier_cluster_id",
        "cluster_label": "supplier_tier",
    }
    return (
        segmentation.assigned()
        .withColumnsRenamed(column_renames)
        .select(*schemas.SUPPLIER_CLUSTERS.names)
    )


def tier_summary(tiers_df: DataFrame) -> DataFrame:
    """Return the supplier count, average metrics and a recommendation per tier; `tier_order` 1 is the best."""
    summary_df = tiers_df.groupBy("supplier_tier").agg(
        *alias_columns(
            suppliers="count(*)",
            avg_score=f"avg({kpi_tables.SCORE_COLUMN})",
            avg_low_stock_count="avg(low_stock_count)",
            avg_sales_volume="avg(total_sales_volume)",
        )
    )
    tier_order = _map_labels(
        "supplier_tier",
        {
            tier: lit(rank)
            for rank, tier in enumerate(reversed(SUPPLIER_CONFIG.labels), 1)
        },
    )
    note = _map_labels(
        "supplier_tier", {tier: lit(text) for tier, text in _TIER_NOTES.items()}
    )
    return summary_df.select(
        "supplier_tier",
        tier_order.alias("tier_order"),
        *summary_df.columns[1:],
        note.alias("note"),
    )


def verdict(
    silhouette: float | None, labels: Sequence[str] = MODEL_VERDICTS
) -> tuple[str, bool]:
    """Return the verdict label for a silhouette score and whether the score meets the target."""
    good, fair, weak = labels
    if silhouette is None or silhouette < SILHOUETTE_TARGET:
        return weak, False
    return good if silhouette >= GOOD_SILHOUETTE_THRESHOLD else fair, True


def build_evaluation_report(segmentations: Sequence[Segmentation]) -> DataFrame:
    """Report metrics and a verdict for each published model, plus an `overall` row with the mean silhouette score."""
    spark = segmentations[0].rows.sparkSession
    model_metrics = run_concurrently(
        spark, *(segmentation.published_quality for segmentation in segmentations)
    )
    rows = []
    for segmentation, metrics in zip(segmentations, model_metrics):
        model_name = segmentation.recipe.name
        separation = metrics.separation
        separation_scores = (
            separation.davies_bouldin,
            separation.calinski_harabasz,
            separation.inertia,
        )
        silhouette = metrics.silhouette.value
        rows.append(
            (
                model_name,
                separation.k,
                separation.points,
                silhouette,
                *separation_scores,
                *verdict(silhouette),
            )
        )
    silhouettes = [metrics.silhouette.value for metrics in model_metrics]
    mean_silhouette = (
        None if None in silhouettes else sum(silhouettes) / len(silhouettes)
    )
    rows.append(
        (
            "overall",
            None,
            None,
            mean_silhouette,
            None,
            None,
            None,
            *verdict(mean_silhouette, OVERALL_VERDICTS),
        )
    )
    schema = (
        "model string, k int, points bigint, silhouette double, davies_bouldin double, calinski_harabasz double,"
        " inertia double, verdict string, target_met boolean"
    )
    return create_small_df(spark, rows, schema)


def trace_warm_start(
    products_df: DataFrame, initial_centres: Sequence[Sequence[float]]
) -> DataFrame:
    """Refit the product segments from the given standardised centres, returning one row per iteration and cluster."""
    points = Points.of(products_df, Scaling.fit(products_df, PRODUCT_CONFIG.features))
    iterations = kmeans.run_lloyd_passes(
        points.frame,
        points.axes,
        [kmeans.Initialisation(np.array(initial_centres, dtype=float))],
    )
    trace_rows = [
        (
            iteration,
            cluster_id,
            int(fit.members[cluster_id]),
            *fit.means[cluster_id].tolist(),
            float(fit.cluster_inertia[cluster_id]),
        )
        for iteration, (fit,) in enumerate(iterations, 1)
        for cluster_id in range(fit.k)
    ]
    coordinates_ddl = ", ".join(f"{column} double" for column in SCALED_PRODUCT_COLUMNS)
    schema = f"round_no int, cluster_id int, members bigint, {coordinates_ddl}, inertia double"
    return create_small_df(products_df.sparkSession, trace_rows, schema)


def segment_products_per_category(products_df: DataFrame) -> DataFrame:
    """Segment products within each category. The label is null if the category has too few products."""
    features = PRODUCT_CONFIG.features
    k = len(PRODUCT_CONFIG.labels)
    scaler = GroupScaler(products_df, "category", features)
    points = Points.of(products_df, scaler, carry=["category"])
    centres_lookup = LookupTable(
        kmeans.fit_per_group(points, "category", k, PRODUCT_CONFIG.rank_axis),
        ["category"],
    )
    with_centres_df = centres_lookup.join(
        scaler.apply(products_df), skewed_like=products_df
    )
    distances_df = evaluate_once(
        with_centres_df, distances=distances_to_centres(scaler.axes, "centres", k)
    )
    label = get(lit(list(PRODUCT_CONFIG.labels)), argmin_distance(col("distances")))
    return distances_df.select(
        "product_id", "category", *features, label.alias("cluster_label")
    )


def segment_customers(sales_df: DataFrame) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM). Outliers are flagged and get a null segment."""
    customer_totals_df = (
        sales_df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                purchases="count(*)",
                spend=exact_sum("total_amount"),
                last_day=F.max(to_utc_date("transaction_time")),
            )
        )
        .select(
            "customer_id",
            "purchases",
            exact_sum_to_double("spend").alias("total_spend"),
            "last_day",
        )
    )
    materialised_df, metrics = materialise_with_metrics(
        customer_totals_df, last_day="max(last_day)"
    )
    recency = datediff(lit(metrics["last_day"]).cast("date"), "last_day")
    customers_df = materialised_df.withColumn("days_since_last", recency).drop(
        "last_day"
    )

    is_inlier = within(fit_outlier_bounds(customers_df, ["purchases", "total_spend"]))
    model = Segmentation(customers_df.filter(is_inlier), CUSTOMER_CONFIG).model
    segment = when(is_inlier, col("cluster_label").cast("int"))
    return model.assign(customers_df).select(
        *customers_df.columns, *alias_columns(is_outlier=~is_inlier, segment=segment)
    )
