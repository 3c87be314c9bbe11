"""Segmentation queries: product segments, supplier tiers, customer segments and cluster quality metrics."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelflake.concurrency import run_concurrently
from shelflake.jobs.scoring import write_fit_report, segment_files
from shelflake.operators import cluster_quality
from shelflake.operators.scaling import Points, Scaling
from shelflake.plans import kpi_tables, segment_drift, segments
from shelflake.plans.segmentation import CANDIDATE_K_VALUES, Segmentation
from shelflake.plans.segments import PRODUCT_CONFIG
from shelflake.queries import inputs
from shelflake.schemas import GOLD_ROWS, PRODUCT_CLUSTERS
from shelflake.sources.scratch import new_scratch_path
from shelflake.sources.tables import create_small_df, table_path

# Existing categorical columns that serve as baselines for the learned segments.
EXISTING_GROUPINGS = ("category", "status", "inventory_risk", "turnover_category")
# Default initial centroids when there is no previous run: z-scores of -1, 0 and +1 in every feature.
DIAGONAL_CENTRES = tuple(
    (offset,) * len(PRODUCT_CONFIG.features) for offset in (-1.0, 0.0, 1.0)
)


def _fit_segmentations(spark: SparkSession, data_dir: str) -> list[Segmentation]:
    kpi_df = inputs.load_kpi_rows(spark, data_dir)
    return run_concurrently(
        spark,
        lambda: Segmentation(kpi_df, PRODUCT_CONFIG),
        lambda: inputs.fit_supplier_segmentation(kpi_df),
    )


def _load_points_with_groupings(spark: SparkSession, data_dir: str) -> Points:
    clean_df = inputs.load_clean_rows(
        spark, data_dir, [*PRODUCT_CONFIG.features, *EXISTING_GROUPINGS]
    )
    return Points.of(
        clean_df,
        Scaling.fit(clean_df, PRODUCT_CONFIG.features),
        carry=EXISTING_GROUPINGS,
    )


def product_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised features used for product segmentation."""
    return segments.standardise_product_features(
        inputs.load_clean_rows(
            spark, data_dir, ["product_id", *PRODUCT_CONFIG.features]
        )
    )


def gold_product_clusters(
    spark: SparkSession, data_dir: str, log_to: str | None = None
) -> DataFrame:
    """Each product as Low, High or Premium Stock, by its stock, price, sales, turnover and value."""
    input_columns = [name for name in PRODUCT_CLUSTERS.names if name in GOLD_ROWS.names]
    segmentation = inputs.fit_product_segmentation(spark, data_dir, input_columns)
    write_fit_report(segmentation, log_to or new_scratch_path(spark), inputs.RUN_TIME)
    return segments.build_product_clusters(segmentation.assigned())


def gold_product_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, feature means, and low-stock and status counts of each product segment."""
    segmentation = inputs.fit_product_segmentation(
        spark, data_dir, kpi_tables.INPUT_COLUMNS
    )
    return segments.summarise_product_clusters(segmentation.assigned())


def product_segment_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a recommendation for each product segment, most expensive segment first."""
    return segments.segment_notes(gold_product_cluster_summary(spark, data_dir))


def gold_supplier_clusters(
    spark: SparkSession, data_dir: str, log_to: str | None = None
) -> DataFrame:
    """Cluster suppliers into Top, Average and At-Risk tiers by their performance metrics."""
    segmentation = inputs.fit_supplier_segmentation(
        inputs.load_kpi_rows(spark, data_dir)
    )
    write_fit_report(segmentation, log_to or new_scratch_path(spark), inputs.RUN_TIME)
    return segments.build_supplier_clusters(segmentation)


def supplier_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier count, mean score, low stock and sales per tier, with a procurement recommendation."""
    segmentation = inputs.fit_supplier_segmentation(
        inputs.load_kpi_rows(spark, data_dir)
    )
    return segments.tier_summary(segments.build_supplier_clusters(segmentation))


def product_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product segmentations for k = 2 to 5 on four cluster quality metrics."""
    return inputs.fit_product_segmentation(
        spark, data_dir, also_try=CANDIDATE_K_VALUES
    ).k_search()


def supplier_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare supplier segmentations for k = 2 to 5 on four cluster quality metrics."""
    return inputs.fit_supplier_segmentation(
        inputs.load_kpi_rows(spark, data_dir), also_try=CANDIDATE_K_VALUES
    ).k_search()


def product_restart_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the ten restarts of the product segmentation agree, and which one is selected."""
    return inputs.fit_product_segmentation(spark, data_dir).restart_stability()


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid of each product segment and supplier tier, and how much each feature distinguishes it."""
    product_segmentation, supplier_segmentation = _fit_segmentations(spark, data_dir)
    return DataFrame.union(
        *run_concurrently(
            spark, product_segmentation.centroids, supplier_segmentation.centroids
        )
    )


def cluster_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics for both segmentations, with the dashboard's ratings and silhouette target."""
    return segments.build_evaluation_report(_fit_segmentations(spark, data_dir))


def grouping_separation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline inertia, Calinski-Harabasz and Davies-Bouldin scores for the existing groupings."""
    label_columns = {name: col(name) for name in EXISTING_GROUPINGS}
    metrics = cluster_quality.separation(
        _load_points_with_groupings(spark, data_dir), label_columns
    )
    schema = "grouped_by string, points bigint, k bigint, inertia double, calinski_harabasz double, davies_bouldin double"
    return create_small_df(
        spark,
        [(name, *astuple(separation)) for name, separation in metrics.items()],
        schema,
    )


def grouping_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate baseline Euclidean silhouette scores for the existing groupings."""
    points = _load_points_with_groupings(spark, data_dir)
    estimates = cluster_quality.estimate_silhouettes(
        points, {name: col(name) for name in EXISTING_GROUPINGS}
    )
    rows = [
        (name, points.rows, estimate.k, estimate.value)
        for name, estimate in estimates.items()
    ]
    return create_small_df(
        spark, rows, "grouped_by string, points bigint, k bigint, silhouette double"
    )


def product_segments_warm_start(
    spark: SparkSession,
    data_dir: str,
    centres: Sequence[Sequence[float]] = DIAGONAL_CENTRES,
) -> DataFrame:
    """Trace how the product segments converge from the given standardised centroids, such as the previous run's."""
    return segments.trace_warm_start(
        inputs.load_clean_rows(spark, data_dir, PRODUCT_CONFIG.features), centres
    )


def segment_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a segment to each record in the landed inventory files using the saved product model."""
    model_path = inputs.fit_and_save_product_model(spark, data_dir)
    source_path = table_path(data_dir, "inventory_csv_records")
    return segment_files(
        spark,
        source_path,
        model_path,
        new_scratch_path(spark),
        inputs.RUN_TIME,
        "parquet",
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how inventory updates moved products, and their value, between product segments."""
    cleaning = inputs.fit_cleaning(
        spark, data_dir, ["product_id", *PRODUCT_CONFIG.features]
    )
    model = Segmentation(cleaning.rows, PRODUCT_CONFIG).model
    return segment_drift.compute_segment_migration(
        model, cleaning.distinct, inputs.load_latest_updates(spark, data_dir)
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the updated products and the inventory used to fit the segments."""
    cleaning = inputs.fit_cleaning(spark, data_dir, PRODUCT_CONFIG.features)
    scaling = Scaling.fit(cleaning.rows, PRODUCT_CONFIG.features)
    return segment_drift.compute_feature_drift(
        cleaning.distinct, inputs.load_latest_updates(spark, data_dir), scaling
    )


def category_product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product as Low, High or Premium Stock among the goods of its own category."""
    clean_df = inputs.load_clean_rows(
        spark, data_dir, ["product_id", "category", *PRODUCT_CONFIG.features]
    )
    return segments.segment_products_per_category(clean_df)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster web shop customers into three segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(inputs.load_web_sales(spark, data_dir))
