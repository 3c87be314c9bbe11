"""Drift monitoring for segmentation models: segment migration and feature drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, log

from shelflake.functions.columns import first_matching_label, alias_columns
from shelflake.operators.joins import LookupTable
from shelflake.operators.ordering import get_first_per_group
from shelflake.operators.scaling import Scaling
from shelflake.plans.segmentation import SegmentModel

NEW_PRODUCT_LABEL = "New"
# Bins are half a standard deviation wide and centred on the mean. The outermost bin on each side is open-ended.
BIN_WIDTH, OUTERMOST_BIN = 0.5, 6
# Conventional population stability index (PSI) thresholds, as inclusive lower bounds.
DRIFT_THRESHOLDS = {"refit": 0.25, "watch": 0.1, "stable": 0.0}


def compute_segment_migration(
    model: SegmentModel, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Compute product count and inventory value per segment transition for the products in `after_df`.

    `after_df` must have one row per product. Duplicates in `before_df` resolve to the highest-value row.
    """
    current_df = model.assign(after_df).selectExpr(
        "product_id", "cluster_label AS to_label", "inventory_value AS value_after"
    )
    current_lookup = LookupTable(current_df, ["product_id"])
    previous_df = model.assign(current_lookup.prefilter(before_df))
    deduplicated_df = get_first_per_group(
        previous_df, ["product_id"], [desc("inventory_value"), "cluster_id"]
    )
    transitions_df = (
        current_lookup.rows.join(deduplicated_df, "product_id", "left")
        .groupBy(
            coalesce("cluster_label", lit(NEW_PRODUCT_LABEL)).alias("from_label"),
            "to_label",
        )
        .agg(
            *alias_columns(
                products="count(*)",
                value_before="nvl(sum(inventory_value), 0)",
                value_after="sum(value_after)",
            )
        )
    )
    source_segment_total = F.sum("products").over(Window.partitionBy("from_label"))
    return transitions_df.withColumn(
        "share_pct", 100 * col("products") / source_segment_total
    )


def compute_feature_drift(
    baseline_df: DataFrame, current_df: DataFrame, scaling: Scaling
) -> DataFrame:
    """Compute the mean shift and population stability index (PSI) of each feature.

    Both use z-scores from the model's `scaling`. All rows of both inputs are included, even outliers,
    because they are the earliest sign of drift.
    """
    features = scaling.features
    combined_df = baseline_df.selectExpr(*features, "false AS is_current").union(
        current_df.selectExpr(*features, "true")
    )
    standardised_df = (
        scaling.apply(combined_df)
        .select("is_current", *scaling.axes)
        .toDF("is_current", *features)
    )
    bin_index = expr(
        f"least(greatest(floor(z / {BIN_WIDTH}D + 0.5D), -{OUTERMOST_BIN}), {OUTERMOST_BIN})"
    )
    histogram_df = (
        standardised_df.unpivot("is_current", list(features), "feature", "z")
        .groupBy("feature", bin_index)
        .agg(
            *alias_columns(
                old="count_if(NOT is_current)",
                new="count_if(is_current)",
                old_sum="sum(if(is_current, 0, z))",
                new_sum="sum(if(is_current, z, 0))",
            )
        )
    )
    # Additive smoothing (0.5 per bin) keeps the logarithm finite when a bin is empty on one side.
    baseline_share, current_share = (
        (col(count_column) + 0.5)
        / F.sum(col(count_column) + 0.5).over(Window.partitionBy("feature"))
        for count_column in ("old", "new")
    )
    bins_by_feature = histogram_df.withColumn(
        "term", (current_share - baseline_share) * log(current_share / baseline_share)
    ).groupBy("feature")
    report_df = bins_by_feature.agg(
        *alias_columns(
            fitted_rows="sum(old)",
            current_rows="sum(new)",
            mean_shift="try_divide(sum(new_sum), sum(new)) - try_divide(sum(old_sum), sum(old))",
            stability_index="if(sum(old) > 0 AND sum(new) > 0, sum(term), NULL)",
        )
    )
    drift_conditions = {
        level: col("stability_index") >= threshold
        for level, threshold in DRIFT_THRESHOLDS.items()
    }
    return report_df.withColumn("drift", first_matching_label(drift_conditions))
