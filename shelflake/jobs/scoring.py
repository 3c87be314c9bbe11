"""Report segmentation fit metrics and score new inventory files with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators.cluster_quality import SilhouetteEstimate
from shelflake.plans import inventory
from shelflake.plans.bronze import IS_LOADED, CsvFiles
from shelflake.plans.inventory_files import parse_inventory_records
from shelflake.plans.segmentation import SILHOUETTE_TARGET, Segmentation, SegmentModel
from shelflake.sources.csv_records import read_records
from shelflake.sources.run_log import RunLog
from shelflake.sources.scratch import materialise_with_metrics, scratch_scope
from shelflake.sources.tables import read_parquet, write_parquet


def log_fit_metrics(
    log: RunLog, segmentation: Segmentation, silhouette: SilhouetteEstimate
) -> None:
    """Log a fit's dropped row count, convergence status, and silhouette score against the target."""
    model_name = segmentation.recipe.name
    log.counts(
        model_name,
        {
            "rows_without_features": segmentation.rows_dropped(),
            "silhouette": silhouette.value,
            "silhouette_standard_error": silhouette.standard_error,
            "silhouette_cell_error": silhouette.cell_error,
            "silhouette_target": SILHOUETTE_TARGET,
        },
    )
    target_met = silhouette.value is not None and silhouette.value >= SILHOUETTE_TARGET
    for check_name, passed in {
        "target_met": target_met,
        "converged": segmentation.published.has_converged,
    }.items():
        (log.info if passed else log.warning)(f"{model_name}.{check_name}", passed)


def write_fit_report(segmentation: Segmentation, output: str, run_time: str) -> None:
    """Write the metrics from `log_fit_metrics` to the run log under `output`."""
    with RunLog(segmentation.rows.sparkSession, output, "segment_fit", run_time) as log:
        log_fit_metrics(log, segmentation, segmentation.silhouette())


def segment_files(
    spark: SparkSession,
    source: str,
    model_path: str,
    output: str,
    run_time: str,
    source_format: str = "csv",
) -> DataFrame:
    """Assign a segment to every record that has all five features, overwrite `segments`, and return the written data.

    No refitting or cleaning is done, so a record's segment does not depend on the rest of the batch.
    Overlong and malformed records are written to `quarantine`.
    """
    with RunLog(spark, output, "segment_files", run_time) as log, scratch_scope(spark):
        model = SegmentModel.load(spark, model_path)
        files = CsvFiles(read_records(spark, source, source_format))
        records, counts = materialise_with_metrics(
            files.data_records(), read="count(*)"
        )
        quarantined_count = write_parquet(
            records.filter(f"NOT {IS_LOADED}").drop("empty_cells"),
            f"{output}/quarantine",
        )
        raw_df = parse_inventory_records(records.filter(IS_LOADED), files.headers.rows)
        id_columns = ["file_path", "record_no", "product_id"]
        products = inventory.to_silver(inventory.with_parsed_price(raw_df)).select(
            *id_columns, *model.scaling.features
        )
        segments = model.assign(products).select(
            *id_columns, "inventory_value", "cluster_label", "distance"
        )
        written_count = write_parquet(segments, f"{output}/segments")
        unscored_count = counts["read"] - quarantined_count - written_count
        log.counts(
            "rows",
            counts
            | {
                "set_aside": quarantined_count,
                "without_features": unscored_count,
                "stored": written_count,
            },
        )
        return read_parquet(spark, f"{output}/segments", segments.schema)
