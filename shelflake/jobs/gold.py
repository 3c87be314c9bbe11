"""Gold jobs: publish the KPI and segment tables as CSV exports and warehouse tables."""

import json
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit, to_json

from shelflake import schemas
from shelflake.concurrency import run_concurrently
from shelflake.functions.columns import alias_columns
from shelflake.jobs.scoring import log_fit_metrics
from shelflake.jobs.silver import read_silver
from shelflake.operators.outliers import rows_removed
from shelflake.operators.profiling import collect_cell_counts, is_null
from shelflake.plans import gold_rows, kpi_tables, segments
from shelflake.plans.gold_rows import Cleaning
from shelflake.plans.procurement import get_reliability_ordering
from shelflake.plans.segmentation import (
    CANDIDATE_K_VALUES,
    SegmentationConfig,
    Segmentation,
)
from shelflake.sources.csv_files import read_csv, write_csv
from shelflake.sources.run_log import RunLog
from shelflake.sources.scratch import (
    materialise,
    materialise_with_metrics,
    observe_metrics,
    scratch_scope,
)
from shelflake.sources.tables import create_small_df
from shelflake.sources.warehouse import (
    LoadCheckError,
    Warehouse,
    WarehouseTable,
    count_column_violations,
)

DEFAULT_DATABASE = "retail_dw"

CATEGORY_KPI = WarehouseTable("gold_category_kpi", schemas.CATEGORY_KPI, ("category",))
INVENTORY_STATUS = WarehouseTable(
    "gold_inventory_status", schemas.INVENTORY_STATUS, ("category", "status")
)
SUPPLIER_PERFORMANCE = WarehouseTable(
    "gold_supplier_performance", schemas.SUPPLIER_PERFORMANCE, ("supplier_name",)
)
PRODUCT_CLUSTERS = WarehouseTable(
    "gold_product_clusters", schemas.PRODUCT_CLUSTERS, ("product_id",)
)
CLUSTER_SUMMARY = WarehouseTable(
    "gold_product_cluster_summary", schemas.PRODUCT_CLUSTER_SUMMARY, ("cluster_label",)
)
SUPPLIER_CLUSTERS = WarehouseTable(
    "gold_supplier_clusters", schemas.SUPPLIER_CLUSTERS, ("supplier_name",)
)
CLEAN_ROWS = WarehouseTable("gold_clean_rows", schemas.GOLD_ROWS, ("product_id",))

LOAD_REPORT_SCHEMA = (
    "table_name string, column_name string, warehouse_type string, rows_offered bigint, filled_cells bigint,"
    " out_of_range bigint, table_loaded boolean, rows_stored bigint"
)
KPI_BUILDERS = {
    CATEGORY_KPI: kpi_tables.category_kpi,
    INVENTORY_STATUS: kpi_tables.inventory_status,
    SUPPLIER_PERFORMANCE: kpi_tables.supplier_performance,
}
GOLD_TABLES = (*KPI_BUILDERS, PRODUCT_CLUSTERS, CLUSTER_SUMMARY, SUPPLIER_CLUSTERS)

ColumnStatsByTable = Mapping[WarehouseTable, Sequence[Row]]


def stamped(df: DataFrame, run_time: str) -> DataFrame:
    """Add the run time as `gold_processed_at`, which is the same for all tables in a run."""
    return df.withColumn("gold_processed_at", lit(run_time))


def model_path(output: str, config: SegmentationConfig) -> str:
    """Return the path where `publish_full` saves a segmentation model for scoring new rows."""
    return f"{output}/models/{config.name}"


def publish_basic(
    spark: SparkSession,
    source: str,
    output: str,
    run_time: str,
    source_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Publish the three KPI tables from all silver rows, including outliers; return the exports keyed by name."""
    with RunLog(spark, output, "gold_basic", run_time) as log, scratch_scope(spark):
        typed_df = gold_rows.build_typed_rows(read_silver(spark, source, source_format))

        def log_unparsed_dates() -> None:
            rows_read, unparsed = collect_cell_counts(
                typed_df.select(*gold_rows.DATE_COLUMNS), is_null
            )
            log.info("rows_read", rows_read)
            log.counts("unparsed", dict.fromkeys(gold_rows.DATE_COLUMNS, 0) | unparsed)

        def publish_table(table: WarehouseTable) -> tuple[str, DataFrame]:
            kpi_df = stamped(
                KPI_BUILDERS[table](typed_df).drop("last_order_month"), run_time
            )
            log.info(
                f"exported.{table.name}",
                write_csv(_sort_for_export(table, kpi_df), f"{output}/{table.name}"),
            )
            return table.name, read_csv(spark, f"{output}/{table.name}", kpi_df.schema)

        _, *published = run_concurrently(
            spark,
            log_unparsed_dates,
            *(partial(publish_table, table) for table in KPI_BUILDERS),
        )
        return dict(published)


def publish_full(
    spark: SparkSession,
    source: str,
    output: str,
    run_time: str,
    database: str = DEFAULT_DATABASE,
    source_format: str = "parquet",
    guarded: bool = False,
) -> DataFrame:
    """Clean silver, build the six gold tables, export them, and load them into the warehouse.

    The files come first, so a warehouse that is down costs no results. The run log gets the cleaning
    audit, the search over k, the quality of both segmentations, and the values outside their column's range;
    if `guarded`, these make the warehouse refuse a table, as in `load_warehouse`. Returns the control totals
    of the tables. They are stored under `warehouse`, unless `database` also names a catalog.
    """
    with RunLog(spark, output, "gold_full", run_time) as log, scratch_scope(spark):
        tables, segmentations = _build(read_silver(spark, source, source_format), log)

        def export_and_load() -> DataFrame:
            column_stats = _export_csv_tables(tables, log)
            warehouse = _get_warehouse(database, log)
            load_table = partial(
                _validate_and_load_table, warehouse, log, guarded=guarded
            )
            run_concurrently(
                spark,
                *(
                    partial(load_table, table, tables[table], column_stats[table])
                    for table in tables
                ),
            )
            return reduce(
                DataFrame.union,
                (
                    _compute_control_totals(table, warehouse.read(table))
                    for table in tables
                ),
            )

        return run_concurrently(
            spark, export_and_load, lambda: _log_segmentations(segmentations, log)
        )[0]


def export_full(
    spark: SparkSession,
    source: str,
    output: str,
    run_time: str,
    source_format: str = "parquet",
) -> ColumnStatsByTable:
    """Write the six CSV exports and two models of `publish_full`, leaving the load to `load_warehouse`.

    Returns the `count_column_violations` results for each table, collected during the write.
    """
    with RunLog(spark, output, "gold_export", run_time) as log, scratch_scope(spark):
        return _export_csv_tables(
            _build(read_silver(spark, source, source_format), log)[0], log, via_csv=True
        )


def load_warehouse(
    spark: SparkSession,
    source: str,
    output: str,
    run_time: str,
    database: str = DEFAULT_DATABASE,
    checked: ColumnStatsByTable | None = None,
) -> DataFrame:
    """Offer the six exported gold tables under `source` to the warehouse; return the findings per column.

    A table with a value outside its column's range is refused whole and keeps what it held, for nothing is
    ever clipped or dropped. The other tables are loaded all the same. The run log gets all findings.
    The check takes a pass over the files, unless `checked` is what `export_full` has just returned for them.
    """
    with RunLog(spark, output, "warehouse_load", run_time) as log:
        tables = {
            table: read_export(spark, source, table, with_run_time=True)
            for table in GOLD_TABLES
        }
        warehouse = _get_warehouse(database, log)

        def validate_and_load(table: WarehouseTable) -> list[tuple]:
            column_stats = (
                checked[table]
                if checked
                else tables[table].agg(count_column_violations(table)).first()[0]
            )
            return _validate_and_load_table(
                warehouse, log, table, tables[table], column_stats, guarded=True
            )

        reports = run_concurrently(
            spark, *(partial(validate_and_load, table) for table in tables)
        )
        return create_small_df(
            spark, [row for report in reports for row in report], LOAD_REPORT_SCHEMA
        )


def read_export(
    spark: SparkSession, output: str, table: WarehouseTable, with_run_time: bool = False
) -> DataFrame:
    """A table from the CSV files of `publish_full`, which unlike the warehouse keep their nulls."""
    schema = (
        schemas.build_schema(table.columns, gold_processed_at=schemas.STRING)
        if with_run_time
        else table.columns
    )
    return read_csv(spark, f"{output}/{table.name}", schema, f"table {table.name}")


def _build(
    silver_df: DataFrame, log: RunLog
) -> tuple[dict[WarehouseTable, DataFrame], list[Segmentation]]:
    """Build the timestamped gold tables and both segmentations, reading silver and assigning product clusters only once."""
    cleaning, audit = Cleaning.audited(silver_df)
    clean_df = cleaning.rows

    def segment_products() -> tuple[Segmentation, DataFrame, DataFrame]:
        products = _fit_and_save_segmentation(
            clean_df, segments.PRODUCT_CONFIG, log.output
        )
        null_count_exprs = {
            f"missing_when_clean.{name}": f"count_if({name} IS NULL)"
            for name in clean_df.columns
        }
        assigned, null_counts = materialise_with_metrics(
            products.assigned(), **null_count_exprs
        )
        _log_cleaning_metrics(cleaning, audit | null_counts, products.row_count, log)
        return (
            products,
            segments.build_product_clusters(assigned),
            materialise(segments.summarise_product_clusters(assigned)),
        )

    def segment_suppliers() -> tuple[Segmentation, DataFrame]:
        suppliers = _fit_and_save_segmentation(
            kpi_tables.supplier_performance(clean_df),
            segments.SUPPLIER_CONFIG,
            log.output,
        )
        return suppliers, materialise(segments.build_supplier_clusters(suppliers))

    (products, clusters, summary), (suppliers, tiers), (categories, statuses) = (
        run_concurrently(
            log.spark,
            segment_products,
            segment_suppliers,
            lambda: kpi_tables.build_category_and_status_tables(clean_df),
        )
    )
    gold_dfs = (categories, statuses, suppliers.rows, clusters, summary, tiers)
    tables = {
        table: stamped(df, log.run_time)
        for table, df in zip(GOLD_TABLES, gold_dfs, strict=True)
    }
    return tables, [products, suppliers]


def _fit_and_save_segmentation(
    df: DataFrame, config: SegmentationConfig, output: str
) -> Segmentation:
    segmentation = Segmentation(df, config, also_try=CANDIDATE_K_VALUES)
    segmentation.model.save(df.sparkSession, model_path(output, config))
    return segmentation


def _log_segmentations(segmentations: Sequence[Segmentation], log: RunLog) -> None:
    for evaluation in segments.build_evaluation_report(segmentations).collect():
        metrics = {
            name: value
            for name, value in evaluation.asDict().items()
            if value is not None
        }
        log.counts(f"quality.{metrics.pop('model')}", metrics)
    for segmentation in segmentations:
        model_name = segmentation.recipe.name
        log_fit_metrics(log, segmentation, segmentation.published_quality().silhouette)
        for trial in segmentation.k_search().drop("points", "centres").collect():
            metrics = trial.asDict()
            log.counts(f"{model_name}.k={metrics.pop('k')}", metrics)
        for centroid in segmentation.centroids().collect():
            log.info(
                f"{model_name}.centroid.{centroid.label}.{centroid.feature}",
                centroid.centroid,
            )


def _log_cleaning_metrics(
    cleaning: Cleaning, audit: Mapping[str, int], rows_left: int, log: RunLog
) -> None:
    for metric_name, count in audit.items():
        if count:
            log.info(metric_name, count)
    log.info("duplicates_removed", audit["rows_read"] - cleaning.fences[0].rows_in)
    for fence, removed_count in zip(
        cleaning.fences, rows_removed(cleaning.fences, rows_left)
    ):
        log.counts(
            f"outliers.{fence.column}",
            {"valid_range": fence.bounds, "removed": removed_count},
        )
    log.info("rows_left", rows_left)


def _sort_for_export(table: WarehouseTable, content: DataFrame) -> DataFrame:
    """Sort suppliers by descending reliability and summaries by key; leave products unsorted."""
    if kpi_tables.SCORE_COLUMN in content.columns:
        return content.orderBy(*get_reliability_ordering())
    return content if table == PRODUCT_CLUSTERS else content.orderBy(*table.order_by)


def _export_csv_tables(
    tables: Mapping[WarehouseTable, DataFrame], log: RunLog, via_csv: bool = False
) -> ColumnStatsByTable:
    """Write each table as CSV and return the `count_column_violations` results observed during the write."""

    def export_table(table: WarehouseTable) -> list[Row]:
        stats_expr = to_json(count_column_violations(table, via_csv))
        observed_df, observation = observe_metrics(
            _sort_for_export(table, tables[table]), findings=stats_expr
        )
        log.info(
            f"exported.{table.name}",
            write_csv(observed_df, f"{log.output}/{table.name}"),
        )
        return [Row(**stats) for stats in json.loads(observation.get["findings"])]

    return dict(
        zip(
            tables,
            run_concurrently(
                log.spark, *(partial(export_table, table) for table in tables)
            ),
        )
    )


def _get_warehouse(database: str, log: RunLog) -> Warehouse:
    return Warehouse(
        log.spark,
        database,
        location=None if "." in database else f"{log.output}/warehouse",
    )


def _validate_and_load_table(
    warehouse: Warehouse,
    log: RunLog,
    table: WarehouseTable,
    content: DataFrame,
    findings: Sequence[Row],
    guarded: bool,
) -> list[tuple]:
    """Log a table's column stats, load or reject the table, and return its rows in `LOAD_REPORT_SCHEMA`."""
    for stats in findings:
        metric_prefix = f"warehouse.{table.name}.{stats.column_name}"
        log.info(f"{metric_prefix}.filled_cells", stats.filled_cells)
        (log.warning if stats.out_of_range else log.info)(
            f"{metric_prefix}.out_of_range", stats.out_of_range
        )
    should_load = not (guarded and any(stats.out_of_range for stats in findings))
    input_count = findings[0].rows_offered
    if should_load:
        stored_count = warehouse.load(table, content)
        if stored_count != input_count:
            raise LoadCheckError(
                f"{table.name} holds {stored_count} rows after an offer of {input_count}."
            )
        log.info(f"loaded.{table.name}", stored_count)
    else:
        warehouse.create(table)
        stored_count = warehouse.read(table).count()
        log.warning(f"refused.{table.name}", input_count)
    return [(table.name, *stats, should_load, stored_count) for stats in findings]


def _compute_control_totals(table: WarehouseTable, stored_df: DataFrame) -> DataFrame:
    """Compute a table's size and its product and low-stock counts. The two counts must reconcile across all tables."""

    def first_existing_column(*candidates: str) -> str:
        return next((name for name in candidates if name in stored_df.columns), "1")

    return stored_df.agg(
        *alias_columns(
            table_name=lit(table.name),
            row_count="count(*)",
            column_count=lit(len(stored_df.columns)),
            products=f"sum({first_existing_column('total_products', 'product_count')})",
            low_stock_products=f"sum({first_existing_column('low_stock_count', 'low_stock')})",
            gold_processed_at="max(gold_processed_at)",
        )
    )
