"""Tests for batch job outputs and run logs, including failures and reruns. All files and data errors are synthetic."""

import csv
import shutil
import uuid
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from shelflake import schemas
from shelflake.jobs import bronze, gold, medallion, scoring, silver
from shelflake.jobs.dashboard import publish_dashboard
from shelflake.jobs.medallion import MedallionRun
from shelflake.plans import inventory, transactions
from shelflake.plans.kpi_tables import SCORE_COLUMN
from shelflake.plans.segmentation import SegmentModel
from shelflake.plans.segments import OVERALL_VERDICTS, PRODUCT_CONFIG
from shelflake.queries import bronze as bronze_queries
from shelflake.queries import audits_sql, dashboard_sql, gold_sql
from shelflake.queries import gold as gold_queries
from shelflake.queries import silver as silver_queries
from shelflake.sources.csv_files import write_csv
from shelflake.sources.folders import MissingInputError
from shelflake.sources.tables import (
    MissingColumnsError,
    read_table,
    table_path,
    write_parquet,
)
from shelflake.sources.warehouse import Warehouse
from tests import awkward
from tests.compare import assert_same_rows, run_sql
from tests.results import findings
from tests.rows import (
    RUN_TIME,
    at,
    make_csv_file_records,
    format_csv_records,
    frame,
    make_transaction,
    stock,
    write_csv_file,
    write_parquet_file,
    write_tables,
)
from tests.workload import workload


def read_exported_rows(folder: Path) -> list[dict]:
    files = sorted(folder.glob("*.csv"))
    return [
        row
        for file in files
        for row in csv.DictReader(
            file.read_text(encoding="utf-8").splitlines(keepends=True)
        )
    ]


def failing(*args, **options):
    raise OSError("the volume is full")


@pytest.fixture(scope="module")
def stored_silver(spark, small_dir, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("silver"))
    write_parquet(
        inventory.silver_rows(read_table(spark, small_dir, "inventory_raw")), path
    )
    return path


@pytest.mark.parametrize(
    "job",
    [
        bronze.ingest_files,
        bronze.load_till_exports,
        silver.clean_inventory,
        silver.clean_transactions,
        gold.publish_basic,
        gold.publish_full,
        gold.load_warehouse,
        publish_dashboard,
    ],
)
def test_missing_input_raises_and_logs_error(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="absent"):
        job(spark, str(tmp_path / "absent"), str(tmp_path), RUN_TIME)
    run_log = findings(spark, tmp_path)
    assert run_log["status"] == "failed" and "absent" in run_log["error"]
    assert [path.name for path in tmp_path.iterdir()] == ["run_log"]


def test_bronze_preserves_raw_text_and_logs_data_quality_issues(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "bronze"
    write_csv_file(
        landing_dir / "north.csv", "Age,Note", '007," NA\n"', "", "NA", "1,2,3"
    )
    write_csv_file(landing_dir / "south.csv", ",".join(schemas.TRANSACTION_HEADER))
    for _ in range(2):
        assert (
            bronze.ingest_files(spark, str(landing_dir), str(output_dir), RUN_TIME) == 2
        )

    bronze_df = bronze.read_bronze_records(spark, str(output_dir)).drop("file_path")
    assert sorted(bronze_df.collect()) == [
        (2, ["Age", "Note"], ["007", " NA\n"], RUN_TIME, "north.csv"),
        (5, ["Age", "Note"], ["NA", ""], RUN_TIME, "north.csv"),
    ]
    (quarantined_row,) = bronze.read_bronze_records(
        spark, str(output_dir), "quarantined"
    ).collect()
    assert quarantined_row.cells == ["1", "2", "3"]
    north_log, south_log = sorted(
        bronze.read_file_log(spark, str(output_dir), RUN_TIME).collect()
    )
    assert (
        north_log.log_level,
        north_log.extra_names,
        len(north_log.missing_names),
    ) == ("error", ["Note"], 11)
    assert (south_log.log_level, south_log.rows_loaded) == ("ok", 0)
    assert (
        findings(spark, output_dir).items()
        >= {"files": "2", "empty_cells": "1", "rows_set_aside": "1"}.items()
    )


def test_ingest_landing_accepts_large_fields_and_quarantines_unclosed_quotes(
    spark, tmp_path
):
    long_note = ("n" * 99_999 + "\n") * 90
    write_csv_file(
        tmp_path / "in/transactions/long.csv", "id,note", f'1,"{long_note}"', "2,short"
    )
    valid_lines = (f"{i},plain" for i in range(999))
    write_csv_file(
        tmp_path / "in/inventory/open.csv", "id,note", '0,"never closed', *valid_lines
    )
    row_counts = bronze.ingest_landing(
        spark, str(tmp_path / "in"), str(tmp_path), RUN_TIME
    )
    assert row_counts == {"transactions": 2, "inventory": 999}
    assert min(
        bronze.read_bronze_records(spark, str(tmp_path / "transactions")).collect()
    ).cells == ["1", long_note]
    (malformed,) = bronze.read_bronze_records(
        spark, str(tmp_path / "inventory"), "quarantined"
    ).collect()
    assert (malformed.outcome, malformed.cells, malformed.record_text) == (
        "broken",
        None,
        '0,"never closed',
    )
    (file_log,) = bronze.read_file_log(
        spark, str(tmp_path / "inventory"), RUN_TIME
    ).collect()
    assert (file_log.rows_set_aside, file_log.rows_broken, file_log.log_level) == (
        1,
        1,
        "error",
    )


def test_file_audit_reconciles_all_records_when_load_fails(
    spark, tmp_path, monkeypatch
):
    till_columns = schemas.TILL_EXPORT_SCHEMA.names
    invalid_rows = [
        make_transaction(quantity="two"),
        make_transaction(quantity="-2"),
        make_transaction(total_amount="9"),
    ]
    redelivered_lines = [
        *format_csv_records(
            till_columns, [make_transaction(), make_transaction(), *invalid_rows]
        ),
        "," * 13,
        '"never closed',
    ]
    records = [
        *make_csv_file_records(
            "old/tills.csv",
            *format_csv_records(
                till_columns,
                [make_transaction(), make_transaction(transaction_id="withdrawn")],
            ),
        ),
        *make_csv_file_records(
            "new/tills.csv", *redelivered_lines, arrived_at=at(days=1)
        ),
    ]
    source = write_parquet_file(
        tmp_path / "records.parquet", records, schemas.CSV_RECORDS_SCHEMA
    )
    bronze_path = str(tmp_path / "bronze")
    bronze.ingest_files(spark, source, bronze_path, RUN_TIME, source_format="parquet")
    sales_df = silver.clean_transaction_files(
        spark, bronze_path, RUN_TIME, str(tmp_path)
    )
    assert sales_df.select("transaction_id", "file_path", "record_no").collect() == [
        ("T-1", "new/tills.csv", 2)
    ]
    assert spark.read.parquet(str(tmp_path / "rejected_sales")).count() == len(
        invalid_rows
    )

    monkeypatch.setattr(silver, "publish_parquet", failing)
    with pytest.raises(OSError):
        silver.clean_transaction_files(spark, bronze_path, RUN_TIME, str(tmp_path))
    assert sorted(silver.read_file_audit(spark, str(tmp_path), RUN_TIME).collect()) == [
        (
            "new/tills.csv",
            True,
            7,
            0,
            1,
            1,
            2,
            1,
            1,
            1,
            0,
            RUN_TIME,
            "OSError: the volume is full",
        ),
        (
            "old/tills.csv",
            False,
            2,
            2,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            RUN_TIME,
            "OSError: the volume is full",
        ),
    ]


def test_file_log_is_written_when_data_write_fails(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bronze, "publish_parquet", failing)
    source = write_csv_file(tmp_path / "north.csv", "Age", "34")
    with pytest.raises(OSError):
        bronze.ingest_files(spark, source, str(tmp_path), RUN_TIME)
    assert (
        bronze.read_file_log(spark, str(tmp_path), RUN_TIME).first().run_time
        == RUN_TIME
    )
    assert findings(spark, tmp_path)["error"] == "OSError: the volume is full"


def test_backfill_generates_deterministic_ids_only_for_files_without_id_column(
    spark, tmp_path
):
    records_with_ids = make_csv_file_records(
        "a.csv", "x,TRANSACTION_id,transaction_id", "1,T-1,T-9", "1,T-1", "1"
    )
    data_dir = write_tables(
        tmp_path,
        transaction_csv_records=[
            *records_with_ids,
            *make_csv_file_records("b.csv", "x", "1", "1"),
        ],
    )
    rows, rerun_rows = (
        sorted(bronze_queries.transaction_id_backfill(spark, data_dir).collect())
        for _ in range(2)
    )
    assert rows == rerun_rows
    assert [row.id_generated for row in rows] == [False, False, False, True, True]
    assert [row.transaction_id for row in rows[:3]] == ["T-1", "T-1", ""]
    assert uuid.UUID(rows[3].transaction_id) != uuid.UUID(rows[4].transaction_id)


def test_cleaned_sales_match_for_file_and_table_sources(spark, awkward_dir, tmp_path):
    tables = awkward.generate_tables()
    till_columns = schemas.TILL_EXPORT_SCHEMA.names
    records = [
        *make_csv_file_records(
            "tills.csv",
            *format_csv_records(till_columns, tables["store_transactions"][:400]),
        ),
        *make_csv_file_records(
            "more tills.csv",
            *format_csv_records(
                ["Notes", *reversed(till_columns)], tables["store_transactions"][300:]
            ),
        ),
        *make_csv_file_records(
            "web.csv",
            *format_csv_records(
                schemas.TRANSACTION_HEADER, tables["customer_purchases"]
            ),
        ),
        *make_csv_file_records(
            "no ids.csv",
            *format_csv_records(
                till_columns[1:],
                [
                    make_transaction(),
                    make_transaction(),
                    make_transaction(store_id="S-2"),
                ],
            ),
        ),
    ]
    data_dir = write_tables(tmp_path, transaction_csv_records=records)
    sales_df = silver_queries.silver_transactions_from_files(spark, data_dir)
    exports_df, purchases_df = (
        read_table(spark, awkward_dir, name)
        for name in ("store_transactions", "customer_purchases")
    )
    with_source_ids_df = sales_df.where("NOT id_generated").drop(
        "id_generated", "file_path", "record_no"
    )
    assert_same_rows(
        with_source_ids_df, transactions.build_unified_sales(exports_df, purchases_df)
    )
    first, second = sales_df.where("id_generated").collect()
    assert uuid.UUID(first.transaction_id) != uuid.UUID(second.transaction_id)


def test_exports_without_ids_load_into_bronze_and_get_generated_ids_in_silver(
    spark, tmp_path
):
    rows = [
        make_transaction(),
        make_transaction(),
        make_transaction(cashier_id=None),
        make_transaction(quantity="-2"),
        make_transaction(quantity="NA"),
        make_transaction(total_amount="9"),
    ]
    source = write_parquet_file(
        tmp_path / "exports.parquet", rows, schemas.STORE_TRANSACTIONS_SCHEMA[1:]
    )
    assert (
        bronze.load_till_exports(spark, source, str(tmp_path / "bronze"), RUN_TIME) == 6
    )
    run_log = findings(spark, tmp_path / "bronze")
    assert (run_log["read.null_cells"], run_log["stored.columns"]) == (
        "1",
        "14",
    ) and "Age" in run_log["missing_columns"]

    sales_df = silver.clean_transactions(
        spark, str(tmp_path / "bronze/transactions"), str(tmp_path), RUN_TIME, "csv"
    )
    assert (
        len({uuid.UUID(row.transaction_id) for row in sales_df.collect()})
        == sales_df.count()
        == 2
    )
    removed_counts = {
        f"rows.{outcome}": "1"
        for outcome in ("duplicate", "unreadable", "negative", "inconsistent")
    }
    assert (
        findings(spark, tmp_path).items()
        >= {"rows_read": "6", "missing.cashier_id": "1", **removed_counts}.items()
    )


def test_silver_quarantines_invalid_prices_and_strict_mode_leaves_table_unchanged(
    spark, tmp_path
):
    rows = [
        stock(),
        stock(stock_quantity=20),
        stock(unit_price="ask"),
        stock(status="NA"),
        stock(sales_volume="9 pcs"),
    ]
    source = write_csv_file(
        tmp_path / "stock.csv", *format_csv_records(schemas.INVENTORY_HEADER, rows)
    )
    run_cleaning = partial(
        silver.clean_inventory,
        spark,
        source,
        str(tmp_path),
        RUN_TIME,
        source_format="csv",
    )
    assert run_cleaning().count() == 2
    run_log = findings(spark, tmp_path)
    assert (
        run_log.items()
        >= {
            "rows_read": "5",
            "missing.status": "1",
            "missing.sales_volume": "1",
        }.items()
    )
    assert run_log["summary.stock_quantity.q1"] == "12.5"

    write_csv_file(
        Path(source), *format_csv_records(schemas.INVENTORY_HEADER, rows[1:])
    )
    with pytest.raises(silver.UnreadablePriceError):
        run_cleaning(strict=True)
    assert silver.read_silver(spark, str(tmp_path / "inventory")).count() == 2
    assert [
        row.unit_price
        for row in spark.read.parquet(str(tmp_path / "quarantine")).collect()
    ] == ["ask"]


def test_unify_transactions_rejects_input_with_wrong_schema(spark, small_dir, tmp_path):
    till_path = table_path(small_dir, "store_transactions")
    with pytest.raises(
        MissingColumnsError, match="web shop purchases: customer_id, age"
    ):
        silver.unify_transactions(spark, till_path, till_path, str(tmp_path), RUN_TIME)


def test_unify_transactions_logs_row_counts_across_both_sources(
    spark, awkward_dir, tmp_path
):
    sources = [
        table_path(awkward_dir, table)
        for table in ("store_transactions", "customer_purchases")
    ]
    sales_df = silver.unify_transactions(spark, *sources, str(tmp_path), RUN_TIME)
    run_log = findings(spark, tmp_path)
    assert (int(run_log["rows_read"]), int(run_log["rows.kept"])) == (
        spark.read.parquet(*sources).count(),
        sales_df.count(),
    )


def test_malformed_inventory_record_raises_with_line_number(spark, tmp_path):
    source = write_csv_file(
        tmp_path / "stock.csv",
        *format_csv_records(schemas.INVENTORY_HEADER, [stock()]),
        'P-2,"open',
    )
    with pytest.raises(Exception, match="line 3 of .*stock.csv is broken"):
        silver.read_raw_inventory(spark, source, "csv").collect()


def test_publish_basic_adds_run_timestamp_and_sorts_suppliers_by_descending_score(
    spark, stored_silver, tmp_path
):
    tables = gold.publish_basic(spark, stored_silver, str(tmp_path), RUN_TIME)
    assert {
        row["gold_processed_at"]
        for name in tables
        for row in read_exported_rows(tmp_path / name)
    } == {RUN_TIME}
    scores = [
        float(row[SCORE_COLUMN])
        for row in read_exported_rows(tmp_path / "gold_supplier_performance")
    ]
    assert len(set(scores)) > 1 and scores == sorted(scores, reverse=True)
    assert int(findings(spark, tmp_path)["unparsed.last_order_date"]) > 0


@pytest.fixture(scope="module")
def half_loaded_gold(spark, stored_silver, tmp_path_factory) -> Path:
    """Return the output directory of a full gold job that failed to load one of its six warehouse tables."""
    output_dir = tmp_path_factory.mktemp("gold")
    original_load = Warehouse.load

    def load_all_but_one(warehouse, table, df):
        return (
            failing()
            if table is gold.CATEGORY_KPI
            else original_load(warehouse, table, df)
        )

    with pytest.MonkeyPatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(Warehouse, "load", load_all_but_one)
        gold.publish_full(spark, stored_silver, str(output_dir), RUN_TIME)
    return output_dir


def test_failed_load_preserves_exports_and_rerun_is_idempotent(
    spark, stored_silver, half_loaded_gold
):
    output_dir = half_loaded_gold
    exported_counts = {
        folder.name: len(read_exported_rows(folder))
        for folder in output_dir.glob("gold_*")
    }
    assert (
        len(exported_counts) == 6 and findings(spark, output_dir)["status"] == "failed"
    )

    totals = gold.publish_full(
        spark, stored_silver, str(output_dir), RUN_TIME
    ).collect()
    run_log = findings(spark, output_dir)
    assert {row.table_name: row.row_count for row in totals} == exported_counts
    assert {row.products for row in totals} == {int(run_log["rows_left"])}
    assert (
        sum(
            SegmentModel.load(
                spark, gold.model_path(str(output_dir), PRODUCT_CONFIG)
            ).members
        )
        == totals[0].products
    )
    assert {
        "duplicates_removed",
        "outliers.unit_price.removed",
        "supplier.k=5.silhouette",
    } <= set(run_log)
    assert run_log["quality.overall.verdict"] in OVERALL_VERDICTS
    assert int(run_log["rows_read"]) == spark.read.parquet(stored_silver).count()
    assert (
        int(run_log["failed_casts.last_order_date"])
        >= int(run_log["missing_when_clean.last_order_date"])
        > 0
    )
    assert [run_log[key] for key in run_log if key.endswith(".out_of_range")] == [
        "0"
    ] * 84


def test_out_of_range_values_reject_whole_table_and_preserve_existing_rows(
    spark, half_loaded_gold, tmp_path
):
    source = str(shutil.copytree(half_loaded_gold, tmp_path / "gold"))
    first_report = gold.load_warehouse(
        spark, source, str(tmp_path), RUN_TIME, "guarded"
    ).toPandas()
    assert (
        len(first_report) == 84
        and first_report.table_loaded.all()
        and first_report.rows_offered.equals(first_report.rows_stored)
    )

    for table, total_stock in (
        (gold.CATEGORY_KPI, 2**32),
        (gold.INVENTORY_STATUS, 2**32 - 1),
    ):
        sample_df = gold.read_export(
            spark, str(half_loaded_gold), table, with_run_time=True
        ).limit(2)
        write_csv(
            sample_df.withColumn("total_stock", lit(total_stock)),
            f"{source}/{table.name}",
        )
    second_report = gold.load_warehouse(
        spark, source, str(tmp_path), "later", "guarded"
    )
    expected_rejection = (
        "gold_category_kpi",
        "total_stock",
        "UInt32",
        2,
        0,
        2,
        False,
        first_report.rows_stored[0],
    )
    assert second_report.where("out_of_range > 0").collect() == [expected_rejection]
    status_df = spark.table("guarded.gold_inventory_status").select(
        "total_stock", "gold_processed_at"
    )
    assert status_df.collect() == [(2**32 - 1, RUN_TIME)] * 2
    assert (
        findings(spark, tmp_path)[
            "warehouse.gold_category_kpi.total_stock.out_of_range"
        ]
        == "2"
    )


def test_reusing_export_validation_saves_a_scan_and_gives_same_load_report(
    spark, tmp_path
):
    rows = [
        stock(product_id=f"P-{n % 30}", supplier_name=f"S-{n % 7}", stock_quantity=n)
        for n in range(100)
    ]
    valid_rows = [
        row.asDict()
        for row in inventory.silver_rows(
            frame(spark, rows, schemas.INVENTORY_RAW_SCHEMA)
        ).collect()
    ]
    # Synthetic values that might not survive a CSV round trip.
    edge_case_values = [None, "", " ", "\n", "\r\n", '""', "#", "\0", "nan"]
    edge_case_rows = [
        valid_rows[0]
        | dict.fromkeys(("product_id", "catagory", "supplier_name"), value)
        for value in edge_case_values
    ]
    overflow_row = valid_rows[0] | {"reorder_quantity": 2**32}
    source = str(tmp_path / "silver")
    output_dir = str(tmp_path / "gold")
    write_parquet(
        frame(
            spark,
            [*valid_rows, *edge_case_rows, *edge_case_rows, overflow_row],
            schemas.SILVER_INVENTORY,
        ),
        source,
    )
    export_checks = gold.export_full(spark, source, output_dir, RUN_TIME)

    load = partial(
        gold.load_warehouse, spark, output_dir, output_dir, RUN_TIME, "checked_once"
    )
    with workload(spark) as baseline_metrics:
        expected_df = load()
    with workload(spark) as prevalidated_metrics:
        report_df = load(export_checks)
    assert report_df.collect() == expected_df.collect()
    assert {row.table_loaded for row in report_df.collect()} == {True, False}
    assert report_df.where("column_name = 'product_id'").first().filled_cells == 2
    assert baseline_metrics.rows_read - prevalidated_metrics.rows_read == sum(
        checks[0].rows_offered for checks in export_checks.values()
    )


def test_guarded_load_rejects_tables_failing_schema_check_and_drops_temp_database(
    spark, awkward_dir
):
    databases_before = spark.catalog.listDatabases()
    report_df = gold_queries.warehouse_guarded_load(spark, awkward_dir)
    violations = run_sql(
        f"FROM ({audits_sql.WAREHOUSE_SCHEMA_CHECK}) WHERE out_of_range > 0",
        awkward_dir,
    )
    rejected_tables = {
        row.table_name for row in report_df.collect() if not row.table_loaded
    }
    assert rejected_tables and rejected_tables == set(
        violations["table_name"].to_pylist()
    )
    assert (
        report_df.where("rows_stored = if(table_loaded, rows_offered, 0)").count() == 84
    )
    assert spark.catalog.listDatabases() == databases_before


def test_table_reload_reuses_shuffle_across_both_loads(spark, tmp_path):
    rows = [
        stock(product_id=f"P-{n % 300}", reorder_quantity=n, date_received="soon")
        for n in range(1_000)
    ]
    data_dir = write_tables(
        tmp_path, inventory_raw=[*rows, rows[0], stock(product_id=None)]
    )
    with workload(spark) as cleaning_metrics:
        gold_queries.gold_clean_rows(spark, data_dir)
    with workload(spark) as reload_metrics:
        reloaded_df = gold_queries.warehouse_table_reload(spark, data_dir)
    assert (
        len(rows)
        <= reload_metrics.rows_shuffled - cleaning_metrics.rows_shuffled
        < 1.1 * len(rows)
    )
    # Five scans: sampling, the shuffle, a count after each of the two loads, and the returned copy.
    assert reload_metrics.rows_read - cleaning_metrics.rows_read == 5 * len(rows)
    assert_same_rows(reloaded_df, run_sql(gold_sql.WAREHOUSE_TABLE_RELOAD, data_dir))


def test_scoring_logs_counts_of_unscored_records(spark, half_loaded_gold, tmp_path):
    csv_lines = [
        *format_csv_records(
            schemas.INVENTORY_HEADER, [stock(), stock(unit_price="ask")]
        ),
        "," * 15,
    ]
    source = write_parquet_file(
        tmp_path / "records.parquet",
        make_csv_file_records("stock.csv", *csv_lines),
        schemas.CSV_RECORDS_SCHEMA,
    )
    model_path = gold.model_path(str(half_loaded_gold), PRODUCT_CONFIG)
    scoring.segment_files(spark, source, model_path, str(tmp_path), RUN_TIME, "parquet")
    expected_counts = {
        "rows.read": "3",
        "rows.set_aside": "1",
        "rows.without_features": "1",
        "rows.stored": "1",
    }
    assert findings(spark, tmp_path).items() >= expected_counts.items()
    assert (
        spark.read.parquet(str(tmp_path / "quarantine")).first().record_text == "," * 15
    )


def test_dashboard_metrics_from_gold_match_reference_sql_on_raw_data(
    spark, small_dir, half_loaded_gold, tmp_path
):
    row_counts = publish_dashboard(
        spark, str(half_loaded_gold), str(tmp_path), RUN_TIME
    )
    assert all(row_counts.values()) and (
        row_counts["target_gaps"],
        row_counts["tier_summary"],
    ) == (4, 3)
    reference_queries = {
        "low_stock_alert": dashboard_sql.KPI_LOW_STOCK_ALERT,
        "high_risk_share": dashboard_sql.KPI_HIGH_RISK_SHARE,
        "slicer_totals": dashboard_sql.DASHBOARD_SLICER_TOTALS,
    }
    for name, sql in reference_queries.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)), run_sql(sql, small_dir)
        )


def test_medallion_run_resumes_from_failed_layer(spark, tmp_path, monkeypatch):
    rows = [stock(product_id=f"P-{n}", stock_quantity=n) for n in (4, 4, 5, 6, 7, 900)]
    source = write_csv_file(
        tmp_path / "stock.csv", *format_csv_records(schemas.INVENTORY_HEADER, rows)
    )
    pipeline = MedallionRun(spark, source, str(tmp_path), RUN_TIME)

    def fail_after_partial_write(df, path):
        write_parquet(df.limit(1), path)
        failing()

    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(medallion, "write_parquet", fail_after_partial_write)
        pipeline.run()
    assert (
        findings(spark, tmp_path).items()
        >= {"bronze.rows.records": "6", "silver.status": "failed"}.items()
    )
    with pytest.raises(MissingInputError, match="silver layer .* is not finished"):
        pipeline.run("gold")

    pipeline.run()
    assert (
        findings(spark, tmp_path).items()
        >= {"bronze.status": "skipped", "silver.rows.inventory": "5"}.items()
    )
    assert pipeline.read_gold(gold.CATEGORY_KPI).select(
        "total_products", "total_stock"
    ).collect() == [(4, 22)]
