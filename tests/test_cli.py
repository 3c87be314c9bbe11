"""End-to-end CLI tests, from input files to output tables."""

import pytest

from shelflake import schemas
from shelflake.cli import main
from shelflake.jobs.bronze_archive import IncrementalBronzeTable
from shelflake.queries.catalog import get_all_queries
from shelflake.streaming.transactions import BronzeStream
from tests.rows import (
    RUN_TIME,
    format_csv_records,
    make_transaction,
    stock,
    write_csv_file,
    write_parquet_file,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a runner that executes a command in the test Spark session, checks its exit status and returns its output."""
    monkeypatch.setattr("shelflake.cli.build_session", lambda: spark)

    def run_command(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_list_prints_every_query_with_description(run):
    descriptions = dict(line.split(": ", 1) for line in run("list").splitlines())
    assert descriptions.keys() == get_all_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_prints_or_writes_result(run, small_dir, tmp_path):
    assert "sole_missing_rows" in run("query", "inventory_missing_counts", small_dir)
    (tmp_path / "unrelated").touch()
    assert "15 rows written" in run(
        "query", "inventory_missing_counts", small_dir, "--output", tmp_path
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "inventory_missing_counts",
        "unrelated",
    }


def test_missing_input_prints_error_and_exits_nonzero(run, tmp_path):
    assert "shelflake: No silver inventory at" in run(
        "gold-basic", tmp_path / "absent", tmp_path, status=1
    )


def test_inventory_csv_is_processed_into_gold_csv_exports(spark, run, tmp_path):
    rows = [
        stock(product_name='6" "Fine", two\nlines'),
        stock(product_id="P-2", stock_quantity=2),
        stock(status=""),
    ]
    source = write_csv_file(
        tmp_path / "stock list.csv",
        *format_csv_records([*schemas.INVENTORY_HEADER, "Shelf"], rows)
    )
    run(
        "silver-inventory",
        source,
        tmp_path,
        "--format",
        "csv",
        "--export-csv",
        "--keep-rejected",
    )
    run(
        "gold-basic",
        tmp_path / "inventory_csv",
        tmp_path,
        "--format",
        "csv",
        "--run-time",
        RUN_TIME,
    )
    (kpi,) = spark.read.csv(str(tmp_path / "gold_category_kpi"), header=True).collect()
    assert (kpi.total_inventory_value, kpi.low_stock_pct, kpi.gold_processed_at) == (
        "30.0",
        "50.0",
        RUN_TIME,
    )
    assert (
        spark.read.parquet(str(tmp_path / "rejected_inventory")).first().reason
        == "missing_value"
    )


def test_transaction_files_are_archived_and_cleaned(spark, run, tmp_path):
    source = write_csv_file(
        tmp_path / "tills.csv",
        *format_csv_records(
            schemas.TILL_EXPORT_SCHEMA.names, [make_transaction(), make_transaction()]
        )
    )
    assert "2 rows added" in run("bronze-new-files", source, tmp_path / "archive")
    assert (
        IncrementalBronzeTable(spark, str(tmp_path / "archive")).loaded_files().count()
        == 1
    )
    run("sales-from-files", source, tmp_path)
    assert spark.read.parquet(str(tmp_path / "sales")).select(
        "layout", "total_amount"
    ).collect() == [("till", 5)]


def test_landed_exports_are_merged_and_streamed(spark, run, tmp_path):
    landing_dir = tmp_path / "landing"
    write_parquet_file(
        landing_dir / "day.parquet",
        [make_transaction()],
        schemas.STORE_TRANSACTIONS_SCHEMA,
    )
    output = run(
        "merge-sales", landing_dir, tmp_path / "daily", "--published-at", "2026-01-01"
    )
    assert "Months rewritten: 2026-02" in output
    run("stream-sales", landing_dir, tmp_path / "bronze", "--table", "bronze")
    assert (
        BronzeStream(spark, str(tmp_path / "bronze")).read().first().bronze_source_file
        == "2026-02-28.csv"
    )
