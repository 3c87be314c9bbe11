"""Test that merged and streamed tables match a full rebuild regardless of batching, ordering, replays or failures."""

import os
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from shelflake import schemas
from shelflake.jobs.bronze_archive import IncrementalBronzeTable
from shelflake.jobs.inventory_store import InventoryStore, SupplierScores
from shelflake.jobs.sales_ledger import RestatedSales, SalesLedger
from shelflake.jobs.sales_medallion import SalesMedallion
from shelflake.operators import joins
from shelflake.operators.scaling import Scaling
from shelflake.plans import alerts, inventory
from shelflake.plans.segmentation import SegmentModel
from shelflake.plans.segments import PRODUCT_CONFIG
from shelflake.queries import bronze_sql, incremental_sql, inputs, silver_sql
from shelflake.queries.incremental import YEAR_END_CLOSE
from shelflake.sources import folders
from shelflake.sources.csv_records import read_file_records
from shelflake.sources.tables import LANDING_SCHEMAS, read_table
from shelflake.streaming.base import read_landing_stream
from shelflake.streaming.inventory import (
    CategoryKpiStream,
    LowStockAlertStream,
    QualityMonitorStream,
)
from shelflake.streaming.segments import AdaptiveSegmentStream, SegmentAssignmentStream
from shelflake.streaming.transactions import (
    BronzeStream,
    SilverStream,
    StoreSalesStream,
)
from tests import awkward
from tests.compare import assert_same_rows, run_sql
from tests.results import findings
from tests.rows import (
    RUN_TIME,
    at,
    make_inventory_update,
    make_csv_file_records,
    format_csv_records,
    frame,
    make_transaction,
    stock,
    write_csv_file,
    write_parquet_file,
)
from tests.workload import workload

TABLES = awkward.generate_tables()


def split_into_shuffled_batches(table: str, num_batches: int) -> list[list[dict]]:
    """Split the rows of an edge-case table into batches, ignoring arrival order."""
    rows = Random(4).sample(TABLES[table], len(TABLES[table]))
    return [rows[offset::num_batches] for offset in range(num_batches)]


@contextmanager
def stopped_before_committing(table: str):
    """Inject and expect a job failure after the table's files are written but before its commit marker is created."""
    original_touch = folders.touch

    def touch_or_fail(spark, path: str) -> None:
        if f"/{table}/" in path:
            raise OSError("stopped")
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (OSError, StreamingQueryException), match="stopped"
    ):
        patch.setattr(folders, "touch", touch_or_fail)
        yield


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new landing file and returns a stream over all landing files."""

    def write_landing_file(table: str, rows: list[dict]):
        landing_dir = tmp_path / "landing"
        write_parquet_file(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            rows,
            LANDING_SCHEMAS[table],
        )
        return read_landing_stream(spark, str(landing_dir), LANDING_SCHEMAS[table])

    return write_landing_file


@pytest.fixture
def survive(deliver):
    """Return a helper that streams an edge-case table in two batches, failing, resuming and replaying the second."""

    def run_with_recovery(job_factory, table: str, stop_at: str):
        first_batch, second_batch = split_into_shuffled_batches(table, 2)
        job_factory().catch_up(deliver(table, first_batch))
        stream = deliver(table, second_batch)
        with stopped_before_committing(stop_at):
            job_factory().catch_up(stream)
        job = job_factory()
        job.catch_up(stream)
        uncommit_last_batch(job.output, 1)
        job.catch_up(stream)
        return job

    return run_with_recovery


def uncommit_last_batch(output_dir: str, batch_id: int) -> None:
    """Simulate a failure after a batch is processed but before Spark commits it to the checkpoint."""
    for commit_file in Path(output_dir, "checkpoint", "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


@pytest.fixture
def model_path(spark, tmp_path) -> str:
    """Save a model with centres at 10, 20 and 30 units of the default test product and return its path."""
    scaling = Scaling(
        PRODUCT_CONFIG.features,
        means=(20.0, 2.5, 40.0, 12.0, 50.0),
        deviations=(10.0, 1.0, 1.0, 1.0, 25.0),
    )
    centres = np.outer([-1, 0, 1], [1.0, 0, 0, 0, 1])
    SegmentModel(scaling, PRODUCT_CONFIG.labels, (2, 2, 2), centres).save(
        spark, str(tmp_path / "model")
    )
    return str(tmp_path / "model")


def test_bronze_keeps_latest_file_per_name_regardless_of_load_order(
    spark, awkward_dir, tmp_path
):
    records_df = read_table(spark, awkward_dir, "transaction_csv_records")
    earlier_df, later_df = inputs.split_by_arrival_time(records_df, at(days=5))
    bronze_table = IncrementalBronzeTable(spark, str(tmp_path))
    bronze_table.load(later_df, RUN_TIME)
    before_failure = bronze_table.read().toArrow()
    with stopped_before_committing("files"):
        bronze_table.load(earlier_df, RUN_TIME)
    assert_same_rows(bronze_table.read(), before_failure)

    assert (
        bronze_table.load(records_df, RUN_TIME)
        > 0
        == bronze_table.load(records_df, RUN_TIME)
    )
    expected = run_sql(bronze_sql.BRONZE_INCREMENTAL_LOAD, awkward_dir)
    assert_same_rows(bronze_table.read().select(*expected.column_names), expected)
    assert bronze_table.quarantined().select("outcome", "record_text").collect() == [
        ("overlong", "," * 13)
    ]
    assert findings(spark, tmp_path)["rows.set_aside"] == "1"


def test_replacing_file_removes_its_sales_unless_present_in_another_file(
    spark, tmp_path
):
    def make_till_records(path: str, day: int, *transactions: dict) -> list[dict]:
        return make_csv_file_records(
            path,
            *format_csv_records(schemas.TILL_EXPORT_SCHEMA.names, transactions),
            arrived_at=at(days=day),
        )

    only_may_sale = make_transaction(transaction_time="2025-05-05 10:00:00")
    new_sale = make_transaction(transaction_id="T-2")
    original_records = [
        *make_till_records("a/north.csv", 0, make_transaction(), only_may_sale),
        *make_till_records("south.csv", 0, make_transaction()),
    ]
    all_records_df = frame(
        spark,
        [*original_records, *make_till_records("b/north.csv", 1, new_sale)],
        schemas.CSV_RECORDS_SCHEMA,
    )
    medallion = SalesMedallion(spark, str(tmp_path))
    medallion.refresh(
        frame(spark, original_records, schemas.CSV_RECORDS_SCHEMA), RUN_TIME
    )
    with stopped_before_committing("gold"):
        medallion.refresh(all_records_df, RUN_TIME)
    assert (
        findings(spark, tmp_path).items()
        >= {"silver.rows_written": "2", "gold.status": "failed"}.items()
    )
    assert [row.transactions for row in medallion.read_daily().collect()] == [1, 1]

    medallion.refresh(all_records_df, RUN_TIME)
    sales_df = medallion.read_sales().select("transaction_id", "file_path")
    assert sorted(sales_df.collect()) == [("T-1", "south.csv"), ("T-2", "b/north.csv")]
    assert medallion.read_daily().collect() == [
        (date(2026, 2, 28), "till", "Dairy", 2, 4, 10.0)
    ]


def test_merge_too_large_to_broadcast_does_not_shuffle_unaffected_days(
    spark, tmp_path, monkeypatch, configure
):
    def make_sales_df(days: range, rows_per_day: int):
        timestamps = [f"2026-02-{day:02} 10:00:00" for day in days]
        rows = [
            make_transaction(transaction_id=f"T-{n}", transaction_time=timestamp)
            for timestamp in timestamps
            for n in range(rows_per_day)
        ]
        return frame(spark, rows, schemas.STORE_TRANSACTIONS_SCHEMA)

    ledger = SalesLedger(spark, str(tmp_path))
    assert ledger.merge(make_sales_df(range(1, 28), 100)) == 2_700
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with workload(spark) as metrics:
        assert ledger.merge(make_sales_df(range(27, 29), 110)) == 120
    # Upper bound: 220 incoming rows, one list of stored days, and the 110 incoming and 100 stored rows for the 27th.
    assert 0 < metrics.rows_shuffled <= 220 + 1 + 110 + 100


def test_overwritten_file_replaces_its_rows_and_old_files_are_skipped(spark, tmp_path):
    def write_landing_file(name: str, day: int, *lines: str) -> None:
        os.utime(
            write_csv_file(tmp_path / "landing" / name, "Age", *lines),
            (at(days=day).timestamp(),) * 2,
        )

    bronze_table = IncrementalBronzeTable(spark, str(tmp_path / "bronze"))
    landing_dir = str(tmp_path / "landing")
    write_landing_file("north side.csv", 0, "1", "2")
    write_landing_file("south.csv", 1, "3")
    assert bronze_table.load_folder(landing_dir, RUN_TIME) == 3
    write_landing_file("north side.csv", 2, "4")
    assert read_file_records(spark, landing_dir, since=at(days=2)).count() == 2
    assert [bronze_table.load_folder(landing_dir, RUN_TIME) for _ in range(2)] == [1, 0]
    assert sorted(row.cells for row in bronze_table.read().collect()) == [["3"], ["4"]]


def test_inventory_store_and_supplier_scores_match_full_rebuild(
    spark, awkward_dir, tmp_path
):
    store = InventoryStore(spark, str(tmp_path / "store"))
    scores = SupplierScores(store, str(tmp_path / "scores"))
    store.create(inputs.silver_rows(spark, awkward_dir))
    first_batch_df, second_batch_df = (
        frame(spark, rows, schemas.INVENTORY_UPDATES_SCHEMA)
        for rows in split_into_shuffled_batches("inventory_updates", 2)
    )
    store.merge(first_batch_df)
    with stopped_before_committing("current"):
        scores.refresh()

    before_failure = store.read().toArrow()
    with stopped_before_committing("changes"):
        store.merge(second_batch_df)
    assert_same_rows(store.read(), before_failure)
    for batch_df in (second_batch_df, first_batch_df):
        store.merge(batch_df)
        scores.refresh()

    assert store.table.version() == 2
    assert_same_rows(
        store.read(), run_sql(incremental_sql.INVENTORY_UPSERT, awkward_dir)
    )
    assert_same_rows(
        scores.read(), run_sql(incremental_sql.SUPPLIER_SCORE_REFRESH, awkward_dir)
    )
    valid_count = run_sql(incremental_sql.VALID_UPDATES, awkward_dir).num_rows
    assert store.quarantined().count() == len(TABLES["inventory_updates"]) - valid_count


def test_supplier_is_dropped_when_its_last_product_is_reassigned(spark, tmp_path):
    store = InventoryStore(spark, str(tmp_path / "store"))
    store.create(
        inventory.silver_rows(
            frame(
                spark, [stock(), stock(stock_quantity=3)], schemas.INVENTORY_RAW_SCHEMA
            )
        )
    )
    store.merge(
        frame(
            spark,
            [make_inventory_update(1, 0, supplier_name="Dale Farm")],
            schemas.INVENTORY_UPDATES_SCHEMA,
        )
    )
    scores = SupplierScores(store, str(tmp_path / "scores"))
    scores.refresh()
    assert scores.read().collect() == [("Dale Farm", 1, 40, 12, 0, 50, None)]


def test_restated_sales_deduplicate_and_rewrite_only_affected_months(
    spark, awkward_dir, tmp_path
):
    restated_sales = RestatedSales(spark, str(tmp_path), YEAR_END_CLOSE)
    earlier_df, later_df = inputs.split_by_arrival_time(
        read_table(spark, awkward_dir, "store_transactions"), YEAR_END_CLOSE
    )
    assert (
        restated_sales.merge(later_df)
        and restated_sales.merge(earlier_df)
        and not restated_sales.merge(later_df)
    )
    assert_same_rows(
        restated_sales.read(),
        run_sql(incremental_sql.LATE_SALES_RESTATEMENT, awkward_dir),
    )

    late_sale = make_transaction(transaction_time="2025-12-24 12:00:00")
    assert restated_sales.merge(
        frame(spark, [late_sale], schemas.STORE_TRANSACTIONS_SCHEMA)
    ) == ["2025-12"]
    assert [
        partition_dir.name
        for partition_dir in tmp_path.glob("published-*/batch=2/month=*")
    ] == ["month=2025-12"]

    republished_sales = RestatedSales(spark, str(tmp_path), at(days=365))
    republished_sales.refresh()
    assert_same_rows(
        republished_sales.read().selectExpr(
            "sale_date", "product_category", "published_transactions AS transactions"
        ),
        restated_sales.read().select("sale_date", "product_category", "transactions"),
    )


@pytest.mark.parametrize(
    ("job_type", "table", "stop_at", "statement"),
    [
        (
            BronzeStream,
            "store_transactions",
            "transactions",
            incremental_sql.STREAM_BRONZE_INGEST,
        ),
        (
            StoreSalesStream,
            "store_transactions",
            "daily",
            incremental_sql.STREAM_DAILY_STORE_SALES,
        ),
        (
            LowStockAlertStream,
            "inventory_updates",
            "alerts",
            incremental_sql.STREAM_LOW_STOCK_ALERTS,
        ),
        (
            QualityMonitorStream,
            "inventory_updates",
            "hourly",
            incremental_sql.STREAM_QUALITY_MONITOR,
        ),
    ],
    ids=["bronze", "store sales", "alerts", "quality"],
)
def test_stream_is_exactly_once_across_failure_and_replay(
    spark, awkward_dir, tmp_path, survive, job_type, table, stop_at, statement
):
    job = survive(lambda: job_type(spark, str(tmp_path / "output")), table, stop_at)
    assert_same_rows(
        job.read().drop("bronze_loaded_at"), run_sql(statement, awkward_dir)
    )


def test_bronze_stream_ingests_file_with_old_mtime_and_logs_each_batch(
    spark, tmp_path, deliver
):
    job = BronzeStream(spark, str(tmp_path / "output"))
    job.catch_up(deliver("store_transactions", [make_transaction()]))
    stream = deliver("store_transactions", [make_transaction(), make_transaction()])
    os.utime(tmp_path / "landing" / "1.parquet", (at(days=-900).timestamp(),) * 2)
    assert job.catch_up(stream).count() == 3
    assert (
        findings(spark, job.output).items()
        >= {"batch.0.rows": "1", "batch.1.rows": "2"}.items()
    )


def test_silver_stream_deduplicates_across_batches_and_quarantines_invalid_rows(
    spark, awkward_dir, tmp_path, survive
):
    job = survive(
        lambda: SilverStream(spark, str(tmp_path / "output")),
        "store_transactions",
        "quarantine",
    )
    assert_same_rows(job.read(), run_sql(silver_sql.SILVER_TRANSACTIONS, awkward_dir))
    rejected = run_sql(silver_sql.TRANSACTION_REJECTED_ROWS, awkward_dir)
    assert job.quarantined().count() == sum(rejected["copies"].to_pylist())


def test_category_kpis_apply_missed_merge_after_restart(
    spark, awkward_dir, tmp_path, survive
):
    silver_df = inputs.silver_rows(spark, awkward_dir)
    job = survive(
        lambda: CategoryKpiStream(spark, str(tmp_path / "output"), silver_df),
        "inventory_updates",
        "totals",
    )
    assert_same_rows(
        job.read(), run_sql(incremental_sql.STREAM_CATEGORY_KPI, awkward_dir)
    )


def test_category_kpis_recover_from_failed_large_batch_without_shuffling_inventory(
    spark, tmp_path, deliver
):
    inventory_rows = [stock(product_id=f"P-{i % 10_000}") for i in range(20_000)]
    raw_df = spark.read.parquet(
        write_parquet_file(
            tmp_path / "stock.parquet", inventory_rows, schemas.INVENTORY_RAW_SCHEMA
        )
    )
    category_updates = [
        make_inventory_update(i, 0, product_id=f"P-{i}", catagory="Bakery")
        for i in range(500)
    ]
    invalid_updates = [
        make_inventory_update(500, 0, product_id=None),
        make_inventory_update(501, 1, catagory=None),
    ]
    stream = deliver("inventory_updates", category_updates + invalid_updates)
    with workload(spark) as metrics:
        job = CategoryKpiStream(
            spark, str(tmp_path / "output"), inventory.get_valid_rows(raw_df)
        )
        with stopped_before_committing("changes"):
            job.apply(
                frame(
                    spark,
                    category_updates + invalid_updates,
                    schemas.INVENTORY_UPDATES_SCHEMA,
                ),
                0,
            )
    assert 0 < metrics.rows_shuffled < 5 * len(category_updates)
    assert job.store.read().count() == len(inventory_rows)

    kpis_df = job.catch_up(stream).select("category", "total_products", "total_stock")
    assert sorted(kpis_df.collect()) == [
        ("Bakery", 500, 5_000),
        ("Dairy", 19_000, 190_000),
    ]


def test_quality_monitor_limits_state_stores_and_preserves_session_config(
    spark, tmp_path, deliver, configure
):
    configure("spark.sql.shuffle.partitions", 500)
    job = QualityMonitorStream(spark, str(tmp_path / "output"))
    assert (
        job.catch_up(
            deliver("inventory_updates", [make_inventory_update(1, 0)])
        ).count()
        == 1
    )
    assert (
        len(list(tmp_path.glob("output/checkpoint/state/0/[0-9]*"))) == job.STATE_STORES
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_late_updates_shift_split_and_retract_alerts(spark, tmp_path, deliver):
    def get_alerts_after_updates(*days_and_stock: tuple[int, int]) -> dict:
        updates = [
            make_inventory_update(day, day * 24 * 60, stock_quantity=units)
            for day, units in days_and_stock
        ]
        stored_alerts = (
            job.catch_up(deliver("inventory_updates", updates)).toArrow().to_pylist()
        )
        return {alert["raised_at"]: alert["cleared_at"] for alert in stored_alerts}

    job = LowStockAlertStream(spark, str(tmp_path / "output"))
    assert get_alerts_after_updates((0, 1), (1, 9), (4, 1), (6, 2)) == {
        at(): at(days=1),
        at(days=4): None,
    }
    assert get_alerts_after_updates((5, 9)) == {
        at(): at(days=1),
        at(days=4): at(days=5),
        at(days=6): None,
    }
    shifted_alerts = {at(): at(days=1), at(days=3): at(days=5), at(days=6): at(days=8)}
    assert (
        get_alerts_after_updates((3, 0), (8, 5))
        == shifted_alerts
        == get_alerts_after_updates((7, -1))
    )


def test_low_stock_periods_spanning_range_slices_raise_one_alert_each(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    updates = [
        make_inventory_update(
            minute, minute, stock_quantity=9 if 450 <= minute < 750 else 1
        )
        for minute in range(1_000)
    ]
    raised_alerts = (
        alerts.low_stock_alerts(frame(spark, updates, alerts.STOCK_HISTORY_SCHEMA))
        .toArrow()
        .to_pylist()
    )
    assert {alert["update_id"]: alert["cleared_at"] for alert in raised_alerts} == {
        0: at(minutes=450),
        750: None,
    }


def test_out_of_order_update_does_not_change_segment(
    spark, tmp_path, deliver, model_path
):
    job = SegmentAssignmentStream(spark, str(tmp_path / "output"), model_path)
    job.catch_up(
        deliver(
            "inventory_updates",
            [
                make_inventory_update(1, 10, stock_quantity=30),
                make_inventory_update(2, 10, product_id="P-2"),
            ],
        )
    )
    second_batch = [
        make_inventory_update(3, 5),
        make_inventory_update(
            4, 10, product_id="P-2", stock_quantity=20, sales_volume=43
        ),
    ]
    segments_df = job.catch_up(deliver("inventory_updates", second_batch)).select(
        "update_id", "cluster_label", "distance"
    )
    assert sorted(segments_df.collect()) == [
        (1, "Premium Stock", 0),
        (4, "High Stock", 3),
    ]


def test_adaptive_centres_track_updates_with_half_life_decay(
    spark, tmp_path, deliver, model_path
):
    job = AdaptiveSegmentStream(
        spark, str(tmp_path / "output"), model_path, half_life_days=14
    )
    hot_product_updates = [
        make_inventory_update(i, i, stock_quantity=36) for i in range(50)
    ]
    job.catch_up(deliver("inventory_updates", hot_product_updates))
    stream = deliver(
        "inventory_updates",
        [make_inventory_update(51, 14 * 24 * 60, stock_quantity=42)],
    )
    job.catch_up(stream)
    uncommit_last_batch(job.output, 1)
    centre_history = (
        job.catch_up(stream)
        .toArrow()
        .to_pandas()
        .pivot(index="step_no", columns="cluster_label")
    )

    # Two products at 30 and one at 36 average 32. After one half-life their weight is 1.5, so adding one at 42 gives 36.
    np.testing.assert_allclose(
        centre_history.stock_quantity[list(PRODUCT_CONFIG.labels)],
        [[10, 20, 30], [10, 20, 32], [10, 20, 36]],
    )
    assert job.current_model().centres[2][0] == pytest.approx(1.6)


def test_outlier_products_have_bounded_influence_on_centres(
    spark, tmp_path, deliver, model_path
):
    job = AdaptiveSegmentStream(spark, str(tmp_path / "output"), model_path)
    outlier_updates = [
        make_inventory_update(
            i, 0, product_id=f"P-{i}", stock_quantity=30, unit_price="$250"
        )
        for i in range(2)
    ]
    step = (
        job.catch_up(deliver("inventory_updates", outlier_updates))
        .where("step_no = 1 AND products > 0")
        .first()
    )
    # Both outliers are clipped to four standard deviations, then averaged with the centre's two existing products.
    assert (step.cluster_label, step.products, step.far_products) == (
        "Premium Stock",
        2,
        2,
    )
    assert step.drift == pytest.approx(2) and step.unit_price > 2.5
