"""Reading and writing: CSV files, batches, logs, scratch tables and the warehouse. The odd texts are made up."""

import csv
import os
import re
from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, unix_seconds

from shelflake.plans.bronze import CsvFiles
from shelflake.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, STRING, build_schema
from shelflake.sources import scratch
from shelflake.sources.batches import BatchTable, PartitionedBatchTable, SnapshotTable
from shelflake.sources.csv_files import read_csv, write_csv
from shelflake.sources.csv_records import read_records
from shelflake.sources.folders import MissingInputError
from shelflake.sources.run_log import RunLog, read_run_log
from shelflake.sources.tables import MissingColumnsError, publish_parquet, read_table
from shelflake.sources.warehouse import (
    LoadCheckError,
    Warehouse,
    WarehouseTable,
    sort_by_table_key,
)
from tests.awkward import EDGE_CASE_STRINGS
from tests.compare import assert_same_rows
from tests.rows import (
    RUN_TIME,
    at,
    frame,
    make_transaction,
    write_csv_file,
    write_tables,
)
from tests.workload import workload

ITEMS_SCHEMA = build_schema(name=STRING, units=BIGINT, price=DOUBLE, low=BOOLEAN)
IDS_SCHEMA = build_schema(id=BIGINT)


def make_failing_df(spark):
    """Return a DataFrame whose last task fails, to simulate a partial write."""
    return spark.range(100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )


def collect_sorted_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_source_timestamps_are_read_as_utc(spark, tmp_path):
    source_df = read_table(
        spark,
        write_tables(tmp_path, store_transactions=[make_transaction()]),
        "store_transactions",
    )
    assert source_df.select(unix_seconds("arrived_at")).first()[0] == at().timestamp()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="No table inventory_raw at"):
        read_table(spark, str(tmp_path), "inventory_raw")


def test_overwrite_removes_stale_partitions(spark, tmp_path, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for num_rows in (3, 1):
        stored_df = publish_parquet(
            spark.range(num_rows).selectExpr("id", "id AS part"),
            str(tmp_path),
            ["part"],
        )
    assert collect_sorted_ids(stored_df) == [0]


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    names = [
        *EDGE_CASE_STRINGS,
        '"',
        '""',
        '\\"',
        "NA",
        "null",
        "\r",
        "\t padded ",
        "a\x00b",
        "long " * 20_000,
        None,
    ]
    rows = [
        {"name": name, "units": 2**62 + i, "price": 0.1 * i, "low": i % 2 == 0}
        for i, name in enumerate(names)
    ]
    items_df = frame(
        spark, [*rows, {"name": "only a name"}, {"price": 1e-300}], ITEMS_SCHEMA
    )
    for _ in range(2):
        assert write_csv(items_df, str(tmp_path / "items")) == len(rows) + 2
    assert_same_rows(read_csv(spark, str(tmp_path / "items"), ITEMS_SCHEMA), items_df)


def test_csv_columns_are_resolved_by_name_and_invalid_booleans_are_null(
    spark, tmp_path
):
    (tmp_path / "items.csv").write_text(
        "LOW,Note,Price,Units,Title\nTRUE,x,1.5,2,a\nfalse,x,,3,b\nyes,x,2,4,c\n"
    )
    items_df = read_csv(spark, str(tmp_path), ITEMS_SCHEMA, aliases={"title": "name"})
    assert sorted(items_df.collect()) == [
        ("a", 2, 1.5, True),
        ("b", 3, None, False),
        ("c", 4, 2.0, None),
    ]
    with pytest.raises(MissingColumnsError, match="name"):
        read_csv(spark, str(tmp_path), ITEMS_SCHEMA)


def test_read_csv_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("first,second\n1,2\n")
    (tmp_path / "b.csv").write_text("second,first\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(
            spark, str(tmp_path), build_schema(first=STRING, second=STRING)
        ).collect()


@pytest.mark.parametrize("block_bytes", [257, 2**20])
def test_records_stay_intact_across_file_splits(
    spark, configure, tmp_path, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    rng, expected = Random(9), {}
    for name, line_terminator, encoding in [
        ("a+b c%.csv", "\r\n", "utf-8-sig"),
        ("deep/er/plain.csv", "\n", "utf-8"),
    ]:
        header = ["two\nlines", "b", "c"]
        rows = [
            [
                rng.choice([*EDGE_CASE_STRINGS, '",\n"', "", "line\n" * 90])
                for _ in header
            ]
            for _ in range(40)
        ]
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("w", newline="", encoding=encoding) as file:
            csv.writer(file, lineterminator=line_terminator).writerows([header, *rows])
            file.write('12" pizza,no line end,')
        line_no = 3
        for cells in [*rows, ['12" pizza', "no line end", ""]]:
            expected[str(path), line_no] = (header, cells)
            line_no += 1 + "".join(cells).count("\n")

    records = CsvFiles(read_records(spark, str(tmp_path))).data_records().collect()
    assert len(records) == len(expected)
    assert {
        (urlparse(row.file_path).path, row.record_no): (row.column_names, row.cells)
        for row in records
    } == expected


def test_unclosed_quote_does_not_consume_subsequent_records(spark, tmp_path):
    record_texts = [
        "id,note",
        '1,"two\r\nlines"',
        '2,"never closed',
        *(f"{i},plain" for i in range(3, 40)),
    ]
    records_df = read_records(
        spark, write_csv_file(tmp_path / "notes.csv", *record_texts)
    ).orderBy("record_no")
    assert [row.record_text for row in records_df.collect()] == record_texts


def split_csv_records(content: str) -> list[str]:
    """Split CSV text into records, falling back to a single line where a record is malformed."""
    field_pattern = r"""(?:"(?:[^"]|"")*+"|(?!")[^,\n]*)"""
    return re.findall(rf"({field_pattern}(?:,{field_pattern})*|[^\n]*)\n", content)


def test_record_boundaries_match_reference_parser_with_random_quoting(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 211)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    content = (
        "".join(
            Random(3).choices(
                ['"', '"', ',"', '",', ",", "a", "\n", "\n", "b\n" * 9], k=3_000
            )
        )
        + "\n"
    )
    (tmp_path / "jumble.csv").write_text(content)
    records = read_records(spark, str(tmp_path)).collect()
    assert [row.record_text for row in sorted(records)] == split_csv_records(content)


def test_single_line_records_are_not_shuffled(spark, tmp_path):
    record_texts = [
        "id,note",
        '0,"two\nlines"',
        *(f'{i},"quoted, as it is"' for i in range(5_000)),
    ]
    with workload(spark) as metrics:
        assert len(
            read_records(
                spark, write_csv_file(tmp_path / "notes.csv", *record_texts)
            ).collect()
        ) == len(record_texts)
    assert metrics.rows_read > 5_000 and metrics.rows_shuffled < 20


def test_partially_written_batch_is_ignored_and_overwritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), IDS_SCHEMA)
    assert collect_sorted_ids(table.read()) == []
    table.append(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.append(make_failing_df(spark))
    assert (
        table.append(spark.range(0)),
        table.batches(),
        collect_sorted_ids(table.read()),
    ) == (0, [0], [0, 1])
    table.append(spark.range(7, 9))
    assert (
        table.batches(),
        collect_sorted_ids(table.read()),
        collect_sorted_ids(table.read([1])),
    ) == ([0, 1], [0, 1, 7, 8], [7, 8])


def test_later_batch_replaces_only_its_own_partitions(spark, tmp_path):
    schema = build_schema(IDS_SCHEMA, month=STRING)
    table = PartitionedBatchTable(spark, str(tmp_path), schema, "month")
    table.write(
        frame(
            spark,
            [{"id": 1, "month": "2026-01"}, {"id": 2, "month": "2026-02"}],
            schema,
        ),
        9,
    )
    table.append(frame(spark, [{"id": 3, "month": "2026-02"}], schema))
    assert table.last_batches() == {"2026-01": 9, "2026-02": 10}
    assert collect_sorted_ids(table.read_latest()) == [1, 3]
    table.replace(frame(spark, [], schema), 11, ["2026-01"])
    assert (
        collect_sorted_ids(table.read_latest()),
        collect_sorted_ids(table.read_latest(through=9)),
    ) == ([3], [1, 2])


def test_snapshot_is_unchanged_by_failed_or_replayed_writes(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path), IDS_SCHEMA)
    assert (snapshot.version(), collect_sorted_ids(snapshot.read())) == (-1, [])
    for version in range(3):
        snapshot.write(
            snapshot.read().union(spark.range(version, version + 1)), version
        )
    with pytest.raises(Exception, match="lost"):
        snapshot.write(make_failing_df(spark), 3)
    snapshot.write(spark.range(50), 2)
    assert (snapshot.version(), collect_sorted_ids(snapshot.read())) == (2, [0, 1, 2])


def test_run_log_retains_previous_runs_and_records_errors(spark, tmp_path):
    with RunLog(spark, str(tmp_path), "first", RUN_TIME) as log:
        log.counts("rows", {"read": 3})
    with pytest.raises(PermissionError), RunLog(
        spark, str(tmp_path), "second", RUN_TIME
    ):
        raise PermissionError("the disk is read-only")
    entries_df = (
        read_run_log(spark, str(tmp_path))
        .orderBy("job", "entry_no")
        .select("job", "level", "subject", "finding")
    )
    assert entries_df.collect() == [
        ("first", "info", "status", "started"),
        ("first", "info", "rows.read", "3"),
        ("first", "info", "status", "finished"),
        ("second", "info", "status", "started"),
        ("second", "error", "error", "PermissionError: the disk is read-only"),
        ("second", "error", "status", "failed"),
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialise(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_df, metrics = scratch.materialise_with_metrics(
            spark.range(5), total="sum(id)"
        )
        file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert (metrics, file.exists(), collect_sorted_ids(unscoped_df)) == (
        {"total": 10},
        False,
        [0, 1, 2],
    )


def test_retried_task_output_is_stored_and_counted_once(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    df = spark.range(50_000, numPartitions=2).mapInArrow(fail_first_attempt, IDS_SCHEMA)
    stored_df, metrics = scratch.materialise_with_metrics(df, rows="count(*)")
    assert metrics["rows"] == stored_df.count() == 50_000


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_warehouse_load_converts_values_sorts_rows_and_overwrites(spark, tmp_path):
    table = WarehouseTable(
        "items", build_schema(ITEMS_SCHEMA, sold_on=DATE), order_by=("name",)
    )
    rows = [
        {
            "name": "b",
            "units": 2,
            "price": 0.5,
            "low": True,
            "sold_on": date(2026, 3, 1),
        },
        {"name": "nan"},
        {},
    ]
    items_df = frame(spark, rows, table.columns).select(
        lit(RUN_TIME).alias("gold_processed_at"), "*"
    )
    warehouse = Warehouse(
        spark, "adapted_items", os.path.relpath(tmp_path / "the warehouse")
    )
    assert (
        warehouse.load(table, items_df.union(items_df)),
        warehouse.load(table, items_df),
    ) == (6, 3)
    assert warehouse.read(table).orderBy(
        "_metadata.file_name", "_metadata.row_index"
    ).collect() == [
        ("", 0, 0.0, 0, "", RUN_TIME),
        ("b", 2, 0.5, 1, "2026-03-01", RUN_TIME),
        ("nan", 0, 0.0, 0, "", RUN_TIME),
    ]
    assert any(tmp_path.glob("the warehouse/items/*.parquet"))
    with pytest.raises(LoadCheckError, match="other columns"):
        warehouse.load(
            WarehouseTable("items", ITEMS_SCHEMA, order_by=("name",)), items_df
        )
    assert warehouse.read(table).count() == 3


@pytest.mark.parametrize(
    "names", [[], [None, "", *["often"] * 60, *map(str, range(200, 0, -1)), None]]
)
def test_presorted_rows_preserve_order_across_files_on_every_load(
    spark, tmp_path, configure, names
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = WarehouseTable("items", ITEMS_SCHEMA, order_by=("name",))
    items_df = frame(
        spark, [{"name": name} for name in names], ITEMS_SCHEMA
    ).withColumn("gold_processed_at", lit(RUN_TIME))
    warehouse = Warehouse(spark, f"ordered_once_{len(names)}", str(tmp_path))
    sorted_df = scratch.with_reusable_shuffle(sort_by_table_key(table, items_df))
    for _ in range(2):
        assert warehouse.load(table, sorted_df, is_ordered=True) == len(names)
        stored_df = warehouse.read(table).orderBy(
            "_metadata.file_name", "_metadata.row_index"
        )
        assert stored_df.collect() == sorted(
            (name or "", 0, 0.0, 0, RUN_TIME) for name in names
        )
