"""Test data builders. All products, suppliers and sales are fictional."""

import csv
import io
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelflake.sources.tables import LANDING_SCHEMAS, table_path

RUN_TIME = "2026-05-01 00:00:00"
BASE_TIMESTAMP = datetime(2026, 3, 1, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    """Return `BASE_TIMESTAMP` (2026-03-01 UTC) shifted by the given `timedelta` arguments."""
    return BASE_TIMESTAMP + timedelta(**offset)


def stock(**cells) -> dict:
    """Build a raw inventory row with valid defaults, overridden by `cells`."""
    return {
        "product_id": "P-1",
        "product_name": "Oat Milk",
        "catagory": "Dairy",
        "supplier_name": "Hill Farm",
        "status": "Active",
        "stock_quantity": 10,
        "reorder_level": 5,
        "reorder_quantity": 20,
        "unit_price": "$2.50",
        "sales_volume": 40,
        "inventory_turnover_rate": 12.0,
        "percentage": "1.96%",
        "date_received": "8/16/2025",
        "last_order_date": "2025-09-01",
        "expiration_date": "3/15/2026",
    } | cells


def make_inventory_update(update_id: int, offset_minutes: int, **cells) -> dict:
    """Build an inventory update that occurs `offset_minutes` after `BASE_TIMESTAMP` and arrives five minutes later."""
    return (
        stock(
            update_id=update_id,
            changed_at=at(minutes=offset_minutes),
            arrived_at=at(minutes=offset_minutes + 5),
        )
        | cells
    )


def make_transaction(**cells) -> dict:
    """Build a raw point-of-sale transaction row with valid defaults, overridden by `cells`."""
    return {
        "transaction_id": "T-1",
        "store_id": "S-1",
        "cashier_id": "007",
        "product_id": "P-1",
        "product_category": "Dairy",
        "quantity": "2",
        "unit_price": "2.50",
        "discount": "0",
        "total_amount": "5.00",
        "payment_method": "Cash",
        "customer_age": "34",
        "loyalty_member": "True",
        "transaction_time": "2026-02-28 10:00:00",
        "source_path": "tills/2026-02-28.csv",
        "arrived_at": BASE_TIMESTAMP,
    } | cells


def format_csv_record(cells: Sequence, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Format values as one CSV record using `csv.writer`, without the line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def format_csv_records(
    header: Sequence[str], rows: Sequence[dict], quoting: int = csv.QUOTE_MINIMAL
) -> list[str]:
    """Format a header and rows as CSV records, filling missing columns with placeholder text."""
    column_names = [
        "catagory" if name == "Category" else name.lower() for name in header
    ]
    cells = [[row.get(name, "a note") for name in column_names] for row in rows]
    return [format_csv_record(record, quoting) for record in (header, *cells)]


def make_csv_file_records(
    path: str, *records: str, arrived_at: datetime = BASE_TIMESTAMP
) -> list[dict]:
    """Build one raw row per record of a CSV file, numbered from 1."""
    return [
        {
            "file_path": path,
            "record_no": record_no,
            "arrived_at": arrived_at,
            "record_text": record,
        }
        for record_no, record in enumerate(records, 1)
    ]


def frame(
    spark: SparkSession, rows: Sequence[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dict rows, filling missing columns with null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def write_csv_file(path: Path, *records: str) -> str:
    """Write records to a CSV file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{record}\r\n" for record in records), encoding="utf-8", newline=""
    )
    return str(path)


def write_parquet_file(path: Path, rows: Sequence[dict], schema: StructType) -> str:
    """Write rows to a Parquet file and return its path. Timestamps are timezone-naive, as in the landing tables."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema, timestamp_utc=False)),
        path,
    )
    return str(path)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write each landing table to `data_dir` as Parquet and return the directory path."""
    for name, rows in tables.items():
        write_parquet_file(
            Path(table_path(str(data_dir), name)), rows, LANDING_SCHEMAS[name]
        )
    return str(data_dir)
