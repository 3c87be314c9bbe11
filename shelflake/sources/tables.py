"""Helpers for Parquet datasets, landing tables and small in-memory DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelflake import schemas
from shelflake.sources import folders
from shelflake.sources.scratch import observe_metrics

# Landing timestamps have no time zone but represent UTC. Declaring them as TIMESTAMP reads them as UTC.
LANDING_SCHEMAS = {
    "store_transactions": schemas.STORE_TRANSACTIONS_SCHEMA,
    "recent_transactions": schemas.RECENT_TRANSACTIONS_SCHEMA,
    "customer_purchases": schemas.CUSTOMER_PURCHASES_SCHEMA,
    "inventory_raw": schemas.INVENTORY_RAW_SCHEMA,
    "inventory_updates": schemas.INVENTORY_UPDATES_SCHEMA,
    "transaction_csv_records": schemas.CSV_RECORDS_SCHEMA,
    "inventory_csv_records": schemas.CSV_RECORDS_SCHEMA,
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a landing table, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return read_parquet(
        spark,
        table_path(data_dir, table_name),
        LANDING_SCHEMAS[table_name],
        f"table {table_name}",
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, description: str = "dataset"
) -> DataFrame:
    """Read a Parquet dataset with an explicit schema. `description` names it in the error if the path is missing."""
    folders.require_path(spark, path, description)
    return spark.read.schema(schema).parquet(path)


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Overwrite a Parquet dataset and return the number of rows written."""
    rows, observation = observe_metrics(rows, rows="count(*)")
    _overwrite(rows, path, partition_by)
    return observation.get["rows"]


def publish_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet dataset and read it back."""
    _overwrite(rows, path, partition_by)
    return read_parquet(rows.sparkSession, path, rows.schema)


def _overwrite(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite all partitions, even if the session uses dynamic partition overwrite."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], description: str
) -> None:
    """Raise if required columns are missing, since an explicit schema would silently read them as nulls."""
    available_columns = {name.lower() for name in actual_columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in available_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"These columns are missing from the {description}: {', '.join(missing_columns)}."
        )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a model or log. Uses Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
