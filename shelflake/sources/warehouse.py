"""Load tables into the warehouse, a catalog database that does not accept nulls, booleans or dates."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count_if, expr, lit, struct, xxhash64
from pyspark.sql.types import StructField, StructType

from shelflake.functions.columns import alias_columns
from shelflake.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, INT, STRING, build_schema
from shelflake.sources import folders
from shelflake.sources.scratch import observe_metrics

# Warehouse column types that dashboards expect, and the maximum values of the unsigned types.
WAREHOUSE_TYPES = {BIGINT: "UInt32", INT: "UInt8", DOUBLE: "Float64", STRING: "String"}
MAX_VALUES_BY_TYPE = {BIGINT: 4_294_967_295, INT: 255}

_STORAGE_TYPES = {BOOLEAN: INT, DATE: STRING}


class LoadCheckError(RuntimeError):
    """Raised when a table's columns differ from its schema, or its row count differs from the number written."""


@dataclass(frozen=True, eq=False)
class WarehouseTable:
    """A warehouse table definition: its name, source schema and sort key."""

    name: str
    columns: StructType
    order_by: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        """The storage schema: booleans as integers, dates as strings, and `gold_processed_at` appended."""
        storage_types = {
            field.name: _STORAGE_TYPES.get(field.dataType, field.dataType)
            for field in self.columns
        }
        return build_schema(**storage_types, gold_processed_at=STRING)


def out_of_range(field: StructField) -> Column:
    """Return an aggregate that counts the values outside the range of the field's warehouse type."""
    max_value = MAX_VALUES_BY_TYPE.get(field.dataType)
    return count_if(
        expr(
            f"bigint(`{field.name}`) NOT BETWEEN 0 AND {max_value}"
            if max_value
            else "false"
        )
    )


def count_column_violations(table: WarehouseTable, via_csv: bool = False) -> Column:
    """Return an aggregate that counts, per table column, the input's nulls to fill and its out-of-range values.

    Set `via_csv` if the rows will be loaded through CSV. Empty strings are then read back as null, so they count as null.
    """

    def build_column_stats(field: StructField) -> Column:
        quoted_name = f"`{field.name}`"
        is_null = (
            f"nvl(string({quoted_name}), '') = ''"
            if via_csv and field.dataType == STRING
            else f"{quoted_name} IS NULL"
        )
        return struct(
            *alias_columns(
                column_name=lit(field.name),
                warehouse_type=lit(WAREHOUSE_TYPES[field.dataType]),
                rows_offered="count(*)",
                filled_cells=f"count_if({is_null})",
                out_of_range=out_of_range(field),
            )
        )

    return array(*map(build_column_stats, table.schema))


def adapt(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform `df` to the schema's column order and types, filling null strings with '' and null numbers with 0."""

    def cast_and_fill(field: StructField) -> Column:
        fill_value = "''" if field.dataType == STRING else "0"
        return expr(
            f"nvl(CAST(`{field.name}` AS {field.dataType.simpleString()}), {fill_value}) AS `{field.name}`"
        )

    return df.select(*map(cast_and_fill, schema))


def sort_by_table_key(table: WarehouseTable, df: DataFrame) -> DataFrame:
    """Conform `df` to the table's schema and sort by its key. Spark scans the input twice, first to sample the keys."""
    # Break ties with a row hash so that the rows of a skewed key are spread over several files.
    return adapt(df, table.schema).orderBy(
        *table.order_by, xxhash64(*table.schema.names)
    )


class Warehouse:
    """A catalog database, created if it does not exist.

    With a `location`, tables are stored as Parquet directories under it. Otherwise the catalog manages
    storage, so `catalog.database` can refer to any external database that is registered with Spark.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        # Qualify the path, because the catalog resolves relative paths against its own warehouse directory.
        self.location = location and folders.ensure_directory(spark, location)
        storage_clause = "LOCATION :location" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) {storage_clause}",
            {"database": database, "location": self.location},
        )

    def read(self, table: WarehouseTable) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.table(f"{self.database}.{table.name}")

    def create(self, table: WarehouseTable) -> None:
        """Create the table if it does not exist, and validate its columns."""
        qualified_name = f"{self.database}.{table.name}"
        location = self.location and folders.ensure_directory(
            self.spark, f"{self.location}/{table.name}"
        )
        storage_clause = "USING parquet LOCATION :location" if location else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.schema.toDDL()}) {storage_clause}",
            {"name": qualified_name, "location": location},
        )
        # Inserts resolve columns by position, so a schema mismatch would silently write to the wrong columns.
        if [
            column.lower() for column in self.read(table).columns
        ] != table.schema.names:
            raise LoadCheckError(
                f"{qualified_name} exists with other columns than {', '.join(table.schema.names)}."
            )

    def load(
        self, table: WarehouseTable, df: DataFrame, is_ordered: bool = False
    ) -> int:
        """Overwrite the table, creating it if needed, then validate and return its row count.

        Set `is_ordered` if `df` comes from `sort_by_table_key`, to avoid sorting it again.
        """
        self.create(table)
        qualified_name = f"{self.database}.{table.name}"
        sorted_df = (
            adapt(df, table.schema) if is_ordered else sort_by_table_key(table, df)
        )
        sorted_df, observation = observe_metrics(sorted_df, rows="count(*)")
        sorted_df.write.insertInto(qualified_name, overwrite=True)

        row_count = self.read(table).count()
        if row_count != observation.get["rows"]:
            raise LoadCheckError(
                f"{qualified_name} holds {row_count} rows after a load of {observation.get['rows']}."
            )
        return row_count
