"""Read and write CSV directories whose files share one header, preserving string values exactly."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructField, StructType

from shelflake.functions.parsing import parse_boolean
from shelflake.schemas import BOOLEAN, STRING
from shelflake.sources import folders
from shelflake.sources.scratch import observe_metrics
from shelflake.sources.tables import require_columns

# By default, Spark trims values, escapes with backslashes and rewrites quoted line endings.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so each is read by a single task and its size must be capped.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> int:
    """Overwrite a CSV directory, formatting booleans as `True` and `False`, and return the number of rows written."""
    formatted_booleans = {
        name: when(df[name], "True").when(~df[name], "False")
        for name, type_name in df.dtypes
        if type_name == "boolean"
    }
    df, observation = observe_metrics(
        df.withColumns(formatted_booleans), rows="count(*)"
    )
    df.write.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path, mode="overwrite"
    )
    return observation.get["rows"]


def read_csv_as_strings(
    spark: SparkSession, path: str, description: str = "CSV folder"
) -> DataFrame:
    """Read all columns as strings, using the header for column names. Empty values become null."""
    folders.require_path(spark, path, description)
    return _create_csv_reader(spark).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    description: str = "CSV folder",
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files with an explicit schema.

    Columns are matched by name, regardless of case and order; `aliases` maps alternative header names
    to schema names. A missing column or an unparseable number raises an error. A boolean value other
    than `true` or `false` becomes null.
    """
    header = read_csv_as_strings(spark, path, description).columns
    header_by_column: dict[str, str] = {}
    for name in header:
        header_by_column.setdefault(
            (aliases or {}).get(name.lower(), name.lower()), name
        )
    require_columns(header_by_column, schema.names, description)

    column_types = {
        header_by_column[field.name]: field.dataType
        for field in schema
        if field.dataType != BOOLEAN
    }
    file_schema = StructType(
        [StructField(name, column_types.get(name, STRING)) for name in header]
    )
    df = _create_csv_reader(spark).schema(file_schema).csv(path, mode="FAILFAST")
    df = df.select(*(header_by_column[name] for name in schema.names)).toDF(
        *schema.names
    )
    return df.withColumns(
        {
            field.name: parse_boolean(field.name)
            for field in schema
            if field.dataType == BOOLEAN
        }
    )


def _create_csv_reader(spark: SparkSession) -> DataFrameReader:
    """Create a CSV reader that fails on a header mismatch, where Spark would otherwise silently misalign columns."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
