"""Missing-value detection and normalisation."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

# Missing-value markers written by spreadsheets and export tools. Matching is exact.
NA_VALUES = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_NA_VALUES_SQL = ", ".join(f"'{na_value}'" for na_value in NA_VALUES)


def is_na_value(column: str) -> Column:
    """Check whether a string column exactly matches one of `NA_VALUES`."""
    return expr(f"`{column}` IN ({_NA_VALUES_SQL})")


def is_missing(field: StructField) -> Column:
    """Check whether a value is null, empty, in `NA_VALUES`, NaN or infinite. The result is never null."""
    quoted_name = f"`{field.name}`"
    if isinstance(field.dataType, StringType):
        return expr(f"{quoted_name} IS NULL OR {quoted_name} IN ('', {_NA_VALUES_SQL})")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return expr(
            f"{quoted_name} IS NULL OR isnan({quoted_name}) OR abs({quoted_name}) = double('Infinity')"
        )
    return isnull(quoted_name)


def null_if_missing(column: str) -> Column:
    """Replace empty strings and `NA_VALUES` in a string column with null."""
    return expr(f"if(`{column}` IN ('', {_NA_VALUES_SQL}), NULL, `{column}`)")
