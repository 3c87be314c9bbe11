"""Parse inventory CSV records into the typed raw inventory schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    octet_length,
    posexplode,
    when,
)

from shelflake.functions.columns import (
    evaluate_once,
    first_matching_label,
    alias_columns,
)
from shelflake.functions.missing import is_missing, null_if_missing
from shelflake.functions.parsing import (
    is_decimal,
    parse_decimal,
    parse_boolean,
    parse_whole,
)
from shelflake.plans.bronze import IS_LOADED, CsvFiles, with_columns_from_headers
from shelflake.schemas import BIGINT, DOUBLE, INVENTORY_RAW_SCHEMA

_NUMBER_PARSERS = {BIGINT: parse_whole, DOUBLE: parse_decimal}


def parse_inventory_cells(text_df: DataFrame) -> DataFrame:
    """Convert missing values in the inventory columns to null and parse the numeric columns. No rows are dropped."""
    parsed_columns = {
        field.name: (
            _NUMBER_PARSERS[field.dataType](col(field.name))
            if field.dataType in _NUMBER_PARSERS
            else null_if_missing(field.name)
        )
        for field in INVENTORY_RAW_SCHEMA
    }
    return evaluate_once(text_df, **parsed_columns)


def parse_inventory_records(records_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse bronze records into the raw inventory columns, preceded by `file_path` and `record_no`.

    Columns are matched by header name, ignoring case and order, and both `catagory` and `category` are
    accepted. If several header names match, the first is used. Missing columns are null.
    """
    column_aliases = {name: [name] for name in INVENTORY_RAW_SCHEMA.names} | {
        "catagory": ["catagory", "category"]
    }
    text_df = with_columns_from_headers(records_df, headers_df, column_aliases).select(
        "file_path", "record_no", *INVENTORY_RAW_SCHEMA.names
    )
    return parse_inventory_cells(text_df)


def infer_column_types(files: CsvFiles) -> DataFrame:
    """Infer the data type of each column in each file, and report the cell counts it is based on."""
    cells_df = (
        files.data_records()
        .filter(IS_LOADED)
        .select("file_path", posexplode("cells").alias("index", "cell"))
    )
    counts_df = cells_df.groupBy("file_path", "index").agg(
        *alias_columns(
            cells="count(*)",
            missing_cells=count_if(is_missing(cells_df.schema["cell"])),
            numeric_cells=count_if(is_decimal("cell")),
            pointed_cells="count_if(contains(cell, '.'))",
            flag_cells=count(
                when(octet_length("cell").between(4, 5), parse_boolean("cell"))
            ),
        )
    )
    inferred_type = first_matching_label(
        {
            "bigint": expr("cells > 0 AND numeric_cells = cells AND pointed_cells = 0"),
            "double": expr("cells > 0 AND numeric_cells + missing_cells = cells"),
            "boolean": expr("cells > 0 AND flag_cells = cells"),
        },
        otherwise="string",
    )
    columns_df = files.headers.rows.select(
        "file_path", posexplode("column_names").alias("index", "column_name")
    )
    return (
        columns_df.join(counts_df, ["file_path", "index"], "left")
        .fillna(0)
        .select(
            "file_path",
            *alias_columns(header_position="index + 1"),
            "column_name",
            "missing_cells",
            "numeric_cells",
            *alias_columns(
                text_cells="cells - missing_cells - numeric_cells",
                inferred_type=inferred_type,
            ),
        )
    )
