"""Bronze layer: source files ingested as strings. Nothing is trimmed, cast or dropped; issues are only reported."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_union,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    lower,
    min_by,
    size,
    transform,
    when,
)

from shelflake import schemas
from shelflake.functions.columns import (
    evaluate_once,
    first_matching_label,
    alias_columns,
)
from shelflake.functions.missing import is_na_value
from shelflake.functions.text import (
    split_csv_record,
    file_name,
    is_valid_csv_record,
    deterministic_uuid,
    strip_bom,
)
from shelflake.operators.joins import LookupTable
from shelflake.operators.ordering import get_first_per_group
from shelflake.operators.profiling import count_cells_per_column, is_null

# A record is loaded unless it has more cells than its header (OVERLONG) or an improperly closed quote (BROKEN).
LOADED = "loaded"
OVERLONG = "overlong"
BROKEN = "broken"
IS_LOADED = f"outcome = '{LOADED}'"


class CsvFiles:
    """CSV files represented as a DataFrame of numbered records, where each file has its own header.

    Empty records are skipped, and the first remaining one is the header. Parsing is distributed:
    a file is never collected into a single partition.
    """

    def __init__(self, records: DataFrame):
        self.records = records
        self.headers = self._find_headers()

    def _find_headers(self) -> LookupTable:
        """Return one row per file with `arrived_at`, `header_no` and `column_names` (empty if there is no header)."""
        record_no = expr("if(record_text != '', record_no, NULL)")
        header = strip_bom(min_by("record_text", record_no))
        headers_df = self.records.groupBy("file_path").agg(
            *alias_columns(
                arrived_at="max(arrived_at)", header_no=F.min(record_no), header=header
            )
        )
        column_names = coalesce(
            split_csv_record(col("header")), array().cast(schemas.STRING_ARRAY)
        )
        return LookupTable(
            headers_df.withColumn("column_names", column_names).drop("header"),
            ["file_path"],
        )

    def data_records(self) -> DataFrame:
        """Parse the records after each header, adding an `outcome` and `cells` padded to the header's length.

        Malformed records have null `cells`. The raw `record_text` is kept only for records that cannot be loaded.
        """
        non_empty_df = self.records.filter("record_text != ''").select(
            "file_path", "record_no", "record_text"
        )
        data_df = self.headers.join(
            non_empty_df, "inner", skewed_like=self.records
        ).filter("record_no > header_no")
        record_text = col("record_text")
        is_loadable = "cells IS NOT NULL AND size(cells) <= size(column_names)"
        return evaluate_once(
            data_df,
            cells=when(is_valid_csv_record(record_text), split_csv_record(record_text)),
        ).selectExpr(
            "file_path",
            "record_no",
            "column_names",
            "concat(cells, array_repeat('', size(column_names) - size(cells))) AS cells",
            f"CASE WHEN {is_loadable} THEN '{LOADED}' WHEN cells IS NULL THEN '{BROKEN}' ELSE '{OVERLONG}' END AS outcome",
            f"if({is_loadable}, NULL, record_text) AS record_text",
            f"if({is_loadable}, size(column_names) - size(array_remove(cells, '')), 0) AS empty_cells",
        )

    def header_drift(self, expected_columns: Sequence[str]) -> DataFrame:
        """Report schema drift per file and column (`ok`, `missing` or `extra`), with its first header position."""
        expected_names = lit(list(expected_columns))
        column_name = explode(array_union("column_names", expected_names)).alias(
            "column_name"
        )
        state = first_matching_label(
            {
                "missing": ~array_contains("column_names", col("column_name")),
                "extra": ~array_contains(expected_names, col("column_name")),
            },
            otherwise="ok",
        )
        return self.headers.rows.select("*", column_name).select(
            "file_path",
            "column_name",
            *alias_columns(
                state=state,
                header_position="int(nullif(array_position(column_names, column_name), 0))",
            ),
        )

    def audit(
        self, data_records_df: DataFrame, expected_columns: Sequence[str]
    ) -> DataFrame:
        """Summarise each file with its loaded and rejected record counts, schema drift and a `log_level`."""
        counts_df = data_records_df.groupBy("file_path").agg(
            *alias_columns(
                rows_loaded=f"count_if({IS_LOADED})",
                rows_set_aside=f"count_if(NOT {IS_LOADED})",
                rows_broken=f"count_if(outcome = '{BROKEN}')",
                empty_cells="sum(empty_cells)",
            )
        )
        expected_names = lit(list(expected_columns))
        files_df = (
            self.headers.rows.join(counts_df, "file_path", "left")
            .fillna(0)
            .withColumns(
                {
                    "missing_names": array_except(expected_names, "column_names"),
                    "extra_names": array_except("column_names", expected_names),
                }
            )
        )
        log_level = first_matching_label(
            {
                "error": expr("size(column_names) = 0 OR rows_set_aside > 0"),
                "warning": expr("size(missing_names) > 0"),
            },
            otherwise="ok",
        )
        return files_df.select(
            "file_path",
            size("column_names").alias("columns_read"),
            "rows_loaded",
            "rows_set_aside",
            "empty_cells",
            *alias_columns(
                missing_columns="size(missing_names)",
                extra_columns="size(extra_names)",
                log_level=log_level,
            ),
            "column_names",
            "missing_names",
            "extra_names",
            "rows_broken",
            "arrived_at",
        )


def get_latest_file_versions(files_df: DataFrame) -> DataFrame:
    """Return the most recently arrived file for each file name, breaking ties by the greatest path."""
    latest_first = [desc("arrived_at"), desc("file_path")]
    return get_first_per_group(
        files_df.withColumn("_name", file_name("file_path")), ["_name"], latest_first
    ).drop("_name")


def build_lineage_columns(path: str, loaded_at: Column) -> list[Column]:
    """Build the load timestamp and source file name columns, the only columns that bronze adds."""
    return alias_columns(bronze_loaded_at=loaded_at, bronze_source_file=file_name(path))


def fill_nulls_with_empty_string(columns: Sequence[str]) -> list[Column]:
    """Return the columns with nulls replaced by empty strings, since bronze stores no nulls."""
    return [expr(f"nvl(`{name}`, '') AS `{name}`") for name in columns]


def profile_missing_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls, empty strings and NA markers per string column, with a total row labelled `*`."""
    profile_df = count_cells_per_column(
        df,
        columns,
        null_cells=is_null,
        empty_cells=lambda field: expr(f"`{field.name}` = ''"),
        marker_cells=lambda field: is_na_value(field.name),
    )
    aggregates = [
        F.sum(name).alias(name)
        for name in ("null_cells", "empty_cells", "marker_cells")
    ]
    return (
        profile_df.rollup("column_name")
        .agg(F.max("row_count").alias("row_count"), *aggregates)
        .fillna("*")
    )


def with_columns_from_headers(
    records: DataFrame,
    headers_df: DataFrame,
    column_aliases: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add a column per key of `column_aliases`, read from the first header column matching one of its lower-case aliases.

    The column is null for files with no matching header column. `headers_df` has one row per file, so
    names are compared once per file rather than once per record.
    """

    def find_column_index(aliases: Sequence[str]) -> Column:
        matches_sql = (
            f"transform(lower_names, name -> name IN ({', '.join(map(repr, aliases))}))"
        )
        return expr(f"int(array_position({matches_sql}, true)) - 1")

    lowercase_df = headers_df.withColumn(
        "lower_names", transform("column_names", lower)
    )
    positions_df = lowercase_df.select(
        "file_path",
        array(*map(find_column_index, column_aliases.values())).alias("positions"),
    )
    cell_exprs = (
        f"get(cells, positions[{index}]) AS `{name}`"
        for index, name in enumerate(column_aliases)
    )
    return (
        LookupTable(positions_df, ["file_path"])
        .join(records)
        .selectExpr(*records.columns, *cell_exprs)
    )


def with_transaction_ids(records: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Add `transaction_id` from the source record, or a deterministic UUID if its file has no such column."""
    return with_columns_from_headers(
        records, headers_df, {"transaction_id": ["transaction_id"]}
    ).withColumns(
        {
            "transaction_id": coalesce(
                "transaction_id", deterministic_uuid("file_path", "record_no", "cells")
            ),
            "id_generated": isnull("transaction_id"),
        }
    )
