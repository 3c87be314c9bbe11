"""Read CSV files with arbitrary headers into a table of numbered, unparsed records.

Spark's CSV reader requires the same header in all files and reads a file with quoted line breaks in a
single task. This module reads files as text lines, in blocks, so even one very large file is distributed
across all executors. A block cannot tell whether it starts inside a quoted field, so each block is scanned
for both start states, and a window over one summary row per block resolves the actual state. Only the
lines of multiline records are shuffled.

Record boundaries depend only on syntax, never on record size. If a quoted field is not closed properly, the
first line of its record is emitted as a malformed record, and parsing resumes at the next line.
"""

import sys
from collections.abc import Iterator
from datetime import datetime
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    count_if,
    every,
    expr,
    format_string,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    octet_length,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelflake import schemas
from shelflake.functions.columns import alias_columns
from shelflake.functions.text import has_unclosed_quote, is_valid_csv_record, strip_bom
from shelflake.operators.joins import LookupTable
from shelflake.sources import folders
from shelflake.sources.scratch import materialise
from shelflake.sources.tables import read_parquet

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE_METADATA_EXPRS = {
    "file_path": "url_decode(replace(_metadata.file_path, '+', '%2B'))",
    "arrived_at": "_metadata.file_modification_time",
}
_BLOCK_KEYS = ["file_path", "block"]
_RECORD_KEYS = ["file_path", "first_line"]
# State transitions: the effect of a line on a record that is still open at the start of that line.
_CONTINUES, _COMPLETES, _BREAKS = range(3)
# Sentinels for a record's start line: no record is open, or the record started in an earlier block.
_NONE, _EARLIER = -1, 0
# Maximum size of a single value in Spark.
_MAX_VALUE_BYTES = 2**31 - 16


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_path` and `arrived_at` of each file under a path, without opening the files."""
    folders.require_path(spark, path, "CSV files")
    return spark.read.load(path, format="binaryFile", recursiveFileLookup=True).select(
        *alias_columns(**_FILE_METADATA_EXPRS)
    )


def read_records(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """Read raw CSV records from CSV files, or from a Parquet table that already contains them."""
    if file_format == "parquet":
        return read_parquet(
            spark, path, schemas.CSV_RECORDS_SCHEMA, "table of CSV records"
        )
    return read_file_records(spark, path)


def read_file_records(
    spark: SparkSession, path: str, since: datetime | None = None
) -> DataFrame:
    """Read the records of the CSV files under a path, using each record's first line number as `record_no`.

    Files that arrived before `since` are not opened.
    """
    folders.require_path(spark, path, "CSV files")
    lines_df = materialise(_read_lines(spark, path, since))
    block_start_line = expr("if(starts_inside, opener_if_inside, opener_if_outside)")
    file_start_line = col("lines_before") + block_start_line
    numbered_df = (
        LookupTable(_compute_block_start_states(lines_df), _BLOCK_KEYS)
        .join(lines_df)
        .withColumns(
            {
                "record_no": expr("lines_before + line"),
                "record_text": _strip_trailing_cr("value"),
                "first_line": when(block_start_line == _EARLIER, col("opened_at")).when(
                    block_start_line != _NONE, file_start_line
                ),
                "stays_open": expr(
                    "if(starts_inside, open_if_inside, open_if_outside)"
                ),
            }
        )
    )
    single_line_df = numbered_df.filter("first_line IS NULL").select(
        *schemas.CSV_RECORDS_SCHEMA.names
    )
    return single_line_df.union(
        _assemble_multiline_records(numbered_df.filter("first_line IS NOT NULL"))
    )


def _strip_trailing_cr(col_name: str) -> Column:
    return when(
        col(col_name).endswith("\r"), left(col_name, length(col_name) - 1)
    ).otherwise(col(col_name))


def _assemble_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record. Lines after an unclosed quote remain separate records."""
    size_error = format_string(
        "The record of %s at line %d is larger than any value can be.", *_RECORD_KEYS
    )
    is_complete = when(every("stays_open"), False).when(
        F.sum(octet_length("value") + 1) <= _MAX_VALUE_BYTES, True
    )
    status_df = lines_df.groupBy(*_RECORD_KEYS).agg(
        is_complete.otherwise(raise_error(size_error)).alias("is_complete")
    )
    unclosed_lookup = LookupTable(status_df.filter("NOT is_complete"), _RECORD_KEYS)

    # A trailing carriage return is part of the line terminator, unless the line ends inside a quoted field.
    line_text = expr("if(stays_open, value, record_text) AS text")
    sorted_lines = sort_array(collect_list(struct("record_no", line_text)))["text"]
    records_df = (
        unclosed_lookup.join(lines_df, "anti")
        .groupBy(*_RECORD_KEYS, "arrived_at")
        .agg(
            *alias_columns(
                record_no="min(record_no)", record_text=array_join(sorted_lines, "\n")
            )
        )
        .select(*schemas.CSV_RECORDS_SCHEMA.names)
    )
    return (
        records_df
        if unclosed_lookup.is_empty
        else records_df.union(
            unclosed_lookup.join(lines_df, "semi").select(*records_df.columns)
        )
    )


def _read_lines(spark: SparkSession, path: str, since: datetime | None) -> DataFrame:
    """Read lines with their number within the block and the `_track_multiline_records` result for both start states."""
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    if since is not None:
        text_df = text_df.filter(expr(_FILE_METADATA_EXPRS["arrived_at"]) >= since)
    lines_df = text_df.select(
        "value",
        *alias_columns(**_FILE_METADATA_EXPRS, block="_metadata.file_block_start"),
    )
    has_quote = col("value").contains('"')
    as_continuation = concat(lit('"'), _strip_trailing_cr("value"))
    opens_quote = has_quote & has_unclosed_quote(strip_bom("value"))
    transition = (
        when(~has_quote | has_unclosed_quote(as_continuation), _CONTINUES)
        .when(is_valid_csv_record(as_continuation), _COMPLETES)
        .otherwise(_BREAKS)
    )
    state_schema = "line long, opener_if_outside long, open_if_outside boolean, opener_if_inside long, open_if_inside boolean"
    quote_states = arrow_udf(
        _scan_block_quote_states, state_schema
    ).asNondeterministic()(xxhash64(*_BLOCK_KEYS), opens_quote, transition)
    return lines_df.withColumn("followed", quote_states).select(
        *lines_df.columns, "followed.*"
    )


def _scan_block_quote_states(
    batches: Iterator[tuple[pa.Array, ...]],
) -> Iterator[pa.Array]:
    """Number the lines of each block and track their quote state for both possible start states.

    This relies on a task reading each block's lines in order. A window function would require a shuffle.
    """
    current_block = None
    for batch in batches:
        block_ids, opens_quote, transitions = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(block_ids)) + 1, len(block_ids)]
        ):
            if block_ids[start] != current_block:
                current_block = block_ids[start]
                line_numbers = [0]
                open_record_starts = {"outside": _NONE, "inside": _EARLIER}
            line_numbers = line_numbers[-1] + 1 + np.arange(end - start)
            output_columns = {"line": line_numbers}
            for state in open_record_starts:
                start_lines, is_open = _track_multiline_records(
                    open_record_starts[state],
                    line_numbers,
                    opens_quote[start:end],
                    transitions[start:end],
                )
                output_columns |= {
                    f"opener_if_{state}": start_lines,
                    f"open_if_{state}": is_open,
                }
                open_record_starts[state] = start_lines[-1] if is_open[-1] else _NONE
            yield pa.record_batch(output_columns).to_struct_array()


def _track_multiline_records(
    open_record_start: int,
    line_numbers: np.ndarray,
    opens_quote: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each line, the start line of its multiline record (if any) and whether that record stays open."""
    affects_state = opens_quote | (transitions != _CONTINUES)
    states = [open_record_start]
    for line_number, line_opens_quote, transition in zip(
        *(
            column[affects_state].tolist()
            for column in (line_numbers, opens_quote, transitions)
        )
    ):
        if open_record_start == _NONE or transition == _BREAKS:
            open_record_start = line_number if line_opens_quote else _NONE
        elif transition == _COMPLETES:
            open_record_start = _NONE
        states.append(open_record_start)
    state_before, state_after = np.take(
        states, [np.cumsum(affects_state) - affects_state, np.cumsum(affects_state)]
    )
    return (
        np.where(
            (state_before != _NONE) & (transitions == _COMPLETES),
            state_before,
            state_after,
        ),
        state_after != _NONE,
    )


def _compute_block_start_states(lines_df: DataFrame) -> DataFrame:
    """Compute each block's line offset, whether it starts inside a record, and that record's start line.

    A block either preserves the quote state, toggles it, or forces it to a fixed value. The state after a
    block is therefore the last forced state, inverted once for every toggle since.
    """
    state_cols = (
        "open_if_outside",
        "open_if_inside",
        "opener_if_outside",
        "opener_if_inside",
    )
    blocks_df = lines_df.groupBy(*_BLOCK_KEYS).agg(
        *alias_columns(
            lines="count(*)", **{name: max_by(name, "line") for name in state_cols}
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    forced_state = expr(
        "if(open_if_outside = open_if_inside, int(open_if_outside) + flips, NULL)"
    )
    file_start_line = expr(
        f"lines_before + nullif(if(starts_inside, opener_if_inside, opener_if_outside), {_EARLIER})"
    )
    return (
        blocks_df.withColumn(
            "lines_before", zeroifnull(F.sum("lines").over(preceding_window))
        )
        .withColumn(
            "flips",
            count_if(expr("open_if_outside AND NOT open_if_inside")).over(file_window),
        )
        .withColumn("forced", last(forced_state, ignorenulls=True).over(file_window))
        .withColumn(
            "starts_inside",
            lag(expr("(nvl(forced, 0) + flips) % 2 = 1"), 1, False).over(file_window),
        )
        .select(
            *_BLOCK_KEYS,
            "lines_before",
            "starts_inside",
            last(file_start_line, True).over(preceding_window).alias("opened_at"),
        )
    )
