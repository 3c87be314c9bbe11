"""Exact byte-level substring deduplication using suffix arrays (as in Lee et al., 2022).

The `passages` module partitions the corpus so that all occurrences of a string fall in the same bucket. A suffix
array is built for each bucket by deep-shallow sorting. Duplicates are adjacent in it, and only the first is kept.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, make_valid_utf8

from shelflake.llm.arrays import gaps, find_run_starts, unpacked, valid_window_starts
from shelflake.llm.deep_shallow import sort_suffixes
from shelflake.llm.documents import (
    KEY,
    join_results,
    temp_column_name,
    text_bytes,
    with_column,
    with_struct_fields,
)
from shelflake.llm.passages import (
    WindowConfig,
    decode_repeated_spans,
    compute_window_marks,
)
from shelflake.llm.tasks import apply_row_udf

_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary"


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also starts earlier in this or a previous document.

    Adds `n_bytes`, `n_removed`, `removed_spans` (byte offsets, end exclusive) and `kept_bytes`. A span may split
    a multi-byte character; `clean_text` is `kept_bytes` with a replacement character for each such fragment.

    Null and empty texts have zero bytes and produce an empty `clean_text`. Different texts with the same id are
    ordered by hash, and null ids sort last. Duplicate rows count as one document and get the same result.
    Existing columns with the output names are overwritten. Long texts are never truncated, and an empty input
    returns an empty DataFrame.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more.")
    window_config = WindowConfig(
        min_bytes, np.uint8, unpacked, precedence=[*KEY, "start"]
    )
    temp_col = temp_column_name()
    marked_df = join_results(
        docs,
        compute_window_marks(
            docs, window_config, partial(_find_first_occurrences, width=min_bytes)
        ),
        temp_col,
    )
    deduped_df = with_struct_fields(
        marked_df,
        apply_row_udf(
            partial(_remove_marked_bytes, width=min_bytes),
            _RESULT_SCHEMA,
            text_bytes(),
            col(temp_col)["marks"],
        ),
    )
    deduped_df = deduped_df.drop(temp_col).withColumn(
        "kept_bytes", coalesce("kept_bytes", text_bytes())
    )
    return with_column(
        deduped_df, "clean_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def _find_first_occurrences(
    buckets: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of windows that differ from their suffix array predecessor. Callback for `compute_window_marks`."""
    data, offsets = unpacked(buckets["units"])
    suffix_buckets = np.repeat(
        buckets["bucket"].to_numpy(), buckets["windows"].to_numpy()
    )
    suffix_array, distinct = sort_suffixes(
        data, valid_window_starts(offsets, width), width, suffix_buckets
    )
    positions = np.sort(suffix_array[distinct])
    run_starts = find_run_starts(positions - np.arange(len(positions)))
    rows = np.searchsorted(offsets, positions[run_starts], "right") - 1
    return (
        rows,
        positions[run_starts] - offsets[rows],
        np.diff(run_starts, append=len(positions)),
    )


def _remove_marked_bytes(text: bytes, marks: list[dict] | None, width: int) -> tuple:
    spans = decode_repeated_spans(marks, width)
    kept_bytes = (
        b"".join(text[start:end] for start, end in gaps(spans, len(text)))
        if spans
        else None
    )
    return len(text), sum(end - start for start, end in spans), spans, kept_bytes
