"""Deduplication of repeated runs of lines, such as menus, footers, licence texts and copied paragraphs.

Each line is hashed to a 128-bit id, and a suffix array is built over the documents' id sequences. Suffixes with
a common prefix form a longest-common-prefix (LCP) interval. The earliest suffix in each interval is treated as
the original, which determines the longest duplicate run for every other suffix. By default all duplicate runs
are removed, regardless of length.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    md5,
    posexplode,
    split,
    transform,
    unhex,
)

from shelflake.llm.arrays import gaps, merge_spans
from shelflake.llm.documents import (
    KEY,
    join_results,
    key_columns,
    temp_column_name,
    text_bytes,
    with_struct_fields,
)
from shelflake.llm.prefix_doubling import OCCURRENCE_KEY, SuffixArray
from shelflake.llm.tasks import arrow_schema, apply_row_udf
from shelflake.sources.scratch import materialise

# Number of ranks (first level) or slices (later levels) whose LCP intervals are resolved by one task.
SLICE_FAN_IN = 1024

_ENTRIES = "rank long, id long, digest long, position int, lcp int, length int"
_RESULT = "n_lines long, n_removed long, removed_runs array<struct<start: long, end: long>>, clean_text string"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove each maximal run of lines that also starts earlier and meets the `min_lines` and `min_chars` thresholds.

    "Earlier" means in a document with a smaller id, or at a previous line of the same document. Lines are split
    on line feeds and trimmed before comparison. Blank lines are not counted, do not break a run, and are removed
    only from inside one. Adds `n_lines`, `n_removed`, `removed_runs` (end-exclusive ranges of non-blank line
    indices, which may overlap) and `clean_text`.

    Null and empty texts have no lines and are left unchanged. Different texts with the same id are ordered by
    hash, null ids sort last, and duplicate rows are treated as one document and get the same result. Existing
    columns with the output names are overwritten. Run length is unbounded. Empty input returns an empty
    DataFrame.
    """
    temp_col = temp_column_name()
    return with_struct_fields(
        _with_dedup_result(docs, temp_col, min_lines, min_chars), col(temp_col)
    ).drop(temp_col)


def deduplicate_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1
) -> DataFrame:
    """Replace `text` with the `clean_text` from `remove_repeated_lines`, dropping rows whose lines were all removed."""
    temp_col = temp_column_name()
    result = col(temp_col)
    should_keep = (result["n_removed"] == 0) | (result["n_removed"] < result["n_lines"])
    cleaned = _with_dedup_result(docs, temp_col, min_lines, min_chars).filter(
        should_keep
    )
    return cleaned.withColumn("text", result["clean_text"]).drop(temp_col)


def find_earlier_matches(suffix_array: SuffixArray) -> DataFrame:
    """Return each `OCCURRENCE_KEY` whose symbol also occurs earlier, with the `length` of its longest earlier match."""
    schema = arrow_schema(_ENTRIES)
    entries = materialise(
        suffix_array.entries.withColumn("length", lit(None).cast("int"))
    )
    matches = suffix_array.suffixes.join(entries, OCCURRENCE_KEY, "anti").select(
        *OCCURRENCE_KEY, "length"
    )
    slice_width = 1
    while slice_width < suffix_array.size:
        slice_width *= SLICE_FAN_IN
        traverse_slice = partial(
            _traverse_lcp_intervals,
            is_whole=slice_width >= suffix_array.size,
            schema=schema,
        )
        slices = (
            entries.filter("length IS NULL")
            .withColumn("slice", expr(f"rank DIV {slice_width}"))
            .groupBy("slice")
        )
        entries = materialise(
            slices.applyInArrow(lambda rows: traverse_slice(rows), _ENTRIES)
        )
        matches = matches.union(
            entries.filter("length > 0").select(*OCCURRENCE_KEY, "length")
        )
    return matches


def _traverse_lcp_intervals(
    entries: pa.Table, is_whole: bool, schema: pa.Schema
) -> pa.Table:
    """Traverse the LCP intervals in one slice of the suffix array bottom-up.

    When the LCP of two adjacent entries is a local maximum, it becomes the `length` of the later occurrence, and
    the earlier occurrence represents both. Entries whose intervals cross the slice boundary keep a null length
    and are deferred to the next level; there are at most about two per LCP depth.
    """
    resolved, stack = [], []

    def pop_intervals(min_lcp: int) -> None:
        while len(stack) > 1 and stack[-1]["lcp"] >= max(stack[-2]["lcp"], min_lcp):
            right, left = stack.pop(), stack.pop()
            earlier, later = sorted(
                [left, right],
                key=lambda entry: [entry[name] for name in OCCURRENCE_KEY],
            )
            resolved.append(later | {"length": right["lcp"]})
            stack.append(earlier | {"lcp": left["lcp"]})

    for entry in entries.sort_by("rank").to_pylist():
        pop_intervals(entry["lcp"])
        stack.append(entry)
    if is_whole:
        pop_intervals(0)
    return pa.Table.from_pylist(
        [entry for entry in resolved if entry["length"]] + stack, schema
    )


def _with_dedup_result(
    docs: DataFrame, name: str, min_lines: int, min_chars: int
) -> DataFrame:
    lines = transform(
        split(text_bytes().cast("string"), "\n"),
        lambda line: btrim(line, lit(" \t\r\v\f")),
    )
    line_ids = transform(array_remove(lines, ""), lambda line: unhex(md5(line)))
    sequences = materialise(
        docs.select(*key_columns(), line_ids.alias("line_ids")).distinct()
    )
    suffix_array = SuffixArray(
        sequences.select(*KEY, posexplode("line_ids").alias("position", "symbol"))
    )
    matches = (
        find_earlier_matches(suffix_array)
        .groupBy(KEY)
        .agg(collect_list(array("position", "length")).alias("matches"))
    )

    remove_lines = partial(
        _remove_matched_lines, min_lines=min_lines, min_chars=min_chars
    )
    result = join_results(docs, matches, name).withColumn(
        name, apply_row_udf(remove_lines, _RESULT, text_bytes(), col(name)["matches"])
    )
    clean_text = coalesce(col(name)["clean_text"], col("text").cast("string"))
    return result.withColumn(name, col(name).withField("clean_text", clean_text))


def _remove_matched_lines(
    text: bytes, matches: list[list[int]] | None, min_lines: int, min_chars: int
) -> tuple:
    lines = text.split(b"\n")
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    runs, prev_end = [], 0
    for start, length in sorted(matches or ()):
        # A match with the same end as the previous one is just a suffix of it, so it is not maximal.
        if start + length > prev_end and length >= min_lines:
            run_indices = nonblank_indices[start : start + min(length, min_chars)]
            if (
                sum(
                    len(lines[index].strip().decode(errors="replace"))
                    for index in run_indices
                )
                >= min_chars
            ):
                runs.append((start, start + length))
        prev_end = start + length
    if not runs:
        return len(nonblank_indices), 0, [], None
    removed_spans = merge_spans(runs)
    retained_spans = gaps(
        [
            (nonblank_indices[start], nonblank_indices[end - 1] + 1)
            for start, end in removed_spans
        ],
        len(lines),
    )
    clean_text = b"\n".join(
        line for start, end in retained_spans for line in lines[start:end]
    )
    return (
        len(nonblank_indices),
        sum(end - start for start, end in removed_spans),
        runs,
        clean_text.decode(errors="replace"),
    )
