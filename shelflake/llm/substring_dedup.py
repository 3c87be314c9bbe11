"""Cross-document substring deduplication using relative Lempel-Ziv parsing (Kuruppu et al., 2010).

The `passages` module partitions the corpus into blocks so that every long match falls within a single block.
In each block, the text of earlier documents is indexed in a suffix automaton and serves as the reference.
The next document is then greedily factorised into the longest substrings found in that reference.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from shelflake.llm.arrays import (
    gaps,
    merge_spans,
    find_run_starts,
    unpacked,
    hash_words,
)
from shelflake.llm.documents import (
    join_results,
    temp_column_name,
    text_bytes,
    with_struct_fields,
)
from shelflake.llm.passages import (
    WindowConfig,
    decode_repeated_spans,
    compute_window_marks,
)
from shelflake.llm.suffix_automaton import SuffixAutomaton
from shelflake.llm.tasks import apply_row_udf

_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, clean_text string"


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every sequence of at least `min_words` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalisation. Adds `n_words`,
    `n_removed`, `removed_spans` (word offsets, end exclusive) and `clean_text`, which keeps the original spacing.

    Null and empty texts have zero words and are left unchanged. Rows with the same id, including duplicate rows,
    are not deduplicated against each other, and repeats within a single text are kept. Null ids sort last.
    Existing columns with the output names are overwritten. Long texts are never truncated, and an empty input
    returns an empty DataFrame.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    window_config = WindowConfig(
        min_words,
        np.uint64,
        lambda texts: hash_words(texts.to_pylist()),
        precedence=["id"],
    )
    temp_col = temp_column_name()
    marked_df = join_results(
        docs,
        compute_window_marks(
            docs, window_config, partial(_find_unmatched_windows, width=min_words)
        ),
        temp_col,
    )
    deduped_df = with_struct_fields(
        marked_df,
        apply_row_udf(
            partial(_remove_marked_words, width=min_words),
            _RESULT_SCHEMA,
            text_bytes(),
            col(temp_col)["marks"],
        ),
    )
    return deduped_df.drop(temp_col).withColumn(
        "clean_text", coalesce("clean_text", col("text").cast("string"))
    )


def factorise(
    words: Sequence[int], reference: SuffixAutomaton
) -> Iterator[tuple[int, int]]:
    """Yield the greedy parse of `words` as spans. A literal (a word not in the reference) yields an empty span."""
    start = 0
    while start < len(words):
        end = reference.match_end(words, start)
        yield start, end
        start = max(end, start + 1)


def find_long_matches(
    words: Sequence[int], reference: SuffixAutomaton, width: int
) -> Iterator[tuple[int, int]]:
    """Yield matches against the reference that together cover every matching window of `width` words.

    A greedy factor may end in the middle of a long match. A match cannot both contain a factor's start and
    extend past its end, so it spans at most two adjacent factors and only their boundary needs to be searched.
    """
    prev_start = 0
    for start, end in factorise(words, reference):
        if end - start >= width:
            yield start, end
        search_start = max(prev_start, start - width) + 1
        search_end = min(end, start + width - 1)
        if search_end - search_start >= width:
            for position, (_, length) in enumerate(
                reference.longest_matches(words[search_start:search_end]),
                search_start + 1,
            ):
                if length >= width:
                    yield position - length, position
        prev_start = start


def _find_unmatched_windows(blocks: pa.Table, width: int) -> tuple[np.ndarray, ...]:
    """Find runs of windows with no match in the block's earlier documents. Callback for `compute_window_marks`."""
    word_hashes, offsets = unpacked(blocks["units"], np.uint64)
    doc_ids = blocks["id"].to_numpy().tolist()
    unmatched_runs = []
    for block_start, block_end in pairwise(
        [*find_run_starts(blocks["bucket"].to_numpy()).tolist(), len(blocks)]
    ):
        reference, passages = SuffixAutomaton(), {}
        for _, rows in groupby(range(block_start, block_end), doc_ids.__getitem__):
            for words in passages.values():
                reference.add(words)
            passages = {
                row: word_hashes[offsets[row] : offsets[row + 1]].tolist()
                for row in rows
            }
            for row, words in passages.items():
                matched_spans = merge_spans(
                    (start, end - width + 1)
                    for start, end in find_long_matches(words, reference, width)
                )
                unmatched_runs += [
                    (row, start, end - start)
                    for start, end in gaps(matched_spans, len(words) - width + 1)
                ]
    return tuple(np.array(unmatched_runs, np.int64).reshape(-1, 3).T)


def _remove_marked_words(text: bytes, marks: list[dict] | None, width: int) -> tuple:
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    spans = decode_repeated_spans(marks, width)
    if not spans:
        return len(word_starts), 0, [], None
    # Each span is removed together with its trailing whitespace.
    kept_ranges = gaps(
        np.append(word_starts, len(text))[np.array(spans)].tolist(), len(text)
    )
    clean_text = b"".join(text[start:end] for start, end in kept_ranges).decode(
        errors="replace"
    )
    return len(word_starts), sum(end - start for start, end in spans), spans, clean_text
