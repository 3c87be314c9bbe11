"""Co-location of duplicate windows in buckets of bounded size, without shuffling each window individually.

A window is a fixed number of units (bytes or words). Its anchor is the minimum hash of its shorter substrings
(a minimiser), so identical windows have the same anchor, and adjacent windows usually share one.

1. Count the anchors only. A window whose anchor occurs once in the corpus has no duplicate and is skipped.
2. Assign each remaining anchor a `home` bucket, identified by one of the text segments it occurs in. Adjacent
   windows with the same home are merged into one passage, so a duplicated page is shuffled about once.
3. Deduplicate identical passages, keeping the earliest. Most duplicates are dropped before the shuffle.
4. Repartition buckets that are still oversized by longer anchors, and finally by whole-window hashes.

A search function then scans each bucket and returns the first occurrences. All other candidate windows are
duplicates. Hashes only determine the bucket; the search function decides equality.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    length,
    lit,
    pmod,
    rank,
    struct,
    xxhash64,
)

from shelflake.llm.arrays import (
    gaps,
    merge_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_binary,
    concat_ranges,
    find_run_starts,
    mix_bits,
    unpacked,
    rolling_hashes,
    valid_window_starts,
)
from shelflake.llm.documents import KEY, key_columns, text_bytes
from shelflake.llm.steps import choose_group_count, store
from shelflake.llm.tasks import (
    BLOCK_BYTES,
    arrow_schema,
    split_into_blocks,
    get_row_sizes,
)

# Target sizes of a text shard, whose anchor counts are pre-aggregated, and of a group of passages searched together.
SHARD_BYTES = 4 * 2**20
SEARCH_BYTES = 2**18
# A bucket is oversized if it has more than FEW_PASSAGES passages and more bytes than CROWDED_WINDOWS windows.
FEW_PASSAGES = 16
CROWDED_WINDOWS = 512

# Length of a home segment in window widths, and the number of hash bits in its id.
_HOME_WINDOWS, _HOME_BITS = 32, 40
_HASHED_AT_ONCE = 2**15
# Per-row overhead in a shard, excluding the text.
_ROW_BYTES = 24
# A run represents identical windows at `start` plus each offset in `shifts`, which is usually just [0].
_RUNS = "id long, digest long, start int, windows int, shifts array<int>"
_PASSAGES = f"{_RUNS}, bucket long, units binary"
_ANCHORS = "shard int, anchor long, count int, home long"

# Takes complete buckets of passages, sorted by bucket and then corpus order. Returns the runs of first-occurrence
# windows: the passage's row index, the offset of the first window within it, and the number of windows.
WindowSearchFn = Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class WindowConfig:
    """Sliding window settings: `units` converts texts to a flat array of `dtype`, and a window spans `width` values.

    `precedence` lists the sort columns, from `id`, `digest` and `start`, that determine which duplicate is earliest.
    """

    width: int
    dtype: type
    units: Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]
    precedence: Sequence[str]

    @property
    def anchor_widths(self) -> tuple[int, int, int]:
        """The initial anchor width, followed by the larger widths used to split oversized buckets further."""
        return max(self.width * 8 // 25, 1), self.width - self.width // 6, self.width


class _Runs(NamedTuple):
    """Runs of adjacent windows: sequence index, start position in the flat array, window count and shared key."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Runs":
        return _Runs(*(column[indexer] for column in self))


def compute_window_marks(
    docs: DataFrame, config: WindowConfig, search_fn: WindowSearchFn
) -> DataFrame:
    """Return the `marks` for `decode_repeated_spans`, per `KEY` of each document that may contain duplicate windows."""
    candidates, _ = store(_passages_with_shared_anchors(docs, config))
    passages, total_bytes = _split_into_small_buckets(candidates, config)
    schema = arrow_schema(_RUNS)

    def find_first_occurrences(buckets: pa.Table) -> pa.Table:
        buckets = buckets.sort_by(
            [(name, "ascending") for name in ("bucket", *KEY, "start")]
        )
        rows, window_offsets, window_counts = search_fn(buckets)
        doc_id, digest, start, shifts = (
            buckets.select([*KEY, "start", "shifts"]).take(rows).columns
        )
        return pa.table(
            [doc_id, digest, start.to_numpy() + window_offsets, window_counts, shifts],
            schema=schema,
        )

    num_groups = choose_group_count(
        docs.sparkSession, total_bytes, SEARCH_BYTES, per_task=2
    )
    grouped = passages.withColumn(
        "part", pmod(xxhash64("bucket"), lit(num_groups))
    ).groupBy("part")
    first_occurrences = grouped.applyInArrow(find_first_occurrences, _RUNS).withColumn(
        "shift", explode("shifts")
    )
    marks = first_occurrences.selectExpr(
        *KEY, "start + shift AS start", "windows", "true AS is_new"
    )
    marks = marks.union(candidates.selectExpr(*KEY, "start", "windows", "false"))
    return marks.groupBy(KEY).agg(
        collect_list(struct("start", "windows", "is_new")).alias("marks")
    )


def decode_repeated_spans(
    marks: list[dict] | None, width: int
) -> list[tuple[int, int]]:
    """Return the maximal spans of a document's units that are covered by duplicate windows."""
    if not marks:
        return []
    candidate_spans, new_spans = [], []
    for mark in marks:
        (new_spans if mark["is_new"] else candidate_spans).append(
            (mark["start"], mark["start"] + mark["windows"])
        )
    non_duplicate_spans = merge_spans(
        new_spans + gaps(merge_spans(candidate_spans), sys.maxsize)
    )
    return merge_spans(
        (start, end + width - 1)
        for start, end in gaps(non_duplicate_spans, sys.maxsize)
    )


def _passages_with_shared_anchors(docs: DataFrame, config: WindowConfig) -> DataFrame:
    """Extract passages whose anchors repeat (steps 1 and 2). Counts are pre-aggregated to one row per anchor and shard."""
    width = config.width
    anchor_schema = arrow_schema(_ANCHORS)
    passage_schema = arrow_schema(_PASSAGES)

    def count_anchors(shard: pa.Table) -> pa.Table:
        units, offsets = config.units(shard["text"])
        runs, occurrences = _find_anchor_runs(
            units, offsets, width, config.anchor_widths[0]
        )
        segment_indices = (runs.start - offsets[runs.row]) // (_HOME_WINDOWS * width)
        home_ids = (
            mix_bits(
                (shard["digest"].to_numpy()[runs.row] + segment_indices).view(np.uint64)
            )
            >> 64 - _HOME_BITS
        )
        order = np.argsort(runs.key)
        group_starts = find_run_starts(runs.key[order])
        counts = np.add.reduceat(occurrences[order], group_starts)
        home_ids = np.minimum.reduceat(home_ids[order], group_starts)
        shard_ids = pa.repeat(shard["shard"][0], len(group_starts))
        return pa.table(
            [shard_ids, runs.key[order[group_starts]], counts, home_ids],
            schema=anchor_schema,
        )

    def extract_passages(shard: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        units, offsets = config.units(shard["text"])
        runs, _ = _find_anchor_runs(units, offsets, width, config.anchor_widths[0])
        home_ids = (
            shared_anchors["home"]
            .take(pc.index_in(runs.key, shared_anchors["anchor"]))
            .fill_null(-1)
            .to_numpy()
        )
        runs = _merge_adjacent_runs(runs._replace(key=home_ids).take(home_ids >= 0))
        sources = shard.append_column("start", pa.repeat(0, len(shard)))
        sources = sources.append_column("shifts", pa.repeat([0], len(shard)))
        return pa.Table.from_batches(
            _build_passage_batches(
                sources, units, offsets, runs, width, passage_schema
            ),
            passage_schema,
        )

    texts, total_bytes = _prepare_texts_for_sharding(docs)
    shard_id = pmod(
        "digest",
        lit(
            choose_group_count(docs.sparkSession, total_bytes, SHARD_BYTES, per_task=4)
        ),
    ).cast("int")
    shards = texts.withColumn("shard", shard_id).groupBy("shard")
    by_anchor = Window.partitionBy("anchor")
    shared_anchors = (
        shards.applyInArrow(count_anchors, _ANCHORS)
        .withColumns(
            {
                "count": F.sum("count").over(by_anchor),
                "home": F.min("home").over(by_anchor),
            }
        )
        .filter("count > 1")
        .drop("count")
    )
    return shards.cogroup(shared_anchors.groupBy("shard")).applyInArrow(
        extract_passages, _PASSAGES
    )


def _prepare_texts_for_sharding(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return each row's `KEY` and `text`, and their total size in bytes.

    Duplicate rows hash to the same shard, so they are deduplicated when they would skew it.
    """
    texts = docs.select(*key_columns(), text_bytes().alias("text"))
    sizes = texts.groupBy(*KEY, (length("text") + _ROW_BYTES).alias("bytes")).count()
    sizes, metrics = store(
        sizes.withColumn("heavy", expr(f"(count - 1) * bytes > {SHARD_BYTES // 4}")),
        heavy="count_if(heavy)",
        bytes="nvl(sum(if(heavy, 1, count) * bytes), 0)",
    )
    if metrics["heavy"]:
        skewed_keys, _ = store(sizes.filter("heavy").select(KEY))
        texts = texts.join(skewed_keys, KEY, "anti").union(
            texts.join(skewed_keys, KEY, "semi").distinct()
        )
    return texts, metrics["bytes"]


def _split_into_small_buckets(
    passages: DataFrame, config: WindowConfig
) -> tuple[DataFrame, int]:
    """Deduplicate passages and split oversized buckets (steps 3 and 4).

    Returns passages containing the earliest occurrence of every window, and an upper bound on their size in bytes.
    """
    dedup_window = Window.partitionBy("bucket", "units").orderBy(*config.precedence)
    max_bytes = CROWDED_WINDOWS * config.width * np.dtype(config.dtype).itemsize
    completed_dfs, total_bytes = [], 0
    for anchor_width in [*config.anchor_widths, None]:
        deduplicated = (
            passages.withColumn("copy", rank().over(dedup_window))
            .filter("copy = 1")
            .drop("copy")
        )
        passages, metrics = store(
            deduplicated.withColumn("bytes", length("units")),
            bytes="nvl(sum(bytes), 0)",
        )
        total_bytes += metrics["bytes"]
        if anchor_width is None:
            break
        is_oversized = expr(
            f"count(*) > {FEW_PASSAGES} AND sum(bytes) > {max_bytes} AS crowded"
        )
        oversized_buckets, metrics = store(
            passages.groupBy("bucket")
            .agg(is_oversized)
            .filter("crowded")
            .select("bucket")
        )
        if not metrics["rows"]:
            break
        completed_dfs.append(passages.join(oversized_buckets, "bucket", "anti"))
        passages = _rebucket_passages(
            passages.join(oversized_buckets, "bucket", "semi"), config, anchor_width
        )
    return (
        reduce(DataFrame.unionByName, completed_dfs, passages).drop("bytes"),
        total_bytes,
    )


def _rebucket_passages(
    passages: DataFrame, config: WindowConfig, anchor_width: int
) -> DataFrame:
    """Split passages into shorter ones covering the same windows, bucketed by their anchor of width `anchor_width`."""
    width = config.width
    schema = arrow_schema(_PASSAGES)

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in split_into_blocks(get_row_sizes(batch["units"]), BLOCK_BYTES):
                units, offsets = unpacked(batch["units"][rows], config.dtype)
                if anchor_width < width:
                    runs, _ = _find_anchor_runs(units, offsets, width, anchor_width)
                else:
                    runs = _single_window_runs(units, offsets, width)
                for passage_batch in _build_passage_batches(
                    pa.table(batch[rows]), units, offsets, runs, width, schema
                ):
                    yield _deduplicate_passages(passage_batch, config.precedence)

    return passages.mapInArrow(split_passages, _PASSAGES)


def _deduplicate_passages(
    passages: pa.RecordBatch, precedence: Sequence[str]
) -> pa.RecordBatch:
    """Deduplicate within one batch (step 3). Repetitive text like `ha ha ha` splits into many copies of a few passages."""
    content_ids = passages["units"].dictionary_encode().indices.to_numpy()
    indices = np.arange(len(passages))
    for name in precedence:
        values = passages[name].to_numpy()[indices]
        min_values = np.full(len(passages), values.max())
        np.minimum.at(min_values, content_ids[indices], values)
        indices = indices[values == min_values[content_ids[indices]]]

    # Merge duplicates that tie within a document into one row, recording their offsets in `shifts`.
    digests = passages["digest"].to_numpy()
    indices = indices[np.lexsort((digests[indices], content_ids[indices]))]
    earliest = passages.take(indices)
    group_offsets = np.append(
        find_run_starts(content_ids[indices], digests[indices]), len(indices)
    )
    starts = earliest["start"].to_numpy()
    shifts = earliest["shifts"]
    start_deltas = np.repeat(
        starts - starts[group_offsets[offsets_to_segment_ids(group_offsets)]],
        shifts.value_lengths(),
    )
    merged_shifts = pa.ListArray.from_arrays(
        shifts.offsets.take(group_offsets), shifts.values.to_numpy() + start_deltas
    )
    return earliest.take(group_offsets[:-1]).set_column(
        earliest.schema.get_field_index("shifts"), "shifts", merged_shifts
    )


def _find_anchor_runs(
    units: np.ndarray, offsets: np.ndarray, width: int, anchor_width: int
) -> tuple[_Runs, np.ndarray]:
    """Return the runs of windows sharing an anchor, and a count per run that exceeds 1 if it may repeat internally."""
    hashes_per_window = width - anchor_width + 1
    num_windows = len(units) - width + 1
    boundaries, anchors, recurrences = ([np.zeros(0, np.int64)] for _ in range(3))
    for chunk_start in range(0, num_windows, _HASHED_AT_ONCE):
        # Consecutive chunks overlap by one window.
        hashes = rolling_hashes(
            units[chunk_start : chunk_start + _HASHED_AT_ONCE + width], anchor_width
        ).view(np.int64)
        minimisers = _sliding_minimum(hashes, hashes_per_window)
        chunk_boundaries = find_run_starts(minimisers)[bool(chunk_start) :]
        boundaries.append(chunk_start + chunk_boundaries)
        anchors.append(minimisers[chunk_boundaries])
        recurrences.append(
            chunk_start
            + 1
            + np.flatnonzero(hashes[hashes_per_window:] == minimisers[:-1])
        )
    boundaries, anchors, recurrences = map(
        np.concatenate, (boundaries, anchors, recurrences)
    )

    starts = np.sort(
        np.concatenate([boundaries, offsets[:-1][np.diff(offsets) >= width]])
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    window_counts = np.minimum(
        np.diff(starts, append=num_windows), offsets[rows + 1] - width + 1 - starts
    )
    runs = _Runs(
        rows,
        starts,
        window_counts,
        anchors[np.searchsorted(boundaries, starts, "right") - 1],
    ).take(window_counts > 0)
    return runs, 1 + np.searchsorted(
        recurrences, runs.start + runs.windows
    ) - np.searchsorted(recurrences, runs.start)


def _single_window_runs(units: np.ndarray, offsets: np.ndarray, width: int) -> _Runs:
    starts = valid_window_starts(offsets, width)
    rows = np.searchsorted(offsets, starts, "right") - 1
    return _Runs(
        rows,
        starts,
        np.ones_like(starts),
        rolling_hashes(units, width).view(np.int64)[starts],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _merge_adjacent_runs(runs: _Runs) -> _Runs:
    """Merge contiguous runs that have the same key."""
    cumulative_gaps = runs.start - lengths_to_offsets(runs.windows)[:-1]
    group_starts = find_run_starts(runs.row, runs.key, cumulative_gaps)
    return runs.take(group_starts)._replace(
        windows=np.add.reduceat(runs.windows, group_starts)
    )


def _build_passage_batches(
    sources: pa.Table,
    units: np.ndarray,
    offsets: np.ndarray,
    runs: _Runs,
    width: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per run, holding its windows' units. `sources` locates each sequence in the corpus."""
    for block in split_into_blocks(runs.windows + width, BLOCK_BYTES):
        block_runs = runs.take(block)
        lengths = block_runs.windows + width - 1
        doc_id, digest, start = (
            sources[name].to_numpy()[block_runs.row] for name in (*KEY, "start")
        )
        packed_units = pack_binary(
            units[concat_ranges(block_runs.start, lengths)], lengths_to_offsets(lengths)
        )
        shifts = sources["shifts"].take(block_runs.row).combine_chunks()
        columns = [
            doc_id,
            digest,
            start + block_runs.start - offsets[block_runs.row],
            block_runs.windows,
            shifts,
            block_runs.key,
            packed_units,
        ]
        yield pa.record_batch(columns, schema=schema)
