"""Benchmark decontamination: detect and remove benchmark passages so that test data does not leak into training.

Benchmark items are normalised to lower-case words and indexed in a generalised suffix automaton, which is
broadcast. Each document's words stream through it once, without a shuffle. Benchmarks too large for one
automaton are split into shards, with one corpus scan per shard. Only the hits are materialised between scans,
and they are joined back to their documents for the final scan.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, flatten, lit

from shelflake.llm.arrays import gaps, merge_spans
from shelflake.llm.documents import (
    KEY,
    join_results,
    key_columns,
    temp_column_name,
    text_bytes,
    with_struct_fields,
)
from shelflake.llm.suffix_automaton import SuffixAutomaton
from shelflake.llm.tasks import apply_row_udf, broadcast_model
from shelflake.operators.ordering import with_running_totals
from shelflake.sources.scratch import materialise, materialise_with_metrics

# An automaton built from this much benchmark text uses about 200 MB in a Python worker.
BYTES_PER_AUTOMATON = 2 * 2**20

# ASCII alphanumerics and all non-ASCII bytes are word characters; every other ASCII character is a delimiter.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_WORD = re.compile(rb"[^ ]+")
_CONTAMINATION_SCHEMA = """n_words long, n_hit long, hit_spans array<struct<start: long, end: long>>,
               item_ids array<string>, clean_text string"""


class BenchmarkIndex:
    """A suffix automaton over benchmark items that finds matches long enough to count as contamination."""

    def __init__(
        self,
        items: Iterable[tuple[str | None, bytes]],
        min_words: int,
        min_coverage: float,
    ):
        items = [
            (item_id, words)
            for item_id, text in items
            if (words := bytes(text).translate(_NORMALISATION_TABLE).split())
        ]
        self.automaton = SuffixAutomaton()
        for _, words in items:
            self.automaton.add(words)

        # Map state and length to the items for which that substring is a window (a minimum-length qualifying match).
        self.windows: dict[int, dict[int, set[str | None]]] = defaultdict(dict)
        for item_id, words in items:
            width = min(min_words, math.ceil(min_coverage * len(words)))
            for state in self._window_states(words, width):
                self.windows[state].setdefault(width, set()).add(item_id)

        # For each state, store the shortest window width on its suffix-link path and the next state with a window.
        links = self.automaton.links
        lengths = self.automaton.lengths
        self.shortest = [math.inf] * len(links)
        self.next_marked = [0] * len(links)
        for state in sorted(range(1, len(links)), key=lengths.__getitem__):
            link = links[state]
            self.shortest[state] = min(
                [self.shortest[link], *self.windows.get(state, ())]
            )
            self.next_marked[state] = (
                link if link in self.windows else self.next_marked[link]
            )

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str | None]]]:
        """Yield the start, end and item ids of every window that occurs in `words`."""
        min_widths = self.shortest
        for end, (state, length) in enumerate(self.automaton.longest_matches(words), 1):
            while length >= min_widths[state]:
                for width, item_ids in self.windows.get(state, {}).items():
                    if width <= length:
                        yield end - width, end, item_ids
                state = self.next_marked[state]

    def _window_states(self, words: list[bytes], width: int) -> Iterator[int]:
        automaton, state = self.automaton, 0
        for end, word in enumerate(words, 1):
            state = automaton.moves[state][word]
            while automaton.lengths[automaton.links[state]] >= width:
                state = automaton.links[state]
            if end >= width:
                yield state


def decontaminate(
    docs_df: DataFrame,
    items_df: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Detect and remove passages that match the benchmark items in `items_df` (columns `item_id` and `text`).

    A match is a hit if it has at least `min_words` words or covers at least the fraction `min_coverage` of an
    item. Adds `n_words`, `n_hit`, `hit_spans` (word offsets, end exclusive), `item_ids` (sorted strings),
    `clean_text` (the text without the hit spans) and `contaminated`.

    Null and empty documents have no words and are clean; null and empty items match nothing. Items that share an
    id are listed once, and items with a null id produce hits but are not listed. Rows are evaluated independently,
    so ids may be null or duplicated. Existing columns with the same names as result columns are replaced. Long
    texts are not truncated. An empty input yields an empty result, and with no items every document is clean.
    """
    temp_col = temp_column_name()
    matches = col(temp_col)
    result = matches.withField(
        "clean_text", coalesce(matches["clean_text"], col("text").cast("string"))
    )
    scanned_df = _with_contamination_matches(
        docs_df, temp_col, items_df, min_words, min_coverage, bytes_per_automaton
    )
    return with_struct_fields(
        scanned_df, result.withField("contaminated", matches["n_hit"] > 0)
    ).drop(temp_col)


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
) -> DataFrame:
    """Drop the rows that `decontaminate` would flag as contaminated, and return the rest unchanged."""
    temp_col = temp_column_name()
    scanned_df = _with_contamination_matches(
        docs_df, temp_col, items_df, min_words, min_coverage, BYTES_PER_AUTOMATON
    )
    return scanned_df.filter(col(temp_col)["n_hit"] == 0).drop(temp_col)


def _with_contamination_matches(
    docs_df: DataFrame,
    output_col: str,
    items_df: DataFrame,
    min_words: int,
    min_coverage: float,
    bytes_per_automaton: int,
) -> DataFrame:
    """Scan the documents against each benchmark shard and combine the matches in the struct column `output_col`."""
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1."
        )
    items_df = items_df.select(
        col("item_id").cast("string").alias("item_id"), text_bytes().alias("text")
    ).distinct()
    offsets_df = with_running_totals(
        items_df, ["item_id", "text"], end="length(text) + 1"
    )
    # A shard can exceed `bytes_per_automaton`, but by less than one item.
    items_df, metrics = materialise_with_metrics(
        offsets_df.selectExpr(
            "item_id", "text", f"end DIV {bytes_per_automaton} AS part"
        ),
        parts="collect_set(part)",
    )

    def scan_shard(shard: int, prior_matches: Column) -> Column:
        shard_items = items_df.filter(col("part") == shard).drop("part").collect()
        return _scan_for_contamination(
            docs_df, BenchmarkIndex(shard_items, min_words, min_coverage), prior_matches
        )

    *earlier_shards, last_shard = sorted(metrics["parts"]) or [0]
    null_matches = lit(None).cast(f"struct<{_CONTAMINATION_SCHEMA}>")
    if not earlier_shards:
        return docs_df.withColumn(output_col, scan_shard(last_shard, null_matches))
    hits_df = _materialise_hits(
        docs_df, (scan_shard(shard, null_matches) for shard in earlier_shards)
    )
    return join_results(docs_df, hits_df, output_col).withColumn(
        output_col, scan_shard(last_shard, col(output_col))
    )


def _materialise_hits(docs_df: DataFrame, scans: Iterable[Column]) -> DataFrame:
    """Aggregate `hit_spans` and `item_ids` by `KEY` for documents with any hit. Each scan runs as a separate job."""
    array_cols = ["hit_spans", "item_ids"]
    scanned_dfs = (
        docs_df.select(*key_columns(), scan.alias("found")).select(*KEY, "found.*")
        for scan in scans
    )
    hits_df = reduce(
        DataFrame.union,
        (
            materialise(df.filter("n_hit > 0").select(*KEY, *array_cols))
            for df in scanned_dfs
        ),
    )
    return materialise(
        hits_df.groupBy(KEY).agg(
            *(flatten(collect_set(name)).alias(name) for name in array_cols)
        )
    )


def _scan_for_contamination(
    docs_df: DataFrame, index: BenchmarkIndex, prior_matches: Column
) -> Column:
    broadcast_index = broadcast_model(docs_df.sparkSession, index)

    def scan_document(
        text: bytes, prior_spans: list[dict] | None, prior_item_ids: list[str] | None
    ) -> tuple:
        words = text.translate(_NORMALISATION_TABLE).split()
        spans, matched_ids = [
            (span["start"], span["end"]) for span in prior_spans or ()
        ], set(prior_item_ids or ())
        for start, end, item_ids in broadcast_index.value.hits(words):
            spans.append((start, end))
            matched_ids |= item_ids
        spans = merge_spans(spans)
        n_hit = sum(end - start for start, end in spans)
        return (
            len(words),
            n_hit,
            spans,
            sorted(matched_ids - {None}),
            _remove_word_spans(text, spans) if spans else None,
        )

    return apply_row_udf(
        scan_document,
        _CONTAMINATION_SCHEMA,
        text_bytes(),
        prior_matches["hit_spans"],
        prior_matches["item_ids"],
    )


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    """Remove `spans`, given as offsets into the normalised words, from the original text."""
    word_spans = [
        match.span() for match in _WORD.finditer(text.translate(_NORMALISATION_TABLE))
    ]
    clean_spans = gaps(
        [(word_spans[start][0], word_spans[end - 1][1]) for start, end in spans],
        len(text),
    )
    return b"".join(text[start:end] for start, end in clean_spans).decode(
        errors="replace"
    )
