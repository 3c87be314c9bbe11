"""Distributed suffix array construction by prefix doubling over the symbol sequences of documents.

A suffix's rank is the number of suffixes that sort before it on their first `prefix_len` symbols. Each iteration
sorts tied suffixes by the rank `prefix_len` symbols ahead, which doubles `prefix_len` (Manber and Myers, 1993).
No match can span a unique symbol, so the array is built over the segments between unique symbols. A segment
is excluded from further iterations once none of its suffixes is tied.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lead,
    monotonically_increasing_id,
    row_number,
    struct,
)

from shelflake.llm.documents import KEY
from shelflake.operators.ordering import with_running_totals
from shelflake.sources.scratch import materialise, materialise_with_metrics

OCCURRENCE_KEY = [*KEY, "position"]
# Number of bits of the longest common prefix (LCP) length resolved per iteration.
_DIGIT_BITS = 3


class SuffixArray:
    """Suffix array over `symbols_df`, which has one `symbol` per `KEY` and `position`.

    - `suffixes` has one row per occurrence of a repeated symbol (`size` rows in total), with its `OCCURRENCE_KEY`
      and the `length` and `rank` of the suffix starting there. Equal suffixes share a rank.
    - `entries` has one row per rank, with the earliest `OCCURRENCE_KEY` and `lcp`, the length of the longest
      common prefix with the preceding suffix in rank order.
    """

    def __init__(self, symbols_df: DataFrame):
        initial_ranks_df, metrics = materialise_with_metrics(
            _rank_repeated_symbols(symbols_df), size="count(*)"
        )
        self.size = metrics["size"]
        final_ranks_df, ties_by_prefix_len = _compute_final_ranks(
            initial_ranks_df, self.size
        )
        self.suffixes = materialise(
            initial_ranks_df.withColumnRenamed("rank", "initial").join(
                final_ranks_df, "place"
            )
        )
        earliest = F.min(struct(*OCCURRENCE_KEY, "place", "length", "initial")).alias(
            "earliest"
        )
        distinct_df = self.suffixes.groupBy("rank").agg(
            earliest, count("*").alias("copies")
        )
        self.entries = _with_lcp(
            materialise(distinct_df.select("rank", "copies", "earliest.*")),
            ties_by_prefix_len,
        )


def _rank_repeated_symbols(symbols_df: DataFrame) -> DataFrame:
    """Return the repeated symbols with their `rank` at prefix length 1. `place` is consecutive within a segment."""
    alphabet_df = materialise(symbols_df.groupBy("symbol").count().filter("count > 1"))
    alphabet_df = with_running_totals(
        alphabet_df, ["symbol"], so_far="count"
    ).selectExpr("symbol", "so_far - count AS rank")
    repeated_df = symbols_df.join(materialise(alphabet_df), "symbol")
    segment_id = col("position") - row_number().over(
        Window.partitionBy(KEY).orderBy("position")
    )
    segment_window = Window.partitionBy(*KEY, "skipped").orderBy("position")
    last_position = F.max("position").over(
        segment_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    suffixes_df = repeated_df.withColumn("skipped", segment_id).withColumn(
        "length", last_position - col("position") + 1
    )
    sorted_df = suffixes_df.select(
        *OCCURRENCE_KEY, "length", "rank"
    ).sortWithinPartitions(OCCURRENCE_KEY)
    return sorted_df.withColumn("place", monotonically_increasing_id())


def _compute_final_ranks(
    initial_ranks_df: DataFrame, num_suffixes: int
) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Return the final `rank` of each `place` and, per prefix length, the ranks of tied suffixes at least that long."""
    current_df = initial_ranks_df.selectExpr(
        "place", "place + length AS end", "rank", "true AS tied"
    )
    segment_window = Window.partitionBy("end").orderBy("place")
    full_segment_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    resolved_dfs = []
    ties_by_prefix_len = {}
    prefix_len = 1
    while True:
        window_cols = {
            "next_rank": lead("rank", prefix_len, -1).over(segment_window),
            "next_tied": lead("tied", prefix_len, False).over(segment_window),
            "busy": F.max("tied").over(full_segment_window),
        }
        pairs_df, metrics = materialise_with_metrics(
            current_df.withColumns(window_cols), tied="count_if(tied)"
        )
        resolved_dfs.append(pairs_df.filter("NOT busy").select("place", "rank"))
        if not metrics["tied"]:
            return reduce(DataFrame.union, resolved_dfs), ties_by_prefix_len
        ties_by_prefix_len[prefix_len] = pairs_df.filter("tied").select("place", "rank")
        # Both join inputs come directly from a shuffle, so Spark can split the skewed partition of a frequent pair.
        refined_df = pairs_df.filter("busy").join(
            _count_rank_pairs(pairs_df.filter("tied"), num_suffixes),
            ["rank", "next_rank"],
            "left",
        )
        current_df = refined_df.selectExpr(
            "place",
            "end",
            "rank + nvl(smaller, 0) AS rank",
            "nvl(count > 1, false) AND next_tied AS tied",
        )
        prefix_len *= 2


def _count_rank_pairs(tied_df: DataFrame, num_suffixes: int) -> DataFrame:
    """Return the `count` of each (`rank`, `next_rank`) pair and how many suffixes of the same rank are `smaller`.

    A frequent symbol has many distinct successors. To limit skew, the running count is computed within bands of
    `next_rank` and then across bands, so no window partition has more than about sqrt(`num_suffixes`) rows.
    """
    band_key = ["rank", "band"]
    pair_counts_df = (
        tied_df.groupBy("rank", "next_rank")
        .count()
        .withColumn("band", expr(f"next_rank DIV {math.isqrt(num_suffixes)}"))
    )
    running_counts_df = pair_counts_df.withColumn(
        "so_far", F.sum("count").over(Window.partitionBy(band_key).orderBy("next_rank"))
    )
    # Derive the band totals from the running counts to avoid an extra shuffle.
    band_totals_df = running_counts_df.groupBy(band_key).agg(
        F.max("so_far").alias("total")
    )
    band_offset = F.sum("total").over(Window.partitionBy("rank").orderBy("band")) - col(
        "total"
    )
    joined_df = running_counts_df.join(
        band_totals_df.select(*band_key, band_offset.alias("before")), band_key
    )
    return joined_df.selectExpr(
        "rank", "next_rank", "count", "before + so_far - count AS smaller"
    )


def _with_lcp(
    entries_df: DataFrame, ties_by_prefix_len: dict[int, DataFrame]
) -> DataFrame:
    """Add the `lcp` column, computed `_DIGIT_BITS` bits at a time starting from the most significant digit."""
    previous_df = entries_df.selectExpr(
        "rank + copies AS rank", "initial", "place AS other", "length AS other_length"
    )
    pairs_df = entries_df.join(previous_df, ["rank", "initial"])
    pairs_df = pairs_df.selectExpr(
        "rank", "least(length, other_length) AS most", "place", "other", "0 AS lcp"
    )
    for prefix_len in reversed(sorted(ties_by_prefix_len)[::_DIGIT_BITS]):
        pairs_df = materialise(
            _extend_lcp(pairs_df, ties_by_prefix_len[prefix_len], prefix_len)
        )
    return (
        entries_df.join(pairs_df.select("rank", "lcp"), "rank", "left")
        .select("rank", *OCCURRENCE_KEY, "lcp")
        .fillna(0, "lcp")
    )


def _extend_lcp(pairs_df: DataFrame, ranks_df: DataFrame, prefix_len: int) -> DataFrame:
    """Extend each `lcp` in steps of `prefix_len` symbols, stopping at the first step where the suffixes are not tied."""
    # Cap the steps at the end of the segment, since later `place` values belong to a different segment.
    max_steps_expr = (
        f"int(least((most - lcp) DIV {prefix_len}, {2**_DIGIT_BITS - 1})) AS room"
    )
    steps_df = pairs_df.selectExpr("*", max_steps_expr).selectExpr(
        "*", "explode(sequence(0, greatest(room - 1, 0))) AS step"
    )
    for position_col in ("place", "other"):
        lookahead_df = steps_df.withColumn(
            "ahead", expr(f"{position_col} + lcp + step * {prefix_len}")
        )
        steps_df = lookahead_df.join(
            ranks_df.toDF("ahead", f"rank_of_{position_col}"), "ahead", "left"
        )
    digit = F.min(expr("if(rank_of_place = rank_of_other, room, step)")).alias("digit")
    return (
        steps_df.groupBy(pairs_df.columns)
        .agg(digit)
        .withColumn("lcp", expr(f"lcp + digit * {prefix_len}"))
        .drop("digit")
    )
