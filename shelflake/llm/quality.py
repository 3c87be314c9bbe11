"""Quality filtering with two heuristic rules and an isolation forest over the text statistics such rules use.

The forest is trained only on documents labelled good, so it can flag kinds of low-quality text it has never seen.
The anomaly score threshold for dropping a document is then calibrated on all labelled documents.
"""

from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from shelflake.llm.arrays import (
    offsets_to_segment_ids,
    mix_bits,
    segment_sums,
    unpacked,
    rolling_hashes,
    valid_window_starts,
    hash_words,
)
from shelflake.llm.documents import text_bytes, with_column, with_struct_fields
from shelflake.llm.isolation_forest import IsolationForest
from shelflake.llm.tasks import apply_block_udf, broadcast_model
from shelflake.sources.scratch import materialise_with_metrics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

# Byte values counted by each statistic. Each code point is counted once, by its UTF-8 lead byte.
_UTF8_LEAD_BYTES = bytes([*range(0x80), *range(0xC0, 0x100)])
_COUNTED_BYTES = {
    "word_chars": _UTF8_LEAD_BYTES.translate(None, whitespace.encode()),
    "n_symbols": SYMBOLS.encode(),
    "n_letters": ascii_letters.encode() + _UTF8_LEAD_BYTES[0x80:],
    "n_capitals": ascii_uppercase.encode(),
    "n_digits": digits.encode(),
    "n_punctuation": punctuation.encode(),
}
STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
)

# Model features as (numerator, denominator) pairs. Using ratios keeps length alone from looking anomalous.
_RATIO_FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_symbols", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_doubled_words", "n_words"),
)
_RATIO_RESOLUTION = 0.1
_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest (None without enough training data) and the score at or above which documents are dropped."""

    forest: IsolationForest | None
    threshold: float


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns and `base_failed`, which flags texts that are too short or too repetitive.

    Words are split on ASCII whitespace, and blank lines are ignored. `n_repeat_words` counts words in an 8-gram
    that occurs more than once in the text, and `n_doubled_words` counts words equal to the previous word. Null
    and empty texts have all counts zero, so they fail. Existing columns with the output names are overwritten.
    Long texts are not truncated, and empty input returns an empty DataFrame.
    """
    stats_df = with_struct_fields(
        docs,
        apply_block_udf(
            _count, ", ".join(f"{name} long" for name in STATISTICS), text_bytes()
        ),
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return with_column(stats_df, "base_failed", expr(failure_condition))


def train(
    stats_df: DataFrame, labels_df: DataFrame, sample_rows: int = 25_600
) -> QualityModel:
    """Train a model on the output of `with_statistics` and `labels_df`, which has `doc_id` and `quality` (0 or 1).

    The forest is fitted on at most `sample_rows` good documents, sampled by hash. The threshold maximises balanced
    accuracy over all labelled documents that pass the heuristic rules. Label rows with nulls are ignored, and the
    lowest label is used when an id has several. With fewer than two good documents, the model has no forest.
    """
    doc_labels_df = (
        labels_df.groupBy("doc_id")
        .agg((F.min(col("quality").cast("int")) > 0).alias("good"))
        .dropna()
    )
    features_df = stats_df.filter("NOT base_failed").select(
        "doc_id", _build_features().alias("features")
    )
    labelled_df, metrics = materialise_with_metrics(
        features_df.join(doc_labels_df, "doc_id"), good="count_if(good)"
    )
    # Pre-filter to about twice the sample size so the sort stays small regardless of the number of labels.
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    candidates_df = labelled_df.filter(
        col("good") & (sample_key * metrics["good"] < 2 * sample_rows)
    )
    sample = candidates_df.orderBy(sample_key, "features").limit(sample_rows).toArrow()
    if sample.num_rows < 2:
        return QualityModel(None, 1.0)
    forest = IsolationForest.grow(
        _to_feature_matrix(sample["features"].combine_chunks()), _RATIO_RESOLUTION
    )

    scored_df = with_struct_fields(
        labelled_df, _score_anomalies(labelled_df, forest, col("features"))
    )
    histogram = np.zeros((2, _SCORE_BINS + 1))
    for is_good, score_bin, count in (
        scored_df.groupBy("good", floor(scored_df.anomaly_score * _SCORE_BINS))
        .count()
        .collect()
    ):
        histogram[int(is_good), score_bin] = count
    return QualityModel(forest, _find_best_threshold(*histogram))


def with_quality_prediction(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add `anomaly_score` and `kept` to the output of `with_statistics`.

    A document is kept if it passes the heuristic rules and scores below the threshold. If the model has no
    forest, all scores are 0. Rows are scored independently, so ids may be null or duplicated.
    """
    if model.forest is None:
        scored_df = with_column(stats_df, "anomaly_score", lit(0.0))
    else:
        scored_df = with_struct_fields(
            stats_df, _score_anomalies(stats_df, model.forest, _build_features())
        )
    return with_column(
        scored_df,
        "kept",
        ~col("base_failed") & (col("anomaly_score") < model.threshold),
    )


def _build_features() -> Column:
    return array(
        *(
            expr(f"{numerator} / greatest({denominator}, 1)")
            for numerator, denominator in _RATIO_FEATURES
        )
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _score_anomalies(
    df: DataFrame, forest: IsolationForest, features: Column
) -> Column:
    broadcast_forest = broadcast_model(df.sparkSession, forest)
    return apply_block_udf(
        lambda block: [
            broadcast_forest.value.anomaly_scores(_to_feature_matrix(block))
        ],
        "anomaly_score double",
        features,
    )


def _find_best_threshold(bad_counts: np.ndarray, good_counts: np.ndarray) -> float:
    """Return the bin edge that maximises Youden's J (fraction of good kept minus bad kept), the middle one if tied."""
    youden_j = np.cumsum(good_counts) / good_counts.sum() - np.cumsum(bad_counts) / max(
        bad_counts.sum(), 1
    )
    best_bins = np.flatnonzero(youden_j == youden_j.max())
    return float(best_bins[len(best_bins) // 2] + 1) / _SCORE_BINS


def _count(texts: pa.Array) -> list[np.ndarray]:
    """Compute the `STATISTICS` columns for a block of texts."""
    data, byte_offsets = unpacked(texts)
    byte_counts = np.bincount(
        offsets_to_segment_ids(byte_offsets) * 256 + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    raw_texts = texts.to_pylist()
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    ]
    word_hashes, offsets = hash_words(raw_texts)
    is_doubled = np.zeros(len(word_hashes), bool)
    bigram_starts = valid_window_starts(offsets, 2)
    is_doubled[bigram_starts] = (
        word_hashes[bigram_starts] == word_hashes[bigram_starts + 1]
    )
    return [
        np.diff(offsets),
        *(
            byte_counts[:, list(byte_values)].sum(axis=1)
            for byte_values in _COUNTED_BYTES.values()
        ),
        np.array([len(lines) for lines in lines_per_text]),
        np.array([len(lines) - len(set(lines)) for lines in lines_per_text]),
        segment_sums(_in_repeated_window(word_hashes, offsets), offsets),
        segment_sums(is_doubled, offsets),
    ]


def _in_repeated_window(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words covered by a window that occurs more than once in the same text."""
    starts = valid_window_starts(offsets, REPEAT_WINDOW)
    window_hashes = rolling_hashes(word_hashes, REPEAT_WINDOW)[starts] + mix_bits(
        offsets_to_segment_ids(offsets)[starts].astype(np.uint64)
    )
    _, window_ids, counts = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    repeated_starts = starts[counts[window_ids] > 1]
    is_covered = np.zeros(len(word_hashes), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeated_starts + shift] = True
    return is_covered
