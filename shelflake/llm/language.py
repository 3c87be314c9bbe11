"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in each task and aggregates the partial counts with one small shuffle.
The model is a matrix of log-probabilities whose size depends only on the number of languages. It is broadcast,
and each block of texts is scored by multiplying its sparse count matrix by it. Text is never shuffled.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelflake.llm.arrays import (
    GOLDEN_RATIO_64,
    to_code_points,
    lengths_to_offsets,
    decode_utf8,
    segment_sums,
)
from shelflake.llm.documents import temp_column_name, text_bytes, with_struct_fields
from shelflake.llm.tasks import (
    BLOCK_BYTES,
    arrow_schema,
    split_into_blocks,
    apply_block_udf,
    broadcast_model,
    get_row_sizes,
)
from shelflake.sources.scratch import materialise

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 16
# Caps the broadcast matrix at 64 MB.
MAX_LANGUAGES = 256

_NUM_FEATURES = 2**FEATURE_BITS
_COUNTS_SCHEMA = "lang string, feature int, count long"
# Extra feature index that holds the document count during training.
_DOC_COUNT_INDEX = _NUM_FEATURES


@dataclass(frozen=True)
class LanguageIdModel:
    """Naive Bayes model: alphabetically sorted languages, each with a log-prior and a row of n-gram log-probabilities."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        code_points, offsets = _normalise_texts(texts)
        scores = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        for features, row_offsets in _build_ngram_matrices(code_points, offsets):
            scores += [
                segment_sums(weights.take(features), row_offsets, np.float64)
                for weights in self.log_probabilities
            ]
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        has_letter = np.diff(offsets) > 0
        predictions = np.array(self.languages, object)[scores.argmax(axis=0)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def train(docs: DataFrame, smoothing: float = 0.1) -> LanguageIdModel:
    """Train a language identification model on the `text` and `lang` columns.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. With no usable
    rows, the model has no languages. Raises `ValueError` if there are more than `MAX_LANGUAGES` distinct labels.
    """
    schema = arrow_schema(_COUNTS_SCHEMA)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, counts in _count_features_by_language(batches).items():
            features = np.flatnonzero(counts)
            yield pa.record_batch(
                [[language] * len(features), features, counts[features]], schema=schema
            )

    labelled = docs.select(
        col("lang").cast("string").alias("lang"), text_bytes().alias("text")
    ).dropna()
    partial_counts = labelled.mapInArrow(count_ngrams, _COUNTS_SCHEMA)
    totals = materialise(
        partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row.lang for row in totals.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    _validate_language_count(languages)

    totals_table = totals.toArrow()
    counts = np.zeros((len(languages), _NUM_FEATURES + 1))
    lang_indices = pc.index_in(
        totals_table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[lang_indices, totals_table["feature"].to_numpy()] = totals_table[
        "count"
    ].to_numpy()
    doc_counts = counts[:, _DOC_COUNT_INDEX]
    smoothed_counts = counts[:, :_NUM_FEATURES] + smoothing
    log_probabilities = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    )
    # Ignore n-grams unseen in every language, or smoothing would favour the language with the least training text.
    log_probabilities[:, ~counts[:, :_NUM_FEATURES].any(axis=0)] = 0
    return LanguageIdModel(
        tuple(languages),
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities.astype(np.float32),
    )


def identify_language(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its posterior probability `score`, based only on the full text.

    The result is `und` with score 0 if the text is null, empty or has no letters, or if the model has no languages.
    Ties are broken alphabetically. Rows are scored independently, so ids may be null or duplicated. Existing
    columns with the output names are overwritten. Empty input returns an empty DataFrame.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows classified as one of `languages` (default: all in the model) with at least `min_score`."""
    allowed_languages = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    temp_col = temp_column_name()
    is_accepted = col(temp_col)["lang_pred"].isin(allowed_languages) & (
        col(temp_col)["score"] >= min_score
    )
    return (
        docs.withColumn(temp_col, _predict_language(docs, model))
        .filter(is_accepted)
        .drop(temp_col)
    )


def _predict_language(docs: DataFrame, model: LanguageIdModel) -> Column:
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return apply_block_udf(
        lambda texts: model_broadcast.value.predict(texts),
        "lang_pred string, score double",
        text_bytes(),
    )


def _validate_language_count(languages: Collection[str]) -> None:
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values. Does it hold languages?"
        )


def _count_features_by_language(
    batches: Iterator[pa.RecordBatch],
) -> dict[str, np.ndarray]:
    """Count feature occurrences per language within one partition."""
    counts = defaultdict(lambda: np.zeros(_NUM_FEATURES + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in split_into_blocks(get_row_sizes(texts), BLOCK_BYTES):
                code_points, offsets = _normalise_texts(texts[rows])
                counts[language][_DOC_COUNT_INDEX] += np.count_nonzero(np.diff(offsets))
                for features, _ in _build_ngram_matrices(code_points, offsets):
                    counts[language] += np.bincount(
                        features, minlength=_NUM_FEATURES + 1
                    )
            _validate_language_count(counts)
    return counts


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each text to lowercase words separated and padded by single spaces. Texts with no letters become empty."""
    code_points, offsets = to_code_points(
        [f" {text.lower()} " for text in decode_utf8(texts)]
    )
    is_letter = np.char.isalpha(code_points.view("U1"))
    mask = is_letter | np.roll(is_letter, 1)
    mask[offsets[:-1]] = segment_sums(is_letter, offsets, bool)
    return np.where(is_letter, code_points, ord(" "))[mask].astype(
        np.uint64
    ), lengths_to_offsets(segment_sums(mask, offsets))


def _build_ngram_matrices(
    code_points: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse text-by-feature matrix for each n-gram length, as CSR column indices and row offsets."""
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    lengths = np.diff(offsets)
    is_valid_start = np.ones(len(code_points), bool)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[shift:]) * GOLDEN_RATIO_64
        features = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
        yield features[is_valid_start[: len(features)]], lengths_to_offsets(
            np.maximum(lengths - shift, 0)
        )
        is_valid_start[offsets[1:][lengths > shift] - shift - 1] = False
