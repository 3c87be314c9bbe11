"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted mean of the uniform distribution and the maximum-likelihood estimates of
each order. The mixture weights depend on the token's bucket, defined by the longest context seen in training
and that context's count on a log2 scale. They are fitted by leave-one-out: each training document in turn is
subtracted from the counts, and expectation-maximisation (EM) maximises the likelihood of all held-out tokens.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.llm.arrays import offsets_to_segment_ids, find_run_starts, segment_sums
from shelflake.llm.ngram_counts import Block, CountedCorpus, CorpusTotals
from shelflake.llm.steps import store

UNIGRAM_SMOOTHING = 0.1
EM_TOLERANCE = 1e-6

# Bucket id = number of usable orders * _NUM_BANDS + bit length of the longest context's count.
_NUM_BANDS = 64
# Held-out tokens are pooled if their estimates, relative to the largest, fall in the same log2 bins. Ratios are
# clipped below at 2**-_NUM_LOG2_BUCKETS. This bounds the input size of the task that fits each bucket.
_NUM_LOG2_BUCKETS = 15
_SCORES_SCHEMA = """doc_id long, training boolean, n_tokens long, n_known long, train_tokens long,
             unigram_score double, score double"""


def score(docs: DataFrame, training: Column, order: int = 3) -> DataFrame:
    """Score every row with a model trained on the rows where `training` is true.

    Returns only `doc_id`, `training`, `n_tokens`, `n_known` (in-vocabulary tokens), `train_tokens` and two log10
    probabilities of the full text: `unigram_score` with additive smoothing, and `score` from the interpolated
    model. All out-of-vocabulary words are treated as a single unknown word.

    A null or empty text consists of just the end token, and a null `training` is treated as false. Ids are only
    passed through, so they may be null or duplicated, and duplicate rows are counted each time. With no training
    rows, every token is unknown and has probability 1. Empty input returns an empty DataFrame.
    """
    corpus = CountedCorpus(docs, training, order)
    return corpus.map_blocks(
        partial(
            _score_block, totals=corpus.totals, weights=fit_mixture_weights(corpus)
        ),
        _SCORES_SCHEMA,
    )


def fit_mixture_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit the interpolation weights, returning one row per mixture component (uniform first) and one column per bucket."""
    share_cols = [f"share_{n}" for n in range(corpus.order + 1)]
    schema_ddl = ", ".join(
        [
            "bucket long, pool long, tokens long",
            *(f"{name} double" for name in share_cols),
        ]
    )
    pools = corpus.map_blocks(
        partial(_pool_held_out_estimates, totals=corpus.totals), schema_ddl
    )
    pools = pools.groupBy("bucket", "pool").agg(
        *(F.sum(name).alias(name) for name in ["tokens", *share_cols])
    )

    def fit_bucket(group: pa.Table) -> pa.Table:
        bucket = group["bucket"][0].as_py()
        shares = np.array(
            [group[name].to_numpy() for name in share_cols[: bucket // _NUM_BANDS + 1]]
        )
        return pa.table(
            {
                "bucket": [bucket],
                "weights": [
                    expectation_maximisation(shares, group["tokens"].to_numpy())
                ],
            }
        )

    weights_df, _ = store(
        pools.groupBy("bucket").applyInArrow(
            fit_bucket, "bucket long, weights array<double>"
        )
    )
    fitted = dict(weights_df.collect())
    weights = np.zeros((len(share_cols), len(share_cols) * _NUM_BANDS))
    for num_orders in range(len(share_cols)):
        # Interpolate buckets with no held-out tokens from their nearest neighbours with the same number of orders.
        buckets = range(num_orders * _NUM_BANDS, (num_orders + 1) * _NUM_BANDS)
        uniform_weights = {buckets[0]: [1 / (num_orders + 1)] * (num_orders + 1)}
        known_weights = {
            bucket: fitted[bucket] for bucket in buckets if bucket in fitted
        } or uniform_weights
        for n, component_weights in enumerate(zip(*known_weights.values())):
            weights[n, buckets] = np.interp(
                buckets, list(known_weights), component_weights
            )
    return weights


def expectation_maximisation(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the rows of `estimates`, whose columns are events observed `counts` times.

    A pseudocount of one, split evenly across the rows, keeps every weight positive.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    while True:
        expected_counts = weights * (
            estimates @ (counts / (weights @ estimates))
        ) + 1 / len(estimates)
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            return weights


def _estimate_token_probabilities(
    block: Block,
    counts: np.ndarray,
    num_docs: int,
    token_totals: np.ndarray,
    vocab_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's estimates and bucket. A context's count is that of the (n-1)-gram ending at the previous token."""
    context_counts = np.vstack([token_totals, block.previous(counts[:-1], num_docs)])
    estimates = np.full((len(counts) + 1, len(token_totals)), 1 / (vocab_size + 1))
    np.divide(counts, np.maximum(context_counts, 1), out=estimates[1:])
    num_orders = np.count_nonzero(context_counts, axis=0)
    _, band = np.frexp(context_counts[num_orders - 1, np.arange(len(num_orders))])
    return estimates, num_orders * _NUM_BANDS + band


def _pool_held_out_estimates(
    block: Block, numbers: np.ndarray, counts: np.ndarray, totals: CorpusTotals
) -> list[np.ndarray]:
    """Compute leave-one-document-out estimates for a block's training tokens and aggregate them by pool."""
    loo_totals = totals.tokens - block.per_token(np.diff(block.offsets))
    loo_counts = counts - _count_ngrams_per_document(block, numbers)
    estimates, buckets = _estimate_token_probabilities(
        block, loo_counts, totals.documents - 1, loo_totals, totals.vocabulary
    )
    is_training = block.per_token(block.training)
    shares, keys = estimates.compress(is_training, axis=1), buckets.compress(
        is_training
    )
    shares /= shares.max(axis=0)
    for share in shares:
        _, exponent = np.frexp(np.maximum(share, 0.5**_NUM_LOG2_BUCKETS))
        keys = keys * (_NUM_LOG2_BUCKETS + 1) + (1 - exponent)
    encoded_keys = pa.array(keys).dictionary_encode()
    pool_indices = encoded_keys.indices.to_numpy().astype(np.int64)
    keys = encoded_keys.dictionary.to_numpy()
    totals_by_pool = [
        np.bincount(pool_indices),
        *(np.bincount(pool_indices, share) for share in shares),
    ]
    return [keys // (_NUM_LOG2_BUCKETS + 1) ** len(shares), keys, *totals_by_pool]


def _count_ngrams_per_document(block: Block, numbers: np.ndarray) -> np.ndarray:
    """Count the occurrences of each n-gram within its own document."""
    counts = np.empty_like(numbers)
    doc_indices = offsets_to_segment_ids(block.offsets)
    positions = np.arange(numbers.shape[1])
    for order_counts, ngram_ids in zip(counts, numbers):
        sorted_keys = np.sort(ngram_ids << 32 | positions)
        sorted_positions = sorted_keys & (2**32 - 1)
        run_lengths = np.diff(
            find_run_starts(sorted_keys >> 32, doc_indices[sorted_positions]),
            append=len(sorted_positions),
        )
        order_counts[sorted_positions] = np.repeat(run_lengths, run_lengths)
    return counts


def _score_block(
    block: Block,
    _: np.ndarray,
    counts: np.ndarray,
    totals: CorpusTotals,
    weights: np.ndarray,
) -> list:
    token_totals = np.full(len(block.tokens), totals.tokens)
    estimates, buckets = _estimate_token_probabilities(
        block, counts, totals.documents, token_totals, totals.vocabulary
    )
    interpolated_probs = sum(
        component_weights[buckets] * estimate
        for component_weights, estimate in zip(weights, estimates)
    )
    unigram_probs = (counts[0] + UNIGRAM_SMOOTHING) / (
        totals.tokens + UNIGRAM_SMOOTHING * (totals.vocabulary + 1)
    )
    return [
        block.doc_id,
        block.training,
        np.diff(block.offsets),
        segment_sums(counts[0] > 0, block.offsets),
        np.full(len(block.training), totals.tokens),
        segment_sums(np.log10(unigram_probs), block.offsets, np.float64),
        segment_sums(np.log10(interpolated_probs), block.offsets, np.float64),
    ]
