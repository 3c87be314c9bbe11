"""Distributed lookup of training counts for the n-grams ending at each token of a corpus.

The count table grows with the corpus, so it is neither collected nor broadcast. The corpus is tokenised
once into blocks. Each block's distinct n-grams and local counts are shuffled as requests, partitioned by
hash range. Each range sums the counts and responds in request order, so responses need no keys. Every
n-gram is shuffled at most once per block, so frequent n-grams do not cause skew.

N-grams are identified by a 61-bit hash: with a trillion n-grams, one in two million collides and shares a count.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from shelflake.llm.arrays import (
    pack_binary,
    find_run_starts,
    mix_bits,
    unpacked,
    hash_words,
)
from shelflake.llm.documents import text_bytes
from shelflake.llm.steps import choose_group_count, store
from shelflake.llm.tasks import arrow_schema, split_into_blocks, get_row_sizes

MAX_ORDER = 7
TEXT_BYTES_PER_BLOCK = 2 * 2**20
NGRAMS_PER_RANGE = 2**20
# Number of jobs the hash ranges are split across, so only a fraction of the n-grams is on disk at a time.
WAVES = 3

_END, _START = np.uint64(0), np.uint64(1)
_ORDER_BITS = np.uint64(MAX_ORDER)
_BLOCKS = "doc_id array<long>, training array<boolean>, offsets array<long>, words binary, tokens binary"
# Most counts fit in one byte. Larger counts are marked with this sentinel and stored in full in a second column.
_LARGE = 255
_ANSWERS = "block long, range int, small binary, large binary"


@dataclass(frozen=True)
class Block:
    """A batch of documents as a flat array of token hashes. Each document ends with the end token."""

    doc_id: pa.Array
    training: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, row: pa.Table | pa.RecordBatch) -> "Block":
        """Deserialise a block from its stored row."""
        doc_id, training, offsets = (
            row[name][0].values for name in ("doc_id", "training", "offsets")
        )
        byte_planes = pa.decompress(
            row["tokens"][0].as_buffer(), 4 * offsets[-1].as_py(), "zstd"
        )
        word_indices = (
            np.column_stack(np.frombuffer(byte_planes, np.uint8).reshape(4, -1))
            .view(np.int32)
            .ravel()
        )
        word_hashes, _ = unpacked(row["words"], np.uint64)
        return cls(
            doc_id,
            training.to_numpy(zero_copy_only=False),
            offsets.to_numpy(),
            word_hashes[word_indices],
        )

    def per_token(self, values: np.ndarray) -> np.ndarray:
        """Repeat each document's value for each of its tokens."""
        return np.repeat(values, np.diff(self.offsets))

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag `values` by one token within each document, using `fill_value` for the first token."""
        shifted = np.roll(values, 1, axis=-1)
        shifted[..., self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Return hash keys, where row `n - 1` holds the n-gram ending at each token. A key's lowest bits encode `n`."""
        keys = np.empty((order, len(self.tokens)), np.uint64)
        for n in range(1, order + 1):
            hashes = (
                self.tokens
                if n == 1
                else self.tokens + self.previous(keys[n - 2], _START)
            )
            keys[n - 1] = mix_bits(hashes) & ~_ORDER_BITS | np.uint64(n)
        return keys


@dataclass(frozen=True)
class CorpusTotals:
    """Document count, token count and vocabulary size of the training set."""

    documents: int
    tokens: int
    vocabulary: int


class CountedCorpus:
    """A tokenised corpus with the training count of each of its n-grams up to `order`.

    Text is split on ASCII whitespace, only A to Z are lowercased, and an end token is appended to each document.
    """

    def __init__(self, docs: DataFrame, training: Column, order: int):
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be between 1 and {MAX_ORDER}.")
        self.order = order
        texts = docs.select(
            col("doc_id").cast("long"), training.eqNullSafe(True), text_bytes()
        )
        self._blocks, metrics = store(
            _tokenise_blocks(texts).withColumn("block", monotonically_increasing_id()),
            tokens="nvl(sum(element_at(offsets, -1)), 0)",
            train_documents="nvl(sum(train_documents), 0)",
            train_tokens="nvl(sum(train_tokens), 0)",
        )
        wave_size = choose_group_count(
            docs.sparkSession, order * metrics["tokens"], WAVES * NGRAMS_PER_RANGE
        )
        self._answers, vocab_size = None, 0
        for wave in range(WAVES):
            requests = _build_count_requests(
                self._blocks,
                order,
                range(wave * wave_size, (wave + 1) * wave_size),
                WAVES * wave_size,
            )
            responses, wave_metrics = store(
                _answers(requests), words="nvl(sum(words), 0)"
            )
            self._answers = (
                responses if self._answers is None else self._answers.union(responses)
            )
            vocab_size += wave_metrics["words"]
        self.totals = CorpusTotals(
            metrics["train_documents"], metrics["train_tokens"], vocab_size
        )

    def map_blocks(
        self, func: Callable[[Block, np.ndarray, np.ndarray], list], columns: str
    ) -> DataFrame:
        """Apply `func(block, ngram_ids, counts)` to each block and return its output with the DDL schema `columns`.

        `ngram_ids` and `counts` hold a block-local id and the training count for each of the block's `ngrams`.
        """
        order, schema = self.order, arrow_schema(columns)

        def process_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block = Block.read(row)
            _, ngram_ids = np.unique(block.ngrams(order), return_inverse=True)
            counts, _ = _decode_counts(responses.sort_by("range"))
            return pa.table(func(block, ngram_ids, counts[ngram_ids]), schema=schema)

        return (
            self._blocks.groupBy("block")
            .cogroup(self._answers.groupBy("block"))
            .applyInArrow(process_block, columns)
        )


def _tokenise_blocks(texts: DataFrame) -> DataFrame:
    """Tokenise texts into one row per block. Tokens are dictionary-encoded and split into byte planes to compress well."""
    schema_ddl = f"{_BLOCKS}, train_documents long, train_tokens long"
    schema = arrow_schema(schema_ddl)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in split_into_blocks(
                get_row_sizes(batch[2]), TEXT_BYTES_PER_BLOCK
            ):
                doc_id, training, text = (
                    column.to_pylist() for column in batch[rows].columns
                )
                word_hashes, offsets = hash_words(map(bytes.lower, text))
                tokens = pa.array(
                    np.insert(word_hashes, offsets[1:], _END)
                ).dictionary_encode()
                offsets += np.arange(len(offsets))
                byte_planes = (
                    tokens.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
                )
                serialised = [
                    tokens.dictionary.to_numpy().tobytes(),
                    pa.compress(byte_planes, "zstd", asbytes=True),
                ]
                row = [
                    doc_id,
                    training,
                    offsets,
                    *serialised,
                    sum(training),
                    np.diff(offsets)[training].sum(),
                ]
                yield pa.record_batch([[value] for value in row], schema=schema)

    return texts.toDF("doc_id", "training", "text").mapInArrow(tokenise, schema_ddl)


def _build_count_requests(
    stored_blocks: DataFrame, order: int, range_ids: range, num_ranges: int
) -> DataFrame:
    """Return the sorted distinct n-gram keys and their local training counts, per block and hash range in `range_ids`."""
    schema_ddl = f"{_ANSWERS}, keys binary"
    schema = arrow_schema(schema_ddl)
    keys_per_range = np.uint64(2**64 // num_ranges + 1)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            block = Block.read(row)
            ngrams = block.ngrams(order)
            in_wave = (
                ngrams - range_ids.start * keys_per_range
                < len(range_ids) * keys_per_range
            )
            in_wave &= ngrams >= range_ids.start * keys_per_range
            keys = np.sort(ngrams.compress(in_wave.ravel()))
            run_starts = find_run_starts(keys)
            keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
            non_training_keys = np.sort(
                ngrams[in_wave & ~block.per_token(block.training)]
            )
            counts -= np.bincount(
                np.searchsorted(keys, non_training_keys), minlength=len(keys)
            )

            key_ranges = keys // keys_per_range
            run_starts = find_run_starts(key_ranges)
            offsets = np.append(run_starts, len(keys))
            routing_cols = [
                pa.repeat(row["block"][0], len(run_starts)),
                key_ranges[run_starts],
            ]
            yield pa.record_batch(
                [
                    *routing_cols,
                    *_encode_counts(counts, offsets),
                    pack_binary(keys, offsets),
                ],
                schema=schema,
            )

    return stored_blocks.mapInArrow(build_requests, schema_ddl)


def _answers(requests: DataFrame) -> DataFrame:
    """Return corpus-wide counts for each request. Each range's first row holds its training vocabulary size in `words`."""
    schema_ddl = f"{_ANSWERS}, words long"
    schema = arrow_schema(schema_ddl)

    def aggregate_counts(group: pa.Table) -> pa.Table:
        keys, key_indices = np.unique(
            unpacked(group["keys"], np.uint64)[0], return_inverse=True
        )
        counts, offsets = _decode_counts(group)
        totals = np.bincount(key_indices, counts).astype(np.int64)
        vocab_sizes = np.zeros(len(group), np.int64)
        vocab_sizes[0] = np.count_nonzero((keys & _ORDER_BITS == 1) & (totals > 0))
        encoded_counts = _encode_counts(totals[key_indices], offsets)
        return pa.table(
            [group["block"], group["range"], *encoded_counts, vocab_sizes],
            schema=schema,
        )

    return requests.groupBy("range").applyInArrow(aggregate_counts, schema_ddl)


def _encode_counts(
    counts: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    overflow_indices = np.flatnonzero(counts >= _LARGE)
    byte_counts = np.minimum(counts, _LARGE).astype(np.uint8)
    return pack_binary(byte_counts, offsets), pack_binary(
        counts[overflow_indices], np.searchsorted(overflow_indices, offsets)
    )


def _decode_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    byte_counts, offsets = unpacked(rows["small"])
    counts = byte_counts.astype(np.int64)
    counts[byte_counts == _LARGE], _ = unpacked(rows["large"], np.int64)
    return counts, offsets
