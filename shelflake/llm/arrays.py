"""Utilities for ragged arrays (variable-length sequences in one flat array) and sliding-window hashing.

Sequence `i` is `values[offsets[i]:offsets[i + 1]]`, as in Arrow.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

# The standard Fibonacci hashing multiplier: the odd integer nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each sequence, or zero if it is empty."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def gaps(spans: Iterable[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Return the spans of `range(length)` not covered by `spans`, which must be sorted and disjoint."""
    boundaries = [0, *(boundary for span in spans for boundary in span), length]
    return [
        (start, end)
        for start, end in zip(boundaries[::2], boundaries[1::2])
        if start < end
    ]


def select_leftmost_matches(lengths: np.ndarray) -> np.ndarray:
    """Return the starts of the leftmost non-overlapping matches, given each position's match length (0 if none)."""
    starts = np.flatnonzero(lengths)
    selected = []
    last_end = 0
    for start, length in zip(starts.tolist(), lengths[starts].tolist()):
        if start >= last_end:
            selected.append(start)
            last_end = start + length
    return np.array(selected, np.int64)


def unpacked(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary column that holds arrays of `dtype`."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the bytes of each sequence. This is the inverse of `unpacked`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode UTF-8 texts, substituting the replacement character for invalid bytes."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings to a flat array of code points and their offsets."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets([len(text) for text in texts])


def hash_words(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return a 64-bit hash of each word, plus the offsets of the texts."""
    hashes = [
        np.fromiter(map(xxh64_intdigest, text.split()), np.uint64) for text in texts
    ]
    return np.concatenate([np.zeros(0, np.uint64), *hashes]), lengths_to_offsets(
        [len(word_hashes) for word_hashes in hashes]
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed


def sliding_uint64_keys(data: np.ndarray) -> np.ndarray:
    """Read each 8-byte window as a big-endian integer, which preserves lexicographic byte order."""
    return np.ndarray(max(len(data) - 7, 0), ">u8", data, strides=(1,)).astype(
        np.uint64
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of `width` values by prefix doubling. The caller must drop windows that span two sequences."""
    use_byte_keys = values.itemsize == 1 and width >= 8
    hashes, hashed_width = (
        (sliding_uint64_keys(values), 8)
        if use_byte_keys
        else (values.astype(np.uint64), 1)
    )
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = mix_bits(hashes[:-step] + np.uint64(hashed_width)) + hashes[step:]
        hashed_width += step
    return mix_bits(hashes)


def valid_window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start positions of all windows of `width` values that fit within a single sequence."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
