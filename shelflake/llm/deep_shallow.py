"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across all suffix groups.

Suffixes are bucketed by their first two bytes and sorted by multikey quicksort to a shallow depth. Those
still tied at that depth have long common prefixes, which quicksort would rescan repeatedly. Each such
group is inserted into a blind trie, which reads every suffix in full only once. As in the paper, a group too
large for a trie is first partitioned further by quicksort.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelflake.llm.arrays import (
    sliding_uint64_keys,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

SHALLOW_DEPTH = 10
# Limiting a trie to this many suffixes ensures that any root-to-leaf path fits in the same number of bits.
MAX_TRIE_SUFFIXES = 32

# Number of bytes that quicksort compares at a time.
_KEY_BYTES = 8
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


class _SuffixGroups(NamedTuple):
    """Slices of the suffix array whose suffixes are known to share a common prefix of `agreed` bytes."""

    start: np.ndarray
    size: np.ndarray
    agreed: np.ndarray


def sort_suffixes(
    data: np.ndarray, positions: np.ndarray, depth: int, partition_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort `positions` by their first `depth` bytes; return the suffix array and the start of each run of ties.

    `depth` must be at least 8, and `data` must have `depth` bytes available from each position. `partition_ids`
    assigns positions to partitions, which are sorted independently and concatenated. The sort is stable.
    """
    keys = sliding_uint64_keys(data)
    prefixes = (keys[positions] >> np.uint64(48)).astype(np.uint16)
    order = np.lexsort((prefixes, partition_ids))
    suffixes = positions[order]
    starts = find_run_starts(partition_ids[order], prefixes[order])
    buckets = _SuffixGroups(
        starts, np.diff(starts, append=len(order)), np.full(len(starts), 2)
    )
    is_start, deep_groups = _multikey_quicksort(keys, suffixes, buckets, depth)

    sort_keys = np.cumsum(is_start) << MAX_TRIE_SUFFIXES
    deep_indices = concat_ranges(deep_groups.start, deep_groups.size)
    sort_keys[deep_indices] |= _BlindTries(
        data, suffixes[deep_indices], deep_groups.size, depth
    ).leaf_paths()
    order = np.argsort(sort_keys, kind="stable")
    return suffixes[order], find_run_starts(sort_keys[order])


def _multikey_quicksort(
    keys: np.ndarray, suffixes: np.ndarray, groups: _SuffixGroups, depth: int
) -> tuple[np.ndarray, _SuffixGroups]:
    """Sort `suffixes` in place (Bentley and Sedgewick, 1997); return a group-start mask and groups left for tries."""
    is_start = np.zeros(len(suffixes) + 1, bool)
    deep_groups = []
    rng = np.random.default_rng(0)
    while True:
        is_start[groups.start] = True
        is_unsorted = (groups.size > 1) & (groups.agreed < depth)
        is_deep = (
            is_unsorted
            & (groups.agreed >= SHALLOW_DEPTH)
            & (groups.size <= MAX_TRIE_SUFFIXES)
        )
        deep_groups.append([column.compress(is_deep) for column in groups])
        start, size, prefix_length = (
            column.compress(is_unsorted & ~is_deep) for column in groups
        )
        if not len(start):
            return is_start[:-1], _SuffixGroups(*map(np.concatenate, zip(*deep_groups)))

        members, group_offsets = (
            suffixes[concat_ranges(start, size)],
            lengths_to_offsets(size)[:-1],
        )
        member_keys = keys[
            members + np.repeat(np.minimum(prefix_length, depth - _KEY_BYTES), size)
        ]
        pivots = np.repeat(
            member_keys[group_offsets + (size * rng.random()).astype(np.int64)], size
        )
        is_less, is_greater = member_keys < pivots, member_keys > pivots
        n_less = np.add.reduceat(is_less, group_offsets)
        n_greater = np.add.reduceat(is_greater, group_offsets)
        groups = _SuffixGroups(
            np.concatenate([start, start + n_less, start + size - n_greater]),
            np.concatenate([n_less, size - n_less - n_greater, n_greater]),
            np.concatenate([prefix_length, prefix_length + _KEY_BYTES, prefix_length]),
        )
        partitions = [
            members.compress(mask)
            for mask in (is_less, is_less == is_greater, is_greater)
        ]
        suffixes[concat_ranges(groups.start, groups.size)] = np.concatenate(partitions)


class _BlindTries:
    """One binary blind (Patricia) trie per group. Internal nodes store only their branching bit position, not text.

    Inserting suffix `i` creates internal node `i`, whose children are in slots `2i` and `2i + 1`; its leaf is
    encoded as `~i`. The first suffix of a group creates no internal node, so its first slot holds the root.
    """

    def __init__(
        self, data: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, depth: int
    ):
        self.data = data
        self.suffixes = suffixes
        self.total_bits = 8 * depth
        self.texts = sliding_window_view(data, depth)
        self.children = np.zeros(2 * len(suffixes), np.int64)
        self.branch_bits = np.zeros(len(suffixes), np.int64)
        group_offsets = lengths_to_offsets(sizes)[:-1]
        self.roots = np.repeat(2 * group_offsets, sizes)
        self.children[2 * group_offsets] = ~group_offsets
        for n_inserted in range(1, sizes.max(initial=0)):
            group_offsets = group_offsets.compress(sizes > n_inserted)
            sizes = sizes.compress(sizes > n_inserted)
            self._insert(group_offsets + n_inserted)

    def leaf_paths(self) -> np.ndarray:
        """Return each suffix's root-to-leaf path encoded as an integer, which is its sort key within its group."""
        suffix_ids = np.arange(len(self.suffixes))
        return self._descend(suffix_ids, np.full(len(suffix_ids), self.total_bits))[1]

    def _insert(self, suffix_ids: np.ndarray) -> None:
        """Insert at most one suffix per trie: blind-search for a leaf, then branch at the first bit that differs."""
        slots, _ = self._descend(suffix_ids, np.full(len(suffix_ids), self.total_bits))
        diff = (
            self.texts[self.suffixes[suffix_ids]]
            ^ self.texts[self.suffixes[~self.children[slots]]]
        )
        diff_offsets = (diff != 0).argmax(axis=1)
        diff_bytes = diff[np.arange(len(suffix_ids)), diff_offsets]
        mismatches = np.flatnonzero(diff_bytes)
        suffix_ids = suffix_ids[mismatches]
        bit_positions = (
            8 * diff_offsets[mismatches] + _LEADING_ZEROS[diff_bytes[mismatches]]
        )

        slots, _ = self._descend(suffix_ids, bit_positions)
        directions = self._bits_of(suffix_ids, bit_positions)
        self.branch_bits[suffix_ids] = bit_positions
        self.children[2 * suffix_ids + directions] = ~suffix_ids
        self.children[2 * suffix_ids + 1 - directions] = self.children[slots]
        self.children[slots] = suffix_ids

    def _descend(
        self, suffix_ids: np.ndarray, stop_bits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot and path where each suffix reaches a leaf or a node branching at or after its stop bit."""
        slots = self.roots[suffix_ids]
        paths = np.zeros(len(suffix_ids), np.int64)
        active = np.arange(len(suffix_ids))
        for level in reversed(range(MAX_TRIE_SUFFIXES)):
            nodes = self.children[slots[active]]
            still_active = np.flatnonzero(
                (nodes >= 0) & (self.branch_bits[nodes] < stop_bits[active])
            )
            if not len(still_active):
                break
            active = active[still_active]
            nodes = nodes[still_active]
            directions = self._bits_of(suffix_ids[active], self.branch_bits[nodes])
            slots[active] = 2 * nodes + directions
            paths[active] |= directions << level
        return slots, paths

    def _bits_of(self, suffix_ids: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return (
            self.data[self.suffixes[suffix_ids] + (bit_positions >> 3)]
            >> (~bit_positions & 7)
            & 1
        )
