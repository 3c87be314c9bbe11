"""SentencePiece normalisation rules, such as NFKC, implemented as a transducer over UTF-8 bytes."""

import numpy as np

from shelflake.llm.arrays import (
    select_leftmost_matches,
    lengths_to_offsets,
    concat_ranges,
)

# Sentinel emitted by a rule with an empty replacement. It is outside the Unicode range, so no text contains it.
EPSILON = 0x110000
# In UTF-8 output, the sentinel is a byte that never occurs in valid UTF-8. Python decodes it to a surrogate.
_EPSILON_BYTE, _EPSILON_DECODED = b"\xff", 0xDCFF


class CharacterMap:
    """Applies the longest matching rule at each position, from left to right, and copies unmatched text unchanged.

    A model serialises its rules as the trie size, a double-array trie (Aoe, 1989), and the null-terminated
    replacement strings, in that order. Each leaf holds the offset of its replacement.
    """

    def __init__(self, stored: bytes):
        trie_size = int.from_bytes(stored[:4], "little")
        units = np.frombuffer(stored, "<u4", trie_size // 4, 4).astype(np.int64)
        # Unpack each unit's bit fields. The highest bit marks a leaf, so a leaf's label never matches a byte.
        self.labels = units & 0x800000FF
        self.has_leaf = units & 0x100 > 0
        self.bases = units >> 10 << ((units & 0x200) >> 6)
        self.values = units & 0x7FFFFFFF

        self.replacements = np.frombuffer(
            stored[4 + trie_size :].replace(b"\0", _EPSILON_BYTE), np.uint8
        )
        self.replacement_ends = np.flatnonzero(self.replacements == ord(_EPSILON_BYTE))

    def apply(
        self, code_points: np.ndarray, offsets: np.ndarray, verbatim_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points and offsets of the normalised texts.

        Where `verbatim_lengths` is non-zero, that many characters are copied unchanged and no rule is applied.
        """
        data = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        byte_offsets = np.append(_find_character_starts(data), len(data))
        byte_lengths, replacement_starts = self._longest_matches(
            data,
            byte_offsets[:-1],
            np.repeat(byte_offsets[offsets[1:]], np.diff(offsets)),
        )
        char_lengths = np.searchsorted(
            byte_offsets, byte_offsets[:-1] + byte_lengths
        ) - np.arange(len(code_points))
        match_starts = select_leftmost_matches(
            np.where(verbatim_lengths, verbatim_lengths, char_lengths)
        )
        rewrite_starts = match_starts[verbatim_lengths[match_starts] == 0]

        # Express each character's output as a byte range in the concatenation of the input and the replacements.
        source_starts = byte_offsets[:-1].copy()
        sizes = np.diff(byte_offsets)
        sizes[concat_ranges(rewrite_starts, char_lengths[rewrite_starts])] = 0
        replacement_starts = replacement_starts[rewrite_starts]
        source_starts[rewrite_starts] = len(data) + replacement_starts
        sizes[rewrite_starts] = np.maximum(
            self.replacement_ends[
                np.searchsorted(self.replacement_ends, replacement_starts)
            ]
            - replacement_starts,
            1,
        )
        output = np.concatenate([data, self.replacements])[
            concat_ranges(source_starts, sizes)
        ]

        utf32_bytes = (
            output.tobytes()
            .decode(errors="surrogateescape")
            .encode("utf-32-le", "surrogatepass")
        )
        normalised = np.frombuffer(utf32_bytes, np.uint32)
        new_offsets = np.searchsorted(
            _find_character_starts(output), lengths_to_offsets(sizes)[offsets]
        )
        return (
            np.where(normalised == _EPSILON_DECODED, EPSILON, normalised),
            new_offsets,
        )

    def _longest_matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the byte length and replacement offset of the longest match from each start, within its limit."""
        matches = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        states = np.full(len(starts), self.bases[0])
        length = 0
        while len(active):
            next_bytes = data[starts[active] + length]
            units, length = states ^ next_bytes, length + 1
            has_transition = self.labels[units] == next_bytes
            active = active[has_transition]
            units = units[has_transition]
            states = units ^ self.bases[units]
            is_final = self.has_leaf[units]
            matches[0, active[is_final]], matches[1, active[is_final]] = (
                length,
                self.values[states[is_final]],
            )
            in_bounds = starts[active] + length < limits[active]
            active = active[in_bounds]
            states = states[in_bounds]
        return matches


def _find_character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(data & 0xC0 != 0x80)
