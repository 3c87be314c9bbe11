"""A SentencePiece model as a cascade of weighted finite-state transducers over the tropical semiring.

    text ∘ character map ∘ normaliser ∘ lexicon of pieces ∘ merge order ∘ byte fallback

The encoding is the shortest path through the cascade. For a unigram model, the piece scores alone determine it.
A BPE model instead outputs the result of its greedy merges, which need not be the best-scoring pieces. A sequence
is the BPE encoding if and only if no adjacent pair, encoded in isolation, would merge across its boundary
(Berglund et al., 2024). The merge-order acceptor checks this, using the previous piece as its state. All automata
are vectorised to process many inputs at once.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np

from shelflake.llm.arrays import (
    GOLDEN_RATIO_64,
    select_leftmost_matches,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    find_run_starts,
    segment_sums,
    unpacked,
)
from shelflake.llm.character_map import EPSILON, CharacterMap
from shelflake.llm.piece_model import (
    BYTE,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)

_TABLE_BITS = 20
# Reserved lexicon input symbols: end of segment, and any out-of-vocabulary character.
_BOUNDARY, _FOREIGN = 0, 1
# A vectorised step per character pays off while more than this many segments remain, and is cheap up to this depth.
_FEW_SEGMENTS, _SHALLOW_DEPTH = 8, 256
# Unigram score for each byte of a user-defined piece after the first.
_USER_PIECE_BONUS = 0.1


class Normaliser:
    """Sequential transducer that replaces spaces with `SPACE_SYMBOL`, adds the dummy prefix and collapses spaces."""

    _START, _WORD, _GAP = range(3)

    def __init__(self, model: PieceModel):
        start = self._START
        word = self._WORD
        gap = self._GAP
        prefix = int(model.adds_dummy_prefix)
        # One row per state, with arcs for a character, a space and `EPSILON`: (next state, markers emitted, chars copied).
        arcs = [
            [(word, prefix, 1), (word, prefix, 1), (word, prefix, 0)],
            [(word, 0, 1), (word, 0, 1), (word, 0, 0)],
        ]
        if model.squeezes_spaces:
            arcs = [
                [(word, prefix, 1), (start, 0, 0), (start, 0, 0)],
                [(word, 0, 1), (gap, 0, 0), (word, 0, 0)],
                [(word, 1, 1), (gap, 0, 0), (gap, 0, 0)],
            ]
        self.next_state, self.marks, self.copies = (
            np.array(arcs, np.uint8).reshape(-1, 3).T.copy()
        )

    def apply(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Normalise each text. States are set speculatively, then corrections propagate forward until convergence."""
        is_space = code_points == ord(" ")
        symbols = is_space + 2 * (code_points == EPSILON).view(np.uint8)
        states = np.append(
            np.uint8(self._START), self.next_state.take(3 * self._WORD + symbols)
        )
        states[offsets] = self._START
        is_text_start = states == self._START
        changed = np.flatnonzero(states[:-1] != self._WORD)
        while len(changed):
            next_states = self.next_state[3 * states[changed] + symbols[changed]]
            needs_update = (states[changed + 1] != next_states) & ~is_text_start[
                changed + 1
            ]
            changed = changed[needs_update] + 1
            states[changed] = next_states[needs_update]

        arcs = 3 * states[:-1] + symbols
        emits_marker = self.marks.take(arcs).view(bool)
        copies_char = self.copies.take(arcs).view(bool)
        marker_indices = np.flatnonzero(emits_marker)
        dropped_indices = np.flatnonzero(~copies_char)
        copied_chars = np.where(is_space, ord(SPACE_SYMBOL), code_points)[copies_char]
        output = np.insert(
            copied_chars,
            marker_indices - np.searchsorted(dropped_indices, marker_indices),
            ord(SPACE_SYMBOL),
        )
        return output, offsets + np.searchsorted(
            marker_indices, offsets
        ) - np.searchsorted(dropped_indices, offsets)


class Lexicon:
    """Kleene closure of a trie that maps each piece's characters to its id.

    Any single character that is not a piece maps to `unknown`, so every input has a path. A state's arcs are
    stored at `bases[state] + symbol` in one shared table, which also records each arc's source state.
    """

    def __init__(self, ids: dict[str, int], unknown: int):
        alphabet = {
            char: symbol
            for symbol, char in enumerate(dict.fromkeys("".join(ids)), _FOREIGN + 1)
        }
        self.symbols = np.full(max(map(ord, alphabet)) + 2, _FOREIGN, np.int32)
        self.symbols[list(map(ord, alphabet))] = list(alphabet.values())

        # The state reached after a single character has the same id as that character's symbol.
        transitions = [
            {symbol: symbol for symbol in range(_FOREIGN, len(alphabet) + 2)}
        ]
        transitions += [{} for _ in transitions[0]]
        outputs = dict.fromkeys(transitions[0], unknown)
        for piece, piece_id in ids.items():
            state = 0
            for char in piece:
                state = transitions[state].setdefault(alphabet[char], len(transitions))
                if state == len(transitions):
                    transitions.append({})
            outputs[state] = piece_id

        min_symbols, max_symbols = (
            np.array([agg(arcs, default=0) for arcs in transitions])
            for agg in (min, max)
        )
        row_offsets = lengths_to_offsets(max_symbols - min_symbols + 1)
        self.bases = row_offsets[:-1] - min_symbols
        source, symbol, target = np.array(
            [(s, *arc) for s, arcs in enumerate(transitions) for arc in arcs.items()]
        ).T
        self.sources, self.targets = np.full((2, row_offsets[-1]), -1, np.int32)
        (
            self.sources[self.bases[source] + symbol],
            self.targets[self.bases[source] + symbol],
        ) = (source, target)
        self.outputs = np.array(
            [outputs.get(state, -1) for state in range(len(transitions))], np.int32
        )

    def input_symbols(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Map code points to input symbols, appending a boundary symbol to each text."""
        return np.insert(
            self.symbols.take(code_points, mode="clip"), offsets[1:], _BOUNDARY
        )

    def compose(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the lattice for boundary-terminated inputs. Return each arc's start, end and piece, shortest first."""
        starts = np.flatnonzero(symbols != _BOUNDARY)
        states, length, arcs = symbols[starts], 1, []
        while True:
            pieces = self.outputs.take(states)
            accepting = np.flatnonzero(pieces >= 0)
            arcs.append(
                (starts[accepting], starts[accepting] + length, pieces[accepting])
            )
            slots = self.bases.take(states) + symbols[starts + length]
            active = np.flatnonzero(self.sources.take(slots, mode="clip") == states)
            if not len(active):
                return tuple(map(np.concatenate, zip(*arcs)))
            starts = starts[active]
            states = self.targets[slots[active]]
            length = length + 1


class UserDefinedPieces:
    """Matcher for user-defined pieces such as `<mask>`, which normalisation rules skip and BPE never splits."""

    def __init__(self, model: PieceModel):
        self.ids = model.ids_of(USER_DEFINED)
        self.lexicon = Lexicon(self.ids, unknown=-1) if self.ids else None

    def longest(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the length and id of the longest user-defined piece starting at each position, or zeros if none."""
        if not self.lexicon:
            return np.zeros((2, len(code_points)), np.int32)
        symbols = self.lexicon.input_symbols(code_points, offsets)
        starts, ends, pieces = self.lexicon.compose(symbols)
        matches = np.zeros((2, len(symbols)), np.int32)
        np.maximum.at(matches[0], starts, ends - starts)
        is_longest = matches[0, starts] == ends - starts
        matches[1, starts[is_longest]] = pieces[is_longest]
        return matches[:, symbols != _BOUNDARY]


class MergeOrderAcceptor:
    """Acceptor that allows one piece to follow another only if BPE would not merge across their boundary.

    Almost every pair of pieces has an arc, so arcs are computed lazily and cached.
    """

    def __init__(self, model: PieceModel):
        ids = model.ids_of(NORMAL)
        self.size = len(model.pieces)
        scores = {piece: model.scores[piece_id] for piece, piece_id in ids.items()}
        # For each piece and merge step: the score of the next merge, and the first and last symbols at that step.
        table_shape = (self.size, max(map(len, ids)))
        self.next_score = np.full(table_shape, -np.inf, np.float32)
        self.first, self.last = np.full(
            (2, *table_shape), model.kinds.index(UNKNOWN), np.int32
        )
        self.reachable: dict[str, int] = {}
        merges = {self.size**2: -np.inf}
        for piece, piece_id in ids.items():
            if not ids.keys() >= set(piece):
                continue
            parts = list(piece)
            for step in range(len(piece)):
                self.first[piece_id, step], self.last[piece_id, step] = (
                    ids[parts[0]],
                    ids[parts[-1]],
                )
                pair_scores = [
                    scores.get(left + right, -np.inf) for left, right in pairwise(parts)
                ]
                if (best_score := max(pair_scores, default=-np.inf)) == -np.inf:
                    break
                index = pair_scores.index(best_score)
                self.next_score[piece_id, step] = merges[
                    ids[parts[index]] * self.size + ids[parts[index + 1]]
                ] = best_score
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            if len(parts) == 1:
                self.reachable[piece] = piece_id
        self.merge_pairs, self.merge_scores = map(
            np.array, zip(*sorted(merges.items()))
        )
        self._remembered = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each `right` piece may follow its `left` piece (arc weight 0 rather than infinity)."""
        if self._remembered is None:
            self._remembered = np.full(2**_TABLE_BITS, -1)
        pair_keys = left * self.size + right
        slots = _hash_to_slots(pair_keys)
        entries = self._remembered[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            self._remembered[slots[misses]] = entries[misses] = 2 * pair_keys[
                misses
            ] + self._stay_apart(left[misses], right[misses])
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that no merge crosses the boundary by replaying both pieces' merges, best score then leftmost first."""
        is_unmerged = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(active):
            left_index = (left[active], left_step[active])
            right_index = (right[active], right_step[active])
            left_score = self.next_score[left_index]
            right_score = self.next_score[right_index]
            pair_keys = (
                self.last[left_index].astype(np.int64) * self.size
                + self.first[right_index]
            )
            merge_index = np.searchsorted(self.merge_pairs, pair_keys)
            boundary_score = np.where(
                self.merge_pairs[merge_index] == pair_keys,
                self.merge_scores[merge_index],
                -np.inf,
            )
            is_unmerged[active] = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            left_step[active] += left_score >= right_score
            right_step[active] += left_score < right_score
            active = active[
                is_unmerged[active] & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return is_unmerged


class Encoder:
    """The full transducer cascade. Its size depends only on the vocabulary."""

    def __init__(self, model: PieceModel):
        self.unknown = model.kinds.index(UNKNOWN)
        self.character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self.normaliser = Normaliser(model)
        self.merge_order = MergeOrderAcceptor(model) if model.is_bpe else None
        self.user_pieces = UserDefinedPieces(model)
        ids = (
            self.merge_order.reachable
            if model.is_bpe
            else model.ids_of(NORMAL) | self.user_pieces.ids
        )
        self.lexicon = Lexicon(ids, self.unknown)
        self.lengths = np.array(list(map(len, model.pieces)))
        self.weights = -np.array(model.scores)
        for piece, piece_id in self.user_pieces.ids.items():
            self.weights[piece_id] = -_USER_PIECE_BONUS * (len(piece.encode()) - 1)
        # Byte fallback consumes one character and costs more than any piece.
        self.lengths[self.unknown], self.weights[self.unknown] = (
            1,
            self.weights.max() + 10,
        )
        byte_ids = model.ids_of(BYTE)
        self.byte_ids = np.array(
            [byte_ids[f"<0x{byte:02X}>"] for byte in range(len(byte_ids))], np.int32
        )
        char_bigrams = np.array(
            [
                (ord(left), ord(right))
                for piece in ids
                for left, right in pairwise(piece)
            ],
            np.int64,
        )
        self.may_join = np.zeros(2**_TABLE_BITS, bool)
        self.may_join[_hash_pairs_to_slots(*char_bigrams.reshape(-1, 2).T)] = True

    def encode(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts given as code points, returning the piece ids and per-text offsets.

        Two characters that are never adjacent in any piece always have a token boundary between them. Texts are
        split at these positions and the segments are deduplicated before the shortest-path search.
        """
        if self.character_map:
            protected_lengths, _ = self.user_pieces.longest(code_points, offsets)
            code_points, offsets = self.character_map.apply(
                code_points, offsets, protected_lengths
            )
        code_points, offsets = self.normaliser.apply(code_points, offsets)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self.may_join[
            _hash_pairs_to_slots(code_points[:-1], code_points[1:])
        ]
        starts, lengths, user_piece_ids = self._whole_pieces(code_points, offsets)
        is_boundary[concat_ranges(starts, lengths)] = False
        is_boundary[np.concatenate([offsets, starts, starts + lengths])] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pack_binary(code_points, boundaries).dictionary_encode()
        ids, id_offsets = self._shortest_paths(
            *unpacked(segments.dictionary, np.uint32)
        )

        # A segment that is a user-defined piece is encoded as that single id.
        segment_indices = segments.indices.to_numpy().copy()
        segment_indices[np.searchsorted(boundaries, starts)] = len(
            segments.dictionary
        ) + np.arange(len(starts))
        ids, id_offsets = np.append(ids, user_piece_ids), np.append(
            id_offsets, len(ids) + 1 + np.arange(len(starts))
        )
        counts = np.diff(id_offsets)[segment_indices]
        encoded = (
            ids[concat_ranges(id_offsets[segment_indices], counts)],
            lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)],
        )
        return (
            encoded if len(self.byte_ids) else self._with_unknown_runs_merged(*encoded)
        )

    def _whole_pieces(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and id of each user-defined piece BPE matches. Unigram scores them in the lattice."""
        if not (self.merge_order and self.user_pieces.ids):
            return tuple(np.zeros((3, 0), np.int32))
        lengths, pieces = self.user_pieces.longest(code_points, offsets)
        starts = select_leftmost_matches(lengths)
        return starts, lengths[starts], pieces[starts]

    def _shortest_paths(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run Viterbi search: relax lattice arcs in order of end position, then backtrack from each segment's end.

        One path per node is enough because the merge-order acceptor allows exactly one sequence for every prefix.
        """
        symbols = self.lexicon.input_symbols(code_points, offsets)
        node_offsets = offsets + np.arange(len(offsets))
        depths = concat_ranges(
            np.zeros(len(node_offsets) - 1, np.int64), np.diff(node_offsets)
        )
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        starts, ends, pieces = self.lexicon.compose(symbols)
        arc_order = np.argsort(depths[ends], kind="stable")
        max_vectorised_depth = np.sort(np.diff(offsets))[:-_FEW_SEGMENTS].max(
            initial=_SHALLOW_DEPTH
        )
        arc_order, deep_arcs = np.split(
            arc_order, [np.count_nonzero(depths[ends] <= max_vectorised_depth)]
        )

        distances = np.where(depths == 0, 0, np.inf)
        best_pieces = np.full(len(symbols), self.unknown)
        for arcs in np.split(arc_order, find_run_starts(depths[ends][arc_order])[1:]):
            if self.merge_order:
                arcs = arcs.compress(
                    self.merge_order.allows(best_pieces[starts[arcs]], pieces[arcs])
                )
            end, piece = ends[arcs], pieces[arcs]
            path_cost = distances[starts[arcs]] + self.weights[piece]
            np.minimum.at(distances, end, path_cost)
            is_best = path_cost == distances[end]
            best_pieces[end[is_best]] = piece[is_best]
        self._relax_singly(
            starts[deep_arcs],
            ends[deep_arcs],
            pieces[deep_arcs],
            distances.data,
            best_pieces.data,
        )

        on_path = np.zeros(len(symbols), bool)
        node = node_offsets[1:] - 1
        while len(node):
            on_path[node] = True
            node = node - self.lengths[best_pieces[node]]
            node = node[depths[node] > 0]
        path = np.flatnonzero(on_path)
        ids, counts = self._with_bytes(
            best_pieces[path], np.insert(code_points, offsets[:-1], 0)[path]
        )
        return ids, lengths_to_offsets(
            segment_sums(counts, np.searchsorted(path, node_offsets))
        )

    def _relax_singly(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        distances: memoryview,
        best_pieces: memoryview,
    ) -> None:
        """Relax arcs one at a time. This is the scalar fallback for the tails of the few longest segments."""
        weights = self.weights.data

        @lru_cache(maxsize=2**16)
        def is_allowed(left: int, right: int) -> bool:
            return (
                not self.merge_order
                or self.merge_order.allows(np.array([left]), np.array([right])).item()
            )

        for start, end, piece in zip(starts.data, ends.data, pieces.data):
            path_cost = distances[start] + weights[piece]
            if path_cost <= distances[end] and is_allowed(best_pieces[start], piece):
                distances[end], best_pieces[end] = path_cost, piece

    def _with_unknown_runs_merged(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse each run of unknown ids into a single id, for models without byte fallback."""
        is_known = np.append(ids != self.unknown, True)
        keep_mask = is_known | np.roll(is_known, 1)
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]

    def _with_bytes(
        self, pieces: np.ndarray, last_code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand unknown characters to UTF-8 byte ids if the model has them. Return the ids and the count per piece."""
        counts = np.ones(len(pieces), np.int64)
        if not len(self.byte_ids):
            return pieces.astype(np.int32), counts
        is_unknown = pieces == self.unknown
        unknown_code_points = last_code_points[is_unknown]
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_code_points, "right"
        )
        ids = np.repeat(pieces, counts).astype(np.int32)
        ids[ids == self.unknown] = self.byte_ids[
            list(unknown_code_points.tobytes().decode("utf-32-le").encode())
        ]
        return ids, counts


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _TABLE_BITS)).view(
        np.int64
    )


def _hash_pairs_to_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _hash_to_slots(left.astype(np.int64) << 21 | right)
