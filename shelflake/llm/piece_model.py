"""Parser for SentencePiece model files, which are serialised as Protocol Buffers messages."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece types, model types and the whitespace marker, as defined by the SentencePiece format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
SPACE_SYMBOL = "▁"

# Protobuf field numbers, one line per message: model, piece, trainer spec and normaliser spec.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_KIND, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


class UnsupportedModelError(ValueError):
    """Raised when a model uses a feature that cannot be compiled and would produce incorrect encodings."""


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, ordered by piece id, and its normaliser settings."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    is_bpe: bool
    adds_dummy_prefix: bool
    squeezes_spaces: bool
    character_map: bytes

    @classmethod
    def parse(cls, model_bytes: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Byte fallback, user-defined pieces and normalisation rules are supported."""
        fields = list(_fields(model_bytes))
        trainer, normaliser, denormaliser = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        texts = tuple(piece[_TEXT].decode() for piece in pieces)
        kinds = tuple(piece.get(_KIND, NORMAL) for piece in pieces)
        unsupported_features = {
            "a kind other than unigram or BPE": trainer.get(_MODEL_KIND, UNIGRAM)
            not in (UNIGRAM, BPE),
            "pieces for only some bytes": kinds.count(BYTE) not in (0, 256),
            "a character map for decoding": denormaliser.get(_CHARACTER_MAP),
            "unused pieces": UNUSED in kinds,
            "an unmarked space in a piece": any(" " in text for text in texts),
            "unmarked or trailing spaces": trainer.get(_SPACE_AS_SUFFIX)
            or not normaliser.get(_ESCAPE_SPACES, 1),
        }
        if reasons := [
            reason for reason, applies in unsupported_features.items() if applies
        ]:
            raise UnsupportedModelError(
                f"Cannot compile a SentencePiece model with {' and '.join(reasons)}."
            )
        return cls(
            texts,
            tuple(
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ),
            kinds,
            is_bpe=trainer.get(_MODEL_KIND) == BPE,
            adds_dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, 1)),
            squeezes_spaces=bool(normaliser.get(_SQUEEZE_SPACES, 1)),
            character_map=normaliser.get(_CHARACTER_MAP, b""),
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a piece-to-id mapping for all pieces of the given type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs. Varints are decoded to integers; other values are left as raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] > 127:
        value = value | (message[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
