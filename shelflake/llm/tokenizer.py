"""Encode text as SentencePiece token ids and decode it again.

The model is compiled once into transducers (see `transducer`) and broadcast. Texts are encoded in blocks within
their partitions, without a shuffle. The ids match those of the SentencePiece library, except that ties between
equally scored paths of a unigram model may be broken differently.
"""

import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelflake.llm.arrays import to_code_points, lengths_to_offsets, decode_utf8
from shelflake.llm.documents import text_bytes, with_struct_fields
from shelflake.llm.piece_model import BYTE, CONTROL, SPACE_SYMBOL, UNKNOWN, PieceModel
from shelflake.llm.tasks import apply_block_udf, broadcast_model
from shelflake.llm.transducer import Encoder

DEFAULT_MODEL = "piece_bpe_32k.model"
# Larger blocks contain more repeated words, and each distinct word is encoded only once per block.
_BLOCK_BYTES = 2**20
_UNKNOWN_SURFACE = " ⁇ "


class Decoder:
    """Inverse of the encoder cascade: maps each id to its bytes and strips the dummy prefix from the first token."""

    def __init__(self, model: PieceModel):
        self.unknown = model.kinds.index(UNKNOWN)
        self.is_control = np.array(model.kinds) == CONTROL
        dummy_prefix = (
            SPACE_SYMBOL if model.adds_dummy_prefix or model.squeezes_spaces else ""
        )
        unprefixed_pieces = [piece.removeprefix(dummy_prefix) for piece in model.pieces]
        self.surfaces = pa.array(
            map(
                _piece_to_surface, [*model.pieces, *unprefixed_pieces], 2 * model.kinds
            ),
            pa.binary(),
        )

    def decode(self, token_ids: pa.Array) -> list[str]:
        """Decode each list of token ids to a string."""
        vocab_size = len(self.is_control)
        ids = token_ids.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.unknown)
        non_control_indices = np.flatnonzero(~self.is_control[ids])
        ids = ids[non_control_indices]
        offsets = np.searchsorted(
            non_control_indices,
            lengths_to_offsets(token_ids.value_lengths().fill_null(0)),
        )
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.surfaces.take(ids)), b""
        )
        return [_decode_with_replacement(text) for text in texts.to_pylist()]


def encode(
    docs: DataFrame, model_path: str | None = None, verify: bool = False
) -> DataFrame:
    """Tokenise each text and add `token_ids` and `n_tokens`, without BOS or EOS tokens.

    `model_path` is a local file on the driver and defaults to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory.
    If `verify` is set, the ids are decoded again and `round_trip` reports whether the result equals the input.
    It is false when normalisation is lossy, for example when the text contains a literal `SPACE_SYMBOL`.

    Null and empty texts produce no tokens. Rows are encoded independently, so document ids may be null or
    duplicated. Existing columns with the output names are overwritten. Long texts are never truncated, and an
    empty input returns an empty DataFrame.
    """
    model_broadcast = broadcast_model(
        docs.sparkSession, _compile_model(_read_model_file(model_path))
    )

    def encode_block(block: pa.Array) -> list:
        (encoder, decoder), texts = model_broadcast.value, decode_utf8(block)
        ids, offsets = encoder.encode(*to_code_points(texts))
        results = [pa.ListArray.from_arrays(offsets, ids), np.diff(offsets)]
        if verify:
            results.append(
                [
                    decoded == text
                    for decoded, text in zip(decoder.decode(results[0]), texts)
                ]
            )
        return results

    result_ddl = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_struct_fields(
        docs,
        apply_block_udf(encode_block, result_ddl, text_bytes(), limit=_BLOCK_BYTES),
    )


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode the `token_ids` column into `decoded_text`, overwriting any existing column of that name.

    A null or empty list decodes to an empty string, and BOS and EOS tokens are skipped. Null and out-of-vocabulary
    ids decode as the unknown piece, and each invalid UTF-8 byte becomes a replacement character.
    """
    decoder_broadcast = broadcast_model(
        df.sparkSession, _compile_model(_read_model_file(model_path))[1]
    )
    token_ids = col("token_ids").cast("array<long>")
    return with_struct_fields(
        df,
        apply_block_udf(
            lambda block: [decoder_broadcast.value.decode(block)],
            "decoded_text string",
            token_ids,
        ),
    )


def _read_model_file(model_path: str | None) -> bytes:
    return Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()


@lru_cache(maxsize=2)
def _compile_model(model_file: bytes) -> tuple[Encoder, Decoder]:
    model = PieceModel.parse(model_file)
    return Encoder(model), Decoder(model)


def _piece_to_surface(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
    return (
        _UNKNOWN_SURFACE.encode()
        if kind == UNKNOWN
        else piece.replace(SPACE_SYMBOL, " ").encode()
    )


def _decode_with_replacement(text: bytes) -> str:
    """Decode UTF-8 with one replacement character per invalid byte; `errors="replace"` would merge some of them."""
    try:
        return text.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", text.decode(errors="surrogateescape"))
