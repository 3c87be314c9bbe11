"""Test the transducers against the SentencePiece library, and encode/decode round trips in Spark."""

import os
import struct
from pathlib import Path
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from shelflake.llm import tokenizer
from shelflake.llm.arrays import to_code_points
from shelflake.llm.piece_model import (
    BPE,
    BYTE,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    PieceModel,
    UnsupportedModelError,
)
from shelflake.llm.transducer import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    collect_sorted_by_doc_id,
    generate_text,
)
from tests.rows import frame


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], tokenizer.DEFAULT_MODEL))
    )


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited Protocol Buffers field, writing the length as a varint."""
    *low_groups, high_group = [
        len(payload) >> shift & 127
        for shift in range(0, len(payload).bit_length() or 1, 7)
    ]
    return (
        bytes([8 * field_number + 2, *(128 + bits for bits in low_groups), high_group])
        + payload
    )


def encode_piece(text: str, score: float, piece_type: int) -> bytes:
    return encode_protobuf_field(
        1,
        encode_protobuf_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
    )


def build_model_proto(
    scores: dict[str, float],
    model_type: int,
    add_dummy_prefix: bool,
    remove_extra_whitespaces: bool,
    rule_name: str = "",
    byte_fallback: bool = True,
) -> bytes:
    """A model with made-up pieces, written field by field. `rules` names one of the library's character maps."""
    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(
            encode_piece(f"<0x{byte:02X}>", 0, BYTE)
            for byte in range(256 * byte_fallback)
        ),
    ]
    pieces += [encode_piece(text, score, NORMAL) for text, score in scores.items()]
    trainer_spec = encode_protobuf_field(
        2, bytes([0x18, model_type, 0x98, 0x02, byte_fallback])
    )
    character_map = (
        SentencePieceNormalizer(rule_name=rule_name).serialized_model_proto()
        if rule_name
        else b""
    )
    return b"".join(
        [
            *pieces,
            trainer_spec,
            character_map,
            encode_protobuf_field(
                3,
                bytes(
                    [0x18, add_dummy_prefix, 0x20, remove_extra_whitespaces, 0x28, 1]
                ),
            ),
        ]
    )


def assert_encoding_matches_library(model_proto: bytes, texts: list[str]) -> None:
    model = PieceModel.parse(model_proto)
    library = SentencePieceProcessor(model_proto=model_proto)
    ids, offsets = Encoder(model).encode(*to_code_points(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    expected = library.encode(texts)
    # Ignore order for unigram models: segmentations with the same pieces in a different order have equal scores.
    assert (
        actual == expected
        if model.is_bpe
        else list(map(sorted, actual)) == list(map(sorted, expected))
    )


def generate_piece_scores(rng: Random) -> dict[str, float]:
    pieces = [
        *"ab▁",
        *("".join(rng.choices("ab▁", k=rng.randint(2, 5))) for _ in range(120)),
    ]
    return {piece: -rng.randrange(1, 2**16) / 2**12 for piece in pieces}


def test_token_ids_match_sentencepiece_and_round_trip(spark, library):
    rng = Random(1)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, library.vocab_size())
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 200, language) for language in SYLLABLES),
        *("".join(rng.choices(pieces, k=30)) for _ in range(1_500)),
        *(
            "".join(
                rng.choices(rng.choice(["ab", " .\r\n", "-=_ ", "𝔘ꙮ\x7fé t"]), k=60)
            )
            for _ in range(500)
        ),
        *(f"{' ' * count}x{' ' * count}" for count in range(40)),
        "<s> is text, and so are </s>, <unk> and <0x41>",
        "a" * 3_000,
        generate_text(rng, 300_000),
    ]
    actual = collect_sorted_by_doc_id(
        tokenizer.decode(tokenizer.encode(documents(spark, texts), verify=True))
    )
    assert [row["token_ids"] for row in actual] == [
        library.encode(text or "") for text in texts
    ]
    assert [row["decoded_text"] for row in actual] == [text or "" for text in texts]
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in actual
    )


def test_text_with_whitespace_marker_fails_round_trip_check(spark, library):
    (row,) = tokenizer.encode(documents(spark, ["a▁b"]), verify=True).collect()
    assert (row.token_ids, row.round_trip) == (library.encode("a▁b"), False)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = Random(2)
    sequences = [
        [1, *library.encode("two words"), 2],
        *(rng.choices(range(400), k=8) for _ in range(300)),
    ]
    rows = [
        {"doc_id": n, "token_ids": ids}
        for n, ids in enumerate([*sequences, None, [], [None, -1, 99_999]])
    ]
    actual = collect_sorted_by_doc_id(
        tokenizer.decode(frame(spark, rows, "doc_id long, token_ids array<int>"))
    )
    assert [row["decoded_text"] for row in actual] == [
        *map(library.decode, sequences),
        "",
        "",
        " ⁇ " * 3,
    ]


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    ("prefix", "squeeze"), [(True, True), (False, True), (False, False)]
)
def test_encoding_matches_sentencepiece_across_model_types_and_normalisers(
    kind, prefix, squeeze
):
    rng = Random(3)
    model_proto = build_model_proto(generate_piece_scores(rng), kind, prefix, squeeze)
    texts = [
        "",
        "   ",
        *("".join(rng.choices("aabb  é", k=rng.randrange(25))) for _ in range(500)),
    ]
    assert_encoding_matches_library(
        model_proto, [*texts, "".join(rng.choices("ab", k=600))]
    )


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nmt_nfkc_cf", "nfkc"])
@pytest.mark.parametrize(
    ("prefix", "squeeze"), [(True, True), (True, False), (False, True)]
)
def test_character_map_normalisation_matches_sentencepiece(rules, prefix, squeeze):
    rng = Random(4)
    model_proto = build_model_proto(
        generate_piece_scores(rng), BPE, prefix, squeeze, rules
    )
    # Characters that normalisation folds, expands, deletes, replaces with spaces or composes with their neighbours.
    edge_case_chars = (
        "abA  ａﬁ½㍿¨😀\x00\x01\t\n\u00a0\u200b\u0301\u0302\u0323\u1100\u1161\u11a8ｶﾞ"
    )
    texts = [
        "a",
        "\u0301",
        *(
            "".join(rng.choices(edge_case_chars, k=rng.randrange(12)))
            for _ in range(3_000)
        ),
    ]
    texts += [
        "".join(map(chr, range(start, start + 64))) for start in range(0, 0xD800, 64)
    ]
    for batch in (texts, [""], ["\x01"]):
        assert_encoding_matches_library(model_proto, batch)


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_consecutive_unknown_characters_encode_to_one_id_without_byte_fallback(kind):
    rng = Random(5)
    model_proto = build_model_proto(
        generate_piece_scores(rng), kind, False, True, byte_fallback=False
    )
    texts = [
        "é",
        "",
        "éñ",
        *("".join(rng.choices("ab éñ", k=rng.randrange(15))) for _ in range(500)),
    ]
    assert_encoding_matches_library(model_proto, texts)


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize("rules", ["", "nmt_nfkc_cf"])
@pytest.mark.parametrize(("squeeze", "byte_fallback"), [(True, False), (False, True)])
def test_user_defined_piece_encoding_matches_sentencepiece(
    kind, rules, squeeze, byte_fallback
):
    rng = Random(8)
    # These overlap each other, normal pieces and text the rules would normalise. Competing pieces of equal length would tie.
    user_pieces = ["<A>", "<A>b", "><", "ba", "▁▁", "\n", "\n\n", "ﬁ", "\u0301b"]
    scores = {
        text: score
        for text, score in generate_piece_scores(rng).items()
        if text not in user_pieces
    }
    model_proto = build_model_proto(scores, kind, True, squeeze, rules, byte_fallback)
    model_proto += b"".join(encode_piece(text, 0, USER_DEFINED) for text in user_pieces)
    parts = [*"aabb  <A>\nﬁé\u0301", "<A>"]
    texts = [
        "<A",
        ">",
        *("".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(2_000)),
    ]
    for batch in (texts, [""], ["<A>"]):
        assert_encoding_matches_library(model_proto, batch)


def test_user_defined_piece_encodes_to_one_id_and_is_not_case_folded(spark, tmp_path):
    path = tmp_path / "masking.model"
    model_proto = build_model_proto(
        {"a": -1}, BPE, False, True, "nmt_nfkc_cf", byte_fallback=False
    )
    path.write_bytes(model_proto + encode_piece("<MASK>", 0, USER_DEFINED))
    (row,) = tokenizer.encode(
        documents(spark, ["a<MASK>a"]), str(path), verify=True
    ).collect()
    assert (row.token_ids, row.round_trip) == ([1, 2, 1], True)


def test_decode_returns_normalised_text(spark, tmp_path):
    path = tmp_path / "folding.model"
    path.write_bytes(
        build_model_proto(
            generate_piece_scores(Random(6)),
            UNIGRAM,
            True,
            True,
            "nmt_nfkc_cf",
            byte_fallback=False,
        )
    )
    encoded_df = tokenizer.encode(
        documents(spark, ["ab ba", " Ａb\tBA ", "a??b", None]), str(path), verify=True
    )
    actual = [
        (row["decoded_text"], row["round_trip"])
        for row in collect_sorted_by_doc_id(tokenizer.decode(encoded_df, str(path)))
    ]
    assert actual == [("ab ba", True), ("ab ba", False), ("a ⁇ b", False), ("", True)]


def test_encoding_long_runs_without_word_boundaries_matches_sentencepiece(library):
    rng = Random(7)
    texts = [
        "a" * 200_001,
        " " * 50_000,
        "=-" * 20_000,
        "".join(rng.choices("act", k=100_000)),
        generate_text(rng, 50),
    ]
    assert_encoding_matches_library(library.serialized_model_proto(), texts)


def test_rejects_model_with_denormaliser_character_map():
    with pytest.raises(UnsupportedModelError, match="character map"):
        PieceModel.parse(
            build_model_proto({"a": -1}, BPE, True, True)
            + encode_protobuf_field(5, encode_protobuf_field(2, b"rules"))
        )


@pytest.mark.parametrize(
    ("text", "kind", "reason"),
    [("b", UNUSED, "unused"), ("a  b", USER_DEFINED, "space")],
)
def test_rejects_model_with_unsupported_piece(text, kind, reason):
    with pytest.raises(UnsupportedModelError, match=reason):
        PieceModel.parse(
            build_model_proto({"a": -1}, BPE, True, True) + encode_piece(text, 0, kind)
        )
