"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

from random import Random

import pytest

from shelflake.llm import randomness, secret_scan
from shelflake.llm.randomness import ALPHABETS
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted_by_doc_id

NON_SECRET_STRINGS = [
    "internationalisation",
    "getUserAccountName2024",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/lib/python3/site-packages",
    "state-of-the-art-results-2024",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "MAX_RETRY_COUNT_FOR_UPLOAD",
    "31415926535897932384626",
    "-" * 60,
]


def test_known_pattern_findings_match_brute_force(spark):
    rng = Random(1)
    parts = [
        "password",
        "API_Key",
        "toKen",
        "ſecret",
        "AKIA",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "é😀",
    ]
    parts += ["0a1b2c3d", "XY12ZW34"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices([*parts, parts[-2] * 2], k=25)) for _ in range(1_500)),
    ]
    texts.append("filler text " * 200_000 + "passwd=hunter22")
    expected = list(map(brute_force.known_secrets, texts))
    assert {kind for secrets in expected for kind, _, _ in secrets} == set(
        secret_scan.RULES
    )

    actual = collect_sorted_by_doc_id(secret_scan.scan(documents(spark, texts)))
    assert [
        [tuple(s.values()) for s in row["secrets"] if s["kind"] in secret_scan.RULES]
        for row in actual
    ] == expected


def test_redacts_random_keys_in_any_encoding_but_not_identifiers(spark):
    rng = Random(2)
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ALPHABETS.values()
        for size in (22, 40, 88) * 20
    ]
    texts = [f"é {token} end" for token in [*keys, *NON_SECRET_STRINGS * 20]]
    redacted = [
        row["redacted_text"]
        for row in collect_sorted_by_doc_id(secret_scan.scan(documents(spark, texts)))
    ]
    assert redacted[: len(keys)].count("é [SECRET] end") >= 0.97 * len(keys)
    assert redacted[len(keys) :] == texts[len(keys) :]


@pytest.mark.parametrize(
    "place",
    [
        "https://example.org/services/incoming/notifications/{}",
        "app/api_keys/{}/usage",
        "production_service_key_{}",
    ],
)
def test_redacts_keys_inside_paths_or_after_long_prefixes(spark, place):
    rng = Random(4)
    keys = ["".join(rng.choices(ALPHABETS["base62"], k=24)) for _ in range(200)]
    benign_texts = [place.format(token) for token in NON_SECRET_STRINGS * 20]
    actual = collect_sorted_by_doc_id(
        secret_scan.scan(documents(spark, [*map(place.format, keys), *benign_texts]))
    )
    assert sum(
        key not in row["redacted_text"] for key, row in zip(keys, actual)
    ) >= 0.97 * len(keys)
    assert [row["redacted_text"] for row in actual[len(keys) :]] == benign_texts


def test_borderline_token_is_flagged_among_keys_but_not_among_words_of_similar_length(
    spark,
):
    borderline_token = "thequickbrownfox2024jumps"
    rng = Random(3)
    keys = [
        "".join(rng.choices(ALPHABETS["base62"], k=len(borderline_token)))
        for _ in range(300)
    ]
    words = ["electroencephalographically"] * 300
    longer_words = ["x" * 200] * 3_000

    def detect_secret_kinds(other_texts: list[str]) -> list[str]:
        first_row, *_ = collect_sorted_by_doc_id(
            secret_scan.scan(documents(spark, [borderline_token, *other_texts]))
        )
        return [secret["kind"] for secret in first_row["secrets"]]

    assert (detect_secret_kinds(words), detect_secret_kinds(keys + longer_words)) == (
        [],
        ["random_base36"],
    )


@pytest.mark.parametrize("place", ["é {} end", "production_service_key_{}"])
def test_redacts_keys_of_16_to_19_characters_but_not_words(spark, place):
    rng = Random(5)
    # These keys are fake test data.
    keys = [
        "".join(rng.choices(ALPHABETS["base64"], k=size))
        for size in (16, 17, 18, 19) * 50
    ]
    benign_texts = [
        place.format(word)
        for word in ("responsibilities", "misunderstandings", "telecommunications") * 60
    ]
    actual = collect_sorted_by_doc_id(
        secret_scan.scan(documents(spark, [*map(place.format, keys), *benign_texts]))
    )
    assert sum(
        key not in row["redacted_text"] for key, row in zip(keys, actual)
    ) >= 0.97 * len(keys)
    assert [row["redacted_text"] for row in actual[len(keys) :]] == benign_texts


def test_short_tokens_do_not_affect_fdr_thresholds_of_longer_tokens(spark):
    long_tokens = ["internationalisation", "getUserAccountName2024"]
    baseline_thresholds = secret_scan.compute_fdr_thresholds(
        documents(spark, long_tokens), 0.01
    )
    mixed_thresholds = secret_scan.compute_fdr_thresholds(
        documents(spark, long_tokens + ["responsibilities"] * 300), 0.01
    )
    assert baseline_thresholds.items() < mixed_thresholds.items()


def test_overlapping_findings_are_redacted_once(spark):
    (row,) = secret_scan.scan(
        documents(spark, ["a token=9f86d081884c7d659a2feaa0c55ad015 b"])
    ).collect()
    assert (row.secrets, row.redacted_text) == (
        [("assign", 2, 40), ("hex", 8, 40)],
        "a [SECRET] b",
    )


def test_each_randomness_test_detects_its_target_pattern():
    sequential = list(range(16)) * 2
    alternating = [0, 1] * 16
    assert randomness.symbol_uniformity_p_value("0123456789abcdef" * 2, 16) > 0.5
    assert randomness.symbol_uniformity_p_value("01" * 16, 16) < 1e-6
    assert randomness.serial_correlation_p_value(sequential, 16) < 1e-3
    assert (
        max(randomness.runs(alternating), randomness.runs(sorted(alternating))) < 1e-6
    )
    assert randomness.chi_squared_tail(15.507, 8) == pytest.approx(0.05, abs=1e-3)
