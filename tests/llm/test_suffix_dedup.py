"""Test deep-shallow suffix sorting against the built-in sort, and byte-level deduplication against brute force."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelflake.llm import passages, suffix_dedup
from shelflake.llm.deep_shallow import sort_suffixes
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_doc_id,
    pairs,
    generate_overlapping_texts,
    generate_text,
)


@pytest.mark.parametrize("depth", [8, 11, 37, 100])
@pytest.mark.parametrize("alphabet", ["a", "ab", "a\x00é😀 z"])
def test_suffix_order_matches_stable_sort(depth, alphabet):
    rng = Random(depth)
    data = "".join(
        generate_overlapping_texts(
            rng, 40, [rng.choices(alphabet, k=size) for size in (40, 300)], ""
        )
    ).encode()
    positions = np.arange(len(data) - depth + 1)
    group_ids = positions // 3_000
    suffix_array, distinct_ranks = sort_suffixes(
        np.frombuffer(data, np.uint8), positions, depth, group_ids
    )

    keys = sorted(
        (group_ids[position], data[position : position + depth], position)
        for position in positions
    )
    assert suffix_array.tolist() == [position for _, _, position in keys]
    assert distinct_ranks.tolist() == [
        rank
        for rank, key in enumerate(keys)
        if not rank or key[:2] != keys[rank - 1][:2]
    ]


def assert_matches_brute_force(spark, texts: list, width: int) -> None:
    expected = brute_force.find_repeated_bytes(texts, width)
    actual = collect_sorted_by_doc_id(
        suffix_dedup.remove_repeated_bytes(documents(spark, texts), width)
    )
    assert any(expected) and [pairs(row["removed_spans"]) for row in actual] == list(
        map(brute_force.spans_of, expected)
    )
    for row, text, removed in zip(actual, texts, expected):
        data = (text or "").encode()
        assert (row["n_bytes"], row["n_removed"]) == (len(data), len(removed))
        assert row["kept_bytes"] == bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )
        assert row["clean_text"].replace("�", "") == row["kept_bytes"].decode(
            errors="ignore"
        )


def test_removes_100_byte_substrings_after_first_occurrence(spark):
    rng = Random(1)
    passage = generate_text(rng, 40)[:100]
    long_text = generate_text(rng, 30_000)
    boundary_cases = [
        passage[:60],
        passage[60:],
        passage,
        passage[1:],
        f"<{passage}>",
        f"{long_text[:99]}é",
        f"{long_text[:99]}è",
    ]
    repetitive_texts = [
        "a" * 100,
        "b" * 101,
        "xyz" * 30_000,
        generate_text(rng, 30) * 2,
    ]
    overlapping_texts = generate_overlapping_texts(
        rng,
        150,
        [generate_text(rng, 90, language) for language in ("en", "fr", "ru")],
        "",
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_cases,
        *repetitive_texts,
        long_text,
        long_text[32_000:70_000],
        *overlapping_texts,
        *[overlapping_texts[0]] * 80,
    ]
    assert_matches_brute_force(spark, texts, 100)


def test_handles_bucket_skew_from_line_shared_across_documents(spark, monkeypatch):
    monkeypatch.setattr(passages, "CROWDED_WINDOWS", 8)
    rng = Random(2)
    texts = [
        f"{generate_text(rng, 3)}All rights reserved{generate_text(rng, 3)}"
        for _ in range(400)
    ]
    assert_matches_brute_force(
        spark, [*texts, *("ha " * rng.randint(5, 90) for _ in range(60))], 24
    )


def test_heavily_duplicated_row_is_searched_once(spark):
    text = generate_text(Random(3), 60)
    docs = documents(spark, [text[:120], text, text[-110:]])
    duplicated_df = docs.union(spark.range(20_000).select(lit(1), lit(text)))
    assert passages._prepare_texts_for_sharding(duplicated_df)[0].count() == 3
    counts_df = (
        suffix_dedup.remove_repeated_bytes(duplicated_df)
        .groupBy("doc_id", "n_removed")
        .count()
    )
    assert sorted(counts_df.collect()) == [(0, 0, 1), (1, 120, 20_001), (2, 110, 1)]
