"""Tests for the distributed suffix array against an in-memory sort, and line deduplication against a suffix trie."""

from collections import Counter
from itertools import takewhile
from os.path import commonprefix
from random import Random

import corpus_pipeline
from shelflake.llm import line_dedup, queries
from shelflake.llm.prefix_doubling import SuffixArray
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_doc_id,
    pairs,
    generate_overlapping_texts,
)
from tests.rows import frame


def test_ranks_and_lcp_values_match_sorted_suffixes(spark):
    rng = Random(1)
    # Identical short sequences are stored adjacently, so comparisons must stop at the sequence boundary.
    sequences = [
        *generate_overlapping_texts(rng, 25, ["abaabbab", "ccab"], ""),
        "abXabYab",
        *["ab", "abc"] * 30,
    ]
    symbol_counts = Counter("".join(sequences))
    suffixes = {
        (doc_id, start): suffix
        for doc_id, sequence in enumerate(sequences)
        for start in range(len(sequence))
        if (
            suffix := "".join(
                takewhile(lambda symbol: symbol_counts[symbol] > 1, sequence[start:])
            )
        )
    }
    sorted_suffixes = sorted(suffixes.values())
    distinct_suffixes = sorted(set(suffixes.values()))

    rows = [
        {"id": doc_id, "digest": 0, "position": position, "symbol": symbol}
        for doc_id, sequence in enumerate(sequences)
        for position, symbol in enumerate(sequence)
    ]
    suffix_array = SuffixArray(
        frame(spark, rows, "id long, digest long, position int, symbol string")
    )
    actual = {
        (row.id, row.position): (row.rank, row.length)
        for row in suffix_array.suffixes.collect()
    }
    assert actual == {
        key: (sorted_suffixes.index(suffix), len(suffix))
        for key, suffix in suffixes.items()
    }
    expected_lcp = [
        len(commonprefix(neighbours))
        for neighbours in zip(["", *distinct_suffixes], distinct_suffixes)
    ]
    assert [row.lcp for row in sorted(suffix_array.entries.collect())] == expected_lcp


def test_finds_maximal_runs_across_suffix_array_slices(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SLICE_FAN_IN", 12)
    rng = Random(2)
    lines = ["}", "x", "end", *(f"line {index}" for index in range(25))]
    overlapping_texts = generate_overlapping_texts(
        rng, 60, [rng.choices(lines, k=12) for _ in range(6)], "\n"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "same\n" * 14,
        *overlapping_texts,
        *[overlapping_texts[0]] * 30,
    ]
    expected = brute_force.find_repeated_line_runs(texts, min_lines=2, min_chars=10)

    results = collect_sorted_by_doc_id(
        line_dedup.remove_repeated_lines(
            documents(spark, texts), min_lines=2, min_chars=10
        )
    )
    assert [pairs(row["removed_runs"]) for row in results] == expected
    for row, text, runs in zip(results, texts, expected):
        all_lines = brute_force.lines_of(text)
        retained_lines = [
            line
            for index, line in enumerate(all_lines)
            if not any(start <= index < end for start, end in runs)
        ]
        assert brute_force.lines_of(row["clean_text"]) == retained_lines
        assert (row["n_lines"], row["n_removed"]) == (
            len(all_lines),
            len(all_lines) - len(retained_lines),
        )


def test_long_runs_end_at_first_mismatching_line(spark):
    lines = [f"line {index} of a long list" for index in range(80)]
    lengths = [7, 8, 9, 63, 64, 65, 73]
    # Each duplicate run is followed by other repeated lines, so its end can only be found by comparing suffixes.
    texts = [
        "\n".join(lines),
        *("\n".join(lines[:length] + lines[::-1]) for length in lengths),
    ]
    results = collect_sorted_by_doc_id(
        line_dedup.remove_repeated_lines(documents(spark, texts))
    )
    runs = [pairs(row["removed_runs"]) for row in results]
    assert runs == brute_force.find_repeated_line_runs(texts, min_lines=1, min_chars=20)
    assert [doc_runs[0] for doc_runs in runs[1:]] == [(0, length) for length in lengths]


def test_removes_short_duplicate_lines_alone_or_in_runs_and_drops_emptied_documents(
    spark,
):
    notice = "All rights reserved."
    long_text = "\n".join(f"entry {index}" for index in range(100_000))
    texts = [f"a\n{notice}\nOK", "OK\nb", f"c\n\n {notice}\r\n\nOK\n\nd", f"{notice}\n"]
    texts += [f"{long_text}\n{notice}", None, "\n"]
    deduplicated_df = line_dedup.deduplicate_lines(documents(spark, texts))
    assert dict(deduplicated_df.collect()) == {
        0: texts[0],
        1: "b",
        2: "c\n\n\nd",
        4: long_text,
        5: None,
        6: "\n",
    }


def test_report_and_pipeline_stage_keep_only_first_occurrence_of_short_lines(
    spark, tmp_path
):
    texts = [f"top {n}\nAdvertisement\nmiddle {n}\n*\nbottom {n}" for n in range(4)]
    expected = [texts[0], *(f"top {n}\nmiddle {n}\nbottom {n}" for n in range(1, 4))]
    docs_df = documents(spark, texts)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert [
        row["clean_text"]
        for row in collect_sorted_by_doc_id(
            queries.repeated_lines(spark, str(tmp_path))
        )
    ] == expected
    assert [
        row["text"]
        for row in collect_sorted_by_doc_id(
            corpus_pipeline.drop_repeated_lines(spark, docs_df, "")
        )
    ] == expected
