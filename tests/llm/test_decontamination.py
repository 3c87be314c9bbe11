"""Tests for benchmark decontamination against a brute-force n-gram lookup. The benchmark items are synthetic."""

from random import Random

import pytest

from shelflake.llm.decontamination import (
    BYTES_PER_AUTOMATON,
    decontaminate,
    drop_contaminated,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_doc_id,
    pairs,
    generate_overlapping_texts,
    words,
)
from tests.rows import frame


def benchmark(spark, items: list[tuple]):
    return frame(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        "item_id long, text string",
    )


@pytest.mark.parametrize(
    "bytes_per_automaton", [BYTES_PER_AUTOMATON, 600], ids=["one automaton", "several"]
)
def test_hits_match_brute_force_ngram_lookup(spark, bytes_per_automaton):
    rng = Random(1)
    sources = [words(rng, 40, "fr"), rng.choices("ab", k=40), words(rng, 40)]
    items = list(enumerate(generate_overlapping_texts(rng, 8, sources[:2], " "), 7))
    items += [
        (1, " ".join(sources[0][3:6])),
        (1, " ".join(sources[2][:9])),
        (None, "Two words"),
        (2, "..."),
        (3, None),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(rng, 150, sources, " "),
        *generate_overlapping_texts(rng, 50, sources, "_, "),
    ]
    texts += [texts[-1].upper(), "filler " * 300_000 + " ".join(sources[2])]

    result_df = decontaminate(
        documents(spark, texts),
        benchmark(spark, items * 2),
        bytes_per_automaton=bytes_per_automaton,
    )
    for row, (n_words, hit_positions, item_ids) in zip(
        collect_sorted_by_doc_id(result_df),
        brute_force.find_benchmark_matches(texts, items),
        strict=True,
    ):
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert (pairs(row["hit_spans"]), row["contaminated"]) == (
            brute_force.spans_of(hit_positions),
            bool(hit_positions),
        )
        assert (row["clean_text"] == row["text"]) == (not hit_positions)


def test_removes_matches_that_meet_min_coverage(spark):
    docs_df = documents(
        spark, ["Voilà: WHAT is the\ncapital? Yes.", "what is the time"]
    )
    benchmark_df = benchmark(spark, [(1, "What is the capital of Mars")])
    clean_texts = [
        row["clean_text"]
        for row in collect_sorted_by_doc_id(
            decontaminate(docs_df, benchmark_df, min_coverage=0.6)
        )
    ]
    assert clean_texts == ["Voilà: ? Yes.", "what is the time"]
    assert drop_contaminated(docs_df, benchmark_df, min_coverage=0.6).collect() == [
        (1, "what is the time")
    ]
    assert (
        drop_contaminated(docs_df, benchmark_df).count()
        == drop_contaminated(docs_df, benchmark(spark, [])).count()
        == 2
    )


def test_multiple_automata_handle_duplicate_ids_duplicate_rows_and_nulls(spark):
    benchmark_df = benchmark(
        spark, [(1, "red moon"), (2, "blue sun"), (3, "green star")]
    )
    expected_ids = {
        "red moon and green star": ["1", "3"],
        "a blue sun": ["2"],
        "none": [],
        None: [],
    }
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id in (1, 1, None)
        for text in expected_ids
    ]
    results = decontaminate(
        frame(spark, rows, "doc_id long, text string"),
        benchmark_df,
        bytes_per_automaton=8,
    ).collect()
    assert len(results) == len(rows)
    assert all(
        (row.item_ids, row.n_hit)
        == (expected_ids[row.text], 2 * len(expected_ids[row.text]))
        for row in results
    )
