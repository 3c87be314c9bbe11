"""Test the suffix automaton, greedy factorisation and passage deduplication against brute force."""

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from shelflake.llm import passages, substring_dedup
from shelflake.llm.suffix_automaton import SuffixAutomaton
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

SEQUENCES = st.text("abc", max_size=30)


def build_automaton(*sequences: str) -> SuffixAutomaton:
    automaton = SuffixAutomaton()
    for sequence in sequences:
        automaton.add(sequence)
    return automaton


@settings(deadline=None, database=None)
@given(st.lists(SEQUENCES, max_size=4), SEQUENCES, st.integers(1, 5))
def test_long_matches_cover_every_matching_window(references, text, width):
    matches = substring_dedup.find_long_matches(
        text, build_automaton(*references), width
    )
    window_starts = {i for start, end in matches for i in range(start, end - width + 1)}
    assert window_starts == {
        i
        for i in range(len(text) - width + 1)
        if any(text[i : i + width] in r for r in references)
    }


def test_finds_long_match_spanning_factor_boundary():
    automaton = build_automaton("xab", "abcd")
    assert list(substring_dedup.factorise("xabcd?", automaton)) == [
        (0, 3),
        (3, 5),
        (5, 5),
    ]
    assert list(substring_dedup.find_long_matches("xabcd?", automaton, 4)) == [(1, 5)]


def assert_matches_brute_force(spark, texts: list, width: int) -> None:
    expected = brute_force.find_repeated_words(texts, width)
    actual = collect_sorted_by_doc_id(
        substring_dedup.remove_repeated_passages(documents(spark, texts), width)
    )
    assert any(expected) and [pairs(row["removed_spans"]) for row in actual] == list(
        map(brute_force.spans_of, expected)
    )
    for row, text, removed in zip(actual, texts, expected):
        all_words = brute_force.words_of(text)
        assert (row["n_words"], row["n_removed"]) == (len(all_words), len(removed))
        assert brute_force.words_of(row["clean_text"]) == [
            w for i, w in enumerate(all_words) if i not in removed
        ]
        assert removed or row["clean_text"] == text


def test_removes_50_word_passages_from_all_but_first_document(spark):
    rng = Random(1)
    passage = words(rng, 50)
    long_passage = words(rng, 80_000)
    boundary_cases = [
        " ".join(passage * 2),
        " ".join(passage[1:]),
        "\t\n".join(passage),
        " ".join(passage).upper(),
    ]
    long_texts = [" ".join(long_passage), " ".join(long_passage[30_000:36_000])]
    long_texts += ["la " * 9_000, "la " * 70, "to be " * 9_000, "be to " * 40]
    overlapping_texts = generate_overlapping_texts(
        rng, 150, [words(rng, 200) for _ in range(6)], " "
    )
    assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *boundary_cases,
            *long_texts,
            *overlapping_texts,
            *[overlapping_texts[0]] * 80,
        ],
        50,
    )


def test_handles_bucket_skew_from_passage_shared_across_documents(spark, monkeypatch):
    monkeypatch.setattr(passages, "CROWDED_WINDOWS", 8)
    rng = Random(2)
    footer = words(rng, 25)
    texts = [
        " ".join([*rng.choices("abc", k=8), *footer, *words(rng, 8)])
        for _ in range(300)
    ]
    repetitive_texts = [
        f"{'to be ' * rng.randint(3, 60)}or not {'be to ' * rng.randint(3, 60)}"
        for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, [f"{texts[0]} {texts[1]} {texts[0]}", *texts, *repetitive_texts], 12
    )


def test_rows_with_same_doc_id_are_not_deduplicated_against_each_other(spark):
    rows = [
        {"doc_id": doc_id, "text": f"a b c {suffix}"}
        for doc_id, suffix in [(1, "x"), (1, "x"), (1, "y"), (None, "z")]
    ]
    result_df = substring_dedup.remove_repeated_passages(
        frame(spark, rows, "doc_id long, text string"), 3
    )
    assert sorted(row.clean_text for row in result_df.collect()) == [
        "a b c x",
        "a b c x",
        "a b c y",
        "z",
    ]
