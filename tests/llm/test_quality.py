"""Test rule statistics against brute force and the forest on held-out documents. Low-quality text is synthetic."""

from random import Random

import numpy as np
import pytest

from shelflake.llm import quality
from shelflake.llm.isolation_forest import IsolationForest
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    collect_sorted_by_doc_id,
    generate_overlapping_texts,
    generate_text,
    words,
)
from tests.rows import frame

LABELS_SCHEMA = "doc_id long, quality int"
LOW_QUALITY_TRANSFORMS = {
    "shouting": lambda text: text.upper().replace(" ", "!! "),
    "menu": lambda text: text.replace(" ", " | "),
    "figures": lambda text: text.replace(" ", " 4711 "),
}


def test_statistics_match_brute_force(spark):
    rng = Random(1)
    sources = [
        words(rng, 30, "ru"),
        rng.choices(["#a", "<b>", "x|y", "\n", "\n", "\r\n", "é"], k=30),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a\n \na\n \na ",
        generate_text(rng, 100_000),
    ]
    texts += generate_overlapping_texts(rng, 200, sources, " ")
    for row, text in zip(
        collect_sorted_by_doc_id(quality.with_statistics(documents(spark, texts))),
        texts,
        strict=True,
    ):
        expected = brute_force.compute_rule_statistics(text)
        assert row.items() >= expected.items()
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )


def test_rejects_held_out_low_quality_docs_including_unlabelled_kinds(spark):
    rng = Random(2)
    kinds = [rng.choice([*LOW_QUALITY_TRANSFORMS, *[None] * 12]) for _ in range(1_500)]
    clean_texts = (
        generate_text(rng, rng.randint(25, 300), rng.choice(list(SYLLABLES)))
        for _ in kinds
    )
    texts = [
        LOW_QUALITY_TRANSFORMS.get(kind, str)(text)
        for kind, text in zip(kinds, clean_texts)
    ]
    labels = [
        {"doc_id": n, "quality": int(not kind)}
        for n, kind in enumerate(kinds[:700])
        if kind != "figures"
    ]
    stats_df = quality.with_statistics(documents(spark, texts))
    model = quality.train(
        stats_df,
        frame(
            spark,
            [*labels, *labels[:5], {"doc_id": 900}, {"quality": 0}],
            LABELS_SCHEMA,
        ),
    )

    is_kept = np.array(
        [
            row["kept"]
            for row in collect_sorted_by_doc_id(
                quality.with_quality_prediction(stats_df, model)
            )
        ]
    )[700:]
    for kind in [*LOW_QUALITY_TRANSFORMS, None]:
        assert is_kept[np.array(kinds[700:]) == kind].mean() == pytest.approx(
            int(kind is None), abs=0.02
        ), kind


@pytest.mark.parametrize("label", [None, 0, 1])
def test_falls_back_to_fixed_rules_with_single_class_or_null_labels(spark, label):
    stats_df = quality.with_statistics(
        documents(
            spark, [generate_text(Random(size), size) for size in (5, 30, 60, 90)]
        )
    )
    model = quality.train(
        stats_df,
        frame(
            spark, [{"doc_id": n, "quality": label} for n in range(4)], LABELS_SCHEMA
        ),
    )
    assert [
        row["kept"]
        for row in collect_sorted_by_doc_id(
            quality.with_quality_prediction(stats_df, model)
        )
    ] == [False, True, True, True]


def test_anomaly_score_increases_with_distance_from_cluster():
    forest = IsolationForest.grow(
        np.random.default_rng(0).normal(size=(2_000, 3)), resolution=0.01
    )
    scores = forest.anomaly_scores(np.outer([0, 1.5, 3, 30], np.ones(3)))
    assert scores[0] < 0.45 and (np.diff(scores) > 0).all() and 0.85 < scores[-1] < 1
