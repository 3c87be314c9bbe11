"""Tests for language identification on held-out texts in synthetic languages."""

from random import Random

import pytest

from shelflake.llm import language
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    collect_sorted_by_doc_id,
    generate_text,
)
from tests.rows import frame

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageIdModel:
    rng = Random(1)
    doc_counts = {"en": 200, "fr": 30, "ru": 5}
    rows = [
        {"lang": lang, "text": generate_text(rng, 60, lang)}
        for lang, count in doc_counts.items()
        for _ in range(count)
    ]
    unusable_rows = [
        {"text": generate_text(rng, 900, "fr")},
        {"lang": "xx"},
        {"lang": "yy", "text": "12 ..."},
    ]
    return language.train(frame(spark, rows + unusable_rows, LABELLED_SCHEMA))


def test_classifies_held_out_texts_case_insensitively(spark, model):
    rng = Random(2)
    expected_langs = list(SYLLABLES) * 50
    texts = [
        rng.choice([str.upper, str])(generate_text(rng, 8, lang))
        for lang in expected_langs
    ]
    predictions = collect_sorted_by_doc_id(
        language.identify_language(documents(spark, texts), model)
    )
    assert model.languages == ("en", "fr", "ru")
    assert [row["lang_pred"] for row in predictions] == expected_langs
    assert all(0.99 < row["score"] <= 1 for row in predictions)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_text(Random(3), 60_000, 'en')} {generate_text(Random(3), 150_000, 'fr')}"
    assert language.identify_language(documents(spark, [text]), model).select(
        "lang_pred"
    ).first() == ("fr",)


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs_df = documents(spark, [None, "", " 12.5 %_² 😀\n", "漢", "the"])
    predictions = collect_sorted_by_doc_id(language.identify_language(docs_df, model))
    assert [(row["lang_pred"], row["score"]) for row in predictions[:3]] == [
        ("und", 0)
    ] * 3
    assert predictions[3]["lang_pred"] in model.languages
    assert language.filter_by_language(docs_df, model, min_score=0.999).collect() == [
        (4, "the")
    ]
    assert language.filter_by_language(docs_df, model, languages=["fr"]).isEmpty()


def test_breaks_ties_alphabetically(spark):
    tied_model = language.train(
        frame(
            spark,
            [{"lang": lang, "text": "same text"} for lang in ("zz", "aa")],
            LABELLED_SCHEMA,
        )
    )
    assert language.identify_language(documents(spark, ["text"]), tied_model).select(
        "lang_pred", "score"
    ).first() == ("aa", 0.5)


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(Exception, match="more than 256 values"):
        language.train(
            spark.range(300).selectExpr("string(id) AS lang", "'text' AS text")
        )
