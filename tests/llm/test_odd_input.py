"""Edge-case tests for operators and pipeline stages: nulls, tied IDs, duplicates, column name collisions and empty input."""

import pytest
from pyspark.sql.functions import col, lit

from corpus_pipeline import STAGES
from shelflake.llm import (
    decontamination,
    language,
    language_model,
    line_dedup,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
    suffix_dedup,
    tokenizer,
)
from shelflake.schemas import build_string_schema
from tests.rows import frame, write_parquet_file

SHARED_TEXT = "the same words in every text"
ROWS = [
    {"doc_id": 5, "text": f"{SHARED_TEXT}\nfirst", "lang": "en"},
    {"doc_id": 5, "text": f"{SHARED_TEXT}\nfirst", "lang": "en"},
    {"doc_id": 7, "text": f"{SHARED_TEXT}\ntied"},
    {"doc_id": 7, "text": f"{SHARED_TEXT}\nalso tied"},
    {"text": f"{SHARED_TEXT}\nwithout an id"},
    {"doc_id": -(2**63), "text": ""},
    {"doc_id": 8, "lang": "en"},
    {},
]
# Names that the operators use for intermediate or output columns, plus some that require escaping.
CONFLICTING_COLUMN_NAMES = """id digest count rank position length shard bucket marks matches root first leader features good tokens
    block SCORE n_words n_removed n_tokens clean_text fingerprint kept secrets training a.b `quoted`""".split()


def judge_quality(docs):
    stats_df = quality.with_statistics(docs)
    return quality.with_quality_prediction(
        stats_df, quality.train(stats_df, docs.selectExpr("doc_id", "1 AS quality"))
    )


def encode_and_decode(docs):
    return tokenizer.decode(tokenizer.encode(docs))


def decontaminate(docs):
    benchmark_df = frame(
        docs.sparkSession,
        [{"item_id": "q", "text": "also tied"}],
        "item_id string, text string",
    )
    return decontamination.decontaminate(docs, benchmark_df)


# Each case is (operator, output column, expected value for each row in ROWS).
CASES = {
    "language": (
        lambda docs: language.identify_language(docs, language.train(docs)),
        "lang_pred",
        ["en"] * 5 + ["und"] * 3,
    ),
    "simhash": (
        simhash.near_duplicates,
        "component_id",
        [5, 5, 7, 7, None, *[-(2**63)] * 3],
    ),
    "passages": (
        lambda docs: substring_dedup.remove_repeated_passages(docs, 5),
        "n_removed",
        [0, 0, 6, 6, 6, 0, 0, 0],
    ),
    "bytes": (
        lambda docs: suffix_dedup.remove_repeated_bytes(docs, 20),
        "n_removed",
        [0, 0, 29, 29, 29, 0, 0, 0],
    ),
    "lines": (line_dedup.remove_repeated_lines, "n_removed", [0, 0, 1, 1, 1, 0, 0, 0]),
    "pieces": (
        encode_and_decode,
        "decoded_text",
        [row.get("text", "") for row in ROWS],
    ),
    "secrets": (secret_scan.scan, "redacted_text", [row.get("text") for row in ROWS]),
    "benchmark": (decontaminate, "n_hit", [0, 0, 0, 2, 0, 0, 0, 0]),
    "quality": (judge_quality, "kept", [False] * 8),
}


@pytest.fixture(scope="module")
def docs(spark):
    indexed_rows = [row | {"row": index} for index, row in enumerate(ROWS)]
    df = frame(spark, indexed_rows, "row int, doc_id long, text string, lang string")
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES),
        lit(None).alias("nothing"),
    )


@pytest.mark.parametrize(("operator", "column", "expected"), CASES.values(), ids=CASES)
def test_operator_handles_edge_cases_and_preserves_other_columns(
    docs, operator, column, expected
):
    result_df = operator(docs)
    rows = sorted(result_df.collect(), key=lambda row: row["row"])
    assert [row[column] for row in rows] == expected

    empty_result_df = operator(docs.select("doc_id", "text", "lang").limit(0))
    assert empty_result_df.collect() == []
    added_columns = empty_result_df.columns[3:]
    assert (
        result_df.columns
        == [name for name in docs.columns if name.lower() not in added_columns]
        + added_columns
    )
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in added_columns
    } == {"mine"}


def test_language_model_scores_edge_case_rows(docs):
    scores_df = language_model.score(docs, col("lang") == "en").select(
        "doc_id", "training", "n_tokens", "n_known"
    )
    expected = [(5, True, 8, 8)] * 2 + [
        (7, False, 8, 7),
        (7, False, 9, 7),
        (None, False, 10, 7),
    ]
    expected += [(-(2**63), False, 1, 1), (8, True, 1, 1), (None, False, 1, 1)]
    assert sorted(map(tuple, scores_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert language_model.score(docs.limit(0), lit(True)).collect() == []


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        ("language_id", [5, 5, 7, 7, None]),
        ("line_dedup", [row.get("doc_id") for row in ROWS]),
        ("simhash_near_dedup", [5, 7, 7, None, -(2**63)]),
        ("decontamination", [5, 5, 7, None, -(2**63), 8, None]),
        ("sentencepiece", [row.get("doc_id") for row in ROWS]),
    ],
)
def test_stage_keeps_expected_rows_and_preserves_columns(
    spark, docs, tmp_path, stage, kept_ids
):
    write_parquet_file(
        tmp_path / "benchmark.parquet",
        [{"text": "also tied"}, {}],
        build_string_schema("item_id", "text"),
    )
    rows = sorted(
        dict(STAGES)[stage](spark, docs, str(tmp_path)).collect(),
        key=lambda row: row["row"],
    )
    assert [row["doc_id"] for row in rows] == kept_ids
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name != "n_tokens"
    } == {"mine"}
