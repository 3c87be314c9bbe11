"""Test the reports and the pipeline on the sample documents against SQL and brute-force references."""

import zlib
from hashlib import sha256
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelflake.llm import queries, queries_sql
from shelflake.schemas import BIGINT, STRING, build_schema
from shelflake.sources.tables import table_path
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import collect_sorted_by_doc_id, generate_text
from tests.rows import frame, write_parquet_file

# The standard columns, plus three whose names collide with columns that the operators use.
DOCUMENTS_SCHEMA = build_schema(
    doc_id=BIGINT,
    text=STRING,
    lang=STRING,
    source=STRING,
    n_chars=BIGINT,
    score=STRING,
    id=STRING,
    clean_text=STRING,
)
BENCHMARK_SCHEMA = build_schema(item_id=BIGINT, text=STRING)


@pytest.fixture(scope="module")
def given(small_dir) -> list[dict]:
    return (
        pq.read_table(table_path(small_dir, "documents")).sort_by("doc_id").to_pylist()
    )


def get_hash_bucket(row: dict, num_buckets: int) -> int:
    return zlib.crc32(str(row["doc_id"]).encode()) % num_buckets


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.benchmark_contamination]
)
def test_report_matches_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(table_path(small_dir, table)).create_view(table)
        expected = connection.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(query(spark, small_dir), expected)


def test_held_out_labels_do_not_leak_into_language_predictions(spark, given, tmp_path):
    mislabelled_rows = [
        row | {"lang": "xx"} if get_hash_bucket(row, 4) == 2 else row for row in given
    ]
    write_parquet_file(
        tmp_path / "documents.parquet", mislabelled_rows, DOCUMENTS_SCHEMA
    )
    actual = collect_sorted_by_doc_id(
        queries.language_predictions(spark, str(tmp_path))
    )
    assert [(row["held_out"], row["lang_pred"]) for row in actual] == [
        (get_hash_bucket(doc, 4) == 2, doc["lang"]) for doc in given
    ]


def test_near_duplicate_report_groups_by_fingerprint(spark, small_dir, given):
    expected = brute_force.groups(
        [brute_force.fingerprint(row["text"]) for row in given], 2
    )
    assert [
        row["component_id"]
        for row in collect_sorted_by_doc_id(
            queries.near_duplicate_groups(spark, small_dir)
        )
    ] == expected


def test_repeated_bytes_report_counts_removals_and_hashes_remaining_bytes(
    spark, small_dir, given
):
    removals = brute_force.find_repeated_bytes([row["text"] for row in given], 100)
    for row, doc, removed in zip(
        collect_sorted_by_doc_id(queries.repeated_bytes(spark, small_dir)),
        given,
        removals,
        strict=True,
    ):
        kept_bytes = bytes(
            byte
            for offset, byte in enumerate(doc["text"].encode())
            if offset not in removed
        )
        expected = [
            len(kept_bytes) + len(removed),
            len(removed),
            len(brute_force.spans_of(removed)),
            sha256(kept_bytes).hexdigest(),
        ]
        assert list(row.values()) == [doc["doc_id"], *expected]


def test_secret_report_hashes_known_pattern_matches(spark, small_dir, given):
    for row, doc in zip(
        collect_sorted_by_doc_id(queries.secret_findings(spark, small_dir)),
        given,
        strict=True,
    ):
        expected_spans = [
            ":".join(map(str, secret))
            for secret in brute_force.known_secrets(doc["text"])
        ]
        assert (
            row["base_sha256"] == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected_spans)
        assert set(expected_spans) <= set(row["spans"].split(","))


def test_language_model_trains_on_90_percent_split(spark, small_dir, given):
    scores = collect_sorted_by_doc_id(queries.language_model_scores(spark, small_dir))
    held_out = [row for row in scores if row["held_out"]]
    assert [row["held_out"] for row in scores] == [
        get_hash_bucket(row, 10) == 0 for row in given
    ]
    assert {row["train_tokens"] for row in scores} == {
        sum(row["n_tokens"] for row in scores if not row["held_out"])
    }
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )


def test_quality_predictions_match_labels(spark, small_dir):
    predictions_df = queries.quality_predictions(spark, small_dir).join(
        queries.read(spark, small_dir, "labels"), "doc_id"
    )
    pdf = predictions_df.toPandas()
    assert (pdf.kept == ((pdf.quality == 1) & ~pdf.base_failed)).mean() > 0.97


def test_pipeline_applies_every_stage(spark, tmp_path: Path):
    rng = Random(1)
    clean_texts = [generate_text(rng, 60, language) for language in ("en", "fr") * 3]
    unique_text = generate_text(rng, 40)
    question = "Which made-up planet has the most moons?"
    texts_by_source = {
        "clean": clean_texts,
        "no letter": [None, "", "12 34"],
        "shortened": [f"{clean_texts[0]}\n{unique_text}"],
        "emptied": [clean_texts[1]],
        "near copy": [clean_texts[2].upper()],
        "leak": [f"{generate_text(rng, 30)} {question}"],
    }
    rows = [
        {"text": text, "source": source, "score": "mine"}
        for source, texts in texts_by_source.items()
        for text in texts
    ]
    rows = [
        row | {"doc_id": n, "lang": ("en", "fr")[n % 2] if n < 4 else None}
        for n, row in enumerate(rows)
    ]
    null_id_row = {
        "text": generate_text(rng, 50_000).replace("\n", " "),
        "score": "mine",
    }
    write_parquet_file(
        tmp_path / "documents.parquet", [*rows, rows[3], null_id_row], DOCUMENTS_SCHEMA
    )
    write_parquet_file(
        tmp_path / "benchmark.parquet",
        [{"item_id": 1, "text": question}],
        BENCHMARK_SCHEMA,
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    output_rows = collect_sorted_by_doc_id(result_df)
    assert result_df.columns == [
        *DOCUMENTS_SCHEMA.names,
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
    assert [row["text"] for row in output_rows] == [
        *clean_texts,
        unique_text,
        null_id_row["text"],
    ]
    assert all(
        row["round_trip"]
        and (row["n_chars"], row["score"]) == (len(row["text"]), "mine")
        for row in output_rows
    )


def test_pipeline_handles_empty_tables_and_missing_language_labels(
    spark, tmp_path: Path
):
    write_parquet_file(tmp_path / "documents.parquet", [], DOCUMENTS_SCHEMA)
    write_parquet_file(tmp_path / "benchmark.parquet", [], BENCHMARK_SCHEMA)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

    unlabelled_df = frame(spark, [{"text": "é"}, {"text": "1"}, {}], DOCUMENTS_SCHEMA)
    assert [
        row.text
        for row in corpus_pipeline.keep_known_languages(
            spark, unlabelled_df, ""
        ).collect()
    ] == ["é"]
