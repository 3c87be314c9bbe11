"""Predefined reports, each applying one operator to the full `documents` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    regexp_replace,
    sha2,
    transform,
    trim,
)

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
from shelflake.llm.documents import doc_id_bucket
from shelflake.sources import folders
from shelflake.sources.scratch import materialise
from shelflake.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `benchmark` or `labels` table without enforcing a schema."""
    path = table_path(data_dir, table)
    folders.require_path(spark, path, f"table {table}")
    return spark.read.parquet(path)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding the 25% marked `held_out` from training."""
    docs = read(spark, data_dir, "documents").withColumn(
        "held_out", doc_id_bucket(4).eqNullSafe(2)
    )
    model = language.train(docs.filter("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its connected component at Hamming distance 2 or less."""
    return simhash.near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint", "component_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as 50-word passages duplicated from earlier documents, and hash the remaining words."""
    kept_words = trim(
        regexp_replace(coalesce("clean_text", lit("")), r"\s\s+|[\t-\r]", " ")
    )
    deduplicated_df = substring_dedup.remove_repeated_passages(
        read(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2(kept_words, 256).alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document as duplicate 100-byte substrings, and hash the remaining bytes."""
    return suffix_dedup.remove_repeated_bytes(
        read(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate runs of lines removed, along with the locations of those runs."""
    deduplicated_df = line_dedup.remove_repeated_lines(
        read(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_removed", "removed_runs", "clean_text"
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    encoded_df = tokenizer.encode(read(spark, data_dir, "documents"), verify=True)
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "round_trip")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on the 90% not `held_out`."""
    scores_df = language_model.score(
        read(spark, data_dir, "documents"), training=~doc_id_bucket(10).eqNullSafe(0)
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scores_df.selectExpr(
        "doc_id",
        "NOT training AS held_out",
        *count_cols,
        "unigram_score AS base_score",
        "score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a hash of the rule-based findings."""
    rule_findings = F.filter(
        "secrets", lambda secret: secret["kind"].isin(*secret_scan.RULES)
    )
    return secret_scan.scan(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind in secret_scan.RULES
        ),
        sha2(_format_secrets(rule_findings), 256).alias("base_sha256"),
        _format_secrets(col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, with a count and hash of the matched item ids."""
    contamination_df = decontamination.decontaminate(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and an isolation forest calibrated on `labels`."""
    docs_with_stats = quality.with_statistics(read(spark, data_dir, "documents"))
    stats_df = materialise(
        docs_with_stats.select("doc_id", *quality.STATISTICS, "base_failed")
    )
    predictions_df = quality.with_quality_prediction(
        stats_df, quality.train(stats_df, read(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return predictions_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def _format_secrets(secrets: Column) -> Column:
    return array_join(
        transform(secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )
