"""Preprocess raw documents into token ids for language model training.

Each stage takes the session, the previous stage's output, and the data directory. All stages but the last
preserve the input schema and pass extra columns through unchanged, regardless of their names. Empty input
produces empty output. See `shelflake.llm` for how null ids, ties and duplicate rows are ordered.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from shelflake.llm import decontamination, language, line_dedup, simhash, tokenizer
from shelflake.llm.queries import read
from shelflake.session import build_session
from shelflake.sources.scratch import new_scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as a language learned from `lang`. Drop null and letterless texts.

    `lang` is nullable. If it is null in every row, no model can be trained and all texts with a letter are kept.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return language.filter_by_language(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and recompute `n_chars`.

    Documents with no remaining lines are dropped. Null texts, empty texts and duplicate rows are left unchanged.
    """
    return line_dedup.deduplicate_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash cluster (three-word shingles, Hamming distance up to 2).

    Duplicate rows fall in the same cluster, as do all null and empty texts.
    """
    return simhash.keep_one_per_group(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item from the `benchmark` table in `sf_dir`. Null and empty texts are kept.

    The whole document is dropped because the text around a quoted question often leaks the answer.
    """
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and a decode round-trip flag. Null and empty texts have no tokens."""
    return tokenizer.encode(docs, verify=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each output is written as Parquet under the stage name, in `output_dir` or the shared scratch directory,
    and read back by the next stage. A stage's intermediate tables are deleted once its output is written.
    """
    docs = read(spark, sf_dir, "documents")
    output_dir = output_dir or new_scratch_path(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    args = parser.parse_args()
    doc_count, token_count = (
        run(build_session(), args.data_dir, args.output)
        .agg(count("*"), F.sum("n_tokens"))
        .first()
    )
    print(
        f"{doc_count} documents with {token_count or 0} tokens are in {args.output}/{STAGES[-1][0]}"
    )


if __name__ == "__main__":
    main()
