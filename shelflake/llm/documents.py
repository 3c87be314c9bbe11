"""Helpers for adding result columns to a DataFrame of documents while preserving its other columns."""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    row_number,
    struct,
    xxhash64,
)

# Composite key that identifies a document across an operator's steps. Sorting by it gives the corpus order.
KEY = ["id", "digest"]
_MAX_DOC_ID = 2**63 - 1


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def doc_id_bucket(modulus: int) -> Column:
    """Return a deterministic bucket: the CRC-32 of the decimal `doc_id` modulo `modulus`, or null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % modulus


def key_columns() -> list[Column]:
    """Return the `KEY` columns. The digest only serves to distinguish texts with the same or a null id."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return [doc_id.alias("id"), xxhash64(doc_id, text_bytes()).alias("digest")]


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().int}"


def with_struct_fields(docs_df: DataFrame, result: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing any existing columns with the same names."""
    temp_col = temp_column_name()
    struct_df = docs_df.withColumn(temp_col, result)
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def with_column(docs_df: DataFrame, name: str, result: Column) -> DataFrame:
    """Append a single column using `with_struct_fields`, replacing any existing column with the same name."""
    return with_struct_fields(docs_df, struct(result.alias(name)))


def join_results(
    docs_df: DataFrame, results_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join `results_df`, which must have at most one row per `KEY`, as the struct column `output_col`."""
    keyed_df, join_keys = _with_key_columns(docs_df)
    return keyed_df.join(
        results_df.select(*KEY, struct(*results_df.columns)).toDF(
            *join_keys, output_col
        ),
        join_keys,
        "left",
    ).drop(*join_keys)


def select_unique_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row per document whose `KEY` is in `keys_df`. Deduplication reuses the join's shuffle."""
    keyed_df, join_keys = _with_key_columns(docs_df)
    row_number_col = temp_column_name()
    numbered_df = keyed_df.join(
        keys_df.select(KEY).toDF(*join_keys), join_keys, "semi"
    ).withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(join_keys).orderBy(join_keys)),
    )
    return numbered_df.filter(col(row_number_col) == 1).drop(*join_keys, row_number_col)


def _with_key_columns(docs_df: DataFrame) -> tuple[DataFrame, list[str]]:
    key_names = [temp_column_name() for _ in KEY]
    return docs_df.withColumns(dict(zip(key_names, key_columns()))), key_names
