"""Collapse exact duplicate rows into counts, and expand counts back into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from shelflake.functions.columns import alias_columns
from shelflake.schemas import DOUBLE
from shelflake.sources.scratch import materialise_with_metrics

COPIES_PER_CHUNK = 10_000
CHUNKS_PER_TASK = 5


def aggregate_duplicates(
    rows: DataFrame, columns: Sequence[str], **aggregates: Column | str
) -> DataFrame:
    """Group by a wide set of `columns` (nulls compare equal) and compute `aggregates`, with map-side partial aggregation.

    The key is packed into a struct, which Spark copies and compares as one block of bytes, halving the cost of
    a wide key. Doubles stay outside the struct, since Spark would rebuild it to normalise them. Do not follow this
    directly with a single expression over most of the columns: each column doubles the query optimisation time.
    """
    double_columns = [name for name in columns if rows.schema[name].dataType == DOUBLE]
    key_struct = struct(
        *(name for name in columns if name not in double_columns)
    ).alias("_others")
    aggregated_df = rows.groupBy(key_struct, *double_columns).agg(
        *alias_columns(**aggregates)
    )
    return aggregated_df.select(
        *(name if name in double_columns else f"_others.{name}" for name in columns),
        *aggregates,
    )


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in a `copies` column."""
    return aggregate_duplicates(rows, rows.columns, copies="count(*)")


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows. Equivalent to `distinct`, but optimised for wide rows."""
    return count_duplicates(rows).drop("copies")


def expand_duplicates(rows: DataFrame) -> DataFrame:
    """Repeat each row `copies` times. Very large counts are split into chunks and expanded across tasks."""
    columns = [name for name in rows.columns if name != "copies"]
    materialised_df, metrics = materialise_with_metrics(
        rows.filter("copies > 0"), rows="nvl(sum(copies), 0)"
    )
    chunks_df = materialised_df.withColumn(
        "_done", expr(f"explode(sequence(0, copies - 1, {COPIES_PER_CHUNK}))")
    )
    # Repartition explicitly: Spark would size partitions by the small input rather than the expanded output.
    max_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        1 + metrics["rows"] // (COPIES_PER_CHUNK * CHUNKS_PER_TASK), max_partitions
    )
    repartitioned_df = chunks_df.repartition(num_partitions, *columns, "_done")
    copy_index = expr(
        f"explode(sequence(1, least(copies - _done, {COPIES_PER_CHUNK})))"
    )
    return repartitioned_df.withColumn("_copy", copy_index).select(*columns)
