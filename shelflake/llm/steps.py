"""Helpers for sizing and materialising the stages of operators whose shuffles are about as large as the corpus."""

import math
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelflake.session import setting
from shelflake.sources.scratch import materialise_with_metrics


def store(df: DataFrame, /, **aggregates: str) -> tuple[DataFrame, dict[str, Any]]:
    """Run `materialise_with_metrics` and delete its shuffle files immediately rather than at garbage collection."""
    with setting(
        df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    ):
        return materialise_with_metrics(df, rows="count(*)", **aggregates)


def choose_group_count(
    spark: SparkSession, total_size: int, size_per_group: int, per_task: int = 1
) -> int:
    """Return enough groups to cap each at about `size_per_group`, with at least `per_task` per shuffle partition."""
    return max(
        math.ceil(total_size / size_per_group),
        per_task * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
