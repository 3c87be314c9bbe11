"""Intermediate tables in the cluster's shared checkpoint directory.

A DataFrame that is read several times is materialised once as Parquet. Unlike a cached DataFrame, it
survives executor loss, and later scans read only the columns and row groups they need.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelflake.functions.columns import alias_columns
from shelflake.sources.folders import get_hadoop_fs_and_path

_app_scratch_dirs: dict[tuple[str, str], str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may leave it unset."""
    spark_context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if root:
        return root
    if spark_context.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can read and write."
    )


def _get_app_scratch_dir(spark: SparkSession) -> str:
    """Get or create this application's directory under the shared root. It is deleted when the application exits."""
    root = get_scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _app_scratch_dirs:
        scratch_dir = f"{root.rstrip('/')}/shelflake-{uuid.uuid4().hex}"
        file_system, hadoop_path = get_hadoop_fs_and_path(spark, scratch_dir)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _app_scratch_dirs[cache_key] = scratch_dir
    return _app_scratch_dirs[cache_key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the current scratch directory."""
    return (
        f"{_scoped_scratch_dir.get() or _get_app_scratch_dir(spark)}/{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit, so that streaming jobs do not accumulate them."""
    scratch_dir = new_scratch_path(spark)
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    token = _scoped_scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        file_system.delete(hadoop_path, True)


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, truncating the lineage."""
    scratch_path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def observe_metrics(
    rows: DataFrame, /, **aggregates: Column | str
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes aggregates while `rows` is written, avoiding an extra scan.

    Apply this immediately before the write: a retried task is counted exactly once only in the final stage.
    """
    observation = Observation()
    return rows.observe(observation, *alias_columns(**aggregates)), observation


def materialise_with_metrics(
    rows: DataFrame, /, **aggregates: Column | str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise `rows` and return the result with the aggregates computed during the write."""
    rows, observation = observe_metrics(rows, **aggregates)
    return materialise(rows), observation.get


def with_reusable_shuffle(rows: DataFrame) -> DataFrame:
    """Return `rows` in the same order, backed by an RDD so that multiple writes reuse the last shuffle's output.

    Spark replans a DataFrame for each write, but reuses the shuffle files of an RDD. This needs no extra storage,
    and files on a lost executor are recomputed. Unlike `rows.rdd`, the JVM RDD does not serialise rows to Python.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    reusable_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(reusable_jdf, spark)
