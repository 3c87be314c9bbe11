"""Helpers for running queries concurrently, since a single query on small tables leaves most cores idle."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from importlib import import_module
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from shelflake.queries.catalog import Query, get_all_queries
from shelflake.sources.run_log import read_run_log

SQL_BY_QUERY = {
    query: statement
    for name, query in get_all_queries().items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def findings(spark: SparkSession, output_dir: Path | str) -> dict[str, str]:
    """Return the latest finding for each subject in a job's run log."""
    log_df = read_run_log(spark, str(output_dir)).orderBy("logged_at", "entry_no")
    return dict(log_df.select("subject", "finding").collect())


class Results:
    """Cache of query results for one data directory, prefetched in a thread pool before tests request them."""

    def __init__(self, spark: SparkSession, data_dir: str, queries: Iterable[Query]):
        self.data_dir = data_dir
        self._run = cache(lambda query: query(spark, data_dir).toArrow())
        self._pool = ThreadPoolExecutor(5)
        self._ahead = {query: self._pool.submit(self._run, query) for query in queries}

    def __getitem__(self, query: Query) -> pa.Table:
        future = self._ahead.get(query)
        return (
            self._run(query) if future is None or future.cancel() else future.result()
        )

    def pandas(self, query: Query) -> pd.DataFrame:
        return self[query].to_pandas()

    def __enter__(self) -> "Results":
        return self

    def __exit__(self, *error) -> None:
        self._pool.shutdown(cancel_futures=True)
