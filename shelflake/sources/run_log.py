"""Audit logging for job runs."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shelflake.schemas import INT, STRING, TIMESTAMP, build_schema
from shelflake.sources.tables import read_parquet, create_small_df

logger = logging.getLogger(__name__)

RUN_LOG = build_schema(
    run_time=STRING,
    job=STRING,
    entry_no=INT,
    logged_at=TIMESTAMP,
    level=STRING,
    subject=STRING,
    finding=STRING,
)
RUN_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


def current_run_time() -> str:
    """Return the current UTC time in the format that jobs write to their output rows."""
    return datetime.now(timezone.utc).strftime(RUN_TIME_FORMAT)


def read_run_log(spark: SparkSession, output: str) -> DataFrame:
    """Read the log entries of all runs that wrote to a job's output directory."""
    return read_parquet(spark, f"{output}/run_log", RUN_LOG, "run log")


class RunLog:
    """Buffers a run's log entries and appends them to `<output>/run_log`, whether the run succeeds or fails.

    Use it as a context manager. Exceptions are logged and re-raised so that the scheduler sees the failure.
    """

    def __init__(self, spark: SparkSession, output: str, job: str, run_time: str):
        self.spark = spark
        self.output = output
        self.job = job
        self.run_time = run_time
        self._entries: list[tuple] = []

    def info(self, subject: str, value: object) -> None:
        """Log a metric or other informational value."""
        self._add(logging.INFO, subject, value)

    def warning(self, subject: str, value: object) -> None:
        """Log a non-fatal problem."""
        self._add(logging.WARNING, subject, value)

    def counts(self, subject: str, counts: Mapping[str, object]) -> None:
        """Log one entry per key, as `<subject>.<key>`."""
        for key, count in counts.items():
            self.info(f"{subject}.{key}", count)

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Log the start of a step, and then whether it finished or failed."""
        self.info(f"{name}.status", "started")
        try:
            yield
        except BaseException:
            self._add(logging.ERROR, f"{name}.status", "failed")
            raise
        self.info(f"{name}.status", "finished")

    def _add(self, level: int, subject: str, value: object) -> None:
        logger.log(level, "%s: %s: %s", self.job, subject, value)
        self._entries.append(
            (
                datetime.now(timezone.utc),
                logging.getLevelName(level).lower(),
                subject,
                str(value),
            )
        )

    def __enter__(self) -> "RunLog":
        self.info("status", "started")
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self.info("status", "finished")
            self._save()
            return
        self._add(logging.ERROR, "error", f"{error_type.__name__}: {error}")
        self._add(logging.ERROR, "status", "failed")
        try:
            self._save()
        except Exception:
            logger.exception("The log of the failed run could not be saved either.")

    def _save(self) -> None:
        rows = [
            (self.run_time, self.job, entry_no, *entry)
            for entry_no, entry in enumerate(self._entries, 1)
        ]
        create_small_df(self.spark, rows, RUN_LOG).coalesce(1).write.parquet(
            f"{self.output}/run_log", mode="append"
        )
