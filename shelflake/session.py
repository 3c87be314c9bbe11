"""SparkSession setup for the CLI and tests, and temporary config overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch generates more classes than the default cache size of 100, so all would be evicted before reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_session_conf_lock = threading.RLock()


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on these defaults, so any other session works too."""
    return (
        SparkSession.builder.appName("shelflake")
        .config(map={**DEFAULTS, **(conf_overrides or {})})
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | bool) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    with _session_conf_lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)
