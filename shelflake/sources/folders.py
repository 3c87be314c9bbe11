"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any file system that Spark can read.
"""

from contextlib import closing

from pyspark.sql import SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when a job's input path does not exist."""


def get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a single file rather than a directory or glob pattern."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise `MissingInputError` if the path does not exist. `what` describes the input in the error message."""
    if not exists(spark, path):
        raise MissingInputError(
            f"No {what} at {path}. Check the path, or run the job that delivers it first."
        )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which is atomic on every file system."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    file_system.create(hadoop_path).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def ensure_directory(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified URI."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()
