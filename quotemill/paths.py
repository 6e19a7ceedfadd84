"""Path utilities for Hadoop-compatible file systems."""

from pyspark.sql import SparkSession

# By default a file stream silently skips files a week older than the newest one it has seen. Moves
# and copies can preserve modification times, so this effectively disables the age limit.
ANY_FILE_AGE = {"maxFileAge": "10000000d"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its scheme, as Spark reports file names."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find_first_match(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the name of an arbitrary entry in `directory` matching a glob pattern, or None."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return None
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    matches = file_system.listStatus(hadoop_path, glob_filter)
    return matches[0].getPath().getName() if len(matches) else None
