"""File system helpers built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class File(NamedTuple):
    """A file's path relative to the listed folder, and its modification time in epoch milliseconds."""

    name: str
    modified_ms: int


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, for use in a catalog or on another node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist, so that it can be read before it contains any files."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_child_names(
    spark: SparkSession, folder: str, pattern: str = "[!_.]*"
) -> list[str]:
    """List the child names that match a glob (non-hidden names by default). Returns [] for a missing folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    statuses = file_system.listStatus(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def walk_files(spark: SparkSession, folder: str) -> Iterator[File]:
    """Recursively yield all non-empty files, including hidden ones. Folders are listed lazily, in name order."""
    file_system, root = resolve_hadoop_path(spark, folder)
    if not file_system.isDirectory(root):
        raise FileNotFoundError(f"There is no folder {folder}.")

    def walk(hadoop_path: JavaObject, prefix: str) -> Iterator[File]:
        children = {
            status.getPath().getName(): status
            for status in file_system.listStatus(hadoop_path)
        }
        for name, status in sorted(children.items()):
            if status.isDirectory():
                yield from walk(status.getPath(), f"{prefix}{name}/")
            elif status.getLen():
                yield File(prefix + name, status.getModificationTime())

    return walk(root, "")


def content_fingerprint(spark: SparkSession, path: str) -> str | None:
    """Fingerprint a path by file count, size and modification time to detect changes. Returns None if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    summary = file_system.getContentSummary(hadoop_path)
    status = file_system.getFileStatus(hadoop_path)
    return f"{summary.getFileCount():x}.{summary.getLength():x}.{status.getModificationTime():x}"


def write_marker(
    spark: SparkSession, path: str, previous_path: str | None = None
) -> None:
    """Write an empty marker file in a single operation, by renaming the marker at `previous_path` if given."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if previous_path is None:
        file_system.create(hadoop_path).close()
    elif not file_system.rename(
        resolve_hadoop_path(spark, previous_path)[1], hadoop_path
    ):
        raise OSError(
            f"Could not write {path}. Is another job writing to the same table?"
        )
