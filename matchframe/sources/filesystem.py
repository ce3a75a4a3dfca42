"""Small-file utilities for any Hadoop-compatible file system (local, HDFS or an object store)."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *parts: str) -> str:
    """Join ``parts`` onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise FileNotFoundError, citing ``description``, if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found at {path}")


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of ``path``, without scheme or host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for ``path``, or None if it is not on a locally mounted file system."""
    fs, _ = _get_filesystem_and_path(spark, path)
    return absolute_path(spark, path) if fs.getUri().getScheme() == "file" else None


def last_matching_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last name in ``folder``, in sorted order, that matches the glob ``pattern``."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, join(escape_glob(folder), pattern)
    )
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def file_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the file names in ``folder`` that match the glob ``pattern``, including hidden files."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, join(escape_glob(folder), pattern)
    )
    statuses = fs.globStatus(hadoop_path) or []
    return [status.getPath().getName() for status in statuses if status.isFile()]


def scanned_files(scan_df: DataFrame) -> DataFrame:
    """Return a scan's input files as a ``uri`` DataFrame, keeping the listing in the JVM."""
    spark = scan_df.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(scan_df._jdf.inputFiles())
        .toList()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def copy_file(spark: SparkSession, source: str, path: str) -> None:
    """Atomically copy ``source`` to ``path``; raise if ``path`` already exists."""
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    with _atomic_write(spark, path) as (fs, temp_path):
        copy(
            *_get_filesystem_and_path(spark, source),
            fs,
            temp_path,
            False,
            spark._jsc.hadoopConfiguration(),
        )


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Atomically create a small JSON file; raise if it already exists."""
    create_file(spark, path, json.dumps(content, indent=2).encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file; raise if it already exists."""
    with _atomic_write(spark, path) as (fs, temp_path):
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


class TemporaryFolder:
    """A new, uniquely named directory that is deleted by :meth:`remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = join(parent, f"{label}-{uuid.uuid4().hex}")
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


@contextmanager
def _atomic_write(
    spark: SparkSession, path: str
) -> Iterator[tuple[JavaObject, JavaObject]]:
    """Yield the file system and a temporary path that is renamed to ``path`` on success."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    yield fs, temp_path
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
