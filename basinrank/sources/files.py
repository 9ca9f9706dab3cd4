"""File operations using the Hadoop FileSystem API, so paths can be local, on HDFS or in an object store."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from basinrank.errors import MissingInputError

# Matches the part files and metadata files that Spark writes to an output directory.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|[_.].*")


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *names])


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random UUID suffix."""
    return f"{prefix}-{uuid.uuid4().hex}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def same(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether both paths resolve to the same fully qualified path."""
    first_qualified, second_qualified = (
        fs.makeQualified(hadoop_path)
        for fs, hadoop_path in (_resolve_hadoop_path(spark, p) for p in (first, second))
    )
    return first_qualified.equals(second_qualified)


def require_exists(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path`` if it exists; otherwise raise ``MissingInputError`` naming the missing input."""
    if not exists(spark, path):
        raise MissingInputError(f"Cannot find {what} at {path}")
    return path


def require_overwritable(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it is unused or holds only Spark output. Reruns must never overwrite user-maintained files."""
    if exists(spark, path):
        names = (entry.rsplit("/", 1)[1] for entry in glob(spark, path, "*"))
        if is_file(spark, path) or not all(map(_SPARK_OUTPUT_PATTERN.fullmatch, names)):
            raise FileExistsError(
                f"{path} is not the output of an earlier run, so it is left as it is"
            )
    return path


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, join(escape_glob(str(folder)), pattern)
    )
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents. Do nothing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for directories that the caller wrote in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
