"""Helpers for small metadata files, using the same Hadoop file systems as Spark's readers."""

import json
import re
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def join(*parts: str) -> str:
    """Join the parts of a path or URI."""
    return "/".join([parts[0].rstrip("/"), *parts[1:]])


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers do not expand it as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, if they are missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _extract_paths(spark, fs.listStatus(hadoop_path))
    )


def list_matching_paths(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Return the paths under a folder that match a glob, relative to that folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, join(escape_glob(folder), glob))
    depth = glob.count("/") + 1
    matches = _extract_paths(spark, fs.globStatus(hadoop_path))
    return ["/".join(path.split("/")[-depth:]) for path in matches]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    outer, inner = sorted(
        join(qualify_path(spark, path), "") for path in (first, second)
    )
    return inner.startswith(outer)


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file using :func:`create_file`."""
    create_file(spark, path, json.dumps(content).encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


class ManagedFolder:
    """A uniquely named folder owned by this process, and therefore the only kind it deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.spark = spark
        self.path = join(parent, f"{prefix}-{uuid4().hex}")

    def discard(self, *subpath: str) -> None:
        """Recursively delete the folder or a subfolder. Use only for intermediate results."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, join(self.path, *subpath))
        fs.delete(hadoop_path, True)


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    """Return the paths of a ``FileStatus`` array, fetched from the JVM in a single transfer."""
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = paths and getattr(spark._jvm, "scala.Predef").genericWrapArray(
        paths
    ).mkString("\0")
    return joined.split("\0") if joined else []


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
