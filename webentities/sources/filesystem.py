"""Path and file utilities for shared storage, with the file system selected by URL scheme.

These use the Hadoop FileSystem API, so paths resolve exactly as they do in Spark. Python workers have no
Hadoop client and use :mod:`webentities.sources.task_folder` instead.
"""

import posixpath
import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

URL_PATTERN = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)

_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


def join(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``, ignoring extra slashes between components."""
    return "/".join([folder.rstrip("/"), *(name.strip("/") for name in names)])


def is_url(path: str) -> bool:
    """Return whether a path has a URL scheme."""
    return URL_PATTERN.fullmatch(path) is not None


def resolve(prefix: str, path: str) -> str:
    """Resolve ``path`` against ``prefix``, leaving absolute paths and URLs unchanged."""
    return path if path.startswith("/") or is_url(path) else join(prefix, path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URL of a path, so that it resolves identically on every node."""
    filesystem, hadoop_path = hadoop_location(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = hadoop_location(spark, path)
    return filesystem.exists(hadoop_path)


def list_child_names(
    spark: SparkSession, folder: str, holding: str | None = None
) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder doesn't exist.

    If ``holding`` is set, only include subfolders that contain a file with that name.
    """
    filesystem, hadoop_path = hadoop_location(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    if holding is None:
        statuses = filesystem.listStatus(hadoop_path)
    else:
        _, pattern = hadoop_location(
            spark, join(_GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", folder), "*", holding)
        )
        statuses = filesystem.globStatus(pattern)
    # Fetch all paths as one string: a Py4J call per path would take seconds on a large batch log.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    children = (
        posixpath.dirname(path) if holding else path
        for path in joined_paths.split("\0")
        if path
    )
    return sorted(map(posixpath.basename, children))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, hadoop_path = hadoop_location(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker or config file. Fails if it already exists."""
    filesystem, hadoop_path = hadoop_location(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    filesystem, hadoop_path = hadoop_location(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def hadoop_location(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URL."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
