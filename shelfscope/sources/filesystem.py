"""Utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import re
import uuid

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers match ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_arrow_filesystem(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Return a PyArrow file system usable in Python workers, and ``path`` resolved within it."""
    fs, hadoop_path = _resolve(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    if uri.getScheme() == "file":
        return LocalFileSystem(), uri.getPath()
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri.toASCIIString()))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def contains_only_spark_output(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is missing or contains only part files, buckets and metadata."""

    def count_matches(pattern: str) -> int:
        fs, glob = _resolve(spark, join_path(escape_glob(path), pattern))
        return len(fs.globStatus(glob) or [])

    if not exists(spark, path):
        return True
    return not is_file(spark, path) and count_matches("[^._]*") == count_matches(
        "{part-*,bucket=*-of-*}"
    )


def is_write_complete(spark: SparkSession, output: str) -> bool:
    """Return whether ``output`` contains Spark's ``_SUCCESS`` marker."""
    return exists(spark, join_path(output, "_SUCCESS"))


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
    temp_path = join_path(folder, f"_draft-{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    fs, src = _resolve(spark, temp_path)
    _, dst = _resolve(spark, join_path(folder, name))
    if fs.exists(dst) or not fs.rename(src, dst):
        raise FileExistsError(f"{join_path(folder, name)} exists already")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    path = join_path(parent, f"shelfscope-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


class UniqueFolder:
    """A unique output directory in ``parent``, owned by this run and therefore safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self.path = join_path(parent, self.name)
        self._spark = spark

    def remove(self) -> None:
        """Recursively delete the directory."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.delete(hadoop_path, True)
