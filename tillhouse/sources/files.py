"""Hadoop file system operations that the PySpark API doesn't expose."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession

# Parquet write options. Event text is highly repetitive, so Zstandard compresses it much better than Snappy.
# Small row groups allow a file to be split across tasks.
COMPRESSED_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(4 << 20)}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or directory tree in bytes, or 0 if it doesn't exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        filesystem.getContentSummary(hadoop_path).getLength()
        if filesystem.exists(hadoop_path)
        else 0
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, independent of the working directory and default file system."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they don't exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if there is no such directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.isDirectory(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by renaming a temporary file. The path must not already exist."""
    temp_path = f"{path}.draft-{uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file using ``create_file_atomically``."""
    create_file_atomically(spark, path, text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    filesystem, target_path = _resolve_hadoop_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise FileExistsError(target)


def remove_tree(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively. Only the ``scratch`` module calls this, on directories it created."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.delete(hadoop_path, True)
