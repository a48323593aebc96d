"""Materialize intermediate results in the cluster's shared checkpoint directory.

A DataFrame reused by several steps is written once as Parquet. This truncates its lineage, protects
against executor loss, and gives Spark accurate size statistics for choosing a join strategy.
"""

from collections.abc import Iterable
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files

# Unique subdirectory of the shared scratch root that holds everything this process writes there.
_PROCESS_FOLDER = f"tillhouse-{uuid4().hex}"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A single-machine session may use its warehouse folder instead."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root, to be cleaned up by ``remove_process_folders``."""
    return f"{get_scratch_root(spark)}/{_PROCESS_FOLDER}/{prefix}-{uuid4().hex}"


def remove_process_folders(spark: SparkSession) -> None:
    """Delete all of this process's scratch directories. Call at shutdown, once no DataFrames are needed."""
    files.remove_tree(spark, f"{get_scratch_root(spark)}/{_PROCESS_FOLDER}")


def remove_if_process_owned(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Delete the paths that are inside this process's scratch directory and return the ones skipped."""
    process_prefix = f"{get_scratch_root(spark)}/{_PROCESS_FOLDER}/"
    skipped_paths = []
    for path in paths:
        if path.startswith(process_prefix) and ".." not in path.removeprefix(
            process_prefix
        ).split("/"):
            files.remove_tree(spark, path)
        else:
            skipped_paths.append(path)
    return skipped_paths


class ScratchFolder:
    """A temporary directory for intermediate results, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def new_path(self) -> str:
        """Return a unique path in this directory."""
        return f"{self._folder}/{uuid4().hex}"

    def keep(self, df: DataFrame, **write_options: str) -> DataFrame:
        """Materialize ``df`` as Parquet using ``write_options`` and return a DataFrame that reads it back."""
        path = self.new_path()
        df.write.options(**write_options).parquet(path)
        return self._spark.read.schema(df.schema).parquet(files.escape_glob(path))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        files.remove_tree(self._spark, self._folder)


def materialize(df: DataFrame, **write_options: str) -> DataFrame:
    """Materialize ``df`` with ``ScratchFolder.keep``. The files outlive the call so lazy results can still read them."""
    return ScratchFolder(df.sparkSession).keep(df, **write_options)
