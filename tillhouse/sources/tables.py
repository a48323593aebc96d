"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder exposes partial data to readers and loses the table if the job fails.
Instead, Spark writes every change to a new folder, and a small numbered commit file then lists the
folders that make up the table::

    stg_events/data/write=3f2a.../part=2026-02-27/*.parquet
    stg_events/commits/000000002.json

Partitions that a write doesn't touch are carried over by reference, not copied. Nothing is deleted;
``Table.unused_folders`` lists the candidates for a retention job to clean up.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, expr
from pyspark.sql.types import StructType

from tillhouse.session import sortable_splits
from tillhouse.sources import files
from tillhouse.sources.frames import create_empty_df
from tillhouse.sources.schemas import merge_schemas

PARTITION_COLUMN = "part"
DEFAULT_PARTITION = "none"
_WRITE = "write"
# Minimum rows of a partition that a task should hold to write its own file without a shuffle.
MIN_ROWS_IN_PLACE = 2_000

type Notes = Mapping[str, Any]
type Formulas = dict[str, Column]


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed to the table since this one opened it."""


@dataclass(frozen=True)
class _Commit:
    """Metadata for one table version. ``folders`` maps each data folder to its partition name."""

    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Table:
    """A snapshot of a stored table, at the version this instance opened or last committed.

    ``partition_by`` is a SQL expression for a row's partition name. It must have low cardinality, such
    as one value per day; null maps to ``DEFAULT_PARTITION``. Each partition's files are sorted by
    ``sort_by``, so that a filter on those columns skips most of each file.

    Rows ingested together are usually still co-located. If ``arrived_at`` names the ingestion time
    column, co-located rows are written without a shuffle. The input DataFrame is then evaluated several
    times, so it should be materialised or cheap to recompute.

    Every write accepts ``notes``, metadata committed atomically with the data. Jobs record their
    progress there, so that after a restart they know exactly what the table already contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        arrived_at: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.arrived_at = arrived_at
        self.version = self._newest_version()
        self._commit = self._read_commit(self.version)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self.version > 0

    @property
    def notes(self) -> Notes:
        """The commit metadata accumulated since the last ``replace``."""
        return self._commit.notes

    @property
    def schema(self) -> StructType:
        """The table schema. Columns missing from older files are read as null."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return StructType.fromJson(self._commit.schema)

    @property
    def partitions(self) -> set[str]:
        """The names of the partitions."""
        return set(self._commit.folders.values())

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the Parquet folder paths for the given partitions, or for the whole table."""
        selected = (
            folder
            for folder, name in self._commit.folders.items()
            if partitions is None or name in partitions
        )
        return list(map(self._full_path, selected))

    def unused_folders(self) -> list[str]:
        """Return the folders used only by earlier versions, failed writes or writes still in progress."""
        data_path = f"{self.path}/data"
        write_paths = (
            f"{data_path}/{name}"
            for name in files.list_child_names(self.spark, data_path)
        )
        all_folders = {
            f"{path}/{name}"
            for path in write_paths
            for name in self._partition_folders(path)
        }
        return sorted(all_folders - set(self.folders()))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table."""
        return self._read(
            self.folders(partitions), self.schema, recursiveFileLookup=True
        )

    def read_with_partition(
        self, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but include each row's partition name in ``PARTITION_COLUMN``."""
        schema = self.schema.add(_WRITE, "string").add(PARTITION_COLUMN, "string")
        return self._read(
            self.folders(partitions), schema, basePath=f"{self.path}/data"
        ).drop(_WRITE)

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add ``PARTITION_COLUMN`` with each row's target partition."""
        return df.withColumn(
            PARTITION_COLUMN,
            expr(f"coalesce({self.partition_by}, '{DEFAULT_PARTITION}')"),
        )

    def replace(
        self,
        df: DataFrame,
        notes: Notes | None = None,
        *,
        derived: Formulas | None = None,
    ) -> None:
        """Overwrite the whole table, discarding its previous rows, schema and notes.

        ``derived`` maps columns to expressions over the others. Those columns are recomputed rather than shuffled.
        """
        self._publish(
            df.schema, self._folders_in(self._write(df, derived=derived)), notes or {}
        )

    def append(
        self, df: DataFrame, notes: Notes | None = None, *, partition: str | None = None
    ) -> None:
        """Append rows to their partitions, or all to the given ``partition``, which needs no rebalancing shuffle."""
        self.swap((), df, notes, partition=partition)

    def swap(
        self,
        partitions_to_drop: Collection[str],
        df: DataFrame,
        notes: Notes | None = None,
        *,
        partition: str | None = None,
    ) -> None:
        """Drop the given partitions and ``append`` the rows in one commit. New columns are merged into the schema."""
        self.swap_written(
            partitions_to_drop, self._write(df, partition), df.schema, notes
        )

    def write_folder(self, write_id: str | None = None) -> str:
        """Return the parent path of a write's partition folders, generating a write id if none is given."""
        return f"{self.path}/data/{_WRITE}={write_id or uuid4().hex}"

    def swap_written(
        self,
        partitions_to_drop: Collection[str],
        folder: str,
        schema: StructType,
        notes: Notes | None = None,
    ) -> None:
        """Like ``swap``, but commit data already written to a ``write_folder``."""
        schema = merge_schemas(self.schema, schema) if self.exists else schema
        retained_folders = {
            path: name
            for path, name in self._commit.folders.items()
            if name not in partitions_to_drop
        }
        self._publish(
            schema,
            retained_folders | self._folders_in(folder),
            {**self.notes, **(notes or {})},
        )

    def annotate(self, notes: Notes) -> None:
        """Commit notes without changing any data."""
        self._publish(self.schema, self._commit.folders, {**self.notes, **notes})

    def adopt(
        self,
        parquet_path: str,
        schema: StructType,
        partition: str,
        notes: Notes | None = None,
    ) -> None:
        """Register existing Parquet data in place as the table's only partition. It must not be moved or modified."""
        self._publish(
            schema,
            {files.qualify_path(self.spark, parquet_path): partition},
            notes or {},
        )

    def _read(
        self, folders: Iterable[str], schema: StructType, **options: str | bool
    ) -> DataFrame:
        paths = [files.escape_glob(folder) for folder in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).options(**options).parquet(*paths)

    def _full_path(self, folder: str) -> str:
        return (
            f"{self.path}/data/{folder}" if folder.startswith(f"{_WRITE}=") else folder
        )

    def _write(
        self,
        df: DataFrame,
        partition: str | None = None,
        derived: Formulas | None = None,
    ) -> str:
        folder = self.write_folder()
        if partition or not self.partition_by:
            df = df.orderBy(*self.sort_by) if self.sort_by else df
            df.write.options(**files.COMPRESSED_WRITE_OPTIONS).parquet(
                f"{folder}/{PARTITION_COLUMN}={partition or DEFAULT_PARTITION}"
            )
            return folder
        df = self.with_partition(df)
        if self.arrived_at in df.columns:
            with sortable_splits(df.sparkSession):
                if dense_batches := self._dense_batches(df):
                    # Use a SQL string, since ``isin`` would make a JVM call for each of thousands of values.
                    is_dense = expr(
                        f"{self._batch()} IN ({', '.join(map(str, dense_batches))})"
                    )
                    rebalanced_df = _rebalance(df.filter(~is_dense), derived)
                    self._write_partitions(
                        df.filter(is_dense).union(rebalanced_df), folder
                    )
                    return folder
        self._write_partitions(_rebalance(df, derived), folder)
        return folder

    def _write_partitions(self, df: DataFrame, folder: str) -> None:
        sorted_df = df.sortWithinPartitions(PARTITION_COLUMN, *self.sort_by)
        sorted_df.write.options(**files.COMPRESSED_WRITE_OPTIONS).partitionBy(
            PARTITION_COLUMN
        ).parquet(folder)

    def _batch(self) -> str:
        """Return SQL for a row's batch key: a hash of its partition and ingestion date, independent of its task."""
        return f"hash({PARTITION_COLUMN}, to_date(`{self.arrived_at}`))"

    def _dense_batches(self, df: DataFrame) -> list[int]:
        """Return the keys of the batches concentrated in few enough tasks to be written without a shuffle.

        A batch of any size also qualifies if at least half of its tasks hold ``MIN_ROWS_IN_PLACE`` or more
        rows of its partition.
        """
        row_tasks_df = df.selectExpr(
            PARTITION_COLUMN,
            f"{self._batch()} AS batch",
            "spark_partition_id() AS task",
        )
        fills_file = (
            F.sum("count").over(Window.partitionBy(PARTITION_COLUMN, "task"))
            >= MIN_ROWS_IN_PLACE
        )
        task_counts_df = (
            row_tasks_df.groupBy(*row_tasks_df.columns)
            .count()
            .withColumn("fills_file", fills_file)
        )
        is_dense = (avg("count") >= MIN_ROWS_IN_PLACE) | (
            2 * count_if("fills_file") >= count("*")
        )
        dense_batches_df = (
            task_counts_df.groupBy("batch")
            .agg(is_dense.alias("is_dense"))
            .filter("is_dense")
        )
        return [row.batch for row in dense_batches_df.collect()]

    def _folders_in(self, write_folder: str) -> dict[str, str]:
        basename = write_folder.rpartition("/")[2]
        return {
            f"{basename}/{name}": name.removeprefix(f"{PARTITION_COLUMN}=")
            for name in self._partition_folders(write_folder)
        }

    def _partition_folders(self, write_folder: str) -> list[str]:
        return [
            name
            for name in files.list_child_names(self.spark, write_folder)
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]

    def _publish(
        self, schema: StructType, folders: dict[str, str], notes: Notes
    ) -> None:
        commit = _Commit(schema.jsonValue(), folders, dict(notes))
        try:
            files.create_text(
                self.spark,
                self._commit_path(self.version + 1),
                json.dumps(asdict(commit)),
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} has changed since version {self.version}"
            ) from error
        self.version += 1
        self._commit = commit

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:09d}.json"

    def _read_commit(self, version: int) -> _Commit:
        return (
            _Commit(
                **json.loads(files.read_text(self.spark, self._commit_path(version)))
            )
            if version
            else _Commit()
        )

    def _newest_version(self) -> int:
        """Return the latest version. Versions are contiguous, so exponential search avoids listing years of commits."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


def _rebalance(df: DataFrame, derived: Formulas | None) -> DataFrame:
    """Rebalance so that large partitions span many tasks and small ones get one file, then compute derived columns."""
    rebalanced_df = df.hint("rebalance", PARTITION_COLUMN)
    return rebalanced_df.withColumns(derived) if derived else rebalanced_df
