"""Access the landing directory: gzipped JSON Lines files under ``raw-events/YYYY/MM/DD/HH/``.

Files can have any name and are identified by ``source_file``, their path relative to the landing directory.

Listing and decompression run on the executors. Spark's built-in readers would collect the full listing on
the driver, skip names starting with a dot or an underscore, and fail on a single corrupt file.
"""

import codecs
import gzip
import os
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    make_valid_utf8,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_replace,
    substr,
    timestamp_millis,
    translate,
    when,
)

from tillhouse.functions.clock import (
    EPOCH,
    elapsed_seconds,
    moment,
    parse_iso_date,
    to_utc_ntz,
)
from tillhouse.functions.columns import ColumnOrName
from tillhouse.functions.measures import null_to_zero
from tillhouse.sources import executors, files
from tillhouse.sources.frames import create_small_df

DATED_FOLDER = "raw-events"
FILE_SCHEMA = "source_file string, size_bytes bigint, modified_at timestamp_ntz"
# Gzip isn't splittable, so one task decompresses each file. Its lines are then repartitioned in chunks of about this size.
CHUNK_BYTES = 128 << 10

_BATCH_BYTES = 8 << 20
_DAY_FOLDER_PATTERN = rf"{DATED_FOLDER}/(\d{{4}}/\d\d/\d\d)/"
# A single task lists down to the day directories, which are then distributed across tasks.
_DAY_FOLDER_DEPTH = 4
_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "size_bytes": pa.int64(), "millis": pa.int64()}
)
_LINE_CHUNK_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "lines_before": pa.int64(),
        "lines": pa.list_(pa.binary()),
    }
)
# "" and "." are invalid directory names. These segments are escaped with a "%" prefix, as are any that already look escaped.
_UNSAFE_SEGMENT_PATTERN = r"(?=%*\.?(?:/|\z))"
_SEGMENT_START_PATTERN = "(?<![^/])"

type _Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class LandingFolder:
    """A directory tree where raw event files are delivered."""

    spark: SparkSession
    root: str

    def list_files(self, days: Sequence[date] | None = None) -> DataFrame:
        """List each file's path, compressed size and UTC modification time without opening it.

        ``days`` limits the listing to the directories for those dates.
        """
        directories = (
            [""]
            if days is None
            else [f"{DATED_FOLDER}/{day:%Y/%m/%d}" for day in set(days)]
        )
        schema_ddl = "path string, size_bytes bigint, millis bigint"
        entries = create_small_df(
            self.spark, ({"path": directory} for directory in directories), schema_ddl
        )
        entries = self._map(
            entries,
            partial(_expand_folders, 1 if days else _DAY_FOLDER_DEPTH),
            schema_ddl,
        )
        entries = self._map(
            self._dealt_out(entries, "path"), partial(_expand_folders, None), schema_ddl
        )
        return _to_file_metadata(
            entries.withColumn("modified", timestamp_millis("millis"))
        )

    def watch(self, max_files_per_trigger: int) -> DataFrame:
        """Stream the same metadata as ``list_files``. Skips hidden files and files much older than the newest."""
        schema_ddl = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(schema_ddl)
            .option("recursiveFileLookup", True)
        )
        file_stream = reader.option("maxFilesPerTrigger", max_files_per_trigger).load(
            files.escape_glob(self.root)
        )
        relative_path = substr("path", lit(len(self._qualified_root()) + 2))
        return _to_file_metadata(
            file_stream.select(relative_path, "length", "modificationTime").toDF(
                "path", "size_bytes", "modified"
            )
        )

    def read_lines(self, listing: DataFrame) -> DataFrame:
        """Read each non-blank ``line`` of the files in ``listing``, along with its ``file_row_number``.

        Only the listed files are opened. A leading BOM is stripped and invalid bytes are replaced with U+FFFD.
        A truncated, non-gzip or unreadable file ends with a null line.
        """
        paths = listing.select("source_file", _escape_path("source_file").alias("path"))
        schema_ddl = "source_file string, lines_before bigint, lines array<binary>"
        chunks = self._map(
            self._dealt_out(paths, "path"), _read_file_batches, schema_ddl
        )
        return (
            self._dealt_out(chunks, "source_file", "lines_before")
            .select(
                "source_file",
                "lines_before",
                posexplode("lines").alias("place", "line"),
            )
            .select(
                "source_file",
                (col("lines_before") + col("place") + 1).alias("file_row_number"),
                make_valid_utf8(col("line").cast("string")).alias("line"),
            )
        )

    def restore(self, archive: DataFrame) -> None:
        """Write archived files (source_file, modified_at, gzip_bytes) to the landing directory from the executors.

        Modification times are restored on mounted file systems; other storage backends set their own.
        Paths with a ``..`` segment are rejected to prevent path traversal.
        """
        source_file = col("source_file")
        invalid_path_error = raise_error(
            concat(lit("Not a usable landing path: "), source_file)
        )
        files_to_restore = archive.select(
            when(
                source_file.rlike(rf"{_SEGMENT_START_PATTERN}\.\.(/|\z)"),
                invalid_path_error,
            )
            .otherwise(_escape_path(source_file))
            .alias("path"),
            elapsed_seconds(moment(EPOCH), "modified_at").alias("seconds"),
            "gzip_bytes",
        )
        self._map(files_to_restore, _write, "path string").write.format("noop").mode(
            "append"
        ).save()

    def _qualified_root(self) -> str:
        return files.qualify_path(self.spark, self.root).rstrip("/")

    def _map(
        self,
        df: DataFrame,
        map_fn: Callable[[str, _Batches], _Batches],
        schema_ddl: str,
    ) -> DataFrame:
        executors.distribute_package(self.spark)
        return df.mapInArrow(partial(map_fn, self._qualified_root()), schema_ddl)

    def _dealt_out(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Repartition to a fixed count so AQE doesn't coalesce partitions that are small but expensive to process."""
        return df.repartition(
            self.spark.sparkContext.defaultParallelism, *partition_cols
        )


def _escape_path(source_file: ColumnOrName) -> Column:
    return regexp_replace(
        source_file, _SEGMENT_START_PATTERN + _UNSAFE_SEGMENT_PATTERN, "%"
    )


def _to_file_metadata(entries: DataFrame) -> DataFrame:
    source_file = regexp_replace(
        "path", f"{_SEGMENT_START_PATTERN}%{_UNSAFE_SEGMENT_PATTERN}", ""
    )
    return entries.select(
        source_file.alias("source_file"),
        "size_bytes",
        to_utc_ntz("modified").alias("modified_at"),
    )


def _expand_folders(levels: int | None, root: str, batches: _Batches) -> _Batches:
    """Recursively replace directory entries (null size) with their contents, up to ``levels`` deep (unlimited if None)."""
    filesystem, base_path = executors.locate(root)

    def expand(entries: pa.RecordBatch, depth: int) -> _Batches:
        if depth == levels:
            yield entries
            return
        yield entries.filter(entries["size_bytes"].is_valid())
        for directory in (
            entries["path"].filter(entries["size_bytes"].is_null()).to_pylist()
        ):
            file_infos = filesystem.get_file_info(
                fs.FileSelector(
                    f"{base_path}/{directory}".rstrip("/"), allow_not_found=True
                )
            )
            children = [
                (
                    info.path[len(base_path) + 1 :],
                    info.size,
                    (info.mtime_ns or 0) // 10**6,
                )
                for info in file_infos
            ]
            yield from expand(
                pa.RecordBatch.from_struct_array(
                    pa.array(children, pa.struct(_ENTRY_SCHEMA))
                ),
                depth + 1,
            )

    return _coalesce_batches(
        expanded for batch in batches for expanded in expand(batch, 0)
    )


def _read_file_batches(root: str, batches: _Batches) -> _Batches:
    filesystem, base_path = executors.locate(root)

    def read_chunks_with_offsets(source_file: str, path: str) -> _Batches:
        line_offset = 0
        for lines in _read_line_chunks(filesystem, f"{base_path}/{path}"):
            chunk = pa.ListArray.from_arrays([0, len(lines)], lines)
            yield pa.record_batch(
                [[source_file], [line_offset], chunk], schema=_LINE_CHUNK_SCHEMA
            )
            line_offset += len(lines)

    return _coalesce_batches(
        chunk
        for batch in batches
        for row in batch.to_pylist()
        for chunk in read_chunks_with_offsets(**row)
    )


def _read_line_chunks(filesystem: fs.FileSystem, path: str) -> Iterator[pa.Array]:
    """Yield chunks of non-blank lines from a gzip file, ending with a null if it is corrupt or unreadable.

    Other errors, such as a lost connection, may be transient. They fail the task so Spark retries it.
    """
    try:
        with (
            filesystem.open_input_stream(path, compression=None) as stream,
            gzip.open(stream) as gzip_file,
        ):
            buffered_parts = [
                gzip_file.read(len(codecs.BOM_UTF8))
                .removeprefix(codecs.BOM_UTF8)
                .replace(b"\r", b"\n")
            ]
            if gzip_file.mtime is None:
                raise EOFError("The file has no gzip header")
            while block := gzip_file.read(CHUNK_BYTES):
                complete_lines, newline, remainder = block.replace(
                    b"\r", b"\n"
                ).rpartition(b"\n")
                if newline:
                    yield _non_blank_lines(b"".join([*buffered_parts, complete_lines]))
                    buffered_parts = []
                buffered_parts.append(remainder)
            if any(buffered_parts):
                yield _non_blank_lines(b"".join(buffered_parts))
    except (gzip.BadGzipFile, EOFError, zlib.error, FileNotFoundError, PermissionError):
        yield pa.nulls(1, pa.binary())


def _non_blank_lines(data: bytes) -> pa.Array:
    lines = pc.split_pattern(pa.array([data]), b"\n").flatten()
    return lines.filter(pc.match_substring_regex(lines, "[^ \t]"))


def _write(root: str, batches: _Batches) -> _Batches:
    filesystem, base_path = executors.locate(root)
    for batch in batches:
        for relative_path, mtime, content in zip(*batch.columns, strict=True):
            path = f"{base_path}/{relative_path.as_py()}"
            filesystem.create_dir(path.rpartition("/")[0])
            with filesystem.open_output_stream(path, compression=None) as stream:
                stream.write(content.as_buffer())
            if isinstance(filesystem, fs.LocalFileSystem):
                os.utime(path, (mtime.as_py(), mtime.as_py()))
        yield batch.select(["path"])


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> _Batches:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def get_recent_dates(now: datetime, lookback_days: int | None) -> list[date] | None:
    """Return the last ``lookback_days`` dates, including today, for ``list_files``, or None (all dates) if unset or 0."""
    return (
        [now.date() - timedelta(days=offset) for offset in range(lookback_days)]
        if lookback_days
        else None
    )


def count_new_files_by_day(listing: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Count total files and new files (those not in ``loaded_files``) per day directory.

    Files outside a valid date directory are counted under a null ``folder_date``.
    """
    loaded_paths = (
        loaded_files.select("source_file").distinct().withColumn("is_known", lit(True))
    )
    date_path = regexp_extract("source_file", f"^{_DAY_FOLDER_PATTERN}", 1)
    is_new = col("is_known").isNull()
    return (
        listing.join(loaded_paths, "source_file", "left")
        .groupBy(parse_iso_date(translate(date_path, "/", "-")).alias("folder_date"))
        .agg(
            count("*").alias("file_count"),
            count_if(is_new).alias("new_file_count"),
            null_to_zero(F.sum(when(is_new, col("size_bytes")))).alias("new_bytes"),
            F.max("modified_at").alias("last_modified_at"),
        )
        .withColumn("has_new_files", col("new_file_count") > 0)
    )
