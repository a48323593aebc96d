"""Load landed files into a raw table, each atomically and exactly once."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, isnull, when
from pyspark.sql.types import StructType

from tillhouse.functions import records
from tillhouse.functions.clock import EPOCH, moment
from tillhouse.functions.measures import null_to_zero
from tillhouse.models.staging import RAW_SCHEMA
from tillhouse.operators.balance import skew_safe_join
from tillhouse.operators.dedupe import get_latest_per_key
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.frames import create_empty_df
from tillhouse.sources.landing import FILE_SCHEMA, LandingFolder
from tillhouse.sources.schemas import SchemaMismatchError
from tillhouse.sources.scratch import ScratchFolder
from tillhouse.sources.tables import PARTITION_COLUMN, ConcurrentWriteError, Table
from tillhouse.sources.warehouse import Warehouse, format_open_partition_name

LEDGER_SCHEMA = (
    f"{FILE_SCHEMA}, rows_parsed bigint, rows_loaded bigint, errors_seen bigint, first_error_row bigint, "
    "is_unreadable boolean"
)
SKIPPED_SCHEMA = f"{RAW_SCHEMA}, is_json boolean"
# Every load reads the whole ledger and adds a partition. Above this limit, the partitions are compacted into one.
MAX_LEDGER_PARTS = 24
_LOAD_PREFIX = "load-"


class LoadSummary(NamedTuple):
    """File and row counts for the files read by one load."""

    files_loaded: int
    files_skipped: int
    rows_loaded: int


@dataclass(frozen=True)
class RawLoader:
    """Loads the table ``raw/<name>`` with one row per record, including its source file, row number and load time.

    Each record is stored as is in ``event_data`` or, if ``columns`` is given, split into those columns by
    ``extract_json_columns``. A file is skipped entirely if it can't be decompressed or has any invalid JSON record.

    Loads are numbered sequentially. A ledger tracks the files read by each load, so later loads don't have to
    scan the table. Ledger entries are written first, and take effect only once the table commit records the load
    number. Each load's rows are published atomically to a dedicated folder that streaming readers can consume.
    If a load fails before publishing, the next load reuses its number and overwrites its output. If it fails
    after publishing, the next load commits it.
    """

    warehouse: Warehouse
    name: str = "raw_events"
    columns: Sequence[str] | None = None

    def table(self) -> Table:
        """Return the raw table, partitioned by load period."""
        return self.warehouse.table("raw", self.name, "loaded_at")

    def ledger(self) -> DataFrame:
        """Return the latest committed ledger entry for each file."""
        entries_df = self._of_finished_loads("ledger", LEDGER_SCHEMA)
        return get_latest_per_key(entries_df, ["source_file"], [PARTITION_COLUMN]).drop(
            PARTITION_COLUMN
        )

    def skipped_records(self) -> DataFrame:
        """Return all quarantined records from skipped files. ``is_json`` is false for the malformed ones."""
        return self._of_finished_loads("skipped", SKIPPED_SCHEMA).drop(PARTITION_COLUMN)

    def report(self) -> Table:
        """Return the table that reports the status of each candidate file in the latest load."""
        return self.warehouse.table("logs", f"{self.name}_load_report")

    def stream(self) -> DataFrame:
        """Stream the raw rows in complete loads, after any adopted rows. Expired folders are excluded."""
        table = self.table()
        reader = self.warehouse.spark.readStream.schema(RAW_SCHEMA)
        reader = reader.option("recursiveFileLookup", True)
        stream_df = reader.parquet(
            files.escape_glob(table.write_folder(_LOAD_PREFIX)) + "*"
        )
        if "adopted" not in table.notes:
            return stream_df
        # A streaming file source accepts a single file only as a glob pattern.
        folder, _, name = files.escape_glob(table.notes["adopted"]).rpartition("/")
        return stream_df.union(reader.parquet(f"{folder}/{{{name}}}"))

    def due_files(self, landing: LandingFolder) -> DataFrame:
        """List the pending landing files that the next load would read."""
        return (
            _join_ledger_status(landing.list_files(), self.ledger())
            .filter("is_due")
            .drop("is_due", "known")
        )

    def adopt(self, parquet_path: str) -> None:
        """Initialize the table from existing raw rows without copying them, and mark their source files as loaded."""
        table = self.table()
        schema = StructType.fromDDL(RAW_SCHEMA)
        if table.exists:
            raise FileExistsError(f"{table.path} already holds a table")
        spark = self.warehouse.spark
        pattern = files.escape_glob(parquet_path)
        if missing_columns := set(schema.names) - set(
            spark.read.parquet(pattern).columns
        ):
            raise SchemaMismatchError(
                f"{parquet_path} lacks the columns {sorted(missing_columns)}"
            )
        raw_df = spark.read.schema(schema).parquet(pattern)
        counts_df = raw_df.groupBy("source_file").agg(
            count("*").alias("rows_parsed"), count("*").alias("rows_loaded")
        )
        _, (last_loaded_at,) = run_concurrently(
            spark,
            [
                lambda: self._store_for_load("ledger", 1, counts_df),
                raw_df.agg(F.max("loaded_at")).first,
            ],
        )
        metadata = {"loads": 1, "adopted": files.qualify_path(spark, parquet_path)}
        table.adopt(
            parquet_path,
            schema,
            format_open_partition_name(last_loaded_at or EPOCH),
            metadata,
        )

    def load(
        self,
        landing: LandingFolder,
        loaded_at: datetime,
        listing_df: DataFrame | None = None,
    ) -> LoadSummary:
        """Load the files that are not yet in the table and write the load ``report``.

        ``listing_df`` restricts the load to a subset of the landing folder's files. A path that is already
        loaded is never reread, even if its contents change. A skipped or empty file is retried once it changes.
        If this load commits an interrupted load, that load's files are included in its summary and report.
        """
        table = self.table()
        resumed = self._commit_written_load(table)
        with ScratchFolder(self.warehouse.spark) as scratch:
            file_status_df = scratch.keep(
                _join_ledger_status(
                    landing.list_files() if listing_df is None else listing_df,
                    self.ledger(),
                )
            )
            pending_files_df = file_status_df.filter("is_due").drop("is_due", "known")
            # The remaining files are either already loaded, or empty or invalid and unchanged since the last read.
            processed_df = file_status_df.filter("NOT is_due").selectExpr(
                "known.*", "known.rows_loaded > 0 AS was_loaded"
            )
            resumed_summary = LoadSummary(0, 0, 0)
            if resumed:
                resumed_df = self._side_table("ledger").read(
                    {f"{table.notes['loads']:09d}"}
                )
                processed_df = processed_df.join(resumed_df, "source_file", "left_anti")
                processed_df, resumed_summary = processed_df.unionByName(
                    resumed_df, allowMissingColumns=True
                ), _summarize_load(resumed_df)
            if table.exists and pending_files_df.isEmpty():
                self.report().replace(_build_load_report(processed_df))
                return resumed_summary
            lines = scratch.keep(
                landing.read_lines(pending_files_df).withColumn(
                    "is_json", records.is_json("line")
                )
            )
            ledger_df, summary = self._commit_load(
                table, pending_files_df, lines, loaded_at
            )
            self.report().replace(
                _build_load_report(
                    processed_df.unionByName(ledger_df, allowMissingColumns=True)
                )
            )
            return LoadSummary(*map(sum, zip(resumed_summary, summary, strict=True)))

    def _commit_load(
        self,
        table: Table,
        pending_files_df: DataFrame,
        lines: DataFrame,
        loaded_at: datetime,
    ) -> tuple[DataFrame, LoadSummary]:
        """Write the ledger, the quarantine and finally the table. Return the new ledger rows and their summary."""
        if self.table().version != table.version:
            raise ConcurrentWriteError(
                f"Another load has changed {table.path} while this one read its files"
            )
        self._fold_ledger()
        load_number = table.notes.get("loads", 0) + 1
        ledger_df = self._store_for_load(
            "ledger", load_number, _build_ledger_rows(pending_files_df, lines)
        )
        raw_df = _build_raw_rows(lines, ledger_df, loaded_at)
        skipped_df = raw_df.filter("is_skipped").drop("is_skipped")
        summary, _ = run_concurrently(
            self.warehouse.spark,
            [
                lambda: _summarize_load(ledger_df),
                lambda: self._store_for_load("skipped", load_number, skipped_df),
            ],
        )
        if summary.rows_loaded or not table.exists:
            accepted_df = raw_df.filter("NOT is_skipped").drop("is_json", "is_skipped")
            accepted_df = (
                extract_json_columns(accepted_df, self.columns)
                if self.columns
                else accepted_df
            )
            temp_folder = table.write_folder()
            accepted_df.write.parquet(
                f"{temp_folder}/{PARTITION_COLUMN}={self.warehouse.period_of(loaded_at)}"
            )
            files.move(
                table.spark,
                temp_folder,
                table.write_folder(f"{_LOAD_PREFIX}{load_number:09d}"),
            )
            self._commit_written_load(table, accepted_df.schema)
        else:
            table.annotate({"loads": load_number})
        return ledger_df, summary

    def _commit_written_load(
        self, table: Table, schema: StructType | None = None
    ) -> bool:
        """Commit the next load to the table. Return False if its output folder doesn't exist."""
        load_number = table.notes.get("loads", 0) + 1
        folder = table.write_folder(f"{_LOAD_PREFIX}{load_number:09d}")
        if not files.exists(table.spark, folder):
            return False
        schema = (
            schema
            or table.spark.read.parquet(files.escape_glob(folder))
            .drop(PARTITION_COLUMN)
            .schema
        )
        table.swap_written((), folder, schema, {"loads": load_number})
        return True

    def _side_table(self, suffix: str) -> Table:
        """Return an auxiliary table partitioned by load number."""
        return self.warehouse.table("raw", f"{self.name}_{suffix}")

    def _finished_loads(self, side_table: Table) -> set[str]:
        last_committed_load = self.table().notes.get("loads", 0)
        return {
            partition
            for partition in side_table.partitions
            if int(partition) <= last_committed_load
        }

    def _store_for_load(self, suffix: str, number: int, df: DataFrame) -> DataFrame:
        table = self._side_table(suffix)
        partition = f"{number:09d}"
        table.swap({partition}, df, partition=partition)
        return table.read({partition})

    def _of_finished_loads(self, suffix: str, columns: str) -> DataFrame:
        table = self._side_table(suffix)
        df = create_empty_df(
            self.warehouse.spark,
            StructType.fromDDL(f"{columns}, {PARTITION_COLUMN} string"),
        )
        if committed_partitions := self._finished_loads(table):
            df = df.unionByName(
                table.read_with_partition(committed_partitions),
                allowMissingColumns=True,
            ).select(df.columns)
        return df

    def _fold_ledger(self) -> None:
        table = self._side_table("ledger")
        if len(table.partitions) > MAX_LEDGER_PARTS:
            committed_partitions = self._finished_loads(table)
            table.swap(
                committed_partitions, self.ledger(), partition=max(committed_partitions)
            )


def _join_ledger_status(listing_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Join each file to its ledger entry (``known``) and flag whether it needs to be read (``is_due``)."""
    joined_df = listing_df.join(
        ledger_df.selectExpr("source_file", "struct(*) AS known"), "source_file", "left"
    )
    has_changed = "known.size_bytes != size_bytes OR known.modified_at != modified_at"
    is_due = expr(f"known IS NULL OR (known.rows_loaded = 0 AND ({has_changed}))")
    # Rebalance to avoid small files: a listing has one task per few dozen files, and each would write its own file.
    return joined_df.withColumn("is_due", is_due).hint("rebalance", "source_file")


def _build_ledger_rows(pending_files_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Build one ledger row per file. The trailing null line of an unreadable file counts as a malformed record."""
    is_malformed = ~col("is_json")
    counts_df = lines.groupBy("source_file").agg(
        count("*").alias("records"),
        count_if(is_malformed).alias("errors"),
        F.min(when(is_malformed, col("file_row_number"))).alias("first_error_row"),
        bool_or(isnull("line")).alias("is_unreadable"),
    )
    return pending_files_df.join(counts_df, "source_file", "left").selectExpr(
        *pending_files_df.columns,
        "coalesce(records, 0) AS rows_parsed",
        "IF(errors = 0, records, 0) AS rows_loaded",
        "coalesce(errors, 0) AS errors_seen",
        "first_error_row",
        "is_unreadable IS TRUE AS is_unreadable",
    )


def _build_raw_rows(
    lines: DataFrame, ledger_df: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Convert lines to raw rows, setting ``is_skipped`` on every row of a file that has errors."""
    joined_df = skew_safe_join(lines, ledger_df, "source_file").withColumn(
        "loaded_at", moment(loaded_at)
    )
    return joined_df.selectExpr(
        "line AS event_data",
        "source_file",
        "file_row_number",
        "loaded_at",
        "is_json",
        "errors_seen > 0 AS is_skipped",
    )


def _summarize_load(ledger_df: DataFrame) -> LoadSummary:
    is_valid = col("errors_seen") == 0
    totals_df = ledger_df.agg(
        count_if(is_valid), count_if(~is_valid), null_to_zero(F.sum("rows_loaded"))
    )
    return LoadSummary(*totals_df.first())


def _build_load_report(ledger_df: DataFrame) -> DataFrame:
    """Convert ledger rows to report rows. Previously loaded files (``was_loaded``) get zero counts."""
    return ledger_df.selectExpr(
        "source_file",
        """CASE WHEN was_loaded THEN 'already_loaded' WHEN is_unreadable THEN 'unreadable'
                WHEN errors_seen > 0 THEN 'load_failed' ELSE 'loaded' END AS status""",
        "IF(was_loaded, 0, rows_parsed) AS rows_parsed",
        "IF(was_loaded, 0, rows_loaded) AS rows_loaded",
        "IF(was_loaded, 0, errors_seen) AS errors_seen",
        "first_error_row",
    )


def extract_json_columns(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``event_data`` with string columns extracted from its top-level JSON fields, ignoring ASCII case.

    If keys differ only by case, the greatest by code point is used, so lowercase takes precedence.
    """
    parsed_df = records.with_json_object(
        raw_df, "event_data", "map<string, string>", "members"
    )
    json_columns = (
        col("members")[records.find_key_ignore_case("members", name)].alias(name)
        for name in columns
    )
    return parsed_df.select(*raw_df.drop("event_data").columns, *json_columns)
