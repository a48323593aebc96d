"""Read WARC archives into a DataFrame with one row per valid record or corrupt byte range."""

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.llm.tasks import LARGE_SLICE_BYTES, Columns, map_batches
from tillhouse.llm.warc import salvage
from tillhouse.operators.balance import skew_safe_join
from tillhouse.sources import executors, files

# Record type for rows that represent a quarantined byte range.
GAP = "gap"

_COLUMNS = {
    "archive": "string",
    "start": "long",
    "end": "long",
    "record_type": "string",
    "problem": "string",
    "record_id": "string",
    "refers_to_record": "string",
    "page_id": "long",
    "url": "string",
    "captured_at": "string",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
}
_ROW_BYTES = 1 << 10


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records and corrupt ranges from all ``.warc`` and ``.warc.gz`` files at or under ``path``.

    Every row includes its ``archive`` and its ``start`` and ``end`` byte offsets. Records have passed
    gzip member, header, length and block digest validation. ``payload`` is the record block without any
    HTTP header, and ``payload_digest`` is the SHA-256 of the payload as read. Rows of type ``GAP`` describe
    skipped bytes, with the reason in ``problem``. Corruption never fails the job, and an empty file or
    directory produces no rows.

    If a multi-record gzip member is corrupt, records before the corruption are recovered when their block
    digests match. They also report the ``problem``, since no checksum has verified their headers.

    Each archive is streamed by one task, which buffers only a few records regardless of compression layout.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(files.escape_glob(path))
    )
    archives = files_df.select("path").filter(col("path").rlike(r"\.warc(\.gz)?$"))
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in _COLUMNS.items())
    records = map_batches(
        archives.repartition(num_partitions), _read_listed_archives, schema
    )
    return records.withColumn(
        "captured_at", col("captured_at").try_cast("timestamp_ntz")
    )


def gaps(records: DataFrame) -> DataFrame:
    """Return the quarantine log: the byte ranges skipped in each archive, with the reason."""
    return records.filter(col("record_type") == GAP).select(
        "archive", "start", "end", "problem"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return responses and revisits, with ``refers_to`` set to the page id of each revisit's original response.

    Revisits inherit all columns prefixed with ``payload`` from that response, or nulls if it is missing.
    Drop ``payload`` itself from the input if only the size and digest are needed. ``records`` is
    scanned three times, so pass a materialized table.
    """
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    records = records.drop("refers_to")
    responses = records.filter(col("record_type") == "response")
    originals = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    ).dropDuplicates(["refers_to_record"])
    revisits = records.filter(col("record_type") == "revisit").drop(*payload_columns)
    resolved = skew_safe_join(revisits, originals, "refers_to_record", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _read_listed_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for archive in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, path = executors.locate(archive)
        with filesystem.open_input_file(path) as file:
            for entry in salvage.scan_archive(file):
                row = {
                    "archive": archive,
                    "start": entry.start,
                    "end": entry.end,
                    **_record_to_row(entry),
                }
                rows.append(tuple(map(row.get, _COLUMNS)))
                buffered_bytes += _ROW_BYTES + row.get("payload_bytes", 0)
                if buffered_bytes >= LARGE_SLICE_BYTES:
                    yield list(zip(*rows, strict=True))
                    rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows, strict=True))


def _record_to_row(entry: salvage.Record | salvage.CorruptRange) -> dict:
    if isinstance(entry, salvage.CorruptRange):
        return {"record_type": GAP, "problem": entry.problem}
    fields = entry.fields
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = entry.block.partition(salvage.BLANK_LINE)[2] if is_http else entry.block
    page_id_match = re.fullmatch("-?[0-9]{1,19}", fields.get("x-page-id", ""))
    return {
        "record_type": fields["warc-type"].lower(),
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": (
            int(page_id_match[0])
            if page_id_match and -(2**63) <= int(page_id_match[0]) < 2**63
            else None
        ),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload,
    }
