"""Write pages to WARC 1.1 archives with one gzip member per record, deduplicating identical payloads."""

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    md5,
    sha2,
    struct,
    to_json,
)

from tillhouse.llm.tasks import Columns, map_batches
from tillhouse.llm.warc.salvage import BLANK_LINE
from tillhouse.operators.balance import broadcast_if_small
from tillhouse.sources import executors, files
from tillhouse.sources.scratch import materialize

ARCHIVE_BYTES = 1 << 30
MIN_REVISIT_BYTES = 100
GZIP_LEVEL = 4

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    archive_bytes: int = ARCHIVE_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Append one record per row of ``pages`` (page_id, url, html) to ``folder``. ``captured_at`` must be in UTC.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the lowest id is
    written as a response and the rest as revisits of it. Returns each new ``archive`` with its ``records``
    and ``bytes``. Tasks write to hidden temporary files, and only those from attempts that Spark accepted
    are renamed, so losing an executor does not create duplicate records.

    Null html is written as an empty payload, and a null or empty url as ``about:blank``. Whitespace and
    control characters in URLs are percent-encoded. Null ids sort last. Rows that match in all three
    columns produce identical records. Empty input produces an empty directory.
    """
    spark = pages.sparkSession
    files.make_folder(spark, folder)
    folder = files.qualify_path(spark, folder)
    records = _mark_duplicate_payloads(pages, min_revisit_bytes)
    write_partition = partial(
        _write_temp_archives, folder, f"{captured_at:%Y-%m-%dT%H:%M:%SZ}", archive_bytes
    )
    archives = materialize(
        map_batches(
            records, write_partition, "archive string, records long, bytes long"
        )
    )
    map_batches(archives.select("archive"), _publish, "archive string").write.format(
        "noop"
    ).mode("append").save()
    return archives


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload and record key, plus the ``original`` record's key for duplicate payloads."""
    pages = pages.select(
        "page_id",
        "url",
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    pages = pages.withColumn("digest", sha2("payload", 256))
    pages = pages.withColumn("key", md5(to_json(struct("page_id", "url", "digest"))))
    originals = (
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(struct(isnull("page_id"), "page_id", "key"))["key"].alias("original"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
        .drop("n")
    )
    return pages.join(broadcast_if_small(materialize(originals)), "digest", "left")


def _write_temp_archives(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    members = (
        _build_page_member(page.as_py(), date)
        for batch in batches
        for page in batch.to_struct_array()
    )
    for first_member in members:
        filename = f"{uuid4().hex}.warc.gz"
        record_count = 0
        filesystem, path = executors.locate(f"{folder}/{filename}")
        with filesystem.open_output_stream(
            _get_temp_path(path), compression=None, buffer_size=1 << 20
        ) as stream:
            bytes_written = stream.write(_build_warcinfo_member(filename, date))
            for member in chain([first_member], members):
                bytes_written += stream.write(member)
                record_count += 1
                if bytes_written >= archive_bytes:
                    break
        yield [f"{folder}/{filename}"], [record_count], [bytes_written]


def _publish(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for filesystem, path in map(executors.locate, batch["archive"].to_pylist()):
            # A previous task attempt may have already renamed the file.
            if filesystem.get_file_info(path).type == fs.FileType.NotFound:
                filesystem.move(_get_temp_path(path), path)
        yield batch.columns


def _get_temp_path(path: str) -> str:
    folder, _, filename = path.rpartition("/")
    return f"{folder}/_{filename}.draft"


def _build_warcinfo_member(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: Tillhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_member(page: Mapping, date: str) -> bytes:
    is_revisit = page["original"] not in (None, page["key"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["key"], date),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(page["original"], date) if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "X-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return _build_gzip_member(
        fields,
        _HTTP_HEADER % len(page["payload"]) + (b"" if is_revisit else page["payload"]),
    )


def _record_id(key: str, date: str) -> str:
    return (
        f"<{UUID(bytes=hashlib.md5(f'{key} {date}'.encode()).digest(), version=3).urn}>"
    )


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    block_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in {**fields, **block_fields}.items()
            if value is not None
        ),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE,
        GZIP_LEVEL,
        wbits=31,
    )
