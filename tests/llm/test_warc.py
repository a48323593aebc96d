"""Test WARC round trips and recovery from corrupt archives. All pages and corruption are synthetic."""

import base64
import gzip
import random
import tracemalloc
import zlib
from datetime import datetime
from hashlib import sha1, sha256
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest

from tests.checking import sort_rows, rows_of
from tests.llm.made_up import TABLES, with_clashing_columns
from tests.made_up import create_df
from tillhouse import plain_sql
from tillhouse.llm import queries, warc
from tillhouse.llm.warc import salvage
from tillhouse.sources.scratch import materialize

CAPTURED_AT = datetime(2026, 2, 10, 12)


def record(number: int, block: bytes) -> bytes:
    """Build a record as third-party tools write it: WARC 1.0, a folded header line and a Base32 SHA-1 digest."""
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:%d>\r\n"
        % number
    )
    header += b"WARC-Block-Digest: sha1:%s\r\nContent-Length: %d" % (
        base64.b32encode(sha1(block).digest()),
        len(block),
    )
    return header + b"\r\n\r\n" + block + b"\r\n\r\n"


def scan_blocks_and_gaps(
    content: bytes,
) -> tuple[list[bytes], list[salvage.CorruptRange]]:
    entries = list(salvage.scan_archive(pa.BufferReader(content)))
    spans = sorted({entry[:2] for entry in entries})
    assert [0, *(end for _, end in spans)] == [
        *(start for start, _ in spans),
        len(content),
    ]
    blocks = [entry.block for entry in entries if isinstance(entry, salvage.Record)]
    return blocks, [
        entry for entry in entries if isinstance(entry, salvage.CorruptRange)
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_recovers_all_intact_records_and_rejects_corrupt_blocks(pack, monkeypatch):
    monkeypatch.setattr(salvage, "WINDOW_BYTES", 100)
    rng = random.Random(5)
    blocks = [
        rng.randbytes(size) + b"WARC/1.0\r\n\x1f\x8b\x08\r\n\r\n"
        for size in (0, 9, 300, 40_000, 70, 1, 500)
    ]
    parts = [pack(record(i, block)) for i, block in enumerate(blocks)]
    spans = list(pairwise([0, *accumulate(map(len, parts))]))
    archive = b"".join(parts)
    assert scan_blocks_and_gaps(archive) == (blocks, [])
    for _ in range(300):
        start = rng.randrange(*rng.choice(spans))
        end = start + rng.choice([0, 1, 1, 30, 700])
        recovered_blocks, _ = scan_blocks_and_gaps(
            archive[:start]
            + rng.randbytes(rng.choice([0, 1, end - start, 90]))
            + archive[end:]
        )
        intact_blocks = {
            block
            for block, (span_start, span_end) in zip(blocks, spans, strict=True)
            if span_end <= start or span_start >= end
        }
        assert intact_blocks <= set(recovered_blocks) <= set(blocks)


def test_gaps_report_which_check_failed():
    valid_record = record(1, b"good")
    member = gzip.compress(record(2, b"packed"))
    corruption_cases = {
        "no_record_start": b"junk",
        "bad_header": valid_record[:30],
        "wrong_length": valid_record.replace(b"Length: 4", b"Length: 5"),
        "wrong_digest": valid_record.replace(b"good", b"evil"),
        "truncated_record": valid_record.replace(b"Length: 4", b"Length: 99999"),
        "corrupt_member": member[:-8] + bytes(8),
        "empty_member": gzip.compress(b""),
    }
    for problem, corrupt_bytes in corruption_cases.items():
        assert scan_blocks_and_gaps(valid_record + corrupt_bytes + valid_record) == (
            [b"good"] * 2,
            [(len(valid_record), len(valid_record + corrupt_bytes), problem)],
        )
    assert (
        scan_blocks_and_gaps(valid_record + member[:-9])[1][0].problem
        == "truncated_member"
    )
    assert (
        scan_blocks_and_gaps(valid_record + valid_record[:30])[1][0].problem
        == "truncated_header"
    )
    assert scan_blocks_and_gaps(b"") == ([], [])


def test_recovers_records_within_a_single_gzip_member():
    blocks, (gap,) = scan_blocks_and_gaps(
        gzip.compress(record(1, record(9, b"nested")) + b"junk" + record(2, b"later"))
    )
    assert (
        blocks == [record(9, b"nested"), b"later"] and gap.problem == "no_record_start"
    )


def test_large_gzip_member_is_not_fully_loaded_into_memory(monkeypatch):
    monkeypatch.setattr(salvage, "WINDOW_BYTES", 100_000)
    rng = random.Random(6)
    blocks = [rng.randbytes(rng.randrange(30_000)).hex().encode() for _ in range(400)]
    archive = pa.BufferReader(
        gzip.compress(b"".join(map(record, range(400), blocks)), 1)
    )
    tracemalloc.start()
    try:
        assert all(
            entry.block == block
            for entry, block in zip(salvage.scan_archive(archive), blocks, strict=True)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < sum(map(len, blocks)) / 2


@pytest.mark.parametrize("level", [0, 6])
def test_records_before_gzip_truncation_are_recovered_exactly_once(level):
    rng = random.Random(7)
    blocks = [rng.randbytes(200).hex().encode() for _ in range(40)]
    member = gzip.compress(b"".join(map(record, range(40), blocks)), level)
    first_half = member[: len(member) // 2]
    decompressed = zlib.decompressobj(wbits=31).decompress(first_half)
    intact_blocks = [
        block for i, block in enumerate(blocks) if record(i, block) in decompressed
    ]
    recovered_blocks, gaps = scan_blocks_and_gaps(
        first_half + gzip.compress(record(99, b"later"))
    )
    assert (
        len(intact_blocks) >= 19
        and recovered_blocks == [*intact_blocks, b"later"]
        and gaps
    )


def test_truncated_gzip_member_yields_only_records_with_a_digest_and_flags_them():
    record_without_digest = record(2, b"unproven").replace(
        b"WARC-Block-Digest", b"X-Other"
    )
    member = gzip.compress(
        record(1, b"proven")
        + record_without_digest
        + record(3, random.Random(8).randbytes(300))
    )[:-100]
    recovered_record, gap = salvage.scan_archive(pa.BufferReader(member))
    assert (recovered_record.block, recovered_record.problem) == (
        b"proven",
        "truncated_member",
    )
    assert gap == (0, len(member), "truncated_member")


def test_round_trip_preserves_edge_case_page_payloads(spark, tmp_path):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    long_html = "WARC/1.1\r\n\r\n" * 500_000
    pages = [
        (7, "http://a.test/", duplicate_html),
        (3, "http://a.test/a b\r\nX: y", duplicate_html),
        (None, None, duplicate_html),
    ]
    pages += [
        (1, "", short_html),
        (2, None, short_html),
        (4, None, None),
        (5, None, ""),
        *[(-6, "http://b.test/", long_html)] * 2,
    ]
    archive_dir = str(tmp_path / "web archives [1] 100%")
    pages_df = with_clashing_columns(create_df(spark, pages, TABLES["pages"]))
    archives = warc.write_archives(
        pages_df, archive_dir, CAPTURED_AT, archive_bytes=1000
    ).collect()
    assert (
        sum(archive.records for archive in archives) == len(pages) and len(archives) > 2
    )

    records_df = materialize(warc.read_archives(spark, archive_dir))
    resolved_df = warc.resolve_revisits(records_df)
    expected_revisits = {7: ("revisit", 3), None: ("revisit", 3)}
    assert rows_of(
        resolved_df, "page_id", "payload", "payload_digest", "record_type", "refers_to"
    ) == sort_rows(
        (
            page_id,
            payload,
            sha256(payload).hexdigest(),
            *expected_revisits.get(page_id, ("response", None)),
        )
        for page_id, _, html in pages
        for payload in [(html or "").encode()]
    )
    response_row = resolved_df.filter("page_id = 3").first()
    assert (response_row.url, response_row.captured_at) == (
        "http://a.test/a%20b%0D%0AX:%20y",
        CAPTURED_AT,
    )
    assert warc.gaps(records_df).isEmpty()


def test_corrupt_response_is_reported_and_its_revisit_has_null_payload(spark, tmp_path):
    pages_df = create_df(
        spark,
        [(1, None, "a" * 200), (2, None, "a" * 200), (3, None, "b")],
        TABLES["pages"],
    )
    warc.write_archives(pages_df.coalesce(1), str(tmp_path), CAPTURED_AT)
    start, end = (
        warc.read_archives(spark, str(tmp_path))
        .filter("page_id = 1")
        .select("start", "end")
        .first()
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    content = bytearray(archive.read_bytes())
    # Simulate a temporary file left behind by a task attempt on a lost executor.
    (tmp_path / f"_{archive.name}.draft").write_bytes(content)
    content[end - 6] ^= 0xFF
    archive.write_bytes(content)

    records_df = materialize(warc.read_archives(spark, str(tmp_path)))
    assert rows_of(warc.gaps(records_df), "start", "end", "problem") == [
        (start, end, "corrupt_member")
    ]
    assert rows_of(warc.resolve_revisits(records_df), "page_id", "payload") == [
        (2, None),
        (3, b"b"),
    ]


def test_corpus_round_trip_matches_reference_sql(spark, corpus, corpus_in_duckdb):
    expected = corpus_in_duckdb.sql(plain_sql.statement("archived_pages")).fetchall()
    assert rows_of(queries.warc_round_trip(spark, corpus)) == sort_rows(expected)
