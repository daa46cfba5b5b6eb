"""Tests for WARC archives: exact round trips, third-party records and corrupt records."""

import gzip
import hashlib
import tracemalloc
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa

from snapfold.llm import warc
from snapfold.llm.warc import list_records, read_chunks
from snapfold.llm.warc_writer import write_archives
from tests.comparison import collect_sorted_rows
from tests.llm.texts import random_words, table, with_conflicting_columns


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    # Synthetic pages: one payload resembles a WARC record, and one URL attempts header injection.
    long_text = " ".join(random_words(0, 40_000))
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4
    payloads = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        long_text,
        warc_like,
        long_text,
        "y" * 2000,
    ]
    rows = [(n, f"http://a.test/{n}", html) for n, html in enumerate(payloads)]
    rows += [
        rows[4],
        rows[5],
        (10, None, "z"),
        (None, "http://a.test/\r\nPage-ID: 1", long_text),
    ]
    pages_df = table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    date = datetime(2024, 5, 1, tzinfo=timezone.utc)
    warc_dir = str(tmp_path / "web archive")
    archives_df = write_archives(
        with_conflicting_columns(pages_df), warc_dir, date=date
    )
    assert sum(row.records for row in archives_df.collect()) == len(rows)

    chunks_df = read_chunks(spark, warc_dir, chunk_bytes=1000)
    payload_counts = Counter()
    buffer = b""
    for chunk in chunks_df.orderBy("file", "record_number", "chunk_number").collect():
        assert len(buffer) == 1000 * chunk.chunk_number and chunk.error is None
        buffer += chunk.data
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(buffer),
            sha256_hex(buffer),
        )
        if chunk.is_last:
            payload_counts[buffer.decode()] += 1
            buffer = b""
    assert (
        payload_counts[long_text],
        payload_counts[warc_like],
        payload_counts["x" * 99],
    ) == (1, 1, 2)

    original_ids = {5: "4", 8: "6", None: "6"}
    actual = Counter()
    for record in list_records(chunks_df).collect():
        assert (
            record.headers["warc-payload-digest"] == f"sha256:{record.payload_digest}"
        )
        assert record.headers["warc-date"] == "2024-05-01T00:00:00Z"
        original_id = (
            record.original_headers["page-id"]
            if record.record_type == "revisit"
            else None
        )
        actual[
            record.headers.get("page-id", "None"), record.payload_digest, original_id
        ] += 1
    assert actual == Counter(
        (str(page_id), sha256_hex((html or "").encode()), original_ids.get(page_id))
        for page_id, _, html in rows
    )


def record(record_id: str, block: bytes, *fields: str) -> bytes:
    header = [
        "WARC/1.0",
        f"WARC-Record-ID: {record_id}",
        *fields,
        f"content-length: {len(block)}",
    ]
    return "\r\n".join([*header, "", ""]).encode() + block + b"\r\n\r\n"


def test_lists_all_third_party_and_corrupt_records(spark, tmp_path):
    # Synthetic records, some deliberately corrupted.
    http = record(
        "http", b"HTTP/1.0 200 OK\n\n\xff\x00", "Content-Type:", "\tapplication/http"
    )
    orphan = record("orphan", b"", "WARC-Type: revisit", "WARC-Refers-To: elsewhere")
    missing_length = b"WARC/1.0\r\nWARC-Record-ID: unsized\r\n\r\nlost\r\n\r\n"
    uncompressed = (
        b"junk\n" + http + missing_length + orphan + record("cut", b"0123456789")[:-10]
    )
    (tmp_path / "plain.warc").write_bytes(uncompressed)
    members = (
        gzip.compress(record("whole", b"abc"))
        + gzip.compress(record("torn", b"def"))[:12]
    )
    (tmp_path / "torn.warc.gz").write_bytes(members)
    (tmp_path / "empty.warc").touch()

    records_df = list_records(read_chunks(spark, str(tmp_path), chunk_bytes=3))
    assert collect_sorted_rows(
        records_df.select("record_id", "payload_bytes", "error")
    ) == [
        ("cut", 4, "cut off"),
        ("http", 2, None),
        ("orphan", None, None),
        ("unsized", 0, "no length"),
        ("whole", 3, None),
        (None, 0, "damaged compression"),
    ]


def test_reads_large_record_with_bounded_memory(tmp_path):
    (tmp_path / "huge.warc.gz").write_bytes(
        gzip.compress(record("huge", bytes(64 << 20)), 1)
    )
    tracemalloc.start()
    with gzip.open(tmp_path / "huge.warc.gz") as stream:
        size = max(
            chunk["bytes_so_far"] for chunk in warc._read_records(stream, 1 << 16)
        )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == 64 << 20 and peak < 2 << 20
