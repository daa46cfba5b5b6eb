"""Read WARC archives (ISO 28500) as a table of chunks, so no record has to fit in memory."""

import gzip
import hashlib
import io
import itertools
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from snapfold.llm.files import list_files, open_file
from snapfold.llm.steps import stored
from snapfold.operators.joins import null_safe_join

_CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_number": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "chunk_number": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "error": pa.string(),
    }
)
_GZIP_MAGIC = b"\x1f\x8b"
_CORRUPTION_ERRORS = (EOFError, zlib.error, gzip.BadGzipFile)
_MAX_HEADER_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 1024


def read_chunks(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.warc*",
    chunk_bytes: int = 1 << 16,
) -> DataFrame:
    """Read plain or gzipped archives into one row per payload chunk of up to ``chunk_bytes``.

    Each row has ``record_id``, ``chunk_number`` and ``data``, the record's ``record_type`` and
    ``headers`` (with lowercase names), and its location: ``file`` and ``record_number``.
    ``bytes_so_far`` and ``digest_so_far`` (SHA-256) are cumulative, so on the ``is_last`` row they
    cover the full payload. For an HTTP message, the payload is the raw body after the HTTP
    headers. An empty payload produces one empty chunk.

    A record that is truncated or has no valid length ends with an ``error`` row, and reading
    resumes at the next record. Corrupt gzip data produces an ``error`` row and ends the file.
    """
    read_partition = partial(_read_files, chunk_bytes=chunk_bytes)
    return list_files(spark, folder, pattern).mapInArrow(
        read_partition, from_arrow_schema(_CHUNK_SCHEMA)
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the computed ``payload_bytes`` and ``payload_digest``.

    A revisit record takes both from the response it refers to, along with that response's headers
    as ``original_headers``. All three are null if no complete response has the referenced ID.
    """
    records = chunks.where("is_last").drop("chunk_number", "is_last", "data")
    records = stored(records, "warc-records")
    is_original = (col("record_type") == "response") & col("error").isNull()
    originals = records.where(is_original & col("record_id").isNotNull())
    originals = originals.dropDuplicates(["record_id"]).select(
        col("record_id").alias("refers_to"),
        col("headers").alias("original_headers"),
        "bytes_so_far",
        "digest_so_far",
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("bytes_so_far", "digest_so_far")
    revisits = revisits.withColumn("refers_to", col("headers")["warc-refers-to"])
    resolved = null_safe_join(revisits, originals, ["refers_to"], "left")
    return resolved.unionByName(records.where(~is_revisit), True).withColumnsRenamed(
        {"bytes_so_far": "payload_bytes", "digest_so_far": "payload_digest"}
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        with io.BufferedReader(open_file(file["uri"]), 1 << 20) as raw:
            stream = (
                gzip.GzipFile(fileobj=raw)
                if raw.peek(2).startswith(_GZIP_MAGIC)
                else raw
            )
            for row in _read_records(stream, chunk_bytes):
                rows.append(row | {"file": file["file"]})
                buffered_bytes += len(row["data"]) + _BYTES_PER_ROW
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    for number in itertools.count():
        record = _Record(number)
        try:
            while not (line := stream.readline(chunk_bytes + 16)).startswith(b"WARC/"):
                if not line:
                    return
            yield from record.read(stream, chunk_bytes)
        except _CORRUPTION_ERRORS:
            yield record.chunk(b"", is_last=True, error="damaged compression")
            return


def _read_header_lines(stream: BinaryIO, limit: int) -> Iterator[bytes]:
    """Yield lines up to and including the next blank line, reading at most ``limit`` bytes."""
    while line := stream.readline(limit):
        limit -= len(line)
        yield line
        if not line.rstrip(b"\r\n"):
            return


class _Record:
    """Parser for one record that tracks its headers and running payload size and digest."""

    def __init__(self, number: int):
        self._number, self._headers = number, {}
        self._chunks = itertools.count()
        self._bytes = 0
        self._digest = hashlib.sha256()

    def read(self, stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
        self._read_headers(stream)
        length = self._headers.get("content-length", "")
        if not (length.isascii() and length.isdigit() and len(length) < 20):
            yield self.chunk(b"", is_last=True, error="no length")
            return
        remaining = int(length)
        if self._headers.get("content-type", "").lower().startswith("application/http"):
            remaining -= sum(
                map(len, _read_header_lines(stream, min(remaining, _MAX_HEADER_BYTES)))
            )
        is_last = False
        while not is_last:
            read_size = min(remaining, chunk_bytes)
            data = stream.read(read_size)
            remaining -= len(data)
            is_last = not remaining or len(data) < read_size
            yield self.chunk(
                data, is_last, "cut off" if is_last and remaining else None
            )

    def _read_headers(self, stream: BinaryIO) -> None:
        name = None
        for line in _read_header_lines(stream, _MAX_HEADER_BYTES):
            text = line.decode(errors="replace")
            if name and text[0] in " \t":
                self._headers[name] = f"{self._headers[name]} {text.strip()}".strip()
            elif ":" in text:
                name, value = (part.strip() for part in text.split(":", 1))
                existing = self._headers.get(name := name.lower())
                self._headers[name] = f"{existing}, {value}" if existing else value

    def chunk(self, data: bytes, is_last: bool, error: str | None) -> dict:
        self._digest.update(data)
        self._bytes += len(data)
        return {
            "record_number": self._number,
            "record_id": self._headers.get("warc-record-id"),
            "record_type": self._headers.get("warc-type"),
            "headers": self._headers,
            "chunk_number": next(self._chunks),
            "is_last": is_last,
            "data": data,
            "bytes_so_far": self._bytes,
            "digest_so_far": self._digest.hexdigest(),
            "error": error,
        }
