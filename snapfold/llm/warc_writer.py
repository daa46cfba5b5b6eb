"""Write web pages as gzipped WARC 1.1 archives with deduplicated payloads."""

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    sha2,
    struct,
    when,
)

from snapfold.llm.files import create_output_folder, open_task_file
from snapfold.llm.steps import stored, no_broadcast
from snapfold.operators.joins import null_safe_join

PAGE_ID_HEADER = "Page-ID"

# Profile URI that the WARC standard defines for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"
_ESCAPED_IN_URLS = " \t\r\n"
_GZIP_LEVEL, _GZIP_FRAMING = 3, 31
_CHUNK_BYTES = 1 << 16


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per page to a new folder and return each ``file`` and its ``records`` count.

    The payload is ``html`` encoded as UTF-8. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the lowest ``page_id`` becomes the response record, and the
    others become revisit records that refer to it. Each record is a separate gzip member, is
    timestamped with ``date`` (default: now), and includes its page ID in a header.

    A null ``html`` is treated as empty, a null ``url`` becomes ``about:blank``, and whitespace in
    URLs is percent-encoded. A page with a null ID omits the page ID header and sorts last.
    Duplicate input rows are each written, with the same record ID.
    """
    uri = create_output_folder(pages.sparkSession, folder)
    warc_date = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _add_record_metadata(pages)
    candidates = records.filter(col("size") >= min_revisit_bytes).drop("payload")
    candidates = stored(candidates, "page-digests")
    original = F.min(struct(isnull("page_id"), "page_id", "record_id", "url"))
    revisits = null_safe_join(
        candidates,
        candidates.groupBy("digest").agg(original.alias("original")),
        ["digest"],
    )
    revisits = stored(
        revisits.filter(col("record_id") != col("original.record_id")), "revisits"
    )
    responses = null_safe_join(
        records, no_broadcast(revisits.select("record_id")), ["record_id"], "anti"
    )
    all_records = responses.unionByName(revisits.withColumn("payload", lit(b"")), True)
    serialized = all_records.select(
        _record_header(warc_date).cast("binary").alias("head"), "payload"
    )
    return stored(
        serialized.mapInArrow(partial(_write, uri), "file string, records long"),
        "archives",
    )


def _add_record_metadata(pages: DataFrame) -> DataFrame:
    """Return the pages with their payload ``size`` and ``digest`` and a deterministic record ID."""
    url = coalesce("url", lit("about:blank"))
    for character in _ESCAPED_IN_URLS:
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select("page_id", url.alias("url"), payload.alias("payload"))
    records = records.withColumns(
        {"size": length("payload"), "digest": sha2("payload", 256)}
    )
    id_hash = md5(concat_ws(" ", "digest", "url", col("page_id").cast("string")))
    uuid = regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return records.withColumn("record_id", concat(lit("<urn:uuid:"), uuid, lit(">")))


def _header_block(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header block: the start line, one line per non-null field, and a blank line."""
    lines = [
        concat(lit(f"{name}: "), lit(v).cast("string")) for name, v in fields.items()
    ]
    return concat_ws(_LINE_END, lit(start_line), *lines, lit(_LINE_END))


def _record_header(warc_date: str) -> Column:
    """Build the WARC and HTTP headers that precede a record's payload."""
    is_revisit = col("original").isNotNull()
    http_header = _header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    warc_header = _header_block(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": warc_date,
            "WARC-Target-URI": col("url"),
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": col("original.record_id"),
            "WARC-Refers-To-Target-URI": col("original.url"),
            "WARC-Refers-To-Date": when(is_revisit, warc_date),
            PAGE_ID_HEADER: col("page_id"),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": length(http_header).cast("long") + length("payload"),
        },
    )
    return concat(warc_header, http_header)


def _write(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    record_count = 0
    with open_task_file(uri, ".warc.gz") as (file_name, stream):
        for batch in chain([first_batch], batches):
            for header, payload in zip(batch["head"], batch["payload"]):
                compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FRAMING)
                stream.write(compressor.compress(header.as_buffer()))
                data = memoryview(payload.as_buffer())
                for start in range(0, len(data), _CHUNK_BYTES):
                    stream.write(
                        compressor.compress(data[start : start + _CHUNK_BYTES])
                    )
                stream.write(
                    compressor.compress(2 * _LINE_END.encode()) + compressor.flush()
                )
            record_count += len(batch)
    yield pa.record_batch({"file": [file_name], "records": [record_count]})
