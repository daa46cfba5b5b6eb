"""Scan and write flat files of token ids, with documents delimited only by a separator id."""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    size,
)

from snapfold.llm.arrays import list_array, slice_batches
from snapfold.llm.files import (
    create_output_folder,
    list_files,
    open_file,
    open_task_file,
)
from snapfold.llm.steps import stored
from snapfold.llm.tokens import SLICE_BYTES, Encoder, sanitize_utf8, read_tokenizer
from snapfold.session import get_shuffle_partitions

# The id of <|endoftext|> in the default tokenizer.
END_OF_TEXT = 50256

_SCAN_SCHEMA = "file string, first long, file_tokens long, found long, last_end long, ends array<long>"


def count_tokens(
    spark: SparkSession,
    folder: str,
    separator: int = END_OF_TEXT,
    dtype: str = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """Return ``file``, 0-based ``document``, ``start``, ``n_tokens`` and ``terminated`` per document.

    Files are scanned for separators in independent blocks, so one huge file parallelizes as well as
    many small ones. A running count and maximum over each file's blocks then give the number of
    preceding documents and the start of the current one, even if it spans many blocks.

    Separators are not counted, so two in a row produce a document of 0 tokens. Ids after a file's
    last separator form a document that is not ``terminated``. An empty file has no documents, and a
    truncated id at the end of a file is ignored.
    """
    file_tokens = floor(col("size") / np.dtype(dtype).itemsize)
    block_starts = sequence(lit(0), file_tokens - 1, lit(block_tokens))
    blocks = list_files(spark, folder, pattern).filter(file_tokens > 0)
    blocks = blocks.select(
        "*", file_tokens.alias("file_tokens"), explode(block_starts).alias("first")
    )
    blocks = blocks.repartition(get_shuffle_partitions(spark), "file", "first")
    scan = partial(
        _scan, separator=separator, dtype=np.dtype(dtype), block_tokens=block_tokens
    )
    scanned = stored(blocks.mapInArrow(scan, _SCAN_SCHEMA), "separators")

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_stats = scanned.select(
        "file",
        "first",
        coalesce(F.sum("found").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    previous_ends = F.slice(concat(array("end_before"), "ends"), 1, size("ends"))
    spans = arrays_zip(previous_ends.alias("after"), col("ends").alias("end"))
    documents = scanned.join(running_stats, ["file", "first"]).select(
        "file",
        "file_tokens",
        "documents_before",
        posexplode(spans).alias("number", "span"),
    )
    return documents.select(
        "file",
        (col("documents_before") + col("number")).alias("document"),
        (col("span.after") + 1).alias("start"),
        (col("span.end") - col("span.after") - 1).alias("n_tokens"),
        (col("span.end") < col("file_tokens")).alias("terminated"),
    )


def _scan(
    batches: Iterator[pa.RecordBatch],
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the document end offsets in each block, skipping blocks that have none."""
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = block["first"]
        file_tokens = block["file_tokens"]
        num_tokens = min(block_tokens, file_tokens - start)
        with open_file(block["uri"]) as file:
            data = file.read_at(num_tokens * dtype.itemsize, start * dtype.itemsize)
        ids = np.frombuffer(data, dtype, num_tokens)
        ends = start + np.flatnonzero(ids == separator)
        if start + num_tokens == file_tokens and ids[-1] != separator:
            ends = np.append(ends, file_tokens)
        if len(ends):
            row = {name: [block[name]] for name in ("file", "first", "file_tokens")}
            row |= {"found": [len(ends)], "last_end": ends[-1:]}
            yield pa.record_batch(row | {"ends": list_array(ends, [len(ends)])})


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    separator: int = END_OF_TEXT,
    dtype: str = "<u2",
) -> DataFrame:
    """Tokenize all rows into a new folder and return ``doc_id``, ``file`` and ``document`` for each.

    Null text is treated as empty. Special token strings in a text are encoded as ordinary text. The
    job fails if a text still produces the separator, or an id that does not fit in ``dtype``.
    """
    tokenizer = read_tokenizer(tokenizer_file)
    uri = create_output_folder(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, max_bytes=SLICE_BYTES)
        if (first_slice := next(slices, None)) is None:
            return
        encoder = Encoder(tokenizer, specials_as_text=True)
        docs_written = 0
        with open_task_file(uri, ".bin") as (file_name, stream):
            for batch in chain([first_slice], slices):
                ids, num_docs = encoder.encode(batch["text"], separator)[0], len(batch)
                if (
                    np.count_nonzero(ids == separator) != num_docs
                    or ids.max() > np.iinfo(dtype).max
                ):
                    raise ValueError(
                        f"Ids must fit {dtype}, and texts must not yield {separator}."
                    )
                stream.write(ids.astype(dtype))
                locations = {
                    "file": pa.repeat(file_name, num_docs),
                    "document": docs_written + np.arange(num_docs),
                }
                yield pa.record_batch({"doc_id": batch["doc_id"]} | locations)
                docs_written += num_docs

    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8("text").alias("text"))
    # Sort so that every task attempt writes the same file and reports the same locations.
    texts = texts.sortWithinPartitions("doc_id", "text")
    return stored(
        texts.mapInArrow(write_partition, "doc_id long, file string, document long"),
        "token-files",
    )
