"""Tests for encoding, sequence packing and token files, using the tokenizer as a reference."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snapfold.llm import tokens
from snapfold.llm.bins import assign_bins
from snapfold.llm.packing import pack_documents
from snapfold.llm.token_files import END_OF_TEXT, count_tokens, write_token_files
from snapfold.llm.tokens import Encoder, read_tokenizer
from tests.comparison import collect_sorted_rows
from tests.llm.texts import documents, random_words, table

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　'sà×ßж1.,😀\0",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(read_tokenizer())


def get_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_same_token_ids(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 2)
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [[*get_token_ids(tokenizer, text), 2] for text in texts]


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert_same_token_ids(encoder, tokenizer, texts)


def test_cache_eviction_does_not_change_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 100)
    for seed in range(3):
        assert_same_token_ids(encoder, tokenizer, [" ".join(random_words(seed, 3000))])


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    assert_same_token_ids(
        Encoder(tokenizer_json),
        Tokenizer.from_str(tokenizer_json),
        ["Two  WORDS é", ""],
    )


def test_packed_sequences_preserve_every_document(spark, tokenizer):
    texts = [
        None,
        "",
        " a" * 30,
        " a" * 31,
        " a" * 32,
        " a" * 63,
        " ".join(random_words(0, 9000)),
    ]
    rows = list(
        enumerate([*texts, *[" ".join(random_words(n, n % 40)) for n in range(150)]])
    )
    rows += [rows[20], (None, "no id")]
    packing = pack_documents(documents(spark, rows), capacity=32, partition_items=40)

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*get_token_ids(tokenizer, text), 2], "<u4")
        starts = [0, *range(len(ids) % 32 or 32, len(ids), 32)]
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected[doc_id, piece_index, start, len(piece), piece.tobytes()] += 1
    pieces = packing.pieces.collect()
    assert Counter((*piece[:4], bytes(piece.ids)) for piece in pieces) == expected

    sequences = {row.sequence_id: row.ids for row in packing.sequences().collect()}
    for piece in pieces:
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
    num_tokens = sum(piece.length for piece in pieces)
    assert (
        max(map(len, sequences.values())) == 4 * 32
        and len(sequences) <= 1.02 * num_tokens / 32
    )


def test_exchanging_items_between_partitions_reduces_bin_count(spark):
    rng = random.Random(1)
    rows = [(item_id, rng.randint(15, 70)) for item_id in range(400)]
    items_df = table(spark, rows, item_id=pa.int64(), length=pa.int64())
    baseline, exchanged = (
        assign_bins(items_df, 100, 25, rounds).toPandas() for rounds in (0, 3)
    )
    assert exchanged.bin_id.nunique() < baseline.bin_id.nunique()

    assert sorted(zip(exchanged.item_id, exchanged.length)) == rows
    for _, bin_items in exchanged.sort_values("offset").groupby("bin_id"):
        assert (bin_items.length.cumsum() - bin_items.length == bin_items.offset).all()
        assert bin_items.length.sum() <= 100
    for _, partition in exchanged.groupby("partition"):
        assert {*partition.bins} == {partition.bin_id.nunique()}
        assert (
            partition.length.sum() / 100
            <= partition.bound.max()
            <= partition.bins.max()
        )


@pytest.mark.parametrize("dtype, block_tokens", [("<u2", 1), ("<u4", 7), ("<u2", 1000)])
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, dtype, block_tokens
):
    rng = random.Random(0)
    files = {
        "dense +%20.bin": [rng.randrange(3) * 256 for _ in range(60)] + [0],
        "long.bin": [0, 0, *[5] * 40, 0, *[5] * 20],
        "open.bin": [5] * 14,
        "empty.bin": [],
    }
    expected = []
    for name, ids in files.items():
        # Append a partial token ID to simulate an interrupted copy.
        (tmp_path / name).write_bytes(np.array(ids, dtype).tobytes() + b"\0")
        ends = [position for position, token in enumerate(ids) if token == 0]
        ends += [len(ids)] if any(ids[-1:]) else []
        for doc_index, (prev_end, end) in enumerate(zip([-1, *ends], ends)):
            expected.append(
                (name, doc_index, prev_end + 1, end - prev_end - 1, end < len(ids))
            )
    counts_df = count_tokens(spark, str(tmp_path), 0, dtype, block_tokens=block_tokens)
    assert collect_sorted_rows(counts_df) == sorted(expected, key=repr)


def test_token_files_round_trip_using_scanned_offsets(spark, tmp_path, tokenizer):
    rows = [
        *enumerate([None, "", "a <|endoftext|> b", " ".join(random_words(0, 9000))]),
        (None, "é"),
    ]
    out_dir = tmp_path / "token files"
    index_df = write_token_files(documents(spark, [*rows, rows[2]]), str(out_dir))
    scanned_df = count_tokens(spark, str(out_dir), block_tokens=999).join(
        index_df, ["file", "document"]
    )
    texts = []
    for row in scanned_df.collect():
        ids = np.fromfile(out_dir / row.file, "<u2")[row.start :]
        assert ids[row.n_tokens] == END_OF_TEXT
        texts.append((row.doc_id, tokenizer.decode(ids[: row.n_tokens].tolist())))
    assert Counter(texts) == Counter(
        (doc_id, text or "") for doc_id, text in [*rows, rows[2]]
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(out_dir))
