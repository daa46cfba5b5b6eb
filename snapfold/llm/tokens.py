"""Encode batches of texts as token ids, using a tokenizer in the ``tokenizers`` format."""

import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from snapfold.llm.arrays import binary_array, text_bytes
from snapfold.llm.words import WHITE_SPACE

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Larger slices have more duplicate words to reuse, but need a few times their size in memory.
SLICE_BYTES = 4 << 20

_SPACE, _LETTER, _STOP, _OTHER = range(4)
_CHAR_CLASSES = (WHITE_SPACE, string.ascii_letters, ".,")
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            char_class
            for char_class, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        _OTHER,
    )
    for byte in range(256)
)
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]
_MAX_REMEMBERED_BYTES = 32 << 20
# Matches a word of Latin or Cyrillic letters, which the byte-level pre-tokenizer never splits.
_SINGLE_PIECE_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ѿ]+\z"
# Byte-level tokenizers map non-printable bytes to consecutive code points starting at 256.
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
_BYTE_TO_CODEPOINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def read_tokenizer(file: str | None = None) -> str:
    """Read the tokenizer definition in ``file``, or the default byte-level BPE in ``$TOKENIZER_DIR``."""
    return Path(file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


class Encoder:
    """Produce the same ids as the tokenizer does for whole texts, without adding special tokens.

    A byte-level tokenizer never merges across word boundaries, so in that case each distinct word,
    including its leading whitespace, is tokenized once and cached.
    """

    def __init__(self, definition: str, specials_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._takes_words = _takes_words(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array, separator: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``separator`` after each text, and the text offsets."""
        if not self._takes_words:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            id_lists = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            text_starts = np.arange(len(texts) + 1)
        else:
            words, text_starts = _split_at_word_ends(texts)
            words = words.dictionary_encode()
            id_lists = self._look_up(words.dictionary).take(words.indices)
        offsets = id_lists.offsets.to_numpy()[text_starts]
        ids = np.insert(id_lists.flatten().to_numpy(), offsets[1:], separator)
        return ids, offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.full(len(words), -1)
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(uncached_words)])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        tokenizer = self._tokenizer
        tokenize_piece = self._tokenizer.model.tokenize

        def encode_word(word: bytes, is_single_piece: bool) -> list[int]:
            if is_single_piece:
                return [
                    token.id
                    for token in tokenize_piece(
                        word.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                    )
                ]
            return tokenizer.encode(word.decode(), add_special_tokens=False).ids

        single_piece_mask = pc.match_substring_regex(
            words.cast(pa.large_string()), _SINGLE_PIECE_PATTERN
        )
        columns = (
            column.to_numpy(zero_copy_only=False).tolist()
            for column in (words, single_piece_mask)
        )
        return pa.array(map(encode_word, *columns), pa.list_(pa.uint32()))


def _takes_words(tokenizer: Tokenizer) -> bool:
    """Check whether the pieces from ``_split_at_word_ends`` encode to the same ids as the whole text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            re.fullmatch(r"<[^\s.,]+>", token.content)
            and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _split_at_word_ends(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace, a comma or a period ends a word.

    Returns the pieces and the index of each text's first piece.
    """
    data, offsets = text_bytes(texts)
    char_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    before = char_classes[:-1]
    after = char_classes[1:]
    is_word_end = (after == _SPACE) & (before != _SPACE) | (after == _STOP) & (
        before == _LETTER
    )
    splits = np.flatnonzero(is_word_end) + 1
    follows_unicode_space = np.isin(
        data[splits - 2].astype(np.int32) << 8 | data[splits - 1],
        _UNICODE_SPACE_SUFFIXES,
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[splits[~follows_unicode_space]] = is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    return binary_array(data, splits), np.searchsorted(splits, offsets)
