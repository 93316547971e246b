"""Vectorized word tokenization, with words dictionary-encoded per batch of texts.

A word is a run of bytes from a given alphabet. Both alphabets include all non-ASCII bytes, so
UTF-8 does not need to be decoded. Only ASCII letters are lowercased.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from matinee.llm.arrays import lengths_to_offsets, utf8_bytes

LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
LETTERS_AND_DIGITS = LETTERS + string.digits.encode()


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts.

    ``numbers`` holds indices into ``dictionary``, and ``offsets`` marks where each text starts in
    ``numbers``. ``first_bytes`` holds each word's byte offset within its text.
    """

    dictionary: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray
    first_bytes: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def split_words(texts: pa.Array, alphabet: bytes) -> TokenizedTexts:
    data, text_offsets = utf8_bytes(texts)
    translation_table = bytes(
        byte if byte in alphabet else 0 for byte in range(256)
    ).lower()
    normalized = data.tobytes().translate(translation_table)
    is_word_byte = np.frombuffer(b"\0" + normalized + b"\0", np.uint8) != 0
    # True where the bytes on both sides of a position belong to the same word.
    is_mid_word = is_word_byte[:-1] & is_word_byte[1:]
    is_mid_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte[1:] > is_mid_word)
    ends = np.flatnonzero(is_word_byte[:-1] > is_mid_word)

    buffers = map(
        pa.py_buffer,
        (lengths_to_offsets(ends - starts), normalized.translate(None, b"\0")),
    )
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
    encoded = words.dictionary_encode()
    offsets = starts.searchsorted(text_offsets)
    starts -= text_offsets[:-1].repeat(np.diff(offsets))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), offsets, starts.astype(np.int32)
    )
