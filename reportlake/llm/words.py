"""Split a text column into words."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reportlake.llm.arrays import Ragged, hash_spans

WHITESPACE = b" \t\n\v\f\r"

_SPACE = ord(" ")


def _build_translation_table(separators: bytes, *, lower: bool) -> bytes:
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


def _ascii_bytes_except(excluded_chars: str) -> bytes:
    return bytes(code for code in range(128) if chr(code) not in excluded_chars)


# Byte translation tables that map separators to spaces. All but the first also lower-case A-Z.
VERBATIM = _build_translation_table(WHITESPACE, lower=False)
LOWER_CASE = _build_translation_table(WHITESPACE, lower=True)
LETTERS = _build_translation_table(
    _ascii_bytes_except(string.ascii_letters), lower=True
)
LETTERS_AND_DIGITS = _build_translation_table(
    _ascii_bytes_except(string.ascii_letters + string.digits), lower=True
)


class Words(NamedTuple):
    """The words in a batch of texts.

    ``spelled`` has one row per word: its bytes plus a trailing space. Text ``i`` contains the words
    from ``offsets[i]`` (inclusive) to ``offsets[i + 1]`` (exclusive).
    """

    spelled: Ragged
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        """Return one row per text, containing a 64-bit hash of each word."""
        encoded = self.spelled.to_binary().dictionary_encode()
        data, offsets = Ragged.of_bytes(encoded.dictionary)
        dictionary_hashes = hash_spans(data, offsets[:-1], offsets[1:] - 1)
        return Ragged(dictionary_hashes[encoded.indices.to_numpy()], self.offsets)


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Apply ``translation_table`` to each text and split the result into words on spaces."""
    data, offsets = Ragged.of_bytes(texts)
    translated = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    terminated = np.insert(translated, offsets[1:], _SPACE)
    keep_mask = terminated != _SPACE
    word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
    keep_mask[word_ends] = True
    word_bytes = terminated[keep_mask]
    word_offsets = np.concatenate([[0], np.flatnonzero(word_bytes == _SPACE) + 1])
    text_starts = offsets + np.arange(len(offsets))
    return Words(
        Ragged(word_bytes, word_offsets), np.searchsorted(word_ends, text_starts)
    )
