"""Byte-level BPE vocabularies and batch encoding that tokenizes each distinct word only once.

A byte-level tokenizer pre-tokenizes text into *words*, such as runs of letters with their leading
space, and never merges across word boundaries. It is therefore enough to encode the distinct words
in a batch and assemble each text's token IDs from the results.
"""

import json
import os
import re
import sys
from collections.abc import Callable
from functools import cache
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Regex, Tokenizer
from tokenizers.normalizers import Replace
from tokenizers.pre_tokenizers import ByteLevel

from reportlake.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

# Maps each word to its token IDs, packed into bytes as little-endian 32-bit integers.
WordEncoder = Callable[[list[bytes]], list[bytes]]

_MAX_CACHED_WORDS = 500_000
_WORDS_PER_CALL = 256

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_CODEPOINT_TO_BYTE = {0x100 + index: byte for index, byte in enumerate(_UNPRINTABLE)}

# The character classes that byte-level pre-tokenization separates, and the contraction suffixes
# that it splits off after an apostrophe.
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class Vocabulary(NamedTuple):
    """A byte-level BPE tokenizer definition and its lookup tables.

    ``definition`` is the tokenizer JSON, ``spellings`` maps token IDs to bytes, ``special`` maps
    added tokens to IDs, and ``kinds`` maps code points to character classes.
    """

    definition: str
    spellings: Ragged
    special: dict[str, int]
    kinds: np.ndarray


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    match_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported))
        and not spec["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[option] for token in spec["added_tokens"] for option in match_options
        )
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Map every code point to its character class.

    Uses the ``tokenizers`` regex engine because other engines use different Unicode versions.
    """
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        matching_chars = Replace(Regex(f"[^{pattern}]+"), "").normalize_str(all_chars)
        char_classes[list(map(ord, matching_chars))] = char_class
    return char_classes


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` JSON file. Executors receive its content and need no access to it.

    Raises ``ValueError`` unless it describes byte-level BPE without normalisation.
    """
    definition = Path(path).read_text(encoding="utf-8")
    spec = json.loads(definition)
    if not _is_plain_byte_bpe(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    id_to_bytes = {
        token_id: token.translate(_CODEPOINT_TO_BYTE).encode("latin-1", "replace")
        for token, token_id in spec["model"]["vocab"].items()
    }
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    id_to_bytes |= {
        token_id: content.encode() for content, token_id in special_tokens.items()
    }
    tokens = pa.array(
        [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], pa.binary()
    )
    return Vocabulary(
        definition, Ragged.of_bytes(tokens), special_tokens, _build_char_class_table()
    )


def library_encoder(vocabulary: Vocabulary) -> WordEncoder:
    """Build a ``tokenizers`` word encoder, single-threaded by default as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_lengths = vocabulary.spellings.lengths

    def encode_batch(words: list[bytes]) -> list[int]:
        texts = [[word.decode() for word in words]]
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return tokenizer.encode_batch_fast(texts, **options)[0].ids

    def encode(words: list[bytes]) -> list[bytes]:
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(encode_batch, batches)), "<i4")
        byte_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        token_offsets = np.searchsorted(
            lengths_to_offsets(token_lengths[ids]), byte_offsets
        )
        return (
            Ragged(ids.view(np.uint8), token_offsets * ids.itemsize)
            .to_binary()
            .to_pylist()
        )

    return encode


def _mark_word_starts(
    chars: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a word. Words never span a boundary."""
    is_space = char_classes == _SPACE
    is_start = is_boundary.copy()
    # A run of one character class is a word, but a space attaches to the following run.
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (chars[:-1] != ord(" "))
    is_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    apostrophes = np.flatnonzero(is_start[:-1] & (chars == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[chars[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def find_word_offsets(texts: Ragged, vocabulary: Vocabulary) -> np.ndarray:
    """Return each word's starting byte offset, plus the end offset. A special token is one word."""
    decoded = texts.values.tobytes().decode()
    chars = np.frombuffer(decoded.encode("utf-32-le"), np.int32)
    char_offsets = np.flatnonzero(np.append(texts.values & 0xC0 != 0x80, True))
    boundaries = np.searchsorted(char_offsets, texts.offsets)
    special_tokens = sorted(vocabulary.special, key=len, reverse=True)
    pattern = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
    spans = [
        m.span()
        for bounds in pairwise(boundaries)
        for m in pattern.finditer(decoded, *bounds)
    ]
    special_starts, special_ends = np.array(spans, np.int64).reshape(-1, 2).T

    is_boundary = np.zeros(len(char_offsets), bool)
    is_boundary[np.concatenate([boundaries, special_starts, special_ends])] = True
    is_start = _mark_word_starts(chars, vocabulary.kinds.take(chars), is_boundary)
    is_start[concat_ranges(special_starts + 1, special_ends - special_starts - 1)] = (
        False
    )
    return char_offsets[is_start]


class TextEncoder:
    """Encodes text columns using a word encoder and a bounded cache of encoded words."""

    def __init__(
        self, vocabulary: Vocabulary, word_encoder: Callable[[Vocabulary], WordEncoder]
    ):
        self._vocabulary = vocabulary
        self._encode_words = word_encoder(vocabulary)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Ragged:
        """Return one row of token IDs per text. ``texts`` must be valid UTF-8 with no nulls."""
        text_bytes = Ragged.of_bytes(texts)
        word_offsets = find_word_offsets(text_bytes, self._vocabulary)
        words = Ragged(text_bytes.values, word_offsets).to_binary().dictionary_encode()
        ids = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        first_word_indices = np.searchsorted(word_offsets, text_bytes.offsets)
        return ids.take(words.indices.to_numpy()).joined(first_word_indices)

    def _ids_of(self, words: list[bytes]) -> Ragged:
        word_cache = self._known
        if len(word_cache) > _MAX_CACHED_WORDS:
            word_cache.clear()
        cache_misses = [word for word in words if word not in word_cache]
        word_cache.update(zip(cache_misses, self._encode_words(cache_misses)))
        packed = Ragged.of_bytes(
            pa.array(map(word_cache.get, words), pa.binary(), size=len(words))
        )
        return Ragged(packed.values.view("<i4"), packed.offsets // 4)
