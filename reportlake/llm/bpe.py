"""Backtracking byte-pair encoder and offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's text on its own yields the same two tokens (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). Merges therefore don't need to be replayed. The encoder takes
the longest token matched by an Aho-Corasick automaton, falls back to shorter ones until one is
compatible with its neighbour, and backtracks if none is. Failed positions are never retried, so
runtime is linear in the text length. Pair compatibility is computed lazily and cached, since a
corpus needs only a few of the billions of possible pairs.
"""

import hashlib
import json
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from reportlake.llm.arrays import SLICE_BYTES, Ragged, slice_by_size, slice_text_batches
from reportlake.llm.corpus import doc_id, sanitize_text
from reportlake.llm.tokenizing import TextEncoder, Vocabulary

_NO_MERGE_RANK = float("inf")
_MAX_CACHED_PAIRS = 400_000


class BacktrackingEncoder:
    """Byte-level BPE encoder that produces the same token IDs as the ``tokenizers`` library."""

    def __init__(self, vocabulary: Vocabulary):
        model = json.loads(vocabulary.definition)["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ids = model["vocab"]
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        self._rank = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._compatible = lru_cache(_MAX_CACHED_PAIRS)(self._stay_apart)

        # Map each token to the (rank, left, right) of the merge that produces it. Skip unreachable
        # merges, whose inputs can never be adjacent.
        self._made_by = {ids[byte]: (-1, None, None) for byte in ByteLevel.alphabet()}
        for rank, (left, right, merged) in enumerate(merges):
            reachable = left in self._made_by and right in self._made_by
            if reachable and self._stay_apart(left, right, until=rank):
                self._made_by[merged] = (rank, left, right)

        token_bytes = vocabulary.spellings.to_binary().to_pylist()
        text_to_id = {
            token_bytes[token].decode("latin-1"): token for token in self._made_by
        }
        self._lengths = list(map(len, token_bytes))
        self._automaton = ahocorasick.Automaton()
        # Each token's fallback is its longest proper suffix that is also a token.
        self._shorter: list[int | None] = [None] * len(token_bytes)
        for token_text, token in text_to_id.items():
            self._automaton.add_word(token_text, token)
            suffixes = (token_text[start:] for start in range(1, len(token_text)))
            self._shorter[token] = next(
                (text_to_id[s] for s in suffixes if s in text_to_id), None
            )
        self._automaton.make_automaton()
        self._special = {
            name.encode(): [token] for name, token in vocabulary.special.items()
        }

    def _stay_apart(self, left: int, right: int, until: float = _NO_MERGE_RANK) -> bool:
        """Return True if no merge ranked before ``until`` crosses the boundary between the tokens.

        Undoes the merges that produced the two tokens in reverse order. At each step, the pair of
        subtokens at the boundary must not take priority over the merge that was just undone.
        """
        while self._rank.get((left, right), _NO_MERGE_RANK) >= until:
            left_rank, _, left_suffix = self._made_by[left]
            right_rank, right_prefix, _ = self._made_by[right]
            if left_rank > right_rank:
                left, until = left_suffix, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the boundary merge also wins ties here.
                right, until = right_prefix, right_rank + 1
            else:
                return True
        return False

    def _backtrack(self, word: bytes) -> list[int]:
        """Encode a word right to left.

        Relies on the automaton yielding the longest match first at each byte position.
        """
        candidates: list[int | None] = [None] * len(word)
        for end_pos, token in self._automaton.iter(word.decode("latin-1")):
            if candidates[end_pos] is None:
                candidates[end_pos] = token

        tokens, end_pos = [], len(word) - 1
        while end_pos >= 0:
            token = candidates[end_pos]
            if token is None:
                end_pos += self._lengths[tokens.pop()]
                continue
            candidates[end_pos] = self._shorter[token]
            if not tokens or self._compatible(token, tokens[-1]):
                tokens.append(token)
                end_pos -= self._lengths[token]
        return tokens[::-1]

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """Return the token IDs of each word, packed as 32-bit integers."""
        encoded = (self._special.get(word) or self._backtrack(word) for word in words)
        return [array("i", tokens).tobytes() for tokens in encoded]


def decode_ids(ids: Ragged, vocabulary: Vocabulary) -> pa.Array:
    """Decode each row of token IDs to text using the offset table of token bytes."""
    table = vocabulary.spellings
    valid_idx = np.flatnonzero(
        (ids.values >= 0) & (ids.values < len(table.offsets) - 1)
    )
    row_bytes = table.take(ids.values[valid_idx]).joined(
        np.searchsorted(valid_idx, ids.offsets)
    )
    texts = [
        text.decode(errors="replace") for text in row_bytes.to_binary().to_pylist()
    ]
    return pa.array(texts, pa.string())


def _map_encoded(
    df: DataFrame,
    vocabulary: Vocabulary,
    build_columns: Callable[[Ragged], dict],
    schema: str,
) -> DataFrame:
    """Encode each text and return ``doc_id`` plus the columns built from its token IDs."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_text_batches(batches):
            encoder = encoder or TextEncoder(vocabulary, BacktrackingEncoder)
            ids = encoder.encode(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], **build_columns(ids)})

    return df.select(doc_id(), sanitize_text()).mapInArrow(
        encode, f"doc_id long, {schema}"
    )


def encode_documents(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each row's ``text`` without truncation, returning ``doc_id`` and token ``ids``.

    Null or empty text produces an empty array. Special tokens in the text map to their IDs, but
    none are added. Rows with a null ``doc_id`` and duplicate rows are encoded as usual, other
    columns are ignored, and empty input produces an empty DataFrame.
    """
    return _map_encoded(
        df, vocabulary, lambda ids: {"ids": ids.to_lists()}, "ids array<int>"
    )


def decode_documents(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, returning ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null and unknown token IDs are skipped, and invalid
    UTF-8 becomes U+FFFD. Rows and other columns are handled as in :func:`encode_documents`.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for row_slice in slice_by_size(lengths, SLICE_BYTES // 4):
                texts = decode_ids(
                    Ragged.of_lists(batch["ids"][row_slice], missing=-1), vocabulary
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    return df.select(doc_id(), "ids").mapInArrow(decode, "doc_id long, text string")


def compute_round_trip_digests(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute digests of an encode/decode round trip for comparison with another tokenizer.

    Returns ``doc_id``, ``n_tokens``, the SHA-256 of the token IDs as little-endian 32-bit integers
    (``ids_sha256``), and the SHA-256 of the decoded text (``decoded_sha256``).
    """

    def build_round_trip_columns(ids: Ragged) -> dict:
        rows = np.split(ids.values, ids.offsets[1:-1])
        digests = [hashlib.sha256(row).hexdigest() for row in rows]
        return {
            "n_tokens": ids.lengths,
            "ids_sha256": digests,
            "text": decode_ids(ids, vocabulary),
        }

    schema = "n_tokens long, ids_sha256 string, text string"
    decoded_df = _map_encoded(df, vocabulary, build_round_trip_columns, schema)
    return decoded_df.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")
