"""Exact counts of the word n-grams of a corpus, one order at a time, and tables of them.

A word is its 64-bit hash, and an n-gram is the hash that :func:`extend` makes of its *context*
(all words but the last) and its last word. Each order counts the followers of those contexts that
a filter lets through.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlake.llm.arrays import Ragged, find_run_starts, slice_text_batches
from reportlake.llm.words import LOWER_CASE, split_words
from reportlake.operators.skew import shuffle_partitions

# The token that ends a text, and the context of its first word. No word can be a space.
BOUNDARY = xxhash.xxh64_intdigest(b" ") >> 1

_ROTATION = 17
_FILTER_CELLS = 1 << 21
_FILTER_SHIFTS = (40, 46, 52, 58)
_FEWEST_DIRECTORY_BITS = 14
_MOST_DIRECTORY_BITS = 22
_COUNT_BATCH_SIZE = 2_000_000
_PARTIAL_COUNTS_SCHEMA = (
    "shard int, context array<long>, word array<long>, count array<int>"
)


def extend(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a context followed by a word. The empty context is 0."""
    unsigned = context.view(np.uint64)
    return (unsigned << _ROTATION | unsigned >> (64 - _ROTATION)).view(np.int64) ^ word


def extend_column(context: str, word: str) -> Column:
    """:func:`extend` for columns."""
    high = F.shiftleft(context, _ROTATION)
    low = F.shiftrightunsigned(context, 64 - _ROTATION)
    return high.bitwiseOR(low).bitwiseXOR(F.col(word))


def tokenize_with_boundaries(texts: pa.Array) -> Ragged:
    """One row per text: its words, with A-Z lower-cased, between two of :data:`BOUNDARY`."""
    words, offsets = split_words(texts, LOWER_CASE).hashes()
    tokens = np.insert(words, np.repeat(offsets, 2)[1:-1], BOUNDARY)
    return Ragged(tokens, offsets + 2 * np.arange(len(offsets)))


def grams_by_order(tokens: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1, 2, ..., the n-gram that ends at each token, and whether it is within one text."""
    grams = tokens.values
    inside = np.ones(len(tokens.values), bool)
    while True:
        yield grams, inside
        grams = extend(np.roll(grams, 1), tokens.values)
        inside = np.roll(inside, 1)
        inside[tokens.offsets[:-1]] = False


def build_bloom_filter(grams: DataFrame) -> np.ndarray:
    """A Bloom filter of the column ``gram``, of 16 MB however many there are.

    The fuller it gets the less work it saves, but it never changes a result.
    """
    bits = " | ".join(
        f"shiftleft(1L, int((gram >> {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    cell = F.col("gram").bitwiseAND(_FILTER_CELLS - 1).cast("int")
    filled = grams.groupBy(cell).agg(F.bit_or(F.expr(bits))).toArrow()
    cells = np.zeros(_FILTER_CELLS, np.int64)
    cells[filled[0].to_numpy()] = filled[1].to_numpy()
    return cells


def may_hold(cells: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """False for the n-grams that are certainly not in a :func:`gram_filter`."""
    cell = cells.take(grams & (_FILTER_CELLS - 1))
    found = 1
    for shift in _FILTER_SHIFTS:
        found = found & cell >> (grams >> shift & 63)
    return found.astype(bool)


def _bucket(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> (64 - bits)) + (1 << (bits - 1))


class GramTable(NamedTuple):
    """Sorted keys, their values, and a directory of where the keys of each leading bits start."""

    keys: np.ndarray
    values: np.ndarray
    directory: np.ndarray

    @classmethod
    def of_sorted(cls, keys: np.ndarray, values: np.ndarray) -> "GramTable":
        """The table of ascending keys. One more is added, at which every search ends."""
        bits = min(
            _MOST_DIRECTORY_BITS, max(_FEWEST_DIRECTORY_BITS, len(keys).bit_length())
        )
        keys = np.append(keys, np.iinfo(np.int64).max)
        sizes = np.bincount(_bucket(keys, bits), minlength=1 << bits).astype(np.int32)
        return cls(keys, values, np.cumsum(sizes, dtype=np.int32) - sizes)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "GramTable":
        """The table of keys in any order."""
        order = np.argsort(keys)
        return cls.of_sorted(keys[order], values[order])

    @classmethod
    def of_set(cls, keys: Iterable[int]) -> "GramTable":
        """A table that only tells whether it holds a key."""
        keys = np.fromiter(keys, np.int64)
        return cls.of(keys, keys)

    def __reduce__(self) -> tuple:
        """Every executor keeps a broadcast on disk, so a table travels packed."""
        keys = self.keys[:-1].view(np.uint8).reshape(-1, 8).T
        parts = (
            pa.compress(it.tobytes(), "zstd", asbytes=True)
            for it in (keys, self.values)
        )
        return _deserialize_table, (len(self.values), self.values.dtype, *parts)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys it holds, and the values of those. Hashes spread evenly, so each is near."""
        places = self.directory.take(
            _bucket(wanted, len(self.directory).bit_length() - 1)
        )
        behind = np.flatnonzero(self.keys.take(places) < wanted)
        while len(behind):
            places[behind] += 1
            behind = behind[self.keys[places[behind]] < wanted[behind]]
        found = self.keys.take(places) == wanted
        return found, self.values.take(places[found])

    def get(self, wanted: np.ndarray) -> np.ndarray:
        """The value of each key, or 0 if it holds none."""
        found, values = self.find(wanted)
        result = np.zeros(len(wanted), values.dtype)
        result[found] = values
        return result


def _deserialize_table(
    size: int, value_type: np.dtype, keys: bytes, values: bytes
) -> GramTable:
    digits = np.frombuffer(
        pa.decompress(keys, 8 * size, "zstd", asbytes=True), np.uint8
    )
    values = pa.decompress(values, value_type.itemsize * size, "zstd", asbytes=True)
    keys = digits.reshape(8, size).T.flatten().view(np.int64)
    return GramTable.of_sorted(keys, np.frombuffer(values, value_type))


def _find_candidates(
    tokens: Ragged, order: int, shorter: np.ndarray | None
) -> np.ndarray:
    """Two rows: the context and the word of each occurrence of an n-gram that may be wanted."""
    predicted = np.ones(len(tokens.values), bool)
    predicted[tokens.offsets[:-1]] = False
    contexts = np.zeros_like(tokens.values)
    if order > 1:
        contexts, inside = next(islice(grams_by_order(tokens), order - 2, None))
        predicted &= np.roll(inside & may_hold(shorter, contexts), 1)
    at = np.flatnonzero(predicted)
    return np.stack([contexts[at - 1], tokens.values[at]])


def batch_by_size(parts: Iterable, size: Callable, enough: float) -> Iterator[list]:
    """Consecutive parts whose sizes add up to ``enough``. Each list is emptied for the next."""
    held, total = [], 0
    for part in parts:
        held.append(part)
        if (total := total + size(part)) >= enough:
            yield held
            held.clear()
            total = 0
    if held:
        yield held


def _compute_partial_counts(
    candidates: np.ndarray, n_shards: int, spread: int
) -> pa.RecordBatch:
    """The counts of some candidates, as one row of arrays per shard.

    The followers of a context lie side by side, where they compress well, but in ``spread`` shards,
    so that a frequent context does not load one task.
    """
    context, word = candidates
    shard = ((context >> 32) + word % spread) % n_shards
    # Should two n-grams agree in these bits, their counts merely leave in more than one part.
    order = np.argsort(shard << 42 | (context & 0x1FFFFF) << 21 | word >> 43 & 0x1FFFFF)
    firsts = find_run_starts(context[order], word[order])
    distinct = order[firsts]
    counts = np.diff(firsts, append=len(order)).astype(np.int32)
    starts = find_run_starts(shard[distinct])
    offsets = np.append(starts, len(distinct))
    return pa.record_batch(
        {
            "shard": shard[distinct[starts]].astype(np.int32),
            "context": Ragged(context[distinct], offsets).to_lists(),
            "word": Ragged(word[distinct], offsets).to_lists(),
            "count": Ragged(counts, offsets).to_lists(),
        }
    )


def count_grams(
    texts: DataFrame, order: int, shorter: Broadcast | None, min_count: int
) -> DataFrame:
    """The ``gram``, ``context``, ``word`` and ``count`` of all n-grams seen ``min_count`` times.

    From order 2 on, ``shorter`` holds the :func:`gram_filter` of the contexts to count after. The
    followers of a few other contexts may be returned as well.
    """
    n_partitions = shuffle_partitions(texts)
    # All words follow the one empty context, so that needs every shard.
    spread = n_partitions if order == 1 else max(8, n_partitions // 8)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = (
            tokenize_with_boundaries(batch["text"])
            for batch in slice_text_batches(batches)
        )
        parts = (
            _find_candidates(part, order, shorter and shorter.value) for part in tokens
        )
        for held in batch_by_size(parts, lambda part: part.shape[1], _COUNT_BATCH_SIZE):
            yield _compute_partial_counts(np.hstack(held), n_partitions, spread)

    return (
        texts.mapInArrow(count, _PARTIAL_COUNTS_SCHEMA)
        .repartitionById(n_partitions, F.col("shard"))
        .select("shard", F.inline(F.arrays_zip("context", "word", "count")))
        .groupBy("shard", "context", "word")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
        .select(
            extend_column("context", "word").alias("gram"), "context", "word", "count"
        )
    )
