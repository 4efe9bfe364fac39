"""Pack documents into training sequences, splitting only those longer than a sequence.

Documents are tokenized and split into pieces map-side. A single plan for the whole corpus is built
from the histogram of piece lengths (:mod:`reportlake.llm.packing_plan`), which has at most
``capacity`` rows. Each piece then gets a row number among the pieces of the same length, which
determines its slot in the plan.
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from reportlake.llm.corpus import doc_id, sanitize_text
from reportlake.llm.packing_plan import PackingPattern, plan_sequences
from reportlake.llm.tokenizing import TextEncoder, Vocabulary, library_encoder
from reportlake.operators.ordered import BAND, look_back
from reportlake.operators.skew import safe_window_size
from reportlake.sources.tables import literal_table
from reportlake.storage.scratch import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOTS_SCHEMA = "length long, first long, end long, repeats long, first_sequence long, first_offset long"


def _split_token_ids(
    doc_ids: pa.Array, token_ids: Ragged, capacity: int, end_id: int
) -> pa.RecordBatch:
    tokens = np.insert(token_ids.values, token_ids.offsets[1:], end_id)
    n_pieces = token_ids.lengths // capacity + 1
    doc_index = np.repeat(np.arange(len(n_pieces)), n_pieces)
    piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    first_length = (token_ids.lengths % capacity + 1)[doc_index]
    lengths = np.where(piece_index == 0, first_length, capacity)
    pieces = Ragged(tokens, lengths_to_offsets(lengths))
    checksums = map(zlib.crc32, np.split(tokens, pieces.offsets[1:-1]))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": first_length + piece_index * capacity - lengths,
            "length": lengths,
            "ids_crc32": np.fromiter(checksums, np.int64),
            "ids": pieces.to_lists(),
        }
    )


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    *,
    with_ids: bool,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``capacity`` tokens.

    Only the first piece of a document may be shorter.
    """

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_text_batches(batches):
            encoder = encoder or TextEncoder(vocabulary, library_encoder)
            pieces = _split_token_ids(
                batch["doc_id"], encoder.encode(batch["text"]), capacity, end_id
            )
            yield pieces if with_ids else pieces.drop_columns("ids")

    schema = f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA
    return docs.select(doc_id(), sanitize_text()).mapInArrow(tokenize_and_split, schema)


def _build_slots(patterns: Iterable[PackingPattern]) -> list[tuple]:
    """Build one row per pattern and length, mapping a range of piece numbers to their positions."""
    slots, assigned, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in Counter(pattern.lengths).items():
            first = assigned[length]
            assigned[length] += repeats * pattern.sequences
            slots.append(
                (length, first, assigned[length], repeats, sequence_id, offset)
            )
            offset += length * repeats
        sequence_id += pattern.sequences
    return slots


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to materialized :func:`split_into_pieces` output."""
    spark = pieces.sparkSession
    counts = dict(pieces.groupBy("length").count().collect())
    slots = literal_table(
        spark, _build_slots(plan_sequences(counts, capacity)), _SLOTS_SCHEMA
    )

    # Split frequent lengths into enough bands to avoid skew when assigning row numbers.
    rows_per_band = safe_window_size(pieces)
    band_counts = [
        (length, 1 + count // rows_per_band) for length, count in counts.items()
    ]
    order_cols = ["doc_id", "piece", "ids_crc32", "start"]
    banded = pieces.join(
        F.broadcast(literal_table(spark, band_counts, "length long, bands long")),
        "length",
    ).withColumn(BAND, F.pmod(F.xxhash64(*order_cols), "bands"))
    numbered = look_back(banded, ["length"], order_cols, sums={"number": F.lit(1)})

    row_number = F.col("number")
    index_in_slot = F.col("number") - F.col("first")
    return (
        numbered.join(F.broadcast(slots), "length")
        .filter((row_number >= F.col("first")) & (row_number < F.col("end")))
        .select(
            *pieces.columns,
            F.expr("first_sequence + (number - first) DIV repeats").alias(
                "sequence_id"
            ),
            (
                F.col("first_offset")
                + index_in_slot % F.col("repeats") * F.col("length")
            ).alias("offset"),
        )
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    capacity: int = 1024,
    with_ids: bool = False,
) -> DataFrame:
    """Bin-pack every ``text``, followed by ``end_id``, into sequences of ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (its token offset
    in the document), ``length``, ``ids_crc32``, ``ids`` (if ``with_ids`` is set), ``sequence_id``
    (zero-based) and ``offset`` (within that sequence). The pieces in a sequence are contiguous.

    A document is split only if it is longer than a sequence, in which case all pieces but the first
    are full. A null or empty text becomes the single token ``end_id``. Null ids and duplicate rows
    get no special handling, and the order of equal-length pieces depends only on their content and
    ids. Other columns are ignored, and empty input produces empty output.
    """
    pieces = split_into_pieces(docs, vocabulary, capacity, end_id, with_ids=with_ids)
    return place_pieces(materialize(pieces, "pieces"), capacity)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Collect ``ids``, ``doc_ids`` and ``offsets`` per sequence from pieces packed ``with_ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
