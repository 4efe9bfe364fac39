"""Language identification by cross-parsing entropy.

Each language is modelled by a suffix automaton of a reference text. A document is parsed greedily
into the longest phrases that occur in the reference. Encoding a phrase costs the logarithm of the
reference length, so the normalized phrase count estimates the cross entropy (Ziv and Merhav, "A
Measure of Relative Entropy between Individual Sequences", 1993). The prediction is the language
with the lowest cross entropy.

Texts are normalized to lower-case UTF-8 words, without ASCII digits and punctuation. Each text is
parsed in full, in segments of :data:`SEGMENT_BYTES` that run through the automaton as a vectorized
batch.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlake.llm.arrays import (
    SLICE_BYTES,
    Ragged,
    slice_by_size,
    lengths_to_offsets,
    concat_ranges,
)
from reportlake.llm.corpus import doc_id, sanitize_text
from reportlake.llm.words import LETTERS, split_words
from reportlake.operators.grouping import top_per_group
from reportlake.sources.tables import literal_table

UNDETERMINED = "und"
SEGMENT_BYTES = 512

_EXCERPT_CHARS = 256
_OVERSAMPLING = 2
_PADDING = 0xFF
_MAX_MODEL_BYTES = 1 << 30
_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


def build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return each state's transitions.

    The paths from state 0 match exactly the substrings of ``reference``.
    """
    transitions = [{}]
    suffix_link = [-1]
    depth = [0]
    last = 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][byte]
        if depth[target] > depth[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            depth.append(depth[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    return transitions


class PhraseCounter(NamedTuple):
    """A suffix automaton as a flat transition table that starts a new phrase on each mismatch.

    A state is the offset of its row in ``table``, and ``columns`` maps a byte to its index within
    the row. Each entry is the next state, negated if the byte starts a new phrase.
    """

    table: np.ndarray
    columns: np.ndarray
    unmatched: int
    bits_per_phrase: float

    @classmethod
    def of(cls, reference: bytes) -> "PhraseCounter":
        """Compile a reference text into a transition table."""
        alphabet = sorted(set(reference))
        unseen_column = len(alphabet)
        width = len(alphabet) + 2
        columns = np.full(256, unseen_column, np.uint8)
        columns[alphabet] = range(unseen_column)
        columns[_PADDING] = width - 1

        transitions = build_suffix_automaton(reference)
        table = np.zeros((len(transitions) + 1, width), np.int32)
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        states, symbols, targets = np.array(edges).T
        table[states, columns[symbols]] = targets
        table = np.where(
            table > 0, table, -np.where(table[0] > 0, table[0], len(transitions))
        )
        table[:, -1] = range(len(table))
        # A phrase is encoded as its position in the reference or, if absent, as one literal byte.
        bits = float(np.log2(len(reference) + 256))
        return cls((table * width).ravel(), columns, len(transitions) * width, bits)

    def count(self, segments: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each column of a padded byte matrix."""
        states = np.full(segments.shape[1], self.unmatched, np.int32)
        phrase_counts = np.zeros(segments.shape[1], np.int32)
        for symbols in segments:
            states = self.table.take(np.abs(states) + self.columns.take(symbols))
            phrase_counts += states < 0
        return phrase_counts


def _normalize_texts(texts: pa.Array) -> Ragged:
    words = split_words(pc.utf8_lower(texts), LETTERS)
    return words.spelled.joined(words.offsets)


def _predict(texts: pa.Array, counters: Mapping[str, PhraseCounter]) -> pa.Array:
    normalized = _normalize_texts(texts)
    segment_offsets = lengths_to_offsets(-(-normalized.lengths // SEGMENT_BYTES))
    padded = np.full(segment_offsets[-1] * SEGMENT_BYTES, _PADDING, np.uint8)
    padded[concat_ranges(segment_offsets[:-1] * SEGMENT_BYTES, normalized.lengths)] = (
        normalized.values
    )
    segments = np.ascontiguousarray(padded.reshape(-1, SEGMENT_BYTES).T)

    bits = np.array(
        [
            np.diff(lengths_to_offsets(counter.count(segments))[segment_offsets])
            * counter.bits_per_phrase
            for counter in counters.values()
        ]
    )
    min_bits = bits.min(axis=0)
    return pa.record_batch(
        {
            "lang_pred": pa.array(list(counters)).take(bits.argmin(axis=0)),
            "score": 1 / np.exp2(min_bits - bits).sum(axis=0),
            "bits_per_byte": min_bits / np.maximum(normalized.lengths, 1),
        }
    ).to_struct_array()


def fit_references(
    labelled_docs: DataFrame,
    *,
    rows_per_language: int = 512,
    reference_chars: int = 65_536,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a reference text for each ``lang`` from a bounded sample of its ``text`` values.

    Samples up to ``rows_per_language`` distinct texts per language by hash, then selects excerpts
    from across those texts, totalling up to ``reference_chars`` characters. Rows with no label or
    no letters are skipped, and duplicates count once. Raises ``ValueError`` if there are more than
    ``max_languages`` labels.
    """
    valid_docs = (
        labelled_docs.select(
            F.col("lang").cast("string").alias("lang"), sanitize_text()
        )
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
        .withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    )
    lang_counts = (
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")

    fractions = [
        (lang, _OVERSAMPLING * rows_per_language / count) for lang, count in lang_counts
    ]
    fractions = literal_table(
        valid_docs.sparkSession, fractions, "lang string, share double"
    )
    oversampled = valid_docs.join(F.broadcast(fractions), "lang").filter(
        F.col("draw") <= F.col("share")
    )
    sample = top_per_group(
        oversampled.distinct(), ["lang"], ["draw"], rows_per_language
    )
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_EXCERPT_CHARS}}}"), 0)
    excerpts = sample.select("lang", F.explode(chunks).alias("text"))
    excerpts = excerpts.filter(F.col("text").rlike(_LETTER)).distinct()
    n_excerpts = max(1, reference_chars // _EXCERPT_CHARS)
    selected = top_per_group(
        excerpts, ["lang"], [F.xxhash64("text")], n_excerpts
    ).toArrow()

    selected = selected.sort_by([("lang", "ascending"), ("place", "ascending")])
    normalized = _normalize_texts(selected["text"].combine_chunks()).to_binary()
    references: dict[str, bytes] = {}
    for lang, excerpt in zip(selected["lang"].to_pylist(), normalized.to_pylist()):
        references[lang] = references.get(lang, b"") + excerpt
    return references


def _build_prediction_column(
    docs: DataFrame, references: Mapping[str, bytes]
) -> Column:
    """Build a struct column of ``lang_pred``, ``score`` and ``bits_per_byte`` from ``text``."""
    undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None))
    undetermined = undetermined.cast(f"struct<{_PREDICTION_SCHEMA}>")
    counters, model_bytes = {}, 0
    for lang, reference in sorted(references.items()):
        counters[lang] = PhraseCounter.of(reference)
        model_bytes += counters[lang].table.nbytes
        if model_bytes > _MAX_MODEL_BYTES:
            raise ValueError(
                "The automata are too large to broadcast; fit shorter references."
            )
    if not counters:
        return undetermined
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        {lang: tuple(counter) for lang, counter in counters.items()}
    )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def cross_parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            model = {
                lang: PhraseCounter(*fields)
                for lang, fields in broadcast_model.value.items()
            }
            slices = slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
            yield pa.concat_arrays(
                [_predict(texts[row_slice], model) for row_slice in slices]
            )

    # Mark the UDF nondeterministic so the optimizer never duplicates it into a filter, which would
    # parse each text twice.
    prediction = cross_parse.asNondeterministic()(sanitize_text())
    return F.when(F.col("text").rlike(_LETTER), prediction).otherwise(undetermined)


def identify_languages(docs: DataFrame, references: Mapping[str, bytes]) -> DataFrame:
    """Predict the language of each ``text`` independently, without truncating it.

    Returns one row per input row with ``doc_id``, ``lang_pred``, ``score`` (that language's
    probability, normalized over all languages) and ``bits_per_byte`` (its estimated cross entropy).
    Ties go to the first label in sort order. The result is ``und`` with score 0 if the text is null
    or has no letters, or if ``references`` is empty. Null ids and duplicate rows get no special
    handling. Other columns are ignored, and empty input produces empty output.
    """
    predictions = docs.select(
        doc_id(), _build_prediction_column(docs, references).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language_confidence(
    docs: DataFrame,
    references: Mapping[str, bytes],
    *,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows that confidently match a reference language, with all input columns.

    A row is dropped if :func:`identify_languages` labels it ``und``, scores it below ``min_score``,
    or estimates a cross entropy above ``max_bits_per_byte``. At 8 bits per byte, even the best
    reference offers no compression over the raw bytes, as happens with an unknown script.
    """
    predictions = docs.select(
        F.struct("*").alias("row"),
        _build_prediction_column(docs, references).alias("best"),
    )
    is_confident = (F.col("best.score") >= min_score) & (
        F.col("best.bits_per_byte") <= max_bits_per_byte
    )
    return predictions.filter(is_confident).select("row.*")
