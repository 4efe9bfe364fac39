import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reportlake.llm import queries
from reportlake.llm.language_id import (
    PhraseCounter,
    fit_references,
    identify_languages,
    filter_by_language_confidence,
)
from reportlake.sources.tables import literal_table
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (lang, generate_text(100 + i, 200, lang))
        for lang in SYLLABLES
        for i in range(10)
    ]
    rows += [(None, generate_text(0, 50)), ("void", None), ("void", "123"), rows[0]]
    return fit_references(
        with_clashing_columns(literal_table(spark, rows, LABELLED_SCHEMA))
    )


def test_predicts_language_of_held_out_documents(spark, small_tables):
    labels = dict(read_stored_rows(small_tables, "doc_id", "lang"))
    rows = queries.predicted_languages(spark, small_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=40))
def test_phrase_count_uses_greedy_longest_match(reference, text):
    n_phrases, start = 0, 0
    while start < len(text):
        ends = [
            end
            for end in range(start + 1, len(text) + 1)
            if text[start:end] in reference
        ]
        n_phrases, start = n_phrases + 1, max(ends, default=start + 1)
    column = np.frombuffer(text.encode() + b"\xff\xff", np.uint8).reshape(-1, 1)
    assert PhraseCounter.of(reference.encode()).count(column).tolist() == [n_phrases]


def test_edge_cases_return_one_prediction_per_row(spark, references):
    assert references.keys() == SYLLABLES.keys()
    docs_df = with_clashing_columns(make_documents_df(spark, edge_case_rows()))
    rows = identify_languages(docs_df, references).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    undetermined = {row.doc_id: row.score for row in rows if row.lang_pred == "und"}
    assert undetermined == dict.fromkeys([None, 2, 3, 4, 9], 0.0)
    assert {row.lang_pred for row in rows if row.doc_id in (1, 10)} == {"north"}


def test_predicts_dominant_language_of_full_text(spark, references):
    text = (
        f"{generate_text(1, 3_000, 'north')} {generate_text(2, 9_000, 'south').upper()}"
    )
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, text)]), references
    )
    assert predictions_df.first().lang_pred == "south"


def test_ties_are_broken_alphabetically(spark):
    prediction = identify_languages(
        make_documents_df(spark, [(1, "abc")]), {"y": b"abc ", "x": b"abc "}
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("x", 0.5)


def test_scoring_is_not_biased_towards_short_references(spark, references):
    docs_df = make_documents_df(spark, [(1, generate_text(7, 100, "south"))])
    assert (
        identify_languages(docs_df, references | {"tiny": b"a "}).first().lang_pred
        == "south"
    )


def test_filter_drops_low_confidence_documents(spark, references):
    rows = [
        (1, generate_text(1, 30)),
        (2, generate_text(2, 8, "east")),
        (3, None),
        (4, "12 34"),
        (5, "日本語の文章"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    filtered_df = filter_by_language_confidence(docs_df, references)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2]


def test_fit_limits_reference_size_and_language_count(spark):
    rows = [
        (lang, generate_text(i, 100, lang))
        for lang in ("north", "south")
        for i in range(200)
    ]
    labelled_df = literal_table(spark, rows, LABELLED_SCHEMA)
    fitted = fit_references(labelled_df, rows_per_language=8, reference_chars=1_024)
    assert all(256 < len(reference.decode()) <= 1_028 for reference in fitted.values())
    with pytest.raises(ValueError, match="languages"):
        fit_references(labelled_df, max_languages=1)


def test_handles_empty_tables(spark, references):
    empty_references = fit_references(literal_table(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(make_documents_df(spark, [(1, "word")]), empty_references)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_documents_df(spark, []), references).count() == 0
