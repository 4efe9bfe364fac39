import hashlib
import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reportlake.llm import queries
from reportlake.llm.bpe import BacktrackingEncoder, decode_documents, encode_documents
from reportlake.llm.tokenizing import (
    TextEncoder,
    library_encoder,
    load_vocabulary,
    get_tokenizer_path,
)
from reportlake.sources.tables import literal_table
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import to_multiset

# Fragments that exercise word boundaries, merge tie-breaking and special tokens.
EDGE_CASE_FRAGMENTS = [
    *"aselrvt'.=-_1 \n\t\x1c\x85 　é日😀",
    "the",
    "ing",
    "00",
    "<|endoftext|>",
    "<|",
]
texts = st.one_of(
    st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
)


@pytest.fixture(scope="module", params=[BacktrackingEncoder, library_encoder])
def encoder(request, vocabulary) -> TextEncoder:
    return TextEncoder(vocabulary, request.param)


def encode_text(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_query_matches_reference_tokenizer(spark, small_tables, tokenizer):
    expected = Counter()
    for doc_id, text in read_stored_rows(small_tables, "doc_id", "text"):
        ids = encode_text(tokenizer, text)
        buffers = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            doc_id, len(ids), *(hashlib.sha256(buf).hexdigest() for buf in buffers)
        ] += 1
    assert to_multiset(queries.token_round_trip(spark, small_tables)) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(texts, max_size=6))
def test_token_ids_match_reference_tokenizer_for_arbitrary_text(
    encoder, tokenizer, batch
):
    actual = encoder.encode(pa.array(batch, pa.string())).to_lists().to_pylist()
    assert actual == [encode_text(tokenizer, text) for text in batch]


def test_batched_texts_are_encoded_independently(encoder, tokenizer):
    batch = ["a <|endof", "text|> it'", "s ", " ", "b", "<|endoftext|>", "'ll"]
    actual = encoder.encode(pa.array(batch)).to_lists().to_pylist()
    assert actual == [encode_text(tokenizer, text) for text in batch]


def test_token_unreachable_by_merges_is_not_emitted(vocabulary, tmp_path):
    spec = json.loads(vocabulary.definition)
    byte_tokens = {
        token: idx for token, idx in spec["model"]["vocab"].items() if idx < 256
    }
    spec["model"]["vocab"] = byte_tokens | {"bc": 256, "ab": 257, "abc": 258}
    spec["model"]["merges"], spec["added_tokens"] = ["b c", "a b", "ab c"], []
    (tmp_path / "tiny.json").write_text(json.dumps(spec))
    tiny_encoder = TextEncoder(
        load_vocabulary(tmp_path / "tiny.json"), BacktrackingEncoder
    )
    assert tiny_encoder.encode(pa.array(["abc"])).values.tolist() == [
        byte_tokens["a"],
        256,
    ]


def test_edge_cases_round_trip(spark, vocabulary, tokenizer):
    encoded_df = encode_documents(
        with_clashing_columns(make_documents_df(spark, edge_case_rows())), vocabulary
    )
    expected = Counter(
        (doc_id, tuple(encode_text(tokenizer, text)))
        for doc_id, text in edge_case_rows()
    )
    assert to_multiset(encoded_df) == expected
    decoded_df = decode_documents(with_clashing_columns(encoded_df), vocabulary)
    assert to_multiset(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    )


def test_handles_malformed_input(spark, vocabulary, tokenizer):
    # Deliberately malformed input: a truncated character, out-of-vocabulary ids, invalid UTF-8.
    partial_ids = encode_text(tokenizer, "😀")[:1]
    rows = [(1, None), (2, [None, -5, 64, 99_999]), (3, partial_ids + [64])]
    encoded_df = literal_table(spark, rows, "doc_id long, ids array<int>")
    decoded_df = decode_documents(encoded_df, vocabulary)
    assert dict(decoded_df.collect()) == {
        1: "",
        2: "a",
        3: tokenizer.decode(partial_ids + [64]),
    }
    invalid_df = make_documents_df(spark, [(1, "")]).withColumn(
        "text", F.lit(b"a\xff").cast("string")
    )
    assert encode_documents(invalid_df, vocabulary).first().ids == encode_text(
        tokenizer, "a�"
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(get_tokenizer_path("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark, vocabulary):
    encoded_df = encode_documents(make_documents_df(spark, []), vocabulary)
    assert decode_documents(encoded_df, vocabulary).count() == 0
