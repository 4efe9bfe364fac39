from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reportlake.storage.scratch import materialize
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import to_multiset

STAGES = dict(corpus_pipeline.STAGES)


def corpus(spark, rows):
    lang = F.when(F.col("doc_id") % 3 != 0, "north")
    source = F.lit(None).cast("string")
    n_chars = F.length("text").cast("long")
    metadata_cols = {"lang": lang, "source": source, "n_chars": n_chars}
    return make_documents_df(spark, rows).withColumns(metadata_cols)


def test_each_stage_removes_only_targeted_content(spark):
    clean = {i: generate_text(i, 400) for i in range(1, 21)} | {
        21: generate_text(21, 4_000)
    }
    passage = " ".join(clean[5].split()[100:200])
    dirty = {
        30: "12345 !!!",
        31: clean[2].replace(" ", "", 3),
        32: f"{clean[21]} coda",
        33: f"{generate_text(33, 300)} {passage} {generate_text(34, 300)}",
    }
    docs_df = corpus(spark, [*(clean | dirty).items()])
    outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""), name)
        outputs.append(dict(docs_df.select("doc_id", "text").collect()))
    assert [sorted(texts.keys() - clean) for texts in outputs] == [
        [31, 32, 33],
        [32, 33],
        [33],
        [33],
    ]
    assert all(clean.items() <= texts.items() for texts in outputs)
    assert passage in outputs[2][33] and len(outputs[3][33].split()) < 630
    assert docs_df.filter(F.col("n_chars") != F.length("text")).isEmpty()
    packed_df = STAGES["best_fit_packing"](spark, docs_df, "")
    assert {row.doc_id for row in packed_df.collect()} == outputs[3].keys()


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("language_id", 9),
        ("exact_dedup", 11),
        ("simhash_dedup", 12),
        ("substring_dedup", 18),
    ],
)
def test_stages_preserve_columns_for_edge_cases(spark, name, n_rows):
    docs_df = with_clashing_columns(corpus(spark, edge_case_rows()))
    result_df = STAGES[name](spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    rows = to_multiset(result_df.drop("text", "n_chars"))
    assert (
        rows <= to_multiset(docs_df.drop("text", "n_chars")) and rows.total() == n_rows
    )


def test_all_edge_case_rows_are_packed(spark):
    packed_df = STAGES["best_fit_packing"](
        spark, with_clashing_columns(corpus(spark, edge_case_rows())), ""
    )
    first_chunks = to_multiset(packed_df.filter(F.col("piece") == 0).select("doc_id"))
    assert first_chunks == Counter((doc_id,) for doc_id, _ in edge_case_rows())


def test_empty_input_returns_no_rows(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_end_to_end_packs_most_documents_without_duplicates(spark, tiny_tables):
    texts = dict(read_stored_rows(tiny_tables, "doc_id", "text"))
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, tiny_tables).collect()
    }
    assert (
        0.8 * len(texts)
        < len(packed_ids)
        == len({texts[doc_id] for doc_id in packed_ids})
    )
