"""Corpus table schemas and helpers for joining per-document results back to the source rows.

A ``doc_id`` may be null or duplicated, so documents are identified by a composite key of the ID and
a text hash (:data:`DOCUMENT_KEY`). Operators read only the columns they name, and pass-through rows
are wrapped in a single struct, so input columns cannot collide with intermediate column names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlake.operators.grouping import attach, first_per_group
from reportlake.storage.scratch import materialize

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
}
DOCUMENT_KEY = ("doc_id", "text_key")


def read_corpus(
    spark: SparkSession, corpus_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from the ``<table_name>.parquet`` file or directory in ``corpus_dir``."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        f"{corpus_dir}/{table_name}.parquet"
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return F.coalesce(
        F.make_valid_utf8(F.col(col_name).cast("string")), F.lit("")
    ).alias(col_name)


def text_key() -> Column:
    """Return the text hash used as the second column of :data:`DOCUMENT_KEY`."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_key")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``crc32(doc_id) % n_folds`` equals ``fold``; false for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def with_document_key(docs_df: DataFrame) -> DataFrame:
    """Select :data:`DOCUMENT_KEY` and a ``row`` struct holding all columns of ``docs_df``."""
    return docs_df.select(doc_id(), text_key(), F.struct("*").alias("row"))


def join_documents(keyed_df: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Join the output of :func:`with_document_key` to a table with at most one row per document.

    Results grow with the corpus, so they are never broadcast. They are far smaller than the texts,
    though, so a shuffle hash join is used to avoid sorting the texts.
    """
    return attach(keyed_df, results_df.hint("shuffle_hash"), DOCUMENT_KEY, how)


def filter_selected_documents(
    docs_df: DataFrame, decisions_df: DataFrame, selected_col: str
) -> DataFrame:
    """Return one row of ``docs_df`` per document that ``decisions_df`` flags in ``selected_col``.

    ``decisions_df`` has one row, with :data:`DOCUMENT_KEY`, for every row of ``docs_df``. Only
    documents that need to be dropped or deduplicated take part in the join.
    """
    summary_df = decisions_df.groupBy(*DOCUMENT_KEY).agg(
        F.bool_or(selected_col).alias("stays"), F.count("*").alias("rows")
    )
    affected_df = materialize(
        summary_df.filter(~F.col("stays") | (F.col("rows") > 1)), "decisions"
    )
    keyed_df = with_document_key(docs_df)
    selected_df = join_documents(keyed_df, affected_df, "left_anti")
    duplicate_keys_df = affected_df.filter("stays")
    if not duplicate_keys_df.isEmpty():
        duplicates_df = join_documents(keyed_df, duplicate_keys_df, "left_semi")
        selected_df = selected_df.unionByName(
            first_per_group(duplicates_df, DOCUMENT_KEY, [F.to_json("row")])
        )
    return selected_df.select("row.*")
