"""Pipeline from raw documents to packed training sequences, using ``reportlake.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, so extra columns pass through regardless of their names.
See each operator for how it handles null ids, duplicate rows, ties and very long texts. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlake.llm.corpus import read_corpus
from reportlake.llm.exact_dedup import drop_exact_duplicates
from reportlake.llm.language_id import fit_references, filter_by_language_confidence
from reportlake.llm.packing import pack_documents
from reportlake.llm.queries import END_OF_DOCUMENT, production_vocabulary
from reportlake.llm.simhash import drop_near_duplicates
from reportlake.llm.substring_dedup import drop_repeated_passages
from reportlake.storage.scratch import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles on the labelled documents, then filter by language confidence.

    Unlabelled documents can pass the filter. Texts that are null, empty or have no letters are
    dropped.
    """
    return filter_by_language_confidence(docs, fit_references(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeat occurrences of passages and recompute ``n_chars``. No rows are dropped."""
    return drop_repeated_passages(docs).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and position in a 1,024-token sequence.

    A null or empty text produces only the end-of-document token.
    """
    vocabulary = production_vocabulary()
    return pack_documents(
        docs, vocabulary, end_id=END_OF_DOCUMENT, capacity=1024, with_ids=True
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("substring_dedup", substring_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each in the shared checkpoint directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
