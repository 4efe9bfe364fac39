"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlake.llm.bpe import compute_round_trip_digests
from reportlake.llm.corpus import in_fold, read_corpus
from reportlake.llm.exact_dedup import find_exact_duplicates
from reportlake.llm.language_id import fit_references, identify_languages
from reportlake.llm.packing import pack_documents
from reportlake.llm.search import build_index, search
from reportlake.llm.simhash import find_near_duplicates
from reportlake.llm.substring_dedup import find_repeated_passages
from reportlake.llm.suffix_tree import score_texts, train_suffix_tree
from reportlake.llm.tokenizing import Vocabulary, load_vocabulary, get_tokenizer_path

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def production_vocabulary() -> Vocabulary:
    """Load the tokenizer vocabulary used to encode the corpus."""
    return load_vocabulary(get_tokenizer_path(TOKENIZER))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_corpus(spark, tables_dir)).drop("text_key")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each piece's position."""
    docs = read_corpus(spark, tables_dir)
    return pack_documents(
        docs, production_vocabulary(), end_id=END_OF_DOCUMENT, capacity=1024
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    docs = read_corpus(spark, tables_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, fit_references(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a seventh of them from training."""
    docs = read_corpus(spark, tables_dir)
    held_out = in_fold(7, 2)
    tree = train_suffix_tree(docs, where=~held_out)
    return score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's SimHash of 4-word shingles and group within Hamming distance 4."""
    docs = read_corpus(spark, tables_dir)
    return find_near_duplicates(docs, shingle_words=4, max_distance=4).drop("text_key")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute digests of each document's token ids and of the text decoded from them."""
    return compute_round_trip_digests(
        read_corpus(spark, tables_dir), production_vocabulary()
    )


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove long passages from each document if they occur earlier in the corpus."""
    return find_repeated_passages(read_corpus(spark, tables_dir))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for each document whose id ends in 00."""
    docs = read_corpus(spark, tables_dir)
    queries = docs.filter(F.col("doc_id") % 100 == 0).withColumnRenamed(
        "doc_id", "query_id"
    )
    return search(build_index(docs), queries, k=10)
