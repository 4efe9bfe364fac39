"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.sources.tables import literal_table

SYLLABLES = {
    "north": ["sk", "or", "ald", "vi", "ng", "ur", "hei", "m", "å", "fj"],
    "south": ["ca", "lo", "mi", "ra", "ño", "te", "zi", "a", "bel", "qu"],
    "east": ["ко", "ра", "ни", "ст", "ва", "ло", "ж", "ет", "да", "мы"],
}

# Names that collide with the operators' output and temporary columns.
CLASHING_NAMES = (
    "row text_key row_id digest node kept keep_id group_size n_bytes fingerprint component "
    "component_id first length piece start offset sequence_id ids score lang_pred prediction best "
    "words passages edit removed n_tokens gram count rank place term terms query_row position "
    "segment id entry action blocked ruling labels _band _lookup_doc_id"
).split() + ["with.dot", "with space"]


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    rng = random.Random(seed)
    sizes = (rng.randint(1, 4) for _ in range(n_words))
    words = ("".join(rng.choices(SYLLABLES[lang], k=size)) for size in sizes)
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, ties, duplicate rows and ids, extreme ids, and long texts and words."""
    return [
        (1, generate_text(1, 80)),
        (1, generate_text(1, 80)),
        (1, generate_text(2, 70)),
        (None, generate_text(1, 80)),
        (None, generate_text(3, 60)),
        (None, None),
        (2, None),
        (3, ""),
        (4, " \t\n\r\x0b\x0c "),
        (5, "Same Length"),
        (6, "SameLength "),
        (7, "one"),
        (8, "naïve 日本語 😀 ÉÉ\x00 <|endoftext|> it's 12,5"),
        (9, "404 - 500 !!!"),
        (10, generate_text(4, 60_000)),
        (11, "x" * 50_000),
        (-(2**63), generate_text(5, 30)),
        (2**63 - 1, generate_text(5, 30) + "\n"),
    ]


def make_documents_df(spark, rows: Sequence[tuple], partitions: int = 3) -> DataFrame:
    return literal_table(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = (
        F.lit("extra").alias(name) for name in CLASHING_NAMES if name not in df.columns
    )
    return df.select("*", *extra_cols)


def read_stored_rows(data_dir: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir) / "documents.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.execute(sql).fetchall()
