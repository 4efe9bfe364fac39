import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reportlake.llm import exact_dedup, queries
from reportlake.llm.duckdb_sql import EXACT_DUPLICATES
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    fetch_sql_rows,
    with_clashing_columns,
)
from tests.support import to_multiset


def brute_force_dedup(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalized = re.sub(r"[ \t-\r]", "", text or "")
        groups[normalized].append((-len(text or ""), doc_id is None, doc_id))
    return Counter(
        (
            member[2],
            min(group)[2],
            len(group),
            rank == 0,
            sha256(normalized.encode()).hexdigest(),
        )
        for normalized, group in groups.items()
        for rank, member in enumerate(sorted(group))
    )


def test_query_matches_duckdb(spark, small_tables):
    expected = Counter(fetch_sql_rows(EXACT_DUPLICATES, small_tables))
    assert to_multiset(queries.exact_copies(spark, small_tables)) == expected


def test_edge_cases_match_brute_force(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, edge_case_rows()))
    assert to_multiset(
        exact_dedup.find_exact_duplicates(docs_df).drop("text_key")
    ) == brute_force_dedup(edge_case_rows())


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 8), (13, 2), (20, 3)])
def test_result_is_independent_of_partition_count_and_fan_in(spark, partitions, fan_in):
    rows = [
        (i, " " * (i % 4) + ("hot" if i % 3 == 0 else str(i % 211))) for i in range(900)
    ]
    result_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, rows, partitions), fan_in=fan_in
    )
    assert to_multiset(result_df.drop("text_key")) == brute_force_dedup(rows)


def test_exchange_rounds_are_logarithmic_and_preserve_parallelism():
    assert exact_dedup.plan_exchange_rounds(8, 2) == [(2, 2), (2, 4), (2, 8)]
    rounds = exact_dedup.plan_exchange_rounds(800_000, 8)
    assert len(rounds) == 7 and 800_000 <= rounds[-1][1] < 1_600_000


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = [(i, ["ab", "cd", "efg"][i % 3]) for i in range(12)]
    digests_df = exact_dedup.digest_rows(make_documents_df(spark, rows, 4), " ")
    colliding_df = digests_df.withColumn("digest", F.lit(bytes(32)))
    groups_df = exact_dedup.merge_digests(colliding_df, 2).select(
        "keep_id", "group_size"
    )
    assert to_multiset(groups_df) == Counter([(0, 4), (1, 4), (2, 4)])


def test_dedup_keeps_one_full_row_per_text(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, edge_case_rows()))
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    rows = to_multiset(deduped_df)
    assert deduped_df.columns == docs_df.columns and rows <= to_multiset(docs_df)
    expected = Counter(row[0] for row in brute_force_dedup(edge_case_rows()) if row[3])
    assert Counter(row[0] for row in rows.elements()) == expected


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.drop_exact_duplicates(make_documents_df(spark, [])).count() == 0
