import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reportlake.llm import queries
from reportlake.llm.simhash import drop_near_duplicates, find_near_duplicates
from reportlake.llm.vantage_points import (
    VantagePointTree,
    link_fingerprints,
    shard_fingerprints,
)
from reportlake.sources.tables import literal_table
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import to_multiset


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(points, edges) -> dict:
    groups = {point: frozenset([point]) for point in points}
    for left, right in edges:
        if right not in groups[left]:
            groups |= dict.fromkeys(
                groups[left] | groups[right], groups[left] | groups[right]
            )
    return groups


def near_pairs(points, radius=4) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in points
        for b in points
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_clusters(rows) -> Counter:
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    points = {point for _, point in doc_fingerprints}
    groups = connected_components(points, near_pairs(points))

    def get_min_doc_id(point):
        ids = {doc_id for doc_id, other in doc_fingerprints if other in groups[point]}
        return min(ids - {None}, default=None)

    return Counter(
        (doc_id, f"{point:016x}", get_min_doc_id(point))
        for doc_id, point in doc_fingerprints
    )


def generate_fingerprints() -> list[int]:
    """Generate chains with steps just within or beyond the Hamming radius, plus a dense cluster."""
    rng, points = random.Random(5), set()

    def flip_random_bits(point, n_bits):
        return point ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    for _ in range(100):
        point = rng.getrandbits(64)
        for _ in range(6):
            points.add(point := flip_random_bits(point, rng.choice([3, 4, 4, 5])))
    points |= {flip_random_bits(2**63 + 99, rng.randint(0, 3)) for _ in range(400)}
    return [point - 2**64 * (point >= 2**63) for point in points]


def test_query_matches_brute_force(spark, small_tables):
    result_df = queries.near_copies(spark, small_tables).drop("representative")
    assert to_multiset(result_df) == brute_force_clusters(
        read_stored_rows(small_tables, "doc_id", "text")
    )


def test_edge_cases_match_brute_force(spark):
    rows = edge_case_rows() + [(12, generate_text(4, 60_000).upper() + " one more")]
    result_df = find_near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    assert to_multiset(
        result_df.select("doc_id", "fingerprint", "component_id")
    ) == brute_force_clusters(rows)


def test_vp_tree_search_matches_brute_force():
    points = generate_fingerprints()
    tree = VantagePointTree(np.array(points).view(np.uint64))
    pairs = [pair for block in tree.search(tree.points, 4) for pair in zip(*block)]
    assert Counter((points[a], points[b]) for a, b in pairs) == Counter(
        near_pairs(points)
    )


@pytest.mark.parametrize(
    "shard_size", [10_000, 150, 25], ids=["one shard", "one tree", "forest"]
)
def test_sharding_preserves_connected_components(spark, shard_size):
    points = generate_fingerprints()
    fingerprints_df = literal_table(
        spark, [(point,) for point in points], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, 4, shard_size).collect()
    assert connected_components(points, edges) == connected_components(
        points, near_pairs(points)
    )
    assert len(edges) < len(near_pairs(points)) / 2


def test_dense_cluster_is_split_within_shard_size_limit(spark):
    points = generate_fingerprints()
    fingerprints_df = literal_table(
        spark, [(point,) for point in points], "fingerprint long"
    )
    members = (
        shard_fingerprints(fingerprints_df, 4, 200).filter(~F.col("visits")).collect()
    )
    assert sorted(row.fingerprint for row in members) == sorted(points)
    assert max(Counter(row.path for row in members).values()) <= 200


def test_dedup_keeps_one_full_row_per_cluster(spark):
    text = generate_text(1, 3_000)
    rows = [
        (None, text),
        (4, f"{text} coda"),
        (4, f"{text} coda"),
        (9, text),
        (7, generate_text(2, 50)),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows + [(None, None), (None, "")])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter([4, 7, None])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
