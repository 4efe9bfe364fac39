"""Test name clustering and successor chain resolution against brute-force results."""

import datetime
import random
import re
from itertools import combinations, pairwise
from os.path import commonprefix

import pytest

from reportlake.identity.names import cluster_names
from reportlake.identity.queries import cluster_institution_names
from reportlake.identity.successors import resolve_final_names
from reportlake.operators.graph import connected_components
from reportlake.sources.tables import TABLE_SCHEMAS, literal_table, read_landed
from tests.support import make_landed_df, landed_row


def components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    return groups


def brute_force_clusters(names: set[str]) -> list[tuple]:
    def normalize_name(name: str) -> str:
        unaccented = name.lower().translate(str.maketrans("áéíóúüñ", "aeiouun"))
        without_markers = re.sub(r"\([0-9]+\)", "", unaccented)
        return "".join(
            char for char in without_markers if char.isalpha() or char in "0123456789"
        )

    def is_within_one_edit(left: str, right: str) -> bool:
        shorter, longer = sorted((match_keys[left], match_keys[right]), key=len)
        prefix_len = len(commonprefix([shorter, longer]))
        return longer[prefix_len + 1 :] in (
            shorter[prefix_len:],
            shorter[prefix_len + 1 :],
        )

    match_keys = {name: normalize_name(name) for name in names}
    groups = components(
        names, (pair for pair in combinations(names, 2) if is_within_one_edit(*pair))
    )
    return sorted((name, min(group), len(group)) for name, group in groups.items())


def collect_name_clusters(spark, names) -> list[tuple]:
    landed_df = make_landed_df(
        spark, [landed_row(banco=name) for name in [*names, None]]
    )
    return sorted(map(tuple, cluster_names(landed_df).collect()))


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
def test_name_clusters_match_brute_force(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    names = {
        row.banco
        for row in read_landed(spark, tables_dir).select("banco").distinct().collect()
    }
    actual = sorted(map(tuple, cluster_institution_names(spark, tables_dir).collect()))
    assert actual == brute_force_clusters(names - {None})


def test_matches_one_edit_at_any_position_but_not_two_edits(spark):
    rng = random.Random(3)
    names = {"", "é", "\U0001d51ez"}
    for length in range(5, 19):
        for position in range(length):
            for replacement in ("", "z", "zz"):
                word = "".join(rng.choices("abcdefghijklmnopqrstuvwxy", k=length))
                names |= {word, word[:position] + replacement + word[position + 1 :]}
    assert collect_name_clusters(spark, names) == brute_force_clusters(names)


def test_clusters_similar_short_names_and_very_long_names(spark):
    rng = random.Random(4)
    names = {"".join(rng.choices("abc", k=rng.randint(5, 8))) for _ in range(250)}
    long_name = "".join(rng.choices("ab", k=30_000))
    names |= {
        long_name,
        long_name[:-1],
        long_name[:17_000] + "c" + long_name[17_000:],
        "cc" + long_name,
    }
    assert collect_name_clusters(spark, names) == brute_force_clusters(names)


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path = random.Random(5).sample(range(300), 300)
    edges = [*pairwise(path), *((999, leaf) for leaf in range(500, 700))]
    edges += [(800, 801), (801, 802), (802, 800), (801, 800), (900, 900)]
    groups = components({node for edge in edges for node in edge}, edges)
    expected = {
        node: min(group) for node, group in groups.items() if node != min(group)
    }
    actual = connected_components(literal_table(spark, edges, "a int, b int")).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.items())


def test_resolves_long_chains_cycles_and_out_of_order_notices(spark):
    day = datetime.date(2020, 1, 1)
    notices = [(i, "rename", f"n{i}", f"n{i + 1}", day) for i in range(100)]
    notices += [
        (100, "closure", "n100", None, day),
        (201, "rename", "A", "B", day),
        (202, "rename", "B", "A", day),
        (203, "merger", "late", "n50", day),
    ]
    resolved_df = resolve_final_names(
        literal_table(spark, notices, TABLE_SCHEMAS["institution_changes"])
    )
    actual = {
        row.banco: (row.final_banco, row.hops, row.closed)
        for row in resolved_df.collect()
    }
    assert actual == {f"n{i}": ("n100", 100 - i, True) for i in range(101)} | {
        "A": ("A", 2, False),
        "B": ("A", 1, False),
        "late": ("n50", 1, False),
    }
