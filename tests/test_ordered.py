"""Test that running aggregates and ranks are independent of how a group is partitioned."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reportlake.analytics.peers import find_top_competitors, compute_competitor_overlap
from reportlake.operators.figures import get_latest_figures
from reportlake.operators.ordered import BAND, look_back, with_range_bands, with_rank
from reportlake.operators.skew import apply_by_group_size, has_large_group
from reportlake.sources.tables import literal_table, read_landed
from tests.support import to_multiset

PARTITIONING_STRATEGIES = {
    "whole": lambda df: df,
    "fixed bands": lambda df: df.withColumn(BAND, F.floor(F.col("at") / 7)),
    "range bands": lambda df: with_range_bands(df, ["key"], ["at"]),
}


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("cut", PARTITIONING_STRATEGIES)
def test_look_back_matches_python_reference(spark, cut, descending):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), i, rng.choice([None] * 5 + [i])) for i in range(-20, 150)
    ]
    expected = set()
    for key, position, _ in rows:
        group_rows = [row for row in sorted(rows, reverse=descending) if row[0] == key]
        preceding_rows = group_rows[: [row[1] for row in group_rows].index(position)]
        values = [row[2] for row in preceding_rows if row[2] is not None]
        expected.add((key, position, sum(values), values[-1] if values else None))

    df = PARTITIONING_STRATEGIES[cut](
        literal_table(spark, rows, "key string, at int, value int")
    )
    value = F.col("value")
    result_df = look_back(
        df,
        ["key"],
        ["at"],
        sums={"sum": value},
        lasts={"last": value},
        descending=descending,
    )
    assert set(to_multiset(result_df.select("key", "at", "sum", "last"))) == expected


@pytest.mark.parametrize("large_groups", [False, True])
def test_rank_matches_python_reference(spark, large_groups):
    rng = random.Random(2)
    amounts = [
        Decimal(rng.choice([-1, 0, 1, 1]) * int(10 ** rng.uniform(0, 9)))
        for _ in range(90)
    ]
    rows = [(rng.choice("ab"), rng.choice(amounts) / 100) for _ in range(300)]
    df = literal_table(spark, rows, "key string, amount decimal(10,2)")
    ranked_rows = with_rank(
        df, ["key"], "amount", "rank", large_groups=large_groups
    ).collect()
    assert len(ranked_rows) == len(rows)
    for key, amount, rank in ranked_rows:
        assert rank == 1 + sum(
            other_key == key and value > amount for other_key, value in rows
        )


def test_ranks_when_a_third_of_the_rows_tie(spark):
    row_id = F.col("id")
    amount = (
        F.when(row_id.between(20_000, 39_999), 20_000).otherwise(row_id).alias("amount")
    )
    ranked_df = with_rank(spark.range(60_000).select(amount), [], "amount", "rank")
    expected = F.when(F.col("amount") == 20_000, 20_001).otherwise(
        60_000 - F.col("amount")
    )
    assert to_multiset(ranked_df.select(F.col("rank") == expected)) == {(True,): 60_000}


def test_rank_uses_small_windows_for_closely_spaced_amounts(spark, monkeypatch):
    band_sizes = []

    def spy_look_back(df, *args, **kwargs):
        band_sizes.extend(row["count"] for row in df.groupBy(BAND).count().collect())
        return look_back(df, *args, **kwargs)

    monkeypatch.setattr("reportlake.operators.ordered.look_back", spy_look_back)
    amount = (1_000_000 + F.col("id") / 100).cast("decimal(10,2)")
    df = spark.range(200_000).withColumns(
        {"amount": amount, "key": F.lit(None).cast("string")}
    )
    ranked_df = with_rank(df, ["key"], "amount", "rank")
    assert ranked_df.filter(F.col("rank") == 200_000 - F.col("id")).count() == 200_000
    assert sum(band_sizes) == 200_000 and max(band_sizes) <= 5_000


def test_has_large_group_detects_partition_skew(spark):
    ids_df = spark.range(300_000)
    uniform_df = ids_df.select((F.col("id") % 100).alias("key"))
    skewed_df = ids_df.select(F.greatest("id", F.lit(100_000)).alias("key"))
    assert not has_large_group(uniform_df, ["key"])
    assert has_large_group(skewed_df, ["key"])
    assert not has_large_group(skewed_df.limit(500), ["key"])


def routes(df) -> dict:
    routed_df = apply_by_group_size(
        df,
        ["key"],
        lambda subset_df, is_large: subset_df.withColumn("large", F.lit(is_large)),
    )
    return dict(routed_df.groupBy("large").count().collect())


def test_only_large_groups_use_skew_plan(spark):
    skewed_df = spark.range(1, 300_001).select(
        F.greatest("id", F.lit(100_000)).alias("key")
    )
    assert routes(skewed_df) == {True: 100_000, False: 200_000}


def test_all_rows_use_skew_plan_when_too_many_groups_are_large(
    spark, every_group_large
):
    keys_df = spark.range(6001).select(F.floor(F.col("id") / 3).alias("key"))
    assert routes(keys_df) == {True: 6001}


def test_latest_figures_match_with_and_without_skew_plan(spark, awkward_tables):
    landed_df = read_landed(spark, awkward_tables)
    assert to_multiset(get_latest_figures(landed_df, True)) == to_multiset(
        get_latest_figures(landed_df, False)
    )


def test_competitor_overlap_is_independent_of_tile_size(spark, awkward_tables):
    figures_df = get_latest_figures(read_landed(spark, awkward_tables))
    assert to_multiset(
        compute_competitor_overlap(figures_df, tile_size=2)
    ) == to_multiset(compute_competitor_overlap(figures_df))


def test_top_competitors_returns_one_row_per_institution_in_large_market(spark):
    figures_df = spark.range(1, 300_001).selectExpr(
        "'depositos' AS tipoproducto",
        "1 AS market_id",
        "string(id) AS banco",
        "DATE '2024-01-01' AS period_month",
        "id AS monto",
    )
    result_df = (
        find_top_competitors(figures_df)
        .groupBy("leading_rival", "rival_encounters")
        .count()
    )
    assert set(to_multiset(result_df)) == {
        ("300000", 299_999, 299_999),
        ("299999", 299_999, 1),
    }
