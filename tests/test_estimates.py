"""Tests for results without exact expected rows: sketches, samples and previews."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reportlake.analytics.estimates import estimate_institution_counts
from reportlake.analytics.queries import (
    approx_balance_quantiles,
    approx_institution_counts,
)
from reportlake.operators.star import replace_markers, typed_rows
from reportlake.plans.queries import preview_stages
from reportlake.quality.queries import audit_sample
from reportlake.quality.sampling import stratified_sample
from reportlake.schemas import PRODUCTS, REPORT_COLUMNS
from reportlake.sources.tables import read_landed
from tests.support import to_multiset


@pytest.fixture(params=["small_tables", "awkward_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_tolerance_and_row_counts_are_exact(spark, tables):
    groups = defaultdict(list)
    for row in read_landed(spark, tables).dropna(subset=["banco", "periodo"]).collect():
        groups["product_period", row.tipoproducto, row.periodo].append(row.banco)
        groups["product", row.tipoproducto, None].append(row.banco)
        groups["all", None, None].append(row.banco)
    actual = approx_institution_counts(spark, tables).collect()
    assert {row[:3]: row.n_rows for row in actual} == {
        key: len(groups[key]) for key in groups
    }
    for row in actual:
        assert row.approx_institutions == pytest.approx(
            len(set(groups[row[:3]])), rel=0.05, abs=2
        )


def test_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    names_df = spark.range(600_000).select(
        F.lit("depositos").alias("tipoproducto"),
        (F.col("id") % 3).cast("string").alias("periodo"),
        F.concat(F.lit("Caja "), F.floor(F.col("id") / 3)).alias("banco"),
    )
    for row in estimate_institution_counts(names_df).collect():
        assert row.approx_institutions == pytest.approx(200_000, rel=0.05)


def test_quantiles_are_observed_balances_within_rank_tolerance(spark, tables):
    groups = defaultdict(list)
    for row in typed_rows(read_landed(spark, tables)).filter("monto > 0").collect():
        groups[row.tipoproducto, row.tipo_entidad].append(row.monto)
    actual = approx_balance_quantiles(spark, tables).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = sorted(groups[row[:2]])
        assert (row.n_rows, row.min_monto, row.max_monto) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, value in {
            0.25: row.p25,
            0.5: row.p50,
            0.75: row.p75,
            0.99: row.p99,
        }.items():
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - quantile * row.n_rows) for rank in ranks)
                <= 0.002 * row.n_rows + 1
            )


def test_sample_has_exact_size_and_matches_distribution_per_stratum(spark, tables):
    sample_df = audit_sample(spark, tables)
    strata = defaultdict(set)
    sampled = defaultdict(list)
    for row in read_landed(spark, tables).select(sample_df.columns[:-1]).collect():
        strata[row.tipoproducto, row.tipo_entidad].add(row)
    for row in sample_df.collect():
        assert row.stratum_rows == len(strata[row.tipoproducto, row.tipo_entidad])
        sampled[row.tipoproducto, row.tipo_entidad].append(row)
    for stratum, rows in strata.items():
        size = math.ceil(len(rows) / 100)
        assert (
            len(sampled[stratum])
            == len({row[:-1] for row in sampled[stratum]} & rows)
            == size
        )
        for column in ("received_at", "report_id", "row_no"):
            population, sample = (
                sorted(row[column] for row in group)
                for group in (rows, sampled[stratum])
            )
            for value in set(population):
                cdf_diff = bisect_left(sample, value) / size - bisect_left(
                    population, value
                ) / len(population)
                assert abs(cdf_diff) <= 3 / math.sqrt(size)


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, tiny_tables):
    landed_df = read_landed(spark, tiny_tables)
    sample = to_multiset(stratified_sample(landed_df))
    assert (
        to_multiset(stratified_sample(landed_df.unionByName(landed_df).repartition(7)))
        == sample
    )
    assert to_multiset(stratified_sample(landed_df, seed=1)) != sample


def test_previews_contain_complete_rows_from_each_stage(spark, tables):
    preview_rows = preview_stages(spark, tables).collect()
    landed_df = read_landed(spark, tables)
    for stage, df, limit in (
        ("landing", landed_df, 10),
        ("curated", replace_markers(landed_df), 5),
    ):
        for product in PRODUCTS:
            product_preview = [
                row for row in preview_rows if row[:2] == (stage, product)
            ]
            stage_rows = to_multiset(
                df.filter(F.col("tipoproducto") == product).select(*REPORT_COLUMNS)
            )
            row_numbers = sorted(row.preview_no for row in product_preview)
            assert row_numbers == list(range(1, min(limit, stage_rows.total()) + 1))
            assert Counter(row[3:] for row in product_preview) <= stage_rows
