"""Test the physical plan properties that determine performance at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reportlake.analytics import queries as analytics
from reportlake.operators.figures import get_latest_figures
from reportlake.operators.grouping import with_group_aggregates
from reportlake.plans import extraction
from reportlake.plans import queries as plans
from reportlake.quality import queries as quality
from reportlake.sources.tables import read_landed
from reportlake.storage.scratch import SCRATCH_CONFIG_KEY, materialize, new_scratch_path
from tests.support import physical_plan, session_settings

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize(
    "query",
    [
        plans.extract_by_titles,
        quality.reconcile_section_totals,
        quality.audit_reported_ranks,
        analytics.balance_growth,
        analytics.entries_and_exits,
        analytics.leader_streaks,
        analytics.market_concentration,
        analytics.monthly_balance_panel,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_over_small_groups_shuffle_once(spark, tiny_tables, query):
    assert (
        physical_plan(query(spark, tiny_tables)).count("Exchange hashpartitioning") == 1
    )


def test_large_markets_are_partially_deduplicated_before_shuffle(spark, tiny_tables):
    plan = physical_plan(
        get_latest_figures(read_landed(spark, tiny_tables), large_markets=True)
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_group_aggregates_use_skew_join_for_hot_key(spark):
    row_id = F.col("id")
    skewed_df = spark.range(0, 30_000, 1, 8).select(
        F.sha1(row_id.cast("string")).alias("payload"),
        F.when(row_id % 3 == 0, 1).otherwise(row_id).alias("key"),
    )
    with session_settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        result_df = with_group_aggregates(skewed_df, ["key"], {"n": F.count("*")})
        assert result_df.toArrow().num_rows == 30_000
    assert "skew=true" in physical_plan(result_df)


def test_market_tile_partitions_are_not_coalesced(spark, tiny_tables):
    plan = physical_plan(analytics.competitor_overlap(spark, tiny_tables))
    assert re.search(r"tile_a.*tile_b.*REPARTITION_BY_NUM", plan)


def test_extraction_pushes_down_sheet_filter_and_reshapes_once(
    spark, tiny_tables, monkeypatch
):
    materialized_plans = []

    def spy_materialize(df, purpose):
        materialized_plans.append(physical_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(extraction, "materialize", spy_materialize)
    assert "Exchange" not in physical_plan(plans.extract_deposits(spark, tiny_tables))
    (plan,) = materialized_plans
    assert (
        "EqualTo(sheet,9648)" in plan and plan.count("Exchange hashpartitioning") == 1
    )


def test_peer_benchmarks_read_materialized_ranks(spark, tiny_tables):
    assert "Window" not in physical_plan(analytics.peer_benchmarks(spark, tiny_tables))


def test_scan_prunes_unused_columns(spark, tiny_tables):
    plan = physical_plan(analytics.deposit_runoff_alerts(spark, tiny_tables))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert "cartera" in read_schema and "participacion" not in read_schema


def test_each_workbook_is_decoded_once(spark, tiny_tables):
    valid_df = quality.validate_workbooks(spark, tiny_tables).filter("status = 'ok'")
    assert physical_plan(valid_df).count("ArrowEvalPython") == 1


def test_cluster_requires_shared_scratch_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={SCRATCH_CONFIG_KEY: "hdfs:///shared/"}
    )
    assert new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    with pytest.raises(RuntimeError, match=SCRATCH_CONFIG_KEY):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "job")
