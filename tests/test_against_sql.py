"""Check every query expressible in SQL against DuckDB on typical, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from reportlake.analytics import duckdb_sql as analytics_sql
from reportlake.analytics import queries as analytics
from reportlake.identity import duckdb_sql as identity_sql
from reportlake.identity import queries as identity
from reportlake.incremental import duckdb_sql as incremental_sql
from reportlake.incremental import queries as incremental
from reportlake.plans import duckdb_sql as plans_sql
from reportlake.plans import queries as plans
from reportlake.plans import steps
from reportlake.quality import duckdb_sql as quality_sql
from reportlake.quality import queries as quality
from reportlake.streaming import duckdb_sql as streaming_sql
from reportlake.streaming import queries as streaming
from tests.support import assert_matches_sql, physical_plan

EXPECTED_SQL = {
    plans.extract_deposits: plans_sql.LONG_DEPOSITS,
    plans.extract_loans: plans_sql.LONG_LOANS,
    plans.extract_by_layout: plans_sql.LONG_BY_LAYOUT,
    plans.extract_by_titles: plans_sql.LONG_BY_TITLES,
    plans.zone_landing: plans_sql.LANDING_ROWS,
    plans.zone_curated: plans_sql.CURATED_ROWS,
    plans.fact_rankings: plans_sql.RANKING_FACT,
    plans.dim_institution: plans_sql.INSTITUTION_DIMENSION,
    plans.dim_period: plans_sql.PERIOD_DIMENSION,
    plans.publish_star: plans_sql.LOADED_AND_REJECTED,
    plans.publish_star_strict: plans_sql.STRICT_PUBLISH_CHECKS,
    plans.lake_to_warehouse: plans_sql.FACT_PUBLISHED_FROM_TEXT,
    plans.resume_stopped_run: plans_sql.DATASETS_AFTER_RESTART,
    plans.recover_failed_loads: plans_sql.TABLES_AFTER_EACH_LOAD,
    plans.load_complete_deliveries: plans_sql.DELIVERY_CONTRIBUTIONS,
    plans.sql_over_views: plans_sql.DISTINCT_CURATED_ROWS,
    plans.export_wide_rankings: plans_sql.WIDE_RANKINGS,
    steps.skip_preamble: plans_sql.GRID_ROWS,
    steps.slice_sections: plans_sql.SECTION_ROWS,
    steps.attach_period: plans_sql.ROWS_WITH_LABELS,
    steps.attach_section_title: plans_sql.ROWS_WITH_TITLES,
    steps.unpivot_periods: plans_sql.ROWS_PER_PERIOD,
    steps.select_positional: plans_sql.PICKED_CELLS,
    steps.rename_positional: plans_sql.NAMED_CELLS,
    steps.union_all_sections: plans_sql.STACKED_SECTIONS,
    steps.report_order: plans_sql.REPORT_LINE_NUMBERS,
    steps.sink_delimited: plans_sql.LANDED_THROUGH_TEXT,
    steps.scan_delimited: plans_sql.LANDING_ROWS,
    steps.sink_parquet_overwrite: plans_sql.LANDED_ROWS,
    steps.scan_parquet: plans_sql.LANDED_ROWS,
    steps.replace_sentinel: plans_sql.TRACED_CURATED_ROWS,
    steps.cast_measures: plans_sql.TYPED_ROWS,
    steps.project_tag_product: plans_sql.FACT_WITH_DUPLICATES,
    steps.union_distinct_typed: plans_sql.RANKING_FACT,
    steps.union_distinct_curated: plans_sql.DISTINCT_CURATED_ROWS,
    steps.preview: plans_sql.LARGEST_FACT_ROWS,
    steps.scan_parquet_glob: plans_sql.RANKING_FACT,
    steps.check_required: plans_sql.REQUIRED_COLUMN_NULLS,
    steps.table_create: plans_sql.PUBLISHED_INSTITUTIONS,
    steps.table_truncate_load: plans_sql.PUBLISHED_FACT,
    steps.load_audit: plans_sql.LOADED_ROWS,
    quality.detect_layout_drift: quality_sql.LAYOUT_DRIFT,
    quality.reconcile_section_totals: quality_sql.SECTION_TOTALS,
    quality.quarantine_malformed_lines: quality_sql.MALFORMED_LINES,
    quality.profile_measures: quality_sql.MEASURE_PROFILE,
    quality.quarantine_cast_losses: quality_sql.CAST_LOSSES,
    quality.reconcile_zone_counts: quality_sql.ZONE_COUNTS,
    quality.audit_reported_shares: quality_sql.SHARE_MISMATCHES,
    quality.audit_reported_ranks: quality_sql.RANK_MISMATCHES,
    quality.resent_reports: quality_sql.DUPLICATE_FILES,
    quality.reporting_gaps: quality_sql.MISSING_MONTHS,
    quality.delivery_delays: quality_sql.ARRIVAL_DELAYS,
    quality.extraction_disagreements: quality_sql.EXTRACTION_DIFFERENCES,
    quality.repair_measures: quality_sql.REPAIRED_MEASURES,
    quality.star_orphans: quality_sql.ORPHANED_FACT_ROWS,
    identity.institution_type_conflicts: identity_sql.TYPE_CONFLICTS,
    identity.institution_name_variants: identity_sql.NAME_VARIANTS,
    identity.resolve_successors: identity_sql.FINAL_NAMES,
    identity.period_calendar: identity_sql.LABEL_CALENDAR,
    analytics.star_totals_by_type: analytics_sql.TOTALS_BY_TYPE,
    analytics.balance_rollup: analytics_sql.REGION_AND_TYPE_TOTALS,
    analytics.loan_to_deposit_ratio: analytics_sql.LOANS_VS_DEPOSITS,
    analytics.national_league_table: analytics_sql.NATIONAL_RANKING,
    analytics.pro_forma_league_table: analytics_sql.PRO_FORMA_RANKING,
    analytics.top_institutions_by_region: analytics_sql.REGIONAL_LEADERS,
    analytics.market_concentration: analytics_sql.CONCENTRATION,
    analytics.merger_concentration_effect: analytics_sql.MERGER_EFFECTS,
    analytics.entries_and_exits: analytics_sql.TURNOVER,
    analytics.leader_streaks: analytics_sql.LEADERSHIP_STREAKS,
    analytics.peer_benchmarks: analytics_sql.PEER_BENCHMARKS,
    analytics.leading_rivals: analytics_sql.TOP_COMPETITORS,
    analytics.competitor_overlap: analytics_sql.COMPETITOR_OVERLAP,
    analytics.balance_growth: analytics_sql.GROWTH,
    analytics.deposit_runoff_alerts: analytics_sql.DEPOSIT_RUNOFFS,
    analytics.balance_spikes: analytics_sql.SPIKES,
    analytics.monthly_balance_panel: analytics_sql.MONTHLY_PANEL,
    analytics.rank_movers: analytics_sql.LARGEST_RANK_CHANGES,
    analytics.rank_transitions: analytics_sql.TIER_TRANSITIONS,
    incremental.incremental_star_load: incremental_sql.FACT_BY_LOAD_YEAR,
    incremental.upsert_current_rankings: incremental_sql.LATEST_FIGURES,
    incremental.replace_restated_periods: incremental_sql.LATEST_REPORT_ROWS,
    incremental.restatement_history: incremental_sql.BALANCE_VERSIONS,
    incremental.compact_report_history: incremental_sql.RETAINED_HISTORY,
    incremental.institution_type_history: incremental_sql.TYPE_HISTORY,
    incremental.publication_change_set: incremental_sql.CHANGES_SINCE_2024,
    streaming.stream_workload_to_curated: streaming_sql.CURATED_RECORDS,
    streaming.stream_star_refresh: plans_sql.PUBLISHED_FACT,
    streaming.stream_market_totals: streaming_sql.MARKET_TOTALS,
    streaming.stream_daily_intake: streaming_sql.DAILY_INTAKE,
    streaming.stream_report_pairing: streaming_sql.REPORT_STATUS,
}
GROUP_SIZE_DEPENDENT_QUERIES = [
    plans.extract_by_titles,
    quality.reconcile_section_totals,
    quality.audit_reported_shares,
    quality.audit_reported_ranks,
    analytics.market_concentration,
    analytics.national_league_table,
    analytics.peer_benchmarks,
    analytics.rank_movers,
    incremental.replace_restated_periods,
    incremental.restatement_history,
    incremental.compact_report_history,
]
CASES = [
    (tables, query)
    for tables in ("small_tables", "awkward_tables", "empty_tables")
    for query in EXPECTED_SQL
]


def compare(spark, query, folder: str) -> tuple[int, str]:
    result_df = query(spark, folder)
    return assert_matches_sql(result_df, EXPECTED_SQL[query], folder), physical_plan(
        result_df
    )


@pytest.fixture(scope="module")
def comparisons(spark, request) -> dict:
    """Return a future per selected case. Cases run concurrently, as one alone leaves cores idle."""
    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["query"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (tables, query): pool.submit(
                compare, spark, query, request.getfixturevalue(tables)
            )
            for tables, query in selected_cases
        }


@pytest.mark.parametrize(("tables", "query"), CASES)
def test_rows_schema_and_physical_plan(comparisons, tables, query):
    n_rows, plan = comparisons[tables, query].result()
    assert n_rows > 0 or tables == "empty_tables"
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specified)", plan
    ), "global window"


@pytest.mark.parametrize("query", GROUP_SIZE_DEPENDENT_QUERIES)
def test_large_group_plan_matches_sql(spark, awkward_tables, every_group_large, query):
    assert_matches_sql(
        query(spark, awkward_tables), EXPECTED_SQL[query], awkward_tables
    )
