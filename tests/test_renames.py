"""Test rename detection among many new institutions. Names, balances and notices are synthetic."""

import datetime
import math
import random

import pytest

from reportlake.models import renames
from reportlake.schemas import DEPOSITS, LOANS
from tests.support import to_multiset

MAY = datetime.date(2023, 5, 1)
JUNE = datetime.date(2023, 6, 1)
FIGURE_SCHEMA = "market_id long, period_month date, tipoproducto string, banco string"
NOTICE_SCHEMA = (
    "change_id long, kind string, banco string, sucesor string, effective_on date"
)


def collect_proposed_names(spark, figures, notices) -> dict:
    schema = f"{FIGURE_SCHEMA}, monto double, tipo_entidad string"
    figures = spark.createDataFrame(figures, schema)
    proposals_df = renames.propose_renames(
        figures, spark.createDataFrame(notices, NOTICE_SCHEMA), JUNE
    )
    return dict(proposals_df.select("banco", "proposed_name").collect())


def make_high_churn_market() -> tuple[list, list]:
    """Return figures and notices for a market with 3,000 new names in one month.

    Of the 160 discontinued names, 120 are renames. Only even-numbered names have notices.
    """
    rng, figures, notices = random.Random(0), [], []

    def make_institution() -> tuple[dict, str]:
        log_balances = {product: rng.uniform(6, 14) for product in (LOANS, DEPOSITS)}
        return log_balances, rng.choice("ABCDEF")

    def add_figures(
        name: str, month: datetime.date, log_balances: dict, entity_type: str
    ) -> None:
        for product, log_balance in log_balances.items():
            figures.append(
                (
                    1,
                    month,
                    product,
                    name,
                    math.exp(rng.gauss(log_balance, 0.015)),
                    entity_type,
                )
            )

    for i in range(3_000):
        new_institution = make_institution()
        is_renamed = i < 120
        add_figures(f"new {i}", JUNE, *new_institution)
        if i < 160:
            add_figures(
                f"old {i}",
                MAY,
                *(new_institution if is_renamed else make_institution()),
            )
            kind, successor = (
                ("rename", f"new {i}") if is_renamed else ("closure", None)
            )
            notices.append((i, kind, f"old {i}", successor, MAY))
    return figures, notices[::2]


def test_detects_renames_in_high_churn_market(spark):
    proposals = collect_proposed_names(spark, *make_high_churn_market())
    matches = [proposals[f"old {i}"] == f"new {i}" for i in range(1, 120, 2)]
    assert sum(matches) >= 0.9 * len(matches)
    assert sum(matches) >= 0.9 * sum(
        proposals[f"old {i}"] is not None for i in range(1, 160, 2)
    )


def test_candidate_pair_features_cover_all_shared_series(spark, monkeypatch):
    balances = {
        ("old", MAY): [100.0, 100.0, 100.0],
        ("new", JUNE): [102.0, 102.0, 1_000.0],
        ("between", JUNE): [5_000.0, 101.0, 500.0, 7.0],
        ("unlike", JUNE): [1.0],
    }
    figures = [
        (market, month, LOANS, name, balance, "A")
        for (name, month), market_balances in balances.items()
        for market, balance in enumerate(market_balances)
    ]
    candidates = {}
    original_proposals = renames._proposals

    def spy_proposals(pairs_df, notices_df):
        candidates.update({pair.new_name: pair for pair in pairs_df.collect()})
        return original_proposals(pairs_df, notices_df)

    monkeypatch.setattr(renames, "_proposals", spy_proposals)
    assert collect_proposed_names(spark, figures, []) == {"old": None}
    overlaps = {
        name: (pair.shared_series, pair.overlap) for name, pair in candidates.items()
    }
    assert overlaps == {"new": (3, 1), "between": (3, 3 / 4), "unlike": (1, 1 / 3)}
    assert candidates["new"].distance == pytest.approx((2 * math.log(1.02) + 0.5) / 3)
    assert candidates["new"].pause == 1


def test_salted_range_join_returns_each_matching_pair_once(spark, every_group_large):
    rng = random.Random(1)
    rows = [
        (1, JUNE, LOANS, f"n{i}", rng.randint(-12, 12) / 8, i < 50) for i in range(80)
    ]
    events_df = spark.createDataFrame(
        rows, f"{FIGURE_SCHEMA}, size double, begins boolean"
    )
    expected = {
        (old[3], new[3]): 1
        for old in rows[50:]
        for new in rows[:50]
        if abs(old[4] - new[4]) <= 0.5
    }
    assert to_multiset(renames._match_by_balance_range(events_df)) == expected
