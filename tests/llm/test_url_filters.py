"""Tests for URL filtering. All URLs, credentials and filter lists are synthetic."""

import datetime
import random
from collections import Counter

import pytest

from reportlake.llm.url_filters import (
    drop_blocked,
    classify_captures,
    build_validity_intervals,
)
from reportlake.operators.skew import GROUP_LIMIT_SETTING
from reportlake.sources.tables import literal_table
from tests.llm.corpora import with_clashing_columns
from tests.support import to_multiset, session_settings


def day(day_number: int | None) -> datetime.date | None:
    return (
        None
        if day_number is None
        else datetime.date(2024, 1, 1) + datetime.timedelta(day_number - 1)
    )


def make_changes_df(spark, rows):
    dated_rows = [(*row[:3], day(row[3])) for row in rows]
    schema = "list_name string, pattern string, action string, dated date"
    return with_clashing_columns(literal_table(spark, dated_rows, schema))


def make_captures_df(spark, rows):
    dated_rows = [(page_id, url, day(day_number)) for page_id, url, day_number in rows]
    schema = "page_id long, url string, fetched_at date"
    return with_clashing_columns(literal_table(spark, dated_rows, schema))


def replay_change_log(change_log, url: str, as_of_day: int) -> tuple:
    """Classify a URL by replaying all changes up to and including ``as_of_day``."""
    state = {}
    for list_name, pattern, action, change_day in sorted(
        change_log, key=lambda row: (row[3], "arb".index(row[2][0]))
    ):
        if change_day <= as_of_day:
            state[list_name, pattern] = action
    host, _, path = url.partition("/")
    matches = []
    for (list_name, pattern), action in state.items():
        domain, _, path_prefix = pattern.partition("/")
        path_matches = f"/{path}/".startswith(f"/{path_prefix}/") or not path_prefix
        if action != "remove" and f".{host}".endswith(f".{domain}") and path_matches:
            matches.append(
                (-domain.count("."), -pattern.count("/"), action, list_name, pattern)
            )
    best_match = min(matches)[2:] if matches else (None, None, None)
    return (best_match[0] == "block", *best_match)


def test_builds_validity_intervals_from_change_log(spark):
    change_log = [
        ("spam", "A.example", "block", 1),
        ("spam", "http://a.example./", "block", 1),
        ("spam", "a.example", "remove", 5),
        ("spam", "a.example", "allow", 9),
        ("spam", "a.example", "BLOCK", 9),
        (None, "a.example/docs/", "allow", 3),
        ("spam", None, "block", 1),
        ("spam", "", "block", 1),
        ("spam", "b.example", None, 1),
        ("spam", "c.example", "remove", 1),
    ]
    intervals_df = build_validity_intervals(make_changes_df(spark, change_log))
    day_exprs = "day(valid_from)", "day(valid_to)"
    assert to_multiset(
        intervals_df.selectExpr("list_name", "entry", "action", *day_exprs)
    ) == {
        ("spam", "a.example", "block", 1, 5): 1,
        ("spam", "a.example", "block", 9, None): 1,
        ("", "a.example/docs", "allow", 3, None): 1,
    }


@pytest.mark.parametrize("group_limit", ["1000000", "7"])
def test_classification_matches_replay_of_random_change_log(spark, group_limit):
    rng = random.Random(1)
    hosts = [
        "a.example",
        "w.a.example",
        "x.w.a.example",
        "aa.example",
        "b.test",
        "example",
    ]
    paths = ["", "", "/p", "/p/q", "/pq", "/p/q/r"]

    def generate_url() -> str:
        return rng.choice(hosts) + rng.choice(paths)

    actions = ["block", "allow", "remove", "remove"]
    change_log = [
        (rng.choice("kl"), generate_url(), rng.choice(actions), rng.randint(3, 25))
        for _ in range(150)
    ]
    captures = [(page_id, generate_url(), rng.randint(1, 28)) for page_id in range(400)]
    with session_settings(spark, {GROUP_LIMIT_SETTING: group_limit}):
        classified_df = classify_captures(
            make_captures_df(spark, captures), make_changes_df(spark, change_log)
        )
        actual = to_multiset(
            classified_df.select("page_id", "blocked", "action", "list_name", "entry")
        )
    assert actual == Counter(
        (page_id, *replay_change_log(change_log, url, fetch_day))
        for page_id, url, fetch_day in captures
    )


def test_drop_blocked_handles_edge_case_captures(spark):
    change_log = [
        ("k", "bad.example", "block", 10),
        ("k", "bad.example", "remove", 20),
        ("k", "always.example", "block", None),
        ("k", "2.7", "block", 1),
        ("k", "[2001:db8::1]", "block", 1),
    ]
    blocked_rows = [
        (1, "HTTPS://user:secret@WWW.Bad.Example.:8443/a?b#c", 10),
        (None, " bad.example ", 19),
        (None, " bad.example ", 19),
        (2, "http://" + "a." * 20_000 + "bad.example/" + "b/" * 20_000, 15),
        (3, "//always.example", None),
        (4, "http://always.example", -30_000),
        (5, "http://[2001:DB8::1]:80/", 2),
    ]
    allowed_rows = [
        (6, "http://bad.example", 9),
        (7, "http://bad.example", 20),
        (8, "http://bad.example", None),
        (9, "http://bad.example@good.example/bad.example?u=//bad.example", 15),
        (10, "http://192.0.2.7/", 15),
        (11, None, 15),
        (12, "", None),
        (13, "///", 15),
    ]
    captures_df = make_captures_df(spark, blocked_rows + allowed_rows)
    filtered_df = drop_blocked(captures_df, make_changes_df(spark, change_log))
    assert filtered_df.columns == captures_df.columns
    assert to_multiset(filtered_df) == to_multiset(
        make_captures_df(spark, allowed_rows)
    )


def test_empty_tables(spark):
    changes_df = make_changes_df(spark, [("k", "a.b", "block", 1)])
    assert classify_captures(make_captures_df(spark, []), changes_df).count() == 0
    assert (
        not classify_captures(
            make_captures_df(spark, [(1, "a.b", 1)]), make_changes_df(spark, [])
        )
        .first()
        .blocked
    )
