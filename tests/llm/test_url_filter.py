"""Test the URL filter against a per-capture replay of the blocklist. All hosts and credentials are synthetic."""

import random
from datetime import datetime, timedelta

import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_rows_equal,
    configured,
    get_physical_plan,
)
from txnsieve.llm.url_filter import (
    drop_blocked_captures,
    flag_blocked_captures,
    build_validity_intervals,
)

CAPTURE_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"
ENTRY_SCHEMA = "pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"


def timestamp_at_hour(hour):
    return datetime(2024, 3, 9) + timedelta(hours=hour)


def reference_matching_rule(host, path, fetched_at, entries):
    latest_actions = {}
    for pattern, action, effective_at, expires_at in sorted(
        entries, key=lambda entry: entry[2]
    ):
        if effective_at <= fetched_at:
            latest_actions[pattern] = (
                action if expires_at is None or fetched_at < expires_at else "remove"
            )
    matches = []
    for pattern, action in latest_actions.items():
        domain, slash, path_prefix = pattern.partition("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{slash}{path_prefix}/")
        ):
            matches.append((len(domain), len(path_prefix), action == "block", pattern))
    return max(matches, default=(0, 0, False, None))[2:]


@pytest.mark.parametrize(
    "settings", [{}, FORCE_SHUFFLE_CONF], ids=["broadcast", "salted"]
)
def test_captures_are_matched_against_blocklist_as_of_fetch_time(
    spark, table, settings
):
    rng = random.Random(5)
    hosts = ["a.example"] * 3 + [
        "www.a.example",
        "x.www.a.example",
        "ba.example",
        "b.test",
    ]
    paths = ["", "", "/p", "/p/q", "/pq"]
    entries = [
        (
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(["block", "allow", "remove"]),
            timestamp_at_hour(start_hour),
            rng.choice([None, timestamp_at_hour(start_hour + rng.randint(-2, 30))]),
        )
        for start_hour in rng.sample(range(200), 120)
    ]
    pages = [
        (
            n,
            rng.choice(hosts),
            rng.choice(paths),
            timestamp_at_hour(rng.randint(-5, 260)),
        )
        for n in range(600)
    ]
    captures_df = table(
        [
            (n, f"https://{host}{path}?q=/p", fetched_at)
            for n, host, path, fetched_at in pages
        ],
        CAPTURE_SCHEMA,
    )
    with configured(spark, settings):
        flagged_df = flag_blocked_captures(captures_df, table(entries, ENTRY_SCHEMA))
        expected = [(n, *reference_matching_rule(*page, entries)) for n, *page in pages]
        assert_rows_equal(flagged_df.select("page_id", "blocked", "pattern"), expected)
    assert not any(
        operator in get_physical_plan(flagged_df)
        for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_builds_validity_intervals_from_entries(table):
    entries = [
        ("HTTP://A.example./p/", "Block", timestamp_at_hour(0), timestamp_at_hour(9)),
        ("a.example/p", "allow", timestamp_at_hour(0), None),
        ("a.example/p", "block", timestamp_at_hour(0), None),
        ("a.example/p", "block", timestamp_at_hour(0), None),
        ("a.example/p", "remove", timestamp_at_hour(26), None),
        ("a.example/p", "allow", timestamp_at_hour(100), None),
        ("a.example/p", "shrug", timestamp_at_hour(101), None),
        ("a.example/p", None, timestamp_at_hour(102), None),
        ("a.example/p", "block", None, None),
        (None, "block", timestamp_at_hour(0), None),
        ("", "block", timestamp_at_hour(0), None),
    ]
    expected = [
        ("a.example/p", "block", timestamp_at_hour(0), timestamp_at_hour(26)),
        ("a.example/p", "allow", timestamp_at_hour(100), None),
    ]
    assert_rows_equal(
        build_validity_intervals(
            with_conflicting_columns(table(entries, ENTRY_SCHEMA))
        ),
        expected,
    )


def test_edge_case_captures(table):
    entries = [
        ("bad.example", "block", "2024-03-09"),
        ("[::1]/a", "block", "2024-03-09T01:00+01:00"),
    ]
    entries_df = table(entries, "pattern string, action string, effective_at string")
    blocked_rows = [
        (1, " HTTPS://user:pw@WWW.Bad.Example.:8080/x#y", timestamp_at_hour(0)),
        (2, "bad.example:80", timestamp_at_hour(1)),
        (2, "bad.example:80", timestamp_at_hour(1)),
        (
            None,
            "http://" + "a." * 20_000 + "bad.example/" + "b/" * 100_000,
            timestamp_at_hour(1),
        ),
        (3, "http://[::1]:9//a/b", timestamp_at_hour(0)),
    ]
    allowed_rows = [
        (3, "http://bad.example/", timestamp_at_hour(0) - timedelta(microseconds=1)),
        (4, "http://bad.example/", None),
        *(
            (5, url, timestamp_at_hour(1))
            for url in (
                None,
                "",
                "://",
                "http://bad.example@ok.test/",
                "http://ok.test/bad.example",
            )
        ),
    ]
    captures_df = with_conflicting_columns(
        table(blocked_rows + allowed_rows, CAPTURE_SCHEMA)
    )
    flagged_df = flag_blocked_captures(captures_df, entries_df).select(
        "page_id", "url", "fetched_at", "blocked"
    )
    assert_rows_equal(
        flagged_df, [(*row, row in blocked_rows) for row in blocked_rows + allowed_rows]
    )
    assert_rows_equal(
        drop_blocked_captures(captures_df, entries_df),
        with_conflicting_columns(table(allowed_rows, CAPTURE_SCHEMA)),
    )


def test_empty_blocklist_or_captures(table):
    captures_df = table([(1, "a.test", timestamp_at_hour(1))], CAPTURE_SCHEMA)
    entries_df = table([("a.test", "block", timestamp_at_hour(0), None)], ENTRY_SCHEMA)
    assert_rows_equal(
        flag_blocked_captures(captures_df, entries_df.limit(0)).select(
            "blocked", "pattern"
        ),
        [(False, None)],
    )
    assert flag_blocked_captures(captures_df.limit(0), entries_df).count() == 0
