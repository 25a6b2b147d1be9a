"""Tests for column role inference, data profiling probes and the readiness report."""

from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, run_sql, to_sorted_tuples
from txnsieve.errors import MissingRolesError, SettingError
from txnsieve.operators import probes
from txnsieve.operators.roles import ROLE_KEYWORDS, infer_roles, normalize_columns
from txnsieve.operators.validation import label_rate, profile_dataset, validate_dataset
from txnsieve.queries import profiling
from txnsieve.queries.feeds import WIDE

NAN = float("nan")


@pytest.fixture
def headed(table):
    """Return a factory for empty DataFrames with the given column names."""
    return lambda *names: table([], ", ".join(f"`{name}` string" for name in names))


def test_selects_first_column_containing_keyword(headed):
    assert infer_roles(headed("paid_amount", "order_id", "total")).columns == {
        "transaction_id": "paid_amount",
        "amount": "total",
    }


def test_exact_names_take_precedence_over_keywords(headed):
    roles = infer_roles(
        headed("user_id", "Transaction_ID", "fee_total", "amount", "product_code")
    )
    assert roles.columns == {
        "transaction_id": "Transaction_ID",
        "amount": "amount",
        "product_code": "product_code",
    }
    assert set(roles.methods.values()) == {"exact"}
    assert roles.renamed == {"Transaction_ID": "transaction_id"}


def test_override_excludes_column_from_inference(headed):
    roles = infer_roles(headed("paid", "order_id"), '{"amount": "PAID"}')
    assert roles.columns == {"transaction_id": "order_id", "amount": "paid"}


@pytest.mark.parametrize(
    "overrides",
    [
        "{",
        "[]",
        {"price": "id"},
        {"amount": "nowhere"},
        {"amount": 3},
        {"amount": "id", "transaction_id": "id"},
    ],
)
def test_rejects_invalid_overrides(headed, overrides):
    with pytest.raises(SettingError):
        infer_roles(headed("id", "amount"), overrides)


def test_normalize_columns_avoids_name_collisions(headed):
    raw_df = headed("txn.ref no", "amount", "amount_source", "gross", "Year")
    renamed_df = normalize_columns(raw_df, infer_roles(raw_df, {"amount": "gross"}))
    assert renamed_df.columns == [
        "transaction_id",
        "amount_source_source",
        "amount_source",
        "amount",
        "year",
    ]


def test_probes_infer_id_and_amount_when_no_names_match(table):
    rows = [(n // 2, n or None, Decimal(1), n * 1.0, NAN, n + 1.0) for n in range(10)]
    roles = infer_roles(
        table(
            rows,
            "a int, `b.b` int, c decimal(3,0), `exactly 90%` double, e double, `f``` double",
        )
    )
    assert roles.columns == {"transaction_id": "b.b", "amount": "f`"}
    assert set(roles.methods.values()) == {"probe"}


@pytest.mark.parametrize(
    ("rows", "values", "accepted"), [(31, 3, True), (30, 3, False), (2000, 100, False)]
)
def test_only_first_product_candidate_is_probed(table, rows, values, accepted):
    raw_df = table(
        [(n, 1, n % values or None, 0) for n in range(rows)],
        "id int, amount int, merchant int, type int",
    )
    assert infer_roles(raw_df).columns.get("product_code") == (
        "merchant" if accepted else None
    )


def test_unique_key_probe_handles_edge_case_values(table):
    rows = [
        (None, None, NAN, 0.0, "a", ["null"], [("k", 1)]),
        (None, 1, NAN, -0.0, "a ", [None], [("k", 2)]),
    ]
    schema = "nulls int, one_null int, nan double, zero double, text string, list array<string>, map map<string,int>"
    results = (
        probes.probe_unique_key(table(rows, schema)).orderBy("column_no").collect()
    )
    assert [row.is_unique for row in results] == [
        False,
        True,
        False,
        False,
        True,
        True,
        True,
    ]
    assert [row.column_name for row in results if row.chosen] == ["one_null"]


def test_unique_key_probe_detects_single_duplicate_in_large_table(spark):
    raw_df = spark.range(200_000).selectExpr(
        "greatest(id, 1) AS nearly", "id AS unique"
    )
    assert_rows_equal(
        probes.probe_unique_key(raw_df),
        [("nearly", 1, False, False), ("unique", 2, True, True)],
    )


def test_cardinality_estimates_are_within_tolerance(spark, feeds):
    exact_stats = run_sql(
        profiling.COLUMN_COUNTS_SQL.format(table=WIDE), feeds
    ).to_pylist()
    estimates = {
        row.column_name: row
        for row in profiling.approx_column_cardinality(spark, feeds).collect()
    }
    assert len(estimates) == len(exact_stats) == 394
    for column in exact_stats:
        estimate = estimates[column["column_name"]]
        assert (estimate.column_no, estimate.row_count) == (
            column["column_no"],
            column["row_count"],
        )
        assert (
            abs(estimate.approx_distinct - column["distinct_values"])
            <= 0.03 * column["distinct_values"]
        )


def expected_roles(column_stats):
    """Compute the expected roles by applying the inference rules to exact per-column counts."""
    predicates = {
        "transaction_id": lambda c: c["distinct_values"] == c["row_count"],
        "amount": lambda c: c["column_type"] in ("INTEGER", "BIGINT", "FLOAT", "DOUBLE")
        and 10 * c["positive_rows"] > 9 * c["row_count"],
    }
    roles = {
        c["column_name"]: (c["column_name"], "exact")
        for c in column_stats
        if c["column_name"] in ROLE_KEYWORDS
    }
    for role, keywords in ROLE_KEYWORDS.items():
        unassigned = [
            c
            for c in column_stats
            if c["column_name"] not in [name for name, _ in roles.values()]
        ]
        keyword_matches = [
            c
            for c in unassigned
            if any(keyword in c["column_name"] for keyword in keywords)
        ][:1]
        if role == "product_code":
            keyword_matches = [
                c
                for c in keyword_matches
                if c["distinct_values"] < min(100, c["row_count"] / 10)
            ]
        candidates = [(c["column_name"], "keyword") for c in keyword_matches]
        candidates += [
            (c["column_name"], "probe")
            for c in unassigned
            if role in predicates and predicates[role](c)
        ]
        roles.setdefault(role, (*candidates, (None, "none"))[0])
    return roles


def test_roles_and_readiness_match_expected_for_every_feed(spark, feeds):
    feature_roles = {
        "card_masked": ["card_number"],
        "geo_flag": ["address_1", "address_2"],
    }
    feature_roles |= dict.fromkeys(
        ["transaction_hour", "is_weekend", "txn_velocity"], ["timestamp"]
    )
    feature_roles |= dict.fromkeys(
        ["merchant_avg_amount", "amount_deviation"], ["product_code"]
    )
    role_rows, report_rows = [], []
    for name in profiling.SOURCES:
        column_stats = (
            run_sql(profiling.COLUMN_COUNTS_SQL.format(table=name), feeds)
            .sort_by("column_no")
            .to_pylist()
        )
        roles = expected_roles(column_stats)
        role_rows += [(name, role, *assignment) for role, assignment in roles.items()]
        resolved = {role: source for role, (source, _) in roles.items() if source}
        counts = [
            column_stats[0]["row_count"],
            len(column_stats),
            sum(c["missing_cells"] for c in column_stats),
        ]
        report_rows += [
            (name, item, "INFO", str(count))
            for item, count in zip(("records", "columns", "nulls"), counts)
        ]
        report_rows += [(name, role, "OK", source) for role, source in resolved.items()]
        report_rows += [(name, "minimum", "OK", None)]
        report_rows += [
            (name, feature, "OK" if set(required) <= set(resolved) else "SKIP", None)
            for feature, required in feature_roles.items()
        ]
    assert_rows_equal(profiling.infer_roles(spark, feeds), role_rows)
    assert_rows_equal(profiling.validate_dataset(spark, feeds), report_rows)


def test_failed_validation_reports_missing_roles(spark, table):
    readiness = validate_dataset(
        table([("x", ""), ("x", "")], "branch string, remark string")
    )
    assert to_sorted_tuples(readiness.report(spark)) == [
        ("columns", "INFO", "2"),
        ("minimum", "FAIL", None),
        ("nulls", "INFO", "0"),
        ("records", "INFO", "2"),
    ]
    with pytest.raises(MissingRolesError, match="transaction_id, amount"):
        readiness.require()


def test_profiles_empty_table(table):
    empty_df = table([], "id int, isFraud int")
    assert_rows_equal(
        profile_dataset(empty_df), [("id", 1, 0, 0, 2, 0), ("isFraud", 2, 0, 0, 2, 0)]
    )
    assert_rows_equal(
        probes.approx_column_cardinality(empty_df),
        [("id", 1, 0, 0), ("isFraud", 2, 0, 0)],
    )
    assert_rows_equal(label_rate(empty_df), [(0, 0, 0, None)])
