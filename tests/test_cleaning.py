"""Test cleaning and reports against hand-computed examples and a pure Python reference implementation."""

import math
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import avg, count, substring

from tests.support import (
    CARD_SCHEMA,
    CARD_OVERRIDES,
    FORCE_SHUFFLE_CONF,
    assert_rows_equal,
    make_card_rows,
    configured,
)
from txnsieve.errors import MissingRolesError
from txnsieve.operators import audit, baselines, reports
from txnsieve.operators.cleaning import dedupe_for_columns, dedupe_transactions
from txnsieve.operators.etl import CleanSettings, clean_columns, run_etl
from txnsieve.operators.roles import infer_roles, normalize_columns

EXAMPLE_ROWS = [
    (1, 0, 86400, 49.98, "W", 13926, 315, 87),
    (2, 0, 100800, 50.0, "W", 123, 87, 87),
    (3, 1, 450000, 499.99, "H", None, None, 87),
    (4, 0, 2674800, 500.0, "H", 4497, 420, 87),
    (4, 0, 2674800, 500.0, "H", 4497, 420, 87),
    (5, 0, 86400, 0.0, "W", 1111, 1, 1),
    (5, 0, 90000, 20.0, "W", 1111, 1, 1),
    (6, 0, 86400, -5.0, "W", 1111, 1, 1),
    (7, 0, 86400, None, "W", 1111, 1, 1),
    (8, 0, None, 200.02, "W", 1111, 1, 1),
    (None, 0, 86400, 100.0, "W", 1111, 1, 1),
    (9, 0, 87000, 10.02, None, 2222, 1, 2),
]


@pytest.fixture(scope="module")
def raw(table):
    return table(EXAMPLE_ROWS, CARD_SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return run_etl(raw, CARD_OVERRIDES).rows


def test_cleaned_rows_match_expected_values(clean):
    columns = "transaction_hour is_weekend month day amount_bucket txn_velocity merchant_avg_amount geo_flag region"
    assert_rows_equal(
        clean.select(
            "transaction_id", substring("card_masked", 16, 9), *columns.split()
        ),
        [
            (1, "3926", 0, 0, 1, 2, "low", 2, 100.0, 1, "us-east-1"),
            (2, "123", 4, 0, 1, 2, "medium", 1, 100.0, 0, "eu-west-1"),
            (3, None, 5, 1, 1, 6, "medium", 1, 499.995, None, "ap-south-1"),
            (4, "4497", 23, 0, 2, 1, "high", 1, 499.995, 1, "us-east-1"),
            (9, "2222", 0, 0, 1, 2, "low", 2, 10.02, 1, "ap-south-1"),
        ],
    )
    assert "card_number" not in clean.columns


def test_reports_match_expected_values(clean):
    assert reports.daily_volume(clean).collect() == [
        (2024, 1, 2, 3, 110.0, 36.67),
        (2024, 1, 6, 1, 499.99, 499.99),
        (2024, 2, 1, 1, 500.0, 500.0),
    ]
    assert reports.fraud_merchants(clean).collect() == [("H", 1, 500.0, 0.0)]
    assert reports.peak_hours(clean).collect() == [
        (0, 2, 30.0, 2),
        (4, 1, 50.0, 0),
        (5, 1, 499.99, None),
        (23, 1, 500.0, 1),
    ]
    assert reports.settlement_report(clean).collect() == [
        ("H", 1, 500.0, 500.0),
        ("W", 2, 99.98, 49.99),
        (None, 1, 10.02, 10.02),
    ]


def test_audit_matches_expected_values(raw):
    normalized_df = normalize_columns(raw, infer_roles(raw, CARD_OVERRIDES))
    assert_rows_equal(audit.record_counts(normalized_df), [(12, 10, 7, 5)])
    assert_rows_equal(
        audit.rejected_rows(normalized_df).select("transaction_id", "reason"),
        [(4, "duplicate"), (5, "duplicate"), (8, "incomplete"), (None, "incomplete")]
        + [(transaction_id, "bad_amount") for transaction_id in (5, 6, 7)],
    )
    assert_rows_equal(
        audit.duplicate_conflicts(normalized_df),
        [(4, 2, 1, 1, 1, 500.0, False), (5, 2, 2, 2, 1, None, True)],
    )


def test_column_pruning_preserves_values(raw, clean):
    for columns in (
        ["amount"],
        ["transaction_id", "geo_flag", "isFraud"],
        ["card_masked", "amount_deviation"],
    ):
        assert_rows_equal(
            clean_columns(raw, columns, CARD_OVERRIDES), clean.select(*columns)
        )


def test_ranking_breaks_ties_by_category(table):
    rows = [
        (n, 0, 0, 600.0, product, 1, 1, 2)
        for n, product in enumerate(["b", None, "a", "c", "c"])
    ]
    ranking_df = reports.fraud_merchants(
        run_etl(table(rows, CARD_SCHEMA), CARD_OVERRIDES).rows, limit=3
    )
    assert [row.merchant_category for row in ranking_df.collect()] == ["c", "a", "b"]


def sampled_or_none(*values):
    return st.sampled_from([None, *values])


DUPLICATE_ROWS_STRATEGY = st.lists(
    st.tuples(
        sampled_or_none(1, 2),
        sampled_or_none("", "a", "～", "😀"),
        sampled_or_none(-1, 5),
        sampled_or_none(-1.0, 2.0, 3.0, math.inf, math.nan),
        sampled_or_none(0.5, math.nan),
    ),
    max_size=25,
)


def copy_rank(row):
    def asc_nulls_last(value):
        return (2, 0) if value is None else (1, 0) if value != value else (0, value)

    _, note, timestamp, amount, measure = row
    amount_desc_key = (
        (2, 0) if amount is None else (0, 0) if math.isnan(amount) else (1, -amount)
    )
    return (
        asc_nulls_last(timestamp),
        amount_desc_key,
        asc_nulls_last(note),
        asc_nulls_last(measure),
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    rows=DUPLICATE_ROWS_STRATEGY, partitions=st.integers(1, 5), shuffled=st.booleans()
)
def test_deduplication_and_rejected_rows_match_reference(
    spark, table, rows, partitions, shuffled
):
    schema = (
        "transaction_id int, note string, timestamp int, amount double, measure double"
    )
    df = table(rows, schema).repartition(partitions)
    deduped_by_id, rejected_rows = {}, []
    for row in sorted(rows, key=copy_rank):
        transaction_id, _, timestamp, amount, _ = row
        if transaction_id in deduped_by_id:
            rejected_rows.append((*row, "duplicate"))
        elif amount is None or not 0 < amount < math.inf:
            rejected_rows.append((*row, "bad_amount"))
        elif transaction_id is None or timestamp is None:
            rejected_rows.append((*row, "incomplete"))
        deduped_by_id.setdefault(transaction_id, row)
    assert_rows_equal(dedupe_transactions(df), deduped_by_id.values())
    assert_rows_equal(
        dedupe_for_columns(df, ["note"]), [row[:4] for row in deduped_by_id.values()]
    )
    with configured(spark, FORCE_SHUFFLE_CONF if shuffled else {}):
        assert_rows_equal(audit.rejected_rows(df), rejected_rows)


@pytest.mark.parametrize(
    "forced", [{}, FORCE_SHUFFLE_CONF], ids=["broadcast", "shuffle"]
)
def test_baselines_match_window_aggregates(spark, forced):
    df = spark.range(0, 500, 1, 5).selectExpr(
        "nullif(id, 3) AS transaction_id",
        "nullif(int(id % 24), 7) AS transaction_hour",
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'busy' ELSE string(id DIV 9) END AS product_code",
        "id * 1.37D + 1 AS amount",
    )
    expected_df = df.select(
        "*",
        count("transaction_id").over(Window.partitionBy("transaction_hour")),
        avg("amount").over(Window.partitionBy("product_code")),
    )
    with configured(spark, forced):
        assert_rows_equal(
            baselines.merchant_avg_amount(baselines.txn_velocity(df)), expected_df
        )


def test_cleaning_is_independent_of_row_order_and_partitioning(table):
    rows = make_card_rows(300) + make_card_rows(100, first_second=-5) + EXAMPLE_ROWS
    first, second = (
        Counter(
            run_etl(
                table(input_rows, CARD_SCHEMA).repartition(num_partitions),
                CARD_OVERRIDES,
            ).rows.collect()
        )
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 7))
    )
    assert first == second


def test_special_column_names_and_complex_types_pass_through(table):
    schema = "id int, amount int, `a.b c` string, `x``y` map<string,int>, nested struct<m: map<int,int>>, raw binary"
    rows = [
        (1, 5, "v", [("k", 2)], {"m": []}, b"\0"),
        (1, 5, "v", [("k", 1)], None, None),
    ]
    (deduped_row,) = run_etl(table(rows, schema)).rows.collect()
    assert deduped_row[:6] == (1, 5.0, "v", {"k": 1}, None, None)


def test_default_and_custom_clean_settings(table):
    raw_df = table(
        [("t", 20, datetime(2019, 7, 6, 23), "1234567")],
        "id string, sum int, time timestamp_ntz, pan string",
    )
    default_row = run_etl(raw_df).rows.first()
    assert (
        default_row.year,
        default_row.month,
        default_row.day,
        default_row.transaction_hour,
        default_row.is_weekend,
    ) == (2019, 7, 6, 23, 1)
    custom_settings = CleanSettings(
        keep_card_number=True,
        bucket_edges=(1, 10),
        year_from_timestamp=False,
        regions=("home",),
    )
    row = run_etl(raw_df, settings=custom_settings).rows.first()
    assert (row.card_number, row.amount_bucket, row.year, row.region) == (
        "1234567",
        "high",
        2024,
        "home",
    )


def test_missing_amount_column_raises_error(table):
    with pytest.raises(MissingRolesError) as exc_info:
        run_etl(table([(1, "x")], "id int, remark string"))
    assert exc_info.value.missing == ("amount",)


def test_empty_input_returns_no_rows(table):
    result = run_etl(table([], CARD_SCHEMA), CARD_OVERRIDES)
    assert result.count == result.rows.count() == 0
