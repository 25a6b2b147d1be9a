"""Boundary-value tests for the column expressions."""

import math
import random
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import IntegerType

from txnsieve.functions import clock, numeric, parsing, payments

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def evaluate(table):
    """Return a helper that evaluates a ``(column, data_type)`` expression builder on the given values."""

    def apply(build_expr, dtype, values):
        df = table([(value,) for value in values], f"x {dtype}")
        return (
            df.select(build_expr(col("x"), df.schema["x"].dataType))
            .toArrow()
            .column(0)
            .to_pylist()
        )

    return apply


def test_parses_amount_strings(evaluate):
    cases = {
        "12.50": 12.5,
        " 12.50 ": 12.5,
        "1.250e+01": 12.5,
        "-.5": -0.5,
        "5.": 5.0,
        "1e999": INF,
    }
    cases |= dict.fromkeys(
        [
            "1,250.00",
            "$12.50",
            "(12.50)",
            "NaN",
            "Infinity",
            "12d",
            "0x1p3",
            "1\n",
            "",
            ".",
            None,
        ]
    )
    assert evaluate(parsing.read_amount, "string", cases) == list(cases.values())


def test_parses_integer_strings(evaluate):
    cases = {
        " +7 ": 7,
        "007": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1.0": None,
        "1e3": None,
        "٣": None,
    }
    assert evaluate(lambda x, _: parsing.parse_integer(x), "string", cases) == list(
        cases.values()
    )


def test_parses_timestamp_strings(evaluate):
    cases = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10 02:30:00 ": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T00:10:00Z": datetime(2024, 1, 1, 0, 10),
        "2024-01-01T00:10:00+05:30": datetime(2023, 12, 31, 18, 40),
        "2023-12-31 23:50:00-00:30": datetime(2024, 1, 1, 0, 20),
        "2024-03-01T10:00:00.250Z": datetime(2024, 3, 1, 10, 0, 0, 250_000),
        "2024-03-01 10:00:00.9999999-01:00": datetime(2024, 3, 1, 11, 0, 0, 999_999),
        "2024-03-01 10:05": datetime(2024, 3, 1, 10, 5),
        "2024-03-01T10:05+02:00": datetime(2024, 3, 1, 8, 5),
    }
    cases |= dict.fromkeys(
        ["2024-03-01 10", "2024-03-01 10:05.5", "2024-03-01 10:05:00."]
    )
    cases |= dict.fromkeys(
        [
            "2023-02-29",
            "2024",
            "2024-01-01 24:00:00",
            "2024-01-01T00:00:00+ab:cd",
            "junk",
            None,
        ]
    )
    assert evaluate(parsing.read_time, "string", cases) == list(cases.values())


def test_normalizes_timestamps_and_dates_to_utc(evaluate):
    instant = datetime(2024, 11, 3, 6, 30, 0, 5, tzinfo=timezone.utc)
    assert evaluate(parsing.read_time, "timestamp", [instant]) == [
        instant.replace(tzinfo=None)
    ]
    assert evaluate(parsing.read_time, "date", [date(2024, 1, 6)]) == [
        datetime(2024, 1, 6)
    ]


def test_derives_time_features_from_offset_seconds(evaluate):
    cases = {
        0.0: [0, 0, 1, 1],
        431_999.0: [23, 0, 1, 5],
        432_000.0: [0, 1, 1, 6],
        31_104_000.0: [0, 0, 1, 1],
        -3600.0: [-1, 0, 0, 0],
        NAN: [None] * 4,
        INF: [None] * 4,
    }
    assert evaluate(
        lambda x, _: array(*clock.time_features_from_seconds(x).values()),
        "double",
        cases,
    ) == list(cases.values())


# The card numbers are synthetic.
@pytest.mark.parametrize(
    ("dtype", "endings"),
    [
        ("bigint", {4000_0000_0000_0123: "0123", 7: "7", None: None}),
        ("string", {"4000 0000 0000 0123 ": "123 ", "": "", "😀1234é": "234é"}),
        (
            "double",
            {
                5e11 + 12: "0012",
                1234.5: "1235",
                -123.0: "-123",
                2.0**70: "3424",
                NAN: None,
                -INF: None,
            },
        ),
        ("decimal(20,2)", {Decimal("4000000000000123.00"): "0123"}),
    ],
)
def test_masks_card_numbers(evaluate, dtype, endings):
    expected = [
        None if suffix is None else "****-****-****-" + suffix
        for suffix in endings.values()
    ]
    assert evaluate(payments.masked_card, dtype, endings) == expected


def test_amount_bucket_lower_bounds_are_inclusive(evaluate):
    cases = {
        49.999: "low",
        50.0: "medium",
        499.999: "medium",
        500.0: "high",
        None: None,
    }
    assert evaluate(lambda x, _: payments.bucketize_amount(x), "double", cases) == list(
        cases.values()
    )


def test_string_addresses_are_not_cast_to_numbers(evaluate):
    def differs_from_61(x, dtype):
        return payments.addresses_differ(x, dtype, lit(61), IntegerType())

    assert evaluate(differs_from_61, "string", ["61", "061", "61b", None]) == [
        0,
        1,
        1,
        None,
    ]
    assert evaluate(differs_from_61, "double", [61.0, 61.5]) == [0, 1]


def test_id_number_is_consistent_across_data_types(evaluate):
    for dtype, value in {
        "int": -7,
        "string": "-7",
        "double": -7.0,
        "decimal(9,0)": Decimal(-7),
    }.items():
        assert evaluate(payments.id_number, dtype, [value, None]) == [-7, None]


def test_string_ids_are_evenly_distributed_across_regions(evaluate):
    ids = [f"pay_{i:x}" for i in range(3000)]
    regions = evaluate(
        lambda x, dtype: payments.synthetic_region_from_id(
            payments.id_number(x, dtype)
        ),
        "string",
        ids,
    )
    assert all(900 < regions.count(region) < 1100 for region in payments.REGIONS)


def test_stable_sum_is_exact_regardless_of_partitioning(table):
    rng = random.Random(1)
    values = [round(rng.lognormvariate(4, 2), 3) for _ in range(20_000)]
    df = table([(value,) for value in values], "x double")
    sums = {
        df.repartition(n).agg(numeric.stable_sum(col("x"))).first()[0]
        for n in (1, 3, 11)
    }
    assert sums == {math.fsum(values)}


def test_rounded_ratio_rounds_half_up(evaluate):
    cases = {
        Decimal("2.01"): 1.01,
        Decimal("0.29"): 0.15,
        Decimal("-2.01"): -1.01,
        Decimal("0.00"): 0.0,
        None: None,
    }
    assert evaluate(
        lambda x, _: numeric.rounded_ratio(x, lit(2)), "decimal(38,2)", cases
    ) == list(cases.values())
    assert evaluate(lambda x, _: numeric.rounded_ratio(x, lit(0)), "bigint", [0]) == [
        None
    ]
