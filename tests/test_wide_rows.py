"""Tests that packing a wide table's passthrough columns into a single column does not change the ETL output."""

import pytest

from tests.support import (
    CARD_SCHEMA,
    CARD_OVERRIDES,
    FORCE_SHUFFLE_CONF,
    assert_rows_equal,
    make_card_rows,
    configured,
    get_physical_plan,
)
from txnsieve.operators.etl import run_etl
from txnsieve.operators.wide_rows import CODEGEN_MAX_FIELDS_SETTING

EXTRA_COLUMNS = (
    "nullif(addr1, 2) AS `a.b`",
    "named_struct('x', addr2) AS `back``tick`",
    "array(ProductCD, NULL) AS col",
    "map('k', 1) AS m",
    "double('nan') AS n",
    "'own' AS Geo_Flag",
    "'north' AS REGION",
    "isFraud AS last",
)


@pytest.mark.parametrize(
    "settings", [{}, FORCE_SHUFFLE_CONF], ids=["broadcast", "salted"]
)
def test_packing_preserves_column_names_order_and_values(spark, table, settings):
    raw_df = table([*make_card_rows(30), *make_card_rows(5)], CARD_SCHEMA).selectExpr(
        "*", *EXTRA_COLUMNS
    )
    baseline_df = run_etl(raw_df, CARD_OVERRIDES).rows
    assert "Generate inline" not in get_physical_plan(baseline_df)
    with configured(spark, {**settings, CODEGEN_MAX_FIELDS_SETTING: 4}):
        packed_df = run_etl(raw_df, CARD_OVERRIDES).rows
        assert "Generate inline" in get_physical_plan(packed_df)
        assert packed_df.dtypes == baseline_df.dtypes
        assert_rows_equal(packed_df, baseline_df)
