"""ETL pipeline that cleans and enriches raw transactions.

Step order affects the result. Deduplication runs before amount validation, so an ID is dropped
entirely if its top-ranked row has an invalid amount. Baselines are computed before incomplete
rows are dropped, so those rows still contribute to their product's mean.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from txnsieve.functions import payments
from txnsieve.functions.columns import quoted
from txnsieve.operators import features
from txnsieve.operators.baselines import (
    BASELINE_FEATURES,
    add_baseline_features,
    compute_baseline_stats,
)
from txnsieve.operators.cleaning import (
    REQUIRED_COLUMNS,
    clean_amount,
    dedupe_for_columns,
    dedupe_transactions,
    drop_incomplete,
    parse_role_columns,
)
from txnsieve.operators.roles import (
    FEATURE_ROLES,
    DATE_REGION_COLUMNS,
    ROLES,
    Overrides,
    Roles,
    infer_roles,
    normalize_columns,
)
from txnsieve.operators.wide_rows import transform_wide
from txnsieve.workspace import materialize

WHOLE_TABLE_FEATURES = ("txn_velocity", "merchant_avg_amount", "amount_deviation")


@dataclass(frozen=True)
class CleanSettings:
    """Cleaning options. If ``year_from_timestamp`` is False, rows with calendar dates also use ``default_year``."""

    keep_card_number: bool = False
    bucket_edges: tuple[float, float] = payments.BUCKET_EDGES
    default_year: int = payments.DEFAULT_YEAR
    year_from_timestamp: bool = True
    regions: tuple[str, ...] = payments.REGIONS


@dataclass(frozen=True)
class CleanResult:
    """A lazily evaluated clean DataFrame, its row count and the column roles used."""

    rows: DataFrame
    count: int
    roles: Roles


def canonicalize_rows(raw_df: DataFrame, roles: Roles) -> DataFrame:
    """Rename columns to their canonical names and parse the amount and timestamp, keeping all rows."""
    return parse_role_columns(normalize_columns(raw_df, roles.require()))


def place_rows(rows: DataFrame, settings: CleanSettings = CleanSettings()) -> DataFrame:
    """Add the time features and the year, month, day and region partition columns."""
    return (
        rows.transform(features.offset_time_features)
        .transform(features.calendar_time_features)
        .transform(
            features.partition_dates,
            settings.default_year,
            settings.year_from_timestamp,
        )
        .transform(features.assign_region, settings.regions)
    )


def add_row_features(
    deduped_df: DataFrame, settings: CleanSettings = CleanSettings()
) -> DataFrame:
    """Filter deduplicated rows to those with a valid amount and add all row-level features."""
    return (
        clean_amount(deduped_df)
        .transform(features.mask_card, settings.keep_card_number)
        .transform(features.amount_bucket, settings.bucket_edges)
        .transform(features.geo_flag)
        .transform(place_rows, settings)
    )


def clean_deduped_rows(
    deduped_df: DataFrame,
    roles: Roles,
    settings: CleanSettings = CleanSettings(),
    narrow: DataFrame | None = None,
) -> CleanResult:
    """Clean deduplicated rows. ``narrow`` is an optional, cheaper projection of them for computing baselines."""
    stats = compute_baseline_stats(
        add_row_features(deduped_df if narrow is None else narrow, settings)
    )

    def clean_and_enrich(rows: DataFrame) -> DataFrame:
        return add_baseline_features(
            drop_incomplete(add_row_features(rows, settings)), stats.baselines
        )

    clean_df = transform_wide(
        deduped_df, [*ROLES, *DATE_REGION_COLUMNS, *FEATURE_ROLES], clean_and_enrich
    )
    return CleanResult(clean_df, stats.clean_count, roles)


def run_etl(
    raw_df: DataFrame,
    overrides: Overrides = None,
    settings: CleanSettings = CleanSettings(),
) -> CleanResult:
    """Clean a table with any schema, passing extra columns through.

    Baselines and the row count come from a pass over a few columns, so the full-width rows are
    read and deduplicated only once, by the action that consumes the result.
    """
    return clean_with_roles(raw_df, infer_roles(raw_df, overrides), settings)


def clean_with_roles(
    raw_df: DataFrame, roles: Roles, settings: CleanSettings = CleanSettings()
) -> CleanResult:
    """Clean a table like :func:`run_etl`, using column roles that are already resolved."""
    canonical_df = canonicalize_rows(raw_df, roles)
    return clean_deduped_rows(
        dedupe_transactions(canonical_df),
        roles,
        settings,
        narrow=dedupe_for_columns(canonical_df, WHOLE_TABLE_FEATURES),
    )


def clean_columns(
    raw_df: DataFrame,
    output_columns: Sequence[str],
    overrides: Overrides = None,
    settings: CleanSettings = CleanSettings(),
) -> DataFrame:
    """Compute only ``output_columns`` of the clean table, for analyses that run directly on a raw source.

    The values match :func:`run_etl`, but only the raw columns that can affect them are read.
    """
    deduped_df = dedupe_for_columns(
        canonicalize_rows(raw_df, infer_roles(raw_df, overrides)), output_columns
    )
    if set(output_columns).isdisjoint(WHOLE_TABLE_FEATURES):
        clean_df = drop_incomplete(add_row_features(deduped_df, settings))
    else:
        features_df = add_row_features(deduped_df, settings)
        dependencies = {
            *map(str.lower, output_columns),
            *REQUIRED_COLUMNS,
            *BASELINE_FEATURES,
        }
        features_df = materialize(
            features_df.drop(
                *(
                    name
                    for name in features_df.columns
                    if name.lower() not in dependencies
                )
            ),
            "priced",
        )
        clean_df = add_baseline_features(
            drop_incomplete(features_df), compute_baseline_stats(features_df).baselines
        )
    return clean_df.select(*map(quoted, output_columns))
