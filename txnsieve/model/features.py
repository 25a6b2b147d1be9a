"""Model features, stored in one struct column so that they do not overwrite the cleaned columns."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    greatest,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from txnsieve.errors import NoDataError
from txnsieve.functions.columns import existing_columns
from txnsieve.functions.numeric import EPSILON, finite_or_zero, stable_mean
from txnsieve.functions.payments import AMOUNT_BUCKETS

FEATURES_COLUMN = "features"

# Features in model order, mapped to their required input columns.
FEATURE_INPUTS = {
    "txn_velocity": ("txn_velocity",),
    "amount_z_score": ("amount", "merchant_avg_amount"),
    "geo_jump_score": ("geo_flag",),
    "hour_risk_score": ("transaction_hour",),
    "amount_bucket_enc": ("amount_bucket",),
    "is_weekend": ("is_weekend",),
    "amount_z_fallback": ("amount",),
}
# Used only when fewer than two of the other features are available.
FALLBACK_FEATURE = "amount_z_fallback"

# Night hours (23 through 4, inclusive) carry 1.5 times the daytime risk weight.
NIGHT_FROM, NIGHT_TO = 23, 4
NIGHT_RISK, DAY_RISK = 1.5, 1.0


@dataclass(frozen=True)
class Moments:
    """Count, mean and population standard deviation of a column."""

    count: int
    mean: float
    sd: float

    @property
    def sample_sd(self) -> float:
        """The sample standard deviation (divisor ``n - 1``); NaN for fewer than two values."""
        return (
            self.sd * math.sqrt(self.count / (self.count - 1))
            if self.count > 1
            else math.nan
        )


Statistics = Mapping[str, Moments]


def _compute_moments(df: DataFrame, columns: Mapping[str, Column]) -> Statistics:
    """Compute the moments of several columns in one pass.

    The low-order bits of a standard deviation depend on merge order, so it is rounded to 13 significant
    digits. Constant columns are detected by comparing min and max, which have no rounding error.
    """
    stats_row = df.agg(
        *(
            struct(F.count(x), stable_mean(x), stddev_pop(x), F.min(x), F.max(x))
            for x in columns.values()
        )
    ).first()

    def to_moments(
        count: int, mean: float, sd: float, low: float, high: float
    ) -> Moments:
        return (
            Moments(count, low or 0.0, 0.0)
            if low == high
            else Moments(count, mean, float(f"{sd:.12e}"))
        )

    return {name: to_moments(*stats) for name, stats in zip(columns, stats_row)}


def get_available_features(columns: Sequence[str]) -> list[str]:
    """Return the names of the features that can be built from the given columns."""
    names = [
        name for name, inputs in FEATURE_INPUTS.items() if set(inputs) <= set(columns)
    ]
    if not names:
        raise NoDataError(
            "no model feature can be built: the table needs at least an amount column"
        )
    primary_features = [name for name in names if name != FALLBACK_FEATURE]
    return primary_features if len(primary_features) >= 2 else names


def compute_amount_statistics(clean: DataFrame) -> Statistics:
    """Compute the moments of ``amount`` and ``merchant_avg_amount``, used to scale amounts."""
    names = existing_columns(clean, ("amount", "merchant_avg_amount"))
    return (
        _compute_moments(clean, {name: col(name).cast("double") for name in names})
        if names
        else {}
    )


def amount_z_score(amounts: Statistics) -> Column:
    """Return the amount's deviation from its product mean, divided by the standard deviation of that mean across rows."""
    return (col("amount") - col("merchant_avg_amount")) / (
        amounts["merchant_avg_amount"].sample_sd + EPSILON
    )


def amount_z_fallback(amounts: Statistics) -> Column:
    """Return the amount's z-score over the whole table."""
    return (col("amount") - amounts["amount"].mean) / (
        amounts["amount"].sample_sd + EPSILON
    )


def hour_risk_score(hour: Column) -> Column:
    """Return the risk weight for a transaction hour, which is higher at night."""
    return when(~hour.between(NIGHT_TO + 1, NIGHT_FROM - 1), NIGHT_RISK).otherwise(
        DAY_RISK
    )


def amount_bucket_enc(bucket: Column) -> Column:
    """Ordinal-encode the amount bucket in ascending order from 0; unknown values map to 0."""
    return greatest(array_position(lit(list(AMOUNT_BUCKETS)), bucket) - 1, lit(0))


def row_feature(name: str) -> Column:
    """Build a row-level feature that needs no table statistics."""
    source = col(FEATURE_INPUTS[name][0])
    encode = {
        "hour_risk_score": hour_risk_score,
        "amount_bucket_enc": amount_bucket_enc,
    }.get(name)
    return encode(source) if encode else source


def _build_feature(name: str, amounts: Statistics) -> Column:
    scale = {"amount_z_score": amount_z_score, FALLBACK_FEATURE: amount_z_fallback}.get(
        name
    )
    return scale(amounts) if scale else row_feature(name)


def with_features(
    clean: DataFrame, amounts: Statistics | None = None, names: Sequence[str] = ()
) -> DataFrame:
    """Add the ``features`` struct column. Values that cannot be computed default to 0.

    ``amounts`` and ``names`` are derived from the input unless those of a training table are given.
    """
    names = names or get_available_features(clean.columns)
    amounts = compute_amount_statistics(clean) if amounts is None else amounts
    features = [
        finite_or_zero(_build_feature(name, amounts)).alias(name) for name in names
    ]
    return clean.withColumn(FEATURES_COLUMN, struct(*features))


def feature_columns(features_df: DataFrame) -> dict[str, Column]:
    """Return the fields of the ``features`` struct, keyed by name."""
    return {
        name: col(FEATURES_COLUMN)[name]
        for name in features_df.schema[FEATURES_COLUMN].dataType.names
    }


def fit_scaler(features_df: DataFrame) -> Statistics:
    """Compute the moments of every feature for standardization."""
    return _compute_moments(features_df, feature_columns(features_df))


def standardize(features_df: DataFrame, scaler: Statistics | None = None) -> DataFrame:
    """Scale each feature to mean 0 and population variance 1. A constant feature becomes 0."""
    scaler = fit_scaler(features_df) if scaler is None else scaler
    features = feature_columns(features_df)
    scaled = [
        finite_or_zero(
            try_divide(features[name] - moments.mean, lit(moments.sd))
        ).alias(name)
        for name, moments in scaler.items()
    ]
    return features_df.withColumn(FEATURES_COLUMN, struct(*scaled))
