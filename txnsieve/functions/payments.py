"""Per-row payment features: card mask, amount bucket, address mismatch and ID-derived partition values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    get,
    lit,
    lpad,
    md5,
    pmod,
    substring,
    typeof,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType, NumericType

from txnsieve.functions.clock import MONTH_DAYS, YEAR_MONTHS
from txnsieve.functions.columns import FLOATING_TYPES, as_text
from txnsieve.functions.numeric import EPSILON, is_finite
from txnsieve.functions.parsing import parse_integer

# Prefix for the last four characters of a masked card number.
MASK_PREFIX = "****-****-****-"
# Amount buckets in ascending order, and the inclusive lower bounds of the second and third.
AMOUNT_BUCKETS = ("low", "medium", "high")
BUCKET_EDGES = (50, 500)
# Fallback partition values for sources without a region or calendar date.
REGIONS = ("ap-south-1", "us-east-1", "eu-west-1")
DEFAULT_YEAR = 2024


def is_valid_amount(amount: Column) -> Column:
    """Return whether an amount is finite and positive, or null for null input."""
    return (amount > 0) & is_finite(amount)


def masked_card(card: Column, dtype: DataType) -> Column:
    """Mask all but the last four characters of a card number. Floats and decimals are rounded first."""
    if isinstance(dtype, FLOATING_TYPES):
        rounded = F.round(card)
        last_digits = lpad(
            (F.abs(rounded) % 10000).try_cast("int").cast("string"), 4, "0"
        )
        text = when(
            F.abs(rounded) < 10000, rounded.try_cast("int").cast("string")
        ).otherwise(last_digits)
    elif isinstance(dtype, DecimalType):
        text = F.round(card).cast("string")
    else:
        text = as_text(card, dtype)
    return concat(lit(MASK_PREFIX), F.right(text, lit(4)))


def bucketize_amount(
    amount: Column, edges: tuple[float, float] = BUCKET_EDGES
) -> Column:
    """Return the bucket label for an amount. Lower bounds are inclusive."""
    bucket_index = sum((amount >= edge).cast("int") for edge in edges)
    return get(lit(list(AMOUNT_BUCKETS)), bucket_index)


def relative_deviation(amount: Column, mean: Column) -> Column:
    """Return an amount's absolute deviation from its group mean, as a fraction of that mean."""
    return F.abs(amount - mean) / (mean + EPSILON)


def addresses_differ(
    left: Column, left_type: DataType, right: Column, right_type: DataType
) -> Column:
    """Return 1 if the addresses differ, 0 if equal, or null if either is null. Compare as strings unless both are numeric."""
    if isinstance(left_type, NumericType) and isinstance(right_type, NumericType):
        return (left != right).cast("int")
    return (as_text(left, left_type) != as_text(right, right_type)).cast("int")


def id_number(identifier: Column, dtype: DataType) -> Column:
    """Map an ID to a deterministic integer: its own value if it is integral, otherwise a hash."""
    if isinstance(dtype, IntegralType):
        return identifier.cast("bigint")
    text = as_text(identifier, dtype)
    if isinstance(dtype, NumericType):
        integer_id = when(identifier % 1 == 0, identifier.try_cast("bigint"))
    else:
        integer_id = parse_integer(text)
    return coalesce(
        integer_id, conv(substring(md5(text), 1, 15), 16, 10).cast("bigint")
    )


def hash_id(identifier: Column, salt: int | str) -> Column:
    """Return a salted hash of an ID. Integer IDs hash the same whichever integral type the reader infers."""
    is_integral = typeof(identifier).rlike(r"^(?:tiny|small|)int$|^decimal\(\d+,0\)$")
    integer_id = when(is_integral, identifier.cast("string").try_cast("bigint"))
    return when(integer_id.isNotNull(), xxhash64(lit(salt), integer_id)).otherwise(
        xxhash64(lit(salt), identifier)
    )


def synthetic_date_from_id(integer_id: Column) -> dict[str, Column]:
    """Derive a synthetic month and day to distribute rows without a timestamp evenly across partitions."""
    return {
        "month": (pmod(integer_id, lit(YEAR_MONTHS)) + 1).cast("int"),
        "day": (pmod(integer_id, lit(MONTH_DAYS)) + 1).cast("int"),
    }


def synthetic_region_from_id(
    integer_id: Column, labels: Sequence[str] = REGIONS
) -> Column:
    """Derive a shard label that distributes rows evenly. The label has no geographic meaning."""
    return get(lit(list(labels)), pmod(integer_id, lit(len(labels))).cast("int"))
