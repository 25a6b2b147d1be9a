"""Validate a raw source before anything is written: its size, missing values and available features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count_if, inline, size, struct
from pyspark.sql.types import StructField

from txnsieve.functions.columns import FLOATING_TYPES, column, quoted
from txnsieve.functions.numeric import rounded_ratio
from txnsieve.operators.probes import count_cells
from txnsieve.operators.roles import (
    FEATURE_ROLES,
    REQUIRED_ROLES,
    ROLES,
    Overrides,
    Roles,
    infer_roles,
)
from txnsieve.sources.literals import small_table

OPTIONAL_FEATURES = [
    name
    for name, required in FEATURE_ROLES.items()
    if not set(required) <= set(REQUIRED_ROLES)
]


def missing_cells(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""

    def is_missing(field: StructField) -> str:
        name = quoted(field.name)
        return (
            f"isnull({name}) OR isnan({name})"
            if isinstance(field.dataType, FLOATING_TYPES)
            else f"isnull({name})"
        )

    return count_cells(df, df.columns, is_missing, "missing_cells")


def profile_dataset(df: DataFrame) -> DataFrame:
    """Return one row per column with its missing count, plus the table's row, column and missing value totals."""
    summary_df = missing_cells(df).agg(
        collect_list(
            struct("column_name", "column_no", "missing_cells", "row_count")
        ).alias("columns"),
        F.sum("missing_cells").alias("total_missing"),
    )
    return summary_df.select(
        inline("columns"), size("columns").alias("column_count"), "total_missing"
    )


def label_rate(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Compute the fraud rate among labelled rows, as a guide to the fraction that scoring should flag."""
    label_value = column(label).cast("int")
    return df.agg(
        F.count("*").alias("row_count"),
        F.count(label_value).alias("labelled_rows"),
        count_if(label_value == 1).alias("fraud_rows"),
        rounded_ratio(
            F.sum(label_value).cast("decimal(20,0)") * 100, F.count(label_value)
        ).alias("fraud_pct"),
    )


def role_table(spark: SparkSession, roles: Roles) -> DataFrame:
    """Return one row per role with its source column, if any, and inference method."""
    rows = [
        (role, roles.columns.get(role), roles.methods.get(role, "none"))
        for role in ROLES
    ]
    return small_table(spark, rows, "role string, source_column string, method string")


@dataclass(frozen=True)
class Readiness:
    """Validation result: whether a source can be cleaned, and which features are available."""

    records: int
    columns: int
    nulls: int
    roles: Roles

    @property
    def passed(self) -> bool:
        """Whether both an ID column and an amount column were found."""
        return not self.roles.missing

    def require(self) -> "Readiness":
        """Return self, or raise ``MissingRolesError`` with the missing roles if validation failed."""
        self.roles.require()
        return self

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the validation results as ``item, status, detail`` rows."""
        counts = {"records": self.records, "columns": self.columns, "nulls": self.nulls}
        items = [(item, "INFO", str(count)) for item, count in counts.items()]
        items += [(role, "OK", source) for role, source in self.roles.columns.items()]
        items.append(("minimum", "OK" if self.passed else "FAIL", None))
        if self.passed:
            items += [
                (name, "OK" if name in self.roles.features else "SKIP", None)
                for name in OPTIONAL_FEATURES
            ]
        return small_table(spark, items, "item string, status string, detail string")


def validate_dataset(df: DataFrame, overrides: Overrides = None) -> Readiness:
    """Profile a raw table and infer its roles."""
    roles = infer_roles(df, overrides)
    row_count, null_count = (
        missing_cells(df).agg(F.max("row_count"), F.sum("missing_cells")).first()
    )
    return Readiness(row_count or 0, len(df.columns), null_count or 0, roles)
