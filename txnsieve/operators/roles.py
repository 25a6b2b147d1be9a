"""Infer column roles for a table with an unknown schema, and map the columns to canonical names."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from txnsieve.errors import MissingRolesError, SettingError
from txnsieve.operators import probes

# Roles in priority order, each with the keywords to match against column names.
ROLE_KEYWORDS = {
    "transaction_id": ("id", "txn", "trans"),
    "amount": ("amt", "amount", "price", "total", "value", "sum"),
    "timestamp": ("date", "time", "dt", "timestamp"),
    "card_number": ("card", "pan", "account"),
    "address_1": ("addr1", "address1", "city", "state"),
    "address_2": ("addr2", "address2", "zip", "postal"),
    "product_code": ("product", "category", "merchant", "type"),
}
ROLES = tuple(ROLE_KEYWORDS)
REQUIRED_ROLES = ("transaction_id", "amount")

# The features of a clean table, in manifest order, each with the roles that it is computed from.
FEATURE_ROLES = {
    "transaction_hour": ("timestamp",),
    "is_weekend": ("timestamp",),
    "amount_bucket": ("amount",),
    "txn_velocity": ("timestamp",),
    "merchant_avg_amount": ("product_code",),
    "amount_deviation": ("product_code",),
    "geo_flag": ("address_1", "address_2"),
    "card_masked": ("card_number",),
}

# Derived during cleaning unless the source already provides them.
DATE_REGION_COLUMNS = ("year", "month", "day", "region")

Overrides = Mapping[str, str] | str | None


@dataclass(frozen=True)
class Roles:
    """The source column and inference method of each assigned role."""

    columns: Mapping[str, str]
    methods: Mapping[str, str]

    @property
    def missing(self) -> list[str]:
        """The required roles that have no source column."""
        return [role for role in REQUIRED_ROLES if role not in self.columns]

    @property
    def renamed(self) -> dict[str, str]:
        """The mapping from source name to canonical name for role columns that are renamed."""
        return {source: role for role, source in self.columns.items() if source != role}

    @property
    def features(self) -> list[str]:
        """The features that can be computed from the assigned roles."""
        return [
            name
            for name, required in FEATURE_ROLES.items()
            if set(required) <= set(self.columns)
        ]

    def require(self, *extra_roles: str) -> "Roles":
        """Return self, or raise ``MissingRolesError`` if the ID, amount or any of ``extra_roles`` is unassigned."""
        missing = self.missing + [
            role for role in extra_roles if role not in self.columns
        ]
        if missing:
            raise MissingRolesError(missing)
        return self


def parse_overrides(overrides: Overrides) -> dict[str, str]:
    """Parse role overrides from a mapping or a JSON object string, rejecting unknown roles."""
    if isinstance(overrides, str):
        try:
            overrides = json.loads(overrides)
        except json.JSONDecodeError as error:
            raise SettingError(f"role overrides are not valid JSON: {error}") from error
    if overrides is None:
        return {}
    if not isinstance(overrides, Mapping) or not all(
        isinstance(name, str) for name in overrides.values()
    ):
        raise SettingError("role overrides must map roles to column names")
    unknown = [role for role in overrides if role not in ROLES]
    if unknown:
        raise SettingError(f"unknown roles {unknown}; the roles are {', '.join(ROLES)}")
    return dict(overrides)


def _overridden_columns(names: Sequence[str], overrides: Overrides) -> dict[str, str]:
    name_lookup = {name.lower(): name for name in names}
    columns = {}
    for role, name in parse_overrides(overrides).items():
        if name.lower() not in name_lookup:
            raise SettingError(
                f"the override for {role} names an unknown column: {name}"
            )
        if name_lookup[name.lower()] in columns.values():
            raise SettingError(f"column {name} is given more than one role")
        columns[role] = name_lookup[name.lower()]
    return columns


def _first_matching_column(probe_df: DataFrame, condition: str) -> str | None:
    return probe_df.filter(condition).agg(min_by("column_name", "column_no")).first()[0]


def _choose_role_column(
    df: DataFrame, role: str, candidates: Sequence[str], probe: bool
) -> tuple[str | None, str]:
    """Return the column and inference method for a role that has no override or exact name match."""
    match = next(
        (
            name
            for name in candidates
            if any(keyword in name.lower() for keyword in ROLE_KEYWORDS[role])
        ),
        None,
    )
    if df.isStreaming or not probe:
        return match, "keyword"
    if match and role == "product_code":
        return (
            _first_matching_column(
                probes.probe_low_cardinality(df, [match]), "accepted"
            ),
            "keyword",
        )
    if not match and role == "transaction_id":
        return (
            _first_matching_column(
                probes.probe_unique_key(df, candidates), "is_unique"
            ),
            "probe",
        )
    if not match and role == "amount":
        return (
            _first_matching_column(
                probes.probe_positive_numeric(df, candidates), "accepted"
            ),
            "probe",
        )
    return match, "keyword"


def infer_roles(
    df: DataFrame, overrides: Overrides = None, probe: bool = True
) -> Roles:
    """Assign roles by override, then exact name, then keyword, then by probing the data.

    The data is scanned only when column names do not resolve the ID or amount, or to confirm that the
    product column has low cardinality. With ``probe=False`` or a streaming DataFrame, only names are
    used, so that roles do not depend on which file arrives first.
    """
    assigned = {
        role: (name, "override")
        for role, name in _overridden_columns(df.columns, overrides).items()
    }

    def get_unassigned_columns() -> list[str]:
        assigned_cols = {name for name, _ in assigned.values()}
        return [name for name in df.columns if name not in assigned_cols]

    for name in get_unassigned_columns():
        if name.lower() in ROLES:
            assigned.setdefault(name.lower(), (name, "exact"))
    for role in ROLES:
        if role not in assigned:
            assigned[role] = _choose_role_column(
                df, role, get_unassigned_columns(), probe
            )
    resolved = [role for role in ROLES if assigned[role][0] is not None]
    return Roles(
        {role: assigned[role][0] for role in resolved},
        {role: assigned[role][1] for role in resolved},
    )


def canonical_names(names: Sequence[str], roles: Roles) -> list[str]:
    """Return each column's name in the clean table: its role if it has one, otherwise its source name.

    A column whose name collides with a role it was not assigned gets the suffix ``_source``.
    """
    role_by_column = {source: role for role, source in roles.columns.items()}
    existing_names = {name.lower() for name in names}

    def canonicalize(name: str) -> str:
        if name in role_by_column:
            return role_by_column[name]
        if name.lower() in DATE_REGION_COLUMNS:
            return name.lower()
        if name.lower() in ROLES:
            while name.lower() in existing_names:
                name += "_source"
        return name

    return [canonicalize(name) for name in names]


def normalize_columns(df: DataFrame, roles: Roles) -> DataFrame:
    """Rename role columns to their canonical names, preserving all other columns and the column order."""
    return df.toDF(*canonical_names(df.columns, roles))
