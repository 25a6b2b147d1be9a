"""Data profiling and column role inference queries for the raw feeds."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from txnsieve.operators import probes, roles, validation
from txnsieve.queries.feeds import (
    CARDS,
    GATEWAY,
    LEDGER,
    PARTNER,
    WALLET,
    WIDE,
    for_each_feed,
    read_feed,
)

SOURCES = (CARDS, WIDE, GATEWAY, PARTNER, WALLET, LEDGER)


def _profile_feeds(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return for_each_feed(
        spark, names, lambda name: profile_fn(read_feed(spark, data_dir, name))
    )


# Returns one row per table column with its ordinal position, type and value counts.
COLUMN_COUNTS_SQL = """
SELECT '{table}' AS table_name, column_name, column_no, column_type, count(*) AS row_count,
       count(DISTINCT [cell]) AS distinct_values,
       count(*) FILTER (cell IS NULL OR column_type IN ('FLOAT', 'DOUBLE') AND cell LIKE '%nan') AS missing_cells,
       count(*) FILTER (TRY_CAST(cell AS DOUBLE) > 0 AND cell NOT LIKE '%nan') AS positive_rows
FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
JOIN (SELECT column_name, column_type, row_number() OVER ()::INT AS column_no FROM (DESCRIBE {table}))
     USING (column_name)
GROUP BY ALL
"""


def infer_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred source column and detection method for each role in each feed."""
    return _profile_feeds(
        spark,
        data_dir,
        SOURCES,
        lambda df: validation.role_table(spark, roles.infer_roles(df)),
    )


# Defines the CTEs counts and roles. Each recursive step of choices appends the column selected for one role.
ROLE_CHOICES_SQL = f"""
RECURSIVE counts AS MATERIALIZED ({" UNION ALL ".join(COLUMN_COUNTS_SQL.format(table=name) for name in SOURCES)}),
rules(step, role, pattern) AS (VALUES
    (1, 'transaction_id', 'id|txn|trans'), (2, 'amount', 'amt|amount|price|total|value|sum'),
    (3, 'timestamp', 'date|time|dt'), (4, 'card_number', 'card|pan|account'),
    (5, 'address_1', 'addr1|address1|city|state'), (6, 'address_2', 'addr2|address2|zip|postal'),
    (7, 'product_code', 'product|category|merchant|type')
), candidates AS (
    SELECT table_name, step, column_name, column_no,
           CASE WHEN column_name IN (SELECT role FROM rules) THEN if(column_name = role, 'exact', NULL)
                WHEN regexp_matches(column_name, pattern) THEN 'keyword'
                WHEN role = 'transaction_id' AND distinct_values = row_count THEN 'probe'
                WHEN role = 'amount' AND column_type IN ('INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
                     AND 10 * positive_rows > 9 * row_count THEN 'probe' END AS method,
           role <> 'product_code' OR column_name = role OR distinct_values < least(100, row_count / 10) AS stands
    FROM counts, rules
), choices(table_name, step, chosen) AS (
    SELECT DISTINCT table_name, 0, []::VARCHAR[] FROM counts
    UNION ALL
    SELECT so_far.table_name, so_far.step + 1, list_append(chosen, (
        SELECT if(stands, column_name, NULL) FROM candidates AS c
        WHERE (c.table_name, c.step) = (so_far.table_name, so_far.step + 1)
              AND method IS NOT NULL AND NOT list_contains(chosen, column_name)
        ORDER BY method, column_no LIMIT 1
    ))
    FROM choices AS so_far WHERE step < 7
), roles AS (
    SELECT choices.table_name, role, chosen[step] AS source_column, coalesce(method, 'none') AS method
    FROM choices JOIN rules USING (step)
    LEFT JOIN (SELECT table_name, step AS for_step, column_name, method FROM candidates) AS c
           ON c.table_name = choices.table_name AND for_step = step AND column_name = chosen[step]
)"""
COLUMN_ROLES_SQL = f"WITH {ROLE_CHOICES_SQL} FROM roles"


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a readiness report for each feed: size, missing values, roles and available features."""
    return _profile_feeds(
        spark,
        data_dir,
        SOURCES,
        lambda df: validation.validate_dataset(df).report(spark),
    )


READINESS_SQL = f"""
WITH {ROLE_CHOICES_SQL}, needs(item, needed) AS (VALUES
    ('card_masked', ['card_number']), ('geo_flag', ['address_1', 'address_2']),
    ('transaction_hour', ['timestamp']), ('is_weekend', ['timestamp']), ('txn_velocity', ['timestamp']),
    ('merchant_avg_amount', ['product_code']), ('amount_deviation', ['product_code'])
), found AS (
    SELECT table_name, list(if(method = 'none', '', role)) AS filled,
           list_has_all(filled, ['transaction_id', 'amount']) AS passed
    FROM roles GROUP BY table_name
)
SELECT table_name, unnest(['records', 'columns', 'nulls']) AS item, 'INFO' AS status,
       unnest([max(row_count), count(*), sum(missing_cells)])::VARCHAR AS detail
FROM counts GROUP BY table_name
UNION ALL SELECT table_name, role, 'OK', source_column FROM roles WHERE method <> 'none'
UNION ALL SELECT table_name, 'minimum', if(passed, 'OK', 'FAIL'), NULL FROM found
UNION ALL SELECT table_name, item, if(list_has_all(filled, needed), 'OK', 'SKIP'), NULL FROM found, needs WHERE passed
"""


def probe_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify candidate unique key columns in the ledger and card feeds."""
    return _profile_feeds(spark, data_dir, (LEDGER, CARDS), probes.probe_unique_key)


UNIQUE_COLUMNS_SQL = f"""
SELECT table_name, column_name, column_no, distinct_values = row_count AS is_unique,
       is_unique AND sum(is_unique::INT) OVER (PARTITION BY table_name ORDER BY column_no) = 1 AS chosen
FROM ({COLUMN_COUNTS_SQL.format(table=LEDGER)} UNION ALL {COLUMN_COUNTS_SQL.format(table=CARDS)})
"""


def probe_positive_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify candidate amount columns in the ledger and the wide export."""
    return _profile_feeds(
        spark, data_dir, (LEDGER, WIDE), probes.probe_positive_numeric
    )


POSITIVE_COLUMNS_SQL = f"""
SELECT table_name, column_name, column_no, row_count, positive_rows, 10 * positive_rows > 9 * row_count AS accepted
FROM ({COLUMN_COUNTS_SQL.format(table=LEDGER)} UNION ALL {COLUMN_COUNTS_SQL.format(table=WIDE)})
WHERE column_type IN ('INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
"""


def probe_low_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify candidate product categories among the string columns of the gateway and card feeds."""
    return _profile_feeds(
        spark, data_dir, (GATEWAY, CARDS), probes.probe_low_cardinality
    ).drop("column_no")


CATEGORY_COLUMNS_SQL = f"""
SELECT table_name, column_name, row_count, distinct_values, distinct_values < least(100, row_count / 10) AS accepted
FROM ({COLUMN_COUNTS_SQL.format(table=GATEWAY)} UNION ALL {COLUMN_COUNTS_SQL.format(table=CARDS)})
WHERE column_type = 'VARCHAR'
"""


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the wide export, per column and in total."""
    return validation.profile_dataset(read_feed(spark, data_dir, WIDE))


MISSING_CELLS_SQL = f"""
SELECT column_name, column_no, missing_cells, row_count, count(*) OVER ()::INT AS column_count,
       sum(missing_cells) OVER ()::BIGINT AS total_missing
FROM ({COLUMN_COUNTS_SQL.format(table=WIDE)})
"""


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the wide export."""
    return probes.approx_column_cardinality(read_feed(spark, data_dir, WIDE))


def label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate among labelled rows in the raw card feed."""
    return validation.label_rate(read_feed(spark, data_dir, CARDS))


LABEL_RATE_SQL = f"""
SELECT count(*) AS row_count, count(isfraud) AS labelled_rows, count(*) FILTER (isfraud = 1) AS fraud_rows,
       round(10000 * sum(isfraud) / count(isfraud)) / 100 AS fraud_pct
FROM {CARDS}
"""
