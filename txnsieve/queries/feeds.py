"""Feed definitions, per-feed role overrides, and SQL equivalents of the cleaning pipeline."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnsieve.model.forest import ForestSettings
from txnsieve.model.scoring import MODEL_INPUTS, ScoringResult, run_scoring
from txnsieve.operators.etl import clean_columns
from txnsieve.operators.roles import infer_roles, normalize_columns
from txnsieve.plans.cleaning import clean_source
from txnsieve.session import run_concurrently, tune_shuffle_partitions
from txnsieve.sources import files
from txnsieve.sources.landing import Source
from txnsieve.sources.outputs import OutputFolder
from txnsieve.workspace import new_folder_path

CARDS = "card_transactions"
FOLLOWUP = "card_followup"
WIDE = "wide_transactions"
GATEWAY = "gateway_payments"
PARTNER = "partner_export"
WALLET = "wallet_topups"
LEDGER = "legacy_ledger"
UPLOADS = "uploads"
UPLOAD_CONTENTS = "upload_contents"

OVERRIDES = {
    CARDS: {"product_code": "productcd"},
    FOLLOWUP: {"product_code": "productcd"},
    GATEWAY: {"address_2": "shipping_city", "product_code": "category"},
    PARTNER: '{"transaction_id": "my_txn_id", "amount": "transaction_value", "timestamp": "created_at"}',
}


def feed_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a feed."""
    return files.join(data_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw feed and tune shuffle partitions for its size."""
    tune_shuffle_partitions(spark, [feed_path(data_dir, name)])
    return spark.read.parquet(feed_path(data_dir, name))


def feed_source(spark: SparkSession, data_dir: str, name: str) -> Source:
    """Read a feed as a ``Source`` for use as job input."""
    return Source(
        read_feed(spark, data_dir, name), files.basename(feed_path(data_dir, name))
    )


def canonical_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw feed and rename its role columns to their canonical names."""
    raw_df = read_feed(spark, data_dir, name)
    return normalize_columns(raw_df, infer_roles(raw_df, OVERRIDES.get(name)).require())


def for_each_feed(
    spark: SparkSession, names: Sequence[str], query_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Run ``query_fn`` on each feed concurrently and union the results, prepending a ``table_name`` column."""
    dfs = run_concurrently(
        spark,
        lambda name: query_fn(name).select(lit(name).alias("table_name"), "*"),
        names,
    )
    return reduce(DataFrame.union, dfs)


def clean_cards(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Clean the card feed and return the requested columns."""
    return clean_columns(read_feed(spark, data_dir, CARDS), columns, OVERRIDES[CARDS])


def score_cards(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    settings: ForestSettings = ForestSettings(),
) -> ScoringResult:
    """Score the card feed without publishing the results, passing through the requested clean columns."""
    return run_scoring(
        clean_cards(spark, data_dir, *dict.fromkeys(MODEL_INPUTS + columns)),
        settings,
        keep=columns,
    )


def store_clean(spark: SparkSession, data_dir: str, name: str) -> OutputFolder:
    """Run the cleaning job on a feed and write the output to a new folder."""
    folder = OutputFolder(new_folder_path(spark, name))
    clean_source(
        spark, feed_source(spark, data_dir, name), folder.root, OVERRIDES.get(name)
    )
    return folder


BUCKET_SQL = (
    "CASE WHEN amount < 50 THEN 'low' WHEN amount < 500 THEN 'medium' ELSE 'high' END"
)
REGIONS_SQL = "['ap-south-1', 'us-east-1', 'eu-west-1']"
TEXT_ID_NUMBER_SQL = """coalesce(
    CASE WHEN regexp_full_match(transaction_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(transaction_id AS BIGINT) END,
    ('0x' || left(md5(transaction_id), 15))::BIGINT
)"""
DECIMAL_PATTERN_SQL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

# Defines the CTEs <name>_ranked, <name>_priced and <name>: the cleaning stages for a table with the card schema.
CARD_CLEANING_SQL = f"""
{{name}}_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transactionid ORDER BY transactiondt NULLS LAST, transactionamt DESC NULLS LAST, raw
    ) AS copy_no
    FROM {{table}} AS raw
), {{name}}_priced AS (
    SELECT *, transactionid AS transaction_id, transactionamt AS amount, productcd AS product_code,
           avg(transactionamt) OVER (PARTITION BY productcd) AS merchant_avg_amount
    FROM {{name}}_ranked WHERE copy_no = 1 AND isfinite(transactionamt) AND transactionamt > 0
), {{name}} AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_hour) AS txn_velocity
    FROM (
        SELECT *, '****-****-****-' || right(card1::VARCHAR, 4) AS card_masked,
               trunc(transactiondt / 3600 % 24)::INT AS transaction_hour,
               (transactiondt / 86400 % 7 >= 5)::INT AS is_weekend,
               {BUCKET_SQL} AS amount_bucket,
               abs(amount - merchant_avg_amount) / (merchant_avg_amount + 1e-9) AS amount_deviation,
               (addr1 <> addr2)::INT AS geo_flag,
               2024 AS year,
               trunc(transactiondt / 2592000 % 12 + 1)::INT AS month,
               trunc(transactiondt / 86400 % 30 + 1)::INT AS day,
               {REGIONS_SQL}[(transactionid % 3 + 3) % 3 + 1] AS region
        FROM {{name}}_priced WHERE transactionid IS NOT NULL AND transactiondt IS NOT NULL
    )
)"""
ALL_CARD_ROWS_SQL = f"(FROM {CARDS} UNION ALL FROM {FOLLOWUP})"
CLEAN_CARDS_SQL = CARD_CLEANING_SQL.format(name="clean", table=CARDS)
CLEAN_FOLLOWUP_SQL = CARD_CLEANING_SQL.format(name="followup", table=FOLLOWUP)
CLEAN_MERGED_SQL = CARD_CLEANING_SQL.format(name="merged", table=ALL_CARD_ROWS_SQL)

CLEAN_GATEWAY_SQL = f"""
gateway_kept AS (
    SELECT *, count(*) OVER (PARTITION BY payment_id) AS deliveries FROM {GATEWAY} AS raw
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY created_time NULLS LAST, total_price DESC NULLS LAST, raw
    ) = 1
), gateway_priced AS (
    SELECT *, payment_id AS transaction_id, total_price::DOUBLE AS amount,
           avg(total_price::DOUBLE) OVER (PARTITION BY category) AS category_mean,
           avg(total_price::DOUBLE) OVER (PARTITION BY merchant_name) AS merchant_mean
    FROM gateway_kept WHERE total_price > 0
), gateway AS (
    SELECT *, '****-****-****-' || right(card_pan, 4) AS card_masked,
           hour(created_time)::INT AS transaction_hour, (isodow(created_time) >= 6)::INT AS is_weekend,
           year(created_time)::INT AS year, month(created_time)::INT AS month, day(created_time)::INT AS day
    FROM gateway_priced WHERE payment_id IS NOT NULL AND created_time IS NOT NULL
)"""
