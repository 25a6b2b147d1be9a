"""Cleaning jobs for each feed. Results are read back from the job's stored output."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from txnsieve.errors import MissingRolesError
from txnsieve.plans import cleaning
from txnsieve.plans.merging import merge_upload
from txnsieve.queries import feeds
from txnsieve.queries.feeds import (
    BUCKET_SQL,
    CARDS,
    FOLLOWUP,
    GATEWAY,
    LEDGER,
    OVERRIDES,
    PARTNER,
    REGIONS_SQL,
    WALLET,
)
from txnsieve.sources.literals import small_table
from txnsieve.sources.outputs import OutputFolder, read_manifest
from txnsieve.sources.schemas import conform
from txnsieve.sources.tables import read_schema, read_table
from txnsieve.workspace import new_folder_path

log = logging.getLogger(__name__)


def stored_columns(
    spark: SparkSession, table_folder: str, schema_ddl: str
) -> DataFrame:
    """Read a stored table conformed to ``schema_ddl``, or return an empty DataFrame if the job wrote nothing."""
    if read_schema(spark, table_folder) is None:
        return small_table(spark, [], schema_ddl)
    return conform(read_table(spark, table_folder), StructType.fromDDL(schema_ddl))


def etl_card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, mask and enrich the card feed, and store it partitioned by year, month and region."""
    schema_ddl = """
        transaction_id bigint, isfraud int, amount double, product_code string, card_masked string,
        transaction_hour int, is_weekend int, amount_bucket string, txn_velocity bigint, merchant_avg_amount double,
        amount_deviation double, geo_flag int, year int, month int, day int, region string
    """
    return stored_columns(
        spark, feeds.store_clean(spark, data_dir, CARDS).clean, schema_ddl
    )


CLEAN_CARD_TABLE_SQL = f"""
WITH {feeds.CLEAN_CARDS_SQL}
SELECT transaction_id, isfraud, amount, product_code, card_masked, transaction_hour, is_weekend, amount_bucket,
       txn_velocity, merchant_avg_amount, amount_deviation, geo_flag, year, month, day, region
FROM clean
"""


def etl_gateway_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the gateway feed, which has string ids, native timestamps, decimal prices and nested columns."""
    schema_ddl = """
        transaction_id string, amount double, product_code string, card_masked string, transaction_hour int,
        is_weekend int, amount_bucket string, txn_velocity bigint, merchant_avg_amount double, geo_flag int,
        year int, month int, day int, region string
    """
    return stored_columns(
        spark, feeds.store_clean(spark, data_dir, GATEWAY).clean, schema_ddl
    )


CLEAN_GATEWAY_TABLE_SQL = f"""
WITH {feeds.CLEAN_GATEWAY_SQL}
SELECT transaction_id, amount, category AS product_code, card_masked, transaction_hour, is_weekend,
       {BUCKET_SQL} AS amount_bucket, count(*) OVER (PARTITION BY transaction_hour) AS txn_velocity,
       category_mean AS merchant_avg_amount, (billing_city <> shipping_city)::INT AS geo_flag, year, month, day,
       {REGIONS_SQL}[({feeds.TEXT_ID_NUMBER_SQL} % 3 + 3) % 3 + 1] AS region
FROM gateway
"""


def etl_with_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the partner export with role overrides, parsing amounts and timestamps from strings."""
    schema_ddl = """
        transaction_id bigint, amount double, card_masked string, transaction_hour int, is_weekend int, geo_flag int,
        year int, month int, day int
    """
    return stored_columns(
        spark, feeds.store_clean(spark, data_dir, PARTNER).clean, schema_ddl
    )


CLEAN_PARTNER_TABLE_SQL = rf"""
WITH parsed AS (
    SELECT *, trim(created_at, ' ') AS typed,
           CASE WHEN regexp_full_match(trim(transaction_value, ' '), {feeds.DECIMAL_PATTERN_SQL})
                THEN TRY_CAST(transaction_value AS DOUBLE) END AS amount,
           regexp_extract(typed, '[+-]\d\d:\d\d$') AS zone,
           CASE WHEN regexp_full_match(typed, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?'
                                              || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
                THEN TRY_CAST(left(regexp_replace(typed, '(Z|[+-]\d\d:\d\d)$', ''), 26) AS TIMESTAMP) - to_minutes(
                    coalesce(TRY_CAST(zone[1:3] AS INT) * 60 + TRY_CAST(zone[1] || zone[5:6] AS INT), 0)) END AS moment
    FROM {PARTNER}
), kept AS (
    FROM parsed QUALIFY row_number() OVER (
        PARTITION BY my_txn_id
        ORDER BY moment NULLS LAST, amount DESC NULLS LAST, partner_id, account_no, address1, address2, product_type
    ) = 1
)
SELECT my_txn_id AS transaction_id, amount,
       '****-****-****-' || right(TRY_CAST(round(account_no) AS HUGEINT)::VARCHAR, 4) AS card_masked,
       hour(moment)::INT AS transaction_hour, (isodow(moment) >= 6)::INT AS is_weekend,
       (address1 <> address2::VARCHAR)::INT AS geo_flag,
       year(moment)::INT AS year, month(moment)::INT AS month, day(moment)::INT AS day
FROM kept WHERE my_txn_id IS NOT NULL AND moment IS NOT NULL AND isfinite(amount) AND amount > 0
"""


def etl_minimal_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the wallet feed. It has only an id and an amount, so partition values are derived from the id."""
    schema_ddl = "transaction_id bigint, amount double, amount_bucket string, year int, month int, day int, region string"
    return stored_columns(
        spark, feeds.store_clean(spark, data_dir, WALLET).clean, schema_ddl
    )


CLEAN_WALLET_TABLE_SQL = f"""
SELECT id AS transaction_id, amount, {BUCKET_SQL} AS amount_bucket, 2024 AS year,
       ((id % 12 + 12) % 12 + 1)::INT AS month, ((id % 30 + 30) % 30 + 1)::INT AS day,
       {REGIONS_SQL}[(id % 3 + 3) % 3 + 1] AS region
FROM (SELECT topup_id AS id, max(amount) AS amount FROM {WALLET} GROUP BY 1)
WHERE id IS NOT NULL AND isfinite(amount) AND amount > 0
"""


def etl_probed_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the ledger, inferring its id and amount columns from the data and preserving its year and region."""
    schema_ddl = """
        transaction_id string, id_column string, amount_column string, amount double,
        year int, month int, day int, region string
    """
    folder = OutputFolder(new_folder_path(spark, LEDGER))
    try:
        role_columns = cleaning.clean_source(
            spark, feeds.feed_source(spark, data_dir, LEDGER), folder.root
        ).roles.columns
    except MissingRolesError as error:
        log.error("%s was not cleaned: %s", LEDGER, error)
        return small_table(spark, [], schema_ddl)
    metadata_columns = {
        "id_column": lit(role_columns["transaction_id"]),
        "amount_column": lit(role_columns["amount"]),
    }
    return stored_columns(spark, folder.clean, schema_ddl).withColumns(metadata_columns)


CLEAN_LEDGER_TABLE_SQL = f"""
WITH id_choice AS (
    SELECT CASE count(*) WHEN count(DISTINCT [branch]) THEN 'branch' WHEN count(DISTINCT [slip]) THEN 'slip'
                         ELSE 'seq' END AS id_column
    FROM {LEDGER}
), choice AS (
    SELECT id_column, CASE WHEN id_column <> 'seq' AND 10 * count_if(seq > 0) > 9 * count(*) THEN 'seq'
                           WHEN 10 * count_if(adj > 0 AND NOT isnan(adj)) > 9 * count(*) THEN 'adj'
                           WHEN 10 * count_if(tip > 0 AND NOT isnan(tip)) > 9 * count(*) THEN 'tip'
                           WHEN 10 * count_if(gross > 0 AND NOT isnan(gross)) > 9 * count(*) THEN 'gross'
                           WHEN 10 * count_if(year > 0) > 9 * count(*) THEN 'year' END AS amount_column
    FROM {LEDGER}, id_choice GROUP BY id_column
)
SELECT CASE id_column WHEN 'branch' THEN branch WHEN 'slip' THEN slip ELSE seq::VARCHAR END AS transaction_id,
       id_column, amount_column,
       CASE amount_column WHEN 'seq' THEN seq WHEN 'adj' THEN adj WHEN 'tip' THEN tip WHEN 'gross' THEN gross
                          WHEN 'year' THEN year END::DOUBLE AS amount,
       year, (({feeds.TEXT_ID_NUMBER_SQL} % 12 + 12) % 12 + 1)::INT AS month,
       (({feeds.TEXT_ID_NUMBER_SQL} % 30 + 30) % 30 + 1)::INT AS day,
       nullif(ledger.region, '') AS region
FROM {LEDGER} AS ledger, choice
WHERE transaction_id IS NOT NULL AND isfinite(amount) AND amount > 0 AND ledger.region IS NOT NULL
"""


def etl_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the gateway feed without overrides and return its manifest, with collections flattened to strings."""
    schema_ddl = """
        source_file string, source_format string, column_roles string, renamed_columns string,
        detected_features string, partition_columns string, record_count bigint
    """
    folder = OutputFolder(new_folder_path(spark, GATEWAY))
    cleaning.clean_source(
        spark, feeds.feed_source(spark, data_dir, GATEWAY), folder.root
    )
    manifest = read_manifest(spark, folder)
    if manifest is None:
        return small_table(spark, [], schema_ddl)
    row = (
        manifest.source_file,
        manifest.source_format,
        ",".join(map("=".join, manifest.column_roles.items())),
        ",".join(map("=".join, manifest.renamed_columns.items())),
        ",".join(manifest.detected_features),
        ",".join(manifest.partition_columns),
        manifest.record_count,
    )
    return small_table(spark, [row], schema_ddl)


GATEWAY_MANIFEST_SQL = f"""
WITH {feeds.CLEAN_GATEWAY_SQL}, probe AS (
    SELECT count(DISTINCT [merchant_name]) < least(100, count(*) / 10) AS has_product FROM {GATEWAY}
)
SELECT '{GATEWAY}.parquet' AS source_file, 'parquet' AS source_format,
       'transaction_id=payment_id,amount=total_price,timestamp=created_time,card_number=card_pan,'
       || 'address_1=billing_city,address_2=billing_zip'
       || if(has_product, ',product_code=merchant_name', '') AS column_roles,
       'payment_id=transaction_id,total_price=amount,created_time=timestamp,card_pan=card_number,'
       || 'billing_city=address_1,billing_zip=address_2'
       || if(has_product, ',merchant_name=product_code', '') AS renamed_columns,
       'transaction_hour,is_weekend,amount_bucket,txn_velocity,'
       || if(has_product, 'merchant_avg_amount,amount_deviation,', '') || 'geo_flag,card_masked' AS detected_features,
       'year,month,region' AS partition_columns, (SELECT count(*) FROM gateway) AS record_count
FROM probe WHERE EXISTS (FROM gateway)
"""


def upsert_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the follow-up files into the card feed's clean table and return the ids that changed."""
    output = new_folder_path(spark, "merged")
    merge_upload(
        spark, feeds.feed_source(spark, data_dir, CARDS), output, OVERRIDES[CARDS]
    )
    return merge_upload(spark, feeds.feed_source(spark, data_dir, FOLLOWUP), output)


MERGE_CHANGES_SQL = f"""
WITH {feeds.CLEAN_CARDS_SQL}, {feeds.CLEAN_MERGED_SQL}
SELECT transaction_id,
       CASE WHEN o.amount IS NULL THEN 'inserted' WHEN n.amount IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       o.amount AS old_amount, n.amount AS new_amount
FROM clean AS o FULL JOIN merged AS n USING (transaction_id)
WHERE (o.transactiondt, o.amount, o.isfraud, o.productcd)
      IS DISTINCT FROM (n.transactiondt, n.amount, n.isfraud, n.productcd)
"""


def unify_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean five feeds with different schemas independently and store their union as one table."""
    sources = {
        name: feeds.feed_source(spark, data_dir, name)
        for name in (CARDS, GATEWAY, PARTNER, WALLET, LEDGER)
    }
    overrides = {name: OVERRIDES.get(name) for name in sources}
    return cleaning.unify_sources(
        spark, sources, new_folder_path(spark, "unified"), overrides
    ).drop("region")


UNIFIED_SOURCES_SQL = f"""
SELECT source_name, transaction_id::VARCHAR AS transaction_id, amount, {BUCKET_SQL} AS amount_bucket,
       transaction_hour, card_masked, year, month, day
FROM (
    SELECT '{CARDS}' AS source_name, * FROM ({CLEAN_CARD_TABLE_SQL})
    UNION ALL BY NAME SELECT '{GATEWAY}' AS source_name, * FROM ({CLEAN_GATEWAY_TABLE_SQL})
    UNION ALL BY NAME SELECT '{PARTNER}' AS source_name, * FROM ({CLEAN_PARTNER_TABLE_SQL})
    UNION ALL BY NAME SELECT '{WALLET}' AS source_name, * FROM ({CLEAN_WALLET_TABLE_SQL})
    UNION ALL BY NAME SELECT '{LEDGER}' AS source_name, * FROM ({CLEAN_LEDGER_TABLE_SQL})
)
"""
