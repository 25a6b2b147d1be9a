"""Audit queries that report which rows cleaning drops from the feeds, and why."""

from pyspark.sql import DataFrame, SparkSession

from txnsieve.operators import audit
from txnsieve.plans.cleaning import quarantine_source
from txnsieve.queries import feeds
from txnsieve.queries.feeds import CARDS, FOLLOWUP, GATEWAY, WALLET, canonical_feed
from txnsieve.workspace import new_folder_path


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the card, gateway and wallet feeds at each cleaning stage."""
    return feeds.for_each_feed(
        spark,
        (CARDS, GATEWAY, WALLET),
        lambda name: audit.record_counts(canonical_feed(spark, data_dir, name)),
    )


RECORD_COUNTS_SQL = f"""
WITH raw AS (
    SELECT '{CARDS}' AS table_name, transactionid::VARCHAR AS id, transactiondt AS t, transactionamt AS amount
    FROM {CARDS}
    UNION ALL SELECT '{GATEWAY}', payment_id, epoch_us(created_time), total_price FROM {GATEWAY}
    UNION ALL SELECT '{WALLET}', topup_id::VARCHAR, 0, amount FROM {WALLET}
), judged AS (
    SELECT *, isfinite(amount) AND amount > 0 AS payable,
           row_number() OVER (PARTITION BY table_name, id ORDER BY t NULLS LAST, amount DESC NULLS LAST) = 1 AS kept
    FROM raw
)
SELECT table_name, count(*) AS raw_count, count(*) FILTER (kept) AS after_dedupe,
       count(*) FILTER (kept AND payable) AS after_amount,
       count(*) FILTER (kept AND payable AND id IS NOT NULL AND t IS NOT NULL) AS clean_count
FROM judged GROUP BY table_name
"""


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw card rows that cleaning drops and return them with their rejection reason."""
    source = feeds.feed_source(spark, data_dir, CARDS)
    quarantined_df = quarantine_source(
        spark, source, new_folder_path(spark, "rejected"), feeds.OVERRIDES[CARDS]
    )
    return quarantined_df.select(
        "transactionid", "transactiondt", "transactionamt", "productcd", "reason"
    )


REJECTED_ROWS_SQL = f"""
WITH {feeds.CLEAN_CARDS_SQL}
SELECT transactionid, transactiondt, transactionamt, productcd,
       CASE WHEN copy_no > 1 THEN 'duplicate'
            WHEN (isfinite(transactionamt) AND transactionamt > 0) IS NOT TRUE THEN 'bad_amount'
            WHEN transactionid IS NULL OR transactiondt IS NULL THEN 'incomplete' END AS reason
FROM clean_ranked WHERE reason IS NOT NULL
"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate card transactions across the initial and follow-up files."""
    combined_df = canonical_feed(spark, data_dir, CARDS).unionByName(
        canonical_feed(spark, data_dir, FOLLOWUP)
    )
    return audit.duplicate_conflicts(combined_df)


DUPLICATE_CONFLICTS_SQL = f"""
WITH {feeds.CLEAN_MERGED_SQL}, copies AS (
    SELECT *, (transactiondt IS NOT NULL AND isfinite(transactionamt) AND transactionamt > 0) IS TRUE AS valid
    FROM merged_ranked WHERE transactionid IS NOT NULL
)
SELECT transactionid AS transaction_id, count(*) AS copies, count(DISTINCT [transactiondt]) AS distinct_times,
       count(DISTINCT [transactionamt]) AS distinct_amounts, count(DISTINCT [isfraud]) AS distinct_labels,
       max(transactionamt) FILTER (valid AND copy_no = 1) AS kept_amount,
       bool_or(valid) AND kept_amount IS NULL AS lost
FROM copies GROUP BY transactionid HAVING count(*) > 1
"""
