"""Business reports computed directly from the raw feeds. Each reads only the columns it depends on."""

from pyspark.sql import DataFrame, SparkSession

from txnsieve.operators import reports, velocity
from txnsieve.operators.etl import CleanSettings, clean_columns
from txnsieve.operators.reports import DATE_COLUMNS, LABEL
from txnsieve.queries import feeds
from txnsieve.queries.feeds import (
    CARDS,
    CLEAN_CARDS_SQL,
    FOLLOWUP,
    GATEWAY,
    OVERRIDES,
    clean_cards,
    read_feed,
)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count, total amount and mean amount of clean card transactions."""
    return reports.daily_volume(clean_cards(spark, data_dir, *DATE_COLUMNS, "amount"))


DAILY_VOLUME_SQL = f"""
WITH {CLEAN_CARDS_SQL}
SELECT year, month, day, count(*) AS txn_count, round(sum(amount), 2) AS total_amount,
       round(avg(amount), 2) AS avg_amount
FROM clean GROUP BY ALL ORDER BY ALL
"""


def fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 merchant categories by number of high-value transactions with an address mismatch."""
    columns = (
        "product_code",
        "amount",
        "amount_bucket",
        "geo_flag",
        "amount_deviation",
    )
    return reports.fraud_merchants(clean_cards(spark, data_dir, *columns))


FRAUD_MERCHANTS_SQL = f"""
WITH {CLEAN_CARDS_SQL}
SELECT productcd AS merchant_category, count(*) AS suspicious_txns,
       round(sum(amount), 2) AS total_suspicious_amount, round(avg(amount_deviation), 4) AS avg_deviation
FROM clean WHERE amount >= 500 AND addr1 <> addr2
GROUP BY ALL ORDER BY suspicious_txns DESC, merchant_category NULLS LAST LIMIT 20
"""


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction volume, mean amount and address mismatch count by hour of day."""
    return reports.peak_hours(
        clean_cards(spark, data_dir, "transaction_hour", "amount", "geo_flag")
    )


PEAK_HOURS_SQL = f"""
WITH {CLEAN_CARDS_SQL}
SELECT transaction_hour, count(*) AS txn_volume, round(avg(amount), 2) AS avg_amount,
       sum(geo_flag)::BIGINT AS geo_flagged_count
FROM clean GROUP BY ALL ORDER BY ALL
"""


def settlement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the settlement amount per merchant category, excluding fraudulent and unlabelled transactions."""
    return reports.settlement_report(
        clean_cards(spark, data_dir, "product_code", "amount", LABEL)
    )


SETTLEMENT_SQL = f"""
WITH {CLEAN_CARDS_SQL}
SELECT productcd AS merchant_category, count(*) AS total_txns, round(sum(amount), 2) AS settlement_amount,
       round(avg(amount), 2) AS avg_txn_value
FROM clean WHERE isfraud = 0 GROUP BY ALL ORDER BY settlement_amount DESC, merchant_category NULLS LAST
"""


def settlement_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly settlement per merchant category before and after merging the follow-up feed."""
    cards_df = read_feed(spark, data_dir, CARDS)
    all_df = cards_df.unionByName(read_feed(spark, data_dir, FOLLOWUP))
    columns = ("month", "product_code", "amount", LABEL)
    return reports.settlement_restatement(
        *(clean_columns(df, columns, OVERRIDES[CARDS]) for df in (cards_df, all_df))
    )


SETTLEMENT_RESTATEMENT_SQL = f"""
WITH {CLEAN_CARDS_SQL}, {feeds.CLEAN_MERGED_SQL}
SELECT month, productcd AS merchant_category,
       count(*) FILTER (NOT restated) AS txns_before, count(*) FILTER (restated) AS txns_after,
       sum(if(restated, 0, amount)) AS amount_before, sum(if(restated, amount, 0)) AS amount_after
FROM (SELECT false AS restated, * FROM clean UNION ALL SELECT true, * FROM merged)
WHERE isfraud = 0 GROUP BY ALL
"""


def rule_vs_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the high-amount, address-mismatch rule against the fraud labels per merchant category."""
    return reports.rule_vs_labels(
        clean_cards(spark, data_dir, "product_code", "amount_bucket", "geo_flag", LABEL)
    )


RULE_VS_LABELS_SQL = f"""
WITH {CLEAN_CARDS_SQL}
SELECT productcd AS merchant_category, count(*) AS labelled_rows, count(*) FILTER (isfraud = 1) AS fraud_rows,
       count(*) FILTER (amount >= 500 AND addr1 <> addr2) AS suspicious_txns,
       count(*) FILTER (amount >= 500 AND addr1 <> addr2 AND isfraud = 1) AS true_positives,
       true_positives / nullif(suspicious_txns, 0) AS rule_precision,
       true_positives / nullif(fraud_rows, 0) AS rule_recall
FROM clean WHERE isfraud IN (0, 1) GROUP BY productcd
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per product to check whether the bucket boundaries fit the data."""
    return reports.approx_amount_quantiles(
        clean_cards(spark, data_dir, "product_code", "amount")
    )


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction, count its card's transactions in the same hour of day and in the trailing hour."""
    columns = ("transaction_id", "card_number", "timestamp", "transaction_hour")
    settings = CleanSettings(keep_card_number=True)
    clean_df = clean_columns(
        read_feed(spark, data_dir, CARDS), columns, OVERRIDES[CARDS], settings
    )
    return velocity.card_velocity(clean_df)


CARD_VELOCITY_SQL = f"""
WITH {CLEAN_CARDS_SQL}
SELECT transaction_id, transaction_hour, count(*) OVER (PARTITION BY card1, transaction_hour) AS card_hour_velocity,
       count(*) OVER (PARTITION BY card1 ORDER BY transactiondt::HUGEINT RANGE 3599 PRECEDING) AS last_hour_count
FROM clean
"""


def merchant_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gateway payment's deviation from its merchant's mean, regardless of merchant cardinality."""
    columns = (
        "transaction_id",
        "product_code",
        "amount",
        "merchant_avg_amount",
        "amount_deviation",
    )
    return clean_columns(
        read_feed(spark, data_dir, GATEWAY), columns, {"product_code": "merchant_name"}
    )


MERCHANT_DEVIATION_SQL = f"""
WITH {feeds.CLEAN_GATEWAY_SQL}
SELECT transaction_id, merchant_name AS product_code, amount, merchant_mean AS merchant_avg_amount,
       abs(amount - merchant_mean) / (merchant_mean + 1e-9) AS amount_deviation
FROM gateway
"""
