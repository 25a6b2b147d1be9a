"""Compare each query with its reference SQL on both regular and malformed feeds."""

import pytest

from tests.support import ROUNDING_STEPS, assert_matches_sql, run_sql
from txnsieve.queries import (
    audit,
    cleaning,
    model,
    profiling,
    reports,
    scoring,
    uploads,
)

EXACT_QUERIES = {
    cleaning.etl_card_transactions: cleaning.CLEAN_CARD_TABLE_SQL,
    cleaning.etl_gateway_payments: cleaning.CLEAN_GATEWAY_TABLE_SQL,
    cleaning.etl_with_overrides: cleaning.CLEAN_PARTNER_TABLE_SQL,
    cleaning.etl_minimal_source: cleaning.CLEAN_WALLET_TABLE_SQL,
    cleaning.etl_probed_roles: cleaning.CLEAN_LEDGER_TABLE_SQL,
    cleaning.etl_manifest: cleaning.GATEWAY_MANIFEST_SQL,
    cleaning.upsert_clean_table: cleaning.MERGE_CHANGES_SQL,
    cleaning.unify_sources: cleaning.UNIFIED_SOURCES_SQL,
    audit.record_counts: audit.RECORD_COUNTS_SQL,
    audit.rejected_rows: audit.REJECTED_ROWS_SQL,
    audit.duplicate_conflicts: audit.DUPLICATE_CONFLICTS_SQL,
    profiling.infer_roles: profiling.COLUMN_ROLES_SQL,
    profiling.validate_dataset: profiling.READINESS_SQL,
    profiling.probe_unique_key: profiling.UNIQUE_COLUMNS_SQL,
    profiling.probe_positive_numeric: profiling.POSITIVE_COLUMNS_SQL,
    profiling.probe_low_cardinality: profiling.CATEGORY_COLUMNS_SQL,
    profiling.profile_dataset: profiling.MISSING_CELLS_SQL,
    profiling.label_rate: profiling.LABEL_RATE_SQL,
    reports.settlement_restatement: reports.SETTLEMENT_RESTATEMENT_SQL,
    reports.rule_vs_labels: reports.RULE_VS_LABELS_SQL,
    reports.card_velocity: reports.CARD_VELOCITY_SQL,
    reports.merchant_deviation: reports.MERCHANT_DEVIATION_SQL,
    model.feature_matrix: model.FEATURE_MATRIX_SQL,
    model.feature_matrix_fallback: model.FALLBACK_FEATURES_SQL,
    model.standardize_features: model.STANDARDIZED_FEATURES_SQL,
    scoring.register_tables: scoring.PARTITION_COUNTS_SQL,
    scoring.rescore_replaces_partitions: scoring.RESCORED_PARTITIONS_SQL,
    uploads.discover_uploads: uploads.UPLOAD_STATUS_SQL,
    uploads.read_csv_uploads: uploads.CSV_FIELDS_SQL,
    uploads.infer_upload_schemas: uploads.CSV_COLUMN_TYPES_SQL,
}
ROUNDED_QUERIES = {
    reports.daily_volume: reports.DAILY_VOLUME_SQL,
    reports.fraud_merchants: reports.FRAUD_MERCHANTS_SQL,
    reports.peak_hours: reports.PEAK_HOURS_SQL,
    reports.settlement_report: reports.SETTLEMENT_SQL,
}


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, feeds, query):
    assert_matches_sql(query(spark, feeds), EXACT_QUERIES[query], feeds)


@pytest.mark.parametrize("query", ROUNDED_QUERIES)
def test_report_matches_reference_sql_including_row_order(spark, feeds, query):
    df = query(spark, feeds)
    assert_matches_sql(df, ROUNDED_QUERIES[query], feeds, ROUNDING_STEPS)
    keys = [name for name in df.columns if name not in ROUNDING_STEPS]
    assert (
        df.toArrow().select(keys).to_pylist()
        == run_sql(ROUNDED_QUERIES[query], feeds).select(keys).to_pylist()
    )
