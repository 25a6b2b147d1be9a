"""After every micro-batch, each streaming job's output must match the batch result over all input so far."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    CARD_SCHEMA,
    CARD_OVERRIDES,
    Stop,
    assert_rows_equal,
    list_parquet_files,
    stop,
)
from txnsieve.errors import MissingRolesError, SettingError
from txnsieve.model.scoring import select_scored_columns
from txnsieve.model.store import load_model
from txnsieve.operators import reports
from txnsieve.operators.cleaning import dedupe_transactions
from txnsieve.operators.etl import run_etl
from txnsieve.operators.roles import infer_roles, normalize_columns
from txnsieve.plans.journal import Journal
from txnsieve.plans.merging import merge_upload
from txnsieve.plans.scoring import score_with_saved_model, train_model
from txnsieve.sources.landing import Source
from txnsieve.sources.outputs import OutputFolder, read_manifest
from txnsieve.sources.tables import read_table
from txnsieve.streaming.arrivals import parquet_stream, watch_folder
from txnsieve.streaming.reports import follow_daily_volume, follow_fraud_merchants
from txnsieve.streaming.tables import (
    PARTITION_INDEX,
    dedupe_arrivals,
    ingest_arrivals,
    score_arrivals,
)

DAY, MONTH = 86_400, 2_592_000
FIRST = [
    (1, 0, 5 * DAY, 9000.0, "W", 1, 1, 2),
    (2, 0, MONTH, 700.0, "H", 1, 1, 2),
    (3, 0, 9 * DAY, 1e200, "W", 1, 1, 2),
    (4, 0, 9 * DAY, 600.25, "W", 1, 1, 2),
    (5, 0, None, 80.0, "W", 1, 1, 2),
    (None, 0, 7, 10.0, "W", 1, 1, 2),
]
CORRECTIONS = [
    (1, 0, 2 * DAY + 40_000, 300.0, "W", 1, 1, 2),
    (2, 0, DAY, -1.0, "H", 1, 1, 2),
    (3, 0, 9 * DAY - 1, 800.0, None, 1, 1, 2),
    (6, 0, 3 * MONTH, 500.0, "R", 1, 1, 2),
    (None, 0, 6, 20.0, "W", 1, 1, 2),
]
LATE_ROWS = [
    (2, 0, DAY + 1, 900.0, "H", 1, 1, 2),
    (5, 0, DAY, 80.0, "W", 1, 1, 2),
    (1, 0, 1, 550.0, "H", 1, 1, 2),
]
NEW_ROWS = [(7, 0, DAY, 510.0, "H", 1, 1, 2)]
MICRO_BATCHES = [FIRST, CORRECTIONS, [], CORRECTIONS + FIRST, NEW_ROWS, LATE_ROWS]

PAYMENT_SCHEMA = (
    "payment_id string, created_time timestamp_ntz, total_price decimal(12,2)"
)


@pytest.fixture
def folder(tmp_path):
    return OutputFolder(str(tmp_path / "out"))


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Return a helper that appends rows to the landing folder and returns its streaming and batch DataFrames."""

    def append_batch(rows, schema=CARD_SCHEMA):
        landing_dir = str(tmp_path / "in")
        table(rows, schema).coalesce(1).write.parquet(landing_dir, mode="append")
        return parquet_stream(spark, landing_dir, schema), spark.read.parquet(
            landing_dir
        )

    return append_batch


def test_streaming_clean_table_in_catalog_matches_batch(spark, deliver, folder):
    for rows in MICRO_BATCHES:
        stream, all_rows_df = deliver(rows)
        ingest_arrivals(stream, folder.root, CARD_OVERRIDES, "arrivals")
        expected = run_etl(all_rows_df, CARD_OVERRIDES)
        stored_df = spark.table("arrivals.clean_transactions")
        assert sorted(stored_df.columns) == sorted(expected.rows.columns)
        assert_rows_equal(stored_df.select(*expected.rows.columns), expected.rows)
        assert read_manifest(spark, folder).record_count == expected.count


def test_streaming_deduplication_matches_batch(spark, deliver, folder):
    for rows in MICRO_BATCHES:
        stream, all_rows_df = deliver(rows)
        dedupe_arrivals(stream, folder.root)
        counts_by_id = Counter(row[0] for row in all_rows_df.collect())
        deduped_rows = dedupe_transactions(
            normalize_columns(all_rows_df, infer_roles(all_rows_df))
        ).collect()
        assert_rows_equal(
            read_table(spark, folder.current).drop(PARTITION_INDEX),
            [(*row, counts_by_id[row[0]]) for row in deduped_rows],
        )


def test_refresh_does_not_rewrite_unaffected_date_partitions(spark, deliver, folder):
    dedupe_arrivals(deliver(FIRST)[0], folder.root)
    unaffected_files = {
        path for path in list_parquet_files(folder.current) if "2024-01-10" not in path
    }
    dedupe_arrivals(deliver([FIRST[3]])[0], folder.root)
    assert unaffected_files and unaffected_files < list_parquet_files(folder.current)


@pytest.mark.parametrize(
    ("follow", "report"),
    [
        (follow_daily_volume, reports.daily_volume),
        (follow_fraud_merchants, reports.fraud_merchants),
    ],
)
def test_streaming_reports_match_batch(spark, deliver, folder, follow, report):
    for rows in MICRO_BATCHES:
        stream, all_rows_df = deliver(rows)
        follow(stream, folder.root)
        stored_df = read_table(spark, getattr(folder, report.__name__))
        assert_rows_equal(stored_df, report(run_etl(all_rows_df, CARD_OVERRIDES).rows))


@pytest.mark.parametrize(
    "stage",
    [
        "txnsieve.plans.journal.Journal.append",
        "txnsieve.plans.journal.dedupe_transactions",
        "txnsieve.plans.journal.Journal.publish",
        "txnsieve.streaming.reports.rank_merchants",
    ],
)
def test_crash_at_any_stage_does_not_lose_or_duplicate_rows(
    spark, deliver, folder, monkeypatch, stage
):
    follow_fraud_merchants(deliver(FIRST)[0], folder.root)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(stage, stop)
        follow_fraud_merchants(deliver(CORRECTIONS)[0], folder.root)
    stream, all_rows_df = deliver(LATE_ROWS)
    follow_fraud_merchants(stream, folder.root)
    expected_df = reports.fraud_merchants(run_etl(all_rows_df, CARD_OVERRIDES).rows)
    assert_rows_equal(read_table(spark, folder.fraud_merchants), expected_df)


def test_decimal_prices_are_summed_exactly(spark, deliver, folder):
    noon = datetime(2024, 3, 10, 12)
    for rows in (
        [("a", noon, Decimal("1.00"))],
        [("A", noon, Decimal("1.01")), ("b", None, Decimal("9.00"))],
    ):
        follow_daily_volume(deliver(rows, PAYMENT_SCHEMA)[0], folder.root)
    assert read_table(spark, folder.daily_volume).collect() == [
        (2024, 3, 10, 2, 2.01, 1.01)
    ]


def test_streaming_scores_and_alerts_match_batch(
    spark, table, deliver, folder, tmp_path
):
    model_dir = str(tmp_path / "model")
    normal_rows = [
        (n, 0, n % 3 * DAY + 36_000 + n * 10, 5.0 + n % 300, "WHR"[n % 3], 1, 1, n % 2)
        for n in range(700)
    ]
    night_outliers = [
        (-n, 0, 5 * DAY + n, 8000.0 + n, "W", 1, 1, 2) for n in range(1, 6)
    ]
    train_model(
        run_etl(table(normal_rows + night_outliers, CARD_SCHEMA), CARD_OVERRIDES).rows,
        model_dir,
    )
    alert_ids_by_batch = []
    for rows in MICRO_BATCHES:
        stream, all_rows_df = deliver(rows)
        score_arrivals(stream, model_dir, folder.root)
        expected_df = score_with_saved_model(
            all_rows_df, load_model(spark, model_dir), CARD_OVERRIDES
        )
        alerts_df = read_table(spark, folder.alerts)
        assert_rows_equal(
            read_table(spark, folder.scored), select_scored_columns(expected_df)
        )
        assert_rows_equal(
            alerts_df, expected_df.filter("is_anomaly = 1").select(*alerts_df.columns)
        )
        alert_ids_by_batch.append({row.transaction_id for row in alerts_df.collect()})
    assert 1 in alert_ids_by_batch[0] - alert_ids_by_batch[1]

    train_model(
        run_etl(table(normal_rows, CARD_SCHEMA), CARD_OVERRIDES).rows, model_dir
    )
    score_arrivals(stream, model_dir, folder.root)
    rescored_df = score_with_saved_model(
        all_rows_df, load_model(spark, model_dir), CARD_OVERRIDES
    )
    assert_rows_equal(
        read_table(spark, folder.scored), select_scored_columns(rescored_df)
    )


def test_watch_folder_filters_csv_files_by_extension(spark, tmp_path, folder):
    landing_dir = tmp_path / "in"
    landing_dir.mkdir()
    stream = watch_folder(
        spark, str(landing_dir), "id int, amount string, date string", "csv"
    )
    dedupe_arrivals(stream, folder.root)
    (landing_dir / "a.CSV").write_text(
        "id,amount,date\n1,9,2024-01-02\n1,10,2024-01-02\n"
    )
    (landing_dir / "notes.txt").write_text("id,amount,date\n2,5,2024-01-01\n")
    dedupe_arrivals(stream, folder.root)
    assert_rows_equal(
        read_table(spark, folder.current), [(1, "10", "2024-01-02", 2, "2024-01-02")]
    )


def test_missing_or_changed_column_roles_raise(deliver, folder):
    stream, _ = deliver(FIRST)
    with pytest.raises(MissingRolesError, match="address_2"):
        follow_fraud_merchants(stream.drop("addr2"), folder.root)
    dedupe_arrivals(stream, folder.root)
    with pytest.raises(SettingError):
        dedupe_arrivals(stream, folder.root, {"transaction_id": "card1"})


def test_stream_resumes_from_backfill_and_later_merge_raises(
    spark, table, deliver, folder
):
    backfill = Source(table(FIRST, CARD_SCHEMA), "backfill")
    merge_upload(spark, backfill, folder.root, CARD_OVERRIDES)
    ingest_arrivals(deliver(CORRECTIONS)[0], folder.root, CARD_OVERRIDES, "taken_over")
    assert_rows_equal(
        read_table(spark, folder.clean),
        run_etl(table(FIRST + CORRECTIONS, CARD_SCHEMA), CARD_OVERRIDES).rows,
    )
    with pytest.raises(SettingError):
        merge_upload(spark, backfill, folder.root)


def test_jobs_can_share_one_output_folder(spark, deliver, folder):
    for rows in (FIRST, CORRECTIONS):
        stream, all_rows_df = deliver(rows)
        follow_daily_volume(stream, folder.root)
        follow_fraud_merchants(stream, folder.root)
    clean_df = run_etl(all_rows_df, CARD_OVERRIDES).rows
    assert_rows_equal(
        read_table(spark, folder.daily_volume), reports.daily_volume(clean_df)
    )
    assert_rows_equal(
        read_table(spark, folder.fraud_merchants), reports.fraud_merchants(clean_df)
    )


def test_refresh_reads_one_snapshot_and_recent_batches(
    spark, deliver, folder, monkeypatch
):
    monkeypatch.setattr("txnsieve.plans.journal.BATCHES_PER_SNAPSHOT", 2)
    follow_daily_volume(deliver(FIRST)[0], folder.root)
    for rows in (CORRECTIONS, NEW_ROWS, FIRST, LATE_ROWS, CORRECTIONS):
        stream, all_rows_df = deliver(rows)
        follow_fraud_merchants(stream, folder.root)
    batches_read = {
        Path(path).parent
        for path in Journal.open(spark, folder.state).added().inputFiles()
    }
    assert sorted(path.parts[-2:] for path in batches_read) == [
        ("added", "7"),
        ("added", "8"),
        ("replaced", "8"),
    ]

    follow_daily_volume(stream, folder.root)
    clean_df = run_etl(all_rows_df, CARD_OVERRIDES).rows
    assert_rows_equal(
        read_table(spark, folder.fraud_merchants), reports.fraud_merchants(clean_df)
    )
    assert_rows_equal(
        read_table(spark, folder.daily_volume), reports.daily_volume(clean_df)
    )
