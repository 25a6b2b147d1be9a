"""Tests for batch job outputs, overwrite behavior and failure recovery."""

import csv
import json
import math
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import (
    CARD_SCHEMA,
    CARD_OVERRIDES,
    Stop,
    assert_rows_equal,
    make_card_rows,
    configured,
    list_parquet_files,
    get_data_folder,
    run_sql,
    stop,
)
from txnsieve import session, workspace
from txnsieve.errors import (
    MissingRolesError,
    NoDataError,
    SchemaMismatchError,
    SettingError,
)
from txnsieve.model.scoring import run_scoring
from txnsieve.operators.etl import run_etl
from txnsieve.plans import end_to_end
from txnsieve.plans.cleaning import clean_source, quarantine_source, unify_sources
from txnsieve.plans.merging import merge_upload
from txnsieve.plans.scoring import score_clean_table
from txnsieve.queries.feeds import CARD_CLEANING_SQL, CARDS, WIDE
from txnsieve.queries.reports import card_velocity
from txnsieve.queries.scoring import run_summary, upload_to_results
from txnsieve.sources.landing import Source, read_source
from txnsieve.sources.outputs import OutputFolder, read_manifest, read_summary
from txnsieve.sources.tables import PARTITION_COLUMNS, read_table, write_table

MONTH_SECONDS = 2_592_000


@pytest.fixture
def folder(tmp_path):
    return OutputFolder(str(tmp_path / "out"))


@pytest.fixture
def cards(table):
    return lambda rows: Source(table(rows, CARD_SCHEMA), "cards.parquet")


@pytest.fixture
def landing(tmp_path):
    """Create a landing folder with one CSV file containing 300 valid rows and one duplicate."""
    (tmp_path / "in").mkdir()
    header = [column.split()[0] for column in CARD_SCHEMA.split(",")]
    with open(tmp_path / "in" / "cards.csv", "w", newline="") as file:
        csv.writer(file).writerows([header, *make_card_rows(300), *make_card_rows(1)])
    return str(tmp_path / "in")


def test_cleaning_writes_partitioned_masked_table_and_manifest(spark, landing, folder):
    report = clean_source(spark, landing, folder.root)
    assert (report.raw_count, report.clean_count) == (301, 300)
    assert {str(Path(path).parent) for path in list_parquet_files(folder.clean)} == {
        f"year=2024/month=1/region={region}"
        for region in ("ap-south-1", "us-east-1", "eu-west-1")
    }
    assert not {"card1", "card_number"} & set(spark.read.parquet(folder.clean).columns)
    manifest = json.loads(Path(folder.manifest).read_text())
    assert (
        manifest["source_file"],
        manifest["source_format"],
        manifest["record_count"],
    ) == ("cards.csv", "csv", 300)
    assert (
        manifest["column_roles"]["product_code"] == "ProductCD"
        and len(manifest["detected_features"]) == 8
    )


def test_rerun_overwrites_table_unless_input_has_no_valid_rows(
    spark, cards, folder, caplog
):
    clean_source(spark, cards(make_card_rows(20)), folder.root)
    clean_source(
        spark, cards(make_card_rows(5, first_second=MONTH_SECONDS)), folder.root
    )
    files_before = list_parquet_files(folder.clean)
    assert all("month=2" in path for path in files_before)

    assert (
        clean_source(
            spark, cards([(1, 0, 1, 0.0, "W", 1, 1, 1)]), folder.root
        ).clean_count
        == 0
    )
    assert "no valid rows" in caplog.text
    assert (
        list_parquet_files(folder.clean) == files_before
        and read_manifest(spark, folder).record_count == 5
    )


def test_cleaning_rejects_source_inside_output_path(spark, folder):
    with pytest.raises(SettingError):
        clean_source(spark, f"file:{folder.clean}/year=2024", folder.root)


def test_quarantine_preserves_raw_values_and_masks_card_number(spark, table, folder):
    # The card number is synthetic.
    rows = [
        (1, "n/a", "2024-01-01", "4000000000000002", "mine", 9),
        (2, "5", "soon", None, None, 9),
    ]
    raw_df = table(
        rows,
        "ref_id int, price string, date string, pan string, Reason string, Month int",
    )
    rejected_df = quarantine_source(spark, Source(raw_df, "x"), folder.root)
    assert rejected_df.columns == [
        "ref_id",
        "price",
        "date",
        "reason_source",
        "Month",
        "card_masked",
        "reason",
    ]
    expected = [
        (1, "n/a", "2024-01-01", "mine", 9, "****-****-****-0002", "bad_amount"),
        (2, "5", "soon", None, 9, None, "incomplete"),
    ]
    assert_rows_equal(rejected_df, expected)


def test_unify_sources_skips_invalid_sources(spark, table, folder, caplog):
    sources = {
        "wallet": Source(table([(1, 5.0)], "id int, amount double"), "wallet"),
        "notes": Source(table([(1, "x")], "id int, remark string"), "notes"),
    }
    assert_rows_equal(
        unify_sources(spark, sources, folder.root).select(
            "source_name", "transaction_id"
        ),
        [("wallet", "1")],
    )
    assert "notes was left out" in caplog.text
    with pytest.raises(SettingError):
        unify_sources(spark, sources, folder.root, {"walet": {}})
    with pytest.raises(NoDataError):
        unify_sources(spark, {"notes": sources["notes"]}, folder.root)


def test_scoring_writes_table_top_anomalies_summary_and_alert(spark, landing, folder):
    clean_source(spark, landing, folder.root)
    summary = score_clean_table(spark, folder.root, folder.root)
    assert summary == read_summary(spark, folder) and summary.completed_at.endswith("Z")
    assert (
        summary.total_scored,
        summary.anomalies_detected,
        summary.anomaly_rate_pct,
    ) == (300, 6, 2.0)
    assert (summary.source_file, len(summary.features_used)) == ("cards.csv", 6)

    (export_path,) = Path(folder.top_anomalies).glob("*.csv")
    scores = [
        float(row["anomaly_score"])
        for row in csv.DictReader(export_path.read_text().splitlines())
    ]
    assert len(scores) == 6 and scores == sorted(scores, reverse=True)
    alert = Path(folder.alert).read_text()
    assert all(
        part in alert
        for part in (
            "cards.csv",
            "6 of 300",
            "2.00%",
            folder.scored,
            folder.top_anomalies,
        )
    )


def test_manifest_excludes_source_columns_named_like_features(spark, table, folder):
    raw_df = table(
        [(n, n + 1.0, "x") for n in range(50)], "id int, amount double, geo_flag string"
    )
    clean_source(spark, Source(raw_df, "wallet"), folder.root)
    assert read_manifest(spark, folder).detected_features == ["amount_bucket"]
    summary = score_clean_table(spark, folder.root, folder.root)
    assert summary.features_used == ["amount_bucket_enc", "amount_z_fallback"]


def test_scoring_tolerates_missing_manifest_but_not_missing_table(spark, cards, folder):
    with pytest.raises(NoDataError):
        score_clean_table(spark, folder.root, folder.root)
    write_table(
        run_etl(cards(make_card_rows(20)).rows).rows, folder.clean, PARTITION_COLUMNS
    )
    summary = score_clean_table(spark, folder.root, folder.root)
    assert (summary.source_file, summary.total_scored, len(summary.features_used)) == (
        "unknown",
        20,
        5,
    )


def test_scoring_rejects_table_after_interrupted_overwrite(
    spark, cards, folder, monkeypatch
):
    clean_source(spark, cards(make_card_rows(20)), folder.root)
    monkeypatch.setattr("txnsieve.plans.cleaning.write_manifest", stop)
    with pytest.raises(Stop):
        clean_source(spark, cards(make_card_rows(9)), folder.root)
    with pytest.raises(NoDataError, match="not finished"):
        score_clean_table(spark, folder.root, folder.root)


def test_rescoring_can_keep_or_drop_other_partitions(spark, cards, folder):
    def clean_and_score(rows, **options):
        clean_source(spark, cards(rows), folder.root)
        score_clean_table(spark, folder.root, folder.root, **options)
        return dict(read_table(spark, folder.scored).groupBy("month").count().collect())

    assert clean_and_score(
        make_card_rows(30) + make_card_rows(30, 30, MONTH_SECONDS)
    ) == {1: 30, 2: 30}
    january_files = {
        path for path in list_parquet_files(folder.scored) if "month=1" in path
    }
    for _ in range(2):
        assert clean_and_score(
            make_card_rows(9, 60, MONTH_SECONDS), keep_other_partitions=True
        ) == {1: 30, 2: 9}
    assert january_files < list_parquet_files(folder.scored)
    assert clean_and_score(make_card_rows(9, 60, MONTH_SECONDS)) == {2: 9}


@pytest.mark.parametrize(
    "stage",
    [
        "txnsieve.plans.cleaning.write_manifest",
        "txnsieve.plans.end_to_end.register_tables",
        "txnsieve.sources.outputs.export_top_anomalies",
    ],
)
def test_interrupted_run_has_no_summary_and_recovers_on_restart(
    spark, landing, folder, monkeypatch, stage
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(stage, stop)
        end_to_end.process_upload(spark, landing, folder.root)
    assert read_summary(spark, folder).completed_at is None

    run = end_to_end.process_upload(spark, landing, folder.root)
    assert (
        run.raw_count,
        run.manifest.record_count,
        run.summary.anomalies_detected,
    ) == (301, 300, 6)
    assert [spark.table(name).count() for name in run.tables] == [300, 300, 6]
    assert json.loads(Path(folder.validation).read_text())["records"] == 301


def test_completed_stages_are_skipped_until_input_files_change(
    spark, landing, folder, monkeypatch
):
    first_run = end_to_end.process_upload(spark, landing, folder.root)
    with monkeypatch.context() as patch:
        patch.setattr(end_to_end, "clean_source", stop)
        patch.setattr(end_to_end, "score_clean_table", stop)
        assert end_to_end.process_upload(spark, landing, folder.root) == first_run

    Path(landing, "more.csv").write_text(
        f"TransactionID,TransactionDT,TransactionAmt\n999,{MONTH_SECONDS},5\n"
    )
    second_run = end_to_end.process_upload(spark, landing, folder.root)
    assert (
        second_run.summary.total_scored
        == spark.table(second_run.tables[1]).count()
        == 301
    )


def test_failed_validation_writes_no_output(spark, tmp_path, folder):
    (tmp_path / "bad.csv").write_text("branch,remark\nx,y\nx,y\n")
    with pytest.raises(MissingRolesError):
        end_to_end.process_upload(spark, str(tmp_path / "bad.csv"), folder.root)
    assert not Path(folder.root).exists()


def test_processes_wide_export_end_to_end(spark):
    feeds = get_data_folder("sf0.01")
    sql = f"WITH {CARD_CLEANING_SQL.format(name='c', table=WIDE)} SELECT (SELECT count(*) FROM {WIDE}), count(*) FROM c"
    raw_count, clean_count = run_sql(sql, feeds).to_pylist()[0].values()
    anomaly_count = math.ceil(0.02 * (clean_count - 1))
    features = "txn_velocity,amount_z_score,geo_jump_score,hour_risk_score,amount_bucket_enc,is_weekend"
    assert_rows_equal(
        upload_to_results(spark, feeds),
        [(raw_count, clean_count, clean_count, features, anomaly_count, anomaly_count)],
    )


FIRST_UPLOAD = [
    (1, 0, 100, 10.0, "W", 1, 1, 1),
    (2, 0, MONTH_SECONDS, 20.0, "W", 1, 1, 1),
    (3, 0, 100, -1.0, "W", 1, 1, 1),
    (4, 0, 100, 40.0, "H", 1, 1, 1),
    (5, None, 100, 50.0, "H", 2, 1, 1),
]
FOLLOWUP_UPLOAD = [
    (1, 0, 99, 11.0, "W", 1, 1, 1),
    (2, 0, 99, 0.0, "W", 1, 1, 1),
    (3, 0, 101, 30.0, "W", 1, 1, 1),
    (4, 0, 100, 40.0, "H", 0, 1, 1),
    (5, 1, 100, 50.0, "H", 2, 1, 1),
    (6, 0, 100, 60.0, "H", 1, 1, 1),
]
EXPECTED_CHANGES = [
    (1, "updated", 10.0, 11.0),
    (2, "deleted", 20.0, None),
    (5, "updated", 50.0, 50.0),
    (6, "inserted", None, 60.0),
]


@pytest.mark.parametrize(
    "stage",
    [
        None,
        "txnsieve.plans.journal.dedupe_transactions",
        "txnsieve.plans.cleaning.write_manifest",
    ],
)
def test_incremental_merge_matches_full_refresh(
    spark, cards, folder, monkeypatch, stage
):
    merge_upload(spark, cards(FIRST_UPLOAD), folder.root, CARD_OVERRIDES)
    if stage:
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(stage, stop)
            merge_upload(spark, cards(FOLLOWUP_UPLOAD), folder.root)
    expected_df = run_etl(
        cards(FIRST_UPLOAD + FOLLOWUP_UPLOAD).rows, CARD_OVERRIDES
    ).rows
    for changes in (EXPECTED_CHANGES, []):
        assert_rows_equal(
            merge_upload(spark, cards(FOLLOWUP_UPLOAD), folder.root), changes
        )
        assert_rows_equal(read_table(spark, folder.clean), expected_df)
        assert read_manifest(spark, folder).record_count == 4


def test_merge_rejects_incompatible_target_schema_or_overrides(
    spark, cards, folder, tmp_path
):
    clean_source(spark, cards(FIRST_UPLOAD), folder.root)
    with pytest.raises(SettingError):
        merge_upload(spark, cards(FOLLOWUP_UPLOAD), folder.root)

    merged_path = str(tmp_path / "merged")
    merge_upload(spark, cards(FIRST_UPLOAD), merged_path)
    with pytest.raises(SchemaMismatchError):
        merge_upload(
            spark,
            Source(cards(FOLLOWUP_UPLOAD).rows.selectExpr("*", "1 AS surprise"), "x"),
            merged_path,
        )
    with pytest.raises(SettingError):
        merge_upload(spark, cards(FOLLOWUP_UPLOAD), merged_path, {"amount": "addr1"})


def test_jobs_clean_up_temp_files_in_shared_folder(spark, landing, folder):
    shared_folder = Path(workspace.get_shared_folder(spark))
    paths_before = set(shared_folder.iterdir())
    end_to_end.process_upload(spark, landing, folder.root)
    assert set(shared_folder.iterdir()) == paths_before


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "k8s://https://cluster.example"]
)
def test_cluster_requires_shared_folder_config(master):
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(SettingError):
        workspace.get_shared_folder(stub_spark)


def test_shuffle_partitions_scale_with_input_size(spark, landing, monkeypatch):
    conf_key = session.INITIAL_PARTITIONS_SETTING
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 100)
    with configured(spark, {conf_key: 9}):
        session.tune_shuffle_partitions(spark, [landing])
        assert spark.conf.get(conf_key) == "9"
        spark.conf.unset(conf_key)
        read_source(spark, landing)
        assert (
            int(spark.conf.get(conf_key))
            == Path(landing, "cards.csv").stat().st_size // 100
        )


@pytest.mark.parametrize("job", [clean_source, end_to_end.process_upload])
def test_csv_source_is_scanned_three_times(spark, tmp_path, folder, job):
    def get_bytes_read():
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
                "file"
            )
        )
        return statistics.getLong("bytesRead") if statistics else 0

    # The padding compresses to almost nothing in Parquet, so CSV scans dominate the bytes read.
    csv_path = tmp_path / "padded.csv"
    csv_path.write_text(
        "id,amount,time,type,pad\n"
        + "".join(f"{n},5,{n},a,{'x' * 4000}\n" for n in range(3000))
    )
    bytes_before = get_bytes_read()
    job(spark, str(csv_path), folder.root)
    assert round((get_bytes_read() - bytes_before) / csv_path.stat().st_size) == 3


def test_retained_partitions_stay_readable_after_schema_change(
    spark, table, cards, folder
):
    def clean_and_score(source):
        clean_source(spark, source, folder.root)
        score_clean_table(spark, folder.root, folder.root, keep_other_partitions=True)
        return read_table(spark, folder.scored)

    def make_narrow_source(id_type, key, month):
        return Source(
            table(
                [(key, 5.0, month * MONTH_SECONDS)],
                f"id {id_type}, amount double, time bigint",
            ),
            "narrow",
        )

    clean_and_score(make_narrow_source("int", -1, 1))
    snapshot = clean_and_score(
        cards([(2**40, 0, 5, 9.0, "W", 1, 1, 2), *make_card_rows(40)])
    ).toArrow()
    assert snapshot.num_rows == 42 and {"geo_flag", "product_code"} < set(
        snapshot.column_names
    )
    assert_rows_equal(
        clean_and_score(make_narrow_source("int", -2, 2)).filter(
            "transaction_id <> -2"
        ),
        snapshot,
    )

    files_before = list_parquet_files(folder.scored)
    summary_before = read_summary(spark, folder)
    with pytest.raises(SchemaMismatchError):
        clean_and_score(make_narrow_source("string", "abc", 3))
    assert (list_parquet_files(folder.scored), read_summary(spark, folder)) == (
        files_before,
        summary_before,
    )


def test_merge_widens_numeric_types_only_when_lossless(spark, table, folder):
    def merge(rows, schema):
        return merge_upload(spark, Source(table(rows, schema), "upload"), folder.root)

    merge([(1, 10, 0), (2, 20, 2**53 + 1)], "id int, amount int, note bigint")
    changes_df = merge([(1, 10.5), (2**40, 7.0)], "id bigint, amount double")
    assert_rows_equal(
        changes_df, [(1, "updated", 10.0, 10.5), (2**40, "inserted", None, 7.0)]
    )
    with pytest.raises(SchemaMismatchError):
        merge([(3, 1, 0.5)], "id int, amount int, note double")
    merge([(3, 1)], "id int, amount int")
    expected = [
        (1, 10.5, None),
        (2, 20.0, 2**53 + 1),
        (3, 1.0, None),
        (2**40, 7.0, None),
    ]
    assert_rows_equal(
        read_table(spark, folder.clean, ["transaction_id", "amount", "note"]), expected
    )


def test_scores_match_for_int_and_bigint_ids(table):
    def compute_scores(id_type):
        raw_df = table(
            make_card_rows(600),
            CARD_SCHEMA.replace("TransactionID bigint", f"TransactionID {id_type}"),
        )
        return run_scoring(run_etl(raw_df).rows).rows.select(
            "transaction_id", "raw_score"
        )

    assert_rows_equal(compute_scores("int"), compute_scores("bigint"))


def test_summary_reports_zeros_for_feed_without_valid_rows(spark, cards, tmp_path):
    cards([(1, 0, 1, 0.0, "W", 1, 1, 1)]).rows.write.parquet(
        str(tmp_path / f"{CARDS}.parquet")
    )
    assert_rows_equal(
        run_summary(spark, str(tmp_path)).drop("features_used"),
        [(0, 0, 0.0, "unknown")],
    )


def test_card_velocity_does_not_write_card_numbers(spark, cards, tmp_path):
    # The card number is synthetic.
    card = 4000_0000_0000_0002
    cards([(n, 0, n, 5.0, "W", card, 1, 1) for n in range(3)]).rows.write.parquet(
        str(tmp_path / f"{CARDS}.parquet")
    )
    with workspace.scratch_scope(spark):
        assert_rows_equal(
            card_velocity(spark, str(tmp_path)).select("last_hour_count"),
            [(1,), (2,), (3,)],
        )
        scratch_folder = Path(workspace.new_folder_path(spark, "probe")).parent
        file_contents = [
            repr(pq.read_table(path).to_pylist())
            for path in scratch_folder.rglob("*.parquet")
        ]
    assert file_contents and not any(str(card) in content for content in file_contents)
