"""Test the command-line interface on synthetic input files."""

import json

import pytest

from tests.support import assert_rows_equal
from txnsieve.cli import CLEAN_REPORTS, STREAMING_JOBS, SCORED_REPORTS, main
from txnsieve.plans.uploads import read_upload_manifests

HEADER = "ref,isFraud,time,gross,type,city,zip\n"
SCHEMA = "ref int, isFraud int, time int, gross double, type string, city int, zip int"
OVERRIDES = ("--overrides", '{"transaction_id": "ref", "amount": "gross"}')


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command, asserts that it succeeds and returns its stdout."""

    def run_command(*args):
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "in").mkdir()
    rows = "".join(
        f"{n},{n % 2},{n * 5000},{n * 7},t{n % 3},{n % 5},1\n" for n in range(101)
    )
    (tmp_path / "in" / "day.csv").write_text(HEADER + rows)
    return tmp_path / "in"


def test_end_to_end_run_with_results_sql_and_reports(spark, run, landing, tmp_path):
    output_dir = tmp_path / "out"
    assert "minimum" in run("validate", landing, *OVERRIDES)
    result = json.loads(
        run("run", landing, output_dir, *OVERRIDES, "--contamination", 0.1)
    )
    assert (result["raw_count"], result["summary"]["anomalies_detected"]) == (101, 10)
    assert "rank_no" in run("results", output_dir)
    assert "|100 " in run(
        "sql",
        output_dir,
        "SELECT count(*) FROM clean_transactions JOIN scored USING (transaction_id)",
    )
    for name in (*CLEAN_REPORTS, *SCORED_REPORTS):
        run("report", output_dir, name, "--save", tmp_path / name)
        assert spark.read.parquet(str(tmp_path / name)).count() > 0


def test_pipeline_stages_run_individually(run, landing, tmp_path):
    cleaned_dir = tmp_path / "cleaned"
    model_dir = tmp_path / "model"
    assert (
        json.loads(run("clean", landing, cleaned_dir, *OVERRIDES))["clean_count"] == 100
    )
    assert "bad_amount" in run("quarantine", landing, cleaned_dir, *OVERRIDES)
    score_summary = json.loads(run("score", cleaned_dir, tmp_path / "fitted"))
    run("train", cleaned_dir, model_dir)
    apply_summary = json.loads(
        run("apply", landing, model_dir, tmp_path / "applied", *OVERRIDES)
    )
    assert {**apply_summary, "completed_at": None} == {
        **score_summary,
        "completed_at": None,
    }


def test_merge_ingest_and_watch_produce_same_report(run, landing, tmp_path):
    assert "inserted" in run("merge", landing, tmp_path / "merged", *OVERRIDES)
    run(
        "ingest",
        landing,
        tmp_path / "ingested",
        "--schema",
        SCHEMA,
        "--format",
        "csv",
        *OVERRIDES,
    )
    run("watch", landing, tmp_path / "watched", "--schema", SCHEMA, *OVERRIDES)
    assert (
        len(
            {
                run("report", tmp_path / name, "peak_hours")
                for name in ("merged", "ingested", "watched")
            }
        )
        == 1
    )


def test_follow_streams_scores_and_reports(spark, run, landing, tmp_path):
    cleaned_dir = tmp_path / "cleaned"
    model_dir = tmp_path / "model"
    stream_dir = tmp_path / "live"
    run("clean", landing, cleaned_dir, *OVERRIDES)
    run("train", cleaned_dir, model_dir)
    for name in (*STREAMING_JOBS, "scored"):
        run(
            "follow",
            landing,
            stream_dir,
            name,
            "--schema",
            SCHEMA,
            "--format",
            "csv",
            "--model",
            model_dir,
            *OVERRIDES,
        )
    counts = {
        name: spark.read.parquet(str(stream_dir / name)).count()
        for name in (*STREAMING_JOBS, "scored", "alerts")
    }
    assert counts == {
        "current": 101,
        "daily_volume": 6,
        "fraud_merchants": 3,
        "scored": 100,
        "alerts": 2,
    }


def test_diagnostics_and_filtered_reports(spark, run, landing, tmp_path):
    cleaned_dir = tmp_path / "cleaned"
    run("clean", landing, cleaned_dir, *OVERRIDES)
    expected_columns = {
        "flags_vs_labels": "roc_auc",
        "seed_stability": "votes",
        "feature_profile": "flagged_mean",
    }
    for diagnostic, column in expected_columns.items():
        assert column in run("diagnose", cleaned_dir, diagnostic, "--trees", 10)
    run(
        "report",
        cleaned_dir,
        "daily_volume",
        "--days",
        2,
        3,
        "--regions",
        "us-east-1",
        "--save",
        tmp_path / "days",
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "days")).select("day", "txn_count"),
        [(2, 6), (3, 5)],
    )


def test_clean_each_infers_schema_per_file(spark, run, tmp_path):
    landing_dir = tmp_path / "in box"
    output_dir = str(tmp_path / "out")
    (landing_dir / "old").mkdir(parents=True)
    (landing_dir / "old" / "é.csv").write_bytes(
        b"id,amount,note\n1,2.5,not UTF-8: \xff\n"
    )
    (landing_dir / "orders.json").write_bytes(b'[{"order_id": "a\xff", "total": 3}]')
    (landing_dir / "notes.txt").write_text("not data")
    run("clean-each", landing_dir, output_dir)
    manifests_df = read_upload_manifests(spark, output_dir).select(
        "source_file", "status", "column_roles.amount"
    )
    expected = [("old/é.csv", "cleaned", "amount"), ("orders.json", "cleaned", "total")]
    assert_rows_equal(manifests_df, [*expected, ("notes.txt", "unsupported", None)])
    assert "amount_z_fallback" in run("score-each", output_dir, output_dir)
    run("clean-each", landing_dir / "orders.json", output_dir)
    assert_rows_equal(
        read_upload_manifests(spark, output_dir).select("source_file", "status"),
        [("orders.json", "cleaned")],
    )


def test_failures_are_reported_without_a_traceback(spark, capsys, tmp_path):
    (tmp_path / "notes.csv").write_text("id,remark\n1,x\n")
    assert main(["validate", str(tmp_path)]) == 1
    assert "no column found for amount" in capsys.readouterr().err
    assert main(["sql", str(tmp_path / "out"), "SELEC 1"]) == 1
    assert "error: [PARSE_SYNTAX_ERROR]" in capsys.readouterr().err
