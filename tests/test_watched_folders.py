"""Tests for ingesting landing folders with mixed-format, corrupt and overwritten files. All data is synthetic."""

import json

import pytest
from pyspark.sql.types import StructType

from tests.awkward_uploads import parquet_bytes
from tests.support import Stop, assert_rows_equal, list_parquet_files, stop
from txnsieve.errors import SettingError
from txnsieve.operators.etl import run_etl
from txnsieve.sources.landing import read_source
from txnsieve.sources.outputs import OutputFolder, read_manifest
from txnsieve.sources.tables import read_table
from txnsieve.streaming.arrivals import parquet_stream, watch_folder
from txnsieve.streaming.landing import ingest_landing_folder, ingest_upload_stream
from txnsieve.streaming.tables import ingest_arrivals

SCHEMA = "id bigint, time bigint, amount double, memo string"


@pytest.fixture
def folder(tmp_path):
    return OutputFolder(str(tmp_path / "out"))


@pytest.fixture
def land(tmp_path):
    """Provide a function that writes files to the landing folder and returns the folder's path."""
    (tmp_path / "in box").mkdir()

    def write_files(contents):
        for name, content in contents.items():
            data = (
                content.encode() if isinstance(content, str) else parquet_bytes(content)
            )
            (tmp_path / "in box" / name).write_bytes(data)
        return str(tmp_path / "in box")

    return write_files


def test_incremental_ingest_matches_batch_etl_after_each_delivery(spark, land, folder):
    deliveries = [
        {
            "a.csv": "id,time,amount,memo\n1,3600,10,x\n",
            "swapped.csv": "id,amount,time\n2,20,7200\n3,0.5,1\n",
        },
        {
            "breaks.CSV": 'id,memo,time,amount\n4,"two\nlines",5,40\n5,,5,50\n',
            "array.json": json.dumps(
                [{"amount": 6, "id": n, "time": 1} for n in range(10, 20)], indent=2
            ),
            "lines.json": '{"id": 20, "time": 1, "amount": 7}\n{"id": 1, "time": 3601, "amount": 99}',
            "typed.pq": {"amount": [8.0], "id": [30], "time": [1]},
        },
        {"empty.csv": ""},
        {"a.csv": "id,time,amount,memo\n1,3600,9.75,corrected\n"},
    ]
    for contents in deliveries:
        landing_path = land(contents)
        ingest_arrivals(
            watch_folder(spark, landing_path, SCHEMA), folder.root, database="watched"
        )
        expected = run_etl(
            read_source(spark, landing_path, StructType.fromDDL(SCHEMA)).rows
        )
        assert_rows_equal(read_table(spark, folder.clean), expected.rows)
    assert (expected.count, read_manifest(spark, folder).source_format) == (
        17,
        "csv,json,parquet",
    )
    assert_rows_equal(
        expected.rows.filter("transaction_id < 3").select("amount"), [(9.75,), (20.0,)]
    )


def test_overwriting_file_preserves_rows_from_archived_files(
    spark, land, folder, tmp_path, caplog
):
    landing_path = land(
        {"old.csv": "id,time,amount\n1,1,1\n", "a.csv": "id,time,amount\n2,1,2\n"}
    )
    ingest_arrivals(
        watch_folder(spark, landing_path, SCHEMA), folder.root, database="archived"
    )
    (tmp_path / "in box" / "old.csv").rename(tmp_path / "old.csv")
    land({"a.csv": "id,time,amount\n2,1,2\n3,1,3\n"})
    ingest_arrivals(
        watch_folder(spark, landing_path, SCHEMA), folder.root, database="archived"
    )
    assert read_manifest(spark, folder).record_count == 3 and "a.csv" in caplog.text


def test_new_file_version_replaces_all_records_of_previous_version(
    spark, land, folder, tmp_path
):
    def ingest_and_get_amounts(contents):
        ingest_landing_folder(
            spark, land(contents), SCHEMA, folder.root, database="replaced"
        )
        amounts_by_id = dict(
            spark.table("replaced.clean_transactions")
            .select("transaction_id", "amount")
            .collect()
        )
        assert read_manifest(spark, folder).record_count == len(amounts_by_id)
        return amounts_by_id

    initial_files = {
        "a [é] %41.csv": "ID,amount,time\n1,10,5\n2,20,5\n",
        "b.json": '{"id": 1, "time": 6, "amount": 11}\n{"Id": 3, "time": 6, "AMOUNT": 30}',
        "c.pq": {"time": [7], "id": [4], "amount": [40.0]},
        "broken.parquet": "not Parquet",
        "notes.txt": "id,time,amount\n9,9,9\n",
    }
    assert ingest_and_get_amounts(initial_files) == {1: 10, 2: 20, 3: 30, 4: 40}
    output_files_before = list_parquet_files(folder.clean)
    (tmp_path / "in box" / "b.json").rename(tmp_path / "b.json")
    assert (
        len(ingest_and_get_amounts({})) == 4
        and list_parquet_files(folder.clean) == output_files_before
    )
    assert ingest_and_get_amounts(
        {"a [é] %41.csv": "", "c.pq": {"time": [8], "id": [4], "amount": [4.0]}}
    ) == {1: 11, 3: 30, 4: 4}
    assert ingest_and_get_amounts({"b.json": "[", "c.pq": "cut"}) == {}
    with pytest.raises(SettingError):
        ingest_landing_folder(
            spark, land({"d.csv": "id"}), "id int, amount int", folder.root
        )


@pytest.mark.parametrize(
    "stage",
    ["txnsieve.streaming.landing._refresh", "txnsieve.plans.cleaning.write_manifest"],
)
def test_interrupted_refresh_completes_on_next_run(
    spark, land, folder, monkeypatch, stage
):
    ingest_landing_folder(
        spark, land({"a.csv": "id,time,amount\n1,1,1\n"}), SCHEMA, folder.root
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(stage, stop)
        ingest_landing_folder(
            spark, land({"a.csv": "id,time,amount\n22,1,2\n"}), SCHEMA, folder.root
        )
    ingest_landing_folder(spark, land({}), SCHEMA, folder.root)
    assert_rows_equal(read_table(spark, folder.clean, ["transaction_id"]), [(22,)])


def test_ignores_late_arriving_older_upload(spark, table, folder, tmp_path):
    upload_schema = "upload_id bigint, file_name string, uploaded_at int, body string"
    uploads_path = str(tmp_path / "uploads")
    for upload in [
        (1, "a.csv", 20, "id,time,amount\n1,1,1\n"),
        (2, "a.csv", 10, "id,time,amount\n2,1,2\n"),
    ]:
        table([upload], upload_schema).write.parquet(uploads_path, mode="append")
        ingest_upload_stream(
            parquet_stream(spark, uploads_path, upload_schema),
            StructType.fromDDL(SCHEMA),
            folder.root,
        )
        assert_rows_equal(read_table(spark, folder.clean, ["transaction_id"]), [(1,)])
