"""Tests for landing folders, stored tables, metadata files and the catalog. All file contents are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.support import (
    CARD_SCHEMA,
    CARD_OVERRIDES,
    assert_rows_equal,
    make_card_rows,
    configured,
    list_parquet_files,
    stop,
)
from txnsieve.errors import NoDataError, SchemaMismatchError, SettingError
from txnsieve.operators.etl import run_etl
from txnsieve.sources import files, outputs
from txnsieve.sources.catalog import register_tables
from txnsieve.sources.formats import csv_scans
from txnsieve.sources.landing import fingerprint, read_source
from txnsieve.sources.outputs import OutputFolder
from txnsieve.sources.schemas import conform_strict
from txnsieve.sources.tables import (
    PARTITION_COLUMNS,
    read_table,
    replace_rows,
    write_table,
)

BOM = "\N{BYTE ORDER MARK}"
PARTITIONED_SCHEMA = "id int, year int, month int, region string"


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that writes files to a landing folder and reads it as a source."""

    def write_and_read(contents, **options):
        for name, content in contents.items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            if isinstance(content, str):
                (tmp_path / name).write_bytes(content.encode())
            else:
                pq.write_table(pa.table(content), tmp_path / name)
        return read_source(spark, str(tmp_path), **options)

    return write_and_read


@pytest.mark.parametrize("name", ["cards.CSV", "cards.pq", "array.json", "lines.JSON"])
def test_etl_output_is_identical_across_formats(table, land, name):
    raw_df = table(
        [(None, 0, 1, 2.0, "W", 1, None, 1), *make_card_rows(40)], CARD_SCHEMA
    )
    records = [
        {key: value for key, value in row.asDict().items() if value is not None}
        for row in raw_df.collect()
    ]
    lines = [
        ",".join(str(record.get(column, "")) for column in raw_df.columns)
        for record in records
    ]
    contents = {
        "cards.CSV": BOM + "\r\n".join([",".join(raw_df.columns), *lines]),
        "cards.pq": raw_df.toArrow(),
        "array.json": BOM + json.dumps(records, indent=1),
        "lines.JSON": BOM + "\n".join(map(json.dumps, records)),
    }
    source = land(
        {name: contents[name], "notes.txt": "skip me", "old/nested.csv": "id\n1"}
    )
    assert (source.name, source.rows.columns) == (name, raw_df.columns)
    assert_rows_equal(
        run_etl(source.rows, CARD_OVERRIDES).rows, run_etl(raw_df, CARD_OVERRIDES).rows
    )


def test_union_by_name_preserves_values(land):
    source = land(
        {
            "a [1] é%20+.csv": f"id,code,price\n{2**53 + 1},007,1\n",
            "b{*}.csv": "PRICE,ID\n2.5,2\n",
            "c.json": '{\n "code": " x ",\n "id": 3\n}',
            "d.parquet": {"id": pa.array([4], pa.int32()), "extra": [True]},
            "e.parquet": {"id": [5]},
            "empty.csv": "",
            "broken.json": '[{"id": 6',
        },
        format_column="format",
    )
    assert source.format == "csv,json,parquet"
    assert_rows_equal(
        source.rows.dropna(subset="id"),
        [
            (2**53 + 1, "007", 1.0, None, "csv"),
            (2, None, 2.5, None, "csv"),
            (3, " x ", None, None, "json"),
            (4, None, None, True, "parquet"),
            (5, None, None, None, "parquet"),
        ],
    )


def test_type_inference_ignores_empty_columns(land):
    contents = {
        "full.csv": "id,time,amount\n1,3600,2.5\n",
        "header_only.csv": "amount,time,id\n",
        "gaps.json": '{"id": 2, "time": null, "amount": 1, "note": null}',
    }
    df = land(contents).rows
    assert dict(df.dtypes) == {
        "id": "bigint",
        "time": "int",
        "amount": "double",
        "note": "string",
    }
    assert run_etl(df).count == 1


def test_malformed_first_json_line_does_not_drop_valid_lines(land):
    df = land(
        {
            "a.json": '{"id": 1, "amou\n{"id": 2, "amount": 5}\njunk\n{"id": 3, "amount": 6}\n'
        }
    ).rows
    assert_rows_equal(df, [(None, None), (2, 5), (None, None), (3, 6)])


@pytest.mark.parametrize("indent", [None, 1, "lines"])
def test_json_preserves_column_order_when_no_record_has_all_fields(spark, land, indent):
    records = [
        {
            "TransactionDT": 1,
            "TransactionAmt": 2,
            "card1": 3,
            "buyer": {"TransactionID": 0},
            "a": '},{"z":',
        }
    ]
    records += [
        {"TransactionID": n, "TransactionDT": n % 6, "TransactionAmt": 2}
        for n in range(50)
    ]
    body = (
        "\n".join(map(json.dumps, records))
        if indent == "lines"
        else json.dumps(records, indent=indent)
    )
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": 1500,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 1,
    }
    with configured(spark, small_splits_conf):
        df = land({"cards.json": body}).rows
    assert df.columns == ["TransactionID", *records[0]]
    assert run_etl(df).count == 50


def test_reads_thousands_of_files_with_different_headers(
    spark, land, tmp_path, monkeypatch
):
    contents = {
        f"{n}; isDirectory=.csv": f"id,extra{n % 12},amount\n{n},x,2\n"
        for n in range(2000)
    }
    monkeypatch.setattr(files, "_entry", stop)
    with configured(spark, {"spark.sql.files.openCostInBytes": 1}):
        df = land(contents).rows
        assert len(df.columns) == 14
        assert_rows_equal(df.select("id", "amount"), [(n, 2) for n in range(2000)])
    monkeypatch.undo()
    first_entry = files.list_entries(spark, str(tmp_path))[0]
    assert first_entry == files.get_entry(spark, first_entry.path)


def test_multiline_mode_is_used_only_for_files_with_embedded_newlines(
    spark, land, tmp_path
):
    splittable_csv = 'id,memo\n1,5" disk\n2,"a,""b"" \\"\n' + "".join(
        f"{n},x\n" for n in range(10, 500)
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        source = land(
            {
                "plain.csv": splittable_csv,
                "broken_lines.csv": f'{BOM}id,memo\n3,"two\nlines"\n',
            }
        )
        assert source.rows.columns == ["id", "memo"] and source.rows.count() == 493
        assert_rows_equal(
            source.rows.filter("id < 10"),
            [(1, '5" disk'), (2, 'a,"b" \\'), (3, "two\nlines")],
        )
        scans = csv_scans(spark, [str(path) for path in tmp_path.iterdir()])
    multiline_by_file = {Path(scan.paths[0]).name: scan.multiline for scan in scans}
    assert multiline_by_file == {"plain.csv": False, "broken_lines.csv": True}


@pytest.mark.parametrize("name", ["times.csv", "times.json"])
def test_timestamps_are_parsed_as_utc(land, name):
    timestamps = ["2024-03-10 02:30:00", "2024-01-01T05:30:00.25+05:30"]
    contents = {
        "times.csv": "id,amount,time,zip\n"
        + "".join(f"{n},1,{ts},z2024\n" for n, ts in enumerate(timestamps)),
        "times.json": json.dumps(
            [
                {"id": n, "amount": 1, "time": ts, "zip": "2024"}
                for n, ts in enumerate(timestamps)
            ]
        ),
    }
    clean_df = run_etl(land({name: contents[name]}).rows).rows
    assert_rows_equal(
        clean_df.select("timestamp"),
        [(datetime(2024, 3, 10, 2, 30),), (datetime(2024, 1, 1, 0, 0, 0, 250_000),)],
    )
    assert dict(clean_df.dtypes)["address_2"] == "string"


def test_partitioned_folder_with_extension_is_read_as_one_source(
    spark, table, tmp_path
):
    df = table([(1, 2024, 1, "x")], PARTITIONED_SCHEMA)
    path = str(tmp_path / "export.parquet")
    df.write.parquet(path, partitionBy="region")
    initial_fingerprint = fingerprint(spark, path)
    df.write.parquet(path, "append", "region")
    assert fingerprint(spark, path) != initial_fingerprint
    for source in (read_source(spark, path), read_source(spark, str(tmp_path))):
        assert source.name == "export.parquet"
        assert_rows_equal(source.rows, df.union(df))


def test_explicit_schema_overrides_inference(land):
    schema = StructType.fromDDL("code string, id int, absent double")
    contents = {
        "a.csv": "ID,code\n1,007\nx,8\n",
        "b.json": '[{"id": "2", "code": 9}]',
        "c.pq": {"id": [3]},
    }
    expected = [("007", 1, None), ("8", None, None), ("9", 2, None), (None, 3, None)]
    assert_rows_equal(land(contents, schema=schema).rows, expected)


@pytest.mark.parametrize("other_spelling", ["ID", "Id"])
def test_json_fields_match_schema_case_insensitively(land, other_spelling):
    records = [{"ID": 1, "Amount": 2.5}, {other_spelling: 2}]
    contents = {
        "a.json": json.dumps(records, indent=1),
        "b.json": "\n".join(map(json.dumps, records)),
    }
    assert_rows_equal(
        land(contents, schema=StructType.fromDDL("id int, amount double")).rows,
        [(1, 2.5), (2, None)] * 2,
    )


@pytest.mark.parametrize(
    "contents",
    [{}, {"notes.txt": "x", "csv": "id\n1"}, {"empty.csv": "", "junk.json": "junk"}],
)
def test_folder_without_data_raises(land, contents):
    with pytest.raises(NoDataError):
        land(contents)


def test_partition_values_round_trip(spark, table, tmp_path):
    for run_no, regions in enumerate(
        [["007", "1.50"], ["a/b", "k=v", "a%2Fb", " é ", "North", "north", None]]
    ):
        df = table(
            [(n, None, 1, region) for n, region in enumerate(regions)],
            PARTITIONED_SCHEMA,
        )
        folder = OutputFolder(str(tmp_path / f"it's run {run_no}"))
        write_table(df, folder.clean, PARTITION_COLUMNS)
        assert read_table(spark, folder.clean).dtypes == df.dtypes
        assert_rows_equal(read_table(spark, folder.clean), df)
        assert_rows_equal(
            spark.table(register_tables(spark, folder.root, "odd_regions")[0]), df
        )


def test_read_table_reads_externally_written_table_and_raises_if_missing(
    spark, table, tmp_path
):
    with pytest.raises(NoDataError):
        read_table(spark, str(tmp_path))
    table([(1, 2024, 2, "x")], PARTITIONED_SCHEMA).write.parquet(
        str(tmp_path), "append", PARTITION_COLUMNS
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path), ["region", "absent", "month"]), [("x", 2)]
    )


def test_folder_with_unrelated_files_is_not_overwritten(table, tmp_path):
    (tmp_path / "thesis.txt").write_text("the only copy")
    with pytest.raises(SettingError):
        write_table(table([], PARTITIONED_SCHEMA), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()


def test_write_table_ignores_session_partition_overwrite_mode(spark, table, tmp_path):
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for month in (1, 2):
            write_table(
                table([(month, 2024, month, "x")], PARTITIONED_SCHEMA),
                str(tmp_path),
                PARTITION_COLUMNS,
            )
    assert_rows_equal(read_table(spark, str(tmp_path)), [(2, 2024, 2, "x")])


def test_replace_rows_rewrites_only_affected_partitions(spark, table, tmp_path):
    folder = str(tmp_path)

    def replace_and_read(old_rows, new_rows):
        replace_rows(
            folder,
            table(old_rows, PARTITIONED_SCHEMA),
            table(new_rows, PARTITIONED_SCHEMA),
            "id",
            PARTITION_COLUMNS,
        )
        return read_table(spark, folder)

    rows = [
        (1, 2024, 1, "x"),
        (None, 2024, 1, "x"),
        (3, 2024, 2, None),
        (4, 2024, 3, "x"),
    ]
    write_table(table(rows, PARTITIONED_SCHEMA), folder, PARTITION_COLUMNS)
    unaffected_files = {
        path for path in list_parquet_files(folder) if "month=3" in path
    }

    moved_row = (None, 2024, 2, None)
    missing_row = (9, 2024, 3, "x")
    assert_rows_equal(
        replace_and_read([rows[1], missing_row], [moved_row]),
        [rows[0], moved_row, *rows[2:]],
    )
    assert unaffected_files < list_parquet_files(folder)
    assert_rows_equal(replace_and_read([rows[0], rows[2]], []), [moved_row, rows[3]])
    assert unaffected_files < list_parquet_files(folder)

    empty_region_row = (5, 2024, 2, "")
    assert_rows_equal(
        replace_and_read([], [empty_region_row]),
        [moved_row, rows[3], (5, 2024, 2, None)],
    )
    assert_rows_equal(replace_and_read([empty_region_row], []), [moved_row, rows[3]])
    assert_rows_equal(replace_and_read([moved_row], []), [rows[3]])
    assert list_parquet_files(folder) == unaffected_files


def test_conform_strict_rejects_lossy_casts_and_extra_columns(table):
    schema = StructType.fromDDL("id bigint, amount int, note int")
    assert_rows_equal(
        conform_strict(table([(2.0, 1)], "AMOUNT double, id int"), schema),
        [(1, 2, None)],
    )
    for rows, source_schema in [
        ([(2.5,)], "amount double"),
        ([("007",)], "id string"),
        ([], "surprise int"),
    ]:
        with pytest.raises(SchemaMismatchError):
            conform_strict(table(rows, source_schema), schema)


def test_top_anomalies_round_trip_through_csv(spark, table, tmp_path):
    products = [None, "", " W ", 'a,"b"\\', "two\nlines", "#é", "null", "cr\r\nlf"]
    rows = [
        (f"#{n:03}", 0.1 + n, 100.0 - n, product) for n, product in enumerate(products)
    ]
    anomalies_df = table(
        rows,
        "transaction_id string, amount double, anomaly_score double, product_code string",
    )
    folder = OutputFolder(str(tmp_path))
    outputs.export_top_anomalies(anomalies_df.limit(0), folder)
    (csv_path,) = Path(folder.top_anomalies).glob("*.csv")
    assert csv_path.read_text() == ",".join(anomalies_df.columns) + "\n"

    outputs.export_top_anomalies(anomalies_df, folder)
    assert outputs.read_results(spark, folder.root)[1].count() == 0
    outputs.write_summary(
        spark, folder, outputs.RunSummary(completed_at="2024-01-01T00:00:00Z")
    )
    assert outputs.read_results(spark, folder.root, 3)[1].collect() == [
        (n + 1, *rows[n]) for n in range(3)
    ]
    assert_rows_equal(
        spark.table(register_tables(spark, folder.root, "review")[0]), rows
    )


def test_truncated_metadata_file_is_treated_as_missing(spark, tmp_path):
    folder = OutputFolder(str(tmp_path))
    files.write_text(spark, folder.manifest, '{"source_file": "a')
    assert outputs.read_manifest(spark, folder) is None
    assert outputs.read_summary(spark, folder) == outputs.RunSummary()


def test_register_tables_does_not_drop_managed_table(spark, table, tmp_path):
    folder = OutputFolder(str(tmp_path))
    assert register_tables(spark, folder.root, "taken") == []
    spark.range(3).write.saveAsTable("taken.scored")
    write_table(
        table([(1, 2024, 1, "x")], PARTITIONED_SCHEMA), folder.scored, PARTITION_COLUMNS
    )
    with pytest.raises(SettingError):
        register_tables(spark, folder.root, "taken")
    assert spark.table("taken.scored").count() == 3
