"""Tests for the upload jobs against a per-file reference implementation built on the standard library."""

import csv
import json
import re
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tests.awkward_uploads import parquet_bytes
from tests.support import assert_matches_sql, assert_rows_equal, run_sql
from txnsieve.errors import MissingRolesError, NoDataError
from txnsieve.operators.etl import run_etl
from txnsieve.operators.roles import ROLE_KEYWORDS
from txnsieve.plans import uploads as jobs
from txnsieve.plans.cleaning import clean_source
from txnsieve.queries import uploads as queries
from txnsieve.queries.feeds import CARD_CLEANING_SQL, UPLOADS, read_feed
from txnsieve.sources.outputs import OutputFolder
from txnsieve.sources.tables import read_table
from txnsieve.streaming.arrivals import parquet_stream
from txnsieve.streaming.intake import ingest_uploads
from txnsieve.uploads import records
from txnsieve.uploads.discovery import read_uploads_from_folder
from txnsieve.uploads.json_bodies import read_body

UPLOAD_SCHEMA = (
    "upload_id bigint, file_name string, uploaded_at timestamp_ntz, body string"
)


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


@dataclass
class ParsedUpload:
    """An upload parsed by the reference implementation; each record maps column indexes to values."""

    upload_id: int
    name: str
    columns: list[str]
    records: list[dict]

    def values(self, index):
        return [record.get(index) for record in self.records]

    def named(self, record, name):
        return next(
            (
                value
                for index, value in record.items()
                if self.columns[index].lower() == name
            ),
            None,
        )

    def index_of(self, name):
        lowercase_columns = [column.lower() for column in self.columns]
        return lowercase_columns.index(name) if name in lowercase_columns else None


def read_csv_body(body):
    lines = [line.replace("\r", "\x01") for line in re.split(r"\r?\n", body) if line]
    header, *rows = [
        [field.replace("\x01", "\r") for field in next(csv.reader([line]))]
        for line in lines
    ] or [[]]
    return header, [
        {index: field or None for index, field in enumerate(row[: len(header)])}
        for row in rows
    ]


def read_json_body(body):
    def try_parse(text):
        try:
            return json.loads(
                text,
                parse_int=RawJsonNumber,
                parse_float=RawJsonNumber,
                parse_constant=int,
            )
        except ValueError:
            return None

    document = try_parse(body)
    if document is None and not body.lstrip().startswith("["):
        document = [try_parse(line) for line in body.split("\n")]
    objects = [
        item
        for item in (document if isinstance(document, list) else [document])
        if isinstance(item, dict)
    ]
    columns = list(dict.fromkeys(name for item in objects for name in item))
    return columns, [
        {columns.index(name): value for name, value in item.items()} for item in objects
    ]


def read_files(folder, extensions=(".csv", ".json")):
    for upload in pq.read_table(f"{folder}/uploads.parquet").to_pylist():
        name = upload["file_name"]
        if name.lower().endswith(extensions):
            parse = read_csv_body if name.lower().endswith(".csv") else read_json_body
            yield ParsedUpload(
                upload["upload_id"],
                name,
                *parse((upload["body"] or "").removeprefix("\N{BYTE ORDER MARK}")),
            )


def read_parquet_files(folder):
    file_names = {
        row["upload_id"]: row["file_name"]
        for row in pq.read_table(f"{folder}/uploads.parquet").to_pylist()
    }
    for row in pq.read_table(f"{folder}/upload_contents.parquet").to_pylist():
        if file_names.get(row["upload_id"], "").lower().endswith((".pq", ".parquet")):
            try:
                yield row["upload_id"], pq.read_table(
                    pa.BufferReader(row["content"] or b"")
                )
            except (pa.ArrowInvalid, OSError):
                continue


def text(value):
    return str(value) if isinstance(value, str) else None


def decimal(value, strip_chars=" "):
    is_valid = text(value) and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value.strip(strip_chars), re.ASCII
    )
    return float(value) if is_valid else None


def whole(value, strip_chars=" "):
    is_valid = (
        text(value)
        and re.fullmatch(r"[+-]?[0-9]+", value.strip(strip_chars))
        and -(2**63) <= int(value) < 2**63
    )
    return int(value) if is_valid else None


def moment(value):
    try:
        is_valid = text(value) and re.fullmatch(
            r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?", value
        )
        return datetime.fromisoformat(value) if is_valid else None
    except ValueError:
        return None


PARSERS = {
    "bigint": lambda v: whole(v, ""),
    "double": lambda v: decimal(v, ""),
    "timestamp": moment,
    "string": text,
}


def infer_type(values):
    non_null = [value for value in values if value is not None]
    matching_types = (
        name
        for name, parse in PARSERS.items()
        if non_null and all(parse(v) is not None for v in non_null)
    )
    return next(matching_types, "string")


def choose_roles(upload, roles, value_checks=None):
    index_by_role = {role: upload.index_of(role) for role in roles}
    for role in roles:
        if index_by_role[role] is None:
            unassigned = [
                index
                for index in range(len(upload.columns))
                if index not in index_by_role.values()
            ]
            name_matches = [
                i
                for i in unassigned
                if any(
                    keyword in upload.columns[i].lower()
                    for keyword in ROLE_KEYWORDS[role]
                )
            ]
            value_matches = [
                i
                for i in unassigned
                if value_checks and value_checks[role](upload.values(i))
            ]
            index_by_role[role] = next(iter(name_matches + value_matches), None)
    return list(index_by_role.values())


def test_csv_fields_match_reference(spark, feeds):
    expected = [
        (upload.upload_id, record_no, index + 1, name, record.get(index))
        for upload in read_files(feeds, ".csv")
        for record_no, record in enumerate(upload.records, 1)
        for index, name in enumerate(upload.columns)
    ]
    assert_rows_equal(queries.read_csv_uploads(spark, feeds), expected)


def test_json_fields_match_reference(spark, feeds):
    json_types = {
        str: "string",
        RawJsonNumber: "number",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    expected = [
        (
            upload.upload_id,
            record_no,
            upload.columns[index],
            json_types[type(value)],
            value if type(value) is str else None,
            float(value) if type(value) is RawJsonNumber else None,
        )
        for upload in read_files(feeds, ".json")
        for record_no, record in enumerate(upload.records, 1)
        for index, value in record.items()
    ]
    assert_rows_equal(queries.read_json_uploads(spark, feeds), expected)


def test_parquet_values_match_reference(spark, feeds):
    def to_typed_fields(cell):
        value = cell.as_py()
        if pa.types.is_integer(cell.type) or pa.types.is_decimal(cell.type):
            dtype = "bigint" if pa.types.is_integer(cell.type) else "decimal"
            return (
                (dtype, None, None, None)
                if value is None
                else (dtype, f"{Decimal(value):f}", float(value), None)
            )
        if pa.types.is_timestamp(cell.type):
            micros = (
                value
                and cell.value
                * 10**6
                // {"ms": 10**3, "us": 10**6, "ns": 10**9}[cell.type.unit]
            )
            return (
                "timestamp",
                None,
                None,
                pa.scalar(micros, pa.timestamp("us")).as_py(),
            )
        if pa.types.is_date(cell.type):
            return (
                "timestamp",
                None,
                None,
                value and datetime(value.year, value.month, value.day),
            )
        if pa.types.is_floating(cell.type):
            return "double", None, value, None
        is_text = pa.types.is_string(cell.type) or pa.types.is_dictionary(cell.type)
        return ("string", value, None, None) if is_text else ("other", None, None, None)

    expected = [
        (upload_id, record_no, column_no, name, *to_typed_fields(cell))
        for upload_id, arrow_table in read_parquet_files(feeds)
        for column_no, name in enumerate(arrow_table.column_names, 1)
        for record_no, cell in enumerate(arrow_table[name], 1)
    ]
    assert_rows_equal(queries.read_parquet_uploads(spark, feeds), expected)


JSON_FRAGMENTS = [
    "[",
    "]",
    ",",
    "\n",
    " ",
    "\f",
    "1",
    '{"a": 1.50}',
    '{"b": "],", "a": null}',
    "{}",
    '{"c":',
    "}",
    "NaN",
]


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(
    pieces=st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=7),
    separator=st.sampled_from(["", ",", "\n"]),
)
def test_json_body_parsing_matches_reference_decoder(pieces, separator):
    for body in (separator.join(pieces), f"[{separator.join(pieces)}]"):
        columns, expected = read_json_body(body)
        names, _, actual = read_body(body)
        assert [name.decode() for name in names] == columns
        assert [
            [position - 1 for position in positions] for positions, _, _ in actual
        ] == [list(record) for record in expected]


@pytest.mark.parametrize("depth", [2, 2_000, 20_000, 100_000])
def test_deeply_nested_json_is_parsed_without_dropping_other_records(depth):
    nested = '[{"]":' * depth + '"}"' + "}]" * depth
    lines = ['{"id": 1}', f'{{"id": 2, "a": {nested}, "b": {{}}}}', '{"id": 3}']
    expected = [[b"1"], [b"2", nested.encode(), b"{}"], [b"3"]]
    for body in ("\n".join(lines), f"[{','.join(lines)}]"):
        actual = read_body(body)[2]
        assert [raw_values for *_, raw_values in actual] == expected and actual[1][
            1
        ] == ["number", "array", "object"]
    assert len(read_body("\n".join(lines).replace('"}"', "nope"))[2]) == 2


def test_malformed_bodies_do_not_fail_job(table):
    # Synthetic files: unbalanced quotes, an unpaired surrogate and nesting beyond parser depth limits.
    bodies = {
        "a.csv": 'x,y\n"open,1\n"a"b,"\n',
        "b.json": '{"s": "\\ud800"}',
        "c.json": "[" * 200_000,
    }
    uploads_df = table(
        [(n, name, None, body) for n, (name, body) in enumerate(bodies.items())],
        UPLOAD_SCHEMA,
    )
    assert records.read_csv_uploads(uploads_df).count() == 4
    assert_rows_equal(
        records.read_json_uploads(uploads_df), [(1, 1, "s", "string", "?", None)]
    )


def test_inferred_column_types_match_reference(spark, feeds):
    expected = [
        (
            upload.upload_id,
            i + 1,
            name,
            infer_type(upload.values(i)),
            sum(v is not None for v in upload.values(i)),
        )
        for upload in read_files(feeds, ".csv")
        for i, name in enumerate(upload.columns)
    ]
    assert_rows_equal(queries.infer_upload_schemas(spark, feeds), expected)


def test_normalized_records_match_reference(spark, feeds):
    expected = []
    for upload in read_files(feeds):
        id_index, amount_index, time_index = choose_roles(
            upload, ("transaction_id", "amount", "timestamp")
        )
        if id_index is not None and amount_index is not None:
            names = upload.columns[id_index], upload.columns[amount_index]
            expected += [
                (
                    upload.upload_id,
                    n,
                    *names,
                    text(record.get(id_index)),
                    decimal(record.get(amount_index)),
                    text(record.get(time_index)),
                )
                for n, record in enumerate(upload.records, 1)
            ]
    assert_rows_equal(queries.normalize_uploads(spark, feeds), expected)


def test_validation_results_match_reference(spark, feeds):
    def is_amount(values):
        numbers = [decimal(value) for value in values if value is not None]
        return None not in numbers and 10 * sum(
            number > 0 for number in numbers
        ) > 9 * len(values)

    value_checks = {
        "transaction_id": lambda values: len(set(map(repr, values))) == len(values),
        "amount": is_amount,
    }
    expected = []
    for upload in read_files(feeds):
        names = [
            None if index is None else upload.columns[index]
            for index in choose_roles(upload, value_checks, value_checks)
        ]
        null_count = sum(
            upload.values(index).count(None) for index in range(len(upload.columns))
        )
        expected.append(
            (
                upload.upload_id,
                len(upload.records),
                len(upload.columns),
                null_count,
                *names,
                None not in names,
            )
        )
    assert_rows_equal(queries.validate_uploads(spark, feeds), expected)


def write_current_records(feeds, output_dir, with_parquet):
    """Write the records of uploads with status ``ready`` to the ``landed`` table, using the card schema."""
    ready_ids = run_sql(
        f"FROM ({queries.UPLOAD_STATUS_SQL}) WHERE status = 'ready'", feeds
    )["upload_id"].to_pylist()
    type_parsers = {"bigint": whole, "double": decimal, "string": text}
    column_parsers = {
        field.name: type_parsers[field.dataType.simpleString()]
        for field in StructType.fromDDL(queries.CARD_SCHEMA)
    }
    rows = [
        {
            name: parse(upload.named(record, name))
            for name, parse in column_parsers.items()
        }
        for upload in read_files(feeds)
        if upload.upload_id in ready_ids
        for record in upload.records
    ]

    def cast_value(value, parse):
        if value is None or isinstance(value, str):
            return parse(value)
        return (
            float(value) if parse is decimal else int(value) if value % 1 == 0 else None
        )

    for upload_id, arrow_table in read_parquet_files(feeds) if with_parquet else ():
        parquet_rows = arrow_table.rename_columns(
            [name.lower() for name in arrow_table.column_names]
        ).to_pylist()
        rows += [
            {n: cast_value(row.get(n), parse) for n, parse in column_parsers.items()}
            for row in parquet_rows
            if upload_id in ready_ids
        ]
    pq.write_table(pa.Table.from_pylist(rows), output_dir / "landed.parquet")


def test_landing_folder_is_cleaned_as_one_table(spark, feeds, tmp_path):
    write_current_records(feeds, tmp_path, with_parquet=False)
    sql = f"""
        WITH {CARD_CLEANING_SQL.format(name="clean", table="landed")}
        SELECT transaction_id, isfraud::INT AS isfraud, amount, product_code, transaction_hour, txn_velocity FROM clean
    """
    assert_matches_sql(queries.etl_landing_folder(spark, feeds), sql, str(tmp_path))


def test_landing_folder_without_data_files_raises(table, tmp_path):
    uploads_df = table(
        [(1, "notes.txt", datetime(2024, 1, 1), "id,amount\n1,2")], UPLOAD_SCHEMA
    )
    with pytest.raises(NoDataError):
        jobs.clean_uploads_together(
            uploads_df, StructType.fromDDL("id bigint, amount double"), str(tmp_path)
        )


def test_per_upload_cleaning_matches_standalone_etl(
    spark, table, awkward_feeds, tmp_path
):
    jobs.clean_uploads_separately(
        read_feed(spark, awkward_feeds, UPLOADS), str(tmp_path)
    )
    manifests = {
        row.upload_id: row
        for row in jobs.read_upload_manifests(spark, str(tmp_path)).collect()
    }

    def is_flat_table(upload):
        is_flat = all(
            value is None or text(value) is not None
            for record in upload.records
            for value in record.values()
        )
        return (
            is_flat
            and upload.records
            and len({name.lower() for name in upload.columns if name})
            == len(upload.columns)
        )

    upload_by_columns = {
        tuple(upload.columns): upload
        for upload in read_files(awkward_feeds)
        if is_flat_table(upload)
    }
    assert len(upload_by_columns) > 15
    for upload in upload_by_columns.values():
        types = [
            infer_type(upload.values(index)) for index in range(len(upload.columns))
        ]
        # All uploads share one integer `day` column, so a source `day` of another type is kept as `day_source`.
        names = [
            "day_source" if n == "day" and t != "bigint" else n
            for n, t in zip(upload.columns, types)
        ]
        schema = ", ".join(
            f"`{n}` {t.replace('timestamp', 'timestamp_ntz')}"
            for n, t in zip(names, types)
        )
        rows = [
            [PARSERS[dtype](record.get(index)) for index, dtype in enumerate(types)]
            for record in upload.records
        ]
        manifest = manifests[upload.upload_id]
        try:
            expected = run_etl(table(rows, schema))
        except MissingRolesError:
            assert manifest.status == "missing_roles", upload.name
            continue
        assert manifest.column_roles == expected.roles.columns, upload.name
        assert manifest.detected_features == expected.roles.features
        assert (manifest.raw_count, manifest.record_count) == (
            len(rows),
            expected.count,
        ), upload.name
        if expected.count:
            stored_df = jobs.read_upload_table(spark, str(tmp_path), upload.upload_id)
            assert dict(stored_df.dtypes) == dict(expected.rows.dtypes) | {
                "year": "int"
            }, upload.name
            assert_rows_equal(
                stored_df, expected.rows.toArrow().select(stored_df.columns)
            )


def test_multi_file_cleaning_matches_single_file_cleaning(spark, tmp_path):
    # The IDs and card numbers are synthetic.
    ids = [20240101 * 10**12 + n for n in range(10)]
    cards = [9876543210987654321 + n for n in range(10)]
    timestamps = ["2024-03-01T10:00:00.250Z", "2024-03-02T23:30+02:00"] * 5
    contents = {
        "long_ids.csv": "id,amount,card\n"
        + "".join(f"{n},5,{card}\n" for n, card in zip(ids, cards)),
        "long_ids.json": json.dumps(
            [{"id": n, "amount": 5, "card": card} for n, card in zip(ids, cards)]
        ),
        "times.csv": "id,amount,time\n"
        + "".join(f"{n},5,{ts}\n" for n, ts in enumerate(timestamps)),
        "typed.pq": {
            "id": list(map(Decimal, ids)),
            "amount": [Decimal("5.25")] * 10,
            "date": [date(2024, 3, 2)] * 10,
        },
        "texts.parquet": {
            "id": [f"00{n}" for n in range(10)],
            "amount": ["5"] * 10,
            "time": timestamps,
        },
    }
    landing_dir = tmp_path / "in"
    output_dir = str(tmp_path / "together")
    landing_dir.mkdir()
    for name, content in contents.items():
        (landing_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else parquet_bytes(content)
        )
    (landing_dir / "cases.json").write_text(
        '{"ID": 1, "amount": 5}\n{"Amount": 6, "id": 2}'
    )
    jobs.clean_uploads_separately(
        read_uploads_from_folder(spark, str(landing_dir)), output_dir
    )

    file_names_df = jobs.read_upload_manifests(spark, output_dir).select(
        "upload_id", "source_file"
    )
    combined_df = read_table(spark, OutputFolder(output_dir).clean).join(
        file_names_df, "upload_id"
    )
    assert combined_df.filter("source_file = 'cases.json'").count() == 2
    for name in contents:
        assert (
            clean_source(
                spark, str(landing_dir / name), str(tmp_path / name)
            ).clean_count
            == 10
        )
        expected_df = read_table(spark, OutputFolder(str(tmp_path / name)).clean)
        cast_exprs = [f"CAST({column} AS string)" for column in expected_df.columns]
        assert_rows_equal(
            combined_df.filter(combined_df.source_file == name).selectExpr(cast_exprs),
            expected_df.selectExpr(cast_exprs),
        )


def test_every_upload_has_manifest_with_correct_record_count(spark, feeds):
    manifests_df = queries.upload_manifests(spark, feeds)
    assert_rows_equal(
        manifests_df.select("upload_id"),
        read_feed(spark, feeds, UPLOADS).select("upload_id"),
    )
    clean_df = queries.etl_each_upload(spark, feeds)
    record_counts_df = manifests_df.filter("status = 'cleaned'").select(
        "upload_id", "record_count"
    )
    assert_rows_equal(clean_df.groupBy("upload_id").count(), record_counts_df)
    assert (
        clean_df.select("upload_id", "transaction_id").distinct().count()
        == clean_df.count()
    )


def test_ingest_stages_records_exactly_once_across_restarts(
    spark, awkward_feeds, tmp_path
):
    uploads_df = read_feed(spark, awkward_feeds, UPLOADS)
    landing_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for predicate in ("upload_id % 2 = 0", "upload_id % 2 = 1", "false"):
        uploads_df.filter(predicate).write.parquet(landing_dir, mode="append")
        statuses_df = ingest_uploads(
            parquet_stream(spark, landing_dir, uploads_df.schema), output_dir
        )

    parsed_uploads = {upload.upload_id: upload for upload in read_files(awkward_feeds)}
    expected = []
    for upload_id, name in uploads_df.select("upload_id", "file_name").collect():
        count = (
            len(parsed_uploads[upload_id].records) if upload_id in parsed_uploads else 0
        )
        unparsed_status = (
            "binary" if name.lower().endswith((".pq", ".parquet")) else "unsupported"
        )
        expected.append(
            (
                upload_id,
                (
                    "staged"
                    if count
                    else (
                        "no_records" if upload_id in parsed_uploads else unparsed_status
                    )
                ),
                count,
            )
        )
    assert_rows_equal(statuses_df, expected)
    dead_letters = [
        row[:2] for row in expected if row[1] in ("unsupported", "no_records")
    ]
    assert_rows_equal(
        spark.read.parquet(OutputFolder(output_dir).dead_letters), dead_letters
    )

    sample = next(
        upload for upload in parsed_uploads.values() if upload.name == "object.json"
    )
    staged_df = spark.read.parquet(OutputFolder(output_dir).staging).filter(
        f"upload_id = {sample.upload_id}"
    )
    assert_rows_equal(
        staged_df.select("names", "values"),
        [(["ID", "Amount", "date"], ["1.50", " 1e2 ", "true"])],
    )
