"""Synthetic malformed and edge-case upload files for tests."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

CARD_HEADER = (
    "TransactionID,isFraud,TransactionDT,TransactionAmt,ProductCD,card1,addr1,addr2"
)
BOM = "\N{BYTE ORDER MARK}"

EDGE_CASE_FILES = [
    ("null.csv", None),
    ("null.json", None),
    ("empty.csv", ""),
    ("empty.json", ""),
    ("mark_only.csv", BOM),
    ("blank_lines.csv", "\n\r\n\n"),
    ("header_only.CSV", "left,right\r\n"),
    ("csv", "id,amount\n1,2\n"),
    (".csv", "id,amount\n1,2\n"),
    ("padded.csv ", "id,amount\n1,2\n"),
    ("old/nested.csv", f"{CARD_HEADER}\n70,0,1,1,W,1,1,1\n"),
    ("twice.csv", f"{CARD_HEADER}\n71,0,1,1,W,1,1,1\n"),
    ("twice.csv", f"{CARD_HEADER}\n72,0,1,1,W,1,1,1\n"),
    ("twice.csv", f"{CARD_HEADER}\n73,0,1,1,W,1,1,1\n"),
    ("Twice.csv", f"{CARD_HEADER}\n74,0,1,1,W,1,1,1\n"),
    (
        "quotes.csv",
        f'{BOM}"a,b",id,"say ""x""",amount\r\n,1,"""",2\r\n"",2,a\\b,"3"\r\n"x,y",3,5" disk,4,surplus\r\n4',
    ),
    (
        "spacing.csv",
        "\n\nid, amount ,date\n 1, 2.5 ,2024-01-01\n \n2,+.5e1,2024-02-29T23:59:59\n3,7,\r",
    ),
    ("same_names.csv", "id_total,id_total,,note,Note\n1,2,3,4,5\n6,7,8,9,0\n"),
    (
        "types.csv",
        "edge,over,mixed,day,bad_day,zoned,nan,none,plus\n"
        "9223372036854775807,9223372036854775808,1,2024-02-29,2023-02-29,2024-01-01T00:00:00Z,NaN,,+1\n"
        "-9223372036854775808,1,2024-01-01,2024-03-10 02:30:00,2024-01-01,2024-01-01,1,,-0\n",
    ),
    ("ninety.csv", "k,a,b\n" + "".join(f"{n},{n},{n + 1}\n" for n in range(10))),
    ("one_gap.csv", "x,y,z,w\n1,,,5\n1,2,,6\n2,3,4,7\n"),
    ("probe_takes_price.csv", "price,qty\n1.5,2\n2.5,2\n"),
    (
        "own_places.csv",
        "id,amount,Year,Region\n1,5,2021,north\n2,6,,south\n3,7,2022,\n01,8,2020,west\n",
    ),
    (
        "fractions.csv",
        "id,amt,time,pan,city,zip\n1.0,5,3600.5,1234.5,7,7.0\n2.5,6,-1,12,7,8\n1,9,3600.5,1e9,,8\n",
    ),
    (
        "long.csv",
        CARD_HEADER
        + "".join(
            f"\n{n % 2100},0,{n * 97},{n % 700},P{n % 3},{n},1,{n % 2}"
            for n in range(2500)
        ),
    ),
    ("long_field.csv", 'id,amount,memo\n1,2,"' + 'ab""' * 20_000 + '"\n'),
    (
        "long.json",
        "\n".join(f'{{"ref": {n}, "gross": {n + 1}}}' for n in range(2000))
        + '\n{"late": 1}',
    ),
    ("object.json", f'{BOM}{{\n "ID": 1.50,\n "Amount": " 1e2 ",\n "date": true\n}}'),
    (
        "mixed_array.JSON",
        ' [1, {"id": 1, "sum": 2, "id": 1E3}, [{"id": 9}], null, {}, {"sum": {"a": [1.0]}, "id": []}]',
    ),
    ("cut_array.json", '\n[{"id": 1, "amount": 2},\n{"id": 2, "amount": 3}\n'),
    ("empty_array.json", " [ ] "),
    ("trailing_comma.json", '[{"id": 1, "amount": 2},]'),
    ("after_array.json", '[{"id": 1, "amount": 2}]\n{"id": 2, "amount": 3}'),
    ("no_comma.json", '[{"id": 1, "amount": 2} {"id": 2, "amount": 3}]'),
    ("scalar.json", '"text"'),
    (
        "lines.json",
        '{"id": "\\u00e9\\n", "value": -0}\r\njunk\n[{"id": 5}]\n{"id": NaN}\n{"id": 1,}\n{"value": 1e999}\n{"id"',
    ),
    (
        "kinds.json",
        '[{"a": "", "b": null, "c": false, "d": {}, "e": [], "": 0, "A": "1"}]',
    ),
    (
        "text_numbers.json",
        '[{"transactionid": " +80 ", "TRANSACTIONDT": "5", "transactionamt": "1e1", "productcd": " x "}]',
    ),
    (
        "not_whole.json",
        '[{"transactionid": 81.0, "transactiondt": 5, "transactionamt": 1}]',
    ),
    (
        "mixed_case.json",
        '{"TransactionID": 90001, "transactiondt": 5, "transactionamt": 1}\n'
        '{"TRANSACTIONAMT": 2, "transactionid": 90002, "transactiondt": 6}',
    ),
]


def parquet_bytes(columns: dict) -> bytes:
    """Serialize the given columns to Parquet and return the bytes."""
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), sink, row_group_size=700)
    return sink.getvalue().to_pybytes()


EDGE_CASE_CONTENTS = {
    "all_types.PQ": parquet_bytes(
        {
            "unsigned": pa.array([2**64 - 1, None], pa.uint64()),
            "single": pa.array([0.1, -0.0], pa.float32()),
            "tiny": pa.array([Decimal("0E-9"), Decimal("-1E-9")], pa.decimal128(38, 9)),
            "nanos": pa.array(
                [-1, 1_710_037_800_000_001_999], pa.timestamp("ns", "Asia/Tokyo")
            ),
            "far": [date(1, 1, 1), date(9999, 12, 31)],
            "coded": pa.array([" é", ""]).dictionary_encode(),
            "flag": [True, None],
            "raw": [b"\xff", b""],
        }
    ),
    "floats.parquet": parquet_bytes(
        {
            "transactionid": [91001.0, 91001.0, 91002.0, 91002.0, 91003.5, 91004.0],
            "TransactionDT": pa.array([Decimal("7.00")] * 6),
            "transactionamt": [float("nan"), 5.0, float("inf"), 5.0, 5.0, 1e-300],
        }
    ),
    "long.parquet": parquet_bytes(
        {"ref": range(2500), "gross": [n % 97 + 1.5 for n in range(2500)]}
    ),
    "cut_off.pq": parquet_bytes({"id": [1], "amount": [2.0]})[:-9],
    "text.parquet": b"id,amount\n1,2\n",
    "null.pq": None,
}
