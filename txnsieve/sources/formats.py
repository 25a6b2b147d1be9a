"""CSV, JSON and Parquet readers, and the format detection that groups files into scans."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    col,
    collect_set,
    first,
    flatten,
    from_json,
    inline,
    lit,
    lower,
    md5,
    min_by,
    octet_length,
    rtrim,
    trim,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from txnsieve.sources import files
from txnsieve.sources.member_order import (
    merge_key_orders,
    key_pairs_in_documents,
    key_pairs_in_lines,
)

# Maps each file extension to its format.
FORMATS = {"csv": "csv", "json": "json", "parquet": "parquet", "pq": "parquet"}

# Quotes are escaped by doubling, backslashes are literal, and timestamps without a time zone are UTC.
CSV_OPTIONS = {"header": True, "escape": '"', "timeZone": "UTC"}
JSON_OPTIONS = {"timeZone": "UTC"}

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Without an explicit format, JSON schema inference treats strings such as ``2024`` or ``12:30`` as timestamps.
_INFERRED_TIMESTAMP_FORMAT = "yyyy-MM-dd['T'][ ]HH:mm[:ss[.SSSSSSSSS]][XXX]"


def format_of(name: str) -> str | None:
    """Return the format for a file's extension (case-insensitive), or None if it is unsupported."""
    _, dot, extension = name.rpartition(".")
    return FORMATS.get(extension.lower()) if dot else None


def _escape_globs(paths: Sequence[str]) -> list[str]:
    return [files.escape_glob(path) for path in paths]


def read_parquet(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files, merging their schemas."""
    return spark.read.option("mergeSchema", len(paths) > 1).parquet(
        *_escape_globs(paths)
    )


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files that share a header, inferring the schema from all rows unless one is given."""
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multiline)
    if schema is None:
        schema = reader.csv(_escape_globs(paths), inferSchema=True).schema
    return reader.csv(_escape_globs(paths), schema)


def read_json(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read JSON documents, or JSON Lines if ``multiline`` is False. Malformed records become all-null rows.

    Spark's schema inference sorts columns by name, which would change their inferred roles, so the
    records' original key order is restored.
    """
    options = {**JSON_OPTIONS, "multiLine": multiline}
    if schema is None:
        reader = spark.read.options(
            **options, inferTimestamp=True, timestampFormat=_INFERRED_TIMESTAMP_FORMAT
        )
        fields = reader.json(_escape_globs(paths), mode="DROPMALFORMED").schema
        key_order = merge_key_orders(
            _read_key_pairs(spark, paths, multiline, set(fields.names)), fields.names
        )
        schema = StructType([fields[name] for name in key_order])
    return spark.read.options(**options).json(_escape_globs(paths), schema)


def _read_key_pairs(
    spark: SparkSession,
    paths: Sequence[str],
    multiline: bool,
    known_keys: set[str] | None = None,
) -> DataFrame:
    if multiline:
        return key_pairs_in_documents(spark, _escape_globs(paths), known_keys)
    return key_pairs_in_lines(_read_lines(spark, paths))


def _read_json_as_strings(
    spark: SparkSession, paths: Sequence[str], names: Sequence[str], multiline: bool
) -> DataFrame:
    """Read the named JSON fields as strings, ignoring case. Spark's own reader matches keys case-sensitively."""
    keys_df = _read_key_pairs(spark, paths, multiline).filter(
        lower("name").isin([name.lower() for name in names])
    )
    variants = sorted(keys_df.agg(collect_set("name")).first()[0]) or names
    schema = StructType([StructField(variant, StringType()) for variant in variants])
    aliases_by_name = defaultdict(list)
    for index, variant in enumerate(variants):
        aliases_by_name[variant.lower()].append(f"member_{index}")
    if len(aliases_by_name) == len(variants):
        return read_json(spark, paths, schema, multiline)
    # The reader rejects names that differ only by case. from_json accepts them, but needs each document in one row.
    text_df = spark.read.text(_escape_globs(paths), wholetext=multiline)
    records = from_json(btrim("value", lit(BYTE_ORDER_MARK)), ArrayType(schema))
    parsed_df = text_df.select(
        inline(records).alias(*(f"member_{index}" for index in range(len(variants))))
    )
    return parsed_df.select(
        *(coalesce(*aliases).alias(name) for name, aliases in aliases_by_name.items())
    )


def _read_lines(
    spark: SparkSession, paths: Sequence[str], separator: str | None = None
) -> DataFrame:
    """Read the non-blank lines of text files, each with its file path and split offset."""
    text_df = spark.read.text(_escape_globs(paths), lineSep=separator)
    line = btrim("value", lit(BYTE_ORDER_MARK)).alias("line")
    lines_df = text_df.select(line, "_metadata.file_path", "_metadata.file_block_start")
    return lines_df.filter(octet_length(trim("line")) > 0)


@dataclass(frozen=True)
class Scan:
    """Files that one reader can load together. ``format`` is parquet, csv, json or jsonl."""

    format: str
    paths: tuple[str, ...]
    multiline: bool = False
    parquet_rows: DataFrame | None = field(default=None, compare=False)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Load the files. ``schema`` applies to text formats only."""
        if self.format == "parquet":
            return self.parquet_rows
        return (read_csv if self.format == "csv" else read_json)(
            spark, self.paths, schema, self.multiline
        )

    def read_without_inference(
        self, spark: SparkSession, declared_schema: StructType
    ) -> DataFrame:
        """Load the files without type inference: CSV header columns and declared JSON fields are read as strings."""
        if self.format == "parquet":
            return self.parquet_rows
        if self.format == "csv":
            return spark.read.options(**CSV_OPTIONS, multiLine=self.multiline).csv(
                _escape_globs(self.paths)
            )
        return _read_json_as_strings(
            spark, self.paths, declared_schema.names, self.multiline
        )


def parquet_scans(spark: SparkSession, paths: Sequence[str]) -> list[Scan]:
    """Plan a single scan for the Parquet files, bisecting the list recursively if their schemas cannot be merged."""
    try:
        return [Scan("parquet", tuple(paths), parquet_rows=read_parquet(spark, paths))]
    except Py4JJavaError as error:
        if len(paths) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        middle = len(paths) // 2
        return parquet_scans(spark, paths[:middle]) + parquet_scans(
            spark, paths[middle:]
        )


def _group_files(lines_df: DataFrame, line_flag: Column, *keys: Column) -> list[tuple]:
    """Group files by ``keys`` and return ``(paths, *key values)`` for each group.

    Keys may reference a file's ``first_line`` and ``traits``, the values of ``line_flag`` across its lines.
    Each split is read in order by a single task, so ``F.first`` returns the split's first line. Only one
    small row per file is collected, no more than the driver already holds when planning a scan.
    """
    splits_df = lines_df.groupBy("file_path", "file_block_start").agg(
        first("line").alias("line"), collect_set(line_flag).alias("traits")
    )
    files_df = splits_df.groupBy("file_path").agg(
        min_by("line", "file_block_start").alias("first_line"),
        flatten(collect_set("traits")).alias("traits"),
    )
    groups = defaultdict(list)
    for path, *values in files_df.select("file_path", *keys).collect():
        groups[tuple(values)].append(unquote(path))
    return sorted((tuple(sorted(paths)), *values) for values, paths in groups.items())


def csv_scans(spark: SparkSession, paths: Sequence[str]) -> list[Scan]:
    """Group CSV files by header, because Spark applies the first file's header to every file in a scan.

    Multiline parsing makes a file non-splittable, so it is enabled only for files with a
    line break inside a quoted field.
    """
    line = col("line")
    has_open_quote = line.contains('"') & line.rlike(
        r'\A(?:"(?:[^"]++|"")*+"[^,]*+,|(?!")[^,]*+,)*+"(?:[^"]++|"")*+\z'
    )
    groups = _group_files(
        _read_lines(spark, paths),
        has_open_quote,
        md5("first_line"),
        array_contains("traits", True),
    )
    return [Scan("csv", group, multiline) for group, _, multiline in groups]


def json_scans(spark: SparkSession, paths: Sequence[str]) -> list[Scan]:
    """Plan separate scans for JSON documents and JSON Lines files.

    A document starts with an array, or with an object that is not closed on the first line. In the latter
    case, a complete unindented object on any line marks the file as JSON Lines with a malformed first line.
    An array often fills its file with one long line, so arrays are detected from the text before the first ``}``.
    """
    line = col("line")
    first_line = col("first_line")
    is_record = line.startswith("{") & rtrim(line).endswith("}")
    spans_lines = first_line.rlike(r"(?s)\A\s*\{(?!.*\}\s*\z)") & ~array_contains(
        "traits", True
    )
    first_splits_df = _read_lines(spark, paths, "}").filter(
        col("file_block_start") == 0
    )
    json_paths, jsonl_paths = [], []
    for group, is_array in _group_files(
        first_splits_df, lit(False), first_line.rlike(r"\A\s*\[")
    ):
        subgroups = (
            [(group, True)]
            if is_array
            else _group_files(_read_lines(spark, group), is_record, spans_lines)
        )
        for subgroup, is_document in subgroups:
            (json_paths if is_document else jsonl_paths).extend(subgroup)
    scans = [
        Scan("json", tuple(sorted(json_paths)), multiline=True),
        Scan("jsonl", tuple(sorted(jsonl_paths))),
    ]
    return [scan for scan in scans if scan.paths]
