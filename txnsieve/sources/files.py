"""List files and read or write small metadata files on any Hadoop-compatible file system."""

import json
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Matches the output of Hadoop's FileStatus.toString().
_FILE_STATUS_PATTERN = re.compile(
    r"\{path=(.*?); isDirectory=(true|false)"
    r"(?:; length=(\d+); replication=\d+; blocksize=\d+)?; modification_time=(\d+)",
    re.DOTALL,
)


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or folder in a directory listing."""

    path: str
    name: str
    is_folder: bool
    size: int
    modified: int

    @property
    def version(self) -> str:
        """A version string built from size and modification time, used to detect replaced files."""
        return f"{self.size}@{self.modified}"


def join(folder: str, *names: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def basename(path: str) -> str:
    """Return the last segment of ``path``."""
    return str(path).rstrip("/").rsplit("/", 1)[-1]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _entry(status) -> FileEntry:
    path = status.getPath().toString()
    is_folder = status.isDirectory()
    return FileEntry(
        path,
        basename(path),
        is_folder,
        0 if is_folder else status.getLen(),
        status.getModificationTime(),
    )


def _parse_statuses(spark: SparkSession, statuses) -> list[FileEntry]:
    """Parse a FileStatus array in one JVM call, falling back to per-entry calls if its string format differs."""
    matches = _FILE_STATUS_PATTERN.findall(
        spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(statuses)
    )
    if len(matches) != len(statuses):
        return list(map(_entry, statuses))
    return [
        FileEntry(
            path, basename(path), is_folder == "true", int(size or 0), int(modified)
        )
        for path, is_folder, size, modified in matches
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def contains(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether ``path`` is ``folder`` or a descendant of it, comparing fully qualified paths."""
    return join(qualify_path(spark, path), "").startswith(
        join(qualify_path(spark, folder), "")
    )


def get_entry(spark: SparkSession, path: str) -> FileEntry:
    """Return the metadata of an existing file or folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return _entry(fs.getFileStatus(hadoop_path))


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a folder's non-hidden direct children, sorted by name. For a file, list the file itself."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = _parse_statuses(spark, fs.listStatus(hadoop_path))
    return sorted(
        (entry for entry in entries if not entry.name.startswith(("_", "."))),
        key=lambda e: e.name,
    )


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode("utf-8"))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8", errors="replace")
    finally:
        stream.close()


def write_document(spark: SparkSession, path: str, document: dict) -> None:
    """Write a JSON object on a single line, so that ``spark.read.json`` can load it too."""
    write_text(spark, path, json.dumps(document) + "\n")


def read_document(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON object, or return None if it is missing, invalidated or partially written."""
    try:
        return json.loads(read_text(spark, path) or "") or None
    except json.JSONDecodeError:
        return None


def invalidate_document(spark: SparkSession, path: str) -> None:
    """Mark a metadata file as stale while the data it describes is being replaced."""
    if exists(spark, path):
        write_document(spark, path, {})
