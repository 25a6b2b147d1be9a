"""Materialize intermediate tables in the cluster's shared folder.

A result that several actions read is written once as Parquet. Unlike a cache it survives the
loss of any executor, and each later pass reads only the columns it needs.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from txnsieve.errors import SettingError
from txnsieve.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise SettingError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="txnsieve-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(f"file:{temp_folder}")
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the active scratch scope, or else under the shared folder."""
    return files.join(
        _scope_folder.get() or get_shared_folder(spark), f"{prefix}_{uuid.uuid4().hex}"
    )


def _store(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Its shuffle files are never reused, so they are cleaned up eagerly."""
    spark = df.sparkSession
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        df.write.parquet(folder)
    finally:
        if previous_cleanup != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_cleanup)
    return spark.read.schema(df.schema).parquet(files.escape_glob(folder))


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once and return a scan of the stored result."""
    return _store(df, new_folder_path(df.sparkSession, prefix))


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``step`` and delete any intermediate tables it created."""
    folder = new_folder_path(spark, prefix)
    with scratch_scope(spark):
        return _store(step(), folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write tables materialized inside the block to a scratch folder that is deleted on exit.

    Jobs use this around work whose results they publish elsewhere. A DataFrame built inside the
    block must not be used after it exits.
    """
    folder = new_folder_path(spark, "job")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs.delete(hadoop_path, True)
