"""Deduplicate incrementally across batches without shuffling previously ingested rows.

Rows can arrive arbitrarily late and supersede earlier ones, so no watermark could bound a state
store. Instead, the deduplicated row for each id is stored in Parquet, in numbered batches of two
parts: the versions the batch ``added`` and the earlier versions they ``replaced``. Batch size is
proportional to its input, and each batch tells outputs exactly which rows to insert and retract.

Every few batches the current rows are compacted into a snapshot, and earlier batches are never
read again. Ties between duplicates are broken on raw values, so the journal contains unmasked card
numbers and needs the same protection as the landing folder.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, lit
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from txnsieve.functions.columns import get_column_type
from txnsieve.operators.cleaning import dedupe_transactions
from txnsieve.operators.joins import broadcast_if_small, null_safe_join
from txnsieve.operators.roles import Roles, canonical_names, normalize_columns
from txnsieve.session import tune_shuffle_partitions
from txnsieve.sources import files
from txnsieve.sources.schemas import conform_strict
from txnsieve.workspace import materialize, scratch_scope

# Running count of raw rows received for an id, including exact duplicates.
DELIVERIES = "_deliveries"
BATCHES_PER_SNAPSHOT = 8

_ID = "transaction_id"
_VERSION = "_added_in"


@dataclass(frozen=True)
class _BatchCommit:
    """Journal state after a batch. Outputs at batch ``follows_from`` or later can be updated incrementally."""

    schema: dict
    snapshot: int = 1
    follows_from: int = 1
    deliveries: int = 0
    holds_only_files: bool = True
    files: Mapping[str, str] = field(default_factory=dict)


class Journal:
    """Deduplicated raw rows of one source, with canonical column names. ``last_batch`` is 0 until the first commit."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, roles: Roles
    ):
        self.spark = spark
        self.folder = folder
        self.roles = roles
        batch_ids = sorted(
            int(entry.name)
            for entry in files.list_entries(spark, files.join(folder, "receipts"))
        )
        commits = (
            (batch_id, commit)
            for batch_id in reversed(batch_ids)
            if (commit := self._receipt(batch_id))
        )
        self.last_batch, self._state = next(
            commits, (0, _BatchCommit(schema.jsonValue()))
        )

    @classmethod
    def start(
        cls, spark: SparkSession, folder: str, schema: StructType, roles: Roles
    ) -> "Journal":
        """Create a journal. The source's columns and roles cannot change afterwards."""
        metadata = {
            "schema": schema.jsonValue(),
            "columns": roles.require().columns,
            "methods": roles.methods,
        }
        files.write_document(spark, files.join(folder, "source.json"), metadata)
        return cls(spark, folder, schema, roles)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Journal | None":
        """Open the journal in ``folder``, or return None if there is none."""
        metadata = files.read_document(spark, files.join(folder, "source.json"))
        if metadata is None:
            return None
        return cls(
            spark,
            folder,
            StructType.fromJson(metadata["schema"]),
            Roles(metadata["columns"], metadata["methods"]),
        )

    @property
    def schema(self) -> StructType:
        """The source schema, with the data types currently used for storage."""
        return StructType.fromJson(self._state.schema)

    @property
    def deliveries(self) -> int:
        """The number of committed appends."""
        return self._state.deliveries

    @property
    def holds_only_files(self) -> bool:
        """Whether all rows came from the files in :meth:`files_taken`."""
        return self._state.holds_only_files

    def files_taken(self) -> dict[str, str]:
        """Return the version of each ingested file recorded by :meth:`append`, keyed by file name."""
        return {
            name: version
            for batch_id in self._after(0)
            for name, version in self._receipt(batch_id).files.items()
        }

    def append(
        self,
        raw_df: DataFrame,
        file_versions: Mapping[str, str] | None = None,
        overwrite: bool = False,
    ) -> None:
        """Deduplicate new raw rows against the current rows as the next batch, or replace them if ``overwrite``.

        The batch is visible only once its commit record is written, so an interrupted batch is simply rewritten.
        """
        batch_id = self.last_batch + 1
        incoming_df = normalize_columns(raw_df, self.roles)
        state = self._state
        candidates_df = incoming_df.withColumn(DELIVERIES, lit(1).cast("bigint"))
        tune_shuffle_partitions(self.spark, [self.folder])
        with scratch_scope(self.spark):
            if overwrite or not self.last_batch:
                state = replace(state, snapshot=batch_id, follows_from=batch_id)
            else:
                self._write("replaced", batch_id, self._holders(incoming_df))
                candidates_df = candidates_df.unionByName(
                    self._read("replaced", [batch_id]).drop(_VERSION)
                )
            counts_df = candidates_df.groupBy(_ID).agg(
                F.sum(DELIVERIES).alias(DELIVERIES)
            )
            duplicate_counts_df = materialize(
                counts_df.filter(col(DELIVERIES) > 1), "repeated"
            )
            deduped_df = null_safe_join(
                dedupe_transactions(candidates_df.drop(DELIVERIES)),
                broadcast_if_small(duplicate_counts_df),
                [_ID],
                "left",
            )
            self._write(
                "added",
                batch_id,
                deduped_df.fillna({DELIVERIES: 1}).withColumn(_VERSION, lit(batch_id)),
            )
        state = replace(
            state,
            files=file_versions or {},
            holds_only_files=state.holds_only_files and bool(file_versions),
        )
        self._commit(replace(state, deliveries=state.deliveries + 1))

    def fold(self, schema: StructType | None = None) -> None:
        """Compact the current rows into a snapshot, optionally widening types to ``schema``. Casts must be lossless."""
        batch_id = self.last_batch + 1
        schema = schema or self.schema
        self._write(
            "added",
            batch_id,
            conform_strict(self._kept(0), self._stored_schema(schema)),
        )
        snapshot_state = replace(
            self._state,
            snapshot=batch_id,
            follows_from=batch_id - 1,
            files=self.files_taken(),
        )
        self._commit(replace(snapshot_state, schema=schema.jsonValue()))

    def added(self, since: int = 0) -> DataFrame:
        """Return the current rows added after batch ``since`` (all by default), with their ``DELIVERIES`` counts."""
        return self._kept(since).drop(_VERSION)

    def replaced(self, since: int) -> DataFrame:
        """Return the rows that were current as of batch ``since`` and are now superseded."""
        return (
            self._read("replaced", self._after(since or 1))
            .filter(col(_VERSION) <= since)
            .drop(_VERSION)
        )

    def published_batch(self, output_name: str) -> int:
        """Return the last batch successfully published to the named output."""
        return self._progress(output_name).get("batch", 0)

    def publish(
        self,
        output_name: str,
        update: Callable[["Journal", int], None],
        config: object = None,
    ) -> None:
        """Call ``update(journal, since)`` if the named output is stale; ``since`` is its last published batch.

        When ``since`` is 0, the callback must do a full rebuild. This happens on the first publish,
        after an interrupted update, when the settings or model in ``config`` change, and when the
        pending changes have been compacted. Several outputs can consume one journal.
        """
        progress = self._progress(output_name)
        marker_path = self._marker(output_name)
        state = self._state
        can_resume = not progress.get("updating") and progress.get("made_with") == repr(
            config
        )
        since = (
            progress["batch"]
            if can_resume and progress["batch"] >= state.follows_from
            else 0
        )
        if not self._after(since):
            return
        files.write_document(self.spark, marker_path, {**progress, "updating": True})
        with scratch_scope(self.spark):
            update(self, since)
        files.write_document(
            self.spark,
            marker_path,
            {"batch": self.last_batch, "made_with": repr(config)},
        )
        if self.last_batch - state.snapshot >= BATCHES_PER_SNAPSHOT:
            self.fold()

    def _kept(self, since: int) -> DataFrame:
        batch_ids = self._after(since)
        df = self._read("added", batch_ids)
        if len(batch_ids) > 1:
            superseded_df = broadcast_if_small(
                self._read("replaced", batch_ids[1:]).select(_ID, _VERSION)
            )
            df = null_safe_join(df, superseded_df, [_ID, _VERSION], "left_anti")
        return df

    def _holders(self, incoming_df: DataFrame) -> DataFrame:
        """Return the current rows for the incoming ids.

        History is searched by id only, filtered to the incoming id range so that Parquet
        statistics skip most of the data. Full rows are read only from batches with a match.
        """
        ids_df = materialize(incoming_df.select(_ID).distinct(), "ids")
        history_df = self._read("added", self._after(0))
        if isinstance(get_column_type(ids_df, _ID), (IntegralType, StringType)):
            history_df = history_df.filter(
                col(_ID).isNull()
                | col(_ID).between(*ids_df.agg(F.min(_ID), F.max(_ID)).first())
            )
        matches_df = null_safe_join(
            history_df.select(_ID, _VERSION),
            broadcast_if_small(ids_df),
            [_ID],
            "left_semi",
        )
        latest_df = materialize(
            matches_df.groupBy(_ID).agg(F.max(_VERSION).alias(_VERSION)), "holders"
        )
        batch_ids = latest_df.agg(
            collect_set(greatest(_VERSION, lit(self._state.snapshot)))
        ).first()[0]
        candidates_df = self._read("added", batch_ids)
        return null_safe_join(
            candidates_df, broadcast_if_small(latest_df), [_ID, _VERSION], "left_semi"
        )

    def _receipt(self, batch_id: int) -> _BatchCommit | None:
        document = files.read_document(
            self.spark, self._batch_folder("receipts", batch_id)
        )
        return _BatchCommit(**document) if document else None

    def _commit(self, state: _BatchCommit) -> None:
        files.write_document(
            self.spark,
            self._batch_folder("receipts", self.last_batch + 1),
            asdict(state),
        )
        self.last_batch, self._state = self.last_batch + 1, state

    def _marker(self, output_name: str) -> str:
        return files.join(self.folder, "published", f"{output_name}.json")

    def _progress(self, output_name: str) -> dict:
        return files.read_document(self.spark, self._marker(output_name)) or {}

    def _after(self, batch_id: int) -> range:
        """Return the ids of batches with changes after ``batch_id``. For 0, the range starts at the snapshot."""
        return range(
            max(batch_id, self._state.snapshot) + bool(batch_id), self.last_batch + 1
        )

    def _batch_folder(self, table: str, batch_id: int) -> str:
        return files.join(self.folder, table, str(batch_id))

    def _write(self, table: str, batch_id: int, df: DataFrame) -> None:
        df.write.parquet(self._batch_folder(table, batch_id), mode="overwrite")

    def _stored_schema(self, schema: StructType) -> StructType:
        names = canonical_names(schema.names, self.roles)
        canonical_schema = StructType(
            [
                StructField(name, source_field.dataType)
                for name, source_field in zip(names, schema)
            ]
        )
        return canonical_schema.add(DELIVERIES, "long").add(_VERSION, "integer")

    def _read(self, table: str, batch_ids: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema(self.schema))
        return reader.parquet(
            *(
                files.escape_glob(self._batch_folder(table, batch_id))
                for batch_id in batch_ids
            )
        )
