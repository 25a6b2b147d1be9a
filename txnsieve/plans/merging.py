"""Merge follow-up uploads, with new, late and corrected transactions, into a stored clean table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from txnsieve.errors import SettingError
from txnsieve.operators.audit import changed_rows
from txnsieve.operators.cleaning import drop_incomplete, parse_role_columns
from txnsieve.operators.etl import CleanSettings, clean_deduped_rows, add_row_features
from txnsieve.operators.reports import LABEL
from txnsieve.operators.roles import Overrides, infer_roles, parse_overrides
from txnsieve.plans.cleaning import publish_clean
from txnsieve.plans.journal import DELIVERIES, Journal
from txnsieve.sources import files
from txnsieve.sources.landing import Source, as_source
from txnsieve.sources.outputs import OutputFolder
from txnsieve.sources.schemas import conform_strict, widen_schema
from txnsieve.sources.tables import read_table, write_table
from txnsieve.workspace import scratch_scope

# A deduplicated row counts as updated when any of these columns changes.
WATCHED_COLUMNS = ("timestamp", "amount", "product_code", LABEL.lower())


def rebuild_clean_table(
    journal: Journal,
    source_name: str,
    source_format: str,
    folder: OutputFolder,
    settings: CleanSettings,
) -> None:
    """Publish the journal's current rows as the clean table.

    New data also changes the velocity and product mean of existing rows, so all rows are rewritten.
    They are not deduplicated again.
    """
    deduped_df = parse_role_columns(journal.added().drop(DELIVERIES))
    publish_clean(
        clean_deduped_rows(deduped_df, journal.roles, settings),
        source_name,
        source_format,
        folder,
    )


def _open_journal(
    source: Source, folder: OutputFolder, overrides: Overrides
) -> Journal:
    """Open or create the folder's journal. Raise SettingError if merging could lose or misinterpret rows."""
    spark = source.rows.sparkSession
    journal = Journal.open(spark, folder.state)
    if files.exists(spark, folder.stream_checkpoint) or (
        journal and journal.files_taken()
    ):
        raise SettingError(
            f"{folder.root} follows a stream; land the upload in the folder that it watches"
        )
    if journal is None:
        if files.exists(spark, folder.clean):
            raise SettingError(
                f"the clean table in {folder.root} was not built by merging; merge into a new folder"
            )
        return Journal.start(
            spark, folder.state, source.rows.schema, infer_roles(source.rows, overrides)
        )
    stored_roles = {role: name.lower() for role, name in journal.roles.columns.items()}
    if any(
        stored_roles.get(role) != name.lower()
        for role, name in parse_overrides(overrides).items()
    ):
        raise SettingError(
            f"the table in {folder.root} was started with other roles: {journal.roles.columns}"
        )
    return journal


def _changes_since(
    journal: Journal, batch_id: int, settings: CleanSettings
) -> DataFrame:
    """Diff the clean rows against their state at ``batch_id``, comparing only ids ingested since then."""
    old_df, new_df = (
        drop_incomplete(add_row_features(parse_role_columns(deduped_df), settings))
        for deduped_df in (journal.replaced(batch_id), journal.added(batch_id))
    )
    return changed_rows(
        old_df,
        new_df,
        [name for name in new_df.columns if name.lower() in WATCHED_COLUMNS],
    )


def merge_upload(
    spark: SparkSession,
    source: Source | str,
    output: str,
    overrides: Overrides = None,
    settings: CleanSettings = CleanSettings(),
) -> DataFrame:
    """Upsert an upload into the clean table and return the ids that changed.

    The first call creates the table and fixes its columns and roles; numeric types are widened as later
    uploads require. Rows dropped as invalid still take part in deduplication, so the deduplicated raw rows
    are stored too. The merge is idempotent: repeating it or retrying after a failure yields the same table.
    """
    folder = OutputFolder(output)
    with scratch_scope(spark):
        source = as_source(spark, source)
        journal = _open_journal(source, folder, overrides)
        published_batch_id = journal.published_batch("clean")
        schema = widen_schema(
            source.rows,
            journal.schema,
            lambda _, wider_type: isinstance(wider_type, NumericType),
        )
        conformed_df = conform_strict(source.rows, schema)
        if schema != journal.schema:
            journal.fold(schema)
        journal.append(conformed_df)

    def update_outputs(journal: Journal, _: int) -> None:
        write_table(
            _changes_since(journal, published_batch_id, settings), folder.changes
        )
        rebuild_clean_table(journal, source.name, source.format, folder, settings)

    journal.publish("clean", update_outputs, settings)
    return read_table(spark, folder.changes)
