"""Tables kept up to date from a stream of raw files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lpad, struct

from txnsieve.functions.columns import column, existing_columns
from txnsieve.model.scoring import select_scored_columns
from txnsieve.model.store import load_model
from txnsieve.operators.dashboard import FLAGGED_TABLE_COLUMNS
from txnsieve.operators.etl import CleanSettings, place_rows
from txnsieve.operators.roles import Overrides
from txnsieve.plans.journal import DELIVERIES, Journal
from txnsieve.plans.merging import rebuild_clean_table
from txnsieve.sources.catalog import DEFAULT_DATABASE, register_tables
from txnsieve.sources.formats import format_of
from txnsieve.sources.outputs import OutputFolder
from txnsieve.sources.tables import PARTITION_COLUMNS, replace_rows, write_table
from txnsieve.streaming.arrivals import Arrivals, merge_arrivals
from txnsieve.workspace import materialize

PARTITION_INDEX = "filed_under"


def ingest_arrivals(
    stream: Arrivals,
    output: str,
    overrides: Overrides = None,
    database: str = DEFAULT_DATABASE,
    settings: CleanSettings = CleanSettings(),
    source_name: str = "landing",
) -> None:
    """Refresh the clean table, its manifest and its catalog entry to match a batch run over all input so far."""

    def update(journal: Journal, _: int) -> None:
        formats = (
            ",".join(sorted(set(map(format_of, journal.files_taken())))) or "stream"
        )
        rebuild_clean_table(
            journal, source_name, formats, OutputFolder(output), settings
        )

    journal = merge_arrivals(stream, output, overrides)
    journal.publish("clean", update, settings)
    register_tables(journal.spark, output, database)


def dedupe_arrivals(stream: Arrivals, output: str, overrides: Overrides = None) -> None:
    """Maintain a deduplicated table with the best raw record for each id and its ``deliveries`` count.

    The table is partitioned by day, and a refresh rewrites only the affected partitions.
    """
    table_path = OutputFolder(output).current

    def to_output_rows(deduped_df: DataFrame) -> DataFrame:
        raw_record = struct(
            *(
                column(name).alias(raw_name)
                for name, raw_name in zip(deduped_df.columns, stream.schema.names)
            )
        )
        partition_date = concat_ws(
            "-",
            "year",
            *(lpad(col(part).cast("string"), 2, "0") for part in ("month", "day"))
        )
        return place_rows(deduped_df.withColumn("_delivered", raw_record)).select(
            "_delivered.*",
            col(DELIVERIES).alias("deliveries"),
            partition_date.alias(PARTITION_INDEX),
        )

    def update(journal: Journal, since: int) -> None:
        added_df = to_output_rows(journal.added(since))
        key_column = journal.roles.columns["transaction_id"]
        if since:
            replace_rows(
                table_path,
                to_output_rows(journal.replaced(since)),
                added_df,
                key_column,
                [PARTITION_INDEX],
            )
        else:
            write_table(added_df, table_path, [PARTITION_INDEX])

    merge_arrivals(stream, output, overrides).publish("current", update)


def score_arrivals(
    stream: Arrivals, model_path: str, output: str, overrides: Overrides = None
) -> None:
    """Score new records with a saved model, maintaining a scored table and one alert per flagged id.

    Only newly arrived ids are rescored, unless the model has been replaced. An id whose new best record
    is invalid is removed from both tables, and one that is no longer flagged has its alert removed.
    """
    folder = OutputFolder(output)
    journal = merge_arrivals(stream, output, overrides)
    saved_model = load_model(journal.spark, model_path)

    def update(journal: Journal, since: int) -> None:
        scored_df = materialize(
            select_scored_columns(saved_model.score_kept(journal.added(since))),
            "scores",
        )
        alerts_df = scored_df.filter(col("is_anomaly") == 1).select(
            *existing_columns(scored_df, FLAGGED_TABLE_COLUMNS), *PARTITION_COLUMNS
        )
        for table_path, df in {
            folder.scored: scored_df,
            folder.alerts: alerts_df,
        }.items():
            if since:
                replace_rows(
                    table_path,
                    place_rows(journal.replaced(since)),
                    df,
                    "transaction_id",
                    PARTITION_COLUMNS,
                )
            else:
                write_table(df, table_path, PARTITION_COLUMNS)

    journal.publish(
        "scored", update, (saved_model.model.scaler, saved_model.model.scale)
    )
