"""Command line: clean payment transactions, score them for anomalies and report on them."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from txnsieve.errors import SettingError, TxnSieveError
from txnsieve.model import diagnostics
from txnsieve.model.forest import ForestSettings
from txnsieve.model.scoring import run_scoring
from txnsieve.operators import dashboard, reports
from txnsieve.operators.validation import validate_dataset
from txnsieve.plans.cleaning import clean_source, quarantine_source
from txnsieve.plans.end_to_end import process_upload
from txnsieve.plans.merging import merge_upload
from txnsieve.plans.scoring import (
    apply_model,
    read_for_scoring,
    score_clean_table,
    train_model,
)
from txnsieve.plans.uploads import (
    clean_uploads_separately,
    read_upload_manifests,
    read_upload_summaries,
    score_uploads_separately,
)
from txnsieve.session import build_session, tune_shuffle_partitions
from txnsieve.sources import files
from txnsieve.sources.catalog import DEFAULT_DATABASE, register_tables
from txnsieve.sources.landing import read_source
from txnsieve.sources.outputs import OutputFolder, read_results
from txnsieve.sources.tables import read_table
from txnsieve.streaming.arrivals import watch_folder
from txnsieve.streaming.landing import ingest_landing_folder
from txnsieve.streaming.reports import follow_daily_volume, follow_fraud_merchants
from txnsieve.streaming.tables import dedupe_arrivals, ingest_arrivals, score_arrivals
from txnsieve.uploads.discovery import read_uploads_from_folder
from txnsieve.workspace import scratch_scope

CLEAN_REPORTS = {
    "daily_volume": reports.daily_volume,
    "fraud_merchants": reports.fraud_merchants,
    "peak_hours": reports.peak_hours,
    "settlement_report": reports.settlement_report,
    "rule_vs_labels": reports.rule_vs_labels,
    "amount_quantiles": reports.approx_amount_quantiles,
}
SCORED_REPORTS = {
    "score_histogram": dashboard.score_histogram,
    "anomalies_by_product": dashboard.anomalies_by_product,
    "anomalies_by_region": dashboard.anomalies_by_region,
    "score_kpis": dashboard.score_kpis,
    "top_fraud_transactions": dashboard.top_fraud_transactions,
    "amount_vs_score": dashboard.amount_vs_score,
    "scatter_sample": dashboard.scatter_sample,
    "dashboard_slices": dashboard.dashboard_slices,
}
STREAMING_JOBS = {
    "current": dedupe_arrivals,
    "daily_volume": follow_daily_volume,
    "fraud_merchants": follow_fraud_merchants,
}
LABEL_DIAGNOSTICS = {
    "flags_vs_labels": diagnostics.flags_vs_labels,
    "contamination_sweep": diagnostics.contamination_sweep,
}
FOREST_DIAGNOSTICS = {
    "forest_convergence": diagnostics.forest_convergence,
    "seed_stability": diagnostics.seed_stability,
}

ARGUMENTS = {
    "source": {"help": "a CSV, JSON or Parquet file, or a folder of them"},
    "output": {"help": "the folder that holds the tables and side files"},
    "cleaned": {"help": "the output folder of a cleaning run"},
    "model": {"help": "the folder of a saved model"},
    "name": {"choices": [*CLEAN_REPORTS, *SCORED_REPORTS]},
    "table": {"choices": [*STREAMING_JOBS, "scored"]},
    "check": {"choices": [*LABEL_DIAGNOSTICS, *FOREST_DIAGNOSTICS, "feature_profile"]},
    "statement": {"help": "SQL over clean_transactions, scored and top_anomalies"},
    "--overrides": {"help": 'roles as JSON, for example {"amount": "gross"}'},
    "--database": {
        "default": DEFAULT_DATABASE,
        "help": "where the tables are registered",
    },
    "--schema": {
        "required": True,
        "help": "the files' columns, for example 'id bigint, amount double'",
    },
    "--format": {
        "choices": ["parquet", "csv", "json"],
        "help": "take only files of this format",
    },
    "--trees": {"type": int, "default": ForestSettings.n_trees},
    "--seed": {"type": int, "default": ForestSettings.seed},
    "--contamination": {
        "type": float,
        "default": ForestSettings.contamination,
        "help": "the share of rows to flag",
    },
    "--keep-other-partitions": {
        "action": "store_true",
        "help": "replace only the partitions that this run fills",
    },
    "--model": {"help": "the folder of the saved model that scores arrivals"},
    "--label": {
        "default": reports.LABEL,
        "help": "the column that is 1 for fraud and 0 for good rows",
    },
    "--buckets": {"nargs": "+", "help": "keep only these amount buckets"},
    "--regions": {"nargs": "+", "help": "read only these regions"},
    "--days": {
        "nargs": 2,
        "type": int,
        "metavar": ("FIRST", "LAST"),
        "help": "keep only these days of the month",
    },
    "--save": {
        "help": "write the whole result as Parquet to this new folder instead of showing its start"
    },
}
FOREST_ARGUMENTS = ("--trees", "--seed", "--contamination")
MAX_DISPLAY_ROWS = 200


def _build_forest_settings(args: argparse.Namespace) -> ForestSettings:
    return ForestSettings(
        n_trees=args.trees, seed=args.seed, contamination=args.contamination
    )


def _print_json(result) -> None:
    print(json.dumps(asdict(result), indent=2))


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report whether a source can be cleaned, and fail if it cannot."""
    validation_result = validate_dataset(
        read_source(spark, args.source).rows, args.overrides
    )
    _write_or_show(validation_result.report(spark))
    validation_result.require()


def clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a source and overwrite the clean table with the result."""
    _print_json(clean_source(spark, args.source, args.output, args.overrides))


def clean_each(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean every CSV, JSON and Parquet file under a folder, inferring the schema and column roles per file."""
    clean_uploads_separately(read_uploads_from_folder(spark, args.source), args.output)
    _write_or_show(read_upload_manifests(spark, args.output).groupBy("status").count())


def score_each(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score every file processed by clean-each, fitting a separate forest per file."""
    score_uploads_separately(
        spark, args.cleaned, args.output, _build_forest_settings(args)
    )
    _write_or_show(read_upload_summaries(spark, args.output))


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the rows rejected during cleaning, with their rejection reasons."""
    _write_or_show(
        quarantine_source(spark, args.source, args.output, args.overrides)
        .groupBy("reason")
        .count()
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a source into the clean table."""
    _write_or_show(
        merge_upload(spark, args.source, args.output, args.overrides)
        .groupBy("change_type")
        .count()
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the clean table with the files that have landed since the last run."""
    stream = watch_folder(spark, args.source, args.schema, args.format)
    ingest_arrivals(
        stream,
        args.output,
        args.overrides,
        args.database,
        source_name=files.basename(args.source),
    )


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Like ingest, but for many small files that may be corrupt or overwritten in place."""
    ingest_landing_folder(
        spark, args.source, args.schema, args.output, args.overrides, args.database
    )


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the selected table or report with the files that have landed since the last run."""
    stream = watch_folder(spark, args.source, args.schema, args.format)
    if args.table in STREAMING_JOBS:
        STREAMING_JOBS[args.table](stream, args.output, args.overrides)
    elif args.model:
        score_arrivals(stream, args.model, args.output, args.overrides)
    else:
        raise SettingError("scoring arrivals needs --model")


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a clean table and publish the scores, review list, summary and alert."""
    _print_json(
        score_clean_table(
            spark,
            args.cleaned,
            args.output,
            _build_forest_settings(args),
            args.keep_other_partitions,
        )
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model to a clean table and save it."""
    train_model(
        read_for_scoring(spark, args.cleaned)[0],
        args.model,
        _build_forest_settings(args),
    )


def apply(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a raw source with a saved model and publish the results."""
    _print_json(
        apply_model(spark, args.source, args.model, args.output, args.overrides)
    )


def diagnose(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit forests to a clean table and evaluate the quality and stability of their anomaly flags."""
    clean_df, _ = read_for_scoring(
        spark, args.cleaned, args.label if args.check in LABEL_DIAGNOSTICS else None
    )
    if args.check in FOREST_DIAGNOSTICS:
        diagnostics_df = FOREST_DIAGNOSTICS[args.check](
            clean_df, settings=_build_forest_settings(args)
        )
    elif args.check in LABEL_DIAGNOSTICS:
        diagnostics_df = LABEL_DIAGNOSTICS[args.check](
            run_scoring(clean_df, _build_forest_settings(args)).rows, label=args.label
        )
    else:
        diagnostics_df = diagnostics.anomaly_feature_profile(
            run_scoring(clean_df, _build_forest_settings(args))
        )
    _write_or_show(diagnostics_df, args.save)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, clean, catalogue and score a source; safe to restart."""
    _print_json(
        process_upload(
            spark,
            args.source,
            args.output,
            args.overrides,
            args.database,
            forest=_build_forest_settings(args),
        )
    )


def results(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the summary and a preview of the anomalies from a completed run."""
    summary, preview_df = read_results(spark, args.output)
    _print_json(summary)
    _write_or_show(preview_df)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute a report or dashboard table from the stored tables."""
    folder = OutputFolder(args.output)
    source_df = read_table(
        spark, folder.clean if args.name in CLEAN_REPORTS else folder.scored
    )
    filtered_df = dashboard.dashboard_filter(
        source_df, args.buckets, args.regions, args.days
    )
    _write_or_show(
        {**CLEAN_REPORTS, **SCORED_REPORTS}[args.name](filtered_df), args.save
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the stored tables and run an SQL statement over them."""
    register_tables(spark, args.output, args.database)
    spark.catalog.setCurrentDatabase(args.database)
    _write_or_show(spark.sql(args.statement), args.save)


COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], None], tuple[str, ...]] = {
    run: ("source", "output", "--overrides", "--database", *FOREST_ARGUMENTS),
    validate: ("source", "--overrides"),
    clean: ("source", "output", "--overrides"),
    clean_each: ("source", "output"),
    score_each: ("cleaned", "output", *FOREST_ARGUMENTS),
    quarantine: ("source", "output", "--overrides"),
    merge: ("source", "output", "--overrides"),
    ingest: ("source", "output", "--schema", "--format", "--overrides", "--database"),
    watch: ("source", "output", "--schema", "--overrides", "--database"),
    follow: (
        "source",
        "output",
        "table",
        "--schema",
        "--format",
        "--overrides",
        "--model",
    ),
    score: ("cleaned", "output", "--keep-other-partitions", *FOREST_ARGUMENTS),
    train: ("cleaned", "model", *FOREST_ARGUMENTS),
    apply: ("source", "model", "output", "--overrides"),
    diagnose: ("cleaned", "check", "--label", "--save", *FOREST_ARGUMENTS),
    results: ("output",),
    report: ("output", "name", "--buckets", "--regions", "--days", "--save"),
    sql: ("output", "statement", "--database", "--save"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="txnsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in COMMANDS.items():
        command_name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arguments:
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("txnsieve").setLevel(logging.INFO)
    spark = build_session()
    tune_shuffle_partitions(
        spark,
        [
            path
            for name in ("source", "cleaned", "output")
            if (path := getattr(args, name, None))
        ],
    )
    try:
        with scratch_scope(spark):
            args.command(spark, args)
    except (TxnSieveError, AnalysisException) as error:
        print(f"error: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 1
    return 0
