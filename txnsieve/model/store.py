"""Save and load fitted models so that later uploads can be scored without retraining."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from txnsieve.errors import NoDataError
from txnsieve.model.features import FEATURE_INPUTS, Moments
from txnsieve.model.forest import Forest
from txnsieve.model.scoring import AnomalyModel, ScoreScale
from txnsieve.operators.baselines import (
    Baselines,
    add_baseline_features,
    extract_baselines,
)
from txnsieve.operators.cleaning import drop_incomplete
from txnsieve.operators.etl import CleanSettings, add_row_features
from txnsieve.operators.joins import GroupTable
from txnsieve.sources import files
from txnsieve.sources.tables import read_table, write_table

_STATISTICS_FILE = "statistics.json"
_NODES_FOLDER = "nodes"


@dataclass(frozen=True)
class SavedModel:
    """A model and its training baselines: hourly transaction counts and mean amounts per product."""

    model: AnomalyModel
    baselines: Baselines

    def score_kept(
        self, deduped_df: DataFrame, settings: CleanSettings = CleanSettings()
    ) -> DataFrame:
        """Clean and score deduplicated rows. Each row is processed independently."""
        clean_df = add_baseline_features(
            drop_incomplete(add_row_features(deduped_df, settings)), self.baselines
        )
        required_columns = {
            name
            for feature in self.model.forest.features
            for name in FEATURE_INPUTS[feature]
        }
        if missing_columns := sorted(required_columns - set(clean_df.columns)):
            raise NoDataError(
                f"the model needs {', '.join(missing_columns)}, which this source cannot supply"
            )
        return self.model.score(clean_df)


def save_model(model: AnomalyModel, training_df: DataFrame, model_dir: str) -> None:
    """Write the trees and training baselines as Parquet, then write the statistics file last."""
    spark = training_df.sparkSession
    files.invalidate_document(spark, files.join(model_dir, _STATISTICS_FILE))
    write_table(
        spark.createDataFrame(model.forest.to_nodes()).coalesce(1),
        files.join(model_dir, _NODES_FOLDER),
    )
    baselines = extract_baselines(training_df)
    for feature, baseline_df in baselines.items():
        write_table(baseline_df, files.join(model_dir, feature))
    statistics = {
        "amounts": {name: asdict(moments) for name, moments in model.amounts.items()},
        "scaler": {name: asdict(moments) for name, moments in model.scaler.items()},
        "scale": asdict(model.scale),
        "baseline_keys": {
            feature: baseline_df.columns[0]
            for feature, baseline_df in baselines.items()
        },
    }
    files.write_document(spark, files.join(model_dir, _STATISTICS_FILE), statistics)


def load_model(spark: SparkSession, model_dir: str) -> SavedModel:
    """Load the model and baselines written by :func:`save_model`."""
    statistics = files.read_document(spark, files.join(model_dir, _STATISTICS_FILE))
    if statistics is None:
        raise NoDataError(f"there is no complete model in {model_dir}")
    amount_stats = {
        name: Moments(**moments) for name, moments in statistics["amounts"].items()
    }
    scaler = {
        name: Moments(**moments) for name, moments in statistics["scaler"].items()
    }
    forest = Forest.from_nodes(
        read_table(spark, files.join(model_dir, _NODES_FOLDER)), list(scaler)
    )
    baselines = {
        feature: GroupTable.measure(
            read_table(spark, files.join(model_dir, feature)), [key]
        )
        for feature, key in statistics["baseline_keys"].items()
    }
    return SavedModel(
        AnomalyModel(amount_stats, scaler, forest, ScoreScale(**statistics["scale"])),
        baselines,
    )
