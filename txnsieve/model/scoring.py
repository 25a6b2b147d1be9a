"""Train an anomaly model on clean rows and convert raw scores to a 0-100 score and an anomaly flag."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    rint,
)

from txnsieve.functions.columns import existing_columns
from txnsieve.model.features import (
    FEATURE_INPUTS,
    FEATURES_COLUMN,
    Statistics,
    with_features,
    fit_scaler,
    compute_amount_statistics,
    standardize,
)
from txnsieve.model.forest import (
    Forest,
    ForestSettings,
    fit_isolation_forest,
    compute_isolation_scores,
    sampling_prefilter,
)
from txnsieve.operators.quantiles import exact_quantiles
from txnsieve.workspace import materialize

# Output columns of a scored table. Columns that the source cannot supply are omitted.
SCORED_COLUMNS = (
    "transaction_id",
    "amount",
    "anomaly_score",
    "is_anomaly",
    "geo_flag",
    "transaction_hour",
    "amount_bucket",
    "txn_velocity",
    "product_code",
    "year",
    "month",
    "day",
    "region",
)
# Clean columns read in training, columns passed through to the scored table, and their union.
MODEL_INPUTS = (
    "transaction_id",
    *sorted({name for inputs in FEATURE_INPUTS.values() for name in inputs}),
)
PASSTHROUGH_COLUMNS = tuple(
    name for name in SCORED_COLUMNS if name not in ("anomaly_score", "is_anomaly")
)
SCORING_INPUTS = tuple(dict.fromkeys(PASSTHROUGH_COLUMNS + MODEL_INPUTS))

_SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class ScoreScale:
    """The minimum and maximum raw training scores, and the anomaly threshold (``cut``)."""

    lowest: float
    cut: float
    highest: float

    def anomaly_score(self, raw_score: Column) -> Column:
        """Min-max scale the raw score to 0-100, rounding half to even. Return 0 if all training scores were equal."""
        if self.highest == self.lowest:
            return lit(0.0)
        scaled = least(
            greatest(
                (raw_score - self.lowest) / (self.highest - self.lowest), lit(0.0)
            ),
            lit(1.0),
        )
        return rint(scaled * 10_000) / 100

    def flag(self, raw_score: Column) -> Column:
        """Return 1 for scores strictly above the threshold, so all rows tied at the threshold stay unflagged."""
        return (raw_score > self.cut).cast("int")


def threshold_quantile(contamination: float) -> Fraction:
    """Return the raw score quantile that flags a ``contamination`` fraction of the rows."""
    return 1 - Fraction(str(contamination))


def compute_score_scales(
    scored_df: DataFrame, columns: Sequence[str], settings: ForestSettings
) -> list[ScoreScale]:
    """Compute the scale of each materialized raw score column. An approximate threshold saves a pass or two."""
    quantile = threshold_quantile(settings.contamination)
    if settings.approximate_cut:
        column_bounds = scored_df.agg(
            *(
                array(
                    F.min(c),
                    percentile_approx(c, float(quantile), _SKETCH_ACCURACY),
                    F.max(c),
                )
                for c in columns
            )
        ).first()
    else:
        column_bounds = exact_quantiles(
            scored_df, columns, [Fraction(0), quantile, Fraction(1)]
        ).values()
    return [ScoreScale(*bounds) for bounds in column_bounds]


def flag_anomalies(scored_df: DataFrame, scale: ScoreScale) -> DataFrame:
    """Add ``anomaly_score`` and ``is_anomaly``. The flag is based on the unrounded ``raw_score``."""
    raw_score = col("raw_score")
    return scored_df.withColumns(
        {
            "anomaly_score": scale.anomaly_score(raw_score),
            "is_anomaly": scale.flag(raw_score),
        }
    )


@dataclass(frozen=True)
class TrainingSet:
    """Clean rows with standardized ``features``, and the statistics used to compute them."""

    rows: DataFrame
    amounts: Statistics
    scaler: Statistics

    @classmethod
    def prepare(cls, clean_df: DataFrame) -> "TrainingSet":
        """Compute and standardize features. The input is scanned several times, so it should be materialized."""
        amount_stats = compute_amount_statistics(clean_df)
        features_df = with_features(clean_df, amount_stats)
        scaler = fit_scaler(features_df)
        return cls(standardize(features_df, scaler), amount_stats, scaler)

    @property
    def row_count(self) -> int:
        """The number of training rows."""
        return next(iter(self.scaler.values())).count

    def grow(self, settings: ForestSettings, first_tree: int = 0) -> Forest:
        """Fit an isolation forest, building only the trees from index ``first_tree`` onward."""
        nodes = fit_isolation_forest(self.rows, self.row_count, settings, first_tree)
        return Forest.from_nodes(nodes, list(self.scaler))

    def grow_several(self, variants: Sequence[ForestSettings]) -> list[Forest]:
        """Fit the same forest as :meth:`grow` for each variant, sampling rows for all of them in one pass."""
        candidates_df = self.rows.filter(
            reduce(
                or_,
                (sampling_prefilter(self.row_count, settings) for settings in variants),
            )
        )
        subset = replace(
            self,
            rows=materialize(
                candidates_df.select("transaction_id", FEATURES_COLUMN), "candidates"
            ),
        )
        return [subset.grow(settings) for settings in variants]


@dataclass(frozen=True)
class AnomalyModel:
    """The fitted feature statistics, forest and score scale. Baselines are not included."""

    amounts: Statistics
    scaler: Statistics
    forest: Forest
    scale: ScoreScale

    def score(self, clean_df: DataFrame) -> DataFrame:
        """Score new clean rows independently of each other, using the training statistics."""
        features_df = standardize(
            with_features(clean_df, self.amounts, self.forest.features), self.scaler
        )
        return flag_anomalies(
            compute_isolation_scores(features_df, self.forest), self.scale
        )


@dataclass(frozen=True)
class ScoringResult:
    """A model and its training rows with ``mean_path``, ``raw_score``, ``anomaly_score`` and ``is_anomaly``."""

    rows: DataFrame
    model: AnomalyModel


def run_scoring(
    clean_df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    keep: Sequence[str] | None = None,
) -> ScoringResult:
    """Fit an unsupervised model on a clean table and score the same rows.

    Raw scores are materialized because computing the threshold takes additional passes. ``keep`` lists
    the clean columns to store with them and defaults to all columns.
    """
    training = TrainingSet.prepare(clean_df)
    forest = training.grow(settings)
    features_df = (
        training.rows if keep is None else training.rows.select(*keep, FEATURES_COLUMN)
    )
    scored_df = materialize(compute_isolation_scores(features_df, forest), "scores")
    (scale,) = compute_score_scales(scored_df, ["raw_score"], settings)
    return ScoringResult(
        flag_anomalies(scored_df, scale),
        AnomalyModel(training.amounts, training.scaler, forest, scale),
    )


def select_scored_columns(scored_df: DataFrame) -> DataFrame:
    """Select the published output columns."""
    return scored_df.select(*existing_columns(scored_df, SCORED_COLUMNS))
