"""Evaluation metrics and hyperparameter sensitivity diagnostics for the anomaly model."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from txnsieve.functions.columns import column
from txnsieve.functions.numeric import stable_mean
from txnsieve.model.features import FEATURES_COLUMN, feature_columns, with_features
from txnsieve.model.forest import ForestSettings, mean_path_lengths
from txnsieve.model.scoring import (
    ScoringResult,
    TrainingSet,
    threshold_quantile,
    compute_score_scales,
)
from txnsieve.operators.quantiles import exact_quantiles
from txnsieve.operators.reports import LABEL
from txnsieve.sources.literals import small_table
from txnsieve.workspace import materialize

SWEEP_PER_MILLE = (5, 10, 20, 50, 100)


def _aggregate_to_rows(
    df: DataFrame, records: Sequence[dict[str, Column]]
) -> DataFrame:
    """Compute several records of aggregates in one pass, and return one row for each."""
    structs = [
        struct(*(value.alias(name) for name, value in record.items()))
        for record in records
    ]
    return df.agg(array(*structs).alias("records")).select(inline("records"))


def flags_vs_labels(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """Compute the precision and recall of the flags and the exact ROC AUC of the scores on labelled rows.

    Scores have two decimals, so pairs are counted over at most 10,001 distinct scores.
    """
    is_fraud = column(label) == 1
    is_legitimate = column(label) == 0
    is_flagged = col("is_anomaly") == 1
    counts_by_score = scored.groupBy("anomaly_score").agg(
        count_if(is_fraud).alias("fraud"),
        count_if(is_legitimate).alias("good"),
        count_if(is_fraud & is_flagged).alias("caught"),
        count_if(is_legitimate & is_flagged).alias("false_alarms"),
    )
    negatives_below = (
        F.sum("good").over(Window.orderBy("anomaly_score")) - col("good") / 2
    )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    return counts_by_score.withColumn("pairs_won", col("fraud") * negatives_below).agg(
        (sum_or_zero("fraud") + sum_or_zero("good")).alias("labelled_rows"),
        sum_or_zero("fraud").alias("fraud_rows"),
        sum_or_zero("caught").alias("true_positives"),
        sum_or_zero("false_alarms").alias("false_positives"),
        try_divide(
            sum_or_zero("caught"), sum_or_zero("caught") + sum_or_zero("false_alarms")
        ).alias("flag_precision"),
        try_divide(sum_or_zero("caught"), sum_or_zero("fraud")).alias("flag_recall"),
        try_divide(
            sum_or_zero("pairs_won"),
            sum_or_zero("fraud").cast("double") * sum_or_zero("good"),
        ).alias("roc_auc"),
    )


def contamination_sweep(
    scored: DataFrame, per_mille: Sequence[int] = SWEEP_PER_MILLE, label: str = LABEL
) -> DataFrame:
    """Count flagged rows and detected fraud at several contamination rates, reusing the same raw scores."""
    thresholds = exact_quantiles(
        scored, ["raw_score"], [threshold_quantile(rate / 1000) for rate in per_mille]
    )["raw_score"]
    is_fraud = column(label) == 1
    records = [
        {
            "contamination_per_mille": lit(rate),
            "total_scored": count("*"),
            "fraud_rows": count_if(is_fraud),
            "cut": lit(threshold),
            "flagged": count_if(col("raw_score") > threshold),
            "fraud_caught": count_if((col("raw_score") > threshold) & is_fraud),
        }
        for rate, threshold in zip(per_mille, thresholds)
    ]
    return _aggregate_to_rows(scored, records)


def anomaly_feature_profile(scoring: ScoringResult) -> DataFrame:
    """Compare the mean of each unscaled feature between flagged and unflagged rows."""
    features_df = with_features(scoring.rows, scoring.model.amounts)
    is_flagged = col("is_anomaly") == 1
    records = [
        {
            "feature": lit(name),
            "total_scored": count("*"),
            "overall_mean": lit(scoring.model.scaler[name].mean),
            "overall_sd": lit(scoring.model.scaler[name].sd),
            "flagged_rows": count_if(is_flagged),
            "flagged_mean": stable_mean(when(is_flagged, value)),
            "unflagged_mean": stable_mean(when(~is_flagged, value)),
        }
        for name, value in feature_columns(features_df).items()
    ]
    return _aggregate_to_rows(features_df, records)


def forest_convergence(
    clean: DataFrame,
    step: int = 50,
    max_steps: int = 10,
    tolerance: float = 0.002,
    settings: ForestSettings = ForestSettings(),
    steps_per_pass: int = 2,
) -> DataFrame:
    """Report the mean absolute change in raw scores each time ``step`` trees are added, until convergence.

    Each pass fits and scores the trees for a few steps, and materializes each row's running total of mean
    path lengths for the next pass. No tree is scored twice, and no further pass runs after convergence.
    """
    training = TrainingSet.prepare(clean)
    df = training.rows.select(
        "transaction_id", FEATURES_COLUMN, lit(0.0).alias("total_0")
    )
    results = []
    schema = "round_no int, trees int, rows_scored bigint, mean_change double, converged boolean"
    for completed_steps in range(0, max_steps, steps_per_pass):
        step_numbers = range(
            completed_steps, min(completed_steps + steps_per_pass, max_steps) + 1
        )
        forest = replace(training, rows=df).grow(
            replace(settings, n_trees=step * step_numbers[-1]), step * completed_steps
        )
        totals = accumulate(
            mean_path_lengths(forest.split(step)),
            initial=col(f"total_{completed_steps}"),
        )
        total_columns = (
            total.alias(f"total_{step_no}")
            for step_no, total in zip(step_numbers, totals)
        )
        df = materialize(
            df.select("transaction_id", FEATURES_COLUMN, *total_columns), "paths"
        )
        scores = (
            forest.raw_score(try_divide(f"total_{step_no}", lit(step_no)))
            for step_no in step_numbers
        )
        changes = df.agg(
            *(
                stable_mean(F.abs(current - previous))
                for previous, current in pairwise(scores)
            )
        ).first()
        for step_no, change in zip(step_numbers[1:], changes):
            has_converged = change is not None and change < tolerance
            results.append(
                (step_no, step_no * step, training.row_count, change, has_converged)
            )
            if has_converged:
                return small_table(clean.sparkSession, results, schema)
    return small_table(clean.sparkSession, results, schema)


def seed_stability(
    clean: DataFrame, runs: int = 5, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return each row's flag count and its min, mean and max score across forests with consecutive seeds.

    The forests share the table scans for sampling, scoring and computing thresholds.
    """
    training = TrainingSet.prepare(clean)
    forests = training.grow_several(
        [replace(settings, seed=settings.seed + run) for run in range(runs)]
    )
    raw_scores = {
        f"raw_{run}": forests[run].raw_score(path)
        for run, path in enumerate(mean_path_lengths(forests))
    }
    scored = materialize(
        training.rows.withColumns(raw_scores).select(
            "transaction_id", "amount", *raw_scores
        ),
        "seeds",
    )
    scales = dict(
        zip(raw_scores, compute_score_scales(scored, list(raw_scores), settings))
    )
    scores = [scale.anomaly_score(col(name)) for name, scale in scales.items()]
    return scored.select(
        "transaction_id",
        "amount",
        sum(scale.flag(col(name)) for name, scale in scales.items()).alias("votes"),
        array_min(array(*scores)).alias("min_score"),
        (sum(rint(score * 100) for score in scores) / (100 * runs)).alias("mean_score"),
        array_max(array(*scores)).alias("max_score"),
    )
