"""Score every upload independently, all in one job.

An upload's rows are scored in slices of bounded size. The upload's training sample, which is hash-based
and also bounded, is replicated to each slice so that they all fit the same forest. Most uploads are a
single slice, while a skewed one (say, a third of all rows) is split across as many tasks as it needs.
Multiple slices are sent to Python per batch, since transferring a small slice on its own costs more
than fitting its forest.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
    size,
    stddev_samp,
    try_divide,
    when,
)

from txnsieve.functions.numeric import (
    EPSILON,
    finite_or_zero,
    rounded_ratio,
    stable_mean,
)
from txnsieve.model.features import (
    FALLBACK_FEATURE,
    FEATURE_INPUTS,
    FEATURES_COLUMN,
    row_feature,
)
from txnsieve.model.forest import ForestSettings, sample_size_with_margin, sampling_key
from txnsieve.model.scoring import PASSTHROUGH_COLUMNS, threshold_quantile
from txnsieve.model.trees import fit_and_score_local
from txnsieve.operators.dashboard import TOP_ANOMALIES
from txnsieve.operators.joins import GROUP_ROWS, GroupTable, group_sizes, get_slice_rows
from txnsieve.workspace import materialize

_UPLOAD_ID_COLUMN = "upload_id"
_SCORE_BANDS = 4096


def features_used() -> Column:
    """Return the names of the features supported by the roles in an upload's manifest, in model order."""
    available_inputs = array_append(col("detected_features"), "amount")
    candidates = [
        when(size(array_except(lit(list(inputs)), available_inputs)) == 0, name)
        for name, inputs in FEATURE_INPUTS.items()
        if name != FALLBACK_FEATURE
    ]
    supported = array_compact(array(*candidates))
    return when(size(supported) >= 2, supported).otherwise(
        array_append(supported, FALLBACK_FEATURE)
    )


def _with_features(clean: DataFrame, manifests: DataFrame) -> DataFrame:
    """Add ``total_scored``, ``features_used`` and the feature vector, using per-upload statistics."""
    statistics = clean.groupBy(_UPLOAD_ID_COLUMN).agg(
        count("*").alias(GROUP_ROWS),
        count("*").alias("total_scored"),
        stable_mean(col("amount")).alias("amount_mean"),
        stddev_samp("amount").alias("amount_sd"),
        stddev_samp("merchant_avg_amount").alias("product_mean_sd"),
    )
    uploads = statistics.join(
        manifests.select(_UPLOAD_ID_COLUMN, features_used().alias("features_used")),
        _UPLOAD_ID_COLUMN,
    )
    scaled = {
        "amount_z_score": (col("amount") - col("merchant_avg_amount"))
        / (col("product_mean_sd") + EPSILON),
        FALLBACK_FEATURE: (col("amount") - col("amount_mean"))
        / (col("amount_sd") + EPSILON),
    }
    feature_values = {
        name: scaled[name] if name in scaled else row_feature(name)
        for name in FEATURE_INPUTS
    }
    feature_arrays = (
        when(
            array_contains("features_used", name), array(finite_or_zero(value))
        ).otherwise(array())
        for name, value in feature_values.items()
    )
    enriched = GroupTable.store(uploads, [_UPLOAD_ID_COLUMN]).join_to(clean, "inner")
    features = concat(*feature_arrays).alias(FEATURES_COLUMN)
    return enriched.select(
        _UPLOAD_ID_COLUMN,
        *PASSTHROUGH_COLUMNS,
        "total_scored",
        "features_used",
        features,
    )


def _with_raw_scores(df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Score each row, replacing its feature vector with ``raw_score``."""
    sample_key = sampling_key(settings.seed)
    row_count = col("total_scored")
    slice_count = ceil(row_count / get_slice_rows(df.sparkSession))
    scoring_slice = pmod(sample_key, slice_count)
    is_sampled = (
        sample_key / 2.0**64 + 0.5 < sample_size_with_margin(settings) / row_count
    )
    target_slices = when(is_sampled, sequence(lit(0), slice_count - 1)).otherwise(
        array(scoring_slice)
    )
    sliced = df.withColumn("slice", explode(target_slices))
    sliced = sliced.withColumns(
        {"is_drawn": is_sampled, "is_scored": col("slice") == scoring_slice}
    )
    passthrough = df.drop(FEATURES_COLUMN)
    column_names = passthrough.columns
    features_column = FEATURES_COLUMN
    forest_params = {
        "n_trees": settings.n_trees,
        "max_samples": settings.max_samples,
        "seed": settings.seed,
    }
    slice_keys = [_UPLOAD_ID_COLUMN, "slice"]

    def find_slice_starts(batch: pa.RecordBatch) -> np.ndarray:
        key_changes = [
            np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
            for key in slice_keys
        ]
        return np.flatnonzero(np.append(True, np.logical_or(*key_changes)))

    def score_slices(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        (batch,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
        values = batch[features_column].values.to_numpy()
        offsets = batch[features_column].offsets.to_numpy()
        train_mask, score_mask = (
            np.asarray(batch[name]) for name in ("is_drawn", "is_scored")
        )
        scores = []
        for start, end in pairwise([*find_slice_starts(batch), len(batch)]):
            matrix = values[offsets[start] : offsets[end]].reshape(end - start, -1)
            scores.append(
                fit_and_score_local(
                    matrix[train_mask[start:end]],
                    matrix[score_mask[start:end]],
                    **forest_params,
                )
            )
        columns = batch.select(column_names).filter(score_mask).columns
        return pa.record_batch(
            [*columns, np.concatenate(scores)], names=[*column_names, "raw_score"]
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            last_start = find_slice_starts(batch)[-1]
            if last_start:
                buffer.append(batch.slice(0, last_start))
            if buffer and any(
                buffer[-1][key][-1] != batch[key][-1] for key in slice_keys
            ):
                yield score_slices(buffer)
                buffer = []
            buffer.append(batch.slice(last_start))
        if buffer:
            yield score_slices(buffer)

    ordered = sliced.repartition(*slice_keys).sortWithinPartitions(
        *slice_keys, asc_nulls_last("transaction_id")
    )
    return ordered.mapInArrow(
        score_partition, passthrough.schema.toNullable().add("raw_score", "double")
    )


def _with_anomaly_flags(scored: DataFrame, settings: ForestSettings) -> DataFrame:
    """Add ``anomaly_score`` and ``is_anomaly`` using per-upload min-max scaling and an exact quantile threshold.

    A score exceeds the interpolated quantile if and only if the number of lower-scoring rows exceeds the
    quantile's position. Those rows are counted within each score band and then across bands, so no window
    partition has to hold an entire upload.
    """
    raw_score = col("raw_score")
    row_count = col(GROUP_ROWS)
    score_counts = group_sizes(scored, [_UPLOAD_ID_COLUMN, "raw_score"]).withColumn(
        "band", floor(raw_score * _SCORE_BANDS)
    )
    upload_window = Window.partitionBy(_UPLOAD_ID_COLUMN)
    bands = score_counts.groupBy(_UPLOAD_ID_COLUMN, "band").agg(
        F.sum(row_count).alias(GROUP_ROWS),
        F.min(raw_score).alias("lowest"),
        F.max(raw_score).alias("highest"),
    )
    bands = bands.select(
        _UPLOAD_ID_COLUMN,
        "band",
        (F.sum(row_count).over(upload_window.orderBy("band")) - row_count).alias(
            "in_lower_bands"
        ),
        F.sum(row_count).over(upload_window).alias("total"),
        F.min("lowest").over(upload_window).alias("lowest"),
        F.max("highest").over(upload_window).alias("highest"),
    )
    rows_below = (
        col("in_lower_bands")
        + F.sum(row_count).over(
            Window.partitionBy(_UPLOAD_ID_COLUMN, "band").orderBy(raw_score)
        )
        - row_count
    )
    quantile = threshold_quantile(settings.contamination)
    last_index = col("total") - 1
    is_above_threshold = (
        rows_below.cast("decimal(19)") * quantile.denominator
        > last_index.cast("decimal(19)") * quantile.numerator
    )
    normalized_score = try_divide(
        raw_score - col("lowest"), col("highest") - col("lowest")
    )
    score_lookup = score_counts.join(bands, [_UPLOAD_ID_COLUMN, "band"]).select(
        _UPLOAD_ID_COLUMN,
        raw_score,
        row_count,
        coalesce(rint(normalized_score * 10_000) / 100, lit(0.0)).alias(
            "anomaly_score"
        ),
        is_above_threshold.cast("int").alias("is_anomaly"),
    )
    return GroupTable.store(score_lookup, [_UPLOAD_ID_COLUMN, "raw_score"]).join_to(
        scored
    )


def score_each_upload(
    clean: DataFrame, manifests: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Score each upload's materialized clean rows independently, with its own features, forest and threshold."""
    scored = _with_raw_scores(_with_features(clean, manifests), settings)
    return _with_anomaly_flags(materialize(scored, "scores"), settings)


def top_anomalies_per_upload(
    scored: DataFrame, limit: int = TOP_ANOMALIES
) -> DataFrame:
    """Return each upload's highest-scoring anomalies, with their rank in ``rank_no``."""
    rank = row_number().over(
        Window.partitionBy(_UPLOAD_ID_COLUMN).orderBy(
            desc("anomaly_score"), "transaction_id"
        )
    )
    flagged = scored.filter(col("is_anomaly") == 1)
    ranked = flagged.select(
        _UPLOAD_ID_COLUMN, rank.alias("rank_no"), "anomaly_score", *PASSTHROUGH_COLUMNS
    )
    return ranked.filter(col("rank_no") <= limit)


def build_upload_summaries(scored: DataFrame, manifests: DataFrame) -> DataFrame:
    """Build one summary row per upload. An upload without clean rows gets zero counts and an empty feature list."""
    counts = scored.groupBy(_UPLOAD_ID_COLUMN).agg(
        count("*").alias("rows"), F.sum("is_anomaly").alias("flagged")
    )
    row_count, anomaly_count = (coalesce(name, lit(0)) for name in ("rows", "flagged"))
    return manifests.join(counts, _UPLOAD_ID_COLUMN, "left").select(
        _UPLOAD_ID_COLUMN,
        "source_file",
        when(row_count > 0, features_used()).otherwise(array()).alias("features_used"),
        row_count.alias("total_scored"),
        anomaly_count.alias("anomalies_detected"),
        coalesce(rounded_ratio(anomaly_count * 100, row_count), lit(0.0)).alias(
            "anomaly_rate_pct"
        ),
    )
