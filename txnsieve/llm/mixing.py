"""Mix sources to target weights by entropy balancing.

Among all sampling rates that meet each source's target word count, entropy balancing
(Hainmueller, Political Analysis 2012) selects those closest, in relative entropy, to using every
document once. The rates are ``min(max_epochs, exp(tilt * size))``, where each source's tilt minimizes
a convex dual. The constraints are disjoint, so the dual's Hessian is diagonal, and one aggregation
computes a Newton step for all sources. The rates are then rounded to integer copy counts.

Documents with the same source and size share a rate, so the solver runs on a histogram with one cell
per (source, size). A source of ``n`` words has fewer than ``sqrt(2 n) + 1`` distinct sizes, which
bounds its histogram rows regardless of skew.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    make_valid_utf8,
    nullif,
    pmod,
    regexp_count,
    row_number,
    signum,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from txnsieve.errors import SettingError
from txnsieve.functions.columns import column
from txnsieve.llm.batches import ship_package
from txnsieve.llm.corpus import DOC_KEY_COLUMNS, Corpus, text_or_empty
from txnsieve.operators.joins import is_broadcastable, null_safe_join
from txnsieve.operators.ranking import with_rank
from txnsieve.sources.literals import small_table
from txnsieve.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
WeightFunction = Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100
_SLOTS_PER_CELL = 1024
_CELL_KEYS = ("source", "size")


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name, using ``default`` for unlisted sources."""
    _validate_weights([*weights.values(), default])

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_lookup = small_table(
            sources.sparkSession, list(weights.items()), "source string, weight double"
        )
        return null_safe_join(
            sources, broadcast(weight_lookup), ["source"], "left"
        ).fillna({"weight": float(default)})

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources in code point order, nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_rank(sources, [asc_nulls_last("source")], "rank")
        weight_index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", get(lit([float(weight) for weight in weights]), weight_index)
        ).drop("rank")

    return assign_weights


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < math.inf for weight in weights):
        raise SettingError("weights must be finite numbers, none below 0")


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources.

    A budget of ``volume`` times the corpus word count is allocated to sources by weight, and each
    document is used at most ``max_epochs`` times.

    Rates are tilted by ``size ** size_power``. At 1, entropy is measured per document, so long documents
    are the first to be dropped or repeated. At 0, it is measured per word, and length has no effect.
    """

    weigh: WeightFunction
    volume: float = 1.0
    max_epochs: int = 2
    size_power: float = 1.0
    seed: int = 42

    def __post_init__(self):
        if (
            self.volume < 0
            or self.size_power < 0
            or self.max_epochs < 1
            or self.max_epochs % 1
        ):
            raise SettingError(
                "volume and size_power must not be negative, and max_epochs must be 1, 2, 3, ..."
            )

    def rate(self) -> Column:
        """Return a document's expected copy count, given its ``size`` and its source's ``tilt`` and ``target``."""
        exponent = col("tilt") * F.pow("size", self.size_power)
        capped_rate = when(
            exponent >= math.log(self.max_epochs), float(self.max_epochs)
        ).otherwise(exp(exponent))
        return when(col("target") > 0, capped_rate).otherwise(0.0)


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate ``target`` word counts by weight, redistributing any excess until no source exceeds its capacity."""
    size = col("source_size")
    weight = col("weight")
    capacity = size * float(mixture.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= capacity
        sum_exprs = [
            size * mixture.volume,
            when(is_capped, capacity),
            when(~is_capped, weight),
        ]
        word_budget, capped_words, uncapped_weight = (
            total or 0 for total in sources.agg(*map(F.sum, sum_exprs)).first()
        )
        if (
            not uncapped_weight
            or (word_budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", least(capacity, weight * words_per_weight)
            )
        words_per_weight = (word_budget - capped_words) / uncapped_weight


def _solve_tilts(cells: DataFrame, sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Solve for each source's ``tilt`` with a bracketed Newton method and join it to the histogram."""
    tilt, low, high, target, mass = (
        col(name) for name in ("tilt", "low", "high", "target", "mass")
    )
    log_ratio = coalesce(log(try_divide(target, "source_size")), lit(0.0))
    longest_doc_tilt, typical_doc_tilt, shortest_doc_tilt = (
        log_ratio / F.pow(greatest(size, lit(1)), mixture.size_power)
        for size in (col("longest"), col("typical"), col("shortest"))
    )
    is_capped = target >= col("source_size") * mixture.max_epochs
    state = sources.select(
        "source",
        "source_size",
        "target",
        when(is_capped, 2 * shortest_doc_tilt)
        .otherwise(typical_doc_tilt)
        .alias("tilt"),
        least(longest_doc_tilt, shortest_doc_tilt).alias("low"),
        greatest(longest_doc_tilt, shortest_doc_tilt).alias("high"),
    )
    join_strategy = "broadcast" if is_broadcastable(state) else "merge"

    expected_words = col("documents") * col("size") * mixture.rate()
    curvature = when(
        mixture.rate() < mixture.max_epochs,
        expected_words * F.pow("size", mixture.size_power),
    )
    for _ in range(_MAX_NEWTON_STEPS):
        cells_with_tilt = null_safe_join(
            cells, state.hint(join_strategy), ["source"], "inner"
        )
        source_totals = cells_with_tilt.groupBy(*state.columns).agg(
            F.sum(expected_words).alias("mass"), F.sum(curvature).alias("hessian")
        )
        source_totals = materialize(source_totals, "newton")
        if source_totals.filter(F.abs(mass - target) > _TOLERANCE * target).isEmpty():
            return cells_with_tilt
        bracket = {
            "low": when(mass < target, tilt).otherwise(low),
            "high": when(mass > target, tilt).otherwise(high),
        }
        # Solving log(mass) = log(target) has the same root as the dual's gradient, and is nearly linear.
        next_tilt = tilt - try_divide(log(try_divide(mass, target)) * mass, "hessian")
        next_tilt = when((next_tilt > low) & (next_tilt < high), next_tilt).otherwise(
            signum(low) * sqrt(low * high)
        )
        has_converged = F.abs(mass - target) <= _TOLERANCE * target
        state = source_totals.withColumns(bracket).withColumn(
            "tilt", when(has_converged, tilt).otherwise(next_tilt)
        )
        state = state.drop("mass", "hessian")
    raise ArithmeticError(
        f"the mixture's rates did not settle in {_MAX_NEWTON_STEPS} steps"
    )


def _round_source_rates(cells: pa.Table) -> pa.Table:
    """Add ``raised`` to one source's histogram: the number of documents per size whose rate is rounded up.

    Sizes are processed in descending order, carrying the rounding error forward. Where possible, each
    count neither overshoots the target nor leaves a deficit that the shorter documents cannot cover.
    """
    cells = cells.sort_by([("size", "descending")])
    sizes, doc_counts, rates = (
        cells[name].to_numpy() for name in ("size", "documents", "rate")
    )
    fractional_rates, base_copies = np.modf(rates)
    eligible_counts = np.where((fractional_rates > 0) & (sizes > 0), doc_counts, 0)
    expected_extra_words = fractional_rates * doc_counts * sizes
    max_extra_words = eligible_counts * sizes
    expected_remaining = expected_extra_words.sum() - np.cumsum(expected_extra_words)
    max_remaining = max_extra_words.sum() - np.cumsum(max_extra_words)
    word_deficit = cells["target"][0].as_py() - float(
        (base_copies * doc_counts * sizes).sum()
    )
    round_up_counts = np.zeros(len(cells), np.int64)
    for i in np.flatnonzero(eligible_counts):
        size = sizes[i]
        min_count = math.ceil((word_deficit - max_remaining[i]) / size)
        max_count = math.floor(word_deficit / size)
        if min_count <= max_count:
            count = min(
                max(round((word_deficit - expected_remaining[i]) / size), min_count),
                max_count,
            )
        else:
            count = round((word_deficit - max_remaining[i] / 2) / size)
        round_up_counts[i] = min(max(count, 0), eligible_counts[i])
        word_deficit -= round_up_counts[i] * size
    return cells.append_column("raised", pa.array(round_up_counts))


def _with_copy_counts(doc_sizes: DataFrame, cells: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``, selecting the documents to round up by hash. Cells are salted into slots to limit skew."""
    doc_hash = xxhash64(lit(seed), col("doc_id").cast("string"), "twin")
    doc_sizes = doc_sizes.withColumn("slot", pmod(doc_hash, lit(_SLOTS_PER_CELL)))
    slot_keys = [*_CELL_KEYS, "slot"]
    slot_offset = F.sum("count").over(
        Window.partitionBy(*_CELL_KEYS).orderBy("slot")
    ) - col("count")
    slots = null_safe_join(
        doc_sizes.groupBy(*slot_keys).count().withColumn("before", slot_offset),
        cells.hint("merge"),
        _CELL_KEYS,
        "inner",
    )
    ranked_docs = doc_sizes.withColumn(
        "place",
        row_number().over(
            Window.partitionBy(*slot_keys).orderBy(doc_hash, *DOC_KEY_COLUMNS)
        ),
    )
    copies = floor("rate") + (col("before") + col("place") <= col("raised")).cast("int")
    return null_safe_join(
        ranked_docs, slots.hint("merge"), slot_keys, "inner"
    ).withColumn("copies", copies)


def _build_sampling_plan(corpus: Corpus, mixture: Mixture) -> DataFrame:
    doc_sizes = materialize(corpus.rows.select(*DOC_KEY_COLUMNS, *_CELL_KEYS), "sizes")
    cells = materialize(
        doc_sizes.groupBy(*_CELL_KEYS).agg(F.count("*").alias("documents")), "cells"
    )
    size = col("size")
    word_count = col("size") * col("documents")
    sources = cells.groupBy("source").agg(
        F.sum(word_count).alias("source_size"),
        F.min(nullif(size, lit(0))).alias("shortest"),
        try_divide(F.sum(word_count.cast("decimal(19)") * size), F.sum(word_count))
        .cast("double")
        .alias("typical"),
        F.max(size).alias("longest"),
    )
    sources = _with_targets(materialize(mixture.weigh(sources), "sources"), mixture)
    # Sums of doubles vary in their low bits between runs; reduce precision to keep rounding deterministic.
    rate = col("rate").cast("float").cast("double")
    rates = _solve_tilts(cells, sources, mixture).withColumn("rate", mixture.rate())
    rates = rates.select(
        *_CELL_KEYS, "documents", "source_size", "target", rate.alias("rate")
    )
    ship_package(doc_sizes.sparkSession)
    rounded_cells = rates.groupBy("source").applyInArrow(
        _round_source_rates, f"{rates.schema.toDDL()}, raised bigint"
    )
    plan = _with_copy_counts(doc_sizes, rounded_cells, mixture.seed)
    return plan.select(
        *DOC_KEY_COLUMNS, *_CELL_KEYS, "source_size", "target", "rate", "copies"
    )


def _build_sized_corpus(
    docs: DataFrame, id_column: str, text_column: str, source_column: str
) -> Corpus:
    word_count = regexp_count(text_or_empty(text_column), lit(WORD_PATTERN)).cast(
        "bigint"
    )
    return Corpus.of(
        docs,
        id_column,
        source=make_valid_utf8(column(source_column).cast("string")),
        size=word_count,
    )


def plan_mixture(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` per input row.

    ``size`` is the word count of the full text, or 0 if it is null or empty. ``copies`` is the rate rounded
    down or up, with ties between equal-sized documents broken by a hash of the seed and ID. Null is treated
    as a regular source, and a source with a target of 0 gets no copies. Rows with null or duplicate IDs
    count as separate documents, other columns are ignored, and empty input returns no rows.
    """
    return _build_sampling_plan(
        _build_sized_corpus(docs, id_column, text_column, source_column), mixture
    ).drop("twin")


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Resample the corpus, emitting each row unchanged ``copies`` times as computed by ``plan_mixture``."""
    corpus = _build_sized_corpus(docs, id_column, text_column, source_column)
    copy_overrides = (
        _build_sampling_plan(corpus, mixture)
        .filter(col("copies") != 1)
        .select(*DOC_KEY_COLUMNS, col("copies").cast("int"))
    )
    exploded_copies = explode(array_repeat(lit(True), coalesce("copies", lit(1))))
    return corpus.restored(
        corpus.joined(copy_overrides).withColumn("copy", exploded_copies)
    )
