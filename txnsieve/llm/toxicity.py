"""Toxicity scoring based on maximal scoring segments.

1. Each word's score is its log-odds of toxic versus clean text under a Dirichlet prior (Monroe, Colaresi
   and Quinn, "Fightin' Words", 2008), minus a margin so that ordinary text scores negative on average.
2. One linear scan finds every maximal scoring segment (Ruzzo and Tompa, ISMB 1999).
3. In ``n`` clean words, about ``K n exp(-lambda s)`` segments score ``s`` or more (Karlin and Altschul,
   PNAS 1990). This extreme value distribution is fitted to clean documents and gives each segment an E-value.
4. Evidence is summed over a document's significant passages and converted to a probability by Platt scaling.

Words are hashed into a fixed number of buckets, so the model's size does not depend on the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    asinh,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    nullif,
    size,
    transform,
)

from txnsieve.errors import SettingError
from txnsieve.functions.columns import column
from txnsieve.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    lengths_to_offsets,
    split_oversized_text,
    concat_ranges,
    group_start_mask,
    slice_text_batches,
)
from txnsieve.llm.corpus import valid_utf8_text
from txnsieve.llm.letters import WORD_SEPARATOR, normalize_letters
from txnsieve.workspace import materialize

MAX_HASH_BITS = 24

_SEGMENTS_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("log_odds", pa.float64())])
)
_SCAN_SCHEMA = "n_words bigint, segments array<struct<start: bigint, end: bigint, log_odds: double>>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EVIDENCE_STEP = 0.01


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts: the row index, character offsets and hash bucket of each word."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bits: int) -> "Words":
        """Tokenize texts into runs of letters and hash them case-insensitively."""
        if chunks := split_oversized_text(texts):
            tokenized = zip(
                (cls.of(chunk, bits) for chunk in chunks),
                lengths_to_offsets([len(chunk[0].as_py()) for chunk in chunks]),
            )
            shifted = [
                (words.rows, words.starts + offset, words.ends + offset, words.buckets)
                for words, offset in tokenized
            ]
            return cls(*map(np.concatenate, zip(*shifted)))
        letters, offsets = normalize_letters(texts)
        is_letter = letters != WORD_SEPARATOR
        starts, ends = (
            (np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1).reshape(-1, 2).T
        )
        char_hashes = (
            concat_ranges(0, ends - starts).view(np.uint64) << 21 | letters[is_letter]
        ) * _HASH_MULTIPLIER
        char_hashes = (char_hashes ^ char_hashes >> 32) * _HASH_MULTIPLIER
        word_hashes = np.add.reduceat(
            char_hashes ^ char_hashes >> 32, lengths_to_offsets(ends - starts)[:-1]
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        text_starts = offsets[rows] + 1
        return cls(
            rows,
            starts - text_starts,
            ends - text_starts,
            (word_hashes >> (64 - bits)).view(np.int64),
        )


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return all maximal scoring segments as (first index, last index, score), in linear time."""
    prefix_sums = np.concatenate(([0.0], np.cumsum(scores, dtype=np.float64)))
    positive_idx = np.flatnonzero(scores > 0)
    # Each entry holds the first and last index, the prefix sums before and after, and the nearest entry with a lower starting sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for last, low, high in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        first, prev_idx = last, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= high:
                break
            merge_idx = prev_idx
            first, _, low, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, last, low, high, prev_idx))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


@dataclass(frozen=True)
class WordScoring:
    """Hyperparameters for converting document frequencies to word scores.

    Each bucket gets ``prior`` pseudo-counts, split between the classes by their share of all words. A word's
    log-odds must exceed ``margin`` to score above 0, and the penalty per word is capped at ``gap_cost``.
    """

    bits: int = 21
    prior: float = 4.0
    margin: float = 1.5
    gap_cost: float = 0.05

    def __post_init__(self):
        if (
            not 1 <= self.bits <= MAX_HASH_BITS
            or min(self.prior, self.margin, self.gap_cost) <= 0
        ):
            raise SettingError(
                f"bits must be from 1 to {MAX_HASH_BITS}; prior, margin and gap_cost must be positive"
            )


@dataclass(frozen=True)
class Lexicon:
    """Per-bucket document frequencies for clean (row 0) and toxic (row 1) text, and each class's share of the total."""

    scoring: WordScoring
    counts: np.ndarray
    shares: np.ndarray

    def scan(self, texts: pa.Array, training_labels: np.ndarray | None = None) -> list:
        """Return the word count and maximal scoring segments of each text.

        Pass ``training_labels`` with training texts to get leave-one-out scores.
        """
        words = Words.of(texts, self.scoring.bits)
        counts = self.counts[:, words.buckets]
        if training_labels is not None:
            counts[training_labels[words.rows], np.arange(len(words.rows))] -= 1
        log_clean, log_toxic = np.log(
            counts / self.shares[:, None] + self.scoring.prior
        )
        scores = np.maximum(
            log_toxic - log_clean - self.scoring.margin, -self.scoring.gap_cost
        )
        bounds = np.searchsorted(words.rows, np.arange(len(texts) + 1))
        segments = []
        for span in map(slice, bounds[:-1], bounds[1:]):
            starts, ends, text_segments = (
                words.starts[span],
                words.ends[span],
                find_maximal_segments(scores[span]),
            )
            segments.append(
                [
                    (starts[first], ends[last], score)
                    for first, last, score in text_segments
                ]
            )
        return [np.diff(bounds), pa.array(segments, _SEGMENTS_TYPE)]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution: clean text averages ``rate * exp(-decay * s)`` segments per word scoring ``s`` or more.

    A passage is significant if its E-value, the expected number of segments scoring at least as high
    in a clean text of the same length, is at most ``max_e_value``.
    """

    rate: float
    decay: float
    max_e_value: float

    def _surprise(self, log_odds: Column) -> Column:
        """Return the negative log E-value."""
        return self.decay * log_odds - log(
            self.rate * greatest("n_words", lit(1 / self.rate))
        )

    def passages(self) -> Column:
        """Return a row's significant ``segments`` with their E-values."""
        significant = F.filter(
            "segments",
            lambda seg: self._surprise(seg.log_odds) >= -math.log(self.max_e_value),
        )
        return transform(
            significant,
            lambda seg: seg.withField("e_value", exp(-self._surprise(seg.log_odds))),
        )

    def evidence(self) -> Column:
        """Return the asinh-scaled sum of negative log E-values over significant passages, falling back to the best segment."""
        total = aggregate(
            self.passages(),
            lit(0.0),
            lambda acc, seg: acc + self._surprise(seg.log_odds),
        )
        best = self._surprise(coalesce(array_max("segments.log_odds"), lit(0.0)))
        return asinh(coalesce(nullif(total, lit(0.0)), best))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, the null distribution of its segment scores, and the Platt scaling coefficients."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float


def _fit_lexicon(examples: DataFrame, scoring: WordScoring) -> Lexicon:
    n_buckets = 1 << scoring.bits

    def count_document_frequencies(batches: Batches) -> Iterator[list]:
        totals = np.zeros(2 * n_buckets, np.int64)
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"], scoring.bits)
            row_bucket_keys = np.sort(words.rows * n_buckets + words.buckets)
            rows, buckets = np.divmod(
                row_bucket_keys[group_start_mask(row_bucket_keys)], n_buckets
            )
            np.add.at(totals, batch["label"].to_numpy()[rows] * n_buckets + buckets, 1)
        yield [np.flatnonzero(totals).astype(np.int32), totals[totals > 0]]

    partial_sums = map_batches(
        examples, count_document_frequencies, "cell int, total bigint"
    )
    sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("total").cast("float").alias("total"))
        .toArrow()
    )
    counts = np.zeros((2, n_buckets), np.float32)
    counts.flat[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    class_totals = counts.sum(axis=1, dtype=np.float64) + 1
    return Lexicon(scoring, counts, class_totals / class_totals.sum())


def _fit_extreme_value_distribution(
    clean: DataFrame, max_e_value: float
) -> ExtremeValueDistribution:
    """Fit by maximum likelihood, adding one pseudo-segment so that the fit is defined for empty input."""
    scores = aggregate(
        "segments.log_odds", lit(0.0), lambda total, score: total + score
    ).cast("decimal(28, 9)")
    sums = clean.agg(F.sum("n_words"), F.sum(size("segments")), F.sum(scores)).first()
    n_words, n_segments, total_score = (float(total or 0) + 1 for total in sums)
    return ExtremeValueDistribution(
        n_segments / n_words, n_segments / total_score, max_e_value
    )


def _fit_platt_scaling(
    scanned: DataFrame, distribution: ExtremeValueDistribution
) -> tuple[float, float]:
    """Fit Platt scaling with smoothed targets on a histogram of the evidence, returning (intercept, slope)."""
    histogram = (
        scanned.groupBy(F.round(distribution.evidence() / _EVIDENCE_STEP), "label")
        .count()
        .collect()
    )
    bins, labels, weights = np.array(sorted(histogram), float).reshape(-1, 3).T
    n_toxic = weights @ labels
    n_clean = weights @ (1 - labels)
    intercept_only = math.log((n_toxic + 0.5) / (n_clean + 1)), 0.0
    if not n_toxic or not n_clean:
        return intercept_only
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.stack([np.ones_like(bins), bins * _EVIDENCE_STEP])

    def loss(coefs: np.ndarray) -> float:
        return weights @ (np.logaddexp(0, coefs @ inputs) - targets * (coefs @ inputs))

    coefs = np.array(intercept_only)
    while True:
        probs = 0.5 + 0.5 * np.tanh(coefs @ inputs / 2)
        hessian = (inputs * weights * probs * (1 - probs)) @ inputs.T + 1e-6 * np.eye(2)
        newton_step = np.linalg.solve(hessian, inputs @ (weights * (probs - targets)))
        next_coefs = min(
            (coefs - newton_step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(next_coefs) >= loss(coefs) * (1 - 1e-12):
            return tuple(coefs.tolist()) if coefs[1] > 0 else intercept_only
        coefs = next_coefs


def fit_toxicity_model(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "toxic",
    scoring: WordScoring = WordScoring(),
    max_e_value: float = 0.05,
) -> ToxicityModel:
    """Fit a model on the full text of rows labelled 0 or 1; other and null labels are ignored.

    Examples are deduplicated by text and label. Calibration uses leave-one-out scores, so it
    reflects how unseen texts will score. Unless both classes occur, all texts get the smoothed
    fraction of toxic examples, which is 1/3 if there are no examples.
    """
    if not 0 < max_e_value < 1:
        raise SettingError("max_e_value must lie between 0 and 1")
    label = column(label_column).try_cast("double")
    examples = labelled.filter(label.isin(0, 1)).select(
        valid_utf8_text(text_column), label.cast("int")
    )
    examples = materialize(examples.toDF("text", "label").distinct(), "examples")
    lexicon = _fit_lexicon(examples, scoring)
    broadcast_lexicon = labelled.sparkSession.sparkContext.broadcast(lexicon)

    def scan_leave_one_out(batches: Batches) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            yield [
                batch["label"],
                *broadcast_lexicon.value.scan(batch["text"], batch["label"].to_numpy()),
            ]

    scanned = materialize(
        map_batches(examples, scan_leave_one_out, f"label int, {_SCAN_SCHEMA}"),
        "segments",
    )
    distribution = _fit_extreme_value_distribution(
        scanned.filter(col("label") == 0), max_e_value
    )
    return ToxicityModel(
        lexicon, distribution, *_fit_platt_scaling(scanned, distribution)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_words`` and the significant ``passages`` for each input row.

    A passage has ``start`` and ``end`` (zero-based character offsets, end exclusive), ``log_odds`` and
    ``e_value``; ties go to the shortest segment. Null, empty and wordless texts have no passages and a low
    score. Texts are never truncated, null and duplicate ids are preserved, other columns are ignored,
    and empty input returns no rows.
    """
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(model.lexicon)
    texts = docs.select(column(id_column), valid_utf8_text(text_column)).toDF(
        "doc_id", "text"
    )
    scanned = map_texts(
        texts, lambda batch: broadcast_lexicon.value.scan(batch), _SCAN_SCHEMA
    )
    score = 1 / (1 + exp(-model.intercept - model.slope * model.law.evidence()))
    return scanned.select(
        "doc_id",
        score.alias("score"),
        "n_words",
        model.law.passages().alias("passages"),
    )
