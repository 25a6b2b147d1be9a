"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training aggregates n-gram counts per language within each task and merges the partial sums. The
model is a matrix of log-probabilities whose size does not depend on the corpus. It is broadcast, and
each batch of texts is scored by multiplying its sparse count matrix by the model, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from txnsieve.errors import SettingError
from txnsieve.functions.columns import column
from txnsieve.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    split_oversized_text,
    slice_text_batches,
)
from txnsieve.llm.corpus import DOC_KEY_COLUMNS, Corpus, valid_utf8_text
from txnsieve.llm.letters import WORD_SEPARATOR, normalize_letters

UNDETERMINED = "und"

# Limit on languages * buckets. At four bytes per cell, this caps the broadcast at 128 MiB.
MAX_MODEL_CELLS = 2**25

_LETTER_PATTERN = r"\p{L}"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGrams:
    """Per-word character n-grams of length 1 to ``longest``, including word boundaries, hashed to ``bits`` bits."""

    longest: int = 3
    bits: int = 17

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse count matrix in COO format (rows, buckets, values). Duplicate entries must be summed."""
        if parts := split_oversized_text(texts):
            return tuple(map(np.concatenate, zip(*map(self.counts, parts))))
        letters, offsets = normalize_letters(texts)
        index_dtype = np.min_scalar_type(len(texts) << self.bits)
        row_offsets = np.repeat(
            np.arange(len(texts), dtype=index_dtype) << self.bits, np.diff(offsets)
        )
        is_letter = letters != WORD_SEPARATOR
        hashes = np.zeros_like(letters)
        inside_word = np.ones_like(is_letter)
        flat_indices = []
        for size in range(1, min(self.longest, len(letters)) + 1):
            num_ngrams = len(letters) - size + 1
            hashes = (
                (hashes[:num_ngrams] ^ (hashes[:num_ngrams] >> 15))
                + letters[size - 1 :]
                + size
            ) * _HASH_MULTIPLIER
            if size > 2:
                is_valid = inside_word = (
                    inside_word[:num_ngrams] & is_letter[size - 2 : -1]
                )
            else:
                is_valid = is_letter[:num_ngrams] | is_letter[size - 1 :]
            flat_indices.append(
                (row_offsets[:num_ngrams] | hashes >> (32 - self.bits))[is_valid]
            )
        flat_indices, values = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        return *np.divmod(flat_indices.astype(np.int64), 1 << self.bits), values


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of per-bucket log-probabilities for each language."""

    ngrams: NGrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return [pa.repeat(UNDETERMINED, len(texts)), pa.repeat(0.0, len(texts))]
        rows, buckets, counts = self.ngrams.counts(texts)
        log_likelihoods = [
            np.bincount(rows, counts * weights[buckets], len(texts))
            for weights in self.log_probabilities
        ]
        log_joint = np.array(log_likelihoods) + self.log_priors[:, None]
        predictions = pa.array(self.languages).take(log_joint.argmax(axis=0))
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, posterior, 0.0),
        ]


def _build_count_matrix(
    labelled_docs: DataFrame, languages: tuple[str, ...], ngrams: NGrams
) -> np.ndarray:
    shape = len(languages), 1 << ngrams.bits

    def sum_partition_counts(batches: Batches) -> Iterator[list]:
        totals = np.zeros(shape[0] * shape[1], np.int64)
        for batch in slice_text_batches(batches):
            rows, buckets, counts = ngrams.counts(batch["text"])
            language_indices = pc.index_in(
                batch["language"], pa.array(languages)
            ).to_numpy()
            np.add.at(totals, language_indices[rows] * shape[1] + buckets, counts)
        yield [np.flatnonzero(totals), totals[totals > 0]]

    partial_sums = map_batches(
        labelled_docs, sum_partition_counts, "cell bigint, total bigint"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    matrix = np.zeros(shape)
    matrix.flat[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    return matrix


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    ngrams: NGrams = NGrams(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on the full text of every labelled row, including duplicate rows.

    Buckets unseen in training do not affect predictions. Input without labelled rows produces a
    model with no languages. Raises ``SettingError`` if languages * buckets exceeds ``MAX_MODEL_CELLS``.
    """
    language = column(language_column).cast("string")
    labelled_docs = (
        docs.filter(language.isNotNull())
        .select(language, valid_utf8_text(text_column))
        .toDF("language", "text")
    )
    max_languages = MAX_MODEL_CELLS >> ngrams.bits
    doc_counts = dict(
        sorted(labelled_docs.groupBy("language").count().take(max_languages + 1))
    )
    if len(doc_counts) > max_languages:
        raise SettingError(
            f"more than {max_languages} languages need fewer than {ngrams.bits} hash bits"
        )
    ngram_counts = _build_count_matrix(labelled_docs, tuple(doc_counts), ngrams)
    is_observed = ngram_counts.any(axis=0)
    smoothed = ngram_counts[:, is_observed] + smoothing
    log_probabilities = np.zeros(ngram_counts.shape, np.float32)
    log_probabilities[:, is_observed] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    class_counts = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        ngrams,
        tuple(doc_counts),
        np.log(class_counts / class_counts.sum()),
        log_probabilities,
    )


def _predict_languages(texts: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        texts,
        lambda batch: broadcast_model.value.predict(batch),
        "lang_pred string, score double",
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (the posterior probability) for each input row.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties resolve to the first language in code point order. Texts are never truncated, null
    and duplicate IDs pass through, other columns are ignored, and empty input returns no rows.
    """
    return _predict_languages(
        docs.select(column(id_column), valid_utf8_text(text_column)).toDF(
            "doc_id", "text"
        ),
        model,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with a score of at least ``min_score``.

    Rows are returned unchanged. If ``languages`` is None and the model has no languages, only texts
    without letters are dropped.
    """
    if languages is None and not model.languages:
        return docs.filter(valid_utf8_text(text_column).rlike(_LETTER_PATTERN))
    corpus = Corpus.of(docs, id_column, text=valid_utf8_text(text_column))
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    is_accepted = col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    return corpus.without(
        _predict_languages(corpus.rows.select(*DOC_KEY_COLUMNS, "text"), model).filter(
            ~is_accepted
        )
    )
