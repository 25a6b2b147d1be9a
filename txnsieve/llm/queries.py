"""Corpus queries with production settings over the ``documents``, ``labels`` and ``embeddings`` tables.

Each query takes a SparkSession and the directory containing the tables. SQL constants are the DuckDB equivalents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from txnsieve.llm import (
    exact_dedup,
    language,
    mixing,
    neighbours,
    packing,
    simhash,
    substring_dedup,
    toxicity,
)
from txnsieve.llm.token_counts import count_tokens
from txnsieve.llm.tokenizer import TokenizerFile
from txnsieve.operators.joins import broadcast_if_small
from txnsieve.sources import files

TOKENIZER_NAME = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1024
TRAINING_MIXTURE = mixing.Mixture(
    mixing.cyclic_weights((5, 2, 1)), volume=1.5, max_epochs=2
)


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``directory``."""
    return spark.read.parquet(files.join(directory, f"{name}.parquet"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with the largest id and the size of its exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(read_table(spark, sf_dir, "documents"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages. A fifth of the labels are held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    is_held_out = _in_fold(0, 5)
    labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", "toxic")
    )
    model = toxicity.fit_toxicity_model(docs.join(broadcast_if_small(labels), "doc_id"))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "passages"
    )


def pack(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position, token ids and their checksum."""
    chunks = packing.pack_documents(
        docs, TokenizerFile.read(TOKENIZER_NAME), SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 1,024-token sequences."""
    return pack(read_table(spark, sf_dir, "documents")).drop("ids")


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, sf_dir, "embeddings")
    matches = neighbours.search_index(
        neighbours.build_index(vectors), vectors.filter(col("vec_id") % 100 == 0), k=10
    )
    return matches.withColumnRenamed("distance", "score")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and connected component (Hamming distance at most 3)."""
    return simhash.near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=3
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, flagging documents with more than 512 tokens."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), TokenizerFile.read(TOKENIZER_NAME)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeats_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics after removing all but the first occurrence of each 100-byte substring."""
    return substring_dedup.remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document contributes to a mixture of 150% of the corpus. Source weights cycle 5, 2, 1."""
    plan = mixing.plan_mixture(read_table(spark, sf_dir, "documents"), TRAINING_MIXTURE)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )
