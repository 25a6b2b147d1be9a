"""Exact deduplication using content-defined chunking, implemented in pure Spark SQL.

Each text is split into content-defined chunks. Every distinct chunk gets an ID that is verified
against its bytes, and a text's manifest (the ``recipe`` column) is its ordered list of chunk IDs.
Two texts are equal if and only if their manifests are, so hash collisions cannot cause false matches.
Text is shuffled once, as distinct chunks; later stages shuffle manifests of about 1% of its size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    greatest,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from txnsieve.errors import SettingError
from txnsieve.llm.corpus import (
    DOC_KEY_COLUMNS,
    Corpus,
    evaluate_once,
    skew_aware_join,
    text_or_empty,
)
from txnsieve.operators.joins import GROUP_ROWS, GroupTable, group_sizes
from txnsieve.workspace import materialize

_SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?\n。])"
_MAX_CHUNK_SIZE_FACTOR = 16


def content_defined_chunks(text: Column, mean_bytes: int) -> Column:
    """Split a text into a non-empty array of binary chunks.

    A sentence or line ends a chunk based on its hash, with probability proportional to its
    length, so an edit only shifts nearby boundaries. Oversized chunks are split at a fixed size.
    """
    max_chunk_bytes = mean_bytes * _MAX_CHUNK_SIZE_FACTOR

    def is_chunk_end(sentence: Column) -> Column:
        return pmod(xxhash64(sentence), lit(mean_bytes)) < octet_length(sentence)

    def group_into_chunks(sentences: Column) -> Column:
        # Spark's slice copies the whole array, which would take quadratic time on a long text.
        def concat_sentences(start: Column, end: Column) -> Column:
            return array_join(
                transform(sequence(start, end - 1), lambda i: sentences[i]), ""
            )

        def split_at_boundaries(boundaries: Column) -> Column:
            return transform(
                sequence(lit(1), size(boundaries) - 1),
                lambda i: concat_sentences(boundaries[i - 1], boundaries[i]),
            )

        num_sentences = size(sentences)
        boundaries = F.filter(
            sequence(lit(0), num_sentences),
            lambda i: i.isin(0, num_sentences) | is_chunk_end(get(sentences, i - 1)),
        )
        return evaluate_once(boundaries, split_at_boundaries)

    def split_by_size(chunk: Column) -> Column:
        starts = sequence(lit(1), greatest(length(chunk), lit(1)), lit(max_chunk_bytes))
        return transform(
            starts, lambda start: substring(chunk, start, lit(max_chunk_bytes))
        )

    # A regex would replace invalid UTF-8 bytes, so texts containing them are split by size only.
    content_chunks = evaluate_once(
        split(text, _SENTENCE_BOUNDARY_PATTERN), group_into_chunks
    )
    chunks = when(is_valid_utf8(text), content_chunks).otherwise(array(text))
    return flatten(transform(chunks.cast("array<binary>"), split_by_size))


def _build_chunk_manifests(
    corpus: Corpus, chunk_bytes: int, digest_bits: int
) -> DataFrame:
    """Build each document's manifest. A chunk ID is a digest plus a variant number that resolves collisions."""
    digest = shiftrightunsigned(xxhash64("chunk"), 64 - digest_bits)
    chunks = content_defined_chunks(col("text"), chunk_bytes)
    # Attach the text's checksum to its first chunk only, so it is computed and shuffled once.
    chunk_structs = arrays_zip(
        chunks.alias("chunk"), array(sha2("text", 256)).alias("text_sha256")
    )
    chunk_rows = corpus.rows.select(
        *DOC_KEY_COLUMNS, posexplode_outer(chunk_structs).alias("place", "part")
    ).select(*DOC_KEY_COLUMNS, "place", "part.*")
    chunk_rows = chunk_rows.withColumn("digest", digest)

    chunk_digests = chunk_rows.select("chunk").distinct().select(digest.alias("digest"))
    colliding_digests = (
        group_sizes(chunk_digests, ["digest"])
        .filter(col(GROUP_ROWS) > 1)
        .select("digest")
    )
    colliding_chunks = skew_aware_join(
        chunk_rows.select("digest", "chunk"),
        materialize(colliding_digests, "contested"),
        ["digest"],
        "left_semi",
    )
    variant = row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    variants = materialize(
        colliding_chunks.distinct().withColumn("variant", variant), "variants"
    )

    sorted_entries = sort_array(
        collect_list(
            struct("place", "digest", coalesce("variant", lit(0)).alias("variant"))
        )
    )
    manifest = flatten(
        transform(sorted_entries, lambda entry: array(entry.digest, entry.variant))
    )
    chunks_with_variants = skew_aware_join(chunk_rows, variants, ["digest", "chunk"])
    return chunks_with_variants.groupBy(*DOC_KEY_COLUMNS).agg(
        manifest.alias("recipe"), F.max("text_sha256").alias("text_sha256")
    )


def _group_duplicates(corpus: Corpus, chunk_bytes: int, digest_bits: int) -> DataFrame:
    if chunk_bytes < 1 or not 1 <= digest_bits <= 64:
        raise SettingError("chunk_bytes must be positive and digest_bits from 1 to 64")
    manifests = materialize(
        _build_chunk_manifests(corpus, chunk_bytes, digest_bits), "recipes"
    )
    doc_key = struct(*DOC_KEY_COLUMNS)
    groups = manifests.groupBy("recipe").agg(
        F.max(doc_key).alias("keeper"), count("*").alias(GROUP_ROWS)
    )
    duplicate_groups = GroupTable.store(
        groups.filter(col(GROUP_ROWS) > 1).withColumn("members", col(GROUP_ROWS)),
        ["recipe"],
    )
    canonical_key = coalesce("keeper", doc_key)
    return duplicate_groups.join_to(manifests).select(
        *DOC_KEY_COLUMNS,
        canonical_key.doc_id.alias("keep_id"),
        coalesce("members", lit(1)).alias("group_size"),
        canonical_key.eqNullSafe(doc_key).alias("kept"),
        "text_sha256",
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = 2048,
    digest_bits: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps the row
    with the largest ID; null IDs sort lowest, and exactly one of a set of identical rows is kept.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    ``chunk_bytes`` (the mean chunk size) and ``digest_bits`` affect performance but not the result.
    """
    corpus = Corpus.of(docs, id_column, text=text_or_empty(text_column))
    return _group_duplicates(corpus, chunk_bytes, digest_bits).drop("twin")


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = 2048,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    corpus = Corpus.of(docs, id_column, text=text_or_empty(text_column))
    return corpus.without(
        _group_duplicates(corpus, chunk_bytes, 64).filter(~col("kept"))
    )
