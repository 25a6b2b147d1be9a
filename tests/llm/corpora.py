"""Synthetic documents and reference implementations shared across tests."""

import functools
import itertools
import random
import re

import tokenizers
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from txnsieve.llm.tokenizer import TokenizerFile

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
CONFLICTING_COLUMN_NAMES = """
    twin carried_0 group_rows _salt _key_0 kept keep_id recipe digest chunk fingerprint node root size copies copy rate
    target score lang_pred label language start length ids shard spans n_bytes n_tokens vector host pattern action a.b
""".split()


def generate_text(seed: int, num_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 8))) + "." * (n % 9 == 8)
        for n in range(num_words)
    )


PASSAGE = generate_text(1, 80)
LONG_TEXT = generate_text(2, 60_000)
EDGE_CASE_DOCUMENTS = [
    (1, PASSAGE, "en", "web"),
    (2, PASSAGE, "en", "books"),
    (2, PASSAGE, "en", "books"),
    (3, PASSAGE.upper(), None, None),
    (4, None, "en", "web"),
    (5, "", "de", "web"),
    (6, " \t\r\n\x0b\x0c", "en", "blank"),
    (7, "12 345 ?!", "de", None),
    (8, generate_text(3, 70, "äöüßzwkbg") + " 😀 日本語。\x00", "de", "Web"),
    (9, LONG_TEXT, "en", "books"),
    (10, LONG_TEXT[:-1] + "?", "en", "books"),
    (11, "x" * 70_000, None, "é"),
    (12, f"{generate_text(4, 30)} {PASSAGE} <|endoftext|> it's", "en", "web"),
    (13, "one", "en", ""),
    (13, "another two", "en", ""),
    (None, generate_text(5, 40), "en", "web"),
    (None, None, None, None),
    (-(2**63), PASSAGE + " ", "en", "web"),
    (2**63 - 1, "one", "en", "web"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def id_sort_key(doc_id: int | None) -> tuple:
    """Return a nulls-first sort key for a document id."""
    return doc_id is not None, doc_id


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@functools.cache
def plain_fingerprint(text: str | None) -> int:
    """Compute a reference SimHash over 3-word shingles, one bit at a time."""
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def reference_component_roots(num_nodes: int, edges) -> list[int]:
    """Map each node in ``range(num_nodes)`` to the smallest node id in its connected component."""
    roots = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def reference_near_duplicate_roots(
    fingerprints: list[int], max_distance: int = 3
) -> list[int]:
    """Return each fingerprint's component root using brute-force pairwise Hamming distances."""
    pairs = itertools.combinations(enumerate(fingerprints), 2)
    return reference_component_roots(
        len(fingerprints),
        ((i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= max_distance),
    )


@functools.cache
def _library(tokenizer_file: TokenizerFile) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_buffer(tokenizer_file.content)


@functools.cache
def library_ids(tokenizer_file: TokenizerFile, text: str | None) -> list[int]:
    """Return reference token ids by encoding the full text with the ``tokenizers`` library."""
    return _library(tokenizer_file).encode(text or "", add_special_tokens=False).ids
