"""Test that slicing batches within a task does not change results."""

from dataclasses import astuple

import numpy as np
import pyarrow as pa

from tests.llm.corpora import generate_text
from txnsieve.llm import batches
from txnsieve.llm.language import NGrams
from txnsieve.llm.packing import Encoder
from txnsieve.llm.toxicity import Words


def test_splitting_oversized_text_preserves_results(byte_bpe, monkeypatch):
    separators = ["  ", " \xa0 ", "\n 日本 ", " <|endoftext|> ", "'s é"]
    texts = pa.array(
        ["".join(generate_text(n, 3) + separators[n % 5] for n in range(200))]
    )

    def compute_results():
        _, buckets, counts = NGrams().counts(texts)
        return [
            np.bincount(buckets, counts),
            *astuple(Words.of(texts, 20)),
            *Encoder(byte_bpe).encode(texts),
        ]

    unsplit_results = compute_results()
    monkeypatch.setattr(batches, "SLICE_BYTES", 5)
    assert len(batches.split_oversized_text(texts)) > 300
    assert all(map(np.array_equal, compute_results(), unsplit_results))


def test_aligned_batches_do_not_split_groups():
    keys = [[1, 1], [], [1], [1, 2, 3], [3, 4]]
    aligned = batches.align_batches_to_groups(
        (
            pa.record_batch({"key": pa.array(batch_keys, pa.int32())})
            for batch_keys in keys
        ),
        ["key"],
    )
    assert [batch["key"].to_pylist() for batch in aligned] == [
        [1, 1, 1, 1, 2],
        [3, 3],
        [4],
    ]
