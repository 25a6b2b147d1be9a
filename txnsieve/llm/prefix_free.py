"""Suffix sorting by prefix-free parsing (Boucher et al., "Prefix-Free Parsing for Building Big BWTs", 2019).

A trigger is a text window selected by a rolling hash. A phrase runs from the start of one
trigger to the end of the next. No phrase suffix longer than a trigger is a prefix of another, so
text suffixes can be sorted first by the suffix array of the dictionary (the distinct phrases), then
by the suffix array of the parse (the text encoded as phrase ranks). Repeated text is sorted only once.

The usual trigger rule, hash modulo p, does not bound phrase length. Here a window is a trigger when
its first or last 4-byte n-gram has the minimum hash (a closed syncmer; Edgar, PeerJ 2021). This rule
also depends only on the window, and it guarantees a trigger within every ``max_gap`` positions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from txnsieve.errors import SettingError
from txnsieve.llm.batches import lengths_to_offsets, concat_ranges

_NGRAM_BYTES = 4
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of ``data`` with one ``dtype`` value starting at each byte offset."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=1
    )


def _dense_ranks(strings: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each fixed-width byte string in lexicographic order."""
    values = pa.Array.from_buffers(
        pa.binary(strings.itemsize), len(strings), [None, pa.py_buffer(strings)]
    )
    return pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64) - 1


def _parse_suffix_ranks(parse: np.ndarray, is_last: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of the parse by prefix doubling.

    Suffixes stop at text boundaries, and equal suffixes share a rank.
    """
    end = len(parse)
    ranks = np.append(parse + 1, 0)
    next_indices = np.append(np.where(is_last, end, np.arange(1, end + 1)), end)
    while True:
        new_ranks = np.unique(
            ranks * (end + 1) + ranks[next_indices], return_inverse=True
        )[1]
        if new_ranks.max() == ranks.max():
            return ranks[:-1]
        ranks = new_ranks
        next_indices = next_indices[next_indices]


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parses text so that every substring of ``length`` bytes begins with a complete phrase suffix."""

    length: int

    def __post_init__(self):
        if not 12 <= self.length < 2**16:
            raise SettingError("the length of a repeat must be from 12 to 65,535 bytes")

    @property
    def max_gap(self) -> int:
        """Maximum distance between consecutive triggers."""
        return (self.length - _NGRAM_BYTES) // 2

    @property
    def width(self) -> int:
        """Trigger width in bytes."""
        return self.max_gap + _NGRAM_BYTES

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start position of each trigger."""
        if len(data) < self.width:
            return np.empty(0, np.int64)
        min_hashes = hashes = sliding_byte_view(data, "<u4") * _NGRAM_HASH_MULTIPLIER
        window_size = 1
        while step := min(window_size, self.max_gap + 1 - window_size):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (min_hashes == hashes[: len(min_hashes)])
            | (min_hashes == hashes[self.max_gap :])
        )

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find the phrases of the concatenated texts in which substrings of ``length`` bytes start.

        Returns parallel arrays with each phrase's text index, start offset in that text, substring count,
        closing trigger offset within the phrase, and closing trigger hash.
        """
        trigger_starts = self.triggers(data)
        text_ids = np.searchsorted(offsets, trigger_starts, "right") - 1
        starts = np.maximum(np.append(0, trigger_starts)[:-1], offsets[text_ids])
        counts = (
            np.minimum(trigger_starts, offsets[text_ids + 1] - self.length + 1) - starts
        )
        trigger_starts, text_ids, starts, counts = (
            values[counts > 0] for values in (trigger_starts, text_ids, starts, counts)
        )
        words = sliding_byte_view(data, "<u8")
        hashes = np.zeros(len(trigger_starts), np.uint64)
        for word_offset in [*range(0, self.width - 8, 8), self.width - 8]:
            hashes = (
                hashes ^ hashes >> 29 ^ words[trigger_starts + word_offset]
            ) * _WORD_HASH_MULTIPLIER
        return (
            text_ids,
            starts - offsets[text_ids],
            counts,
            trigger_starts - starts,
            hashes.view(np.int64),
        )

    def suffix_order(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of fragment suffixes of at least ``length`` bytes, and the indices that sort them.

        All such suffixes must start in their fragment's first phrase, which ``phrases`` guarantees.
        """
        dictionary, sizes, parse, fragment_starts = self._parse(data, offsets)
        is_last = np.zeros(len(parse), bool)
        is_last[fragment_starts - 1] = True
        continuation_ranks = _parse_suffix_ranks(parse, is_last)[fragment_starts + 1]

        first_phrases, first_phrase_indices = np.unique(
            parse[fragment_starts], return_inverse=True
        )
        suffix_counts = sizes[first_phrases] - self.width
        # No phrase suffix is a prefix of another, so zero padding never affects a comparison.
        padded = np.pad(dictionary[first_phrases], ((0, 0), (0, self.max_gap)))
        suffix_starts = concat_ranges(
            np.arange(len(first_phrases)) * padded.shape[1], suffix_counts
        )
        suffix_ranks = _dense_ranks(
            sliding_byte_view(padded.ravel(), f"V{self.length}")[suffix_starts]
        )

        counts = np.diff(offsets) - self.length + 1
        dictionary_ranks = suffix_ranks[
            concat_ranges(
                lengths_to_offsets(suffix_counts)[first_phrase_indices], counts
            )
        ]
        sort_keys = dictionary_ranks * (len(parse) + 1) + np.repeat(
            continuation_ranks, counts
        )
        return concat_ranges(offsets[:-1], counts), np.argsort(sort_keys)

    def _parse(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the sorted, zero-padded dictionary, its phrase sizes, the parse, and each fragment's parse offset."""
        triggers = self.triggers(data)
        fragment_ids = np.searchsorted(offsets, triggers, "right") - 1
        starts = np.union1d(
            offsets[:-1], triggers[triggers + self.width <= offsets[fragment_ids + 1]]
        )
        fragment_starts = np.searchsorted(starts, offsets[:-1])
        ends = np.append(starts[1:] + self.width, len(data))
        ends[fragment_starts[1:] - 1] = offsets[1:-1]
        sizes = ends - starts

        rows = sliding_window_view(np.pad(data, (0, self.length)), self.length)[starts]
        rows *= (
            np.arange(self.length, dtype=np.uint16) < sizes.astype(np.uint16)[:, None]
        )
        sort_keys = np.hstack([rows, sizes.astype(">u2").view(np.uint8).reshape(-1, 2)])
        parse = _dense_ranks(sort_keys.view(f"V{self.length + 2}").ravel())
        unique_indices = np.empty(parse.max() + 1, np.int64)
        unique_indices[parse] = np.arange(len(parse))
        return rows[unique_indices], sizes[unique_indices], parse, fragment_starts
