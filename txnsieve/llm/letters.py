"""Vectorized character operations on batches of texts, represented as code point arrays."""

import sys
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnsieve.llm.batches import flatten_bytes, lengths_to_offsets

WORD_SEPARATOR = 0


class CharacterTable:
    """Lookup table from code points to integers, with each entry computed and cached on first access."""

    def __init__(self, map_char: Callable[[str], int], dtype: type[np.signedinteger]):
        self._rule = map_char
        self._values = np.full(sys.maxunicode + 1, -1, dtype)

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._values.take(code_points)
        if values.min(initial=0) >= 0:
            return values
        for code_point in np.unique(code_points[values < 0]):
            self._values[code_point] = self._rule(chr(code_point))
        return self._values.take(code_points)


def _fold_case(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else WORD_SEPARATOR
    )


_CASE_FOLD_TABLE = CharacterTable(_fold_case, np.int32)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and each text's offset into them."""
    code_points = np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and offsets in the same format as ``to_code_points``.

    ``WORD_SEPARATOR`` pads both ends of each text and replaces everything except letters and marks.
    """
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    )
    return _CASE_FOLD_TABLE[code_points].view(np.uint32), offsets
