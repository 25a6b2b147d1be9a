"""Tokenizer loading, cached per worker, and pre-tokenization. Merges never cross pre-token boundaries."""

import functools
import itertools
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from txnsieve.errors import SettingError
from txnsieve.llm.batches import unflatten_bytes, flatten_bytes, split_oversized_text
from txnsieve.llm.letters import CharacterTable, to_code_points

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Contraction suffixes that byte-level BPE splits off together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _SYMBOL, _WHITE = range(4)
_TEXT_BATCH_SIZE = 2048


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``tokenizers`` file (``.json``) or a SentencePiece model (``.model``)."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Read ``name`` from ``directory`` (default: ``$TOKENIZER_DIR``). Executors do not need access to the file."""
        path = Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        if path.suffix not in (".json", ".model") or not path.is_file():
            raise SettingError(
                f"{path} is not a .json or .model file; pass its folder or set {TOKENIZER_DIR_ENV_VAR}"
            )
        return cls(path.suffix, path.read_bytes())


class Tokenizer:
    """Generic tokenizer without truncation, padding or added special tokens.

    Treats each text as a single pre-token, since no smaller split is guaranteed to be safe.
    """

    def __init__(
        self, backend: tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor
    ):
        self._library = backend

    def encode(self, texts: list[str]) -> itertools.chain[list[int]]:
        """Return the backend's token ids for each text."""
        return itertools.chain.from_iterable(
            map(self._encode, itertools.batched(texts, _TEXT_BATCH_SIZE))
        )

    def _encode(self, texts: tuple[str, ...]) -> list[list[int]]:
        if isinstance(self._library, tokenizers.Tokenizer):
            return [
                encoding.ids
                for encoding in self._library.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        return self._library.encode(list(texts), num_threads=1)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens and each text's offset into it.

        Concatenating the token ids of a text's pre-tokens gives the token ids of the full text.
        """
        return texts, np.arange(len(texts) + 1)


class ByteLevelTokenizer(Tokenizer):
    """Byte-level BPE tokenizer with vectorized pre-tokenization.

    A pre-token is a contraction, a special token, or a run of one character class with at most one
    leading space. Character classes are derived from the backend, so both use the same Unicode version.
    """

    def __init__(self, backend: tokenizers.Tokenizer):
        super().__init__(backend)
        self._classes = CharacterTable(self._class_of, np.int8)
        special_tokens = sorted(
            (
                token.content.encode()
                for token in backend.get_added_tokens_decoder().values()
            ),
            key=len,
        )
        self._special = re.compile(
            b"|".join(map(re.escape, reversed(special_tokens))) or b"(?!)"
        )

    @staticmethod
    def suits(backend: tokenizers.Tokenizer) -> bool:
        """Return whether the backend uses standard byte-level pre-tokenization with no other preprocessing."""
        pre_tokenizer = backend.pre_tokenizer
        special_tokens = backend.get_added_tokens_decoder().values()
        return (
            backend.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip
                or token.rstrip
                or token.single_word
                or " " in token.content
                for token in special_tokens
            )
        )

    def _class_of(self, character: str) -> int:
        for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SYMBOL, "!")):
            if (
                len(self._library.pre_tokenizer.pre_tokenize_str(example + character))
                == 1
            ):
                return char_class
        return _WHITE

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if parts := split_oversized_text(texts):
            concatenated = pa.concat_arrays(
                [self.pre_tokens(part)[0] for part in parts]
            )
            return concatenated, np.array([0, len(concatenated)])
        data, text_offsets = flatten_bytes(texts)
        char_to_byte = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        text_spans = itertools.pairwise(text_offsets.tolist())
        match_spans = [
            match.span()
            for start, end in text_spans
            for match in self._special.finditer(data, start, end)
        ]
        special_token_spans = np.searchsorted(char_to_byte, match_spans).reshape(-1, 2)

        code_points, char_offsets = to_code_points(texts)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[char_offsets] = is_boundary[special_token_spans] = True
        is_start = self._starts(code_points, is_boundary)
        for start, end in special_token_spans:
            is_start[start + 1 : end] = False
        split_offsets = char_to_byte[is_start]
        return unflatten_bytes(data, split_offsets, pa.string()), np.searchsorted(
            split_offsets, text_offsets
        )

    def _starts(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a pre-token, given the text and special token boundaries."""
        classes = self._classes[code_points]
        after_whitespace = (
            (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_boundary[1:-1]
        )
        is_start = is_boundary.copy()
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & ~(
            after_whitespace & (code_points[:-1] == ord(" "))
        )
        is_start[:-2] |= after_whitespace
        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_boundary[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start


@functools.lru_cache(maxsize=1)
def load(file: TokenizerFile) -> Tokenizer:
    """Load and cache the tokenizer for ``file``. It is single-threaded because Spark already runs one task per core."""
    if file.suffix == ".model":
        return Tokenizer(sentencepiece.SentencePieceProcessor(model_proto=file.content))
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    backend = tokenizers.Tokenizer.from_buffer(file.content)
    backend.no_truncation()
    backend.no_padding()
    return (
        ByteLevelTokenizer(backend)
        if ByteLevelTokenizer.suits(backend)
        else Tokenizer(backend)
    )
