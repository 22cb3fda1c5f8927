"""Tokenise texts with a word-level cache, so that the tokenizers library encodes each distinct word only once.

Texts are split only at known token boundaries, so the token ids match those from encoding the whole text.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starsift.llm.batches import unflatten_bytes, flatten_bytes

SPACE_MARKER = "▁"
TOKEN_IDS_TYPE = pa.list_(pa.int32())

_WHITESPACE_SEPARATORS = " \n"
_PUNCTUATION_SEPARATORS = ",.!"
_WORDS_PER_CALL = 2048


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def set_tokenizer_threads(threads: int) -> None:
    """Set the thread count for batch encoding. The library's thread pool cannot be resized once it has started."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    if threads > 1:
        os.environ["RAYON_NUM_THREADS"] = str(threads)


def encode_batch(tokenizer: Tokenizer, words: Sequence[str]) -> list[list[int]]:
    """Return the token ids of each word, without adding special tokens."""
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
    ]


class WordSplitter:
    """Splits before a space or newline that follows non-whitespace, and before ``,``, ``.`` or ``!`` after a letter.

    A separator is disabled if it would split any of the ``protected_tokens``.
    """

    def __init__(
        self,
        protected_tokens: Iterable[str],
        separators: str = _WHITESPACE_SEPARATORS + _PUNCTUATION_SEPARATORS,
    ) -> None:
        # Bit-flag lookup tables. The first is indexed by the two preceding bytes, the second by the current byte.
        self._allowed_after = np.ones((256, 256), np.uint8)
        self._separators = np.zeros(256, np.uint8)
        for character in map(chr, range(0x3001)):
            *leading_bytes, last_byte = character.encode()
            suffix = (leading_bytes[-1] if leading_bytes else slice(None), last_byte)
            if character.isspace() or character == SPACE_MARKER:
                self._allowed_after[suffix] = 0
            elif re.fullmatch("[A-Za-zÀ-ÖØ-öø-ſА-я]", character):
                self._allowed_after[suffix] = 3
        for separator in separators:
            self._separators[ord(separator)] = (
                1 if separator in _WHITESPACE_SEPARATORS else 2
            )
        data, offsets = flatten_bytes(pa.array(protected_tokens, pa.string()))
        self._separators[data[np.setdiff1d(self._cuts(data), offsets)]] = 0

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of words. Also return each text's start offset, followed by the word count."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[self._cuts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        return unflatten_bytes(data, boundaries), np.searchsorted(boundaries, offsets)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        candidates = (
            np.flatnonzero(
                data[1:] <= ord(max(_WHITESPACE_SEPARATORS + _PUNCTUATION_SEPARATORS))
            )
            + 1
        )
        return candidates[
            self._separators[data[candidates]]
            & self._allowed_after[data[candidates - 2], data[candidates - 1]]
            > 0
        ]


class WordEncoder:
    """Encodes batches of texts using a word cache, which is cleared when it exceeds ``max_cache_bytes``.

    ``encode_words`` returns a record batch with one row per word and the word's token ids in the ``ids`` column.
    """

    def __init__(
        self,
        splitter: WordSplitter,
        encode_words: Callable[[Sequence[str]], pa.RecordBatch],
        max_cache_bytes: int = 40 * 2**20,
    ) -> None:
        self._cutter = splitter
        self._encode = encode_words
        self._memory_bytes = max_cache_bytes
        self._forget()

    def encode(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, pa.RecordBatch, np.ndarray]:
        """Return the token ids per text, one row per word, and each text's start offset, followed by the row count."""
        if self._words.nbytes + self._rows.nbytes > self._memory_bytes:
            self._forget()
        words, word_offsets = self._cutter.cut(texts)
        words = words.dictionary_encode()
        positions = self._learn(words.dictionary)
        rows = self._rows.take(positions).take(words.indices)
        ids = rows["ids"]
        return (
            pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values),
            rows,
            word_offsets,
        )

    def _learn(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, then return each word's position in the cache."""
        match_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        positions = np.full(len(distinct_words), -1)
        positions[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        new_words = distinct_words.filter(positions < 0)
        positions[positions < 0] = len(self._words) + np.arange(len(new_words))
        decoded = (word.decode(errors="replace") for word in new_words.to_pylist())
        self._rows = pa.concat_batches(
            [
                self._rows,
                *map(self._encode, itertools.batched(decoded, _WORDS_PER_CALL)),
            ]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return positions

    def _forget(self) -> None:
        self._words, self._rows = pa.array([], pa.large_binary()), self._encode([])
