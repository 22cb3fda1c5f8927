"""Per-task, word-level operations on Arrow batches of text."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NON_WORD_TO_SPACE = re.sub(rb"\W", b" ", bytes(range(256)))
_END_OF_TEXT = -1


class WordBatch:
    """A batch of non-null texts, tokenised into words of ASCII letters, digits and underscores.

    ``codes`` holds the dictionary-encoded words in order, with a sentinel after each text. Each distinct word is
    therefore evaluated only once, and no phrase match can span two texts.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.count = len(texts)
        _, offsets, data = texts.buffers()
        cleaned_data = pa.py_buffer(data.to_pybytes().translate(_NON_WORD_TO_SPACE))
        cleaned_texts = pa.Array.from_buffers(
            texts.type, self.count, [None, offsets, cleaned_data], offset=texts.offset
        )
        tokens = pc.ascii_split_whitespace(cleaned_texts)
        encoded = tokens.flatten().dictionary_encode()
        self._numbers = {
            word: code
            for code, word in enumerate(
                encoded.dictionary.to_numpy(zero_copy_only=False)
            )
        }
        self.codes = np.insert(
            encoded.indices.to_numpy(), tokens.offsets.to_numpy()[1:], _END_OF_TEXT
        )
        self.replace([""], [])

    def passing(self, predicate: Callable[[str], object]) -> np.ndarray:
        """Return a boolean mask over ``codes`` marking the words that satisfy ``predicate``."""
        return np.array([*map(bool, map(predicate, self._numbers)), False]).take(
            self.codes
        )

    def repeats(self) -> np.ndarray:
        """Return a boolean mask over ``codes`` marking the words that equal the previous word."""
        return (self.codes == np.roll(self.codes, 1)) & (self.codes != _END_OF_TEXT)

    def drop(self, mask: np.ndarray) -> None:
        """Remove the words where ``mask`` is true."""
        self.codes = self.codes[~mask]

    def ends(self) -> np.ndarray:
        """Return the index in ``codes`` of each end-of-text sentinel."""
        return np.flatnonzero(self.codes == _END_OF_TEXT)

    def find(self, phrase: Sequence[str]) -> np.ndarray:
        """Return the start index in ``codes`` of every match of ``phrase``, including overlapping matches."""
        if not phrase or any(word not in self._numbers for word in phrase):
            return np.empty(0, np.intp)
        starts = np.flatnonzero(self.codes == self._numbers[phrase[0]])
        for offset, word in enumerate(phrase[1:], 1):
            starts = starts[self.codes[starts + offset] == self._numbers[word]]
        return starts

    def replace(self, phrase: Sequence[str], replacement: Sequence[str]) -> None:
        """Replace all non-overlapping matches of ``phrase``, from left to right."""
        starts = _non_overlapping_starts(self.find(phrase), len(phrase))
        length_diff = len(phrase) - len(replacement)
        if not starts.size:
            return
        if length_diff > 0:
            self.codes = np.delete(self.codes, starts[:, None] + np.arange(length_diff))
        elif length_diff < 0:
            self.codes = np.insert(
                self.codes, starts.repeat(-length_diff), _END_OF_TEXT
            )
        starts = starts - length_diff * np.arange(starts.size)
        for offset, word in enumerate(replacement):
            self.codes[starts + offset] = self._numbers.setdefault(
                word, len(self._numbers)
            )

    def joined(self) -> pa.Array:
        """Return each text's words joined by single spaces."""
        words = pa.array(list(self._numbers), pa.string()).take(
            self.codes[self.codes != _END_OF_TEXT]
        )
        offsets = np.append(0, self.ends() - np.arange(self.count))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")


def _non_overlapping_starts(starts: np.ndarray, length: int) -> np.ndarray:
    """Greedily select the start indices of non-overlapping matches, from left to right."""
    if (np.diff(starts) >= length).all():
        return starts
    selected = [starts[0]]
    for start in starts[1:]:
        if start >= selected[-1] + length:
            selected.append(start)
    return np.array(selected)
