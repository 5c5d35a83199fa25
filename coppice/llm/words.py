"""Vectorised word splitting and hashing for batches of texts, without a Python object per word."""

import sys
from collections.abc import Sequence

import numpy as np

from coppice.llm.batches import offsets, offsets_to_group_ids
from coppice.llm.documents import WHITESPACE

_GAP, _LETTER, _IDEOGRAPH = range(3)
# Kana and the common Han characters, which are written without spaces.
_IDEOGRAPHS = slice(0x3040, 0xA000)
_HASH_BASE = 0x9E3779B97F4A7C15


def non_whitespace_alphabet() -> np.ndarray:
    """Build a character class table in which words are delimited by ASCII whitespace."""
    alphabet = np.full(sys.maxunicode + 1, _LETTER, np.uint8)
    alphabet[list(WHITESPACE.encode())] = _GAP
    return alphabet


def alphanumeric_alphabet() -> np.ndarray:
    """Build a character class table in which words are alphanumeric runs or single ideographs."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    alphabet = np.char.isalnum(characters).astype(np.uint8)
    alphabet[_IDEOGRAPHS] *= _IDEOGRAPH
    return alphabet


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """The words of a batch of texts, stored in flat arrays.

    Attributes:
        codes: The code points of all texts, with a newline after each text.
        origins: The start offset of each text in ``codes``.
        starts, ends: The start and end offsets of each word in ``codes``.
        bounds: Text ``i`` contains the words from ``bounds[i]`` up to ``bounds[i + 1]``.
        owner: The index of the text that each word belongs to.
    """

    def __init__(self, texts: Sequence[str], alphabet: np.ndarray) -> None:
        self._joined = "\n".join((*texts, ""))
        self.codes = np.frombuffer(self._joined.encode("utf-32-le"), "<u4")
        self.origins = offsets([len(text) + 1 for text in texts])

        char_classes = alphabet.take(self.codes)
        is_class_change = char_classes != np.roll(char_classes, 1)
        boundaries = np.flatnonzero(is_class_change | (char_classes == _IDEOGRAPH))
        word_start_idx = np.flatnonzero(char_classes[boundaries] != _GAP)
        self.starts = boundaries[word_start_idx]
        self.ends = boundaries[word_start_idx + 1]
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.owner = offsets_to_group_ids(self.bounds)

        # Polynomial prefix sums give the hash of any substring in constant time.
        self._powers = np.full(len(self.codes) + 1, _HASH_BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(self.codes * self._powers[:-1], out=self._sums[1:])

    def spelled(self, first: int, end: int) -> list[str]:
        """Return the words from index ``first`` to ``end`` (exclusive) as strings."""
        spans = zip(self.starts[first:end].tolist(), self.ends[first:end].tolist())
        return [self._joined[start:stop] for start, stop in spans]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self._hash(self.starts, self.ends)

    def prefix_hashes(self, selected: np.ndarray, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of the ``selected`` words, which must be no shorter."""
        starts = self.starts[selected]
        return self._hash(starts, starts + length)

    def run_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the word n-gram starting at each word, truncated at the end of its text."""
        word_hashes = self.hashes()
        remaining = self.words_left()
        ngrams = word_hashes
        for step in range(1, ngram_size):
            ngrams = np.where(
                remaining > step,
                ngrams * np.uint64(_HASH_BASE) + np.roll(word_hashes, -step),
                ngrams,
            )
        return mix64(ngrams)

    def words_left(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return self.bounds[self.owner + 1] - np.arange(len(self.owner))

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        size = len(self.codes)
        aligned = (self._sums[ends] - self._sums[starts]) * self._powers[size - starts]
        aligned *= np.uint64(pow(_HASH_BASE, -size, 2**64))
        return mix64(aligned + (ends - starts).astype(np.uint64))
