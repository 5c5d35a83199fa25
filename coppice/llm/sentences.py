"""Sentence segmentation and feature extraction for scoring batches of texts."""

from collections.abc import Iterator, Sequence

import numpy as np

from coppice.llm.batches import offsets_to_group_ids
from coppice.llm.words import Words

_SENTENCE_ENDS = np.array([ord(char) for char in ".!?\n。！？"], np.uint32)
# Word prefixes are a language-independent approximation of stemming.
_PREFIX_LENGTHS = range(3, 9)
_FILTER_BITS = 20


class Sentences:
    """Sentences in a batch of texts, split on periods, question and exclamation marks and newlines.

    Attributes:
        row: Index of the text that contains each sentence.
        starts, ends: Code point offsets of each sentence in its text, from first to last word.
    """

    def __init__(self, texts: Sequence[str], alphabet: np.ndarray) -> None:
        # The dotted capital I is the only letter that gets longer when lowercased.
        self._words = words = Words(
            [text.replace("İ", "I").lower() for text in texts], alphabet
        )
        delimiter_offsets = np.flatnonzero(
            np.isin(words.codes, _SENTENCE_ENDS, kind="sort")
        )
        boundaries = np.unique(
            np.append(np.searchsorted(words.starts, delimiter_offsets), 0)
        )
        self._of_word = offsets_to_group_ids(boundaries)
        self.row = words.owner[boundaries[:-1]]
        self.starts = words.starts[boundaries[:-1]] - words.origins[self.row]
        self.ends = words.ends[boundaries[1:] - 1] - words.origins[self.row]

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sentence ids and feature hashes for whole words, then for each prefix length."""
        words = self._words
        yield self._of_word, words.hashes().view(np.int64)
        for prefix_length in _PREFIX_LENGTHS:
            word_indices = np.flatnonzero(words.ends - words.starts >= prefix_length)
            yield self._of_word[word_indices], ~words.prefix_hashes(
                word_indices, prefix_length
            ).view(np.int64)

    def matches(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (sentence id, feature index) matches in the sorted ``vocabulary``."""
        mask = 2**_FILTER_BITS - 1
        prefilter = np.zeros(mask + 1, bool)
        prefilter[vocabulary & mask] = True
        pairs = []
        for sentence_ids, hashes in self.features():
            candidates = np.flatnonzero(prefilter.take(hashes & mask))
            indices = np.minimum(
                np.searchsorted(vocabulary, hashes[candidates]), len(vocabulary) - 1
            )
            pairs.append(
                (sentence_ids[candidates] << 32 | indices)[
                    vocabulary[indices] == hashes[candidates]
                ]
            )
        pairs = np.unique(np.concatenate(pairs))
        return pairs >> 32, pairs & 0xFFFFFFFF
