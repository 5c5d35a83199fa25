"""Detect benchmark contamination by searching a batch of texts for a block of benchmark items."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from coppice.llm.simhash import MAX_FEATURES, HammingIndex, window_fingerprints
from coppice.llm.words import Words, alphanumeric_alphabet

Shingle = tuple[str, ...]

# Window sizes in bigrams. Sizes grow by 25% so that a few scans cover all item lengths, and are
# odd to avoid ties in the SimHash majority vote.
_WINDOW_SIZES = sorted({min(int(1.25**step) | 1, MAX_FEATURES) for step in range(26)})


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for flagging a document as contaminated by a benchmark item.

    Words are alphanumeric sequences, and matching ignores case, spacing and punctuation. Shingles
    are weighted by character count, since longer words are rarer. Items shorter than
    ``shingle_words`` words have no shingles and cannot be distinguished from ordinary text.

    Attributes:
        threshold: The minimum fraction of an item's shingle weight that must appear within a
            single item-length span of the document.
        radius: The maximum Hamming distance between the 64-bit fingerprints of a window and an item
            for them to be compared. Exact copies are found at any radius. Each window scans 0.8%
            of the fingerprints for a radius up to 11, 0.1% up to 7 and 0.006% up to 3.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11

    def __post_init__(self) -> None:
        if self.shingle_words < 2 or not 0 < self.threshold <= 1 or self.radius < 0:
            raise ValueError(f"unusable settings: {self}")


class ContaminationIndex:
    """An index of benchmark item fingerprints, keyed by window size.

    Each item is indexed at its full length and at the length of the shortest excerpt that counts
    as contamination, both rounded down to a supported window size.
    """

    def __init__(self, items: Sequence[str], rule: ContaminationRule) -> None:
        self._rule = rule
        self._alphabet = alphanumeric_alphabet()
        words = self._words(items)
        bigrams = words.run_hashes(2)
        self._lengths = np.diff(words.bounds).tolist()
        self._shingles: dict[int, Counter[Shingle]] = {}
        self._sources: dict[int, list[tuple[int, int]]] = defaultdict(list)
        hashes = defaultdict(list)
        for item, (start, length) in enumerate(zip(words.bounds, self._lengths)):
            if length < rule.shingle_words:
                continue
            self._shingles[item] = Counter(
                self._shingled(words.spelled(start, start + length))
            )
            sizes = {
                _window_size(length - 1),
                _window_size(math.ceil(rule.threshold * length) - 1),
            }
            windows = window_fingerprints(
                bigrams[start : start + length - 1], list(sizes)
            )
            for size, simhashes in windows.items():
                for offset in {
                    *range(0, len(simhashes), max(size // 8, 1)),
                    len(simhashes) - 1,
                }:
                    hashes[size].append(simhashes[offset])
                    self._sources[size].append((item, offset))
        self._indexes = {
            size: HammingIndex(np.array(hashes[size]), rule.radius) for size in hashes
        }

    def leaks(self, texts: Sequence[str]) -> dict[tuple[int, int], float]:
        """Return the similarity of each (text index, item index) pair that meets the threshold."""
        words = self._words(texts)
        scores: dict[tuple[int, int], float] = defaultdict(float)
        for row, item, start in sorted(set(self._candidates(words))):
            if scores[row, item] < 1:
                length = self._lengths[item]
                span_start = max(start - length // 2, words.bounds[row])
                span_end = min(start + 2 * length, words.bounds[row + 1])
                similarity = self._similarity(words.spelled(span_start, span_end), item)
                scores[row, item] = max(scores[row, item], similarity)
        return {
            pair: score
            for pair, score in scores.items()
            if score >= self._rule.threshold
        }

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield candidate matches as (text index, item index, approximate starting word offset)."""
        remaining_words = words.words_left()
        for size, hashes in window_fingerprints(
            words.run_hashes(2), list(self._indexes)
        ).items():
            for pos, entry in self._indexes[size].near(hashes):
                if remaining_words[pos] > size:
                    item, offset = self._sources[size][entry]
                    row = int(words.owner[pos])
                    # Adjacent windows match together, so round the start to share one comparison.
                    remainder = (pos - offset - words.bounds[row]) % (
                        self._lengths[item] // 2
                    )
                    yield row, item, int(pos - offset - remainder)

    def _similarity(self, words: list[str], item: int) -> float:
        """Return the item's maximum weighted containment in any item-length window of ``words``."""
        missing = self._shingles[item].copy()
        span = missing.total()
        total_weight = sum(_shingle_weight(key) * n for key, n in missing.items())
        shingles = self._shingled(words)
        overlap = max_overlap = 0
        for pos, incoming in enumerate(shingles):
            if pos >= span and (outgoing := shingles[pos - span]) in missing:
                missing[outgoing] += 1
                overlap -= _shingle_weight(outgoing) * (missing[outgoing] > 0)
            if incoming in missing:
                overlap += _shingle_weight(incoming) * (missing[incoming] > 0)
                missing[incoming] -= 1
                max_overlap = max(max_overlap, overlap)
        return max_overlap / total_weight

    def _words(self, texts: Sequence[str]) -> Words:
        return Words([text.casefold() for text in texts], self._alphabet)

    def _shingled(self, words: list[str]) -> list[Shingle]:
        return list(
            zip(*(words[offset:] for offset in range(self._rule.shingle_words)))
        )


def _shingle_weight(shingle: Shingle) -> int:
    return sum(map(len, shingle))


def _window_size(n_bigrams: int) -> int:
    return _WINDOW_SIZES[max(bisect_right(_WINDOW_SIZES, n_bigrams) - 1, 0)]
