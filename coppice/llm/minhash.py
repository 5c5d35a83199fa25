"""Word shingle sets and their MinHash sketches.

Signatures use one-permutation hashing (Li et al., 2012): each shingle is hashed once, the hash
space is split into equal bins, and each bin keeps its minimum. Empty bins are filled by optimal
densification (Shrivastava, 2017).
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coppice.llm.batches import offsets
from coppice.llm.words import Words, mix64, non_whitespace_alphabet

# Minimum number of bits per shingle in a parity bitmap.
_PARITY_BITS = 4


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Texts are split into words on ASCII whitespace, with only A to Z lowercased. A text's shingle
    set contains its distinct n-grams of ``shingle_words`` words. A shorter text forms a single
    shingle.

    Attributes:
        threshold: The minimum Jaccard similarity for two sets to be near duplicates.
        bands, band_size: Two sets are a candidate pair if all ``band_size`` MinHash values match
            in at least one of the ``bands``. For large sets, the defaults miss about one in 200,000
            pairs at similarity 0.8, and far fewer above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(f"unusable settings: {self}")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def shingle_set(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the exact, unhashed set of word shingles in a UTF-8 text."""
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    )


class MinHashSketcher:
    """Computes MinHash sketches for batches of texts."""

    def __init__(self, similarity: MinHashConfig) -> None:
        self._similarity = similarity
        self._alphabet = non_whitespace_alphabet()
        self._bins = n_bins = similarity.bands * similarity.band_size
        hashes = mix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64)).reshape(
            n_bins, n_bins
        )
        # Each bin has its own probe order for densification.
        self._donors = hashes.argsort(axis=1)
        self._salts = hashes[0]

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return ``n_shingles``, ``buckets`` (one LSH key per band) and ``parity`` for each text.

        ``parity`` is a bitmap in which each shingle flips one bit (Sandes et al., 2020). The
        Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric
        difference. The bitmap length is a power of two that grows with the set, and XORing its two
        halves gives the next smaller bitmap.
        """
        n_rows = len(texts)
        row_ids, shingles = self._distinct_shingles(texts)
        sizes = np.bincount(row_ids, minlength=n_rows)
        salted = mix64(self._signatures(row_ids, shingles, n_rows) ^ self._salts)
        band_keys = salted.reshape(-1, self._similarity.band_size).sum(axis=1)

        n_longs = 2 ** np.ceil(
            np.log2(np.maximum(sizes * _PARITY_BITS / 64, 1))
        ).astype(np.int64)
        bounds = offsets(n_longs)
        bit_pos = 64 * bounds[row_ids] + (
            shingles.view(np.int64) & (64 * n_longs[row_ids] - 1)
        )
        parity = np.packbits(
            np.bincount(bit_pos, minlength=64 * bounds[-1]).astype(np.uint8) & 1
        )
        return {
            "n_shingles": pa.array(sizes),
            "buckets": _to_int64_list_array(
                band_keys, offsets([self._similarity.bands] * n_rows)
            ),
            "parity": _to_int64_list_array(parity, bounds),
        }

    def _distinct_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and distinct shingle hashes, sorted per text."""
        shingle_size = self._similarity.shingle_words
        words = Words(pc.ascii_lower(texts).to_pylist(), self._alphabet)
        is_first = np.diff(words.owner, prepend=-1) > 0
        is_valid = is_first | (words.words_left() >= shingle_size)
        row_ids = words.owner[is_valid]
        shingles = words.run_hashes(shingle_size)[is_valid]
        for text_shingles in np.split(shingles, np.flatnonzero(is_first[is_valid])):
            text_shingles.sort()
        is_distinct = is_first[is_valid] | (shingles != np.roll(shingles, 1))
        return row_ids[is_distinct], shingles[is_distinct]

    def _signatures(
        self, row_ids: np.ndarray, shingles: np.ndarray, n_rows: int
    ) -> np.ndarray:
        n_bins = self._bins
        cells = row_ids * n_bins + (
            (shingles >> np.uint64(32)).astype(np.int64) * n_bins >> 32
        )
        is_minimum = np.diff(cells, prepend=-1) > 0
        minima = np.zeros(n_rows * n_bins, np.uint64)
        filled = np.zeros(n_rows * n_bins, bool)
        minima[cells[is_minimum]], filled[cells] = shingles[is_minimum], True

        # Most empty bins fill within a few probes, so double the probe count for those remaining.
        empty, n_probes = np.flatnonzero(~filled), 0
        while len(empty) and n_probes < n_bins:
            bin_ids = empty % n_bins
            probes = (empty - bin_ids)[:, None] + self._donors[
                bin_ids, n_probes : 2 * n_probes + 2
            ]
            sources = probes[np.arange(len(empty)), filled[probes].argmax(axis=1)]
            found = filled[sources]
            minima[empty[found]] = minima[sources[found]]
            empty, n_probes = empty[~found], 2 * n_probes + 2
        return minima.reshape(n_rows, n_bins)


def _to_int64_list_array(data: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), data.view(np.int64))
