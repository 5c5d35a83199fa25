"""Sliding-window SimHash fingerprints and Hamming distance search."""

import numpy as np

from coppice.llm.batches import offsets

MAX_FEATURES = 255

_NUM_BLOCKS = 4
_BLOCK_VALUES = 2**16
_WINDOW_BATCH_SIZE = 4096


def window_fingerprints(
    features: np.ndarray, window_sizes: list[int]
) -> dict[int, np.ndarray]:
    """Compute the SimHash (Charikar, 2002) of every window of 64-bit ``features``, for each size.

    Each of the 64 bit positions has a one-byte counter, packed eight to a machine word. A window's
    counts are the difference of two prefix sums, which is valid for windows of up to
    ``MAX_FEATURES`` features.
    """
    fingerprints = {
        size: np.empty(max(len(features) - size + 1, 0), np.uint64)
        for size in window_sizes
    }
    for start in range(0, len(features), _WINDOW_BATCH_SIZE):
        batch = features[
            start : start + _WINDOW_BATCH_SIZE + max(window_sizes, default=0)
        ]
        prefix_sums = np.zeros((len(batch) + 1, 8), np.uint64)
        bits = np.unpackbits(batch.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        np.cumsum(bits, axis=0, out=prefix_sums[1:])
        for size, out in fingerprints.items():
            out = out[start : start + _WINDOW_BATCH_SIZE]
            bit_counts = (
                prefix_sums[size : size + len(out)] - prefix_sums[: len(out)]
            ).view(np.uint8)
            out[:] = np.packbits(bit_counts > size // 2).view(np.uint64)
    return fingerprints


class HammingIndex:
    """Finds all indexed fingerprints within ``radius`` bits of a query (Norouzi et al., 2012).

    Uses multi-index hashing with four blocks per fingerprint. Two fingerprints within the radius
    differ by at most a quarter of it in some block, so each fingerprint is indexed under every
    block value within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            postings = (keys.argsort(kind="stable") // len(flip_masks)).astype(np.int32)
            self._tables.append(
                (counts > 0, offsets(counts).astype(np.int32), postings)
            )

    def near(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, fingerprint index) pairs within the Hamming radius."""
        matches = set()
        for block, (is_occupied, bucket_offsets, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            query_indices = np.flatnonzero(is_occupied.take(block))
            keys = block.take(query_indices)
            cursors = bucket_offsets.take(keys)
            ends = bucket_offsets[1:].take(keys)
            while len(query_indices):
                candidates = postings.take(cursors)
                diff_bits = queries.take(query_indices) ^ self._fingerprints.take(
                    candidates
                )
                within_radius = np.flatnonzero(
                    np.bitwise_count(diff_bits) <= self._radius
                )
                matches.update(
                    zip(
                        query_indices[within_radius].tolist(),
                        candidates[within_radius].tolist(),
                    )
                )
                cursors += 1
                active = np.flatnonzero(cursors < ends)
                query_indices = query_indices.take(active)
                cursors = cursors.take(active)
                ends = ends.take(active)
        return matches


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T)
