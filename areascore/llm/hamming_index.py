"""Multi-index hashing to find all indexed fingerprints within a Hamming radius of a query.

Each fingerprint is split into four 16-bit blocks, each with its own table. Two fingerprints within
``radius`` bits differ by at most ``radius // 4`` bits in at least one block, so probing every table
at all values within that distance of the query's block gives no false negatives (Norouzi, Punjani
and Fleet, 2012).
"""

import numpy as np

from areascore.llm.corpus import expand_run_indices

N_BLOCKS = 4
BLOCK_VALUES = 2**16
PROBES_PER_BATCH = 2**18


def build_probe_masks(radius: int) -> np.ndarray:
    """Return the XOR masks by which the closest block of a pair within ``radius`` can differ."""
    masks = np.arange(BLOCK_VALUES, dtype=np.uint16)
    return masks[np.bitwise_count(masks) <= radius // N_BLOCKS]


class HammingIndex:
    """An index of unsigned 64-bit ``fingerprints``."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self._fingerprints = fingerprints
        blocks = _split_blocks(fingerprints)
        self._rows = np.argsort(blocks, axis=1, kind="stable")
        self._values = np.take_along_axis(blocks, self._rows, axis=1)

    def neighbours(
        self, queries: np.ndarray, radius: int, masks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all distinct pairs within ``radius``.

        ``masks`` comes from :func:`build_probe_masks` for the same radius and can be reused across
        indexes.
        """
        n_rows = len(self._fingerprints)
        batch_size = max(1, PROBES_PER_BATCH // len(masks))
        pair_keys = [np.empty(0, np.int64)]
        for values, rows, query_blocks in zip(
            self._values, self._rows, _split_blocks(queries)
        ):
            occupied = np.zeros(BLOCK_VALUES, bool)
            occupied[values] = True
            for start in range(0, len(queries), batch_size):
                probes = (
                    query_blocks[start : start + batch_size, None] ^ masks
                ).ravel()
                hits = np.flatnonzero(occupied.take(probes))
                low, high = (
                    values.searchsorted(probes[hits], side)
                    for side in ("left", "right")
                )
                hit_idx, offset = expand_run_indices(high - low)
                query = start + hits[hit_idx] // len(masks)
                row = rows[low[hit_idx] + offset]
                in_radius = (
                    np.bitwise_count(queries[query] ^ self._fingerprints[row]) <= radius
                )
                pair_keys.append(query[in_radius] * n_rows + row[in_radius])
        return np.divmod(np.unique(np.concatenate(pair_keys)), n_rows)


def _split_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints).view(np.uint16).reshape(-1, N_BLOCKS).T
