"""MinHash signatures with LSH banding, so that similar sets are likely to share a band key."""

from dataclasses import dataclass

import numpy as np

from membermix.llm.shingles import hash_windows


@dataclass(frozen=True)
class Banding:
    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float = 0.999, max_hashes: int = 96
    ) -> "Banding":
        """Return the most selective banding that achieves `recall` at similarity `threshold`."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one row of band keys per set. `hashes` is the concatenated sets, all non-empty."""
        shape = self.bands, self.rows
        multipliers = (
            np.random.default_rng(0).integers(2**32, size=shape, dtype=np.uint32) | 1
        )
        values = hashes.astype(np.uint32)
        offsets = np.cumsum(sizes) - sizes
        band_keys = np.empty((len(sizes), self.bands), np.int64)
        for band in range(self.bands):
            min_hashes = [
                np.minimum.reduceat(values * multiplier, offsets)
                for multiplier in multipliers[band]
            ]
            key_parts = np.array([np.full(len(sizes), band), *min_hashes], np.uint64)
            band_keys[:, band] = hash_windows(key_parts, len(key_parts))[0]
        return band_keys
