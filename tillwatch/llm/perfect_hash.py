"""A minimal perfect hash function using hash-and-displace (Belazzougui et al., 2009).

It maps n distinct 64-bit fingerprints to slots 0 to n - 1 without collisions. Buckets hold two
fingerprints on average, and each stores one 32-bit pilot: the seed that hashes its members to free
slots or, if negative, the bitwise complement of its only member's slot.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from tillwatch.llm.common.text import splitmix64_hash

PILOT_DTYPE = np.dtype("<i4")


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Fingerprint each 64-bit key. The mapping is one-to-one, so there are no false positives."""
    return splitmix64_hash(np.asarray(keys, np.int64).view(np.uint64))


def bucket_count(n_slots: int) -> int:
    return n_slots // 2 + 1


def compute_buckets(fingerprints: np.ndarray, n_slots: int) -> np.ndarray:
    return (fingerprints % np.uint64(bucket_count(n_slots))).astype(np.int64)


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return each fingerprint's slot, given its bucket's pilot. Unknown keys also map to a slot."""
    hashed_slots = splitmix64_hash(fingerprints + pilots.astype(np.uint64)) % np.uint64(
        n_slots
    )
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find each bucket's pilot, placing the largest buckets first while most slots are free."""
    n_slots = len(fingerprints)
    if len(np.unique(fingerprints)) < n_slots:
        raise ValueError("A perfect hash needs distinct keys")
    buckets = compute_buckets(fingerprints, n_slots)
    sizes = np.bincount(buckets, minlength=bucket_count(n_slots))
    by_bucket = fingerprints[np.lexsort((fingerprints, buckets))]
    offsets = np.cumsum(sizes) - sizes
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    is_free = np.ones(n_slots, bool)

    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        seeds = count()
        while len(pending):
            # Try the same seed for all pending buckets. On a collision, the first claim has priority.
            seed = np.array([next(seeds)], PILOT_DTYPE)
            slots = compute_slots(
                by_bucket[offsets[pending, None] + np.arange(size)], seed, n_slots
            )
            is_first_claim = np.zeros(slots.shape, bool)
            is_first_claim.flat[np.unique(slots, return_index=True)[1]] = True
            is_placed = (is_first_claim & is_free[slots]).all(axis=1)
            pilots[pending[is_placed]] = seed
            is_free[slots[is_placed]] = False
            pending = pending[~is_placed]
    pilots[sizes == 1] = ~np.flatnonzero(is_free)
    return pilots
