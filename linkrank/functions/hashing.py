"""The values of ``F.xxhash64`` for NumPy arrays, so that a task can place and order pages as a query does."""

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
SEED = 42


def id_hashes(ids: np.ndarray, salt: int | None = None) -> np.ndarray:
    """``xxhash64(id)`` of 64-bit ids, or ``xxhash64(id, salt)`` with a 32-bit ``salt`` that is not negative."""

    def rotated(words: np.ndarray, bits: int) -> np.ndarray:
        return words << np.uint64(bits) | words >> np.uint64(64 - bits)

    hashes = (PRIMES[4] + np.uint64(SEED + 8)) ^ rotated(
        ids.astype(np.uint64) * PRIMES[1], 31
    ) * PRIMES[0]
    hashes = _avalanche(rotated(hashes, 27) * PRIMES[0] + PRIMES[3])
    if salt is not None:
        hashes = (hashes + PRIMES[4] + np.uint64(4)) ^ np.array(
            [salt], np.uint64
        ) * PRIMES[0]
        hashes = _avalanche(rotated(hashes, 23) * PRIMES[1] + PRIMES[2])
    return hashes.view(np.int64)


def _avalanche(words: np.ndarray) -> np.ndarray:
    words = (words ^ words >> np.uint64(33)) * PRIMES[1]
    words = (words ^ words >> np.uint64(29)) * PRIMES[2]
    return words ^ words >> np.uint64(32)
