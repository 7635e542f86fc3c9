"""NumPy utilities for ragged arrays, stored as flat values with ``offsets`` marking the row boundaries."""

import hashlib

import numpy as np

HASH_BASE = 0x9E3779B97F4A7C13

# Polynomial hashes modulo 2^64 have known collisions on long ranges, so those use a cryptographic hash.
MAX_POLYNOMIAL_RANGE = 400


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


# Lookup table with a fixed pseudorandom hash for each byte value.
BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(HASH_BASE))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to an offsets array of length ``len(sizes) + 1``."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Empty rows sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def row_groups(offsets: np.ndarray, max_elements: int) -> list[tuple[int, int]]:
    """Split rows into consecutive ranges of at most ``max_elements`` elements. An oversized row gets its own range."""
    groups, start = [], 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        groups.append((start, end))
        start = end
    return groups


def lookup_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(values), -1)
    positions = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[positions] == values, positions, -1)


def sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum over each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


class RollingHash:
    """Karp-Rabin hashing of arbitrary ranges in a sequence of bytes or 64-bit hashes."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        terms = _powers(HASH_BASE, len(symbols))
        terms *= BYTE_HASHES.take(symbols) if symbols.dtype == np.uint8 else symbols
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(terms, out=self.sums[1:])
        self.to_origin = _powers(pow(HASH_BASE, -1, 2**64), len(symbols) + 1)

    def windows(self, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` symbols. Only the upper 32 bits are well mixed."""
        return (self.sums[width:] - self.sums[:-width]) * self.to_origin[:-width]

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a well-mixed 64-bit hash of each range."""
        digests = mix64((self.sums[ends] - self.sums[starts]) * self.to_origin[starts])
        for i in np.flatnonzero(ends - starts > MAX_POLYNOMIAL_RANGE):
            digest = hashlib.blake2b(
                self.symbols[starts[i] : ends[i]], digest_size=8
            ).digest()
            digests[i] = int.from_bytes(digest, "little")
        return digests


def _powers(base: int, count: int) -> np.ndarray:
    """Compute ``base`` to the powers 1025, 1026, ... modulo 2^64 as the outer product of two small tables."""
    low_powers = np.cumprod(np.full(1024, base, np.uint64))
    high_powers = np.cumprod(np.full(count // 1024 + 1, low_powers[-1]))
    return np.outer(high_powers, low_powers).ravel()[:count]
