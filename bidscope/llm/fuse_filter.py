"""Binary fuse filters: fixed sets of 64-bit keys in about nine bits a key.

A key has three places in neighbouring segments of a byte table, and the bytes
there XOR to the key's fingerprint.  A key of the set always passes; another one
passes once in 256 times.  See Graf and Lemire, "Binary Fuse Filters" (2022).

The table is filled by peeling: keys that have a place to themselves are set aside,
which frees places for others, and get their bytes in reverse order.  Here all keys
that are free at once are peeled together, as array operations.
"""

from __future__ import annotations

import numpy as np

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_HEADER = 4


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64(seed + 1) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * _MIX[0]
        x = (x ^ (x >> np.uint64(27))) * _MIX[1]
        return x ^ (x >> np.uint64(31))


def _layout(n: int) -> tuple[int, int]:
    """The bits of a segment's length and the number of segments where a key's first place may be."""
    bits = min(18, int(np.log(max(n, 2)) / np.log(3.33) + 2.25))
    slack = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    return bits, max(1, int(np.ceil(n * slack / (1 << bits))) - 2)


def _places(hashes: np.ndarray, bits: int, segments: int) -> np.ndarray:
    """Three places of each key, in segments that follow one another."""
    first = ((hashes >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    inside = np.stack([hashes, hashes >> np.uint64(18), hashes * _MIX[0] >> np.uint64(40)]) & np.uint64((1 << bits) - 1)
    return (((first + np.arange(3, dtype=np.uint64)[:, None]) << np.uint64(bits)) + inside).astype(np.int64)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _MIX[1]) >> np.uint64(56)).astype(np.uint8)


def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Keys and the place each has to itself, by round; none if some keys block one another."""
    n = places.shape[1]
    keys = np.arange(n)
    used, names = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for p in places:
        np.add.at(used, p, 1)
        np.bitwise_xor.at(names, p, keys)
    rounds, left = [], n
    free = np.flatnonzero(used == 1)
    while len(free):
        found, at = np.unique(names[free], return_index=True)
        rounds.append((found, free[at]))
        left -= len(found)
        touched = places[:, found]
        np.subtract.at(used, touched, 1)
        np.bitwise_xor.at(names, touched, np.broadcast_to(found, touched.shape))
        touched = np.unique(touched)
        free = touched[used[touched] == 1]
    return None if left else rounds


def build_filter(keys: np.ndarray) -> bytes:
    """The filter of a set of 64-bit keys; repeated keys count once."""
    keys = np.unique(keys)
    bits, segments = _layout(len(keys))
    for seed in range(256):
        hashes = _mixed(keys, seed)
        places = _places(hashes, bits, segments)
        table = np.zeros((segments + 2) << bits, np.uint8)
        rounds = _peel(places, len(table))
        if rounds is not None:
            marks = _fingerprints(hashes)
            for found, own in reversed(rounds):
                table[own] = 0
                table[own] = marks[found] ^ np.bitwise_xor.reduce(table[places[:, found]])
            return np.array([seed, bits, segments], f"<u{_HEADER}").tobytes() + table.tobytes()
        segments += 1 + segments // 32
    raise RuntimeError("no filter could be built")


def in_filter(keys: np.ndarray, built: bytes) -> np.ndarray:
    """True for all keys of the filter's set and for one other key in 256."""
    seed, bits, segments = np.frombuffer(built, f"<u{_HEADER}", 3).tolist()
    table = np.frombuffer(built, np.uint8, offset=3 * _HEADER)
    hashes = _mixed(keys, seed)
    return np.bitwise_xor.reduce(table[_places(hashes, bits, segments)]) == _fingerprints(hashes)
