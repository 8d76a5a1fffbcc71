"""Hashes of many overlapping spans of a text at once.

Prefix sums of a polynomial over the bytes, modulo 2**64, give the hash of any
span from its two ends, so hashing every window or word group of a text costs a
few array operations whatever the spans' lengths.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be divided out
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        factor = BASE if kind == "base" else pow(BASE, -1, 1 << 64)
        steps = np.full(max(n, 2 * len(_powers[kind])), factor, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind]


def prefix_sums(data: bytes) -> np.ndarray:
    """One sum per position of ``data``, from 0 to its length, for ``span_hashes``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[np.frombuffer(data, np.uint8)] * _power("base", len(data))[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans from ``starts`` to ``ends``; equal spans have equal hashes."""
    return mixed((sums[ends] - sums[starts]) * _power("inverse", len(sums))[starts])


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word groups of ``size`` words, with A-Z in lower case.

    Words are runs without ASCII white space. A text with fewer words has its
    whole word sequence as its only group; one without words has none.
    """
    line = b" ".join((text or b"").lower().split())
    if not line:
        return np.zeros(0, np.uint64)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(line))
    if len(starts) >= size:
        starts, ends = starts[:len(starts) - size + 1], ends[size - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    return np.unique(span_hashes(prefix_sums(line), starts, ends))
