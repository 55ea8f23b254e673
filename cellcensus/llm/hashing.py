"""Hash the words of a text, and runs of consecutive words, in a few array operations.

Words are runs of anything but ASCII white space. Hashes have 64 bits and are the
same in every process.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: A fixed random number for each byte value.
_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences between ``values`` over all of their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of a UTF-8 text start and end."""
    inside = np.concatenate(([False], ~_SPACE[np.frombuffer(data, dtype=np.uint8)], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each part of ``data`` from a start to an end; equal parts have equal hashes. No part may be empty."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    # Bytes weigh rising powers, so a difference of running sums, scaled back by its start, depends on the part alone.
    sums = np.cumsum(_BYTES[np.frombuffer(data, dtype=np.uint8)] * _powers(_BASE, len(data)), dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[ends - 1] - before) * _powers(_INVERSE, len(data))[starts])


def word_hashes(data: bytes) -> np.ndarray:
    """One hash for each word of a UTF-8 text, in order."""
    return span_hashes(data, *word_spans(data))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words; empty if there are fewer."""
    count = len(words) - length + 1
    if count < 1:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + words[i:i + count]
    return mix(total)
