"""Hashes of words and byte strings for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at a time; one longer text is still hashed whole.
STRETCH = 1_000_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers so that all their bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random 64-bit integer for each byte.
BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * STRETCH), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


class Texts:
    """Texts laid end to end: ``data`` and the ``offsets`` where each begins, with one more at the end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTES[data] * powers(BASE, len(data)), dtype=np.uint64, out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``starts`` to ``ends``; equal strings have equal ones wherever they stand."""
        return mix((self.sums[ends] - self.sums[starts]) * powers(INVERSE, len(self.data) + 1)[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all runs without white space, and the text that each is in."""
        full = np.zeros(len(self.data) + 2, bool)
        full[1:-1] = ~SPACES[self.data]
        starts, ends = full[1:-1] & ~full[:-2], full[1:-1] & ~full[2:]
        inner = self.offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(self.data))]
        starts[inner] |= full[inner + 1]
        ends[inner - 1] |= full[inner]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, "right") - 1


def stretches(texts: pa.Array) -> Iterator[tuple[slice, Texts]]:
    """A column of texts in stretches of about ``STRETCH`` bytes, and the rows of each; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        to = max(int(np.searchsorted(offsets, offsets[row] + STRETCH, "right")) - 1, row + 1)
        yield slice(row, to), Texts(data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row])
        row = to
