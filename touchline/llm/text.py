"""Words and word shingles of whole texts, computed on Arrow buffers.

A word is a run of bytes other than space and the control characters 9 to 13;
A-Z count as a-z where words are compared. Texts are handled in short
runs, so memory depends on the longest text and not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18  # work arrays take some fifty times as much

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def keys(n: int, salt: int) -> np.ndarray:
    """``n`` fixed odd pseudo-random 64-bit numbers for a salt."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt)) | np.uint64(1)


_BYTE_KEYS = keys(256, 11)
_BASE, _BASE_INVERSE = 0x5851F42D4C957F2D, pow(0x5851F42D4C957F2D, -1, 1 << 64)


def _powers(base: int, n: int, _known: dict = {}) -> np.ndarray:
    have = _known.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= CHUNK_BYTES + 1:
            _known[base] = have
    return have[:n]


def running_sums(values: np.ndarray) -> np.ndarray:
    """Weighted sums up to each place, from which every stretch of ``values`` can be hashed."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch from ``starts`` to ``ends``, the same wherever it stands."""
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``, wherever it stands."""
    return stretch_hashes(running_sums(values), starts, ends)


@dataclass
class Texts:
    """A run of whole texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def sums(self) -> np.ndarray:
        return running_sums(_BYTE_KEYS[LOWER[self.data]])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and where each text's words begin."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~SPACE[self.data]
        begin = inside[1:-1] & ~inside[:-2]
        end = inside[1:-1] & ~inside[2:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        begin[edges] = inside[edges + 1]
        end[edges - 1] = inside[edges]
        starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span, A-Z read as a-z."""
        return stretch_hashes(self.sums, starts, ends)


def texts(column: pa.Array) -> Iterator[Texts]:
    """Runs of whole texts of a string column, NULL as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
        stop = min(stop, len(column))
        yield Texts(at, data[offsets[at]:offsets[stop]], offsets[at:stop + 1] - offsets[at])
        at = stop


def shingle_hashes(run: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each text, sorted, and their bounds.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    starts, ends, bounds = run.words()
    word, counts = run.span_hashes(starts, ends), np.diff(bounds)
    weights = keys(size, 29)
    windows = np.zeros(max(len(word) - size + 1, 0), np.uint64)
    for j in range(size):
        windows += word[j:j + len(windows)] * weights[j]
    windows = mix(windows)
    found = []
    for i, (at, n) in enumerate(zip(bounds[:-1].tolist(), counts.tolist())):
        if n >= size:
            found.append(np.unique(windows[at:at + n - size + 1]))
        elif n:
            found.append(mix((word[at:at + n] * weights[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n)))
        else:
            found.append(np.zeros(0, np.uint64))
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)
