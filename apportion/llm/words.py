"""Words of whole text columns as numpy arrays, for use inside Spark tasks.

A word is a run of characters other than space and the control characters
TAB to CR. In UTF-8 those are single bytes, so words are found on the raw
bytes of an Arrow column without decoding or splitting any string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 2 << 20

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_is_word = np.ones(256, bool)
_is_word[list(SPACES)] = False
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the hash base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        n = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            p = np.full(n, base, np.uint64)
            p[0] = 1
            _powers[name] = np.cumprod(p, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def span_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each slice values[start:end] of 64-bit values, by its content and length alone."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of some consecutive rows: byte positions, hashes and each row's range of words."""

    first_row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def word_chunks(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Cut a string column into runs of rows of about CHUNK_BYTES and find their words.

    A null text has no words. With `lower`, words that differ only in the case of A to Z get the same
    hash. A row is never cut, so one chunk can be as long as the longest text.
    """
    data, offsets = _bytes(texts)
    for rows in _runs(offsets, CHUNK_BYTES):
        at = offsets[rows.start : rows.stop + 1]
        yield _words(rows.start, data[at[0] : at[-1]], at - at[0], lower)


def row_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Runs of rows with about `size` bytes of text; a longer text is a run of its own."""
    return _runs(_bytes(texts)[1], size)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's UTF-8 bytes and the offsets of its rows; a null row is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    return (np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)), offsets


def _runs(offsets: np.ndarray, size: int) -> Iterator[slice]:
    row, n = 0, len(offsets) - 1
    while row < n:
        end = min(n, max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1))
        yield slice(row, end)
        row = end


def _words(row: int, data: np.ndarray, rows: np.ndarray, lower: bool) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _is_word[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = rows[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]  # a word never runs on into the next row
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = span_hash((_LOWER if lower else _BYTE)[data], starts, ends)
    return Words(row, data, starts, ends, hashes, np.searchsorted(starts, rows))
