"""Words of whole text columns as arrays: positions and 64-bit hashes, without a Python loop per word.

A word is a run of bytes of one class (given as a table of 256 flags); words
never cross texts. The hash of a word is a polynomial over its bytes, taken
from running sums, so it costs a few array operations for a whole slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SAME = np.arange(256, dtype=np.uint8)


def not_in(separators: bytes) -> np.ndarray:
    """The class of all bytes but ``separators``."""
    flags = np.ones(256, bool)
    flags[list(separators)] = False
    return flags


#: Words between ASCII white space.
SPACED = not_in(b" \t\n\x0b\x0c\r")
#: Words of ASCII letters and digits and of all characters beyond ASCII.
ALNUM = not_in(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a fixed one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = pow(_BASE, -1, 2**64)
        _powers = tuple(
            np.concatenate([np.ones(1, np.uint64),
                            np.cumprod(np.full(size - 1, base, np.uint64), dtype=np.uint64)])
            for base in (_BASE, inverse))
    return _powers


class Words(NamedTuple):
    """Words of some rows: byte ranges in ``data``, hashes, and each row's first word (one more at the end)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    offsets: np.ndarray


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes; a longer text makes a range of its own."""
    n = len(texts)
    if not n:
        return
    lengths = np.nan_to_num(np.asarray(pc.binary_length(texts).to_numpy(zero_copy_only=False), float))
    total, lo = np.concatenate([[0], np.cumsum(lengths)]), 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(total, total[lo] + size, "right")) - 1)
        yield lo, min(hi, n)
        lo = min(hi, n)


def words_of(texts: pa.Array, kind: np.ndarray = SPACED, case: np.ndarray = LOWER) -> Words:
    """All words of class ``kind``; a null text has none. ``case`` maps bytes before anything else."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.empty(0, np.uint8)
    offsets, data = offsets - offsets[0], case[data]
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = kind[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (cut[:-1] | ~inside[:-2]))
    end = np.flatnonzero(inside[1:-1] & (cut[1:] | ~inside[2:])) + 1
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=sums[1:])
    return Words(data, start, end, mixed((sums[end] - sums[start]) * down[start]),
                 np.searchsorted(start, offsets), offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words; entry i covers words i to i + length - 1."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, length, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + words[k:k + n]
    return mixed(out)
