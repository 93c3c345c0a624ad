"""Words and word hashes of many texts at once.

A word is a run of bytes other than space and the controls 0x09 to 0x0D.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD = re.compile("[^\x20\x09-\x0D]+")
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@functools.lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a fixed permutation)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of `texts`, end to end, and each text's first index
    in them (with the total at the end). `lower` folds A-Z to a-z."""
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    raw = np.frombuffer(b" ".join(data) + b" ", np.uint8)
    if lower:
        raw = _LOWER[raw]
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(np.diff(np.r_[True, blank]))
    starts, ends = edges[::2], edges[1::2]
    # Polynomial hashes from one running sum; powers come in blocks of 2^20.
    size = -(-(len(raw) + 1) >> 20) + 1 << 20
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size)[:len(raw)],
              out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, size)[starts])
    first_byte = np.cumsum([0] + [len(d) + 1 for d in data])
    return hashes, np.searchsorted(starts, first_byte)


def byte_run_hashes(raw: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of `n` neighbouring bytes (position by position)."""
    size = -(-(len(raw) + 1) >> 20) + 1 << 20
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size)[:len(raw)],
              out=sums[1:])
    return mixed((sums[n:] - sums[:-n]) * _powers(_BASE_INVERSE, size)[:len(raw) - n + 1])


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of `n` neighbouring words (position by position)."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = mixed(out * np.uint64(_BASE) + hashes[i:i + count])
    return out


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key from batches that are sorted by `keys`."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        rows = list(zip(*[batch.column(k).to_pylist() for k in keys]))
        start = 0
        for i, key in enumerate(rows):
            if key != current:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, current = [], i, key
        if len(rows) > start:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
