"""Hash all words of a batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_BASE, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)

# Letters, digits and all bytes of non-ASCII characters make words; A-Z count as a-z.
_LETTERS = np.zeros(256, dtype=np.uint8)
for _c in (*range(48, 58), *range(97, 123), *range(128, 256)):
    _LETTERS[_c] = _c
_LETTERS[65:91] = np.arange(97, 123)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(1, dtype=np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:count]


_POWERS = {base: _powers(base, SLICE_BYTES // 8) for base in (_BASE, _INVERSE)}


def _table(base: int, count: int) -> np.ndarray:
    if len(_POWERS[base]) < count:
        _POWERS[base] = _powers(base, count)
    return _POWERS[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can serve as a bucket."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


# Every byte but ASCII blanks belongs to a word, each as a value of its own.
UNBROKEN = np.zeros(256, dtype=np.uint8)
UNBROKEN[[c for c in range(256) if c not in b" \t\n\v\f\r"]] = np.arange(1, 251)


def letter_slices(column: pa.ChunkedArray | pa.Array, values: np.ndarray = _LETTERS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Stretches of a column of texts as letters, zero elsewhere: first row, last row + 1, bytes, row starts.

    ``values`` gives every byte its letter. A blank ends every text, so no word runs on into the next; nulls are empty.
    """
    texts = column.to_pylist()
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or b"") + 1
        if held >= SLICE_BYTES or i == len(texts) - 1:
            part = [t or b"" for t in texts[start : i + 1]]
            letters = values[np.frombuffer(b" ".join(part) + b" ", dtype=np.uint8)]
            starts = np.cumsum([0] + [len(t) + 1 for t in part])
            yield start, i + 1, letters, starts
            start, held = i + 1, 0


def words(letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's 64-bit hash and the row it belongs to, in order.

    A running sum of bytes times powers of an odd number gives every word's
    polynomial hash as one difference, brought to a common scale by the inverse power.
    """
    inside = letters > 0
    edge = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0))
    begin, end = edge[::2], edge[1::2]
    total = np.cumsum(letters * _table(_BASE, len(letters))[: len(letters)], dtype=np.uint64)
    before = np.where(begin > 0, total[begin - 1], np.uint64(0))
    hashes = (total[end - 1] - before) * _table(_INVERSE, len(letters))[begin]
    return mix(hashes), np.searchsorted(starts, begin, side="right") - 1


def prefix_sums(hashes: np.ndarray) -> np.ndarray:
    """Sums from which ``stretch_hashes`` takes the hash of any stretch of ``hashes``."""
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _table(_BASE, len(hashes))[: len(hashes)], dtype=np.uint64, out=total[1:])
    return total


def stretch_hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values from ``begin`` up to ``end``, the same wherever they stand."""
    return mix((sums[end] - sums[begin]) * _table(_INVERSE, len(sums))[begin])
