"""Word boundaries and 64-bit word hashes of a whole Arrow text column at once.

Texts are read as UTF-8 bytes straight from the column's buffers, so the work is a
handful of vector operations per block of texts instead of a Python loop per word.
A block holds about ``BLOCK_BYTES`` bytes, or one text where that is longer, which
bounds the memory of a task whatever the size of its Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd multipliers for letters and for words
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_LOWER_LETTER = _LETTER.copy()
_LOWER_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z
_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[list(SPACE)] = False


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS: list[np.ndarray] = []


def _letter_powers(n: int) -> list[np.ndarray]:
    if not _POWERS or len(_POWERS[0]) <= n:
        _POWERS[:] = [_powers(_BASE, max(n, BLOCK_BYTES)), _powers(_BASE_INVERSE, max(n, BLOCK_BYTES))]
    return _POWERS


@dataclass
class Words:
    """Words of a block of texts. ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray  # the block's bytes
    offsets: np.ndarray  # of the texts in data, one more than texts
    starts: np.ndarray  # byte offsets of the words in data
    ends: np.ndarray
    first: np.ndarray
    lower: bool

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word; equal words have equal hashes."""
        power, inverse = _letter_powers(len(self.data))
        total = np.zeros(len(self.data) + 1, np.uint64)
        letters = (_LOWER_LETTER if self.lower else _LETTER)[self.data]
        np.cumsum(letters * power[: len(self.data)], out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * inverse[self.starts])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Rabin-Karp hashes of all runs of ``size`` words, and where each text's runs begin.

        The second array has one more entry than texts, like ``first``.
        """
        word = self.hashes()
        counts = np.maximum(np.diff(self.first) - size + 1, 0)
        begin = np.concatenate(([0], np.cumsum(counts)))
        if len(word) < size:
            return np.zeros(0, np.uint64), begin
        rolled = word[: len(word) - size + 1].copy()
        for j in range(1, size):
            rolled = rolled * np.uint64(_STEP) + word[j : len(word) - size + 1 + j]
        inside = np.ones(len(rolled), bool)  # runs that cross into the next text go
        for j in range(1, size):
            at = self.first[1:-1] - j
            inside[at[(at >= 0) & (at < len(rolled))]] = False
        if counts.sum() != inside.sum():  # texts shorter than a run: count exactly
            text = np.repeat(np.arange(len(counts)), np.diff(self.first))
            inside = text[: len(rolled)] == text[size - 1 :]
        return mix(rolled[inside]), begin


def blocks(texts: pa.Array, lower: bool = False, letters: np.ndarray = _NOT_SPACE) -> Iterator[tuple[int, Words]]:
    """Split a text column into words, block by block, with each block's first row.

    ``letters`` says for each of the 256 byte values whether it belongs to a word; a
    null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(edges, edges[row] + BLOCK_BYTES, "right")) - 1)
        offsets = edges[row : stop + 1] - edges[row]
        part = data[edges[row] : edges[stop]]
        inner = np.zeros(len(part) + 2, bool)
        inner[1:-1] = letters[part]
        opens, closes = inner[1:-1] & ~inner[:-2], inner[1:-1] & ~inner[2:]
        cut = offsets[1:-1]
        cut = cut[(cut > 0) & (cut < len(part))]
        opens[cut] = inner[1:-1][cut]
        closes[cut - 1] = inner[1:-1][cut - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        yield row, Words(part, offsets, starts, ends, np.searchsorted(starts, offsets), lower)
        row = stop
