"""Words of whole Arrow text columns and 64-bit hashes of word runs, as NumPy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return. Texts are
read straight from the Arrow buffers, so one pass costs a few nanoseconds a byte whatever the number of documents.
Hashes are polynomials over 2^64 taken from running sums, which gives the hash of any run of words, of any length, for
the price of two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
_BYTES_FOLDED = _BYTES.copy()
_BYTES_FOLDED[65:91] = _BYTES[97:123]
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64; kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(1 << max(16, (n - 1).bit_length()), base, U64)
        steps[0] = 1
        _powers[base] = known = np.multiply.accumulate(steps)
    return known[:n]


def _running(values: np.ndarray, base: int) -> np.ndarray:
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    return sums


def _between(sums: np.ndarray, first: np.ndarray, last: np.ndarray, base: int) -> np.ndarray:
    inverse = pow(base, -1, 1 << 64)
    return (sums[last] - sums[first]) * powers(inverse, len(sums))[first]


def pieces(texts: pa.Array, n_bytes: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of about ``n_bytes``; a longer text is a piece of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends, row = np.cumsum(sizes), 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, min(row + 60_000, int(np.searchsorted(ends, before + n_bytes, "right"))))
        yield row, texts.slice(row, stop - row)
        row = stop


class Words:
    """Words of a text column; row ``i`` owns words ``first[i]`` to ``first[i + 1]``. A null text has none."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        if texts.null_count:
            texts = pc.fill_null(texts, "")
        _, offsets, data = texts.buffers()
        wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        bounds = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
        self.bounds = bounds - bounds[0]
        self.fold_case = fold_case
        n = len(self.data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~_SPACE[self.data]
        cut = np.zeros(n + 1, bool)
        cut[self.bounds] = True
        begins = inside[1:] & (cut | ~inside[:-1])
        ends = inside[:-1] & (cut | ~inside[1:])
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends)
        self.first = np.searchsorted(self.starts, self.bounds)
        self._sums: np.ndarray | None = None

    def hashes(self) -> np.ndarray:
        """One hash per word; A-Z count as a-z where ``fold_case`` is set."""
        table = _BYTES_FOLDED if self.fold_case else _BYTES
        return mix(_between(_running(table[self.data], _BASE), self.starts, self.ends, _BASE))

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every run of ``k`` words inside one text; a text of fewer words, but some, is one run.

        Returns the index of each run's first word, its hash, and the bounds of each text's runs.
        """
        if self._sums is None:
            self._sums = _running(self.hashes(), _WORD_BASE)
        n = np.diff(self.first)
        counts = np.where(n >= k, n - k + 1, n > 0)
        own = np.zeros(len(n) + 1, np.int64)
        np.cumsum(counts, out=own[1:])
        at = np.arange(own[-1]) + np.repeat(self.first[:-1] - own[:-1], counts)
        length = np.repeat(np.minimum(n, k), counts)
        found = _between(self._sums, at, at + length, _WORD_BASE)
        return at, mix(found + length.astype(U64) * U64(_BASE)), own
