"""Words, lines and windows of whole Arrow batches of texts, found and hashed with NumPy.

The texts of a batch are laid end to end as UTF-8 bytes, each followed by a
line feed, so one array operation handles all of them. Prefix sums of a
polynomial modulo 2**64 give the 64-bit fingerprint of any stretch of bytes
from two look-ups; equal bytes have equal fingerprints wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES = np.arange(256)
IS_SPACE = np.isin(BYTES, [0x20, *range(0x09, 0x0E)])
LOWER = np.where((BYTES >= 0x41) & (BYTES <= 0x5A), BYTES + 32, BYTES)
#: Letters, digits and every byte of a non-ASCII character.
IS_WORD = (BYTES >= 0x80) | ((BYTES >= 0x30) & (BYTES <= 0x39)) | ((LOWER >= 0x61) & (LOWER <= 0x7A))
#: For bytes.translate: A-Z in lower case, and a space for each byte outside words.
WORD_BYTES = bytes(np.where(IS_WORD, LOWER, 0x20).astype(np.uint8))

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES[LOWER]
_BASE = 0x9E3779B97F4A7C15
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 20), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class Texts:
    """The texts of one Arrow column; a null text is empty.

    ``starts`` and ``ends`` bound each text in ``data``; the byte at its end is
    a line feed that is not part of it.
    """

    def __init__(self, column: pa.Array):
        nothing, line_feed = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
        joined = pc.binary_join_element_wise(pc.fill_null(column.cast(pa.large_string()), ""), nothing, line_feed)
        bounds = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1, joined.offset * 8)
        self.data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.starts, self.ends = bounds[:-1] - bounds[0], bounds[1:] - bounds[0] - 1
        self._sums: dict[bool, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.starts)

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes of a class, and the number of runs in each text."""
        inside = np.concatenate(([False], member[self.data]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        return starts, ends, np.diff(np.searchsorted(starts, np.append(self.starts, len(self.data))))

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit fingerprints of stretches of bytes; ``lower`` reads A-Z as a-z."""
        if lower not in self._sums:
            terms = (_LOWER_VALUES if lower else _BYTE_VALUES)[self.data]
            terms *= _power(_BASE, len(terms))[: len(terms)]
            self._sums[lower] = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))
        sums = self._sums[lower]
        values = sums[ends] - sums[starts]
        values *= _power(pow(_BASE, -1, 2**64), len(self.data) + 1)[starts]
        return mix(values)


def blocks(batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 19) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into slices of about ``size`` bytes of text; one longer text is a slice of its own."""
    for batch in batches:
        texts = batch.column(column)
        total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + size, "right")))
            part = batch.slice(start, end - start)
            yield part, Texts(part.column(column))
            start = end


def signed(values: np.ndarray) -> pa.Array:
    """64-bit fingerprints as a column of Spark's signed longs."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
