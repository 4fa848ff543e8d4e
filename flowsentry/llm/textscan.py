"""Vectorised scanning of text columns inside Arrow tasks.

Words are maximal runs of characters other than space, tab, newline, vertical tab, form feed and
carriage return. All of these are single bytes in UTF-8, so a whole column can be cut into words
on its raw bytes, without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
# Texts are scanned in runs of about this many bytes, which bounds the scratch arrays.
RUN_BYTES = 1 << 20

BETWEEN_WORDS = np.zeros(256, bool)
BETWEEN_WORDS[list(SPACES)] = True
# For plain words, all ASCII characters but letters stand between words.
BETWEEN_LETTERS = np.array([not (chr(b).isalpha() or b > 127) for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ONE = np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20260301).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + _ONE


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits can serve as hash bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=2)
def _powers_of_base(size: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(_BASE, size), powers(pow(_BASE, -1, 1 << 64), size)


@dataclass
class Words:
    """The words of a run of texts: byte ranges, and for each text the range of its words."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.text_offsets) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.counts())

    @cached_property
    def _sums(self) -> np.ndarray:
        up, _ = _powers_of_base(1 << len(self.data).bit_length())
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=sums[1:])
        return sums

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its first `prefix` bytes."""
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        _, down = _powers_of_base(1 << len(self.data).bit_length())
        return mix((self._sums[ends] - self._sums[self.starts]) * down[self.starts])


def text_runs(column: pa.Array, lower: bool = True, between: np.ndarray = BETWEEN_WORDS) -> Iterator[tuple[int, Words]]:
    """Cut a string column into runs of texts; yields the first row's number and the run's words.

    Null texts have no words. `between` marks the bytes that separate words.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, "right")) - 1)
        own = offsets[row : end + 1] - offsets[row]
        part = data[offsets[row] : offsets[end]]
        yield row, _cut(_LOWER[part] if lower else part, own, between)
        row = end


def _cut(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> Words:
    n = len(data)
    inside = ~between[data]
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of `width` words.

    A text of fewer words has one hash, of all its words; a text without words has none.
    """
    hashes = words.hashes()
    factors = powers(0xD6E8FEB86659FD93, width + 1)[1:]
    rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width if len(rolled) else 0):
        rolled += hashes[k : k + len(rolled)] * factors[k]
    rolled = mix(rolled)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            own = np.sort(rolled[a : b - width + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif b > a:
            out.append(mix((hashes[a:b] * factors[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            out.append(hashes[:0])
    return out
