"""Words of many texts at once, as byte spans and 64-bit hashes.

Arrow hands a task its texts as one byte buffer. These helpers find the words of
a few megabytes of that buffer with a handful of numpy passes, so no Python
object is made per word. Only A-Z is lower-cased, byte by byte, which is safe in
UTF-8. A word's hash is a polynomial over its bytes modulo 2**64, then mixed; it
depends on nothing but the word, so tasks agree on it.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20  # texts are taken in blocks of about this size; a longer text is a block alone
SMALL_BLOCK_BYTES = 1 << 19  # the same where every word or byte gets numbers that take many times a text's size
VALUED_WORDS = 1 << 14  # distinct words valued at a time
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]


def byte_table(inside) -> np.ndarray:
    """A 256-entry table that is true for the bytes a word consists of."""
    return np.array([bool(inside(b)) for b in range(256)])


NON_SPACE = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
LETTERS = byte_table(lambda b: 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_kept_powers = functools.cache(_powers)


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers. Those for usual blocks are kept, at eight bytes for each byte of a block."""
    for size in (SMALL_BLOCK_BYTES, BLOCK_BYTES):
        if n <= size:
            return _kept_powers(base, size)[:n]
    return _powers(base, n)


class Words:
    """The words of texts ``first`` to ``first + len(bounds) - 1`` of an Arrow array.

    ``start`` and ``end`` are byte positions in ``data``, ``hash`` the words' hashes,
    and text ``k`` owns words ``bounds[k]`` to ``bounds[k + 1] - 1``.
    """

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, longest: int = 0):
        self.first, self.data, self.offsets = first, data, offsets
        n = len(data)
        mask = np.zeros(n + 2, bool)
        mask[1:-1] = inside[data]
        breaks = np.zeros(n + 1, bool)
        breaks[offsets] = True
        before, here = mask[:-1], mask[1:]
        self.start = np.flatnonzero(here & (~before | breaks))
        self.end = np.flatnonzero(before & (~here | breaks))
        if longest:
            self._cut(longest)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, n), out=sums[1:])
        raw = sums[self.end] - sums[self.start]
        self.hash = mix(raw * _power_table(_INVERSE, n)[self.start])
        self.bounds = np.searchsorted(self.start, offsets)

    def _cut(self, longest: int) -> None:
        """Cut words of over ``longest`` bytes into consecutive pieces."""
        pieces = -(-(self.end - self.start) // longest)
        if not len(pieces) or pieces.max() == 1:
            return
        end = np.repeat(self.end, pieces)
        place = np.arange(len(end)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        self.start = np.repeat(self.start, pieces) + place * longest
        self.end = np.minimum(self.start + longest, end)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owner(self) -> np.ndarray:
        """For each word, the number of its text within the block."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def letters(self, which: np.ndarray, longest: int) -> np.ndarray:
        """Lower-cased bytes of the chosen words, one row each, padded with zeros."""
        start, size = self.start[which], self.end[which] - self.start[which]
        place = np.arange(longest)
        at = np.minimum(start[:, None] + place, max(len(self.data) - 1, 0))
        return np.where(place < size[:, None], _LOWER[self.data[at]], np.uint8(0))


def word_blocks(
    texts: pa.Array, inside: np.ndarray, limit: int = BLOCK_BYTES, longest: int = 0
) -> Iterator[Words]:
    """Split an Arrow string array into blocks of whole texts; null texts have no words.

    With ``longest``, words of more bytes than that are cut into consecutive pieces.
    """
    texts = texts.fill_null("")
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        lo, hi = offsets[first], offsets[last]
        yield Words(first, data[lo:hi], offsets[first : last + 1] - lo, inside, longest)
        first = last


def word_values(
    texts: pa.Array, inside: np.ndarray, longest: int, values: Callable[[np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Value every word of a batch by ``values``, which sees each distinct word once.

    ``values`` takes padded byte rows, some thousands at a time, and returns one row of
    numbers for each. Yields, per block, the number of its first text, its texts' word
    bounds, and the rows of its words in order. Between blocks only the distinct words'
    hashes and numbers are held.
    """
    known, table = np.zeros(0, np.uint64), None
    for words in word_blocks(texts, inside, SMALL_BLOCK_BYTES, longest):
        hashes, at, back = np.unique(words.hash, return_index=True, return_inverse=True)
        new = np.isin(hashes, known, assume_unique=True, invert=True)
        if table is None or new.any():
            letters = words.letters(at[new], longest)
            parts = range(0, max(len(letters), 1), VALUED_WORDS)
            rows = np.concatenate([values(letters[k : k + VALUED_WORDS]) for k in parts])
            place = np.searchsorted(known, hashes[new])
            known = np.insert(known, place, hashes[new])
            table = rows if table is None else np.insert(table, place, rows, axis=0)
        yield words.first, words.bounds, table[np.searchsorted(known, hashes)[back]]
