"""Words and hashes of many texts at once, on Arrow's own buffers.

A batch of texts is one run of UTF-8 bytes with offsets.  Words, their hashes and
the hashes of word windows are computed for the whole run with numpy, so the cost
is per byte and not per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20  # bytes of text worked on together; a longer text is taken alone

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_table(inside) -> np.ndarray:
    return np.array([inside(b) for b in range(256)], dtype=bool)


#: Bytes of words that white space (space, control characters 9 to 13) separates.
NOT_WHITE = _byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Bytes of words made of letters and digits; every character beyond ASCII counts as a letter.
ALPHANUMERIC = _byte_table(lambda b: b >= 0x80 or chr(b).isalnum())
#: A-Z in lower case, other bytes as they are.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(length: int, base: int) -> np.ndarray:
    out = np.full(length, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(length: int, base: np.uint64) -> np.ndarray:
    return _powers(1 << max(20, int(length).bit_length()), int(base))[:length]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, equal for equal bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data), _BASE), out=sums[1:])
    shifted = (sums[ends] - sums[starts]) * powers(len(data) + 1, _INVERSE)[starts]
    return mix(shifted + (ends - starts).astype(np.uint64) * _BASE)


@dataclass
class Texts:
    """Some texts of a batch: their bytes, and where each one starts (and the last ends)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and each text's first word (and the last one's end)."""
        within = inside[self.data]
        edge = np.zeros(len(within) + 1, dtype=bool)
        edge[self.offsets] = True
        padded = np.concatenate(([False], within, [False]))
        starts = np.flatnonzero(within & (~padded[:-2] | edge[:-1]))
        ends = np.flatnonzero(within & (~padded[2:] | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def slices(texts: pa.Array | pa.ChunkedArray, most: int = SLICE) -> Iterator[Texts]:
    """The texts (null as empty) in order, about ``most`` bytes at a time."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        last = min(last, len(texts))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, by the first one's place."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        out = out * _BASE + words[i : i + count]
    return mix(out + np.uint64(length))


def windows_inside(firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the windows that stay inside their text, and each text's first among them."""
    counts = np.maximum(np.diff(firsts) - length + 1, 0)
    begins = np.concatenate(([0], np.cumsum(counts)))
    places = np.arange(begins[-1]) + np.repeat(firsts[:-1] - begins[:-1], counts)
    return places, begins
