"""Words of many texts at once, as spans and hashes over their UTF-8 bytes.

The texts of an Arrow column already lie side by side in memory. Finding word borders and hashing
words there takes a few array passes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4_000_000  # text handled at once; a longer text is a slice of its own

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words made of ASCII letters, digits and all non-ASCII characters, in lower-cased text.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True
#: Bytes of words that only ASCII white space separates, and a table that leaves their case alone.
UNSPACED = np.ones(256, dtype=bool)
UNSPACED[32] = UNSPACED[9:14] = False
AS_WRITTEN = np.arange(256, dtype=np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1), modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of consecutive texts: byte spans in ``data``, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # of each text, and at last the number of words

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        n = len(self.data)
        rolling = np.concatenate([np.zeros(1, np.uint64), np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n))])
        return mix((rolling[self.ends] - rolling[self.starts]) * powers(_BACK, n + 1)[self.starts])

    def text(self, first: int, last: int) -> list[str]:
        """Words ``first`` to ``last`` - 1."""
        return [self.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(self.starts[first:last], self.ends[first:last], strict=True)]


def find_words(texts: pa.Array, of: np.ndarray = ALPHANUMERIC, case: np.ndarray = LOWER) -> Iterator[tuple[int, Words]]:
    """Slices of a string column as (index of the first text, its lower-cased words). Null texts have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, side="right")) - 1)
        own, at = case[data[offsets[i]:offsets[j]]], offsets[i:j + 1] - offsets[i]
        inside = np.concatenate([[False], of[own], [False]])
        edge = np.zeros(len(own) + 1, dtype=bool)  # words end where their text ends
        edge[at] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        yield i, Words(own, starts, ends, np.searchsorted(starts, at))
        i = j


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words, across texts too."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out = out * _BASE + words[i:i + n]
    return mix(out)
