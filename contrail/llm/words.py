"""Hashes of the words of many texts at once.

Words are runs of other bytes than the space and 0x09 to 0x0D, with A to Z read as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))
#: Bytes of text hashed together; one longer text is hashed alone.
CHUNK = 1 << 18

_values = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_folded = _values.copy()
_folded[65:91] = _values[97:123]
_blank = np.zeros(256, bool)
_blank[[32, *range(9, 14)]] = True
_powers = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers modulo 2^64, kept for the next call."""
    found = _powers.get(int(base))
    if found is None or len(found) < n:
        size = max(n, 2 * CHUNK if n <= 2 * CHUNK else n)
        found = np.full(size, base, np.uint64)
        found[0] = 1
        found = np.multiply.accumulate(found)
        _powers[int(base)] = found
    return found[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Substrings:
    """Hashes of any substrings of one buffer, each in a few operations."""

    def __init__(self, data: np.ndarray, fold: bool = False):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_folded if fold else _values)[data] * powers(ODD, n), out=self.sums[1:])
        self.back = powers(INVERSE, n + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def chunks(texts: list[bytes], size: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes together."""
    first = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield first, i
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of ``texts`` in turn, and where each text's words begin and end."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    blank = _blank[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    limits = np.cumsum([len(t) + 1 for t in texts])
    return Substrings(data, fold=True).hashes(starts, ends), np.r_[0, np.searchsorted(starts, limits)]


def grams(hashes: np.ndarray, *steps: int) -> np.ndarray:
    """Hash of the words at ``steps`` from each word, as far as they reach."""
    n = max(0, len(hashes) - steps[-1])
    total = np.zeros(n, np.uint64)
    for i, step in enumerate(steps):
        total = (total + hashes[step:step + n]) * (ODD + np.uint64(2 * i))
    return mixed(total)


def owners(limits: np.ndarray) -> np.ndarray:
    """The text of each word."""
    return np.repeat(np.arange(len(limits) - 1), np.diff(limits))
