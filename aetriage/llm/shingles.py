"""Word shingles of whole texts as 64-bit hashes, computed over byte buffers.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
A text's set holds its distinct runs of ``width`` words; a shorter text counts as
one shingle, and a text without words has none.
"""

from __future__ import annotations

import numpy as np

from aetriage.llm.texts import SPACES

_RNG = np.random.default_rng(20240229)
_STEP = np.uint64(0x9E3779B97F4A7C13)  # odd, so it has an inverse modulo 2**64
_UNSTEP = np.uint64(pow(int(_STEP), -1, 1 << 64))
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _RNG.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, step in enumerate((_STEP, _UNSTEP)):
            table = np.full(n, step, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0][:n], _powers[1][:n]


class Words:
    """Words of texts that lie back to back in one byte buffer.

    ``starts`` and ``stops`` bound every word, ``at`` is the index of each text's
    first word (plus the total).  ``inside`` tells which bytes make up words.  A
    hash is a difference of running sums over ``codes`` of the bytes, so any prefix
    of every word costs one subtraction.
    """

    def __init__(self, raw: np.ndarray, ends: np.ndarray, inside: np.ndarray = _IS_WORD,
                 codes: np.ndarray = _BYTE):
        n = len(raw)
        belongs = inside[raw]
        cut = np.zeros(n + 1, bool)
        cut[ends] = True
        first, last = belongs.copy(), belongs.copy()
        first[1:] &= ~belongs[:-1] | cut[1:n]
        last[:-1] &= ~belongs[1:] | cut[1:n]
        self.starts, self.stops = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.at = np.searchsorted(self.starts, ends)
        up, down = _power_tables(max(n, 1))
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[raw] * up[:n], out=self._sums[1:])
        self._down = down[self.starts]

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Hash of every word, or of its first ``prefix`` bytes."""
        stops = self.stops if prefix is None else np.minimum(self.starts + prefix, self.stops)
        return mix((self._sums[stops] - self._sums[self.starts]) * self._down)


def shingle_sets(raw: np.ndarray, ends: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text."""
    found = Words(raw, ends)
    words, at = found.hashes(), found.at
    if len(words) >= width:
        size = len(words) - width + 1
        runs = np.zeros(size, np.uint64)
        for k in range(width):
            runs += words[k:k + size] * _PLACE[k]
        runs = mix(runs)
    out = []
    for start, stop in zip(at[:-1].tolist(), at[1:].tolist()):
        if stop - start >= width:
            own = np.sort(runs[start:stop - width + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        elif stop > start:
            short = words[start:stop] * _PLACE[:stop - start]
            total = np.add.reduce(short, keepdims=True) + np.uint64(stop - start)
            out.append(mix(total))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
