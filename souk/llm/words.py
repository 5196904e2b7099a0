"""Words of whole text batches as arrays: bounds and 64-bit hashes.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

BLANKS = [32, *range(9, 14)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_BLANK = np.isin(np.arange(256), BLANKS)
#: A random number for each byte at each place of a word; a word's hash is their sum.
_NUMBERS = np.random.RandomState(5).randint(0, 1 << 63, (256, 256), np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_NUMBERS[:, _IS_BLANK] = 0


def word_bounds(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of every word in `raw`, and the text it stands in; texts stop at `ends`."""
    blank = _IS_BLANK[raw]
    first, last = ~blank, ~blank
    first[1:] &= blank[:-1]
    last[:-1] &= blank[1:]
    inner = ends[(ends > 0) & (ends < len(raw))]
    first[inner] = ~blank[inner]
    last[inner - 1] = ~blank[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(ends, starts, side="right")


def lower(raw: np.ndarray) -> np.ndarray:
    return _LOWER[raw]


def word_hashes(lowered: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The hash of each word, from the lower-case bytes of all texts."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(lowered)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(lowered)]])))
    parts = _NUMBERS[place & 255, lowered]
    if (far := place > 255).any():
        parts[far] *= (2 * (place[far] >> 8) + 1).astype(np.uint64)
    return mixed(np.add.reduceat(parts, starts))


def piece_hashes(lowered: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The hash of the `size` bytes from each start on."""
    total = np.full(len(starts), size, np.uint64)
    for k in range(size):
        total += _NUMBERS[k, lowered[starts + k]]
    return mixed(total)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, one to one."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return hashes ^ (hashes >> np.uint64(33))
