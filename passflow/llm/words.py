"""Word hashes and word windows of whole texts, as numpy arrays, inside tasks."""

from __future__ import annotations

import numpy as np

#: Odd multipliers for hashing modulo 2**64.
BYTE_STEP = np.uint64(0x100000001B3)
WORD_STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)
HALF = np.uint64(32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = (values ^ (values >> HALF)) * MIX
    values ^= values >> HALF
    return values * WORD_STEP


def _powers(step: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, step, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word of a UTF-8 text, and the byte after its last. Words end at ASCII white space."""
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text."""
    first, last = word_bounds(data)
    if not len(first):
        return np.zeros(0, np.uint64)
    lengths = last - first
    powers = _powers(BYTE_STEP, int(lengths.max()))
    flat = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    letters = data[flat + np.repeat(first, lengths)].astype(np.uint64) + np.uint64(1)
    sums = np.add.reduceat(letters * powers[flat], np.cumsum(lengths) - lengths)
    return mix(sums + lengths.astype(np.uint64))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` words in a row; none if there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * WORD_STEP + words[i : i + n]
    return mix(out)


def repeats_before(values: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones stand before it."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    place = np.arange(len(values))
    new = np.ones(len(values), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    out = np.empty(len(values), np.int64)
    out[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return out


def repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def words_in_repeated_windows(words: np.ndarray, width: int) -> int:
    """Words that stand in a window of ``width`` words found twice or more in the text."""
    windows = window_hashes(words, width)
    if len(windows) < 2:
        return 0
    twice = repeated(windows)
    if not twice.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    change[: len(windows)] += twice
    change[width : width + len(windows)] -= twice
    return int((np.cumsum(change[:-1]) > 0).sum())
