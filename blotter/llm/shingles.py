"""Word shingles of a text as sorted arrays of 64-bit hashes.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. Two different shingles share a
hash with a chance of about 2^-60.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
# Words hashed at a time, so that very long texts need no more memory.
BLOCK_WORDS = 100_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones((2, 1), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        size = 2 * n
        _powers = np.cumprod(np.stack([np.r_[np.uint64(1), np.full(size, _BASE)],
                                       np.r_[np.uint64(1), np.full(size, _INVERSE)]]), axis=1, dtype=np.uint64)
    return _powers


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def run_hashes(words: list[bytes], k: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``k`` words, or of the whole list if it is shorter."""
    line = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    ends = np.flatnonzero(line == 32)
    starts = np.r_[0, ends[:-1] + 1]
    k = min(k, len(words))
    starts, ends = starts[:len(words) - k + 1], ends[k - 1:]
    up, down = _powers_to(len(line) + 1)
    sums = np.zeros(len(line) + 1, dtype=np.uint64)
    np.cumsum(_LETTERS[line] * up[:len(line)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingles(text: str | None) -> np.ndarray:
    """The text's distinct shingles, sorted; empty without words."""
    words = words_of(text)
    if not words:
        return np.empty(0, dtype=np.uint64)
    last = max(1, len(words) - SHINGLE_WORDS + 1)
    return np.unique(np.concatenate([
        run_hashes(words[i:i + BLOCK_WORDS + SHINGLE_WORDS - 1]) for i in range(0, last, BLOCK_WORDS)]))
