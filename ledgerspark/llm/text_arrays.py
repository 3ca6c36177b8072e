"""Hashes of words, word windows and byte windows of one text, as numpy arrays.

Texts are handled as UTF-8 bytes. Hashes are 64-bit and depend only on the
bytes and the constants below, so every task and every run gives the same
ones. All arithmetic wraps modulo 2**64.
"""

import numpy as np

#: Bytes that separate words: space and the controls 0x09-0x0D.
WORD_BREAKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[list(WORD_BREAKS)] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of an odd number modulo 2**64, extended as longer texts come."""

    def __init__(self, base: int):
        self.base, self.values = base, _powers(base, 1 << 12)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            self.values = _powers(self.base, 1 << (n - 1).bit_length())
        return self.values[:n]


_UP, _DOWN = _PowerTable(_BASE), _PowerTable(_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(text: str | bytes | None) -> np.ndarray:
    if text is None:
        return np.zeros(0, dtype=np.uint8)
    return np.frombuffer(text if isinstance(text, bytes) else text.encode("utf-8", "surrogatepass"), dtype=np.uint8)


def _prefix_sums(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * _UP.upto(len(data)), out=sums[1:])
    return sums


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where each word starts and ends (end exclusive)."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_BREAK[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(data: np.ndarray, lower: bool = True) -> np.ndarray:
    """One hash per word, in order; ``lower`` treats A-Z as a-z."""
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sums = _prefix_sums(data, _LOWER_CODES if lower else _BYTE_CODES)
    return mix((sums[ends] - sums[starts]) * _DOWN.upto(len(data))[starts])


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` bytes, by start offset."""
    n = len(data) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = _prefix_sums(data, _BYTE_CODES)
    return mix((sums[width:] - sums[:n]) * _DOWN.upto(n))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word windows; a shorter text is
    one shingle, a text without words has none."""
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(min(width, len(words))):
        out = out * _STEP + words[k : k + n]
    return np.unique(mix(out + np.uint64(min(width, len(words)))))


def byte_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each stretch of bytes from ``starts`` to ``ends`` (exclusive)."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sums = _prefix_sums(data, _BYTE_CODES)
    return mix((sums[ends] - sums[starts]) * _DOWN.upto(len(data))[starts] + (ends - starts).astype(np.uint64))
