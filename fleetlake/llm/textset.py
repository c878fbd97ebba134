"""Word and shingle hashing for whole texts, vectorised over a document.

Words are the runs of bytes between ASCII white space, with A-Z lower-cased.
A text's *shingle set* is the set of its distinct five-word sequences, each
kept as a 64-bit hash; a text of one to four words has its whole word
sequence as its only shingle, and a text without words has none.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_POSITION_FACTORS = np.random.default_rng(5).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up), 1 << 14)
            up = np.full(size, _BASE, dtype=np.uint64)
            down = np.full(size, _INVERSE, dtype=np.uint64)
            up[0] = down[0] = 1
            cls.up, cls.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser); one-to-one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix of a byte array; entry i covers i bytes."""
    up, _ = _Powers.upto(len(data) + 1)
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end); equal bytes give equal hashes
    wherever they stand."""
    _, down = _Powers.upto(len(prefix))
    return (prefix[end] - prefix[start]) * down[start]


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of the text, in order."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    edge = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True, append=True))
    return mix(span_hashes(prefix_hashes(data), edge[::2], edge[1::2]))


def shingle_set(text: str | None) -> np.ndarray:
    """The text's distinct shingles as ascending 64-bit hashes; null or
    wordless texts give an empty array."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    words = word_hashes(text)
    width = min(SHINGLE_WORDS, len(words))
    if width == 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total += words[k:len(words) - width + 1 + k] * _POSITION_FACTORS[k]
    return np.unique(mix(total))
