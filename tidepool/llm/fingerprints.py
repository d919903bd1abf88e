"""Fingerprints of byte strings and of word shingles, computed for many at a time."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x5851F42D4C957F2D  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


# A random number for each byte.
_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


class _Powers:
    """The powers of the factor and of its inverse, as many as were needed so far."""

    factor = inverse = np.ones(1, np.uint64)

    @classmethod
    def up_to(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > len(cls.factor):
            steps = 1 << max(12, (size - 1).bit_length())
            for name, base in (("factor", _FACTOR), ("inverse", _INVERSE)):
                powers = np.full(steps, base, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.cumprod(powers, dtype=np.uint64, out=powers))
        return cls.factor, cls.inverse


def spread(x: np.ndarray) -> np.ndarray:
    """Spread fingerprints over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class Rolling:
    """Fingerprints of any substrings of some bytes, from sums over their prefixes."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self._back = _Powers.up_to(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers[:len(data)], out=self.sums[1:])

    def prints(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return spread((self.sums[end] - self.sums[start]) * self._back[start])


def shingles(text: bytes, size: int) -> np.ndarray:
    """Fingerprints of all runs of ``size`` words, A-Z in lower case; of fewer words, but not none, one
    of them all."""
    parts, rest = [], text
    while rest:  # words of a long text are read piece by piece
        cut = len(rest) if len(rest) <= 1 << 21 else max(rest.rfind(b" ", 0, 1 << 21), rest.rfind(b"\n", 0, 1 << 21)) + 1
        piece, rest = rest[:cut or 1 << 21], rest[cut or 1 << 21:]
        data = _LOWER[np.frombuffer(piece, np.uint8)]
        edges = np.flatnonzero(np.diff(np.r_[True, _SPACE[data], True].view(np.int8)))
        parts.append(Rolling(data).prints(edges[::2], edges[1::2]))
    words = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(_FACTOR) + words[i:len(words) - size + 1 + i]
    return spread(out)
