"""Vectorised polynomial hashes of byte and word spans.

A span's hash is a polynomial, modulo 2**64, in an odd base whose
coefficients are random 64-bit codes of its symbols.  Prefix sums give the
hash of any span in constant time: the base is odd, hence invertible, so a
difference of two prefixes can be shifted back to exponent zero.

Some patterned sequences of 1,024 symbols or more have equal polynomials in
every such base, so ``tell_long_apart`` hashes long words in another way.
"""

from __future__ import annotations

import hashlib

import numpy as np

LONG = 256
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over the word."""
    x = np.atleast_1d(np.asarray(x, np.uint64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Powers:
    """Powers of the base and of its inverse, grown to the longest input seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            n = max(n, 2 * len(self.up))
            for name, base in (("up", BASE), ("down", INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


class SpanHasher:
    """Hashes of spans [start, end) of one sequence of symbol codes."""

    def __init__(self, codes: np.ndarray, powers: Powers) -> None:
        powers.reach(len(codes) + 1)
        self.powers = powers
        self.prefix = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers.up[:len(codes)], out=self.prefix[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.prefix[end] - self.prefix[start]) * self.powers.down[start]

    def windows(self, size: int) -> np.ndarray:
        """Hash of every span of ``size`` symbols, by start."""
        n = max(0, len(self.prefix) - size)
        return (self.prefix[size:size + n] - self.prefix[:n]) * self.powers.down[:n]


def tell_long_apart(codes: np.ndarray, symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``codes`` of spans with those of more than LONG symbols replaced by digests."""
    for i in np.flatnonzero(end - start > LONG):
        codes[i] = int.from_bytes(hashlib.blake2b(symbols[start[i]:end[i]].tobytes(), digest_size=8).digest(), "little")
    return codes
