"""Words of whole texts as positions and hashes, found in UTF-8 bytes.

Both word classes here are sets of ASCII bytes plus everything beyond ASCII,
so words can be cut and lower-cased (A to Z only) without decoding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quarry.llm.hashing import BYTE_CODES, Powers, SpanHasher, mix, tell_long_apart
from quarry.llm.text_batches import text_bytes

_ALL = np.arange(256)
LOWER = np.where((_ALL >= 0x41) & (_ALL <= 0x5A), _ALL + 32, _ALL).astype(np.uint8)
# Everything but white space.
BLANK_SEPARATED = ~np.isin(_ALL, [0x20, *range(0x09, 0x0E)])
# Digits, letters a to z and everything beyond ASCII.
ALPHANUMERIC = (_ALL >= 0x80) | ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x61) & (_ALL <= 0x7A))


class Words:
    """The words of a slice of texts, in order.

    ``start``/``end`` are byte spans in ``data`` (lower-cased), ``code`` their
    hashes, and text ``i`` holds words ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, kind: np.ndarray, powers: Powers) -> None:
        raw, at = text_bytes(texts)
        self.data = LOWER[raw]
        inside = kind[self.data]
        before, after = np.zeros(len(raw), bool), np.zeros(len(raw), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[at[:-1][at[:-1] < len(raw)]] = False
        after[at[1:][at[1:] > 0] - 1] = False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, at)
        codes = SpanHasher(BYTE_CODES[self.data], powers).spans(self.start, self.end)
        self.code = mix(tell_long_apart(codes, self.data, self.start, self.end))

    def text(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last`` (exclusive), joined by single spaces."""
        return b" ".join(self.data[self.start[i]:self.end[i]].tobytes() for i in range(first, last))
