"""Word shingles of whole texts as 64-bit hashes, computed for a batch of texts at once."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_PIECE = 1 << 18  # bytes hashed at a time, unless one text alone is longer


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits (splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_PLACE_FACTORS = mix(np.arange(301, 301 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class ShingleHasher:
    """Hashes texts to their distinct 5-word shingles.

    Words are maximal runs of characters other than ASCII white space, with A-Z
    lower-cased. A text of fewer than five words is one shingle; a null text or one
    without words has none. Equal shingles hash alike; two different ones share a
    hash with a probability of about 2 to the power -64.
    """

    BASE = 0x5851F42D4C957F2D

    def __init__(self) -> None:
        self._grow(_PIECE)

    def _grow(self, size: int) -> None:
        self._power = _powers(self.BASE, size + 2)
        self._inverse = _powers(pow(self.BASE, -1, 1 << 64), size + 2)

    def distinct(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """Sorted distinct shingle hashes (unsigned 64-bit) of each UTF-8 text."""
        out: list[np.ndarray] = []
        start = size = 0
        for i, text in enumerate(texts):
            length = len(text) + 1 if text else 1
            if i > start and size + length > _PIECE:
                out += self._piece(texts[start:i])
                start, size = i, 0
            size += length
        return out + self._piece(texts[start:])

    def _piece(self, texts: list[bytes | None]) -> list[np.ndarray]:
        blob = np.frombuffer(b"\n".join([b"", *(t or b"" for t in texts), b""]).translate(_LOWER), dtype=np.uint8)
        if len(blob) + 2 > len(self._power):
            self._grow(len(blob))
        gap = _SPACE[blob]
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        first, last = edges[0::2], edges[1::2]
        sums = np.zeros(len(blob) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[blob] * self._power[:len(blob)], out=sums[1:])
        words = mix((sums[last] - sums[first]) * self._inverse[first])
        rolled = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
        for place, factor in enumerate(_PLACE_FACTORS):
            rolled += words[place:place + len(rolled)] * factor
        rolled = mix(rolled)
        ends = np.cumsum([len(t or b"") + 1 for t in texts])
        bounds = [0, *np.searchsorted(first, ends).tolist()]
        out = []
        for low, high in zip(bounds, bounds[1:]):
            count = high - low
            if count >= SHINGLE_WORDS:
                found = np.sort(rolled[low:high - SHINGLE_WORDS + 1])
                keep = np.ones(len(found), dtype=bool)
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                out.append(found[keep])
            elif count:
                own = (words[low:high] * _PLACE_FACTORS[:count]).sum(dtype=np.uint64) + np.uint64(count)
                out.append(mix(np.array([own], dtype=np.uint64)))
            else:
                out.append(np.empty(0, dtype=np.uint64))
        return out
