"""Word and shingle hashes, and MinHash signatures, computed on whole Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_SLICE = 1 << 20
_RATIO = U64(0x9E3779B97F4A7C15)
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of SplitMix64)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def _letters(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += U64(32)
    return mixed(codes + U64(1))


_AS_IS, _LOWER = _letters(False), _letters(True)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as far as texts have needed them."""

    inverse = U64(pow(int(_RATIO), -1, 1 << 64))

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            ones = np.ones(1, np.uint64)
            self.up = np.multiply.accumulate(np.concatenate([ones, np.full(n - 1, _RATIO)]))
            self.down = np.multiply.accumulate(np.concatenate([ones, np.full(n - 1, self.inverse)]))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets between them; a null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = _SLICE) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes; a longer text has a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = last


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of non-blank characters, and the offsets of each text's words.

    Blanks are the space and U+0009 to U+000D.  With ``lower``, A-Z count as a-z.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    ink = ~_WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(ink & (edge[:-1] | np.concatenate([[True], ~ink[:-1]])))
    ends = np.flatnonzero(ink & (edge[1:] | np.concatenate([~ink[1:], [True]]))) + 1
    up, down = _powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _AS_IS)[data] * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def word_shingles(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For every text, the sorted distinct hashes of its runs of ``width`` lower-cased words.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    data, offsets = utf8(texts)
    for first, last in slices(offsets):
        at = offsets[first:last + 1]
        h, bounds = words(data[at[0]:at[-1]], at - at[0], lower=True)
        runs = _runs(h, width) if len(h) >= width else h[:0]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            elif b > a:
                yield mixed(_runs(h[a:b], b - a) + U64(b - a))
            else:
                yield h[:0]


def _runs(h: np.ndarray, width: int) -> np.ndarray:
    total = h[:len(h) - width + 1].copy()
    for j in range(1, width):
        total = total * _RATIO + h[j:len(h) - width + 1 + j]
    return mixed(total)


def character_runs(points: np.ndarray, width: int = 8) -> np.ndarray:
    """Hashes of all runs of ``width`` code points, by doubling; the last step may join runs that overlap."""
    h, step = mixed(points.astype(np.uint64) + U64(1)), 1
    while step < width and len(h) > min(step, width - step):
        by = min(step, width - step)
        h = h[:-by] * _RATIO + h[by:]
        h ^= h >> U64(29)
        step += by
    return h if step == width else h[:0]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def multipliers(count: int) -> np.ndarray:
    """Odd numbers that each permute the 32-bit hashes in their own way."""
    return (mixed(np.arange(1, count + 1, dtype=np.uint64)) >> U64(32)).astype(np.uint32) | np.uint32(1)


def signature(shingles: np.ndarray, by: np.ndarray) -> np.ndarray:
    """The 16-bit MinHash symbols of a non-empty set: the low bits of its least hash under each permutation."""
    h = (shingles >> U64(32)).astype(np.uint32)
    least = np.full(len(by), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(h), 4096):
        np.minimum(least, (by[:, None] * h[None, at:at + 4096]).min(1), out=least)
    return least.astype(np.uint16)
