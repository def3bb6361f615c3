"""Word shingles of many texts at once, as 64-bit hashes in NumPy arrays.

Words are runs of anything but ASCII white space, with A-Z in lower case. A text's set holds its
distinct runs of ``size`` words; a shorter text is one shingle as a whole, and a text without
words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = np.array([9, 10, 11, 12, 13, 32])


def _byte_values() -> np.ndarray:
    """A random 64-bit value per byte: equal for both cases of a letter, 0 for white space."""
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[_SPACES] = 0
    return values


_VALUES = _byte_values()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_POWERS, _INVERSES = (_powers(b, SLICE_BYTES) for b in (_BASE, _INVERSE))


def _word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the joined texts, and the number of words before each text's end."""
    values = _VALUES[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = ends[ends < len(data)]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    long = len(data) > SLICE_BYTES  # a single text longer than a slice
    powers, inverses = ((_powers(b, len(data)) for b in (_BASE, _INVERSE)) if long
                        else (_POWERS, _INVERSES))
    sums = np.add.reduceat(values * powers[:len(data)], starts)
    return mix(sums * inverses[starts]), np.searchsorted(starts, ends)


def word_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The texts in slices of bounded size: their joined bytes, where each text ends, the hashes of
    all words, and the number of words up to each text's end. Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        some, ends = data[offsets[at]:offsets[upto]], offsets[at + 1:upto + 1] - offsets[at]
        yield some, ends, *_word_hashes(some, ends)
        at = upto


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingle hashes."""
    odd = _powers(_BASE, 2 * size + 2)[1::2]
    for _, _, words, counts in word_slices(texts):
        runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for k in range(size):
            runs += words[k:k + len(runs)] * odd[k]
        runs = mix(runs)
        begin = 0
        for end in counts.tolist():
            if end - begin >= size:
                yield np.unique(runs[begin:end - size + 1])
            elif end > begin:
                whole = (words[begin:end] * odd[:end - begin]).sum(dtype=np.uint64)
                yield mix(np.array([whole + np.uint64(end - begin)], np.uint64))
            else:
                yield np.empty(0, np.uint64)
            begin = end
