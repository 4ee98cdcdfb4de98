"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Bits of a shingle's hash; the bits above are free for an order.
HASH_BITS = 60

_random = np.random.default_rng(20)
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE = _random.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, with A-Z lower-cased, and the number of words of each text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    # A space after each text keeps the words of neighbours apart.
    joined = pc.binary_join(pa.LargeListArray.from_arrays([0, len(texts)], texts), pa.scalar(" ", pa.large_string()))
    data = np.frombuffer(joined.buffers()[2], np.uint8)[: sizes.sum() + max(len(texts) - 1, 0)]
    inside = ~_SPACE[data]
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    edges = np.concatenate([[0], starts, [len(data)]])
    place = np.arange(len(data)) - np.repeat(edges[:-1], np.diff(edges))
    power = np.multiply.accumulate(np.full(place.max() + 1, _STEP))
    hashes = np.add.reduceat(np.where(inside, _BYTE[data] * power[place], np.uint64(0)), starts)
    ends = np.cumsum(sizes + 1)
    return mix(hashes), np.diff(np.searchsorted(starts, np.concatenate([[0], ends])))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text in a row, and their number per text.

    A text of fewer than five words has its whole sequence as one shingle; a
    null text or one without words has none.
    """
    words, counts = word_hashes(texts)
    numbers = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), numbers)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(numbers) - numbers, numbers) + np.repeat(np.cumsum(counts) - counts, numbers)
    end = np.cumsum(counts)[owner]
    total = np.zeros(len(owner), np.uint64)
    for k in range(SHINGLE_WORDS):
        there = first + k < end
        total += np.where(there, words[np.minimum(first + k, max(len(words) - 1, 0))] * _PLACE[k], np.uint64(0))
    hashes = mix(total) >> np.uint64(64 - HASH_BITS)
    for last, number in zip(np.cumsum(numbers).tolist(), numbers.tolist()):
        hashes[last - number : last].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(counts))
