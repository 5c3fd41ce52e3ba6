"""Vectorised word and shingle hashing for Arrow string batches.

Words are maximal runs of bytes that are no separators. All separators used here are ASCII, so splitting the
UTF-8 bytes gives the same words as splitting the characters. A word's hash is a polynomial over its bytes,
taken from one running sum, so a block of texts needs a handful of numpy passes and no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at once: small enough for the intermediate arrays to stay in the processor's cache.
BLOCK_BYTES = 1 << 18

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table over byte values: true where a byte separates words (inclusive ranges)."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Blanks only: punctuation stays part of a word.
BLANKS = separators((0x20, 0x20), (0x09, 0x0D))
#: Everything in ASCII but letters and digits.
PUNCTUATION = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
for _upper in range(ord("A"), ord("Z") + 1):  # A-Z count as a-z
    _BYTE_VALUES[_upper] = _BYTE_VALUES[_upper + 32]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_FORWARD, _BACKWARD = _powers(_MULTIPLIER, BLOCK_BYTES + 1), _powers(_INVERSE, BLOCK_BYTES + 1)


class Words(NamedTuple):
    """The words of some consecutive rows: row k has the words ``first[k]`` to ``first[k + 1]``."""

    row: int
    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def _string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return bounds, np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)


def words_of(texts: pa.Array, separator: np.ndarray) -> Iterator[Words]:
    """Hash the lower-cased words of every text, block by block; a null text has no words."""
    bounds, data = _string_buffers(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, side="right")) - 1)
        yield _hash_block(row, bounds[row : end + 1] - bounds[row], data[bounds[row] : bounds[end]], separator)
        row = end


def _hash_block(row: int, bounds: np.ndarray, data: np.ndarray, separator: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(separator[data], out=inside[1:-1])
    change = inside[1:] != inside[:-1]
    starts, ends = np.flatnonzero(change & inside[1:]), np.flatnonzero(change & inside[:-1])
    cuts = bounds[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # one text ends in a word and the next begins with one
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    n = len(data) + 1
    forward, backward = (_FORWARD, _BACKWARD) if n <= len(_FORWARD) else (_powers(_MULTIPLIER, n), _powers(_INVERSE, n))
    sums = np.zeros(n, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * forward[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * backward[starts] + (ends - starts).astype(np.uint64))
    return Words(row, hashes, np.searchsorted(starts, bounds), starts, ends, data)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by the position of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total = total * _MULTIPLIER + words[k : k + n]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int, separator: np.ndarray = BLANKS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle, an empty one none."""
    for block in words_of(texts, separator):
        shingles = shingle_hashes(block.hashes, size)
        for low, high in zip(block.first[:-1], block.first[1:], strict=True):
            if high - low >= size:
                yield np.unique(shingles[low : high - size + 1])
            else:
                yield shingle_hashes(block.hashes[low:high], int(high - low)) if high > low else shingles[:0]
