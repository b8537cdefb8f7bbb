"""Words of many texts at once, as numbers: 64-bit word hashes and 128-bit hashes of word sequences."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from .common import utf8


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole result (distinct stays distinct)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbers(count: int, seed: int) -> np.ndarray:
    """Fixed odd multipliers."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


@dataclass
class Words:
    hash: np.ndarray    # of each word
    row: np.ndarray     # the text it belongs to
    start: np.ndarray   # its first byte in data
    end: np.ndarray     # the byte after its last
    first: np.ndarray   # per text, its first word; one more entry than texts
    data: np.ndarray    # all texts' bytes

    def inside(self, length: int) -> np.ndarray:
        """Whether the ``length`` words from each word on belong to one text; short by ``length - 1`` words."""
        return self.row[:max(0, len(self.row) - length + 1)] == self.row[length - 1:]

    def sequences(self, length: int, seed: int = 0) -> np.ndarray:
        """A hash of the ``length`` words from each word on."""
        count = max(0, len(self.hash) - length + 1)
        out = np.zeros(count, np.uint64)
        for at, factor in enumerate(numbers(length, 2 * length + 64 * seed + 1)):
            out += self.hash[at:at + count] * factor
        return mix(out)


def hash_words(texts: pa.Array, is_word: Sequence[bool], lower: bool = False) -> Words:
    """Maximal runs of the bytes that ``is_word`` (256 entries) admits; ``lower`` folds A to Z."""
    data, offsets = utf8(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = np.asarray(is_word, bool)[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(np.zeros(0, np.uint64), row, start, end, first, data)
    # A word's hash is the sum of one random number for each byte and place in the word.
    at = np.flatnonzero(inside)
    lengths = end - start
    place = at - np.repeat(start, lengths)
    letters = mix((place.astype(np.uint64) << np.uint64(8)) | data[at]  | np.uint64(1 << 63))
    begins = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    return Words(np.add.reduceat(letters, begins), row, start, end, first, data)


def as_lists(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.ListArray:
    """One list of longs per pair of bounds; the bounds follow each other without gaps."""
    offsets = np.append(first, last[-1] if len(last) else 0).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))
