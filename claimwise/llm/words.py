"""Words of whole texts as NumPy arrays, for functions that Spark runs over Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words and word sequences are compared by 64-bit keys.
Texts are taken in blocks of a few megabytes, so memory does not follow the
number of texts in a batch; one very long text is hashed piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_random = np.random.default_rng(20240607)
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_KEYS = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_KEYS[IS_SPACE] = 0
_FOLDED_KEYS = _BYTE_KEYS.copy()
_FOLDED_KEYS[ord("A") : ord("Z") + 1] = _BYTE_KEYS[ord("a") : ord("z") + 1]
_PLACE_KEYS = _random.integers(1, 2**63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over all bits (the finalizer of SplitMix64)."""
    keys = keys ^ (keys >> np.uint64(30))
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset at which each begins; null is empty."""
    if pa.types.is_large_string(column.type):
        width = np.int64
    else:
        width = np.int32
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``most`` bytes: index of the first text, bytes, offsets."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets at which words begin; a word never runs from one text into the next."""
    space = IS_SPACE[data]
    begins = np.ones(len(data), bool)
    begins[1:] = space[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(begins & ~space)


def _hashed(data: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.empty(0, np.uint64)
    body, starts = data[starts[0] :], starts - starts[0]
    lengths = np.diff(starts, append=len(body))
    place = np.arange(len(body), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
    return mix(np.add.reduceat(keys[body] * _PLACE_KEYS[place & 0xFFFF], starts))


def hash_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A key per word, and for each text the index of its first word (one more entry closes the last).

    ``fold_case`` takes A-Z as a-z.
    """
    keys = _FOLDED_KEYS if fold_case else _BYTE_KEYS
    if len(data) <= 2 * BLOCK_BYTES:
        starts = word_starts(data, offsets)
        return _hashed(data, starts, keys), np.searchsorted(starts, offsets)
    parts, at = [], 0  # only a block of one long text is larger; it is cut where white space is
    while at < len(data):
        end = at + BLOCK_BYTES
        while end < len(data) and not IS_SPACE[data[end]]:
            end += 1
        piece = data[at:end]
        parts.append(_hashed(piece, word_starts(piece, np.array([0, len(piece)])), keys))
        at = end
    hashes = np.concatenate(parts)
    return hashes, np.array([0, len(hashes)])


def windows(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all runs of ``length`` words inside one text, with each one's text and first word."""
    count = np.maximum(np.diff(first) - length + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    word = np.arange(len(text)) + np.repeat(first[:-1] - (np.cumsum(count) - count), count)
    places = np.random.default_rng(length).integers(1, 2**63, length, dtype=np.uint64)
    rolled = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for i, place in enumerate(places):
        rolled += hashes[i : i + len(rolled)] * (place * np.uint64(2) + np.uint64(1))
    return mix(rolled[word]), text, word


def sliding_min(keys: np.ndarray, width: int) -> np.ndarray:
    """Smallest key of each ``width`` neighbours."""
    low, reach = keys, 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[: len(low) - step], low[step:])
        reach += step
    return low
