"""Text helpers shared by the corpus operators: normalising in the JVM, hashing words in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

# A word is a run of anything but ASCII white space (space and 0x09 to 0x0D).
_SPACES = np.array([0x20, *range(0x09, 0x0E)])
# Texts are hashed in slices of about this many bytes, which bounds a task's working memory.
SLICE_BYTES = 1 << 20


def letters_only(text: Column) -> Column:
    """Lower-cased text with every run of characters that are not letters replaced by one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for NULL.  Each word with its white space shrinks to one letter."""
    inner = F.trim(text, F.lit(bytes(_SPACES.tolist()).decode()))
    return F.coalesce(F.length(F.regexp_replace(inner, r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "w")), F.lit(0)).cast("long")


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string column and the offsets of its values; NULL reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring values that hold about ``most`` bytes together (a longer value stands alone)."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def hash_spans(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """64-bit hashes of neighbouring spans of ``values``; each begins at one of ``begins``, the first at 0."""
    if not len(begins):
        return np.zeros(0, np.uint64)
    place = np.arange(len(values)) - np.repeat(begins, np.diff(np.append(begins, len(values))))
    powers = np.full(int(place.max()) + 1, 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    return mix(np.add.reduceat(values * powers[place], begins))


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False,
               breaks: np.ndarray = _SPACES) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of neighbouring texts, and where each text's words begin and end.

    ``lower`` folds A-Z to a-z first, and ``breaks`` are the bytes that no word holds.  A word's hash
    depends on its bytes only.
    """
    start = offsets[0]
    data, offsets = data[start : offsets[-1]], offsets - start
    table = np.arange(1, 257, dtype=np.uint64)
    if lower:
        table[65:91] = table[97:123]
    table[breaks] = 0
    values = table[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    begins = np.flatnonzero(begins)
    bounds = np.searchsorted(begins, offsets)
    return hash_spans(values[begins[0] :] if len(begins) else values, begins - begins[:1].sum()), bounds


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbouring words; of the whole sequence when it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = mix(total + words[k : len(words) - size + 1 + k])
    return total
