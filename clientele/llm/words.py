"""Hashes of the words of many texts at once, straight from Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
MASK = (1 << 64) - 1

# Bytes that separate words: the space and the control characters 9 to 13.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """Maps a byte to a random 64-bit value, a separator to 0; ``lower`` maps A-Z as a-z."""
    values = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse, modulo 2 ** 64, for i below ``n``."""
    inverse = pow(BASE, -1, 1 << 64)
    both = []
    for base in (BASE, inverse):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more entry than texts).

    A null counts as an empty text.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = offsets[0] if len(offsets) else 0
    return raw[first:offsets[-1]] if len(offsets) else raw[:0], offsets - first


def slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose texts have at most ``most_bytes``, or into single rows."""
    _, offsets = text_bytes(batch[column])
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most_bytes, "right")) - 1)
        yield batch.slice(low, high - low)
        low = high


class Words(NamedTuple):
    """The words of a column of texts: where a text's words begin (one more entry than texts), hashes, byte places."""
    firsts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def find_words(texts: pa.Array, table: np.ndarray) -> Words:
    """All words of ``texts`` with 64-bit hashes; equal words have equal hashes in every batch.

    ``table`` comes from ``byte_table``. Places count the bytes of all texts in a row.
    """
    raw, offsets = text_bytes(texts)
    n = len(raw)
    if not n:
        nothing = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(len(texts) + 1, dtype=np.int64), nothing.astype(np.uint64), nothing, nothing)
    values = table[raw]
    inside = values != 0
    cut = np.zeros(n + 1, dtype=bool)  # a text's first byte starts a word of its own
    cut[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:n]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverses = _powers(1 << max(21, int(n).bit_length()))
    values *= powers[:n]
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    return Words(np.searchsorted(starts, offsets), mixed((sums[stops] - sums[starts]) * inverses[starts]), starts, stops)


def word_hashes(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each text's first word."""
    words = find_words(texts, table)
    return words.hashes, words.firsts


def ngrams(words: list[bytes], shortest: int, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The character n-grams of all words, lower-cased: the word's index and the n-gram's hash below ``buckets``.

    An edge of a word counts as a character of its n-grams. Words have no line breaks.
    """
    signs = np.frombuffer((b"\n" + b"\n".join(words) + b"\n").decode("utf-8", "replace").lower().encode("utf-32-le"), dtype="<u4")
    edge = signs == 10
    word = np.cumsum(edge) - 1
    codes, whole, owners, found = signs.astype(np.uint64), np.ones(len(signs), dtype=bool), [], []
    for n in range(2, longest + 1):
        codes = mixed(codes[:-1]) + signs[n - 1:]
        whole = whole[:-1] if n == 2 else whole[:-1] & ~edge[n - 2:-1]
        if n >= shortest:
            places = np.flatnonzero(whole)
            owners.append(word[places].astype(np.int32))
            found.append((mixed(codes[places]) % np.uint64(buckets)).astype(np.int32))
    return np.concatenate(owners), np.concatenate(found)
