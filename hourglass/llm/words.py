"""Word positions and word hashes of many texts at once, as numpy arrays.

The text operators work on Arrow batches of whole texts. Splitting and hashing
every word in a Python loop would dominate their cost, so this module finds all
words of a batch from its UTF-8 bytes with a fixed number of array operations.

A word is a maximal run of bytes other than space and 0x09-0x0D. These are all
ASCII, so no multi-byte character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; intermediate arrays take about 60 times as much.
BLOCK_BYTES = 1 << 20
#: Texts handled at once, however short.
BLOCK_TEXTS = 4096

#: Bytes that separate words.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: The number each byte stands for in a hash, as it is and with A-Z taken as a-z.
BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64))
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]


_powers = [np.ones(1, dtype=np.uint64)] * 2


def powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, kept for the longest block seen."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            factors = np.full(n, base, dtype=np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors, dtype=np.uint64)
    return [p[:n] for p in _powers]


class Words(NamedTuple):
    """All words of a batch in order: text number, byte span in the buffer, hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its n + 1 offsets; nulls count as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    if not len(offsets):
        return raw[:0], np.zeros(1, dtype=np.int64)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array into runs of whole texts of about ``limit`` bytes; yields (first index, run)."""
    _, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, first + BLOCK_TEXTS)
        yield first, texts.slice(first, last - first)
        first = last


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of a string array as strings, and the number of each one's text; nulls have none."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    text, found = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy()), lists.flatten().cast(pa.string())
    # White space at either end of a text leaves an empty string there.
    filled = pc.binary_length(found).to_numpy() > 0
    return text[filled], found.filter(pa.array(filled))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """64-bit hashes of byte spans of a buffer (polynomial, from running sums)."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return mix64((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def find_words(
    data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = BYTE_CODES, separators: np.ndarray = SPACES,
    limit: int = BLOCK_BYTES,
) -> Words:
    """Words of the texts that ``offsets`` delimit in ``data``, hashed by ``codes``.

    A text longer than ``limit`` is handled in pieces cut at white space, so memory
    follows the number of words rather than the number of bytes.
    """
    parts, at = [], 0
    while at < len(data):
        stop = min(len(data), at + 2 * limit)
        if stop < len(data):
            gaps = np.flatnonzero(separators[data[at:stop]])
            while not len(gaps) and stop < len(data):
                stop = min(len(data), stop + limit)
                gaps = np.flatnonzero(separators[data[at:stop]])
            if len(gaps) and stop < len(data):
                stop = at + int(gaps[-1]) + 1
        parts.append(_words_between(data, offsets, at, stop, codes, separators))
        at = stop
    if not parts:
        empty = np.zeros(0, dtype=np.int64)
        return Words(empty, empty, empty, np.zeros(0, dtype=np.uint64))
    return Words(*(np.concatenate(column) for column in zip(*parts, strict=True)))


def _words_between(data: np.ndarray, offsets: np.ndarray, at: int, stop: int, codes: np.ndarray, separators: np.ndarray) -> Words:
    piece = data[at:stop]
    inside = np.zeros(len(piece) + 2, dtype=bool)
    inside[1:-1] = ~separators[piece]
    # A text's first byte starts a word even where the text before it ends in one.
    edges = offsets[np.searchsorted(offsets, at, side="right") : np.searchsorted(offsets, stop, side="left")] - at
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = span_hashes(piece, start, end, codes)
    return Words(np.searchsorted(offsets, start + at, side="right") - 1, start + at, end + at, hashes)


def window_hashes(hashes: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order-sensitive hashes of every ``width`` consecutive words of one text, and each window's first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = hashes[:n].copy()
    for k in range(1, width):
        total *= _BASE
        total += hashes[k : k + n]
    whole = np.flatnonzero(text[:n] == text[width - 1 :])
    return mix64(total[whole]), whole
