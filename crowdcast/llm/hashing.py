"""Words of many texts as hashed arrays.

The word operators of this package see each text as a sequence of 64-bit word
hashes.  Hashing runs on the raw UTF-8 bytes of a whole Arrow batch with
array arithmetic: one prefix sum over the bytes gives the hash of every word,
and one prefix sum over the words gives the hash of every window of words.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Texts are hashed in groups of about this many bytes, which bounds the
# working memory of a task (a single longer text forms a group of its own).
GROUP_BYTES = 1 << 21

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a group of texts, in text order."""

    first: np.ndarray  # per text and one past the end: index of its first word
    start: np.ndarray  # per word: first byte within ``data``
    end: np.ndarray    # per word: one past its last byte
    data: np.ndarray   # the bytes of all texts of the group


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        have = np.full(size, base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_groups(texts: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into groups: (index of the first text, offsets, bytes).

    A null text has no bytes.
    """
    texts = texts.cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8)
    if texts.null_count:
        texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + group_bytes, "right")) - 1)
        to = min(to, n)
        yield at, offsets[at:to + 1] - offsets[at], data[offsets[at]:offsets[to]]
        at = to


def split_words(offsets: np.ndarray, data: np.ndarray) -> Words:
    """Find the words of each text."""
    inside = ~SPACES[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    before = np.empty(len(data), bool)
    before[:1] = True
    before[1:] = ~inside[:-1]
    start = np.flatnonzero(inside & (before | breaks[:-1]))
    after = np.empty(len(data), bool)
    after[-1:] = True
    after[:-1] = ~inside[1:]
    end = np.flatnonzero(inside & (after | breaks[1:])) + 1
    return Words(np.searchsorted(start, offsets), start, end, data)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BYTE_BASE, n), out=total[1:])
    back = powers(pow(_BYTE_BASE, -1, 1 << 64), n + 1)
    return mix((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` items from each position on; the last ``length - 1`` have none."""
    n = len(hashes)
    if n < length:
        return np.zeros(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(_WORD_BASE, n), out=total[1:])
    back = powers(pow(_WORD_BASE, -1, 1 << 64), n + 1)
    return mix((total[length:] - total[:-length]) * back[:n - length + 1])


def window_fits(first: np.ndarray, length: int) -> np.ndarray:
    """For each position that has a window: whether it stays within one text."""
    n = int(first[-1])
    if n < length:
        return np.zeros(0, bool)
    text_end = np.repeat(first[1:], np.diff(first))
    return np.arange(n - length + 1) + length <= text_end[:n - length + 1]
